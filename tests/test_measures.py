"""Rankings, running shares, period measures and budget rows."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F
from ledgerline.operators.dimensions import dim_date
from ledgerline.operators.measures import (paid_month_over_month, paid_same_period_last_year,
                                           slice_measures, vendor_pareto)
from ledgerline.operators.sequencing import number_rows, running_total

D = dt.date


def test_running_total_matches_python(spark):
    rnd = random.Random(3)
    rows = [(f"k{i:04d}", rnd.randint(-5, 50)) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, v long")
    got = {r["k"]: (r["pos"], r["cum"]) for r in
           running_total(df, [F.desc("v"), F.asc("k")], "v", "pos", "cum", partitions=7).collect()}
    expected, cum = {}, 0
    for pos, (k, v) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])), start=1):
        cum += v
        expected[k] = (pos, cum)
    assert got == expected
    numbered = number_rows(df, [F.col("k")], "n", start=10, partitions=5).collect()
    assert sorted((r["k"], r["n"]) for r in numbered) == [(k, 10 + i) for i, (k, _) in enumerate(sorted(rows))]


INV = ("invoice_id string, vendor_key bigint, vendor_id string, invoice_date date, due_date date, "
       "amount_usd decimal(15,2), status string, account_key bigint")
PAY = "payment_id string, vendor_key bigint, payment_date date, amount_paid_usd decimal(15,2), days_to_pay int"
DIM = "vendor_key bigint, vendor_name string, category string, region string"


def test_pareto_ties_share_a_value(spark):
    inv = spark.createDataFrame([
        ("I1", 1, "V1", D(2025, 1, 1), D(2025, 2, 1), Decimal("50.00"), "Paid", 1),
        ("I2", 2, "V2", D(2025, 1, 1), D(2025, 2, 1), Decimal("50.00"), "Paid", 1)], INV)
    dim = spark.createDataFrame([(1, "Alpha", "Logistics", "EMEA"), (2, "Beta", "Logistics", "EMEA")], DIM)
    got = {r["vendor_name"]: r["cumulative_spend_pct"] for r in vendor_pareto(inv, dim).collect()}
    assert got == {"Alpha": 1.0, "Beta": 1.0}


def test_month_over_month_uses_calendar(spark):
    pay = spark.createDataFrame([
        ("P1", 1, D(2025, 1, 10), Decimal("100.00"), 5), ("P2", 1, D(2025, 3, 3), Decimal("50.00"), 5),
        ("P3", 1, D(2024, 3, 9), Decimal("40.00"), 5)], PAY)
    cal = dim_date(spark, D(2023, 1, 1), D(2026, 12, 31))
    mom = {r["month"]: r for r in paid_month_over_month(pay, cal).collect()}
    assert mom[D(2025, 3, 1)]["prior_paid"] is None and mom[D(2025, 3, 1)]["paid_mom_pct"] is None
    assert mom[D(2025, 2, 1)]["total_paid"] is None
    assert mom[D(2025, 2, 1)]["prior_paid"] == Decimal("100.00")
    assert min(mom) == D(2024, 3, 1) and max(mom) == D(2025, 3, 1) and len(mom) == 13
    ly = {r["month"]: r for r in paid_same_period_last_year(pay, cal).collect()}
    assert ly[D(2025, 3, 1)]["total_paid_ly"] == Decimal("40.00")
    assert ly[D(2025, 1, 1)]["total_paid_ly"] is None


def test_slices_never_multiply_invoice_sums(spark):
    inv = spark.createDataFrame([
        ("I1", 1, "V1", D(2025, 1, 5), D(2025, 1, 20), Decimal("100.00"), "Unpaid", 1),
        ("I2", 1, "V1", D(2025, 1, 6), D(2025, 3, 20), Decimal("10.00"), "Paid", 1)], INV)
    pay = spark.createDataFrame([
        ("P1", 1, D(2025, 2, 1), Decimal("5.00"), 26), ("P2", 1, D(2025, 2, 2), Decimal("5.00"), 27)], PAY)
    dim = spark.createDataFrame([(1, "Alpha", "Logistics", "EMEA")], DIM)
    rows = {r["month"]: r for r in slice_measures(inv, pay, dim, ["category"], "month",
                                                  as_of=D(2025, 3, 1)).collect()}
    jan, feb = rows[D(2025, 1, 1)], rows[D(2025, 2, 1)]
    assert (jan["total_invoiced"], jan["invoice_count"], jan["total_outstanding"],
            jan["total_overdue"], jan["pct_overdue"]) == (Decimal("110.00"), 2, Decimal("100.00"),
                                                          Decimal("100.00"), 1.0)
    assert jan["total_paid"] is None
    assert (feb["total_invoiced"], feb["invoice_count"], feb["total_paid"], feb["avg_dpo"]) == \
        (None, 0, Decimal("10.00"), 26.5)


def test_discount_forgone_only_after_window(spark):
    from ledgerline.operators.reports import early_payment_discount_missed
    inv = spark.createDataFrame([
        ("I1", 1, "V1", D(2025, 1, 1), D(2025, 1, 31), Decimal("100.00"), "Paid", 1),
        ("I2", 1, "V1", D(2025, 1, 1), D(2025, 1, 31), Decimal("250.50"), "Paid", 1),
        ("I3", 2, "V2", D(2025, 1, 1), D(2025, 1, 31), Decimal("999.00"), "Paid", 1),
        ("I4", 1, "V1", D(2025, 1, 1), D(2025, 1, 31), Decimal("250.50"), "Paid", 1)], INV)
    pay = spark.createDataFrame([
        ("P5", 1, D(2025, 1, 13), Decimal("250.50"), 12),
        ("P1", 1, D(2025, 1, 6), Decimal("100.00"), 5),
        ("P2", 1, D(2025, 1, 16), Decimal("100.00"), 15), ("P3", 1, D(2025, 1, 9), Decimal("1.00"), 8),
        ("P4", 2, D(2025, 1, 20), Decimal("999.00"), 19)],
        PAY).withColumn("invoice_id", F.when(F.col("payment_id") == "P1", "I1")
                        .when(F.col("payment_id") == "P5", "I4")
                        .when(F.col("payment_id") == "P4", "I3").otherwise("I2"))
    dim = spark.createDataFrame([(1, "V1", "Alpha", "2/10 NET30", True), (2, "V2", "Beta", "NET30", True)],
                                "vendor_key bigint, vendor_id string, vendor_name string, "
                                "payment_terms string, is_current boolean")
    rows = early_payment_discount_missed(inv, pay, dim).collect()
    assert [(r["vendor_id"], r["paid_invoices"], r["paid_within_window"], r["paid_after_window"],
             r["discount_forgone_usd"]) for r in rows] == [("V1", 3, 1, 2, Decimal("10.02"))]
