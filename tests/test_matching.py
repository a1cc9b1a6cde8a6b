"""Duplicate pairs, clusters and three-way match against brute force and
hand-built boundary rows."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.operators.clusters import duplicate_clusters
from ledgerline.operators.matching import duplicate_pairs, match_core
from ledgerline.operators.reports import three_way_match, three_way_match_view

INV = "invoice_id string, vendor_id string, amount decimal(15,2), invoice_date date"
D = dt.date


def _random_invoices(seed=7, n=400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        vendor = "HOT" if rnd.random() < 0.4 else f"V{rnd.randint(1, 6)}"
        amount = Decimal(rnd.choice(["100.00", "250.50", "999.99", "-5.00", "0.00"]))
        day = D(2024, 1, 1) + dt.timedelta(days=rnd.randint(0, 60))
        rows.append((f"INV{i:05d}", vendor, amount, day))
    return rows


def _brute_pairs(rows, days=3):
    out = set()
    for a in rows:
        for b in rows:
            if (a[1] == b[1] and a[2] == b[2] and a[0] < b[0]
                    and abs((a[3] - b[3]).days) <= days):
                out.add((a[0], b[0], abs((a[3] - b[3]).days)))
    return out


def test_pairs_match_brute_force(spark):
    rows = _random_invoices()
    df = spark.createDataFrame(rows, INV)
    got = {(r["a_invoice_id"], r["b_invoice_id"], r["days_apart"])
           for r in duplicate_pairs(df).collect()}
    assert got == _brute_pairs(rows)
    assert duplicate_pairs(df).count() == len(got)  # each pair exactly once


def test_pair_boundaries(spark):
    rows = [("A1", "V", Decimal("10.00"), D(2025, 1, 1)), ("A2", "V", Decimal("10.00"), D(2025, 1, 1)),
            ("B1", "V", Decimal("20.00"), D(2025, 1, 1)), ("B2", "V", Decimal("20.00"), D(2025, 1, 4)),
            ("C1", "V", Decimal("30.00"), D(2025, 1, 1)), ("C2", "V", Decimal("30.00"), D(2025, 1, 5)),
            ("T1", "W", Decimal("5.00"), D(2025, 2, 1)), ("T2", "W", Decimal("5.00"), D(2025, 2, 1)),
            ("T3", "W", Decimal("5.00"), D(2025, 2, 1))]
    got = sorted((r["a_invoice_id"], r["b_invoice_id"])
                 for r in duplicate_pairs(spark.createDataFrame(rows, INV)).collect())
    assert got == [("A1", "A2"), ("B1", "B2"), ("T1", "T2"), ("T1", "T3"), ("T2", "T3")]


def _brute_clusters(rows, days=3):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b, _ in _brute_pairs(rows, days):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for a, b, _ in _brute_pairs(rows, days):
        members.setdefault(find(a), set()).update({a, b})
    by_id = {r[0]: r for r in rows}
    out = {}
    for ids in members.values():
        dates = [by_id[i][3] for i in ids]
        for i in ids:
            out[i] = (min(ids), len(ids), min(dates), max(dates))
    return out


def test_clusters_match_union_find(spark):
    rows = _random_invoices(seed=11, n=300)
    got = {r["invoice_id"]: (r["cluster_id"], r["cluster_size"], r["first_date"], r["last_date"])
           for r in duplicate_clusters(spark.createDataFrame(rows, INV)).collect()}
    assert got == _brute_clusters(rows)


def test_long_chain_is_one_cluster(spark):
    # Invoices three days apart form one chain spanning far more than 3 days.
    rows = [(f"C{i:03d}", "V", Decimal("1.00"), D(2025, 1, 1) + dt.timedelta(days=3 * i))
            for i in range(40)]
    got = duplicate_clusters(spark.createDataFrame(rows, INV)).collect()
    assert {r["cluster_id"] for r in got} == {"C000"}
    assert {r["cluster_size"] for r in got} == {40}


PO = ("po_id string, vendor_id string, vendor_key bigint, po_date date, po_date_key int, "
      "po_status string, po_amount decimal(15,2), po_amount_usd decimal(15,2), currency string, "
      "goods_receipt_date date")
INVF = "invoice_id string, po_id string, amount decimal(15,2), amount_usd decimal(15,2)"
DIM = ("vendor_key bigint, vendor_id string, vendor_name string, category string, region string, "
       "is_current boolean")


def test_tolerance_boundaries(spark):
    pos = spark.createDataFrame([
        ("P1", "V", 1, D(2025, 1, 1), 20250101, "Open", Decimal("1000.00"), Decimal("1000.00"), "USD", None),
        ("P2", "V", 1, D(2025, 1, 1), 20250101, "Open", Decimal("1000.00"), Decimal("1000.00"), "USD", D(2025, 1, 3)),
        ("P3", "V", 1, D(2025, 1, 1), 20250101, "Open", Decimal("0.00"), Decimal("0.00"), "USD", None),
        ("P4", "V", 1, D(2025, 1, 1), 20250101, "Open", Decimal("-10.00"), Decimal("-10.00"), "USD", None),
        ("P5", "V", 1, D(2025, 1, 1), 20250101, "Open", Decimal("100.00"), Decimal("100.00"), "USD", None),
    ], PO)
    inv = spark.createDataFrame([
        ("I1", "P1", Decimal("1050.00"), Decimal("1050.00")),
        ("I2", "P2", Decimal("1050.04"), Decimal("1050.04")),
        ("I3", "P3", Decimal("5.00"), Decimal("5.00")),
        ("I4", "P4", Decimal("500.00"), Decimal("500.00")),
        ("I6", "P5", Decimal("50.00"), Decimal("50.00")),
        ("I5", "P5", Decimal("40.00"), Decimal("40.00")),
        ("I7", None, Decimal("40.00"), Decimal("40.00")),
    ], INVF)
    dim = spark.createDataFrame([(1, "V", "Vendor", "Logistics", "EMEA", True)], DIM)
    rep = {r["po_id"]: r for r in three_way_match(inv, pos, dim).collect()}
    view = {r["po_id"]: r for r in three_way_match_view(inv, pos, dim).collect()}
    assert set(rep) == {"P1", "P2", "P3", "P4", "P5"}
    assert (rep["P1"]["match_status"], rep["P1"]["exception_type"]) == ("Matched", "Within tolerance")
    assert (rep["P2"]["match_status"], rep["P2"]["exception_type"]) == ("Exception - Review", "Within tolerance")
    assert (view["P2"]["match_status"], view["P2"]["exception_type"]) == ("Exception - Review", "Over-billed")
    assert rep["P2"]["pct_variance"] == Decimal("5.00") and rep["P2"]["receipt_status"] == "Received"
    assert rep["P1"]["receipt_status"] == "NO GOODS RECEIPT"
    assert view["P1"]["receipt_status"] == "No goods receipt"
    assert (rep["P3"]["match_status"], rep["P3"]["pct_variance"]) == ("Cannot assess - zero or missing PO value", None)
    assert view["P3"]["match_status"] == "Cannot assess"
    assert rep["P4"]["match_status"] == "Matched"
    assert rep["P5"]["invoice_ids"] == "I5, I6" and rep["P5"]["invoice_count"] == 2
    assert view["P5"]["total_invoiced_usd"] == Decimal("90.00")
    order = [r["po_id"] for r in three_way_match(inv, pos, dim).collect()]
    assert order[:2] == ["P4", "P2"] or order[0] == "P4"


def test_match_core_exact_tolerance(spark):
    pos = spark.createDataFrame([("P", Decimal("1000.00"))], "po_id string, po_amount decimal(15,2)")
    inv = spark.createDataFrame([("I", "P", Decimal("1050.01"))], "invoice_id string, po_id string, amount decimal(15,2)")
    row = match_core(inv, pos).first()
    assert row["_exception"] and row["_over_exact"] and not row["_under_exact"]
    assert match_core(inv.withColumn("amount", F.lit(Decimal("950.00")).cast("decimal(15,2)")), pos) \
        .first()["_exception"] is False


def test_pairs_with_new_rows_only(spark):
    from ledgerline.operators.matching import duplicate_pairs_with_new
    rows = _random_invoices(seed=5, n=300)
    old_rows, new_rows = rows[:180], rows[180:]
    new_ids = {r[0] for r in new_rows}
    got = {(r["invoice_1"], r["invoice_2"], r["days_apart"]) for r in duplicate_pairs_with_new(
        spark.createDataFrame(new_rows, INV), spark.createDataFrame(old_rows, INV)).collect()}
    expected = {p for p in _brute_pairs(rows) if p[0] in new_ids or p[1] in new_ids}
    assert got == expected
    only_new = duplicate_pairs_with_new(spark.createDataFrame(new_rows, INV), None)
    assert only_new.count() == len(_brute_pairs(new_rows))
