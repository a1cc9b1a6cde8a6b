"""Each check finds a fault planted in otherwise sound tables."""

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import checks
from ledgerline.plans.warehouse import GOLD_TABLES, SILVER_TABLES, warehouse_for
from ledgerline.streaming import jobs as streams


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    warehouse = warehouse_for(spark, small_dir)
    return {name: warehouse.table(name) for name in SILVER_TABLES + GOLD_TABLES}


@pytest.fixture(scope="module")
def rates(spark, small_dir):
    return warehouse_for(spark, small_dir).raw("fx_rates")


def _first(df, key, n=1):
    """A condition that holds for the ``n`` smallest keys."""
    return F.col(key).isin([r[0] for r in df.select(key).orderBy(key).limit(n).collect()])


def test_orphans(tables):
    order = ("silver_vendors", "silver_purchase_orders", "silver_invoices", "silver_payments", "silver_gl_accounts",
             "fact_purchase_order", "fact_invoice", "fact_payment", "dim_vendor", "dim_gl_account")

    def orphans(changed):
        rows = checks.check_foreign_keys(*[(tables | changed)[n] for n in order]).collect()
        assert all(r["child_rows"] > 0 for r in rows)
        return {r["relationship"]: r["orphan_rows"] for r in rows}

    sound = orphans({})
    invoices, gone = tables["silver_invoices"], tables["dim_vendor"].where("vendor_key = 1")
    lost = _first(invoices, "invoice_id", 3)
    found = orphans({"silver_invoices": invoices.withColumn("gl_account_id", F.when(lost, "none").otherwise(F.col("gl_account_id"))),
                     "dim_vendor": tables["dim_vendor"].exceptAll(gone)})
    assert found["invoice_account"] == sound["invoice_account"] + 3
    assert found["fact_vendor_key"] == sum(tables[n].where("vendor_key = 1").count() for n in GOLD_TABLES[3:]) > 0
    assert found["po_vendor"] == sound["po_vendor"]


def test_wrong_version(tables):
    invoices = tables["fact_invoice"]
    moved = invoices.withColumn("vendor_key", F.when(_first(invoices, "invoice_id", 2), F.lit(-1)).otherwise(F.col("vendor_key")))
    # One vendor with invoices starts later than they are dated.
    vendor = invoices.orderBy("vendor_id").first()["vendor_id"]
    late = tables["dim_vendor"].where(F.col("vendor_id") != vendor)
    facts = tables["fact_purchase_order"], moved, tables["fact_payment"]
    found = {r["fact"]: r for r in checks.check_version_binding(*facts, tables["dim_vendor"]).collect()}
    assert found["fact_invoice"]["key_mismatch"] == 2
    assert found["fact_purchase_order"]["key_mismatch"] == 0
    unbound = {r["fact"]: r for r in checks.check_version_binding(*facts, late).collect()}
    assert unbound["fact_invoice"]["no_version"] == invoices.where(F.col("vendor_id") == vendor).count() > 0
    twice = tables["dim_vendor"].unionByName(tables["dim_vendor"].where(F.col("vendor_id") == vendor))
    doubled = {r["fact"]: r for r in checks.check_version_binding(*facts, twice).collect()}
    assert doubled["fact_invoice"]["many_versions"] == unbound["fact_invoice"]["no_version"]


def test_missing_and_repeated_days(tables):
    days, facts = tables["dim_date"], [tables[n] for n in GOLD_TABLES[3:]]
    billed = tables["fact_invoice"].first()["invoice_date"]
    broken = days.where(F.col("full_date") != billed).unionByName(days.where("full_date = '2025-05-05'"))
    row = checks.check_calendar(broken, *facts).first()
    assert (row["gaps"], row["duplicate_days"], row["uncovered_dates"]) == (1, 1, 1)


def test_wrong_day_counts(tables):
    payments = tables["fact_payment"]
    hit = _first(payments, "payment_id", 4)
    wrong = payments.withColumns({"days_to_pay": F.col("days_to_pay") + hit.cast("int"),
                                  "is_late": F.col("is_late") | hit})
    sound, found = (checks.check_stored_measures(p, tables["fact_invoice"]).first() for p in (payments, wrong))
    assert (sound["days_to_pay_mismatch"], found["days_to_pay_mismatch"], found["days_late_mismatch"]) == (0, 4, 0)
    assert found["late_count"] == sound["late_count"] + payments.where(hit & ~F.col("is_late")).count()


def test_lost_and_unconverted_rows(spark, small_dir, tables, rates):
    warehouse = warehouse_for(spark, small_dir)
    bronze, silver = warehouse.bronze("invoices"), tables["silver_invoices"]
    euros = silver.where("currency = 'EUR'")
    hit = _first(euros, "invoice_id", 3)
    plain = silver.withColumn("amount_usd", F.when(hit, F.col("amount")).otherwise(F.col("amount_usd")))
    found = {r["currency"]: r for r in checks.check_fx_conversion(bronze, plain, rates).collect()}
    assert (found["EUR"]["unconverted_rows"], found["USD"]["unconverted_rows"]) == (3, 0)
    assert found["EUR"]["silver_rows"] == euros.count()

    def balanced(gold):
        return checks.reconcile_entity("invoices", bronze, rates, silver, gold, "amount_usd").first()["balanced"]

    gold = tables["fact_invoice"]
    assert balanced(gold)
    assert not balanced(gold.where(~_first(gold, "invoice_id")))
    source = warehouse.raw("invoices")
    changed = checks.diff_tables("invoices", checks.empty_as_null(source), bronze.withColumn(
        "amount", F.when(F.col("_file_row_number") == 7, "0").otherwise(F.col("amount")))).first()
    assert (changed["only_in_source"], changed["only_in_bronze"]) == (1, 1)


def test_findings_follow_the_silver_rows(tables):
    def counts(invoices):
        return {r["finding"]: r["silver_count"] for r in checks.check_findings_preserved(
            invoices, tables["silver_purchase_orders"], tables["silver_payments"]).collect()}

    invoices = tables["silver_invoices"]
    one = invoices.where("status = 'Unpaid' and po_id is null").orderBy("invoice_id").limit(1)
    copy = one.withColumns({"invoice_id": F.lit("copy"), "amount": F.lit("-7777.77").cast("decimal(15,2)")})
    twin = copy.withColumn("invoice_id", F.lit("copy2"))
    before, after = counts(invoices), counts(invoices.unionByName(copy).unionByName(twin))
    assert {k: after[k] - before[k] for k in after} == {
        "duplicate_pairs": 1, "non_po_invoices": 2, "unpaid_invoices": 2, "match_exceptions": 0, "late_payments": 0}


def test_invoice_stream_refuses_missing_amounts(spark, small_dir, scratch, rates):
    raw = spark.read.parquet(f"{small_dir}/invoices.parquet").limit(20).withColumn(
        "amount", F.when(F.monotonically_increasing_id() == 3, "a lot").otherwise(F.col("amount")))
    raw.write.parquet(f"{scratch}/in")
    with pytest.raises(Exception, match="no amount"):
        streams.start_invoice_ingest(streams.read_stream(spark, f"{scratch}/in", "invoices"), rates,
                                     f"{scratch}/out", f"{scratch}/state")
