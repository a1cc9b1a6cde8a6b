"""Growing the gold tables load by load; all documents are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.contracts import CONTRACTS, ContractViolation
from ledgerline.plans.growing import (FACTS, GrowingTables, UnsettledDocumentsError, _not_stored,
                                       _rebound_payments, apply_load)

D = dt.date


def _vendors(spark, number, *rows):
    return spark.createDataFrame(
        [(number, v, v, category, "EMEA", "NET30", 30, "USD", created, updated, None, False)
         for v, category, created, updated in rows], CONTRACTS["silver_vendors"].schema)


def _documents(spark, invoices=(), payments=(), orders=()):
    one = Decimal("1.00")
    return {
        "fact_invoice": spark.createDataFrame(
            [(i, v, None, a, day, day, one, "USD", one, "Paid", None, False) for i, v, day, a in invoices],
            CONTRACTS["silver_invoices"].schema),
        "fact_payment": spark.createDataFrame(
            [(p, i, day, one, "USD", one, "ACH", None, False) for p, i, day in payments],
            CONTRACTS["silver_payments"].schema),
        "fact_purchase_order": spark.createDataFrame(
            [(o, v, day, one, "USD", one, None, "Open", None, False) for o, v, day in orders],
            CONTRACTS["silver_purchase_orders"].schema)}


def _accounts(spark, *ids):
    return spark.createDataFrame([(i, i, "CC", "D") for i in ids], CONTRACTS["silver_gl_accounts"].schema)


def _versions(tables, fact="fact_invoice"):
    keys = tables.table("dim_vendor").select("vendor_key", "version_number")
    key = FACTS[fact].key
    return {r[key]: r["version_number"] for r in tables.table(fact).join(keys, "vendor_key").collect()}


def _contents(tables):
    return {n: sorted(map(tuple, tables.table(n).collect()), key=str)
            for n in (*FACTS, "dim_vendor", "dim_gl_account", "dim_date")}


def test_late_vendor_changes_move_stored_facts(spark, scratch):
    first = (_documents(spark, [("i1", "V", D(2024, 1, 5), "7"), ("i2", "V", D(2024, 6, 5), "7"),
                                ("i3", "W", D(2024, 6, 6), "9"), ("i4", "V", D(2024, 3, 1), "7")],
                        [("p1", "i2", D(2024, 8, 1)), ("p2", "i5", D(2024, 8, 2))], [("o1", "V", D(2024, 7, 1))]),
             _accounts(spark, "7"), _vendors(spark, 1, ("V", "A", D(2020, 1, 1), D(2020, 1, 1))))
    one = apply_load(spark, scratch, *first)
    assert _versions(one) == {"i1": 1, "i2": 1, "i4": 1}
    assert [r["invoice_id"] for r in one.waiting("fact_invoice").collect()] == ["i3"]
    assert [r["payment_id"] for r in one.waiting("fact_payment").collect()] == ["p2"]
    with pytest.raises(UnsettledDocumentsError):
        one.require_settled()

    # The change of June arrives after the invoice it affects, as do vendor W,
    # its account and the invoice of a payment.
    second = (_documents(spark, [("i5", "W", D(2025, 2, 1), "7")]), _accounts(spark, "7", "5", "9"),
              _vendors(spark, 2, ("V", "B", D(2020, 1, 1), D(2024, 6, 1)), ("W", "A", D(2024, 6, 6), D(2024, 6, 6))))
    two = apply_load(spark, scratch, *second)
    assert _versions(two) == {"i1": 1, "i2": 2, "i3": 1, "i4": 1, "i5": 1}
    assert _versions(two, "fact_payment") == {"p1": 2, "p2": 1}
    assert _versions(two, "fact_purchase_order") == {"o1": 2}
    two.require_settled()
    accounts = {r["account_id"]: r["account_key"] for r in two.table("dim_gl_account").collect()}
    assert accounts == {"7": 1, "5": 2, "9": 3}
    assert {r["invoice_id"]: r["account_key"] for r in two.table("fact_invoice").collect()}["i3"] == 3
    # Months without a moved fact stay where the first load put them.
    kept = {p["part_month"] for p in two.parts if p["path"].startswith(one.release)}
    assert kept == {D(2024, 1, 1), D(2024, 3, 1)}
    assert _versions(one) == {"i1": 1, "i2": 1, "i4": 1}

    # Repeating any load changes nothing, and neither does one that fails.
    expected = _contents(two)
    assert _contents(apply_load(spark, scratch, *second)) == expected
    assert _contents(apply_load(spark, scratch, *first[:2])) == expected
    bad = {"fact_invoice": second[0]["fact_invoice"].withColumns(
        {"invoice_id": F.lit("i6"), "amount": F.lit(None).cast("decimal(15,2)")})}
    with pytest.raises(ContractViolation):
        apply_load(spark, scratch, bad, second[1])
    assert _contents(GrowingTables(spark, scratch)) == expected


def test_new_documents_are_found_without_moving_whole_rows(spark):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        rows = spark.createDataFrame([("a", "1"), ("b", "2"), ("b", "1"), ("c", "3"), ("d", "4"), ("d", "4")], "id string, x string")
        new = _not_stored(rows, spark.createDataFrame([("c",), ("d",), ("e",)], "id string"), "id")
        assert sorted(map(tuple, new.collect())) == [("a", "1"), ("b", "1")]
        # Rows whose key stands once stay where they were read.
        once = _not_stored(rows.limit(2), spark.createDataFrame([], "id string"), "id")
        assert sorted(map(tuple, once.collect())) == [("a", "1"), ("b", "2")]
        assert "BroadcastHashJoin" in once._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(name, before)


def test_vendor_change_moves_payments_without_their_invoices(spark, scratch):
    vendors = spark.createDataFrame(
        [(5, "V", D(2020, 1, 1), D(2024, 5, 31)), (8, "V", D(2024, 6, 1), D(9999, 12, 31))],
        "vendor_key bigint, vendor_id string, effective_start_date date, effective_end_date date")
    one = Decimal("1.00")
    stored = spark.createDataFrame(
        [(p, "i", 5, "V", 20240701, D(2024, 7, 1), one, "USD", one, "ACH", days, 0, False)
         for p, days in (("early", 31), ("late", 30))], CONTRACTS["fact_payment"].schema)
    # Their invoices are dated 31 May and 1 June.
    assert {r["payment_id"]: r["vendor_key"] for r in _rebound_payments(stored, vendors).collect()} == {"early": 5, "late": 8}
