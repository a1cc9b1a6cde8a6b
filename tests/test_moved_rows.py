"""Checks and cleaning give exact results without moving whole tables."""

import datetime as dt

import pytest

from ledgerline.operators.checks import diff_tables, rows_checksum
from ledgerline.operators.cleaning import dedup_exact
from ledgerline.operators.matching import duplicate_pairs
from ledgerline.operators.payables import purchase_paths
from ledgerline.operators.reports import payment_split_audit


@pytest.fixture
def no_broadcast(spark):
    """Tables count as large unless a job proves that they are small."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_only_rows_with_repeats_are_compared_in_full(spark, no_broadcast):
    rows = [("a", None), (None, "a"), ("a", "b"), ("a", "b"), ("a ", "b"), (None, None), (None, None), ("c", "d")]
    df = dedup_exact(spark.createDataFrame(rows, "x string, y string"))
    assert sorted(map(str, map(tuple, df.collect()))) == sorted(map(str, set(rows)))
    assert "LeftAnti" in _plan(df) and "SortMergeJoin" not in _plan(df)


def test_tables_are_compared_without_a_join(spark, no_broadcast):
    source = spark.createDataFrame([("a", "bc"), ("a", "bc"), (None, ""), ("x", None), ("1:", "2")], "x string, y string")
    landed = spark.createDataFrame([("ab", "c"), ("a", "bc"), ("", None), ("x", None), ("1:", "2")], "x string, y string")
    df = diff_tables("t", source, landed)
    assert [tuple(r) for r in df.collect()] == [("t", 5, 5, 2, 2)]
    assert "Join" not in _plan(df)


def test_split_payments_find_their_invoices_without_a_shuffle(spark, no_broadcast):
    invoices = spark.sql("select * from values ('i1', 'v', 10.00bd, 'USD'), ('i2', 'v', 5.00bd, 'USD') "
                         "as t(invoice_id, vendor_id, amount, currency)")
    payments = spark.sql("select * from values ('i1', 4.00bd, date'2024-01-02'), ('i1', 5.00bd, date'2024-01-05'), "
                         "('i2', 5.00bd, date'2024-01-03') as t(invoice_id, amount_paid, payment_date)")
    df = payment_split_audit(invoices, payments)
    assert [(r["invoice_id"], r["payments"], float(r["unpaid_gap"])) for r in df.collect()] == [("i1", 2, 1.0)]
    assert "SortMergeJoin" not in _plan(df)


def test_checksum_of_rows_needs_no_shuffle(spark):
    rows = [("a", "bc"), ("a", "bc"), (None, ""), ("x", None)]

    def checksum(rows):
        return rows_checksum(spark.createDataFrame(rows, "x string, y string"))

    expected = checksum(rows).first()
    assert checksum(rows[::-1]).first() == expected
    for other in (rows[1:], rows[1:] + rows[3:], [("ab", "c"), *rows[1:]], [*rows[:2], ("", None), rows[3]], [*rows[:3], (None, "x")]):
        assert checksum(other).first() != expected
    assert "hashpartitioning" not in _plan(checksum(rows))


def test_steps_of_a_case_are_collected_where_they_all_are(spark, no_broadcast):
    def day(n):
        return dt.date(1970, 1, 1) + dt.timedelta(n)

    orders = spark.createDataFrame([("P", day(-2), day(1))], "po_id string, po_date date, goods_receipt_date date")
    invoices = spark.createDataFrame([("a", "P", day(1), 1005), ("b", "P", day(1), -301), ("c", "Q", day(0), 700)],
                                     "invoice_id string, po_id string, invoice_date date, cents int").selectExpr(
        "*", "cast(cents / 100 as decimal(15,2)) as amount_usd")
    payments = spark.createDataFrame([("a", day(-9)), ("c", day(3)), ("c", day(3))], "invoice_id string, payment_date date")
    df = purchase_paths(orders, invoices, payments)
    assert {(r["path"], r["cases"], str(r["invoiced_usd"]), str(r["avg_days"]), r["max_days"]) for r in df.collect()} == {
        ("Paid > Ordered > Received > Invoiced > Invoiced", 1, "7.04", "10.0", 10), ("Invoiced > Paid > Paid", 1, "7.00", "3.0", 3)}
    lines = _plan(purchase_paths(orders, invoices, payments)).splitlines()
    above = [lines[i - 1] for i, line in enumerate(lines) if "partial_collect_list" in line]
    assert above and not any("Exchange" in line for line in above)


def test_only_invoices_with_a_shared_amount_are_paired(spark, no_broadcast):
    invoices = spark.sql(
        "select * from values ('a', 'v', 10.00bd, date'2024-01-02'), ('b', 'v', 10.00bd, date'2024-01-05'), "
        "('c', 'v', 10.00bd, date'2024-01-09'), ('d', 'w', 10.00bd, date'2024-01-05'), (null, null, null, date'2024-01-05'), "
        "(null, null, null, date'2024-01-05') as t(invoice_id, vendor_id, amount, invoice_date)")
    df = duplicate_pairs(invoices)
    assert [(r["a_invoice_id"], r["b_invoice_id"], r["days_apart"]) for r in df.collect()] == [("a", "b", 3)]
    # Both sides of the pairing are cut down before they are moved.
    assert _plan(duplicate_pairs(invoices)).count("LeftSemi") >= 2
