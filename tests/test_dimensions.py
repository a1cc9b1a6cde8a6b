"""Type 2 vendor dimension: seeding, merging, idempotence, binding."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerline.operators.dimensions import (BackdatedChangeError, bind_version, dim_date,
                                             dim_gl_account, scd2_change_counts, scd2_classify,
                                             scd2_initial, scd2_merge)
from ledgerline.operators.checks import check_scd2
from ledgerline.operators.facts import fact_payment
from ledgerline.plans.scd2_replay import replay_snapshots

SNAP = ("snapshot_no int, vendor_id string, vendor_name string, category string, region string, "
        "payment_terms string, payment_terms_days int, currency string, creation_date date, "
        "last_update_date date, data_quality_flags string, is_dq_flagged boolean")

D = dt.date


def _snap(spark, rows):
    return spark.createDataFrame(rows, SNAP)


def _first(spark):
    return _snap(spark, [
        (1, "V1", "Johnson Ltd", "Raw Materials", "EMEA", "NET30", 30, "USD", D(2022, 5, 24), D(2022, 5, 24), None, False),
        (1, "V2", "Baker Llc", "Logistics", "APAC", "NET45", 45, "EUR", D(2023, 1, 2), D(2023, 1, 2), None, False),
    ])


def _second(spark):
    return _snap(spark, [
        # tracked change on 2025-09-10
        (2, "V1", "Johnson Ltd", "IT Services", "EMEA", "NET45", 45, "USD", D(2022, 5, 24), D(2025, 9, 10), None, False),
        # name and region change only: not a new version
        (2, "V2", "Baker Group", "Logistics", "LATAM", "NET45", 45, "EUR", D(2023, 1, 2), D(2024, 2, 1), None, False),
        # new vendor
        (2, "V3", "Newco", "Consulting", "EMEA", "NET15", 15, "GBP", D(2024, 6, 1), D(2024, 6, 1), None, False),
    ])


def _versions(dim):
    return sorted((r["vendor_id"], r["version_number"], r["effective_start_date"],
                   r["effective_end_date"], r["is_current"], r["category"], r["vendor_name"])
                  for r in dim.collect())


def test_seed_and_merge(spark):
    dim = scd2_initial(_first(spark))
    merged = scd2_merge(dim, _second(spark))
    assert _versions(merged) == [
        ("V1", 1, D(2022, 5, 24), D(2025, 9, 9), False, "Raw Materials", "Johnson Ltd"),
        ("V1", 2, D(2025, 9, 10), D(9999, 12, 31), True, "IT Services", "Johnson Ltd"),
        ("V2", 1, D(2023, 1, 2), D(9999, 12, 31), True, "Logistics", "Baker Llc"),
        ("V3", 1, D(2024, 6, 1), D(9999, 12, 31), True, "Consulting", "Newco"),
    ]
    keys = [r["vendor_key"] for r in merged.collect()]
    assert len(set(keys)) == len(keys)
    old = {r["vendor_id"]: r["vendor_key"] for r in dim.collect()}
    new = {(r["vendor_id"], r["version_number"]): r["vendor_key"] for r in merged.collect()}
    assert new[("V1", 1)] == old["V1"] and new[("V2", 1)] == old["V2"]
    counts = {r["change_type"]: r["rows"] for r in
              scd2_change_counts(scd2_classify(dim, _second(spark))).collect()}
    assert counts == {"NEW": 1, "CHANGED": 1, "UNCHANGED": 1}


def test_merge_is_idempotent(spark):
    once = scd2_merge(scd2_initial(_first(spark)), _second(spark))
    rows_once = sorted(tuple(r) for r in once.collect())
    again = spark.createDataFrame(rows_once, once.schema)
    twice = scd2_merge(again, _second(spark))
    assert sorted(tuple(r) for r in twice.collect()) == rows_once


def test_backdated_change_fails(spark):
    dim = scd2_initial(_first(spark))
    bad = _snap(spark, [(2, "V1", "Johnson Ltd", "IT Services", "EMEA", "NET30", 30, "USD",
                         D(2022, 5, 24), D(2022, 5, 24), None, False)])
    with pytest.raises(BackdatedChangeError):
        scd2_merge(dim, bad)


def test_history_dates_late_changes_to_the_next_day(spark, scratch):
    def row(n, vendor, category, created, updated):
        return (n, vendor, vendor, category, "EMEA", "NET30", 30, "USD", created, updated, None, False)

    snapshots = _snap(spark, [
        row(1, "early", "A", D(2022, 5, 24), D(2022, 5, 24)), row(2, "early", "B", D(2022, 5, 24), D(2020, 1, 1)),
        row(1, "undated", "A", D(2022, 5, 24), None), row(2, "undated", "B", D(2022, 5, 24), None),
        row(1, "open", "A", None, None), row(2, "open", "B", None, None), row(3, "open", "C", None, D(2024, 2, 2))])
    dim = replay_snapshots(snapshots, f"{scratch}/state")
    found = {(r["vendor_id"], r["version_number"]): (r["effective_start_date"], r["effective_end_date"])
             for r in dim.collect()}
    last = D(9999, 12, 31)
    assert found == {
        ("early", 1): (D(2022, 5, 24), D(2022, 5, 24)), ("early", 2): (D(2022, 5, 25), last),
        ("undated", 1): (D(2022, 5, 24), D(2022, 5, 24)), ("undated", 2): (D(2022, 5, 25), last),
        ("open", 1): (None, D(1900, 1, 1)), ("open", 2): (D(1900, 1, 2), D(2024, 2, 1)),
        ("open", 3): (D(2024, 2, 2), last)}
    assert tuple(check_scd2(dim).first())[3:] == (0, 0, 0, 0)
    # A version without a start date holds from 1900 on.
    old = spark.createDataFrame([("open", D(1900, 1, 1)), ("open", D(1950, 1, 1))], "vendor_id string, day date")
    keys = {(r["vendor_id"], r["version_number"]): r["vendor_key"] for r in dim.collect()}
    assert {r["day"]: r["vendor_key"] for r in bind_version(old, dim, "day").collect()} == {
        D(1900, 1, 1): keys["open", 1], D(1950, 1, 1): keys["open", 2]}


def test_binding_on_change_boundary_and_payment_inherits(spark):
    dim = scd2_merge(scd2_initial(_first(spark)), _second(spark))
    keys = {(r["vendor_id"], r["version_number"]): r["vendor_key"] for r in dim.collect()}
    inv = spark.createDataFrame(
        [("I1", "V1", D(2025, 9, 9), D(2025, 10, 9)), ("I2", "V1", D(2025, 9, 10), D(2025, 10, 10)),
         ("I3", "V9", D(2025, 1, 1), D(2025, 2, 1))],
        "invoice_id string, vendor_id string, invoice_date date, due_date date")
    bound = {r["invoice_id"]: r["vendor_key"] for r in bind_version(inv, dim, "invoice_date").collect()}
    assert bound == {"I1": keys[("V1", 1)], "I2": keys[("V1", 2)], "I3": None}
    # A payment after the change keeps the version of its invoice.
    pay = spark.createDataFrame(
        [("P1", "I1", D(2025, 9, 20), Decimal("1.00"), "USD", Decimal("1.00"), "ACH")],
        "payment_id string, invoice_id string, payment_date date, amount_paid decimal(15,2), "
        "currency string, amount_paid_usd decimal(15,2), payment_method string")
    fact_inv = bind_version(inv, dim, "invoice_date")
    row = fact_payment(pay, fact_inv).first()
    assert row["vendor_key"] == keys[("V1", 1)]
    assert (row["days_to_pay"], row["days_late"], row["is_late"]) == (11, 0, False)


def test_dim_date_fiscal_calendar(spark):
    rows = {r["full_date"]: r for r in dim_date(spark, D(2026, 3, 29), D(2026, 4, 5)).collect()}
    assert (rows[D(2026, 3, 31)]["fiscal_year"], rows[D(2026, 3, 31)]["fiscal_period"]) == (2026, 12)
    apr = rows[D(2026, 4, 1)]
    assert (apr["fiscal_year"], apr["fiscal_period"], apr["fiscal_quarter"]) == (2027, 1, 1)
    assert apr["date_key"] == 20260401 and apr["month_year"] == "Apr 2026"
    sunday = rows[D(2026, 4, 5)]
    assert (sunday["day_of_week"], sunday["is_weekend"], sunday["day_name"]) == (0, True, "Sun")
    assert rows[D(2026, 3, 30)]["quarter_name"] == "2026-Q1"


def test_account_keys_follow_id_order(spark):
    accts = spark.createDataFrame(
        [("61011", "b", "CC-1", "D"), ("61000", "a", "CC-1", "D"), ("7", "c", "CC-2", "E")],
        "account_id string, account_name string, cost_center string, department string")
    out = sorted((r["account_key"], r["account_id"]) for r in dim_gl_account(accts).collect())
    assert out == [(1, "61000"), (2, "61011"), (3, "7")]

