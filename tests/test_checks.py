"""Checks and profiles against direct recounts of the extracts."""

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from ledgerline.operators.checks import sample_rows
from ledgerline.plans import jobs


@pytest.fixture(scope="module")
def raw_tables(small_dir):
    return {t: pq.read_table(os.path.join(small_dir, f"{t}.parquet")).to_pylist()
            for t in ("vendor_snapshots", "purchase_orders", "invoices", "payments", "gl_accounts")}


def test_repeated_keys_and_row_numbers(spark, small_dir, raw_tables):
    got = {(r["table_name"], r["key_value"]): (r["occurrences"], r["first_row"], r["last_row"])
           for r in jobs.check_unique_keys(spark, small_dir).collect()}
    expected = {}
    for table, key in (("purchase_orders", "po_id"), ("invoices", "invoice_id"),
                       ("payments", "payment_id"), ("gl_accounts", "account_id")):
        rows = {}
        for i, r in enumerate(raw_tables[table], start=1):
            rows.setdefault(r[key], []).append(i)
        expected.update({(table, k): (len(v), min(v), max(v)) for k, v in rows.items() if len(v) > 1})
    rows = {}
    for i, r in enumerate(raw_tables["vendor_snapshots"], start=1):
        rows.setdefault((r["snapshot_no"], r["vendor_id"]), []).append(i)
    expected.update({(f"vendor_snapshot_{s}", k): (len(v), min(v), max(v))
                     for (s, k), v in rows.items() if len(v) > 1})
    assert got == expected


def test_text_profile_recount(spark, small_dir, raw_tables):
    got = {(r["table_name"], r["column_name"]): r for r in
           jobs.profile_text_columns(spark, small_dir).collect()}
    values = [r["currency"] for r in raw_tables["invoices"]]
    row = got[("invoices", "currency")]
    assert row["raw_variants"] == len({v for v in values if v is not None})
    assert row["canonical_values"] == len({v.strip().upper() for v in values if v is not None})
    assert row["untrimmed"] == sum(1 for v in values if v is not None and v != v.strip())
    assert row["null_count"] == sum(1 for v in values if v is None)


def test_date_profile_totals(spark, small_dir, raw_tables):
    rows = jobs.profile_date_formats(spark, small_dir).collect()
    n = {t: len(v) for t, v in raw_tables.items()}
    for r in rows:
        total = r["iso_count"] + r["us_count"] + r["mon_count"] + r["unparseable_count"] + r["null_count"]
        assert total == n[r["table_name"]]


def test_sample_is_repeatable_and_whole_rows(spark, small_dir):
    silver = jobs.clean_invoices(spark, small_dir)
    a = sample_rows(silver, "invoice_id", 50, 42).collect()
    b = sample_rows(silver.repartition(7), "invoice_id", 50, 42).collect()
    assert [r["invoice_id"] for r in a] == [r["invoice_id"] for r in b]
    assert len({r["invoice_id"] for r in a}) == 50
    c = sample_rows(silver, "invoice_id", 50, 7).collect()
    assert {r["invoice_id"] for r in a} != {r["invoice_id"] for r in c}
    full = {r["invoice_id"]: r for r in silver.collect()}
    assert all(full[r["invoice_id"]] == r for r in a)
    assert sample_rows(silver, "invoice_id", 10 ** 6, 42).count() == silver.count()


def test_sketches_within_bounds(spark, small_dir):
    silver = jobs.clean_invoices(spark, small_dir).collect()
    exact = Counter()
    vendors = {}
    for r in silver:
        exact[r["gl_account_id"]] += 1
        vendors.setdefault(r["gl_account_id"], set()).add(r["vendor_id"])
    for r in jobs.approx_distinct_vendors_by_account(spark, small_dir).collect():
        assert r["invoice_count"] == exact[r["gl_account_id"]]
        true = len(vendors[r["gl_account_id"]])
        assert abs(r["vendors"] - true) <= 0.05 * true and r["vendors"] >= 1
    pays = jobs.build_fact_payment(spark, small_dir).collect()
    dim = {r["vendor_key"]: r["category"] for r in jobs.scd2_replay_all_snapshots(spark, small_dir).collect()}
    by_cat = {}
    for p in pays:
        by_cat.setdefault(dim[p["vendor_key"]], []).append(p["days_to_pay"])
    for r in jobs.approx_payment_delay_quantiles(spark, small_dir).collect():
        vals = sorted(by_cat[r["category"]])
        n = len(vals)
        assert r["payments"] == n and r["min_days"] == vals[0] and r["max_days"] == vals[-1]
        for q, v in ((0.5, r["p50_days"]), (0.9, r["p90_days"])):
            lo, hi = max(0, int(q * n - 0.01 * n) - 1), min(n - 1, int(q * n + 0.01 * n) + 1)
            assert v in vals[lo:hi + 1]


def test_bronze_lineage(spark, small_dir, raw_tables):
    from ledgerline.plans.warehouse import warehouse_for
    bronze = warehouse_for(spark, small_dir).bronze("payments").collect()
    assert sorted(r["_file_row_number"] for r in bronze) == list(range(1, len(raw_tables["payments"]) + 1))
    assert {r["_source_file"] for r in bronze} == {"payments.parquet"}
    assert len({r["_load_ts"] for r in bronze}) == 1
    by_row = {r["_file_row_number"]: r for r in bronze}
    for i, raw in enumerate(raw_tables["payments"], start=1):
        assert all(by_row[i][k] == (v if v != "" else None) for k, v in raw.items())


def test_overlapping_versions_are_counted_in_pairs(spark):
    from ledgerline.operators.checks import check_scd2
    versions = spark.sql("""
        SELECT v AS vendor_id, n AS version_number, n = last AS is_current,
               date(s) AS effective_start_date, date(e) AS effective_end_date
        FROM VALUES ('A', 1, 3, '2024-01-01', '2024-03-31'), ('A', 2, 3, '2024-02-01', '2024-05-31'),
                    ('A', 3, 3, '2024-03-31', '9999-12-31'), ('B', 1, 2, '2024-01-01', '2024-01-31'),
                    ('B', 2, 2, '2024-02-01', '9999-12-31') AS t(v, n, last, s, e)""")
    found = check_scd2(versions).first()
    assert (found["vendors"], found["overlaps"], found["gaps"], found["bad_current"]) == (2, 3, 2, 0)
