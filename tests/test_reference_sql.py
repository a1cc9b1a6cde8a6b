"""Jobs against the reference SQL, run by DuckDB over the same extracts."""

import os
from decimal import Decimal

import duckdb
import pytest

from ledgerline.plans import jobs
from ledgerline.plans.reference_sql import available, reference_sql
from ledgerline.sources.extracts import ALL_EXTRACTS

ORDERED = {"dpo_by_vendor", "ap_aging_buckets", "vendor_spend_concentration",
           "duplicate_invoices", "three_way_match", "vendor_history_invoices",
           "monthly_invoiced_vs_paid", "top_overdue_invoices", "early_payment_discount_missed"}


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    return v


def _duck(folder, sql):
    con = duckdb.connect()
    for t in ALL_EXTRACTS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, small_dir, name):
    cols, expected = _duck(small_dir, reference_sql(name))
    df = getattr(jobs, name)(spark, small_dir)
    assert df.columns == cols
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    assert len(got) == len(expected)
    if name in ORDERED:
        assert got == expected
    else:
        assert sorted(got, key=_key) == sorted(expected, key=_key)


@pytest.mark.skipif(not os.environ.get("LEDGERLINE_WIDE_TESTS"), reason="larger tables on request")
@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql_wider(spark, data_root, name):
    folder = os.path.join(data_root, "sf0.01")
    cols, expected = _duck(folder, reference_sql(name))
    got = [tuple(_norm(v) for v in r) for r in getattr(jobs, name)(spark, folder).collect()]
    assert sorted(got, key=_key) == sorted(expected, key=_key)
