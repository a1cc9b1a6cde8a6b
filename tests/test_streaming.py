"""Streaming jobs against their batch equivalents, across batches and a
restart from the checkpoint."""

import os

import pyarrow.parquet as pq
import pytest

from ledgerline.operators.contracts import CONTRACTS
from ledgerline.operators.cleaning import clean_invoices
from ledgerline.operators.matching import duplicate_pairs
from ledgerline.sources.extracts import read_extract
from ledgerline.streaming import jobs as st


def _split(small_dir, scratch, table, parts, first=None):
    """Cut one extract into ``parts`` files plus one that repeats its first
    rows, so exact repeats arrive in a later batch.  With ``first`` only
    that many files are written now; the rest come from ``arrive()``."""
    t = pq.read_table(os.path.join(small_dir, f"{table}.parquet"))
    folder = os.path.join(scratch, f"{table}_stream")
    os.makedirs(folder)
    step = t.num_rows // parts + 1
    pieces = [t.slice(i * step, step) for i in range(parts)] + [t.slice(0, 25)]

    def write(i):
        pq.write_table(pieces[i], os.path.join(folder, f"part-{i:03d}.parquet"))
    now = len(pieces) if first is None else first
    for i in range(now):
        write(i)

    def arrive():
        for i in range(now, len(pieces)):
            write(i)
    return (folder, arrive) if first is not None else folder


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(cols).collect())


@pytest.fixture
def rates(spark, small_dir):
    return read_extract(spark, small_dir, "fx_rates")


def test_ingest_survives_restart(spark, small_dir, scratch, rates):
    # The first run sees two files and stops; more files arrive and the
    # restart from the same checkpoint must take only those, once each.
    folder, arrive = _split(small_dir, scratch, "invoices", 4, first=2)
    ck, out = f"{scratch}/ck", f"{scratch}/silver"
    st.start_invoice_ingest(st.read_stream(spark, folder, "invoices", 1), rates, out, ck)
    arrive()
    st.start_invoice_ingest(st.read_stream(spark, folder, "invoices", 1), rates, out, ck)
    expected = clean_invoices(read_extract(spark, small_dir, "invoices"), rates)
    got = spark.read.parquet(out)
    assert _rows(got, expected.columns) == _rows(expected, expected.columns)


def test_duplicate_alerts_equal_batch_pairs(spark, small_dir, scratch, rates):
    folder = _split(small_dir, scratch, "invoices", 5)
    stream = st.read_stream(spark, folder, "invoices", 1)
    st.start_duplicate_alerts(stream, rates, f"{scratch}/store", f"{scratch}/alerts", f"{scratch}/ck")
    alerts = st.read_batches(spark, f"{scratch}/alerts", st.ALERT_SCHEMA)
    batch = duplicate_pairs(clean_invoices(read_extract(spark, small_dir, "invoices"), rates))
    expected = sorted((r["a_invoice_id"], r["b_invoice_id"]) for r in batch.collect())
    got = [(r["invoice_1"], r["invoice_2"]) for r in alerts.collect()]
    assert sorted(got) == expected and len(got) == len(set(got))


def test_no_duplicates_give_no_alerts(spark, small_dir, scratch, rates):
    one = spark.read.parquet(f"{small_dir}/invoices.parquet").limit(1)
    one.write.parquet(f"{scratch}/in")
    stream = st.read_stream(spark, f"{scratch}/in", "invoices")
    st.start_duplicate_alerts(stream, rates, f"{scratch}/store", f"{scratch}/alerts", f"{scratch}/ck")
    assert st.read_batches(spark, f"{scratch}/alerts", st.ALERT_SCHEMA).count() == 0


def test_outstanding_totals_after_restart(spark, small_dir, scratch, rates):
    folder, arrive = _split(small_dir, scratch, "invoices", 3, first=1)
    ck, out = f"{scratch}/ck", f"{scratch}/totals"
    st.start_outstanding_by_vendor(st.read_stream(spark, folder, "invoices", 1), rates, out, ck)
    arrive()
    st.start_outstanding_by_vendor(st.read_stream(spark, folder, "invoices", 1), rates, out, ck)
    silver = clean_invoices(read_extract(spark, small_dir, "invoices"), rates)
    expected = {}
    for r in silver.collect():
        e = expected.setdefault(r["vendor_id"], [0, 0, 0, 0])
        e[0] += 1
        e[1] += r["amount_usd"]
        if r["status"] == "Unpaid":
            e[2] += 1
            e[3] += r["amount_usd"]
    got = {r["vendor_id"]: [r["invoice_count"], r["invoiced_usd"], r["unpaid_count"], r["unpaid_usd"]]
           for r in st.latest_totals(spark, out).collect()}
    assert got == expected


def test_payment_facts_stream(spark, small_dir, scratch, rates):
    from ledgerline.plans.warehouse import warehouse_for
    wh = warehouse_for(spark, small_dir)
    folder, arrive = _split(small_dir, scratch, "payments", 3, first=2)
    ck, out = f"{scratch}/ck", f"{scratch}/fact"
    fact_inv = wh.table("fact_invoice")
    st.start_payment_facts(st.read_stream(spark, folder, "payments", 1), rates, fact_inv, out, ck)
    arrive()
    st.start_payment_facts(st.read_stream(spark, folder, "payments", 1), rates, fact_inv, out, ck)
    expected = wh.table("fact_payment")
    assert _rows(st.read_batches(spark, out, CONTRACTS["fact_payment"].schema), expected.columns) == _rows(expected, expected.columns)
