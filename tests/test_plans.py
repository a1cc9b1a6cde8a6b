"""Refresh idempotence, SCD2 replay restart and ordered exports."""

import csv
import glob
import os

from ledgerline.plans import jobs
from ledgerline.plans.scd2_replay import replay_snapshots
from ledgerline.plans.warehouse import GOLD_TABLES, refresh_warehouse


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_refresh_twice_changes_nothing(spark, small_dir, scratch):
    root = f"{scratch}/wh"
    first = refresh_warehouse(spark, small_dir, root=root)
    before = {t: _rows(first.table(t)) for t in GOLD_TABLES}
    second = refresh_warehouse(spark, small_dir, root=root)
    assert {t: _rows(second.table(t)) for t in GOLD_TABLES} == before


def test_replay_resumes_after_a_stop(spark, small_dir, scratch):
    silver = jobs.clean_vendor_snapshots(spark, small_dir)
    full = _rows(replay_snapshots(silver, f"{scratch}/a"))
    # A run that stopped after the first snapshot resumes from its state.
    replay_snapshots(silver, f"{scratch}/b", numbers=[1])
    resumed = replay_snapshots(silver, f"{scratch}/b")
    assert _rows(resumed) == full


def test_layers_as_sql_views(spark, small_dir):
    from ledgerline.plans.warehouse import warehouse_for
    views = warehouse_for(spark, small_dir).register_views(prefix="ll_")
    assert "ll_fact_invoice" in views
    by_sql = spark.sql("SELECT v.category, sum(f.amount_usd) AS usd FROM ll_fact_invoice f "
                       "JOIN ll_dim_vendor v USING (vendor_key) GROUP BY v.category").collect()
    by_job = jobs.spend_by_category_at_invoice(spark, small_dir).collect()
    assert {r["category"]: r["usd"] for r in by_sql} == {r["category"]: r["total_invoiced"] for r in by_job}


def test_side_outputs_are_views(spark, small_dir):
    changes = jobs.vendor_snapshot_changes(spark, small_dir)
    counts = {(r["snapshot_no"], r["change_type"]): r["vendors"]
              for r in spark.table("vendor_snapshot_change_counts").collect()}
    assert sum(counts.values()) == changes.count()
    jobs.audit_imputation(spark, small_dir)
    flagged = spark.table("flagged_vendor_rows")
    assert flagged.count() == jobs.clean_vendor_snapshots(spark, small_dir).filter("is_dq_flagged").count()
    jobs.scd2_merge_vendor_snapshot(spark, small_dir)
    merge = {r["change_type"]: r["rows"] for r in spark.table("scd2_merge_change_counts").collect()}
    assert set(merge) == {"NEW", "CHANGED", "UNCHANGED"}


def test_landing_stops_on_a_misfit_extract(spark, small_dir, scratch):
    import pyarrow as pa
    import pyarrow.parquet as pq
    import pytest
    from ledgerline.plans.warehouse import Warehouse
    from ledgerline.sources.bronze import ExtractSchemaError
    from ledgerline.sources.extracts import ALL_EXTRACTS
    folder = f"{scratch}/extracts"
    os.makedirs(folder)
    for name in ALL_EXTRACTS:
        table = pq.read_table(f"{small_dir}/{name}.parquet")
        if name == "invoices":
            # A made-up misfit: amounts stored as numbers instead of text.
            amounts = pa.array([1.5] * table.num_rows, pa.float64())
            table = table.set_column(table.schema.get_field_index("amount"), "amount", amounts)
        pq.write_table(table, f"{folder}/{name}.parquet")
    wh = Warehouse(spark, folder, root=f"{scratch}/wh")
    with pytest.raises(ExtractSchemaError):
        wh.land()
    assert not os.path.exists(f"{scratch}/wh/bronze")


def test_failed_landing_keeps_the_previous_load(spark, small_dir, scratch):
    import pytest
    from pyspark.sql import functions as F
    from ledgerline.sources.bronze import bronze_table, write_bronze
    good = spark.createDataFrame([("A1",)], "account_id string")
    write_bronze(spark, {"gl_accounts": good, "invoices": good}, scratch)
    # Made-up fault: the second row of one table can't be read.
    bad = spark.range(2).select(F.when(F.col("id") == 1, F.raise_error(F.lit("broken"))).alias("account_id"))
    with pytest.raises(Exception, match="broken"):
        write_bronze(spark, {"gl_accounts": good.union(good), "invoices": bad}, scratch)
    assert bronze_table(spark, scratch, "gl_accounts").count() == 1
    assert len(os.listdir(f"{scratch}/bronze")) == 1
