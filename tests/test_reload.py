"""Jobs after an extract changed, or with a fault in a table they don't read."""

import shutil

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import jobs
from ledgerline.plans.warehouse import refresh_warehouse
from ledgerline.sources.extracts import ALL_EXTRACTS


@pytest.fixture
def folder(small_dir, scratch):
    for name in ALL_EXTRACTS:
        shutil.copyfile(f"{small_dir}/{name}.parquet", f"{scratch}/{name}.parquet")
    return scratch


def _replace(spark, small_dir, folder, name, change):
    """Put a changed copy of an extract in place of the old one."""
    change(spark.read.parquet(f"{small_dir}/{name}.parquet")).toPandas().to_parquet(
        f"{folder}/{name}.parquet", index=False)


def test_changed_extract_is_read_again(spark, small_dir, folder):
    before = jobs.clean_invoices(spark, folder).count()
    _replace(spark, small_dir, folder, "invoices", lambda df: df.limit(100))
    after = jobs.clean_invoices(spark, folder).count()
    assert before > 100 >= after


def test_changed_snapshot_replays_the_history(spark, small_dir, folder, scratch):
    root = f"{scratch}/warehouse"
    refresh_warehouse(spark, folder, root=root)
    _replace(spark, small_dir, folder, "vendor_snapshots",
             lambda df: df.withColumn("category", F.lit("Logistics")))
    vendors = refresh_warehouse(spark, folder, root=root).table("dim_vendor")
    assert {r[0] for r in vendors.select("category").distinct().collect()} == {"Logistics"}


def test_bad_payment_leaves_invoices_usable(spark, small_dir, folder):
    _replace(spark, small_dir, folder, "payments", lambda df: df.withColumn("payment_date", F.lit("never")))
    assert jobs.clean_invoices(spark, folder).count() > 0
    assert jobs.scd2_replay_all_snapshots(spark, folder).count() > 0
    with pytest.raises(Exception):
        jobs.clean_payments(spark, folder).count()
