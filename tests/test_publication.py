"""Publishing the dashboard's tables as a whole."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.checks import audit_imputation, count_columns
from ledgerline.plans import bi_model, jobs
from ledgerline.plans.warehouse import warehouse_for
from ledgerline.sources.extracts import ALL_EXTRACTS


def test_publication_is_complete_and_readable_by_name(spark, small_dir, scratch):
    counts = {r["table_name"]: r["row_count"] for r in jobs.publish_bi_model(spark, small_dir, scratch).collect()}
    assert set(counts) == set(bi_model.BI_TABLES)
    assert all(spark.table(name).count() == n for name, n in counts.items())
    assert counts["vw_duplicate_invoice_pairs"] == jobs.duplicate_pairs_view(spark, small_dir).count()
    for name in ("fact_invoice", "fact_payment", "fact_purchase_order"):
        unknown = spark.sql(f"SELECT * FROM {name} LEFT ANTI JOIN dim_vendor USING (vendor_key)")
        assert unknown.count() == 0


def test_stopped_publication_leaves_the_previous_one(spark, small_dir, scratch, monkeypatch):
    extracts, folder = f"{scratch}/extracts", f"{scratch}/published"
    os.makedirs(extracts)
    # Only the contents: the given tables may be read-only, and two copies are replaced below.
    for name in os.listdir(small_dir):
        if name[:-8] in ALL_EXTRACTS:
            shutil.copyfile(f"{small_dir}/{name}", f"{extracts}/{name}")
    jobs.publish_bi_model(spark, extracts, folder)
    before = spark.table("fact_invoice").count()

    fewer = spark.read.parquet(f"{small_dir}/invoices.parquet").limit(50).toPandas()
    gone = spark.read.parquet(f"{small_dir}/payments.parquet").limit(0).toPandas()
    held = warehouse_for(spark, extracts)
    for name, rows in (("invoices", fewer), ("payments", gone)):
        rows.astype("string").to_parquet(f"{extracts}/{name}.parquet", index=False)
    # Tables of the old extracts must not be published as if they were new.
    with pytest.raises(bi_model.ExtractsChangedError):
        bi_model.publish_bi_model(held, folder)
    tables = bi_model.bi_tables

    def broken(warehouse):
        bad = spark.range(1).select(F.raise_error(F.lit("stopped")).alias("x"))
        return tables(warehouse) | {"vw_three_way_match": bad}

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(bi_model, "bi_tables", broken)
        jobs.publish_bi_model(spark, extracts, folder)
    bi_model.open_bi_model(spark, folder)
    assert spark.table("fact_invoice").count() == before

    jobs.publish_bi_model(spark, extracts, folder)
    assert spark.table("fact_invoice").count() <= 50
    assert spark.table("fact_payment").count() == 0


def test_audit_reads_the_stored_rows(spark, small_dir):
    warehouse = warehouse_for(spark, small_dir)
    bronze, silver = warehouse.bronze("vendor_snapshots"), warehouse.table("silver_vendors")
    assert all(r["imputed_without_flag"] == 0 and r["imputed_terms"] > 0 for r in audit_imputation(bronze, silver).collect())
    # One flag taken away from the stored table.
    flagged = silver.where("data_quality_flags = 'MISSING_REGION' and snapshot_no = 2").first()["vendor_id"]
    hit = (F.col("vendor_id") == flagged) & (F.col("snapshot_no") == 2)
    changed = silver.withColumn("data_quality_flags", F.when(~hit, F.col("data_quality_flags")))
    found = {r["snapshot_no"]: r["imputed_without_flag"] for r in audit_imputation(bronze, changed).collect()}
    assert found == {1: 0, 2: 1, 3: 0}


def test_columns_are_counted_exactly(spark):
    df = spark.createDataFrame([("a", None, 1), ("a", "", 2), ("A ", "é😀", 3)], "x string, y string, _z int")
    found = count_columns({"t": df, "none": df.limit(0)}).collect()
    assert sorted(map(tuple, found)) == [
        ("none", "x", 0, 0, 0, 0), ("none", "y", 0, 0, 0, 0), ("t", "x", 3, 0, 2, 4), ("t", "y", 3, 1, 2, 2)]
