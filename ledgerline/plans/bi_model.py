"""Publish the tables behind the payables dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import reports
from ledgerline.plans.warehouse import GOLD_TABLES, Warehouse, extracts_fingerprint
from ledgerline.sources.releases import current_release, write_together

BI_VIEWS = ("vw_duplicate_invoice_pairs", "vw_three_way_match")
BI_TABLES = GOLD_TABLES + BI_VIEWS


class ExtractsChangedError(RuntimeError):
    """Extracts were replaced while their tables were being published."""


def bi_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """The gold tables and the two dashboard views of one warehouse, by name."""
    gold = {name: warehouse.table(name) for name in GOLD_TABLES}
    return gold | {
        "vw_duplicate_invoice_pairs": reports.duplicate_pairs_view(gold["fact_invoice"], gold["dim_vendor"]),
        "vw_three_way_match": reports.three_way_match_view(
            gold["fact_invoice"], gold["fact_purchase_order"], gold["dim_vendor"])}


def publish_bi_model(warehouse: Warehouse, folder: str) -> DataFrame:
    """Write the eight tables of one state of the extracts to ``folder`` and make
    them readable by name in this session; returns (table_name, row_count).

    They replace the previous publication together, once all are complete.  If an
    extract changed meanwhile, the publication fails and the previous one stays."""
    spark = warehouse.spark

    def still_current() -> None:
        if extracts_fingerprint(spark, warehouse.data_dir) != warehouse.source:
            raise ExtractsChangedError(f"extracts in {warehouse.data_dir} changed; publish again")

    counts = write_together(spark, bi_tables(warehouse), folder, before_publishing=still_current)
    open_bi_model(spark, folder)
    return counts


def open_bi_model(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Register the current publication in ``folder`` as temporary views
    (``prefix`` + table name).  They keep showing it, whole, until this is called
    again."""
    release = current_release(spark, folder)
    if release is None:
        raise FileNotFoundError(f"nothing has been published in {folder}")
    for name in BI_TABLES:
        spark.read.parquet(f"{release}/{name}").createOrReplaceTempView(f"{prefix}{name}")
    return [f"{prefix}{name}" for name in BI_TABLES]
