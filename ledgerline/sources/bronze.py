"""Bronze landing: each extract verbatim as text, with lineage columns.

Values keep their white space, case and repeats; an empty string becomes
NULL, as an empty field of a delimited file would.  Each row gains the
name of its source file, its 1-based row number within that file and the
load time shared by the run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.session import path_exists
from ledgerline.sources.extracts import ALL_EXTRACTS, RAW_SCHEMAS, extract_path
from ledgerline.sources.releases import current_release, write_together

LINEAGE_COLUMNS = ("_source_file", "_file_row_number", "_load_ts")


def _empty_to_null(df: DataFrame) -> list[Column]:
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.when(c != "", c)
        cols.append(c.alias(f.name))
    return cols


def with_lineage(df: DataFrame, load_ts: dt.datetime) -> DataFrame:
    """Add source file, 1-based row number within the file and load time.

    ``df`` must be a direct Parquet scan, whose hidden ``_metadata`` column
    carries the file name and the row's index within the file."""
    return df.select(
        *_empty_to_null(df),
        F.col("_metadata.file_name").alias("_source_file"),
        (F.col("_metadata.row_index") + 1).alias("_file_row_number"),
        F.lit(load_ts).cast("timestamp_ntz").alias("_load_ts"),
    )


def read_landed(spark: SparkSession, data_dir: str, name: str,
                load_ts: dt.datetime) -> DataFrame:
    """Bronze rows of one extract, read with its declared schema."""
    raw = spark.read.schema(RAW_SCHEMAS[name]).parquet(extract_path(data_dir, name))
    return with_lineage(raw, load_ts)


def bronze_business(df: DataFrame) -> DataFrame:
    """Business columns of a bronze table (lineage dropped)."""
    return df.select([c for c in df.columns if not c.startswith("_")])


class ExtractSchemaError(ValueError):
    """An extract's columns do not fit its declared schema."""


def check_extract_schema(spark: SparkSession, data_dir: str, name: str) -> None:
    """Compare the stored columns of an extract with its declaration (a
    metadata read).  Every declared column must be present with the
    declared type; otherwise the load stops before anything is written."""
    stored = {f.name: f.dataType for f in
              spark.read.parquet(extract_path(data_dir, name)).schema.fields}
    bad = [f"{f.name}: {stored.get(f.name)}" for f in RAW_SCHEMAS[name].fields
           if stored.get(f.name) != f.dataType]
    if bad:
        raise ExtractSchemaError(f"{name} does not fit its schema: {', '.join(bad)}")


def bronze_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the newest complete load below ``root``/bronze."""
    release = current_release(spark, f"{root.rstrip('/')}/bronze")
    if release is None:
        raise FileNotFoundError(f"no complete load below {root}")
    return spark.read.parquet(f"{release}/{name}")


def has_bronze(spark: SparkSession, root: str, name: str) -> bool:
    """True if the newest complete load below ``root`` holds this table."""
    release = current_release(spark, f"{root.rstrip('/')}/bronze")
    return release is not None and path_exists(spark, f"{release}/{name}")


def bronze_extract(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A loaded extract as the cleaning jobs read it: its declared columns and
    types, without lineage."""
    table = bronze_table(spark, root, name)
    return table.select(*[F.col(f.name).cast(f.dataType) for f in RAW_SCHEMAS[name].fields])


def write_bronze(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Write all ``tables`` as one load below ``root``/bronze, which replaces the
    previous one when complete; returns (table_name, rows_landed)."""
    return write_together(spark, tables, f"{root.rstrip('/')}/bronze", "rows_landed")


def land_extracts(spark: SparkSession, data_dir: str, root: str, load_ts: dt.datetime,
                  names: tuple[str, ...] = ALL_EXTRACTS) -> DataFrame:
    """Land each extract verbatim as one load; returns (table_name,
    rows_landed).  All schemas are checked first, and a row that fails during
    the load stops it: the previous load then stays as it was."""
    for name in names:
        check_extract_schema(spark, data_dir, name)
    return write_bronze(spark, {n: read_landed(spark, data_dir, n, load_ts) for n in names}, root)
