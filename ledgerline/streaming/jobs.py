"""Streaming ingest, running totals, duplicate alerts and payment facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.money import TOTAL
from ledgerline.operators.cleaning import (INVOICE_RAW_COLUMNS, PAYMENT_RAW_COLUMNS,
                                           standardise_invoices, standardise_payments)
from ledgerline.operators.contracts import CONTRACTS, refuse_missing
from ledgerline.operators.facts import FACT_PAYMENT_COLUMNS, fact_payment
from ledgerline.operators.matching import duplicate_pairs_with_new
from ledgerline.session import path_exists
from ledgerline.sources.extracts import RAW_SCHEMAS

BATCH = "_batch"


def read_stream(spark: SparkSession, path: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of one extract's rows with its declared schema.
    ``path`` is a folder of Parquet files or a glob."""
    _disk_backed_state(spark)
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _distinct_rows(stream: DataFrame, cols: list[str]) -> DataFrame:
    # Streaming de-duplication on every raw column, kept in the state store.
    return stream.select(*cols).dropDuplicates(cols)


MONTH = "_month"


def _earlier_batches(spark: SparkSession, path: str, batch_id: int,
                     schema: T.StructType) -> DataFrame | None:
    """Rows of earlier batches; the schema is given, as batches without rows
    leave no file to take it from."""
    if not path_exists(spark, path):
        return None
    return (spark.read.schema(T.StructType(schema.fields).add(BATCH, "long")).parquet(path)
                 .filter(F.col(BATCH) < batch_id))


def _write_batch(df: DataFrame, path: str, batch_id: int,
                 extra_partitions: tuple[str, ...] = ()) -> None:
    """Write one batch's rows as partition ``_batch=batch_id``, replacing
    only that partition (so a re-run batch replaces its own output)."""
    (df.withColumn(BATCH, F.lit(batch_id).cast("long")).write
       .mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(BATCH, *extra_partitions).parquet(path, compression="zstd"))


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def _disk_backed_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session names a provider:
    the de-duplication state holds every distinct row, which should live on
    local disk rather than in executor memory.  (A checkpoint keeps the
    provider it was started with.)"""
    current = spark.conf.get(STATE_PROVIDER, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_PROVIDER, ROCKSDB)


def _run(query_builder, available_now: bool = True):
    writer = query_builder
    q = writer.trigger(availableNow=True).start() if available_now else writer.start()
    q.awaitTermination()
    return q


# ------------------------------------------------------------ ingest

def start_invoice_ingest(stream: DataFrame, rates: DataFrame, silver_path: str,
                         checkpoint: str, available_now: bool = True):
    """Append cleaned, de-duplicated invoices to the silver table at
    ``silver_path`` (a file sink with its own commit log).  An invoice without a
    required value stops the stream; its batch is not written."""
    cleaned = refuse_missing(standardise_invoices(_distinct_rows(stream, INVOICE_RAW_COLUMNS), rates),
                             CONTRACTS["silver_invoices"])
    w = (cleaned.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint).option("path", silver_path))
    return _run(w, available_now)


# ------------------------------------------------------------ running totals

def start_outstanding_by_vendor(stream: DataFrame, rates: DataFrame, result_path: str,
                                checkpoint: str, available_now: bool = True):
    """Per-vendor invoiced and unpaid totals, updated per batch.  The
    aggregation state lives in the state store; each batch writes the
    complete current totals, so the result table always holds one row per
    vendor and a restart resumes from the checkpointed state."""
    cleaned = standardise_invoices(_distinct_rows(stream, INVOICE_RAW_COLUMNS), rates)
    unpaid = F.col("status") == "Unpaid"
    totals = cleaned.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("invoice_count"),
        F.sum("amount_usd").alias("invoiced_usd"),
        F.count_if(unpaid).alias("unpaid_count"),
        F.sum(F.when(unpaid, F.col("amount_usd")).otherwise(F.lit(0))).alias("unpaid_usd"))

    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch.select("vendor_id", F.col("invoice_count").cast("long"),
                           F.col("invoiced_usd").cast(TOTAL),
                           F.col("unpaid_count").cast("long"),
                           F.col("unpaid_usd").cast(TOTAL))
        out.write.mode("overwrite").parquet(f"{result_path}/{BATCH}={batch_id}")

    w = (totals.writeStream.outputMode("complete").foreachBatch(write)
         .option("checkpointLocation", checkpoint))
    return _run(w, available_now)


def latest_totals(spark: SparkSession, result_path: str) -> DataFrame:
    """The totals written by the most recent batch."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(result_path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    batches = [int(st.getPath().getName().split("=", 1)[1]) for st in fs.listStatus(jvm_path)
               if st.getPath().getName().startswith(f"{BATCH}=")]
    return spark.read.parquet(f"{result_path}/{BATCH}={max(batches)}")


# ------------------------------------------------------------ duplicate alerts

ALERT_SCHEMA = ("invoice_1 string, invoice_2 string, vendor_id string, amount decimal(15,2), "
                "invoice_1_date date, invoice_2_date date, days_apart int")
ALERT_COLUMNS = [field.split()[0] for field in ALERT_SCHEMA.split(", ")]


def start_duplicate_alerts(stream: DataFrame, rates: DataFrame, store_path: str,
                           alerts_path: str, checkpoint: str, days: int = 3,
                           available_now: bool = True):
    """Raise each duplicate pair once, in the batch where its later
    invoice arrives.  Only the batch's new invoices probe: they are
    band-joined against themselves and the invoices of earlier batches
    (kept in ``store_path``), so pairs among earlier invoices are never
    formed again.  Alerts and newly stored invoices are written under the
    batch's own partition, so a re-run batch rewrites the same rows."""
    cleaned = standardise_invoices(_distinct_rows(stream, INVOICE_RAW_COLUMNS), rates)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.select("invoice_id", "vendor_id", "amount", "invoice_date") \
                   .withColumn(MONTH, F.trunc("invoice_date", "month")).persist()
        try:
            old = _earlier_batches(spark, store_path, batch_id, new.schema)
            if old is not None:
                # A partner is at most ``days`` away, so only the stored
                # months around the new invoices' dates are read (partition
                # pruning on the store's month folders).  The month list is
                # bounded by the calendar.
                edges = [F.trunc(F.date_add("invoice_date", k), "month") for k in (-days, 0, days)]
                months = [r[0] for r in new.select(F.explode(F.array(*edges)).alias("m"))
                          .filter(F.col("m").isNotNull()).distinct().collect()]
                old = old.filter(F.col(MONTH).isin(months))
            alerts = duplicate_pairs_with_new(new, old, days).select(ALERT_COLUMNS)
            _write_batch(alerts, alerts_path, batch_id)
            _write_batch(new, store_path, batch_id, (MONTH,))
        finally:
            new.unpersist()

    w = cleaned.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _run(w, available_now)


# ------------------------------------------------------------ payment facts

class MissingInvoiceError(ValueError):
    """A streamed payment refers to an invoice absent from the invoice fact."""


def start_payment_facts(stream: DataFrame, rates: DataFrame, fact_inv: DataFrame,
                        fact_path: str, checkpoint: str, available_now: bool = True):
    """Append payment facts per batch against the static invoice fact.  A
    batch with a payment whose invoice is missing fails before writing, so
    the batch is not committed and is retried on restart."""
    cleaned = standardise_payments(_distinct_rows(stream, PAYMENT_RAW_COLUMNS), rates)

    def write(batch: DataFrame, batch_id: int) -> None:
        facts = fact_payment(batch, fact_inv).persist()
        try:
            missing = facts.filter(F.col("vendor_key").isNull()).limit(1).count()
            if missing:
                raise MissingInvoiceError(f"batch {batch_id} has payments without an invoice")
            _write_batch(facts.select(FACT_PAYMENT_COLUMNS), fact_path, batch_id)
        finally:
            facts.unpersist()

    w = cleaned.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _run(w, available_now)


def read_batches(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """All rows of ``schema`` written by a foreachBatch writer, none if no
    batch had any."""
    return spark.read.schema(schema).parquet(path)
