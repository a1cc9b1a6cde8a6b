"""Declared columns, types and required values of every silver and gold
table, the check that compares a DataFrame with them, and the gated write
that refuses a table failing any check."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.sources.releases import current_release, discard, new_release, publish


# Required columns follow one rule: every id column except po_id, every
# date except goods_receipt_date and the vendor dates, every amount, the
# currency, status and method labels, is_dq_flagged, and on facts the
# vendor key; dimension surrogate keys count as id columns.
@dataclass(frozen=True)
class TableContract:
    name: str
    ddl: str                       # declared columns and types, in order
    required: tuple[str, ...]      # columns that must never be NULL
    key: tuple[str, ...] = ()

    @property
    def schema(self) -> T.StructType:
        return T.StructType.fromDDL(self.ddl)


CONTRACTS: dict[str, TableContract] = {c.name: c for c in [
    TableContract(
        "silver_gl_accounts",
        "account_id string, account_name string, cost_center string, department string",
        ("account_id",), ("account_id",)),
    TableContract(
        "silver_vendors",
        "snapshot_no int, vendor_id string, vendor_name string, category string, "
        "region string, payment_terms string, payment_terms_days int, currency string, "
        "creation_date date, last_update_date date, data_quality_flags string, "
        "is_dq_flagged boolean",
        ("vendor_id", "currency", "is_dq_flagged"), ("snapshot_no", "vendor_id")),
    TableContract(
        "silver_purchase_orders",
        "po_id string, vendor_id string, po_date date, po_amount decimal(15,2), "
        "currency string, po_amount_usd decimal(15,2), goods_receipt_date date, "
        "po_status string, data_quality_flags string, is_dq_flagged boolean",
        ("po_id", "vendor_id", "po_date", "po_amount", "currency", "po_amount_usd",
         "po_status", "is_dq_flagged"), ("po_id",)),
    TableContract(
        "silver_invoices",
        "invoice_id string, vendor_id string, po_id string, gl_account_id string, "
        "invoice_date date, due_date date, amount decimal(15,2), currency string, "
        "amount_usd decimal(15,2), status string, data_quality_flags string, "
        "is_dq_flagged boolean",
        ("invoice_id", "vendor_id", "gl_account_id", "invoice_date", "due_date", "amount",
         "currency", "amount_usd", "status", "is_dq_flagged"), ("invoice_id",)),
    TableContract(
        "silver_payments",
        "payment_id string, invoice_id string, payment_date date, amount_paid decimal(15,2), "
        "currency string, amount_paid_usd decimal(15,2), payment_method string, "
        "data_quality_flags string, is_dq_flagged boolean",
        ("payment_id", "invoice_id", "payment_date", "amount_paid", "currency",
         "amount_paid_usd", "payment_method", "is_dq_flagged"), ("payment_id",)),
    TableContract(
        "dim_date",
        "date_key int, full_date date, day_of_month int, day_of_week int, day_name string, "
        "is_weekend boolean, month_number int, month_name string, month_year string, "
        "quarter_number int, quarter_name string, year_number int, fiscal_year int, "
        "fiscal_quarter int, fiscal_period int",
        ("full_date",), ("date_key",)),
    TableContract(
        "dim_gl_account",
        "account_key bigint, account_id string, account_name string, cost_center string, "
        "department string",
        ("account_id",), ("account_id",)),
    TableContract(
        "dim_vendor",
        "vendor_key bigint, vendor_id string, vendor_name string, category string, "
        "region string, payment_terms string, payment_terms_days int, currency string, "
        "effective_start_date date, effective_end_date date, is_current boolean, "
        "version_number int, source_creation_date date, source_last_update date, "
        "data_quality_flags string",
        ("vendor_id", "currency"),
        ("vendor_id", "version_number")),
    TableContract(
        "fact_purchase_order",
        "po_id string, vendor_key bigint, vendor_id string, po_date_key int, po_date date, "
        "goods_receipt_date_key int, goods_receipt_date date, po_amount decimal(15,2), "
        "currency string, po_amount_usd decimal(15,2), po_status string, "
        "is_goods_received boolean",
        ("po_id", "vendor_key", "vendor_id", "po_date", "po_amount", "currency",
         "po_amount_usd", "po_status"), ("po_id",)),
    TableContract(
        "fact_invoice",
        "invoice_id string, vendor_key bigint, vendor_id string, account_key bigint, "
        "gl_account_id string, po_id string, invoice_date_key int, invoice_date date, "
        "due_date_key int, due_date date, amount decimal(15,2), currency string, "
        "amount_usd decimal(15,2), status string, is_non_po_spend boolean, term_days int",
        ("invoice_id", "vendor_key", "vendor_id", "gl_account_id", "invoice_date",
         "due_date", "amount", "currency", "amount_usd", "status"), ("invoice_id",)),
    TableContract(
        "fact_payment",
        "payment_id string, invoice_id string, vendor_key bigint, vendor_id string, "
        "payment_date_key int, payment_date date, amount_paid decimal(15,2), currency string, "
        "amount_paid_usd decimal(15,2), payment_method string, days_to_pay int, "
        "days_late int, is_late boolean",
        ("payment_id", "invoice_id", "vendor_key", "vendor_id", "payment_date",
         "amount_paid", "currency", "amount_paid_usd", "payment_method"),
        ("payment_id",)),
]}

CHECK_COLUMNS = "table_name string, check string, violations bigint, passed boolean"


def _schema_matches(df: DataFrame, contract: TableContract) -> bool:
    declared = [(f.name, f.dataType) for f in contract.schema.fields]
    actual = [(f.name, f.dataType) for f in df.schema.fields]
    return declared == actual


def check_contract(df: DataFrame, contract: TableContract) -> DataFrame:
    """One row per check of ``df`` against ``contract``: ``schema`` (0 when
    names and types equal the declaration in order, else 1) and
    ``not_null:COLUMN`` (rows where a required column is NULL).

    All NULL counts come from a single aggregate pass."""
    spark = df.sparkSession
    schema_bad = 0 if _schema_matches(df, contract) else 1
    present = [c for c in contract.required if c in df.columns]
    missing = [c for c in contract.required if c not in df.columns]
    rows = [F.struct(F.lit("schema").alias("check"), F.lit(schema_bad).cast("long").alias("violations"))]
    for c in present:
        rows.append(F.struct(F.lit(f"not_null:{c}").alias("check"),
                             F.count_if(F.col(c).isNull()).cast("long").alias("violations")))
    agg = df.agg(F.array(*rows).alias("checks")).select(F.explode("checks").alias("c"))
    out = agg.select(F.lit(contract.name).alias("table_name"), "c.check", "c.violations")
    if missing:
        # A required column that is absent counts as one violation.
        extra = spark.createDataFrame(
            [(contract.name, f"not_null:{c}", 1) for c in missing],
            "table_name string, check string, violations bigint")
        out = out.unionByName(extra)
    return out.withColumn("passed", F.col("violations") == 0)


class ContractViolation(ValueError):
    """A table failed its contract check; nothing was written."""


def enforce_contract(df: DataFrame, contract: TableContract) -> list:
    """Raise ContractViolation when any check fails; return the check rows."""
    rows = check_contract(df, contract).collect()
    failed = [r for r in rows if not r["passed"]]
    if failed:
        detail = ", ".join(f"{r['check']}={r['violations']}" for r in failed)
        raise ContractViolation(f"{contract.name} refused: {detail}")
    return rows


def refuse_missing(df: DataFrame, contract: TableContract) -> DataFrame:
    """``df``, failing as soon as a row without a required value is read: the gate
    of tables that are written row by row, such as streams."""
    missing = F.concat_ws(", ", *[F.when(F.col(c).isNull(), F.lit(c)) for c in contract.required])
    return df.where(F.when(missing == "", True).otherwise(
        F.raise_error(F.concat(F.lit(f"{contract.name} refused: no "), missing)).cast("boolean")))


def write_rows(df: DataFrame, path: str, contract: TableContract, partition_by: list[str] | None = None,
               observe: dict[str, Column] | None = None, checked: Column | None = None) -> dict:
    """Write ``df`` to the new folder ``path`` and return the metrics of
    ``observe``, counted on the way.

    The schema is compared before anything runs.  NULLs in required columns are
    counted while the rows are written, so the table is computed once; if there
    are any, the folder is removed and ContractViolation raised.  With ``checked``
    only the rows for which it holds are counted."""
    names = contract.schema.fieldNames()
    staged = df.select(names) if set(names) <= set(df.columns) else df
    if not _schema_matches(staged, contract):
        raise ContractViolation(
            f"{contract.name} refused: schema differs from the declaration: "
            f"{staged.schema.simpleString()}")
    checked = F.lit(True) if checked is None else checked
    exprs = [F.count_if(checked & F.col(c).isNull()).alias(f"not_null:{c}") for c in contract.required]
    exprs += [e.alias(k) for k, e in (observe or {}).items()]
    seen = Observation(f"{contract.name}-{uuid.uuid4().hex[:8]}")
    apart = [c for c in partition_by or [] if c not in names]
    writer = df.select(*names, *apart).observe(seen, F.count(F.lit(1)).alias("rows"), *exprs).write.option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    failed = {k: v for k, v in seen.get.items() if k.startswith("not_null:") and v}
    if failed:
        discard(df.sparkSession, path)
        detail = ", ".join(f"{k}={v}" for k, v in failed.items())
        raise ContractViolation(f"{contract.name} refused: {detail}")
    return seen.get


def write_checked(df: DataFrame, path: str, contract: TableContract,
                  partition_by: list[str] | None = None,
                  observe: dict[str, Column] | None = None,
                  metrics_out: dict | None = None) -> DataFrame:
    """Write ``df`` as the next release below ``path`` if it passes its
    contract check (see ``write_rows``); returns the written table.  A failing
    table is never published: readers keep the previous release."""
    spark = df.sparkSession
    release = new_release(spark, path)
    metrics = write_rows(df, f"{release}/rows", contract, partition_by, observe)
    publish(spark, release)
    if metrics_out is not None:
        metrics_out.update(metrics)
    return read_checked(spark, path, contract)


def read_checked(spark: SparkSession, path: str, contract: TableContract) -> DataFrame | None:
    """The newest release that ``write_checked`` published below ``path``, or
    None."""
    release = current_release(spark, path)
    if release is None:
        return None
    return (spark.read.schema(contract.schema).parquet(f"{release}/rows")
                 .select(contract.schema.fieldNames()))
