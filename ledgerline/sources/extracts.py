"""Declared schemas of the raw extracts and readers that enforce them.

Every business column of the four extracts is text exactly as exported;
typing is the cleaning jobs' work.  Nothing is inferred: a file whose
columns do not fit the declared schema fails the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()


def _text(*names: str) -> list[T.StructField]:
    return [T.StructField(n, S, True) for n in names]


RAW_SCHEMAS: dict[str, T.StructType] = {
    "vendor_snapshots": T.StructType(_text(
        "vendor_id", "vendor_name", "category", "region", "payment_terms",
        "currency", "creation_date", "last_update_date")
        + [T.StructField("snapshot_no", T.IntegerType(), True)]),
    "purchase_orders": T.StructType(_text(
        "po_id", "vendor_id", "po_date", "po_amount", "currency",
        "goods_receipt_date", "po_status")),
    "invoices": T.StructType(_text(
        "invoice_id", "vendor_id", "po_id", "gl_account_id", "invoice_date",
        "due_date", "amount", "currency", "status")),
    "payments": T.StructType(_text(
        "payment_id", "invoice_id", "payment_date", "amount_paid", "currency",
        "payment_method")),
    "vendor_statements": T.StructType(_text(
        "line_id", "vendor_id", "statement_date", "invoice_ref", "amount", "currency")),
    "gl_accounts": T.StructType(_text(
        "account_id", "account_name", "cost_center", "department")),
    "fx_rates": T.StructType([
        T.StructField("currency_code", S, True),
        T.StructField("rate_to_usd", T.DecimalType(12, 6), True),
        T.StructField("rate_basis", S, True)]),
    "dept_budgets": T.StructType([
        T.StructField("department", S, True),
        T.StructField("budget_usd", T.DecimalType(15, 2), True)]),
}

# The four business extracts plus the account list: the tables whose rows
# are checked verbatim and profiled.
BUSINESS_EXTRACTS = ("vendor_snapshots", "purchase_orders", "invoices",
                     "payments", "gl_accounts")

# Every extract, in load order.
ALL_EXTRACTS = BUSINESS_EXTRACTS + ("fx_rates", "dept_budgets")

# Natural key of each business extract.
EXTRACT_KEYS = {
    "vendor_snapshots": "vendor_id",
    "purchase_orders": "po_id",
    "invoices": "invoice_id",
    "payments": "payment_id",
    "gl_accounts": "account_id",
}


def extract_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one extract from ``data_dir`` with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(extract_path(data_dir, name))


def business_columns(name: str) -> list[str]:
    return RAW_SCHEMAS[name].fieldNames()


def extract_stream_path(data_dir: str, name: str) -> str:
    """A path a file stream can read one extract from: its folder when the
    extract is a folder of files, else a glob matching just that file."""
    import os
    p = extract_path(data_dir, name)
    if "://" not in p and os.path.isdir(p):
        return p
    return p[:-1] + "[" + p[-1] + "]"
