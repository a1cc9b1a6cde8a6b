"""Bronze -> silver: typing, standardising, currency conversion and
data-quality flags for each extract.

All rules are built-in column expressions, so each table is cleaned in
one pass of whole-stage generated code.  The only shuffle is the exact
de-duplication, which moves a hash per row; whole rows travel only if their
hash stands more than once.  The 4-row rate table is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import parse_date
from ledgerline.functions.money import parse_amount, to_usd
from ledgerline.functions.text import (CATEGORIES, INVOICE_STATUSES,
                                       PAYMENT_METHODS, PO_STATUSES, REGIONS,
                                       UNKNOWN, blank_to_null, clean_id,
                                       clean_terms, flag_list, map_vocabulary,
                                       repair_name_case, terms_days,
                                       upper_code)
from ledgerline.operators.sizing import BROADCAST_ROW_LIMIT, bounded_broadcast
from ledgerline.session import checkpoint_root


def dedup_exact(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per group of rows identical in ``cols`` (default: all).

    Rows that differ in any character, such as case or padding, all stay.  A row
    whose hash stands once has no repeat and stays where it was read; only the
    others are compared in full.  Where too many rows have repeats to broadcast
    their hashes, all rows are compared."""
    cols = cols or df.columns
    rows = df.select(*cols)
    hashed = rows.withColumn("_hash", F.xxhash64(*cols))
    checkpoint_root(df.sparkSession)
    repeated = (hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n"))
                      .where("_n > 1").select("_hash").checkpoint())
    if repeated.limit(BROADCAST_ROW_LIMIT + 1).count() > BROADCAST_ROW_LIMIT:
        return rows.distinct()
    once = hashed.join(F.broadcast(repeated), "_hash", "left_anti").select(*cols)
    return once.unionByName(hashed.join(F.broadcast(repeated), "_hash", "left_semi").select(*cols).distinct())


def _with_rate(df: DataFrame, rates: DataFrame, currency_col: str = "currency") -> DataFrame:
    """Inner join to the rate table on the trimmed upper-cased currency;
    rows whose currency has no rate are left out."""
    r = bounded_broadcast(rates.select(
        F.col("currency_code").alias("_rate_code"),
        F.col("rate_to_usd").alias("_rate")))
    keyed = df.withColumn("_cur", upper_code(currency_col))
    return keyed.join(r, keyed["_cur"] == r["_rate_code"], "inner").drop("_rate_code")


def clean_gl_accounts(raw: DataFrame) -> DataFrame:
    """Accounts: exact repeats removed, ids and names trimmed, cost centre
    upper-cased.  Never flagged."""
    d = dedup_exact(raw, ["account_id", "account_name", "cost_center", "department"])
    return d.select(
        clean_id("account_id").alias("account_id"),
        F.trim("account_name").alias("account_name"),
        upper_code("cost_center").alias("cost_center"),
        F.trim("department").alias("department"),
    )


VENDOR_COLUMNS = ["snapshot_no", "vendor_id", "vendor_name", "category", "region",
                  "payment_terms", "payment_terms_days", "currency",
                  "creation_date", "last_update_date", "data_quality_flags",
                  "is_dq_flagged"]


def clean_vendors(raw: DataFrame) -> DataFrame:
    """Vendor-master snapshot rows into typed, standardised, flagged rows.

    Missing terms and regions are imputed as Unknown and flagged; an
    unknown category label is flagged; unreadable dates become NULL and are
    flagged."""
    d = dedup_exact(raw, ["vendor_id", "vendor_name", "category", "region",
                          "payment_terms", "currency", "creation_date",
                          "last_update_date", "snapshot_no"])
    # Typed values first, flags from them second: each value is parsed once.
    typed = d.select(
        F.col("snapshot_no").cast("int").alias("snapshot_no"),
        clean_id("vendor_id").alias("vendor_id"),
        repair_name_case("vendor_name").alias("vendor_name"),
        map_vocabulary("category", CATEGORIES).alias("category"),
        map_vocabulary("region", REGIONS).alias("region"),
        clean_terms("payment_terms").alias("payment_terms"),
        upper_code("currency").alias("currency"),
        parse_date("creation_date").alias("creation_date"),
        parse_date("last_update_date").alias("last_update_date"),
        F.col("category").alias("raw_category"),
        F.col("payment_terms").alias("raw_payment_terms"),
        F.col("region").alias("raw_region"),
    )
    flags = flag_list(
        ("MISSING_PAYMENT_TERMS", F.col("raw_payment_terms").isNull()),
        ("MISSING_REGION", F.col("raw_region").isNull()),
        ("UNMAPPED_CATEGORY", F.col("raw_category").isNotNull() & (F.col("category") == F.lit(UNKNOWN))),
        ("UNPARSEABLE_CREATION_DATE", F.col("creation_date").isNull()),
        ("UNPARSEABLE_LAST_UPDATE_DATE", F.col("last_update_date").isNull()),
    )
    return typed.select(
        *VENDOR_COLUMNS[:6],
        terms_days(F.col("payment_terms")).alias("payment_terms_days"),
        "currency", "creation_date", "last_update_date",
        flags.alias("data_quality_flags"),
    ).select(*VENDOR_COLUMNS[:11], F.col("data_quality_flags").isNotNull().alias("is_dq_flagged"))


PO_COLUMNS = ["po_id", "vendor_id", "po_date", "po_amount", "currency",
              "po_amount_usd", "goods_receipt_date", "po_status",
              "data_quality_flags", "is_dq_flagged"]


def clean_purchase_orders(raw: DataFrame, rates: DataFrame) -> DataFrame:
    """Purchase orders typed, converted to USD and flagged."""
    d = _with_rate(dedup_exact(raw, ["po_id", "vendor_id", "po_date", "po_amount",
                                     "currency", "goods_receipt_date", "po_status"]), rates)
    typed = d.select(
        clean_id("po_id").alias("po_id"),
        clean_id("vendor_id").alias("vendor_id"),
        parse_date("po_date").alias("po_date"),
        parse_amount("po_amount").alias("po_amount"),
        F.col("_cur").alias("currency"),
        F.col("_rate"),
        parse_date("goods_receipt_date").alias("goods_receipt_date"),
        map_vocabulary("po_status", PO_STATUSES).alias("po_status"),
        (F.col("goods_receipt_date").isNull() | (F.col("goods_receipt_date") == "")).alias("_no_gr"),
    )
    flags = flag_list(
        ("NO_GOODS_RECEIPT", F.col("_no_gr")),
        ("GR_BEFORE_PO_DATE", F.col("goods_receipt_date") < F.col("po_date")),
        ("UNMAPPED_PO_STATUS", F.col("po_status") == F.lit(UNKNOWN)),
        ("NON_POSITIVE_AMOUNT", F.col("po_amount") <= 0),
    )
    return typed.select(
        "po_id", "vendor_id", "po_date", "po_amount", "currency",
        to_usd(F.col("po_amount"), F.col("_rate")).alias("po_amount_usd"),
        "goods_receipt_date", "po_status", flags.alias("data_quality_flags"),
    ).withColumn("is_dq_flagged", F.col("data_quality_flags").isNotNull())


INVOICE_COLUMNS = ["invoice_id", "vendor_id", "po_id", "gl_account_id",
                   "invoice_date", "due_date", "amount", "currency", "amount_usd",
                   "status", "data_quality_flags", "is_dq_flagged"]


def standardise_invoices(rows: DataFrame, rates: DataFrame) -> DataFrame:
    """The per-row invoice rules, without de-duplication (shared by the
    batch job and the streaming ingest)."""
    d = _with_rate(rows, rates)
    typed = d.select(
        clean_id("invoice_id").alias("invoice_id"),
        clean_id("vendor_id").alias("vendor_id"),
        blank_to_null("po_id").alias("po_id"),
        clean_id("gl_account_id").alias("gl_account_id"),
        parse_date("invoice_date").alias("invoice_date"),
        parse_date("due_date").alias("due_date"),
        parse_amount("amount").alias("amount"),
        F.col("_cur").alias("currency"),
        F.col("_rate"),
        map_vocabulary("status", INVOICE_STATUSES).alias("status"),
    )
    flags = flag_list(
        ("NON_PO_SPEND", F.col("po_id").isNull()),
        ("DUE_BEFORE_INVOICE", F.col("due_date") < F.col("invoice_date")),
        ("UNMAPPED_STATUS", F.col("status") == F.lit(UNKNOWN)),
        ("NON_POSITIVE_AMOUNT", F.col("amount") <= 0),
    )
    return typed.select(
        "invoice_id", "vendor_id", "po_id", "gl_account_id", "invoice_date", "due_date",
        "amount", "currency", to_usd(F.col("amount"), F.col("_rate")).alias("amount_usd"),
        "status", flags.alias("data_quality_flags"),
    ).withColumn("is_dq_flagged", F.col("data_quality_flags").isNotNull())


INVOICE_RAW_COLUMNS = ["invoice_id", "vendor_id", "po_id", "gl_account_id",
                       "invoice_date", "due_date", "amount", "currency", "status"]


def clean_invoices(raw: DataFrame, rates: DataFrame) -> DataFrame:
    """Invoices typed, converted to USD and flagged.  Only rows identical in
    every column are merged: near-duplicates with new ids and non-PO spend
    stay, and status is taken from the source as given."""
    return standardise_invoices(dedup_exact(raw, INVOICE_RAW_COLUMNS), rates)


PAYMENT_COLUMNS = ["payment_id", "invoice_id", "payment_date", "amount_paid",
                   "currency", "amount_paid_usd", "payment_method",
                   "data_quality_flags", "is_dq_flagged"]

PAYMENT_RAW_COLUMNS = ["payment_id", "invoice_id", "payment_date", "amount_paid",
                       "currency", "payment_method"]


def standardise_payments(rows: DataFrame, rates: DataFrame) -> DataFrame:
    d = _with_rate(rows, rates)
    typed = d.select(
        clean_id("payment_id").alias("payment_id"),
        clean_id("invoice_id").alias("invoice_id"),
        parse_date("payment_date").alias("payment_date"),
        parse_amount("amount_paid").alias("amount_paid"),
        F.col("_cur").alias("currency"),
        F.col("_rate"),
        map_vocabulary("payment_method", PAYMENT_METHODS).alias("payment_method"),
    )
    flags = flag_list(
        ("UNMAPPED_PAYMENT_METHOD", F.col("payment_method") == F.lit(UNKNOWN)),
        ("NON_POSITIVE_AMOUNT", F.col("amount_paid") <= 0),
    )
    return typed.select(
        "payment_id", "invoice_id", "payment_date", "amount_paid", "currency",
        to_usd(F.col("amount_paid"), F.col("_rate")).alias("amount_paid_usd"),
        "payment_method", flags.alias("data_quality_flags"),
    ).withColumn("is_dq_flagged", F.col("data_quality_flags").isNotNull())


def clean_payments(raw: DataFrame, rates: DataFrame) -> DataFrame:
    """Payments typed, converted to USD and flagged."""
    return standardise_payments(dedup_exact(raw, PAYMENT_RAW_COLUMNS), rates)
