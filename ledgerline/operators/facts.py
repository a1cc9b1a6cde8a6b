"""Silver -> gold facts bound to the vendor version in force on their date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import date_key, days_between
from ledgerline.operators.dimensions import bind_version
from ledgerline.operators.sizing import bounded_broadcast

FACT_PO_COLUMNS = ["po_id", "vendor_key", "vendor_id", "po_date_key", "po_date",
                   "goods_receipt_date_key", "goods_receipt_date", "po_amount",
                   "currency", "po_amount_usd", "po_status", "is_goods_received"]

FACT_INVOICE_COLUMNS = ["invoice_id", "vendor_key", "vendor_id", "account_key",
                        "gl_account_id", "po_id", "invoice_date_key", "invoice_date",
                        "due_date_key", "due_date", "amount", "currency", "amount_usd",
                        "status", "is_non_po_spend", "term_days"]

FACT_PAYMENT_COLUMNS = ["payment_id", "invoice_id", "vendor_key", "vendor_id",
                        "payment_date_key", "payment_date", "amount_paid", "currency",
                        "amount_paid_usd", "payment_method", "days_to_pay", "days_late",
                        "is_late"]


def fact_purchase_order(pos: DataFrame, dim_vendor: DataFrame) -> DataFrame:
    """One row per cleaned PO, bound to the vendor version on its PO date."""
    bound = bind_version(pos, dim_vendor, "po_date")
    return bound.select(
        "po_id", "vendor_key", "vendor_id",
        date_key("po_date").alias("po_date_key"), "po_date",
        date_key("goods_receipt_date").alias("goods_receipt_date_key"), "goods_receipt_date",
        "po_amount", "currency", "po_amount_usd", "po_status",
        F.col("goods_receipt_date").isNotNull().alias("is_goods_received"),
    )


def fact_invoice(invoices: DataFrame, dim_vendor: DataFrame,
                 dim_account: DataFrame) -> DataFrame:
    """One row per cleaned invoice, bound to the vendor version on its
    invoice date and to the account dimension (NULL key when absent)."""
    bound = bind_version(invoices, dim_vendor, "invoice_date")
    accounts = bounded_broadcast(dim_account.select(
        F.col("account_id").alias("_acct_id"), "account_key"))
    j = bound.join(accounts, bound["gl_account_id"] == accounts["_acct_id"], "left")
    return j.select(
        "invoice_id", "vendor_key", "vendor_id", "account_key", "gl_account_id", "po_id",
        date_key("invoice_date").alias("invoice_date_key"), "invoice_date",
        date_key("due_date").alias("due_date_key"), "due_date",
        "amount", "currency", "amount_usd", "status",
        F.col("po_id").isNull().alias("is_non_po_spend"),
        days_between("due_date", "invoice_date").alias("term_days"),
    )


def fact_payment(payments: DataFrame, fact_inv: DataFrame) -> DataFrame:
    """One row per cleaned payment.  The vendor key comes from the invoice
    fact (never looked up again by payment date); day counts are stored.
    A payment whose invoice is missing keeps a NULL key, which the contract
    check on the fact refuses."""
    inv = fact_inv.select(
        F.col("invoice_id").alias("_inv_id"),
        F.col("vendor_key"), F.col("vendor_id").alias("_inv_vendor"),
        F.col("invoice_date").alias("_inv_date"), F.col("due_date").alias("_due"))
    j = payments.join(inv, payments["invoice_id"] == inv["_inv_id"], "left")
    late_by = days_between("payment_date", "_due")
    return j.select(
        "payment_id", "invoice_id", "vendor_key",
        F.col("_inv_vendor").alias("vendor_id"),
        date_key("payment_date").alias("payment_date_key"), "payment_date",
        "amount_paid", "currency", "amount_paid_usd", "payment_method",
        days_between("payment_date", "_inv_date").alias("days_to_pay"),
        F.when(late_by.isNotNull(), F.greatest(late_by, F.lit(0))).cast("int").alias("days_late"),
        (F.col("payment_date") > F.col("_due")).alias("is_late"),
    )
