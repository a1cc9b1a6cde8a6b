"""Gold -> reports: payment speed, aging, spend concentration, duplicate
invoices, three-way match, vendor history and their companions.

Every report aggregates facts before it joins vendor attributes, so the
dimension join runs on one row per vendor (or per pair, per PO) rather
than per invoice.  Rankings over all vendors use the distributed running
total in ``sequencing`` instead of a window without a partition clause.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.aging import (DEFAULT_AS_OF, aging_bucket, aging_sort,
                                        days_overdue)
from ledgerline.functions.money import TOTAL, exact_ratio
from ledgerline.operators.matching import duplicate_pairs, duplicate_partners, match_core
from ledgerline.operators.sequencing import running_total
from ledgerline.operators.sizing import bounded_broadcast
from ledgerline.session import checkpoint_root


def current_versions(dim_vendor: DataFrame) -> DataFrame:
    return dim_vendor.filter("is_current")


def _current_attrs(dim_vendor: DataFrame, *cols: str) -> DataFrame:
    return current_versions(dim_vendor).select("vendor_id", *cols)


# ------------------------------------------------------------ payment speed

def dpo_by_vendor(fact_invoice: DataFrame, fact_payment: DataFrame,
                  dim_vendor: DataFrame) -> DataFrame:
    """Per vendor: payments joined to their invoices (one row per payment,
    so a split payment counts twice), mean days to pay against mean agreed
    terms, late count and share, worst delay.  Slowest beyond terms first."""
    pay = fact_payment.select("invoice_id", "days_to_pay", "days_late")
    inv = fact_invoice.select("invoice_id", "vendor_id", "amount_usd", "term_days")
    per = (pay.join(inv, "invoice_id", "inner")
              .groupBy("vendor_id")
              .agg(F.count(F.lit(1)).alias("invoices_paid"),
                   F.sum("amount_usd").cast(TOTAL).alias("total_paid_usd"),
                   F.sum("days_to_pay").alias("_dpo_sum"),
                   F.count("days_to_pay").alias("_dpo_n"),
                   F.sum("term_days").alias("_terms_sum"),
                   F.count("term_days").alias("_terms_n"),
                   F.count_if(F.col("days_late") > 0).alias("late_payments"),
                   F.max("days_late").alias("worst_days_late")))
    dpo_mean = F.col("_dpo_sum").cast("decimal(30,4)") / F.col("_dpo_n")
    terms_mean = F.col("_terms_sum").cast("decimal(30,4)") / F.col("_terms_n")
    out = per.select(
        "vendor_id", "invoices_paid", "total_paid_usd",
        exact_ratio(F.col("_dpo_sum"), F.col("_dpo_n"), 1, "decimal(12,1)").alias("avg_dpo_days"),
        exact_ratio(F.col("_terms_sum"), F.col("_terms_n"), 1, "decimal(12,1)")
         .alias("avg_agreed_terms_days"),
        F.round(dpo_mean - terms_mean, 1).cast("decimal(12,1)").alias("avg_days_beyond_terms"),
        F.col("late_payments").cast("long").alias("late_payments"),
        exact_ratio(F.col("late_payments") * 100, F.col("invoices_paid"), 1, "decimal(5,1)")
         .alias("pct_paid_late"),
        F.col("worst_days_late").cast("int").alias("worst_days_late"),
    )
    named = out.join(_current_attrs(dim_vendor, "vendor_name", "category", "region"),
                     "vendor_id", "left")
    return named.select(
        "vendor_id", "vendor_name", "category", "region", "invoices_paid", "total_paid_usd",
        "avg_dpo_days", "avg_agreed_terms_days", "avg_days_beyond_terms", "late_payments",
        "pct_paid_late", "worst_days_late",
    ).orderBy(F.desc_nulls_last("avg_days_beyond_terms"), F.desc_nulls_last("avg_dpo_days"),
              F.asc("vendor_id"))


def late_payment_profile(fact_payment: DataFrame) -> DataFrame:
    """One row: payments, late ones, those over 10 days late, share late,
    mean and largest delay of the late ones."""
    agg = fact_payment.agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(F.col("days_late") > 0).alias("late_payments"),
        F.count_if(F.col("days_late") > 10).alias("over_10_days_late"),
        F.sum(F.when(F.col("days_late") > 0, F.col("days_late"))).alias("_late_sum"),
        F.max("days_late").alias("max_days_late"))
    return agg.select(
        F.col("payments").cast("long"),
        F.col("late_payments").cast("long"),
        F.col("over_10_days_late").cast("long"),
        exact_ratio(F.col("late_payments") * 100, F.col("payments"), 1, "decimal(5,1)")
         .alias("pct_late"),
        exact_ratio(F.col("_late_sum"), F.col("late_payments"), 1, "decimal(12,1)")
         .alias("avg_days_late"),
        F.col("max_days_late").cast("int"),
    )


# ------------------------------------------------------------ aging

def unpaid_with_aging(fact_invoice: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Unpaid invoices (source status) with days overdue and bucket."""
    d = days_overdue("due_date", as_of)
    return (fact_invoice.filter(F.col("status") == "Unpaid")
            .withColumn("days_overdue", d)
            .withColumn("aging_bucket", aging_bucket(F.col("days_overdue")))
            .withColumn("bucket_sort_order", aging_sort(F.col("days_overdue"))))


def ap_aging(fact_invoice: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Outstanding payables by bucket of days past due as of ``as_of``.
    Empty buckets are absent; the share is of the total over all buckets."""
    per = (unpaid_with_aging(fact_invoice, as_of)
           .groupBy("aging_bucket", "bucket_sort_order")
           .agg(F.count(F.lit(1)).alias("invoice_count"),
                F.sum("amount_usd").cast(TOTAL).alias("outstanding_usd"),
                F.sum("days_overdue").alias("_days_sum"),
                F.max("days_overdue").alias("max_days_overdue"),
                F.count_if("is_non_po_spend").alias("non_po_invoices")))
    # At most five rows: a window over all of them is a bounded single task.
    total = F.sum("outstanding_usd").over(Window.partitionBy())
    return per.select(
        "aging_bucket", F.col("bucket_sort_order").cast("int"),
        F.col("invoice_count").cast("long"), "outstanding_usd",
        exact_ratio(F.col("outstanding_usd") * 100, total, 2, "decimal(5,2)").alias("pct_of_outstanding"),
        exact_ratio(F.col("_days_sum"), F.col("invoice_count"), 0, "decimal(12,0)")
         .alias("avg_days_overdue"),
        F.col("max_days_overdue").cast("int"),
        F.col("non_po_invoices").cast("long"),
    ).orderBy("bucket_sort_order")


# ------------------------------------------------------------ concentration

def vendor_spend(fact_invoice: DataFrame) -> DataFrame:
    return (fact_invoice.groupBy("vendor_id")
            .agg(F.count(F.lit(1)).alias("invoice_count"),
                 F.sum("amount_usd").cast(TOTAL).alias("total_spend_usd")))


def ranked_vendor_spend(fact_invoice: DataFrame) -> DataFrame:
    """Per vendor: invoice count, spend, position in (spend desc, vendor id)
    order and the running spend up to it, plus the overall spend."""
    per = vendor_spend(fact_invoice)
    return running_total(per, [F.desc("total_spend_usd"), F.asc("vendor_id")],
                         "total_spend_usd", "spend_rank", "_cum_spend", grand_total="_all_spend")


def spend_concentration(fact_invoice: DataFrame, dim_vendor: DataFrame,
                        core_pct: int = 80) -> DataFrame:
    """Pareto view: vendors ranked by invoiced USD with share, running
    share and the core segment (rounded running share at most ``core_pct``)."""
    r = ranked_vendor_spend(fact_invoice)
    cum = exact_ratio(F.col("_cum_spend") * 100, F.col("_all_spend"), 2, "decimal(5,2)")
    out = r.select(
        "vendor_id", F.col("invoice_count").cast("long"), "total_spend_usd", "spend_rank",
        exact_ratio(F.col("total_spend_usd") * 100, F.col("_all_spend"), 2, "decimal(5,2)")
         .alias("pct_of_total"),
        cum.alias("cumulative_pct"))
    out = out.withColumn("pareto_segment", F.when(
        F.col("cumulative_pct") <= core_pct, F.lit(f"Core {core_pct}% of spend"))
        .otherwise(F.lit("Long tail")))
    named = out.join(_current_attrs(dim_vendor, "vendor_name", "category", "region"),
                     "vendor_id", "left")
    return named.select("vendor_id", "vendor_name", "category", "region", "invoice_count",
                        "total_spend_usd", "spend_rank", "pct_of_total", "cumulative_pct",
                        "pareto_segment").orderBy("spend_rank")


# ------------------------------------------------------------ duplicates

def _pair_action(labels: tuple[str, str, str]):
    a_paid = F.col("a_status") == "Paid"
    b_paid = F.col("b_status") == "Paid"
    return (F.when(a_paid & b_paid, F.lit(labels[0]))
             .when(a_paid | b_paid, F.lit(labels[1]))
             .otherwise(F.lit(labels[2])))


REPORT_ACTIONS = ("BOTH PAID - recover overpayment", "ONE PAID - hold the second",
                  "NEITHER PAID - block before payment run")
VIEW_ACTIONS = ("Both paid - recover", "One paid - hold second", "Neither paid - block")


def duplicate_invoices(fact_invoice: DataFrame, dim_vendor: DataFrame,
                       days: int = 3) -> DataFrame:
    """Suspected duplicates: same vendor and entered amount, at most
    ``days`` apart; every qualifying pair is a row (three copies give three
    pairs).  Largest USD exposure first."""
    p = duplicate_pairs(fact_invoice, days)
    named = p.join(_current_attrs(dim_vendor, "vendor_name")
                   .withColumnRenamed("vendor_id", "a_vendor_id"), "a_vendor_id", "left")
    return named.select(
        F.col("a_invoice_id").alias("invoice_1"), F.col("b_invoice_id").alias("invoice_2"),
        F.col("a_vendor_id").alias("vendor_id"), "vendor_name",
        F.col("a_amount").alias("amount"), F.col("a_currency").alias("currency"),
        F.col("a_amount_usd").alias("potential_duplicate_amount_usd"),
        F.col("a_invoice_date").alias("invoice_1_date"),
        F.col("b_invoice_date").alias("invoice_2_date"), "days_apart",
        F.col("a_po_id").alias("invoice_1_po"), F.col("b_po_id").alias("invoice_2_po"),
        F.col("a_status").alias("invoice_1_status"), F.col("b_status").alias("invoice_2_status"),
        _pair_action(REPORT_ACTIONS).alias("recommended_action"),
    ).orderBy(F.desc("potential_duplicate_amount_usd"), "invoice_1", "invoice_2")


def duplicate_pairs_view(fact_invoice: DataFrame, dim_vendor: DataFrame,
                         days: int = 3) -> DataFrame:
    """Dashboard dataset of duplicate pairs, labelled with the vendor
    version bound to the first invoice; no PO columns."""
    p = duplicate_pairs(fact_invoice, days)
    attrs = dim_vendor.select(F.col("vendor_key").alias("a_vendor_key"), "vendor_name",
                              "category", "region")
    named = p.join(attrs, "a_vendor_key", "left")
    return named.select(
        F.col("a_invoice_id").alias("invoice_1"), F.col("b_invoice_id").alias("invoice_2"),
        F.col("a_vendor_id").alias("vendor_id"), F.col("a_vendor_key").alias("vendor_key"),
        "vendor_name", "category", "region",
        F.col("a_amount").alias("amount"), F.col("a_currency").alias("currency"),
        F.col("a_amount_usd").alias("exposure_usd"),
        F.col("a_invoice_date").alias("invoice_1_date"),
        F.col("b_invoice_date").alias("invoice_2_date"),
        F.col("a_invoice_date_key").alias("invoice_date_key"), "days_apart",
        F.col("a_status").alias("invoice_1_status"), F.col("b_status").alias("invoice_2_status"),
        _pair_action(VIEW_ACTIONS).alias("recommended_action"),
    )


# ------------------------------------------------------------ three-way match

def three_way_match(fact_invoice: DataFrame, fact_po: DataFrame,
                    dim_vendor: DataFrame) -> DataFrame:
    """Billed total per PO against the ordered amount, with receipt status
    and 5% tolerance exceptions; largest deviations first.  The status test
    is exact; the type uses the rounded percentage."""
    pos = fact_po.select("po_id", "vendor_id", "po_date", "po_status", "po_amount",
                         "currency", "goods_receipt_date")
    m = match_core(fact_invoice.select("po_id", "invoice_id", "amount"), pos)
    pct = F.col("pct_variance")
    zero = F.col("po_amount") == 0
    abs_pct = F.abs(F.coalesce(pct, F.lit(0)))
    named = m.join(_current_attrs(dim_vendor, "vendor_name"), "vendor_id", "left")
    # Labels follow from the sorted rows, so the sort does not move them.
    return named.orderBy(F.when(abs_pct > 5, 0).otherwise(1), F.desc(abs_pct), "po_id").select(
        "po_id", "vendor_id", "vendor_name", "po_date", "po_status", "po_amount", "currency",
        F.col("invoice_count").cast("long"), "total_invoiced", "variance_amount",
        "pct_variance", "invoice_ids",
        F.when(F.col("goods_receipt_date").isNull(), F.lit("NO GOODS RECEIPT"))
         .otherwise(F.lit("Received")).alias("receipt_status"),
        F.when(zero, F.lit("Cannot assess - zero or missing PO value"))
         .when(F.col("_exception"), F.lit("Exception - Review"))
         .otherwise(F.lit("Matched")).alias("match_status"),
        F.when(zero, F.lit("Unassessable"))
         .when(pct > 5, F.lit("Over-billed - do not pay difference"))
         .when(pct < -5, F.lit("Under-billed - expect further invoices"))
         .otherwise(F.lit("Within tolerance")).alias("exception_type"),
    )


def three_way_match_view(fact_invoice: DataFrame, fact_po: DataFrame,
                         dim_vendor: DataFrame) -> DataFrame:
    """Dashboard variant: USD totals, the vendor version bound to the PO,
    shorter labels, and unrounded tests for both status and type."""
    pos = fact_po.select("po_id", "vendor_key", "vendor_id", "po_date", "po_date_key",
                         "po_status", "po_amount", "po_amount_usd", "currency",
                         "goods_receipt_date")
    m = match_core(fact_invoice.select("po_id", "invoice_id", "amount", "amount_usd"), pos)
    zero = F.col("po_amount") == 0
    attrs = dim_vendor.select("vendor_key", "vendor_name", "category", "region")
    named = m.join(attrs, "vendor_key", "left")
    return named.select(
        "po_id", "vendor_key", "vendor_id", "vendor_name", "category", "region", "po_date",
        "po_date_key", "po_status", "po_amount", "po_amount_usd", "currency",
        "goods_receipt_date", F.col("invoice_count").cast("long"), "total_invoiced",
        "total_invoiced_usd", "invoice_ids", "variance_amount", "pct_variance",
        F.when(F.col("goods_receipt_date").isNull(), F.lit("No goods receipt"))
         .otherwise(F.lit("Received")).alias("receipt_status"),
        F.when(zero, F.lit("Cannot assess"))
         .when(F.col("_exception"), F.lit("Exception - Review"))
         .otherwise(F.lit("Matched")).alias("match_status"),
        F.when(zero, F.lit("Unassessable"))
         .when(F.col("_over_exact"), F.lit("Over-billed"))
         .when(F.col("_under_exact"), F.lit("Under-billed"))
         .otherwise(F.lit("Within tolerance")).alias("exception_type"),
    )


def unbilled_purchase_orders(fact_po: DataFrame, fact_invoice: DataFrame) -> DataFrame:
    """Open commitments: POs that no invoice references."""
    billed = fact_invoice.filter(F.col("po_id").isNotNull()).select("po_id")
    return fact_po.join(billed, "po_id", "left_anti").select(
        "po_id", "vendor_id", "po_date", "po_status", "po_amount", "currency",
        "po_amount_usd", "goods_receipt_date")


def payment_run_proposal(fact_invoice: DataFrame, fact_po: DataFrame, run_date=DEFAULT_AS_OF,
                         days: int = 3) -> DataFrame:
    """What the payment run of ``run_date`` does with every unpaid invoice: PAY,
    LATER (not due yet) or HOLD, with the reasons to hold it.

    An invoice is held if a suspected duplicate of it was paid or is unpaid too, or
    if its purchase order was over-billed or never received."""
    unpaid = fact_invoice.where("status = 'Unpaid'")
    twins = duplicate_partners(fact_invoice.select("invoice_id", "vendor_id", "amount", "invoice_date", "status"),
                               days).where("status = 'Unpaid'").select("invoice_id", "paid_partners", "unpaid_partners")
    orders = match_core(fact_invoice.select("po_id", "invoice_id", "amount"),
                        fact_po.select("po_id", "po_amount", "goods_receipt_date")).select(
        "po_id", (F.col("pct_variance") > 5).alias("over"), F.col("goods_receipt_date").isNull().alias("missing"))
    j = unpaid.join(twins, "invoice_id", "left").join(orders, "po_id", "left")
    reasons = F.concat_ws(",", *[F.when(c, F.lit(name)) for name, c in (
        ("PAID_DUPLICATE", F.col("paid_partners") > 0), ("UNPAID_DUPLICATE", F.col("unpaid_partners") > 0),
        ("OVER_BILLED", F.col("over")), ("NO_GOODS_RECEIPT", F.col("missing")))])
    return j.withColumn("hold_reasons", F.nullif(reasons, F.lit(""))).select(
        "invoice_id", "vendor_id", "due_date", "amount", "currency", "amount_usd", "hold_reasons",
        F.when(F.col("hold_reasons").isNotNull(), F.lit("HOLD"))
         .when(F.col("due_date") > F.lit(run_date), F.lit("LATER")).otherwise(F.lit("PAY")).alias("decision"))


def variance_attribution(fact_invoice: DataFrame, fact_po: DataFrame,
                         days: int = 3) -> DataFrame:
    """Match exceptions recomputed without the second invoice of every
    duplicate pair: an exception that disappears was caused by double
    billing, one that stays is mispricing."""
    pos = fact_po.select("po_id", "vendor_id", "po_amount")
    inv = fact_invoice.select("po_id", "invoice_id", "amount", "vendor_id", "invoice_date")
    seconds = duplicate_partners(inv, days).where("earlier_partners > 0").select("invoice_id")
    clean_inv = inv.join(seconds, "invoice_id", "left_anti")
    all_run = match_core(inv.select("po_id", "invoice_id", "amount"), pos) \
        .filter("_exception").select("po_id", "vendor_id",
                                     F.col("pct_variance").alias("pct_variance_all"))
    clean_run = match_core(clean_inv.select("po_id", "invoice_id", "amount"), pos).select(
        "po_id", F.col("pct_variance").alias("pct_variance_clean"),
        F.col("_exception").alias("_still"))
    j = all_run.join(clean_run, "po_id", "left")
    return j.select(
        "po_id", "vendor_id", "pct_variance_all", "pct_variance_clean",
        F.when(F.coalesce(F.col("_still"), F.lit(False)), F.lit("mispricing"))
         .otherwise(F.lit("duplicate_billing")).alias("cause"))


# ------------------------------------------------------------ vendor history

def _multi_version_vendors(dim_vendor: DataFrame) -> DataFrame:
    return (dim_vendor.groupBy("vendor_id").agg(F.count(F.lit(1)).alias("_versions"))
            .filter("_versions > 1").select("vendor_id"))


def vendor_history(fact_invoice: DataFrame, dim_vendor: DataFrame) -> DataFrame:
    """For vendors with several versions, each invoice with the category
    and terms in force on its date beside today's.  The version in force is
    the one the fact was bound to at load, so this is an equi-join."""
    multi = _multi_version_vendors(dim_vendor)
    inv = fact_invoice.join(multi, "vendor_id", "left_semi")
    hist = dim_vendor.select(
        "vendor_key", "vendor_name", F.col("category").alias("category_at_invoice_date"),
        F.col("payment_terms").alias("terms_at_invoice_date"),
        F.col("version_number").alias("vendor_version"), "effective_start_date",
        "effective_end_date", F.col("payment_terms_days").alias("standard_terms_at_the_time"))
    curr = current_versions(dim_vendor).select(
        "vendor_id", F.col("category").alias("category_today"),
        F.col("payment_terms").alias("terms_today"))
    # Per-invoice joins: the version tables are broadcast when bounded,
    # otherwise adaptive execution splits a hot vendor's partition.
    j = inv.join(bounded_broadcast(hist), "vendor_key", "left") \
           .join(bounded_broadcast(curr), "vendor_id", "left")
    changed = F.when(~F.col("terms_at_invoice_date").eqNullSafe(F.col("terms_today")),
                     F.concat(F.lit("YES - a current-only table would report "),
                              F.col("terms_today"))).otherwise(F.lit("no"))
    return j.select(
        "invoice_id", "invoice_date", "vendor_id", "vendor_name", "category_at_invoice_date",
        "terms_at_invoice_date", "vendor_version", "effective_start_date", "effective_end_date",
        "category_today", "terms_today", changed.alias("terms_changed_since"), "amount_usd",
        "due_date", F.col("term_days").alias("actual_terms_granted_on_invoice"),
        "standard_terms_at_the_time", "status",
    ).orderBy("vendor_id", "invoice_date", "invoice_id")


def vendor_version_activity(fact_invoice: DataFrame, dim_vendor: DataFrame) -> DataFrame:
    """Per version of each multi-version vendor (including versions with
    no invoices): invoices bound to it and their first and last date, and
    how many distinct terms the vendor was actually billed under."""
    multi = _multi_version_vendors(dim_vendor)
    versions = dim_vendor.join(multi, "vendor_id", "left_semi").select(
        "vendor_id", "vendor_key", "version_number", "payment_terms", "category")
    per_key = (fact_invoice.join(multi, "vendor_id", "left_semi")
               .groupBy("vendor_key")
               .agg(F.count(F.lit(1)).alias("invoice_count"),
                    F.min("invoice_date").alias("first_invoice_date"),
                    F.max("invoice_date").alias("last_invoice_date")))
    j = versions.join(per_key, "vendor_key", "left").withColumn(
        "invoice_count", F.coalesce("invoice_count", F.lit(0)).cast("long"))
    billed_terms = (j.filter("invoice_count > 0").groupBy("vendor_id")
                    .agg(F.count_distinct("payment_terms").alias("terms_billed")))
    return (j.join(billed_terms, "vendor_id", "left")
             .select("vendor_id", F.col("version_number").cast("int"), "payment_terms",
                     "category", "invoice_count", "first_invoice_date", "last_invoice_date",
                     F.coalesce("terms_billed", F.lit(0)).cast("long").alias("terms_billed"))
             .orderBy("vendor_id", "version_number"))


def vendor_changes(silver_vendors: DataFrame) -> DataFrame:
    """Between each snapshot and the one before it: NEW vendors, CHANGED
    (category or terms) and RENAMED (only the cleaned name differs), with
    before and after values and the change date.  Vanished and identical
    vendors give no row."""
    cur = silver_vendors.select(
        "snapshot_no", "vendor_id", F.col("vendor_name").alias("new_name"),
        F.col("category").alias("new_category"), F.col("payment_terms").alias("new_terms"),
        F.col("last_update_date").alias("change_date"))
    prev = silver_vendors.select(
        (F.col("snapshot_no") + 1).alias("snapshot_no"), "vendor_id",
        F.col("vendor_name").alias("old_name"), F.col("category").alias("old_category"),
        F.col("payment_terms").alias("old_terms"))
    first = silver_vendors.agg(F.min("snapshot_no").alias("_first"))
    j = (cur.crossJoin(F.broadcast(first)).filter(F.col("snapshot_no") > F.col("_first"))
            .join(prev, ["snapshot_no", "vendor_id"], "left"))
    change = (F.when(F.col("old_name").isNull() & F.col("old_category").isNull(), F.lit("NEW"))
               .when(~F.col("old_category").eqNullSafe(F.col("new_category"))
                     | ~F.col("old_terms").eqNullSafe(F.col("new_terms")), F.lit("CHANGED"))
               .when(~F.col("old_name").eqNullSafe(F.col("new_name")), F.lit("RENAMED")))
    return (j.withColumn("change_type", change).filter(F.col("change_type").isNotNull())
             .select(F.col("snapshot_no").cast("int"), "vendor_id", "change_type", "old_name",
                     "new_name", "old_category", "new_category", "old_terms", "new_terms",
                     "change_date"))


def vendor_change_counts(changes: DataFrame) -> DataFrame:
    """Rows per (snapshot, change type) of ``vendor_changes``."""
    return changes.groupBy("snapshot_no", "change_type").agg(F.count(F.lit(1)).alias("vendors"))


# ------------------------------------------------------------ currency

def spend_by_currency(silver_invoices: DataFrame) -> DataFrame:
    """Invoice count, entered total and USD total per invoice currency."""
    return (silver_invoices.groupBy("currency")
            .agg(F.count(F.lit(1)).cast("long").alias("invoice_count"),
                 F.sum("amount").cast(TOTAL).alias("total_entered"),
                 F.sum("amount_usd").cast(TOTAL).alias("total_usd")))


# ------------------------------------------------------------ scorecard

def vendor_risk_scorecard(fact_invoice: DataFrame, fact_payment: DataFrame,
                          fact_po: DataFrame, dim_vendor: DataFrame,
                          as_of=DEFAULT_AS_OF, days: int = 3) -> DataFrame:
    """One row per billed vendor: spend rank, days beyond terms,
    outstanding and overdue USD, duplicate pairs and exposure, and match
    exceptions.  Each measure is aggregated to one row per vendor before
    the vendor-level joins."""
    ranked = ranked_vendor_spend(fact_invoice).select("vendor_id", "total_spend_usd", "spend_rank")
    dpo = dpo_by_vendor(fact_invoice, fact_payment, dim_vendor).select(
        "vendor_id", "avg_days_beyond_terms")
    unpaid = F.col("status") == "Unpaid"
    overdue = unpaid & (F.col("due_date") < F.lit(as_of))
    owed = (fact_invoice.groupBy("vendor_id")
            .agg(F.sum(F.when(unpaid, F.col("amount_usd"))).cast(TOTAL).alias("outstanding_usd"),
                 F.sum(F.when(overdue, F.col("amount_usd"))).cast(TOTAL).alias("overdue_usd")))
    dups = (duplicate_partners(fact_invoice.select("invoice_id", "vendor_id", "amount",
                                                   "amount_usd", "invoice_date"), days)
            .where("later_partners > 0").groupBy("vendor_id")
            .agg(F.sum("later_partners").alias("duplicate_pairs"),
                 F.sum(F.col("later_partners") * F.col("amount_usd")).cast(TOTAL).alias("duplicate_exposure_usd")))
    exc = (match_core(fact_invoice.select("po_id", "invoice_id", "amount"),
                      fact_po.select("po_id", "vendor_id", "po_amount"))
           .filter("_exception").groupBy("vendor_id")
           .agg(F.count(F.lit(1)).alias("match_exceptions")))
    j = (ranked.join(dpo, "vendor_id", "left").join(owed, "vendor_id", "left")
               .join(dups, "vendor_id", "left").join(exc, "vendor_id", "left")
               .join(_current_attrs(dim_vendor, "vendor_name"), "vendor_id", "left"))
    return j.select(
        "vendor_id", "vendor_name", "total_spend_usd", "spend_rank", "avg_days_beyond_terms",
        "outstanding_usd", "overdue_usd",
        F.coalesce("duplicate_pairs", F.lit(0)).cast("long").alias("duplicate_pairs"),
        "duplicate_exposure_usd",
        F.coalesce("match_exceptions", F.lit(0)).cast("long").alias("match_exceptions"),
    ).orderBy("spend_rank")


# ------------------------------------------------------------ discounts

# The early-payment discount offered by "2/10 NET30" terms: 2% if paid
# within 10 days of the invoice date.
DISCOUNT_TERMS = "2/10 NET30"
DISCOUNT_RATE = "0.02"
DISCOUNT_DAYS = 10


def early_payment_discount_missed(fact_invoice: DataFrame, fact_payment: DataFrame,
                                  dim_vendor: DataFrame) -> DataFrame:
    """Per vendor, invoices raised under 2/10 NET30 terms (the version in
    force on the invoice date) that were paid: how many were settled within
    the 10-day discount window, how many were not, and the 2% discount
    forgone on those.  An invoice is settled in time if the payments of the
    window cover the discounted amount; payments are summed per invoice
    before the join."""
    in_window = F.when(F.col("days_to_pay") <= DISCOUNT_DAYS, F.col("amount_paid_usd"))
    paid = fact_payment.groupBy("invoice_id").agg(
        F.coalesce(F.sum(in_window), F.lit(0)).alias("_in_window"))
    terms = bounded_broadcast(dim_vendor.select(F.col("vendor_key").alias("_vk"),
                                                F.col("payment_terms").alias("_terms")))
    inv = fact_invoice.join(terms, fact_invoice["vendor_key"] == terms["_vk"], "inner") \
                      .filter(F.col("_terms") == DISCOUNT_TERMS) \
                      .select("invoice_id", "vendor_id", "amount_usd")
    j = inv.join(paid, "invoice_id", "inner")
    discount = F.round(F.col("amount_usd") * F.lit(DISCOUNT_RATE).cast("decimal(4,2)"), 2)
    late = F.col("_in_window") < F.col("amount_usd") - discount
    per = j.groupBy("vendor_id").agg(
        F.count(F.lit(1)).cast("long").alias("paid_invoices"),
        F.count_if(~late).cast("long").alias("paid_within_window"),
        F.count_if(late).cast("long").alias("paid_after_window"),
        F.coalesce(F.sum(F.when(late, discount)),
                   F.lit(0)).cast(TOTAL).alias("discount_forgone_usd"))
    named = per.join(_current_attrs(dim_vendor, "vendor_name"), "vendor_id", "left")
    return named.select("vendor_id", "vendor_name", "paid_invoices", "paid_within_window",
                        "paid_after_window", "discount_forgone_usd") \
                .orderBy(F.desc("discount_forgone_usd"), "vendor_id")


def payment_split_audit(fact_invoice: DataFrame, fact_payment: DataFrame) -> DataFrame:
    """Invoices settled by more than one payment: payment count, entered
    amount, total paid in the invoice currency, the gap between them and
    the first and last payment dates.

    Invoices whose hash stands on one payment only are sorted out first, so that
    neither their payments nor the invoices themselves are shuffled."""
    checkpoint_root(fact_payment.sparkSession)
    hashed = fact_payment.withColumn("_hash", F.xxhash64("invoice_id"))
    several = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash").checkpoint()
    per = (hashed.join(bounded_broadcast(several), "_hash", "left_semi").groupBy("invoice_id")
           .agg(F.count(F.lit(1)).cast("long").alias("payments"),
                F.sum("amount_paid").cast(TOTAL).alias("paid_total"),
                F.min("payment_date").alias("first_payment_date"),
                F.max("payment_date").alias("last_payment_date"))
           .filter("payments > 1").checkpoint())
    j = fact_invoice.select("invoice_id", "vendor_id", "amount", "currency").join(bounded_broadcast(per), "invoice_id")
    return j.select("invoice_id", "vendor_id", "currency", "payments", "amount", "paid_total",
                    (F.col("amount") - F.col("paid_total")).cast("decimal(26,2)").alias("unpaid_gap"),
                    "first_payment_date", "last_payment_date")


def vendor_terms_drift(fact_invoice: DataFrame, dim_vendor: DataFrame) -> DataFrame:
    """Per vendor and invoice month: invoices whose granted terms (due date
    minus invoice date) differ from the standard days of the vendor version
    in force, and the mean difference in days over those invoices.
    Versions without a day count (unknown terms) are left out."""
    std = bounded_broadcast(dim_vendor.select(F.col("vendor_key").alias("_vk"),
                                              F.col("payment_terms_days").alias("_std")))
    j = fact_invoice.join(std, fact_invoice["vendor_key"] == std["_vk"], "inner") \
                    .filter(F.col("_std").isNotNull())
    drift = F.col("term_days") - F.col("_std")
    return (j.groupBy("vendor_id", F.trunc("invoice_date", "month").alias("month"))
             .agg(F.count(F.lit(1)).cast("long").alias("invoices"),
                  F.count_if(drift != 0).cast("long").alias("drifted_invoices"),
                  F.sum(F.when(drift != 0, drift)).alias("_drift_sum"))
             .select("vendor_id", "month", "invoices", "drifted_invoices",
                     exact_ratio(F.col("_drift_sum"), F.col("drifted_invoices"), 1, "decimal(12,1)")
                     .alias("avg_drift_days")))
