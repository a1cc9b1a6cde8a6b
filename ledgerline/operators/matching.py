"""Duplicate-invoice pairing and three-way match cores.

Duplicate pairs are a band self-join: same vendor and entered amount,
invoice dates at most ``days`` apart.  Joining on (vendor, amount) alone
would compare every invoice of a vendor that bills one amount again and
again with every other; instead dates are cut into buckets ``days + 1``
wide, so a qualifying partner always sits in the same or an adjacent
bucket.  Joining on the bucket as well bounds the work per key by the
invoices within a few days, not by the vendor's whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import TOTAL
from ledgerline.session import checkpoint_root

PAIR_SIDE_COLUMNS = ("invoice_id", "vendor_id", "vendor_key", "amount", "currency",
                     "amount_usd", "invoice_date", "invoice_date_key", "po_id", "status")

# Hashes (8 bytes each) up to which the list of shared amounts is broadcast.
SHARED_AMOUNT_LIMIT = 16_000_000


def _bucket(days: int) -> Column:
    return F.floor(F.unix_date(F.col("invoice_date")) / F.lit(days + 1)).cast("long")


def _with_shared_amount(invoices: DataFrame) -> DataFrame:
    """Invoices whose vendor was billed the same amount more than once, and
    perhaps a few others: a hash per invoice is moved to find them."""
    hashed = invoices.withColumn("_hash", F.xxhash64("vendor_id", "amount"))
    checkpoint_root(invoices.sparkSession)
    shared = (hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n"))
                    .where("_n > 1").select("_hash").checkpoint())
    if shared.limit(SHARED_AMOUNT_LIMIT + 1).count() > SHARED_AMOUNT_LIMIT:
        return invoices
    return hashed.join(F.broadcast(shared), "_hash", "left_semi").drop("_hash")


def duplicate_pairs(invoices: DataFrame, days: int = 3) -> DataFrame:
    """Every pair (a, b) of invoices with equal vendor_id and amount,
    a.invoice_id < b.invoice_id, and invoice dates at most ``days`` apart.

    Output columns are the input's pair-side columns prefixed ``a_`` and
    ``b_`` plus ``days_apart``.  Currency is ignored, so an amount billed in
    two currencies still pairs.

    Each invoice probes its own bucket and the next one, so two invoices in
    adjacent buckets meet exactly once (from the earlier bucket) and two in
    one bucket meet from both sides, of which the probe with the smaller id
    is kept; the pair is then oriented by id.  Three rows are shuffled (two
    probes, one target) per invoice that shares vendor and amount with another."""
    cols = [c for c in PAIR_SIDE_COLUMNS if c in invoices.columns]
    base = _with_shared_amount(invoices.select(*cols).filter(F.col("invoice_date").isNotNull())) \
        .withColumn("_bucket", _bucket(days))
    probe = base.select(*[F.col(c).alias(f"p_{c}") for c in cols],
                        F.explode(F.array(F.lit(0), F.lit(1))).alias("_step"),
                        F.col("_bucket").alias("_p_bucket"))
    target = base.select(*[F.col(c).alias(f"t_{c}") for c in cols],
                         F.col("_bucket").alias("_t_bucket"))
    cond = ((F.col("p_vendor_id") == F.col("t_vendor_id"))
            & (F.col("p_amount") == F.col("t_amount"))
            & (F.col("_p_bucket") + F.col("_step") == F.col("_t_bucket"))
            & (F.abs(F.datediff("p_invoice_date", "t_invoice_date")) <= days)
            & (((F.col("_step") == 0) & (F.col("p_invoice_id") < F.col("t_invoice_id")))
               | ((F.col("_step") == 1) & (F.col("p_invoice_id") != F.col("t_invoice_id")))))
    j = probe.join(target, cond, "inner")
    p_first = F.col("p_invoice_id") < F.col("t_invoice_id")
    out = [F.when(p_first, F.col(f"p_{c}")).otherwise(F.col(f"t_{c}")).alias(f"a_{c}") for c in cols]
    out += [F.when(p_first, F.col(f"t_{c}")).otherwise(F.col(f"p_{c}")).alias(f"b_{c}") for c in cols]
    return j.select(*out, F.abs(F.datediff("t_invoice_date", "p_invoice_date"))
                    .cast("int").alias("days_apart"))


def duplicate_partners(invoices: DataFrame, days: int = 3) -> DataFrame:
    """Every invoice that is in a pair of ``duplicate_pairs``, with the number of
    its partners by id (``earlier_partners``, ``later_partners``) and, if the input
    has ``status``, by payment (``paid_partners``, ``unpaid_partners``).

    No pair is formed.  Days without another invoice near them are left out first,
    from one row per vendor, amount and day.  The invoices that stay then visit
    each day in reach, where running counts over ids tell how many they meet, so
    the work grows with the invoices and not with their pairs."""
    group = ["vendor_id", "amount"]
    base = invoices.where("invoice_date is not null")
    by_day = Window.partitionBy(*group).orderBy("invoice_date")
    busy = (base.groupBy(*group, "invoice_date").agg(F.count(F.lit(1)).alias("n"))
                .withColumn("since", F.datediff("invoice_date", F.lag("invoice_date").over(by_day)))
                .withColumn("until", F.datediff(F.lead("invoice_date").over(by_day), "invoice_date"))
                .where((F.col("n") > 1) | (F.col("since") <= days) | (F.col("until") <= days)))
    near = base.join(busy.select(*group, "invoice_date"), [*group, "invoice_date"], "left_semi").select(invoices.columns)
    visits = near.withColumn("step", F.explode(F.sequence(F.lit(-days), F.lit(days)))) \
                 .withColumn("day", F.date_add("invoice_date", F.col("step")))
    lives = (F.col("step") == 0).cast("int")
    day = [*group, "day"]
    up_to = Window.partitionBy(*day).orderBy("invoice_id")
    same, whole = Window.partitionBy(*day, "invoice_id"), Window.partitionBy(*day)
    met = {"earlier_partners": F.sum(lives).over(up_to) - F.sum(lives).over(same),
           "later_partners": F.sum(lives).over(whole) - F.sum(lives).over(up_to)}
    if "status" in invoices.columns:
        paid = lives * (F.col("status") == "Paid").cast("int")
        met["paid_partners"] = F.sum(paid).over(whole) - F.sum(paid).over(same)
        met["unpaid_partners"] = F.sum(lives - paid).over(whole) - F.sum(lives - paid).over(same)
    return (visits.withColumns(met).groupBy(*invoices.columns).agg(*[F.sum(c).alias(c) for c in met])
                  .where("earlier_partners + later_partners > 0"))


def duplicate_pairs_with_new(new: DataFrame, old: DataFrame | None, days: int = 3) -> DataFrame:
    """Pairs as in ``duplicate_pairs`` that involve at least one row of
    ``new``, between ``new`` and ``new`` or ``old``.  Only new rows probe,
    so pairs among old rows are never formed.  Columns: invoice_1,
    invoice_2, vendor_id, amount, invoice_1_date, invoice_2_date,
    days_apart."""
    cols = ["invoice_id", "vendor_id", "amount", "invoice_date"]
    n = new.select(*cols).filter(F.col("invoice_date").isNotNull())
    pool = n.withColumn("_old", F.lit(False))
    if old is not None:
        pool = pool.unionByName(old.select(*cols).withColumn("_old", F.lit(True)))
    probe = n.select(*[F.col(c).alias(f"p_{c}") for c in cols],
                     F.explode(F.array(*[_bucket(days) + k for k in (-1, 0, 1)])).alias("_probe"))
    target = pool.select(*[F.col(c).alias(f"t_{c}") for c in cols], "_old",
                         _bucket(days).alias("_t_bucket"))
    cond = ((F.col("p_vendor_id") == F.col("t_vendor_id"))
            & (F.col("p_amount") == F.col("t_amount"))
            & (F.col("_probe") == F.col("_t_bucket"))
            & (F.abs(F.datediff("p_invoice_date", "t_invoice_date")) <= days)
            # a new partner is met from both sides: keep the one where the
            # probing row has the smaller id
            & ((F.col("_old") & (F.col("p_invoice_id") != F.col("t_invoice_id")))
               | (~F.col("_old") & (F.col("p_invoice_id") < F.col("t_invoice_id")))))
    j = probe.join(target, cond, "inner")
    first = F.col("p_invoice_id") < F.col("t_invoice_id")
    return j.select(
        F.when(first, F.col("p_invoice_id")).otherwise(F.col("t_invoice_id")).alias("invoice_1"),
        F.when(first, F.col("t_invoice_id")).otherwise(F.col("p_invoice_id")).alias("invoice_2"),
        F.col("p_vendor_id").alias("vendor_id"), F.col("p_amount").alias("amount"),
        F.when(first, F.col("p_invoice_date")).otherwise(F.col("t_invoice_date")).alias("invoice_1_date"),
        F.when(first, F.col("t_invoice_date")).otherwise(F.col("p_invoice_date")).alias("invoice_2_date"),
        F.abs(F.datediff("t_invoice_date", "p_invoice_date")).cast("int").alias("days_apart"))


def po_billing(invoices: DataFrame) -> DataFrame:
    """Invoices with a PO, summed per PO in the entered currency, with the
    invoice ids ascending, joined by comma and space.  Aggregating before
    the join to POs keeps the join one-to-one."""
    with_po = invoices.filter(F.col("po_id").isNotNull())
    aggs = [F.count(F.lit(1)).alias("invoice_count"),
            F.sum("amount").cast(TOTAL).alias("total_invoiced"),
            F.array_join(F.sort_array(F.collect_list("invoice_id")), ", ").alias("invoice_ids")]
    if "amount_usd" in invoices.columns:
        aggs.append(F.sum("amount_usd").cast(TOTAL).alias("total_invoiced_usd"))
    return with_po.groupBy("po_id").agg(*aggs)


def match_core(invoices: DataFrame, pos: DataFrame) -> DataFrame:
    """Billing per PO beside the PO: only POs present in ``pos`` give rows.

    Adds variance_amount, pct_variance (2 decimals, NULL for a zero PO),
    ``_exception`` (|variance| / po_amount above 5%, tested exactly) and
    the unrounded over/under tests used by the dashboard variant."""
    billed = po_billing(invoices)
    j = billed.join(pos, "po_id", "inner")
    v = (F.col("total_invoiced") - F.col("po_amount")).cast("decimal(26,2)")
    p = F.col("po_amount")
    pct = F.when(p != 0, F.round(v * 100 / p, 2)).cast("decimal(12,2)")
    twenty_v = v * 20
    return (j.withColumn("variance_amount", v)
             .withColumn("pct_variance", pct)
             # |v| / p > 0.05  <=>  p > 0 and 20|v| > p  (a negative PO gives a
             # ratio of at most 0, so it never exceeds the tolerance)
             .withColumn("_exception", (p > 0) & (F.abs(twenty_v) > p))
             # 100 v / p > 5 and < -5, without rounding
             .withColumn("_over_exact", ((p > 0) & (twenty_v > p)) | ((p < 0) & (twenty_v < p)))
             .withColumn("_under_exact", ((p > 0) & (twenty_v < -p)) | ((p < 0) & (twenty_v > -p))))
