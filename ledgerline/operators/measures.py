"""Dashboard measures as aggregates over the gold facts.

Each fact is filtered and aggregated on its own (by its own date) and the
results are joined on the slicing columns afterwards: joining invoices to
payments first would multiply invoice sums by the number of payments.
Vendor attributes come from the version bound to each fact (payments use
their invoice's key).  Lookups into the vendor, account and calendar
dimensions broadcast them only after a bounded row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.aging import (DEFAULT_AS_OF, aging_bucket, aging_sort, as_date,
                                        days_overdue)
from ledgerline.functions.money import TOTAL
from ledgerline.operators.matching import duplicate_partners, match_core
from ledgerline.operators.sequencing import running_total
from ledgerline.operators.sizing import bounded_broadcast

MONTH = "month"


def _attach_vendor(fact: DataFrame, dim_vendor: DataFrame, attrs: list[str]) -> DataFrame:
    if not attrs:
        return fact
    dim = bounded_broadcast(dim_vendor.select(F.col("vendor_key").alias("_vk"), *attrs))
    return fact.join(dim, fact["vendor_key"] == dim["_vk"], "left").drop("_vk")


def sliced(fact: DataFrame, date: str, dim_vendor: DataFrame | None = None, by: list[str] | None = None,
           filters: dict[str, list] | None = None, dates: tuple | None = None) -> DataFrame:
    """The rows of a fact that a dashboard's slicers leave, with the vendor
    attributes ``by`` attached.

    ``filters`` restricts attributes to listed values, whether they are in ``by``
    or not: columns of the fact itself, or of the vendor version bound to it.
    ``dates`` is a first and last day of the fact's own ``date``, both included."""
    if dates is not None:
        fact = fact.filter(F.col(date).between(*[as_date(d) for d in dates]))
    wanted = dict.fromkeys([*(by or []), *(filters or {})])
    fact = _attach_vendor(fact, dim_vendor, [c for c in wanted if c not in fact.columns])
    for col, values in (filters or {}).items():
        fact = fact.filter(F.col(col).isin(list(values)))
    return fact


def _invoice_measures(as_of) -> list[Column]:
    unpaid = F.col("status") == "Unpaid"
    overdue = unpaid & (F.col("due_date") < as_date(as_of))
    return [
        F.sum("amount_usd").cast(TOTAL).alias("total_invoiced"),
        F.count(F.lit(1)).alias("invoice_count"),
        F.sum(F.when(unpaid, F.col("amount_usd"))).cast(TOTAL).alias("total_outstanding"),
        F.sum(F.when(overdue, F.col("amount_usd"))).cast(TOTAL).alias("total_overdue"),
        F.count_if(overdue).alias("overdue_invoice_count"),
    ]


def _pct_overdue() -> Column:
    den = F.col("total_outstanding")
    return F.when(den != 0, F.col("total_overdue").cast("double") / den.cast("double"))


def slice_measures(fact_invoice: DataFrame, fact_payment: DataFrame, dim_vendor: DataFrame,
                   by: list[str], time_grain: str | None = MONTH,
                   as_of=DEFAULT_AS_OF, filters: dict[str, list] | None = None,
                   invoice_date: str = "invoice_date", dates: tuple | None = None,
                   accounts: DataFrame | None = None) -> DataFrame:
    """Invoice and payment measures per ``by`` (vendor attributes of the
    bound version) and, optionally, per month of each fact's own date
    (``invoice_date`` may be ``due_date``).  ``filters`` and ``dates`` restrict
    both facts (see ``sliced``); ``accounts``, rows of the account dimension,
    restricts invoices, as payments have no account.  One row per slice present
    in either fact; sums over no rows are NULL and counts 0."""
    if accounts is not None:
        fact_invoice = fact_invoice.join(accounts.select("account_key"), "account_key", "left_semi")
    inv = sliced(fact_invoice, invoice_date, dim_vendor, by, filters, dates)
    pay = sliced(fact_payment, "payment_date", dim_vendor, by, filters, dates)
    keys = list(by)
    if time_grain:
        inv = inv.withColumn(MONTH, F.trunc(invoice_date, "month"))
        pay = pay.withColumn(MONTH, F.trunc("payment_date", "month"))
        keys.append(MONTH)
    i = inv.groupBy(*keys).agg(*_invoice_measures(as_of))
    p = pay.groupBy(*[F.col(k).alias(f"_p_{k}") for k in keys]).agg(
        F.sum("amount_paid_usd").cast(TOTAL).alias("total_paid"),
        F.avg("days_to_pay").alias("avg_dpo"))
    j = i.join(p, [i[k].eqNullSafe(p[f"_p_{k}"]) for k in keys], "full")
    return j.select(
        *[F.coalesce(i[k], p[f"_p_{k}"]).alias(k) for k in keys],
        "total_invoiced", F.coalesce("invoice_count", F.lit(0)).cast("long").alias("invoice_count"),
        "total_outstanding", "total_overdue",
        F.coalesce("overdue_invoice_count", F.lit(0)).cast("long").alias("overdue_invoice_count"),
        _pct_overdue().alias("pct_overdue"), "total_paid", "avg_dpo")


def invoice_measures_by_slice(fact_invoice: DataFrame, fact_payment: DataFrame,
                              dim_vendor: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The dashboard measures per vendor category and month."""
    return slice_measures(fact_invoice, fact_payment, dim_vendor, ["category"], MONTH, as_of)


def ap_kpis(fact_invoice: DataFrame, fact_payment: DataFrame, as_of=DEFAULT_AS_OF,
            dim_vendor: DataFrame | None = None, filters: dict[str, list] | None = None,
            dates: tuple | None = None) -> DataFrame:
    """One row: outstanding, overdue, overdue share, mean days to pay and
    overdue invoice count."""
    inv = sliced(fact_invoice, "invoice_date", dim_vendor, filters=filters, dates=dates)
    pay = sliced(fact_payment, "payment_date", dim_vendor, filters=filters, dates=dates)
    i = inv.agg(*_invoice_measures(as_of)[2:])
    p = pay.agg(F.avg("days_to_pay").alias("avg_dpo"))
    # Both sides are single rows.
    j = i.crossJoin(p)
    return j.select("total_outstanding", "total_overdue", _pct_overdue().alias("pct_overdue"),
                    "avg_dpo", F.col("overdue_invoice_count").cast("long"))


def invoice_aging_columns(fact_invoice: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every invoice with days overdue, bucket and sort key, set only when
    the invoice is unpaid."""
    d = F.when(F.col("status") == "Unpaid", days_overdue("due_date", as_of))
    return fact_invoice.select(
        "invoice_id", "status", "due_date", "amount_usd",
        d.alias("days_overdue")).select(
        "*", aging_bucket(F.col("days_overdue")).alias("aging_bucket"),
        aging_sort(F.col("days_overdue")).alias("aging_sort"))


def outstanding_by_bucket(fact_invoice: DataFrame, dim_vendor: DataFrame,
                          as_of=DEFAULT_AS_OF, filters: dict[str, list] | None = None,
                          dates: tuple | None = None) -> DataFrame:
    """Outstanding USD per (region, category, aging bucket) of the vendor
    version bound to each unpaid invoice."""
    unpaid = fact_invoice.filter(F.col("status") == "Unpaid")
    j = sliced(unpaid, "invoice_date", dim_vendor, ["region", "category"], filters, dates)
    j = j.withColumn("aging_bucket", aging_bucket(days_overdue("due_date", as_of)))
    return (j.groupBy("region", "category", "aging_bucket")
             .agg(F.sum("amount_usd").cast(TOTAL).alias("outstanding_usd"),
                  F.count(F.lit(1)).cast("long").alias("invoice_count")))


def monthly_invoiced_vs_paid(fact_invoice: DataFrame, fact_payment: DataFrame,
                             dim_vendor: DataFrame | None = None, filters: dict[str, list] | None = None,
                             dates: tuple | None = None) -> DataFrame:
    """USD invoiced by invoice month beside USD paid by payment month."""
    fact_invoice = sliced(fact_invoice, "invoice_date", dim_vendor, filters=filters, dates=dates)
    fact_payment = sliced(fact_payment, "payment_date", dim_vendor, filters=filters, dates=dates)
    i = (fact_invoice.groupBy(F.trunc("invoice_date", "month").alias(MONTH))
         .agg(F.sum("amount_usd").cast(TOTAL).alias("total_invoiced")))
    p = (fact_payment.groupBy(F.trunc("payment_date", "month").alias(MONTH))
         .agg(F.sum("amount_paid_usd").cast(TOTAL).alias("total_paid")))
    return i.join(p, MONTH, "full").select(MONTH, "total_invoiced", "total_paid").orderBy(MONTH)


def top_overdue_invoices(fact_invoice: DataFrame, dim_vendor: DataFrame,
                         as_of=DEFAULT_AS_OF, k: int | None = 10,
                         filters: dict[str, list] | None = None, dates: tuple | None = None) -> DataFrame:
    """The ``k`` most overdue unpaid invoices (all when ``k`` is None),
    ties by invoice id.  The limit is the feature: a top-k table."""
    fact_invoice = sliced(fact_invoice, "invoice_date", dim_vendor, filters=filters, dates=dates).select(
        fact_invoice.columns)
    od = fact_invoice.filter((F.col("status") == "Unpaid") & (F.col("due_date") < as_date(as_of)))
    od = od.withColumn("days_overdue", days_overdue("due_date", as_of))
    ordered = od.orderBy(F.desc("days_overdue"), F.asc("invoice_id"))
    top = ordered.limit(k) if k is not None else ordered
    j = _attach_vendor(top, dim_vendor, ["vendor_name"])
    return j.select("invoice_id", "vendor_id", "vendor_name", "due_date", "days_overdue",
                    aging_bucket(F.col("days_overdue")).alias("aging_bucket"),
                    "amount_usd").orderBy(F.desc("days_overdue"), F.asc("invoice_id"))


def risk_kpis(fact_invoice: DataFrame, fact_po: DataFrame, dim_vendor: DataFrame | None = None,
              filters: dict[str, list] | None = None, dates: tuple | None = None) -> DataFrame:
    """One row: duplicate pairs and their exposure, match exceptions.

    A pair counts by the date and vendor version of its first invoice, a purchase
    order by its own.  Pairs are counted per invoice and never formed."""
    first = sliced(duplicate_partners(fact_invoice), "invoice_date", dim_vendor, filters=filters, dates=dates)
    d = first.agg(F.coalesce(F.sum("later_partners"), F.lit(0)).cast("long").alias("duplicate_pair_count"),
                  F.sum(F.when(F.col("later_partners") > 0, F.col("later_partners") * F.col("amount_usd")))
                  .cast(TOTAL).alias("duplicate_exposure"))
    orders = sliced(fact_po, "po_date", dim_vendor, filters=filters, dates=dates)
    m = match_core(fact_invoice.select("po_id", "invoice_id", "amount"), orders.select("po_id", "po_amount")).agg(
        F.count_if("_exception").cast("long").alias("match_exceptions"))
    return d.crossJoin(m)


def vendor_pareto(fact_invoice: DataFrame, dim_vendor: DataFrame,
                  filters: dict[str, list] | None = None, dates: tuple | None = None) -> DataFrame:
    """Spend per vendor name (of the bound version; equal names merge) and
    the share of all spend held by names spending at least as much.  Names
    with equal spend share one value, so the running sum runs over the
    distinct spend values, then joins back."""
    j = sliced(fact_invoice, "invoice_date", dim_vendor, ["vendor_name"], filters, dates)
    per = j.groupBy("vendor_name").agg(F.sum("amount_usd").cast(TOTAL).alias("total_invoiced"))
    levels = per.groupBy("total_invoiced").agg(F.sum("total_invoiced").alias("_level_sum"))
    cum = running_total(levels, [F.desc_nulls_last("total_invoiced")], "_level_sum",
                        "_level_rank", "_cum")
    total = per.agg(F.sum("total_invoiced").alias("_all"))
    out = (per.join(cum, per["total_invoiced"].eqNullSafe(cum["total_invoiced"]), "left")
              .drop(cum["total_invoiced"]).crossJoin(F.broadcast(total)))
    return out.select("vendor_name", "total_invoiced",
                      (F.col("_cum").cast("double") / F.col("_all").cast("double"))
                      .alias("cumulative_spend_pct"))


def spend_by_category_at_invoice(fact_invoice: DataFrame, dim_vendor: DataFrame,
                                 filters: dict[str, list] | None = None, dates: tuple | None = None) -> DataFrame:
    """Invoiced USD by the vendor category in force on each invoice date."""
    j = sliced(fact_invoice, "invoice_date", dim_vendor, ["category"], filters, dates)
    return (j.groupBy("category")
             .agg(F.sum("amount_usd").cast(TOTAL).alias("total_invoiced"),
                  F.count(F.lit(1)).cast("long").alias("invoice_count")))


MATRIX_COLUMNS = (("Within tolerance", "within_tolerance"), ("Over-billed", "over_billed"),
                  ("Under-billed", "under_billed"), ("Unassessable", "unassessable"))


def match_matrix(match_view: DataFrame, filters: dict[str, list] | None = None,
                 dates: tuple | None = None) -> DataFrame:
    """Percent variance per (vendor name, PO), one column per exception
    type.  The view has one row per PO, so this is a projection: every
    column exists even when a type never occurs, with no pivot shuffle."""
    return sliced(match_view, "po_date", filters=filters, dates=dates).select(
        "vendor_name", "po_id",
        *[F.when(F.col("exception_type") == label, F.col("pct_variance"))
           .cast("decimal(12,2)").alias(name) for label, name in MATRIX_COLUMNS])


def _paid_by_month(fact_payment: DataFrame) -> DataFrame:
    return (fact_payment.groupBy(F.trunc("payment_date", "month").alias(MONTH))
            .agg(F.sum("amount_paid_usd").cast(TOTAL).alias("total_paid")))


def _shifted_paid(fact_payment: DataFrame, dim_date: DataFrame, shift_months: int,
                  prior_name: str) -> DataFrame:
    """Calendar months from the first to the last month with payments, each
    with its total paid and the total of the month ``shift_months`` before
    it, found by calendar (a missing month gives NULL, never the previous
    row's value)."""
    paid = _paid_by_month(fact_payment)
    span = paid.agg(F.min(MONTH).alias("_lo"), F.max(MONTH).alias("_hi"))
    months = dim_date.select(F.trunc("full_date", "month").alias(MONTH)).distinct()
    # ``span`` is one row.
    cal = (months.crossJoin(F.broadcast(span))
                 .filter((F.col(MONTH) >= F.col("_lo")) & (F.col(MONTH) <= F.col("_hi")))
                 .select(MONTH))
    cur = cal.join(paid, MONTH, "left")
    prior = paid.select(F.add_months(MONTH, shift_months).alias(MONTH),
                        F.col("total_paid").alias(prior_name))
    return cur.join(prior, MONTH, "left")


def paid_same_period_last_year(fact_payment: DataFrame, dim_date: DataFrame) -> DataFrame:
    return (_shifted_paid(fact_payment, dim_date, 12, "total_paid_ly")
            .select(MONTH, "total_paid", "total_paid_ly").orderBy(MONTH))


def paid_month_over_month(fact_payment: DataFrame, dim_date: DataFrame) -> DataFrame:
    j = _shifted_paid(fact_payment, dim_date, 1, "prior_paid")
    pct = F.when(F.col("prior_paid") != 0,
                 (F.col("total_paid") - F.col("prior_paid")).cast("double")
                 / F.col("prior_paid").cast("double"))
    return j.select(MONTH, "total_paid", "prior_paid", pct.alias("paid_mom_pct")).orderBy(MONTH)


def spend_by_fiscal_period(fact_invoice: DataFrame, fact_payment: DataFrame,
                           dim_date: DataFrame) -> DataFrame:
    """Invoiced and paid USD per fiscal year and period of the calendar,
    each fact by its own date."""
    cal = bounded_broadcast(dim_date.select("full_date", "fiscal_year", "fiscal_period"))
    keys = ["fiscal_year", "fiscal_period"]
    i = (fact_invoice.join(cal, fact_invoice["invoice_date"] == cal["full_date"], "inner")
         .groupBy(*keys).agg(F.sum("amount_usd").cast(TOTAL).alias("total_invoiced"),
                             F.count(F.lit(1)).alias("invoice_count")))
    p = (fact_payment.join(cal, fact_payment["payment_date"] == cal["full_date"], "inner")
         .groupBy(*keys).agg(F.sum("amount_paid_usd").cast(TOTAL).alias("total_paid"),
                             F.count(F.lit(1)).alias("payment_count")))
    return (i.join(p, keys, "full")
             .select(F.col("fiscal_year").cast("int"), F.col("fiscal_period").cast("int"),
                     "total_invoiced",
                     F.coalesce("invoice_count", F.lit(0)).cast("long").alias("invoice_count"),
                     "total_paid",
                     F.coalesce("payment_count", F.lit(0)).cast("long").alias("payment_count"))
             .orderBy(*keys))


ALL = "All"


def on_pages(rows: DataFrame) -> DataFrame:
    """Each row once for every page it belongs to: its ``category`` or All, with its
    ``region`` or All.  ``own_category`` keeps the row's category."""
    pages = F.array(*[F.struct(c.alias("category"), r.alias("region"))
                      for c in (F.col("category"), F.lit(ALL)) for r in (F.col("region"), F.lit(ALL))])
    rest = [c for c in rows.columns if c not in ("category", "region")]
    return rows.select(*rest, F.col("category").alias("own_category"), F.inline(pages))


def stacked(df: DataFrame, axes: dict[str, Column], measures: dict[str, Column]) -> DataFrame:
    """One row per page, place on an axis and measure, with its ``value``."""
    return df.select("category", "region", *[c.alias(name) for name, c in axes.items()], F.inline(F.array(*[
        F.struct(F.lit(name).alias("measure"), value.cast("double").alias("value"))
        for name, value in measures.items()])))


def dashboard_pages(fact_invoice: DataFrame, fact_payment: DataFrame, dim_vendor: DataFrame,
                    dates: tuple, as_of=DEFAULT_AS_OF, filters: dict[str, list] | None = None) -> DataFrame:
    """Every state of the payables page under its slicers for one date range:
    ``category``, ``region`` (a value or All), ``measure``, ``axis`` and ``value``.

    Each fact is summed once per category, region, month and aging bucket, by its
    own date; the few rows that leaves are then dealt to all pages they belong to."""
    keys = ["category", "region"]
    unpaid = F.col("status") == "Unpaid"
    late = days_overdue("due_date", as_of)
    inv = sliced(fact_invoice, "invoice_date", dim_vendor, keys, filters, dates).groupBy(
        *keys, F.date_format("invoice_date", "MMM yyyy").alias(MONTH),
        F.when(unpaid, aging_bucket(late)).alias("bucket"), (unpaid & (late > 0)).alias("overdue")).agg(
        F.sum("amount_usd").cast(TOTAL).alias("usd"), F.count(F.lit(1)).alias("n"))
    pay = sliced(fact_payment, "payment_date", dim_vendor, keys, filters, dates).groupBy(
        *keys, F.date_format("payment_date", "MMM yyyy").alias(MONTH)).agg(
        F.sum("amount_paid_usd").cast(TOTAL).alias("paid"), F.sum("days_to_pay").alias("days"),
        F.count("days_to_pay").alias("paid_n"))
    rows = on_pages(inv.unionByName(pay, allowMissingColumns=True))
    owed = F.when(F.col("bucket").isNotNull(), F.col("usd"))
    totals = rows.groupBy(*keys).agg(
        F.sum(owed).alias("total_outstanding"), F.sum(F.when(F.col("overdue"), F.col("usd"))).alias("total_overdue"),
        F.coalesce(F.sum(F.when(F.col("overdue"), F.col("n"))), F.lit(0)).alias("n"),
        F.try_divide(F.sum("days").cast("double"), F.sum("paid_n")).alias("dpo"))
    cards = stacked(totals, {"axis": F.lit("Total")}, {
        "Total Outstanding": F.col("total_outstanding"), "Total Overdue": F.col("total_overdue"),
        "% Overdue": _pct_overdue(), "Avg DPO": F.col("dpo"), "Overdue Invoice Count": F.col("n")})
    aging = stacked(rows.where("bucket is not null").groupBy(*keys, "bucket").agg(F.sum("usd").alias("usd")),
                    {"axis": F.col("bucket")}, {"Total Outstanding": F.col("usd")})
    months = rows.groupBy(*keys, MONTH).agg(F.sum("usd").alias("usd"), F.sum("paid").alias("paid"))
    trend = stacked(months, {"axis": F.col(MONTH)}, {"Total Invoiced": F.col("usd"), "Total Paid": F.col("paid")})
    return cards.unionByName(aging).unionByName(trend.where("value is not null")).select(
        *keys, "measure", "axis", "value")


# Days past due after which an open balance moves to the next column.
AGES = {0: "not_due_usd", 30: "overdue_1_30_usd", 60: "overdue_31_60_usd", 90: "overdue_61_90_usd",
        None: "overdue_over_90_usd"}


def balance_history(fact_invoice: DataFrame, fact_payment: DataFrame) -> DataFrame:
    """Payables at every month end: opening, invoiced, paid and closing USD, and
    the closing balance by how far past due it was then.

    Every invoice and payment is an amount that counts from the month of its date,
    and as older than an age from the month in which its due date passes that age.
    So the balance above each age is a running sum over months, and no invoice is
    looked at once per month.  A payment has the due date of its invoice."""
    due = fact_invoice.select("invoice_id", "due_date")
    moves = fact_invoice.select(F.trunc("invoice_date", "month").alias(MONTH), "due_date",
                                F.col("amount_usd").alias("invoiced"), F.lit(0).cast("decimal(15,2)").alias("paid")
                                ).unionByName(fact_payment.join(due, "invoice_id").select(
        F.trunc("payment_date", "month").alias(MONTH), "due_date", F.lit(0).cast("decimal(15,2)").alias("invoiced"),
        F.col("amount_paid_usd").alias("paid")))
    # At most one row per month and due date.
    moves = moves.groupBy(MONTH, "due_date").agg(*[F.sum(c).cast(TOTAL).alias(c) for c in ("invoiced", "paid")])
    change = F.col("invoiced") - F.col("paid")
    ages = [a for a in AGES if a is not None]
    counted = moves.select(F.inline(F.array(
        F.struct(F.col(MONTH).alias(MONTH), F.lit(None).cast("int").alias("age"), "invoiced", "paid", change.alias("usd")),
        *[F.struct(F.greatest(MONTH, F.trunc(F.date_add("due_date", age + 1), "month")).alias(MONTH),
                   F.lit(age).alias("age"), F.lit(0).cast(TOTAL).alias("invoiced"), F.lit(0).cast(TOTAL).alias("paid"),
                   change.alias("usd")) for age in ages])))
    span = moves.agg(F.min(MONTH).alias("lo"), F.max(MONTH).alias("hi")).where("lo is not null")
    months = span.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias(MONTH))
    per = months.join(counted.groupBy(MONTH).agg(
        F.sum("invoiced").alias("invoiced"), F.sum("paid").alias("paid"),
        *[F.sum(F.when(F.col("age").eqNullSafe(F.lit(a)), F.col("usd"))).alias(f"over_{a}") for a in (None, *ages)]),
        MONTH, "left")
    # One row per calendar month, so the running sums need no partitions.
    so_far = Window.orderBy(MONTH).rowsBetween(Window.unboundedPreceding, 0)

    def money(c: Column) -> Column:
        return F.coalesce(c, F.lit(0)).cast(TOTAL)

    above = {a: money(F.sum(f"over_{a}").over(so_far)) for a in (None, *ages)}
    lower = [None, *ages]
    split = [(above[a] - above[b] if b is not None else above[a]).cast(TOTAL).alias(name)
             for a, (b, name) in zip(lower, AGES.items())]
    invoiced, paid = money(F.col("invoiced")), money(F.col("paid"))
    return per.select(F.last_day(MONTH).alias("month_end"),
                      (above[None] - invoiced + paid).cast(TOTAL).alias("opening_usd"),
                      invoiced.alias("invoiced_usd"), paid.alias("paid_usd"), above[None].alias("closing_usd"),
                      *split).orderBy("month_end")
