"""The dashboard's vendor spend and risk page, and the rows behind its figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import TOTAL
from ledgerline.operators.matching import duplicate_partners, match_core
from ledgerline.operators.measures import ALL, on_pages, sliced, stacked
from ledgerline.operators.reports import duplicate_pairs_view, three_way_match_view
from ledgerline.operators.sequencing import running_total

KEYS = ["category", "region"]


def _page_pareto(names: DataFrame) -> DataFrame:
    """The share of a page's spend held by names that spend at least as much.

    Equal amounts of a page count as one level.  One running sum goes over the levels
    of all pages in turn, spread over tasks, and what earlier pages hold is taken off;
    so the page without filters, which has every vendor, isn't one task's work."""
    levels = names.groupBy(*KEYS, "usd").agg(F.sum("usd").cast(TOTAL).alias("level"))
    summed = running_total(levels, [*KEYS, F.desc("usd")], "level", "place", "so_far")
    # One row per page: the choices of two slicers.
    pages = names.groupBy(*KEYS).agg(F.sum("usd").alias("whole")).withColumn(
        "earlier", F.coalesce(F.sum("whole").over(Window.orderBy(*KEYS).rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0)))
    n, s, p = names.alias("n"), summed.alias("s"), pages.alias("p")

    def same(a: str, b: str, columns: list[str]):
        return [F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in columns]

    share = F.try_divide((F.col("so_far") - F.col("earlier")).cast("double"), F.col("whole").cast("double"))
    return n.join(s, same("n", "s", [*KEYS, "usd"])).join(p, same("n", "p", KEYS)).select(
        "n.category", "n.region", "n.vendor_name", "n.usd", share.alias("share"))


def spend_risk_pages(fact_invoice: DataFrame, fact_po: DataFrame, dim_vendor: DataFrame,
                     filters: dict[str, list] | None = None) -> DataFrame:
    """Every state of the page under its slicers: ``category``, ``region`` (a value or
    All), ``measure``, ``axis``, ``item`` and ``value``.

    Invoices count by the vendor version bound to them, a duplicate pair by that of
    its first invoice, a matched order by its own.  Each is summed once per category
    and region (spend also per vendor name) before it is dealt to the pages it belongs
    to.  Duplicate pairs are counted, not formed."""
    spend = sliced(fact_invoice, "invoice_date", dim_vendor, [*KEYS, "vendor_name"], filters).groupBy(
        *KEYS, "vendor_name").agg(F.sum("amount_usd").cast(TOTAL).alias("usd")).withColumn("billed", F.lit(True))
    partners = duplicate_partners(fact_invoice.select(
        "invoice_id", "vendor_id", "vendor_key", "amount", "amount_usd", "invoice_date")).where("later_partners > 0")
    pairs = sliced(partners, "invoice_date", dim_vendor, KEYS, filters).groupBy(*KEYS).agg(
        F.sum("later_partners").alias("pairs"),
        F.sum(F.col("later_partners") * F.col("amount_usd")).cast(TOTAL).alias("exposure"))
    matched = match_core(fact_invoice.select("po_id", "invoice_id", "amount"),
                         fact_po.select("po_id", "po_date", "vendor_key", "po_amount"))
    exceptions = sliced(matched, "po_date", dim_vendor, KEYS, filters).groupBy(*KEYS).agg(
        F.count_if("_exception").alias("exceptions"))
    rows = on_pages(spend.unionByName(pairs, allowMissingColumns=True).unionByName(exceptions, allowMissingColumns=True))

    totals = rows.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in ("pairs", "exposure", "exceptions")])
    cards = stacked(totals, {"axis": F.lit("Total"), "item": F.lit(ALL)}, {
        "Duplicate Invoice Pairs": F.coalesce("pairs", F.lit(0)), "Duplicate Exposure": F.col("exposure"),
        "Match Exceptions": F.coalesce("exceptions", F.lit(0))})
    billed = rows.where("billed")
    names = billed.groupBy(*KEYS, "vendor_name").agg(F.sum("usd").cast(TOTAL).alias("usd"))
    vendors = stacked(_page_pareto(names), {"axis": F.lit("Vendor"), "item": F.col("vendor_name")}, {
        "Total Invoiced": F.col("usd"), "Cumulative Spend %": F.col("share")})
    categories = stacked(billed.groupBy(*KEYS, "own_category").agg(F.sum("usd").alias("usd")),
                         {"axis": F.lit("Category"), "item": F.col("own_category")}, {"Total Invoiced": F.col("usd")})
    return cards.unionByName(vendors).unionByName(categories).select(*KEYS, "measure", "axis", "item", "value")


def pairs_behind(fact_invoice: DataFrame, dim_vendor: DataFrame, filters: dict[str, list] | None = None) -> DataFrame:
    """The duplicate pairs that a page with these filters counts."""
    return sliced(duplicate_pairs_view(fact_invoice, dim_vendor), "invoice_1_date", filters=filters)


def variances_behind(fact_invoice: DataFrame, fact_po: DataFrame, dim_vendor: DataFrame,
                     filters: dict[str, list] | None = None) -> DataFrame:
    """The matched orders, with their variances, of a page with these filters."""
    return sliced(three_way_match_view(fact_invoice, fact_po, dim_vendor), "po_date", filters=filters)


def exception_invoices(fact_invoice: DataFrame, fact_po: DataFrame, dim_vendor: DataFrame,
                       filters: dict[str, list] | None = None) -> DataFrame:
    """The invoices behind every match exception of a page: what was billed on the
    order, beside the order's amount and variance."""
    found = variances_behind(fact_invoice, fact_po, dim_vendor, filters).where("match_status = 'Exception - Review'").select(
        "po_id", "vendor_name", *KEYS, "exception_type", "po_amount", "variance_amount")
    return found.join(fact_invoice.select("po_id", "invoice_id", "invoice_date", "amount", "currency", "status"), "po_id")
