"""Duplicate-invoice clusters: invoices linked by chains of suspected
duplicate pairs, for one review per billing incident.

Two invoices pair when they share vendor and amount and are at most
``days`` apart, so within one (vendor, amount) group the linked invoices
form runs of dates whose consecutive gaps are at most ``days``.  The
clusters are therefore found as gaps-and-islands over the group's
*distinct dates* rather than by walking pair chains: invoices are first
collapsed to one row per (vendor, amount, date) (a map-side-combined
aggregate, so a vendor billing one amount thousands of times collapses
early), and the window that numbers the islands runs per group over at
most one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def duplicate_clusters(invoices: DataFrame, days: int = 3) -> DataFrame:
    """One row per invoice in at least one duplicate pair: its cluster id
    (the smallest invoice id in the cluster), cluster size, the shared
    vendor and amount, and the cluster's first and last invoice date."""
    inv = invoices.select("invoice_id", "vendor_id", "amount", "invoice_date") \
                  .filter(F.col("invoice_date").isNotNull())
    group = ["vendor_id", "amount"]
    day = inv.groupBy(*group, "invoice_date").agg(
        F.count(F.lit(1)).alias("_n"), F.min("invoice_id").alias("_min_id"))
    w = Window.partitionBy(*group).orderBy("invoice_date")
    starts = F.coalesce(F.datediff("invoice_date", F.lag("invoice_date").over(w)) > days,
                        F.lit(True))
    day = day.withColumn("_start", starts.cast("int")) \
             .withColumn("_island", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    islands = day.groupBy(*group, "_island").agg(
        F.sum("_n").alias("cluster_size"), F.min("_min_id").alias("cluster_id"),
        F.min("invoice_date").alias("first_date"), F.max("invoice_date").alias("last_date"))
    # A cluster needs two invoices; a lone invoice is in no pair.
    members = day.join(islands.filter("cluster_size >= 2"), [*group, "_island"], "inner") \
                 .select(*group, "invoice_date", "cluster_id", "cluster_size", "first_date",
                         "last_date")
    return inv.join(members, [*group, "invoice_date"], "inner").select(
        "invoice_id", "cluster_id", F.col("cluster_size").cast("long"), "vendor_id", "amount",
        "first_date", "last_date")
