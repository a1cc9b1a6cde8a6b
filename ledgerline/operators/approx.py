"""Approximate aggregates: sketch-based quantiles and distinct counts,
merged map-side, so a hot group costs no more than any other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.sizing import bounded_broadcast


def payment_delay_quantiles(fact_payment: DataFrame, dim_vendor: DataFrame,
                            accuracy: int = 10_000) -> DataFrame:
    """Per category of the vendor version bound to each payment: exact
    count and extremes, approximate median and 90th percentile of days to
    pay.  With the default accuracy the rank error is at most 1/10000 of
    the group's count."""
    dim = bounded_broadcast(dim_vendor.select(F.col("vendor_key").alias("_vk"), "category"))
    j = fact_payment.join(dim, fact_payment["vendor_key"] == dim["_vk"], "left")
    q = F.percentile_approx("days_to_pay", [0.5, 0.9], accuracy)
    return (j.groupBy("category")
             .agg(F.count(F.lit(1)).cast("long").alias("payments"), q.alias("_q"),
                  F.min("days_to_pay").alias("min_days"), F.max("days_to_pay").alias("max_days"))
             .select("category", "payments", F.col("_q")[0].cast("int").alias("p50_days"),
                     F.col("_q")[1].cast("int").alias("p90_days"),
                     F.col("min_days").cast("int"), F.col("max_days").cast("int")))


def distinct_vendors_by_account(silver_invoices: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per expense account: exact invoice count and a HyperLogLog++
    estimate of distinct vendors (relative standard deviation ``rsd``),
    never below one for an account that has invoices."""
    return (silver_invoices.groupBy("gl_account_id")
            .agg(F.count(F.lit(1)).cast("long").alias("invoice_count"),
                 F.approx_count_distinct("vendor_id", rsd).alias("_v"))
            .select("gl_account_id", "invoice_count",
                    F.greatest(F.col("_v"), F.lit(1)).cast("long").alias("vendors")))
