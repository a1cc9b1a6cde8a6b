"""Pair every row with the one that follows it in key order, at any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _range_of(key: Column, bounds: list[int]) -> Column:
    """Position of ``key`` among sorted bounds, by binary search; null keys
    come first."""
    if not bounds:
        return F.lit(0)
    table = F.lit(bounds)
    steps = F.lit([1 << i for i in reversed(range(len(bounds).bit_length()))])
    return F.when(key.isNull(), 0).otherwise(F.aggregate(
        steps, F.lit(0), lambda at, step: F.when(
            (at + step <= len(bounds)) & (F.get(table, at + step - 1) <= key),
            at + step).otherwise(at)))


def with_next_text(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, ``next_id`` and ``next_text``: the document that
    follows by ascending ``doc_id`` (after the last one: the first).

    Rows are cut into ranges of equal size and each range is ordered by
    itself, so texts are shuffled once and no task sorts the table.  The few
    rows on the seams between ranges are read again and joined apart.  Null
    texts count as empty, null ids come first, repeated ids are ordered by
    their texts."""
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Ranges are as many as keep all shuffle partitions evenly filled.
    n = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("doc_id", [i / n for i in range(1, n)], 10 * n)).first()[0]
    bounds = sorted(set(cuts or []))
    docs = docs.withColumn("range", _range_of(F.col("doc_id"), bounds))

    seams = (docs.groupBy("range").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"),
                                       F.count_if(F.col("doc_id").isNull()).alias("nulls"))
                 .orderBy("range").collect())
    order = Window.partitionBy("range").orderBy("doc_id", "text")
    inner = (docs.withColumn("next_id", F.lead("doc_id").over(order))
                 .withColumn("next_text", F.lead("text").over(order))
                 .where("next_text is not null")
                 .select("doc_id", "text", "next_id", "next_text"))
    if not seams:
        return inner
    follows = spark.createDataFrame(
        [(a["range"], b["range"]) for a, b in zip(seams, seams[1:] + seams[:1])],
        "range int, next_range int")
    # Two ids per range: a bounded list, whatever the table's size.
    edge_ids = sorted({v for s in seams for v in (s["low"], s["high"]) if v is not None})
    edges = spark.createDataFrame([(i,) for i in edge_ids], docs.select("doc_id").schema)
    edge_rows = docs.join(F.broadcast(edges), "doc_id", "left_semi")
    if any(s["nulls"] for s in seams):
        edge_rows = edge_rows.unionByName(docs.where("doc_id is null"))
    row = F.struct("doc_id", "text")
    ends = edge_rows.groupBy("range").agg(F.min(row).alias("first"), F.max(row).alias("last"))
    seam = (ends.select("range", "last").join(follows, "range")
                .join(ends.select(F.col("range").alias("next_range"), "first"), "next_range")
                .select("last.doc_id", "last.text", F.col("first.doc_id").alias("next_id"),
                        F.col("first.text").alias("next_text")))
    return inner.unionByName(seam)
