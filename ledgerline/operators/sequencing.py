"""Distributed row numbering and running sums over a global order.

A window with no partition clause sorts every row in one task.  These
helpers instead range-partition the rows on the order, number or sum them
inside each partition, and add the totals of the preceding partitions,
which are found from one small per-partition aggregate (one row per
partition, so its size is bounded by the partition count).

The range-partitioned rows feed both the per-partition totals and the
output, so they are checkpointed once (to ``spark.checkpoint.dir``):
both branches then read the same partitions, whatever order upstream
shuffles deliver rows in, and a lost executor re-reads them instead of
re-sampling the range bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root

_PID = "_seq_pid"


def _partitioned(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or spark.sparkContext.defaultParallelism
    return (df.repartitionByRange(n, *order)
              .sortWithinPartitions(*order)
              .withColumn(_PID, F.spark_partition_id())
              .checkpoint(eager=True))


def _offsets(parts: DataFrame, value: str | None, grand_total: str | None = None) -> DataFrame:
    """Per partition: rows and value total of all earlier partitions (and,
    optionally, the value total of all partitions)."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    if value is not None:
        aggs.append(F.sum(value).alias("_v"))
    per = parts.groupBy(_PID).agg(*aggs)
    w = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    cols = [F.col(_PID), F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_n_before")]
    if value is not None:
        cols.append(F.sum("_v").over(w).alias("_v_before"))
    if grand_total is not None:
        cols.append(F.sum("_v").over(Window.partitionBy()).alias(grand_total))
    # One row per partition: a proven bound, so it is broadcast.
    return F.broadcast(per.select(*cols))


def number_rows(df: DataFrame, order: list[Column], name: str, start: Column | int = 1,
                partitions: int | None = None) -> DataFrame:
    """Add ``name``: position of each row in ``order`` (which must be a
    total order), counting from ``start``."""
    # Within a sorted partition the generated id is the partition number in
    # the upper bits and the row's index in the lower 33, so no second
    # shuffle is needed to number rows locally.
    parts = (_partitioned(df, order, partitions)
             .withColumn("_local", F.monotonically_increasing_id()
                         - F.shiftleft(F.col(_PID).cast("long"), 33) + 1))
    offsets = _offsets(parts, None)
    start_col = start if isinstance(start, Column) else F.lit(start)
    out = (parts.join(offsets, _PID)
                .withColumn(name, (start_col + F.col("_n_before") + F.col("_local") - 1).cast("long"))
                .drop(_PID, "_local", "_n_before"))
    return out


def running_total(df: DataFrame, order: list[Column], value: str, position: str,
                  total: str, partitions: int | None = None,
                  grand_total: str | None = None) -> DataFrame:
    """Add ``position`` (1-based place in ``order``, a total order) and
    ``total``: the sum of ``value`` over this and all earlier rows.  With
    ``grand_total`` the sum over all rows is added too, taken from the same
    per-partition totals (no second aggregation of the input)."""
    parts = _partitioned(df, order, partitions)
    offsets = _offsets(parts, value, grand_total)
    w = Window.partitionBy(_PID).orderBy(*order)
    local_n = F.row_number().over(w)
    local_v = F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = (parts.withColumn("_local_n", local_n)
                .withColumn("_local_v", local_v)
                .join(offsets, _PID)
                .withColumn(position, (F.col("_n_before") + F.col("_local_n")).cast("int"))
                .withColumn(total, F.coalesce(F.col("_v_before"), F.lit(0)) + F.col("_local_v"))
                .drop(_PID, "_local_n", "_local_v", "_n_before", "_v_before"))
    return out
