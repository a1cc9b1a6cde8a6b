"""Join-side sizing: broadcast only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bounds up to which a lookup table (rates, accounts, calendar, budgets, a
# vendor dimension) is shipped whole to every task.  Larger tables are
# joined by shuffle, where adaptive execution splits skewed partitions.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 256 * 1024 * 1024


def _row_bytes(df: DataFrame):
    """Per-row size: fixed-width columns by their type size, text and
    binary by their actual length."""
    fixed = 0
    variable = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            variable.append(F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)))
        elif isinstance(f.dataType, T.BooleanType):
            fixed += 1
        elif isinstance(f.dataType, T.DecimalType):
            fixed += 16
        else:
            fixed += 8
    size = F.lit(fixed)
    for v in variable:
        size = size + v
    return size


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                      max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows and at most
    ``max_bytes`` of data, else ``df``.

    The check reads at most ``max_rows + 1`` rows (only the columns the
    join keeps), so it stays cheap whatever the table's size; callers pass
    tables that are materialised or cheap to scan."""
    row = df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("n"),
                                    F.sum(_row_bytes(df)).alias("bytes")).first()
    small = row["n"] <= max_rows and (row["bytes"] or 0) <= max_bytes
    return F.broadcast(df) if small else df
