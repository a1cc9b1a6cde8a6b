"""Build the full vendor history by seeding from the first snapshot and
merging each later snapshot in order, with restartable state.

After each snapshot the dimension is published below ``state_dir`` as
``after_snapshot=N``.  A rerun, also one in a new process, skips every snapshot
whose state is complete and resumes from the last complete one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.contracts import CONTRACTS, read_checked, write_checked
from ledgerline.operators.dimensions import scd2_initial, scd2_merge


def snapshot_numbers(silver_vendors: DataFrame) -> list[int]:
    """The snapshot numbers present, ascending (one value per extract)."""
    return [r[0] for r in silver_vendors.select("snapshot_no").distinct()
            .orderBy("snapshot_no").collect()]


def replay_snapshots(silver_vendors: DataFrame, state_dir: str,
                     tracked: tuple[str, ...] = ("category", "payment_terms"),
                     numbers: list[int] | None = None,
                     final_path: str | None = None) -> DataFrame:
    """The vendor dimension after seeding from the first snapshot and
    merging every later one in order.  Returns the final written table.
    A change without a date, or dated no later than the version it ends, takes
    effect on the day after that version's start.
    ``numbers`` lists the snapshots when the caller already knows them;
    with ``final_path`` the last merge is written there as well (the state
    of earlier snapshots stays below ``state_dir``)."""
    spark = silver_vendors.sparkSession
    contract = CONTRACTS["dim_vendor"]
    numbers = sorted(numbers) if numbers is not None else snapshot_numbers(silver_vendors)
    if not numbers:
        raise ValueError("no vendor snapshots to replay")
    dim = None
    for i, n in enumerate(numbers):
        path = f"{state_dir.rstrip('/')}/after_snapshot={n}"
        done = read_checked(spark, path, contract)
        if done is None:
            snap = silver_vendors.filter(F.col("snapshot_no") == n)
            done = write_checked(scd2_initial(snap) if i == 0 else
                                 scd2_merge(dim, snap, tracked, strict_dates=False), path, contract)
        dim = done
    if final_path is not None:
        dim = write_checked(dim, final_path, contract)
    return dim


def seed_dimension(silver_vendors: DataFrame, path: str, snapshot_no: int | None = None) -> DataFrame:
    """Seed the vendor dimension from one snapshot (the first by default)
    and write it to ``path``."""
    n = snapshot_no if snapshot_no is not None else snapshot_numbers(silver_vendors)[0]
    snap = silver_vendors.filter(F.col("snapshot_no") == n)
    return write_checked(scd2_initial(snap), path, CONTRACTS["dim_vendor"])


def merge_snapshot(dim: DataFrame, silver_vendors: DataFrame, snapshot_no: int, path: str,
                   tracked: tuple[str, ...] = ("category", "payment_terms")):
    """Apply one snapshot to ``dim`` and write the merged dimension to
    ``path``, which must differ from the location ``dim`` is read from.
    Returns the written dimension and the NEW / CHANGED / UNCHANGED counts."""
    from ledgerline.operators.dimensions import scd2_change_counts, scd2_classify
    snap = silver_vendors.filter(F.col("snapshot_no") == snapshot_no)
    counts = scd2_change_counts(scd2_classify(dim, snap, tracked)).collect()
    merged = write_checked(scd2_merge(dim, snap, tracked), path, CONTRACTS["dim_vendor"])
    return merged, spark_rows(dim.sparkSession, counts)


def spark_rows(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame([(r["change_type"], r["rows"]) for r in rows],
                                 "change_type string, rows bigint")
