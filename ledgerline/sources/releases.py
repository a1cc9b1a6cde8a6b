"""Tables that are replaced as a whole.

Below a root every load writes a new numbered folder and closes it with a marker
file as its last step.  Readers take the newest folder that has its marker, so
they see the previous load until the next one is complete, and never a mixture.
A load that failed or was stopped leaves no marker and is never read.  Earlier
releases stay; remove them once no job reads them any more.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import file_system

MARKER = "_RELEASED"


def _folders(spark: SparkSession, root: str) -> list[str]:
    """Names of all releases below ``root``, finished or not, oldest first."""
    path, fs = file_system(spark, root)
    if not fs.exists(path):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]
    return sorted(n for n in names if n.startswith("load-"))


def new_release(spark: SparkSession, root: str) -> str:
    """A folder for the next release; nothing is created yet."""
    root = root.rstrip("/")
    names = _folders(spark, root)
    number = int(names[-1].split("-")[1]) + 1 if names else 1
    return f"{root}/load-{number:08d}-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, release: str) -> None:
    """Make a completely written release the one that readers get."""
    path, fs = file_system(spark, f"{release}/{MARKER}")
    fs.create(path, True).close()


def discard(spark: SparkSession, release: str) -> None:
    """Remove a release that the caller has just written and won't publish."""
    path, fs = file_system(spark, release)
    fs.delete(path, True)


def current_release(spark: SparkSession, root: str) -> str | None:
    """The newest complete release below ``root``, or None."""
    root = root.rstrip("/")
    for name in reversed(_folders(spark, root)):
        path, fs = file_system(spark, f"{root}/{name}/{MARKER}")
        if fs.exists(path):
            return f"{root}/{name}"
    return None


def write_together(spark: SparkSession, tables: dict[str, DataFrame], root: str, counted: str = "row_count",
                   before_publishing: Callable[[], None] | None = None) -> DataFrame:
    """Write all ``tables`` as one release below ``root``; returns their names
    and rows (in column ``counted``), counted during the write.

    If a table fails, or ``before_publishing`` raises, nothing is published and
    the previous release stays."""
    release = new_release(spark, root)

    def write(name: str) -> tuple[str, int]:
        seen = Observation(f"{name}-{uuid.uuid4().hex[:8]}")
        tables[name].observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(
            f"{release}/{name}", compression="zstd")
        return name, int(seen.get["rows"])

    # The tables are independent, so they are written as concurrent jobs.
    with ThreadPoolExecutor(max_workers=min(8, len(tables))) as pool:
        writing = [pool.submit(write, name) for name in tables]
    try:
        rows = [job.result() for job in writing]
        if before_publishing:
            before_publishing()
    except Exception:
        discard(spark, release)
        raise
    publish(spark, release)
    return spark.createDataFrame(rows, f"table_name string, {counted} bigint")
