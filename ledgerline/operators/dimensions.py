"""Silver -> gold dimensions: calendar, accounts (Type 1) and the Type 2
vendor dimension with its merge and point-in-time binding."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import OPEN_END_DATE, OPEN_START_DATE, date_key
from ledgerline.operators.sequencing import number_rows
from ledgerline.operators.sizing import bounded_broadcast

DIM_VENDOR_COLUMNS = ["vendor_key", "vendor_id", "vendor_name", "category", "region",
                      "payment_terms", "payment_terms_days", "currency",
                      "effective_start_date", "effective_end_date", "is_current",
                      "version_number", "source_creation_date", "source_last_update",
                      "data_quality_flags"]

DIM_DATE_COLUMNS = ["date_key", "full_date", "day_of_month", "day_of_week", "day_name",
                    "is_weekend", "month_number", "month_name", "month_year",
                    "quarter_number", "quarter_name", "year_number", "fiscal_year",
                    "fiscal_quarter", "fiscal_period"]


# ---------------------------------------------------------------- calendar

def dim_date(spark: SparkSession, start: dt.date, end: dt.date,
             fiscal_start_month: int = 4) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive.

    Day of week counts Sunday as 0.  The fiscal year starts in
    ``fiscal_start_month`` (April by default), is named for the calendar
    year it ends in, and its periods count months from the start."""
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    m = F.month("full_date")
    fiscal_period = F.when(m >= fiscal_start_month, m - fiscal_start_month + 1) \
                     .otherwise(m + 13 - fiscal_start_month)
    fiscal_year = F.year("full_date") + F.when(
        F.lit(fiscal_start_month > 1) & (m >= fiscal_start_month), 1).otherwise(0)
    return (spark.range(0, days, 1, numPartitions=max(1, min(8, days // 4096 + 1)))
            .select(d.alias("full_date"))
            .select(
                date_key("full_date").alias("date_key"),
                "full_date",
                F.dayofmonth("full_date").alias("day_of_month"),
                (F.dayofweek("full_date") - 1).alias("day_of_week"),
                F.date_format("full_date", "EEE").alias("day_name"),
                F.dayofweek("full_date").isin(1, 7).alias("is_weekend"),
                m.alias("month_number"),
                F.date_format("full_date", "MMM").alias("month_name"),
                F.date_format("full_date", "MMM yyyy").alias("month_year"),
                F.quarter("full_date").alias("quarter_number"),
                F.concat(F.year("full_date").cast("string"), F.lit("-Q"),
                         F.quarter("full_date").cast("string")).alias("quarter_name"),
                F.year("full_date").alias("year_number"),
                fiscal_year.cast("int").alias("fiscal_year"),
                F.ceil(fiscal_period / F.lit(3)).cast("int").alias("fiscal_quarter"),
                fiscal_period.cast("int").alias("fiscal_period"),
            ))


def padded_years(lows: list[dt.date], highs: list[dt.date]) -> tuple[dt.date, dt.date]:
    """Whole calendar years covering every given date, padded by a year on
    each side so prior-year lookups from the first month still land in the
    calendar."""
    if not lows:
        today = dt.date.today()
        return dt.date(today.year, 1, 1), dt.date(today.year, 12, 31)
    return dt.date(min(lows).year - 1, 1, 1), dt.date(max(highs).year + 1, 12, 31)


def calendar_bounds(*date_columns: DataFrame) -> tuple[dt.date, dt.date]:
    """``padded_years`` over the dates in the given one-column DataFrames."""
    lows, highs = [], []
    for df in date_columns:
        c = df.columns[0]
        row = df.agg(F.min(c).alias("lo"), F.max(c).alias("hi")).first()
        if row["lo"] is not None:
            lows.append(row["lo"])
            highs.append(row["hi"])
    return padded_years(lows, highs)


# ---------------------------------------------------------------- accounts

def dim_gl_account(silver_accounts: DataFrame) -> DataFrame:
    """Type 1 account dimension: keys 1.. in account id order."""
    one_per_id = silver_accounts.dropDuplicates(["account_id"])
    keyed = number_rows(one_per_id, [F.col("account_id")], "account_key", start=1,
                        partitions=1 if _small(one_per_id) else None)
    return keyed.select("account_key", "account_id", "account_name", "cost_center", "department")


def _small(df: DataFrame, limit: int = 100_000) -> bool:
    return df.limit(limit + 1).count() <= limit


# ---------------------------------------------------------------- vendors, Type 2

def scd2_initial(snapshot: DataFrame) -> DataFrame:
    """Seed the vendor dimension from one cleaned snapshot: version 1,
    current, valid from the creation date to the open end."""
    seeded = snapshot.select(
        "vendor_id", "vendor_name", "category", "region", "payment_terms",
        "payment_terms_days", "currency",
        F.col("creation_date").alias("effective_start_date"),
        F.lit(OPEN_END_DATE).cast("date").alias("effective_end_date"),
        F.lit(True).alias("is_current"),
        F.lit(1).alias("version_number"),
        F.col("creation_date").alias("source_creation_date"),
        F.col("last_update_date").alias("source_last_update"),
        "data_quality_flags",
    )
    keyed = number_rows(seeded, [F.col("vendor_id")], "vendor_key", start=1)
    return keyed.select(DIM_VENDOR_COLUMNS)


def _tracked_differs(tracked: list[str]):
    cond = F.lit(False)
    for c in tracked:
        cond = cond | ~F.col(f"s.{c}").eqNullSafe(F.col(f"d.{c}"))
    return cond


def scd2_classify(dim: DataFrame, snapshot: DataFrame,
                  tracked: tuple[str, ...] = ("category", "payment_terms")) -> DataFrame:
    """Each snapshot row labelled NEW (no current version), CHANGED (a
    tracked attribute differs from the current version) or UNCHANGED,
    beside the current version's key, version and start date."""
    cur = dim.filter("is_current").select(
        "vendor_id", "vendor_key", "version_number", "effective_start_date", *tracked)
    j = snapshot.alias("s").join(cur.alias("d"), F.col("s.vendor_id") == F.col("d.vendor_id"), "left")
    change = (F.when(F.col("d.vendor_key").isNull(), F.lit("NEW"))
               .when(_tracked_differs(list(tracked)), F.lit("CHANGED"))
               .otherwise(F.lit("UNCHANGED")))
    return j.select(
        "s.*",
        change.alias("change_type"),
        F.col("d.vendor_key").alias("current_key"),
        F.col("d.version_number").alias("current_version"),
        F.col("d.effective_start_date").alias("current_start"),
    )


def scd2_change_counts(classified: DataFrame) -> DataFrame:
    """Rows per change type (NEW, CHANGED, UNCHANGED), zero when absent."""
    types = classified.sparkSession.createDataFrame(
        [("NEW",), ("CHANGED",), ("UNCHANGED",)], "change_type string")
    counts = classified.groupBy("change_type").agg(F.count(F.lit(1)).alias("rows"))
    return (types.join(counts, "change_type", "left")
                 .select("change_type", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))


class BackdatedChangeError(ValueError):
    """A tracked change dated on or before the start of the current version."""


class RepeatedSourceKeyError(ValueError):
    """A snapshot lists one vendor id more than once."""


def range_start(start: Column | str = "effective_start_date") -> Column:
    """First day of a validity range; one without a start date is open to the
    past."""
    return F.coalesce(start, F.lit(OPEN_START_DATE).cast("date"))


def validate_snapshot(classified: DataFrame, strict_dates: bool = True) -> None:
    """Fail on repeated vendor ids and, with ``strict_dates``, on backdated
    changes."""
    row = classified.agg(
        (F.count(F.lit(1)) - F.count_distinct("vendor_id")).alias("repeats"),
        F.count_if((F.col("change_type") == "CHANGED") & ~F.coalesce(
            F.col("last_update_date") > range_start("current_start"), F.lit(False))).alias("backdated"),
    ).first()
    if row["repeats"]:
        raise RepeatedSourceKeyError(f"{row['repeats']} repeated vendor ids in the snapshot")
    if strict_dates and row["backdated"]:
        raise BackdatedChangeError(
            f"{row['backdated']} changed vendors have a change date not after the current start")


def scd2_merge(dim: DataFrame, snapshot: DataFrame,
               tracked: tuple[str, ...] = ("category", "payment_terms"),
               strict_dates: bool = True) -> DataFrame:
    """Apply one cleaned snapshot to the Type 2 dimension.

    CHANGED vendors: the current row ends the day before the change date
    and stops being current; version + 1 starts on the change date.  NEW
    vendors: version 1 from the creation date.  UNCHANGED vendors (even
    with a new name, region or currency) and vendors missing from the
    snapshot keep their rows.  Existing keys never change; inserted rows
    get keys above the current maximum, in (vendor id, version) order.
    Re-applying the same snapshot changes nothing.

    A change without a date, or dated no later than the current start, fails
    the merge; without ``strict_dates`` it takes effect on the day after that
    start."""
    classified = scd2_classify(dim, snapshot, tracked)
    validate_snapshot(classified, strict_dates)
    current_start = range_start("current_start")
    changes = classified.filter("change_type <> 'UNCHANGED'").withColumn(
        "change_date", F.when(F.col("last_update_date") > current_start, F.col("last_update_date"))
        .otherwise(F.date_add(current_start, 1)))

    closing = changes.filter("change_type = 'CHANGED'").select(
        F.col("current_key").alias("_close_key"),
        F.date_sub("change_date", 1).alias("_close_end"))
    kept = (dim.join(closing, dim["vendor_key"] == closing["_close_key"], "left")
               .withColumn("effective_end_date",
                           F.coalesce(F.col("_close_end"), F.col("effective_end_date")))
               .withColumn("is_current", F.col("is_current") & F.col("_close_key").isNull())
               .select(DIM_VENDOR_COLUMNS))

    is_new = F.col("change_type") == "NEW"
    inserted = changes.select(
        "vendor_id", "vendor_name", "category", "region", "payment_terms",
        "payment_terms_days", "currency",
        F.when(is_new, F.col("creation_date")).otherwise(F.col("change_date"))
         .alias("effective_start_date"),
        F.lit(OPEN_END_DATE).cast("date").alias("effective_end_date"),
        F.lit(True).alias("is_current"),
        F.when(is_new, F.lit(1)).otherwise(F.col("current_version") + 1)
         .cast("int").alias("version_number"),
        F.col("creation_date").alias("source_creation_date"),
        F.col("last_update_date").alias("source_last_update"),
        "data_quality_flags",
    )
    max_key = dim.agg(F.coalesce(F.max("vendor_key"), F.lit(0)).alias("_k"))
    # max_key is a single row.
    start = F.col("_k") + 1
    keyed = number_rows(inserted.crossJoin(F.broadcast(max_key)),
                        [F.col("vendor_id"), F.col("version_number")], "vendor_key", start=start)
    return kept.unionByName(keyed.select(DIM_VENDOR_COLUMNS))


# ---------------------------------------------------------------- binding

class UnboundFactError(ValueError):
    """A fact row matched no vendor version (or its parent row is missing)."""


def bind_version(fact: DataFrame, dim: DataFrame, date_col: str,
                 key_col: str = "vendor_key") -> DataFrame:
    """Add the key of the version of the fact's vendor whose inclusive
    validity range contains ``date_col``; NULL when none does.

    Joined on vendor id with the range as a residual condition.  The
    dimension is broadcast when its row count is within the broadcast
    bound; otherwise both sides shuffle on vendor id and adaptive execution
    splits a hot vendor's partition."""
    versions = bounded_broadcast(dim.select(
        F.col("vendor_id").alias("_b_vendor"),
        F.col("vendor_key").alias(key_col),
        range_start().alias("_b_start"),
        F.col("effective_end_date").alias("_b_end")))
    cond = ((fact["vendor_id"] == versions["_b_vendor"])
            & (fact[date_col] >= versions["_b_start"])
            & (fact[date_col] <= versions["_b_end"]))
    return fact.join(versions, cond, "left").drop("_b_vendor", "_b_start", "_b_end")
