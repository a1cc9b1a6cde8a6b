"""Date parsing and calendar keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layouts the extracts use for dates, tried in this order: ISO, US, and
# day-month-name-year (month name in any case, e.g. 07-MAR-2025).
DATE_FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy", "dd-MMM-yyyy")

# Short names used when profiling which layout a raw value has.
DATE_FORMAT_NAMES = ("iso", "us", "mon")

# Open ends of a Type 2 validity range.
OPEN_START_DATE = "1900-01-01"
OPEN_END_DATE = "9999-12-31"


def _could_fit(c: Column, fmt: str) -> Column:
    """A cheap necessary condition for ``fmt`` to read ``c``: the value has
    letters exactly when the format has a month name, and holds every
    separator the format uses.  Skipping hopeless attempts avoids the cost
    of a failed parse; a value passing the test is still fully parsed."""
    has_letters = c.rlike("[A-Za-z]")
    cond = has_letters if "MMM" in fmt else ~has_letters
    for sep in sorted({ch for ch in fmt if not ch.isalpha()}):
        cond = cond & (F.instr(c, sep) > 0)
    return cond


def parse_date(col: Column | str, formats: tuple[str, ...] = DATE_FORMATS) -> Column:
    """Trimmed text read with the first fitting format, else NULL."""
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    return F.coalesce(*[F.when(_could_fit(c, fmt), F.try_to_date(c, fmt)) for fmt in formats])


def date_format_class(col: Column | str,
                      formats: tuple[str, ...] = DATE_FORMATS,
                      names: tuple[str, ...] = DATE_FORMAT_NAMES) -> Column:
    """Name of the first format reading the trimmed value; 'null' for NULL or
    blank; 'unparseable' when no format reads it."""
    raw = F.col(col) if isinstance(col, str) else col
    c = F.trim(raw)
    expr = F.when(raw.isNull() | (c == ""), F.lit("null"))
    for fmt, name in zip(formats, names):
        expr = expr.when(F.try_to_date(c, fmt).isNotNull(), F.lit(name))
    return expr.otherwise(F.lit("unparseable"))


def date_key(col: Column | str) -> Column:
    """yyyymmdd integer key of a date; NULL for NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def days_between(end: Column | str, start: Column | str) -> Column:
    """end minus start in whole days, as int."""
    e = F.col(end) if isinstance(end, str) else end
    s = F.col(start) if isinstance(start, str) else start
    return F.datediff(e, s).cast("int")


def month_start(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c, "month")
