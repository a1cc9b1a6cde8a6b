"""Aging of unpaid invoices against an as-of date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default as-of date for aging and overdue measures: the extract date.
DEFAULT_AS_OF = dt.date(2026, 3, 31)

# Aging buckets by days past due: (label, sort order, upper bound inclusive).
AGING_BUCKETS = (
    ("Not Due", 1, 0),
    ("0-30 Days", 2, 30),
    ("31-60 Days", 3, 60),
    ("61-90 Days", 4, 90),
    ("90+ Days", 5, None),
)


def as_date(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def days_overdue(due_date: Column | str, as_of) -> Column:
    due = F.col(due_date) if isinstance(due_date, str) else due_date
    return F.datediff(as_date(as_of), due).cast("int")


def aging_bucket(days: Column) -> Column:
    expr = None
    for label, _, upper in AGING_BUCKETS:
        cond = F.lit(True) if upper is None else days <= upper
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(days.isNotNull(), expr)


def aging_sort(days: Column) -> Column:
    expr = None
    for _, order, upper in AGING_BUCKETS:
        cond = F.lit(True) if upper is None else days <= upper
        expr = F.when(cond, F.lit(order)) if expr is None else expr.when(cond, F.lit(order))
    return F.when(days.isNotNull(), expr).cast("int")
