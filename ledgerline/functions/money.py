"""Money parsing, currency conversion and decimal rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(15,2)"
RATE = "decimal(12,6)"
TOTAL = "decimal(25,2)"


def parse_amount(col: Column | str) -> Column:
    """Trimmed text as decimal(15,2); NULL when it is not a number."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c).try_cast(MONEY)


def to_usd(amount: Column | str, rate: Column | str) -> Column:
    """amount × rate rounded half away from zero to cents."""
    a = F.col(amount) if isinstance(amount, str) else amount
    r = F.col(rate) if isinstance(rate, str) else rate
    return F.round(a * r, 2).cast(MONEY)


def round_half_up(value: Column, scale: int, target: str) -> Column:
    """Decimal rounding half away from zero, then cast to ``target``.

    Spark's ``round`` on decimals is HALF_UP (away from zero)."""
    return F.round(value, scale).cast(target)


def exact_ratio(numerator: Column, denominator: Column, scale: int,
                target: str) -> Column:
    """numerator / denominator rounded half away from zero to ``scale``
    places, NULL when the denominator is 0 or NULL.  Both sides are cast to
    wide decimals first so the quotient carries enough digits."""
    num = numerator.cast("decimal(30,4)")
    den = denominator.cast("decimal(30,4)")
    q = F.try_divide(num, F.when(den != 0, den))
    return F.round(q, scale).cast(target)
