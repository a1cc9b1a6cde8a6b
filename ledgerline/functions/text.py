"""Text standardisation: trimming, vocabularies, name case repair."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"

# Canonical labels of the five controlled vocabularies, matched on the
# trimmed raw value ignoring case.
CATEGORIES = ("Raw Materials", "IT Services", "Logistics", "Office Supplies", "Consulting")
REGIONS = ("North America", "EMEA", "APAC", "LATAM")
PO_STATUSES = ("Open", "Closed", "Cancelled", "Partially Received")
INVOICE_STATUSES = ("Paid", "Unpaid")
PAYMENT_METHODS = ("ACH", "Wire Transfer", "Check", "Corporate Card")

# Payment terms codes and the days they allow (2/10 NET30 is a discount
# offer on a 30-day term).  Any other code has no day count.
TERMS_DAYS = {"NET15": 15, "NET30": 30, "NET45": 45, "NET60": 60, "2/10 NET30": 30}


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def clean_id(col: Column | str) -> Column:
    return F.trim(_c(col))


def upper_code(col: Column | str) -> Column:
    return F.upper(F.trim(_c(col)))


def blank_to_null(col: Column | str) -> Column:
    """Trimmed value, NULL when NULL or blank."""
    t = F.trim(_c(col))
    return F.when(t != "", t)


def map_vocabulary(col: Column | str, labels: tuple[str, ...],
                   default: str = UNKNOWN) -> Column:
    """The label equal to the trimmed value ignoring case, else ``default``."""
    lookup = F.create_map(*chain.from_iterable(
        (F.lit(label.upper()), F.lit(label)) for label in labels))
    return F.coalesce(F.try_element_at(lookup, upper_code(col)), F.lit(default))


def in_vocabulary(col: Column | str, labels: tuple[str, ...]) -> Column:
    return upper_code(col).isin([label.upper() for label in labels])


def clean_terms(col: Column | str) -> Column:
    """Upper-cased trimmed terms code; Unknown when NULL or blank."""
    t = upper_code(col)
    return F.coalesce(F.when(t != "", t), F.lit(UNKNOWN))


def terms_days(terms: Column | str) -> Column:
    """Days allowed by a cleaned terms code, NULL for unknown codes."""
    lookup = F.create_map(*chain.from_iterable(
        (F.lit(code), F.lit(days)) for code, days in TERMS_DAYS.items()))
    return F.try_element_at(lookup, _c(terms)).cast("int")


# A word boundary for name casing: the position after any character that is
# neither a letter nor a digit.
_WORD_BREAK = r"(?<=[^\p{L}\p{N}])"


def repair_name_case(col: Column | str) -> Column:
    """Trimmed name; when it is all upper or all lower case, the first
    letter of every run of letters and digits is upper-cased and the rest
    lower-cased (GALLAGHER-MASON -> Gallagher-Mason).  Mixed case is kept."""
    t = F.trim(_c(col))
    parts = F.split(F.lower(t), _WORD_BREAK)
    titled = F.array_join(F.transform(
        parts, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))), "")
    single_case = (t == F.upper(t)) | (t == F.lower(t))
    return F.when(single_case, titled).otherwise(t)


def flag_list(*rules: tuple[str, Column]) -> Column:
    """Comma-joined codes of the rules that hold, in rule order; NULL if none.

    A rule whose condition is NULL does not hold."""
    codes = [F.when(cond, F.lit(code)) for code, cond in rules]
    joined = F.concat_ws(",", *codes)
    return F.when(joined != "", joined)
