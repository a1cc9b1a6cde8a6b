"""Column rules on hand-built rows, including odd ones."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.functions.aging import aging_bucket, aging_sort
from ledgerline.functions.dates import date_format_class, parse_date
from ledgerline.functions.money import parse_amount, to_usd
from ledgerline.functions.text import (CATEGORIES, clean_terms, flag_list, map_vocabulary,
                                       repair_name_case, terms_days)


def _one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_parse_date_formats_and_invalid(spark):
    values = ["2025-03-04", "03/04/2025", "04-MAR-2025", "04-mar-2025", " 2025-03-04 ",
              "02/30/2025", "2025-13-01", "", None, "3/4/2025", "04-MAR-25"]
    out = [r[0] for r in _one_col(spark, values).select(parse_date("v")).collect()]
    d = dt.date(2025, 3, 4)
    assert out == [d, d, d, d, d, None, None, None, None, None, None]


def test_date_format_class(spark):
    values = ["2025-03-04", "03/04/2025", "04-Mar-2025", "  ", None, "31/12/2025"]
    out = [r[0] for r in _one_col(spark, values).select(date_format_class("v")).collect()]
    assert out == ["iso", "us", "mon", "null", "null", "unparseable"]


def test_name_case_repair(spark):
    values = ["PHILLIPS-HENRY", "baker llc", "Arnold and Jones", "  GALLAGHER-MASON ",
              "O'BRIEN & SONS", "3M CO", "SØVIK DIGITAL PLC", "mixed CASE name"]
    out = [r[0] for r in _one_col(spark, values).select(repair_name_case("v")).collect()]
    assert out == ["Phillips-Henry", "Baker Llc", "Arnold and Jones", "Gallagher-Mason",
                   "O'Brien & Sons", "3m Co", "Søvik Digital Plc", "mixed CASE name"]


def test_vocabulary_and_terms(spark):
    df = _one_col(spark, [" raw materials ", "IT SERVICES", "Widgets", None, ""])
    out = [r[0] for r in df.select(map_vocabulary("v", CATEGORIES)).collect()]
    assert out == ["Raw Materials", "IT Services", "Unknown", "Unknown", "Unknown"]
    terms = _one_col(spark, [" net30 ", "2/10 net30", "NET 30", None, "   ", "NET90"])
    rows = terms.select(clean_terms("v").alias("t")).select("t", terms_days(F.col("t"))).collect()
    assert [tuple(r) for r in rows] == [("NET30", 30), ("2/10 NET30", 30), ("NET 30", None),
                                        ("Unknown", None), ("Unknown", None), ("NET90", None)]


def test_amounts_and_conversion(spark):
    df = spark.createDataFrame(
        [(" 0.50", Decimal("1.270000")), ("abc", Decimal("1.0")), ("-12.345", Decimal("1.0")),
         ("1000.005", Decimal("1.0"))], "a string, r decimal(12,6)")
    rows = df.select(parse_amount("a").alias("a"), "r").select(
        "a", to_usd(F.col("a"), F.col("r")).alias("usd")).collect()
    assert [r["a"] for r in rows] == [Decimal("0.50"), None, Decimal("-12.35"), Decimal("1000.01")]
    assert rows[0]["usd"] == Decimal("0.64")  # 0.635 rounds half away from zero


def test_flag_list_order_and_null(spark):
    df = spark.createDataFrame([(True, True), (False, None), (None, True)], "a boolean, b boolean")
    out = [r[0] for r in df.select(flag_list(("A", F.col("a")), ("B", F.col("b")))).collect()]
    assert out == ["A,B", None, "B"]


def test_aging_bucket_boundaries(spark):
    days = [-5, 0, 1, 30, 31, 60, 61, 90, 91, None]
    df = spark.createDataFrame([(d,) for d in days], "d int")
    rows = df.select(aging_bucket(F.col("d")), aging_sort(F.col("d"))).collect()
    assert [tuple(r) for r in rows] == [
        ("Not Due", 1), ("Not Due", 1), ("0-30 Days", 2), ("0-30 Days", 2), ("31-60 Days", 3),
        ("31-60 Days", 3), ("61-90 Days", 4), ("61-90 Days", 4), ("90+ Days", 5), (None, None)]


def test_sizing_conf_scales_with_input():
    from ledgerline.session import sizing_conf
    small = sizing_conf(10 * 1024 ** 2, 8)
    big = sizing_conf(100 * 1024 ** 4, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 24
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // (256 * 1024 ** 2)
    assert big["spark.sql.files.maxPartitionBytes"] == str(256 * 1024 ** 2)
