"""Data checks and profiles: each returns a DataFrame of counts (or of the
offending rows), so a run can be inspected, stored or gated on.

Counts are computed with conditional aggregates in as few passes as
possible; key checks use anti and left joins against distinct parent keys
(shuffled on the key, so no side is ever collected).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import DATE_FORMAT_NAMES, OPEN_END_DATE, date_format_class
from ledgerline.functions.money import TOTAL, round_half_up
from ledgerline.functions.text import (CATEGORIES, INVOICE_STATUSES, PAYMENT_METHODS,
                                       PO_STATUSES, REGIONS, UNKNOWN, clean_id, clean_terms,
                                       map_vocabulary, upper_code)
from ledgerline.operators.cleaning import dedup_exact
from ledgerline.operators.dimensions import range_start
from ledgerline.operators.matching import duplicate_partners, match_core
from ledgerline.operators.sizing import bounded_broadcast


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ------------------------------------------------------------ keys

def count_orphans(name: str, child: DataFrame, child_key: str,
                  parent: DataFrame, parent_key: str) -> DataFrame:
    """One row: child rows with a non-NULL key, and those whose key is not
    among the parent's keys.  Rows are counted per key before the join, so a key
    that most rows share is one row there."""
    c = (child.select(F.col(child_key).alias("_k")).filter(F.col("_k").isNotNull())
              .groupBy("_k").agg(F.count(F.lit(1)).alias("_n")))
    p = parent.select(F.col(parent_key).alias("_k")).distinct().withColumn("_hit", F.lit(True))
    j = c.join(p, "_k", "left")
    return j.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("child_rows"),
                 F.coalesce(F.sum(F.when(F.col("_hit").isNull(), F.col("_n"))), F.lit(0)).alias("orphan_rows")) \
            .select(F.lit(name).alias("relationship"), "child_rows", "orphan_rows")


def check_foreign_keys(silver_vendors: DataFrame, silver_pos: DataFrame,
                       silver_invoices: DataFrame, silver_payments: DataFrame,
                       silver_accounts: DataFrame, fact_po: DataFrame, fact_invoice: DataFrame,
                       fact_payment: DataFrame, dim_vendor: DataFrame,
                       dim_account: DataFrame) -> DataFrame:
    """Orphans per relationship between cleaned and gold tables; NULL
    optional references (a non-PO invoice, a missing account key) are
    exempt."""
    fact_keys = _union([f.select("vendor_key") for f in (fact_po, fact_invoice, fact_payment)])
    return _union([
        count_orphans("invoice_vendor", silver_invoices, "vendor_id", silver_vendors, "vendor_id"),
        count_orphans("invoice_po", silver_invoices, "po_id", silver_pos, "po_id"),
        count_orphans("invoice_account", silver_invoices, "gl_account_id", silver_accounts, "account_id"),
        count_orphans("po_vendor", silver_pos, "vendor_id", silver_vendors, "vendor_id"),
        count_orphans("payment_invoice", silver_payments, "invoice_id", silver_invoices, "invoice_id"),
        count_orphans("fact_vendor_key", fact_keys, "vendor_key", dim_vendor, "vendor_key"),
        count_orphans("fact_account_key", fact_invoice, "account_key", dim_account, "account_key"),
    ])


def repeated_keys(table_name: str | Column, bronze: DataFrame, key: str) -> DataFrame:
    """Keys occurring more than once (raw, untrimmed values), with their
    count and first and last file row."""
    name = F.lit(table_name) if isinstance(table_name, str) else table_name
    return (bronze.groupBy(name.alias("table_name"), F.col(key).alias("key_value"))
            .agg(F.count(F.lit(1)).cast("long").alias("occurrences"),
                 F.min("_file_row_number").cast("long").alias("first_row"),
                 F.max("_file_row_number").cast("long").alias("last_row"))
            .filter("occurrences > 1"))


def check_unique_keys(bronze: dict[str, DataFrame]) -> DataFrame:
    """Repeated keys of every landed extract; vendor ids are checked within
    each snapshot (table names vendor_snapshot_1, _2, ...)."""
    parts = [repeated_keys(t, bronze[t], k) for t, k in
             (("gl_accounts", "account_id"), ("purchase_orders", "po_id"),
              ("invoices", "invoice_id"), ("payments", "payment_id"))]
    v = bronze["vendor_snapshots"]
    snap_name = F.concat(F.lit("vendor_snapshot_"), F.col("snapshot_no").cast("string"))
    parts.append(repeated_keys(snap_name, v, "vendor_id"))
    return _union(parts)


# ------------------------------------------------------------ reconciliation

def reconcile_entity(entity: str, bronze: DataFrame, rates: DataFrame, silver: DataFrame,
                     gold: DataFrame, usd_col: str) -> DataFrame:
    """Row counts and USD totals from bronze to silver to gold for one
    entity, and whether they balance."""
    business = [c for c in bronze.columns if not c.startswith("_")]
    distinct = dedup_exact(bronze, business)
    codes = bounded_broadcast(rates.select(F.col("currency_code").alias("_code"))
                              .withColumn("_has", F.lit(True)))
    d = distinct.withColumn("_cur", upper_code("currency"))
    d = d.join(codes, d["_cur"] == codes["_code"], "left")
    b = bronze.agg(F.count(F.lit(1)).alias("bronze_rows"))
    dd = d.agg(F.count(F.lit(1)).alias("_distinct"),
               F.count_if(F.col("_has").isNull()).alias("no_rate_rows"))
    s = silver.agg(F.count(F.lit(1)).alias("silver_rows"),
                   F.sum(usd_col).cast(TOTAL).alias("silver_usd"))
    g = gold.agg(F.count(F.lit(1)).alias("gold_rows"), F.sum(usd_col).cast(TOTAL).alias("gold_usd"))
    # Four single-row aggregates.
    j = b.crossJoin(dd).crossJoin(s).crossJoin(g)
    repeats = F.col("bronze_rows") - F.col("_distinct")
    return j.select(
        F.lit(entity).alias("entity"), F.col("bronze_rows").cast("long"),
        repeats.cast("long").alias("exact_repeats"), F.col("no_rate_rows").cast("long"),
        F.col("silver_rows").cast("long"), F.col("gold_rows").cast("long"),
        "silver_usd", "gold_usd",
        ((F.col("silver_rows") == F.col("bronze_rows") - repeats - F.col("no_rate_rows"))
         & (F.col("gold_rows") == F.col("silver_rows"))
         & F.col("gold_usd").eqNullSafe(F.col("silver_usd"))).alias("balanced"))


def _row_text(cols: list[str]) -> Column:
    """All values of a row in one text, each with its length."""
    texts = [F.col(c).cast("string") for c in cols]
    return F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def rows_checksum(df: DataFrame) -> DataFrame:
    """One row that is equal for tables with the same rows in any order, repeats
    included: their number and the sums of two 64-bit hashes of each.  Every row is
    read, none is moved."""
    text = _row_text(df.columns)
    return df.select(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b")).agg(
        F.count(F.lit(1)).alias("rows"), *[F.sum(F.col(c).cast("decimal(20,0)")).alias(c) for c in ("a", "b")])


def diff_tables(table_name: str, source: DataFrame, landed: DataFrame) -> DataFrame:
    """Multiset comparison of business columns: rows of each side not
    matched one-for-one on the other.  Repeats count as often as they
    occur; white space and case are significant.

    Rows are known by the SHA-256 digest of all their values, each with its
    length, so that no whole row has to travel or be kept."""
    cols = [c for c in source.columns if not c.startswith("_")]

    def digests(df: DataFrame, in_source: int) -> DataFrame:
        return df.select(F.unhex(F.sha2(_row_text(cols), 256)).alias("_row"),
                         F.lit(in_source).alias("_s"), F.lit(1 - in_source).alias("_b"))

    j = digests(source, 1).union(digests(landed, 0)).groupBy("_row").agg(F.sum("_s").alias("_s"), F.sum("_b").alias("_b"))
    sn, bn = F.col("_s"), F.col("_b")
    return j.agg(F.sum(sn).cast("long").alias("source_rows"),
                 F.sum(bn).cast("long").alias("bronze_rows"),
                 F.sum(F.greatest(sn - bn, F.lit(0))).cast("long").alias("only_in_source"),
                 F.sum(F.greatest(bn - sn, F.lit(0))).cast("long").alias("only_in_bronze")) \
            .select(F.lit(table_name).alias("table_name"), "source_rows", "bronze_rows",
                    F.coalesce("only_in_source", F.lit(0)).alias("only_in_source"),
                    F.coalesce("only_in_bronze", F.lit(0)).alias("only_in_bronze"))


def empty_as_null(df: DataFrame) -> DataFrame:
    return df.select([F.when(F.col(c) != "", F.col(c)).alias(c)
                      if t == "string" else F.col(c) for c, t in df.dtypes])


# ------------------------------------------------------------ profiles

# Labelled text columns and the rule that cleans each.
def _clean_rule(table: str, column: str) -> Column:
    vocab = {("vendor_snapshots", "category"): CATEGORIES,
             ("vendor_snapshots", "region"): REGIONS,
             ("purchase_orders", "po_status"): PO_STATUSES,
             ("invoices", "status"): INVOICE_STATUSES,
             ("payments", "payment_method"): PAYMENT_METHODS}
    if (table, column) in vocab:
        return map_vocabulary(column, vocab[(table, column)])
    if column == "payment_terms":
        return clean_terms(column)
    return upper_code(column)


PROFILED_TEXT = {
    "vendor_snapshots": ("category", "region", "payment_terms", "currency"),
    "purchase_orders": ("currency", "po_status"),
    "invoices": ("currency", "status"),
    "payments": ("currency", "payment_method"),
}

PROFILED_DATES = {
    "vendor_snapshots": ("creation_date", "last_update_date"),
    "purchase_orders": ("po_date", "goods_receipt_date"),
    "invoices": ("invoice_date", "due_date"),
    "payments": ("payment_date",),
}


def _stack(table: str, per_column: list[tuple[str, list[Column]]], names: list[str],
           df: DataFrame) -> DataFrame:
    """One aggregate pass computing ``names`` for every column, returned as
    one row per column."""
    aggs, structs = [], []
    for i, (col, exprs) in enumerate(per_column):
        for n, e in zip(names, exprs):
            aggs.append(e.alias(f"_{i}_{n}"))
        structs.append(F.struct(F.lit(col).alias("column_name"),
                                *[F.col(f"_{i}_{n}").cast("long").alias(n) for n in names]))
    row = df.agg(*aggs)
    return row.select(F.explode(F.array(*structs)).alias("r")).select(
        F.lit(table).alias("table_name"), "r.*")


def profile_text(table: str, bronze: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Per column: distinct raw values, distinct cleaned values, padded,
    NULL, blank and off-vocabulary counts."""
    names = ["raw_variants", "canonical_values", "untrimmed", "null_count", "blank_count",
             "off_vocabulary"]
    per = []
    for c in columns:
        raw = F.col(c)
        cleaned = _clean_rule(table, c)
        per.append((c, [
            F.count_distinct(raw),
            F.count_distinct(cleaned),
            F.count_if(raw != F.regexp_replace(raw, r"^\s+|\s+$", "")),
            F.count_if(raw.isNull()),
            F.count_if(raw.isNotNull() & (F.trim(raw) == "")),
            F.count_if(raw.isNotNull() & (cleaned == F.lit(UNKNOWN))),
        ]))
    return _stack(table, per, names, bronze)


def profile_text_columns(bronze: dict[str, DataFrame]) -> DataFrame:
    return _union([profile_text(t, bronze[t], cols) for t, cols in PROFILED_TEXT.items()])


def profile_dates(table: str, bronze: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Per column: values read by each date layout (first that fits),
    unparseable and NULL-or-blank counts."""
    names = [f"{n}_count" for n in DATE_FORMAT_NAMES] + ["unparseable_count", "null_count"]
    per = []
    for c in columns:
        cls = date_format_class(c)
        per.append((c, [F.count_if(cls == n) for n in DATE_FORMAT_NAMES]
                    + [F.count_if(cls == "unparseable"), F.count_if(cls == "null")]))
    return _stack(table, per, names, bronze)


def profile_date_formats(bronze: dict[str, DataFrame]) -> DataFrame:
    return _union([profile_dates(t, bronze[t], cols) for t, cols in PROFILED_DATES.items()])


def count_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Per column of each table: rows, NULLs, distinct values and characters of
    all values together.  Values are compared exactly, as text.

    Values are counted before they are summed up, so a value that fills a column
    is one row per task after the first step."""
    parts = []
    for name, df in tables.items():
        columns = [c for c in df.columns if not c.startswith("_")]
        values = df.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])))
        per_value = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        counts = per_value.groupBy("column_name").agg(
            F.sum("n").alias("rows_loaded"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_values"),
            F.count("value").alias("distinct_values"),
            F.coalesce(F.sum(F.length("value") * F.col("n")), F.lit(0)).alias("characters"))
        # An empty table still has a row per column.
        names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
        parts.append(names.join(counts, "column_name", "left").select(
            F.lit(name).alias("table_name"), "column_name",
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
              for c in ("rows_loaded", "null_values", "distinct_values", "characters")]))
    return _union(parts)


def audit_imputation(bronze_vendors: DataFrame, silver_vendors: DataFrame) -> DataFrame:
    """Per snapshot: imputed terms and regions (NULL in bronze), those whose
    stored silver row lacks the flag, silver rows still holding NULLs, and
    flagged rows.

    Bronze rows are linked to the stored rows by snapshot and vendor.  Where a
    vendor stands several times in a snapshot, its missing values are held
    against its flags by number."""
    keys = ["snapshot_no", "vendor_id"]
    business = [c for c in bronze_vendors.columns if not c.startswith("_")]
    raw = bronze_vendors.select(*business).distinct().groupBy(
        F.col("snapshot_no").cast("int").alias("snapshot_no"), clean_id("vendor_id").alias("vendor_id")).agg(
        *[F.count_if(F.col(c).isNull()).alias(n) for n, c in (("terms", "payment_terms"), ("regions", "region"))])
    flags = F.split(F.coalesce("data_quality_flags", F.lit("")), ",")
    stored = silver_vendors.groupBy(*keys).agg(
        F.count_if(F.array_contains(flags, "MISSING_PAYMENT_TERMS")).alias("terms_flagged"),
        F.count_if(F.array_contains(flags, "MISSING_REGION")).alias("regions_flagged"),
        F.count_if(F.col("category").isNull() | F.col("region").isNull()
                   | F.col("payment_terms").isNull()).alias("nulls"),
        F.count_if("is_dq_flagged").alias("flagged"))

    def total(c) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("long")

    missing = [F.greatest(F.col(c) - F.coalesce(f"{c}_flagged", F.lit(0)), F.lit(0)) for c in ("terms", "regions")]
    return raw.join(stored, keys, "full").groupBy("snapshot_no").agg(
        total("terms").alias("imputed_terms"), total("regions").alias("imputed_region"),
        (total(missing[0]) + total(missing[1])).alias("imputed_without_flag"),
        total("nulls").alias("remaining_nulls"), total("flagged").alias("flagged_rows"))


def flagged_vendor_rows(silver_vendors: DataFrame) -> DataFrame:
    """The vendor rows carrying any data-quality flag."""
    return silver_vendors.filter("is_dq_flagged")


def dq_flag_summary(silver: dict[str, DataFrame]) -> DataFrame:
    """Rows carrying each data-quality code, per table, and their share of
    the table's rows (4 decimals)."""
    parts = []
    for name, df in silver.items():
        total = df.agg(F.count(F.lit(1)).alias("_rows"))
        codes = (df.filter(F.col("data_quality_flags").isNotNull())
                 .select(F.explode(F.split("data_quality_flags", ",")).alias("flag"))
                 .groupBy("flag").agg(F.count(F.lit(1)).alias("flagged_rows")))
        parts.append(codes.crossJoin(total).select(
            F.lit(name).alias("table_name"), "flag", F.col("flagged_rows").cast("long"),
            round_half_up(F.col("flagged_rows").cast("decimal(20,0)") / F.col("_rows"), 4,
                          "decimal(8,4)").alias("share")))
    return _union(parts)


# ------------------------------------------------------------ findings and currency

def check_findings_preserved(silver_invoices: DataFrame, silver_pos: DataFrame,
                             silver_payments: DataFrame, days: int = 3) -> DataFrame:
    """Recounts the business findings on silver: duplicate pairs, non-PO
    invoices, match exceptions, late payments and unpaid invoices."""
    dup = duplicate_partners(silver_invoices.select("invoice_id", "vendor_id", "amount",
                                                    "invoice_date"), days) \
        .agg(F.coalesce(F.sum("later_partners"), F.lit(0)).alias("n")).select(F.lit("duplicate_pairs").alias("finding"), "n")
    inv_counts = silver_invoices.agg(
        F.count_if(F.col("po_id").isNull()).alias("non_po_invoices"),
        F.count_if(F.col("status") == "Unpaid").alias("unpaid_invoices"))
    exc = match_core(silver_invoices.select("po_id", "invoice_id", "amount"),
                     silver_pos.select("po_id", "po_amount")) \
        .agg(F.count_if("_exception").alias("n")).select(F.lit("match_exceptions").alias("finding"), "n")
    due = silver_invoices.select("invoice_id", "due_date")
    late = (silver_payments.select("invoice_id", "payment_date").join(due, "invoice_id")
            .agg(F.count_if(F.col("payment_date") > F.col("due_date")).alias("n"))
            .select(F.lit("late_payments").alias("finding"), "n"))
    stacked = inv_counts.select(F.explode(F.array(
        F.struct(F.lit("non_po_invoices").alias("finding"), F.col("non_po_invoices").alias("n")),
        F.struct(F.lit("unpaid_invoices").alias("finding"), F.col("unpaid_invoices").alias("n")),
    )).alias("r")).select("r.*")
    return _union([dup, stacked, exc, late]).select(
        "finding", F.col("n").cast("long").alias("silver_count"))


def check_fx_conversion(bronze_invoices: DataFrame, silver_invoices: DataFrame,
                        rates: DataFrame) -> DataFrame:
    """Per raw currency code (trimmed, upper-cased): de-duplicated raw
    rows, silver rows, whether a rate exists, silver totals and silver
    rows left unconverted."""
    business = [c for c in bronze_invoices.columns if not c.startswith("_")]
    raw = (bronze_invoices.select(*business).distinct()
           .groupBy(upper_code("currency").alias("currency"))
           .agg(F.count(F.lit(1)).alias("raw_rows")))
    unconverted = (F.col("currency") != "USD") & (F.col("amount_usd") == F.col("amount")) \
        & (F.col("amount") != 0)
    s = (silver_invoices.groupBy(F.col("currency").alias("_scur"))
         .agg(F.count(F.lit(1)).alias("silver_rows"),
              F.sum("amount").cast(TOTAL).alias("total_entered"),
              F.sum("amount_usd").cast(TOTAL).alias("total_usd"),
              F.count_if(unconverted).alias("unconverted_rows")))
    r = rates.select(F.col("currency_code").alias("_rcode")).withColumn("_has", F.lit(True))
    j = (raw.join(s, raw["currency"].eqNullSafe(s["_scur"]), "full")
            .withColumn("currency", F.coalesce("currency", "_scur")))
    j = j.join(bounded_broadcast(r), j["currency"] == r["_rcode"], "left")
    return j.select("currency", F.coalesce("raw_rows", F.lit(0)).cast("long").alias("raw_rows"),
                    F.coalesce("silver_rows", F.lit(0)).cast("long").alias("silver_rows"),
                    F.coalesce("_has", F.lit(False)).alias("has_rate"),
                    "total_entered", "total_usd",
                    F.coalesce("unconverted_rows", F.lit(0)).cast("long").alias("unconverted_rows"))


# ------------------------------------------------------------ gold integrity

def check_scd2(dim_vendor: DataFrame) -> DataFrame:
    """One row: vendors, version rows, multi-version vendors, vendors with
    a bad current row, overlapping and gapped ranges, bad numbering.

    Versions of one vendor are compared in version order through a window
    per vendor; a vendor has at most one version per applied snapshot, so
    each window is small.  ``overlaps`` counts the pairs of versions of one
    vendor whose ranges share a day."""
    from pyspark.sql import Window
    w = Window.partitionBy("vendor_id").orderBy("version_number")
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    rows = dim_vendor.select(
        "vendor_id", "version_number", "is_current", range_start().alias("effective_start_date"),
        "effective_end_date",
        F.lag("effective_end_date").over(w).alias("_prev_end"),
        F.collect_list(F.struct(range_start().alias("effective_start_date"), "effective_end_date")).over(earlier).alias("_earlier"),
        F.row_number().over(w).alias("_pos"))
    shared = F.filter("_earlier", lambda v: (v["effective_start_date"] <= F.col("effective_end_date"))
                      & (v["effective_end_date"] >= F.col("effective_start_date")))
    per = rows.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if("is_current").alias("_cur"),
        F.max("version_number").alias("_maxv"),
        F.max(F.when(F.col("is_current"), F.col("version_number"))).alias("_curv"),
        F.max(F.when(F.col("is_current"), F.col("effective_end_date"))).alias("_cur_end"),
        F.sum(F.size(shared)).alias("_overlaps"),
        F.count_if(F.col("_prev_end").isNotNull()
                   & (F.col("effective_start_date") != F.date_add("_prev_end", 1))).alias("_gaps"),
        F.count_if(F.col("version_number") != F.col("_pos")).alias("_badnum"))
    bad_current = ((F.col("_cur") != 1) | (F.col("_curv") != F.col("_maxv"))
                   | ~F.col("_cur_end").eqNullSafe(F.lit(OPEN_END_DATE).cast("date")))
    return per.agg(
        F.count(F.lit(1)).cast("long").alias("vendors"),
        F.sum("_n").cast("long").alias("version_rows"),
        F.count_if(F.col("_n") > 1).cast("long").alias("multi_version_vendors"),
        F.count_if(bad_current).cast("long").alias("bad_current"),
        F.coalesce(F.sum("_overlaps"), F.lit(0)).cast("long").alias("overlaps"),
        F.coalesce(F.sum("_gaps"), F.lit(0)).cast("long").alias("gaps"),
        F.count_if(F.col("_badnum") > 0).cast("long").alias("bad_numbering"))


def version_binding(fact_name: str, fact: DataFrame, id_col: str, date_col: str,
                    dim_vendor: DataFrame) -> DataFrame:
    """One row for a fact: rows, rows matching no version or several by
    date, rows whose stored key differs from the single match, rows bound
    to a non-current version.  Uses a left range join, so rows without any
    match are seen too."""
    versions = bounded_broadcast(dim_vendor.select(
        F.col("vendor_id").alias("_v"), F.col("vendor_key").alias("_mk"),
        range_start().alias("_s"), F.col("effective_end_date").alias("_e"),
        F.col("is_current").alias("_cur")))
    f = fact.select(F.col(id_col).alias("_id"), "vendor_id", "vendor_key",
                    F.col(date_col).alias("_d"))
    cond = (f["vendor_id"] == versions["_v"]) & (f["_d"] >= versions["_s"]) & (f["_d"] <= versions["_e"])
    per = f.join(versions, cond, "left").groupBy("_id").agg(
        F.count("_mk").alias("_matches"),
        F.first("vendor_key").alias("_stored"),
        F.min("_mk").alias("_match_key"))
    # A repeated key must not multiply the facts bound to it.
    current = bounded_broadcast(dim_vendor.groupBy(F.col("vendor_key").alias("_ck")).agg(
        F.max("is_current").alias("_is_cur")))
    per = per.join(current, per["_stored"] == current["_ck"], "left")
    return per.agg(
        F.count(F.lit(1)).cast("long").alias("fact_rows"),
        F.count_if(F.col("_matches") == 0).cast("long").alias("no_version"),
        F.count_if(F.col("_matches") > 1).cast("long").alias("many_versions"),
        F.count_if((F.col("_matches") == 1) & ~F.col("_stored").eqNullSafe(F.col("_match_key")))
         .cast("long").alias("key_mismatch"),
        F.count_if(F.col("_is_cur") == F.lit(False)).cast("long").alias("historical"),
    ).select(F.lit(fact_name).alias("fact"), "*")


def check_version_binding(fact_po: DataFrame, fact_invoice: DataFrame, fact_payment: DataFrame,
                          dim_vendor: DataFrame) -> DataFrame:
    """Version binding of all three facts; payments bind by their
    invoice's date."""
    inv_dates = fact_invoice.select(F.col("invoice_id").alias("_iid"),
                                    F.col("invoice_date").alias("_bind_date"))
    pay = fact_payment.join(inv_dates, fact_payment["invoice_id"] == inv_dates["_iid"], "left")
    return _union([
        version_binding("fact_purchase_order", fact_po, "po_id", "po_date", dim_vendor),
        version_binding("fact_invoice", fact_invoice, "invoice_id", "invoice_date", dim_vendor),
        version_binding("fact_payment", pay, "payment_id", "_bind_date", dim_vendor),
    ])


def check_calendar(dim_date: DataFrame, fact_po: DataFrame, fact_invoice: DataFrame,
                   fact_payment: DataFrame) -> DataFrame:
    """One row: calendar days, repeated days, missing days between its ends,
    its ends, and distinct fact dates it does not cover."""
    cal = dim_date.agg(
        F.count(F.lit(1)).alias("calendar_days"),
        F.count_distinct("full_date").alias("_distinct"),
        F.min("full_date").alias("min_date"), F.max("full_date").alias("max_date"))
    dates = _union([
        fact_po.select(F.col("po_date").alias("d")),
        fact_po.select(F.col("goods_receipt_date").alias("d")),
        fact_invoice.select(F.col("invoice_date").alias("d")),
        fact_invoice.select(F.col("due_date").alias("d")),
        fact_payment.select(F.col("payment_date").alias("d")),
    ]).filter(F.col("d").isNotNull()).distinct()
    uncovered = dates.join(dim_date.select(F.col("full_date").alias("d")), "d", "left_anti") \
                     .agg(F.count(F.lit(1)).alias("uncovered_dates"))
    return cal.crossJoin(uncovered).select(
        F.col("calendar_days").cast("long"),
        (F.col("calendar_days") - F.col("_distinct")).cast("long").alias("duplicate_days"),
        F.coalesce(F.datediff("max_date", "min_date") + 1 - F.col("_distinct"), F.lit(0))
         .cast("long").alias("gaps"),
        "min_date", "max_date", F.col("uncovered_dates").cast("long"))


def check_stored_measures(fact_payment: DataFrame, fact_invoice: DataFrame) -> DataFrame:
    """Stored day counts recomputed from the dates, mean days to pay and
    late count."""
    inv = fact_invoice.select(F.col("invoice_id").alias("_iid"), "invoice_date", "due_date")
    j = fact_payment.join(inv, fact_payment["invoice_id"] == inv["_iid"], "left")
    dtp = F.datediff("payment_date", "invoice_date")
    late = F.greatest(F.datediff("payment_date", "due_date"), F.lit(0))
    return j.agg(
        F.count(F.lit(1)).cast("long").alias("payments"),
        F.count_if(~F.col("days_to_pay").eqNullSafe(dtp)).cast("long").alias("days_to_pay_mismatch"),
        F.count_if(~F.col("days_late").eqNullSafe(late)).cast("long").alias("days_late_mismatch"),
        F.sum("days_to_pay").alias("_sum"), F.count("days_to_pay").alias("_n"),
        F.count_if("is_late").cast("long").alias("late_count"),
    ).select("payments", "days_to_pay_mismatch", "days_late_mismatch",
             round_half_up(F.col("_sum").cast("decimal(30,4)") / F.col("_n"), 2, "decimal(12,2)")
             .alias("avg_dpo"), "late_count")


# ------------------------------------------------------------ sampling and inventory

def sample_rows(df: DataFrame, key: str, n: int = 100, seed: int = 42) -> DataFrame:
    """A repeatable sample of ``n`` distinct rows (all when fewer): rows
    ordered by a seeded hash of their key, so the choice depends on the
    data and the seed, never on storage order.  Spark keeps only the top
    ``n`` per partition before merging, so nothing large is sorted."""
    h = F.xxhash64(F.col(key), F.lit(seed))
    return df.orderBy(h, F.col(key)).limit(n)


def table_inventory(bronze: dict[str, DataFrame]) -> DataFrame:
    """Per landed table: rows, one source file name and the latest load time."""
    return _union([
        df.agg(F.count(F.lit(1)).cast("long").alias("row_count"),
               F.any_value("_source_file").alias("source_file"),
               F.max("_load_ts").cast("timestamp").alias("last_load_ts"))
          .select(F.lit(name).alias("table_name"), "row_count", "source_file", "last_load_ts")
        for name, df in bronze.items()])
