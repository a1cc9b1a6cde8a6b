"""Gold tables that grow load by load instead of being rebuilt.

Facts are kept in one part per month.  A load writes only the months it touches:
those of its own documents and those holding facts that a late vendor change
moves to another version.  The load's release lists where every month now lies,
so untouched months stay where an earlier load put them, and readers see either
all of a load or nothing of it.

Documents that can't be bound yet (no vendor version on their date, no invoice
for a payment) wait in the release and are tried again with the next load.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import dimensions, facts
from ledgerline.operators.contracts import CONTRACTS, write_rows
from ledgerline.operators.sequencing import number_rows
from ledgerline.operators.sizing import BROADCAST_ROW_LIMIT, bounded_broadcast
from ledgerline.session import checkpoint_root
from ledgerline.sources.releases import current_release, discard, new_release, publish

MONTH = "part_month"
PARTS = "table_name string, part_month date, path string, first_day date, last_day date"


class Fact(NamedTuple):
    key: str
    date: str
    other_dates: tuple[str, ...]
    silver: str


FACTS = {
    "fact_purchase_order": Fact("po_id", "po_date", ("goods_receipt_date",), "silver_purchase_orders"),
    "fact_invoice": Fact("invoice_id", "invoice_date", ("due_date",), "silver_invoices"),
    "fact_payment": Fact("payment_id", "payment_date", (), "silver_payments"),
}
DIMENSIONS = ("dim_vendor", "dim_gl_account", "dim_date")


class UnsettledDocumentsError(ValueError):
    """Documents still wait for a vendor version or an invoice."""


class GrowingTables:
    """Reads the gold tables as one load left them (by default the newest)."""

    def __init__(self, spark: SparkSession, root: str, release: str | None = None):
        self.spark = spark
        self.release = release or current_release(spark, root)
        # One row per table and month.
        self.parts = spark.read.parquet(f"{self.release}/parts").collect() if self.release else []

    def table(self, name: str, months: list | None = None) -> DataFrame:
        """A gold table, or only the given months of a fact."""
        schema = CONTRACTS[name].schema
        if name in DIMENSIONS:
            paths = [f"{self.release}/{name}"] if self.release else []
        else:
            paths = [p["path"] for p in self.parts if p["table_name"] == name
                     and (months is None or p[MONTH] in months)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths).select(schema.fieldNames())

    def waiting(self, name: str) -> DataFrame:
        """Cleaned documents that the named fact can't take yet."""
        schema = _source_schema(name)
        if self.release is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.release}/waiting/{name}")

    def require_settled(self) -> None:
        """Raise if any document still waits."""
        left = {name: self.waiting(name).count() for name in FACTS}
        if any(left.values()):
            raise UnsettledDocumentsError(", ".join(f"{n}: {c} waiting" for n, c in left.items() if c))


def _source_columns(name: str) -> list[str]:
    """Columns of a cleaned document that its fact keeps: enough to build the
    fact row anew."""
    kept = set(CONTRACTS[name].schema.fieldNames())
    return [c for c in CONTRACTS[FACTS[name].silver].schema.fieldNames() if c in kept]


def _source_schema(name: str):
    silver = CONTRACTS[FACTS[name].silver].schema
    return type(silver)([silver[c] for c in _source_columns(name)])


def _extended_accounts(old: DataFrame, accounts: DataFrame) -> DataFrame:
    """The account dimension after a new account list: known accounts keep their
    keys and take new attributes, new ones get higher keys."""
    known = old.select("account_key", "account_id")
    keyed = accounts.dropDuplicates(["account_id"]).join(known, "account_id", "full_outer")
    kept = keyed.where("account_key is not null").join(
        old.select("account_id", *[F.col(c).alias(f"old_{c}") for c in ("account_name", "cost_center", "department")]),
        "account_id").select("account_key", "account_id", *[
            F.coalesce(c, f"old_{c}").alias(c) for c in ("account_name", "cost_center", "department")])
    highest = old.agg(F.coalesce(F.max("account_key"), F.lit(0))).first()[0]
    added = number_rows(keyed.where("account_key is null").drop("account_key"), [F.col("account_id")],
                        "account_key", start=highest + 1)
    return kept.unionByName(added.select(kept.columns))


def _months(dates: DataFrame) -> set:
    """The months of a one-column table of dates: a short list."""
    return {r[0] for r in dates.select(F.trunc(dates.columns[0], "month")).distinct().collect()}


def _one_per_key(rows: DataFrame, key: str) -> DataFrame:
    # The smallest row, so that reading the plan twice gives the same one.
    return rows.groupBy(F.col(key).alias("_key")).agg(F.min(F.struct(*rows.columns)).alias("_row")).select("_row.*")


def _not_stored(rows: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """One row per key of ``rows`` that is not among the ``stored`` keys.

    A hash per key is moved to find those that stand more than once; whole rows
    are compared only for them, or all of them where they are too many to
    broadcast."""
    hashed = rows.withColumn("_hash", F.xxhash64(key))
    checkpoint_root(rows.sparkSession)
    repeated = (hashed.select("_hash").unionByName(stored.select(F.xxhash64(key).alias("_hash")))
                      .groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash").checkpoint())
    if repeated.limit(BROADCAST_ROW_LIMIT + 1).count() > BROADCAST_ROW_LIMIT:
        return _one_per_key(rows, key).join(stored, key, "left_anti")
    again = hashed.join(F.broadcast(repeated), "_hash", "left_semi").drop("_hash")
    known = stored.where(F.col(key).isNotNull()).join(
        F.broadcast(repeated), F.xxhash64(key) == F.col("_hash"), "left_semi")
    return hashed.join(F.broadcast(repeated), "_hash", "left_anti").drop("_hash").unionByName(
        _one_per_key(again, key).join(known, key, "left_anti"))


def _bound_date(name: str) -> Column:
    """The date whose vendor version a stored fact carries: a payment has that of
    its invoice."""
    return F.expr("date_sub(payment_date, days_to_pay)") if name == "fact_payment" else F.col(FACTS[name].date)


def _moved_months(name: str, stored: DataFrame, inserted: DataFrame, accounts: DataFrame) -> set:
    """Months of stored facts whose keys this load changes."""
    date = FACTS[name].date
    since = bounded_broadcast(
        inserted.where("version_number > 1").select("vendor_id", dimensions.range_start().alias("since")))
    moved = _months(stored.join(since, "vendor_id").where(_bound_date(name) >= F.col("since")).select(date))
    if name == "fact_invoice":
        found = accounts.select(F.col("account_id").alias("gl_account_id"))
        moved |= _months(stored.where("account_key is null").join(found, "gl_account_id", "left_semi").select(date))
    return moved


def _rebound_payments(stored: DataFrame, vendors: DataFrame) -> DataFrame:
    """Stored payments with the key that their invoice has now; its vendor and date
    are known from the payment, so the invoices are not read."""
    dated = stored.drop("vendor_key").withColumn("_invoice_date", _bound_date("fact_payment"))
    return dimensions.bind_version(dated, vendors, "_invoice_date").select(stored.columns)


def apply_load(spark: SparkSession, root: str, documents: dict[str, DataFrame], accounts: DataFrame,
               snapshot: DataFrame | None = None,
               tracked: tuple[str, ...] = ("category", "payment_terms")) -> GrowingTables:
    """Add one load to the gold tables below ``root`` and return them.

    ``documents`` holds cleaned purchase orders, invoices and payments by the name
    of their fact (any may be missing), ``accounts`` the cleaned account list and
    ``snapshot`` one cleaned vendor snapshot, if the load brings one.  Documents
    that are stored already are left out, so repeating a load changes nothing, and
    a load that was stopped can simply be run again.  A row that misses a required
    value fails the load and leaves the tables as they were."""
    before = GrowingTables(spark, root)
    release = new_release(spark, root)
    try:
        _write_load(before, release, documents, accounts, snapshot, tracked)
    except Exception:
        discard(spark, release)
        raise
    publish(spark, release)
    return GrowingTables(spark, root, release)


def _write_load(before: GrowingTables, release: str, documents: dict[str, DataFrame], accounts: DataFrame,
                snapshot: DataFrame | None, tracked: tuple[str, ...]) -> None:
    spark = before.spark
    old_vendors = before.table("dim_vendor")
    vendors = old_vendors
    if snapshot is not None:
        vendors = (dimensions.scd2_initial(snapshot) if before.release is None else
                   dimensions.scd2_merge(old_vendors, snapshot, tracked, strict_dates=False))
    write_rows(vendors, f"{release}/dim_vendor", CONTRACTS["dim_vendor"])
    write_rows(_extended_accounts(before.table("dim_gl_account"), accounts),
               f"{release}/dim_gl_account", CONTRACTS["dim_gl_account"])
    vendors = spark.read.parquet(f"{release}/dim_vendor")
    accounts = spark.read.parquet(f"{release}/dim_gl_account")
    inserted = vendors.join(old_vendors.select("vendor_key"), "vendor_key", "left_anti")
    parts = {(p["table_name"], p[MONTH]): p.asDict() for p in before.parts}

    def invoices() -> DataFrame:
        paths = [p["path"] for (table, _), p in parts.items() if table == "fact_invoice"]
        schema = CONTRACTS["fact_invoice"].schema
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    build = {
        "fact_purchase_order": lambda rows: facts.fact_purchase_order(rows, vendors),
        "fact_invoice": lambda rows: facts.fact_invoice(rows, vendors, accounts),
        "fact_payment": lambda rows: facts.fact_payment(rows, invoices()),
    }
    for name, fact in FACTS.items():
        columns, contract = _source_columns(name), CONTRACTS[name]
        new = before.waiting(name)
        if name in documents:
            new = new.unionByName(documents[name].select(columns))
            # A document that is stored already lies in the month of its date.
            dated = _months(documents[name].select(fact.date))
            new = _not_stored(new, before.table(name, list(dated)).select(fact.key), fact.key)
        moved = _moved_months(name, before.table(name), inserted, accounts)
        gaining = _months(new.select(fact.date)) - moved
        # Moved months are bound anew, others only gain rows.
        stale = before.table(name, list(moved))
        rows = (_rebound_payments(stale, vendors) if name == "fact_payment" else build[name](stale.select(columns)))
        rows = rows.unionByName(before.table(name, list(gaining))).unionByName(build[name](new))
        # Documents that can't be bound yet are written beside the months, where no
        # reader of the fact looks, and kept from there.
        is_bound = F.col("vendor_key").isNotNull()
        folder = f"{release}/{name}"
        write_rows(rows.withColumn(MONTH, F.when(is_bound, F.trunc(fact.date, "month"))), folder,
                   contract, [MONTH], checked=is_bound)
        written = spark.read.schema(contract.schema.add(MONTH, "date")).parquet(folder)
        written.where(F.col(MONTH).isNull()).select(columns).write.parquet(f"{release}/waiting/{name}")
        days = [F.col(c) for c in (fact.date, *fact.other_dates)]
        spans = written.where(F.col(MONTH).isNotNull()).groupBy(MONTH).agg(
            F.min(F.least(*days) if len(days) > 1 else days[0]).alias("first_day"),
            F.max(F.greatest(*days) if len(days) > 1 else days[0]).alias("last_day"))
        for span in spans.collect():
            parts[name, span[MONTH]] = {"table_name": name, "path": f"{folder}/{MONTH}={span[MONTH]}",
                                        **span.asDict()}

    spark.createDataFrame([tuple(p[c.split()[0]] for c in PARTS.split(", ")) for p in parts.values()],
                          PARTS).coalesce(1).write.parquet(f"{release}/parts")
    start, end = dimensions.padded_years([p["first_day"] for p in parts.values()],
                                         [p["last_day"] for p in parts.values()])
    write_rows(dimensions.dim_date(spark, start, end), f"{release}/dim_date", CONTRACTS["dim_date"])
