"""The layered warehouse over one folder of raw extracts.

``Warehouse`` defines the silver and gold layers over the raw extracts
and writes each table the first time a job needs it, after the tables it
reads and no others, every write gated by its contract check, below a work folder on shared storage.  Reports then read the
written tables, so the cleaning, the SCD2 replay and the version binding
run once rather than once per report, and each report's lineage starts
at a Parquet scan.  Bronze is landed by ``land()``.

``warehouse_for`` keeps one warehouse per (session, data folder) in this
process, so jobs run one after another share its layers; when an extract's
files change, the next job starts a new one.
"""

from __future__ import annotations

import datetime as dt
import os
import threading
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import cleaning, dimensions, facts
from ledgerline.operators.contracts import CONTRACTS, write_checked
from ledgerline.plans.scd2_replay import replay_snapshots
from ledgerline.session import checkpoint_root, fingerprint, new_work_dir
from ledgerline.sources.bronze import (bronze_extract, bronze_table, has_bronze, land_extracts,
                                       read_landed)
from ledgerline.sources.extracts import ALL_EXTRACTS, extract_path, read_extract
from ledgerline.sources.releases import current_release

SILVER_TABLES = ("silver_gl_accounts", "silver_vendors", "silver_purchase_orders",
                 "silver_invoices", "silver_payments")
GOLD_TABLES = ("dim_date", "dim_gl_account", "dim_vendor", "fact_purchase_order",
               "fact_invoice", "fact_payment")
FACT_TABLES = ("fact_purchase_order", "fact_invoice", "fact_payment")


def _date_range(*cols: str) -> dict:
    """The extremes of a fact's dates, found while its contract is checked."""
    lo, hi = [F.min(c) for c in cols], [F.max(c) for c in cols]
    return {"lo": F.least(*lo) if len(lo) > 1 else lo[0],
            "hi": F.greatest(*hi) if len(hi) > 1 else hi[0]}


def extracts_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Changes when any extract in the folder is replaced."""
    return fingerprint(spark, [extract_path(data_dir, name) for name in ALL_EXTRACTS])


class Warehouse:
    def __init__(self, spark: SparkSession, data_dir: str, root: str | None = None,
                 load_ts: dt.datetime | None = None,
                 tracked: tuple[str, ...] = ("category", "payment_terms"),
                 loaded: str | None = None):
        """``loaded`` names a root whose bronze tables take the place of the
        extracts of the same name in ``data_dir``."""
        self.spark = spark
        self.loaded = loaded
        self.data_dir = data_dir.rstrip("/")
        self.root = (root or new_work_dir(spark, "warehouse")).rstrip("/")
        self.load_ts = load_ts or dt.datetime.now().replace(microsecond=0)
        self.tracked = tracked
        self.source = extracts_fingerprint(spark, self.data_dir)
        self.landed = None
        self.written: dict[str, DataFrame] = {}
        self.metrics: dict[str, dict] = {}
        self._lock = threading.RLock()
        self._locks = {name: threading.RLock() for name in SILVER_TABLES + GOLD_TABLES}

    # ------------------------------------------------------------ raw / bronze
    def raw(self, name: str) -> DataFrame:
        if self.loaded and has_bronze(self.spark, self.loaded, name):
            return bronze_extract(self.spark, self.loaded, name)
        return read_extract(self.spark, self.data_dir, name)

    def bronze_rows(self, name: str) -> DataFrame:
        """Bronze rows of one extract, computed from the extract: verbatim
        text with lineage."""
        return read_landed(self.spark, self.data_dir, name, self.load_ts)

    def land(self) -> DataFrame:
        """Write every extract as a bronze table (replacing the previous
        load) and return rows landed per table.  Each extract's columns are
        checked against its declared schema before anything is written."""
        with self._lock:
            if self.landed is None:
                self.landed = land_extracts(self.spark, self.data_dir, self.root, self.load_ts)
            return self.landed

    def bronze(self, name: str) -> DataFrame:
        """A written bronze table (lands the extracts if needed)."""
        self.land()
        return bronze_table(self.spark, self.root, name)

    # ------------------------------------------------------------ silver (lazy)
    def clean(self, name: str) -> DataFrame:
        """The silver rows of one extract, computed from the raw extract."""
        rates = self.raw("fx_rates")
        if name == "silver_gl_accounts":
            return cleaning.clean_gl_accounts(self.raw("gl_accounts"))
        if name == "silver_vendors":
            return cleaning.clean_vendors(self.raw("vendor_snapshots"))
        if name == "silver_purchase_orders":
            return cleaning.clean_purchase_orders(self.raw("purchase_orders"), rates)
        if name == "silver_invoices":
            return cleaning.clean_invoices(self.raw("invoices"), rates)
        if name == "silver_payments":
            return cleaning.clean_payments(self.raw("payments"), rates)
        raise KeyError(name)

    # ------------------------------------------------------------ build
    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def table(self, name: str) -> DataFrame:
        """A written silver or gold table.  On first use it is built, with
        only the tables it reads: a fault in payments leaves invoices
        usable."""
        # Locks are taken from a table to its inputs, so threads can't block
        # each other in a circle.
        with self._locks[name]:
            if name not in self.written:
                self.written[name] = self._write(name)
            return self.written[name].select(CONTRACTS[name].schema.fieldNames())

    def _write(self, name: str) -> DataFrame:
        """Build one table from its inputs, gated by its contract check."""
        if name in SILVER_TABLES:
            part = ["snapshot_no"] if name == "silver_vendors" else None
            observe = {"snapshots": F.sort_array(F.collect_set("snapshot_no"))} if part else None
            return self._checked(name, self.clean(name), observe, part)
        if name == "dim_gl_account":
            return self._checked(name, dimensions.dim_gl_account(self.table("silver_gl_accounts")))
        if name == "dim_vendor":
            vendors = self.table("silver_vendors")
            # The state belongs to these very snapshots and tracked columns, and
            # outlives the process: a restart resumes from it.
            source = (current_release(self.spark, f"{self.loaded}/bronze") if self.loaded
                      else extract_path(self.data_dir, "vendor_snapshots"))
            state = "-".join([fingerprint(self.spark, [source]), *self.tracked])
            return replay_snapshots(vendors, f"{checkpoint_root(self.spark)}/vendor-history/{state}", self.tracked,
                                    numbers=list(self.metrics["silver_vendors"]["snapshots"]),
                                    final_path=self.path("dim_vendor"))
        if name == "fact_purchase_order":
            return self._checked(name, facts.fact_purchase_order(
                self.table("silver_purchase_orders"), self.table("dim_vendor")),
                _date_range("po_date", "goods_receipt_date"))
        if name == "fact_invoice":
            return self._checked(name, facts.fact_invoice(
                self.table("silver_invoices"), self.table("dim_vendor"), self.table("dim_gl_account")),
                _date_range("invoice_date", "due_date"))
        if name == "fact_payment":
            return self._checked(name, facts.fact_payment(
                self.table("silver_payments"), self.table("fact_invoice")), _date_range("payment_date"))
        if name == "dim_date":
            # The calendar covers every fact date.
            _in_parallel([lambda n=n: self.table(n) for n in FACT_TABLES])
            bounds = [self.metrics[n] for n in FACT_TABLES]
            start, end = dimensions.padded_years([b["lo"] for b in bounds if b.get("lo")],
                                                 [b["hi"] for b in bounds if b.get("hi")])
            return self._checked(name, dimensions.dim_date(self.spark, start, end))
        raise KeyError(name)

    def _checked(self, name: str, df: DataFrame, observe: dict | None = None,
                 partition_by: list[str] | None = None) -> DataFrame:
        self.metrics[name] = {}
        return write_checked(df, self.path(name), CONTRACTS[name], partition_by=partition_by,
                             observe=observe, metrics_out=self.metrics[name])

    def build(self) -> "Warehouse":
        """Write every silver and gold table; those that do not depend on each
        other run as concurrent Spark jobs."""
        _in_parallel([lambda n=n: self.table(n) for n in SILVER_TABLES])
        _in_parallel([lambda n=n: self.table(n) for n in GOLD_TABLES])
        return self

    def register_views(self, prefix: str = "") -> list[str]:
        """Register every written silver and gold table as a temporary view
        (``prefix`` + table name), so the layers can be queried with SQL."""
        names = []
        for name in SILVER_TABLES + GOLD_TABLES:
            view = f"{prefix}{name}"
            self.table(name).createOrReplaceTempView(view)
            names.append(view)
        return names

    def row_counts(self, tables=GOLD_TABLES) -> DataFrame:
        rows = [(t, self.table(t).count()) for t in tables]
        return self.spark.createDataFrame(rows, "table_name string, row_count bigint")


def _in_parallel(tasks: list) -> list:
    """Run independent write steps as concurrent Spark jobs; results in
    task order.  The first failure is raised after all steps finish."""
    if len(tasks) == 1:
        return [tasks[0]()]
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


_CACHE: dict[tuple[str, str], Warehouse] = {}
_LOCK = threading.Lock()


def _key(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    return (spark.sparkContext.applicationId,
            os.path.abspath(data_dir) if "://" not in data_dir else data_dir)


def refresh_warehouse(spark: SparkSession, data_dir: str, root: str | None = None) -> Warehouse:
    """Land, clean and model everything from the raw extracts in
    dependency order, each write gated by its contract check.  Rerunning
    with the same ``root`` rewrites the same tables; the vendor history
    resumes from its last completed snapshot.  The result becomes the
    warehouse later jobs in this session read."""
    wh = Warehouse(spark, data_dir, root=root)
    wh.land()
    wh.build()
    with _LOCK:
        _CACHE[_key(spark, data_dir)] = wh
    return wh


def warehouse_for(spark: SparkSession, data_dir: str) -> Warehouse:
    """The warehouse for ``data_dir`` in this session.  Its layers are
    written on first use, each table with only what it reads, and shared by
    every later job until an extract changes."""
    key = _key(spark, data_dir)
    with _LOCK:
        wh = _CACHE.get(key)
        # Extracts that changed since make every layer over them stale.
        if wh is None or wh.source != extracts_fingerprint(spark, data_dir):
            wh = Warehouse(spark, data_dir)
            _CACHE[key] = wh
        return wh
