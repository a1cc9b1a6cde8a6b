"""Named jobs: each takes a session and the folder holding the raw
extracts (``<name>.parquet`` per table) and returns a DataFrame.

Jobs share one warehouse per session and folder (see ``warehouse_for``),
which writes each layer once, on first need, every write gated by its
contract check; jobs then start from those Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline import session
from ledgerline.functions.aging import DEFAULT_AS_OF
from ledgerline.operators import (approx, budget, checks, clusters, contracts, facts,
                                  measures, payables, reports, spend_risk)
from ledgerline.plans import bi_model, close_pack, exports, scd2_replay, warehouse
from ledgerline.plans.warehouse import warehouse_for
from ledgerline.sources import extracts
from ledgerline.streaming import jobs as streams

# The fiscal year that ends with the extracts.
FISCAL_YEAR = ("2025-04-01", "2026-03-31")


def _warehouse(spark: SparkSession, data_dir: str):
    return warehouse_for(spark, data_dir)


# ------------------------------------------------------------ silver and gold tables

def clean_vendor_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver vendor rows of every snapshot."""
    return _warehouse(spark, data_dir).table("silver_vendors")


def clean_purchase_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver purchase orders: typed, USD-converted, flagged; exact repeats removed."""
    return _warehouse(spark, data_dir).table("silver_purchase_orders")


def clean_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver invoices: typed, USD-converted, flagged; near-duplicates and non-PO spend kept."""
    return _warehouse(spark, data_dir).table("silver_invoices")


def clean_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver payments: typed, USD-converted, flagged; exact repeats removed."""
    return _warehouse(spark, data_dir).table("silver_payments")


def clean_gl_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver expense accounts: trimmed, cost centres upper-cased, exact repeats removed."""
    return _warehouse(spark, data_dir).table("silver_gl_accounts")


def build_dim_gl_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 1 account dimension with keys 1.. in account id order."""
    return _warehouse(spark, data_dir).table("dim_gl_account")


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar covering every fact date, with an April-start fiscal year."""
    return _warehouse(spark, data_dir).table("dim_date")


def scd2_replay_all_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 2 vendor dimension after replaying every snapshot in order."""
    return _warehouse(spark, data_dir).table("dim_vendor")


def build_fact_purchase_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase-order fact bound to the vendor version on the order date."""
    return _warehouse(spark, data_dir).table("fact_purchase_order")


def build_fact_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice fact bound to the vendor version on the invoice date and to the account."""
    return _warehouse(spark, data_dir).table("fact_invoice")


def build_fact_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment fact with the invoice's vendor version and stored day counts."""
    return _warehouse(spark, data_dir).table("fact_payment")


# ------------------------------------------------------------ reports

def dpo_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days payable outstanding per vendor against agreed terms, slowest first."""
    g = _warehouse(spark, data_dir)
    return reports.dpo_by_vendor(g.table("fact_invoice"), g.table("fact_payment"),
                                 g.table("dim_vendor"))


def ap_aging_buckets(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Unpaid invoices by days past due as of ``as_of``, one row per bucket."""
    return reports.ap_aging(_warehouse(spark, data_dir).table("fact_invoice"), as_of)


def vendor_spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendors ranked by spend with running share and the core-80% segment."""
    g = _warehouse(spark, data_dir)
    return reports.spend_concentration(g.table("fact_invoice"), g.table("dim_vendor"))


def duplicate_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suspected duplicate invoice pairs with the recommended action."""
    g = _warehouse(spark, data_dir)
    return reports.duplicate_invoices(g.table("fact_invoice"), g.table("dim_vendor"))


def three_way_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed total per PO against the ordered amount with 5% tolerance exceptions."""
    g = _warehouse(spark, data_dir)
    return reports.three_way_match(g.table("fact_invoice"), g.table("fact_purchase_order"),
                                   g.table("dim_vendor"))


def vendor_history_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices of re-versioned vendors with the terms then in force beside today's."""
    g = _warehouse(spark, data_dir)
    return reports.vendor_history(g.table("fact_invoice"), g.table("dim_vendor"))


def duplicate_pairs_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate pairs labelled with the vendor version of the first invoice."""
    g = _warehouse(spark, data_dir)
    return reports.duplicate_pairs_view(g.table("fact_invoice"), g.table("dim_vendor"))


def three_way_match_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-way match with USD totals, bound vendor attributes and exact tests."""
    g = _warehouse(spark, data_dir)
    return reports.three_way_match_view(g.table("fact_invoice"), g.table("fact_purchase_order"),
                                        g.table("dim_vendor"))


def spend_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice count and entered and USD totals per currency."""
    return reports.spend_by_currency(_warehouse(spark, data_dir).table("silver_invoices"))


def vendor_version_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice activity per version of each multi-version vendor."""
    g = _warehouse(spark, data_dir)
    return reports.vendor_version_activity(g.table("fact_invoice"), g.table("dim_vendor"))


def vendor_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, changed and renamed vendors between consecutive snapshots.  The
    counts per snapshot and change type are registered as the temporary
    view ``vendor_snapshot_change_counts``."""
    changes = reports.vendor_changes(_warehouse(spark, data_dir).table("silver_vendors"))
    reports.vendor_change_counts(changes).createOrReplaceTempView("vendor_snapshot_change_counts")
    return changes


def late_payment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall payment lateness in one row."""
    return reports.late_payment_profile(_warehouse(spark, data_dir).table("fact_payment"))


def unbilled_purchase_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase orders no invoice refers to (open commitments)."""
    g = _warehouse(spark, data_dir)
    return reports.unbilled_purchase_orders(g.table("fact_purchase_order"), g.table("fact_invoice"))


def variance_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match exceptions split into duplicate billing and mispricing."""
    g = _warehouse(spark, data_dir)
    return reports.variance_attribution(g.table("fact_invoice"), g.table("fact_purchase_order"))


def payment_run_proposal(spark: SparkSession, data_dir: str, run_date=DEFAULT_AS_OF) -> DataFrame:
    """Whether the next payment run pays, defers or holds each unpaid invoice."""
    g = _warehouse(spark, data_dir)
    return reports.payment_run_proposal(g.table("fact_invoice"), g.table("fact_purchase_order"), run_date)


def vendor_risk_scorecard(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per billed vendor combining spend, speed, exposure and exceptions."""
    g = _warehouse(spark, data_dir)
    return reports.vendor_risk_scorecard(g.table("fact_invoice"), g.table("fact_payment"),
                                         g.table("fact_purchase_order"), g.table("dim_vendor"),
                                         as_of)


def payables_control_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices whose balances by status and by payments differ, with the reason."""
    g = _warehouse(spark, data_dir)
    return payables.control_reconciliation(g.table("fact_invoice"), g.table("fact_payment"))


def cash_requirements_forecast(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Cash needed per week and currency, by due dates and vendors' usual delays."""
    g = _warehouse(spark, data_dir)
    return payables.cash_requirements(g.table("fact_invoice"), g.table("fact_payment"), as_of)


def received_not_invoiced_history(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Owed for goods received but not invoiced, per month end and vendor category."""
    g = _warehouse(spark, data_dir)
    return payables.received_not_invoiced(g.table("fact_purchase_order"), g.table("fact_invoice"),
                                          g.table("dim_vendor"), g.raw("fx_rates"), as_of)


def purchase_to_pay_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paths from order to payment with their frequency, value and duration."""
    g = _warehouse(spark, data_dir)
    return payables.purchase_paths(g.table("fact_purchase_order"), g.table("fact_invoice"), g.table("fact_payment"))


def supplier_statement_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open items of vendors' latest statements against our unpaid invoices."""
    return payables.statement_reconciliation(extracts.read_extract(spark, data_dir, "vendor_statements"),
                                             _warehouse(spark, data_dir).table("silver_invoices"))


# ------------------------------------------------------------ measures and dashboard data

def invoice_measures_by_slice(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Dashboard measures per vendor category and month of each fact's date."""
    g = _warehouse(spark, data_dir)
    return measures.invoice_measures_by_slice(g.table("fact_invoice"), g.table("fact_payment"),
                                              g.table("dim_vendor"), as_of)


def ap_kpis(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Outstanding, overdue, overdue share, mean days to pay and overdue count."""
    g = _warehouse(spark, data_dir)
    return measures.ap_kpis(g.table("fact_invoice"), g.table("fact_payment"), as_of)


def outstanding_by_bucket(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Outstanding USD per region, category and aging bucket."""
    g = _warehouse(spark, data_dir)
    return measures.outstanding_by_bucket(g.table("fact_invoice"), g.table("dim_vendor"), as_of)


def monthly_invoiced_vs_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """USD invoiced by invoice month beside USD paid by payment month."""
    g = _warehouse(spark, data_dir)
    return measures.monthly_invoiced_vs_paid(g.table("fact_invoice"), g.table("fact_payment"))


def top_overdue_invoices(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                         k: int = 10) -> DataFrame:
    """The ``k`` most overdue unpaid invoices (a top-k table)."""
    g = _warehouse(spark, data_dir)
    return measures.top_overdue_invoices(g.table("fact_invoice"), g.table("dim_vendor"), as_of, k)


def risk_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate pair count and exposure, and match exceptions, in one row."""
    g = _warehouse(spark, data_dir)
    return measures.risk_kpis(g.table("fact_invoice"), g.table("fact_purchase_order"))


def ap_dashboard_pages(spark: SparkSession, data_dir: str, dates: tuple = FISCAL_YEAR,
                       as_of=DEFAULT_AS_OF, filters: dict[str, list] | None = None) -> DataFrame:
    """The payables page for a date range under every choice of category and region."""
    g = _warehouse(spark, data_dir)
    return measures.dashboard_pages(g.table("fact_invoice"), g.table("fact_payment"), g.table("dim_vendor"),
                                    dates, as_of, filters)


def spend_risk_dashboard_pages(spark: SparkSession, data_dir: str, filters: dict[str, list] | None = None) -> DataFrame:
    """The vendor spend and risk page under every choice of category and region."""
    g = _warehouse(spark, data_dir)
    return spend_risk.spend_risk_pages(g.table("fact_invoice"), g.table("fact_purchase_order"), g.table("dim_vendor"),
                                       filters)


def match_exception_invoices(spark: SparkSession, data_dir: str, filters: dict[str, list] | None = None) -> DataFrame:
    """Every invoice behind a three-way match exception."""
    g = _warehouse(spark, data_dir)
    return spend_risk.exception_invoices(g.table("fact_invoice"), g.table("fact_purchase_order"), g.table("dim_vendor"),
                                         filters)


def payables_balance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening, invoiced, paid and closing payables per month, aged as they stood then."""
    g = _warehouse(spark, data_dir)
    return measures.balance_history(g.table("fact_invoice"), g.table("fact_payment"))


def vendor_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per vendor name with the share held by names spending at least as much."""
    g = _warehouse(spark, data_dir)
    return measures.vendor_pareto(g.table("fact_invoice"), g.table("dim_vendor"))


def spend_by_category_at_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    """USD invoiced by the category in force on each invoice date."""
    g = _warehouse(spark, data_dir)
    return measures.spend_by_category_at_invoice(g.table("fact_invoice"), g.table("dim_vendor"))


def match_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent variance per vendor and PO, one column per exception type."""
    return measures.match_matrix(three_way_match_view(spark, data_dir))


def paid_same_period_last_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """USD paid per calendar month beside the same month a year earlier."""
    g = _warehouse(spark, data_dir)
    return measures.paid_same_period_last_year(g.table("fact_payment"), g.table("dim_date"))


def paid_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change in USD paid against the prior calendar month."""
    g = _warehouse(spark, data_dir)
    return measures.paid_month_over_month(g.table("fact_payment"), g.table("dim_date"))


def invoice_aging_columns(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every invoice with days overdue, bucket and sort key when unpaid."""
    return measures.invoice_aging_columns(_warehouse(spark, data_dir).table("fact_invoice"), as_of)


def spend_by_fiscal_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """USD invoiced and paid per fiscal year and period."""
    g = _warehouse(spark, data_dir)
    return measures.spend_by_fiscal_period(g.table("fact_invoice"), g.table("fact_payment"),
                                           g.table("dim_date"))


# ------------------------------------------------------------ cost centres and budget

def invoices_with_cost_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each invoice with its department and cost centre."""
    g = _warehouse(spark, data_dir)
    return budget.invoices_with_cost_center(g.table("fact_invoice"), g.table("dim_gl_account"))


def cost_center_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """USD per department and cost centre of the account list, with a total row."""
    g = _warehouse(spark, data_dir)
    return budget.cost_center_spend(g.table("fact_invoice"), g.table("dim_gl_account"))


def budget_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual USD per budgeted department against its budget, with a total row."""
    g = _warehouse(spark, data_dir)
    return budget.budget_vs_actual(g.table("fact_invoice"), g.table("dim_gl_account"),
                                   g.raw("dept_budgets"))


# ------------------------------------------------------------ landing and checks

def _bronze_all(g, names=None) -> dict:
    return {n: g.bronze(n) for n in (names or extracts.ALL_EXTRACTS)}


def land_raw_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every extract verbatim as bronze with lineage; rows landed per table."""
    return _warehouse(spark, data_dir).land()


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys repeated within a landed extract, with count and first and last row."""
    bronze = _bronze_all(_warehouse(spark, data_dir), extracts.BUSINESS_EXTRACTS)
    return checks.check_unique_keys(bronze)


def table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, source file and latest load time per bronze table."""
    return checks.table_inventory(_bronze_all(_warehouse(spark, data_dir)))


def diff_source_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiset comparison of each extract with its bronze copy."""
    g = _warehouse(spark, data_dir)
    return checks._union([
        checks.diff_tables(n, checks.empty_as_null(g.raw(n)), g.bronze(n))
        for n in extracts.BUSINESS_EXTRACTS])


def profile_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variants, padding, blanks, NULLs and unmapped values of labelled columns."""
    return checks.profile_text_columns(_bronze_all(_warehouse(spark, data_dir),
                                                   tuple(checks.PROFILED_TEXT)))


def profile_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw date values per layout, unparseable and missing."""
    return checks.profile_date_formats(_bronze_all(_warehouse(spark, data_dir),
                                                   tuple(checks.PROFILED_DATES)))


def audit_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed vendor terms and regions per snapshot, and any left
    unflagged.  The flagged vendor rows are registered as the temporary
    view ``flagged_vendor_rows``."""
    g = _warehouse(spark, data_dir)
    checks.flagged_vendor_rows(g.table("silver_vendors")).createOrReplaceTempView(
        "flagged_vendor_rows")
    return checks.audit_imputation(g.bronze("vendor_snapshots"), g.table("silver_vendors"))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan counts for every reference between silver and gold tables."""
    g = _warehouse(spark, data_dir)
    t = g.table
    return checks.check_foreign_keys(
        t("silver_vendors"), t("silver_purchase_orders"), t("silver_invoices"),
        t("silver_payments"), t("silver_gl_accounts"), t("fact_purchase_order"),
        t("fact_invoice"), t("fact_payment"), t("dim_vendor"), t("dim_gl_account"))


def check_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every silver and gold table against its declared columns and required values."""
    g = _warehouse(spark, data_dir)
    return checks._union([contracts.check_contract(g.table(n), contracts.CONTRACTS[n]) for n in warehouse.SILVER_TABLES + warehouse.GOLD_TABLES])


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts and USD totals from bronze to silver to gold."""
    g = _warehouse(spark, data_dir)
    rates = g.raw("fx_rates")
    return checks._union([
        checks.reconcile_entity("purchase_orders", g.bronze("purchase_orders"), rates,
                                g.table("silver_purchase_orders"), g.table("fact_purchase_order"),
                                "po_amount_usd"),
        checks.reconcile_entity("invoices", g.bronze("invoices"), rates,
                                g.table("silver_invoices"), g.table("fact_invoice"), "amount_usd"),
        checks.reconcile_entity("payments", g.bronze("payments"), rates,
                                g.table("silver_payments"), g.table("fact_payment"),
                                "amount_paid_usd"),
    ])


def check_findings_preserved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business findings recounted on silver to show cleaning kept them."""
    g = _warehouse(spark, data_dir)
    return checks.check_findings_preserved(g.table("silver_invoices"),
                                           g.table("silver_purchase_orders"),
                                           g.table("silver_payments"))


def check_fx_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Currency conversion per raw currency: rows, rates and totals."""
    g = _warehouse(spark, data_dir)
    return checks.check_fx_conversion(g.bronze("invoices"), g.table("silver_invoices"),
                                      g.raw("fx_rates"))


def check_scd2_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows, numbering, overlaps and gaps of the vendor history."""
    return checks.check_scd2(_warehouse(spark, data_dir).table("dim_vendor"))


def check_version_binding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fact row matches one vendor version and its stored key agrees."""
    g = _warehouse(spark, data_dir)
    return checks.check_version_binding(g.table("fact_purchase_order"), g.table("fact_invoice"),
                                        g.table("fact_payment"), g.table("dim_vendor"))


def check_calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar is distinct, gap-free and covers every fact date."""
    g = _warehouse(spark, data_dir)
    return checks.check_calendar(g.table("dim_date"), g.table("fact_purchase_order"),
                                 g.table("fact_invoice"), g.table("fact_payment"))


def check_stored_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored payment day counts recomputed from dates; mean days and late count."""
    g = _warehouse(spark, data_dir)
    return checks.check_stored_measures(g.table("fact_payment"), g.table("fact_invoice"))


def sample_rows(spark: SparkSession, data_dir: str, n: int = 100, seed: int = 42) -> DataFrame:
    """A repeatable sample of ``n`` silver invoices chosen by a seeded key hash."""
    return checks.sample_rows(_warehouse(spark, data_dir).table("silver_invoices"), "invoice_id", n, seed)


def dq_flag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows carrying each data-quality code per silver table, and their share."""
    g = _warehouse(spark, data_dir)
    return checks.dq_flag_summary({
        "vendor_snapshots": g.table("silver_vendors"),
        "purchase_orders": g.table("silver_purchase_orders"),
        "invoices": g.table("silver_invoices"),
        "payments": g.table("silver_payments")})


# ------------------------------------------------------------ vendor history steps

def scd2_initial_vendor_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vendor dimension seeded from the first snapshot alone."""
    g = _warehouse(spark, data_dir)
    return scd2_replay.seed_dimension(g.table("silver_vendors"),
                                      session.new_work_dir(spark, "dim-vendor-seed"))


def scd2_merge_vendor_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dimension seeded from the first snapshot after merging the
    second; each step is written to its own new location.  The NEW,
    CHANGED and UNCHANGED counts are registered as the temporary view
    ``scd2_merge_change_counts``."""
    g = _warehouse(spark, data_dir)
    silver = g.table("silver_vendors")
    numbers = scd2_replay.snapshot_numbers(silver)
    work = session.new_work_dir(spark, "dim-vendor-merge")
    dim = scd2_replay.seed_dimension(silver, f"{work}/seed", numbers[0])
    if len(numbers) < 2:
        return dim
    merged, counts = scd2_replay.merge_snapshot(dim, silver, numbers[1], f"{work}/merged")
    counts.createOrReplaceTempView("scd2_merge_change_counts")
    return merged


# ------------------------------------------------------------ clusters and sketches

def duplicate_invoice_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices linked by chains of duplicate pairs, one cluster per incident."""
    return clusters.duplicate_clusters(_warehouse(spark, data_dir).table("fact_invoice"))


def approx_payment_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of days to pay per category."""
    g = _warehouse(spark, data_dir)
    return approx.payment_delay_quantiles(g.table("fact_payment"), g.table("dim_vendor"))


def approx_distinct_vendors_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct vendors per expense account."""
    return approx.distinct_vendors_by_account(_warehouse(spark, data_dir).table("silver_invoices"))


# ------------------------------------------------------------ streams

def _stream_dirs(spark: SparkSession, purpose: str) -> str:
    return session.new_work_dir(spark, purpose)


def stream_invoice_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the streaming ingest over the invoices extract until it has
    read everything available, then returns the silver table it wrote."""
    work = _stream_dirs(spark, "stream-invoice-ingest")
    stream = streams.read_stream(spark, extracts.extract_stream_path(data_dir, "invoices"), "invoices")
    streams.start_invoice_ingest(stream, extracts.read_extract(spark, data_dir, "fx_rates"),
                            f"{work}/silver_invoices", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/silver_invoices")


def stream_outstanding_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-vendor invoiced and unpaid totals over the invoice stream."""
    work = _stream_dirs(spark, "stream-outstanding")
    stream = streams.read_stream(spark, extracts.extract_stream_path(data_dir, "invoices"), "invoices")
    streams.start_outstanding_by_vendor(stream, extracts.read_extract(spark, data_dir, "fx_rates"),
                                   f"{work}/totals", f"{work}/checkpoint")
    return streams.latest_totals(spark, f"{work}/totals")


def stream_duplicate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate pairs raised once each as invoices stream in."""
    work = _stream_dirs(spark, "stream-duplicate-alerts")
    stream = streams.read_stream(spark, extracts.extract_stream_path(data_dir, "invoices"), "invoices")
    streams.start_duplicate_alerts(stream, extracts.read_extract(spark, data_dir, "fx_rates"),
                              f"{work}/store", f"{work}/alerts", f"{work}/checkpoint")
    return streams.read_batches(spark, f"{work}/alerts", streams.ALERT_SCHEMA).select(streams.ALERT_COLUMNS)


def stream_payment_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment facts appended per batch of the payment stream."""
    g = _warehouse(spark, data_dir)
    work = _stream_dirs(spark, "stream-payment-facts")
    stream = streams.read_stream(spark, extracts.extract_stream_path(data_dir, "payments"), "payments")
    streams.start_payment_facts(stream, extracts.read_extract(spark, data_dir, "fx_rates"),
                           g.table("fact_invoice"), f"{work}/fact_payment", f"{work}/checkpoint")
    return streams.read_batches(spark, f"{work}/fact_payment",
                                contracts.CONTRACTS["fact_payment"].schema).select(facts.FACT_PAYMENT_COLUMNS)


# ------------------------------------------------------------ exports, refresh, close

def export_gold_tables(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Every gold table as delimited files in key order, verified by reading
    back, in ``folder`` (a new one by default)."""
    g = _warehouse(spark, data_dir)
    tables = {n: g.table(n) for n in warehouse.GOLD_TABLES}
    return exports.export_gold_tables(spark, tables, folder or session.new_work_dir(spark, "gold-export"))


def export_report_files(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The six reports as delimited files in their own row order, in ``folder``
    (a new one by default)."""
    reps = {
        "dpo_by_vendor": dpo_by_vendor(spark, data_dir),
        "ap_aging_buckets": ap_aging_buckets(spark, data_dir),
        "vendor_spend_concentration": vendor_spend_concentration(spark, data_dir),
        "duplicate_invoices": duplicate_invoices(spark, data_dir),
        "three_way_match": three_way_match(spark, data_dir),
        "vendor_history_invoices": vendor_history_invoices(spark, data_dir),
    }
    return exports.export_reports(spark, reps, folder or session.new_work_dir(spark, "report-export"))


def publish_bi_model(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The eight tables behind the dashboard, replaced together in ``folder`` (a
    new one by default) and readable by name; rows per table."""
    return bi_model.publish_bi_model(_warehouse(spark, data_dir),
                                     folder or session.new_work_dir(spark, "bi-model"))


def full_warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land, clean and model everything in dependency order; gold row counts."""
    return warehouse.refresh_warehouse(spark, data_dir).row_counts()


def month_end_close_pack(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """KPIs, aging, budget variance and exception counts for the close review."""
    g = _warehouse(spark, data_dir)
    return close_pack.month_end_close_pack(g.table("fact_invoice"), g.table("fact_payment"), g.table("fact_purchase_order"),
                g.table("dim_vendor"), g.table("dim_gl_account"), g.raw("dept_budgets"), as_of)


def early_payment_discount_missed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discounts forgone on 2/10 NET30 invoices paid after the 10-day window."""
    g = _warehouse(spark, data_dir)
    return reports.early_payment_discount_missed(g.table("fact_invoice"), g.table("fact_payment"),
                                                 g.table("dim_vendor"))


def payment_split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices paid in several payments, with paid total against the amount."""
    g = _warehouse(spark, data_dir)
    return reports.payment_split_audit(g.table("fact_invoice"), g.table("fact_payment"))


def vendor_terms_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices granted terms other than the vendor version's standard days."""
    g = _warehouse(spark, data_dir)
    return reports.vendor_terms_drift(g.table("fact_invoice"), g.table("dim_vendor"))
