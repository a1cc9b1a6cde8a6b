"""The layered build on the small tables and on the odd ones, contract
gating, export round trips and plan shape."""

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import cleaning
from ledgerline.operators.contracts import (CONTRACTS, ContractViolation, check_contract,
                                            read_checked, write_checked)
from ledgerline.operators.dimensions import BackdatedChangeError
from ledgerline.plans import jobs
from ledgerline.plans.warehouse import GOLD_TABLES, Warehouse
from ledgerline.sources.extracts import read_extract


def test_build_reconciles(spark, small_dir):
    rows = {r["entity"]: r for r in jobs.reconcile_layers(spark, small_dir).collect()}
    assert all(r["balanced"] for r in rows.values())
    integrity = jobs.check_scd2_integrity(spark, small_dir).first()
    assert (integrity["bad_current"], integrity["overlaps"], integrity["gaps"],
            integrity["bad_numbering"]) == (0, 0, 0, 0)
    binding = jobs.check_version_binding(spark, small_dir).collect()
    assert all(r["no_version"] == 0 and r["many_versions"] == 0 and r["key_mismatch"] == 0
               for r in binding)
    assert jobs.check_calendar_coverage(spark, small_dir).first()["uncovered_dates"] == 0
    diff = jobs.diff_source_bronze(spark, small_dir).collect()
    assert all(r["only_in_source"] == 0 and r["only_in_bronze"] == 0 for r in diff)
    assert all(r["passed"] for r in jobs.check_contract(spark, small_dir).collect())


def test_reports_agree_with_each_other(spark, small_dir):
    aging = jobs.ap_aging_buckets(spark, small_dir).collect()
    by_bucket = jobs.outstanding_by_bucket(spark, small_dir).groupBy("aging_bucket").agg(
        F.sum("outstanding_usd").alias("usd"), F.sum("invoice_count").alias("n")).collect()
    assert {r["aging_bucket"]: (r["outstanding_usd"], r["invoice_count"]) for r in aging} == \
        {r["aging_bucket"]: (r["usd"], r["n"]) for r in by_bucket}
    assert sum(r["pct_of_outstanding"] for r in aging) == pytest.approx(100, abs=0.05)
    conc = jobs.vendor_spend_concentration(spark, small_dir).collect()
    cum = [r["cumulative_pct"] for r in conc]
    assert cum == sorted(cum) and [r["spend_rank"] for r in conc] == list(range(1, len(conc) + 1))
    kpis = jobs.ap_kpis(spark, small_dir).first()
    risk = jobs.risk_kpis(spark, small_dir).first()
    assert risk["duplicate_pair_count"] == jobs.duplicate_invoices(spark, small_dir).count()
    assert kpis["overdue_invoice_count"] == jobs.top_overdue_invoices(
        spark, small_dir, k=None).count()


def test_odd_tables(spark, data_root):
    odd = f"{data_root}/odd"
    rates = read_extract(spark, odd, "fx_rates")
    silver = cleaning.clean_invoices(read_extract(spark, odd, "invoices"), rates)
    checks = {r["check"]: r["violations"] for r in
              check_contract(silver, CONTRACTS["silver_invoices"]).collect()}
    assert checks["schema"] == 0
    vendors = cleaning.clean_vendors(read_extract(spark, odd, "vendor_snapshots"))
    assert vendors.filter(F.col("vendor_id").isNull()).count() == 0
    # Some snapshots fill a missing category without moving the update date:
    # one merge refuses that, the history dates it to the next day.
    with pytest.raises(BackdatedChangeError):
        jobs.scd2_merge_vendor_snapshot(spark, odd)
    assert Warehouse(spark, odd).build().table("fact_invoice").count() > 0
    history = jobs.check_scd2_integrity(spark, odd).first()
    assert (history["bad_current"], history["overlaps"], history["gaps"], history["bad_numbering"]) == (0, 0, 0, 0)
    # Jobs that need only silver or the account list still run.
    assert jobs.spend_by_currency(spark, odd).count() > 0
    assert jobs.build_dim_gl_account(spark, odd).count() > 0
    assert jobs.dq_flag_summary(spark, odd).count() > 0


def test_failing_contract_writes_nothing(spark, scratch):
    df = spark.createDataFrame([("A1", None, "CC", "D")],
                               "account_id string, account_name string, cost_center string, department string")
    ok = write_checked(df, f"{scratch}/ok", CONTRACTS["silver_gl_accounts"])
    assert ok.count() == 1
    bad = df.withColumn("account_id", F.lit(None).cast("string"))
    with pytest.raises(ContractViolation):
        write_checked(bad, f"{scratch}/bad", CONTRACTS["silver_gl_accounts"])
    import os
    assert not os.listdir(f"{scratch}/bad/{os.listdir(f'{scratch}/bad')[0]}")
    assert read_checked(spark, f"{scratch}/bad", CONTRACTS["silver_gl_accounts"]) is None
    # A refused table leaves the published one in place.
    with pytest.raises(ContractViolation):
        write_checked(bad, f"{scratch}/ok", CONTRACTS["silver_gl_accounts"])
    assert read_checked(spark, f"{scratch}/ok", CONTRACTS["silver_gl_accounts"]).collect() == df.collect()


def test_checked_table_is_computed_once(spark, scratch):
    runs = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            runs.add(batch.num_rows)
            yield batch

    schema = "account_id string, account_name string, cost_center string, department string"
    df = spark.createDataFrame([("A1", "a", "CC", "D"), ("A2", "b", "CC", "D")], schema)
    write_checked(df.mapInArrow(counted, schema), f"{scratch}/once", CONTRACTS["silver_gl_accounts"])
    assert runs.value == 2


def test_plans_stay_in_the_jvm(spark, small_dir):
    names = ["dpo_by_vendor", "three_way_match", "duplicate_invoices", "vendor_pareto",
             "invoice_measures_by_slice", "vendor_history_invoices"]
    for name in names:
        plan = getattr(jobs, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan, name
        assert "CartesianProduct" not in plan, name


def test_broadcast_only_within_bounds(spark):
    from ledgerline.operators.sizing import bounded_broadcast
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(1000).withColumn("k", F.col("id") % 10)
        small = spark.createDataFrame([(i, "x" * 50) for i in range(10)], "k long, label string")

        def plan(side):
            return big.join(side, "k")._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan(bounded_broadcast(small))
        assert "BroadcastHashJoin" not in plan(bounded_broadcast(small, max_rows=5))
        assert "BroadcastHashJoin" not in plan(bounded_broadcast(small, max_bytes=100))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
