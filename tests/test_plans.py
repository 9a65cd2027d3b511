"""Physical plans: equi-joins on time bins, pushed-down filters, JVM-side expressions."""

from __future__ import annotations

from ledgerkit.plans import jobs
from ledgerkit.sources.inputs import Inputs
from ledgerkit.plans.ledger import gold_transactions, silver_customers, silver_transactions, silver_prices


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_pricing_has_no_nested_loop_or_cartesian_join(spark, small_dir):
    i = Inputs(spark, small_dir)
    for closed in ("both", "right"):
        plan = _plan(gold_transactions(silver_transactions(i.trades), silver_prices(i.price_ticks), closed=closed))
        assert "NestedLoopJoin" not in plan and "Cartesian" not in plan
        assert "SortMergeJoin" in plan or "HashJoin" in plan
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_no_window_runs_over_the_whole_tick_series(spark, small_dir):
    plan = _plan(jobs.price_intervals(spark, small_dir))
    # The only single-partition exchange orders one row per group of 4,096 bins.
    assert plan.count("SinglePartition") <= 1


def test_silver_filters_reach_the_scan(spark, small_dir):
    i = Inputs(spark, small_dir)
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = _plan(silver_transactions(i.trades))
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PushedFilters: [IsNotNull(transaction_date), GreaterThan(transaction_date" in plan
    assert "ReadSchema: struct<transaction_id:string,customer_id:string,transaction_type:string," \
           "btc_amount:double,transaction_date:timestamp>" in plan
    plan = _plan(silver_customers(i.account_holders, i.blocked_names))
    assert "PushedFilters: [IsNotNull(name)]" in plan


def test_reports_stay_in_whole_stage_codegen(spark, small_dir):
    for job in (jobs.customer_daily_flow, jobs.daily_trade_volume, jobs.running_btc_position,
                jobs.late_trade_loss_report, jobs.validate_trades):
        plan = _plan(job(spark, small_dir))
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
        assert "NestedLoopJoin" not in plan and "Cartesian" not in plan


def test_running_position_windows_are_cut_by_time(spark, small_dir):
    plan = _plan(jobs.running_btc_position(spark, small_dir))
    # The running sum is partitioned by customer and time bucket, not by customer alone.
    assert "hashpartitioning(customer_id" in plan and "_bucket" in plan
    assert "SinglePartition" not in plan


def test_scale_settings_size_partitions_from_input(spark, small_dir):
    from ledgerkit.session import folder_bytes, scale_settings

    hundred_tb = scale_settings(100 * 1024 **4, cores=8000)
    assert int(hundred_tb["spark.sql.shuffle.partitions"]) == 409600
    assert hundred_tb["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert int(scale_settings(1, cores=8)["spark.sql.shuffle.partitions"]) == 16
    assert folder_bytes(spark, small_dir) > 0


def test_command_line_lists_and_runs_jobs(spark, small_dir, tmp_path, capsys):
    from ledgerkit.__main__ import available_jobs, main

    assert "ledger_first_build" in available_jobs() and "write_by_day" not in available_jobs()
    assert main(["--list"]) == 0 and "gold_transactions" in capsys.readouterr().out
    out = str(tmp_path / "closing")
    assert main(["daily_closing_price", small_dir, "--output", out]) == 0
    assert spark.read.parquet(out).count() == jobs.daily_closing_price(spark, small_dir).count()
