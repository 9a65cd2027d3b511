"""Checkpointed streams: each input once across restarts, and late ticks correcting values."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from ledgerkit.plans.ledger import gold_transactions
from ledgerkit.plans.reports import net_btc_by_customer
from ledgerkit.sources.tables import Layout, new_work_folder
from ledgerkit.streaming import ingest as streams
from ledgerkit.streaming import positions, valuation

# Trades and ticks below are made up for the tests.
T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)


def _write(root, name, text):
    path = os.path.join(root.removeprefix("file:"), name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_json_stream_restarts_without_duplicates(spark):
    layout = Layout.scratch(spark, "test_stream_json")
    root, ck = new_work_folder(spark, "landing"), new_work_folder(spark, "checkpoint")
    # Made-up customer documents for the test.
    _write(root, "2026/03/01/a.json", '[{"customer_id": "c1"}, {"customer_id": "c2"}]')
    streams.run_until_caught_up(streams.stream_json(spark, root, layout.bronze_customers, ck))
    streams.run_until_caught_up(streams.stream_json(spark, root, layout.bronze_customers, ck))
    assert spark.table(layout.bronze_customers).count() == 2
    _write(root, "2026/03/02/b.json", '{"customer_id": "c3"}')
    streams.run_until_caught_up(streams.stream_json(spark, root, layout.bronze_customers, ck))
    assert sorted(r[0] for r in spark.table(layout.bronze_customers).select("customer_id").collect()) == [
        "c1", "c2", "c3"]


TRADES = "transaction_id string, customer_id string, transaction_type string, btc_amount double, " \
         "usd_value double, transaction_date timestamp, inserted_at timestamp"


def _trades(spark, rows):
    return spark.createDataFrame(rows, TRADES)


def test_positions_count_late_rows_once(spark):
    root, ck = new_work_folder(spark, "landing"), new_work_folder(spark, "checkpoint")
    table = Layout.scratch(spark, "test_positions").table("gold", "positions")
    first = [("a", "c1", "compra", 1.0, None, T0, T0), ("b", "c1", "venda", 0.25, None, T0, T0),
             ("c", None, "compra", 2.0, None, T0, T0)]
    late = [("d", "c1", "compra", 5.0, None, T0 - timedelta(days=9), T0 + timedelta(days=1)),
            ("e", "c2", "Compra", 5.0, None, T0, T0 + timedelta(days=1))]
    _trades(spark, first).write.parquet(f"{root}/b0")
    streams.run_until_caught_up(positions.stream_customer_positions(spark, root, table, ck))
    _trades(spark, late).write.parquet(f"{root}/b1")
    streams.run_until_caught_up(positions.stream_customer_positions(spark, root, table, ck))
    streams.run_until_caught_up(positions.stream_customer_positions(spark, root, table, ck))
    got = sorted(repr(tuple(r)) for r in spark.table(table).collect())
    want = sorted(repr(tuple(r)) for r in net_btc_by_customer(_trades(spark, first + late)).collect())
    assert got == want


def test_valuation_is_corrected_by_a_backfilled_tick(spark):
    trades_root, ticks_root = new_work_folder(spark, "trades"), new_work_folder(spark, "ticks")
    out, state, ck = new_work_folder(spark, "out"), new_work_folder(spark, "state"), new_work_folder(spark, "ck")
    tick_schema = "amount float, base string, currency string, datetime timestamp"
    h = timedelta(hours=1)
    trades = [("t1", "c1", "compra", 1.0, None, T0 + 0.5 * h, T0 + 0.5 * h),
              ("t2", "c1", "venda", 2.0, None, T0 + 2.5 * h, T0 + 2.5 * h),
              ("t3", "c2", "venda", 1.0, None, T0 - 3 * h, T0 + 4 * h)]
    ticks = [(100.0, "BTC", "USD", T0), (200.0, "BTC", "USD", T0 + h), (300.0, "BTC", "USD", T0 + 3 * h)]
    backfill = [(150.0, "BTC", "USD", T0 + 0.75 * h), (50.0, "BTC", "USD", T0 - 4 * h)]

    def run():
        streams.run_until_caught_up(valuation.stream_trade_valuation(
            spark, trades_root, ticks_root, tick_schema, out, state, ck))

    _trades(spark, trades[:2]).write.parquet(f"{trades_root}/b0")
    spark.createDataFrame(ticks, tick_schema).write.parquet(f"{ticks_root}/b0")
    run()
    before = {r["transaction_id"]: r["transaction_value_in_usd"] for r in valuation.read_valued(spark, out).collect()}
    assert before == {"t1": -200.0, "t2": 600.0}
    _trades(spark, trades[2:]).write.parquet(f"{trades_root}/b1")
    spark.createDataFrame(backfill, tick_schema).write.parquet(f"{ticks_root}/b1")
    run()
    run()
    got = sorted(tuple(r) for r in valuation.read_valued(spark, out).collect())
    all_ticks = spark.createDataFrame(ticks + backfill, tick_schema)
    want = sorted(tuple(r) for r in gold_transactions(
        _trades(spark, trades).drop("usd_value", "inserted_at"), all_ticks, closed="right").collect())
    assert got == want
    assert {r[0]: r[4] for r in got} == {"t1": -150.0, "t2": 600.0, "t3": 100.0}


def test_table_changes_keep_every_row_once(spark):
    layout = Layout.scratch(spark, "test_changes")
    root, ck = new_work_folder(spark, "landing"), new_work_folder(spark, "checkpoint")
    rows = [("a", "c1", "compra", 1.0, 10.0, T0, T0), ("a", "c1", "compra", 1.0, 10.0, T0, T0),
            ("b", "c1", "venda", 1.0, 10.0, T0 - timedelta(days=30), T0 + timedelta(days=1))]
    _trades(spark, rows[:2]).write.parquet(f"{root}/b0")
    streams.run_until_caught_up(streams.stream_table_changes(spark, root, layout.bronze_transactions, ck))
    _trades(spark, rows[2:]).write.parquet(f"{root}/b1")
    streams.run_until_caught_up(streams.stream_table_changes(spark, root, layout.bronze_transactions, ck))
    streams.run_until_caught_up(streams.stream_table_changes(spark, root, layout.bronze_transactions, ck))
    got = spark.table(layout.bronze_transactions).groupBy("transaction_id").count()
    assert sorted(tuple(r) for r in got.collect()) == [("a", 2), ("b", 1)]
    assert spark.table(layout.bronze_transactions).where(F.col("transaction_id") == "b").count() == 1


def test_valuation_batch_stopped_midway_is_replayed_once(spark, monkeypatch):
    """A batch that fails after recording its state is replayed on restart without doubling rows."""
    trades_root, ticks_root = new_work_folder(spark, "trades"), new_work_folder(spark, "ticks")
    out, state, ck = new_work_folder(spark, "out"), new_work_folder(spark, "state"), new_work_folder(spark, "ck")
    tick_schema = "amount float, base string, currency string, datetime timestamp"
    h = timedelta(hours=1)
    trades = [("t1", "c1", "venda", 1.0, None, T0 + 0.5 * h, T0 + h), ("t1", "c1", "venda", 1.0, None, T0 + 0.5 * h,
                                                                         T0 + h)]
    ticks = [(100.0, "BTC", "USD", T0), (200.0, "BTC", "USD", T0 + h)]
    _trades(spark, trades).write.parquet(f"{trades_root}/b0")
    spark.createDataFrame(ticks, tick_schema).write.parquet(f"{ticks_root}/b0")

    real = valuation.gold_transactions

    def stopped(*args, **kwargs):
        raise RuntimeError("stopped after the state was recorded")

    monkeypatch.setattr(valuation, "gold_transactions", stopped)
    try:
        streams.run_until_caught_up(valuation.stream_trade_valuation(
            spark, trades_root, ticks_root, tick_schema, out, state, ck))
    except Exception:
        pass
    monkeypatch.setattr(valuation, "gold_transactions", real)
    streams.run_until_caught_up(valuation.stream_trade_valuation(
        spark, trades_root, ticks_root, tick_schema, out, state, ck))
    got = sorted(tuple(r) for r in valuation.read_valued(spark, out).collect())
    assert [r[0] for r in got] == ["t1", "t1"] and {r[4] for r in got} == {200.0}


def test_tick_store_finds_neighbours_across_empty_days(spark):
    state = new_work_folder(spark, "tick_store")
    h = timedelta(hours=1)
    # Made-up ticks: two on the first day, none for three days, one late on the fifth day.
    rows = [(100.0, T0 + h, 0), (110.0, T0 + 20 * h, 0), (120.0, T0 + 4 * 24 * h + 23 * h, 1),
            (130.0, None, 1)]
    new = spark.createDataFrame(rows, "amount float, datetime timestamp, batch long")
    valuation.TickStore.record(new.where("batch = 0"), state)
    valuation.TickStore.record(new.where("batch = 1"), state)
    store = valuation.TickStore.read(spark, state)

    def naive(t):
        return t.astimezone().replace(tzinfo=None)  # collected timestamps are naive local time

    assert naive(T0 + 20 * h) == store.last_before(T0 + 2 * 24 * h)
    assert naive(T0 + h) == store.last_before(T0 + 2 * h)
    assert store.last_before(T0 + h) is None
    assert naive(T0 + 4 * 24 * h + 23 * h) == store.first_after(T0 + 21 * h)
    assert naive(T0 + 20 * h) == store.first_after(T0 + 20 * h, inclusive=True)
    assert store.first_after(T0 + 20 * h) == naive(T0 + 4 * 24 * h + 23 * h)
    assert store.first_after(T0 + 5 * 24 * h) is None
    assert store.batch_span(1) == (naive(T0 + 4 * 24 * h + 23 * h),) * 2
    window = store.between(T0 + 19 * h, T0 + 4 * 24 * h + 23 * h)
    assert sorted(r[0] for r in window.select("amount").collect()) == [110.0, 120.0]
    plan = window._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "tick_day" in plan.split("PartitionFilters")[1].split("]")[0]
    window_ticks = valuation.tick_window(store, T0 + 2 * 24 * h, T0 + 3 * 24 * h)
    assert sorted(r[0] for r in window_ticks.select("amount").collect()) == [110.0, 120.0]


def test_repricing_reads_recorded_trades_by_day_without_moving_them(spark, tmp_path):
    days = [T0 + timedelta(days=k) for k in range(3)]
    trades = spark.createDataFrame([(f"t{k}", "c", "compra", 1.0, d, d.date(), 0) for k, d in enumerate(days)], valuation._TRADE_STATE)
    trades.write.partitionBy("trade_day", "batch").parquet(f"{tmp_path}/trades")
    found = valuation.trades_on_days(spark, str(tmp_path), [days[0].date(), days[2].date()])
    assert sorted(r[0] for r in found.collect()) == ["t0", "t2"]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "trade_day" in plan.split("PartitionFilters")[1].split("]")[0]


def test_new_documents_are_looked_up_in_few_tasks(spark):
    root, checkpoint = new_work_folder(spark, "landing"), new_work_folder(spark, "checkpoint")
    for k in range(streams.LISTING_TASKS + 40):
        _write(root, f"{k}.json", f'{{"customer_id": "c{k}"}}')
    table = Layout.scratch(spark, "few_tasks").bronze_customers
    query = streams.stream_json(spark, root, table, checkpoint)
    streams.run_until_caught_up(query)
    tracker = spark.sparkContext._jsc.sc().statusTracker()
    stages = [s for j in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(j).get().stageIds()]
    tasks = [tracker.getStageInfo(s).get().numTasks() for s in stages]
    assert tasks and max(tasks) <= streams.LISTING_TASKS
    assert spark.table(table).count() == streams.LISTING_TASKS + 40
