"""Merges as joins, and table writes that fail or commit as a whole."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from ledgerkit.plans import build
from ledgerkit.sources.tables import Layout, commit_new_state, create_table_as, insert_overwrite, stored_once

# Keyed rows made up for the tests.
SCHEMA = "k int, v string"
TARGET = [(1, "a"), (2, "b"), (3, None), (4, "d"), (5, "e"), (None, "m")]
SOURCE = [(1, "a"), (2, "B"), (3, "c"), (4, None), (6, "f"), (6, "g"), (None, "n")]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_create_fails_when_table_exists(spark):
    layout = Layout.scratch(spark, "test_create")
    df = spark.createDataFrame(TARGET, SCHEMA)
    create_table_as(df, layout.silver_customers)
    with pytest.raises(Exception, match="(?i)already exists"):
        create_table_as(df, layout.silver_customers)


def test_insert_overwrite_keeps_schema_and_matches_by_position(spark):
    layout = Layout.scratch(spark, "test_overwrite")
    create_table_as(spark.createDataFrame([(1, "a")], SCHEMA), layout.silver_customers)
    insert_overwrite(spark.createDataFrame([(7, "z")], "other int, names string"), layout.silver_customers)
    table = spark.table(layout.silver_customers)
    assert table.columns == ["k", "v"] and _rows(table) == [(7, "z")]


def test_stopped_commit_leaves_the_table_unchanged(spark):
    layout = Layout.scratch(spark, "test_commit")
    name = layout.silver_prices
    create_table_as(spark.createDataFrame(TARGET, SCHEMA), name)

    def stop(folder):
        raise KeyboardInterrupt("stopped after writing")

    with pytest.raises(KeyboardInterrupt):
        commit_new_state(spark, name, spark.table(name).where(F.col("k") == 1), after_write=stop)
    assert _rows(spark.table(name)) == sorted(TARGET, key=repr)
    commit_new_state(spark, name, spark.table(name).where(F.col("k") == 1))
    assert _rows(spark.table(name)) == [(1, "a")]


def test_insert_only_refresh_reruns_to_the_same_table(spark):
    layout = Layout.scratch(spark, "test_rerun")
    name = layout.silver_prices
    create_table_as(spark.createDataFrame(TARGET, SCHEMA), name)
    source = spark.createDataFrame(SOURCE, SCHEMA)

    def stop(*_):
        raise KeyboardInterrupt

    for hooks in ({"before_write": stop}, {"after_write": stop}):
        with pytest.raises(KeyboardInterrupt):
            build.insert_new_keys(spark, name, source, ["k"], **hooks)
        assert _rows(spark.table(name)) == sorted(TARGET, key=repr)
    assert build.insert_new_keys(spark, name, source, ["k"]) == 3
    after = _rows(spark.table(name))
    # A NULL key never matches, so it is inserted again on every run.
    assert build.insert_new_keys(spark, name, source.where(F.col("k").isNotNull()), ["k"]) == 0
    assert _rows(spark.table(name)) == after


def test_quarantine_passes_the_other_rows_on_unchanged(spark, small_dir):
    from ledgerkit.plans import quality
    from ledgerkit.sources.inputs import Inputs

    i = Inputs(spark, small_dir)
    name = Layout.scratch(spark, "test_quarantine_trades").table("bronze", "quarantine")
    passing = quality.quarantine(quality.flag_trades(i.trades, i.account_holders), quality.TRADE_FLAGS, name)
    assert passing.columns == i.trades.columns
    assert passing.count() + spark.table(name).count() == i.trades.count()
    assert passing.where(F.col("transaction_type").isin("compra", "venda") == F.lit(False)).count() == 0


def test_insert_only_append_without_rewrite(spark):
    layout = Layout.scratch(spark, "test_append_new")
    name = layout.silver_prices
    create_table_as(spark.createDataFrame(TARGET, SCHEMA), name)
    source = spark.createDataFrame(SOURCE, SCHEMA)
    assert build.insert_new_keys(spark, name, source, ["k"], atomic=False) == 3
    assert _rows(spark.table(name)) == sorted(TARGET + [(6, "f"), (6, "g"), (None, "n")], key=repr)


def test_day_partitioned_export_replaces_on_rerun(spark, small_dir):
    import os

    from ledgerkit.plans import jobs, ledger
    from ledgerkit.sources.inputs import Inputs
    from ledgerkit.sources.tables import new_work_folder

    i = Inputs(spark, small_dir)
    valued = ledger.gold_transactions(ledger.silver_transactions(i.trades), ledger.silver_prices(i.price_ticks))
    out = new_work_folder(spark, "test_export")
    jobs.write_by_day(valued, out)
    jobs.write_by_day(valued, out)
    back = spark.read.parquet(out)
    assert back.count() == valued.count()
    days = {d for d in os.listdir(out.removeprefix("file:")) if d.startswith("trade_day=")}
    assert len(days) == back.select("trade_day").distinct().count()


def test_rows_stored_once_are_not_computed_again(spark):
    rows = stored_once(spark.range(50).select("id", F.rand().alias("x")), "test_stored_once")
    assert _rows(rows) == _rows(rows)


def test_text_ids_stored_once_take_less_room_than_their_length(spark):
    rows = stored_once(spark.range(0, 20_000, 1, 1).select(F.expr("uuid()").alias("transaction_id")), "test_packed_ids")
    assert rows.select("_metadata.file_size").distinct().agg(F.sum("file_size")).first()[0] < 20_000 * 25
