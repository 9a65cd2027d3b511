"""Refreshes: idempotent merges, and a first build plus a refresh equal to one full build."""

from __future__ import annotations

import math
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerkit.functions.timeutil import instant
from ledgerkit.plans import build, reports
from ledgerkit.sources.inputs import Inputs
from ledgerkit.sources.tables import Layout

SCHEMA = "k int, v string"
keyed_rows = st.dictionaries(st.integers(0, 20), st.one_of(st.none(), st.sampled_from("abc")), max_size=10)


def _rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_first_build_plus_refresh_equals_full_build(spark, small_dir):
    """With one row per key and no trade exactly on the cutoff, refreshing catches up fully."""
    i = Inputs(spark, small_dir)
    cutoff = "2026-04-01 00:00:00"
    customers = build.latest_rows(i.account_holders, "customer_id", "last_update")
    trades = (reports.latest_trade_version(i.trades)
              .where(F.col("transaction_date").isNull() | (F.col("transaction_date") != instant(cutoff))))
    early_trades = trades.where(F.col("inserted_at") < instant(cutoff))
    early_ticks = i.price_ticks.where(F.col("datetime") < instant(cutoff))

    stepwise = Layout.scratch(spark, "test_stepwise")
    build.ledger_first_build(spark, stepwise, customers, i.blocked_names, early_trades, early_ticks,
                             before=cutoff, closed="right")
    build.ledger_refresh_cycle(spark, stepwise, customers, i.blocked_names, trades, i.price_ticks, cutoff)

    whole = Layout.scratch(spark, "test_whole")
    build.ledger_first_build(spark, whole, customers, i.blocked_names, trades, i.price_ticks,
                             before="2100-01-01 00:00:00", closed="right")

    assert _rows(spark.table(stepwise.gold_transactions)) == _rows(spark.table(whole.gold_transactions))
    # Balances are sums of doubles added in a different order, so they agree to rounding.
    def balances(layout):
        return {r["customer_id"]: r for r in spark.table(layout.gold_customers).collect()}

    a, b = balances(stepwise), balances(whole)
    assert a.keys() == b.keys()
    for key, row in a.items():
        other = b[key]
        for col in row.asDict():
            x, y = row[col], other[col]
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9), (key, col, x, y)
            else:
                assert x == y, (key, col, x, y)
