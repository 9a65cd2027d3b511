"""Pricing a trade at the next tick: range edges, ties, and the binned join against brute force."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerkit.operators.intervals import previous_timestamp
from ledgerkit.plans.ledger import gold_customers, gold_transactions, silver_customers

DAY = datetime(2026, 3, 2, tzinfo=timezone.utc)


def at(h, m=0, s=0):
    return DAY + timedelta(hours=h, minutes=m, seconds=s)


TICKS = [(100.0, at(10)), (200.0, at(11)), (400.0, at(12))]

# Made-up trades for the test, one per case: before the first tick, on the first, between,
# on an inner tick, an unknown type, on the last, after the last, an excluded
# customer, and a NULL amount.
TRADES = [
    ("t1", "a", "compra", 1.0, at(9, 59, 59)),
    ("t2", "a", "compra", 1.0, at(10)),
    ("t3", "a", "venda", 0.5, at(10, 30)),
    ("t4", "b", "compra", 2.0, at(11)),
    ("t5", "b", "other", 1.0, at(11, 30)),
    ("t6", "b", "venda", 0.25, at(12)),
    ("t7", "a", "venda", 1.0, at(12, 0, 1)),
    ("t8", "x", "compra", 1.0, at(10, 30)),
    ("t9", "a", "compra", None, at(10, 45)),
]
TRADE_SCHEMA = "transaction_id string, customer_id string, transaction_type string, btc_amount double, " \
               "transaction_date timestamp"
TICK_SCHEMA = "amount float, datetime timestamp"


def _values(df):
    out = {}
    for r in df.collect():
        out.setdefault(r["transaction_id"], []).append(r["transaction_value_in_usd"])
    return {k: sorted(v, key=lambda x: (x is None, x)) for k, v in out.items()}


def test_both_ends_closed(spark):
    trades = spark.createDataFrame(TRADES, TRADE_SCHEMA)
    ticks = spark.createDataFrame(TICKS, TICK_SCHEMA)
    got = _values(gold_transactions(trades, ticks, closed="both", bins=1_800_000_000))
    assert got == {"t2": [-200.0, -100.0], "t3": [100.0], "t4": [-800.0, -400.0], "t5": [400.0],
                   "t6": [100.0], "t8": [-200.0], "t9": [None]}


def test_right_closed(spark):
    trades = spark.createDataFrame(TRADES, TRADE_SCHEMA)
    ticks = spark.createDataFrame(TICKS, TICK_SCHEMA)
    got = _values(gold_transactions(trades, ticks, closed="right"))
    assert got == {"t2": [-100.0], "t3": [100.0], "t4": [-400.0], "t5": [400.0], "t6": [100.0],
                   "t8": [-200.0], "t9": [None]}


def test_closing_balances(spark):
    customers = spark.createDataFrame(
        [("a", "Customer A", "a@x", 10.0, 1000.0), ("b", "Customer B", "b@x", 5.0, 500.0),
         ("c", "Customer C", "c@x", 1.0, 50.0), ("x", "Blocked One", "x@x", 1.0, 1.0),
         ("n", None, "n@x", 1.0, 1.0)],
        "customer_id string, name string, email string, btc_balance double, usd_balance double")
    excluded = spark.createDataFrame([("Blocked One",)], "name string")
    silver = silver_customers(customers, excluded)
    assert sorted(r[0] for r in silver_customers(customers, ["Blocked One"]).collect()) == ["a", "b", "c"]
    trades = spark.createDataFrame(TRADES, TRADE_SCHEMA)
    ticks = spark.createDataFrame(TICKS, TICK_SCHEMA)
    for closed, expected in (("both", {"a": (11.5, 4, 800.0), "b": (8.75, 4, -200.0), "c": (1.0, 0, 50.0)}),
                             ("right", {"a": (10.5, 3, 1000.0), "b": (6.75, 3, 600.0), "c": (1.0, 0, 50.0)})):
        rows = gold_customers(silver, gold_transactions(trades, ticks, closed=closed)).collect()
        got = {r["customer_id"]: (r["btc_balance_final"], r["total_transactions"], r["usd_balance_final"])
               for r in rows}
        assert got == expected


def test_repeated_customer_rows_multiply_trades(spark):
    customers = spark.createDataFrame([("a", "A", "a@x", 1.0, 10.0)] * 2,
                                      "customer_id string, name string, email string, "
                                      "usd_balance_original double, btc_balance_original double")
    valued = spark.createDataFrame([("t", "a", 1.0, "compra", -5.0, at(1))],
                                   "transaction_id string, customer_id string, btc_amount double, "
                                   "transaction_type string, transaction_value_in_usd double, "
                                   "transaction_date timestamp")
    (row,) = gold_customers(customers, valued).collect()
    assert (row["btc_balance_final"], row["total_transactions"], row["usd_balance_final"]) == (12.0, 2, -9.0)


def test_ties_at_one_instant(spark):
    """Each tick sharing an instant adds a match (both); only the first in amount order matches (right)."""
    ticks = spark.createDataFrame([(100.0, at(10)), (300.0, at(11)), (None, at(11)), (500.0, at(12))], TICK_SCHEMA)
    trades = spark.createDataFrame([("on", "a", "venda", 1.0, at(11)), ("mid", "a", "venda", 1.0, at(10, 30))],
                                   TRADE_SCHEMA)
    both = _values(gold_transactions(trades, ticks, closed="both"))
    assert both == {"on": [300.0, 500.0, None], "mid": [None]}
    right = _values(gold_transactions(trades, ticks, closed="right"))
    assert right == {"on": [None], "mid": [None]}


def _brute_prev(ticks):
    order = sorted(ticks, key=lambda t: (t[1] is not None, t[1] or DAY, t[0] is not None, t[0] or 0.0))
    return [(a, d, order[i - 1][1] if i else None) for i, (a, d) in enumerate(order)]


def _brute_match(trades, ticks, closed):
    timed = [t for t in _brute_prev(ticks) if t[1] is not None]
    first = True
    out = []
    for amount, d, prev in timed:
        lo = prev if prev is not None else d
        for tid, x in trades:
            if x is None:
                continue
            if closed == "both" and lo <= x <= d:
                out.append((tid, x, d, amount))
            if closed == "right" and ((prev is not None and prev < x <= d) or (first and x == d)):
                out.append((tid, x, d, amount))
        first = False
    return sorted(out, key=repr)


minutes = st.integers(min_value=0, max_value=600)
tick_lists = st.lists(st.tuples(st.sampled_from([1.0, 2.0, 3.0, None]), st.one_of(st.none(), minutes)),
                      min_size=1, max_size=12)
trade_lists = st.lists(st.one_of(st.none(), minutes), min_size=1, max_size=12)


@settings(max_examples=25, deadline=None)
@given(tick_lists, trade_lists, st.sampled_from([60, 1800, 7200, 86400]), st.sampled_from(["both", "right"]))
def test_binned_join_equals_brute_force(spark, ticks, trades, bin_seconds, closed):
    from ledgerkit.operators.intervals import match_ticks

    tk = [(a, None if m is None else at(0, m)) for a, m in ticks]
    tr = [(f"t{i}", None if m is None else at(0, m)) for i, m in enumerate(trades)]
    tdf = spark.createDataFrame(tr, "transaction_id string, transaction_date timestamp")
    kdf = spark.createDataFrame(tk, TICK_SCHEMA)
    m = match_ticks(tdf, kdf, closed=closed, bins=bin_seconds * 1_000_000)
    got = sorted([(r[0], r[1].replace(tzinfo=timezone.utc) if r[1].tzinfo is None else r[1],
                   r[2].replace(tzinfo=timezone.utc) if r[2].tzinfo is None else r[2], r[3])
                  for r in m.select("p.transaction_id", "p.transaction_date", "i.datetime", "i.amount").collect()],
                 key=repr)
    # Ties of identical (time, amount) ticks are interchangeable, so compare as multisets.
    assert sorted(map(repr, got)) == sorted(map(repr, _brute_match(tr, tk, closed)))


@settings(max_examples=15, deadline=None)
@given(tick_lists, st.sampled_from([60, 3600, 86400]))
def test_binned_lag_equals_sorted_lag(spark, ticks, bin_seconds):
    tk = [(a, None if m is None else at(0, m)) for a, m in ticks]
    df = previous_timestamp(spark.createDataFrame(tk, TICK_SCHEMA), bins=bin_seconds * 1_000_000)

    def norm(v):
        return None if v is None else v.replace(tzinfo=timezone.utc) if v.tzinfo is None else v

    got = sorted(repr((r[0], norm(r[1]), norm(r[2]))) for r in df.collect())
    assert got == sorted(repr(t) for t in _brute_prev(tk))


@settings(max_examples=10, deadline=None)
@given(tick_lists, st.sampled_from([1, 2, 3]))
def test_binned_lag_across_bin_groups(spark, ticks, group):
    """The carry between groups of bins gives the same lag as one sorted pass."""
    from ledgerkit.operators import intervals

    tk = [(a, None if m is None else at(0, m)) for a, m in ticks]
    saved = intervals.BINS_PER_GROUP
    intervals.BINS_PER_GROUP = group
    try:
        df = previous_timestamp(spark.createDataFrame(tk, TICK_SCHEMA), bins=60_000_000)
        rows = df.collect()
    finally:
        intervals.BINS_PER_GROUP = saved

    def norm(v):
        return None if v is None else v.replace(tzinfo=timezone.utc) if v.tzinfo is None else v

    got = sorted(repr((r[0], norm(r[1]), norm(r[2]))) for r in rows)
    assert got == sorted(repr(t) for t in _brute_prev(tk))


def test_stray_ticks_leave_bins_small(spark):
    """One tick in 1970 and one in 2100 beside half a year of ticks: bins and ranges stay bounded, and matches whole."""
    from pyspark.sql import functions as F

    from ledgerkit.operators.intervals import TICKS_PER_BIN, choose_bins, match_ticks, price_ranges, time_bin

    even = spark.range(40_000).select(F.lit(1.0).alias("amount"), F.timestamp_seconds(1_767_225_600 + F.col("id") * 400).alias("datetime"))
    stray = spark.sql("select 2d amount, timestamp'1970-01-02 03:00:00' datetime union all select 3d, timestamp'2100-05-06 07:00:00'")
    ticks = even.union(stray)
    bins = choose_bins(ticks)
    # Bins of one day are equally wide, so the last day, which ends early, has fuller ones.
    assert ticks.groupBy(time_bin(F.col("datetime"), bins)).count().agg(F.max("count")).first()[0] <= 3 * TICKS_PER_BIN
    touched = time_bin(F.col("_hi"), bins) - time_bin(F.col("_lo"), bins) + 1
    rows, longest = price_ranges(ticks, "right", bins=bins).agg(F.sum(touched), F.max(touched)).first()
    assert rows <= 40_002 + bins.first[-1] and longest < 65_536
    trades = spark.sql("""select 'old' id, timestamp'1999-01-01' transaction_date union all select 'within', timestamp'2026-02-01 00:00:01'
        union all select 'late', timestamp'2099-01-01' union all select 'after', timestamp'2100-05-06 07:00:01'
        union all select 'before', timestamp'1950-01-01' union all select 'far', timestamp'9000-01-01'""")
    found = match_ticks(trades, ticks, "right").select("p.id", "i.amount").collect()
    assert {tuple(r) for r in found} == {("old", 1.0), ("within", 1.0), ("late", 3.0)}


@settings(max_examples=20, deadline=None)
@given(tick_lists, trade_lists, st.sampled_from([1, 2]), st.sampled_from(["both", "right"]))
def test_join_on_bins_from_the_ticks_equals_brute_force(spark, ticks, trades, spread, closed):
    from ledgerkit.operators.intervals import choose_bins, match_ticks

    tk = [(a, None if m is None else at(0, m * 60 ** (spread - 1))) for a, m in ticks]
    tr = [(f"t{i}", None if m is None else at(0, m * 60 ** (spread - 1))) for i, m in enumerate(trades)]
    kdf = spark.createDataFrame(tk, TICK_SCHEMA)
    m = match_ticks(spark.createDataFrame(tr, "transaction_id string, transaction_date timestamp"), kdf, closed=closed,
                    bins=choose_bins(kdf, ticks_per_bin=1))
    got = [(r[0], r[1].replace(tzinfo=timezone.utc), r[2].replace(tzinfo=timezone.utc), r[3])
           for r in m.select("p.transaction_id", "p.transaction_date", "i.datetime", "i.amount").collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, _brute_match(tr, tk, closed)))
