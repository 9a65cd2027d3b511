"""Edge cases of the refresh path: window bounds, stale rows, column order, late ticks."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F
from ledgerkit.plans import build
from ledgerkit.plans.ledger import gold_customers, silver_transactions
from ledgerkit.sources.tables import Layout, create_table_as, insert_overwrite

# All rows below are made up for the tests.
CUT = datetime(2026, 4, 1, tzinfo=timezone.utc)
S = timedelta(seconds=1)
TRADES = "transaction_id string, customer_id string, transaction_type string, btc_amount double, " \
         "usd_value double, transaction_date timestamp, inserted_at timestamp"
CUSTOMERS = "customer_id string, name string, email string, btc_balance double, usd_balance double"


def test_window_bounds_are_strict_on_both_builds(spark):
    rows = [("before", "a", "compra", 1.0, 1.0, CUT - S, CUT), ("on", "a", "compra", 1.0, 1.0, CUT, CUT),
            ("after", "a", "compra", 1.0, 1.0, CUT + S, CUT + S)]
    trades = spark.createDataFrame(rows, TRADES)
    first = silver_transactions(trades, after=CUT - 10 * S, before=CUT)
    assert [r[0] for r in first.collect()] == ["before"]
    layout = Layout.scratch(spark, "test_bounds")
    create_table_as(first, layout.silver_transactions)
    assert build.refresh_silver_transactions(spark, layout, trades, CUT) == 1
    assert sorted(r[0] for r in spark.table(layout.silver_transactions).collect()) == ["after", "before"]


def test_null_opening_balance_and_stale_customers(spark):
    valued = spark.createDataFrame([("t", "a", 1.0, "venda", 10.0, CUT)],
                                   "transaction_id string, customer_id string, btc_amount double, "
                                   "transaction_type string, transaction_value_in_usd double, "
                                   "transaction_date timestamp")
    silver = spark.createDataFrame([("a", "A", "a@x", None, 2.0), ("b", "B", "b@x", 1.0, 1.0)],
                                   "customer_id string, name string, email string, "
                                   "usd_balance_original double, btc_balance_original double")
    (a,) = [r for r in gold_customers(silver, valued).collect() if r["customer_id"] == "a"]
    assert a["usd_balance_final"] is None and a["btc_balance_final"] == 1.0 and a["total_transactions"] == 1

    layout = Layout.scratch(spark, "test_stale")
    create_table_as(silver, layout.silver_customers)
    create_table_as(valued, layout.gold_transactions)
    create_table_as(gold_customers(silver, valued), layout.gold_customers)
    create_table_as(silver.where(F.col("customer_id") == "a"), layout.table("silver", "next_customers"))
    # Customer b leaves silver; its gold row stays as it was.
    insert_overwrite(spark.table(layout.table("silver", "next_customers")), layout.silver_customers)
    build.refresh_gold_customers(spark, layout)
    assert sorted(r["customer_id"] for r in spark.table(layout.gold_customers).collect()) == ["a", "b"]


def test_late_ticks_reprice_older_trades(spark):
    """Ticks at 10:00, 11:00, 12:00; then 150 at 10:40 and 500 at 13:00 arrive."""
    day = datetime(2026, 3, 2, tzinfo=timezone.utc)

    def at(h, m=0, s=0):
        return day + timedelta(hours=h, minutes=m, seconds=s)

    trades = spark.createDataFrame([
        ("t1", "a", "compra", 1.0, None, at(9, 59, 59), at(13)), ("t2", "a", "compra", 1.0, None, at(10), at(13)),
        ("t3", "a", "venda", 0.5, None, at(10, 30), at(13)), ("t4", "b", "compra", 2.0, None, at(11), at(13)),
        ("t5", "b", "other", 1.0, None, at(11, 30), at(13)), ("t6", "b", "venda", 0.25, None, at(12), at(13)),
        ("t7", "a", "venda", 1.0, None, at(12, 0, 1), at(13)), ("t8", "x", "compra", 1.0, None, at(10, 30), at(13)),
        ("t9", "a", "compra", None, None, at(10, 45), at(13))], TRADES)
    tick_schema = "amount float, base string, currency string, datetime timestamp"
    ticks = spark.createDataFrame([(100.0, "BTC", "USD", at(10)), (200.0, "BTC", "USD", at(11)),
                                   (400.0, "BTC", "USD", at(12))], tick_schema)
    late = spark.createDataFrame([(150.0, "BTC", "USD", at(10, 40)), (500.0, "BTC", "USD", at(13))], tick_schema)
    customers = spark.createDataFrame([("a", "A", "a@x", 10.0, 1000.0), ("b", "B", "b@x", 5.0, 500.0)], CUSTOMERS)
    excluded = spark.createDataFrame([("Blocked One",)], "name string")

    layout = Layout.scratch(spark, "test_late_ticks")
    build.ledger_first_build(spark, layout, customers, excluded, trades, ticks, after=day, before=day + timedelta(1),
                             closed="right")
    before = {r[0]: r[1] for r in spark.table(layout.gold_transactions)
              .select("transaction_id", "transaction_value_in_usd").collect()}
    build.refresh_silver_prices(spark, layout, ticks.unionByName(late))
    build.refresh_gold_transactions(spark, layout, closed="right")
    after = {r[0]: r[1] for r in spark.table(layout.gold_transactions)
             .select("transaction_id", "transaction_value_in_usd").collect()}
    changed = {k: v for k, v in after.items() if before.get(k, "missing") != v}
    assert changed == {"t3": 75.0, "t8": -150.0, "t7": 500.0}
