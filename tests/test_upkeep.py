"""A ledger kept up to date by loads, customer histories and repairs, on invented rows and the small tables."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest
from helpers import compare
from pyspark.sql import functions as F
from ledgerkit.plans import history, jobs, ledger, quality
from ledgerkit.sources.tables import Layout, create_table_as, table_location

START = datetime(2026, 2, 2, tzinfo=timezone.utc)
TRADES = "transaction_id string, customer_id string, transaction_type string, btc_amount double, transaction_date timestamp"
CUSTOMERS = "customer_id string, name string, email string, btc_balance double, usd_balance double, last_update timestamp"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_location_of_a_table_with_a_column_of_that_name(spark):
    name = Layout.scratch(spark, "test_location").silver_prices
    create_table_as(spark.sql("select 1 as Location"), name)
    assert table_location(spark, name).endswith("/bitcoin_price")


def test_history_is_the_same_for_any_order_of_batches(spark):
    pick = random.Random(9)
    rows = [(pick.choice(["a", "b", None]), pick.choice(["n", None, "m"]), None, pick.choice([1.0, 2.0]), 5.0,
             pick.choice([None, *[START + timedelta(days=d) for d in range(12)]])) for _ in range(90)]
    whole = _rows(history.customer_versions(spark.createDataFrame(rows, CUSTOMERS)))
    assert len(whole) > 10
    for seed in range(2):
        random.Random(seed).shuffle(rows)
        layout = Layout.scratch(spark, "test_history")
        for part in (rows[:30], rows[30:31], rows[31:], rows[:5]):
            found = history.add_snapshots(spark, layout.bronze_customers, layout.gold_customers, spark.createDataFrame(part, CUSTOMERS))
        assert _rows(found) == whole


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_audit_and_history_agree_with_sql(spark, folder, request):
    path = request.getfixturevalue(folder)
    assert compare(jobs.gold_price_audit(spark, path), path, quality.GOLD_PRICE_AUDIT_SQL) is None
    assert compare(history.customer_versions(spark.read.parquet(f"{path}/account_holders.parquet")), path, history.CUSTOMER_HISTORY_SQL) is None


def test_sound_ticks_with_even_counts_and_single_days(spark):
    at = lambda day, hour: START + timedelta(days=day, hours=hour)
    ticks = [(10.0, "BTC", "USD", at(0, 1)), (20.0, " btc", "usd ", at(0, 2)), (30.0, "BTC", "USD", at(0, 3)), (51.0, "BTC", "USD", at(0, 4)),
             (900.0, "BTC", "EUR", at(0, 5)), (7.0, "BTC", "USD", at(1, 0)), (0.0, "BTC", "USD", at(1, 1)), (3.0, None, "USD", at(2, 1))]
    # Medians: 25 on the first day, 7 on the second.
    found = quality.sound_ticks(spark.createDataFrame(ticks, "amount float, base string, currency string, datetime timestamp"))
    assert sorted(r.amount for r in found.collect()) == [7.0, 20.0, 30.0]
