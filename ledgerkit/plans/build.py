"""The ledger's table-writing steps: first build and refreshes.

Each step reads its inputs from catalog tables (or DataFrames standing for
them), writes one table, and the next step reads that table back, so every
stage starts from stored data rather than a growing lineage.

First build (:func:`ledger_first_build`) creates the three silver tables and
the gold transaction table, failing if one exists, and creates or replaces
gold customers.  Refreshes:

* :func:`refresh_silver_customers` replaces every row in place (schema kept,
  columns by position).
* :func:`refresh_silver_transactions` and :func:`refresh_silver_prices` are
  insert-only merges: rows with a new key are appended, nothing is edited.
* :func:`refresh_gold_transactions` reprices every trade and updates changed
  rows, inserting new ones.
* :func:`refresh_gold_customers` recomputes every balance and upserts it.

Merges that edit rows commit through :func:`commit_new_state`, so a stopped
refresh leaves the old table or the new one, and a failed duplicate-key check
leaves the table untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerkit.functions.timeutil import instant
from ledgerkit.labels import BUY, SELL, SILVER_AFTER, SILVER_BEFORE
from ledgerkit.operators.merge import MergeConflictError, conflicts_raised, merge_in_one_pass, merge_upsert, new_rows
from ledgerkit.plans.ledger import (
    GOLD_COMPARED, SILVER_TRADE_COLUMNS, gold_customers, gold_transactions, silver_customers,
    silver_prices, silver_transactions)
from ledgerkit.sources.tables import (
    Layout, commit_new_state, create_table_as, insert_overwrite, replace_table_as, stored_once)


def build_silver(spark: SparkSession, layout: Layout, customers: DataFrame, excluded: DataFrame,
                 trades: DataFrame, ticks: DataFrame, after=SILVER_AFTER, before=SILVER_BEFORE) -> None:
    """Create the three silver tables; raises if one exists."""
    layout.ensure(spark)
    create_table_as(silver_customers(customers, excluded), layout.silver_customers)
    create_table_as(silver_transactions(trades, after, before), layout.silver_transactions)
    create_table_as(silver_prices(ticks), layout.silver_prices)


def build_gold(spark: SparkSession, layout: Layout, closed: str = "both", buy: str = BUY,
               sell: str = SELL) -> DataFrame:
    """Create gold transactions (raises if it exists) and create or replace gold customers."""
    valued = gold_transactions(spark.table(layout.silver_transactions), spark.table(layout.silver_prices),
                               closed=closed, buy=buy)
    create_table_as(valued, layout.gold_transactions)
    balances = gold_customers(spark.table(layout.silver_customers), spark.table(layout.gold_transactions),
                              buy=buy, sell=sell)
    replace_table_as(balances, layout.gold_customers)
    return spark.table(layout.gold_customers)


def ledger_first_build(spark: SparkSession, layout: Layout, customers: DataFrame, excluded: DataFrame,
                       trades: DataFrame, ticks: DataFrame, after=SILVER_AFTER, before=SILVER_BEFORE,
                       closed: str = "both", buy: str = BUY, sell: str = SELL) -> DataFrame:
    """Bronze to gold in order; returns the gold customers table."""
    build_silver(spark, layout, customers, excluded, trades, ticks, after, before)
    return build_gold(spark, layout, closed, buy, sell)


def refresh_silver_customers(spark: SparkSession, layout: Layout, customers: DataFrame,
                             excluded: DataFrame) -> DataFrame:
    """Recompute silver customers and replace every row of the existing table."""
    insert_overwrite(silver_customers(customers, excluded), layout.silver_customers)
    return spark.table(layout.silver_customers)


def insert_new_keys(spark: SparkSession, name: str, source: DataFrame, keys: list[str],
                    before_write=None, after_write=None, atomic: bool = True) -> int:
    """Insert-only merge into table ``name``: append source rows whose key is new.

    The new rows are counted before anything is written and frozen in the
    shared folder, since recomputing the anti join after the append
    would find them present.  The append goes through a new state folder, so a
    stopped run leaves the table as it was and a rerun completes it.
    ``before_write`` is called once the new rows are frozen and counted, and
    ``after_write`` is passed to :func:`commit_new_state`; either may raise to
    stop the run there.  Returns the number of rows added.

    The all-or-nothing commit rewrites the table, so its cost grows with the
    table.  With ``atomic=False`` only the new rows are written, appended with
    Spark's file commit protocol; a job stopped during that commit can leave
    part of the batch, which a rerun does not repeat (those keys are present).
    """
    target = spark.table(name)
    fresh = stored_once(new_rows(target, source, keys), "new_rows")
    n = fresh.count()
    if before_write is not None:
        before_write()
    if n and atomic:
        commit_new_state(spark, name, target.unionByName(fresh), after_write)
    elif n:
        fresh.write.insertInto(name)
    return n


def refresh_silver_transactions(spark: SparkSession, layout: Layout, trades: DataFrame,
                                after=SILVER_BEFORE, before_write=None, after_write=None) -> int:
    """Add trades after ``after`` whose transaction id is not yet in silver; returns rows added."""
    source = trades.where(F.col("transaction_date") > instant(after)).select(*SILVER_TRADE_COLUMNS)
    return insert_new_keys(spark, layout.silver_transactions, source, ["transaction_id"],
                           before_write, after_write)


def refresh_silver_prices(spark: SparkSession, layout: Layout, ticks: DataFrame) -> int:
    """Add ticks whose time is not yet in silver (NULL times are added on every run)."""
    return insert_new_keys(spark, layout.silver_prices, silver_prices(ticks), ["datetime"])


def refresh_gold_transactions(spark: SparkSession, layout: Layout, closed: str = "right",
                              buy: str = BUY) -> DataFrame:
    """Reprice every silver trade, update changed gold rows and insert new ones.

    Raises :class:`~ledgerkit.operators.merge.MergeConflictError`, leaving the
    table unchanged, if a gold row matches several repriced rows.  Keys are
    checked while the merge is written, so each side is moved once.
    """
    source = gold_transactions(spark.table(layout.silver_transactions), spark.table(layout.silver_prices),
                               closed=closed, buy=buy)
    target = spark.table(layout.gold_transactions)
    with conflicts_raised():
        commit_new_state(spark, layout.gold_transactions,
                         merge_in_one_pass(target, source, ["transaction_id"], GOLD_COMPARED))
    return spark.table(layout.gold_transactions)


def refresh_gold_customers(spark: SparkSession, layout: Layout, buy: str = BUY, sell: str = SELL) -> DataFrame:
    """Recompute every balance and upsert it into gold customers on ``customer_id``.

    Raises :class:`~ledgerkit.operators.merge.MergeConflictError`, leaving the
    table unchanged, if a gold row matches several recomputed rows.  Keys are
    checked while the merge is written.
    """
    source = gold_customers(spark.table(layout.silver_customers), spark.table(layout.gold_transactions),
                            buy=buy, sell=sell)
    target = spark.table(layout.gold_customers)
    with conflicts_raised():
        commit_new_state(spark, layout.gold_customers, merge_in_one_pass(target, source, ["customer_id"]))
    return spark.table(layout.gold_customers)


def ledger_refresh_cycle(spark: SparkSession, layout: Layout, customers: DataFrame, excluded: DataFrame,
                         trades: DataFrame, ticks: DataFrame, cutoff=SILVER_BEFORE, closed: str = "right",
                         buy: str = BUY, sell: str = SELL) -> dict:
    """One scheduled refresh, in order: silver customers, new trades, new ticks, gold
    transactions, gold customers.  Returns what each step did."""
    refresh_silver_customers(spark, layout, customers, excluded)
    added_trades = refresh_silver_transactions(spark, layout, trades, cutoff)
    added_ticks = refresh_silver_prices(spark, layout, ticks)
    refresh_gold_transactions(spark, layout, closed, buy)
    refresh_gold_customers(spark, layout, buy, sell)
    return {"trades_added": added_trades, "ticks_added": added_ticks}


def any_tied_rows(df: DataFrame, key: str, order: str) -> bool:
    """Whether two different rows of ``df`` share a non-NULL ``key`` and ``order`` value.

    When none do, :func:`latest_rows` cannot meet a tie on any subset of
    ``df``, so callers taking many snapshots of one history may check once.
    """
    rows = df.where(F.col(key).isNotNull() & F.col(order).isNotNull()).distinct()
    return bool(rows.groupBy(key, order).count().where(F.col("count") > 1).take(1))


def latest_rows(df: DataFrame, key: str, order: str, check_ties: bool = True) -> DataFrame:
    """Per non-NULL ``key``, its distinct row with the greatest non-NULL ``order``.

    Raises :class:`~ledgerkit.operators.merge.MergeConflictError` when two
    different rows of one key tie on the greatest value.  ``check_ties=False``
    skips that check (one job), for callers that ran :func:`any_tied_rows`
    over a superset of ``df`` and found none.
    """
    rows = df.where(F.col(key).isNotNull() & F.col(order).isNotNull()).distinct()
    top = (rows.withColumn("_rank", F.rank().over(Window.partitionBy(key).orderBy(F.col(order).desc())))
           .where(F.col("_rank") == 1).drop("_rank"))
    if not check_ties:
        return top
    ties = top.groupBy(key).count().where(F.col("count") > 1).limit(5).collect()
    if ties:
        raise MergeConflictError(f"different rows tie on the latest {order} for {key} "
                                 f"{[r[key] for r in ties]}")
    return top


def upsert_latest(spark: SparkSession, table: str, rows: DataFrame, key: str, order: str) -> DataFrame:
    """Upsert the latest row per key of ``rows`` into the snapshot ``table``, creating it if missing."""
    source = latest_rows(rows, key, order)
    if not spark.catalog.tableExists(table):
        create_table_as(source, table)
    else:
        commit_new_state(spark, table, merge_upsert(spark.table(table), source, [key]))
    return spark.table(table)
