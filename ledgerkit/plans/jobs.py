"""Runnable jobs: each takes a Spark session and the folder of input tables.

A job reads the input tables it needs from ``folder`` (see
:mod:`ledgerkit.sources.inputs`), runs one plan and returns its result as a
DataFrame.  Jobs that write tables write them into fresh namespaces under the
shared folder named by ``spark.checkpoint.dir`` and return the table read back,
so a job can run any number of times in one session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.functions.timeutil import utc_date
from ledgerkit.labels import SILVER_AFTER, SILVER_BEFORE
from ledgerkit.plans import build, gains, ledger, quality, reports
from ledgerkit.plans.ingest import ingest_quote_responses, quarantine_customer_documents
from ledgerkit.sources import quotes
from ledgerkit.sources.inputs import INPUT_TABLES, Inputs
from ledgerkit.sources.tables import Layout, create_table_as, new_work_folder


def _inputs(spark: SparkSession, folder: str) -> Inputs:
    return Inputs(spark, folder)


# ---------------------------------------------------------------- silver and gold


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Create silver customers: named, not excluded, balances renamed; fails if the table exists."""
    i = _inputs(spark, folder)
    layout = Layout.scratch(spark, "silver_customers")
    create_table_as(ledger.silver_customers(i.account_holders, i.blocked_names), layout.silver_customers)
    return spark.table(layout.silver_customers)


def silver_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Create silver transactions: trades strictly inside the default window, without the source's USD value."""
    i = _inputs(spark, folder)
    layout = Layout.scratch(spark, "silver_transactions")
    create_table_as(ledger.silver_transactions(i.trades, SILVER_AFTER, SILVER_BEFORE), layout.silver_transactions)
    return spark.table(layout.silver_transactions)


def silver_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Create the silver price series: amount and time of every tick."""
    i = _inputs(spark, folder)
    layout = Layout.scratch(spark, "silver_prices")
    create_table_as(ledger.silver_prices(i.price_ticks), layout.silver_prices)
    return spark.table(layout.silver_prices)


def _gold_transactions(spark: SparkSession, folder: str, closed: str) -> DataFrame:
    i = _inputs(spark, folder)
    layout = Layout.scratch(spark, f"gold_transactions_{closed}")
    create_table_as(ledger.silver_transactions(i.trades), layout.silver_transactions)
    create_table_as(ledger.silver_prices(i.price_ticks), layout.silver_prices)
    valued = ledger.gold_transactions(spark.table(layout.silver_transactions),
                                      spark.table(layout.silver_prices), closed=closed)
    create_table_as(valued, layout.gold_transactions)
    return spark.table(layout.gold_transactions)


def gold_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Build silver trades and prices, then value each trade at the tick ranges closed at both ends."""
    return _gold_transactions(spark, folder, "both")


def gold_transactions_right_closed(spark: SparkSession, folder: str) -> DataFrame:
    """As gold_transactions, with right-closed ranges: each trade priced once."""
    return _gold_transactions(spark, folder, "right")


def ledger_first_build(spark: SparkSession, folder: str) -> DataFrame:
    """Run the first build from bronze to gold in order; returns gold customers."""
    i = _inputs(spark, folder)
    layout = Layout.scratch(spark, "ledger_first_build")
    return build.ledger_first_build(spark, layout, i.account_holders, i.blocked_names, i.trades, i.price_ticks)


def gold_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Closing BTC and USD balances and trade count per distinct silver customer row."""
    return ledger_first_build(spark, folder)


def _valued_trades(i: Inputs) -> DataFrame:
    return ledger.gold_transactions(ledger.silver_transactions(i.trades), ledger.silver_prices(i.price_ticks))


def net_usd_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Net signed USD value of each customer's priced trades, and the priced row count."""
    valued = _valued_trades(_inputs(spark, folder))
    return valued.groupBy("customer_id").agg(F.sum("transaction_value_in_usd").alias("net_usd"),
                                             F.count(F.lit(1)).alias("priced_rows"))


def trade_count_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Priced trades per silver customer id, zero for customers without trades."""
    i = _inputs(spark, folder)
    customers = (ledger.silver_customers(i.account_holders, i.blocked_names)
                 .select("customer_id").where(F.col("customer_id").isNotNull()).distinct())
    counts = (_valued_trades(i).where(F.col("customer_id").isNotNull())
              .groupBy("customer_id").agg(F.count("transaction_id").alias("total_transactions")))
    return customers.join(counts, "customer_id", "left").select(
        "customer_id", F.coalesce("total_transactions", F.lit(0)).cast("long").alias("total_transactions"))


def negative_balance_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Gold customers whose closing BTC or USD balance is negative."""
    i = _inputs(spark, folder)
    balances = ledger.gold_customers(ledger.silver_customers(i.account_holders, i.blocked_names), _valued_trades(i))
    neg_btc = F.coalesce(F.col("btc_balance_final") < 0, F.lit(False))
    neg_usd = F.coalesce(F.col("usd_balance_final") < 0, F.lit(False))
    return (balances.where(neg_btc | neg_usd)
            .select("customer_id", "name", "btc_balance_final", "usd_balance_final",
                    neg_btc.alias("negative_btc"), neg_usd.alias("negative_usd"))
            .distinct())


def export_gold_by_day(spark: SparkSession, folder: str, files_per_day: int = 4) -> DataFrame:
    """Write gold transactions partitioned by UTC trade day and read the folder back.

    Each day is spread over ``files_per_day`` writer tasks (by a hash of the
    transaction id), so a heavy day is not written by one task and a light day
    does not become hundreds of small files.  Rerunning replaces the folder.
    """
    out = new_work_folder(spark, "export_gold_by_day")
    write_by_day(_valued_trades(_inputs(spark, folder)), out, files_per_day)
    return spark.read.parquet(out).select(*ledger.GOLD_TRADE_COLUMNS, F.col("trade_day").cast("date"))


def write_by_day(valued: DataFrame, out: str, files_per_day: int = 4) -> None:
    """Overwrite ``out`` with the rows partitioned into one subfolder per UTC trade day."""
    spread = F.pmod(F.xxhash64("transaction_id"), F.lit(files_per_day))
    (valued.withColumn("trade_day", utc_date("transaction_date"))
     .repartition("trade_day", spread)
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("trade_day").parquet(out))


# ---------------------------------------------------------------- reports


def customer_daily_flow(spark: SparkSession, folder: str) -> DataFrame:
    """BTC bought, sold and net per customer and UTC day."""
    return reports.customer_daily_flow(_inputs(spark, folder).trades)


def daily_trade_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rows, BTC bought and sold, USD turnover, VWAP and distinct customers."""
    return reports.daily_trade_volume(_inputs(spark, folder).trades)


def hourly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Trade rows and their share per UTC hour of day."""
    return reports.hourly_activity(_inputs(spark, folder).trades)


def top_customers_by_volume(spark: SparkSession, folder: str) -> DataFrame:
    """The ten customers with the greatest BTC volume of buys and sells."""
    return reports.top_customers_by_volume(_inputs(spark, folder).trades)


def price_ohlc_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly open, high, low and close of the BTC/USD quotes."""
    return reports.price_ohlc_hourly(_inputs(spark, folder).price_ticks)


def position_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's net BTC from trades up to 2026-03-15."""
    return reports.position_as_of(_inputs(spark, folder).trades)


def net_btc_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Net BTC moved per customer id and its row count."""
    return reports.net_btc_by_customer(_inputs(spark, folder).trades)


def running_btc_position(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's running net BTC after every trade."""
    return reports.running_btc_position(_inputs(spark, folder).trades)


def customer_trade_share(spark: SparkSession, folder: str) -> DataFrame:
    """Customers holding at least 1% of all trade rows."""
    return reports.customer_trade_share(_inputs(spark, folder).trades)


def approx_heavy_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers that dominate trade rows, for planning around key skew."""
    return reports.approx_heavy_customers(_inputs(spark, folder).trades)


def approx_active_customers_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct trading customers per day."""
    return reports.approx_active_customers_daily(_inputs(spark, folder).trades)


def approx_trade_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50, p90 and p99 of trade size for buys and sells."""
    return reports.approx_trade_size_quantiles(_inputs(spark, folder).trades)


def latest_trade_version(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per transaction id: the version stored last."""
    return reports.latest_trade_version(_inputs(spark, folder).trades)


def trade_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How late trades reach the source, per trade day."""
    return reports.trade_arrival_lag(_inputs(spark, folder).trades)


def duplicate_trade_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction ids stored more than once, with copies and versions."""
    return reports.duplicate_trade_ids(_inputs(spark, folder).trades)


def unknown_type_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Trade types other than the exact buy and sell labels, summarised."""
    return reports.unknown_type_trades(_inputs(spark, folder).trades)


def trade_high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Greatest trade time and storage time loaded so far."""
    return reports.trade_high_water_mark(_inputs(spark, folder).trades)


def late_trade_loss_report(spark: SparkSession, folder: str) -> DataFrame:
    """Trades a daily time-cursor load never picks up."""
    return reports.late_trade_loss_report(_inputs(spark, folder).trades)


def price_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Each tick with the time of the tick before it."""
    return reports.price_intervals(_inputs(spark, folder).price_ticks)


def tick_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Instants that carry more than one tick."""
    return reports.tick_duplicates(_inputs(spark, folder).price_ticks)


def price_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches over an hour without a tick, with the trades inside them."""
    i = _inputs(spark, folder)
    return reports.price_gaps(i.price_ticks, i.trades)


def bronze_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of every raw input table, repeats and all-NULL rows included."""
    i = _inputs(spark, folder)
    counts = [getattr(i, name).select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
              for name in INPUT_TABLES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# ---------------------------------------------------------------- data quality


def orphan_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Trades whose customer is missing or unknown."""
    i = _inputs(spark, folder)
    return quality.orphan_trades(i.trades, i.account_holders)


def wallet_owner_check(spark: SparkSession, folder: str) -> DataFrame:
    """Wallets whose owner is missing or unknown."""
    i = _inputs(spark, folder)
    return quality.wallet_owner_check(i.wallets, i.account_holders)


def blocked_customer_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Trades of customers whose name is on the exclusion list."""
    i = _inputs(spark, folder)
    return quality.blocked_customer_trades(i.trades, i.account_holders, i.blocked_names)


def customers_without_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Silver customers with no trade at all in the source."""
    i = _inputs(spark, folder)
    return quality.customers_without_trades(i.account_holders, i.blocked_names, i.trades)


def shared_emails(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail addresses used by more than one customer id."""
    return quality.shared_emails(_inputs(spark, folder).account_holders)


def customer_balance_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Balance changes between consecutive customer snapshots."""
    return quality.customer_balance_changes(_inputs(spark, folder).account_holders)


def customer_wallet_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Wallets per customer with first and last opening time."""
    return quality.customer_wallet_summary(_inputs(spark, folder).wallets)


def validate_account_holders(spark: SparkSession, folder: str) -> DataFrame:
    """Flag every customer row; failing rows go to a quarantine table, which is returned."""
    i = _inputs(spark, folder)
    name = Layout.scratch(spark, "validate_account_holders").table("bronze", "customers_quarantine")
    quality.quarantine(quality.flag_account_holders(i.account_holders, i.blocked_names), quality.ACCOUNT_FLAGS, name)
    return spark.table(name).select("customer_id", "name", "email", "last_update", *quality.ACCOUNT_FLAGS)


def validate_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Flag every source trade; failing rows go to a quarantine table, which is returned."""
    i = _inputs(spark, folder)
    name = Layout.scratch(spark, "validate_trades").table("bronze", "transactions_quarantine")
    quality.quarantine(quality.flag_trades(i.trades, i.account_holders), quality.TRADE_FLAGS, name)
    return spark.table(name).select("transaction_id", "inserted_at", *quality.TRADE_FLAGS)


def unpriced_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Trades that no tick prices, with the reason."""
    i = _inputs(spark, folder)
    return quality.unpriced_trades(i.trades, i.price_ticks)


def trade_tick_match_both(spark: SparkSession, folder: str) -> DataFrame:
    """Every trade paired with the tick ranges, closed at both ends, that hold it."""
    i = _inputs(spark, folder)
    return quality.trade_tick_matches(i.trades, i.price_ticks, "both")


def trade_tick_match_right(spark: SparkSession, folder: str) -> DataFrame:
    """Every trade paired with the first tick at or after it."""
    i = _inputs(spark, folder)
    return quality.trade_tick_matches(i.trades, i.price_ticks, "right")


def multi_priced_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Trades that both-ends-closed pricing matches to several ticks."""
    i = _inputs(spark, folder)
    return quality.multi_priced_trades(i.trades, i.price_ticks)


def trade_value_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Trades whose recorded USD value strays over 5% from the matched tick's value."""
    i = _inputs(spark, folder)
    return quality.trade_value_reconciliation(i.trades, i.price_ticks)


# ---------------------------------------------------------------- ingestion


def preview_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Any ten rows of the trades table, for a quick look."""
    return _inputs(spark, folder).trades.limit(10)


def ingest_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Append accepted quote responses to bronze prices (rejects to their own table)."""
    layout = Layout.scratch(spark, "ingest_quotes")
    ingest_quote_responses(spark, _inputs(spark, folder).quote_responses, layout.bronze_prices,
                           layout.table("bronze", "quote_rejects"))
    return spark.table(layout.bronze_prices)


def quote_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Landed quote responses counted by the first reason they fail."""
    return quotes.quote_reject_summary(_inputs(spark, folder).quote_responses)


def customer_file_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Set malformed landed customer documents aside and load the rest into bronze customers."""
    layout = Layout.scratch(spark, "customer_file_quarantine")
    return quarantine_customer_documents(spark, _inputs(spark, folder).customer_files,
                                         layout.bronze_customers, layout.table("bronze", "customer_file_rejects"))


BRONZE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS row_count FROM {name}" for name in INPUT_TABLES)


# ---------------------------------------------------------------- statements


def daily_closing_price(spark: SparkSession, folder: str) -> DataFrame:
    """Last BTC/USD quote of each UTC day."""
    return reports.daily_closing_price(_inputs(spark, folder).price_ticks)


def customer_daily_position(spark: SparkSession, folder: str) -> DataFrame:
    """Net BTC per customer and day, and the cumulative position at the day's close."""
    return reports.customer_daily_position(_inputs(spark, folder).trades)


def trade_correction_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Corrected trades with the USD value of their first and latest stored versions."""
    i = _inputs(spark, folder)
    return reports.trade_correction_impact(i.trades, i.price_ticks)


def customer_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Daily statement lines per customer: movements and closing balances from the latest snapshot."""
    i = _inputs(spark, folder)
    valued = ledger.gold_transactions(i.trades, ledger.silver_prices(i.price_ticks), closed="right")
    return reports.customer_statement(build.latest_rows(i.account_holders, "customer_id", "last_update"), valued)


def realised_gains_by_sale(spark: SparkSession, folder: str) -> DataFrame:
    """Cost, proceeds and gain of each BTC sale, with the customer's earliest purchases used up first."""
    i = _inputs(spark, folder)
    trades = reports.latest_trade_version(i.trades.drop("usd_value"))
    return gains.realised_gains(ledger.gold_transactions(trades, ledger.silver_prices(i.price_ticks), closed="right"))


def gold_price_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Gold trades valued at a quote of another pair or a faulty price, with their value at a sound one."""
    i = _inputs(spark, folder)
    return quality.gold_price_audit(ledger.silver_transactions(i.trades), i.price_ticks)
