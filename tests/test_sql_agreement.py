"""Each job agrees with the same result stated in plain SQL and run in DuckDB.

The SQL shares no code with the jobs: pricing is a plain inequality join over
an unpartitioned ``LAG``, where the jobs use time bins.
"""

from __future__ import annotations

import pytest
from helpers import compare

from ledgerkit.plans import jobs, ledger, quality, reports
from ledgerkit.sources import quotes

CASES = {
    "customer_daily_flow": (jobs.customer_daily_flow, reports.CUSTOMER_DAILY_FLOW_SQL),
    "daily_trade_volume": (jobs.daily_trade_volume, reports.DAILY_TRADE_VOLUME_SQL),
    "hourly_activity": (jobs.hourly_activity, reports.HOURLY_ACTIVITY_SQL),
    "top_customers_by_volume": (jobs.top_customers_by_volume, reports.TOP_CUSTOMERS_BY_VOLUME_SQL),
    "price_ohlc_hourly": (jobs.price_ohlc_hourly, reports.PRICE_OHLC_HOURLY_SQL),
    "position_as_of": (jobs.position_as_of, reports.POSITION_AS_OF_SQL),
    "net_btc_by_customer": (jobs.net_btc_by_customer, reports.NET_BTC_BY_CUSTOMER_SQL),
    "running_btc_position": (jobs.running_btc_position, reports.RUNNING_BTC_POSITION_SQL),
    "customer_trade_share": (jobs.customer_trade_share, reports.CUSTOMER_TRADE_SHARE_SQL),
    "latest_trade_version": (jobs.latest_trade_version, reports.LATEST_TRADE_VERSION_SQL),
    "trade_arrival_lag": (jobs.trade_arrival_lag, reports.TRADE_ARRIVAL_LAG_SQL),
    "duplicate_trade_ids": (jobs.duplicate_trade_ids, reports.DUPLICATE_TRADE_IDS_SQL),
    "unknown_type_trades": (jobs.unknown_type_trades, reports.UNKNOWN_TYPE_TRADES_SQL),
    "trade_high_water_mark": (jobs.trade_high_water_mark, reports.TRADE_HIGH_WATER_MARK_SQL),
    "late_trade_loss_report": (jobs.late_trade_loss_report, reports.LATE_TRADE_LOSS_REPORT_SQL),
    "price_intervals": (jobs.price_intervals, reports.PRICE_INTERVALS_SQL),
    "tick_duplicates": (jobs.tick_duplicates, reports.TICK_DUPLICATES_SQL),
    "price_gaps": (jobs.price_gaps, reports.PRICE_GAPS_SQL),
    "bronze_row_counts": (jobs.bronze_row_counts, jobs.BRONZE_ROW_COUNTS_SQL),
    "silver_customers": (jobs.silver_customers, ledger.SILVER_CUSTOMERS_SQL),
    "silver_transactions": (jobs.silver_transactions, ledger.SILVER_TRANSACTIONS_SQL),
    "silver_prices": (jobs.silver_prices, ledger.SILVER_PRICES_SQL),
    "gold_transactions": (jobs.gold_transactions, ledger.GOLD_TRANSACTIONS_SQL),
    "gold_transactions_right_closed": (jobs.gold_transactions_right_closed,
                                       ledger.GOLD_TRANSACTIONS_RIGHT_CLOSED_SQL),
    "ledger_first_build": (jobs.ledger_first_build, ledger.LEDGER_FIRST_BUILD_SQL),
    "negative_balance_customers": (jobs.negative_balance_customers, ledger.NEGATIVE_BALANCE_CUSTOMERS_SQL),
    "net_usd_by_customer": (jobs.net_usd_by_customer, ledger.NET_USD_BY_CUSTOMER_SQL),
    "trade_count_by_customer": (jobs.trade_count_by_customer, ledger.TRADE_COUNT_BY_CUSTOMER_SQL),
    "export_gold_by_day": (jobs.export_gold_by_day, ledger.EXPORT_GOLD_BY_DAY_SQL),
    "orphan_trades": (jobs.orphan_trades, quality.ORPHAN_TRADES_SQL),
    "wallet_owner_check": (jobs.wallet_owner_check, quality.WALLET_OWNER_CHECK_SQL),
    "blocked_customer_trades": (jobs.blocked_customer_trades, quality.BLOCKED_CUSTOMER_TRADES_SQL),
    "customers_without_trades": (jobs.customers_without_trades, quality.CUSTOMERS_WITHOUT_TRADES_SQL),
    "shared_emails": (jobs.shared_emails, quality.SHARED_EMAILS_SQL),
    "customer_balance_changes": (jobs.customer_balance_changes, quality.CUSTOMER_BALANCE_CHANGES_SQL),
    "customer_wallet_summary": (jobs.customer_wallet_summary, quality.CUSTOMER_WALLET_SUMMARY_SQL),
    "validate_account_holders": (jobs.validate_account_holders, quality.VALIDATE_ACCOUNT_HOLDERS_SQL),
    "validate_trades": (jobs.validate_trades, quality.VALIDATE_TRADES_SQL),
    "unpriced_trades": (jobs.unpriced_trades, quality.UNPRICED_TRADES_SQL),
    "trade_tick_match_both": (jobs.trade_tick_match_both, quality.TRADE_TICK_MATCH_BOTH_SQL),
    "trade_tick_match_right": (jobs.trade_tick_match_right, quality.TRADE_TICK_MATCH_RIGHT_SQL),
    "multi_priced_trades": (jobs.multi_priced_trades, quality.MULTI_PRICED_TRADES_SQL),
    "trade_value_reconciliation": (jobs.trade_value_reconciliation, quality.TRADE_VALUE_RECONCILIATION_SQL),
    "ingest_quotes": (jobs.ingest_quotes, quotes.QUOTE_TICKS_SQL),
    "quote_reject_summary": (jobs.quote_reject_summary, quotes.QUOTE_REJECT_SUMMARY_SQL),
    "daily_closing_price": (jobs.daily_closing_price, reports.DAILY_CLOSING_PRICE_SQL),
    "customer_daily_position": (jobs.customer_daily_position, reports.CUSTOMER_DAILY_POSITION_SQL),
    "trade_correction_impact": (jobs.trade_correction_impact, reports.TRADE_CORRECTION_IMPACT_SQL),
    "customer_statement": (jobs.customer_statement, reports.CUSTOMER_STATEMENT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_tables(spark, small_dir, name):
    job, sql = CASES[name]
    assert compare(job(spark, small_dir), small_dir, sql) is None


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_rows(spark, odd_dir, name):
    job, sql = CASES[name]
    assert compare(job(spark, odd_dir), odd_dir, sql) is None
