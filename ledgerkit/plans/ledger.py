"""Bronze to silver to gold: the ledger's first build and its refreshes.

The transforms are pure ``DataFrame -> DataFrame`` functions; the first build
and the refresh of a table share one transform.

* silver customers: drop unnamed and excluded customers, keep opening balances.
* silver transactions: trades strictly inside a time window, without the
  source's own USD value.
* silver prices: amount and time of every tick, all pairs, no deduplication.
* gold transactions: each trade valued at the next tick at or after it.
* gold customers: opening balance plus net movement, in BTC and USD.

Balances are computed by aggregating trades per customer first, then joining
the (much smaller) customer groups, so three hot customers holding a large
share of the trades collapse to three rows before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.functions.money import side_amount, signed_usd_value
from ledgerkit.functions.timeutil import instant
from ledgerkit.labels import BUY, SELL, SILVER_AFTER, SILVER_BEFORE
from ledgerkit.operators.intervals import TickBins, match_ticks

CUSTOMER_KEY = ["customer_id", "name", "email", "usd_balance_original", "btc_balance_original"]
SILVER_CUSTOMER_COLUMNS = CUSTOMER_KEY
SILVER_TRADE_COLUMNS = ["transaction_id", "customer_id", "transaction_type", "btc_amount", "transaction_date"]
GOLD_TRADE_COLUMNS = ["transaction_id", "customer_id", "btc_amount", "transaction_type",
                      "transaction_value_in_usd", "transaction_date"]
GOLD_CUSTOMER_COLUMNS = CUSTOMER_KEY + ["btc_balance_final", "total_transactions", "usd_balance_final"]
GOLD_COMPARED = ["customer_id", "transaction_type", "btc_amount", "transaction_date", "transaction_value_in_usd"]


def silver_customers(bronze: DataFrame, excluded: DataFrame | list[str], name_col: str = "name") -> DataFrame:
    """Named customers whose name is not exactly on the exclusion list, balances renamed.

    ``excluded`` is a table holding the excluded names in ``name_col``, or a
    list of names; matching is exact (case, spaces and Unicode count).
    Repeated rows and NULL ids are kept.
    """
    if not isinstance(excluded, DataFrame):
        excluded = bronze.sparkSession.createDataFrame([(n,) for n in excluded], f"{name_col} string")
    names = excluded.select(F.col(name_col).alias("name")).where(F.col("name").isNotNull())
    return (bronze.where(F.col("name").isNotNull())
            .join(names, "name", "left_anti")
            .select("customer_id", "name", "email",
                    F.col("usd_balance").cast("double").alias("usd_balance_original"),
                    F.col("btc_balance").cast("double").alias("btc_balance_original")))


def time_slice(df: DataFrame, column: str, after, before=None) -> DataFrame:
    """Rows strictly after ``after`` and, if given, strictly before ``before``."""
    cond = F.col(column) > instant(after)
    if before is not None:
        cond = cond & (F.col(column) < instant(before))
    return df.where(cond)


def silver_transactions(bronze: DataFrame, after=SILVER_AFTER, before=SILVER_BEFORE) -> DataFrame:
    """Trades with ``after < transaction_date < before``, without ``usd_value``."""
    return time_slice(bronze, "transaction_date", after, before).select(*SILVER_TRADE_COLUMNS)


def silver_prices(bronze: DataFrame) -> DataFrame:
    """Amount and time of every tick: all pairs, NULLs and repeats kept."""
    return bronze.select("amount", "datetime")


def gold_transactions(trades: DataFrame, ticks: DataFrame, closed: str = "both", buy: str = BUY,
                      bins: TickBins | int | None = None) -> DataFrame:
    """Value each trade at the tick whose range holds its time.

    ``closed="both"``: a trade exactly on a tick other than the last matches it
    and the next one, so it appears twice.  ``closed="right"``: every trade
    between the first and the last tick gets exactly one row.  Trades before
    the first tick, after the last, or without a time get no row.
    """
    m = match_ticks(trades, ticks, closed=closed, bins=bins)
    return m.select(
        F.col("p.transaction_id").alias("transaction_id"),
        F.col("p.customer_id").alias("customer_id"),
        F.col("p.btc_amount").alias("btc_amount"),
        F.col("p.transaction_type").cast("string").alias("transaction_type"),
        signed_usd_value(F.col("p.transaction_type"), F.col("p.btc_amount"), F.col("i.amount"), buy)
        .alias("transaction_value_in_usd"),
        F.col("p.transaction_date").alias("transaction_date"),
    )


def trade_totals(valued: DataFrame, buy: str = BUY, sell: str = SELL) -> DataFrame:
    """Per customer id: net BTC (buys minus sells), trade count and USD sum."""
    return (valued.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.sum(side_amount("transaction_type", "btc_amount", buy)).alias("_bought"),
                 F.sum(side_amount("transaction_type", "btc_amount", sell)).alias("_sold"),
                 F.count("transaction_id").alias("_trades"),
                 F.sum("transaction_value_in_usd").alias("_usd")))


def gold_customers(customers: DataFrame, valued: DataFrame, buy: str = BUY, sell: str = SELL) -> DataFrame:
    """Closing balances of each distinct customer row.

    Identical customer rows collapse to one output row but each copy pairs with
    the customer's trades, so the movements are multiplied by the number of
    copies.  A customer without trades keeps its opening balances and a count
    of 0; a NULL opening balance gives a NULL closing balance.
    """
    groups = customers.groupBy(*CUSTOMER_KEY).agg(F.count(F.lit(1)).alias("_copies"))
    totals = trade_totals(valued, buy, sell)
    joined = groups.join(totals, "customer_id", "left")
    k = F.col("_copies")
    net_btc = F.coalesce(F.col("_bought"), F.lit(0.0)) - F.coalesce(F.col("_sold"), F.lit(0.0))
    has_btc = F.col("_bought").isNotNull() | F.col("_sold").isNotNull()
    btc_move = F.when(has_btc, net_btc * k).otherwise(F.lit(0.0))
    usd_move = F.coalesce(F.col("_usd") * k, F.lit(0.0))
    return joined.select(
        *CUSTOMER_KEY,
        (F.col("btc_balance_original") + btc_move).alias("btc_balance_final"),
        (F.coalesce(F.col("_trades"), F.lit(0)) * k).cast("long").alias("total_transactions"),
        (F.col("usd_balance_original") + usd_move).alias("usd_balance_final"),
    )


# ---------------------------------------------------------------- the same results in plain SQL
# Tables are named as the inputs.  The value is rounded from the product's
# shortest decimal text, halves away from zero.

SILVER_CUSTOMERS_SQL = """
SELECT customer_id, name, email, CAST(usd_balance AS DOUBLE) AS usd_balance_original,
       CAST(btc_balance AS DOUBLE) AS btc_balance_original
FROM account_holders
WHERE name IS NOT NULL AND name NOT IN (SELECT name FROM blocked_names)
"""

SILVER_TRANSACTIONS_SQL = """
SELECT transaction_id, customer_id, transaction_type, btc_amount, transaction_date
FROM trades
WHERE transaction_date > TIMESTAMPTZ '2026-02-01 00:00:00+00'
  AND transaction_date < TIMESTAMPTZ '2026-04-01 00:00:00+00'
"""

SILVER_PRICES_SQL = "SELECT amount, datetime FROM price_ticks"

_VALUE_SQL = """
SELECT t.transaction_id, t.customer_id, t.btc_amount, t.transaction_type,
       CAST(round(CAST(CAST(CASE WHEN t.transaction_type = 'compra' THEN -(t.btc_amount * p.amount)
                                 ELSE t.btc_amount * p.amount END AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE)
         AS transaction_value_in_usd,
       t.transaction_date
FROM t JOIN p ON """

_PRICED_SQL = """
WITH t AS (""" + SILVER_TRANSACTIONS_SQL + """),
p AS (SELECT amount, datetime, LAG(datetime) OVER (ORDER BY datetime, amount ASC NULLS FIRST) AS prev
      FROM price_ticks WHERE datetime IS NOT NULL),
g AS ({match})
"""

_BOTH = _VALUE_SQL + "t.transaction_date >= COALESCE(p.prev, p.datetime) AND t.transaction_date <= p.datetime"
# Right-closed: (prev, t], and the first tick only at its own instant; the two cases never overlap.
_RIGHT = (_VALUE_SQL + "t.transaction_date > p.prev AND t.transaction_date <= p.datetime"
          + " UNION ALL " + _VALUE_SQL + "p.prev IS NULL AND t.transaction_date = p.datetime")

GOLD_TRANSACTIONS_SQL = _PRICED_SQL.format(match=_BOTH) + "SELECT * FROM g"

GOLD_TRANSACTIONS_RIGHT_CLOSED_SQL = _PRICED_SQL.format(match=_RIGHT) + "SELECT * FROM g"

GOLD_CUSTOMERS_SQL = _PRICED_SQL.format(match=_BOTH) + """,
c AS (""" + SILVER_CUSTOMERS_SQL + """)
SELECT c.customer_id, c.name, c.email, c.usd_balance_original, c.btc_balance_original,
       c.btc_balance_original + COALESCE(SUM(CASE WHEN g.transaction_type = 'compra' THEN g.btc_amount
                                                  WHEN g.transaction_type = 'venda' THEN -g.btc_amount
                                                  ELSE 0 END), 0) AS btc_balance_final,
       COUNT(g.transaction_id) AS total_transactions,
       c.usd_balance_original + COALESCE(SUM(g.transaction_value_in_usd), 0) AS usd_balance_final
FROM c LEFT JOIN g ON c.customer_id = g.customer_id
GROUP BY c.customer_id, c.name, c.email, c.usd_balance_original, c.btc_balance_original
"""

LEDGER_FIRST_BUILD_SQL = GOLD_CUSTOMERS_SQL

NEGATIVE_BALANCE_CUSTOMERS_SQL = """
SELECT DISTINCT customer_id, name, btc_balance_final, usd_balance_final,
       COALESCE(btc_balance_final < 0, FALSE) AS negative_btc, COALESCE(usd_balance_final < 0, FALSE) AS negative_usd
FROM (""" + GOLD_CUSTOMERS_SQL + """)
WHERE btc_balance_final < 0 OR usd_balance_final < 0
"""

NET_USD_BY_CUSTOMER_SQL = _PRICED_SQL.format(match=_BOTH) + """
SELECT customer_id, SUM(transaction_value_in_usd) AS net_usd, COUNT(*) AS priced_rows FROM g GROUP BY customer_id
"""

TRADE_COUNT_BY_CUSTOMER_SQL = _PRICED_SQL.format(match=_BOTH) + """,
c AS (SELECT DISTINCT customer_id FROM (""" + SILVER_CUSTOMERS_SQL + """) WHERE customer_id IS NOT NULL)
SELECT c.customer_id, COUNT(g.transaction_id) AS total_transactions
FROM c LEFT JOIN g ON c.customer_id = g.customer_id GROUP BY c.customer_id
"""

EXPORT_GOLD_BY_DAY_SQL = _PRICED_SQL.format(match=_BOTH) + """
SELECT *, CAST(timezone('UTC', transaction_date) AS DATE) AS trade_day FROM g
"""
