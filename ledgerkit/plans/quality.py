"""Data-quality checks on the raw inputs and on what the ledger silently drops.

Checks flag rows instead of filtering them: :func:`validate_account_holders`
and :func:`validate_trades` add one boolean per reason, and
:func:`split_by_flags` separates the failing rows (the quarantine) from the
rows passed on unchanged.  The other functions list rows that a later stage
loses: trades of unknown customers, unpriced or doubly priced trades, wallets
without an owner.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.functions.money import round_cents, signed_usd_value
from ledgerkit.functions.timeutil import utc_date
from ledgerkit.labels import BUY, SELL
from ledgerkit.operators.intervals import match_ticks
from ledgerkit.plans.ledger import GOLD_TRANSACTIONS_RIGHT_CLOSED_SQL, gold_transactions, silver_customers

# An e-mail is local@domain: exactly one '@', both parts non-empty, no white space.
EMAIL_PATTERN = r"^(?U)[^@\s]+@[^@\s]+\z"


def known_ids(customers: DataFrame) -> DataFrame:
    """Distinct non-NULL customer ids of a customer table."""
    return customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()


def owner_problems(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """Rows whose ``customer_id`` is NULL or unknown, with a ``reason`` column."""
    missing = rows.where(F.col("customer_id").isNull()).withColumn("reason", F.lit("null_customer"))
    unknown = (rows.where(F.col("customer_id").isNotNull())
               .join(known_ids(customers), "customer_id", "left_anti")
               .withColumn("reason", F.lit("unknown_customer")))
    return missing.unionByName(unknown)


def orphan_trades(trades: DataFrame, customers: DataFrame) -> DataFrame:
    """Trades whose customer is NULL or unknown to the customer table (exact match)."""
    cols = ["transaction_id", "customer_id", "transaction_date", "inserted_at"]
    return owner_problems(trades.select(*cols), customers).select(*cols, "reason")


ORPHAN_TRADES_SQL = """
SELECT transaction_id, customer_id, transaction_date, inserted_at,
       CASE WHEN customer_id IS NULL THEN 'null_customer' ELSE 'unknown_customer' END AS reason
FROM trades t
WHERE customer_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM account_holders a WHERE a.customer_id = t.customer_id)
"""


def wallet_owner_check(wallets: DataFrame, customers: DataFrame) -> DataFrame:
    """Wallets whose owner is NULL or unknown to the customer table."""
    return owner_problems(wallets.select("wallet_id", "customer_id"), customers)


WALLET_OWNER_CHECK_SQL = """
SELECT wallet_id, customer_id,
       CASE WHEN customer_id IS NULL THEN 'null_customer' ELSE 'unknown_customer' END AS reason
FROM wallets w
WHERE customer_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM account_holders a WHERE a.customer_id = w.customer_id)
"""


def blocked_ids(customers: DataFrame, excluded: DataFrame) -> DataFrame:
    """Ids of customers any of whose snapshots carries an excluded name (exact match)."""
    names = excluded.select("name").where(F.col("name").isNotNull()).distinct()
    return known_ids(customers.join(names, "name", "left_semi"))


def blocked_customer_trades(trades: DataFrame, customers: DataFrame, excluded: DataFrame) -> DataFrame:
    """Trades of customers whose name is on the exclusion list."""
    return (trades.join(blocked_ids(customers, excluded), "customer_id", "left_semi")
            .select("transaction_id", "customer_id", "transaction_type", "btc_amount", "transaction_date"))


BLOCKED_CUSTOMER_TRADES_SQL = """
SELECT transaction_id, customer_id, transaction_type, btc_amount, transaction_date
FROM trades
WHERE customer_id IN (SELECT a.customer_id FROM account_holders a JOIN blocked_names b ON a.name = b.name
                      WHERE a.customer_id IS NOT NULL)
"""


def customers_without_trades(customers: DataFrame, excluded: DataFrame, trades: DataFrame) -> DataFrame:
    """Silver customer ids with no trade at all in the source, and their snapshot count."""
    silver = silver_customers(customers, excluded)
    traded = trades.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return (silver.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(F.count(F.lit(1)).alias("snapshots"))
            .join(traded, "customer_id", "left_anti"))


CUSTOMERS_WITHOUT_TRADES_SQL = """
SELECT customer_id, COUNT(*) AS snapshots
FROM account_holders a
WHERE name IS NOT NULL AND name NOT IN (SELECT name FROM blocked_names) AND customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM trades t WHERE t.customer_id = a.customer_id)
GROUP BY customer_id
"""


def shared_emails(customers: DataFrame) -> DataFrame:
    """E-mail addresses used by more than one customer id, ignoring case and outer white space."""
    norm = F.lower(F.regexp_replace("email", r"(?U)^\s+|\s+$", ""))
    return (customers.where(F.col("email").isNotNull() & F.col("customer_id").isNotNull())
            .groupBy(norm.alias("email_normalized"))
            .agg(F.countDistinct("customer_id").alias("customers"))
            .where(F.col("customers") > 1))


SHARED_EMAILS_SQL = """
SELECT lower(trim(email)) AS email_normalized, COUNT(DISTINCT customer_id) AS customers
FROM account_holders WHERE email IS NOT NULL AND customer_id IS NOT NULL
GROUP BY 1 HAVING COUNT(DISTINCT customer_id) > 1
"""


def customer_balance_changes(customers: DataFrame) -> DataFrame:
    """Balance changes between each customer's consecutive distinct snapshots."""
    snaps = customers.where(F.col("customer_id").isNotNull() & F.col("last_update").isNotNull()).distinct()
    w = Window.partitionBy("customer_id").orderBy(
        *[F.col(c).asc_nulls_first() for c in ("last_update", "btc_balance", "usd_balance", "name", "email")])
    return (snaps.select("customer_id", "last_update", "btc_balance", "usd_balance",
                         F.lag("last_update").over(w).alias("prev_update"),
                         F.lag("btc_balance").over(w).alias("_prev_btc"),
                         F.lag("usd_balance").over(w).alias("_prev_usd"))
            .where(F.col("prev_update").isNotNull())
            .select("customer_id", "prev_update", "last_update",
                    (F.col("btc_balance") - F.col("_prev_btc")).alias("btc_change"),
                    (F.col("usd_balance") - F.col("_prev_usd")).alias("usd_change")))


CUSTOMER_BALANCE_CHANGES_SQL = """
WITH s AS (SELECT DISTINCT * FROM account_holders WHERE customer_id IS NOT NULL AND last_update IS NOT NULL),
o AS (SELECT customer_id, last_update, btc_balance, usd_balance,
             LAG(last_update) OVER w AS prev_update, LAG(btc_balance) OVER w AS pb, LAG(usd_balance) OVER w AS pu
      FROM s WINDOW w AS (PARTITION BY customer_id ORDER BY last_update ASC NULLS FIRST,
                          btc_balance ASC NULLS FIRST, usd_balance ASC NULLS FIRST,
                          name ASC NULLS FIRST, email ASC NULLS FIRST))
SELECT customer_id, prev_update, last_update, btc_balance - pb AS btc_change, usd_balance - pu AS usd_change
FROM o WHERE prev_update IS NOT NULL
"""


def customer_wallet_summary(wallets: DataFrame) -> DataFrame:
    """Per customer: wallets held, first and last opening time, wallets with a label."""
    return (wallets.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("wallets"), F.min("opened_at").alias("first_opened_at"),
                 F.max("opened_at").alias("last_opened_at"), F.count("label").alias("labelled")))


CUSTOMER_WALLET_SUMMARY_SQL = """
SELECT customer_id, COUNT(*) AS wallets, MIN(opened_at) AS first_opened_at,
       MAX(opened_at) AS last_opened_at, COUNT(label) AS labelled
FROM wallets WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

# ---------------------------------------------------------------- flagged validation

ACCOUNT_FLAGS = ["missing_id", "missing_name", "blocked", "bad_email", "bad_balance", "missing_update"]
TRADE_FLAGS = ["missing_customer", "unknown_customer", "unknown_type", "bad_amount", "missing_date",
               "repeated_id"]


def split_by_flags(flagged: DataFrame, flags: list[str]) -> tuple[DataFrame, DataFrame]:
    """(passing rows without the flags, failing rows with them)."""
    failed = reduce(or_, [F.col(f) for f in flags])
    passing = flagged.where(~failed).drop(*flags)
    return passing, flagged.where(failed)


def quarantine(flagged: DataFrame, flags: list[str], table: str) -> DataFrame:
    """Append the failing rows, with their flags, to ``table``; return the passing rows.

    The passing rows come back unchanged and unevaluated, for the next stage.
    """
    passing, failed = split_by_flags(flagged, flags)
    failed.write.mode("append").saveAsTable(table)
    return passing


def flag_account_holders(customers: DataFrame, excluded: DataFrame) -> DataFrame:
    """Every customer row with its six check flags."""
    names = excluded.select(F.col("name").alias("_blocked_name")).where(F.col("_blocked_name").isNotNull()).distinct()
    marked = customers.join(names, customers["name"] == names["_blocked_name"], "left")
    email_ok = F.col("email").isNotNull() & F.col("email").rlike(EMAIL_PATTERN)
    return marked.select(
        *customers.columns,
        F.col("customer_id").isNull().alias("missing_id"),
        F.col("name").isNull().alias("missing_name"),
        F.col("_blocked_name").isNotNull().alias("blocked"),
        (~email_ok).alias("bad_email"),
        (F.col("btc_balance").isNull() | F.col("usd_balance").isNull()
         | (F.col("btc_balance") < 0) | (F.col("usd_balance") < 0)).alias("bad_balance"),
        F.col("last_update").isNull().alias("missing_update"))


def validate_account_holders(customers: DataFrame, excluded: DataFrame) -> DataFrame:
    """Customer rows failing at least one check, with every flag."""
    _, failed = split_by_flags(flag_account_holders(customers, excluded), ACCOUNT_FLAGS)
    return failed.select("customer_id", "name", "email", "last_update", *ACCOUNT_FLAGS)


VALIDATE_ACCOUNT_HOLDERS_SQL = """
WITH f AS (
  SELECT customer_id, name, email, last_update,
         customer_id IS NULL AS missing_id,
         name IS NULL AS missing_name,
         COALESCE(name IN (SELECT name FROM blocked_names), FALSE) AS blocked,
         email IS NULL OR NOT regexp_full_match(email, '[^@\\s]+@[^@\\s]+') AS bad_email,
         btc_balance IS NULL OR usd_balance IS NULL OR btc_balance < 0 OR usd_balance < 0 AS bad_balance,
         last_update IS NULL AS missing_update
  FROM account_holders)
SELECT * FROM f WHERE missing_id OR missing_name OR blocked OR bad_email OR bad_balance OR missing_update
"""


def flag_trades(trades: DataFrame, customers: DataFrame, buy: str = BUY, sell: str = SELL) -> DataFrame:
    """Every trade row with its six check flags."""
    known = known_ids(customers).withColumn("_known", F.lit(True))
    repeated = (trades.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("_copies"))
                .where(F.col("_copies") > 1).select("transaction_id", F.lit(True).alias("_repeated")))
    t = F.col("transaction_type")
    return (trades.join(known, "customer_id", "left").join(repeated, "transaction_id", "left")
            .select(*trades.columns,
                    F.col("customer_id").isNull().alias("missing_customer"),
                    (F.col("customer_id").isNotNull() & F.col("_known").isNull()).alias("unknown_customer"),
                    (t.isNull() | ~t.isin(buy, sell)).alias("unknown_type"),
                    (F.col("btc_amount").isNull() | (F.col("btc_amount") <= 0)).alias("bad_amount"),
                    F.col("transaction_date").isNull().alias("missing_date"),
                    F.col("_repeated").isNotNull().alias("repeated_id")))


def validate_trades(trades: DataFrame, customers: DataFrame) -> DataFrame:
    """Trade rows failing at least one check, with every flag."""
    _, failed = split_by_flags(flag_trades(trades, customers), TRADE_FLAGS)
    return failed.select("transaction_id", "inserted_at", *TRADE_FLAGS)


VALIDATE_TRADES_SQL = """
WITH r AS (SELECT transaction_id FROM trades GROUP BY transaction_id HAVING COUNT(*) > 1),
f AS (
  SELECT transaction_id, inserted_at,
         customer_id IS NULL AS missing_customer,
         customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM account_holders
                                                         WHERE customer_id IS NOT NULL) AS unknown_customer,
         transaction_type IS NULL OR transaction_type NOT IN ('compra', 'venda') AS unknown_type,
         btc_amount IS NULL OR btc_amount <= 0 AS bad_amount,
         transaction_date IS NULL AS missing_date,
         transaction_id IN (SELECT transaction_id FROM r) AS repeated_id
  FROM trades)
SELECT * FROM f
WHERE missing_customer OR unknown_customer OR unknown_type OR bad_amount OR missing_date OR repeated_id
"""

# ---------------------------------------------------------------- pricing coverage


def unpriced_trades(trades: DataFrame, ticks: DataFrame) -> DataFrame:
    """Trades that no tick prices: no date, before the first tick or after the last."""
    bounds = ticks.where(F.col("datetime").isNotNull())
    first = bounds.select(F.min("datetime")).scalar()
    last = bounds.select(F.max("datetime")).scalar()
    d = F.col("transaction_date")
    reason = (F.when(d.isNull(), F.lit("no_date"))
              .when(d < first, F.lit("before_first_tick"))
              .when(d > last, F.lit("after_last_tick")))
    return (trades.select("transaction_id", "customer_id", "transaction_date", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


UNPRICED_TRADES_SQL = """
SELECT transaction_id, customer_id, transaction_date,
       CASE WHEN transaction_date IS NULL THEN 'no_date'
            WHEN transaction_date < (SELECT MIN(datetime) FROM price_ticks) THEN 'before_first_tick'
            ELSE 'after_last_tick' END AS reason
FROM trades
WHERE transaction_date IS NULL
   OR transaction_date < (SELECT MIN(datetime) FROM price_ticks)
   OR transaction_date > (SELECT MAX(datetime) FROM price_ticks)
"""


def trade_tick_matches(trades: DataFrame, ticks: DataFrame, closed: str) -> DataFrame:
    """Every (trade, tick) pair whose price range holds the trade's time."""
    m = match_ticks(trades.select("transaction_id", "transaction_date"), ticks.select("amount", "datetime"),
                    closed=closed)
    return m.select(F.col("p.transaction_id").alias("transaction_id"),
                    F.col("p.transaction_date").alias("transaction_date"),
                    F.col("i.datetime").alias("tick_datetime"),
                    F.col("i.amount").alias("tick_amount"))


TICK_RANGES_SQL = """
WITH p AS (SELECT amount, datetime,
                  LAG(datetime) OVER (ORDER BY datetime, amount ASC NULLS FIRST) AS prev
           FROM price_ticks WHERE datetime IS NOT NULL)
"""

TRADE_TICK_MATCH_BOTH_SQL = TICK_RANGES_SQL + """
SELECT t.transaction_id, t.transaction_date, p.datetime AS tick_datetime, p.amount AS tick_amount
FROM trades t JOIN p ON t.transaction_date >= COALESCE(p.prev, p.datetime) AND t.transaction_date <= p.datetime
"""

TRADE_TICK_MATCH_RIGHT_SQL = TICK_RANGES_SQL + """
SELECT t.transaction_id, t.transaction_date, p.datetime AS tick_datetime, p.amount AS tick_amount
FROM trades t JOIN p ON t.transaction_date > p.prev AND t.transaction_date <= p.datetime
UNION ALL
SELECT t.transaction_id, t.transaction_date, p.datetime AS tick_datetime, p.amount AS tick_amount
FROM trades t JOIN p ON p.prev IS NULL AND t.transaction_date = p.datetime
"""


def multi_priced_trades(trades: DataFrame, ticks: DataFrame) -> DataFrame:
    """Distinct (id, time) trades that both-ends-closed pricing matches to several ticks."""
    single = trades.select("transaction_id", "transaction_date").distinct()
    return (trade_tick_matches(single, ticks, "both")
            .groupBy("transaction_id", "transaction_date").agg(F.count(F.lit(1)).alias("matches"))
            .where(F.col("matches") > 1))


MULTI_PRICED_TRADES_SQL = TICK_RANGES_SQL + """
SELECT t.transaction_id, t.transaction_date, COUNT(*) AS matches
FROM (SELECT DISTINCT transaction_id, transaction_date FROM trades) t
JOIN p ON t.transaction_date >= COALESCE(p.prev, p.datetime) AND t.transaction_date <= p.datetime
GROUP BY 1, 2 HAVING COUNT(*) > 1
"""


def trade_value_reconciliation(trades: DataFrame, ticks: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Trades whose recorded USD value strays more than ``tolerance`` from the matched tick's value.

    The matched pairs pass through a one-row generator before the value test.
    Without it the optimizer folds the test into the join condition, where the
    rounding runs for every candidate tick of a bin instead of once per match.
    """
    m = match_ticks(trades.select("transaction_id", "transaction_date", "usd_value", "btc_amount"),
                    ticks.select("amount", "datetime"), closed="right")
    pair = F.struct(F.col("p.transaction_id").alias("transaction_id"),
                    F.col("p.transaction_date").alias("transaction_date"),
                    F.col("p.usd_value").alias("usd_value"),
                    F.col("p.btc_amount").alias("btc_amount"),
                    F.col("i.amount").cast("double").alias("tick_amount"))
    matched = m.select(F.inline(F.array(pair)))
    rows = (matched.where(F.col("usd_value").isNotNull() & F.col("btc_amount").isNotNull()
                          & F.col("tick_amount").isNotNull())
            .select("transaction_id", "transaction_date", "usd_value",
                    round_cents(F.abs(F.col("btc_amount")) * F.col("tick_amount")).alias("priced_usd"))
            .where(F.col("priced_usd") > 0))
    deviation = (F.col("usd_value") - F.col("priced_usd")) / F.col("priced_usd")
    return rows.withColumn("deviation", deviation).where(F.abs(F.col("deviation")) > tolerance)


TRADE_VALUE_RECONCILIATION_SQL = TICK_RANGES_SQL + """,
j AS (SELECT t.*, p.amount FROM trades t JOIN p ON t.transaction_date > p.prev AND t.transaction_date <= p.datetime
      UNION ALL
      SELECT t.*, p.amount FROM trades t JOIN p ON p.prev IS NULL AND t.transaction_date = p.datetime),
m AS (SELECT transaction_id, transaction_date, usd_value,
             CAST(round(CAST(CAST(abs(btc_amount) * amount AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE)
               AS priced_usd
      FROM j WHERE usd_value IS NOT NULL AND btc_amount IS NOT NULL AND amount IS NOT NULL)
SELECT transaction_id, transaction_date, usd_value, priced_usd, (usd_value - priced_usd) / priced_usd AS deviation
FROM m WHERE priced_usd > 0 AND abs(usd_value - priced_usd) / priced_usd > 0.05
"""


def sound_ticks(ticks: DataFrame) -> DataFrame:
    """BTC/USD ticks whose amount is between half and twice the exact median of their UTC day.

    Case and spaces of the pair don't matter.  Ticks without a time or with an amount that is not positive are left out.
    """
    pair = (F.lower(F.trim("base")) == "btc") & (F.lower(F.trim("currency")) == "usd")
    quoted = ticks.where(pair & F.col("datetime").isNotNull() & (F.col("amount") > 0)).withColumn("_day", utc_date("datetime"))
    medians = quoted.groupBy("_day").agg(F.median("amount").alias("_median"))
    return (quoted.join(medians, "_day").where((2 * F.col("amount").cast("double") >= F.col("_median")) & (F.col("amount") <= 2 * F.col("_median")))
            .select(*ticks.columns))


def gold_price_audit(trades: DataFrame, ticks: DataFrame, buy: str = BUY) -> DataFrame:
    """Valued trades whose value differs from the one at the next sound BTC/USD tick, with both values.

    ``trades`` are valued at the next tick of any pair, as in gold transactions with right-closed ranges.
    """
    valued = gold_transactions(trades, ticks, closed="right", buy=buy)
    times = trades.select("transaction_date").where("transaction_date is not null").distinct()
    sound = match_ticks(times, sound_ticks(ticks), closed="right").select(
        F.col("p.transaction_date").alias("transaction_date"), F.col("i.amount").alias("_sound"))
    compared = valued.join(sound, "transaction_date", "left").withColumn(
        "sound_value_in_usd", signed_usd_value(F.col("transaction_type"), F.col("btc_amount"), F.col("_sound"), buy))
    value, at_sound = F.col("transaction_value_in_usd"), F.col("sound_value_in_usd")
    return compared.where(~value.eqNullSafe(at_sound)).select(
        "transaction_id", "customer_id", "transaction_date", "transaction_value_in_usd", "sound_value_in_usd",
        F.round(value - at_sound, 2).alias("difference_in_usd"))


GOLD_PRICE_AUDIT_SQL = """
WITH g AS (""" + GOLD_TRANSACTIONS_RIGHT_CLOSED_SQL + """),
q AS (SELECT amount, datetime, CAST(timezone('UTC', datetime) AS DATE) AS day FROM price_ticks
      WHERE lower(trim(base)) = 'btc' AND lower(trim(currency)) = 'usd' AND datetime IS NOT NULL AND amount > 0),
m AS (SELECT day, median(CAST(amount AS DOUBLE)) AS mid FROM q GROUP BY day),
s AS (SELECT amount, datetime, LAG(datetime) OVER (ORDER BY datetime, amount) AS prev FROM q JOIN m USING (day)
      WHERE amount >= mid / 2 AND amount <= 2 * mid),
d AS (SELECT DISTINCT transaction_date FROM g),
a AS (SELECT d.transaction_date, s.amount FROM d JOIN s ON d.transaction_date > s.prev AND d.transaction_date <= s.datetime
      UNION ALL SELECT d.transaction_date, s.amount FROM d JOIN s ON s.prev IS NULL AND d.transaction_date = s.datetime),
v AS (SELECT g.*, CAST(round(CAST(CAST(g.btc_amount * a.amount * CASE WHEN g.transaction_type = 'compra' THEN -1 ELSE 1 END AS VARCHAR)
                             AS DECIMAL(38, 18)), 2) AS DOUBLE) AS sound_value_in_usd
      FROM g LEFT JOIN a ON g.transaction_date = a.transaction_date)
SELECT transaction_id, customer_id, transaction_date, transaction_value_in_usd, sound_value_in_usd,
       round(transaction_value_in_usd - sound_value_in_usd, 2) AS difference_in_usd
FROM v WHERE transaction_value_in_usd IS DISTINCT FROM sound_value_in_usd
"""
