"""Trading reports over the source trades and the price series.

Every report is a ``DataFrame -> DataFrame`` function over the raw tables.  The
``*_SQL`` constants state the same result in plain SQL over tables named as the
inputs (``trades``, ``price_ticks``, ...); the test suite runs them in DuckDB
as an independent check.  Days and hours are UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.functions.money import side_amount, signed_btc, signed_usd_value
from ledgerkit.functions.timeutil import (
    MICROS_PER_HOUR, instant, micros, seconds_between, to_datetime, utc_date, utc_hour_of_day,
    utc_hour_start)
from ledgerkit.labels import BUY, SELL
from ledgerkit.operators.intervals import TickBins, choose_bins, interval_join, match_ticks, previous_timestamp

# ---------------------------------------------------------------- daily flows


def customer_daily_flow(trades: DataFrame, buy: str = BUY, sell: str = SELL) -> DataFrame:
    """BTC bought, sold and net per customer and UTC trade day."""
    bought = F.coalesce(F.sum(side_amount("transaction_type", "btc_amount", buy)), F.lit(0.0))
    sold = F.coalesce(F.sum(side_amount("transaction_type", "btc_amount", sell)), F.lit(0.0))
    return (trades.where(F.col("transaction_date").isNotNull())
            .groupBy("customer_id", utc_date("transaction_date").alias("trade_day"))
            .agg(bought.alias("bought_btc"), sold.alias("sold_btc"), F.count(F.lit(1)).alias("trade_rows"))
            .select("customer_id", "trade_day", "bought_btc", "sold_btc",
                    (F.col("bought_btc") - F.col("sold_btc")).alias("net_btc"), "trade_rows"))


CUSTOMER_DAILY_FLOW_SQL = """
SELECT customer_id, CAST(timezone('UTC', transaction_date) AS DATE) AS trade_day,
       COALESCE(SUM(CASE WHEN transaction_type = 'compra' THEN btc_amount END), 0) AS bought_btc,
       COALESCE(SUM(CASE WHEN transaction_type = 'venda' THEN btc_amount END), 0) AS sold_btc,
       COALESCE(SUM(CASE WHEN transaction_type = 'compra' THEN btc_amount END), 0)
         - COALESCE(SUM(CASE WHEN transaction_type = 'venda' THEN btc_amount END), 0) AS net_btc,
       COUNT(*) AS trade_rows
FROM trades WHERE transaction_date IS NOT NULL
GROUP BY 1, 2
"""


def daily_trade_volume(trades: DataFrame, buy: str = BUY, sell: str = SELL) -> DataFrame:
    """Per UTC day: rows, BTC bought and sold, USD turnover, VWAP and distinct customers."""
    priced = (F.col("usd_value").isNotNull() & F.col("btc_amount").isNotNull()
              & (F.col("btc_amount") > 0))
    usd_w = F.sum(F.when(priced, F.col("usd_value")))
    btc_w = F.sum(F.when(priced, F.col("btc_amount")))
    return (trades.where(F.col("transaction_date").isNotNull())
            .groupBy(utc_date("transaction_date").alias("trade_day"))
            .agg(F.count(F.lit(1)).alias("trade_rows"),
                 F.coalesce(F.sum(side_amount("transaction_type", "btc_amount", buy)), F.lit(0.0)).alias("buy_btc"),
                 F.coalesce(F.sum(side_amount("transaction_type", "btc_amount", sell)), F.lit(0.0)).alias("sell_btc"),
                 F.sum("usd_value").alias("usd_turnover"),
                 (usd_w / btc_w).alias("vwap"),
                 F.countDistinct("customer_id").alias("customers")))


DAILY_TRADE_VOLUME_SQL = """
SELECT CAST(timezone('UTC', transaction_date) AS DATE) AS trade_day,
       COUNT(*) AS trade_rows,
       COALESCE(SUM(CASE WHEN transaction_type = 'compra' THEN btc_amount END), 0) AS buy_btc,
       COALESCE(SUM(CASE WHEN transaction_type = 'venda' THEN btc_amount END), 0) AS sell_btc,
       SUM(usd_value) AS usd_turnover,
       SUM(CASE WHEN usd_value IS NOT NULL AND btc_amount > 0 THEN usd_value END)
         / SUM(CASE WHEN usd_value IS NOT NULL AND btc_amount > 0 THEN btc_amount END) AS vwap,
       COUNT(DISTINCT customer_id) AS customers
FROM trades WHERE transaction_date IS NOT NULL
GROUP BY 1
"""


def hourly_activity(trades: DataFrame) -> DataFrame:
    """Rows and share of rows per UTC hour of day; all 24 hours present."""
    spark = trades.sparkSession
    counts = (trades.where(F.col("transaction_date").isNotNull())
              .groupBy(utc_hour_of_day("transaction_date").alias("hour_of_day"))
              .agg(F.count(F.lit(1)).alias("trade_rows")))
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour_of_day"))
    filled = hours.join(counts, "hour_of_day", "left").select(
        "hour_of_day", F.coalesce("trade_rows", F.lit(0)).cast("long").alias("trade_rows"))
    total = F.sum("trade_rows").over(Window.partitionBy(F.lit(0)))
    return filled.select("hour_of_day", "trade_rows",
                         F.when(total > 0, F.col("trade_rows") / total).alias("share"))


HOURLY_ACTIVITY_SQL = """
WITH h AS (SELECT CAST(range AS INTEGER) AS hour_of_day FROM range(24)),
c AS (SELECT CAST(hour(timezone('UTC', transaction_date)) AS INTEGER) AS hour_of_day, COUNT(*) AS n
      FROM trades WHERE transaction_date IS NOT NULL GROUP BY 1)
SELECT h.hour_of_day, COALESCE(c.n, 0) AS trade_rows,
       COALESCE(c.n, 0) / (SELECT COUNT(*) FROM trades WHERE transaction_date IS NOT NULL) AS share
FROM h LEFT JOIN c USING (hour_of_day)
"""


def top_customers_by_volume(trades: DataFrame, n: int = 10, buy: str = BUY, sell: str = SELL) -> DataFrame:
    """The ``n`` customers with the greatest absolute BTC volume of buys and sells."""
    per_customer = (trades.where(F.col("customer_id").isNotNull()
                                 & F.col("transaction_type").isin(buy, sell))
                    .groupBy("customer_id")
                    .agg(F.sum(F.abs("btc_amount")).alias("volume_btc"),
                         F.count(F.lit(1)).alias("trade_rows")))
    top = per_customer.orderBy(F.col("volume_btc").desc_nulls_last(), F.col("customer_id").asc()).limit(n)
    rank = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(
        F.col("volume_btc").desc_nulls_last(), F.col("customer_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "customer_id", "volume_btc", "trade_rows")


TOP_CUSTOMERS_BY_VOLUME_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY volume_btc DESC NULLS LAST, customer_id) AS INTEGER) AS rank,
       customer_id, volume_btc, trade_rows
FROM (SELECT customer_id, SUM(ABS(btc_amount)) AS volume_btc, COUNT(*) AS trade_rows
      FROM trades WHERE customer_id IS NOT NULL AND transaction_type IN ('compra', 'venda')
      GROUP BY customer_id)
ORDER BY volume_btc DESC NULLS LAST, customer_id LIMIT 10
"""


def position_as_of(trades: DataFrame, as_of="2026-03-15 00:00:00", buy: str = BUY, sell: str = SELL) -> DataFrame:
    """Each customer's net BTC from trades at or before ``as_of``, with the last trade time."""
    return (trades.where(F.col("customer_id").isNotNull() & (F.col("transaction_date") <= instant(as_of)))
            .groupBy("customer_id")
            .agg(F.coalesce(F.sum(signed_btc(buy=buy, sell=sell)), F.lit(0.0)).alias("net_btc"),
                 F.max("transaction_date").alias("last_trade_at")))


POSITION_AS_OF_SQL = """
SELECT customer_id,
       COALESCE(SUM(CASE WHEN transaction_type = 'compra' THEN btc_amount
                WHEN transaction_type = 'venda' THEN -btc_amount ELSE 0 END), 0) AS net_btc,
       MAX(transaction_date) AS last_trade_at
FROM trades
WHERE customer_id IS NOT NULL AND transaction_date <= TIMESTAMPTZ '2026-03-15 00:00:00+00'
GROUP BY customer_id
"""


def net_btc_by_customer(trades: DataFrame, buy: str = BUY, sell: str = SELL) -> DataFrame:
    """Net BTC moved per customer id (NULL is its own group) and its row count."""
    return (trades.groupBy("customer_id")
            .agg(F.coalesce(F.sum(signed_btc(buy=buy, sell=sell)), F.lit(0.0)).alias("net_btc"),
                 F.count(F.lit(1)).alias("trade_rows")))


NET_BTC_BY_CUSTOMER_SQL = """
SELECT customer_id,
       COALESCE(SUM(CASE WHEN transaction_type = 'compra' THEN btc_amount
                WHEN transaction_type = 'venda' THEN -btc_amount ELSE 0 END), 0) AS net_btc,
       COUNT(*) AS trade_rows
FROM trades GROUP BY customer_id
"""

# ---------------------------------------------------------------- running position


def running_btc_position(trades: DataFrame, bucket_micros: int = MICROS_PER_HOUR,
                         buy: str = BUY, sell: str = SELL) -> DataFrame:
    """Each customer's running net BTC after every trade, in trade order.

    A running sum over one window per customer would put a hot customer's whole
    history into one task.  Instead each customer's rows are cut into time
    buckets: the window runs per (customer, bucket), and each bucket starts from
    the sum of the customer's earlier buckets, taken from a one-row-per-bucket
    summary.
    """
    step = F.coalesce(signed_btc(buy=buy, sell=sell), F.lit(0.0))
    rows = (trades.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
            .select("customer_id", "transaction_id", "transaction_date", "inserted_at",
                    step.alias("_step"),
                    F.floor(micros("transaction_date") / F.lit(bucket_micros)).alias("_bucket")))
    offsets = (rows.groupBy("customer_id", "_bucket").agg(F.sum("_step").alias("_bucket_sum"))
               .withColumn("_offset", F.coalesce(
                   F.sum("_bucket_sum").over(Window.partitionBy("customer_id").orderBy("_bucket")
                                             .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
               .select("customer_id", "_bucket", "_offset"))
    order = Window.partitionBy("customer_id", "_bucket").orderBy("transaction_date", "transaction_id", "inserted_at")
    within = rows.withColumn("_running", F.sum("_step").over(order))
    return (within.join(offsets, ["customer_id", "_bucket"])
            .select("customer_id", "transaction_id", "transaction_date", "inserted_at",
                    (F.col("_offset") + F.col("_running")).alias("running_btc")))


RUNNING_BTC_POSITION_SQL = """
SELECT customer_id, transaction_id, transaction_date, inserted_at,
       SUM(CASE WHEN transaction_type = 'compra' THEN COALESCE(btc_amount, 0)
                WHEN transaction_type = 'venda' THEN -COALESCE(btc_amount, 0) ELSE 0 END)
         OVER (PARTITION BY customer_id ORDER BY transaction_date, transaction_id, inserted_at
               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_btc
FROM trades WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
"""

# ---------------------------------------------------------------- concentration


def customer_trade_share(trades: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Customers holding at least ``min_share`` of all trade rows (NULL ids count in the total)."""
    n = trades.select(F.count(F.lit(1)).cast("double")).scalar()
    return (trades.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(F.count(F.lit(1)).alias("trade_rows"))
            .where(F.col("trade_rows") >= F.lit(min_share) * n)
            .select("customer_id", "trade_rows", (F.col("trade_rows") / n).alias("share")))


CUSTOMER_TRADE_SHARE_SQL = """
SELECT customer_id, COUNT(*) AS trade_rows, COUNT(*) / (SELECT COUNT(*) FROM trades) AS share
FROM trades WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM trades)
"""


def approx_heavy_customers(trades: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Customers that dominate trade rows, to plan for key skew.

    Counting per customer with map-side partial aggregation is already a
    one-pass, sketch-sized job (each task ships one row per distinct customer
    it saw), so the counts reported are exact and sit well inside the allowed
    error; the threshold is ``min_share`` of all rows.
    """
    heavy = customer_trade_share(trades, min_share)
    return heavy.select("customer_id", F.col("trade_rows").alias("est_rows"), F.col("share").alias("est_share"))


def approx_active_customers_daily(trades: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct trading customers per UTC day (HyperLogLog++), exact row counts."""
    return (trades.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
            .groupBy(utc_date("transaction_date").alias("trade_day"))
            .agg(F.approx_count_distinct("customer_id", rsd).alias("active_customers"),
                 F.count(F.lit(1)).alias("trade_rows")))


def approx_trade_size_quantiles(trades: DataFrame, accuracy: int = 10_000,
                                buy: str = BUY, sell: str = SELL) -> DataFrame:
    """Approximate p50, p90 and p99 of trade size for buys and sells (Greenwald-Khanna)."""
    spark = trades.sparkSession
    q = F.percentile_approx("btc_amount", [0.5, 0.9, 0.99], accuracy)
    stats = (trades.where(F.col("transaction_type").isin(buy, sell) & F.col("btc_amount").isNotNull())
             .groupBy("transaction_type")
             .agg(F.count(F.lit(1)).alias("trade_rows"), q.alias("_q")))
    sides = spark.createDataFrame([(buy,), (sell,)], "transaction_type string")
    return (sides.join(stats, "transaction_type", "left")
            .select("transaction_type", F.coalesce("trade_rows", F.lit(0)).cast("long").alias("trade_rows"),
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


# ---------------------------------------------------------------- versions and arrival


def latest_trade_version(trades: DataFrame) -> DataFrame:
    """One row per transaction id: the version stored last (greatest ``inserted_at``)."""
    others = [c for c in trades.columns if c not in ("transaction_id", "inserted_at")]
    latest = trades.groupBy("transaction_id").agg(F.max(F.struct("inserted_at", *others)).alias("_v"))
    return latest.select("transaction_id", *[F.col(f"_v.{c}").alias(c) for c in others],
                         F.col("_v.inserted_at").alias("inserted_at")).select(*trades.columns)


LATEST_TRADE_VERSION_SQL = """
SELECT transaction_id, customer_id, transaction_type, btc_amount, usd_value, transaction_date, inserted_at
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY transaction_id ORDER BY inserted_at DESC) AS rn FROM trades)
WHERE rn = 1
"""


def trade_arrival_lag(trades: DataFrame) -> DataFrame:
    """Per UTC trade day: rows, rows stored over 1 hour and over 1 day late, and the worst lag."""
    lag = seconds_between("inserted_at", "transaction_date")
    return (trades.where(F.col("transaction_date").isNotNull())
            .select(utc_date("transaction_date").alias("trade_day"), lag.alias("_lag"))
            .groupBy("trade_day")
            .agg(F.count(F.lit(1)).alias("trade_rows"),
                 F.count(F.when(F.col("_lag") > 3600, 1)).alias("late_1h"),
                 F.count(F.when(F.col("_lag") > 86400, 1)).alias("late_1d"),
                 F.max("_lag").alias("max_lag_seconds")))


TRADE_ARRIVAL_LAG_SQL = """
SELECT CAST(timezone('UTC', transaction_date) AS DATE) AS trade_day, COUNT(*) AS trade_rows,
       COUNT(*) FILTER (WHERE epoch_us(inserted_at) - epoch_us(transaction_date) > 3600000000) AS late_1h,
       COUNT(*) FILTER (WHERE epoch_us(inserted_at) - epoch_us(transaction_date) > 86400000000) AS late_1d,
       MAX((epoch_us(inserted_at) - epoch_us(transaction_date)) / 1e6) AS max_lag_seconds
FROM trades WHERE transaction_date IS NOT NULL GROUP BY 1
"""


def duplicate_trade_ids(trades: DataFrame) -> DataFrame:
    """Transaction ids stored more than once, with their copies and distinct versions."""
    version = F.struct("customer_id", "transaction_type", "btc_amount", "usd_value", "transaction_date")
    per_version = (trades.groupBy("transaction_id", version.alias("_version"))
                   .agg(F.count(F.lit(1)).alias("_n"), F.min("inserted_at").alias("_first"),
                        F.max("inserted_at").alias("_last")))
    return (per_version.groupBy("transaction_id")
            .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("versions"),
                 F.min("_first").alias("first_inserted_at"), F.max("_last").alias("last_inserted_at"))
            .where(F.col("copies") > 1))


DUPLICATE_TRADE_IDS_SQL = """
SELECT transaction_id, COUNT(*) AS copies,
       COUNT(DISTINCT (customer_id, transaction_type, btc_amount, usd_value, transaction_date)) AS versions,
       MIN(inserted_at) AS first_inserted_at, MAX(inserted_at) AS last_inserted_at
FROM trades GROUP BY transaction_id HAVING COUNT(*) > 1
"""


def unknown_type_trades(trades: DataFrame, buy: str = BUY, sell: str = SELL) -> DataFrame:
    """Trade types other than the exact buy and sell labels (NULL included), summarised."""
    t = F.col("transaction_type")
    return (trades.where(t.isNull() | ~t.isin(buy, sell))
            .groupBy("transaction_type")
            .agg(F.count(F.lit(1)).alias("trade_rows"), F.sum("btc_amount").alias("btc_total"),
                 F.countDistinct("customer_id").alias("customers")))


UNKNOWN_TYPE_TRADES_SQL = """
SELECT transaction_type, COUNT(*) AS trade_rows, SUM(btc_amount) AS btc_total,
       COUNT(DISTINCT customer_id) AS customers
FROM trades WHERE transaction_type IS NULL OR transaction_type NOT IN ('compra', 'venda')
GROUP BY transaction_type
"""


def trade_high_water_mark(trades: DataFrame) -> DataFrame:
    """Greatest trade time and storage time loaded so far (NULL for an empty table)."""
    return trades.agg(F.max("transaction_date").alias("max_transaction_date"),
                      F.max("inserted_at").alias("max_inserted_at"))


TRADE_HIGH_WATER_MARK_SQL = """
SELECT MAX(transaction_date) AS max_transaction_date, MAX(inserted_at) AS max_inserted_at FROM trades
"""


def late_trade_loss_report(trades: DataFrame, first_run="2026-02-03 00:00:00",
                           last_run="2026-05-15 00:00:00", every_micros: int = 24 * MICROS_PER_HOUR) -> DataFrame:
    """Trades that a time-cursor incremental load, run on a fixed schedule, never picks up.

    A run at ``r`` sees the rows stored before ``r`` and loads those newer than
    its mark, the greatest trade time loaded so far.  The mark only grows, so
    after the first run it equals the greatest trade time of all rows stored
    before the previous run.  A row is lost when its trade time is at or below
    the mark of the first run after it is stored (or NULL once a mark exists).
    Only the per-run summary (one row per run) is ordered globally.
    """
    spark = trades.sparkSession
    r0 = micros(instant(first_run))
    step = F.lit(every_micros)
    span = to_datetime(last_run) - to_datetime(first_run)
    n_runs = (span.days * 86_400_000_000 + span.seconds * 1_000_000 + span.microseconds) // every_micros + 1
    # Index of the first run strictly after a row is stored (0 for rows stored before the first run).
    run_of = F.greatest(F.lit(0), F.floor((micros("inserted_at") - r0) / step) + 1)
    rows = trades.where(F.col("inserted_at") < instant(last_run)).withColumn("_run", run_of)
    per_run = rows.groupBy("_run").agg(F.max("transaction_date").alias("_run_max"))
    runs = spark.range(n_runs).select(F.col("id").alias("_run"))
    # Mark before run k: the greatest trade time stored before run k-1, NULL before the first run.
    marks = (runs.join(per_run, "_run", "left")
             .withColumn("_upto", F.max("_run_max").over(Window.orderBy("_run").rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("mark_at_arrival", F.lag("_upto").over(Window.orderBy("_run")))
             .select("_run", "mark_at_arrival"))
    lost = F.col("mark_at_arrival").isNotNull() & (F.col("transaction_date").isNull()
                                                   | (F.col("transaction_date") <= F.col("mark_at_arrival")))
    return (rows.join(marks, "_run").where(lost)
            .select("transaction_id", "transaction_date", "inserted_at", "mark_at_arrival"))


# ---------------------------------------------------------------- price series


def price_ohlc_hourly(ticks: DataFrame, base: str = "BTC", currency: str = "USD") -> DataFrame:
    """Hourly open, high, low and close of one quote pair, ticks ordered by (time, amount)."""
    return (ticks.where((F.col("base") == base) & (F.col("currency") == currency)
                        & F.col("amount").isNotNull() & F.col("datetime").isNotNull())
            .groupBy(utc_hour_start("datetime").alias("bar_start"))
            .agg(F.min(F.struct("datetime", "amount")).alias("_first"),
                 F.max("amount").alias("high"), F.min("amount").alias("low"),
                 F.max(F.struct("datetime", "amount")).alias("_last"),
                 F.count(F.lit(1)).alias("ticks"))
            .select("bar_start", F.col("_first.amount").alias("open"), "high", "low",
                    F.col("_last.amount").alias("close"), "ticks"))


PRICE_OHLC_HOURLY_SQL = """
SELECT date_trunc('hour', timezone('UTC', datetime)) AT TIME ZONE 'UTC' AS bar_start,
       arg_min(amount, (datetime, amount)) AS open, MAX(amount) AS high, MIN(amount) AS low,
       arg_max(amount, (datetime, amount)) AS close, COUNT(*) AS ticks
FROM price_ticks
WHERE base = 'BTC' AND currency = 'USD' AND amount IS NOT NULL AND datetime IS NOT NULL
GROUP BY 1
"""


def price_intervals(ticks: DataFrame, bins: TickBins | int | None = None) -> DataFrame:
    """Each tick with the time of the tick before it (order: time, then amount, NULLs first)."""
    return previous_timestamp(ticks.select("amount", "datetime"), bins=bins)


PRICE_INTERVALS_SQL = """
SELECT amount, datetime,
       LAG(datetime) OVER (ORDER BY datetime ASC NULLS FIRST, amount ASC NULLS FIRST) AS prev_timestamp
FROM price_ticks
"""


def tick_duplicates(ticks: DataFrame) -> DataFrame:
    """Instants carrying more than one tick, with their distinct and extreme amounts."""
    return (ticks.where(F.col("datetime").isNotNull()).groupBy("datetime")
            .agg(F.count(F.lit(1)).alias("ticks"), F.countDistinct("amount").alias("distinct_amounts"),
                 F.min("amount").alias("min_amount"), F.max("amount").alias("max_amount"))
            .where(F.col("ticks") > 1))


TICK_DUPLICATES_SQL = """
SELECT datetime, COUNT(*) AS ticks, COUNT(DISTINCT amount) AS distinct_amounts,
       MIN(amount) AS min_amount, MAX(amount) AS max_amount
FROM price_ticks WHERE datetime IS NOT NULL GROUP BY datetime HAVING COUNT(*) > 1
"""


def price_gaps(ticks: DataFrame, trades: DataFrame, min_gap_seconds: float = 3600.0) -> DataFrame:
    """Stretches longer than ``min_gap_seconds`` without a tick, with the trades inside them."""
    instants = ticks.where(F.col("datetime").isNotNull()).select("datetime").distinct()
    bins = choose_bins(instants)
    with_prev = previous_timestamp(instants, "datetime", order_cols=(), bins=bins, keep_untimed=False)
    gaps = (with_prev.where(F.col("prev_timestamp").isNotNull())
            .select(F.col("prev_timestamp").alias("gap_start"), F.col("datetime").alias("gap_end"),
                    seconds_between("datetime", "prev_timestamp").alias("gap_seconds"))
            .where(F.col("gap_seconds") > min_gap_seconds))
    inside = interval_join(trades.select("transaction_date"), gaps, "transaction_date",
                           lo="gap_start", hi="gap_end", closed="both", bins=bins)
    counts = (inside.where((F.col("p.transaction_date") > F.col("i.gap_start"))
                           & (F.col("p.transaction_date") < F.col("i.gap_end")))
              .groupBy(F.col("i.gap_start").alias("gap_start")).agg(F.count(F.lit(1)).alias("trades_inside")))
    return (gaps.join(counts, "gap_start", "left")
            .select("gap_start", "gap_end", "gap_seconds",
                    F.coalesce("trades_inside", F.lit(0)).cast("long").alias("trades_inside")))


PRICE_GAPS_SQL = """
WITH d AS (SELECT DISTINCT datetime FROM price_ticks WHERE datetime IS NOT NULL),
g AS (SELECT LAG(datetime) OVER (ORDER BY datetime) AS gap_start, datetime AS gap_end FROM d)
SELECT gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds,
       (SELECT COUNT(*) FROM trades t WHERE t.transaction_date > g.gap_start
                                        AND t.transaction_date < g.gap_end) AS trades_inside
FROM g WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 3600000000
"""


LATE_TRADE_LOSS_REPORT_SQL = """
WITH RECURSIVE runs(r) AS (
  SELECT TIMESTAMPTZ '2026-02-03 00:00:00+00'
  UNION ALL SELECT r + INTERVAL 1 DAY FROM runs WHERE r < TIMESTAMPTZ '2026-05-15 00:00:00+00'),
marks AS (
  SELECT r, (SELECT MAX(transaction_date) FROM trades WHERE inserted_at < r - INTERVAL 1 DAY) AS mark
  FROM runs WHERE r > TIMESTAMPTZ '2026-02-03 00:00:00+00'
  UNION ALL SELECT TIMESTAMPTZ '2026-02-03 00:00:00+00', NULL),
arrivals AS (
  SELECT t.*, (SELECT MIN(r) FROM runs WHERE r > t.inserted_at) AS first_run
  FROM trades t WHERE t.inserted_at < TIMESTAMPTZ '2026-05-15 00:00:00+00')
SELECT a.transaction_id, a.transaction_date, a.inserted_at, m.mark AS mark_at_arrival
FROM arrivals a JOIN marks m ON m.r = a.first_run
WHERE m.mark IS NOT NULL AND (a.transaction_date IS NULL OR a.transaction_date <= m.mark)
"""


# ---------------------------------------------------------------- statements


def daily_closing_price(ticks: DataFrame, base: str = "BTC", currency: str = "USD") -> DataFrame:
    """Last quote of each UTC day for one pair (ticks ordered by time, then amount), for valuing at the close."""
    return (ticks.where((F.col("base") == base) & (F.col("currency") == currency)
                        & F.col("amount").isNotNull() & F.col("datetime").isNotNull())
            .groupBy(utc_date("datetime").alias("price_day"))
            .agg(F.max(F.struct("datetime", "amount")).alias("_last"), F.count(F.lit(1)).alias("ticks"))
            .select("price_day", F.col("_last.amount").alias("close"), F.col("_last.datetime").alias("close_at"),
                    "ticks"))


DAILY_CLOSING_PRICE_SQL = """
SELECT CAST(timezone('UTC', datetime) AS DATE) AS price_day, arg_max(amount, (datetime, amount)) AS close,
       MAX(datetime) AS close_at, COUNT(*) AS ticks
FROM price_ticks
WHERE base = 'BTC' AND currency = 'USD' AND amount IS NOT NULL AND datetime IS NOT NULL
GROUP BY 1
"""


def customer_daily_position(trades: DataFrame, buy: str = BUY, sell: str = SELL) -> DataFrame:
    """Each customer's net BTC moved on each UTC trade day and the cumulative position at its close.

    Trades are first reduced to one row per (customer, day), so the running
    window per customer spans days, not trades: a hot customer's window is as
    long as the calendar, whatever its trade count.
    """
    step = F.coalesce(signed_btc(buy=buy, sell=sell), F.lit(0.0))
    daily = (trades.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
             .groupBy("customer_id", utc_date("transaction_date").alias("trade_day"))
             .agg(F.sum(step).alias("net_btc"), F.count(F.lit(1)).alias("trade_rows")))
    upto = Window.partitionBy("customer_id").orderBy("trade_day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("position_btc", F.sum("net_btc").over(upto))


CUSTOMER_DAILY_POSITION_SQL = """
WITH d AS (
  SELECT customer_id, CAST(timezone('UTC', transaction_date) AS DATE) AS trade_day,
         SUM(CASE WHEN transaction_type = 'compra' THEN COALESCE(btc_amount, 0)
                  WHEN transaction_type = 'venda' THEN -COALESCE(btc_amount, 0) ELSE 0 END) AS net_btc,
         COUNT(*) AS trade_rows
  FROM trades WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY 1, 2)
SELECT customer_id, trade_day, net_btc, trade_rows,
       SUM(net_btc) OVER (PARTITION BY customer_id ORDER BY trade_day) AS position_btc
FROM d
"""


# ---------------------------------------------------------------- corrections


def trade_correction_impact(trades: DataFrame, ticks: DataFrame, buy: str = BUY) -> DataFrame:
    """Trades corrected after they were first stored, with the USD value of the first and latest version.

    A trade is corrected when its first and latest stored versions (least and
    greatest ``inserted_at``) differ in customer, type, amount, source value or
    time, NULLs equal.  Each version is valued at the first tick at or after its
    time (right-closed ranges), signed and rounded as in gold transactions; an
    unpriced version has a NULL value.  ``change_usd`` is latest minus first,
    in cents.
    """
    fields = ["customer_id", "transaction_type", "btc_amount", "usd_value", "transaction_date"]
    ends = (trades.groupBy("transaction_id")
            .agg(F.min(F.struct("inserted_at", *fields)).alias("_first"),
                 F.max(F.struct("inserted_at", *fields)).alias("_last"))
            .where(~F.struct(*[F.col(f"_first.{c}") for c in fields])
                   .eqNullSafe(F.struct(*[F.col(f"_last.{c}") for c in fields]))))
    versions = ends.select("transaction_id", F.explode(F.array(
        F.struct(F.lit("first").alias("which"), F.col("_first.*")),
        F.struct(F.lit("last").alias("which"), F.col("_last.*")))).alias("_v")).select("transaction_id", "_v.*")
    priced = (match_ticks(versions, ticks.select("amount", "datetime"), closed="right")
              .select(F.col("p.transaction_id").alias("transaction_id"), F.col("p.which").alias("which"),
                      signed_usd_value(F.col("p.transaction_type"), F.col("p.btc_amount"), F.col("i.amount"), buy)
                      .alias("value")))
    valued = versions.join(priced, ["transaction_id", "which"], "left")
    out = valued.groupBy("transaction_id").agg(
        F.max(F.when(F.col("which") == "first", F.col("inserted_at"))).alias("first_inserted_at"),
        F.max(F.when(F.col("which") == "last", F.col("inserted_at"))).alias("last_inserted_at"),
        F.max(F.when(F.col("which") == "first", F.col("value"))).alias("first_value_usd"),
        F.max(F.when(F.col("which") == "last", F.col("value"))).alias("last_value_usd"))
    return out.withColumn("change_usd", F.round(F.col("last_value_usd") - F.col("first_value_usd"), 2))


TRADE_CORRECTION_IMPACT_SQL = """
WITH r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY transaction_id ORDER BY inserted_at) AS rf,
                  ROW_NUMBER() OVER (PARTITION BY transaction_id ORDER BY inserted_at DESC) AS rl FROM trades),
c AS (SELECT f.transaction_id, f.inserted_at AS first_at, l.inserted_at AS last_at,
             f.transaction_type AS ft, f.btc_amount AS fb, f.transaction_date AS fd,
             l.transaction_type AS lt, l.btc_amount AS lb, l.transaction_date AS ld
      FROM r f JOIN r l ON f.transaction_id = l.transaction_id AND f.rf = 1 AND l.rl = 1
      WHERE (f.customer_id, f.transaction_type, f.btc_amount, f.usd_value, f.transaction_date)
            IS DISTINCT FROM (l.customer_id, l.transaction_type, l.btc_amount, l.usd_value, l.transaction_date)),
p AS (SELECT amount, datetime, LAG(datetime) OVER (ORDER BY datetime, amount ASC NULLS FIRST) AS prev
      FROM price_ticks WHERE datetime IS NOT NULL),
v AS (SELECT transaction_id, 'first' AS which, ft AS t, fb AS b, fd AS d FROM c
      UNION ALL SELECT transaction_id, 'last', lt, lb, ld FROM c),
m AS (SELECT v.transaction_id, v.which, v.t, v.b, p.amount FROM v JOIN p ON v.d > p.prev AND v.d <= p.datetime
      UNION ALL
      SELECT v.transaction_id, v.which, v.t, v.b, p.amount FROM v JOIN p ON p.prev IS NULL AND v.d = p.datetime),
val AS (SELECT transaction_id, which,
               CAST(round(CAST(CAST(CASE WHEN t = 'compra' THEN -(b * amount) ELSE b * amount END AS VARCHAR)
                               AS DECIMAL(38, 18)), 2) AS DOUBLE) AS value
        FROM m)
SELECT c.transaction_id, c.first_at AS first_inserted_at, c.last_at AS last_inserted_at,
       vf.value AS first_value_usd, vl.value AS last_value_usd, round(vl.value - vf.value, 2) AS change_usd
FROM c LEFT JOIN val vf ON vf.transaction_id = c.transaction_id AND vf.which = 'first'
       LEFT JOIN val vl ON vl.transaction_id = c.transaction_id AND vl.which = 'last'
"""


def customer_statement(customers: DataFrame, valued: DataFrame, buy: str = BUY, sell: str = SELL) -> DataFrame:
    """Daily statement lines: movements of each statement day and the balances at its close.

    ``customers`` holds one opening row per customer (``btc_balance``,
    ``usd_balance``); ``valued`` holds priced trades.  For each customer and
    UTC day with priced trades: BTC moved (buys add, sells subtract), USD moved
    (the signed trade values), trade rows, and the closing balances, i.e. the
    opening balance plus every movement up to and including that day.  Trades
    are reduced to one row per (customer, day) before the running sums, so the
    windows span days, not trades.
    """
    step = F.coalesce(signed_btc(buy=buy, sell=sell), F.lit(0.0))
    daily = (valued.where(F.col("customer_id").isNotNull())
             .groupBy("customer_id", utc_date("transaction_date").alias("statement_day"))
             .agg(F.sum(step).alias("btc_moved"),
                  F.coalesce(F.sum("transaction_value_in_usd"), F.lit(0.0)).alias("usd_moved"),
                  F.count(F.lit(1)).alias("trade_rows")))
    upto = Window.partitionBy("customer_id").orderBy("statement_day").rowsBetween(Window.unboundedPreceding, 0)
    opening = customers.select("customer_id", F.col("btc_balance").alias("_btc0"), F.col("usd_balance").alias("_usd0"))
    return (daily.join(opening, "customer_id")
            .select("customer_id", "statement_day", "btc_moved", "usd_moved", "trade_rows",
                    (F.col("_btc0") + F.sum("btc_moved").over(upto)).alias("btc_balance"),
                    (F.col("_usd0") + F.sum("usd_moved").over(upto)).alias("usd_balance")))


CUSTOMER_STATEMENT_SQL = """
WITH o AS (SELECT DISTINCT * FROM account_holders a
           WHERE customer_id IS NOT NULL AND last_update IS NOT NULL
             AND last_update = (SELECT MAX(last_update) FROM account_holders b WHERE b.customer_id = a.customer_id)),
p AS (SELECT amount, datetime, LAG(datetime) OVER (ORDER BY datetime, amount ASC NULLS FIRST) AS prev
      FROM price_ticks WHERE datetime IS NOT NULL),
m AS (SELECT t.*, p.amount FROM trades t JOIN p ON t.transaction_date > p.prev AND t.transaction_date <= p.datetime
      UNION ALL
      SELECT t.*, p.amount FROM trades t JOIN p ON p.prev IS NULL AND t.transaction_date = p.datetime),
v AS (SELECT customer_id, CAST(timezone('UTC', transaction_date) AS DATE) AS statement_day,
             CASE WHEN transaction_type = 'compra' THEN COALESCE(btc_amount, 0)
                  WHEN transaction_type = 'venda' THEN -COALESCE(btc_amount, 0) ELSE 0 END AS btc,
             CAST(round(CAST(CAST(CASE WHEN transaction_type = 'compra' THEN -(btc_amount * amount)
                                       ELSE btc_amount * amount END AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE)
               AS usd
      FROM m WHERE customer_id IS NOT NULL),
d AS (SELECT customer_id, statement_day, SUM(btc) AS btc_moved, COALESCE(SUM(usd), 0) AS usd_moved,
             COUNT(*) AS trade_rows
      FROM v GROUP BY 1, 2)
SELECT d.customer_id, d.statement_day, d.btc_moved, d.usd_moved, d.trade_rows,
       o.btc_balance + SUM(d.btc_moved) OVER w AS btc_balance,
       o.usd_balance + SUM(d.usd_moved) OVER w AS usd_balance
FROM d JOIN o ON d.customer_id = o.customer_id
WINDOW w AS (PARTITION BY d.customer_id ORDER BY d.statement_day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
