"""Trades valued continuously as trades and price ticks arrive, corrected by late ticks.

Both landing folders are read by one checkpointed stream (their rows are
tagged and unioned).  Each micro-batch:

1. records the new trades and ticks in state folders, in partitions named by
   the batch id and the trade or tick day (ticks with a per-day summary, see
   :class:`TickStore`), so a replayed batch overwrites its own partitions
   instead of adding rows;
2. works out which trade days the batch can change: the days of the new
   trades, and for every new tick the days of the range it now prices, from
   the previous tick instant to its own (and up to the next instant when it is
   the new first tick).  A late, backfilled tick thus reopens exactly the days
   whose prices it changes;
3. reprices every stored trade of those days with the right-closed pricing of
   :func:`ledgerkit.plans.ledger.gold_transactions`, against the stored ticks
   from the last instant before those days to the first instant after them
   (:func:`tick_window`), which give the same prices as the whole series;
4. replaces those days in the priced output, which is partitioned by trade day
   and overwritten per partition.

The result after both streams are read equals pricing all trades against all
ticks at once.  Adding ticks never leaves a priced trade unpriced, so a day
once written is only ever replaced, never emptied.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerkit.functions.timeutil import utc_date
from ledgerkit.labels import BUY
from ledgerkit.operators.intervals import previous_timestamp
from ledgerkit.plans.ledger import GOLD_TRADE_COLUMNS, gold_transactions
from ledgerkit.streaming.ingest import TRADE_SCHEMA, read_parquet_stream

TICK_COLUMNS = ["amount", "datetime"]
TRADE_COLUMNS = ["transaction_id", "customer_id", "transaction_type", "btc_amount", "transaction_date"]
_TICK_STATE = "amount float, datetime timestamp, tick_day date, batch long"
_DAY_STATE = "tick_day date, day_first timestamp, day_last timestamp, batch long"
_TRADE_STATE = ("transaction_id string, customer_id string, transaction_type string, btc_amount double, "
                "transaction_date timestamp, trade_day date, batch long")


def _tagged(df: DataFrame, kind: str) -> DataFrame:
    cols = {c: F.lit(None) for c in TRADE_COLUMNS + TICK_COLUMNS}
    trade_types = {"transaction_id": "string", "customer_id": "string", "transaction_type": "string",
                   "btc_amount": "double", "transaction_date": "timestamp", "amount": "float",
                   "datetime": "timestamp"}
    for c in df.columns:
        if c in cols:
            cols[c] = F.col(c)
    return df.select(F.lit(kind).alias("_kind"), *[cols[c].cast(trade_types[c]).alias(c) for c in cols])


class TickStore:
    """Recorded ticks, stored by UTC tick day, with a per-day summary of first and last instants.

    ``ticks`` is partitioned by ``tick_day`` and ``batch``; ``days`` holds one
    row per tick day and batch with that day's first and last tick instants.
    Finding the tick nearest an instant reads that instant's day and, when the
    day has none on the wanted side, the summary (one row per day and batch)
    instead of the time column of every recorded tick.  Filters on a time range
    name the matching ``tick_day`` range too, so only those day folders are read.
    """

    def __init__(self, ticks: DataFrame, days: DataFrame):
        self.ticks = ticks
        self.days = days

    @staticmethod
    def record(new_ticks: DataFrame, folder: str) -> None:
        """Write one batch's timed ticks and their day summary; a replayed batch overwrites its own partitions."""
        timed = new_ticks.where(F.col("datetime").isNotNull()).withColumn("tick_day", utc_date("datetime"))
        (timed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("tick_day", "batch").parquet(f"{folder}/ticks"))
        (timed.groupBy("tick_day", "batch")
         .agg(F.min("datetime").alias("day_first"), F.max("datetime").alias("day_last"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(f"{folder}/tick_days"))

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "TickStore":
        return cls(spark.read.schema(_TICK_STATE).parquet(f"{folder}/ticks"),
                   spark.read.schema(_DAY_STATE).parquet(f"{folder}/tick_days"))

    def last_before(self, t):
        """Latest tick instant strictly before ``t``, or None.

        Ticks of ``t``'s own day before ``t`` are later than every earlier
        day's last tick, so one maximum over both gives the answer in one job.
        """
        day = utc_date(F.lit(t))
        inside = self.ticks.where((F.col("tick_day") == day) & (F.col("datetime") < F.lit(t))).select("datetime")
        earlier = self.days.where(F.col("tick_day") < day).select(F.col("day_last").alias("datetime"))
        return inside.unionByName(earlier).agg(F.max("datetime")).first()[0]

    def first_after(self, t, inclusive: bool = False):
        """Earliest tick instant after ``t`` (at or after it when ``inclusive``), or None."""
        day = utc_date(F.lit(t))
        later = F.col("datetime") >= F.lit(t) if inclusive else F.col("datetime") > F.lit(t)
        inside = self.ticks.where((F.col("tick_day") == day) & later).select("datetime")
        after = self.days.where(F.col("tick_day") > day).select(F.col("day_first").alias("datetime"))
        return inside.unionByName(after).agg(F.min("datetime")).first()[0]

    def between(self, lo=None, hi=None) -> DataFrame:
        """Ticks with ``lo <= datetime <= hi``; a None bound leaves that side open."""
        out = self.ticks
        if lo is not None:
            out = out.where((F.col("tick_day") >= utc_date(F.lit(lo))) & (F.col("datetime") >= F.lit(lo)))
        if hi is not None:
            out = out.where((F.col("tick_day") <= utc_date(F.lit(hi))) & (F.col("datetime") <= F.lit(hi)))
        return out

    def batch_span(self, batch: int):
        """First and last instants of the ticks recorded by ``batch`` (None, None when it had none)."""
        return tuple(self.days.where(F.col("batch") == batch)
                     .agg(F.min("day_first"), F.max("day_last")).first())


def tick_window(store: TickStore, start, end) -> DataFrame:
    """Ticks that can price a trade at or after ``start`` and before ``end``.

    From the last instant before ``start`` (whose range ends there) to the
    first instant at or after ``end``; NULL bounds leave that side open.  A
    trade in ``[start, end)`` gets the same tick and range from this window as
    from the whole series.
    """
    before = store.last_before(start) if start is not None else None
    after = store.first_after(end, inclusive=True) if end is not None else None
    return store.between(before, after)


def affected_days(store: TickStore, new_batch: int, new_trade_days: DataFrame) -> DataFrame:
    """Trade days whose pricing the ticks of batch ``new_batch`` (and the new trades) can change.

    A new tick reprices the range from the previous instant to its own; a new
    first tick also the range up to the next instant.  Only ticks from the
    last instant before the earliest new tick to the latest new tick are read.
    """
    lo_new, hi_new = store.batch_span(new_batch)
    if lo_new is None:
        return new_trade_days.distinct()
    before = store.last_before(lo_new)
    near = store.between(before, hi_new)
    new = (previous_timestamp(near.select("amount", "datetime", "batch"), keep_untimed=False)
           .where(F.col("batch") == new_batch))
    spans = new.select(F.coalesce(F.col("prev_timestamp"), F.col("datetime")).alias("lo"),
                       F.col("datetime").alias("hi"))
    if before is None:
        # The earliest new tick may now be the first tick: it also changes the next tick's range.
        nxt = store.first_after(lo_new)
        first = store.ticks.sparkSession.createDataFrame([(lo_new, nxt or lo_new)], "lo timestamp, hi timestamp")
        spans = spans.unionByName(first)
    days = spans.select(F.explode(F.sequence(utc_date("lo"), utc_date("hi"))).alias("trade_day"))
    return days.unionByName(new_trade_days).distinct()


def trades_on_days(spark: SparkSession, state: str, days: list[date]) -> DataFrame:
    """Recorded trades of some days, read from the folders of these days alone and in tasks of any share of a day."""
    return (spark.read.schema(_TRADE_STATE).parquet(f"{state}/trades").where(F.col("trade_day").isin(days))
            .select(*TRADE_COLUMNS))


def stream_trade_valuation(spark: SparkSession, trades_path: str, ticks_path: str, ticks_schema,
                           output: str, state: str, checkpoint: str, buy: str = BUY) -> StreamingQuery:
    """Start the valuation stream; the priced trades accumulate under ``output``."""
    trades = _tagged(read_parquet_stream(spark, trades_path, TRADE_SCHEMA), "trade")
    ticks = _tagged(read_parquet_stream(spark, ticks_path, ticks_schema), "tick")

    def process(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        new_trades = (batch.where(F.col("_kind") == "trade").where(F.col("transaction_date").isNotNull())
                      .select(*TRADE_COLUMNS).withColumn("trade_day", utc_date("transaction_date"))
                      .withColumn("batch", F.lit(batch_id)))
        new_ticks = batch.where(F.col("_kind") == "tick").select(*TICK_COLUMNS).withColumn("batch", F.lit(batch_id))
        (new_trades.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("trade_day", "batch").parquet(f"{state}/trades"))
        TickStore.record(new_ticks, state)
        store = TickStore.read(s, state)
        days = [r[0] for r in affected_days(store, batch_id, new_trades.select("trade_day").distinct()).collect()]
        if not days:
            return
        first_day, last_day = min(days), max(days)
        touched = trades_on_days(s, state, days)
        start = datetime(first_day.year, first_day.month, first_day.day, tzinfo=timezone.utc)
        end = datetime(last_day.year, last_day.month, last_day.day, tzinfo=timezone.utc) + timedelta(days=1)
        ticks = tick_window(store, start, end).select(*TICK_COLUMNS)
        priced = (gold_transactions(touched, ticks, closed="right", buy=buy)
                  .withColumn("trade_day", utc_date("transaction_date")))
        (priced.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("trade_day").parquet(output))

    return (trades.unionByName(ticks).writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(process).trigger(availableNow=True).start())


def read_valued(spark: SparkSession, output: str) -> DataFrame:
    """The priced trades written so far."""
    return spark.read.parquet(output).select(*GOLD_TRADE_COLUMNS)
