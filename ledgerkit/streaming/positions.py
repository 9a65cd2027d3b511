"""Each customer's net BTC position, kept current from the stream of stored trades.

A streaming aggregation keeps one state row per customer id (NULL is its own
key) in the checkpoint.  No watermark is set, so no row is ever dropped for
being late: a trade stored weeks after it happened counts like any other.
After each micro-batch the full result replaces the positions table, which
makes the write idempotent: a batch replayed after a restart rewrites the
same rows instead of adding to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerkit.functions.money import signed_btc
from ledgerkit.labels import BUY, SELL
from ledgerkit.streaming.ingest import TRADE_SCHEMA, read_parquet_stream


def positions(trades: DataFrame, buy: str = BUY, sell: str = SELL) -> DataFrame:
    """Net BTC and rows seen per customer id, for a batch or a stream of trades."""
    return trades.groupBy("customer_id").agg(F.coalesce(F.sum(signed_btc(buy=buy, sell=sell)), F.lit(0.0)).alias("net_btc"),
                                             F.count(F.lit(1)).alias("trade_rows"))


def stream_customer_positions(spark: SparkSession, path: str, table: str, checkpoint: str,
                              buy: str = BUY, sell: str = SELL) -> StreamingQuery:
    """Keep ``table`` equal to the positions of every trade landed under ``path`` so far."""
    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").saveAsTable(table)

    agg = positions(read_parquet_stream(spark, path, TRADE_SCHEMA), buy, sell)
    return (agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
            .foreachBatch(replace).trigger(availableNow=True).start())
