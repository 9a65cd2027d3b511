"""Checkpointed streams that append landed data to bronze tables exactly once.

Each stream reads a landing folder with Spark's file source and writes with
the table sink; the checkpoint records which files were processed and the
sink's log records which batches were committed, so a stopped job restarts
without repeating or skipping input.  ``run_until_caught_up`` runs one
``availableNow`` pass: everything present is processed, then the query stops,
which suits a scheduler that starts the job after each landing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerkit.sources import quotes
from ledgerkit.sources.files import CUSTOMER_SCHEMA

LISTING_TASKS = 64

TRADE_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("btc_amount", T.DoubleType()),
    T.StructField("usd_value", T.DoubleType()),
    T.StructField("transaction_date", T.TimestampType()),
    T.StructField("inserted_at", T.TimestampType()),
])

RESPONSE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])


def run_until_caught_up(*queries: StreamingQuery) -> None:
    """Wait until every query has processed all available input and stopped."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def append_stream(df: DataFrame, table: str, checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Append a streaming DataFrame to a table, processing what is available, then stopping."""
    w = df.writeStream.option("checkpointLocation", checkpoint).outputMode("append").trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    return w.toTable(table)


def read_json_stream(spark: SparkSession, path: str, schema: T.StructType = CUSTOMER_SCHEMA,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Newly landed multi-line JSON documents under ``path`` (recursively), declared schema."""
    r = (spark.readStream.schema(schema).option("multiLine", True).option("recursiveFileLookup", True)
         .option("timeZone", "UTC"))
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.json(path)


def stream_json(spark: SparkSession, path: str, table: str, checkpoint: str,
                schema: T.StructType = CUSTOMER_SCHEMA) -> StreamingQuery:
    """Append each newly landed customer document to ``table`` once."""
    list_files_together(spark)
    return append_stream(read_json_stream(spark, path, schema), table, checkpoint)


def list_files_together(spark: SparkSession) -> None:
    """Let the session look up files in at most ``LISTING_TASKS`` tasks, rather than one task for each file.

    Every task reports to the driver, which outweighs what it has to say about one small file.
    The setting stays, since a running stream looks up its new files with the session's settings.
    """
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    spark.conf.set(name, min(LISTING_TASKS, int(spark.conf.get(name))))


def read_parquet_stream(spark: SparkSession, path: str, schema: T.StructType,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Newly landed Parquet files under ``path`` (recursively), in arrival order."""
    r = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(path)


def stream_table_changes(spark: SparkSession, path: str, table: str, checkpoint: str,
                         schema: T.StructType = TRADE_SCHEMA) -> StreamingQuery:
    """Append every captured source row to ``table`` once, whatever its trade time.

    Unlike a time-cursor load, a row stored late with an old trade time is not
    lost: the stream tracks files, not a high-water mark of the data.
    """
    return append_stream(read_parquet_stream(spark, path, schema), table, checkpoint)


def stream_quotes(spark: SparkSession, path: str, ticks_table: str, rejects_table: str,
                  checkpoint: str, schema: T.StructType = RESPONSE_SCHEMA) -> list[StreamingQuery]:
    """Two checkpointed streams over landed responses: accepted ticks and rejects."""
    ticks, _ = quotes.ingest_quotes(read_parquet_stream(spark, path, schema))
    _, rejects = quotes.ingest_quotes(read_parquet_stream(spark, path, schema))
    return [append_stream(ticks, ticks_table, f"{checkpoint}/ticks"),
            append_stream(rejects, rejects_table, f"{checkpoint}/rejects")]
