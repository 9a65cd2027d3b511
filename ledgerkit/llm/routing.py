"""Ways to send large sets of hashes through a shuffle in few bytes."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILTER_BITS = 1 << 23
FREQUENT_KEYS, PARTS_OF_FREQUENT = 1000, 64
TEXTS_PER_BATCH, BYTES_PER_BATCH = 500, 4 << 20


def send_texts_in_small_batches(spark: SparkSession) -> None:
    """Let the session send rows to Python a few megabytes at a time, as texts and packed hashes are long."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_PER_BATCH)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BYTES_PER_BATCH)


def bucket_count(spark: SparkSession) -> int:
    """Buckets that hashes are dealt into: a few for each shuffle partition, so they spread evenly."""
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket of each 64-bit hash, taken from its upper half. Sorted hashes get sorted buckets."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def bucket_slices(sorted_hashes: np.ndarray, buckets: int) -> Iterator[tuple[int, slice]]:
    """Each bucket that has hashes, with the place of its hashes."""
    of = bucket_of(sorted_hashes, buckets)
    edges = np.flatnonzero(np.diff(of, prepend=np.uint64(buckets)))
    for a, b in zip(edges, [*edges[1:], len(of)]):
        yield int(of[a]), slice(int(a), int(b))


def gathered(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[tuple[int, list[list[bytes]]]]:
    """The values of all rows of each bucket of one partition, bucket by bucket."""
    found: dict[int, list[list[bytes]]] = {}
    for batch in batches:
        values = [batch.column(c).to_pylist() for c in columns]
        for i, bucket in enumerate(batch.column("bucket").to_pylist()):
            kept = found.setdefault(bucket, [[] for _ in columns])
            for into, value in zip(kept, values):
                into.append(value[i])
    while found:
        yield found.popitem()


def returning_memory(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """`run`, with the memory that its task used given back to the system at the end.

    Python workers stay alive for later tasks, and would hold it beside those of the JVM.
    """
    def frugal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)

    return frugal


def mark_members(rows: DataFrame, keys: DataFrame, bits: int = FILTER_BITS) -> DataFrame:
    """`rows` with the boolean `worth`, true if the 64-bit `key` is in `keys`, and for few others while these are few.

    It broadcasts one bitmap of `bits` bits, whatever the number of keys. With far more keys than
    bits `worth` is always true. It only spares a later join rows that find no partner.
    """
    place = F.pmod(F.col("key"), F.lit(bits)) + 1
    part, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place).cast("int")
    bitmaps = keys.select(part.alias("part_"), bit.cast("long").alias("bit_")).groupBy("part_").agg(
        F.bitmap_construct_agg("bit_").alias("bitmap_"))
    byte = F.conv(F.hex(F.substring("bitmap_", F.shiftright(bit, 3) + 1, F.lit(1))), 16, 10).cast("int")
    worth = F.coalesce(F.getbit(byte, bit.bitwiseAND(F.lit(7))) == 1, F.lit(False))
    return rows.join(F.broadcast(bitmaps), part == F.col("part_"), "left").withColumn("worth", worth).drop("part_", "bitmap_")


def join_by_frequency(rows: DataFrame, groups: DataFrame, on: str, spread_by: str) -> DataFrame:
    """Inner join of `rows` with `groups`, which has one row for each value of `on` and in `n` how many rows share it.

    Values that hold over a thousandth of all these rows are dealt over 64 tasks each, by the
    integer column `spread_by`. There are fewer than a thousand such values, so these are broadcast.
    """
    groups = groups.checkpoint()
    total = groups.agg(F.sum("n")).first()[0] or 0
    frequent = F.col("n") * FREQUENT_KEYS > F.lit(total)
    known = F.broadcast(groups.where(frequent).select(on, F.lit(True).alias("frequent_")))
    part = F.when(F.col("frequent_"), F.pmod(F.col(spread_by), F.lit(PARTS_OF_FREQUENT))).otherwise(0).cast("int")
    parts = F.when(frequent, F.sequence(F.lit(0), F.lit(PARTS_OF_FREQUENT - 1))).otherwise(F.array(F.lit(0)))
    return (rows.join(known, on, "left").withColumn("part_", part).drop("frequent_")
            .join(groups.withColumn("part_", F.explode(parts)).drop("n"), [on, "part_"]).drop("part_"))
