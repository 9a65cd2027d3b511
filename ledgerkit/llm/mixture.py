"""Mixing sources of text to target weights, with DataFrame functions only."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.sources.tables import ensure_checkpoint_dir

MOST_EPOCHS = 3
#: A table of one row per source is sent to every executor up to this many sources.
BROADCAST_SOURCES = 10_000


def word_count(text: Column) -> Column:
    """Number of words, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit("[^ \\t-\\r]+")), F.lit(0)).cast("long")


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), id_column: str = "doc_id",
                text_column: str = "text", source_column: str = "source") -> DataFrame:
    """How many words of each document a mix of all sources takes.

    The sources, in code point order with null last, get the weights in turn and share as many words as
    all documents have. No source gives more than three times its words; what it can't give is shared
    among the others by weight. Returns the columns of `documents`, then `size` (words), `source_size`,
    `target` (of the source) and `taken` (words taken, repeats counted); input columns with these names
    are replaced.

    Within a source, documents stand in the order of a hash of id and text. All are taken as often as the
    target holds the whole source, and once more from the front up to the exact word where the target ends;
    the mix takes the first words of the document there. The same input gives the same mix. Repeated rows share what that
    place leaves for them. Null or empty texts have size 0. An empty table gives an empty result.

    The hash range is cut into parts of equal width. Sums of these parts lead to the one where a
    source ends, and only its documents are summed one by one. So no source is sorted by one task.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    order = F.xxhash64(id_column, text_column)
    sizes = documents.select(F.col(source_column).alias("source"), order.alias("order"), word_count(F.col(text_column)).alias("size")).checkpoint()
    ends = _ends(sizes, _targets(sizes, weights))
    names = [c for c in documents.columns if c.lower() not in ("size", "source_size", "target", "taken")]
    ends = F.broadcast(ends) if ends.count() <= BROADCAST_SOURCES else ends
    docs = documents.select(F.struct(*names).alias("row"), order.alias("order"), word_count(F.col(text_column)).alias("size"))
    last = (F.when(F.col("order") < F.col("end"), F.col("size")).when(F.col("order") == F.col("end"), F.least("size", "left"))
            .otherwise(F.lit(0)))
    return docs.join(ends, F.col(f"row.{source_column}").eqNullSafe(F.col("source"))).select(
        "row.*", "size", "source_size", "target", (F.col("size") * F.col("epochs") + F.coalesce(last, F.lit(0))).cast("long").alias("taken"))


def _targets(sizes: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """Each source's size and target. The windows run over one row per source."""
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights))).cast("int") + 1)
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
    # The sources that reach their limit are those with the least limit per unit of weight.
    limit = F.col("source_size") * MOST_EPOCHS
    fullest = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(fullest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
             / F.sum("weight").over(fullest.rowsBetween(0, Window.unboundedFollowing)))
    leveled = sources.withColumn("level", level).withColumn("open", F.col("level") * F.col("weight") <= limit)
    # The level falls once sources that stay below their limit are counted as full, so the largest one holds.
    share = F.max(F.when(F.col("open"), F.col("level"))).over(everything)
    return leveled.select("source", "source_size", F.least(limit.cast("double"), F.coalesce(share * F.col("weight"), limit)).alias("target"))


def _ends(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source, the whole rounds taken, and the hash and words left where the last round ends."""
    goal = F.round("target").cast("long")
    targets = (targets.withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(goal / F.col("source_size"))).otherwise(0))
               .withColumn("rest", goal - F.col("epochs") * F.col("source_size")).checkpoint())
    # About as many parts as documents in a part.
    bits = max(1, min(40, int(math.log2(sizes.count() + 2) / 2)))
    parts = sizes.withColumn("part", F.shiftright("order", 64 - bits))
    within = Window.partitionBy("source")
    sums = parts.groupBy("source", "part").agg(F.sum("size").alias("words"))
    sums = sums.withColumn("upto", F.sum("words").over(within.orderBy("part")))
    last = (sums.join(targets, sums["source"].eqNullSafe(targets["source"])).where("upto > rest and upto - words <= rest")
            .select(sums["source"].alias("at_source"), "part", (F.col("rest") - F.col("upto") + F.col("words")).alias("room")))
    near = parts.join(last, parts["source"].eqNullSafe(last["at_source"]) & (parts["part"] == last["part"])).groupBy(
        "source", "order").agg(F.sum("size").alias("words"), F.count("*").alias("rows"), F.first("room").alias("room"))
    near = near.withColumn("upto", F.sum("words").over(within.orderBy("order"))).where("upto > room and upto - words <= room")
    near = near.select(F.col("source").alias("at_source"), F.col("order").alias("end"),
                       F.floor((F.col("room") - F.col("upto") + F.col("words")) / F.col("rows")).alias("left"))
    return targets.join(near, targets["source"].eqNullSafe(near["at_source"]), "left").select(
        "source", "source_size", "target", "epochs", "end", "left").checkpoint()
