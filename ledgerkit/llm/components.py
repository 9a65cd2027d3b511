"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.sources.tables import ensure_checkpoint_dir

#: Up to this many links, 32 MB, one task finds the components.
ONE_TASK_LINKS = 2_000_000


def connected(links: DataFrame) -> DataFrame:
    """Component of every node that has a link: `node`, and `root`, the smallest node it reaches.

    `links` has the 64-bit columns `a` and `b`. Direction, repeated links and links of a node to
    itself don't matter.

    A small graph is solved by one task. In a larger one, every pass points each node's neighbours at the smallest of them, first for
    larger and then for smaller neighbours, until nothing changes. The number of passes grows with
    the logarithm of the longest path. A node with very many links costs no task more than its
    share: minima are taken before the shuffle, and adaptive execution splits the join.
    """
    ensure_checkpoint_dir(links.sparkSession)
    now = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    now = now.checkpoint()
    if now.count() <= ONE_TASK_LINKS:
        return now.coalesce(1).mapInArrow(_small, "node long, root long")
    before = None
    while (state := _fingerprint(now)) != before:
        before = state
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        now = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = now.groupBy("a").agg(F.min("b").alias("root"))
        joined = now.join(least, "a")
        now = (joined.where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
               .union(least.select("a", "root")).distinct().checkpoint())
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    links = [np.column_stack([batch.column(0), batch.column(1)]) for batch in batches]
    nodes, ends = np.unique(np.concatenate([np.zeros((0, 2), np.int64), *links]), return_inverse=True)
    a, b = ends.reshape(-1, 2).T
    root, before = np.arange(len(nodes)), None
    while before is None or (root != before).any():
        before = root.copy()
        least = np.minimum(root[a], root[b])
        # A link also pulls along the roots of its ends, so long chains take few rounds.
        for at in (root[a], root[b], a, b):
            np.minimum.at(root, at, least)
        root = root[root]
    yield pa.record_batch([pa.array(nodes), pa.array(nodes[root])], ["node", "root"])
