"""Join of documents with nearly the same word n-grams, and the groups that these links form."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.llm.components import connected
from ledgerkit.llm.routing import bucket_count, bucket_slices, gathered, join_by_frequency, mark_members, returning_memory, send_texts_in_small_batches
from ledgerkit.llm.textwords import Words, mixed, words_of

_LOW = np.uint64((1 << 30) - 1)
_FLUSH = 500_000
TILE_SHINGLES = 1_000_000
TILE_SETS = 8192


def near_copy_groups(documents: DataFrame, shingle: int = 5, percent: int = 80, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """Groups of documents linked by the Jaccard similarity of their word n-grams.

    A document's set holds each run of `shingle` words once, with A-Z in lower case. A text with
    fewer words has one run, of all its words. Two documents are linked when their sets share at
    least `percent` per cent of their union. Returns per row of `documents` the id, `n_shingles` (size
    of the set) and `component_id`, the smallest id that links lead to, its own included. Texts that
    are null or have no words are linked with nothing. Repeated rows are copies like any others.

    Equal sets are brought together first and one of them stands for all. Two similar sets must
    share one of the first few runs under any order of all runs. Two orders are used. Each puts a
    different quarter of all runs first, the rarest of them in front. Documents become candidates
    only when shared first runs connect them under one order and, within that family, under the
    other. Families are then compared exactly, large ones in tiles, where a third order with the
    rarest of all runs in front picks the pairs to compare. Only links that join two parts of a
    family leave a task, never all pairs.
    """
    found = _grouped(documents, shingle, percent, id_column, text_column)
    linked = found.where("root is not null").withColumnRenamed("n", "n_shingles")
    least = linked.groupBy("root").agg(F.min("id").alias("component_id"), F.count("*").alias("n"))
    return (join_by_frequency(linked, least, "root", "key").select(F.col("id").alias(id_column), "n_shingles", "component_id")
            .union(found.where("root is null").select("id", "n", "id")))


def _grouped(documents: DataFrame, shingle: int, percent: int, id_column: str, text_column: str) -> DataFrame:
    """Per row the hash `key` of id and text, the id, the size `n` of its set, and the `root` of its group or null."""
    send_texts_in_small_batches(documents.sparkSession)
    texts = documents.select(F.xxhash64(id_column, text_column).alias("key"), F.col(id_column).alias("id"),
                             F.col(text_column).alias("text"))
    sets = texts.select("key", "text").mapInArrow(
        _summaries(shingle), "key long, n long, s long, t long").checkpoint()
    alike = sets.where("n > 0").groupBy("n", "s", "t").agg(F.min("key").alias("first"))
    copies = sets.join(alike, ["n", "s", "t"]).where("key <> first").select(
        F.col("key").alias("a"), F.col("first").alias("b")).distinct()
    families = _families(texts, alike.select(F.col("first").alias("key")), shingle, percent)
    links = _verified(texts, families, sets, shingle, percent).union(copies)
    roots = connected(links)
    return texts.select("key", "id").join(sets.select("key", "n").distinct(), "key").join(
        roots.withColumnRenamed("node", "key"), "key", "left").checkpoint()


def keep_one_of_each_group(documents: DataFrame, shingle: int = 5, percent: int = 80, id_column: str = "doc_id",
                           text_column: str = "text") -> DataFrame:
    """The documents without near copies: of each group the one with the smallest id stays.

    Rows that repeat an id in a group, or both id and text, stay once. Different texts under one id are
    judged each for itself. Rows without an id or without words all stay.
    """
    found = _grouped(documents, shingle, percent, id_column, text_column).where("id is not null and n > 0")
    linked = found.where("root is not null").select("root", "key", "id")
    first = linked.groupBy("root").agg(F.min(F.struct("id", "key")).alias("first"), F.count("*").alias("n"))
    own = (join_by_frequency(linked, first, "root", "key").select("key", (F.col("first.key") != F.col("key")).alias("gone"))
           .union(found.where("root is null").select("key", F.lit(False))))
    copies = own.groupBy("key").agg(F.max("gone").alias("gone"), F.count("*").alias("n")).where("gone or n > 1").checkpoint()
    # Most documents have no copy and are never shuffled.
    marked = mark_members(documents.select(F.xxhash64(id_column, text_column).alias("key"), F.struct("*").alias("row")), copies)
    rest = marked.where("worth").join(copies, "key", "left").where("gone is null or not gone").checkpoint()
    once = rest.where("not gone").dropDuplicates(["key"])
    return marked.where("not worth").select("row.*").union(rest.where("gone is null").select("row.*")).union(once.select("row.*"))


def shingle_sets(words: Words, shingle: int) -> Iterator[np.ndarray]:
    """The sorted set of run hashes of each text."""
    first, hashes = words.runs(shingle)
    bounds = np.searchsorted(first, words.offsets)
    for i in range(len(words)):
        own = hashes[bounds[i] : bounds[i + 1]]
        if not len(own) and words.offsets[i + 1] > words.offsets[i]:
            short = words.hashes[words.offsets[i] : words.offsets[i + 1]]
            own = mixed(np.array([int(sum(int(h) * 31**k for k, h in enumerate(short))) % (1 << 64)], np.uint64))
        yield np.unique(own)


def _least_overlap(n: int | np.ndarray, percent: int) -> int | np.ndarray:
    return -(-percent * n // 100)


def _summaries(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, s, t = [], [], []
            for words in words_of(batch.column(1), lower=True):
                for own in shingle_sets(words, shingle):
                    n.append(len(own))
                    s.append(own.sum(dtype=np.uint64))
                    t.append(mixed(own + np.uint64(77)).sum(dtype=np.uint64))
            yield pa.record_batch([batch.column(0), pa.array(n, pa.int64()), pa.array(np.array(s, np.uint64).view(np.int64)),
                                   pa.array(np.array(t, np.uint64).view(np.int64))], ["key", "n", "s", "t"])

    return run


def _families(texts: DataFrame, kept: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Family of every document in `kept` that shares first runs with others under both orders."""
    buckets = bucket_count(texts.sparkSession)
    shared = (texts.select("key", "text").mapInArrow(returning_memory(_leading(shingle, percent, buckets)), "bucket int, runs binary, texts binary, keys binary")
              .repartition("bucket").mapInArrow(returning_memory(_shared), "key long, second boolean, run long, n int, room int"))
    place = Window.partitionBy("key", "second").orderBy("n", "run")
    held = F.count("*").over(Window.partitionBy("key", "second"))
    leading = (shared.join(kept, "key", "left_semi").withColumn("held", held).withColumn("place", F.row_number().over(place))
               .where("place <= room + held").select("key", "second", "run").checkpoint())
    one = _connected_by(leading.where("not second").withColumn("family", F.lit(0)))
    return _connected_by(leading.where("second").join(one, "key")).checkpoint()


def _connected_by(members: DataFrame) -> DataFrame:
    groups = members.groupBy("family", "run").agg(F.min("key").alias("b"), F.count("*").alias("n")).where("n > 1")
    links = members.join(groups, ["family", "run"]).select(F.col("key").alias("a"), "b")
    return connected(links).select(F.col("node").alias("key"), F.col("root").alias("family"))


def _leading(shingle: int, percent: int, buckets: int):
    """The runs that each order may put first: its quarter of them and, where that is too small, others.

    A run is sent as 30 bits of its hash, the bucket, the order and whether it fills up. Two texts
    whose runs agree in these by chance only become candidates. `room` is the number of runs that
    count as first, less the size of the quarter.
    """

    def packed(runs: list, texts: list, keys: list) -> pa.RecordBatch:
        runs, texts = np.concatenate(runs), np.concatenate(texts)
        about = np.array(keys, np.int64)
        order = np.argsort(runs)
        runs, texts = runs[order], texts[order]
        rows = []
        for bucket, at in bucket_slices(runs, buckets):
            own, texts_at = np.unique(texts[at], return_inverse=True)
            rows.append((bucket, runs[at].astype(np.uint32).tobytes(), texts_at.astype(np.uint32).tobytes(), about[own].tobytes()))
        return pa.record_batch([pa.array([r[0] for r in rows], pa.int32()), *(pa.array([r[i] for r in rows], pa.binary()) for i in (1, 2, 3))],
                               ["bucket", "runs", "texts", "keys"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, texts, keys, held = [], [], [], 0
        for batch in batches:
            own_keys = batch.column(0).to_numpy()
            for words in words_of(batch.column(1), lower=True):
                for i, own in enumerate(shingle_sets(words, shingle)):
                    first = len(own) - _least_overlap(len(own), percent) + 1
                    quarter = (own >> np.uint64(30)) & np.uint64(3)
                    room = []
                    for second in (0, 1) if len(own) else ():
                        front = own[quarter == second]
                        room.append(first - len(front))
                        fill = own[quarter != second][: max(0, room[-1])]
                        runs.append(np.concatenate([_marked(front, second, 0), _marked(fill, second, 1)]))
                        texts.append(np.full(len(front) + len(fill), len(keys), np.uint32))
                        held += len(runs[-1])
                    if room:
                        keys.append((own_keys[words.first + i], *room))
                if held > _FLUSH:
                    yield packed(runs, texts, keys)
                    runs, texts, keys, held = [], [], [], 0
        if held:
            yield packed(runs, texts, keys)

    return run


def _marked(runs: np.ndarray, second: int, fills: int) -> np.ndarray:
    return (runs & ~np.uint64(3 << 30)) | np.uint64(second << 30) | np.uint64(fills << 31)


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each run that more than one text has, with the number of these texts, once for each text."""
    for bucket, (runs, texts, keys) in gathered(batches, ["runs", "texts", "keys"]):
        about = [np.frombuffer(k, np.int64).reshape(-1, 3) for k in keys]
        base = np.cumsum([0, *map(len, about)])
        about = np.concatenate(about)
        text = np.concatenate([np.frombuffer(t, np.uint32) + b for t, b in zip(texts, base)])
        run = np.frombuffer(b"".join(runs), np.uint32)
        order = np.argsort(run)
        run, text = run[order], text[order]
        new = np.flatnonzero(np.diff(run, prepend=~run[:1]))
        count = np.diff(np.append(new, len(run)))
        n = np.repeat(count, count)
        many = n > 1
        run, about, n = run[many].astype(np.int64), about[text[many]], n[many]
        second = (run >> 30) & 1
        # Runs that fill up come last in their order, whatever their number.
        n = np.where(run >> 31, np.int64(2**31 - 1), n).astype(np.int32)
        yield pa.record_batch([pa.array(about[:, 0]), pa.array(second == 1), pa.array(run | (bucket << 32)), pa.array(n),
                               pa.array(np.where(second == 1, about[:, 2], about[:, 1]).astype(np.int32))],
                              ["key", "second", "run", "n", "room"])


def _verified(texts: DataFrame, families: DataFrame, sets: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links within families, enough to connect all that are similar."""
    sizes = families.join(sets.select("key", "n").distinct(), "key").groupBy("family").agg(
        F.greatest(F.ceil(F.sum("n") / TILE_SHINGLES), F.ceil(F.count("*") / TILE_SETS)).cast("int").alias("parts"))
    own = F.pmod(F.hash("key"), F.col("parts"))
    tiles = families.join(sizes, "family").withColumn("part", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    tiles = tiles.select("key", "family", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    held = mark_members(texts, families).where("worth").select("key", "text").dropDuplicates(["key"]).join(families.select("key"), "key")
    return (held.mapInArrow(returning_memory(_runs(shingle)), "key long, runs binary").join(tiles, "key")
            .groupBy("family", "low", "high").applyInArrow(_compared(percent), "a long, b long"))


def _runs(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column(1), lower=True):
                sets = [own.tobytes() for own in shingle_sets(words, shingle)]
                yield pa.record_batch([batch.column(0).slice(words.first, len(words)), pa.array(sets, pa.binary())], ["key", "runs"])

    return run


def _compared(percent: int):
    def run(tile: pa.Table) -> pa.Table:
        order = np.argsort(pc.binary_length(tile["runs"]).to_numpy(), kind="stable")
        keys, part = tile["key"].to_numpy()[order], tile["part"].to_numpy()[order]
        sets = [np.frombuffer(r, np.uint64) for r in tile["runs"].take(order).to_pylist()]
        links = np.array([*_similar_pairs(sets, part, percent)], np.int64).reshape(-1, 2)
        return pa.table({"a": keys[links[:, 0]], "b": keys[links[:, 1]]})

    return run


def _similar_pairs(sets: list[np.ndarray], part: np.ndarray, percent: int, at_once: int = 32) -> Iterator[tuple[int, int]]:
    """Similar pairs of sets, which come sorted by size; enough to connect all similar ones.

    Where there are two parts, only pairs across them count. With the rarest runs in front, similar
    sets share one of their first few runs. Sets that share one are compared in full, unless
    earlier pairs connect them.
    """
    size = np.array([len(s) for s in sets])
    start = np.append(0, np.cumsum(size))
    _, runs, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(count), np.int32)
    rank[np.argsort(count, kind="stable")] = np.arange(len(count), dtype=np.int32)
    runs, count = rank[runs], np.sort(count)
    for a, b in zip(start, start[1:]):
        runs[a:b].sort()

    owner = np.repeat(np.arange(len(sets)), size)
    leads = np.arange(len(runs)) - start[owner] < (size - _least_overlap(size, percent) + 1)[owner]
    leads = np.flatnonzero(leads & (count[runs] > 1))
    first, owner = runs[leads], owner[leads]
    order = np.argsort(first, kind="stable")
    holders, place = owner[order], np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    begin = np.searchsorted(first[order], first)
    own = np.searchsorted(owner, np.arange(len(sets) + 1))

    across = len(np.unique(part)) > 1
    above, held = np.arange(len(sets)), np.zeros(len(count), bool)
    for j in range(len(sets)):
        near = np.zeros(j, bool)
        for e in range(own[j], own[j + 1]):
            near[holders[begin[e] : place[e]]] = True
        near &= (100 * size[:j] >= percent * size[j]) & (above[:j] != above[j])
        if across:
            near &= part[:j] != part[j]
        left = np.flatnonzero(near)
        held[runs[start[j] : start[j + 1]]] = True
        while len(left):
            some, left = left[-at_once:], left[:-at_once]
            inside = held[np.concatenate([runs[start[i] : start[i + 1]] for i in some])]
            both = np.add.reduceat(inside, np.append(0, np.cumsum(size[some])[:-1]), dtype=np.int64)
            for i in some[100 * both >= percent * (size[some] + size[j] - both)]:
                if above[i] != above[j]:
                    yield int(i), j
                    above[above == above[j]] = above[i]
            left = left[above[left] != above[j]]
        held[runs[start[j] : start[j + 1]]] = False
