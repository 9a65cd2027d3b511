"""Removal of word passages that occur more than once in a collection."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.routing import bucket_count, bucket_of, bucket_slices, gathered, join_by_frequency, mark_members, returning_memory, send_texts_in_small_batches
from ledgerkit.llm.textwords import words_of

_PRINT = np.uint32((1 << 30) - 1)
_ANCHOR, _TWICE = np.uint32(1 << 30), np.uint32(1 << 31)
_FLUSH = 750_000


def remove_repeated_passages(documents: DataFrame, window: int = 35, id_column: str = "doc_id",
                             text_column: str = "text") -> DataFrame:
    """Cut out every word that lies in a run of `window` words which also starts anywhere else.

    All copies of a passage go, also when they are in one document or overlap. The texts are cut in
    place: the white space around a removed passage stays. The result has the columns and rows of
    `documents`, then `n_words` and `n_removed`, the words before and those removed; input columns
    with these names are replaced.

    A null text has no words and stays null. Texts of fewer than `window` words are left alone.
    Repeated rows are copies like any others. An empty table gives an empty result.

    Each document is cut into blocks that don't overlap, so that each window holds exactly one whole
    block of its own document. These blocks are the index, and the runs of that length at every
    word are the probes. A block that no other run matches rules out its windows. The windows around the others are counted by
    their hash, and neighbouring repeats join into passages of maximal length. Texts that are equal
    to the byte are found first, and just one of them takes part in the count.
    """
    send_texts_in_small_batches(documents.sparkSession)
    docs = documents.select(F.xxhash64(id_column, text_column).alias("key"), F.struct("*").alias("row"))
    texts = docs.select("key", F.col(f"row.{text_column}").alias("text"))
    spans = passages(texts, window).checkpoint()
    marked = mark_members(docs, spans)
    cut = _cutter(window)
    free = marked.where("not worth").select("row", cut(F.col(f"row.{text_column}"), F.lit(None).cast("array<int>")).alias("cut"))
    rest = (marked.where("worth").join(spans, "key", "left")
            .select("row", cut(F.col(f"row.{text_column}"), "edges").alias("cut")))
    names = [c for c in documents.columns if c.lower() not in ("n_words", "n_removed")]
    return free.union(rest).select(
        *(F.col("cut.text").alias(c) if c == text_column else F.col("row")[c].alias(c) for c in names),
        "cut.n_words", "cut.n_removed")


def passages(texts: DataFrame, window: int) -> DataFrame:
    """Repeated passages of each text: its `key`, and in `edges` the first word of each passage and
    the word after it, by turns. Texts repeated to the byte have the edges 0 and -1, for all of it."""
    spark = texts.sparkSession
    block, buckets = (window + 1) // 2, bucket_count(spark)
    same = texts.where("text is not null").select("key", F.xxhash64("text").alias("h"),
                                                  F.xxhash64(F.lit(1), "text").alias("g"))
    groups = same.groupBy("h", "g").agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = same.join(groups, ["h", "g"]).select("key", (F.col("key") == F.col("first")).alias("first")).distinct().checkpoint()

    shared = (texts.select("text").mapInArrow(returning_memory(_probes(block, buckets)), "bucket int, prints binary")
              .repartition("bucket").mapInArrow(returning_memory(_matched), "print long"))
    hits = (texts.mapInArrow(returning_memory(_anchors(block, buckets)), "key long, place int, print long")
            .join(shared, "print", "left_semi").join(copies.where("not first"), "key", "left_anti")
            .groupBy("key").agg(F.collect_set("place").alias("places")).checkpoint())
    windows = (mark_members(texts, hits).where("worth").drop("worth").dropDuplicates(["key"]).join(hits, "key")
               .mapInArrow(returning_memory(_windows(window, block)), "key long, start int, hash long"))
    twice = windows.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1")
    edges = (join_by_frequency(windows, twice, "hash", "key").groupBy("key").agg(F.sort_array(F.collect_list("start")).alias("starts"))
             .join(copies, "key", "left_anti").select("key", _merged(window)("starts").alias("edges")))
    return edges.union(copies.select("key", F.array(F.lit(0), F.lit(-1))))


def _probes(block: int, buckets: int):
    """Short prints of the runs at every word, marked if they are blocks or occur twice; each once a flush."""

    def packed(runs: list[np.ndarray], own: list[np.ndarray]) -> pa.RecordBatch:
        runs, own = np.concatenate(runs), np.concatenate(own)
        order = np.argsort(runs)
        runs, own = runs[order], own[order]
        new = np.flatnonzero(np.diff(runs, prepend=~runs[:1]))
        count = np.diff(np.append(new, len(runs)))
        prints = (runs[new] & np.uint64(_PRINT)).astype(np.uint32)
        prints |= np.where(np.logical_or.reduceat(own, new), _ANCHOR, np.uint32(0)) | np.where(count > 1, _TWICE, np.uint32(0))
        rows = [(b, prints[s].tobytes()) for b, s in bucket_slices(runs[new], buckets)]
        return pa.record_batch([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary())],
                               ["bucket", "prints"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, own, held = [], [], 0
        for batch in batches:
            for words in words_of(batch.column(0)):
                first, hashes = words.runs(block)
                if len(first):
                    runs.append(hashes)
                    own.append((first - words.offsets[words.text_of[first]]) % block == 0)
                    held += len(first)
                if held > _FLUSH:
                    yield packed(runs, own)
                    runs, own, held = [], [], 0
        if held:
            yield packed(runs, own)

    return run


def _matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Prints of blocks that some other run shares."""
    for bucket, (parts,) in gathered(batches, ["prints"]):
        prints = np.frombuffer(b"".join(parts), np.uint32)
        order = np.argsort(prints & _PRINT)
        prints = prints[order]
        new = np.flatnonzero(np.diff(prints & _PRINT, prepend=np.uint32(1 << 30)))
        marks = np.bitwise_or.reduceat(prints, new)
        many = np.diff(np.append(new, len(prints))) > 1
        found = marks[(marks & _ANCHOR > 0) & (many | (marks & _TWICE > 0))] & _PRINT
        yield pa.record_batch([pa.array(found.astype(np.int64) | (bucket << 30))], ["print"])


def _anchors(block: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for words in words_of(batch.column(1)):
                first, hashes = words.runs(block)
                text = words.text_of[first]
                place = first - words.offsets[text]
                own = place % block == 0
                hashes = hashes[own]
                prints = (bucket_of(hashes, buckets) << np.uint64(30)) | (hashes & np.uint64(_PRINT))
                yield pa.record_batch([pa.array(keys[words.first + text[own]]), pa.array(place[own].astype(np.int32)),
                                       pa.array(prints.astype(np.int64))], ["key", "place", "print"])

    return run


def _windows(window: int, block: int):
    """Hashes of the windows whose own block is among the matched ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, places = batch.column("key").to_numpy(), batch.column("places")
            for words in words_of(batch.column("text")):
                first, hashes = words.runs(window)
                matched = np.zeros(len(words.starts) + block, bool)
                for i in range(len(words)):
                    matched[words.offsets[i] + np.asarray(places[words.first + i].values)] = True
                text = words.text_of[first]
                start = first - words.offsets[text]
                own = matched[first + -start % block]
                yield pa.record_batch([pa.array(keys[words.first + text[own]]), pa.array(start[own].astype(np.int32)),
                                       pa.array(hashes[own].view(np.int64))], ["key", "start", "hash"])

    return run


def _merged(window: int):
    @F.arrow_udf("array<int>")
    def merged(starts: pa.Array) -> pa.Array:
        out = []
        for one in starts:
            at = np.asarray(one.values)
            gap = np.flatnonzero(np.diff(at) > window)
            out.append(np.column_stack([at[np.append(0, gap + 1)], at[np.append(gap, len(at) - 1)] + window]).ravel())
        return pa.array(out, pa.list_(pa.int32()))

    return merged


def _cutter(window: int):
    @F.arrow_udf("text string, n_words int, n_removed int")
    def cut(texts: pa.Array, edges: pa.Array) -> pa.Array:
        kept, counts, removed = [], [], []
        for words in words_of(texts):
            counts.append(np.diff(words.offsets))
            for i in range(len(words)):
                row, base = words.first + i, int(words.offsets[i])
                n, at = int(words.offsets[i + 1]) - base, edges[row].as_py()
                if at == [0, -1]:
                    at = [0, n] if n >= window else None
                removed.append(sum(at[1::2]) - sum(at[::2]) if at else 0)
                if at:
                    bytes_ = texts[row].as_py().encode()
                    shift = int(words.starts[base]) - _lead(bytes_)
                    pieces, done = [], 0
                    for a, b in zip(at[::2], at[1::2]):
                        pieces.append(bytes_[done : int(words.starts[base + a]) - shift])
                        done = int(words.ends[base + b - 1]) - shift
                    kept.append(b"".join([*pieces, bytes_[done:]]).decode())
                else:
                    kept.append(texts[row].as_py())
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.string()), pa.array(np.concatenate(counts) if counts else [], pa.int32()),
             pa.array(removed, pa.int32())], ["text", "n_words", "n_removed"])

    return cut


def _lead(text: bytes) -> int:
    """Bytes before the first word."""
    return len(text) - len(text.lstrip(b" \t\n\v\f\r"))
