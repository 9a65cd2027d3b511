"""Search for passages of evaluation benchmarks in training documents, tolerant of changed words."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.textwords import Words, mixed, words_of

#: Word positions that a seed compares; it ignores those between. Together they hit every stretch of
#: 15 words of which 3 were replaced.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 2, 4, 5))
#: Masks for items of fewer words, of which a fifth may be replaced: those under ten words keep one half as it
#: was, those under 15 one third. Each mask serves items from so many words on, up to the next.
SHORT_MASKS = {1: (0,), 2: (0, 1), 6: (0, 1, 2)}
_ALL_MASKS = (*MASKS, *SHORT_MASKS.values())
_FULL_LENGTH = 15
BLOCK_BYTES = 8 << 20
_FACTORS = mixed(np.arange(101, 106, dtype=np.uint64)) | np.uint64(1)
_FILTER_BITS = 22


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame, span: int = 15, percent: int = 80,
                       id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id",
                       item_text: str = "text") -> DataFrame:
    """Places where a document repeats a benchmark item, though some words were replaced.

    A document and an item overlap where, side by side, at least `percent` per cent of `span`
    consecutive words agree, with A-Z in lower case. An item with fewer words must agree over its
    whole length. Returns for each document, item and alignment the document's id, the item's id,
    `first_word` and `n_words` of the overlap in the document, and `n_equal`, the words that agree.

    Null or empty texts overlap with nothing. With the default `span` and `percent` no overlap of an item is missed,
    however short; under five words all must agree. Each use of a short item's word pairs or triples is compared, so a benchmark
    with many items of a few common words takes longer. Repeated rows
    are reported each. Empty tables give an empty result.

    The items are sent to the executors in blocks of a fixed size. Every position of every document
    is hashed under each mask and looked up among the hashes of the items. Hits on one
    alignment are then compared word by word. Documents are never shuffled.
    """
    found = None
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    for items, search in _searches(benchmark, span, percent, item_column, item_text):
        rows = (texts.select("id", F.explode(search("text")).alias("hit")).select("id", "hit.*").join(items, "item")
                .select(F.col("id").alias(id_column), F.col("item_id").alias(item_column), "first_word", "n_words", "n_equal"))
        found = rows if found is None else found.union(rows)
    return found


def without_benchmark(documents: DataFrame, benchmark: DataFrame, span: int = 15, percent: int = 80,
                      text_column: str = "text", item_column: str = "item_id", item_text: str = "text") -> DataFrame:
    """The documents that overlap with no benchmark item; rows and columns as in `documents`.

    Documents with a null or empty text stay, and without any items all do.
    """
    for _, search in _searches(benchmark, span, percent, item_column, item_text):
        documents = documents.where(F.size(search(text_column)) == 0)
    return documents


def _searches(benchmark: DataFrame, span: int, percent: int, item_column: str, item_text: str):
    """For each block of items, their ids as a table, and the search for them."""
    items = benchmark.select(F.col(item_column).alias("item_id"), F.col(item_text).alias("text")).where("text is not null")
    blocks = max(1, math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / BLOCK_BYTES))
    spark = benchmark.sparkSession
    schema = items.select(F.lit(0).alias("item"), "item_id").schema
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        ids = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], schema)
        index = spark.sparkContext.broadcast(_index([r.text for r in rows]))
        yield ids, _search(index, span, percent)


def seeds(words: Words, masks: list[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each mask its number, the first words it fits at within one text, and the hashes of the words it compares."""
    left = np.repeat(words.offsets[1:], np.diff(words.offsets))
    for number in masks:
        mask = _ALL_MASKS[number]
        n = max(0, len(left) - mask[-1])
        first = np.flatnonzero(np.arange(n) + mask[-1] < left[:n])
        total = np.full(len(first), number, np.uint64)
        for at, factor in zip(mask, _FACTORS):
            total += words.hashes[first + at] * factor
        yield number, first, mixed(total)


def _serves(number: int, lengths: np.ndarray) -> np.ndarray:
    """Whether a mask is one of those for items of these lengths."""
    if number < len(MASKS):
        return lengths >= _FULL_LENGTH
    starts = [*SHORT_MASKS, _FULL_LENGTH]
    at = number - len(MASKS)
    return (lengths >= starts[at]) & (lengths < starts[at + 1])


def _index(texts: list[str]) -> dict:
    hashes, items, places, held, masks = [], [], [], [], set()
    for words in words_of(pa.array(texts, pa.string()), lower=True):
        held += [words.hashes[a:b] for a, b in zip(words.offsets, words.offsets[1:])]
        for number, first, found in seeds(words, list(range(len(_ALL_MASKS)))):
            text = words.text_of[first]
            served = _serves(number, np.diff(words.offsets)[text])
            if served.any():
                masks.add(number)
            hashes.append(found[served])
            items.append((words.first + text)[served])
            places.append((first - words.offsets[text])[served])
    joined = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
    order = np.argsort(joined)
    likely = np.zeros(1 << _FILTER_BITS, bool)
    likely[joined >> np.uint64(64 - _FILTER_BITS)] = True
    pick = lambda parts: np.concatenate(parts)[order] if parts else np.zeros(0, np.int64)
    return {"hashes": joined[order], "items": pick(items), "places": pick(places), "words": held, "likely": likely, "masks": sorted(masks)}


def _search(shared, span: int, percent: int):
    @F.arrow_udf("array<struct<item: int, first_word: int, n_words: int, n_equal: int>>")
    def search(texts: pa.Array) -> pa.Array:
        index, out = shared.value, [[] for _ in range(len(texts))]
        for words in words_of(texts, lower=True):
            for text, item, start in _alignments(words, index):
                hit = _overlap(words.hashes[words.offsets[text] : words.offsets[text + 1]], index["words"][item], start, span, percent)
                if hit:
                    out[words.first + text].append({"item": item, "first_word": hit[0], "n_words": hit[1], "n_equal": hit[2]})
        return pa.array(out, pa.list_(pa.struct([(n, pa.int32()) for n in ("item", "first_word", "n_words", "n_equal")])))

    return lambda column: search(F.col(column) if isinstance(column, str) else column)


def _alignments(words: Words, index: dict) -> list[tuple[int, int, int]]:
    """Each text, item and start of the item in the text that a seed points to, once."""
    found = [np.zeros((0, 3), np.int64)]
    for _, first, hashes in seeds(words, index["masks"]):
        likely = index["likely"][hashes >> np.uint64(64 - _FILTER_BITS)]
        first, hashes = first[likely], hashes[likely]
        low, high = (np.searchsorted(index["hashes"], hashes, side) for side in ("left", "right"))
        count = high - low
        at = np.repeat(low, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        first = np.repeat(first, count)
        text = words.text_of[first]
        found.append(np.column_stack([text, index["items"][at], first - words.offsets[text] - index["places"][at]]))
    return [tuple(map(int, row)) for row in np.unique(np.concatenate(found), axis=0)]


def _overlap(text: np.ndarray, item: np.ndarray, start: int, span: int, percent: int) -> tuple[int, int, int] | None:
    low, high = max(0, start), min(len(text), start + len(item))
    width = min(span, len(item))
    if high - low < width:
        return None
    equal = np.concatenate([[0], np.cumsum(text[low:high] == item[low - start : high - start])])
    good = np.flatnonzero(100 * (equal[width:] - equal[:-width]) >= percent * width)
    if not len(good):
        return None
    first, last = int(good[0]), int(good[-1]) + width
    return low + first, last - first, int(equal[last] - equal[first])
