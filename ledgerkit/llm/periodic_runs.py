"""Stretches of a text that repeat the same few words over and over."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.routing import send_texts_in_small_batches
from ledgerkit.llm.textwords import Words, mixed, words_of

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def collapse_periodic_runs(documents: DataFrame, least_repeats: int = 4, least_words: int = 6,
                           text_column: str = "text") -> DataFrame:
    """Find runs of words that repeat with a period, and keep one period of each.

    A run is a stretch of words in which words `period` apart are equal, and which no neighbouring
    word extends. It counts if it is at least `least_words` long and holds its smallest period
    `least_repeats` times. `least_repeats` must be 2 or more. The result has the rows and columns of
    `documents`, then `n_words` and `runs` with the first word (from 0), length and period of each
    run, by start and period; input columns with these names are replaced. The text is left with the
    words that no run holds after its first period, joined by single spaces.

    A null text has no words and no runs, and becomes empty. Repeated rows are judged alike, and an
    empty table gives an empty result. Each text is searched whole, in one task, which takes about
    300 bytes of memory for each of its words.
    """
    if least_repeats < 2:
        raise ValueError("a run repeats its period at least twice")
    send_texts_in_small_batches(documents.sparkSession)
    names = [c for c in documents.columns if c.lower() not in ("n_words", "runs")]
    found = documents.select(F.struct(*names).alias("row"), _collapser(least_repeats, least_words)(text_column).alias("found"))
    return found.select(*(F.col("found.text").alias(c) if c == text_column else F.col("row")[c].alias(c) for c in names),
                        "found.n_words", "found.runs")


def _collapser(least_repeats: int, least_words: int):
    @F.arrow_udf(f"text string, n_words bigint, runs {RUNS}")
    def collapse(texts: pa.Array) -> pa.Array:
        kept, counts, runs, ends = [], [], [], [0]
        for words in words_of(texts):
            text, start, length, period = periodic_runs(words, least_repeats, least_words)
            runs.append(np.column_stack([start, length, period]))
            counts.append(np.diff(words.offsets))
            per_text = np.bincount(text, minlength=len(words))
            ends.extend(ends[-1] + np.cumsum(per_text))
            first = words.offsets[text] + start
            covered = np.bincount(first + period, minlength=len(words.starts) + 1) - np.bincount(
                first + length, minlength=len(words.starts) + 1)
            stays = np.cumsum(covered) == 0
            for i in range(len(words)):
                one = (texts[words.first + i].as_py() or "").encode().split()
                if per_text[i]:
                    one = [w for w, k in zip(one, stays[words.offsets[i] :]) if k]
                kept.append(b" ".join(one).decode())
        rows = np.concatenate(runs) if runs else np.zeros((0, 3), np.int64)
        fields = pa.StructArray.from_arrays([pa.array(rows[:, k]) for k in range(3)], ["start", "length", "period"])
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.string()), pa.array(np.concatenate(counts) if counts else [], pa.int64()),
             pa.ListArray.from_arrays(pa.array(ends, pa.int32()), fields)], ["text", "n_words", "runs"])

    return collapse


def periodic_runs(words: Words, least_repeats: int, least_words: int) -> tuple[np.ndarray, ...]:
    """Text, first word, length and period of each run in some texts, by text, start and period.

    The last square of a run of period p, that is its last 2 p words, starts at a suffix whose common
    prefix with the suffix p words on is exactly p long. So both suffixes lie in the interval of
    the suffix array that has this common prefix, on different sides of one of its least entries. For
    each entry only the suffixes of the smaller side are looked at, and the inverse array tells
    whether the one p words before or after is on the other side. Rotating the square to the left as
    far as the words allow gives the whole run.
    """
    levels, order = _sorted_suffixes(words)
    depth = _common_prefixes(levels, order)
    square, period = _last_squares(levels[-1], order, depth)
    turns = np.zeros(len(square), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        at = square - turns - (1 << k)
        inside = np.maximum(at, 0)
        turns += ((at >= 0) & (levels[k][inside] == levels[k][inside + period])).astype(np.int64) << k
    start, length = square - turns, turns + 2 * period
    long = length >= np.maximum(least_words, least_repeats * period)
    start, length, period = start[long], length[long], period[long]
    by = np.lexsort((period, length, start))
    start, length, period = start[by], length[by], period[by]
    smallest = (np.diff(start, prepend=-1) != 0) | (np.diff(length, prepend=-1) != 0)
    start, length, period = start[smallest], length[smallest], period[smallest]
    firsts = words.offsets[:-1] + np.arange(len(words)) + 1
    text = np.searchsorted(firsts, start, "right") - 1
    start = start - firsts[text]
    by = np.lexsort((period, start, text))
    return text[by], start[by], length[by], period[by]


def _sorted_suffixes(words: Words) -> tuple[list[np.ndarray], np.ndarray]:
    """Suffixes of all texts in order, and for each power of two the ranks by so many words.

    Equal ranks at level k mean equal stretches of 2**k words in one text. A mark that equals nothing
    else stands before and after each text. The last level ranks every suffix differently.
    """
    n, total = len(words.starts), len(words.starts) + len(words) + 1
    places = np.arange(n) + words.text_of + 1
    keys = words.hashes ^ mixed(words.text_of + 1)
    by = np.argsort(keys)
    marks = np.append(words.offsets[:-1] + np.arange(len(words)), total - 1)
    order = np.concatenate([places[by], marks])
    new = np.concatenate([np.diff(keys[by], prepend=~keys[by[:1]]) != 0, np.ones(len(marks), bool)])
    rank, active = np.empty(total, np.int32), np.arange(total)
    levels: list[np.ndarray] = []
    while True:
        group = np.flatnonzero(new)
        sizes = np.diff(np.append(group, len(new)))
        rank = rank.copy()
        rank[order[active]] = np.repeat(active[group], sizes)
        levels.append(rank)
        active = active[np.repeat(sizes > 1, sizes)]
        if not len(active):
            return levels, order
        at = order[active]
        keys = rank[at].astype(np.int64) * total + rank[at + (1 << (len(levels) - 1))]
        by = np.argsort(keys)
        order[active] = at[by]
        new = np.diff(keys[by], prepend=-1) != 0


def _common_prefixes(levels: list[np.ndarray], order: np.ndarray) -> np.ndarray:
    """Words that each suffix shares with the one before it in order."""
    alike = np.flatnonzero(np.diff(levels[0][order]) == 0) + 1
    a, b = order[alike - 1], order[alike]
    shared = np.zeros(len(alike), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        shared += (levels[k][a + shared] == levels[k][b + shared]).astype(np.int64) << k
    depth = np.zeros(len(order), np.int32)
    depth[alike] = shared
    return depth


def _last_squares(rank: np.ndarray, order: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and period of the squares that the next word doesn't go on with."""
    node = np.flatnonzero(depth)
    least = [depth]
    while len(node) and len(least[-1]) > (1 << (len(least) - 1)) and least[-1].any():
        half = 1 << (len(least) - 1)
        least.append(np.minimum(least[-1][:-half], least[-1][half:]))
    d = depth[node]
    left, right = node.copy(), node + 1
    for k in range(len(least) - 1, -1, -1):
        step, table = 1 << k, least[k]
        at = left - step
        left -= np.where((at >= 0) & (table[np.clip(at, 0, len(table) - 1)] > d), step, 0)
        right += np.where((right < len(table)) & (table[np.minimum(right, len(table) - 1)] >= d), step, 0)
    left -= 1
    small_left = node - left <= right - node
    first, count = np.where(small_left, left, node), np.where(small_left, node - left, right - node)
    low, high = np.where(small_left, node, left), np.where(small_left, right, node)
    squares, periods = [], []
    cuts = np.searchsorted(np.cumsum(count), np.arange(0, count.sum() + 1, 1 << 20), "left")
    for a, b in zip(cuts, [*cuts[1:], len(node)]):
        each = np.repeat(np.arange(a, b), count[a:b])
        suffix = order[first[each] + np.arange(len(each)) - np.repeat(np.cumsum(count[a:b]) - count[a:b], count[a:b])]
        p = d[each].astype(np.int64)
        for other, square in ((suffix + p, suffix), (suffix - p, suffix - p)):
            found = rank[np.clip(other, 0, len(rank) - 1)]
            hit = (other >= 0) & (other < len(rank)) & (found >= low[each]) & (found < high[each])
            squares.append(square[hit])
            periods.append(p[hit])
    if not squares:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(squares), np.concatenate(periods)
