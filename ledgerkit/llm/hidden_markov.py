"""Language model with hidden states, for the probability of a text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.textwords import Tally, Words, mixed, words_of


#: Words whose counts every task holds, and of these the words that have a class of their own.
HEAD_WORDS, OWN_WORDS = 1 << 18, 4096
SPELLINGS = 256
END = OWN_WORDS + SPELLINGS
CLASSES = END + 1
STRETCH = 512
TOKENS_AT_ONCE = 500_000


@dataclass
class WordCounts:
    """Word counts of the training texts. `table` has them all; the most frequent ones are in arrays."""

    table: DataFrame  # word, n
    tokens: int
    distinct: int
    texts: int
    head: np.ndarray  # sorted words
    head_counts: np.ndarray
    head_classes: np.ndarray
    class_logs: np.ndarray  # log10 of the counts in each class, one added for each word and for an unseen one

    def classes_of(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class of each word, and its count or -1 for words outside the head."""
        if not len(self.head):
            return OWN_WORDS + (ids & np.uint64(0xFF)).astype(np.int64), np.full(len(ids), -1)
        at = np.minimum(np.searchsorted(self.head, ids), len(self.head) - 1)
        found = self.head[at] == ids
        return (np.where(found, self.head_classes[at], OWN_WORDS + (ids & np.uint64(0xFF)).astype(np.int64)),
                np.where(found, self.head_counts[at], -1))


@dataclass
class HiddenMarkovModel:
    """First state, transitions and the classes that each state emits, all as probabilities."""

    first: np.ndarray
    steps: np.ndarray
    emits: np.ndarray


def word_ids(words: Words) -> np.ndarray:
    """A 56-bit hash of each word with, in the low byte, a class of its last two bytes."""
    last = words.data[words.ends - 1].astype(np.uint64)
    before = np.where(words.ends - words.starts > 1, words.data[np.maximum(words.ends - 2, 0)], 0).astype(np.uint64)
    last, before = (np.where((x >= 65) & (x <= 90), x + np.uint64(32), x) for x in (last, before))
    return (words.hashes & ~np.uint64(0xFF)) | (mixed(last << np.uint64(8) | before) & np.uint64(0xFF))


def score_texts(documents: DataFrame, training: DataFrame, states: int = 6, passes: int = 14, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """Log probability of every text of `documents` under a model learnt from `training`.

    Tokens are the words, with A-Z in lower case, and one end after each text. Returns per row the id,
    `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, `base_score` (word frequencies alone, one added
    to each) and `score`, both in log10. A null text counts as empty. Repeated rows are scored
    alike, and counted each in training. Empty training texts or tables are allowed.

    Hidden states follow each other along the text and emit classes of words. Frequent words are
    classes of their own; the others are classed by their last two bytes. Within a class a word has its share
    of the class's counts, so the probabilities of all texts add up to one. Training starts from a random model and
    goes `passes` times over all training texts, whose classes are stored once. Every task sums the expected counts
    of its texts, and Spark adds them up to the next model. Training cuts texts into stretches of 512 tokens;
    the score runs over the whole text.

    Words outside the most frequent ones, 262,144 at most, get their counts by a join.
    """
    training = training.select(F.col(text_column).alias("text"))
    counts = count_words(training)
    model = train(training, counts, states, passes)
    texts = documents.select(F.xxhash64(id_column, text_column).alias("key"), F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    parts = texts.select("key", "text").mapInArrow(_scores(_plain(counts), model), "key long, n_tokens long, n_known long, base double, inner double, rare array<long>").checkpoint()
    rare = parts.dropDuplicates(["key"]).select("key", F.explode("rare").alias("word")).groupBy("key", "word").agg(F.count("*").alias("times"))
    rare = rare.join(counts.table, "word").groupBy("key").agg(
        F.sum("times").alias("known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more"))
    known, more = F.coalesce("known", F.lit(0)), F.coalesce("more", F.lit(0.0))
    total = float(np.log10(counts.tokens + counts.distinct + 1))
    return texts.select("key", "id").join(parts.dropDuplicates(["key"]), "key").join(rare, "key", "left").select(
        F.col("id").alias(id_column), "n_tokens", (F.col("n_known") + known).alias("n_known"), F.lit(counts.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + more - F.col("n_tokens") * total).alias("base_score"), (F.col("base") + more + F.col("inner")).alias("score"))


def count_words(training: DataFrame) -> WordCounts:
    table = training.mapInArrow(_count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    texts = training.count()
    words, distinct = table.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = _most_frequent(table).toPandas().sort_values(["n", "word"], ascending=[False, True])
    ids, n = top["word"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64)
    classes = np.where(np.arange(len(ids)) < OWN_WORDS, np.arange(len(ids)), OWN_WORDS + (ids & np.uint64(0xFF)).astype(np.int64))
    sums = np.ones(CLASSES)
    for row in table.groupBy(F.expr("word & 255").alias("spelling")).agg(F.sum(F.col("n") + 1).alias("n")).collect():
        sums[OWN_WORDS + row.spelling] += row.n
    own = classes < OWN_WORDS
    np.subtract.at(sums, OWN_WORDS + (ids[own] & np.uint64(0xFF)).astype(np.int64), n[own] + 1)
    sums[classes[own]] = n[own] + 1
    sums[END] = texts + 1
    order = np.argsort(ids)
    return WordCounts(table, words + texts, distinct + (texts > 0), texts, ids[order], n[order], classes[order], np.log10(sums))


def _most_frequent(table: DataFrame) -> DataFrame:
    """The words above a count that at most `HEAD_WORDS` words reach, found from a histogram of some thousand steps."""
    step = F.floor(64 * F.log2("n"))
    least, held = 0, 0
    for row in table.groupBy(step.alias("step")).agg(F.count("*").alias("words")).orderBy(F.desc("step")).collect():
        held += row.words
        if held > HEAD_WORDS:
            least = row.step + 1
            break
    return table.where(step >= least)


def _plain(counts: WordCounts) -> WordCounts:
    """The counts without the table, to send to tasks."""
    return WordCounts(None, *(getattr(counts, name) for name in list(WordCounts.__dataclass_fields__)[1:]))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tally = Tally()
    for batch in batches:
        for words in words_of(batch.column(0), lower=True):
            tally.add(word_ids(words))
    ids, n = tally.total()
    yield pa.record_batch([pa.array(ids.view(np.int64)), pa.array(n.astype(np.int64))], ["word", "n"])


def train(training: DataFrame, counts: WordCounts, states: int, passes: int) -> HiddenMarkovModel:
    chance = np.random.default_rng(7)
    weights = np.maximum(10.0 ** (counts.class_logs - counts.class_logs.max()), 1e-12)
    emits = weights * chance.lognormal(0, 0.5, (states, CLASSES))
    steps = np.full((states, states), 0.02 / max(1, states - 1)) + np.eye(states) * (0.98 - 0.02 / max(1, states - 1))
    model = HiddenMarkovModel(np.full(states, 1 / states), steps, emits / emits.sum(axis=1, keepdims=True))
    if not counts.texts or not passes:
        return model
    stretches = training.mapInArrow(_stretches(_plain(counts)), "classes binary").checkpoint()
    for _ in range(passes):
        sums = stretches.mapInArrow(_expect(model), "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
        total = np.zeros(states * (1 + states + CLASSES))
        total[sums["place"]] = sums["value"]
        model = _next_model(total, weights, states)
    return model


def _next_model(total: np.ndarray, weights: np.ndarray, states: int) -> HiddenMarkovModel:
    """The model of some expected counts, to which one token from all classes is added."""
    first, steps, emits = np.split(total, [states, states * (1 + states)])
    first, steps = first + 0.1, steps.reshape(states, states) + 0.1
    emits = emits.reshape(states, CLASSES) + weights / weights.sum()
    return HiddenMarkovModel(first / first.sum(), steps / steps.sum(axis=1, keepdims=True), emits / emits.sum(axis=1, keepdims=True))


def _stretches(counts: WordCounts):
    """Classes of the tokens of each text, ends included, cut into stretches of 16-bit numbers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column(0), lower=True):
                classes = np.insert(counts.classes_of(word_ids(words))[0], words.offsets[1:], END).astype(np.int16)
                bounds = words.offsets + np.arange(len(words) + 1)
                cuts = np.concatenate([*(np.arange(a, b, STRETCH) for a, b in zip(bounds, bounds[1:])), bounds[-1:]])
                buffers = [None, pa.py_buffer((2 * cuts).astype(np.int32)), pa.py_buffer(classes)]
                yield pa.record_batch([pa.Array.from_buffers(pa.binary(), len(cuts) - 1, buffers)], ["classes"])

    return run


def expected_counts(classes: np.ndarray, lengths: np.ndarray, model: HiddenMarkovModel) -> np.ndarray:
    """Expected first states, steps and emissions of stretches that lie one after the other, as one vector."""
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = (np.cumsum(lengths) - lengths)[order], lengths[order]
    # Tokens are put in order of their place in the stretch; the longest stretches come first at each place.
    left = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")
    edges = np.concatenate([[0], np.cumsum(left)])
    tokens = classes[np.concatenate([starts[:n] + t for t, n in enumerate(left)])].astype(np.intp)
    steps = model.steps.astype(np.float32)
    seen = np.stack([row[tokens] for row in model.emits.astype(np.float32)])
    ahead = np.empty_like(seen)
    state = model.first.astype(np.float32)[:, None]
    for t, n in enumerate(left):
        now = seen[:, edges[t] : edges[t + 1]]
        state = (steps.T @ state[:, :n] if t else state) * now
        scale = 1 / state.sum(axis=0)
        state *= scale
        now *= scale
        ahead[:, edges[t] : edges[t + 1]] = state
    back, moves = np.ones((len(steps), len(lengths)), np.float32), np.zeros(steps.shape)
    for t in range(len(left) - 1, -1, -1):
        n = left[t]
        here = slice(edges[t], edges[t + 1])
        later = back[:, :n] * seen[:, here]
        ahead[:, here] *= back[:, :n]
        if t:
            moves += ahead[:, edges[t - 1] : edges[t - 1] + n] @ later.T
            back[:, :n] = steps @ later
    emits = [np.bincount(tokens, row, CLASSES) for row in ahead]
    return np.concatenate([ahead[:, : left[0]].sum(axis=1), (moves * model.steps).ravel(), *emits])


def _expect(model: HiddenMarkovModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, classes, lengths, held = np.zeros(len(model.first) * (1 + len(model.first) + CLASSES)), [], [], 0
        for batch in batches:
            column = batch.column(0)
            bounds = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1] // 2
            classes.append(np.frombuffer(column.buffers()[2], np.int16)[bounds[0] : bounds[-1]])
            lengths.append(np.diff(bounds))
            held += len(classes[-1])
            if held > TOKENS_AT_ONCE:
                total += expected_counts(np.concatenate(classes), np.concatenate(lengths), model)
                classes, lengths, held = [], [], 0
        if held:
            total += expected_counts(np.concatenate(classes), np.concatenate(lengths), model)
        at = np.flatnonzero(total)
        if len(at):
            yield pa.record_batch([pa.array(at.astype(np.int32)), pa.array(total[at])], ["place", "value"])

    return run


def log_likelihoods(texts: list[np.ndarray], model: HiddenMarkovModel) -> np.ndarray:
    """log10 probability of each sequence of classes, by the forward recursion, scaled at every token."""
    order = np.argsort([-len(t) for t in texts], kind="stable")
    lengths = np.array([len(texts[i]) for i in order])
    joined, starts = np.concatenate([texts[i] for i in order]), np.cumsum(lengths) - lengths
    total = np.zeros(len(texts))
    state = np.broadcast_to(model.first, (len(texts), len(model.first)))
    table = np.ascontiguousarray(model.emits.T)
    left = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")
    for t, n in enumerate(left):
        state = (state[:n] @ model.steps if t else state) * table[joined[starts[:n] + t]]
        scale = state.sum(axis=1)
        total[:n] += np.log10(scale)
        state = state / scale[:, None]
    out = np.empty(len(texts))
    out[order] = total
    return out


def _scores(counts: WordCounts, model: HiddenMarkovModel):
    def scored(keys: list, texts: list, rows: list) -> pa.RecordBatch:
        n, known, base, inner, rare = zip(*rows)
        return pa.record_batch([pa.array(keys, pa.int64()), pa.array(n, pa.int64()), pa.array(known, pa.int64()), pa.array(base, pa.float64()),
                                pa.array(np.array(inner) + log_likelihoods(texts, model)), pa.array(rare, pa.list_(pa.int64()))],
                               ["key", "n_tokens", "n_known", "base", "inner", "rare"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, texts, rows, held = [], [], [], 0
        end = np.log10(counts.texts + 1)
        for batch in batches:
            own = batch.column(0).to_pylist()
            for words in words_of(batch.column(1), lower=True):
                ids = word_ids(words)
                classes, n = counts.classes_of(ids)
                logs, shares = np.log10(np.maximum(n, 0) + 1), counts.class_logs[classes]
                for i, (a, b) in enumerate(zip(words.offsets, words.offsets[1:])):
                    head = n[a:b] >= 0
                    rows.append((b - a + 1, int(head.sum()) + (counts.texts > 0), logs[a:b].sum() + end,
                                 -shares[a:b].sum() - counts.class_logs[END], ids[a:b][~head].view(np.int64)))
                    texts.append(np.append(classes[a:b], END).astype(np.int16))
                    keys.append(own[words.first + i])
                held += len(ids)
                if held > 3_000_000:
                    yield scored(keys, texts, rows)
                    keys, texts, rows, held = [], [], [], 0
        if keys:
            yield scored(keys, texts, rows)

    return run
