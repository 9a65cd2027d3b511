"""Language identification by n-gram filters that answer for all languages at once."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.textwords import Tally, mixed, words_of

UNKNOWN = "und"
_PROBES = 3
_LETTER = np.full(256, 0x20, np.uint32)
_LETTER[97:123] = np.arange(97, 123)
_LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


@dataclass
class LanguageFilters:
    """Bloom filters of the n-grams of every language, stored slot by slot: `slots[i]` has one bit per language."""

    languages: list[str]
    slots: np.ndarray

    @property
    def chance(self) -> np.ndarray:
        """Share of n-grams that each filter accepts though its language lacks them."""
        bits = [(self.slots[:, i // 8] >> (i % 8)) & 1 for i in range(len(self.languages))]
        return np.array([b.mean() for b in bits]) ** _PROBES

    def predict(self, documents: DataFrame, text_column: str = "text") -> DataFrame:
        """`documents` with `lang_pred` and `score`, which replace columns with these names.

        Each n-gram of the text asks the filters once and gets the set of languages that have it. The
        hits of a language, less those expected by chance, are divided by the number of n-grams; the language with
        the highest share wins, and ties go to the first name. The share is the score, from 0 to 1. A
        text that is null or has no letter gets `und` and 0.
        """
        if not self.languages:
            return documents.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
        shared = documents.sparkSession.sparkContext.broadcast((self.languages, self.slots, self.chance))

        @F.arrow_udf("lang string, score double")
        def best(texts: pa.Array) -> pa.Array:
            names, slots, chance = shared.value
            shares = [np.zeros((0, len(names)))]
            for grams, bounds in _grams(texts):
                masks = slots[_places(grams, 0, len(slots))]
                for probe in range(1, _PROBES):
                    masks = masks & slots[_places(grams, probe, len(slots))]
                n = np.diff(bounds)[:, None]
                hits = [np.diff(np.concatenate([[0], np.cumsum((masks[:, i // 8] >> (i % 8)) & 1, dtype=np.int64)])[bounds])
                        for i in range(len(names))]
                shares.append((np.column_stack(hits) - chance * n) / np.maximum(1, (1 - chance) * n))
            shares = np.concatenate(shares).clip(0, 1)
            top = shares.argmax(axis=1)
            return pa.StructArray.from_arrays([pa.array([names[i] for i in top], pa.string()),
                                               pa.array(shares[np.arange(len(top)), top])], ["lang", "score"])

        has_letter = F.coalesce(F.col(text_column).rlike("\\p{L}"), F.lit(False))
        names = [c for c in documents.columns if c.lower() not in ("lang_pred", "score")]
        return documents.select(*names, best(text_column).alias("_best")).select(
            *names, F.when(has_letter, F.col("_best.lang")).otherwise(UNKNOWN).alias("lang_pred"),
            F.when(has_letter, F.col("_best.score")).otherwise(0.0).alias("score"))


def learn_languages(documents: DataFrame, text_column: str = "text", lang_column: str = "lang",
                    least_share: float = 2e-5, least_ratio: float = 0.3, prior: int = 100_000,
                    slots: int = 1 << 20) -> LanguageFilters:
    """Filters learnt from every document with a text and a language.

    A language has an n-gram (four bytes of letters, with other characters as one space) if it makes
    up `least_share` of the language's n-grams and at least `least_ratio` of the largest such share in
    any language. For this comparison `prior` n-grams are added to the total of each language. So the few
    texts under a rare or mistaken label, whose words make up large shares of it, neither take n-grams from a large
    language nor keep those that they have in common with it. No language has more than 1 / `least_share` n-grams, and the result has a fixed
    size for each language. An empty table gives filters without languages.
    """
    counts = (documents.where(F.col(text_column).isNotNull() & F.col(lang_column).isNotNull())
              .select(F.col(lang_column).alias("lang"), F.col(text_column).alias("text"))
              .mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).checkpoint())
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    shares = counts.join(totals, "lang").select("lang", "gram", (F.col("n") / F.col("total")).alias("share"),
                                              (F.col("n") / (F.col("total") + prior)).alias("sure"))
    most = shares.groupBy("gram").agg(F.max("sure").alias("most"))
    held = (shares.where(F.col("share") >= least_share).join(most, "gram").where(F.col("sure") >= least_ratio * F.col("most"))
            .groupBy("lang").agg(F.collect_list("gram").alias("grams")).orderBy("lang").collect())
    bits = np.zeros((slots, max(1, -(-len(held) // 8))), np.uint8)
    for i, row in enumerate(held):
        for probe in range(_PROBES):
            bits[_places(np.array(row.grams, np.uint64), probe, slots), i // 8] |= np.uint8(1 << (i % 8))
    return LanguageFilters([row.lang for row in held], bits)


def _grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The n-grams of some consecutive texts, each text between spaces, and where those of each text begin."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    padded = pc.binary_join_element_wise(pa.scalar(" "), pc.fill_null(texts, ""), pa.scalar("  "), "")
    for words in words_of(padded):
        letters = _LETTER[words.data]
        grams = (letters[:-3] << 24) | (letters[1:-2] << 16) | (letters[2:-1] << 8) | letters[3:]
        blank = letters == 0x20
        kept = ~((blank[:-3] & blank[1:-2]) | (blank[1:-2] & blank[2:-1]) | (blank[2:-1] & blank[3:]))
        lengths = pc.binary_length(padded.slice(words.first, len(words))).to_numpy(zero_copy_only=False)
        before = np.concatenate([[0], np.cumsum(kept)])
        bounds = before[np.minimum(np.concatenate([[0], np.cumsum(lengths)]), len(kept))]
        yield grams[kept].astype(np.uint64), bounds


def _places(grams: np.ndarray, probe: int, slots: int) -> np.ndarray:
    return (mixed(grams + np.uint64(probe << 40)) % np.uint64(slots)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tallies: dict[str, Tally] = {}
    for batch in batches:
        langs = batch.column(0)
        for lang in langs.unique().to_pylist():
            tally = tallies.setdefault(lang, Tally())
            for grams, _ in _grams(batch.column(1).filter(pc.equal(langs, lang))):
                tally.add(grams)
    for lang, tally in tallies.items():
        grams, n = tally.total()
        yield pa.record_batch([pa.array([lang] * len(grams), pa.string()), pa.array(grams.astype(np.int64)), pa.array(n)],
                              ["lang", "gram", "n"])
