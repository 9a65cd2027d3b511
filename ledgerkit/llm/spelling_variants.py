"""Words of a corpus grouped with their more frequent spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.sources.tables import ensure_checkpoint_dir

LETTERS = "A-Za-zÀ-ÿ"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_END = "$"


def word_counts(documents: DataFrame, least_length: int = 6, text_column: str = "text") -> DataFrame:
    """How often each `word` occurs in all texts, as `n`.

    Words are the longest runs of letters up to U+00FF with at least `least_length` of them, with A to Z
    in lower case. Null texts have none.
    """
    found = F.regexp_extract_all(text_column, F.lit(f"[{LETTERS}]{{{least_length},}}"), F.lit(0))
    return (documents.select(F.explode(found).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
            .groupBy(F.translate("word", _UPPER, _UPPER.lower()).alias("word")).agg(F.sum("n").alias("n")))


def spelling_variants(counts: DataFrame, least_count: int = 5, times: int = 5) -> DataFrame:
    """Join each word with the most frequent word that differs by one character.

    `counts` has each `word` once, without `$`, and its count `n`; rows with a null in either and words seen under
    `least_count` times are left out. Two words are near if inserting, deleting or replacing one
    character turns one into the other. The `form` of a word is its near word with the largest count,
    the first in code-point order among equals, if that is at least `times` (2 or more) as frequent as
    the word itself. `root` is the last word reached by going from form to form. The result has `word`,
    `form`, `root`, `n`, `n_near` (near words) and `form_n` (count of the form). An empty table gives an empty result.

    The words get an end mark and are rotated in all ways. In the rotation that ends with a character, what
    comes before it is the prefix of all words that have another character there or none at
    all. So near words meet in the sorted rotations under one prefix. At most one word for each letter can
    meet there, whatever the size of the corpus. A word of k letters makes 2 k + 1 entries of k letters.
    """
    if times < 2:
        raise ValueError("a form must be at least twice as frequent as its variants")
    ensure_checkpoint_dir(counts.sparkSession)
    words = counts.where((F.col("n") >= least_count) & F.col("word").isNotNull()).select("word", "n").checkpoint()
    near = _nearest(_rotations(words))
    form = F.when(F.col("best.n") >= times * F.col("n"), F.col("best"))
    judged = (words.join(near, "word", "left")
              .select("word", form["word"].alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                      form["n"].alias("form_n")).checkpoint())
    roots = _last_forms(judged.where("form is not null").select("word", F.col("form").alias("root")))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _rotations(words: DataFrame) -> DataFrame:
    """For each rotation of a word and its end mark, the `prefix` that it shares with near words.

    The prefix is the whole rotation, or all but its last letter. `skipped` is null or that letter, and
    `counts` tells whether a word without the letter counts as near here: of equal letters in a row only the
    first can be left out, so that no pair is counted twice.
    """
    length, at = F.char_length("word"), F.col("at")
    turned = words.select("word", "n", F.explode(F.sequence(F.lit(0), length)).alias("at"))
    before = F.substring(F.col("word"), F.lit(1), at)
    whole = turned.select("word", "n", F.concat(F.substring(F.col("word"), at + 1, length), F.lit(_END), before).alias("prefix"),
                          F.lit(None).cast("string").alias("skipped"), F.lit(False).alias("counts"))
    letter, ahead = F.substring(F.col("word"), at, F.lit(1)), F.substring(F.col("word"), at - 1, F.lit(1))
    cut = turned.where("at > 0").select(
        "word", "n", F.concat(F.substring(F.col("word"), at + 1, length), F.lit(_END), F.substring(F.col("word"), F.lit(1), at - 1)).alias("prefix"),
        letter.alias("skipped"), ((at == 1) | (letter != ahead)).alias("counts"))
    return whole.union(cut)


def _nearest(rotations: DataFrame) -> DataFrame:
    """Number of near words of each word that has any, and in `best` the most frequent of them."""
    group = Window.partitionBy("prefix")
    ranked = group.orderBy(F.desc("n"), "word").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    one = F.struct("word", "n")
    whole = F.col("skipped").isNull()
    met = rotations.select(
        "word", "n", "counts", whole.alias("whole"), F.first(one).over(ranked).alias("top"), F.nth_value(one, 2).over(ranked).alias("next"),
        F.count_if(~whole).over(ranked).alias("cut"), F.count_if(whole).over(ranked).alias("uncut"),
        F.count_if("counts").over(ranked).alias("longer")).where("next is not null")
    best = F.when(F.col("top.word") == F.col("word"), F.col("next")).otherwise(F.col("top"))
    n_near = F.when(F.col("whole"), F.col("longer")).otherwise(F.col("cut") - 1 + F.when(F.col("counts"), F.col("uncut")).otherwise(0))
    return (met.groupBy("word").agg(F.sum(n_near).alias("n_near"), F.min(F.struct((-best["n"]).alias("less"), best["word"].alias("word"))).alias("b"))
            .select("word", "n_near", F.struct(F.col("b.word").alias("word"), (-F.col("b.less")).alias("n")).alias("best")))


def _last_forms(links: DataFrame) -> DataFrame:
    """Follow each link to its end. Each round doubles the steps, and counts grow at every step, so few are needed."""
    while True:
        links = links.checkpoint()
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if not links.join(onward, "root", "left_semi").take(1):
            return links
        links = links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
