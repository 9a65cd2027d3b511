"""Text quality by rules that vote, weighed by how accurate they prove to be. DataFrame functions only."""

from __future__ import annotations

import math
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.sources.tables import ensure_checkpoint_dir

SPACE = "[ \\t-\\r]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
#: Rule name, figure, and the limits up to which it votes good and from which it votes bad. With the
#: limits the other way round, high figures are good. Between the limits the rule abstains.
RULES = (
    ("length", "n_words", 50, 9),
    ("symbols", "symbol_share", 0.005, 0.05),
    ("lines", "line_share", 0.05, 0.25),
    ("repeats", "repeat_share", 0.05, 0.2),
    ("word_length", "word_length", 5.6, 7.0),
)
ROUNDS = 20
#: Where estimation starts: the share of good texts, and how often rules are right on good and on bad texts.
START = (0.8, 0.98, 0.5)
PRIOR = 10


def quality_posterior(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """`documents` without the text, with figures of it, the votes of the rules, and `quality`, the probability that it is good.

    The figures are `n_words`, `word_chars` (characters in words), `n_symbols` (any of `#*$%&|<>`),
    `n_dup_lines` (lines with a word that repeat an earlier line) and `n_repeat_words` (words in runs of
    five that occur twice or more in the text). A null text counts as empty. Input columns with the
    names of the added columns are replaced. Repeated rows are judged alike. An empty table gives an empty result.

    Each rule votes that a text is good (1) or bad (-1), or abstains (0). Whether a text is good is
    unknown. Expectation-maximisation finds the share of good texts and each rule's accuracy, on good and
    on bad texts, under which the votes on all documents are most likely. Votes fall into few patterns, so each of
    its rounds reads one row per pattern. The texts are read once.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    added = {"n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "votes", "quality"}
    names = [c for c in documents.columns if c.lower() not in added and c != text_column]
    judged = documents.select(F.struct(*names).alias("row"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    judged = _votes(_figures(judged)).checkpoint()
    patterns = judged.groupBy("votes").agg(F.count("*").alias("n")).checkpoint()
    good, accuracy = _accuracies(patterns)
    return judged.select(*(F.col("row")[c].alias(c) for c in names), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "votes", _posterior(good, accuracy).alias("quality"))


def _figures(texts: DataFrame) -> DataFrame:
    """`row` and the figures of `text`. Each step feeds the next one, so that nothing is computed twice."""
    runs = F.expr(f"transform(sequence(0, size(words) - {WINDOW}), i -> xxhash64({', '.join(f'words[i + {k}]' for k in range(WINDOW))}))")
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike("[^ \\t-\\r]"))
    bare = F.regexp_replace("text", SPACE, " ")
    step = texts.select("row", "text", F.trim(bare).alias("bare"), lines.alias("lines"))
    step = step.select("row", "lines", F.when(F.col("bare") == "", F.array().cast("array<string>")).otherwise(F.split("bare", " ")).alias("words"),
                       F.length(F.replace("bare", F.lit(" "), F.lit(""))).alias("word_chars"),
                       (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).alias("n_symbols"))
    step = step.select("row", "word_chars", "n_symbols", F.size("words").alias("n_words"), F.size("lines").alias("n_lines"),
                       (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
                       F.when(F.size("words") >= WINDOW, runs).otherwise(F.array().cast("array<bigint>")).alias("runs"))
    step = step.withColumn("placed", F.when(F.size(F.array_distinct("runs")) < F.size("runs"), F.sort_array(
        F.transform("runs", lambda x, i: F.struct(x.alias("run"), i.alias("at"))))))
    twice = F.expr("""sort_array(transform(filter(transform(placed, (x, i) -> struct(x.at as at,
        x.run = get(placed, i - 1).run as before, x.run = get(placed, i + 1).run as after)), x -> x.before or x.after), x -> x.at))""")
    step = step.withColumn("twice", twice)
    covered = F.expr(f"aggregate(twice, struct(0 as n, {-WINDOW} as last), (a, x) -> struct(a.n + least({WINDOW}, x - a.last) as n, x as last), a -> a.n)")
    return step.select("row", *(F.col(c).cast("long").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines")),
                       F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def _votes(texts: DataFrame) -> DataFrame:
    def per(a: str, b: str) -> Column:
        return F.col(a) / F.greatest(F.col(b), F.lit(1))

    figures = {"n_words": F.col("n_words"), "symbol_share": per("n_symbols", "word_chars"), "line_share": per("n_dup_lines", "n_lines"),
               "repeat_share": per("n_repeat_words", "n_words"), "word_length": per("word_chars", "n_words")}
    votes = []
    for _, figure, good, bad in RULES:
        value = figures[figure]
        up = good > bad
        votes.append(F.when(value >= good if up else value <= good, 1).when(value <= bad if up else value >= bad, -1).otherwise(0))
    return texts.withColumn("votes", F.array(*votes))


def _posterior(good: float, right: list[tuple[float, float]]) -> Column:
    """Probability that a text is good. `right` has how often each rule is right on good and on bad texts."""
    score = [F.lit(math.log(good / (1 - good)))]
    for i, (on_good, on_bad) in enumerate(right):
        vote = F.get("votes", F.lit(i))
        score.append(F.when(vote > 0, math.log(on_good / (1 - on_bad))).when(vote < 0, math.log((1 - on_good) / on_bad)).otherwise(0.0))
    return 1 / (1 + F.exp(-reduce(add, score)))


def _accuracies(patterns: DataFrame) -> tuple[float, list[tuple[float, float]]]:
    good, right = START[0], [START[1:]] * len(RULES)
    for _ in range(ROUNDS):
        judged = patterns.withColumn("p", _posterior(good, right))
        sums = [F.sum("n"), F.sum(F.col("n") * F.col("p"))]
        for i in range(len(RULES)):
            for vote in (1, -1):
                voted = F.when(F.get("votes", F.lit(i)) == vote, F.col("n")).otherwise(0)
                sums += [F.sum(voted * F.col("p")), F.sum(voted * (1 - F.col("p")))]
        total, held, *votes = [x or 0.0 for x in judged.agg(*(s.alias(f"c{i}") for i, s in enumerate(sums))).first()]
        if not total:
            break
        before = good, right
        # Counts start from a few votes in the starting proportions, so that no share is 0 or 1.
        good = (held + PRIOR * START[0]) / (total + PRIOR)
        right = [((up + PRIOR * START[1]) / (up + down + PRIOR), (bad_down + PRIOR * START[2]) / (bad_up + bad_down + PRIOR))
                 for up, bad_up, down, bad_down in zip(*(votes[i::4] for i in range(4)))]
        if max(abs(a - b) for a, b in zip([good, *sum(right, ())], [before[0], *sum(before[1], ())])) < 1e-4:
            break
    return good, right
