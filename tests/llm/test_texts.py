"""Operators on texts, against brute force over a few rows."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
from text_rows import words
from pyspark.sql import functions as F

from ledgerkit.llm import components, hidden_markov
from ledgerkit.llm.benchmark_overlap import benchmark_overlaps, without_benchmark
from ledgerkit.llm.hidden_markov import score_texts
from ledgerkit.llm.languages import learn_languages
from ledgerkit.llm.mixture import mix_sources
from ledgerkit.llm.near_copies import _similar_pairs, keep_one_of_each_group, near_copy_groups
from ledgerkit.llm.quality_votes import quality_posterior
from ledgerkit.llm.repeated_passages import remove_repeated_passages
from ledgerkit.llm.routing import join_by_frequency, mark_members


def lower(text):
    return [w.translate({i: i + 32 for i in range(65, 91)}) for w in words(text)]


def test_repeated_passages(documents):
    rows = [(r.doc_id, r.text) for r in documents.collect()]
    starts = Counter(tuple(words(t)[i : i + 35]) for _, t in rows for i in range(len(words(t)) - 34))
    expected = []
    for key, text in rows:
        own = words(text)
        gone = {j for i in range(len(own) - 34) if starts[tuple(own[i : i + 35])] > 1 for j in range(i, i + 35)}
        expected.append((key, len(own), len(gone), [w for i, w in enumerate(own) if i not in gone]))
    cut = remove_repeated_passages(documents)
    assert cut.columns == ["doc_id", "text", "source", "key", "n_words", "n_removed"]
    found = [(r.doc_id, r.n_words, r.n_removed, words(r.text)) for r in cut.collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert sum(r[2] for r in found) > 300
    assert remove_repeated_passages(documents.limit(0)).count() == 0


def test_near_copy_groups(documents):
    rows = [(r.doc_id, lower(r.text)) for r in documents.collect()]
    sets = [({tuple(w[i : i + 4]) for i in range(len(w) - 3)} or ({tuple(w)} if w else set())) for _, w in rows]
    group = [{i} for i in range(len(rows))]
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                group[i] |= group[j]
                for k in group[i]:
                    group[k] = group[i]
    expected = sorted((rows[i][0], len(sets[i]), min(rows[k][0] for k in group[i])) for i in range(len(rows)))
    assert sorted(map(tuple, near_copy_groups(documents, 4, 85).collect())) == expected
    kept = keep_one_of_each_group(documents, 4, 85)
    assert kept.columns == documents.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([0, 1, 2, 3, 5, 8, 9, 10, 11, 12, 12, 13, 14])
    assert near_copy_groups(documents.limit(0)).count() == 0


def test_different_texts_under_one_id_are_judged_each_for_itself(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(60))
    rows = [(1, text("a")), (2, text("a")), (2, text("b")), (2, text("c")), (3, text("d")), (3, text("d") + " end"), (4, text("e")), (4, text("e")), (2, None)]
    kept = keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, (r.text or "-")[0]) for r in kept) == [(1, "a"), (2, "-"), (2, "b"), (2, "c"), (3, "d"), (4, "e")]


def test_components_by_passes_equal_those_of_one_task(spark, monkeypatch):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (80, 85), (7, 7), (100, 7)], "a long, b long")
    one = {tuple(r) for r in components.connected(links).collect()}
    monkeypatch.setattr(components, "ONE_TASK_LINKS", 0)
    assert {tuple(r) for r in components.connected(links).collect()} == one
    assert {r for _, r in one} == {0, 80}


def test_benchmark_overlaps(spark):
    item = [f"b{i}" for i in range(30)]
    changed = [w if i % 6 else "other" for i, w in enumerate(item)]
    half = [w if i % 2 else "other" for i, w in enumerate(item)]
    docs = spark.createDataFrame([(1, "x " * 9 + " ".join(item).upper()), (2, " ".join(changed)), (3, " ".join(half)), (4, None), (5, " ".join(item[:14])),
                                  (6, "tail " + " ".join(item[10:26])), (7, "")], "doc_id long, text string")
    items = spark.createDataFrame([(9, " ".join(item)), (8, None), (7, "a b")], "item_id long, text string")
    found = {r.doc_id: (r.item_id, r.first_word, r.n_words) for r in benchmark_overlaps(docs, items).collect()}
    assert set(found) == {1, 2, 6}
    assert found[1] == (9, 9, 30)
    assert {r.doc_id for r in without_benchmark(docs, items).collect()} == {3, 4, 5, 7}
    assert benchmark_overlaps(docs, items.limit(0)).count() == 0


def test_short_benchmark_items_are_found_whatever_words_changed(spark):
    rows, items = [], []
    for n in range(1, 17):
        item = [f"i{n}w{k}" for k in range(n)]
        items.append((n, " ".join(item)))
        for gone in (c for size in range(5) for c in combinations(range(n), size)):
            if 5 * (n - len(gone)) >= 4 * n or len(gone) == n // 5 + 1:
                rows.append((n, 5 * (n - len(gone)) >= 4 * n, "x y " + " ".join("z" if k in gone else w for k, w in enumerate(item)) + " v"))
    docs = spark.createDataFrame([(i, r[2]) for i, r in enumerate(rows)], "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_overlaps(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    # From 16 words on, 15 in a row count, so more changes can be allowed than a fifth of all words.
    short = [(i, n, close) for i, (n, close, _) in enumerate(rows) if n < 16]
    assert {(i, n) for i, n, close in short if close} == {(i, n) for i, n in found if n < 16}
    assert len(short) > 1500


def test_quality_figures_and_votes(documents):
    judged = quality_posterior(documents)
    for r in judged.join(documents.select("doc_id", "text"), "doc_id").where("doc_id not in (12, 14)").collect():
        own, text = words(r.text), r.text or ""
        runs = Counter(tuple(own[i : i + 5]) for i in range(len(own) - 4))
        again = {j for i in range(len(own) - 4) if runs[tuple(own[i : i + 5])] > 1 for j in range(i, i + 5)}
        lines = [x for x in text.split("\n") if words(x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(own), sum(map(len, own)), len(lines) - len(set(lines)), len(again))
        assert 0 < r.quality < 1
    assert judged.count() == documents.count()
    assert quality_posterior(documents.limit(0)).count() == 0


def test_mixture_takes_what_the_weights_say(documents):
    mixed = mix_sources(documents).collect()
    size, taken, target = Counter(), Counter(), {}
    for r in mixed:
        size[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.size == len(words(r.text)) and 0 <= r.taken <= 3 * r.size
    assert len(mixed) == documents.count() and math.isclose(sum(target.values()), sum(size.values()))
    # Sources a, b, c and null weigh 1, 2, 3 and 1; b, c and null are full at three times their size.
    assert target["b"] == 3 * size["b"] and target["c"] == 3 * size["c"] and target[None] == 3 * size[None]
    assert all(abs(taken[s] - target[s]) <= 2 for s in target)
    assert mix_sources(documents.limit(0)).count() == 0


def test_languages(spark):
    texts = {"en": "the house and the garden with them", "de": "das haus und der garten mit ihnen"}
    rows = [(lang, text) for lang, text in texts.items() for _ in range(5)] + [(None, "zz"), ("en", None)]
    filters = learn_languages(spark.createDataFrame(rows, "lang string, text string"))
    asked = spark.createDataFrame([("The garden", 1), ("der Garten und", 1), (None, 1), ("12 !", 1), ("", 1)], "text string, score int")
    found = [(r.lang_pred, r.score) for r in filters.predict(asked).collect()]
    assert [lang for lang, _ in found] == ["en", "de", "und", "und", "und"] and all(0 <= s <= 1 for _, s in found)
    assert learn_languages(spark.createDataFrame([], "lang string, text string")).predict(asked).where("lang_pred = 'und'").count() == 5


def test_languages_withstand_wrong_labels(spark, text_folder):
    documents = spark.read.parquet(f"{text_folder}/documents.parquet").select("doc_id", "text", "lang").where("lang is not null")
    wrong = [r.doc_id for r in documents.where("lang = 'en' and length(text) > 200").orderBy("doc_id").limit(20).collect()]
    labelled = documents.withColumn("lang", F.when(F.col("doc_id").isin(wrong), F.concat(F.lit("q"), F.col("doc_id").cast("string"))).otherwise(F.col("lang")))
    judged = learn_languages(labelled).predict(documents.where(~F.col("doc_id").isin(wrong)))
    right = judged.where("lang_pred <> 'und'").groupBy("lang").agg(F.avg(F.expr("cast(lang = lang_pred as int)")).alias("right")).collect()
    assert len(right) > 1 and all(r.right >= 0.95 for r in right), right


def test_most_frequent_words_are_found_from_a_histogram(spark, monkeypatch):
    table = spark.createDataFrame([(i, n) for i, n in enumerate([1] * 50 + [2] * 20 + [3] * 5 + [90, 10**12, 10**12])], "word long, n long")
    for most, held in ((100, 78), (78, 78), (77, 28), (10, 8), (7, 3), (1, 0)):
        monkeypatch.setattr(hidden_markov, "HEAD_WORDS", most)
        assert hidden_markov._most_frequent(table).count() == held


def test_hidden_markov_scores_are_probabilities(spark, documents):
    train = documents.where("doc_id <> 8")
    tokens = [[*lower(r.text), None] for r in train.collect()]
    counts = Counter(t for text in tokens for t in text)
    total = sum(counts.values()) + len(counts) + 1
    texts = defaultdict(list)
    for r in documents.collect():
        texts[r.doc_id].append([*lower(r.text), None])
    for r in score_texts(documents, train, states=2, passes=1).collect():
        assert any(r.n_tokens == len(t) and r.n_known == sum(w in counts for w in t)
                   and math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / total) for w in t)) for t in texts[r.doc_id])
    # With one state, all texts of one word, seen or not, and the empty text have a probability of at most one together.
    known = spark.createDataFrame([(i, w) for i, w in enumerate(w for w in counts if w)] + [(-1, "")], "doc_id long, text string")
    assert known.join(score_texts(known, train, states=1, passes=1), "doc_id").agg(F.sum(F.pow(F.lit(10.0), "score"))).first()[0] <= 1
    assert score_texts(documents.limit(0), train.limit(0)).count() == 0


def test_hidden_markov_model_does_not_depend_on_the_order_of_the_texts(spark):
    texts = [" ".join(f"{'ab'[i < 2200]}{i * j % 37}" for j in range(1, 9)) for i in range(4400)]
    rows = [(i, text) for i, text in enumerate(texts)]
    one, other = (score_texts(spark.createDataFrame(rows[::600], "doc_id long, text string"), spark.createDataFrame(order, "doc_id long, text string"), states=2)
                  for order in (rows, rows[::-1]))
    pairs = one.select("doc_id", "score").join(other.select("doc_id", F.col("score").alias("again")), "doc_id").collect()
    assert len(pairs) == 8 and all(math.isclose(r.score, r.again, rel_tol=1e-4) for r in pairs), pairs


def test_membership_marks_miss_no_key(spark):
    rows = spark.range(2000).select(F.xxhash64("id").alias("key"), "id")
    keys = rows.where("id % 50 = 0").select("key")
    marked = mark_members(rows, keys)
    assert marked.count() == 2000
    assert {r.id for r in marked.where("worth").collect()} >= set(range(0, 2000, 50))
    assert marked.where("worth").count() < 50
    assert mark_members(rows, keys.limit(0)).where("worth").count() == 0


def test_links_inside_a_family_match_brute_force():
    rng = np.random.default_rng(3)
    base = [rng.choice(200, 40, replace=False) for _ in range(3)]
    sets = []
    for i in range(60):
        own = base[i % 3].copy()
        own[: i % 9] = rng.integers(200, 10**6, i % 9)
        sets.append(np.unique(own).astype(np.uint64))
    sets.sort(key=len)

    def groups(pairs):
        group = list(range(len(sets)))
        for i, j in pairs:
            group = [group[i] if g == group[j] else g for g in group]
        return {frozenset(k for k, g in enumerate(group) if g == h) for h in group}

    def similar(i, j):
        both = len(np.intersect1d(sets[i], sets[j]))
        return 100 * both >= 80 * (len(sets[i]) + len(sets[j]) - both)

    for part in (np.zeros(60, int), np.arange(60) % 2):
        pairs = [(i, j) for i in range(60) for j in range(i + 1, 60) if similar(i, j) and (not part.any() or part[i] != part[j])]
        assert groups(_similar_pairs(sets, part, 80)) == groups(pairs)


def test_joining_frequent_values_loses_and_repeats_nothing(spark):
    rows = spark.range(6000).select(F.col("id").alias("by"), F.when(F.col("id") < 3000, -1).otherwise(F.col("id") % 2500).alias("v"))
    groups = rows.groupBy("v").agg(F.count("*").alias("n"), F.min("by").alias("least")).where("n > 1")
    joined = join_by_frequency(rows, groups, "v", "by")
    assert joined.columns == ["v", "by", "least"]
    assert not joined.exceptAll(rows.join(groups, "v").select("v", "by", "least")).count() and joined.count() == 4000
    assert join_by_frequency(rows, groups.where("n < 0"), "v", "by").count() == 0
