"""Periodic runs and spelling variants, against brute force over small rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from text_rows import words

from ledgerkit.llm.periodic_runs import collapse_periodic_runs
from ledgerkit.llm.spelling_variants import spelling_variants, word_counts


def all_runs(own, repeats, least):
    found = {}
    for period in range(1, len(own) // 2 + 1):
        equal = [own[i] == own[i + period] for i in range(len(own) - period)] + [False]
        begin = None
        for i, same in enumerate(equal):
            if same and begin is None:
                begin = i
            if not same and begin is not None:
                if i - begin >= period:
                    found.setdefault((begin, i - begin + period), period)
                begin = None
    return sorted((s, n, p) for (s, n), p in found.items() if n >= max(least, repeats * p))


@pytest.mark.parametrize("repeats", [2, 4])
def test_periodic_runs(spark, documents, repeats):
    pick = random.Random(3)
    rows = [(None, "a b " * 9), (70, "a a a a a"), (71, "a a a a a a"), (72, ("x y z " * 5 + "x q ") * 4), (73, "a  a\ta\n a a a b"), (74, " ".join("p q r".split() * 20000))]
    for i in range(60):
        rows.append((100 + i, " ".join(pick.choice("abc"[: 1 + i % 3]) for _ in range(pick.randrange(60)))))
    texts = documents.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    expected = []
    for doc, text in texts.collect():
        own = words(text)
        runs = all_runs(own, repeats, 6) if len(own) < 5000 else [(0, 60000, 3)] if doc == 74 else all_runs(own, repeats, 6)
        gone = {i for s, n, p in runs for i in range(s + p, s + n)}
        expected.append((doc, " ".join(w for i, w in enumerate(own) if i not in gone), len(own), runs))
    found = [(r.doc_id, r.text, r.n_words, [tuple(x) for x in r.runs]) for r in collapse_periodic_runs(texts, repeats).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert sum(len(r[3]) for r in found) > 20


def test_periodic_runs_keep_other_columns(documents):
    result = collapse_periodic_runs(documents)
    assert result.columns == ["doc_id", "text", "source", "key", "n_words", "runs"]
    assert result.count() == documents.count()
    assert collapse_periodic_runs(documents.limit(0)).count() == 0


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants(spark):
    pick = random.Random(8)
    counts = {"".join(pick.choice("aabé") for _ in range(pick.randrange(6, 9))): pick.choice([4, 5, 5, 25, 30, 125, 700]) for _ in range(300)}
    kept = {w: n for w, n in counts.items() if n >= 5}
    around = {w: [v for v in kept if near(w, v)] for w in kept}
    form = {}
    for w, others in around.items():
        best = min(others, key=lambda v: (-kept[v], v), default=None)
        if best and kept[best] >= 5 * kept[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    table = spark.createDataFrame([*counts.items(), (None, 9), ("unknown", None)], "word string, n long")
    found = sorted(map(tuple, spelling_variants(table).collect()))
    assert found == sorted((w, form.get(w), root(w), n, len(around[w]), kept.get(form.get(w))) for w, n in kept.items())
    assert any(root(w) != form[w] for w in form)
    assert spelling_variants(table.limit(0)).count() == 0


def test_word_counts(spark):
    texts = spark.createDataFrame([("Garden garden, GARDENS", 1), ("Élan élan-garden7garden short", 2), (None, 3), ("", 4), ("Größen×÷größen", 5), ("b" * 70000, 6)], "text string, n int")
    expected = Counter({"garden": 4, "gardens": 1, "größen×÷größen": 1, "b" * 70000: 1})
    assert {r.word: r.n for r in word_counts(texts).collect()} == expected
    assert word_counts(texts, 70001).count() == 0
