from __future__ import annotations

import os
import re

import pytest

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


@pytest.fixture(scope="session")
def documents(spark):
    """Small rows with the odd cases: null, empty, equal and near texts, a repeated row, clashing column names."""
    import random
    pick = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    text = lambda n: " ".join(pick.choice(vocabulary) for _ in range(n))
    base, passage = text(120).split(" "), text(40)
    near = [*base]
    near[60] = "Changed"
    rows = [(0, None, "a"), (1, "", "a"), (2, " \n\t ", None), (3, "one", "b"), (4, "One", "b"), (5, " ".join(base), "a"), (6, " ".join(near), "a"),
            (7, "\n".join(base), "c"), (8, text(50) + " " + passage + " " + text(9), "c"), (9, passage + "\t" + text(30) + " " + passage, "b"),
            (10, text(3000), "a"), (11, "x " * 80, None), (12, text(200), "c"), (12, None, "c"), (13, "ähnlich ünd Größe " * 3, "b"), (14, text(70), "b")]
    rows.append(rows[-1])
    return spark.createDataFrame([(*r, i, "k") for i, r in enumerate(rows)], "doc_id long, text string, source string, n_words int, key string")


@pytest.fixture(scope="session")
def text_folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
