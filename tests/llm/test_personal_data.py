"""Personal data in small invented texts. All names, addresses and numbers are made up for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from ledgerkit.llm.personal_data import personal_data, sanitise

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes_luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def expected(text):
    found = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 12 <= len(digits) <= 19 and passes_luhn(digits) or kind == "phone" and 9 <= len(digits) <= 15):
                found.append((m.start(), rank, m.end(), kind))
    return sorted(found)


def test_personal_data_equals_plain_patterns(spark):
    pick = random.Random(2)
    parts = ["a@b.c", "a.b_c@d-e.f.g", "@", ".", "..", "1.2.3.4", "256.1.1.1", "00255.0.0.1", "4111 1111 1111 1111", "4111-1111-1111-1112", " ", "-", "+", "+1 (555) 010",
             "-0199", "7", "49", "x", "é", "😀", "\n", "\t", "_d@e.f", "5555555555554444", ")"]
    texts = [None, "", "a" * 4000, "1" * 4000, "@" * 5000, "a@" + "b." * 20000, "1.2.3." * 9000, "x@y.z " * 3000]
    texts += ["".join(pick.choice(parts) for _ in range(pick.randrange(30))) for _ in range(1500)]
    table = spark.createDataFrame(list(enumerate(texts)), "n int, text string").repartition(8)
    found = table.select("n", personal_data(F.col("text")).alias("d")).select("n", F.transform(
        "d", lambda d: F.struct(d["start"], d["rank"], d["end"], d["kind"])).alias("d")).collect()
    for row in found:
        assert [tuple(d) for d in row.d] == expected(texts[row.n]), texts[row.n][:200]


def test_words_that_disclose_an_address_are_replaced(spark):
    pick = random.Random(4)
    common = [f"{a}{b}{c}" for a in "bdgk" for b in "aeiou" for c in ("lan", "mer", "tos")]
    filler = lambda n: " ".join(pick.choice(common) for _ in range(n))
    rows = [(i, f"{filler(40)} {pick.choice(['wrote', 'from', 'about'])} {filler(20)}") for i in range(150)]
    rows += [(200 + i, f"{filler(20)} Zelmira, {filler(2)} wrote from zelmira.q@example.org about it. {filler(20)}") for i in range(8)]
    rows += [(220, f"{filler(9)} Zelmira {filler(9)}")]
    rows += [(300 + i, "Quorvane {}: ask quorvane@example.org. {}".format(*["same words again"] * 2)) for i in range(6)]
    rows += [(400, None), (401, ""), (402, "Call +1 (555) 010-0199, or 10.0.0.1 now"), (402, "Call +1 (555) 010-0199, or 10.0.0.1 now"), (None, "to a@b.c")]
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, Spans string")
    result = sanitise(table)
    assert result.columns == ["doc_id", "text", "spans"]
    found = result.collect()
    assert len(found) == len(rows)
    texts = {r.doc_id: r.text for r in found}
    before = dict(rows)
    for i in range(8):
        assert "elmira" not in texts[200 + i] and "[EMAIL]" in texts[200 + i]
        kept = before[200 + i].replace("zelmira.q@example.org", "[EMAIL]")
        assert texts[200 + i] in (kept.replace("Zelmira", "[WORD]"), kept.replace("Zelmira", ""))
    assert texts[220] == before[220]
    assert all(texts[300 + i] == before[300 + i].replace("quorvane@example.org", "[EMAIL]") for i in range(6))
    assert texts[400] is None and texts[401] == "" and texts[None] == "to [EMAIL]"
    assert texts[402] == "Call [PHONE], or [IP] now"
    assert all(texts[i] == before[i] for i in range(150))
    assert sanitise(table.limit(0)).count() == 0
