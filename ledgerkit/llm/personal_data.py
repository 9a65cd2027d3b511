"""Personal data in texts, and the words around it that give it away."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.sources.tables import ensure_checkpoint_dir

_SPACE = "\\x20\\x09-\\x0D"
_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
#: Kinds of personal data in order of rank. The possessive quantifiers and the conditions on the character before
#: a match change no match. They keep the time in proportion to the length of a text without matches.
PATTERNS = {
    "email": "(?:\\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\\.[A-Za-z0-9-]++)++",
    "ip": "(?:\\G|(?<![0-9]))[0-9]++\\.[0-9]++\\.[0-9]++\\.[0-9]++",
    "card": "(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,}+",
    "phone": "\\+[0-9][ ().0-9-]+[0-9]",
}
_TERM = f"(?<=[{_SPACE}])\\p{{L}}{{3,}}+(?=[.,;:!?)]*+(?:[{_SPACE}]|$))"
_REACH = 100
_SPAN = "struct<start: int, rank: int, end: int, kind: string>"


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(f"^{_PART}(?:\\.{_PART}){{3}}$")
    if kind == "card":
        return F.char_length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.char_length(digits).between(9, 15)
    return F.lit(True)


def _matches(text: Column, pattern: str) -> Column:
    """All matches with their place in characters, and up to `_REACH` characters before and after each."""
    kind = "array<struct<start: int, end: int, value: string, before: string, after: string>>"
    pieces, values = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(pieces.alias("before"), values.alias("value"), F.slice(pieces, 2, 1 << 30).alias("after"))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("found"))

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.char_length(part["before"])
        end = start + F.char_length(part["value"])
        one = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"),
                       F.right(part["before"], F.lit(_REACH)).alias("before"), F.left(part["after"], F.lit(_REACH)).alias("after"))
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(one)).alias("found"))

    found = F.aggregate(F.filter(parts, lambda p: p["value"].isNotNull()), empty, add, lambda done: done["found"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(kind))


def personal_data(text: Column) -> Column:
    """E-mail addresses, IP addresses, card numbers and phone numbers in a text, by start and kind.

    Each has `start`, `end`, `kind`, `value` and the text around it. Null texts have none.
    """
    text = F.coalesce(text, F.lit(""))
    return F.sort_array(F.concat(*(_of_kind(text, rank, kind) for rank, kind in enumerate(PATTERNS))))


def _of_kind(text: Column, rank: int, kind: str) -> Column:
    valid = F.filter(_matches(text, PATTERNS[kind]), lambda m: _valid(kind, m["value"]))
    return F.transform(valid, lambda m: F.struct(
        m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind"),
        m["value"].alias("value"), m["before"].alias("before"), m["after"].alias("after")))


def sanitise(documents: DataFrame, generalise_at: float = 0.8, remove_at: float = 0.95, least_uses: int = 3,
             id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Replace personal data in texts, and the words near it that disclose it.

    Addresses and numbers become labels such as `[EMAIL]`. A word within 100 characters of one
    discloses it by the share of its information that the word carries: the pointwise mutual information
    of word and value over the whole table, divided by the information of the value. 0 is no relation, and 1 means that the
    word is used nowhere else. From `generalise_at` on the word becomes `[WORD]`, and from `remove_at` on it goes. It takes
    `least_uses` uses of the word near the value, and at most half of them may be in one setting, so
    that copies of a text disclose nothing. Words are three or more letters between white space or punctuation.

    The result has the rows and columns of `documents`, then `spans` with `start`, `rank`, `end` and `kind` of all that
    was replaced, in characters and by start; an input column of this name is replaced. The kind is `email`, `ip`,
    `card`, `phone`, `general` or `removed`. A null text has no spans and stays null, repeated rows
    are treated alike, and an empty table gives an empty result. In one text, time grows with its length times its spans.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    names = [c for c in documents.columns if c.lower() != "spans"]
    found = documents.select(F.struct(*names).alias("row"), F.struct(
        F.xxhash64(id_column, text_column).alias("a"), F.xxhash64(F.lit(1), id_column, text_column).alias("b")).alias("key"),
        personal_data(F.col(text_column)).alias("data"))
    clean = found.where(F.size("data") == 0).select("row", F.array().cast(f"array<{_SPAN}>").alias("spans"))
    private = found.where(F.size("data") > 0).checkpoint()
    near = _words_near(private.select("key", "data").dropDuplicates(["key"]))
    telling = _disclosing(near, documents.select(F.col(text_column).alias("text")), least_uses).where(F.col("disclosed") >= generalise_at)
    removed = F.max("disclosed") >= remove_at
    words = (near.join(telling, ["value", "word"]).groupBy("key", "start", "end").agg(removed.alias("removed"))
             .groupBy("key").agg(F.collect_list(F.struct(
                 F.col("start"), F.when(F.col("removed"), 5).otherwise(4).alias("rank"), F.col("end"),
                 F.when(F.col("removed"), "removed").otherwise("general").alias("kind")).cast(_SPAN)).alias("words")))
    data = F.transform("data", lambda d: F.struct(d["start"], d["rank"], d["end"], d["kind"]).cast(_SPAN))
    marked = private.join(words, "key", "left").select("row", F.sort_array(
        F.concat(data, F.coalesce("words", F.array().cast(f"array<{_SPAN}>")))).alias("spans"))
    changed = marked.select(*(_replaced(F.col("row")[c], F.col("spans")).alias(c) if c == text_column else F.col("row")[c].alias(c)
                              for c in names), "spans")
    return clean.select(*(F.col("row")[c].alias(c) for c in names), "spans").union(changed)


def _words_near(private: DataFrame) -> DataFrame:
    """The words around each value: where they are, and in `setting` a hash of three of the other words there.

    These are the ones with the least hashes, so most copies of a text agree on them.
    """
    one = private.select("key", F.explode("data").alias("d")).select(
        "key", F.concat("d.kind", F.lit(":"), F.lower("d.value")).alias("value"), "d.start", "d.end",
        F.right(F.concat(F.lit(" "), "d.before"), F.lit(_REACH)).alias("before"),
        F.regexp_replace(F.left(F.concat("d.after", F.lit(" ")), F.lit(_REACH)), f"[^{_SPACE}]*$", "").alias("after"))

    def moved(words: Column, by: Column) -> Column:
        return F.transform(words, lambda w: F.struct(
            F.lower(w["value"]).alias("word"), (w["start"] + by).alias("start"), (w["end"] + by).alias("end")))

    around = F.concat(moved(_matches(F.col("before"), _TERM), F.col("start") - F.char_length("before")),
                      moved(_matches(F.col("after"), _TERM), F.col("end")))
    words = one.select("key", "value", around.alias("around"))
    hashes = F.array_sort(F.array_distinct(F.transform("around", lambda w: F.xxhash64(w["word"]))))
    each = words.select("key", "value", F.slice(hashes, 1, 4).alias("least"), F.explode("around").alias("w"))
    others = F.slice(F.array_remove("least", F.xxhash64("w.word")), 1, 3)
    return each.select("key", "value", "w.word", "w.start", "w.end", F.xxhash64(others).alias("setting")).checkpoint()


def _disclosing(near: DataFrame, texts: DataFrame, least_uses: int) -> DataFrame:
    """How much of the information of each `value` each `word` discloses, for words used near it in several settings."""
    together = (near.groupBy("value", "word", "setting").agg(F.count("*").alias("n")).groupBy("value", "word")
                .agg(F.sum("n").alias("both"), F.max("n").alias("most")))
    together = together.where((F.col("both") >= least_uses) & (2 * F.col("most") <= F.col("both")))
    around = near.groupBy("value").agg(F.count("*").alias("around"))
    words = F.regexp_extract_all(F.concat(F.lit(" "), "text"), F.lit(_TERM), F.lit(0))
    uses = (texts.select(F.explode(words).alias("word")).groupBy("word")
            .agg(F.count("*").alias("n")).groupBy(F.lower("word").alias("word")).agg(F.sum("n").alias("uses"))).checkpoint()
    total = F.lit(uses.agg(F.sum("uses")).first()[0])
    share = 1 - F.log2(F.greatest(F.col("uses") / F.col("both"), F.lit(1.0))) / F.log2(total / F.col("around"))
    return (together.join(around, "value").join(uses, "word").where(total > F.col("around"))
            .select("value", "word", share.alias("disclosed")))


def _replaced(text: Column, spans: Column) -> Column:
    """The text with a label or nothing in place of each span. Spans that overlap get the label of the first."""
    start = F.struct(F.lit("").alias("done"), text.alias("rest"), F.lit(0).alias("at"))

    def put(state: Column, span: Column) -> Column:
        label = F.when(span["kind"] == "removed", "").when(span["kind"] == "general", "[WORD]").otherwise(
            F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))
        apart = span["start"] >= state["at"]
        to = F.greatest(span["end"], state["at"])
        return F.struct(
            F.when(apart, F.concat(state["done"], F.left(state["rest"], span["start"] - state["at"]), label)).otherwise(state["done"]).alias("done"),
            F.substring(state["rest"], to - state["at"] + 1, F.lit(2**31 - 1)).alias("rest"), to.alias("at"))

    return F.aggregate(spans, start, put, lambda state: F.concat(state["done"], state["rest"]))
