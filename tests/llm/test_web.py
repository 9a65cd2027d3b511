"""Archives, URL lists and token counts."""

from __future__ import annotations

import hashlib
import os
from datetime import datetime

from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from ledgerkit.llm.token_counts import read_pieces, token_count
from ledgerkit.llm.url_lists import listed_captures
from ledgerkit.llm.web_archive import read_records, transactions, write_captures


def test_archive_round_trip(spark, tmp_path):
    long = "<p>\r\n\r\nWARC/1.1\r\n" + "ä" * 100
    rows = [(5, "http://a.b/c?d#e", long), (3, None, long), (9, "x\r\ny", None), (1, "http://a", "short"), (2, "http://a", "short"), (2, "http://a", "short")]
    write_captures(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{tmp_path}/out")
    found = {r.metadata.fields["capture-id"]: r for r in transactions(read_records(spark, f"{tmp_path}/out")).collect()}
    assert set(found) == {"1", "2", "3", "5", "9"}
    for key, _, html in rows:
        r, body = found[str(key)], (html or "").encode()
        assert (r.response.payload_digest, r.response.payload_bytes) == (hashlib.sha256(body).hexdigest(), len(body))
        assert r.response.type == ("revisit" if key == 5 else "response") and r.request.type == "request"
        assert key == 5 or bytes(r.response.payload) == body
    assert found["5"].response.refers_to == found["3"].response.record_id
    write_captures(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/none")
    assert read_records(spark, f"{tmp_path}/none").count() == 0


def test_lists_count_as_they_stood(spark):
    day = lambda d: datetime(2026, 1, d)
    changes = spark.createDataFrame([("Example.com", day(3), True), ("example.com", day(6), False), ("a.example.com/bad", day(1), True), (None, day(1), True)],
                                    "entry string, changed_at timestamp, listed boolean")
    rows = [(1, "http://www.example.com/", day(2)), (2, "https://x.example.com:8/?q", day(3)), (3, "http://example.com", day(6)), (4, "http://a.example.com/bad/x", day(4)),
            (5, "http://a.example.com/badly", day(9)), (6, None, day(4)), (7, "http://notexample.com", day(4)), (8, "http://example.com", None), (2, "https://x.example.com:8/?q", day(3))]
    found = listed_captures(spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp"), changes).collect()
    assert sorted((r.page_id, r.entry) for r in found if r.listed) == [(2, "example.com"), (2, "example.com"), (4, "a.example.com/bad")]
    assert len(found) == 9


def counted(spark, pieces, texts):
    return [r[0] for r in spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1).select(token_count("text", pieces)).collect()]


def tokenized(pieces, texts):
    exact = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces.items()], unk_id=0, byte_fallback="<0x00>" in pieces))
    exact.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always", split=True)
    return [len(exact.encode(t or "", add_special_tokens=False).tokens) for t in texts]


def test_token_counts_with_ties_and_unknown_characters(spark):
    pieces = {"a": -1.0, "b": -1.0, "ab": -2.0, "▁": -1.0, "ba": -2.0, "aba": -3.0, "▁a": -2.0}
    texts = ["abab ba", "aabba", "xxa", "a x\n\nb", "  a b  ", "▁a", " ", "", None, "bxxab" * 999]
    assert counted(spark, pieces, texts) == tokenized(pieces, texts)


def test_token_counts_with_a_public_vocabulary(spark, small_dir):
    pieces = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), by_rank=True)
    texts = [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").select(F.col("text")).collect()]
    assert counted(spark, pieces, texts) == tokenized(pieces, texts)


def test_characters_without_a_piece_count_their_bytes(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces = read_pieces(file, by_rank=True)
    texts = ["one\n\ntwo", "\n\n", "🦩🧿", "a 🦩b\tc", "ᚠᛇᚻ ᛒᛦᚦ", "ꦲꦏ꧀ꦱꦫ", "x\u0301\u0489"]
    assert counted(spark, pieces, texts) == tokenized(pieces, texts)
    assert counted(spark, pieces, ["a", "a\n\n", "a🦩🧿"]) == [1, 3, 9]
