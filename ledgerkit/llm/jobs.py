"""Ready-made jobs over a folder of input tables; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.llm.benchmark_overlap import benchmark_overlaps
from ledgerkit.llm.hidden_markov import score_texts
from ledgerkit.llm.languages import learn_languages
from ledgerkit.llm.mixture import mix_sources
from ledgerkit.llm.near_copies import near_copy_groups
from ledgerkit.llm.periodic_runs import collapse_periodic_runs
from ledgerkit.llm.personal_data import PATTERNS, sanitise
from ledgerkit.llm.quality_votes import quality_posterior
from ledgerkit.llm.repeated_passages import remove_repeated_passages
from ledgerkit.llm.routing import send_texts_in_small_batches
from ledgerkit.llm.token_counts import read_pieces, token_count
from ledgerkit.llm.web_archive import read_records, transactions, write_captures
from ledgerkit.sources.tables import new_work_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    send_texts_in_small_batches(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its words, those in repeated passages, and a digest of the words that stay."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[ \\t-\\r]+", " "))
    return remove_repeated_passages(documents).select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.col("n_removed").cast("long").alias("n_removed"),
        F.sha2(kept, 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their 4-word runs."""
    return near_copy_groups(_table(spark, folder, "documents").select("doc_id", "text"), shingle=4, percent=85)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of benchmark items found in documents."""
    return benchmark_overlaps(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learnt from four fifths of them."""
    documents = _table(spark, folder, "documents").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"))
    filters = learn_languages(documents.where("not held_out"))
    return filters.predict(documents.select("doc_id", "held_out", "text")).select("doc_id", "held_out", "lang_pred", "score")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from each document."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", "source")
    return mix_sources(documents).select("doc_id", "size", "source_size", "target", "taken")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Figures and quality verdict of every document.

    A text fails at once if it has under ten words or if over a fifth of its words lie in repeated runs.
    """
    judged = quality_posterior(_table(spark, folder, "documents").select("doc_id", "text"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
                         (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality")


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model learnt from six sevenths of them."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = score_texts(documents, documents.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def token_totals(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Unigram token count of every document. The pieces come from a SentencePiece file, by default
    `piece_bpe_32k.model` in the folder that the environment variable TOKENIZER_DIR names."""
    pieces = read_pieces(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), by_rank=True)
    return _table(spark, folder, "documents").select("doc_id", token_count("text", pieces).alias("n_tokens"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files in the shared folder, read them back, and describe each capture."""
    archive = new_work_folder(spark, "archive")
    write_captures(_table(spark, folder, "pages"), archive)
    captures = transactions(read_records(spark, archive, payloads=False))
    return captures.select(
        F.col("metadata.fields")["capture-id"].cast("long").alias("page_id"), "response.payload_bytes", "response.payload_digest",
        F.col("response.type").alias("record_type"), F.expr("try_cast(metadata.fields['first-capture-id'] as bigint)").alias("refers_to"))


def run_digests(documents: DataFrame) -> DataFrame:
    """Periodic runs of each text: their number, the longest one, and digests of all runs and of the words left without them."""
    found = collapse_periodic_runs(documents)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return (found.select("doc_id", "text", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"), lines.alias("lines"))
            .select("doc_id", "n_runs", (-F.col("longest.before")).alias("start"), "longest.length", (-F.col("longest.shorter")).alias("period"),
                    F.expr("1000 * longest.length div -longest.shorter").alias("exponent_milli"),
                    F.sha2("lines", 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256")))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of each document by kind, and all places that are replaced when it is sanitised."""
    found = sanitise(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["rank"] < len(PATTERNS))
    return found.select("doc_id", *(_spans_of_kind(kind).alias(f"n_{kind}") for kind in PATTERNS),
                        F.sha2(_joined_spans(base), 256).alias("base_sha256"), _joined_spans("spans").alias("spans"))


def _spans_of_kind(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def _joined_spans(spans: Column | str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
