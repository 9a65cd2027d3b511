"""Preparation of a text corpus in five stages, each written as Parquet before the next one reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.llm.benchmark_overlap import without_benchmark
from ledgerkit.llm.languages import UNKNOWN, learn_languages
from ledgerkit.llm.mixture import mix_sources
from ledgerkit.llm.near_copies import keep_one_of_each_group
from ledgerkit.llm.repeated_passages import remove_repeated_passages
from ledgerkit.llm.routing import send_texts_in_small_batches
from ledgerkit.sources.tables import new_work_folder

#: Least share of a text's n-grams that its language must have.
LEAST_LANGUAGE_SCORE = 0.3


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without letters and texts that resemble none of the languages in the table."""
    send_texts_in_small_batches(spark)
    judged = learn_languages(docs).predict(docs)
    return judged.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its runs of five words."""
    return keep_one_of_each_group(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 35 words or more that occur more than once, and drop texts of which nothing is left."""
    cut = remove_repeated_passages(docs)
    return cut.where("n_removed = 0 or n_removed < n_words").select(
        *(F.char_length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else c for c in docs.columns))


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return without_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes words from, with `taken`, the number of words, repeats counted."""
    return mix_sources(docs).where("taken > 0")


STAGES = [
    ("language", known_language),
    ("near copies", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("benchmark", without_benchmark_passages),
    ("mixture", mixed_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in `folder`."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = new_work_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
