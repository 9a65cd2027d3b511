"""The raw inputs of the ledger, as landed Parquet tables in one folder.

A folder holds one ``<name>.parquet`` per input table:

========================  ==========================================================
``account_holders``       customer snapshots as landed in bronze
``trades``                the source transactions table (the largest input)
``price_ticks``           price quotes as landed in bronze
``quote_responses``       raw responses of the quote endpoint
``customer_files``        raw customer JSON documents with their landing paths
``wallets``               customer wallets, as exported
``blocked_names``         names excluded from the customer ledger
========================  ==========================================================
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = ("account_holders", "trades", "price_ticks", "quote_responses",
                "customer_files", "wallets", "blocked_names")


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Inputs:
    """Lazy access to the input tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUT_TABLES:
            return read_input(self.spark, self.folder, name)
        raise AttributeError(name)
