"""Catalog tables of the bronze, silver and gold layers, and the ways they are written.

Tables are plain Parquet tables in the session catalog.  Parquet has no
row-level ``MERGE``, so a refresh that rewrites a table computes its next state,
writes that state into a new folder and then repoints the table at it with
``ALTER TABLE ... SET LOCATION`` (:func:`commit_new_state`).  The repointing is
one catalog update: a job stopped at any moment leaves the table in either its
old or its new state, never half written.  Earlier state folders are kept; they
are not deleted by the library.  This assumes one writer per table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError("spark.checkpoint.dir is not set; name a folder shared by the cluster")
    return folder.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under the shared folder named by the session."""
    folder = shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_work_folder(spark: SparkSession, label: str) -> str:
    """A new, uniquely named folder under the shared folder for one run of a job."""
    return f"{shared_folder(spark)}/ledgerkit/{label}-{uuid.uuid4().hex[:12]}"


def stored_once(df: DataFrame, label: str) -> DataFrame:
    """The rows of ``df``, computed once and kept as Parquet in the shared folder, for results that are read several times.

    They take a fraction of the room of a checkpoint, and a later read takes only the columns it needs.
    """
    folder = new_work_folder(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@dataclass(frozen=True)
class Layout:
    """Names of the three namespaces and, optionally, the folder that holds them.

    With ``location`` unset the namespaces are created in the warehouse;
    otherwise each is created at ``<location>/<namespace>.db``.
    """

    bronze: str = "bronze"
    silver: str = "silver"
    gold: str = "gold"
    location: str | None = None

    def table(self, layer: str, name: str) -> str:
        return f"{getattr(self, layer)}.{name}"

    # Table names used by the ledger.
    @property
    def bronze_customers(self) -> str:
        return self.table("bronze", "customers")

    @property
    def bronze_transactions(self) -> str:
        return self.table("bronze", "transactions")

    @property
    def bronze_prices(self) -> str:
        return self.table("bronze", "bitcoin_price")

    @property
    def silver_customers(self) -> str:
        return self.table("silver", "customers")

    @property
    def silver_transactions(self) -> str:
        return self.table("silver", "transactions")

    @property
    def silver_prices(self) -> str:
        return self.table("silver", "bitcoin_price")

    @property
    def gold_transactions(self) -> str:
        return self.table("gold", "transaction")

    @property
    def gold_customers(self) -> str:
        return self.table("gold", "customers")

    def ensure(self, spark: SparkSession) -> Layout:
        """Create the three namespaces if they are missing."""
        for ns in (self.bronze, self.silver, self.gold):
            where = f" LOCATION '{self.location}/{ns}.db'" if self.location else ""
            spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {ns}{where}")
        return self

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Layout:
        """Fresh, uniquely named namespaces under the shared folder, for one run."""
        tag = uuid.uuid4().hex[:10]
        return cls(bronze=f"bronze_{tag}", silver=f"silver_{tag}", gold=f"gold_{tag}",
                   location=new_work_folder(spark, label)).ensure(spark)


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def append_table(df: DataFrame, name: str) -> None:
    """Append rows, creating the table if it is missing."""
    df.write.mode("append").saveAsTable(name)


def overwrite_table(df: DataFrame, name: str) -> None:
    """Replace a table's rows and schema with a fresh snapshot, creating it if missing.

    The new rows are complete in the shared folder before the old ones go, so a source that fails
    leaves the table as it was.
    """
    _complete(df, name).write.mode("overwrite").saveAsTable(name)


def _complete(df: DataFrame, name: str) -> DataFrame:
    if not table_exists(df.sparkSession, name):
        return df
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def create_table_as(df: DataFrame, name: str) -> None:
    """Store a query result as a new table; raises if the table exists."""
    df.write.mode("errorifexists").saveAsTable(name)


def replace_table_as(df: DataFrame, name: str) -> None:
    """Create the table or replace both its rows and its schema (``CREATE OR REPLACE``).

    ``df`` must not read the table it replaces; use :func:`commit_new_state` for that.
    """
    overwrite_table(df, name)


def insert_overwrite(df: DataFrame, name: str) -> None:
    """Replace every row of an existing table, keeping its schema; columns match by position.

    As in :func:`overwrite_table`, a source that fails leaves the table as it was.
    """
    _complete(df, name).write.insertInto(name, overwrite=True)


def append_if_any(df: DataFrame, name: str) -> int:
    """Append a batch unless it is empty; returns the number of rows appended.

    The batch is checkpointed to the shared folder first, so the source is read
    once, the count and the write see the same rows, and a lost executor
    recomputes nothing from the source.
    """
    ensure_checkpoint_dir(df.sparkSession)
    frozen = df.checkpoint(eager=True)
    n = frozen.count()
    if n:
        append_table(frozen, name)
    return n


def table_location(spark: SparkSession, name: str) -> str:
    # The few rows are searched here: a filter on them would start a job.
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    details = [r["col_name"] for r in rows].index("# Detailed Table Information")
    return next(r["data_type"] for r in rows[details:] if r["col_name"] == "Location").rstrip("/")


def commit_new_state(spark: SparkSession, name: str, df: DataFrame,
                     after_write: Callable[[str], None] | None = None) -> str:
    """Write ``df`` as the table's next state and switch the table to it atomically.

    ``df`` may read the table itself.  Its rows go to a new folder beside the
    table's current one; only after that write succeeds is the table repointed.
    Columns are taken by name and cast to the table's types, in the table's
    order, so the schema is kept.  ``after_write`` is called with the new
    folder once it is written and before the switch; an exception it raises
    stops the commit with the table unchanged.  Returns the new folder.
    """
    current = table_location(spark, name)
    parent = current.rsplit("/", 1)[0]
    base = name.split(".")[-1]
    folder = f"{parent}/{base}__{uuid.uuid4().hex[:12]}"
    target = spark.table(name)
    df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in target.schema.fields])
    df.write.parquet(folder)
    if after_write is not None:
        after_write(folder)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(name)
    return folder
