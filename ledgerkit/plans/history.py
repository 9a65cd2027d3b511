"""Every version of each customer, with the period in which it was in force."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerkit.sources.loads import append_load, create_load_table, load_rows
from ledgerkit.sources.tables import commit_new_state, create_table_as, table_exists

_VALUES = ["name", "email", "btc_balance", "usd_balance"]


def customer_versions(snapshots: DataFrame) -> DataFrame:
    """Number the versions of each customer from 1 and give each its period.

    A snapshot starts a version when one of its values differs from the snapshot before; nulls are
    equal.  Snapshots without a customer or a time are left out, and exact repeats count once.
    """
    rows = snapshots.where("customer_id is not null and last_update is not null").select("customer_id", "last_update", *_VALUES).distinct()
    order = ["last_update", *(F.col(c).asc_nulls_first() for c in ("btc_balance", "usd_balance", "name", "email"))]
    by_time = Window.partitionBy("customer_id").orderBy(*order)
    same = reduce(and_, [F.col(c).eqNullSafe(F.lag(c).over(by_time)) for c in _VALUES])
    first = F.row_number().over(by_time) == 1
    numbered = rows.withColumn("starts", first | ~same).withColumn("version", F.count_if("starts").over(by_time).cast("int"))
    in_turn = Window.partitionBy("customer_id").orderBy("version")
    return numbered.where("starts").select(
        "customer_id", "version", *_VALUES, F.col("last_update").alias("valid_from"), F.lead("last_update").over(in_turn).alias("valid_to"))


def add_snapshots(spark: SparkSession, snapshots: str, history: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of snapshots into the stored history, and create both tables if they are missing.

    Batches may come in any order: a late snapshot splits the period that it falls in.  For that all
    snapshots are kept, in the load table ``snapshots``.  Only customers in the batch are worked out
    anew.  If the job stops, running it again with the same batch completes it.
    """
    if table_exists(spark, snapshots):
        append_load(spark, snapshots, batch)
    else:
        create_load_table(batch, snapshots)
    if not table_exists(spark, history):
        create_table_as(customer_versions(load_rows(spark, snapshots)), history)
        return spark.table(history)
    touched = batch.select("customer_id").distinct()
    versions = customer_versions(load_rows(spark, snapshots).join(touched, "customer_id", "left_semi"))
    commit_new_state(spark, history, spark.table(history).join(touched, "customer_id", "left_anti").unionByName(versions))
    return spark.table(history)


CUSTOMER_HISTORY_SQL = """
WITH s AS (SELECT DISTINCT customer_id, last_update, name, email, btc_balance, usd_balance FROM account_holders
           WHERE customer_id IS NOT NULL AND last_update IS NOT NULL),
o AS (SELECT *, ROW_NUMBER() OVER w AS rn, LAG(name) OVER w AS n0, LAG(email) OVER w AS e0, LAG(btc_balance) OVER w AS b0,
             LAG(usd_balance) OVER w AS u0
      FROM s WINDOW w AS (PARTITION BY customer_id ORDER BY last_update, btc_balance NULLS FIRST, usd_balance NULLS FIRST,
                          name NULLS FIRST, email NULLS FIRST)),
v AS (SELECT * FROM o WHERE rn = 1 OR name IS DISTINCT FROM n0 OR email IS DISTINCT FROM e0 OR btc_balance IS DISTINCT FROM b0
      OR usd_balance IS DISTINCT FROM u0)
SELECT customer_id, CAST(ROW_NUMBER() OVER w AS INTEGER) AS version, name, email, btc_balance, usd_balance, last_update AS valid_from,
       LEAD(last_update) OVER w AS valid_to
FROM v WINDOW w AS (PARTITION BY customer_id ORDER BY rn)
"""
