"""Checking web captures against URL lists as they stood when each capture was fetched. DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAYS_PER_BIN = 30


def listed_captures(captures: DataFrame, changes: DataFrame, id_column: str = "page_id", url_column: str = "url",
                    time_column: str = "fetched_at") -> DataFrame:
    """Every capture with `listed`, and the most specific `entry` that was active then, with `active_from`.

    `changes` has `entry`, `changed_at` and `listed`: from that time on, an entry is on the list or off it.
    An entry is a domain, which covers its subdomains, or a host and the start of a path in whole segments. Case
    and a leading `www.` don't matter. An entry counts from the instant of its change up to that of the next one. Of changes
    at the same instant, one that lists wins. Changes with a null are left out.

    Returns the id, URL and time of each row of `captures`, repeated rows included. A capture with a null or odd URL,
    or without a time, is not listed. Empty tables are allowed.

    The changes become validity intervals, cut at fixed bins of 30 days. A capture looks up each name
    that could cover its URL in its own bin, so an entry with a long history or a host with very many captures
    stays an ordinary join that adaptive execution can split.
    """
    rows = captures.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(time_column).alias("at"),
                           F.xxhash64(id_column, url_column, time_column).alias("key"))
    asked = rows.where("url is not null and at is not null").select("key", "at", F.explode(covering_names(F.col("url"))).alias("entry"),
                                                                    _bin(F.col("at")).alias("bin")).distinct()
    active = validity(changes, captures.agg(F.max(time_column)).first()[0])
    active = active.withColumn("bin", F.explode(F.sequence(_bin(F.col("active_from")), _bin(F.col("until")))))
    hits = asked.join(active, ["entry", "bin"]).where("at >= active_from and (at < until or open)")
    best = hits.groupBy("key").agg(F.max(F.struct(F.length("entry").alias("length"), "entry", "active_from")).alias("best"))
    return rows.join(best, "key", "left").select(
        F.col("id").alias(id_column), F.col("url").alias(url_column), F.col("at").alias(time_column),
        F.col("best").isNotNull().alias("listed"), F.col("best.entry").alias("entry"), F.col("best.active_from").alias("active_from"))


def validity(changes: DataFrame, last) -> DataFrame:
    """The times `active_from` to `until` at which each entry is on the list; `open` if it still is at the time `last`."""
    known = changes.where("entry is not null and changed_at is not null and listed is not null")
    known = known.groupBy(_plain(F.col("entry")).alias("entry"), "changed_at").agg(F.max("listed").alias("listed"))
    history = Window.partitionBy("entry").orderBy("changed_at")
    switched = known.withColumn("before", F.lag("listed").over(history)).where("before is null or before <> listed")
    spans = switched.withColumn("next", F.lead("changed_at").over(history)).where("listed")
    last = F.lit(last).cast("timestamp")
    return spans.where(F.col("changed_at") <= last).select("entry", F.col("changed_at").alias("active_from"),
                                                           F.least(F.coalesce("next", last), last).alias("until"),
                                                           (F.coalesce(F.col("next") > last, F.lit(True))).alias("open"))


def covering_names(url: Column) -> Column:
    """All entries that would cover a URL: its domains, and its host with each start of the path."""
    bare = _plain(url)
    host = F.regexp_extract(bare, "^([^/]*)", 1)
    labels, segments = F.split(host, "\\."), F.filter(F.split(bare, "/"), lambda x: x != "")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.transform(F.sequence(F.lit(1), F.size(segments)), lambda i: F.array_join(F.slice(segments, F.lit(1), i), "/"))
    return F.when(host == "", F.array().cast("array<string>")).otherwise(F.array_union(domains, paths))


def _plain(url: Column) -> Column:
    """A URL or entry in lower case without scheme, user, port, `www.`, query, fragment and last slash."""
    bare = F.regexp_replace(F.regexp_replace(F.lower(F.trim(url)), "^[a-z][a-z0-9+.-]*://", ""), "[?#].*$", "")
    return F.regexp_replace(F.regexp_replace(F.regexp_replace(bare, "^[^/@]*@", ""), "^(?:www\\.)?([^/:]*)(?::[0-9]*)?", "$1"), "/+$", "")


def _bin(time: Column) -> Column:
    return F.floor(F.unix_seconds(time.cast("timestamp")) / (DAYS_PER_BIN * 86400)).cast("int")
