"""Time-binned lag and point-in-interval join over one price series.

A price tick covers the range from the previous tick's time to its own time.
Written naively this is a ``LAG`` over one unpartitioned window (every tick in
one task) feeding a theta join with no equality key (a nested loop of all trades
by all ticks).  Both are replaced here by equi-joins on a time *bin*:

* :func:`previous_timestamp` lags within each bin, and the first tick of a bin
  takes the last time of the previous non-empty bin.  That carry comes from a
  one-row-per-bin summary, itself lagged within groups of ``BINS_PER_GROUP``
  bins, with one row per group ordered globally: every window is bounded
  whatever the size of the series.
* :func:`interval_join` explodes each interval over the bins it touches, gives
  each point its single bin, equi-joins on the bin and applies the exact range
  test.  A point lies in one bin, so no match is produced twice.

Bins follow the ticks' own distribution (:class:`TickBins`): each day gets
one bin for every ``TICKS_PER_BIN`` ticks on it, so the work per point stays constant as
the data grows, and a stray tick decades away doesn't widen the bins of all others.
Intervals are disjoint apart from their end points, so the exploded rows number at most
the ticks plus the bins.  A hot bin (an evening peak of trades) is an
inner-join skew that adaptive execution splits.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.functions.timeutil import MICROS_PER_DAY, MICROS_PER_HOUR, micros

TICKS_PER_BIN = 16
BINS_PER_GROUP = 4096
#: Stretches of time with a bin width of their own; each is one day in series of up to 179 years.
MOST_STRETCHES = 65_536
_BIN = "_time_bin"


@dataclass(frozen=True)
class TickBins:
    """Numbered time bins of about equal tick counts.

    The time from ``start`` on is cut into stretches of ``stretch`` microseconds.  ``first`` holds the
    number of each stretch's first bin, and last the number of bins.  The bins of one stretch are equally wide.
    """

    start: int
    stretch: int
    first: tuple[int, ...]

    @classmethod
    def from_days(cls, ticks: dict[int, int], ticks_per_bin: int = TICKS_PER_BIN) -> TickBins:
        """Bins for a series with ``ticks`` on each day, by day number since 1970."""
        if not ticks:
            return cls(0, MICROS_PER_DAY, (0,))
        low, days = min(ticks), max(ticks) - min(ticks) + 1
        length = math.ceil(days / MOST_STRETCHES)
        held = [0] * math.ceil(days / length)
        for day, n in ticks.items():
            held[(day - low) // length] += n
        return cls(low * MICROS_PER_DAY, length * MICROS_PER_DAY,
                   tuple(accumulate((max(1, math.ceil(n / ticks_per_bin)) for n in held), initial=0)))

    def of(self, ts: Column) -> Column:
        """Number of the bin holding ``ts``; NULL outside the days of the series."""
        # A constant array, looked up by position: no join and no search.
        first = F.expr(f"cast(split('{','.join(map(str, self.first))}', ',') AS array<bigint>)")
        since = micros(ts) - F.lit(self.start)
        inside = F.pmod(since, F.lit(self.stretch))
        at = F.round((since - inside) / F.lit(self.stretch)).cast("int")
        bins = F.get(first, at + 1) - F.get(first, at)
        return F.get(first, at) + F.floor(inside / (F.floor(F.lit(self.stretch) / bins) + 1))


def choose_bins(ticks: DataFrame, time_col: str = "datetime", ticks_per_bin: int = TICKS_PER_BIN) -> TickBins:
    """Bins for the times in ``ticks``, from one count per day; one row per day with ticks reaches the driver."""
    day = F.floor(micros(time_col) / F.lit(MICROS_PER_DAY)).alias("day")
    rows = ticks.where(F.col(time_col).isNotNull()).groupBy(day).count().collect()
    return TickBins.from_days({r[0]: r[1] for r in rows}, ticks_per_bin)


def time_bin(ts: Column, bins: TickBins | int) -> Column:
    """Number of the bin holding ``ts``; a number for ``bins`` is one width for all, in microseconds."""
    return bins.of(ts) if isinstance(bins, TickBins) else F.floor(micros(ts) / F.lit(bins))


def _tie_order(order_cols: tuple[str, ...]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in order_cols]


def bin_carry(bins: DataFrame, few: bool = False) -> DataFrame:
    """``(_time_bin, _carry)``: for each non-empty bin, the last time of the non-empty bin before it.

    ``bins`` holds one row per non-empty bin with its last time ``_bin_last``.
    The lag runs within groups of ``BINS_PER_GROUP`` consecutive bins; the
    first bin of a group takes the last time of the previous non-empty group,
    from a summary of one row per group.  With ``few`` bins, no more than one
    group's, as when a refresh reprices some days, no groups are needed.
    """
    if few:
        return bins.select(_BIN, F.lag("_bin_last").over(Window.orderBy(_BIN)).alias("_carry"))
    grouped = bins.withColumn("_group", F.floor(F.col(_BIN) / F.lit(BINS_PER_GROUP)))
    within = grouped.withColumn("_carry_in", F.lag("_bin_last").over(Window.partitionBy("_group").orderBy(_BIN)))
    groups = (grouped.groupBy("_group").agg(F.max("_bin_last").alias("_group_last"))
              .withColumn("_group_carry", F.lag("_group_last").over(Window.orderBy("_group")))
              .select("_group", "_group_carry"))
    return (within.join(groups, "_group", "left")
            .select(_BIN, F.coalesce("_carry_in", "_group_carry").alias("_carry")))


def previous_timestamp(ticks: DataFrame, time_col: str = "datetime",
                       order_cols: tuple[str, ...] = ("amount",),
                       out: str = "prev_timestamp",
                       bins: TickBins | int | None = None,
                       keep_untimed: bool = True) -> DataFrame:
    """Add ``out``: the time of the row just before each row in one time-ordered series.

    The order is ``time_col`` ascending with NULLs first, then ``order_cols``
    ascending with NULLs first.  Rows with a NULL time, and the first timed row,
    get NULL.  Rows tied on every ordering column are interchangeable.  With
    ``keep_untimed`` false, rows with a NULL time are dropped instead.
    """
    if bins is None:
        bins = choose_bins(ticks, time_col)
    t = F.col(time_col)
    timed = ticks.where(t.isNotNull()).withColumn(_BIN, time_bin(t, bins))
    in_bin = Window.partitionBy(_BIN).orderBy(t.asc(), *_tie_order(order_cols))
    lagged = timed.withColumn("_prev_in_bin", F.lag(t).over(in_bin))
    few = isinstance(bins, TickBins) and bins.first[-1] <= BINS_PER_GROUP
    carry = bin_carry(timed.groupBy(_BIN).agg(F.max(t).alias("_bin_last")), few)
    columns = ticks.columns
    with_prev = (lagged.join(carry, _BIN, "left")
                 .select(*columns, F.coalesce("_prev_in_bin", "_carry").alias(out)))
    if not keep_untimed:
        return with_prev
    untimed = ticks.where(t.isNull()).select(*columns, F.lit(None).cast("timestamp").alias(out))
    return with_prev.unionByName(untimed)


def price_ranges(ticks: DataFrame, closed: str = "both", time_col: str = "datetime",
                 order_cols: tuple[str, ...] = ("amount",),
                 bins: TickBins | int | None = None) -> DataFrame:
    """Ticks with a non-NULL time, each with ``prev_timestamp`` and its range ``[_lo, _hi]``.

    ``closed="both"``: tick k covers ``[p, t]``, with ``p = t`` for the first tick.
    ``closed="right"``: tick k covers ``(p, t]`` and the first tick only its own
    instant; ticks whose range is empty are dropped.
    """
    if closed not in ("both", "right"):
        raise ValueError(f"closed must be 'both' or 'right', not {closed!r}")
    with_prev = previous_timestamp(ticks, time_col, order_cols, bins=bins, keep_untimed=False)
    ranged = (with_prev
              .withColumn("_lo", F.coalesce(F.col("prev_timestamp"), F.col(time_col)))
              .withColumn("_hi", F.col(time_col)))
    if closed == "right":
        ranged = ranged.where(F.col("prev_timestamp").isNull() | (F.col("prev_timestamp") < F.col(time_col)))
    return ranged


def interval_join(points: DataFrame, intervals: DataFrame, at: str, lo: str = "_lo", hi: str = "_hi",
                  closed: str = "both", first_flag: Column | None = None,
                  bins: TickBins | int = MICROS_PER_HOUR) -> DataFrame:
    """Inner join of each point to every interval holding it, on time bins.

    ``closed="both"`` tests ``lo <= at <= hi``; ``closed="right"`` tests
    ``lo < at <= hi``, or ``at == hi`` where ``first_flag`` is true (the first
    tick's range is its own instant).  The result carries the columns of both
    sides; the caller selects from them by the aliases ``p`` and ``i``.
    """
    p = points.withColumn(_BIN, time_bin(F.col(at), bins)).alias("p")
    i = (intervals
         .withColumn(_BIN, F.explode(F.sequence(time_bin(F.col(lo), bins),
                                                time_bin(F.col(hi), bins))))
         .alias("i"))
    x, a, b = F.col(f"p.{at}"), F.col(f"i.{lo}"), F.col(f"i.{hi}")
    if closed == "both":
        in_range = (a <= x) & (x <= b)
    elif closed == "right":
        in_range = (a < x) & (x <= b)
        if first_flag is not None:
            in_range = in_range | (first_flag & (x == b))
    else:
        raise ValueError(f"closed must be 'both' or 'right', not {closed!r}")
    return p.join(i, (F.col(f"p.{_BIN}") == F.col(f"i.{_BIN}")) & in_range, "inner")


def match_ticks(trades: DataFrame, ticks: DataFrame, closed: str = "both",
                at: str = "transaction_date", time_col: str = "datetime",
                order_cols: tuple[str, ...] = ("amount",),
                bins: TickBins | int | None = None) -> DataFrame:
    """Pair each trade with every tick whose price range holds its time.

    Returns the join of :func:`interval_join` (aliases ``p`` for the trade and
    ``i`` for the tick).  Trades with a NULL time, before the first tick or after
    the last get no row.
    """
    if bins is None:
        bins = choose_bins(ticks, time_col)
    ranges = price_ranges(ticks, closed, time_col, order_cols, bins)
    first = F.col("i.prev_timestamp").isNull() if closed == "right" else None
    return interval_join(trades, ranges, at, closed=closed, first_flag=first, bins=bins)
