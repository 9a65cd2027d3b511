"""Cost and gain of each BTC sale, with purchases used up first in, first out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.functions.timeutil import utc_date
from ledgerkit.labels import BUY, SELL
from ledgerkit.sources.tables import stored_once

_CUSTOMER_WEEK = ["customer_id", "week"]
_LOT = "struct<b: decimal(28,8), paid: decimal(28,2), rate: double>"


def _btc(amount: Column) -> Column:
    """Back to 8 places after an addition, which would otherwise widen the type until it drops places."""
    return amount.cast("decimal(28,8)")


def realised_gains(valued: DataFrame, buy: str = BUY, sell: str = SELL) -> DataFrame:
    """Match each sale to the customer's earliest purchases not used yet; one row per sale.

    ``valued`` holds trades with their USD value, one row for each id.  Rows without a value or a customer, or with an amount
    that is not positive, take no part.  A sale uses only purchases made before it, in parts if
    need be; what they don't cover stays uncovered.  Amounts count to 8 places, money is rounded to cents, halves up.

    All of a customer's purchases lie end to end on one line of BTC, and sales use up that line from its start.
    With B bought and S sold so far, the greatest S - B up to now is what stayed uncovered, and
    S less that is the point reached.  A sale's cost is the value of the line between the points before and after it.
    The sums run within each week of a customer and go on from a summary of one row per week, so
    a customer with a large share of all trades is spread over as many tasks as there are weeks.

    Trades are dealt by customer and week once, for the summary and for the sums that go on from it.
    Amounts are worked out after that, so they don't travel.
    """
    week = F.floor(F.unix_date(utc_date("transaction_date")) / 7).cast("int")
    trades = (valued.where(F.col("transaction_value_in_usd").isNotNull() & F.col("customer_id").isNotNull() & (F.col("btc_amount") > 0)
                           & F.col("transaction_type").isin(buy, sell))
              .withColumn("week", week).where(F.col("week").isNotNull()).repartition(*_CUSTOMER_WEEK)
              .withColumn("quantity", F.col("btc_amount").cast("decimal(28,8)")))
    bought = F.when(F.col("transaction_type") == buy, F.col("quantity")).otherwise(0).cast("decimal(28,8)")
    sold = F.when(F.col("transaction_type") == sell, F.col("quantity")).otherwise(0).cast("decimal(28,8)")
    paid = F.when(F.col("transaction_type") == buy, F.abs("transaction_value_in_usd")).otherwise(0).cast("decimal(20,2)")
    in_order = Window.partitionBy(*_CUSTOMER_WEEK).orderBy("transaction_date", "transaction_id")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    running = (trades.withColumn("b", _btc(F.sum(bought).over(so_far))).withColumn("s", _btc(F.sum(sold).over(so_far)))
               .withColumn("paid", F.sum(paid).over(so_far)).withColumn("short", F.max(_btc(F.col("s") - F.col("b"))).over(so_far))
               .withColumn("short_last", F.lag("short").over(in_order)))
    b, s = _btc(F.col("b0") + F.col("b")), _btc(F.col("s0") + F.col("s"))
    short, short_before = [F.greatest("short0", _btc(F.col("s0") - F.col("b0") + F.col(c))) for c in ("short", "short_last")]
    is_sale = F.col("transaction_type") == sell
    on_line = stored_once(running.join(_week_starts(running), _CUSTOMER_WEEK).select(
        "transaction_id", *_CUSTOMER_WEEK, is_sale.alias("is_sale"), "transaction_date", "btc_amount", "quantity",
        F.abs("transaction_value_in_usd").alias("value"), F.when(~is_sale, F.col("paid0") + F.col("paid")).alias("paid"),
        F.when(is_sale, _btc(s - F.col("quantity") - short_before)).otherwise(_btc(b - F.col("quantity"))).alias("from"),
        F.when(is_sale, _btc(s - short)).otherwise(b).alias("to")), "trades_on_line")
    sales = on_line.where("is_sale")
    cost = _line_value(sales, on_line.where("not is_sale"))
    covered = F.col("to") - F.col("from")
    usd = lambda x: F.round(F.round(x, 7), 2)
    result = sales.join(cost, ["transaction_id"], "left").select(
        "transaction_id", "customer_id", "transaction_date", "btc_amount", covered.cast("double").alias("covered_btc"),
        usd(F.coalesce("cost", F.lit(0.0))).alias("cost_usd"),
        usd(F.col("value") * covered.cast("double") / F.col("quantity").cast("double")).alias("proceeds_usd"))
    return result.withColumn("gain_usd", F.round(F.col("proceeds_usd") - F.col("cost_usd"), 2))


def _week_starts(running: DataFrame) -> DataFrame:
    """Sums of all earlier weeks of the customer, and the greatest shortfall up to then, for each of a customer's weeks."""
    earlier = Window.partitionBy("customer_id").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    zero = _btc(F.lit(0))
    before = lambda total: _btc(F.coalesce(F.sum(total).over(earlier), zero))
    weeks = (running.groupBy(*_CUSTOMER_WEEK).agg(F.max("b").alias("b"), F.max("s").alias("s"), F.max("paid").alias("paid"), F.max("short").alias("short"))
             .withColumn("b0", before("b")).withColumn("s0", before("s")).withColumn("paid0", before("paid")))
    worst = F.max(_btc(F.col("s0") - F.col("b0") + F.col("short"))).over(earlier)
    return weeks.select(*_CUSTOMER_WEEK, "b0", "s0", "paid0", F.greatest(zero, F.coalesce(worst, zero)).alias("short0"))


def _line_value(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Value of the purchases between the two points of each sale that is covered at all, as ``cost``.

    Purchase weeks that a week's sales reach are found from one row per week; then each point
    meets only the purchases of its own week.
    """
    points = sales.where(F.col("to") > F.col("from")).select(
        "transaction_id", *_CUSTOMER_WEEK, F.explode(F.array(
            F.struct(F.col("from").alias("at"), F.lit(-1).alias("sign")), F.struct(F.col("to").alias("at"), F.lit(1).alias("sign")))).alias("p"))
    points = points.select("transaction_id", *_CUSTOMER_WEEK, "p.at", "p.sign").where("at > 0")
    reach = points.groupBy(*_CUSTOMER_WEEK).agg(F.min("at").alias("least"), F.max("at").alias("most"))
    held = purchases.groupBy("customer_id", F.col("week").alias("bought_in")).agg(
        F.min("from").alias("low"), F.max("to").alias("high"))
    reached = reach.join(held, "customer_id").where((F.col("high") >= F.col("least")) & (F.col("low") < F.col("most")))
    placed = (points.join(reached.select(*_CUSTOMER_WEEK, "bought_in", "low", "high"), _CUSTOMER_WEEK)
              .where((F.col("at") > F.col("low")) & (F.col("at") <= F.col("high")))
              .select("customer_id", "bought_in", "at", "sign", "transaction_id", F.lit(None).cast(_LOT).alias("lot")))
    rate = F.col("value") / F.col("quantity").cast("double")
    lots = purchases.select("customer_id", F.col("week").alias("bought_in"), F.col("to").alias("at"), F.lit(0).alias("sign"), F.lit(None).alias("transaction_id"),
                            F.struct(F.col("to").alias("b"), F.col("paid"), rate.alias("rate")).cast(_LOT).alias("lot"))
    back = Window.partitionBy("customer_id", "bought_in").orderBy(F.desc("at"), F.abs("sign")).rowsBetween(Window.unboundedPreceding, 0)
    met = placed.union(lots).withColumn("lot", F.last("lot", ignorenulls=True).over(back)).where("transaction_id is not null")
    unused = (F.col("lot.b") - F.col("at")).cast("double") * F.col("lot.rate")
    return met.groupBy("transaction_id").agg(
        (F.sum(F.col("sign") * F.col("lot.paid")).cast("double") - F.sum(F.col("sign") * unused)).alias("cost"))
