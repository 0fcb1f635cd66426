"""Tickers of one sub-industry that were traded at the same time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.functions.dates import parse_trading_date

SPAN = ["sub_industry", "first", "last"]


def _overlap_counts(spans: DataFrame) -> DataFrame:
    """Per ticker, the other spans of its sub-industry that share a day with it.

    These are all spans but those that ended before it or started after it,
    so running counts per day answer it and no pairs are formed.
    """
    days = spans.select("sub_industry", F.explode(F.array(
        F.struct(F.col("first").alias("day"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
        F.struct(F.col("last").alias("day"), F.lit(0).alias("starts"), F.lit(1).alias("ends")))).alias("event")).groupBy(
            "sub_industry", "event.day").agg(F.sum("event.starts").alias("starts"), F.sum("event.ends").alias("ends"))
    by_day = Window.partitionBy("sub_industry").orderBy("day")
    running = days.select("sub_industry", "day", F.sum("starts").over(by_day).alias("started"),
                          (F.sum("ends").over(by_day) - F.col("ends")).alias("ended"))
    return spans.join(running.select("sub_industry", F.col("day").alias("first"), "ended"), ["sub_industry", "first"]).join(
        running.select("sub_industry", F.col("day").alias("last"), "started"), ["sub_industry", "last"]).withColumn(
            "peers", F.col("started") - F.col("ended") - 1)


def _closest_other_span(spans: DataFrame) -> DataFrame:
    """Per distinct span, the longest overlap with another one of its sub-industry, as (-days, code).

    Spans are numbered by start.  Halving the numbers again and again puts any
    two spans into the two halves of exactly one block, where the later one
    looks the earlier ones up in order of their ends.  So each span makes a row
    per halving and direction, not one per partner.
    """
    distinct = spans.groupBy(*SPAN).agg(F.min("code").alias("code"))
    within = Window.partitionBy("sub_industry")
    numbered = distinct.withColumn("place", F.row_number().over(within.orderBy("first", "last")) - 1).withColumn(
        "size", F.count("*").over(within))
    sides = numbered.select(*SPAN, "code", "size", F.explode(F.array(
        F.struct(F.lit(True).alias("forward"), F.col("place")),
        F.struct(F.lit(False).alias("forward"), (F.col("size") - 1 - F.col("place")).cast("int").alias("place")))).alias("side"))
    halved = sides.select(*SPAN, "code", "side.*", F.explode(F.expr("sequence(0, cast(log2(size) as int))")).alias("level")).withColumn(
        "block", F.expr("shiftright(place, level + 1)")).withColumn("looks", F.expr("shiftright(place, level) % 2 = 1"))

    # Forward, the others start earlier: any that ends later covers the span, else the last to end is best.
    # Backward, they start later: of those that end later the first to start is best, else the longest.
    def best(key):
        return F.min(F.when(~F.col("looks"), F.struct(key.alias("key"), "code", "first", "last")))

    block = Window.partitionBy("sub_industry", "forward", "level", "block")
    ends_later = best(F.when(F.col("forward"), 0).otherwise(F.col("first"))).over(
        block.orderBy(F.desc("last")).rangeBetween(Window.unboundedPreceding, Window.currentRow))
    ends_earlier = best(F.when(F.col("forward"), -F.col("last")).otherwise(F.col("first") - F.col("last"))).over(
        block.orderBy("last").rangeBetween(Window.unboundedPreceding, -1))
    found = halved.withColumn("later", ends_later).withColumn("earlier", ends_earlier).where("looks").select(
        *SPAN, F.explode(F.array_compact(F.array("later", "earlier"))).alias("other"))
    days = F.least("last", "other.last") - F.greatest("first", "other.first") + 1
    return found.withColumn("days", days).where("days > 0").groupBy(*SPAN).agg(
        F.min(F.struct((-F.col("days")).alias("days"), F.col("other.code").alias("code"))).alias("closest"))


def listing_spans(listings: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per ticker and sub-industry, the days (since 1970) of its first and last readable trading date."""
    day = F.unix_date(parse_trading_date("trading_date"))
    traded = quotes.select("code", day.alias("day")).where("day is not null").groupBy("code").agg(
        F.min("day").alias("first"), F.max("day").alias("last"))
    return listings.where("sub_industry is not null").select("sub_industry", "code").distinct().join(traded, "code")


def listing_peers(spans: DataFrame) -> DataFrame:
    """Per ticker and sub-industry: how many others were traded in its time, and which for longest.

    ``spans`` comes from :func:`listing_spans` and is read several times, so
    save it first.  The closest peer shares the most calendar days, ties by
    lowest code.
    """
    same_span = Window.partitionBy(*SPAN).orderBy("code")
    twin = F.when(F.first("code").over(same_span) != F.col("code"), F.first("code").over(same_span)).otherwise(F.lead("code").over(same_span))
    counted = _overlap_counts(spans).withColumn("twin", twin)
    own_days = F.col("first") - F.col("last") - 1
    closest = F.least("closest", F.when(F.col("twin").isNotNull(), F.struct(own_days.alias("days"), F.col("twin").alias("code"))))
    return counted.join(_closest_other_span(spans), SPAN, "left").withColumn("closest", closest).select(
        "sub_industry", F.col("code").alias("company_code"), F.date_from_unix_date("first").alias("first_day"),
        F.date_from_unix_date("last").alias("last_day"), "peers", F.col("closest.code").alias("closest_peer"),
        F.coalesce(-F.col("closest.days"), F.lit(0)).cast("int").alias("shared_days"))
