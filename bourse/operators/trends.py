"""Trend signals from daily closing prices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.functions.dates import parse_trading_date
from bourse.functions.numeric import mean_half_up


def moving_average_crossings(quotes: DataFrame, short: int = 50, long: int = 200) -> DataFrame:
    """Days on which a ticker's ``short``-day average close crosses its ``long``-day average.

    A day's close is the mean of its quotes, to four places; days without one
    are skipped, and so are means from 10^24 on.  Averages are compared as exact
    sums.  Days of equal averages neither signal nor hide a crossing.  Quotes
    are averaged per day before the windows, which see one row per ticker and day.
    """
    daily = quotes.select("code", parse_trading_date("trading_date").alias("trading_date"), "close").where(
        "trading_date is not null and close is not null").groupBy("code", "trading_date").agg(
            mean_half_up("close", places=4).try_cast("decimal(28,4)").alias("close"))
    by_day = Window.partitionBy("code").orderBy("trading_date")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    # Differences of running sums, since a window that slides adds up all its rows again for each day.
    # Days without a close go after this window: a filter right on the means would work each of them out twice.
    running = daily.select("*", F.count("close").over(so_far).alias("day"), F.sum("close").over(so_far).alias("total")).where(
        "close is not null")

    def last(days: int):
        return F.col("total") - F.coalesce(F.lag("total", days).over(by_day), F.lit(0))

    sums = running.withColumn("short_sum", last(short)).withColumn("long_sum", last(long)).where(F.col("day") >= long)
    above = F.col("short_sum") * long > F.col("long_sum") * short
    differing = sums.where(F.col("short_sum") * long != F.col("long_sum") * short).withColumn("above", above)
    return differing.withColumn("was_above", F.lag("above").over(by_day)).where("above != was_above").select(
        "code", "trading_date", F.when(F.col("above"), "up").otherwise("down").alias("signal"),
        (F.col("short_sum").cast("double") / short).alias("short_average"),
        (F.col("long_sum").cast("double") / long).alias("long_average"))
