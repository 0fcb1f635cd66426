"""Yearly trading ranges from daily prices: the lowest low, the highest high
and the first day each was reached, per quote code and calendar year."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from bourse.functions.dates import parse_trading_date
from bourse.functions.numeric import exact, percent_change

# Days since 0001-01-01 stay below this for any four-digit year, so a key of
# price * DAY_SLOTS * 10**6 + day orders by price first and then by day.
DAY_SLOTS = 10**7
KEY_LIMIT = 9e18


def _price(col: str) -> Column:
    """The price, or NULL when it is missing or NaN."""
    c = F.col(col)
    return F.when(~F.isnan(c), c)


def _first_day_key(price: Column, day_number: Column) -> Column:
    scale = F.lit(DAY_SLOTS * 10**6).cast(DecimalType(20, 0))
    # Conditions rather than least and greatest, which would turn a missing price into a limit.
    held = F.when(price >= KEY_LIMIT, KEY_LIMIT).when(price <= -KEY_LIMIT, -KEY_LIMIT).otherwise(price)
    return exact(held) * scale + day_number


def yearly_trading_range(quotes: DataFrame) -> DataFrame:
    """Per quote code and year: lowest low, highest high, their first days, range percent.

    Only rows with a readable trading date count; a NULL or NaN price is not
    a price.  Prices are compared as six-place decimals (as everywhere in the
    library), so the first day of the low is the earliest day whose low rounds
    to the year's low.  The range is ``(high - low) * 100 / low`` rounded once
    half away from zero; NULL for a zero or missing low.

    One hash aggregation: the first day is a ``min_by`` over a decimal key of
    price and day, so partial aggregates combine map-side and a ticker with a
    third of all rows ships one partial row per task.  The key holds prices
    below ``KEY_LIMIT`` in magnitude; among larger ones the earliest day counts.
    """
    day = parse_trading_date("trading_date")
    dated = quotes.select(
        "code", day.alias("_day"), _price("low").alias("_low"), _price("high").alias("_high")
    ).where(F.col("_day").isNotNull())
    day_number = F.datediff(F.col("_day"), F.lit("0001-01-01").cast("date"))
    years = dated.groupBy("code", F.year("_day").alias("trading_year")).agg(
        F.min("_low").alias("_year_low"),
        F.max("_high").alias("_year_high"),
        F.min_by("_day", _first_day_key(F.col("_low"), day_number)).alias("low_date"),
        F.min_by("_day", _first_day_key(-F.col("_high"), day_number)).alias("high_date"),
    )
    return years.select(
        "code",
        "trading_year",
        F.col("_year_low").alias("year_low"),
        "low_date",
        F.col("_year_high").alias("year_high"),
        "high_date",
        percent_change("_year_low", "_year_high").alias("range_percent"),
    )
