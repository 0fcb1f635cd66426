"""Monthly price means and the twelve-column monthly record."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.functions.dates import parse_trading_date
from bourse.functions.numeric import mean_half_up
from bourse.functions.text import headquarters_city
from bourse.schemas import MONTHLY_COLUMNS, PRICE_COLUMNS

MONTHLY_KEYS = ["code", "trading_year", "trading_month"]


def with_trading_period(quotes: DataFrame) -> DataFrame:
    """Add integer ``trading_year`` and ``trading_month``; NULL for a bad date."""
    # The date is parsed once into its own column; the optimizer keeps that
    # projection because two expressions read it.
    dated = quotes.withColumn("_day", parse_trading_date("trading_date"))
    return dated.withColumn("trading_year", F.year("_day")).withColumn(
        "trading_month", F.month("_day")
    ).drop("_day")


def monthly_price_averages(quotes: DataFrame) -> DataFrame:
    """Per code, year and month: exact means of the daily prices, two places.

    Rows with unreadable dates group per code under NULL year and month.
    Partial aggregation runs before the shuffle, so a ticker holding a large
    share of the rows ships one partial sum per task, not its rows.
    """
    return (
        with_trading_period(quotes)
        .groupBy(*MONTHLY_KEYS)
        .agg(*[mean_half_up(c).alias(c) for c in PRICE_COLUMNS])
    )


def join_listings(averages: DataFrame, listings: DataFrame) -> DataFrame:
    """Attach listing attributes by exact code; unmatched rows on either side vanish.

    The aggregate is joined, not the daily rows, so the join sees one row per
    ticker and month.  No hint is given: with adaptive execution Spark
    broadcasts the listing side only when its measured size is under
    ``spark.sql.autoBroadcastJoinThreshold`` and sort-merge joins otherwise.
    """
    a = averages.alias("a")
    c = listings.alias("c")
    return a.join(c, F.col("a.code") == F.col("c.code"), "inner").select(
        F.col("a.trading_year").alias("trading_year"),
        F.col("a.trading_month").alias("trading_month"),
        F.col("c.code").alias("company_code"),
        F.col("c.name").alias("company_name"),
        headquarters_city(F.col("c.headquarter")).alias("headquarters"),
        F.col("c.sector").alias("sector"),
        F.col("c.sub_industry").alias("sub_industry"),
        F.col("a.open").alias("opening"),
        F.col("a.close").alias("closing"),
        F.col("a.low").alias("low"),
        F.col("a.high").alias("high"),
        F.col("a.volume").alias("volume"),
    )


def monthly_stock_data(listings: DataFrame, quotes: DataFrame) -> DataFrame:
    """The monthly record: monthly means joined to each listing row of the ticker."""
    return join_listings(monthly_price_averages(quotes), listings).select(
        *MONTHLY_COLUMNS
    )


def filter_headquarters(records: DataFrame, city: str = "London") -> DataFrame:
    """Rows whose headquarters equals ``city`` exactly (case-sensitive); NULL drops."""
    return records.where(F.col("headquarters") == F.lit(city))


def filter_month(records: DataFrame, month: int) -> DataFrame:
    """Rows of one calendar month, any year; NULL months drop."""
    return records.where(F.col("trading_month") == F.lit(month))


def closing_above_opening(records: DataFrame) -> DataFrame:
    """Rows whose mean closing exceeds their mean opening; NULLs drop."""
    return records.where(F.col("closing") - F.col("opening") > 0)


def company_attributes(records: DataFrame) -> DataFrame:
    """Distinct (code, name, headquarters, sub-industry); NULLs compare equal."""
    return records.select(
        "company_code", "company_name", "headquarters", "sub_industry"
    ).distinct()
