"""Tickers beside their sector and the market, and published records beside computed ones."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RECORD_KEYS = ["company_code", "trading_year", "trading_month"]
MEASURES = ["opening", "closing", "low", "high", "volume"]


def _closings(records: DataFrame, *group: str) -> DataFrame:
    """One positive closing per ticker and month (and ``group``), however many listing rows it has."""
    known = records.where("trading_year is not null and trading_month is not null and closing > 0")
    return known.select(*group, "company_code", F.expr("trading_year * 12 + trading_month - 1").alias("period"), "closing").distinct()


def sector_price_index(records: DataFrame) -> DataFrame:
    """Per sector and month: an index, 100 at first, chained over the tickers of neighbouring months.

    Each month moves the index by the change in the summed closings of those
    tickers that the sector's previous month has too, so listings that enter or
    leave do not move it.
    """
    closings = _closings(records, "sector").where("sector is not null")
    by_month = Window.partitionBy("sector").orderBy("period")
    months = closings.groupBy("sector", "period").agg(F.count("*").alias("tickers")).withColumn("previous", F.lag("period").over(by_month))
    by_ticker = Window.partitionBy("sector", "company_code").orderBy("period")
    price = F.col("closing").cast("decimal(28,2)")  # sums do not depend on the order of rows
    held = closings.withColumn("price", price).select(
        "sector", "period", "price", F.lag("period").over(by_ticker).alias("last"), F.lag("price").over(by_ticker).alias("last_price"))
    links = held.join(months, ["sector", "period"]).where("last = previous").groupBy("sector", "period").agg(
        F.count("*").alias("common_tickers"), (F.sum("price").cast("double") / F.sum("last_price").cast("double")).alias("change"))
    change = F.when(F.col("previous").isNull(), 100.0).otherwise(F.coalesce("change", F.lit(1.0)))
    return months.join(links, ["sector", "period"], "left").select(
        "sector", F.floor(F.col("period") / 12).cast("int").alias("trading_year"), (F.col("period") % 12 + 1).cast("int").alias("trading_month"),
        "tickers", F.coalesce("common_tickers", F.lit(0)).cast("long").alias("common_tickers"),
        F.product(change).over(by_month.rowsBetween(Window.unboundedPreceding, 0)).alias("index_value"))


def listing_market_beta(records: DataFrame) -> DataFrame:
    """Per ticker: the slope of its monthly returns on the mean return of all tickers.

    NULL with fewer than two returns or where the market's did not vary.
    """
    by_ticker = Window.partitionBy("company_code").orderBy("period")
    returns = _closings(records).select(
        "company_code", "period", (F.col("closing") / F.lag("closing").over(by_ticker) - 1).alias("gain"),
        F.lag("period").over(by_ticker).alias("last")).where("last = period - 1")
    market = returns.groupBy("period").agg(F.avg("gain").alias("market"))  # one row per month
    varied = (F.count("*") > 1) & (F.min("market") < F.max("market"))
    return returns.join(market, "period").groupBy("company_code").agg(
        F.count("*").alias("months"), F.when(varied, F.regr_slope("gain", "market")).alias("beta"))


def _agrees(published: Column, computed: Column) -> Column:
    """A number as written, rounded to two places, equals the computed one; NULLs agree."""
    rounded = F.round(published.try_cast("decimal(38,15)"), 2).cast("double")
    return F.coalesce(rounded, published).eqNullSafe(computed)


def reconcile_records(published: DataFrame, computed: DataFrame) -> DataFrame:
    """Per ticker and month on either side: whether the other has it, and which measures differ.

    ``published`` has one row per ticker and month; ``computed`` may repeat a
    month for each listing row of the ticker.
    """
    ours = computed.where("trading_year is not null and trading_month is not null").groupBy(*RECORD_KEYS).agg(
        *[F.max(c).alias(f"own_{c}") for c in MEASURES], F.lit(True).alias("is_computed"))
    both = published.select(*RECORD_KEYS, *MEASURES, F.lit(True).alias("is_published")).join(ours, RECORD_KEYS, "full")
    differing = F.array_compact(F.array(*[F.when(~_agrees(F.col(c), F.col(f"own_{c}")), F.lit(c)) for c in MEASURES]))
    status = F.when(F.col("is_computed").isNull(), "only_published").when(F.col("is_published").isNull(), "only_computed").when(
        F.size(differing) == 0, "equal").otherwise("different")
    return both.select(*RECORD_KEYS, status.alias("status"), differing.alias("differing")).withColumn(
        "differing", F.when(F.col("status") == "different", F.col("differing")).otherwise(F.array().cast("array<string>")))
