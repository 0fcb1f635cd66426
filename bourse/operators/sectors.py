"""Sector-by-year growth: December mean closing minus January mean opening.

January and December come from one grouped aggregation with conditional
means, so the monthly rows are read once per report instead of once per
month side.  The best and worst years keep every tied year.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse.functions.numeric import INPUT_PLACES, difference, mean_half_up, percent_change

SECTOR_KEYS = ["sector", "trading_year"]


def _boundary_means(input_places: int) -> list[Column]:
    """Mean January opening and December closing of a group, and whether it has such rows."""
    january = F.col("trading_month") == 1
    december = F.col("trading_month") == 12
    return [
        mean_half_up(F.when(january, F.col("opening")), input_places=input_places).alias("jan_opening"),
        mean_half_up(F.when(december, F.col("closing")), input_places=input_places).alias("dec_closing"),
        F.bool_or(january).alias("has_january"),
        F.bool_or(december).alias("has_december"),
    ]


def _month_means(records: DataFrame, input_places: int) -> DataFrame:
    return (
        records.where(
            F.col("sector").isNotNull()
            & F.col("trading_year").isNotNull()
            & F.col("trading_month").isin(1, 12)
        )
        .groupBy(*SECTOR_KEYS)
        .agg(*_boundary_means(input_places))
    )


def industry_growth_report(records: DataFrame, input_places: int = INPUT_PLACES) -> DataFrame:
    """Yearly growth per sub-industry, per sector and for the whole market, from one aggregation.

    ``level`` says what a row covers, since listings without a sector or
    sub-industry form groups of their own.  Each level is computed from its own
    rows, and only years with a January and a December row are reported.
    """
    by_industry, by_sector, by_year = ["sector", "sub_industry", "trading_year"], SECTOR_KEYS, ["trading_year"]
    means = (
        records.where(F.col("trading_year").isNotNull() & F.col("trading_month").isin(1, 12))
        .groupingSets([by_industry, by_sector, by_year], *by_industry)
        .agg(*_boundary_means(input_places), F.grouping("sector").alias("_all"), F.grouping("sub_industry").alias("_total"))
        .where("has_january and has_december")
    )
    level = F.when(F.col("_all") == 1, "market").when(F.col("_total") == 1, "sector").otherwise("sub_industry")
    return means.select(level.alias("level"), *by_industry, "jan_opening", "dec_closing",
                        difference("jan_opening", "dec_closing").alias("growth"))


def sector_month_average(records: DataFrame, input_places: int = INPUT_PLACES) -> DataFrame:
    """Per sector and year: mean January opening and mean December closing."""
    return _month_means(records, input_places).select(*SECTOR_KEYS, "jan_opening", "dec_closing")


def sector_yearly_growth(records: DataFrame, input_places: int = INPUT_PLACES) -> DataFrame:
    """Per sector and year with both a January and a December row: the price change.

    Rows must exist in both months; their means may still be NULL, giving
    NULL growth.  Each year's growth is exact on the two-place means.
    """
    means = _month_means(records, input_places).where(
        F.col("has_january") & F.col("has_december")
    )
    return means.select(*SECTOR_KEYS, difference("jan_opening", "dec_closing").alias("growth"))


def sector_growth_extremes(growth: DataFrame) -> DataFrame:
    """Least and greatest non-NULL growth per sector."""
    return growth.groupBy("sector").agg(
        F.min("growth").alias("min_growth"), F.max("growth").alias("max_growth")
    )


def sector_growth_ranked(growth: DataFrame) -> DataFrame:
    """Each sector-year with its rank from worst and from best; ties share a rank.

    NULL growth sorts after every value, so it never shifts a rank, and is
    given NULL ranks.
    """
    by_sector = Window.partitionBy("sector")
    worst = F.rank().over(by_sector.orderBy(F.col("growth").asc_nulls_last()))
    best = F.rank().over(by_sector.orderBy(F.col("growth").desc_nulls_last()))
    known = F.col("growth").isNotNull()
    return growth.select(
        *SECTOR_KEYS,
        "growth",
        F.when(known, worst).cast("int").alias("worst_rank"),
        F.when(known, best).cast("int").alias("best_rank"),
    )


def _extreme_years(growth: DataFrame, rank_column: str) -> DataFrame:
    return (
        sector_growth_ranked(growth)
        .where(F.col(rank_column) == 1)
        .select(*SECTOR_KEYS, "growth")
    )


def sector_worst_year(growth: DataFrame) -> DataFrame:
    """Each sector's lowest-growth year or years, worst first, in one partition."""
    return single_partition_report(
        _extreme_years(growth, "worst_rank"),
        [F.col("growth").asc(), F.col("sector").asc(), F.col("trading_year").asc()],
    )


def sector_best_year(growth: DataFrame) -> DataFrame:
    """Each sector's highest-growth year or years, best first, in one partition."""
    return single_partition_report(
        _extreme_years(growth, "best_rank"),
        [F.col("growth").desc(), F.col("sector").asc(), F.col("trading_year").asc()],
    )


def single_partition_report(report: DataFrame, order) -> DataFrame:
    """Gather a bounded report into one sorted partition, so a write makes one file.

    The shuffle to one partition comes after every wide step, so the work
    upstream stays parallel; only use it on results of bounded size
    (top-k rows, one row per sector and year).
    """
    return report.repartition(1).sortWithinPartitions(*order)


def sector_growth_percent(records: DataFrame, input_places: int = INPUT_PLACES) -> DataFrame:
    """Per sector and year: the January-to-December change as a percentage.

    The same rows as :func:`sector_yearly_growth`; the change is divided by
    the January mean opening (both two-place means) and rounded once, NULL
    when that mean is zero or NULL.
    """
    means = _month_means(records, input_places).where(
        F.col("has_january") & F.col("has_december")
    )
    return means.select(
        *SECTOR_KEYS,
        "jan_opening",
        "dec_closing",
        percent_change("jan_opening", "dec_closing").alias("growth_percent"),
    )


def sector_monthly_breadth(records: DataFrame) -> DataFrame:
    """Per sector and month: distinct tickers whose mean closing rose above,
    fell below or equalled their mean opening.

    Rows with a NULL sector, period, opening or closing are left out.  Copies
    of a ticker-month collapse in a first aggregation, so the counts are exact
    distinct counts without a per-group set.
    """
    keys = ["sector", "trading_year", "trading_month"]
    move = F.signum(F.col("closing") - F.col("opening")).cast("int")
    moves = (
        records.where(
            F.col("sector").isNotNull()
            & F.col("trading_year").isNotNull()
            & F.col("trading_month").isNotNull()
            & F.col("opening").isNotNull()
            & F.col("closing").isNotNull()
        )
        .select(*keys, "company_code", move.alias("_move"))
        .distinct()
    )

    def count(value):
        return F.sum(F.when(F.col("_move") == value, 1).otherwise(0)).cast("bigint")

    return moves.groupBy(*keys).agg(
        count(1).alias("advancing"), count(-1).alias("declining"), count(0).alias("unchanged")
    )


def sector_rolling_growth(records: DataFrame, input_places: int = INPUT_PLACES) -> DataFrame:
    """Per sector and month: the change of the mean closing over twelve months.

    The sector's mean closing in a month is the exact two-place mean of its
    monthly records' closings, as in the yearly figures.  Each month is set
    beside the same month a year earlier: the price difference and the
    percentage of the earlier mean, both NULL when the sector has no month
    twelve before (or its mean is NULL; the percentage also for a zero mean).

    The month means come from one grouped aggregation whose partial sums
    combine map-side, so a hot sector costs one partial row per task; the
    window then runs per sector over at most one row per calendar month.
    """
    keys = ["sector", "trading_year", "trading_month"]
    period = F.col("trading_year") * 12 + F.col("trading_month") - 1
    months = (
        records.where(
            F.col("sector").isNotNull()
            & F.col("trading_year").isNotNull()
            & F.col("trading_month").isNotNull()
        )
        .groupBy(*keys)
        .agg(mean_half_up("closing", input_places=input_places).alias("_closing"))
        .withColumn("_p", period)
    )
    year_earlier = Window.partitionBy("sector").orderBy("_p").rangeBetween(-12, -12)
    rolled = months.withColumn("_earlier", F.max("_closing").over(year_earlier))
    return rolled.select(
        *keys,
        F.col("_closing").alias("mean_closing"),
        F.col("_earlier").alias("year_ago_closing"),
        difference("_earlier", "_closing").alias("change"),
        percent_change("_earlier", "_closing").alias("change_percent"),
    )
