"""Company growth between a listing's start and end months, and rankings of it.

Start and end come from one aggregation per listing.  With *independent*
bounds the start period is (smallest year, smallest month), each found on its
own, and the end period (largest year, largest month); a listing whose start
or end period has no row has no growth.  With *chronological* bounds they are
the first and last traded months.

Both modes read the same aggregates: the first and last dated rows in
(year, month) order.  The independent start period exists exactly when the first dated row
sits at (smallest year, smallest month), and likewise for the end, so no join
back to the monthly rows is needed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse.functions.numeric import mean_half_up, percent_change
from bourse.functions.text import headquarters_city

LISTING_KEYS = ["company_code", "company_name"]


def _dated() -> Column:
    return F.col("trading_year").isNotNull() & F.col("trading_month").isNotNull()


def company_period_bounds(records: DataFrame) -> DataFrame:
    """Per (code, name): smallest and largest year and, independently, month.

    NULL names form their own group per code.
    """
    return records.groupBy(*LISTING_KEYS).agg(
        F.min("trading_year").alias("min_year"),
        F.max("trading_year").alias("max_year"),
        F.min("trading_month").alias("min_month"),
        F.max("trading_month").alias("max_month"),
    )


def listing_periods(records: DataFrame) -> DataFrame:
    """One aggregation per named listing with bounds and boundary prices.

    Periods are compared as ``year * 12 + month``; ``min_by``/``max_by`` over
    that integer pick the opening of the first dated row and the closing of
    the last, and keep the aggregation hash-based with fixed-width buffers.
    Rows of one listing and period are copies, so any row of a period carries
    that period's prices.
    """
    period = F.when(_dated(), F.col("trading_year") * 12 + F.col("trading_month"))
    first = F.min(period)
    last = F.max(period)
    return (
        records.where(F.col("company_name").isNotNull())
        .groupBy(*LISTING_KEYS)
        .agg(
            F.min("trading_year").alias("min_year"),
            F.max("trading_year").alias("max_year"),
            F.min("trading_month").alias("min_month"),
            F.max("trading_month").alias("max_month"),
            first.alias("_first"),
            last.alias("_last"),
            F.min_by("opening", period).alias("first_opening"),
            F.max_by("closing", period).alias("last_closing"),
        )
        .select(
            *LISTING_KEYS,
            "min_year",
            "max_year",
            "min_month",
            "max_month",
            _period_year(F.col("_first")).alias("first_year"),
            _period_month(F.col("_first")).alias("first_month"),
            _period_year(F.col("_last")).alias("last_year"),
            _period_month(F.col("_last")).alias("last_month"),
            "first_opening",
            "last_closing",
        )
        .withColumn(
            "has_bounded_start",
            F.coalesce(
                (F.col("first_year") == F.col("min_year"))
                & (F.col("first_month") == F.col("min_month")),
                F.lit(False),
            ),
        )
        .withColumn(
            "has_bounded_end",
            F.coalesce(
                (F.col("last_year") == F.col("max_year"))
                & (F.col("last_month") == F.col("max_month")),
                F.lit(False),
            ),
        )
    )


def _period_year(period: Column) -> Column:
    return F.floor((period - 1) / 12).cast("int")


def _period_month(period: Column) -> Column:
    return (F.pmod(period - 1, F.lit(12)) + 1).cast("int")


def _growth_columns(periods: DataFrame) -> DataFrame:
    return periods.select(
        *LISTING_KEYS,
        F.col("first_opening").alias("start_opening"),
        F.col("last_closing").alias("end_closing"),
        percent_change("first_opening", "last_closing").alias("growth_percent"),
    )


def company_growth(records: DataFrame, bounds: str = "independent") -> DataFrame:
    """Percent change from the start opening to the end closing, per listing.

    ``bounds="independent"`` keeps only listings whose (min year, min month)
    and (max year, max month) both have rows; ``"chronological"`` uses the
    first and last traded months.  The independent result is a subset of the
    chronological one with identical values.
    """
    periods = listing_periods(records)
    if bounds == "independent":
        periods = periods.where(F.col("has_bounded_start") & F.col("has_bounded_end"))
    elif bounds == "chronological":
        periods = periods.where(F.col("first_year").isNotNull())
    else:
        raise ValueError(f"unknown bounds mode {bounds!r}")
    return _growth_columns(periods)


def growth_dropped_by_bounds(records: DataFrame) -> DataFrame:
    """Listings with a first and last traded month but no independent-bounds growth."""
    return listing_periods(records).where(
        F.col("first_year").isNotNull()
        & ~(F.col("has_bounded_start") & F.col("has_bounded_end"))
    ).select(
        *LISTING_KEYS,
        F.col("first_year"),
        F.col("first_month"),
        F.col("last_year"),
        F.col("last_month"),
    )


def growth_order(value: str = "growth_percent") -> list[Column]:
    """Best first, NULL last, then code and name by code point."""
    return [
        F.col(value).desc_nulls_last(),
        F.col("company_code").asc_nulls_first(),
        F.col("company_name").asc_nulls_first(),
    ]


def top_k(df: DataFrame, order: list[Column], k: int, columns: list[str]) -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``position``.

    ``orderBy`` next to ``limit`` plans as a per-partition top-k
    (``TakeOrderedAndProject``); only ``k`` rows per task reach the final
    merge, and the numbering runs over those ``k`` rows alone.
    """
    top = df.orderBy(*order).limit(k)
    position = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(position.alias("position"), *columns)


def top_growth_companies(records: DataFrame, n: int = 10, bounds: str = "independent") -> DataFrame:
    """The ``n`` listings with the highest growth percent."""
    return top_k(
        company_growth(records, bounds),
        growth_order(),
        n,
        ["company_code", "growth_percent"],
    )


def positive_growth_companies(records: DataFrame, listings: DataFrame | None = None) -> DataFrame:
    """Listings whose end closing exceeds their start opening, with attributes.

    The test is on prices, so a zero start opening with a positive closing
    passes with NULL growth.  One row per distinct (headquarters,
    sub-industry) of the listing's monthly rows.

    When the ``listings`` the records were built from are given, the
    attributes are read from them: a listing with growth has monthly rows for
    every one of its listing rows, so the distinct pairs are the same, and the
    price file is not aggregated a second time for them.
    """
    gainers = company_growth(records).where(
        F.col("end_closing") - F.col("start_opening") > 0
    )
    if listings is None:
        source = records.select(*LISTING_KEYS, "headquarters", "sub_industry")
    else:
        source = listings.select(
            F.col("code").alias("company_code"),
            F.col("name").alias("company_name"),
            headquarters_city(F.col("headquarter")).alias("headquarters"),
            "sub_industry",
        )
    attributes = source.distinct()
    return gainers.join(attributes, LISTING_KEYS, "inner").select(
        "headquarters", "sub_industry", "company_code", "company_name", "growth_percent"
    )


def boundary_period_records(records: DataFrame) -> DataFrame:
    """Monthly rows at each named listing's start and end periods, tagged by edge.

    The bounds come from a window over the listing, so the monthly rows are
    read once; a row at both edges appears once per edge.
    """
    w = Window.partitionBy(*LISTING_KEYS)
    bounded = records.where(F.col("company_name").isNotNull()).select(
        "*",
        F.min("trading_year").over(w).alias("_min_year"),
        F.max("trading_year").over(w).alias("_max_year"),
        F.min("trading_month").over(w).alias("_min_month"),
        F.max("trading_month").over(w).alias("_max_month"),
    )
    at_start = (F.col("trading_year") == F.col("_min_year")) & (
        F.col("trading_month") == F.col("_min_month")
    )
    at_end = (F.col("trading_year") == F.col("_max_year")) & (
        F.col("trading_month") == F.col("_max_month")
    )
    edges = F.filter(
        F.array(F.when(at_start, F.lit("start")), F.when(at_end, F.lit("end"))),
        lambda e: e.isNotNull(),
    )
    cols = [c for c in records.columns]
    return bounded.select(F.explode(edges).alias("edge"), *cols)


def listing_yearly_returns(records: DataFrame) -> DataFrame:
    """Per named listing and calendar year: growth within the year.

    From the mean opening of the year's first traded month to the mean
    closing of its last traded month, as a percentage rounded once (NULL for
    a zero or NULL opening or a NULL closing).  Rows without a readable date
    are left out.  One hash aggregation per listing and year: ``min_by`` and
    ``max_by`` over the month pick the boundary prices, and rows of one
    listing and month are copies, so any of them carries that month's prices.
    """
    years = (
        records.where(F.col("company_name").isNotNull() & _dated())
        .groupBy(*LISTING_KEYS, "trading_year")
        .agg(
            F.min("trading_month").alias("first_month"),
            F.max("trading_month").alias("last_month"),
            F.min_by("opening", "trading_month").alias("opening"),
            F.max_by("closing", "trading_month").alias("closing"),
        )
    )
    return years.select(
        *LISTING_KEYS,
        "trading_year",
        "first_month",
        "last_month",
        "opening",
        "closing",
        percent_change("opening", "closing").alias("growth_percent"),
    )


def listing_monthly_returns(records: DataFrame) -> DataFrame:
    """Month-over-month closing return per named listing.

    For each traded month of a listing: its mean closing, the mean closing of
    the listing's previous traded month, and the percent change between them
    (rounded once; NULL for the first month or a NULL/zero previous closing).
    Copies of a listing-month collapse first, so the window over each
    listing holds at most one row per month.
    """
    months = (
        records.where(F.col("company_name").isNotNull() & _dated())
        .select(*LISTING_KEYS, "trading_year", "trading_month", "closing")
        .distinct()
    )
    w = Window.partitionBy(*LISTING_KEYS).orderBy("trading_year", "trading_month")
    with_previous = months.withColumn("previous_closing", F.lag("closing").over(w))
    return with_previous.select(
        *LISTING_KEYS,
        "trading_year",
        "trading_month",
        "closing",
        "previous_closing",
        percent_change("previous_closing", "closing").alias("return_percent"),
    )


def listing_yearly_volatility(records: DataFrame) -> DataFrame:
    """Per named listing and year: the sample standard deviation of its monthly returns, in percentage points.

    A month's return is measured from the listing's previous month with a
    closing, also across a gap or a change of year, and is missing for the
    first month and after a zero.  Fewer than two returns have no spread.
    """
    months = records.where(F.col("company_name").isNotNull() & _dated() & F.col("closing").isNotNull()).select(
        *LISTING_KEYS, "trading_year", "trading_month", "closing").distinct()
    previous = F.lag("closing").over(Window.partitionBy(*LISTING_KEYS).orderBy("trading_year", "trading_month"))
    gain = (F.col("closing") - F.col("previous")) * 100 / F.nullif("previous", F.lit(0.0))
    spread = F.when(F.min("gain") == F.max("gain"), 0.0).otherwise(F.stddev_samp("gain"))
    return months.withColumn("previous", previous).withColumn("gain", gain).groupBy(*LISTING_KEYS, "trading_year").agg(
        F.count("gain").alias("returns"), F.when(F.count("gain") > 1, spread).alias("volatility"))


def top_growth_follow_up(records: DataFrame, n: int = 10) -> DataFrame:
    """Per year: how the previous year's ``n`` fastest-growing tickers did, beside all tickers.

    A ticker's growth in a year runs from the opening of its first month in it
    to the closing of its last.  Only picks with a growth in the following year
    count in their mean.
    """
    yearly = records.where(_dated()).groupBy("company_code", "trading_year").agg(
        percent_change(F.min_by("opening", "trading_month"), F.max_by("closing", "trading_month")).alias("growth")).where("growth is not null")
    best = Window.partitionBy("trading_year").orderBy(F.desc("growth"), "company_code")
    # Spark keeps only the first n rows of a year in each task before it shuffles for this rank.
    picked = yearly.withColumn("place", F.row_number().over(best)).where(F.col("place") <= n).select(
        "company_code", (F.col("trading_year") + 1).alias("trading_year"), F.lit(True).alias("picked"))
    picks = picked.groupBy("trading_year").agg(F.count("*").cast("int").alias("picks"))
    followed = yearly.join(picked, ["company_code", "trading_year"], "left").groupBy("trading_year").agg(
        F.count("picked").cast("int").alias("followed"), mean_half_up(F.when(F.col("picked"), F.col("growth"))).alias("picks_growth"),
        mean_half_up("growth").alias("all_growth"))
    return followed.join(picks, "trading_year").select("trading_year", "picks", "followed", "picks_growth", "all_growth")


def listing_drawdown(records: DataFrame) -> DataFrame:
    """Per named listing: the largest fall of the monthly mean closing from a prior peak.

    Over the listing's traded months with a closing, in time order, the peak
    at each month is the highest closing so far (the earliest month on ties)
    and the drawdown is ``(closing - peak) * 100 / peak``, rounded once.  The
    result is the month with the lowest drawdown (the earliest on ties), with
    its peak month; a listing that never falls reports 0 at its first month.
    The windows run per listing over at most one row per month.
    """
    period = F.col("trading_year") * 12 + F.col("trading_month") - 1
    months = (
        records.where(
            F.col("company_name").isNotNull() & _dated() & F.col("closing").isNotNull()
        )
        .select(*LISTING_KEYS, period.alias("_p"), "closing")
        .distinct()
    )
    w = Window.partitionBy(*LISTING_KEYS).orderBy("_p").rowsBetween(Window.unboundedPreceding, 0)
    peak = F.max(F.struct(F.col("closing"), (-F.col("_p")).alias("_neg"))).over(w)
    with_peak = months.withColumn("_peak", peak)
    drawdown = percent_change("_peak.closing", "closing")
    worst = with_peak.groupBy(*LISTING_KEYS).agg(
        F.min(
            F.struct(drawdown.alias("dd"), F.col("_p").alias("p"), (-F.col("_peak._neg")).alias("peak_p"))
        ).alias("_w")
    )
    return worst.select(
        *LISTING_KEYS,
        _period_year(F.col("_w.peak_p") + 1).alias("peak_year"),
        _period_month(F.col("_w.peak_p") + 1).alias("peak_month"),
        _period_year(F.col("_w.p") + 1).alias("trough_year"),
        _period_month(F.col("_w.p") + 1).alias("trough_month"),
        F.col("_w.dd").alias("drawdown_percent"),
    )
