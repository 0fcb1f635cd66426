"""Audits of the raw listing and price files.

Nothing here changes what other jobs read; every check reports rows.  Each
audit is an aggregation, so map-side partial aggregation spreads a name or
ticker that holds a large share of the rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.functions.dates import is_valid_trading_date
from bourse.schemas import LISTING_COLUMNS, QUOTE_COLUMNS

SURVIVOR_ORDER = ["code", "headquarter", "sector", "sub_industry"]


def count_listings(listings: DataFrame) -> DataFrame:
    """One row: the number of listing rows, repeats included."""
    return listings.agg(F.count(F.lit(1)).alias("listing_rows"))


def dedupe_listings_by_name(listings: DataFrame) -> DataFrame:
    """One row per name (NULL names form one group), chosen deterministically.

    The survivor is the least row by code, headquarter, sector, sub-industry,
    NULL first, found by a ``min`` over a struct, which aggregates partially
    before the shuffle.
    """
    survivor = F.min(F.struct(*[F.col(c) for c in SURVIVOR_ORDER])).alias("s")
    return (
        listings.groupBy("name")
        .agg(survivor)
        .select(
            F.col("s.code").alias("code"),
            "name",
            *[F.col(f"s.{c}").alias(c) for c in SURVIVOR_ORDER[1:]],
        )
    )


def distinct_listing_rows(listings: DataFrame) -> DataFrame:
    """Whole-row distinct; NULLs compare equal."""
    return listings.select(*LISTING_COLUMNS).distinct()


def listing_surplus_rows(listings: DataFrame) -> DataFrame:
    """Listing rows minus one copy of each name's survivor, as multisets.

    ``exceptAll`` plans as a signed count per distinct row followed by
    replication, not as a per-name sort.
    """
    return listings.select(*LISTING_COLUMNS).exceptAll(dedupe_listings_by_name(listings))


def duplicate_companies(listings: DataFrame) -> DataFrame:
    """Distinct surplus rows: dual listings, repeated deliveries, extra NULL names."""
    return listing_surplus_rows(listings).distinct()


def has_duplicate_listings(listings: DataFrame) -> DataFrame:
    """One row: whether any name (NULL included) appears on two or more rows."""
    per_name = listings.groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    return per_name.agg(
        F.coalesce(F.max(F.col("n")) > 1, F.lit(False)).alias("has_duplicates")
    )


def orphan_quotes(listings: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per quote code matching no listing code exactly: its row count."""
    per_code = quotes.groupBy("code").agg(F.count(F.lit(1)).alias("quote_rows"))
    listed = listings.select("code").distinct()
    return per_code.join(listed, "code", "left_anti")


def listings_without_quotes(listings: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per listing code matching no quote code exactly: its listing row count."""
    per_code = listings.groupBy("code").agg(F.count(F.lit(1)).alias("listing_rows"))
    quoted = quotes.select("code").distinct()
    return per_code.join(quoted, "code", "left_anti")


def unparseable_quote_dates(quotes: DataFrame) -> DataFrame:
    """Quote rows whose date is NULL or not a real ``D/M/YYYY`` day."""
    return quotes.where(~is_valid_trading_date("trading_date")).select(*QUOTE_COLUMNS)


def repeated_quote_rows(quotes: DataFrame) -> DataFrame:
    """Distinct quote rows occurring at least twice, with their number of copies."""
    return (
        quotes.groupBy(*QUOTE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def _inverted_range():
    low, high = F.col("low"), F.col("high")
    tests = [
        low > F.col("open"),
        low > F.col("close"),
        low > high,
        high < F.col("open"),
        high < F.col("close"),
    ]
    return F.greatest(*[F.coalesce(t, F.lit(False)) for t in tests])


def quote_quality_summary(listings: DataFrame, quotes: DataFrame) -> DataFrame:
    """One row of suspect-row counts over the price file, repeats counted.

    Quotes are first reduced to distinct rows with a copy count (one shuffle,
    partially aggregated); every other count is a weighted sum over those.  The
    sums are taken per code, and only these totals meet the listing codes.
    """
    distinct_rows = quotes.groupBy(*QUOTE_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies")
    )
    listed = listings.select("code").distinct().withColumn("_listed", F.lit(True))
    copies = F.col("copies")

    def weighted(test):
        return F.coalesce(F.sum(F.when(test, copies)), F.lit(0)).cast("bigint")

    totals = distinct_rows.groupBy("code").agg(
        F.coalesce(F.sum(copies), F.lit(0)).cast("bigint").alias("total_rows"),
        weighted(~is_valid_trading_date("trading_date")).alias("bad_date_rows"),
        weighted(
            F.col("open").isNull()
            | F.col("close").isNull()
            | F.col("low").isNull()
            | F.col("high").isNull()
        ).alias("null_price_rows"),
        weighted(F.col("open") == 0).alias("zero_open_rows"),
        weighted(_inverted_range()).alias("inverted_range_rows"),
        F.coalesce(F.sum(copies - 1), F.lit(0)).cast("bigint").alias("repeated_rows"),
    ).join(listed, "code", "left")

    def total(value):
        return F.coalesce(F.sum(value), F.lit(0)).cast("bigint")

    return totals.agg(
        *[
            total(F.col(c)).alias(c)
            for c in ("total_rows", "bad_date_rows", "null_price_rows", "zero_open_rows", "inverted_range_rows")
        ],
        total(F.when(F.col("_listed").isNull(), F.col("total_rows"))).alias("unlisted_rows"),
        total(F.col("repeated_rows")).alias("repeated_rows"),
    )


def quote_gap_months(quotes: DataFrame) -> DataFrame:
    """Per quote code: the months between its first and last readable quote that have none.

    Traded months are reduced to one row per code and month first; each
    code's span is then expanded month by month (bounded by the calendar,
    not by the number of quotes) and the traded months are removed with an
    anti-join.
    """
    from bourse.operators.monthly import with_trading_period

    period = F.col("trading_year") * 12 + F.col("trading_month") - 1
    traded = (
        with_trading_period(quotes)
        .where(F.col("trading_year").isNotNull())
        .select("code", period.alias("_p"))
        .distinct()
    )
    spans = traded.groupBy("code").agg(F.min("_p").alias("_first"), F.max("_p").alias("_last"))
    months = spans.select("code", F.explode(F.sequence("_first", "_last")).alias("_p"))
    gaps = months.join(traded, ["code", "_p"], "left_anti")
    return gaps.select(
        "code",
        F.floor(F.col("_p") / 12).cast("int").alias("trading_year"),
        (F.pmod(F.col("_p"), F.lit(12)) + 1).cast("int").alias("trading_month"),
    )
