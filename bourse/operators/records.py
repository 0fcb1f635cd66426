"""Analyses over monthly records that arrive as JSON lines or messages.

Unlike the monthly records built from daily prices, feed records for one
listing and period can differ (resends, corrections, snapshots), so growth
pairs every start record with every end record.  The top-``k`` over those
pairs is found without forming them all: for a fixed opening the growth only
rises with the closing, and for a fixed closing it moves one way with the
opening within each sign class, so only the ``k`` extreme values of each
side and class can take part in a top-``k`` pair.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse.functions.numeric import percent_change
from bourse.functions.records import IS_OBJECT, decode_records, with_json_doc
from bourse.operators.growth import (
    LISTING_KEYS,
    company_period_bounds,
    growth_order,
    top_k,
)
from bourse.operators.sectors import sector_yearly_growth

# Feed numbers are taken as decimals to this many places ("as written").
FEED_PLACES = 10
# Growth compares prices as whole units of this many places.
GROWTH_PLACES = 12


def is_blank(text: Column) -> Column:
    """Empty or only spaces."""
    return F.trim(text) == ""


def decode_lines(lines: DataFrame, text: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Decode each JSON-object line into the twelve record columns.

    Lines that are blank or not one JSON object are dropped.
    """
    return decode_records(lines, F.col(text), keep, objects_only=True)


def malformed_record_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines that are not exactly one JSON object."""
    parsed = with_json_doc(lines, F.col("line"))
    obj = F.col(IS_OBJECT)
    return parsed.where(F.col("line").isNotNull() & ~is_blank(F.col("line")) & ~obj).select(
        "file_name", "line_no", "line"
    )


# Buckets for the first level of the per-listing top-k.
TOP_K_BUCKETS = 16


def _keep_first(df: DataFrame, partition: list, value: str, ascending: bool, k: int) -> DataFrame:
    """Rows of (value, copies) whose first copy ranks within ``k`` per partition.

    Ranking is by value with multiplicity: a value survives while fewer than
    ``k`` copies precede it, and keeps at most ``k`` minus that many copies.
    """
    order = F.col(value).asc() if ascending else F.col(value).desc()
    w = Window.partitionBy(*partition).orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    before = F.coalesce(F.sum("copies").over(w), F.lit(0))
    return (
        df.withColumn("_before", before)
        .where(F.col("_before") < k)
        .withColumn("copies", F.least(F.col("copies"), F.lit(k) - F.col("_before")))
        .drop("_before")
    )


def _extremes(side: DataFrame, value: str, k: int, classes: list[tuple[Column, bool]]) -> DataFrame:
    """Distinct values with copy counts (``side``), limited to the ``k`` extreme
    values (by multiplicity) of each class, per listing.

    Each value is tagged with every class it belongs
    to and a sort key (the value, negated for descending classes), and all
    classes are ranked together in two levels: within ``TOP_K_BUCKETS`` hash
    buckets of the values, then across the at most ``k`` survivors of each
    bucket, so no task sorts more than a bucket of one listing's values.
    """
    counted = side
    v = F.col(value)
    memberships = F.filter(
        F.array(
            *[
                F.when(cond, F.struct(F.lit(i).alias("cls"), (v if asc else -v).alias("key")))
                for i, (cond, asc) in enumerate(classes)
            ]
        ),
        lambda m: m.isNotNull(),
    )
    tagged = counted.select(
        *LISTING_KEYS, value, "copies", F.explode(memberships).alias("_m")
    ).select(
        *LISTING_KEYS,
        value,
        "copies",
        F.col("_m.cls").alias("_cls"),
        F.col("_m.key").alias("_key"),
        F.pmod(F.xxhash64(v), F.lit(TOP_K_BUCKETS)).alias("_bucket"),
    )
    local = _keep_first(tagged, [*LISTING_KEYS, "_cls", "_bucket"], "_key", True, k)
    top = _keep_first(local, [*LISTING_KEYS, "_cls"], "_key", True, k)
    # A value in several classes keeps the largest number of copies it earned.
    return top.groupBy(*LISTING_KEYS, value).agg(F.max("copies").alias("copies"))


def record_growth_candidates(records: DataFrame, k: int) -> DataFrame:
    """Start/end record pairs per named listing that can reach the top ``k``.

    One row per such pair of records (identical pairs repeated, at most ``k``
    times).

    Bounds are independent (smallest year and, separately, smallest month).
    """
    named = records.where(F.col("company_name").isNotNull())
    # Records are counted per listing, period and price pair first: resends
    # collapse map-side, and the bounds and the start/end rows below both read
    # this one aggregate, so the records are decoded and shuffled once.
    period = [*LISTING_KEYS, "trading_year", "trading_month"]
    counted = named.groupBy(*period, "opening", "closing").agg(
        F.count(F.lit(1)).alias("copies")
    )
    bounds = company_period_bounds(counted).alias("b")
    r = counted.alias("r")
    on = [F.col(f"r.{key}").eqNullSafe(F.col(f"b.{key}")) for key in LISTING_KEYS]
    bounded = r.join(bounds, on, "inner").select(
        *[F.col(f"r.{key}").alias(key) for key in LISTING_KEYS],
        F.col("r.trading_year").alias("trading_year"),
        F.col("r.trading_month").alias("trading_month"),
        F.col("r.opening").alias("opening"),
        F.col("r.closing").alias("closing"),
        F.col("r.copies").alias("copies"),
        F.col("b.min_year").alias("_min_year"),
        F.col("b.max_year").alias("_max_year"),
        F.col("b.min_month").alias("_min_month"),
        F.col("b.max_month").alias("_max_month"),
    )
    # Null-safe comparisons, with the bounds' non-NULL test kept on the bounds
    # side: an ordinary equality would let the optimizer infer NOT NULL
    # filters and push them into only this branch of the shared aggregate,
    # which would stop the two branches from reusing one shuffle.
    at_start = (
        F.col("_min_year").isNotNull()
        & F.col("_min_month").isNotNull()
        & F.col("trading_year").eqNullSafe(F.col("_min_year"))
        & F.col("trading_month").eqNullSafe(F.col("_min_month"))
    )
    at_end = (
        F.col("_max_year").isNotNull()
        & F.col("_max_month").isNotNull()
        & F.col("trading_year").eqNullSafe(F.col("_max_year"))
        & F.col("trading_month").eqNullSafe(F.col("_max_month"))
    )
    starts = (
        bounded.where(at_start).groupBy(*LISTING_KEYS, "opening").agg(F.sum("copies").alias("copies"))
    )
    ends = bounded.where(at_end).groupBy(*LISTING_KEYS, "closing").agg(F.sum("copies").alias("copies"))

    o = F.col("opening")
    start_classes = [
        (o > 0, True),
        (o > 0, False),
        (o < 0, True),
        (o < 0, False),
        (o == 0, True),
        (o.isNull(), True),
    ]
    c = F.col("closing")
    end_classes = [(c.isNotNull(), True), (c.isNotNull(), False), (c.isNull(), True)]
    s = _extremes(starts, "opening", k, start_classes).withColumnRenamed("copies", "_s")
    e = _extremes(ends, "closing", k, end_classes).withColumnRenamed("copies", "_e")
    sa, ea = s.alias("s"), e.alias("e")
    on = [F.col(f"s.{key}").eqNullSafe(F.col(f"e.{key}")) for key in LISTING_KEYS]
    pairs = sa.join(ea, on, "inner").select(
        *[F.col(f"s.{key}").alias(key) for key in LISTING_KEYS],
        "opening",
        "closing",
        F.least(F.col("_s") * F.col("_e"), F.lit(k)).alias("_copies"),
    )
    # Each distinct pair stands for its number of row pairs, at most k of which
    # can be in a top k.
    return pairs.select(
        *LISTING_KEYS,
        percent_change("opening", "closing", GROWTH_PLACES).alias("growth_percent"),
        F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"),
    ).drop("_copy")


def record_top_growth(records: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` growth candidates over feed records, with positions."""
    return top_k(
        record_growth_candidates(records, n),
        growth_order(),
        n,
        ["company_code", "growth_percent"],
    )


def record_sector_yearly_growth(records: DataFrame) -> DataFrame:
    """December mean closing minus January mean opening over feed records."""
    return sector_yearly_growth(records, input_places=FEED_PLACES)


def record_feed_lateness(lines: DataFrame) -> DataFrame:
    """Per feed file: how many of its records are late, resent or malformed.

    ``records`` counts lines that are single JSON objects; ``late_records``
    those whose (year, month) is before the latest (year, month) among the
    file's records; ``resent_lines`` non-blank lines whose exact text already
    arrived in an earlier file; ``malformed_lines`` non-blank lines that are
    not one JSON object.  First arrivals of each text are found by an
    aggregation and joined back.  Lines are then counted per file and month, so
    the latest month of a file is sought among its months, not its lines.
    """
    decoded = decode_records(
        lines, F.col("line"), keep=["file_name", "arrived_at", "line", IS_OBJECT]
    )
    period = F.col("trading_year") * 12 + F.col("trading_month")
    non_blank = F.col("line").isNotNull() & ~is_blank(F.col("line"))
    first_seen = (
        lines.where(non_blank).groupBy("line").agg(F.min("arrived_at").alias("_first_arrival"))
    )
    # A blank line has no first arrival and must not meet the other blank lines in one task.
    text = F.when(non_blank, F.col("line"))
    marked = decoded.withColumn("_period", period).join(
        first_seen.withColumnRenamed("line", "_text"), text == F.col("_text"), "left"
    )

    def count(test):
        return F.sum(F.when(test, 1).otherwise(0)).cast("bigint")

    obj = F.col(IS_OBJECT)
    per_month = marked.groupBy("file_name", "_period").agg(
        count(obj).alias("records"),
        count(non_blank & (F.col("arrived_at") > F.col("_first_arrival"))).alias("resent_lines"),
        count(non_blank & ~obj).alias("malformed_lines"),
    )
    latest = F.max("_period").over(Window.partitionBy("file_name"))
    late = F.when(F.col("_period") < latest, F.col("records")).otherwise(0)
    return per_month.withColumn("late_records", late).groupBy("file_name").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("records", "late_records", "resent_lines", "malformed_lines")]
    )
