"""Sketch-based summaries that stay cheap at any scale."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.operators.growth import company_growth

# percentile_approx accuracy: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000
# HLL sketch size (log2 of buckets): about 0.8% standard error; small
# cardinalities are held as an exact list of hashes.
HLL_LG_K = 14


def growth_percentiles_approx(records: DataFrame) -> DataFrame:
    """Approximate quartiles of growth percent over all listings."""
    growth = company_growth(records)
    q = F.percentile_approx(
        F.col("growth_percent"), [0.25, 0.5, 0.75], PERCENTILE_ACCURACY
    )
    return growth.agg(q.alias("q")).select(
        F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75")
    )


def distinct_listings_per_sector_approx(records: DataFrame) -> DataFrame:
    """Approximate distinct tickers per sector from mergeable HLL sketches."""
    return (
        records.where(F.col("sector").isNotNull())
        .groupBy("sector")
        .agg(F.hll_sketch_agg(F.col("company_code"), HLL_LG_K).alias("sketch"))
        .select("sector", F.hll_sketch_estimate("sketch").cast("bigint").alias("listings"))
    )
