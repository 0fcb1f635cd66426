"""Sketch-based summaries stay within their stated error on the shared tables."""

import os

import pytest
from pyspark.sql import functions as F

from bourse.operators import approx, growth, monthly
from bourse.sources.files import read_table
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def records(spark, request):
    folder = os.path.join(data_root(), request.param)
    return monthly.monthly_stock_data(
        read_table(spark, folder, "listings"), read_table(spark, folder, "daily_quotes")
    ).cache()


def test_growth_quartiles_within_rank_error(records):
    values = sorted(
        r.growth_percent for r in growth.company_growth(records).collect() if r.growth_percent is not None
    )
    q = approx.growth_percentiles_approx(records).first()
    n = len(values)
    if n == 0:
        assert (q.p25, q.p50, q.p75) == (None, None, None)
        return
    slack = max(1, 0.01 * n)
    for frac, got in ((0.25, q.p25), (0.5, q.p50), (0.75, q.p75)):
        assert got in values
        rank = sum(1 for v in values if v <= got)
        assert abs(rank - frac * n) <= slack + 1
    assert q.p25 <= q.p50 <= q.p75


def test_distinct_listings_close_to_exact(records):
    exact = {
        r.sector: r.n
        for r in records.where(F.col("sector").isNotNull())
        .groupBy("sector")
        .agg(F.countDistinct("company_code").alias("n"))
        .collect()
    }
    got = {r.sector: r.listings for r in approx.distinct_listings_per_sector_approx(records).collect()}
    assert set(got) == set(exact)
    for sector, n in exact.items():
        if n <= 20:
            assert got[sector] == n
        else:
            assert abs(got[sector] - n) <= 0.05 * n + 1
