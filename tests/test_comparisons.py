"""Indexes, betas, reconciliation, revisions and the price table on rows made up for the tests."""

import os

import numpy as np
import pytest

from bourse.operators import comparisons, sectors
from bourse.plans import batch
from bourse.plans.duckdb_sql import SECTOR_PRICE_INDEX_SQL
from bourse.schemas import MONTHLY_COLUMNS
from tests.conftest import data_root
from tests.oracle import duckdb_rows

RECORD = ("trading_year int, trading_month int, company_code string, company_name string, headquarters string, sector string, "
          "sub_industry string, opening double, closing double, low double, high double, volume double")


def records(spark, rows):
    """Records from (sector, code, year, month, closing)."""
    return spark.createDataFrame([(y, m, c, c, "x", s, "y", 1.0, p, 1.0, 1.0, 1.0) for s, c, y, m, p in rows], RECORD).select(*MONTHLY_COLUMNS)


def test_index_skips_months_and_ignores_leavers(spark):
    rows = [("s", "A", 2020, 11, 10.0), ("s", "B", 2020, 11, 90.0), ("s", "A", 2021, 1, 12.0), ("s", "C", 2021, 1, 5.0),
            ("s", "D", 2021, 2, 7.0), ("s", "D", 2021, 3, 14.0), ("s", "A", 2020, 11, 10.0), (None, "E", 2021, 1, 1.0), ("s", "A", 2021, 4, None)]
    found = sorted(map(tuple, comparisons.sector_price_index(records(spark, rows)).collect()))
    assert found == [("s", 2020, 11, 2, 0, 100.0), ("s", 2021, 1, 2, 1, 120.0), ("s", 2021, 2, 1, 0, 120.0), ("s", 2021, 3, 1, 1, 240.0)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_index_equals_sql(spark, folder):
    path = os.path.join(data_root(), folder)
    found = sorted(map(tuple, batch.sector_price_index(spark, path).collect()))
    _, wanted = duckdb_rows(path, SECTOR_PRICE_INDEX_SQL)
    assert [r[:5] for r in found] == [r[:5] for r in sorted(wanted)]
    assert [r[5] for r in found] == pytest.approx([r[5] for r in sorted(wanted)])


def test_missing_industries_are_no_subtotals(spark):
    rows = [("s", "A", 2020, 1, 1.0), ("s", "A", 2020, 12, 3.0), (None, "B", 2020, 1, 1.0), (None, "B", 2020, 12, 6.0), ("t", "C", 2020, 12, 9.0)]
    found = {tuple(r)[:4]: r.growth for r in sectors.industry_growth_report(records(spark, rows)).collect()}
    assert found == {("sub_industry", "s", "y", 2020): 2.0, ("sub_industry", None, "y", 2020): 5.0, ("sector", "s", None, 2020): 2.0,
                     ("sector", None, None, 2020): 5.0, ("market", None, None, 2020): 5.0}


def test_beta_equals_a_least_squares_fit(spark):
    rng = np.random.default_rng(1)
    prices = {c: np.cumprod(1 + rng.normal(0, 0.1, 12)) * 50 for c in "ABC"}
    rows = [("s", c, 2020, m + 1, float(p)) for c, series in prices.items() for m, p in enumerate(series)]
    found = {r.company_code: r for r in comparisons.listing_market_beta(records(spark, rows + rows[:3])).collect()}
    gains = {c: p[1:] / p[:-1] - 1 for c, p in prices.items()}
    market = np.mean(list(gains.values()), axis=0)
    for c in "ABC":
        assert found[c].months == 11 and found[c].beta == pytest.approx(np.polyfit(market, gains[c], 1)[0])
    alone = comparisons.listing_market_beta(records(spark, rows[:12])).first()
    assert alone.beta == pytest.approx(1)
    assert comparisons.listing_market_beta(records(spark, rows[:2])).first().beta is None


def test_reconciliation_has_every_status(spark):
    computed = records(spark, [("s", "A", 2020, 1, 2.35), ("s", "B", 2020, 1, 3.0), ("s", "C", 2020, 1, None), ("s", "A", 2020, 1, 2.35)])
    published = records(spark, [("t", "A", 2020, 1, 2.345), ("t", "B", 2020, 1, 1e30), ("t", "a", 2020, 1, 3.0), ("t", "C", 2020, 2, 3.0)])
    found = {tuple(r)[:3]: tuple(r)[3:] for r in comparisons.reconcile_records(published, computed).collect()}
    assert found == {("A", 2020, 1): ("equal", []), ("B", 2020, 1): ("different", ["closing"]), ("a", 2020, 1): ("only_published", []),
                     ("C", 2020, 2): ("only_published", []), ("C", 2020, 1): ("only_computed", [])}
