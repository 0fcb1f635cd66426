"""Numbering feed lines, and growth of very small prices, on made-up rows."""

import os

from bourse.operators import records


def write(path, data):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as file:
        file.write(data)


def test_growth_of_very_small_prices(spark):
    rows = [("AAAAA", "A", 2020, 1, 1e-9, 2e-9), ("BBBBB", "B", 2020, 1, 3e-12, 4e-12), ("CCCCC", "C", 2020, 1, 1e9, 1.5e9)]
    feed = spark.createDataFrame(
        rows, "company_code string, company_name string, trading_year int, trading_month int, opening double, closing double")
    got = {r.company_code: r.growth_percent for r in records.record_top_growth(feed).collect()}
    assert got == {"AAAAA": 100.0, "BBBBB": 33.33, "CCCCC": 50.0}
