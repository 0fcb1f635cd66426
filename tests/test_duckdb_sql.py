"""Every batch job equals its DuckDB DuckDB SQL on the shared tables."""

import os

import pytest

from bourse.plans import batch
from bourse.plans.duckdb_sql import DUCKDB_SQL
from tests.conftest import as_multiset, data_root
from tests.oracle import duckdb_rows

ORDERED = {"sector_worst_year", "sector_best_year", "top_growth_companies",
           "top_growth_companies_chronological", "record_top_growth", "message_top_growth"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(DUCKDB_SQL))
def test_matches_duckdb(spark, name, folder):
    path = os.path.join(data_root(), folder)
    df = getattr(batch, name)(spark, path)
    cols, expected = duckdb_rows(path, DUCKDB_SQL[name])
    assert df.columns == cols
    got = [tuple(r) for r in df.collect()]
    if name in ORDERED:
        key = "growth" if "sector" in name else "position"
        i = cols.index(key)
        if key == "position":
            assert [r[i] for r in got] == list(range(1, len(got) + 1))
        else:
            vals = [r[i] for r in got]
            assert vals == sorted(vals, reverse=(name == "sector_best_year"))
    assert as_multiset(got) == as_multiset(expected)
