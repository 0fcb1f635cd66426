"""Plan hygiene for every batch job: no Cartesian products or nested-loop joins,
no Python evaluation, and the price scan reads only the columns a job needs."""

import inspect
import os
import re

import pytest

from bourse.plans import batch
from tests.conftest import data_root

JOBS = [
    name
    for name, fn in inspect.getmembers(batch, inspect.isfunction)
    if fn.__module__ == batch.__name__
    and list(inspect.signature(fn).parameters) == ["spark", "folder"]
    and name not in {"listings", "quotes", "record_lines", "message_log", "monthly_records",
                     "decoded_feed_records"}
]
# Jobs that need only the opening and closing means of the price file.
OPEN_CLOSE_ONLY = {
    "company_growth", "company_growth_chronological", "top_growth_companies",
    "top_growth_companies_chronological", "growth_dropped_by_bounds", "growth_percentiles_approx",
    "sector_month_average", "sector_yearly_growth", "sector_growth_extremes", "sector_worst_year",
    "sector_best_year", "sector_growth_ranked", "sector_growth_percent", "listing_monthly_returns", "listing_drawdown", "sector_monthly_breadth",
    "sector_rolling_growth", "listing_yearly_returns",
}
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def quote_read_schema(plan: str):
    for m in re.finditer(r"FileScan parquet \[([^\]]*)\].*?Location: [^\[]*\[[^\]]*daily_quotes", plan):
        return set(c.split("#")[0] for c in m.group(1).split(","))
    return None


@pytest.mark.parametrize("name", JOBS)
def test_job_plan(spark, name):
    folder = os.path.join(data_root(), "sf0.001")
    df = getattr(batch, name)(spark, folder)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in FORBIDDEN:
        assert bad not in plan, f"{name} plans {bad}"
    cols = quote_read_schema(plan)
    if name in OPEN_CLOSE_ONLY:
        assert cols is not None and not ({"low", "high", "volume"} & cols), f"{name} reads {cols}"
