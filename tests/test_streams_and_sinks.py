"""Streams (drain, restart, dedup, stateful months), CSV readers and writers, plan shape."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from bourse.operators import growth, monthly, sectors
from bourse.plans import reports
from bourse.schemas import MONTHLY_SCHEMA
from bourse.sources.files import read_listings_csv, read_quotes_csv
from bourse.streaming import monthly as monthly_stream
from tests.conftest import as_multiset
from tests.fixtures import listings_df, quotes_df

# Feed records below are made up for the tests.
REC = (
    '{{"trading_year":2020,"trading_month":{m},"company_code":"{c}","comapany_name":"N{c}",'
    '"headquarters":"{hq}","opening":{o},"closing":1.5}}'
)


def write_feed(folder, name, lines):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_monthly_merge_computes_updates_once_and_reads_touched_years(spark, scratch):
    def record(year, month, code, opening, name="N"):
        return (year, month, code, name, None, "S", "I", opening, None, 1.0, 1.0, 1.0)

    path = os.path.join(scratch, "monthly")
    kept = [record(2020, 1, "A", 1.0), record(2021, 2, "A", 2.0), record(None, None, "B", 3.0)]
    replaced = [record(2021, 1, "A", 4.0), record(2021, 1, "A", 4.0), record(None, None, "A", 5.0)]
    monthly_stream.merge_months(spark, spark.createDataFrame(kept + replaced, MONTHLY_SCHEMA).coalesce(1), path)
    untouched = glob.glob(f"{path}/trading_year=2020/*.parquet")

    computed = spark.sparkContext.accumulator(0)

    def count(row):
        computed.add(1)
        return row

    new = [record(2021, 1, "A", 6.0), record(2021, 1, "A", 6.0, name=None), record(None, None, "A", 7.0), record(2022, 1, "C", 8.0)]
    updated = spark.createDataFrame(spark.sparkContext.parallelize(new, 2).map(count), MONTHLY_SCHEMA)
    monthly_stream.merge_months(spark, updated, path)
    assert as_multiset(monthly_stream.read_monthly_table(spark, path).collect()) == as_multiset(kept + new)
    assert computed.value == len(new)
    assert glob.glob(f"{path}/trading_year=2020/*.parquet") == untouched

    monthly_stream.merge_months(spark, updated.limit(0), path)
    assert as_multiset(monthly_stream.read_monthly_table(spark, path).collect()) == as_multiset(kept + new)


def test_sector_reports_share_one_aggregation(spark):
    rows = monthly.monthly_stock_data(listings_df(spark), quotes_df(spark)).collect()
    # Repeated, sectorless and undated rows, made up for the test.
    rows += [rows[0], (2020, 1, "X", "N", None, None, "I", 1.0, 2.0, 1.0, 1.0, 1.0), (None, None, "X", "N", None, "Tech", "I", 1.0, 2.0, 1.0, 1.0, 1.0)]
    read = spark.sparkContext.accumulator(0)

    def count(row):
        read.add(1)
        return row

    found = reports.growth_reports(spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(count), MONTHLY_SCHEMA))
    found = {name: report.collect() for name, report in found.items()}
    assert read.value == 2 * len(rows)  # once for the companies, once for the sectors

    yearly = sectors.sector_yearly_growth(spark.createDataFrame(rows, MONTHLY_SCHEMA))
    assert found["sector_worst_year"] == sectors.sector_worst_year(yearly).collect()
    assert found["sector_best_year"] == sectors.sector_best_year(yearly).collect()


def test_csv_readers_bind_by_header(spark, scratch):
    path = os.path.join(scratch, "listings.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("Sector,CODE,Extra,Name,HeadQuarter,sub_industry\n")
        fh.write('Tech,0070,x," Alpha, Inc ","London; UK",Soft\n')
        fh.write("Energy,BBB,y,,,\n")
        # A made-up name with doubled quotes and a line break inside the quotes.
        fh.write('Tech,CCC,z,"The ""Best""\nCo",Oslo,Soft\n')
    got = read_listings_csv(spark, path).collect()
    assert [tuple(r) for r in got] == [
        ("0070", " Alpha, Inc ", "London; UK", "Tech", "Soft"),
        ("BBB", None, None, "Energy", None),
        ("CCC", 'The "Best"\nCo', "Oslo", "Tech", "Soft"),
    ]
    qpath = os.path.join(scratch, "quotes.csv")
    with open(qpath, "w", encoding="utf-8") as fh:
        fh.write("Volume,Trading_Date,close,CODE,high,Open,low\n")
        fh.write("100,31/02/2019,1.5,AAA,2,1,3\n")
        fh.write(",,,BBB,,,\n")
    q = [tuple(r) for r in read_quotes_csv(spark, qpath).collect()]
    assert q == [("AAA", "31/02/2019", 1.0, 1.5, 3.0, 2.0, 100.0), ("BBB", None, None, None, None, None, None)]


def test_reports_replace_on_rerun(spark, scratch):
    folders = {n: os.path.join(scratch, n) for n in reports.REPORT_NAMES}
    for _ in range(2):
        back = reports.export_reports_csv(spark, listings_df(spark), quotes_df(spark), folders)
    for folder in folders.values():
        assert len(glob.glob(os.path.join(folder, "part-*"))) == 1
    top = back.where("report = 'top_growth'").collect()
    assert [r.company_code for r in top] == ["AAA", "CCB", "CCA", "BBB", "EEE"]
    db = "r_" + os.path.basename(scratch).replace("-", "_")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{os.path.join(scratch, 'wh')}'")
    records = monthly.monthly_stock_data(listings_df(spark), quotes_df(spark))
    for _ in range(2):
        reports.write_report_table(records, db, "monthly")
    assert spark.table(f"{db}.monthly").count() == 22


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [
    lambda r: growth.company_growth(r),
    lambda r: growth.top_growth_companies(r, 10),
    lambda r: growth.positive_growth_companies(r),
])
def test_plans_have_no_python_or_cartesian(spark, build):
    records = monthly.monthly_stock_data(listings_df(spark), quotes_df(spark))
    plan = _plan(build(records))
    for bad in ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_report_scans_prices_once(spark, scratch):
    path = os.path.join(scratch, "q.parquet")
    quotes_df(spark).write.parquet(path)
    records = monthly.monthly_stock_data(listings_df(spark), spark.read.parquet(path))
    from bourse.operators import sectors

    plan = _plan(sectors.sector_yearly_growth(records))
    assert plan.count("FileScan parquet") == 1
    growth_plan = spark.read.parquet(path).select("code", "open").where(F.col("code") == "AAA")
    assert "PushedFilters: [IsNotNull(code), EqualTo(code,AAA)]" in _plan(growth_plan)


def test_sql_over_views_matches_dataframe(spark):
    from bourse.plans.sql import sql_over_views

    records = monthly.monthly_stock_data(listings_df(spark), quotes_df(spark))
    got = sql_over_views(
        spark, {"stock_data": records},
        "SELECT company_code, count(*) AS n FROM stock_data WHERE headquarters = 'London' GROUP BY company_code",
    ).collect()
    assert [(r.company_code, r.n) for r in got] == [("AAA", 5)]


def test_upsert_table_merges_idempotently(spark, scratch):
    import datetime as dt

    from bourse.plans.upsert import merge_messages, read_latest_table

    # Messages made up for the test: two versions of one month, one other month.
    rec = '{{"trading_year":{y},"trading_month":1,"company_code":"A","opening":{o}}}'
    t0 = dt.datetime(2020, 1, 1)
    rows = [
        (b"A", rec.format(y=2020, o=1).encode(), "t", 0, 1, t0, 0),
        (b"A", rec.format(y=2020, o=2).encode(), "t", 0, 2, t0 + dt.timedelta(seconds=5), 0),
        (b"A", rec.format(y=2021, o=3).encode(), "t", 1, 1, t0, 0),
        (None, None, "t", 1, 2, t0, 0),
    ]
    schema = ("key binary, value binary, topic string, partition int, offset long, "
              "timestamp timestamp, timestampType int")
    log = spark.createDataFrame(rows, schema)
    path = os.path.join(scratch, "latest")
    merge_messages(spark, log.where("offset = 2 and partition = 0"), path)
    merge_messages(spark, log, path)
    merge_messages(spark, log.where("offset = 1"), path)
    got = sorted((r.trading_year, r.opening) for r in read_latest_table(spark, path).collect())
    assert got == [(2020, 2.0), (2021, 3.0)]


def test_report_command_runs_twice(spark, scratch, capsys):
    from bourse.__main__ import main

    listings_csv, prices_csv = os.path.join(scratch, "l"), os.path.join(scratch, "p")
    listings_df(spark).write.option("header", True).csv(listings_csv)
    quotes_df(spark).write.option("header", True).csv(prices_csv)
    db = "cli_" + os.path.basename(scratch).replace("-", "_")
    for _ in range(2):
        assert main(["report", listings_csv, prices_csv, db]) == 0
    top = spark.table(f"{db}.top_growth_companies").orderBy("position").collect()
    assert [r.company_code for r in top] == ["AAA", "CCB", "CCA", "BBB", "EEE"]
    assert spark.table(f"{db}.sector_worst_year").count() == 5
    assert "sector_best_year" in capsys.readouterr().out
