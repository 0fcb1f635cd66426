"""Feed records beside the message log, weekly counts, volatility and odd numbers, on rows made up for the tests."""

import datetime
import os
import random

import pytest

from bourse.operators import channels, growth, messages, monthly, records, sectors
from bourse.plans.sql import preview
from bourse.schemas import MESSAGE_SCHEMA, MONTHLY_COLUMNS
from bourse.streaming.volumes import read_weekly_counts, stream_weekly_counts
from tests.test_comparisons import RECORD
from tests.test_comparisons import records as made_up_records

START = datetime.datetime(2021, 1, 4)  # a Monday


def log(spark, rows):
    """Messages from (partition, offset, hours after START, value)."""
    return spark.createDataFrame(
        [(None, None if v is None else bytearray(v.encode()), "t", p, o, START + datetime.timedelta(hours=h), 0) for p, o, h, v in rows], MESSAGE_SCHEMA)


def test_last_published_equals_a_search(spark):
    rng = random.Random(3)
    sent = [(p, o, rng.choice([0, 0.25, 1, 1.5, 5, 30]), f'{{"company_code":"{rng.choice("AB")}","closing":{o}}}') for p in (0, 1) for o in range(12)]
    lines = [("f", n, f'{{"company_code":"{rng.choice("ABC")}"}}', START + datetime.timedelta(hours=rng.choice([-1, 0, 1, 1.5, 2, 40]))) for n in range(30)]
    lines += [("f", 30, '{"company_code":null}', START), ("f", 31, "no record", START), ("f", 32, None, START)]
    frame = spark.createDataFrame(lines, "file_name string, line_no int, line string, arrived_at timestamp")
    found = {r.line_no: (r.partition, r.offset, r.published_closing) for r in channels.record_last_published(frame, log(spark, sent)).collect()}

    def latest(line, at):
        known = [(h, p, o) for p, o, h, v in sent if v[17] == line[17] and START + datetime.timedelta(hours=h) <= at]
        return (*max(known)[1:], float(max(known)[2])) if known else (None, None, None)

    assert found == {n: latest(line, at) for _, n, line, at in lines[:30]}


WEEKS = [(0, 0, 0, "x"), (0, 1, 200, None), (0, 2, 32, "{}"), (0, 3, 31.9, "{}"), (1, 0, -1, "{}"), (0, 4, 30, "{}"), (0, 5, 400, "{}"), (1, 1, 500, "{}")]
COUNTS = [("2020-12-28", 1, 0), ("2021-01-04", 2, 2), ("2021-01-11", 1, 0), ("2021-01-18", 2, 0)]


@pytest.mark.parametrize("block", [1, 100])
def test_weekly_counts(spark, block):
    found = messages.weekly_message_counts(log(spark, WEEKS), block).collect()
    assert sorted((str(r.week_start), r.on_time, r.late) for r in found) == COUNTS


@pytest.mark.parametrize("cut", [2, 3, 8])
def test_weekly_counts_across_a_restart(spark, scratch, cut):
    for part in (WEEKS[:cut], WEEKS[cut:]):
        if part:
            log(spark, part).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema(MESSAGE_SCHEMA).parquet(f"{scratch}/in")
        stream_weekly_counts(stream, f"{scratch}/out", f"{scratch}/chk", "available_now").awaitTermination()
    assert sorted((str(r.week_start), r.on_time, r.late) for r in read_weekly_counts(spark, f"{scratch}/out").collect()) == COUNTS


def test_volatility_crosses_gaps_and_skips_zeros(spark):
    rows = [("s", "A", 2020, 1, 10.0), ("s", "A", 2020, 3, 11.0), ("s", "A", 2020, 4, 0.0), ("s", "A", 2020, 5, 5.0),
            ("s", "A", 2021, 1, 10.0), ("s", "A", 2021, 2, 20.0), ("s", "A", 2022, 1, 20.0), ("s", "A", 2020, 1, 10.0), ("s", "A", 2020, 2, None)]
    found = {r.trading_year: (r.returns, r.volatility) for r in growth.listing_yearly_volatility(made_up_records(spark, rows)).collect()}
    assert found == {2020: (2, pytest.approx(110 / 2**0.5)), 2021: (2, 0.0), 2022: (1, None)}


def test_follow_up_of_last_years_picks(spark):
    # All openings are 1, so a closing of 2 is a growth of 100 percent.
    rows = [("s", "A", 2020, 2, 9.0), ("s", "A", 2020, 12, 5.0), ("s", "B", 2020, 1, 3.0), ("s", "C", 2020, 1, 3.0), ("s", "A", 2021, 1, 2.0),
            ("s", "C", 2021, 1, 4.0), ("s", "A", 2021, 1, 2.0), ("s", "B", 2023, 1, 2.0)]
    found = [tuple(r) for r in growth.top_growth_follow_up(made_up_records(spark, rows), 2).collect()]
    assert found == [(2021, 2, 1, 100.0, 200.0)]


def test_a_repeated_key_takes_its_last_value(spark):
    lines = spark.createDataFrame([("f", 1, '{"company_code":"A","company_code":"B","closing":1,"closing":"x"}')], "file_name string, line_no int, line string")
    assert [(r.company_code, r.closing) for r in records.decode_lines(lines).collect()] == [("B", None)]
    assert records.malformed_record_lines(lines).count() == 0


def test_huge_and_tiny_prices_spoil_no_other_row(spark):
    prices = {"A": (1e30, 3e30), "B": (2.0, 3.0), "C": (1e-15, 2e-15), "D": (1e300, -1e300), "E": (3.0, 1e40), "F": (0.0, 1e40)}
    rows = [(2020, m, c, c, "x", c, "y", o, p, p, p, p) for c, (o, p) in prices.items() for m in (1, 12)]
    feed = spark.createDataFrame(rows, RECORD).select(*MONTHLY_COLUMNS)
    top = {r.company_code: r.growth_percent for r in records.record_top_growth(feed, 30).collect()}
    assert top == {"A": 200.0, "B": 50.0, "C": 100.0, "D": -200.0, "E": pytest.approx(1e42 / 3), "F": None}
    by_sector = {r.sector: r.growth for r in records.record_sector_yearly_growth(feed).collect()}
    assert by_sector == {"A": pytest.approx(2e30), "B": 1.0, "C": 0.0, "D": -2e300, "E": 1e40, "F": 1e40}
    assert {r.sector: r.growth for r in sectors.sector_yearly_growth(feed).collect()} == by_sector


def test_means_of_huge_and_negative_prices(spark):
    prices = [("A", 1e33), ("A", 3e33), ("B", -0.005), ("C", 1e16), ("C", 2.0), ("D", float("nan")), ("E", -2.5), ("E", -2.52)]
    quotes = spark.createDataFrame([(c, "1/1/2020", p, p, p, p, p) for c, p in prices],
                                   "code string, trading_date string, open double, close double, low double, high double, volume double")
    found = {r.code: r.close for r in monthly.monthly_price_averages(quotes).collect()}
    assert found == {"A": 2e33, "B": -0.01, "C": 5000000000000001.0, "D": None, "E": -2.51}


def test_preview_shows_the_first_rows(spark, capsys):
    preview(spark.range(50), 3)
    shown = capsys.readouterr().out
    assert "|2  |" in shown and "|3  |" not in shown
