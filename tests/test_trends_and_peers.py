"""Peers, average crossings and attribute histories on rows made up for the tests."""

import datetime
import json
import random

from bourse.operators.history import company_attribute_history
from bourse.operators.peers import listing_peers, listing_spans
from bourse.operators.trends import moving_average_crossings
from bourse.schemas import MESSAGE_SCHEMA
from tests.fixtures import listings_df, quotes_df

START = datetime.date(2020, 1, 1)


def quote(code, day, close=1.0):
    date = START + datetime.timedelta(days=day)
    return (code, f"{date.day}/{date.month}/{date.year}", 1.0, close, 1.0, 1.0, 1.0)


def closest(own, others):
    """Number of overlapping spans, and the longest overlap with its lowest code."""
    shared = [(min(own[1], last) - max(own[0], first) + 1, code) for code, (first, last) in others.items()]
    found = sorted((-days, code) for days, code in shared if days > 0)
    return (len(found), found[0][1], -found[0][0]) if found else (0, None, 0)


def test_peers_equal_all_pairs(spark):
    draw = random.Random(7)
    groups = {"many": 70, "few": 2, "one": 1}
    spans = {}
    for group, size in groups.items():
        for i in range(size):
            first = draw.randrange(40)
            spans[group, f"{group}{i:02d}"] = (first, first + draw.choice([0, 1, 5, 20, 20]))
    listed = [(code, code, "x", "s", group) for group, code in spans] * 2 + [("none00", "n", "x", "s", "one"), ("many00", "m", "x", "s", None)]
    quotes = [quote(code, day) for (_, code), span in spans.items() for day in span] + [("one00", "31/2/1999", 1.0, 1.0, 1.0, 1.0, 1.0)]
    found = {(r.sub_industry, r.company_code): tuple(r)[2:] for r in listing_peers(listing_spans(listings_df(spark, listed), quotes_df(spark, quotes))).collect()}
    assert found == {
        (group, code): (START + datetime.timedelta(days=span[0]), START + datetime.timedelta(days=span[1]),
                        *closest(span, {c: s for (g, c), s in spans.items() if g == group and c != code}))
        for (group, code), span in spans.items()}


def test_no_peers_without_rows(spark):
    assert listing_peers(listing_spans(listings_df(spark, []), quotes_df(spark, []))).count() == 0


def test_crossings_skip_equal_averages_and_missing_days(spark):
    closes = [5.0, 5.0, 5.0, 5.0, 8.0, 8.0, 8.0, 8.0, 2.0, None, 2.0, 9.0]
    rows = [quote("A", day, close) for day, close in enumerate(closes)] + [quote("A", 8, 2.0), quote("B", 0, 1e30), quote("B", 1, 3.0)]
    found = [tuple(r) for r in moving_average_crossings(quotes_df(spark, rows), short=1, long=2).orderBy("trading_date").collect()]
    # The first difference, on day 4, is no crossing; the equal days 5 to 7 do not hide the fall on day 8.
    assert found == [("A", START + datetime.timedelta(days=8), "down", 2.0, 5.0), ("A", START + datetime.timedelta(days=11), "up", 9.0, 5.5)]


def test_crossings_work_out_each_mean_once(spark):
    closes = [8.0, 8.0, 2.0, 9.0, 9.0, 1.0]
    rows = [quote("A", 3 * day, close) for day, close in enumerate(closes)]
    # Days without a usable close, before, between and after the others: made up for the test.
    unusable = [quote("A", day, close) for day, close in [(-1, None), (1, float("nan")), (4, 1e30), (7, None), (8, -1e30), (16, float("nan"))]]
    crossings = moving_average_crossings(quotes_df(spark, unusable + rows), short=1, long=2)
    found = [tuple(r)[1:3] for r in crossings.orderBy("trading_date").collect()]
    assert found == [(START + datetime.timedelta(days=9), "up"), (START + datetime.timedelta(days=15), "down")]
    steps = crossings._jdf.queryExecution().executedPlan().toString().splitlines()
    assert sum("try_cast(" in step for step in steps) == 1


def test_history_keeps_known_values_and_counts_returns(spark):
    def message(offset, hours, sector, partition=0, **more):
        record = {"company_code": "A", "company_name": "Alpha", "sector": sector, **more}
        at = datetime.datetime(2024, 1, 1) + datetime.timedelta(hours=hours)
        values = {"value": json.dumps(record).encode(), "topic": "t", "partition": partition, "offset": offset, "timestamp": at, "timestampType": 0}
        return tuple(values.get(field.name) for field in MESSAGE_SCHEMA)

    rows = [message(1, 0, None), message(2, 0, "Tech"), message(3, 5, None), message(4, 5.5, "Tech"), message(5, 9, "Energy"),
            message(6, 9, "Tech", partition=1), message(7, 30, "Tech", headquarters="Oslo"), message(8, 31, "x", company_code=None)]
    found = company_attribute_history(spark.createDataFrame(rows, MESSAGE_SCHEMA)).orderBy("version").collect()
    assert [(r.version, r.sector, r.headquarters) for r in found] == [
        (1, None, None), (2, "Tech", None), (3, "Energy", None), (4, "Tech", None), (5, "Tech", "Oslo")]
    assert [r.valid_to for r in found] == [*[r.valid_from for r in found[1:]], None]
