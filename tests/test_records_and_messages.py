"""JSON record decoding, message encoding, quarantine and record-based growth."""

import itertools
import json
import random

import pytest
from pyspark.sql import functions as F

from bourse.operators import messages, records
from bourse.schemas import MONTHLY_COLUMNS, MONTHLY_SCHEMA

# Feed lines below are made up for the tests, including deliberately broken ones.
LINES = [
    '{"trading_year":2012,"trading_month":1,"company_code":"AAA","comapany_name":"Alpha",'
    '"headquarters":"London","sector":"Tech","sub_industry":"Soft","opening":126.00,'
    '"closing":127.5,"low":125,"high":128.25,"volume":1000}',
    '{"company_name":"Beta","trading_month":"03","trading_year":2012,"company_code":"BBB",'
    '"closing":"1.5","opening":1e1,"headquarters":null}',
    '{"comapany_name":"Both","company_name":"Other","company_code":123}',
    '{"trading_year":2012,"trading_month":2,"company_code":"A\\u00c9","comapany_name":"Z\\u00fcrich AG"}',
    '{"trading_year":2012,"trading_month":2,',
    "<<feed interrupted>>",
    '[{"trading_year":2012}]',
    '"just text"',
    "42",
    "",
    "   ",
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(
        [("f.jsonl", i + 1, line) for i, line in enumerate(LINES)],
        "file_name string, line_no int, line string",
    )


def test_decode_checks_json_types(lines):
    got = records.decode_lines(lines).collect()
    assert len(got) == 4
    first, second, third, fourth = got
    assert (first.company_name, first.opening, first.low, first.volume) == ("Alpha", 126.0, 125.0, 1000.0)
    assert second.trading_month is None and second.trading_year == 2012
    assert second.closing is None and second.opening == 10.0
    assert second.company_name == "Beta" and second.headquarters is None
    assert third.company_name == "Both" and third.company_code is None
    assert fourth.company_code == "AÉ" and fourth.company_name == "Zürich AG"


def test_malformed_lines_are_quarantined(lines):
    bad = sorted(r.line_no for r in records.malformed_record_lines(lines).collect())
    assert bad == [5, 6, 7, 8, 9]


def _messages(spark, values):
    rows = [
        (None if v is None else b"K", None if v is None else v.encode("utf-8"), "t", 0, i, None, 0)
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(
        rows,
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int",
    )


def test_message_decode_and_quarantine(spark):
    log = _messages(spark, [LINES[0], None, LINES[4], LINES[6], LINES[1]])
    decoded = messages.decode_messages(log).orderBy("offset").collect()
    assert [r.company_code for r in decoded] == ["AAA", None, None, None, "BBB"]
    assert decoded[1].key is None and decoded[0].key == "K"
    bad = {(r.offset, r.reason) for r in messages.malformed_messages(log).collect()}
    assert bad == {(1, "null_value"), (2, "not_json_object"), (3, "not_json_object")}


def test_round_trip_is_exact(spark):
    # Records made up for the test.
    rows = [
        (2020, 1, "AAA", "Zürich \"quoted\" AG", "London", "Tech ", None, 0.1, 1 / 3, 1e-7, 123456789.12, 5e20),
        (None, None, "BBB", None, None, None, None, None, None, None, None, None),
        (2021, 12, "CCC", "   ", "x", "y", "z", -0.0, 0.0, 2.5, 2.675, 1.005),
    ]
    df = spark.createDataFrame(rows, MONTHLY_SCHEMA)
    back = messages.message_round_trip(df)
    assert back.columns == MONTHLY_COLUMNS
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    encoded = messages.encode_messages(df).collect()
    doc = json.loads(encoded[0].value.decode("utf-8"))
    assert list(doc)[:4] == ["trading_year", "trading_month", "company_code", "comapany_name"]
    assert "sub_industry" not in doc
    assert encoded[0].key == b"AAA"


def _brute_force_top(rows, k):
    """All start/end pairs per listing, exactly as the definition reads."""
    from decimal import ROUND_HALF_UP, Decimal

    groups = {}
    for r in rows:
        if r["company_name"] is None:
            continue
        groups.setdefault((r["company_code"], r["company_name"]), []).append(r)
    cands = []
    for key, rs in groups.items():
        ys = [r["trading_year"] for r in rs if r["trading_year"] is not None]
        ms = [r["trading_month"] for r in rs if r["trading_month"] is not None]
        if not ys or not ms:
            continue
        start = [r for r in rs if r["trading_year"] == min(ys) and r["trading_month"] == min(ms)]
        end = [r for r in rs if r["trading_year"] == max(ys) and r["trading_month"] == max(ms)]
        for s, e in itertools.product(start, end):
            o, c = s["opening"], e["closing"]
            if o is None or c is None or o == 0:
                g = None
            else:
                q = (Decimal(repr(c)) - Decimal(repr(o))) * 100 / Decimal(repr(o))
                g = float(q.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
            cands.append((key[0], key[1], g))
    cands.sort(key=lambda t: (t[2] is None, -(t[2] or 0), t[0] is not None, t[0] or "", t[1]))
    return [(i + 1, c[0], c[2]) for i, c in enumerate(cands[:k])]


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_pruned_top_growth_equals_all_pairs(spark, seed):
    rng = random.Random(seed)
    values = [None, 0.0, -2.5, -1.0, 0.5, 1.0, 1.25, 2.0, 3.3, 10.0, 100.0]
    rows = []
    for code in ["A", "B", "C", None]:
        for name in ["n1", "n2", None]:
            for _ in range(rng.randint(0, 30)):
                rows.append({
                    "trading_year": rng.choice([2020, 2021, None]),
                    "trading_month": rng.choice([1, 6, 12, None]),
                    "company_code": code, "company_name": name,
                    "headquarters": None, "sector": None, "sub_industry": None,
                    "opening": rng.choice(values), "closing": rng.choice(values),
                    "low": None, "high": None, "volume": None,
                })
    df = spark.createDataFrame([tuple(r[c] for c in MONTHLY_COLUMNS) for r in rows], MONTHLY_SCHEMA)
    for k in (3, 10):
        got = [tuple(r) for r in records.record_top_growth(df, k).collect()]
        assert got == _brute_force_top(rows, k)


def test_record_sector_growth_counts_repeats(spark):
    # Records made up for the test.
    rows = [
        (2020, 1, "A", "a", None, "S", None, 10.0, None, None, None, None),
        (2020, 1, "A", "a", None, "S", None, 10.0, None, None, None, None),
        (2020, 1, "B", "b", None, "S", None, 11.0, None, None, None, None),
        (2020, 12, "A", "a", None, "S", None, None, 12.005, None, None, None),
        (2021, 1, "A", "a", None, "S", None, 1.0, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, MONTHLY_SCHEMA)
    got = [tuple(r) for r in records.record_sector_yearly_growth(df).collect()]
    # January mean 10.333.. -> 10.33; December 12.005 -> 12.01.
    assert got == [("S", 2020, 1.68)]


def test_latest_record_merge_is_order_free(spark):
    def log(rows):
        return spark.createDataFrame(
            rows,
            "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int",
        )

    import datetime as dt

    t0 = dt.datetime(2020, 1, 1)
    rec = '{{"trading_year":2020,"trading_month":1,"company_code":"A","opening":{}}}'
    a = log([(b"A", rec.format(1).encode(), "t", 0, 1, t0, 0)])
    b = log([(b"A", rec.format(2).encode(), "t", 1, 5, t0 + dt.timedelta(seconds=1), 0)])
    c = log([(b"A", rec.format(3).encode(), "t", 0, 9, t0, 0)])
    v = messages.message_versions
    one = messages.merge_latest(messages.merge_latest(None, v(a)), v(b.union(c)))
    two = messages.merge_latest(messages.merge_latest(None, v(c)), v(b.union(a)))
    again = messages.merge_latest(one, v(a.union(b).union(c)))
    for df in (one, two, again):
        assert [r.opening for r in df.collect()] == [2.0]
    assert again.where(F.col("company_code") == "A").count() == 1


def test_record_feed_lateness(spark):
    import datetime as dt

    # Feed files made up for the test: b.jsonl arrives later, resends a line and carries a late record.
    jan = '{"trading_year":2020,"trading_month":1,"company_code":"A"}'
    feb = '{"trading_year":2020,"trading_month":2,"company_code":"A"}'
    t0 = dt.datetime(2020, 2, 1)
    rows = [
        ("a.jsonl", 1, t0, jan), ("a.jsonl", 2, t0, "<<cut>>"), ("a.jsonl", 3, t0, ""),
        ("b.jsonl", 1, t0 + dt.timedelta(days=30), feb), ("b.jsonl", 2, t0 + dt.timedelta(days=30), jan),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, arrived_at timestamp, line string")
    got = {r.file_name: tuple(r)[1:] for r in records.record_feed_lateness(lines).collect()}
    assert got == {"a.jsonl": (1, 0, 0, 1), "b.jsonl": (2, 1, 1, 0)}


def test_delivery_audit_blocks_do_not_matter(spark):
    import datetime as dt
    import os as _os

    from bourse.sources.files import read_table
    from tests.conftest import data_root

    # Messages made up for the test: a retry, a late timestamp across a block edge, a tombstone.
    t = dt.datetime(2020, 1, 1)
    v = b'{"company_code":"A"}'
    rows = [
        (b"A", v, "t", 0, 0, t + dt.timedelta(seconds=5), 0),
        (b"A", b"[1]", "t", 0, 1, t + dt.timedelta(seconds=6), 0),
        (None, None, "t", 0, 2, t + dt.timedelta(seconds=7), 0),
        (b"A", v, "t", 0, 3, t + dt.timedelta(seconds=1), 0),
        (b"B", v, "t", 1, 0, t, 0),
    ]
    log = spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    )
    for block in (1, 2, 3, 100):
        got = {r.partition: tuple(r)[2:] for r in messages.message_delivery_audit(log, block).collect()}
        assert got == {0: (4, 1, 1, 1, 1, 1), 1: (1, 0, 0, 0, 0, 0)}
    real = read_table(spark, _os.path.join(data_root(), "sf0.01"), "quote_messages")
    small = sorted(map(tuple, messages.message_delivery_audit(real, 7).collect()))
    assert small == sorted(map(tuple, messages.message_delivery_audit(real).collect()))
