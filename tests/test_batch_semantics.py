"""Batch semantics on the hand-made fixture: bounds, rounding, ties, NULLs."""

import pytest

from bourse.operators import growth, monthly, quality, ranges, sectors
from tests.fixtures import listings_df, quotes_df


@pytest.fixture(scope="module")
def records(spark):
    return monthly.monthly_stock_data(listings_df(spark), quotes_df(spark)).cache()


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_monthly_records_join_and_half_cent(records):
    assert records.count() == 22
    assert {r.company_code for r in records.collect()} == {"AAA", "BBB", "CCA", "CCB", "DDD", "EEE"}
    jan = records.where("company_code = 'AAA' and trading_year = 2020 and trading_month = 1").first()
    # (10.00 + 10.01) / 2 = 10.005 rounds half away from zero.
    assert (jan.opening, jan.closing, jan.low, jan.high, jan.volume) == (10.01, 10.5, 9.0, 11.0, 100.5)


def test_bad_date_lands_in_null_period(records):
    bad = records.where("company_code = 'AAA' and trading_year is null").collect()
    assert len(bad) == 1 and bad[0].trading_month is None and bad[0].opening == 1.0


def test_headquarters_city_is_trimmed_and_case_sensitive(records):
    london = monthly.filter_headquarters(records, "London")
    assert {r.company_code for r in london.collect()} == {"AAA"}
    assert london.count() == 5
    beta = records.where("company_code = 'BBB'").first()
    assert beta.headquarters == "Austin"
    gamma = records.where("company_code = 'CCA'").first()
    assert gamma.headquarters == "Paris, France"


def test_independent_bounds_drop_late_starter(records):
    got = rows(growth.company_growth(records), "company_code", "growth_percent")
    assert got == sorted([("AAA", 99.8), ("CCB", 20.0), ("CCA", 10.0), ("BBB", -10.0), ("EEE", None)],
                         key=lambda t: t)
    bounds = growth.company_period_bounds(records).where("company_code = 'DDD'").first()
    assert (bounds.min_year, bounds.max_year, bounds.min_month, bounds.max_month) == (2019, 2021, 1, 12)


def test_chronological_bounds_keep_everyone(records):
    got = dict(rows(growth.company_growth(records, "chronological"), "company_code", "growth_percent"))
    assert got["DDD"] == 50.0 and got["AAA"] == 99.8 and len(got) == 6
    dropped = growth.growth_dropped_by_bounds(records).collect()
    assert [(r.company_code, r.first_year, r.first_month, r.last_year, r.last_month) for r in dropped] == [
        ("DDD", 2019, 6, 2021, 12)
    ]


def test_top_growth_order_and_positions(records):
    top = growth.top_growth_companies(records, 10).collect()
    assert [(r.position, r.company_code, r.growth_percent) for r in top] == [
        (1, "AAA", 99.8), (2, "CCB", 20.0), (3, "CCA", 10.0), (4, "BBB", -10.0), (5, "EEE", None)
    ]
    top2 = growth.top_growth_companies(records, 2).collect()
    assert [r.company_code for r in top2] == ["AAA", "CCB"]


def test_top_growth_ties_break_by_code(spark):
    # Listings and prices made up for the test.
    listings = listings_df(spark, [("B1", "Same", "X; Y", "S", "I"), ("A1", "Other", "X; Y", "S", "I")])
    quotes = quotes_df(spark, [
        ("B1", "1/1/2020", 10.0, 10.0, 10.0, 10.0, 1.0), ("B1", "1/12/2020", 11.0, 11.0, 11.0, 11.0, 1.0),
        ("A1", "1/1/2020", 20.0, 20.0, 20.0, 20.0, 1.0), ("A1", "1/12/2020", 22.0, 22.0, 22.0, 22.0, 1.0),
    ])
    top = growth.top_growth_companies(monthly.monthly_stock_data(listings, quotes), 1).collect()
    assert [(r.company_code, r.growth_percent) for r in top] == [("A1", 10.0)]


def test_positive_growth_keeps_zero_opening(records):
    got = rows(growth.positive_growth_companies(records), "company_name", "growth_percent")
    assert got == sorted([("Alpha", 99.8), ("Gamma", 10.0), ("Gamma", 20.0), ("Epsilon", None)],
                         key=lambda t: (t[0], t[1] is None, t[1] or 0))


def test_sector_growth_and_extremes(records):
    yearly = sectors.sector_yearly_growth(records)
    got = {(r.sector, r.trading_year): r.growth for r in yearly.collect()}
    assert got == {
        ("Energy", 2020): 25.0, ("Retail", 2020): 3.0, ("Retail", 2021): 3.0,
        ("Tech", 2020): -2.51, ("Tech", 2021): 5.0,
        ("Utilities", 2020): 5.0, ("Utilities", 2021): None,
    }
    worst = [(r.sector, r.trading_year) for r in sectors.sector_worst_year(yearly).collect()]
    best = [(r.sector, r.trading_year) for r in sectors.sector_best_year(yearly).collect()]
    assert sorted(worst) == sorted([("Tech", 2020), ("Retail", 2020), ("Retail", 2021),
                                    ("Utilities", 2020), ("Energy", 2020)])
    assert sorted(best) == sorted([("Energy", 2020), ("Tech", 2021), ("Utilities", 2020),
                                   ("Retail", 2020), ("Retail", 2021)])
    growths = [r.growth for r in sectors.sector_worst_year(yearly).collect()]
    assert growths == sorted(growths)


def test_ranked_ties_share_rank(records):
    ranked = sectors.sector_growth_ranked(sectors.sector_yearly_growth(records))
    got = {(r.sector, r.trading_year): (r.worst_rank, r.best_rank) for r in ranked.collect()}
    assert got[("Retail", 2020)] == (1, 1) and got[("Retail", 2021)] == (1, 1)
    assert got[("Utilities", 2021)] == (None, None)
    assert got[("Tech", 2020)] == (1, 2)


def test_duplicate_audit(spark):
    # Listings made up for the test: a repeated row, a dual listing, two NULL names.
    listings = listings_df(spark, [
        ("AAA", "Alpha", "L; UK", "Tech", "Soft"),
        ("AAA", "Alpha", "L; UK", "Tech", "Soft"),
        ("ABB", "Alpha", "L; UK", "Tech", "Soft"),
        ("CCC", None, None, None, None),
        ("CCD", None, None, "Tech", None),
        ("EEE", "Epsilon", "O; N", "Energy", "Oil"),
    ])
    assert quality.count_listings(listings).first().listing_rows == 6
    dedup = {r.name: r.code for r in quality.dedupe_listings_by_name(listings).collect()}
    assert dedup == {"Alpha": "AAA", None: "CCC", "Epsilon": "EEE"}
    surplus = sorted((r.code, r.name) for r in quality.listing_surplus_rows(listings).collect())
    assert surplus == [("AAA", "Alpha"), ("ABB", "Alpha"), ("CCD", None)]
    assert quality.duplicate_companies(listings).count() == 3
    assert quality.has_duplicate_listings(listings).first().has_duplicates is True
    unique = listings_df(spark, [("EEE", "Epsilon", "O; N", "Energy", "Oil")])
    assert quality.has_duplicate_listings(unique).first().has_duplicates is False
    empty = listings.limit(0)
    assert quality.count_listings(empty).first().listing_rows == 0
    assert quality.has_duplicate_listings(empty).first().has_duplicates is False


def test_unparseable_dates(spark):
    dates = ["5/1/2020", "05/01/2020", "31/02/2019", "15/03/19", "2019-03-15",
             "15/03/2019 16:30", "", None, "29/02/2020", "29/02/2019"]
    quotes = quotes_df(spark, [("X", d, 1.0, 1.0, 1.0, 1.0, 1.0) for d in dates])
    bad = {r.trading_date for r in quality.unparseable_quote_dates(quotes).collect()}
    assert bad == {"31/02/2019", "15/03/19", "2019-03-15", "15/03/2019 16:30", "", None, "29/02/2019"}


def test_quality_summary_counts(spark):
    # Quotes made up for the test.
    quotes = quotes_df(spark, [
        ("AAA", "1/1/2020", 10.0, 10.0, 9.0, 11.0, 1.0),
        ("AAA", "1/1/2020", 10.0, 10.0, 9.0, 11.0, 1.0),
        ("AAA", "bad", 0.0, 10.0, 11.0, 12.0, 1.0),
        ("ZZZ", "2/1/2020", None, 10.0, 9.0, 11.0, 1.0),
    ])
    s = quality.quote_quality_summary(listings_df(spark), quotes).first()
    assert (s.total_rows, s.bad_date_rows, s.null_price_rows, s.zero_open_rows,
            s.inverted_range_rows, s.unlisted_rows, s.repeated_rows) == (4, 1, 1, 1, 1, 1, 1)


def test_results_do_not_depend_on_partitioning(spark, records):
    base = sorted(growth.company_growth(records).collect())
    shuffled = monthly.monthly_stock_data(
        listings_df(spark).repartition(3), quotes_df(spark).repartition(7)
    )
    assert sorted(growth.company_growth(shuffled).collect()) == base


def test_quote_gap_months(spark):
    # Quotes made up for the test: a gap across a year end, a bad date, one lone month.
    quotes = quotes_df(spark, [
        ("A", "1/11/2019", 1.0, 1.0, 1.0, 1.0, 1.0),
        ("A", "3/2/2020", 1.0, 1.0, 1.0, 1.0, 1.0),
        ("A", "31/12/2019x", 1.0, 1.0, 1.0, 1.0, 1.0),
        ("B", "5/5/2020", 1.0, 1.0, 1.0, 1.0, 1.0),
    ])
    got = sorted(tuple(r) for r in quality.quote_gap_months(quotes).collect())
    assert got == [("A", 2019, 12), ("A", 2020, 1)]


def test_positive_growth_same_with_listing_attributes(spark, records):
    from tests.conftest import as_multiset

    # Made-up extra listing row: a second headquarters for an existing gainer.
    extra = listings_df(spark).union(listings_df(spark, [("CCA", "Gamma", " Lyon ; FR", "Energy", "Gas")]))
    recs = monthly.monthly_stock_data(extra, quotes_df(spark))
    a = growth.positive_growth_companies(recs).collect()
    b = growth.positive_growth_companies(recs, extra).collect()
    assert as_multiset(a) == as_multiset(b)
    assert len(a) == 5


def test_listing_drawdown_ties_and_flat(spark):
    # Prices made up for the test: A peaks twice at 10 (earliest peak wins), falls to 7 twice.
    rows = [("A", f"15/{m}/2020", 1.0, c, 1.0, 1.0, 1.0)
            for m, c in [(1, 8.0), (2, 10.0), (3, 7.0), (4, 10.0), (5, 7.0), (6, 12.0)]]
    rows += [("B", "15/1/2020", 1.0, 5.0, 1.0, 1.0, 1.0), ("B", "15/2/2020", 1.0, 6.0, 1.0, 1.0, 1.0)]
    listings = listings_df(spark, [("A", "Alpha", "X", "S", "I"), ("B", "Beta", "X", "S", "I")])
    recs = monthly.monthly_stock_data(listings, quotes_df(spark, rows))
    got = {r.company_code: tuple(r)[2:] for r in growth.listing_drawdown(recs).collect()}
    assert got["A"] == (2020, 2, 2020, 3, -30.0)
    assert got["B"] == (2020, 1, 2020, 1, 0.0)


def test_sector_rolling_growth_gaps_nulls_and_zero(spark):
    # Prices made up for the test.  Sector S: Jan 2020 and Jan 2021 from two
    # listings (means 10.005 -> 10.01 and 12.00), a Mar 2021 with no March a
    # year before, and a zero mean in Feb 2020 under a Feb 2021 of 3.00.
    rows = [
        ("A", "15/1/2020", 1.0, 10.00, 1.0, 1.0, 1.0), ("B", "15/1/2020", 1.0, 10.01, 1.0, 1.0, 1.0),
        ("A", "15/2/2020", 1.0, 0.0, 1.0, 1.0, 1.0),
        ("A", "15/1/2021", 1.0, 11.00, 1.0, 1.0, 1.0), ("B", "15/1/2021", 1.0, 13.00, 1.0, 1.0, 1.0),
        ("A", "15/2/2021", 1.0, 3.00, 1.0, 1.0, 1.0),
        ("A", "15/3/2021", 1.0, 5.00, 1.0, 1.0, 1.0),
        # Sector T holds one month whose closing is missing, and one a year on.
        ("C", "15/6/2020", 1.0, None, 1.0, 1.0, 1.0), ("C", "15/6/2021", 1.0, 4.0, 1.0, 1.0, 1.0),
        # A row with no readable date and a listing without a sector are left out.
        ("A", "2020-01-15", 1.0, 9.0, 1.0, 1.0, 1.0), ("D", "15/1/2021", 1.0, 9.0, 1.0, 1.0, 1.0),
    ]
    listings = listings_df(spark, [("A", "Alpha", "X", "S", "I"), ("B", "Beta", "X", "S", "I"),
                                   ("C", "Gamma", "X", "T", "I"), ("D", "Delta", "X", None, "I")])
    recs = monthly.monthly_stock_data(listings, quotes_df(spark, rows))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in sectors.sector_rolling_growth(recs).collect()}
    assert got == {
        ("S", 2020, 1): (10.01, None, None, None),
        ("S", 2020, 2): (0.0, None, None, None),
        ("S", 2021, 1): (12.0, 10.01, 1.99, 19.88),
        ("S", 2021, 2): (3.0, 0.0, 3.0, None),
        ("S", 2021, 3): (5.0, None, None, None),
        ("T", 2020, 6): (None, None, None, None),
        ("T", 2021, 6): (4.0, None, None, None),
    }


def test_yearly_trading_range_ties_nan_and_zero(spark):
    import datetime as dt

    nan = float("nan")
    # Prices made up for the test.  A: the low 5 is hit on 3 March and again
    # on 1 February (the earlier day wins); the high 9 on 4 April and 2 May; a
    # NaN low and a NULL high are skipped; a bad date is left out.
    rows = [
        ("A", "3/3/2020", 1.0, 1.0, 5.0, 8.0, 1.0), ("A", "1/2/2020", 1.0, 1.0, 5.0, 7.0, 1.0),
        ("A", "4/4/2020", 1.0, 1.0, 6.0, 9.0, 1.0), ("A", "2/5/2020", 1.0, 1.0, 7.0, 9.0, 1.0),
        ("A", "9/9/2020", 1.0, 1.0, nan, None, 1.0), ("A", "2020-01-01", 1.0, 1.0, 1.0, 99.0, 1.0),
        # 2021 for A: a zero low gives no percentage.
        ("A", "5/6/2021", 1.0, 1.0, 0.0, 2.5, 1.0),
        # B: a year with no usable low or high at all still has a row.
        ("B", "1/1/2020", 1.0, 1.0, None, nan, 1.0),
        # C: low 3.333333 to high 4.0 is 20.000002 percent, rounded once.
        ("C", "31/12/2019", 1.0, 1.0, 3.333333, 4.0, 1.0),
    ]
    df = ranges.yearly_trading_range(quotes_df(spark, rows))
    assert "SortAggregate" not in df._jdf.queryExecution().executedPlan().toString()
    got = {tuple(r)[:2]: tuple(r)[2:] for r in df.collect()}
    assert got == {
        ("A", 2020): (5.0, dt.date(2020, 2, 1), 9.0, dt.date(2020, 4, 4), 80.0),
        ("A", 2021): (0.0, dt.date(2021, 6, 5), 2.5, dt.date(2021, 6, 5), None),
        ("B", 2020): (None, None, None, None, None),
        ("C", 2019): (3.333333, dt.date(2019, 12, 31), 4.0, dt.date(2019, 12, 31), 20.0),
    }


def test_listing_yearly_returns_first_and_last_months(spark):
    # Prices made up for the test.  A trades March, July and November 2020
    # (two listing rows share its code and name, so records come in copies),
    # one month in 2021, and a row with an unreadable date that is left out.
    rows = [
        ("A", "2/3/2020", 10.0, 11.0, 1.0, 1.0, 1.0), ("A", "9/7/2020", 50.0, 60.0, 1.0, 1.0, 1.0),
        ("A", "3/11/2020", 12.0, 12.5, 1.0, 1.0, 1.0), ("A", "1/2/2021", 8.0, 6.0, 1.0, 1.0, 1.0),
        ("A", "13/13/2020", 1.0, 99.0, 1.0, 1.0, 1.0),
        # B opens its year at zero; C has no opening in its first month.
        ("B", "5/1/2020", 0.0, 1.0, 1.0, 1.0, 1.0), ("B", "5/6/2020", 1.0, 2.0, 1.0, 1.0, 1.0),
        ("C", "5/1/2020", None, 1.0, 1.0, 1.0, 1.0), ("C", "5/2/2020", 3.0, 4.0, 1.0, 1.0, 1.0),
        # D has no name and is left out.
        ("D", "5/1/2020", 1.0, 2.0, 1.0, 1.0, 1.0),
    ]
    listings = listings_df(spark, [("A", "Alpha", "X", "S", "I"), ("A", "Alpha", "Y", "S", "I"),
                                   ("B", "Beta", "X", "S", "I"), ("C", "Gamma", "X", "S", "I"),
                                   ("D", None, "X", "S", "I")])
    recs = monthly.monthly_stock_data(listings, quotes_df(spark, rows))
    got = sorted(tuple(r) for r in growth.listing_yearly_returns(recs).collect())
    assert got == [
        ("A", "Alpha", 2020, 3, 11, 10.0, 12.5, 25.0),
        ("A", "Alpha", 2021, 2, 2, 8.0, 6.0, -25.0),
        ("B", "Beta", 2020, 1, 6, 0.0, 2.0, None),
        ("C", "Gamma", 2020, 1, 2, None, 4.0, None),
    ]
