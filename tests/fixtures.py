"""A small hand-made listing and price set with the odd rows the jobs must handle.

All names, tickers and prices here are made up for the tests.
"""

LISTINGS = [
    ("AAA", "Alpha", "London; UK", "Tech", "Software"),
    ("BBB", "Beta", " Austin ; Texas", "Tech", "Hardware"),
    ("CCA", "Gamma", "Paris, France", "Energy", "Oil"),
    ("CCB", "Gamma", "Paris, France", "Energy", "Oil"),
    ("DDD", "Delta", "london; UK", "Retail", "Food"),
    ("EEE", "Epsilon", "Oslo; Norway", "Utilities", "Power"),
    ("FFF", "Zeta", "Rome; Italy", "Tech", "Software"),
]

QUOTES = [
    ("AAA", "04/01/2020", 10.00, 10.5, 9.0, 11.0, 100.0),
    ("AAA", "5/1/2020", 10.01, 10.5, 9.0, 11.0, 101.0),
    ("AAA", "15/12/2020", 14.0, 15.0, 13.0, 16.0, 100.0),
    ("AAA", "15/01/2021", 15.0, 15.0, 14.0, 16.0, 100.0),
    ("AAA", "15/12/2021", 19.0, 20.0, 18.0, 21.0, 100.0),
    ("AAA", "not-a-date", 1.0, 1.0, 1.0, 1.0, 1.0),
    ("BBB", "15/01/2020", 50.0, 50.0, 49.0, 51.0, 100.0),
    ("BBB", "15/12/2020", 41.0, 40.0, 39.0, 42.0, 100.0),
    ("BBB", "15/01/2021", 40.0, 40.0, 39.0, 41.0, 100.0),
    ("BBB", "15/12/2021", 44.0, 45.0, 43.0, 46.0, 100.0),
    ("CCA", "15/01/2020", 100.0, 100.0, 99.0, 101.0, 100.0),
    ("CCA", "15/12/2020", 109.0, 110.0, 108.0, 111.0, 100.0),
    ("CCB", "15/01/2020", 200.0, 200.0, 199.0, 201.0, 100.0),
    ("CCB", "15/12/2020", 239.0, 240.0, 238.0, 241.0, 100.0),
    ("DDD", "15/06/2019", 20.0, 20.0, 19.0, 21.0, 100.0),
    ("DDD", "15/01/2020", 22.0, 22.0, 21.0, 23.0, 100.0),
    ("DDD", "15/12/2020", 24.0, 25.0, 23.0, 26.0, 100.0),
    ("DDD", "15/01/2021", 27.0, 27.0, 26.0, 28.0, 100.0),
    ("DDD", "15/12/2021", 29.0, 30.0, 28.0, 31.0, 100.0),
    ("EEE", "15/01/2020", 0.0, 1.0, 0.0, 1.0, 100.0),
    ("EEE", "15/12/2020", 4.0, 5.0, 3.0, 6.0, 100.0),
    ("EEE", "15/01/2021", None, 5.0, 4.0, 6.0, 100.0),
    ("EEE", "15/12/2021", 6.0, 7.0, 5.0, 8.0, 100.0),
    ("ZZZ", "15/01/2020", 7.0, 7.0, 7.0, 7.0, 7.0),
]


def listings_df(spark, rows=LISTINGS):
    from bourse.schemas import LISTING_SCHEMA

    return spark.createDataFrame(rows, LISTING_SCHEMA)


def quotes_df(spark, rows=QUOTES):
    from bourse.schemas import QUOTE_SCHEMA

    return spark.createDataFrame(rows, QUOTE_SCHEMA)
