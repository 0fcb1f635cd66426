"""Schemas of the raw inputs, the monthly record and the message envelope."""

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LISTING_COLUMNS = ["code", "name", "headquarter", "sector", "sub_industry"]
QUOTE_COLUMNS = ["code", "trading_date", "open", "close", "low", "high", "volume"]
PRICE_COLUMNS = ["open", "close", "low", "high", "volume"]

LISTING_SCHEMA = StructType([StructField(c, StringType()) for c in LISTING_COLUMNS])

QUOTE_SCHEMA = StructType(
    [StructField("code", StringType()), StructField("trading_date", StringType())]
    + [StructField(c, DoubleType()) for c in PRICE_COLUMNS]
)

# The monthly record as the batch side names it.
MONTHLY_COLUMNS = [
    "trading_year",
    "trading_month",
    "company_code",
    "company_name",
    "headquarters",
    "sector",
    "sub_industry",
    "opening",
    "closing",
    "low",
    "high",
    "volume",
]
MEASURES = ["opening", "closing", "low", "high", "volume"]

MONTHLY_SCHEMA = StructType(
    [
        StructField("trading_year", IntegerType()),
        StructField("trading_month", IntegerType()),
        StructField("company_code", StringType()),
        StructField("company_name", StringType()),
        StructField("headquarters", StringType()),
        StructField("sector", StringType()),
        StructField("sub_industry", StringType()),
    ]
    + [StructField(c, DoubleType()) for c in MEASURES]
)

# The name field as it is spelled on the wire (JSON files and messages).
WIRE_NAME = "comapany_name"
WIRE_COLUMNS = [WIRE_NAME if c == "company_name" else c for c in MONTHLY_COLUMNS]

# The declared twelve-field record schema of JSON-lines files and message values.
RECORD_SCHEMA = StructType(
    [
        StructField(WIRE_NAME if f.name == "company_name" else f.name, f.dataType)
        for f in MONTHLY_SCHEMA.fields
    ]
)

# Standard envelope of a keyed message log.
MESSAGE_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

REPORT_SCHEMA = StructType(
    [
        StructField("report", StringType()),
        StructField("company_code", StringType()),
        StructField("sector", StringType()),
        StructField("trading_year", IntegerType()),
        StructField("growth", DoubleType()),
    ]
)
