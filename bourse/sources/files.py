"""Batch readers for the listing and price files and for stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.schemas import LISTING_COLUMNS, PRICE_COLUMNS, QUOTE_COLUMNS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _bind_by_header(df: DataFrame, wanted: list[str]) -> DataFrame:
    """Select ``wanted`` columns by header name, ignoring case; drop the rest."""
    by_lower = {c.strip().lower(): c for c in df.columns}
    missing = [w for w in wanted if w not in by_lower]
    if missing:
        raise ValueError(f"header lacks columns {missing}; found {df.columns}")
    return df.select(*[F.col(f"`{by_lower[w]}`").alias(w) for w in wanted])


def _read_text_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    # Every field is read as text: inference would turn a code such as 0070
    # into a number and needs an extra pass over the file.  Quotes inside a
    # quoted field are doubled, as RFC 4180 writers do.
    def reader():
        return (
            spark.read.option("header", True)
            .option("inferSchema", False)
            .option("mode", "PERMISSIVE")
            .option("encoding", "UTF-8")
            .option("escape", '"')
            .option("multiLine", multiline)
        )

    # Spark takes the names from one file.  Reading with them as a schema that
    # is not enforced makes a file with other or reordered headers an error.
    return reader().schema(reader().csv(path).schema).option("enforceSchema", False).csv(path)


def read_listings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Company listing CSV with a header; columns bound by name, any order or case.

    Quoted values may span lines.  That makes each file one split, which suits
    a listing file; the price reader keeps files splittable.
    """
    return _bind_by_header(_read_text_csv(spark, path, multiline=True), LISTING_COLUMNS)


def read_quotes_csv(spark: SparkSession, path: str) -> DataFrame:
    """Daily price CSV with a header; dates stay text, prices become doubles.

    No row is rejected for its values: an unreadable number becomes NULL.
    """
    raw = _bind_by_header(_read_text_csv(spark, path), QUOTE_COLUMNS)
    return raw.select(
        "code",
        "trading_date",
        *[F.col(c).try_cast("double").alias(c) for c in PRICE_COLUMNS],
    )
