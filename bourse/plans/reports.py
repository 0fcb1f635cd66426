"""The packaged batch job: listing and price files in, three report tables out.

The monthly records feed all three reports.  They are materialized once
(under ``spark.checkpoint.dir``), so the price file is scanned and
aggregated once per run instead of once per report, and the saved tables do
not re-run that work.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.operators import growth, monthly, sectors
from bourse.plans.stages import materialize
from bourse.schemas import REPORT_SCHEMA
from bourse.sources.files import read_listings_csv, read_quotes_csv
from bourse.sources.sinks import (
    ensure_database,
    read_csv_export,
    read_jdbc,
    write_csv_export,
    write_jdbc,
    write_table,
)

REPORT_NAMES = ("top_growth", "sector_worst_year", "sector_best_year")
TOP_GROWTH_COLUMNS = ["position", "company_code", "growth_percent"]
SECTOR_COLUMNS = ["sector", "trading_year", "growth"]


def growth_reports(monthly_records: DataFrame, n: int = 10) -> dict[str, DataFrame]:
    """The three reports, each a bounded single-partition frame.

    Both sector reports rank the same few rows, one per sector and year.  These
    are saved, so the monthly records are aggregated once for the two.
    """
    yearly = materialize(sectors.sector_yearly_growth(monthly_records), "yearly-growth")
    return {
        "top_growth": sectors.single_partition_report(
            growth.top_growth_companies(monthly_records, n), [F.col("position")]
        ),
        "sector_worst_year": sectors.sector_worst_year(yearly),
        "sector_best_year": sectors.sector_best_year(yearly),
    }


def tag_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """Union the reports into one frame with a ``report`` column."""
    top = reports["top_growth"].select(
        F.lit("top_growth").alias("report"),
        F.col("company_code"),
        F.lit(None).cast("string").alias("sector"),
        F.lit(None).cast("int").alias("trading_year"),
        F.col("growth_percent").alias("growth"),
    )
    out = top
    for name in ("sector_worst_year", "sector_best_year"):
        out = out.unionByName(
            reports[name].select(
                F.lit(name).alias("report"),
                F.lit(None).cast("string").alias("company_code"),
                F.col("sector"),
                F.col("trading_year").cast("int"),
                F.col("growth"),
            )
        )
    return out


def batch_growth_report(
    spark: SparkSession,
    listings_path: str,
    quotes_path: str,
    database: str,
    tables: dict[str, str] | None = None,
    n: int = 10,
) -> DataFrame:
    """Read both CSVs by header, build the reports and replace three tables.

    Returns the three tables read back, tagged by report.  Running it again
    replaces the tables; it never appends.
    """
    tables = tables or {
        "top_growth": "top_growth_companies",
        "sector_worst_year": "sector_worst_year",
        "sector_best_year": "sector_best_year",
    }
    listings = read_listings_csv(spark, listings_path)
    quotes = read_quotes_csv(spark, quotes_path)
    records = materialize(monthly.monthly_stock_data(listings, quotes), "monthly-records")
    ensure_database(spark, database)
    for name, report in growth_reports(records, n).items():
        write_table(report, database, tables[name], single_file=True)
    back = {name: spark.table(f"`{database}`.`{tables[name]}`") for name in REPORT_NAMES}
    return tag_reports(back)


def export_reports_csv(
    spark: SparkSession,
    listings: DataFrame,
    quotes: DataFrame,
    folders: dict[str, str],
    n: int = 10,
) -> DataFrame:
    """Write each report as one headerless CSV file in its own folder, replacing old ones.

    Returns the files read back with each report's schema, tagged by report.
    """
    records = materialize(monthly.monthly_stock_data(listings, quotes), "monthly-records")
    reports = growth_reports(records, n)
    for name, report in reports.items():
        write_csv_export(report, folders[name])
    schemas = {
        "top_growth": "position int, company_code string, growth_percent double",
        "sector_worst_year": "sector string, trading_year int, growth double",
        "sector_best_year": "sector string, trading_year int, growth double",
    }
    back = {name: read_csv_export(spark, folders[name], schemas[name]) for name in REPORT_NAMES}
    return tag_reports(back)


def export_reports_jdbc(
    spark: SparkSession,
    listings: DataFrame,
    quotes: DataFrame,
    url: str,
    tables: dict[str, str],
    properties: dict,
    n: int = 10,
) -> DataFrame:
    """Create one JDBC table per report; fails on a table that already exists.

    Connection details and credentials come from the caller.  Returns the
    three tables read back, tagged by report.
    """
    records = materialize(monthly.monthly_stock_data(listings, quotes), "monthly-records")
    for name, report in growth_reports(records, n).items():
        write_jdbc(report, url, tables[name], properties)
    back = {name: read_jdbc(spark, url, tables[name], properties) for name in REPORT_NAMES}
    return tag_reports(back)


def write_report_table(df: DataFrame, database: str, table: str) -> str:
    """Persist ``df`` as ``database.table``, creating the database and replacing the table."""
    ensure_database(df.sparkSession, database)
    return write_table(df, database, table)


__all__ = [
    "REPORT_SCHEMA",
    "batch_growth_report",
    "export_reports_csv",
    "export_reports_jdbc",
    "growth_reports",
    "tag_reports",
    "write_report_table",
]
