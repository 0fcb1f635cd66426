"""SQL access for users who prefer it: name frames as views and query them."""

from pyspark.sql import DataFrame, SparkSession


def sql_over_views(spark: SparkSession, views: dict[str, DataFrame], query: str) -> DataFrame:
    """Register each frame as a temporary view under its name, then run ``query``.

    Views may be batch or streaming frames; SQL over a streaming view gives a
    streaming frame.  Catalyst inlines the views, so this plans exactly like
    the DataFrame form.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """Show the first ``n`` rows of a report and return them as a frame."""
    head = df.limit(n)
    head.show(n, truncate=False)
    return head
