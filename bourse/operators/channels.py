"""The two live channels side by side: feed records and the message log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.functions.records import decode_records
from bourse.operators.messages import message_text
from bourse.operators.records import decode_lines

PUBLISHED = {"partition": "partition", "offset": "offset", "at": "published_at", "trading_year": "published_year",
             "trading_month": "published_month", "closing": "published_closing"}


def record_last_published(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Each feed record beside the latest message of its ticker at its arrival.

    The latest message has the greatest timestamp up to the arrival, ties by
    greater partition, then offset; a record without one keeps its row.
    Records and messages share one timeline per ticker, so no pairs of them are
    formed.  The timeline is cut into hours: a window looks back within the
    hour, and the latest message of each earlier hour is carried forward, so a
    busy ticker is spread over many tasks.
    """
    own = ["file_name", "line_no", "trading_year", "trading_month", "closing"]
    records = decode_lines(lines, keep=["file_name", "line_no", "arrived_at"]).where("company_code is not null").select(
        "company_code", F.col("arrived_at").alias("at"), F.struct(*own).alias("record"))
    published = decode_records(messages, message_text("value"), ["timestamp", "partition", "offset"]).where(
        "company_code is not null").select("company_code", F.col("timestamp").alias("at"), F.struct(
            F.col("timestamp").alias("at"), "partition", "offset", "trading_year", "trading_month", "closing").alias("message"))
    timeline = records.unionByName(published, allowMissingColumns=True).withColumn("hour", F.floor(F.unix_seconds("at") / 3600))

    hours = timeline.groupBy("company_code", "hour").agg(F.max("message").alias("latest"))
    before = Window.partitionBy("company_code").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("company_code", "hour", F.max("latest").over(before).alias("carried"))
    # The frame ends with all rows of the same instant, so a message sent at the arrival counts.
    so_far = Window.partitionBy("company_code", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = timeline.withColumn("message", F.max("message").over(so_far)).where("record is not null").join(
        carried, ["company_code", "hour"]).withColumn("message", F.coalesce("message", "carried"))
    return found.select("record.file_name", "record.line_no", "company_code", "record.trading_year", "record.trading_month",
                        "record.closing", *[F.col(f"message.{field}").alias(name) for field, name in PUBLISHED.items()])
