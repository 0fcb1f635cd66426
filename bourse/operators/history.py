"""Dated versions of what the message log says about each company."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.functions.records import decode_records
from bourse.operators.messages import message_text

ATTRIBUTES = ["company_name", "headquarters", "sector", "sub_industry"]
POSITION = ["timestamp", "partition", "offset"]


def company_attribute_history(messages: DataFrame) -> DataFrame:
    """Per company, each version of its attributes with the time it was in force.

    Messages count in order of timestamp, partition and offset.  A missing
    attribute keeps its last known value; a version starts at the first message
    and wherever a value in force changes.  ``valid_to`` is open for the last.

    A busy company's messages are cut into hours.  Windows look back within the
    hour, and the last known values of earlier hours are carried forward, so
    only hours and versions of one company meet in one task.
    """
    sent = decode_records(messages, message_text("value"), POSITION).where("company_code is not null").select(
        "company_code", *POSITION, *ATTRIBUTES).withColumn("hour", F.floor(F.unix_seconds("timestamp") / 3600))
    hours = sent.groupBy("company_code", "hour").agg(
        *[F.max_by(a, F.when(F.col(a).isNotNull(), F.struct(*POSITION))).alias(a) for a in ATTRIBUTES])
    earlier = Window.partitionBy("company_code").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("company_code", "hour", (F.count("*").over(earlier) == 0).alias("is_first_hour"),
                           *[F.last(a, ignorenulls=True).over(earlier).alias(f"carried_{a}") for a in ATTRIBUTES])

    in_hour = Window.partitionBy("company_code", "hour").orderBy(*POSITION)

    def known(attribute: str, end: int):
        within = F.last(attribute, ignorenulls=True).over(in_hour.rowsBetween(Window.unboundedPreceding, end))
        return F.coalesce(within, f"carried_{attribute}")

    in_force = sent.join(carried, ["company_code", "hour"]).select(
        "company_code", *POSITION, (F.col("is_first_hour") & (F.row_number().over(in_hour) == 1)).alias("is_first"),
        *[known(a, 0).alias(a) for a in ATTRIBUTES], *[known(a, -1).alias(f"last_{a}") for a in ATTRIBUTES])
    same = F.lit(True)
    for a in ATTRIBUTES:
        same = same & F.col(a).eqNullSafe(F.col(f"last_{a}"))
    in_order = Window.partitionBy("company_code").orderBy(*POSITION)
    return in_force.where(F.col("is_first") | ~same).select(
        "company_code", F.row_number().over(in_order).alias("version"), *ATTRIBUTES,
        F.col("timestamp").alias("valid_from"), F.lead("timestamp").over(in_order).alias("valid_to"))
