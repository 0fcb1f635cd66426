"""Keyed messages carrying monthly records: decode, encode, quarantine, upsert."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.functions.records import IS_OBJECT, decode_records, encode_record, with_json_doc
from bourse.schemas import MONTHLY_COLUMNS

RECORD_FIELDS = MONTHLY_COLUMNS


def message_text(col: str) -> F.Column:
    """Binary key or value as UTF-8 text; NULL stays NULL."""
    return F.col(col).cast("string")


def decode_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One typed monthly record per message, batch or streaming.

    A NULL value, invalid JSON or anything but one JSON object gives a row of
    NULL fields; the name is taken from either spelling.
    """
    keep = ["partition", "offset"] if keep is None else keep
    with_key = messages.withColumn("_key", message_text("key"))
    decoded = decode_records(with_key, message_text("value"), keep + ["_key"])
    return decoded.withColumnRenamed("_key", "key").select(
        *keep, "key", *[c for c in decoded.columns if c not in keep and c != "_key"]
    )


def decode_message_records(messages: DataFrame) -> DataFrame:
    """Only the twelve record fields of each message."""
    return decode_records(messages, message_text("value"))


def encode_messages(records: DataFrame, key: str = "company_code") -> DataFrame:
    """Monthly records to ``key``/``value`` bytes ready for a message sink."""
    return records.select(
        F.encode(F.col(key), "UTF-8").alias("key"),
        F.encode(encode_record(), "UTF-8").alias("value"),
    )


def message_round_trip(records: DataFrame) -> DataFrame:
    """Encode then decode; equals the input as a multiset."""
    return decode_message_records(encode_messages(records))


def malformed_messages(messages: DataFrame) -> DataFrame:
    """Messages whose value is missing or not exactly one JSON object, with a reason."""
    text = message_text("value")
    obj = F.col(IS_OBJECT)
    reason = F.when(F.col("value").isNull(), F.lit("null_value")).when(
        ~obj, F.lit("not_json_object")
    )
    return with_json_doc(messages, text).select(
        "partition",
        "offset",
        reason.alias("reason"),
        message_text("key").alias("key"),
        text.alias("value"),
    ).where(F.col("reason").isNotNull())


UPSERT_KEYS = ["company_code", "trading_year", "trading_month"]
UPSERT_ORDER = ["timestamp", "partition", "offset"]


def latest_records(versions: DataFrame) -> DataFrame:
    """Per (code, year, month), the record of the latest message.

    Latest is the greatest (timestamp, partition, offset).  ``max`` over a
    struct led by those fields aggregates partially, so the result is the
    same for any split or order of the input and a repeated merge changes
    nothing.
    """
    payload = [c for c in RECORD_FIELDS if c not in UPSERT_KEYS]
    latest = F.max(F.struct(*UPSERT_ORDER, *payload)).alias("_v")
    return versions.groupBy(*UPSERT_KEYS).agg(latest).select(
        *UPSERT_KEYS,
        *[F.col(f"_v.{c}").alias(c) for c in UPSERT_ORDER + payload],
    )


def message_versions(messages: DataFrame) -> DataFrame:
    """Decoded records with a key and their message position, ready to merge."""
    decoded = decode_records(
        messages, message_text("value"), ["timestamp", "partition", "offset"]
    )
    return decoded.where(
        F.col("company_code").isNotNull()
        & F.col("trading_year").isNotNull()
        & F.col("trading_month").isNotNull()
    )


def merge_latest(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge new versions into the current ones: insert new keys, replace older ones."""
    both = incoming if current is None else current.unionByName(incoming)
    return latest_records(both)


# Offsets per block for the running maximum of message timestamps.
OFFSET_BLOCK = 100_000


def _earlier_max_timestamp(messages: DataFrame, block: int) -> DataFrame:
    """Add ``_earlier_max``: the greatest timestamp at any smaller offset of the partition.

    Two levels, so no window holds a whole topic partition: the maximum of
    each block of ``block`` offsets comes from an aggregation, is carried
    forward across the partition's blocks by a window over block maxima (one
    row per block), and is combined with a window inside each block.
    """
    from pyspark.sql import Window

    part = ["topic", "partition"]
    blocked = messages.withColumn("_block", F.floor(F.col("offset") / block))
    block_max = blocked.groupBy(*part, "_block").agg(F.max("timestamp").alias("_block_max"))
    carried = block_max.withColumn(
        "_carried",
        F.max("_block_max").over(
            Window.partitionBy(*part).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).drop("_block_max")
    inside = F.max("timestamp").over(
        Window.partitionBy(*part, "_block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        blocked.withColumn("_inside", inside)
        .join(carried, [*part, "_block"], "left")
        .withColumn("_earlier_max", F.greatest("_inside", "_carried"))
        .drop("_inside", "_carried", "_block")
    )


# A message is late when it is older than an earlier one of its partition by more than this.
LATE_MICROS = 7 * 86_400_000_000


def week_start(day: Column) -> Column:
    """The Monday on or before a day given as days since 1970-01-01 (a Thursday), in UTC."""
    return F.date_from_unix_date((day - F.pmod(day + 3, F.lit(7))).cast("int"))


def weekly_message_counts(messages: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Messages per week of their own timestamp, with late ones counted apart.

    Late means more than 168 hours before the greatest timestamp at a lower
    offset of the partition.  The streaming form is in ``bourse.streaming.volumes``.
    """
    at = F.unix_micros("timestamp")
    late = F.coalesce(at < F.unix_micros("_earlier_max") - LATE_MICROS, F.lit(False))
    timed = _earlier_max_timestamp(messages.select("topic", "partition", "offset", "timestamp"), block)
    return timed.groupBy(week_start(F.floor(at / 86_400_000_000)).alias("week_start")).agg(
        F.count_if(~late).alias("on_time"), F.count_if(late).alias("late"))


def message_delivery_audit(messages: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Per topic partition: delivery defects of a message log, counted.

    ``null_keys`` and ``tombstones`` (NULL value) count as they say;
    ``malformed_values`` are non-NULL values that are not one JSON object;
    ``retries`` are messages repeating the key and value of an earlier offset
    (NULL keys compare equal); ``late_timestamps`` are messages whose
    timestamp is earlier than that of some earlier offset in the partition.
    """
    part = ["topic", "partition"]
    checked = with_json_doc(messages, message_text("value"))
    flags = checked.select(
        *part,
        "offset",
        "timestamp",
        F.col("key").isNull().alias("_no_key"),
        F.col("value").isNull().alias("_no_value"),
        (F.col("value").isNotNull() & ~F.col(IS_OBJECT)).alias("_malformed"),
    )
    late = _earlier_max_timestamp(flags, block)

    def count(test):
        return F.sum(F.when(test, 1).otherwise(0)).cast("bigint")

    counts = late.groupBy(*part).agg(
        F.count(F.lit(1)).alias("messages"),
        count(F.col("_no_key")).alias("null_keys"),
        count(F.col("_no_value")).alias("tombstones"),
        count(F.col("_malformed")).alias("malformed_values"),
        count(F.col("timestamp") < F.col("_earlier_max")).alias("late_timestamps"),
    )
    retries = (
        messages.where(F.col("value").isNotNull())
        .groupBy(*part, "key", F.sha2("value", 256).alias("_digest"))
        .agg((F.count(F.lit(1)) - 1).alias("_extra"))
        .groupBy(*part)
        .agg(F.sum("_extra").cast("bigint").alias("retries"))
    )
    return counts.join(retries, part, "left").select(
        *part,
        "messages",
        "null_keys",
        "tombstones",
        "malformed_values",
        F.coalesce(F.col("retries"), F.lit(0)).cast("bigint").alias("retries"),
        "late_timestamps",
    )
