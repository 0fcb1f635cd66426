"""Streams over a message log: decode, filter and keep the latest record."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bourse.operators.messages import decode_message_records, decode_messages
from bourse.streaming.sinks import ConsoleSink, FolderSink, start

CONSOLE_TRIGGER = "5 seconds"


def stream_decoded_console(
    messages: DataFrame,
    checkpoint: str,
    trigger: str = CONSOLE_TRIGGER,
    sink: ConsoleSink = ConsoleSink(),
) -> StreamingQuery:
    """Decode each message into a typed record and print every micro-batch.

    ``messages`` is a streaming frame from ``read_message_log(...,
    streaming=True)`` (which starts at the earliest offsets) or from a landed
    log; consumed offsets are kept in ``checkpoint``.
    """
    return start(decode_message_records(messages), sink, checkpoint, trigger)


def stream_messages(
    messages: DataFrame, output_dir: str, checkpoint: str, trigger: str = CONSOLE_TRIGGER
) -> StreamingQuery:
    """Copy the raw envelope of every message to Parquet files, each exactly once."""
    return start(messages, FolderSink(output_dir, "parquet"), checkpoint, trigger)


def stream_headquarters_messages(
    messages: DataFrame,
    output_dir: str,
    checkpoint: str,
    city: str = "London",
    trigger: str = CONSOLE_TRIGGER,
) -> StreamingQuery:
    """Decode messages and append those headquartered exactly in ``city``."""
    decoded = decode_messages(messages, keep=["partition", "offset"]).drop("key")
    return start(
        decoded.where(F.col("headquarters") == F.lit(city)),
        FolderSink(output_dir, "parquet"),
        checkpoint,
        trigger,
    )
