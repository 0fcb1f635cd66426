"""Weekly message counts kept up to date while messages arrive.

Each topic partition's greatest timestamp so far is keyed state in the
checkpoint, so late messages are recognised across batches and restarts.
Every batch appends its own counts to a folder; their sums are the totals.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from bourse.operators.messages import LATE_MICROS, week_start
from bourse.streaming.sinks import FolderSink, start

COUNTS = "week_start date, on_time long, late long"


def _count(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Counts per day and lateness of one topic partition's new messages, taken in offset order."""
    rows = pd.concat(list(batches)).sort_values("offset")
    at = rows["at"].to_numpy()
    latest = state.get[0] if state.exists else at[0]
    reached = np.maximum(np.maximum.accumulate(at), latest)
    state.update((int(reached[-1]),))
    late = np.concatenate([[latest], reached[:-1]]) - at > LATE_MICROS
    days = pd.DataFrame({"day": at // 86_400_000_000, "on_time": ~late, "late": late})
    yield days.groupby("day", as_index=False).sum().astype("int64")


def stream_weekly_counts(messages: DataFrame, output_dir: str, checkpoint: str, trigger: str = "1 minute") -> StreamingQuery:
    """Append each batch's counts per week to ``output_dir``; read them with :func:`read_weekly_counts`.

    ``messages`` is a stream that delivers each partition in offset order.  A
    task sorts one partition's offsets and timestamps of one batch (16 bytes a
    message), so bound the batches of a long backlog at the source.
    """
    counted = messages.select("topic", "partition", "offset", F.unix_micros("timestamp").alias("at")).groupBy(
        "topic", "partition").applyInPandasWithState(
            _count, "day long, on_time long, late long", "latest long", "append", GroupStateTimeout.NoTimeout)
    weekly = counted.select(week_start(F.col("day")).alias("week_start"), "on_time", "late")
    return start(weekly, FolderSink(output_dir, "parquet"), checkpoint, trigger)


def read_weekly_counts(spark: SparkSession, path: str) -> DataFrame:
    """Messages per week so far, on time and late."""
    return spark.read.schema(COUNTS).parquet(path).groupBy("week_start").agg(
        F.sum("on_time").alias("on_time"), F.sum("late").alias("late"))
