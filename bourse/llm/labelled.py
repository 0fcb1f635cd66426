"""Labelled documents for fitting text classifiers, with one fifth held out."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOLD_OUT_PARTS = 5


def is_held_out(key: Column) -> Column:
    """True for the fifth of all keys kept out of training; a NULL key is held out."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % HOLD_OUT_PARTS == 0, F.lit(True))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, limit: int,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """``text`` and ``label`` (0 or 1) of at most ``limit`` labelled keys, none held out.

    The keys are those with the smallest hash, so the choice does not depend on
    their order or partitions.  A key with several labels counts with its highest.
    """
    usable = labels.where(F.col(label).isin(0, 1) & ~is_held_out(F.col(key)))
    chosen = (
        usable.groupBy(F.col(key).alias("_key")).agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("_key"), "_key").limit(limit)
    )
    # At most ``limit`` rows of two numbers, so one side of this join is always small.
    texts = docs.select(F.col(key).alias("_of"), F.col(text).cast("string").cast("binary").alias("text"))
    return texts.join(F.broadcast(chosen), F.col("_of") == F.col("_key")).select("text", "label")
