"""Keep a table of the latest monthly record per ticker and month from a message log.

Each merge unions the table's current rows with the incoming decoded
messages and keeps, per (code, year, month), the record of the greatest
(timestamp, partition, offset).  That rule is associative and idempotent,
so merging the same messages again, or in any split and order, gives the
same table.

The table is partitioned by ``trading_year`` and a merge reads and rewrites
only the years the incoming messages touch.  Writes use dynamic partition
overwrite: new files are staged and the touched years are swapped in at
commit, after every task has succeeded, so a lost executor or a failed job
leaves the previous table intact.  The merged rows are materialized under
``spark.checkpoint.dir`` first, which removes the read of the old rows from
the lineage of the write that replaces them.
"""

from pyspark.sql import DataFrame, SparkSession

from bourse.operators.messages import (
    UPSERT_KEYS,
    UPSERT_ORDER,
    merge_latest,
    message_versions,
)
from bourse.plans.stages import Workspace, read_if_present
from bourse.schemas import MONTHLY_COLUMNS

RESULT_COLUMNS = UPSERT_KEYS + [c for c in MONTHLY_COLUMNS if c not in UPSERT_KEYS]
STORED_COLUMNS = UPSERT_KEYS + UPSERT_ORDER + RESULT_COLUMNS[3:]


def read_latest_table(spark: SparkSession, path: str, with_position: bool = False) -> DataFrame | None:
    table = read_if_present(spark, path)
    return None if table is None else table.select(*(STORED_COLUMNS if with_position else RESULT_COLUMNS))


def merge_messages(spark: SparkSession, messages: DataFrame, path: str) -> None:
    """Merge a batch of messages into the keyed table at ``path``."""
    incoming = message_versions(messages)
    current = read_latest_table(spark, path, with_position=True)
    if current is not None:
        years = incoming.select("trading_year").distinct()
        current = current.join(years, "trading_year", "left_semi").select(*STORED_COLUMNS)
    with Workspace(spark, "latest-records") as workspace:
        merged = workspace.save(merge_latest(current, incoming).select(*STORED_COLUMNS))
        (
            merged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("trading_year")
            .parquet(path)
        )
