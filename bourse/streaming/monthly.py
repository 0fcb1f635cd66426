"""Monthly records kept current while daily price files keep arriving.

The streaming side is one stateful aggregation per (code, year, month) whose
state is the exact partial sums and count of each price column (the same
parts the batch job uses, so results agree to the cent).  No watermark is
set: a late row updates its month whenever it arrives.  In update mode each
micro-batch carries the full current means of the months it touched; they
are joined to the static listing table and merged into the target table,
replacing the rows of those months.

The target is a Parquet folder partitioned by ``trading_year``; a merge reads
and rewrites only the years it touches.  With dynamic partition overwrite the
new files are staged until all rows are written, so the folder can be read
and replaced in one job.  A replayed batch recomputes the same rows, so merges
are idempotent.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bourse.functions.numeric import mean_from_parts, mean_parts
from bourse.operators.monthly import MONTHLY_KEYS, join_listings, with_trading_period
from bourse.plans.stages import Workspace, read_if_present
from bourse.schemas import MONTHLY_COLUMNS, PRICE_COLUMNS
from bourse.streaming.sinks import with_trigger

TARGET_KEYS = ["company_code", "trading_year", "trading_month"]
PARTS = ["whole", "fraction", "large", "count"]


def month_state(quotes: DataFrame) -> DataFrame:
    """Per code and month: exact partial sums and counts of each price column."""
    parts = []
    for c in PRICE_COLUMNS:
        parts += [part.alias(f"{c}_{name}") for part, name in zip(mean_parts(c), PARTS, strict=True)]
    return with_trading_period(quotes).groupBy(*MONTHLY_KEYS).agg(*parts)


def month_means(state: DataFrame) -> DataFrame:
    """Rounded means from :func:`month_state` rows, as ``monthly_price_averages``."""
    return state.select(
        *MONTHLY_KEYS,
        *[mean_from_parts(*[F.col(f"{c}_{name}") for name in PARTS]).alias(c) for c in PRICE_COLUMNS],
    )


def read_target(spark: SparkSession, path: str) -> DataFrame | None:
    table = read_if_present(spark, path)
    return None if table is None else table.select(*MONTHLY_COLUMNS)


def merge_months(spark: SparkSession, updated: DataFrame, path: str) -> None:
    """Replace the rows of every (code, year, month) in ``updated`` inside ``path``."""
    current = read_target(spark, path)
    with Workspace(spark, "monthly-merge") as workspace:
        merged = updated if current is None else _merged(current, updated, workspace)
        (
            merged.select(*MONTHLY_COLUMNS)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("trading_year")
            .parquet(path)
        )


def _merged(current: DataFrame, updated: DataFrame, workspace: Workspace) -> DataFrame:
    """The touched years: ``updated`` and the current rows of the other months.

    The updated months are read twice, so they are saved, not computed again.
    Their years are noted on the way; given as values, not by a join, they keep
    Spark from reading the folders of the other years.
    """
    year = F.col("trading_year")
    noted = Observation()
    updated = workspace.save(updated.observe(noted, F.collect_set(year).alias("years"), F.count_if(year.isNull()).alias("undated")))
    touched = current.where(year.isin(list(noted.get["years"])) | (year.isNull() if noted.get["undated"] else F.lit(False)))
    on = [touched[k].eqNullSafe(updated[k]) for k in TARGET_KEYS]
    return touched.join(updated, on, "left_anti").unionByName(updated)


def stream_monthly_stock_data(
    spark: SparkSession,
    quotes: DataFrame,
    listings: DataFrame,
    target: str,
    checkpoint: str,
    trigger: str = "1 minute",
) -> StreamingQuery:
    """Keep ``target`` equal to the monthly records of every quote seen so far.

    ``quotes`` is a streaming frame of daily price rows; ``listings`` a static
    frame.
    """

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        updated = join_listings(month_means(batch), listings).select(*MONTHLY_COLUMNS)
        merge_months(batch.sparkSession, updated, target)

    writer = (
        month_state(quotes)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(merge_batch)
    )
    return with_trigger(writer, trigger).start()


def read_monthly_table(spark: SparkSession, path: str) -> DataFrame:
    """The current monthly records held in ``path``."""
    return spark.read.parquet(path).select(*MONTHLY_COLUMNS)
