"""Write an intermediate result once, in the cluster's shared checkpoint folder.

Used where several branches of a job read the same expensive intermediate or
where a job overwrites a table it also reads.  The rows are written as Parquet
under ``spark.checkpoint.dir`` and read back, so they are computed exactly once
and the lineage is cut; a lost executor re-reads the files instead of
recomputing upstream stages.

A :class:`Workspace` owns one new folder.  Close it when its tables have been
used; tables that a returned DataFrame still reads stay until the session ends.
"""

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session (``spark.checkpoint.dir``).

    A session on one machine that names none gets a temporary folder; on a
    cluster the setting is required.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="bourse-checkpoints-"))
        root = context.getCheckpointDir()
    return root.rstrip("/")


class Workspace:
    """A new folder for intermediate tables, deleted as a whole."""

    def __init__(self, spark: SparkSession, name: str = "stage"):
        self.spark = spark
        self.folder = f"{checkpoint_root(spark)}/bourse-{name}-{uuid.uuid4().hex}"
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._fs.deleteOnExit(self._path)

    def save(self, df: DataFrame, name: str = "table") -> DataFrame:
        """Write ``df`` under a new name in the folder and return it read back."""
        path = f"{self.folder}/{name}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def close(self) -> None:
        """Delete the folder and every table in it."""
        self._fs.delete(self._path, True)

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        self.close()


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``; ``None`` only where there is no table yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """``df`` written once and read back; the copy is deleted when the session ends."""
    return Workspace(df.sparkSession, name).save(df)
