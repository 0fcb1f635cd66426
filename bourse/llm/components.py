"""Connected components of a link table by alternating star contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.plans.stages import Workspace


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link each node's neighbours (the greater ones if ``large``, else the smaller) to its least one."""
    both = links.unionAll(links.select(F.col("low").alias("node"), F.col("node").alias("low"))) if large else links
    least = both.groupBy("node").agg(F.min("low").alias("least")).select(
        F.col("node").alias("at"), F.least("node", "least").alias("least"))
    moved = both.join(least, both["node"] == least["at"])
    if large:
        moved = moved.where(F.col("low") > F.col("node")).select(F.col("low").alias("node"), F.col("least").alias("low"))
    else:
        moved = moved.select(F.col("low").alias("node"), F.col("least").alias("low")).unionAll(
            least.select(F.col("at").alias("node"), F.col("least").alias("low")))
    return moved.where(F.col("node") != F.col("low")).distinct()


def components(links: DataFrame, workspace: Workspace) -> DataFrame:
    """``node`` and ``root``, the least node that links lead to, for every node with links.

    ``links`` holds pairs in its first two columns, in any order.  Roots
    themselves are left out.  Every round writes the contracted links to the
    workspace, so lineage stays short and nothing passes through the driver.
    """
    a, b = links.columns[:2]
    now = workspace.save(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).where(
        F.col("node") != F.col("low")).distinct(), "links")
    state = None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if mark == state:
            return now.withColumnRenamed("low", "root")
        state = mark
        now = workspace.save(_star(_star(now, large=True), large=False), "links")
