"""Prepare a document corpus for training: filter, deduplicate, decontaminate and tokenize.

Every stage takes the session, the documents that its predecessor kept and the
folder of the other tables, and returns the documents that go on.  The last one
returns their token ids.
"""

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm import bpe, decontamination, line_dedup, overlap, toxicity
from bourse.plans.stages import Workspace
from bourse.sources.files import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a toxicity score below one half; the scorer learns from all labelled documents."""
    machine = toxicity.fit(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return toxicity.score(docs, machine, output="_toxicity").where("_toxicity < 0.5").drop("_toxicity")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that another document keeps.

    The next stage keeps one of each group of near copies.  So a document that
    has most of its lines from an earlier one pushes no lines out of others, and
    keeps those that it shares with that one, by which the next stage knows it.
    """
    versions = Workspace(spark, "versions").save(line_dedup.line_versions(docs).withColumnRenamed("version", "_version"))
    versions = docs.join(versions, "doc_id", "left").withColumn("_version", F.coalesce("_version", "doc_id"))
    return line_dedup.remove_repeated_lines(versions, version_of="_version").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near copies: that with the least id, any of several; a NULL id comes last."""
    numbered = Workspace(spark, "numbered").save(docs.withColumn("_row", F.monotonically_increasing_id()))
    groups = numbered.select("_row", "doc_id").join(overlap.overlap_groups(numbered, key="_row"), "_row")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "_row"))["_row"].alias("_row"))
    copies = groups.join(first, "_row", "left_anti").select("_row")
    return numbered.join(copies, "_row", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages of benchmark items."""
    return decontamination.remove_windows(docs, read_table(spark, folder, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)
    return bpe.encode(docs, file, Workspace(spark, "tokens")).select("doc_id", "ids", F.size("ids").alias("n_tokens"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written and read again."""
    docs = read_table(spark, folder, "documents")
    workspace = Workspace(spark, "corpus")
    for name, stage in STAGES:
        docs = workspace.save(stage(spark, docs, folder), name)
    return docs
