"""Text quality from logistic regression on hashed word n-grams.

Every text becomes a sparse vector of hashed one- and two-word grams, taken
over the words and over their shapes (letter case, digits, punctuation), with
marks for a word that repeats the one before.  Weights are learned one text at
a time by follow-the-regularised-leader updates, which keep most of them at
zero, on a bounded number of labelled texts (``limit``); a score is the
logistic value of one sparse dot product.

NULL and empty texts have no grams and get the intercept's score; repeated rows
are scored row by row; without labelled rows every score is 0.5.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from bourse.llm.labelled import is_held_out, training_rows
from bourse.sources.files import read_table

TRAINING_LIMIT = 12_000
GRAM_BITS = 22
EPOCHS = 3
_CACHE_WORDS = 500_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SHAPES = bytes(
    ord("A") if 65 <= c <= 90 else ord("a") if 97 <= c <= 122 or c >= 128 else ord("0") if 48 <= c <= 57 else c
    for c in range(256)
)
_RUNS = re.compile(rb"(.)\1+", re.DOTALL)


class WordPair(dict):
    """Word to the hashes of its lower-cased form and of its shape."""

    def __missing__(self, word: bytes) -> tuple[int, int]:
        if len(self) >= _CACHE_WORDS:
            self.clear()
        shape = _RUNS.sub(rb"\1\1", word.translate(_SHAPES))
        self[word] = found = (xxhash.xxh3_64_intdigest(word.lower()), xxhash.xxh3_64_intdigest(b"\0" + shape))
        return found

    def grams(self, text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and unit-length values of one text's grams."""
        words = (text or b"").split()
        if not words:
            return np.empty(0, np.int64), np.empty(0, np.float64)
        pairs = np.array([self[w] for w in words], np.uint64)
        word, shape = pairs[:, 0], pairs[:, 1]
        repeated = np.full(int((word[1:] == word[:-1]).sum()), 1, np.uint64)
        grams = np.concatenate([word, shape, word[:-1] * _BASE + word[1:], shape[:-1] * _BASE + shape[1:], repeated * _BASE])
        numbers, counts = np.unique((grams >> np.uint64(64 - GRAM_BITS)).astype(np.int64), return_counts=True)
        values = np.log1p(counts)
        return numbers, values / np.sqrt((values**2).sum())


class LogisticRegression:
    """Weights learned by follow-the-regularised-leader updates, one text at a time."""

    def __init__(self, texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray,
                 epochs: int = EPOCHS, step: float = 1.0, l1: float = 0.02, l2: float = 0.1):
        size = 2**GRAM_BITS + 1  # the last weight is the intercept
        lead, squares = np.zeros(size), np.zeros(size)

        def weights(at):
            z, n = lead[at], squares[at]
            return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / step + l2))

        rng = np.random.default_rng(7)
        for _ in range(epochs):
            for i in rng.permutation(len(texts)):
                at = np.append(texts[i][0], size - 1)
                values = np.append(texts[i][1], 0.2)
                now = weights(at)
                slope = (_logistic(now @ values) - labels[i]) * values
                lead[at] += slope - (np.sqrt(squares[at] + slope**2) - np.sqrt(squares[at])) / step * now
                squares[at] += slope**2
        self.weight = weights(np.arange(size)).astype(np.float32)

    def score(self, grams: np.ndarray, values: np.ndarray) -> float:
        return float(_logistic(self.weight[grams] @ values + 0.2 * self.weight[-1]))


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", limit: int = TRAINING_LIMIT,
        key: str = "doc_id", text: str = "text") -> LogisticRegression:
    """A regression fitted on at most ``limit`` labelled texts, none of them held out.

    The executors hash the texts; only the grams of the ``limit`` texts reach
    the driver.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordPair()
        for batch in batches:
            found = [words.grams(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([
                pa.array([g for g, _ in found], pa.list_(pa.int32())),
                pa.array([v.astype(np.float32) for _, v in found], pa.list_(pa.float32())),
                batch.column("label"),
            ], ["grams", "amounts", "label"])

    rows = training_rows(docs, labels, label, limit, key, text).mapInArrow(
        hashed, "grams array<int>, amounts array<float>, label int").toArrow()
    texts = [(np.asarray(g.values), np.asarray(v.values)) for g, v in zip(rows["grams"], rows["amounts"], strict=True)]
    order = sorted(range(len(texts)), key=lambda i: texts[i][0].tobytes())  # not the order of arrival
    return LogisticRegression([texts[i] for i in order], rows["label"].to_numpy()[order])


def score(docs: DataFrame, model: LogisticRegression, text: str = "text", output: str = "quality") -> DataFrame:
    """``docs`` with the chance, 0 to 1, that each whole text is of good quality."""
    if output in docs.columns:
        raise ValueError(f"the table already has a column {output}")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordPair()
        for batch in batches:
            texts = batch.column(at).cast(pa.binary())
            scores = pa.array([shared.value.score(*words.grams(t.as_py())) for t in texts], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, output])

    return docs.mapInArrow(scored, StructType([*docs.schema, StructField(output, DoubleType())]))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score and whether it is held out from training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit(docs, read_table(spark, folder, "labels"))
    return score(docs, model, output="score").select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))
