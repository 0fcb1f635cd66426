"""Toxicity scores from a factorization machine over hashed terms.

A text's terms are its distinct words and the words' leading bytes, which
inflected forms share.  Besides a weight per term the machine learns a short
vector per term; the products of these vectors score pairs of terms, so a word
that is harmless alone can count beside another.

The machine is fitted on a bounded number of labelled texts
(``limit``) and then scores every whole text in one pass without a shuffle.
NULL and empty texts have no terms and get the base rate's score; repeated
rows are scored row by row; without labelled rows every score is 0.5.
"""

import pickle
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

TRAINING_LIMIT = 16_000
TERM_BITS = 22
STEM_BYTES = (4, 5, 6)
MIN_TEXTS = 4
FACTORS = 6
EPOCHS = 6
STEP = 0.3
_CACHE_WORDS = 500_000
_LETTERS = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or re.match(rb"[a-z0-9]", bytes([c])) else 32
    for c in range(256)
)


class WordTerms(dict):
    """Word to the numbers of its terms, as renumbered by ``slots`` (negative: unknown)."""

    def __init__(self, slots: np.ndarray | None = None):
        self.slots = slots

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        if len(self) >= _CACHE_WORDS:
            self.clear()
        parts = [b"=" + word, *(word[:n] for n in STEM_BYTES if len(word) >= n)]
        terms = [xxhash.xxh3_64_intdigest(p) >> (64 - TERM_BITS) for p in parts]
        if self.slots is not None:
            terms = [s for s in self.slots[terms].tolist() if s >= 0]
        self[word] = found = tuple(terms)
        return found

    def of(self, text: bytes | None) -> np.ndarray:
        found: set[int] = set()
        for word in set((text or b"").translate(_LETTERS).split()):
            found.update(self[word])
        return np.sort(np.fromiter(found, np.int32, len(found)))


class FactorizationMachine:
    """Weights and pair factors of the terms that at least ``MIN_TEXTS`` training texts hold."""

    def __init__(self, texts: list[np.ndarray], labels: np.ndarray, epochs: int = EPOCHS):
        seen = np.zeros(2**TERM_BITS, np.int32)
        for terms in texts:
            seen[terms] += 1
        self.known = known = np.flatnonzero(seen >= MIN_TEXTS).astype(np.int32)
        rng = np.random.default_rng(7)
        self.weight = np.zeros(len(known), np.float32)
        self.factor = rng.normal(0, 0.01, (len(known), FACTORS)).astype(np.float32)
        rate = (labels.sum() + 1) / (len(labels) + 2)
        self.bias = float(np.log(rate / (1 - rate)))
        slots = self.slots()
        rows = [s[s >= 0] for s in (slots[t] for t in texts)]
        self._fit(rows, labels, epochs, rng)

    def slots(self) -> np.ndarray:
        """The place of each term among the known ones; -1 if it is not known."""
        slots = np.full(2**TERM_BITS, -1, np.int32)
        slots[self.known] = np.arange(len(self.known))
        return slots

    def _fit(self, rows: list[np.ndarray], labels: np.ndarray, epochs: int, rng) -> None:
        """Mini-batches of the logistic loss.

        Weights follow the regularised leader, so that terms whose slopes only
        waver stay at zero, and never fall below zero: harmless words must not
        outweigh an insult in a long text.  Factors take gradient steps scaled
        per term.
        """
        rest = np.sqrt(len(rows)) / 30  # a summed slope below this leaves a weight at zero
        lead, squares = np.zeros(len(self.weight)), np.zeros(len(self.weight))
        factor_squares = np.ones(self.factor.shape, np.float32)
        for _ in range(epochs):
            order = rng.permutation(len(rows))
            for batch in np.array_split(order, max(1, len(order) // 64)):
                sizes = np.array([len(rows[i]) for i in batch], np.int64)
                if not sizes.sum():
                    continue
                terms, at = np.unique(np.concatenate([rows[i] for i in batch]), return_inverse=True)
                text = np.repeat(np.arange(len(batch)), sizes)
                weight, factor = self.weight[terms], self.factor[terms]
                linear = np.bincount(text, weight[at], len(batch))
                sums = np.stack([np.bincount(text, f[at], len(batch)) for f in factor.T], 1)
                own = np.bincount(text, (factor**2).sum(1)[at], len(batch))
                error = _logistic(self.bias + linear + ((sums**2).sum(1) - own) / 2) - labels[batch]

                slope = np.bincount(at, error[text], len(terms))
                grown = squares[terms] + slope**2
                lead[terms] += slope - (np.sqrt(grown) - np.sqrt(squares[terms])) / STEP * weight
                squares[terms] = grown
                pull = lead[terms]
                self.weight[terms] = np.where(
                    pull >= -rest, 0, -(rest + pull) / ((1 + np.sqrt(grown)) / STEP + 0.1))

                turn = np.stack([np.bincount(at, (error * s)[text], len(terms)) for s in sums.T], 1)
                turn += (0.02 - slope[:, None]) * factor
                factor_squares[terms] += turn**2
                self.factor[terms] -= STEP / 100 * turn / np.sqrt(factor_squares[terms])
                self.bias -= 0.02 * float(error.mean())

    def score(self, terms: np.ndarray) -> float:
        factor = self.factor[terms]
        pairs = (factor.sum(0) ** 2 - (factor**2).sum(0)).sum() / 2
        return float(_logistic(self.bias + self.weight[terms].sum() + pairs))


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", limit: int = TRAINING_LIMIT,
        key: str = "doc_id", text: str = "text") -> FactorizationMachine:
    """A machine fitted on at most ``limit`` labelled texts, none of them held out.

    The texts are hashed where they lie and one task fits the machine; only the
    machine itself, a few megabytes, reaches the driver.
    """
    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed = WordTerms()
        for batch in batches:
            found = [hashed.of(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.list_(pa.int32())), batch.column("label")], ["terms", "label"])

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, marks = [], []
        for batch in batches:
            found += [t.values.to_numpy() for t in batch.column("terms")]
            marks += batch.column("label").to_pylist()
        order = sorted(range(len(found)), key=lambda i: found[i].tobytes())  # not the order of arrival
        machine = FactorizationMachine([found[i] for i in order], np.array(marks, np.float64)[order])
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(machine)], pa.binary())], ["machine"])

    hashed = training_rows(docs, labels, label, limit, key, text).mapInArrow(terms, "terms array<int>, label int")
    row = hashed.repartition(1).mapInArrow(fitted, "machine binary").first()
    return pickle.loads(row.machine) if row else FactorizationMachine([], np.empty(0))


def score(docs: DataFrame, machine: FactorizationMachine, text: str = "text", output: str = "toxicity") -> DataFrame:
    """``docs`` with the chance, 0 to 1, that each whole text is toxic."""
    if output in docs.columns:
        raise ValueError(f"the table already has a column {output}")
    shared = docs.sparkSession.sparkContext.broadcast(machine)
    at = docs.columns.index(text)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        terms = WordTerms(model.slots())
        for batch in batches:
            texts = batch.column(at).cast(pa.binary())
            scores = pa.array([model.score(terms.of(t.as_py())) for t in texts], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, output])

    return docs.mapInArrow(scored, StructType([*docs.schema, StructField(output, DoubleType())]))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score and whether it is held out from training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    machine = fit(docs, read_table(spark, folder, "labels"))
    return score(docs, machine, output="score").select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
