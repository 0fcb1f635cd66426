"""Byte-pair encoding through a table of distinct words, and decoding by id.

Encoding cuts every text into words and keeps, per block of texts, a list of
the block's distinct words and each text as positions in that list.  The lists
of all blocks are brought together by word, so each distinct word is encoded
once; its ids go back to the blocks and are gathered by position.  The texts
themselves are written once, bucketed by block, and are never shuffled; a very
common word costs one row per block.

Decoding looks every id up in the vocabulary's id-to-piece table.

The tokenizer file is a ``tokenizers`` JSON file whose words are cut by a
``Split`` pattern.  NULL and empty texts have no ids and decode to ``""``;
repeated rows are encoded row by row; an empty table gives an empty table.
"""

import json
import os
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import Tokenizer

from bourse.plans.stages import Workspace
from bourse.sources.files import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
# A block closes at this many running words, or after the text that exceeds it.
BLOCK_WORDS = 8_000_000

# Texts of these characters only are lower-cased and cut with Python's own
# functions, which agree with the tokenizer there; others go through the tokenizer.
_PLAIN = re.compile("[\t\n\r -~¡-ɏ]*")


class WordSplitter:
    """Cuts texts into the words that the tokenizer encodes separately."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        steps = parts["pre_tokenizer"].get("pretokenizers", [parts["pre_tokenizer"]])
        patterns = [s["pattern"]["Regex"] for s in steps if s["type"] == "Split"]
        kinds = {n["type"] for n in parts["normalizer"].get("normalizers", [parts["normalizer"]])}
        if len(patterns) != 1 or kinds != {"NFC", "Replace", "Lowercase"}:
            raise ValueError("the tokenizer must lower-case, collapse white space and split by one pattern")
        self._find = regex.compile(patterns[0]).findall
        self._tokenizer = Tokenizer.from_str(definition)
        added = [re.escape(t["content"]) for t in parts["added_tokens"]]
        self._added = re.compile("(" + "|".join(added) + ")") if added else None

    def words(self, text: str) -> list[str]:
        if self._added and self._added.search(text):
            pieces = self._added.split(text)
            return [
                word
                for k, piece in enumerate(pieces)
                for word in ([piece] if k % 2 else self._plain_words(piece))
            ]
        return self._plain_words(text)

    def _plain_words(self, text: str) -> list[str]:
        if _PLAIN.fullmatch(text):
            return self._find(text.lower())
        text = self._tokenizer.normalizer.normalize_str(text)
        return [text[a:b] for _, (a, b) in self._tokenizer.pre_tokenizer.pre_tokenize_str(text)]


_BLOCK_TYPE = pa.schema([
    ("block", pa.int64()), ("row_key", pa.int64()), ("words", pa.list_(pa.int32())),
    ("vocabulary", pa.list_(pa.string())), ("positions", pa.list_(pa.int32())),
])
_BLOCK_SCHEMA = "block bigint, row_key bigint, words array<int>, vocabulary array<string>, positions array<int>"


def _split_blocks(definition: str, block_words: int):
    """Texts to blocks: one row per text, then one row with the block's distinct words."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        splitter = WordSplitter(definition)
        task = TaskContext.get().partitionId()
        number, keys, texts, seen = 0, [], [], {}
        running = 0

        def closed():
            n = len(keys)
            vocabulary = sorted(seen)  # neighbours with a common start take less space
            return pa.RecordBatch.from_arrays([
                pa.array([task << 32 | number] * (n + 1), pa.int64()),
                pa.array([*keys, None], pa.int64()),
                pa.array([*texts, None], pa.list_(pa.int32())),
                pa.array([None] * n + [vocabulary], pa.list_(pa.string())),
                pa.array([None] * n + [[seen[w] for w in vocabulary]], pa.list_(pa.int32())),
            ], schema=_BLOCK_TYPE)

        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words = splitter.words(text.as_py() or "")
                keys.append(key)
                texts.append(np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int32, len(words)))
                running += len(words)
                if running >= block_words:
                    yield closed()
                    number, keys, texts, seen, running = number + 1, [], [], {}, 0
        if keys:
            yield closed()

    return split


_IDS_NAMES = ["of_block", "positions", "sizes", "ids"]
_IDS_SCHEMA = "of_block bigint, positions array<int>, sizes array<int>, ids array<int>"


def _encode_words(definition: str):
    """Words, which come sorted, to ids: per batch and block one row of positions, id counts and ids."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batch in batches:
            words = batch.column("word").dictionary_encode()
            found = tokenizer.encode_batch_fast(words.dictionary.to_pylist(), add_special_tokens=False)
            ids = pa.array([e.ids for e in found], pa.list_(pa.int32())).take(words.indices)
            blocks = batch.column("block").to_numpy()
            order = np.argsort(blocks, kind="stable")
            blocks, ids = blocks[order], ids.take(pa.array(order))
            first = np.flatnonzero(np.diff(blocks, prepend=-1))
            bounds = np.append(first, len(blocks)).astype(np.int32)
            lists = [
                pa.ListArray.from_arrays(bounds, batch.column("position").take(pa.array(order))),
                pa.ListArray.from_arrays(bounds, pc.list_value_length(ids)),
                pa.ListArray.from_arrays(np.asarray(ids.offsets)[bounds], ids.values),
            ]
            yield pa.RecordBatch.from_arrays([pa.array(blocks[first]), *lists], _IDS_NAMES)

    return encode


def _save_bucketed(df: DataFrame, key: str, workspace: Workspace) -> DataFrame:
    """``df`` written to the workspace and read back, bucketed by ``key`` so that grouping needs no shuffle.

    Only a table can be bucketed; its catalog entry goes at once, its files stay with the workspace.
    """
    spark, name = df.sparkSession, f"bucketed_{uuid.uuid4().hex}"
    df.write.format("parquet").option("path", f"{workspace.folder}/{name}").option("compression", "zstd").bucketBy(
        int(spark.conf.get("spark.sql.shuffle.partitions")), key).saveAsTable(name)
    saved = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return saved


def _gather(texts: pa.Table, words: pa.Table) -> pa.Table:
    """Replace each text's word positions by the words' ids, in order."""
    found, counts, values = (
        words[name].combine_chunks().flatten().to_numpy() for name in ("positions", "sizes", "ids"))
    starts, sizes = np.empty(len(found), np.int32), np.empty(len(found), np.int32)
    starts[found], sizes[found] = np.cumsum(counts) - counts, counts  # all counts of a block fit in 32 bits
    texts_words = texts["words"].combine_chunks()
    positions = texts_words.flatten().to_numpy()
    bounds = np.asarray(texts_words.offsets)
    bounds = bounds - bounds[0]
    size = sizes[positions] if len(positions) else np.empty(0, np.int32)
    ends = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
    at = np.arange(ends[-1], dtype=np.int32)
    if len(at):
        at += np.repeat(starts[positions] - ends[:-1], size)
    tokens = values[at]
    lists = pa.ListArray.from_arrays(pa.array(ends[bounds], pa.int32()), pa.array(tokens, pa.int32()))
    return pa.table({"row_key": texts["row_key"], "ids": lists})


def encode(docs: DataFrame, tokenizer_file: str, workspace: Workspace,
           key: str = "doc_id", text: str = "text", block_words: int = BLOCK_WORDS) -> DataFrame:
    """``key`` and the token ids (``ids``, an integer array) of every text.

    Ids equal those of the tokenizer without special tokens, truncation and
    padding.  ``workspace`` holds the blocks until the result has been read.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    blocks = _save_bucketed(
        docs.select(F.col(key).cast("long"), F.col(text).cast("string"))
        .mapInArrow(_split_blocks(definition, block_words), _BLOCK_SCHEMA), "block", workspace)
    placed = blocks.where("vocabulary is not null").select(
        "block", F.inline(F.arrays_zip(F.col("positions").alias("position"), F.col("vocabulary").alias("word"))))
    ids = placed.repartition("word").sortWithinPartitions("word").mapInArrow(
        _encode_words(definition), _IDS_SCHEMA)
    texts = blocks.where("vocabulary is null").select("block", "row_key", "words")
    return (
        texts.groupBy("block").cogroup(ids.groupBy("of_block"))
        .applyInArrow(_gather, "row_key bigint, ids array<int>")
        .withColumnRenamed("row_key", key)
    )


def decode(tokens: DataFrame, tokenizer_file: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``tokens`` with the text of its ids, as the tokenizer decodes them.

    The id-to-piece table is the tokenizer's vocabulary, so its size is fixed.
    Without a decoder in the tokenizer file the pieces are joined by spaces;
    files that name a decoder are refused.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    if json.loads(definition)["decoder"] is not None:
        raise ValueError("the tokenizer file names a decoder")
    vocabulary = Tokenizer.from_str(definition).get_vocab(with_added_tokens=True)
    pieces: list[str | None] = [None] * (max(vocabulary.values()) + 1)
    for piece, number in vocabulary.items():
        pieces[number] = piece
    at = tokens.columns.index(ids)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(pieces)
        for batch in batches:
            lists = batch.column(at)
            found = table.take(lists.flatten())
            joined = pa.ListArray.from_arrays(
                pa.array(np.asarray(lists.offsets) - lists.offsets[0].as_py(), pa.int32()), found)
            texts = pc.binary_join(joined, " ")
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, text])

    return tokens.mapInArrow(look_up, StructType([*tokens.schema, StructField(text, StringType())]))


def token_digests(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Per document: token count, digest of its ids and digest of the decoded text."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    tokens = encode(read_table(spark, folder, "documents"), tokenizer_file, Workspace(spark, "bpe"))
    return decode(tokens, tokenizer_file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
