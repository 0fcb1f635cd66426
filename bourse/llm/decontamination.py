"""Benchmark decontamination: find benchmark word windows in documents and cut them out.

A benchmark item's windows are its runs of ten consecutive words; a shorter
item is one window.  A document is scanned in adjoining runs of half a window:
wherever a window occurs, one such run lies wholly inside it.  The hashes of all
half-window n-grams of the benchmark form a broadcast hash table in which these
runs are looked up, and a hit is verified by comparing whole windows with the
words around it.  The table is cut into blocks of bounded size, each broadcast
on its own, whatever the number of items.

Words are runs of letters, digits and non-ASCII characters with A-Z
lower-cased.  NULL and empty texts have no words and are never hit; repeated
rows each get the same result; an item without words has no window; NULL item
ids are never listed, though their windows count as hits.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.sources.files import read_table

WINDOW_WORDS = 10
# Benchmark words per broadcast block; a window holds ten of them.
BLOCK_WORDS = 200_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def benchmark_words(text: Column) -> Column:
    """The words of ``text``, in order."""
    lowered = F.translate(F.coalesce(text.cast("string"), F.lit("")), _UPPER, _LOWER)
    return F.array_remove(F.split(lowered, _GAP), "")


def _runs(words: str, size: int, every: int) -> Column:
    """Start positions of the runs of ``size`` words, ``every`` so many words."""
    return F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size, F.lit(every))).otherwise(
        F.array().cast("array<int>"))


def _seed_table(items: DataFrame, window: int, seed: int) -> DataFrame:
    """Hash of each n-gram of ``seed`` words inside a window, with the windows that hold it."""
    width = F.least(F.size("words"), F.lit(window))
    windows = items.select("item", F.explode(F.transform(
        F.sequence(F.lit(0), F.size("words") - width), lambda at: F.slice("words", at + 1, width))).alias("words"))
    return (
        windows.groupBy("words").agg(F.collect_set("item").alias("items"))
        .select("words", "items", F.explode(_runs("words", seed, 1)).alias("offset"))
        .groupBy(F.xxhash64(F.slice("words", F.col("offset") + 1, seed)).alias("seed"))
        .agg(F.collect_list(F.struct("offset", "words", "items")).alias("windows"))
    )


def find_windows(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                 item_id: str = "item_id", item_text: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """Per document with hits: ``key``, ``digest`` of its text, ``hit`` word positions and ``items``.

    Positions count from 0; a word inside any occurrence of a window is hit.
    """
    items = benchmark.select(
        F.col(item_id).cast("string").alias("item"), benchmark_words(F.col(item_text)).alias("words")
    ).where(F.size("words") > 0)
    shortest, total = items.agg(F.min(F.size("words")), F.sum(F.size("words"))).first()
    seed = (min(shortest or window, window) + 1) // 2
    blocks = -(-(total or 1) // BLOCK_WORDS)
    table = _seed_table(items, window, seed)
    reach = window - seed
    first = lambda at: F.greatest(at - reach, F.lit(0))
    scanned = (
        docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("digest"), benchmark_words(F.col(text)).alias("words"))
        .select("key", "digest", F.explode(F.transform(_runs("words", seed, seed), lambda at: F.struct(
            at.alias("at"), F.xxhash64(F.slice("words", at + 1, seed)).alias("seed"),
            F.slice("words", first(at) + 1, window + reach).alias("around")))).alias("run"))
        .select("key", "digest", "run.*")
    )
    start = lambda w: F.col("at") - w["offset"]
    index = lambda w: start(w) - first(F.col("at"))
    occurring = F.filter("windows", lambda w: (index(w) >= 0) & (
        F.slice("around", F.greatest(index(w), F.lit(0)) + 1, F.size(w["words"])) == w["words"]))
    hits = reduce(DataFrame.unionAll, [
        scanned.join(F.broadcast(table.where(F.pmod("seed", F.lit(blocks)) == block)), "seed")
        for block in range(blocks)
    ]).select("key", "digest", F.transform(occurring, lambda w: F.struct(
        start(w).alias("start"), F.size(w["words"]).alias("size"), w["items"].alias("items"))).alias("found"))
    hits = hits.where(F.size("found") > 0)
    return hits.groupBy("key", "digest").agg(
        F.flatten(F.collect_list("found")).alias("found")).select(
        F.col("key").alias(key), "digest",
        F.array_distinct(F.flatten(F.transform(
            "found", lambda f: F.sequence(f["start"], f["start"] + f["size"] - 1)))).alias("hit"),
        F.array_sort(F.array_distinct(F.flatten(F.transform("found", lambda f: f["items"])))).alias("items"))


def contamination(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", **names) -> DataFrame:
    """Per row of ``docs``: ``key``, word count, hit words, items found and their digest."""
    hits = find_windows(docs, benchmark, key, text, **names).withColumnRenamed(key, "hit_key")
    counted = docs.select(
        key, F.xxhash64(text).alias("text_digest"), F.size(benchmark_words(F.col(text))).cast("long").alias("n_words"))
    joined = counted.join(
        hits, counted[key].eqNullSafe(hits["hit_key"]) & (F.col("text_digest") == F.col("digest")), "left")
    return joined.select(
        key, "n_words",
        F.coalesce(F.size("hit"), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
        F.col("hit").isNotNull().alias("contaminated"))


def remove_windows(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", **names) -> DataFrame:
    """``docs`` with every hit word and the gap after it cut from its text.

    A document whose every word is hit goes; all others stay, unhit ones unchanged.
    """
    hits = find_windows(docs, benchmark, key, text, **names).select(
        F.col(key).alias("_hit_key"), F.col("digest").alias("_digest"), F.col("hit").alias("_hit"))
    joined = docs.join(
        hits, docs[key].eqNullSafe(hits["_hit_key"]) & (F.xxhash64(docs[text]) == hits["_digest"]), "left")
    # One piece per word: the word with the gap after it, the first also with the gap before it.
    pieces = F.regexp_extract_all(
        F.col(text), F.lit(r"(?:^[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+)?[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
                           r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"), F.lit(0))
    kept = F.array_join(F.filter(pieces, lambda _, i: ~F.array_contains("_hit", i)), "")
    cut = joined.withColumn(text, F.when(F.col("_hit").isNull(), F.col(text)).otherwise(kept))
    return cut.where(F.col("_hit").isNull() | (F.col(text) != "")).select(*[F.col(c) for c in docs.columns])


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Contamination of every document by the benchmark table's items."""
    return contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
