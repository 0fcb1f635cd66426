"""Phrases whose words occur together more often than their parts suggest.

Counts are exact and made per language in two passes over the texts:

1. Every shard of texts counts its words and word pairs by hash; the sums over
   all shards tell which reach ``least``.  They are kept as one bit array of at
   most ``FILTER_BITS`` bits, whatever the size of the corpus.
2. Every shard sorts the n-grams all of whose pairs have their bit set and
   builds a count transducer from them: an acyclic automaton that reads a phrase
   and yields its count, with equal endings stored once.  It is cut by ranges of
   hashed prefixes; each range unites the shards' transducers and sums their
   weights.  A bit that is set by chance costs work but changes no count.

The counts of a phrase's parts are looked up by joining on the part, so a word
that ends very many phrases does not gather them in one task.

NULL texts are empty and NULL languages ``und``; repeated rows count each time;
a table without words gives no rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bourse.plans.stages import Workspace
from bourse.sources.files import read_table

LEAST = 100
LONGEST = 5
TOP = 2000
FILTER_BITS = 2**30
SHARD_WORDS = 2_000_000
PART_CHARACTERS = 12_000_000  # characters of text per range of prefixes
_BREAKS = bytes(b"."[0] if c in b".,;:!?\n\x0b\x0c\r" else c for c in range(256))
_PAIR = np.uint64(0x9E3779B97F4A7C15)

_BLOCK = "part int, hashes binary, counts binary"
_PIECE = ("lang string, part int, words array<binary>, level binary, state binary, label binary, "
          "target binary, weight binary")


class Shard:
    """The words of some texts in one language as numbers, with -1 between pieces."""

    def __init__(self, lang: str):
        self.lang = lang
        self.numbers: dict[bytes, int] = {b".": -1}
        self.texts: list[np.ndarray] = []
        self.size = 0

    def add(self, text: bytes) -> None:
        numbers = self.numbers
        words = (text.lower().translate(_BREAKS).replace(b".", b" . ") + b" .").split()
        for word in set(words).difference(numbers):
            numbers[word] = len(numbers) - 1
        self.texts.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
        self.size += len(words)

    def finish(self) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """All words in order, the hash of each number, and the words by number."""
        words = list(self.numbers)[1:]
        seed = xxhash.xxh3_64_intdigest(self.lang.encode())
        hashes = np.fromiter((xxhash.xxh3_64_intdigest(w, seed) for w in words), np.uint64, len(words))
        return np.concatenate(self.texts), hashes, words


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
    open_shards: dict[str, Shard] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            shard = open_shards.setdefault(lang, Shard(lang))
            shard.add(text.as_py())
            if shard.size >= SHARD_WORDS:
                yield open_shards.pop(lang)
    yield from open_shards.values()


def _pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = (first ^ (first >> np.uint64(31))) * _PAIR + second
    return (mixed ^ (mixed >> np.uint64(29))) * _PAIR


def _count_hashes(bits: int):
    """Hashes of a shard's words and pairs with their counts, in ``2**bits`` ranges."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches):
            order, hashes, words = shard.finish()
            seen = np.bincount(order[order >= 0], minlength=len(words))
            joined = (order[:-1] >= 0) & (order[1:] >= 0)
            pairs, times = np.unique(order[:-1][joined].astype(np.int64) << 32 | order[1:][joined], return_counts=True)
            found = np.concatenate([hashes, _pair_hashes(hashes[pairs >> 32], hashes[pairs & 0xFFFFFFFF])])
            times = np.concatenate([seen, times]).astype(np.uint32)
            rank = np.argsort(found)
            found, times = found[rank], times[rank]
            part = found >> np.uint64(64 - bits)
            bounds = np.searchsorted(part, np.arange(2**bits + 1, dtype=np.uint64))
            cuts = [(p, a, b) for p, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)) if b > a]
            yield pa.RecordBatch.from_arrays([
                pa.array([p for p, _, _ in cuts], pa.int32()),
                pa.array([found[a:b].tobytes() for _, a, b in cuts], pa.binary()),
                pa.array([times[a:b].tobytes() for _, a, b in cuts], pa.binary())], ["part", "hashes", "counts"])

    return count


def _frequent(least: int):
    """The hashes of one range that all shards together have seen ``least`` times."""
    def frequent(blocks: pa.Table) -> pa.Table:
        hashes = np.concatenate([np.frombuffer(b.as_py(), np.uint64) for b in blocks["hashes"]])
        counts = np.concatenate([np.frombuffer(b.as_py(), np.uint32) for b in blocks["counts"]])
        order = np.argsort(hashes)
        hashes = hashes[order]
        starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
        often = np.add.reduceat(counts[order].astype(np.int64), starts) >= least
        found = hashes[starts[often]]
        return pa.table({"part": blocks["part"][:1], "n": pa.array([len(found)], pa.int64()),
                         "hashes": pa.array([found.tobytes()], pa.binary())})

    return frequent


def _frequency_filter(texts: DataFrame, least: int, bits: int, workspace: Workspace) -> np.ndarray:
    """Bits by leading hash bits: set where a word or pair may occur ``least`` times."""
    frequent = workspace.save(texts.mapInArrow(_count_hashes(bits), _BLOCK).groupBy("part").applyInArrow(
        _frequent(least), "part int, n long, hashes binary"), "frequent")
    total = frequent.agg(F.sum("n")).first()[0] or 0
    size = min(FILTER_BITS, 1 << max(bits + 3, (64 * total).bit_length()))
    width = size.bit_length() - 1
    share = size >> bits

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for part, hashes in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                marks = np.zeros(share, bool)
                marks[(np.frombuffer(hashes.as_py(), np.uint64) >> np.uint64(64 - width)).astype(np.int64) - part * share] = True
                packed.append(np.packbits(marks).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["part", "marks"])

    # At most FILTER_BITS bits reach the driver.
    known = np.zeros(size // 8, np.uint8)
    for row in frequent.where("n > 0").select("part", "hashes").mapInArrow(pack, "part int, marks binary").toLocalIterator():
        known[row.part * share // 8 : (row.part + 1) * share // 8] = np.frombuffer(row.marks, np.uint8)
    return known


def _is_set(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes >> np.uint64(64 - (8 * len(known)).bit_length() + 1)
    return (known[(at >> np.uint64(3)).astype(np.int64)] >> (7 - (at & np.uint64(7)).astype(np.uint8))) & 1 > 0


def build_transducer(phrases: np.ndarray, weights: np.ndarray, alone: np.ndarray) -> dict[str, np.ndarray]:
    """A count transducer from sorted phrases, as arcs by level and state.

    ``phrases`` has a row per phrase, filled up with zeros.  ``weights`` count
    towards every start of the phrase but its first word, ``alone`` towards that.
    States with equal arcs are merged, from the ends of the phrases to the root.
    """
    new = np.ones(phrases.shape, bool)
    new[1:] = np.logical_or.accumulate(phrases[1:] != phrases[:-1], axis=1)
    state, levels = np.zeros(len(phrases), np.int64), []
    for depth in range(phrases.shape[1] - 1, -1, -1):
        starts = np.flatnonzero(new[:, depth])
        weight = np.add.reduceat(weights if depth else alone, starts)
        label, target = phrases[starts, depth].astype(np.int64), state[starts]
        there = label > 0
        owner = np.cumsum(new[:, depth - 1])[starts] - 1 if depth else np.zeros(len(starts), np.int64)
        owner, label, target, weight = owner[there], label[there], target[there], weight[there]
        mark = (label.astype(np.uint64) << np.uint64(32)) ^ target.astype(np.uint64)
        mark = _pair_hashes(mark, weight.astype(np.uint64)) | np.uint64(1)
        first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])) if len(owner) else np.empty(0, np.int64)
        named, kept, merged = np.unique(np.add.reduceat(mark, first) if len(first) else mark, return_index=True, return_inverse=True)
        of_owner = np.zeros((np.cumsum(new[:, depth - 1])[-1] if depth else 1), np.int64)
        of_owner[owner[first]] = merged + 1  # state 0 has no arcs
        keep = np.zeros(len(first), bool)
        keep[kept] = True
        arcs = np.repeat(keep, np.diff(np.append(first, len(owner))))
        levels.append((np.full(arcs.sum(), depth), of_owner[owner][arcs], label[arcs], target[arcs], weight[arcs]))
        if depth:
            state = of_owner[np.cumsum(new[:, depth - 1]) - 1]
    return dict(zip(("level", "state", "label", "target", "weight"), map(np.concatenate, zip(*levels, strict=True)), strict=True))


def read_transducer(arcs: dict[str, np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All phrases of each length, from one word on, with their weights."""
    state, path = np.ones(1, np.int64), np.empty((1, 0), np.int64)
    for depth in range(int(arcs["level"].max(initial=-1)) + 1):
        here = np.flatnonzero(arcs["level"] == depth)
        here = here[np.argsort(arcs["state"][here], kind="stable")]
        held = arcs["state"][here]
        low, high = np.searchsorted(held, state), np.searchsorted(held, state, "right")
        fan = high - low
        arc = here[np.repeat(low - np.cumsum(fan) + fan, fan) + np.arange(fan.sum())]
        path = np.column_stack([np.repeat(path, fan, axis=0), arcs["label"][arc]])
        state = arcs["target"][arc]
        yield path, arcs["weight"][arc]


def _transducers(known, longest: int, bits: int):
    """Count transducers of each shard, cut by the hash of a phrase's first pair (or only word)."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches):
            order, hashes, words = shard.finish()
            seen = np.bincount(order[order >= 0], minlength=len(words))
            single = np.flatnonzero(_is_set(known.value, hashes))
            joined = np.append((order[:-1] >= 0) & (order[1:] >= 0), False)
            at = np.flatnonzero(joined)
            pair = _pair_hashes(hashes[order[at]], hashes[order[at + 1]])
            often = _is_set(known.value, pair)
            at, pair = at[often], pair[often]
            joined[:] = False
            joined[at] = True
            # Word numbers from 1 on; 0 fills up.  The empty word stands for all words.
            phrases = np.zeros((len(at) + len(single) + 1, longest), np.int64)
            inside = np.ones(len(at), bool)
            phrases[: len(at), 0] = order[at] + 1
            for k in range(1, longest):
                inside &= joined[np.minimum(at + k - 1, len(joined) - 1)]
                phrases[: len(at), k][inside] = order[at[inside] + k] + 1
            phrases[len(at) : -1, 0], phrases[-1, 0] = single + 1, len(words) + 1
            words.append(b"")
            times = np.concatenate([np.ones(len(at), np.int64), seen[single], [seen.sum()]])
            alone = np.where(np.arange(len(times)) < len(at), 0, times)
            part = (np.concatenate([pair, hashes[single], [np.uint64(0)]]) >> np.uint64(64 - bits)).astype(np.int64)
            rank = np.lexsort((*phrases.T[::-1], part))
            bounds = np.searchsorted(part[rank], np.arange(2**bits + 1))
            rows = []
            for number, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                if b > a:
                    arcs = build_transducer(phrases[rank[a:b]], times[rank[a:b]], alone[rank[a:b]])
                    used, arcs["label"] = np.unique(arcs["label"], return_inverse=True)
                    rows.append({"lang": shard.lang, "part": number, "words": [words[i - 1] for i in used],
                                 **{k: v.astype(np.int8 if k == "level" else np.int32).tobytes() for k, v in arcs.items()}})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("lang", pa.string()), ("part", pa.int32()), ("words", pa.list_(pa.binary())),
                *[(c, pa.binary()) for c in ("level", "state", "label", "target", "weight")]]))

    return build


def _unite(least: int):
    """The sum of one range's transducers: its phrases that occur ``least`` times."""
    def unite(key: tuple, pieces: pa.Table) -> pa.Table:
        numbers: dict[bytes, int] = {}
        by_size: dict[int, list] = {}
        for piece in pieces.to_pylist():
            number = np.fromiter((numbers.setdefault(w, len(numbers)) for w in piece["words"]), np.int64, len(piece["words"]))
            arcs = {c: np.frombuffer(piece[c], np.int8 if c == "level" else np.int32).astype(np.int64)
                    for c in ("level", "state", "label", "target", "weight")}
            for path, weight in read_transducer(arcs):
                by_size.setdefault(path.shape[1], []).append((number[path], weight))
        words, found, sizes, counts = list(numbers), [], [], []
        for size, parts in by_size.items():
            path, weight = (np.concatenate(p) for p in zip(*parts, strict=True))
            order = np.lexsort(path.T[::-1])
            path = path[order]
            starts = np.flatnonzero(np.append(True, (path[1:] != path[:-1]).any(1)))
            total = np.add.reduceat(weight[order], starts)
            often = total >= least
            found += [b" ".join([words[i] for i in row]) for row in path[starts[often]].tolist()]
            sizes += [size] * int(often.sum())
            counts += total[often].tolist()
        return pa.table({"lang": pa.array([key[0].as_py()] * len(found), pa.string()),
                         "phrase": pa.array(found, pa.binary()).cast(pa.string()),
                         "size": pa.array(sizes, pa.int32()), "f": pa.array(counts, pa.int64())})

    return unite


def phrase_counts(docs: DataFrame, workspace: Workspace, text: str = "text", lang: str = "lang",
                  least: int = LEAST, longest: int = LONGEST) -> DataFrame:
    """``lang``, ``phrase``, ``size`` and exact count ``f`` of every phrase of up to ``longest``
    words that occurs ``least`` times; the empty phrase counts all words."""
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary").alias("text"))
    characters = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    bits = min(16, max(3, (characters // PART_CHARACTERS).bit_length()))
    known = docs.sparkSession.sparkContext.broadcast(_frequency_filter(texts, least, bits, workspace))
    counts = workspace.save(texts.mapInArrow(_transducers(known, longest, bits), _PIECE).groupBy("lang", "part").applyInArrow(
        _unite(least), "lang string, phrase string, size int, f long"), "counts")
    known.destroy()
    return counts


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST,
                 longest: int = LONGEST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by the score of their weakest cut.

    Cutting a phrase with count a into parts with counts l and r scores
    floor(1000 a n / (l r)), where n counts all words.  A phrase that only
    occurs inside one longer phrase is left out.
    """
    counts = phrase_counts(docs, Workspace(docs.sparkSession, "phrases"), text, lang, least, longest)
    phrases = counts.where("size > 1").withColumn("words", F.split("phrase", " "))
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("size") - size + 1), lambda at: F.array_join(F.slice("words", at, size), " "))))
    covered = phrases.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "f").groupBy(
        "lang", "phrase").agg(F.max("f").alias("longer"))
    free = phrases.join(covered, ["lang", "phrase"], "left").where("longer is null or longer < f").drop("longer")
    cuts = free.select("lang", "phrase", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"), "words", "size")
    cuts = cuts.select("lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("left"),
                       F.array_join(F.slice("words", F.col("k") + 1, F.col("size")), " ").alias("right"))
    for part, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("f").alias(name)), ["lang", part])
    total = counts.where("phrase = ''").select("lang", F.col("f").alias("n"))
    score = F.expr("cast(1000 * a as decimal(19, 0)) * cast(n as decimal(19, 0)) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    scored = cuts.join(total, "lang").withColumn("score", score).groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut")).select("lang", "phrase", "cut.*")
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # Each slice of a language sends at most ``top`` rows to the final order.
    sliced = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(256))).orderBy(*best)
    chosen = scored.withColumn("rank", F.row_number().over(sliced)).where(F.col("rank") <= top)
    return chosen.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(
        F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language of the documents."""
    return collocations(read_table(spark, folder, "documents"))
