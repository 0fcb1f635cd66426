"""Near-duplicate vectors from a neighbour graph refined by NN-descent.

Equal vectors of a label are taken as one.  Every round groups the vectors of a
label by random hyperplanes, as many as keep the groups small, and takes the
nearest ones of each group.  Then it joins the graph with itself: neighbours of
neighbours are candidates, in either direction, and the nearest stay, judged by
256-bit sketches.  The likely links are verified by
cosine in double precision and give components.  A list that is full of links
may lack some, so within a component every vector is compared with all others,
in blocks, which counts its links whatever their number.

After each round a bounded set of vectors is compared with all rows.  Rounds go
on, with longer lists, until the audited recall reaches ``recall``.  Recall is
averaged over vectors, so that large groups do not hide what small ones miss.
If it stays below after ``MAX_ROUNDS``, an error is raised.

Vectors link only when their labels are equal and not NULL.  NULL or zero
vectors and those with NULL or non-finite components link with nothing, nor do
vectors of different length.  Repeated rows are links of each other.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm.components import components
from bourse.plans.stages import Workspace
from bourse.sources.files import read_table

THRESHOLD = 0.98
NEIGHBOURS = 6
RECALL = 0.98
MAX_ROUNDS = 6
AUDITED = 500  # vectors compared with all rows after each round
GROUP_ROWS = 1_000
_WORDS = [f"s{i}" for i in range(4)]


def _planes(size: int) -> np.ndarray:
    return np.random.default_rng(size).normal(size=(size, 64 * len(_WORDS)))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unit vectors and the signs of their products with 256 random planes."""
    planes = {}
    for batch in batches:
        units, words = [], []
        for vector in batch.column("vector"):
            v = np.asarray(vector.values, np.float64)
            v = v / np.abs(v).max()  # keeps squares of very large or small components finite
            v = v / np.sqrt(v @ v)
            if len(v) not in planes:
                planes[len(v)] = _planes(len(v))
            units.append(v)
            words.append(np.packbits(v @ planes[len(v)] > 0).view(np.int64))
        words = np.array(words, np.int64).reshape(-1, len(_WORDS))
        yield pa.RecordBatch.from_arrays(
            [batch.column("node"), batch.column("space"), pa.array(units, pa.list_(pa.float64())),
             *[pa.array(words[:, i]) for i in range(len(_WORDS))]], ["node", "space", "unit", *_WORDS])


def _first_lists(neighbours: int):
    """Nearest sketches of each vector within one small group."""
    def nearest(group: pa.Table) -> pa.Table:
        nodes = group["node"].to_numpy()
        words = np.stack([group[w].to_numpy() for w in _WORDS], 1)
        bits = np.unpackbits(words.view(np.uint8), axis=1).astype(np.float32) * 2 - 1
        alike = bits @ bits.T
        np.fill_diagonal(alike, -np.inf)
        width = min(neighbours, len(nodes) - 1)
        best = np.argpartition(-alike, width - 1, axis=1)[:, :width] if width > 0 else np.empty((len(nodes), 0), int)
        return pa.table({"node": np.repeat(nodes, width), "other": nodes[best.ravel()]})

    return nearest


def _distance(a: str, b: str) -> Column:
    return sum((F.bit_count(F.col(f"{a}.{w}").bitwiseXOR(F.col(f"{b}.{w}"))) for w in _WORDS), F.lit(0))


def _grouped_pairs(points: DataFrame, neighbours: int, turn: int) -> DataFrame:
    """Nearest others of each vector in groups of about ``GROUP_ROWS``; every turn groups by other planes."""
    rows = F.count("*") / GROUP_ROWS
    planes = points.groupBy("space").agg(F.ceil(F.log2(F.greatest(rows, F.lit(1.0)))).cast("int").alias("bits"))
    start = 13 * turn % 64
    signs = [F.expr(f"(shiftrightunsigned({w}, {start}) | shiftleft({w}, {64 - start})) & (shiftleft(1L, bits) - 1)") for w in _WORDS]
    buckets = F.array(*[F.concat_ws("/", "space", F.lit(str(t)), sign.cast("string")) for t, sign in enumerate(signs)])
    needed = F.when(F.col("bits") == 0, 1).otherwise(len(_WORDS))  # a label of one group needs no second grouping
    groups = points.join(planes, "space").select("node", *_WORDS, F.explode(F.slice(buckets, 1, needed)).alias("bucket"))
    # Only crowded groups are cut further, by hash; those that are merely above the mean stay whole.
    parts = groups.groupBy("bucket").agg(F.ceil(F.count("*") / (2 * GROUP_ROWS)).alias("parts"))
    return groups.join(parts, "bucket").groupBy("bucket", F.pmod(F.xxhash64("node", F.lit(turn)), "parts")).applyInArrow(
        _first_lists(neighbours), "node bigint, other bigint")


def _nearest(measured: DataFrame, neighbours: int) -> DataFrame:
    """The ``neighbours`` nearest others of each node; a hash breaks ties, so that no node gathers them all."""
    near = F.struct("distance", F.xxhash64("node", "other").alias("draw"), "other")
    return measured.groupBy("node").agg(F.slice(F.array_sort(F.collect_list(near)), 1, neighbours).alias("near")).select(
        "node", F.explode("near").alias("near")).select("node", "near.distance", "near.other")


def _keep_nearest(pairs: DataFrame, sketches: DataFrame, neighbours: int) -> DataFrame:
    """The ``neighbours`` nearest others of each node, by sketch."""
    a, b = sketches.alias("a"), sketches.alias("b")
    measured = pairs.distinct().join(a, F.col("node") == F.col("a.id")).join(b, F.col("other") == F.col("b.id")).select(
        "node", _distance("a", "b").alias("distance"), "other")
    return _nearest(measured, neighbours)


def _further(graph: DataFrame, neighbours: int) -> DataFrame:
    """Neighbours of neighbours, where the nearest that list a node count as its neighbours too."""
    back = _nearest(graph.select(F.col("other").alias("node"), "distance", F.col("node").alias("other")), neighbours)
    both = graph.select("node", "other").unionAll(back.select("node", "other")).distinct()
    here, there = both.select("node", F.col("other").alias("via")), both.select(F.col("node").alias("via"), "other")
    return here.join(there, "via").where("node != other").select("node", "other")


def _count_links(threshold: float):
    """Links of the vectors of block ``low`` with those of ``high`` in one component."""
    def count(group: pa.Table) -> pa.Table:
        units, nodes = _matrix(group["unit"]), group["node"].to_numpy()
        copies, own = group["copies"].to_numpy(), group["own"].to_numpy()
        low, high = group["low"][0].as_py(), group["high"][0].as_py()
        linked = units @ units.T >= threshold
        np.fill_diagonal(linked, False)
        if low != high:  # pairs inside a block are counted where both sides are that block
            linked &= own[:, None] != own[None, :]
        return pa.table({"node": nodes, "links": linked @ copies})

    return count


def _audit(rooted: DataFrame, threshold: float, limit: int) -> float:
    """Part of a vector's true links whose ends have one root: the mean over those of ``limit`` vectors that have links."""
    chosen = rooted.orderBy(F.xxhash64("node"), "node").limit(limit).select("node", "space", "unit", "root").toArrow().to_pylist()
    queries: dict[str, list] = {}
    for q in chosen:
        queries.setdefault(q["space"], []).append(q)
    queries = {s: (np.array([q["unit"] for q in qs]), np.array([q["root"] for q in qs]), np.array([q["node"] for q in qs]))
               for s, qs in queries.items()}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        true, found = Counter(), Counter()
        for batch in batches:
            spaces = np.array(batch.column("space").to_pylist(), object)
            for space in set(spaces) & set(queries):
                part = batch.filter(pa.array(spaces == space))
                units, roots, nodes = queries[space]
                linked = (_matrix(part.column("unit")) @ units.T >= threshold) & (part.column("node").to_numpy()[:, None] != nodes)
                joined = linked & (part.column("root").to_numpy()[:, None] == roots)
                true.update(dict(zip(nodes.tolist(), linked.sum(0).tolist(), strict=True)))
                found.update(dict(zip(nodes.tolist(), joined.sum(0).tolist(), strict=True)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(true), pa.int64()), pa.array(list(true.values()), pa.int64()),
             pa.array([found[n] for n in true], pa.int64())], ["node", "true", "found"])

    counted = rooted.select("node", "space", "unit", "root").mapInArrow(compare, "node bigint, true bigint, found bigint")
    mean = counted.groupBy("node").agg(F.sum("true").alias("true"), F.sum("found").alias("found")).where(F.col("true") > 0).agg(
        F.avg(F.col("found") / F.col("true"))).first()[0]
    return 1.0 if mean is None else mean


def near_duplicates(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                    threshold: float = THRESHOLD, recall: float = RECALL, neighbours: int = NEIGHBOURS) -> DataFrame:
    """Per row: ``key``, ``n_links``, ``component_id`` (least key reachable by links) and ``kept``."""
    spark = vectors.sparkSession
    kept = Workspace(spark, "neighbours")
    numbers = F.col(vector).cast("array<double>")
    usable = F.col(label).isNotNull() & F.coalesce(F.forall(numbers, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(
        numbers, lambda x: x != 0), F.lit(False))
    rows = kept.save(vectors.select(
        F.col(key).cast("long").alias("key"), F.when(usable, F.xxhash64(F.col(label), numbers)).alias("node"),
        F.when(usable, F.concat_ws("/", F.col(label).cast("string"), F.size(numbers).cast("string"))).alias("space"),
        F.when(usable, numbers).alias("vector")), "rows")
    classes = rows.where("node is not null").groupBy("node").agg(
        F.first("space").alias("space"), F.first("vector").alias("vector"), F.min("key").alias("first"), F.count("*").alias("copies"))
    classes = kept.save(classes, "classes")
    with Workspace(spark, "neighbour-graph") as scratch:
        points = scratch.save(classes.select("node", "space", "vector").mapInArrow(
            _sketch, "node bigint, space string, unit array<double>, " + ", ".join(f"{w} bigint" for w in _WORDS)), "points")
        sketches = points.select(F.col("node").alias("id"), *_WORDS)
        pairs = None
        for turn in range(MAX_ROUNDS):
            width = neighbours * (turn + 1)
            grouped = _grouped_pairs(points, neighbours, turn)
            graph = scratch.save(_keep_nearest(grouped if pairs is None else pairs.unionAll(grouped), sketches, width), "graph")
            graph = scratch.save(_keep_nearest(
                graph.select("node", "other").unionAll(_further(graph, neighbours)), sketches, width), "graph")
            pairs = graph.select("node", "other")
            rooted = _link(points, graph, threshold, scratch)
            found = _audit(rooted, threshold, AUDITED)
            if found >= recall:
                break
        else:
            raise RuntimeError(f"recall is {found:.3f} after {MAX_ROUNDS} rounds, below {recall}; raise neighbours")
        rooted = kept.save(_counted(rooted, classes, threshold), "linked")
    first = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    per_class = rooted.join(first, "root").select("node", (F.col("links") + F.col("copies") - 1).alias("n_links"), "component_id")
    return rows.join(per_class, "node", "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "key").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("key"), F.col("component_id").isNull()).alias("kept"))


def _link(points: DataFrame, graph: DataFrame, threshold: float, scratch: Workspace) -> DataFrame:
    """``points`` with the ``root`` of their component by the verified links of the graph."""
    # Vectors at the threshold differ in about this part of the signs; eight deviations more cover all.
    expected = np.arccos(threshold) / np.pi * 256
    likely = graph.where(F.col("distance") <= float(expected + 8 * np.sqrt(expected)))
    a = points.select(F.col("node"), F.col("unit").alias("a"))
    b = points.select(F.col("node").alias("other"), F.col("unit").alias("b"))
    cosine = F.aggregate(F.zip_with("a", "b", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    links = likely.join(a, "node").join(b, "other").where(cosine >= threshold).select("node", "other")
    roots = components(links, scratch)
    rooted = points.join(roots, "node", "left").select("node", "space", "unit", F.coalesce("root", "node").alias("root"))
    return scratch.save(rooted, "rooted")


def _counted(rooted: DataFrame, classes: DataFrame, threshold: float) -> DataFrame:
    """Links of every vector with the whole of its component, by pairs of blocks."""
    sizes = rooted.groupBy("root").agg(F.count("*").alias("members"))
    members = rooted.join(sizes, "root").join(classes.select("node", "first", "copies"), "node")
    blocks = F.ceil(F.col("members") / GROUP_ROWS).cast("int")
    placed = members.where("members > 1").select(
        "node", "root", "unit", "copies", F.pmod(F.xxhash64("node"), blocks).cast("int").alias("own"), blocks.alias("blocks"))
    placed = placed.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("with")).select(
        "node", "root", "unit", "copies", "own", F.least("own", "with").alias("low"), F.greatest("own", "with").alias("high"))
    counts = placed.groupBy("root", "low", "high").applyInArrow(_count_links(threshold), "node bigint, links bigint")
    return members.join(counts.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").select(
        "node", "root", "first", "copies", F.coalesce("links", F.lit(0)).alias("links"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_duplicates(read_table(spark, folder, "embeddings"))
