"""The prefix trie of a table of conversations, and what sharing its prefixes saves.

A node is a distinct sequence of first turns; the root is the empty sequence.
Equal conversations are first gathered into one row.  These rows are put in
order of their paths and cut into shards.  A shard writes its part of the trie
as balanced parentheses, one pair per node.  A tree of least excesses over
blocks of parentheses finds where each node closes; the positions in between
are its subtree, so counts of leaves and sums of tokens are differences of
cumulative arrays.

Shards share only nodes on the paths to their first and last row, their spines.
These few are merged by key, and their own figures are added to the nodes above
them.

A conversation without turns ends at the root.  A NULL role or text counts as
empty, and a conversation without an id is left out.  Repeated rows of one id
with equal turns count once, with other turns once for each.  An empty table has
no nodes.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.plans.stages import Workspace

ID_BLOCK = 50_000  # ids of equal conversations that are gathered in one row
SHARD_NODES = 1_000_000
_FAN = 16  # entries per block of parentheses, and of blocks at each level above
_KEY = 16  # bytes of a node's key
_ROOT = bytes(_KEY)
_NO_ENDS = hashlib.sha256(b"").hexdigest()

_NODE = [("shard", pa.string()), ("key", pa.binary()), ("parent", pa.binary()), ("spine", pa.bool_()), ("above", pa.list_(pa.binary())),
         ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()),
         ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("tokens", pa.int64()), ("ends_sha256", pa.string())]
_NODE_DDL = ("shard string, key binary, parent binary, spine boolean, above array<binary>, conv_id long, depth long, parent_conv_id long, "
             "n_convs long, n_children long, n_leaves long, saved_tokens long, tokens long, ends_sha256 string")


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each conversation's node keys from the root on, and the words of each node's last text."""
    for batch in batches:
        paths, tokens = [], []
        for turns in batch.column(1).to_pylist():
            keys, words = [_ROOT], [0]
            for turn in turns or []:
                role, text = ((turn or {}).get(c) or "" for c in ("role", "text"))
                text = text.encode()
                role = role.encode()
                keys.append(hashlib.blake2b(keys[-1] + len(role).to_bytes(8) + role + text, digest_size=_KEY).digest())
                words.append(len(text.split()))
            paths.append(b"".join(keys))
            tokens.append(np.array(words, np.int64).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([p[-_KEY:] for p in paths]), pa.array(paths), pa.array(tokens)], ["conv_id", "end", "path", "tokens"])


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per distinct conversation, from rows in order of ``end`` and id; ids are hashed as they pass."""
    schema = pa.schema([("path", pa.binary()), ("tokens", pa.binary()), ("n", pa.int64()), ("conv_id", pa.int64()), ("ends_sha256", pa.string())])
    end, row, digest = None, None, None
    for batch in batches:
        done = []
        for now in batch.to_pylist():
            if now["end"] != end:
                if row:
                    done.append(row | {"ends_sha256": digest.hexdigest()})
                end, digest = now["end"], hashlib.sha256()
                row = {"path": now["path"], "tokens": now["tokens"], "n": 0, "conv_id": now["ids"][0]}
            digest.update((("," if row["n"] else "") + ",".join(map(str, now["ids"]))).encode())
            row["n"] += len(now["ids"])
        yield pa.RecordBatch.from_pylist(done, schema)
    if row:
        yield pa.RecordBatch.from_pylist([row | {"ends_sha256": digest.hexdigest()}], schema)


def find_close(excess: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Where each opening parenthesis closes: the first later place with less excess."""
    levels = [excess]
    while len(levels[-1]) > 1:
        low = levels[-1]
        low = np.append(low, np.full(-len(low) % _FAN, np.iinfo(low.dtype).max, low.dtype))
        levels[-1] = low
        levels.append(low.reshape(-1, _FAN).min(1))
    want, at = excess[opens] - 1, opens + 1
    found = np.full(len(opens), -1)
    left = np.arange(len(opens))
    for level, least in enumerate(levels):  # up, until a block holds the place
        scan = left
        while len(scan):
            hit = least[at[scan]] <= want[scan]
            found[scan[hit]] = level
            scan = scan[~hit]
            at[scan] += 1
            scan = scan[at[scan] % _FAN != 0]
        left = left[found[left] < 0]
        at[left] //= _FAN
        if not len(left):
            break
    for level in range(len(levels) - 1, 0, -1):  # down, to the place in that block
        scan = np.flatnonzero(found >= level)
        at[scan] *= _FAN
        while len(scan):
            scan = scan[levels[level - 1][at[scan]] > want[scan]]
            at[scan] += 1
    return at


def _shard(name: str, rows: list[dict]) -> pa.RecordBatch:
    """The nodes of some conversations that are in order of their paths."""
    sizes = np.array([len(r["path"]) // _KEY for r in rows])
    raw = np.frombuffer(b"".join(r["path"] for r in rows), np.uint8).reshape(-1, _KEY)
    key = np.ascontiguousarray(raw).view(np.uint64)
    first = np.cumsum(sizes) - sizes
    place = np.arange(len(key)) - np.repeat(first, sizes)
    before = np.repeat(np.append(0, first[:-1]), sizes) + place
    inside = place < np.repeat(np.append(0, sizes[:-1]), sizes)
    new = ~inside
    # Keys depend on all turns before them, so equal ones mean equal prefixes.
    new[inside] = (key[inside] != key[before[inside]]).any(1)
    shared = sizes - np.add.reduceat(new.astype(np.int64), first)

    # Parentheses: each row closes what its predecessor does not share, then opens its own nodes.
    node = np.flatnonzero(new)
    closes = np.append(0, sizes[:-1] - shared[1:])
    runs = np.ravel(np.column_stack([closes, sizes - shared]))
    signs = np.append(np.repeat(np.tile([-1, 1], len(rows)), runs), np.full(sizes[-1], -1))
    excess = np.cumsum(signs)
    opens = np.flatnonzero(signs > 0)
    close = find_close(excess, opens)
    after = np.arange(len(node)) + (close - opens + 1) // 2  # the node after the subtree

    depth = place[node]
    level_order = np.lexsort((np.arange(len(node)), depth))
    ranked = depth[level_order] * len(node) + level_order
    parent = level_order[np.maximum(np.searchsorted(ranked, (depth - 1) * len(node) + np.arange(len(node))) - 1, 0)]
    count, least = np.zeros(len(node), np.int64), np.full(len(node), np.iinfo(np.int64).max)
    # A row ends at its last node; a row that is a prefix of its predecessor does not occur in this order.
    ends = np.cumsum(sizes - shared) - 1
    count[ends] = [r["n"] for r in rows]
    least[ends] = [r["conv_id"] for r in rows]
    digest = np.full(len(node), _NO_ENDS, object)
    digest[ends] = [r["ends_sha256"] for r in rows]
    for d in range(int(depth.max()), 0, -1):
        here = level_order[slice(*np.searchsorted(depth[level_order], [d, d + 1]))]
        np.minimum.at(least, parent[here], least[here])

    def below(values: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(values))
        return total[after] - total[:-1]

    convs = below(count)
    tokens = np.frombuffer(b"".join(r["tokens"] for r in rows), np.int64)[node]
    leaf = (close == opens + 1).astype(np.int64)
    own = (convs - 1) * tokens
    leaves, saved = below(leaf), below(own)
    children = np.bincount(parent[1:], minlength=len(node))

    # On the spines only what hangs off them is known here.
    spine = np.zeros(len(node), bool)
    at = len(node) - 1
    spine[: sizes[0]] = True
    while not spine[at]:
        spine[at] = True
        at = parent[at]
    inner = np.flatnonzero(spine)[1:]
    for total, alone in ((leaves, leaf), (saved, own)):
        hanging = total - alone
        np.subtract.at(hanging, parent[inner], total[inner])
        total[spine] = hanging[spine]
    np.subtract.at(children, parent[inner], 1)

    keys = [raw[i].tobytes() for i in node]
    above: list = [None] * len(node)
    for i in np.flatnonzero(spine):
        above[i] = [*above[parent[i]], keys[i]] if i else [keys[i]]
    root = np.arange(len(node)) == 0
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, (_, t) in zip((
        [name] * len(node), keys, [None if r else keys[p] for r, p in zip(root, parent, strict=True)], spine, above, least, depth,
        pa.array(least[parent], mask=spine[parent] | root), convs, children, leaves, saved, tokens, digest), _NODE, strict=True)],
        [c for c, _ in _NODE])


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    task, number, rows, held = TaskContext.get().partitionId(), 0, [], 0
    for batch in batches:
        for row in batch.to_pylist():
            rows.append(row)
            held += len(row["path"]) // _KEY
            if held >= SHARD_NODES:
                yield _shard(f"{task}-{number}", rows)
                number, rows, held = number + 1, [], 0
    if rows:
        yield _shard(f"{task}-{number}", rows)


def prefix_nodes(conversations: DataFrame, key: str = "conv_id", turns: str = "turns") -> DataFrame:
    """One row per node of the trie; ``turns`` is an array of structs with ``role`` and ``text``.

    ``conv_id`` is the least conversation that starts with the node's turns,
    ``n_convs`` their number and ``ends_sha256`` the digest of the ids, in order,
    of those that end there.  ``saved_tokens`` counts, over the node's subtree,
    the words that would be repeated if prefixes were not shared.
    """
    workspace = Workspace(conversations.sparkSession, "trie")
    paths = conversations.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("conv_id"), F.col(turns).alias("turns")).mapInArrow(
        _paths, "conv_id long, end binary, path binary, tokens binary")
    # Equal conversations meet in blocks of ids, however many there are.
    blocks = paths.groupBy("end", F.floor(F.col("conv_id") / ID_BLOCK).alias("block")).agg(
        F.array_sort(F.collect_set("conv_id")).alias("ids"), F.first("path").alias("path"), F.first("tokens").alias("tokens"))
    distinct = workspace.save(blocks.repartition("end").sortWithinPartitions("end", "block").select("end", "path", "tokens", "ids").mapInArrow(
        _conversations, "path binary, tokens binary, n long, conv_id long, ends_sha256 string"), "distinct")
    nodes = workspace.save(distinct.repartitionByRange("path").sortWithinPartitions("path").mapInArrow(_shards, _NODE_DDL), "nodes")

    # The spines: a few nodes per shard.
    spine = nodes.where("spine")
    merged = spine.groupBy("key").agg(
        F.first("parent").alias("parent"), F.first("above").alias("above"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")], F.first("tokens").alias("tokens"),
        F.coalesce(F.max(F.when(F.col("ends_sha256") != _NO_ENDS, F.col("ends_sha256"))), F.lit(_NO_ENDS)).alias("ends_sha256"))
    inner = merged.groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("inner"))
    merged = workspace.save(merged.join(inner, "key", "left").withColumn("n_children", F.col("n_children") + F.coalesce("inner", F.lit(0))), "spines")
    sums = merged.select(F.explode("above").alias("key"), (F.col("n_leaves") + (F.col("n_children") == 0).cast("long")).alias("n_leaves"),
                         (F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("tokens")).alias("saved_tokens")).groupBy("key").agg(
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    owners = merged.select(F.col("key").alias("parent"), F.col("conv_id").alias("owner"))
    spines = merged.drop("n_leaves", "saved_tokens").join(sums, "key").join(owners, "parent", "left").withColumn("parent_conv_id", F.col("owner"))
    # Children of a spine node find its id within their shard, so the root's many children stay apart.
    local = spine.select("shard", F.col("key").alias("parent")).join(owners, "parent")
    hanging = nodes.where("not spine and parent_conv_id is null").join(local, ["shard", "parent"]).withColumn("parent_conv_id", F.col("owner"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return nodes.where("not spine and parent_conv_id is not null").select(columns).unionAll(hanging.select(columns)).unionAll(spines.select(columns))
