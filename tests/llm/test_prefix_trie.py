"""Trie nodes against a plain dictionary of prefixes.  All conversations here are made up for the tests."""

import hashlib
import random

import numpy as np
import pytest

from bourse.llm import prefix_trie

CONVERSATIONS = "conv_id long, turns array<struct<role: string, text: string>>, depth string"


def expected(rows):
    found = {}
    whole = {(i, tuple(((t or (None, None))[0] or "", (t or (None, None))[1] or "") for t in turns or [])) for i, turns, _ in rows if i is not None}
    for i, turns in whole:
        for d in range(len(turns) + 1):
            node = found.setdefault(turns[:d], {"members": [], "ends": []})
            node["members"].append(i)
        node["ends"].append(i)
    for turns, node in found.items():
        node["own"] = (len(node["members"]) - 1) * len(turns[-1][1].split()) if turns else 0
        node["children"] = 0
    for turns in found:
        if turns:
            found[turns[:-1]]["children"] += 1
    out = []
    for turns, node in found.items():
        below = [n for t, n in found.items() if t[: len(turns)] == turns]
        out.append((
            min(node["members"]), len(turns), min(found[turns[:-1]]["members"]) if turns else None, len(node["members"]), node["children"],
            sum(n["children"] == 0 for n in below), sum(n["own"] for n in below),
            hashlib.sha256(",".join(map(str, sorted(node["ends"]))).encode()).hexdigest()))
    return sorted(out, key=str)


def made_up(seed, n):
    rng = random.Random(seed)
    turns = [("user", "hello there"), ("user", "é ünï"), ("assistant", "a b c"), (None, "x"), ("", "x"), ("user", None), None]
    return [(i, [rng.choice(turns[: rng.choice([1, 2, 7])]) for _ in range(rng.choice([0, 1, 2, 3, 4, 9]))], "a column whose name clashes") for i in range(n)]


@pytest.mark.parametrize("shard_nodes", [10**6, 7])
def test_nodes_equal_a_plain_trie(spark, monkeypatch, shard_nodes):
    monkeypatch.setattr(prefix_trie, "SHARD_NODES", shard_nodes)
    monkeypatch.setattr(prefix_trie, "ID_BLOCK", 10)
    rows = [*made_up(1, 200), (900, None, ""), (None, [("user", "no id")], ""), (901, [("user", "w " * 5000)] * 40, "")]
    rows += rows[:5]
    frame = spark.createDataFrame(rows, CONVERSATIONS).repartition(4)
    assert sorted(map(tuple, prefix_trie.prefix_nodes(frame).collect()), key=str) == expected(rows)


def test_small_tables(spark):
    assert prefix_trie.prefix_nodes(spark.createDataFrame([], CONVERSATIONS)).count() == 0
    for rows in ([(5, [], "")], [(5, [("user", "a")], ""), (4, [("user", "a")], "")]):
        assert sorted(map(tuple, prefix_trie.prefix_nodes(spark.createDataFrame(rows, CONVERSATIONS)).collect()), key=str) == expected(rows)


def test_close_is_found_across_many_blocks():
    rng = random.Random(2)
    signs, level = [1], 1
    while level:
        up = rng.random() < (0.6 if len(signs) < 5000 else 0.2)
        signs.append(1 if up else -1)
        level += signs[-1]
    stack, wanted = [], {}
    for i, s in enumerate(signs):
        if s > 0:
            stack.append(i)
        else:
            wanted[stack.pop()] = i
    opens = np.flatnonzero(np.array(signs) > 0)
    assert prefix_trie.find_close(np.cumsum(signs), opens).tolist() == [wanted[i] for i in opens]
