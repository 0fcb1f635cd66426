"""Credential spans against Python's regular expressions.  All credentials here are made up for the tests."""

import hashlib
import random
import re

from bourse.llm import credentials

DOCS = "doc_id long, text string, source string, spans string"
PATTERNS = {
    "assign": r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": "AKIA[A-Z0-9]+",
    "hex": "[0-9a-f]+",
}


def expected(text):
    spans = []
    for number, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            value = m[2] if kind == "assign" else m[0]
            if len(value) >= {"assign": 6, "access": 20, "hex": 24}[kind]:
                spans.append((m.start(), number, kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def made_up_texts():
    rng = random.Random(8)
    parts = ["password", "Passwd", "SECRET", "token", "api_key", "ApiKey", ": ", "=", ' = "', "'", "abc", "abcdef", "x.y=z/1", "AKIA",
             "AKIAAKIA", "Q7" * 9, "0a1b2c3d" * 3, "f" * 23, " ", "\n", "é", "😀", "ſecret=", "toKen=", "g"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(300)]
    return [*texts, None, "", "secret: token: abcdefgh", "token=token=abcdefgh", "password=abcdef " * 2000]


def test_pattern_spans_equal_plain_expressions(spark, tmp_path):
    texts = made_up_texts()
    rows = [(i, t, f"owner {i % 3}", "a column whose name clashes") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, DOCS).repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in credentials.document_credentials(spark, str(tmp_path)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        spans = [s for s in found[i].spans.split(",") if s and not s.startswith("word:")]
        wanted = [f"{k}:{a}:{b}" for k, a, b in expected(text)]
        assert spans == wanted
        assert found[i].base_sha256 == hashlib.sha256(",".join(wanted).encode()).hexdigest()
        assert [found[i].n_assign, found[i].n_access, found[i].n_hex] == [
            sum(w.startswith(k) for w in wanted) for k in PATTERNS]


def test_owners_tell_examples_from_live_credentials(spark):
    shared, own = "Zz9" * 9, "Yy8" * 9
    rows = [(1, f"use {shared} here", "a", ""), (2, f"or {shared}", "b", ""), (3, f"é {own} {own}", "a", ""), (3, f"é {own} {own}", "a", ""),
            (4, "password=hunter22", None, ""), (None, "password=hunter22", None, ""), (5, "token: example1", "a", ""), (6, "token: example1", "b", "")]
    found = credentials.find_credentials(spark.createDataFrame(rows, DOCS).repartition(3)).collect()
    spans = sorted((str(r.doc_id), *[tuple(s) for s in r.spans]) for r in found)
    word = [("word", 2, 29, 1, 1, True), ("word", 30, 57, 1, 1, True)]
    assert spans == sorted([
        ("1",), ("2",), ("3", *word), ("3", *word), ("4", ("assign", 0, 17, 2, 1, True)), ("None", ("assign", 0, 17, 2, 1, True)),
        ("5", ("assign", 0, 15, 2, 2, False)), ("6", ("assign", 0, 15, 2, 2, False))])
    assert credentials.find_credentials(spark.createDataFrame([], DOCS)).count() == 0
