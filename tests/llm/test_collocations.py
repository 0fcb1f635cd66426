"""Phrase counts and scores against plain Python over texts made up for the tests."""

import random
import re
from collections import Counter

from bourse.llm import collocations

DOCS = "doc_id long, text string, lang string, phrase string"


def expected(docs, least, longest, top):
    counts, total = Counter(), Counter()
    for _, text, lang, _ in docs:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            counts.update((lang, tuple(words[i : i + n])) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    often = {k: v for k, v in counts.items() if len(k[1]) > 1 and v >= least}
    rows = {}
    for (lang, words), a in often.items():
        inside = any(other == lang and f >= a and len(longer) > len(words) and any(
            longer[i : i + len(words)] == words for i in range(len(longer))) for (other, longer), f in often.items())
        if not inside:
            cuts = []
            for k in range(1, len(words)):
                left, right = counts[lang, words[:k]], counts[lang, words[k:]]
                cuts.append((1000 * a * total[lang] // (left * right), k, left, right))
            score, _, left, right = min(cuts)
            rows.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return {(lang, i + 1, p.decode(), -a, left, right, total[lang], -score)
            for lang, found in rows.items() for i, (score, a, p, left, right) in enumerate(sorted(found)[:top])}


def made_up(seed, texts):
    rng = random.Random(seed)
    rows = []
    for i in range(texts):
        words = []
        for _ in range(rng.randrange(60)):
            words += rng.choice([["New", "York"], ["new", "york", "city", "hall"], ["Été", "à", "é"], [rng.choice("abcdefg")], ["x" + str(rng.randrange(50))]])
        text = "".join(w + rng.choice([" ", "  ", "\t", " ", " ", ". ", "\n", ",", " "]) for w in words)
        rows.append((i, text, rng.choice(["en", "en", "fr", None]), "a column whose name clashes"))
    return [*rows, (None, None, None, None), (7, "", "en", ""), rows[0], rows[0], (8, "a b " * 3000, "en", "")]


def test_collocations_equal_plain_counts(spark):
    docs = made_up(3, 150)
    frame = spark.createDataFrame(docs, DOCS).repartition(5)
    for least, longest, top in ((5, 5, 2000), (2, 3, 20)):
        found = {tuple(r) for r in collocations.collocations(frame, least=least, longest=longest, top=top).collect()}
        assert found == expected(docs, least, longest, top)
        assert len(found) > 20


def test_shards_add_up(spark, monkeypatch):
    docs = made_up(4, 60)
    monkeypatch.setattr(collocations, "SHARD_WORDS", 50)
    found = {tuple(r) for r in collocations.collocations(spark.createDataFrame(docs, DOCS).coalesce(1), least=4).collect()}
    assert found == expected(docs, 4, 5, 2000)


def test_tables_without_words_have_no_collocations(spark):
    empty = spark.createDataFrame([], DOCS)
    assert collocations.collocations(empty).count() == 0
    blank = spark.createDataFrame([(1, None, None, None), (2, " .,\n", "en", None)], DOCS)
    assert collocations.collocations(blank, least=1).count() == 0
