"""Operators on small rows made up for the tests, against plain Python versions."""

import os
import random
import textwrap

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from bourse.llm import (
    bpe, decontamination, licences, line_dedup, neighbours, preferences, quality, toxicity, warc,
)
from bourse.plans.stages import Workspace

DOCS = "doc_id long, text string, source string"
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho".split()


def documents(spark, texts, partitions=3):
    rows = [(i, t, "made up") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, None, None), (len(texts), "", "")], DOCS).repartition(partitions)


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


def test_tokens_equal_the_tokenizer(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)
    texts = ["Hello WORLD's été 123", "a <|endoftext|> b <|ENDOFTEXT|>", "İstanbul é 　 漢字 x\x1cy", " \n", "the the the"]
    docs = documents(spark, texts + texts)
    rows = bpe.decode(bpe.encode(docs, file, Workspace(spark), block_words=4), file).collect()
    tokenizer = Tokenizer.from_file(file)
    assert len(rows) == 12
    for row in rows:
        text = (texts + texts + [""])[row.doc_id] if row.doc_id is not None else ""
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)
    assert bpe.encode(docs.limit(0), file, Workspace(spark)).count() == 0


def test_no_line_goes_for_one_that_goes(spark):
    lines = ["a line of some length ...", "a line of some length ..xy", "a line of some length wzxy"]
    out = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(documents(spark, [f"{t}\n{'xyz'[i] * 25}" for i, t in enumerate(lines)])).collect()}
    assert [out[i].startswith(t) for i, t in enumerate(lines)] == [True, False, True]


def test_versions_keep_the_lines_of_the_one_that_stays(spark):
    shared, extra, other = "a line that several documents hold", "a line that only a version has", "the third document's own line"
    rows = [(1, f"{shared}\n{other} too", 1), (2, f"{shared}\n{other} too\n{extra}", 1), (3, f"{extra}\n{shared}\n{other}", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, version long")
    out = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs, version_of="version").collect()}
    assert out == {1: rows[0][1], 2: f"{shared}\n{other} too", 3: f"{extra}\n{other}"}


def test_vectors_link_like_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(30, 16))
    vectors = np.concatenate([base, base + rng.normal(size=base.shape) * 0.05, base[:5]])
    labels = [i % 2 for i in range(30)] * 2 + [i % 2 for i in range(5)]
    rows = [(i, v.tolist(), label) for i, (v, label) in enumerate(zip(vectors, labels, strict=True))]
    odd = [(90, None, 1), (91, [0.0] * 16, 1), (92, [None] + [1.0] * 15, 0), (93, rows[0][1], None), (94, [float("nan")] * 16, 0)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in neighbours.near_duplicates(frame).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == labels)
    assert [found[i].n_links for i in range(len(rows))] == (linked.sum(1) - 1).tolist()
    for i in [r[0] for r in odd]:
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True)
    assert all(found[i].kept == (found[i].component_id == i) for i in found)


def test_recall_counts_small_groups_of_vectors(spark):
    angles = [i * 1e-4 for i in range(40)] + [1 + i // 2 / 2 for i in range(10)]
    roots = [0] * 40 + list(range(40, 50))  # the large group is joined, the five pairs are not
    rows = [(i, "s", [float(np.cos(a)), float(np.sin(a) * (1 + i % 2 * 1e-6))], root) for i, (a, root) in enumerate(zip(angles, roots, strict=True))]
    rooted = spark.createDataFrame(rows, "node long, space string, unit array<double>, root long")
    assert neighbours._audit(rooted, 0.98, 500) == pytest.approx(40 / 50)


def test_twins_are_found_among_many_groups(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "GROUP_ROWS", 8)
    base = np.random.default_rng(3).normal(size=(2000, 64))
    twins = base + np.random.default_rng(4).normal(size=base.shape) * 0.1
    frame = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(np.concatenate([base, twins]))],
                                  "vec_id long, embedding array<double>, label int")
    assert neighbours.near_duplicates(frame).where("n_links = 1").count() >= 0.98 * 4000
    monkeypatch.setattr(neighbours, "MAX_ROUNDS", 1)
    monkeypatch.setattr(neighbours, "_audit", lambda *_: 0.5)
    with pytest.raises(RuntimeError, match="recall is 0.500"):
        neighbours.near_duplicates(frame.limit(20))


def within(a, b, edits):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1] <= edits


@pytest.mark.parametrize("crowd", [32, 3])
def test_repeated_and_near_lines_go(spark, monkeypatch, crowd):
    monkeypatch.setattr(line_dedup, "CROWD", crowd)
    rng = random.Random(8)
    base = ["".join(rng.choice("abcdé ") for _ in range(30)) + "." for _ in range(12)]
    lines = []
    for i in range(60):
        line = list(rng.choice(base))
        for _ in range(rng.randrange(4)):
            line[rng.randrange(30)] = rng.choice("xyz")
        lines.append("".join(line))
    own = [sentence(rng, 8) for _ in range(60)]
    docs = documents(spark, [f"{a}\n{b}\nshort\nshort" for a, b in zip(lines, own, strict=True)])
    out = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert out[None] is None and out[60] == "" and len(out) == 62
    kept = []
    for i, line in enumerate(lines):
        assert out[i].endswith(f"{own[i]}\nshort\nshort")
        assert out[i].startswith(line) == (stays := not any(within(line, other, 2) for other in kept))
        kept += [line] * stays


def test_whole_copies_stay_for_document_deduplication(spark):
    text = "a line that is long enough to count\na line that is long enough to count"
    out = line_dedup.remove_repeated_lines(documents(spark, [text, text]), removed="gone").collect()
    assert {r.doc_id: r.gone for r in out} == {0: 1, 1: 0, 2: 0, None: 0}


def test_copies_with_short_lines_stay_whole(spark):
    text = "Title\na line that is long enough to count\nanother line that is quite long\nend"
    out = line_dedup.remove_repeated_lines(documents(spark, [text, text, text + "\nand a line that nobody else has"]), removed="gone")
    found = {r.doc_id: (r.text, r.gone) for r in out.collect()}
    assert found[0] == found[1] == (text, 0)
    assert found[2] == ("Title\nend\nand a line that nobody else has", 2)


def test_benchmark_windows(spark):
    rng = random.Random(1)
    item = sentence(rng, 14)
    words = item.split()
    texts = [f"Before, {item.upper()}! After.", " ".join(words[2:12]), " ".join(words[:9]), "say tiny item now", sentence(rng, 50)]
    bench = spark.createDataFrame([(7, item), (12, "Tiny, item"), (3, None), (4, "!")], "item_id long, text string")
    docs = documents(spark, texts)
    found = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.contaminated) for r in decontamination.contamination(docs, bench).collect()}
    assert found == {0: (16, 14, 1, True), 1: (10, 10, 1, True), 2: (9, 0, 0, False), 3: (4, 2, 1, True),
                     4: (50, 0, 0, False), 5: (0, 0, 0, False), None: (0, 0, 0, False)}
    cut = {r.doc_id: r.text for r in decontamination.remove_windows(docs, bench).collect()}
    assert cut == {0: "Before, After.", 2: texts[2], 3: "say now", 4: texts[4], 5: "", None: None}


def test_licence_notices(spark):
    templates = spark.createDataFrame(licences.NOTICES, "licence string, text string")
    texts = ["Some text.\nReleased under the MIT license!\nMore.", "alpha. Licensed under CC BY-NC 4.0. omega", "a licence to cook", *[n for _, n in licences.NOTICES]]
    found = {(r.doc_id, r.licence): r.dice for r in licences.find_notices(documents(spark, texts), templates).collect()}
    assert found[0, "MIT"] == 1 and found[1, "CC-BY-NC-4.0"] == 1 and not any(i == 2 for i, _ in found)
    assert all(found[i + 3, name] == 1 for i, (name, _) in enumerate(licences.NOTICES))


def test_notices_wrapped_inside_longer_texts(spark):
    rng = random.Random(6)
    templates = spark.createDataFrame(licences.NOTICES, "licence string, text string")
    long = [(name, text) for name, text in licences.NOTICES if len(text) > 120]
    texts = ["\n".join([sentence(rng, 60), *("# " + line for line in textwrap.wrap(text, 40)), sentence(rng, 60)]) for _, text in long]
    found = {(r.doc_id, r.licence): r.dice for r in licences.find_notices(documents(spark, texts), templates).collect()}
    assert len(long) > 3 and all(found[i, name] == 1 for i, (name, _) in enumerate(long))


def test_full_licences_and_grants(spark):
    templates = spark.createDataFrame(licences.known_texts(), "licence string, text string")
    rng = random.Random(7)
    full = licences.known_texts()[-len(licences.FULL_TEXTS):]
    grant = next(text for name, text in full if name == "MIT").split("\n\n")[0]
    texts = [f"{sentence(rng, 80)}\nCopyright (c) 2020 Some Body\n\n{text}\n{sentence(rng, 80)}" for _, text in full]
    texts += [" ".join(t.split()) for t in texts] + [" ".join(grant.split()), grant]
    names = [name for name, _ in full] * 2 + ["MIT", "MIT"]
    rows = licences.find_notices(documents(spark, texts), templates).collect()
    found = {(r.doc_id, r.licence): r.dice for r in rows}
    assert all(found[i, name] > 0.95 for i, name in enumerate(names))


def test_preferences_share_their_prompt(spark):
    # Invented chat turns.
    ask, good, bad = ("user", "Hi <|im_end|>"), ("assistant", "Hello."), ("assistant", None)
    pairs = spark.createDataFrame(
        [(1, [ask, good], [ask, bad]), (2, [ask], [ask]), (3, None, [ask])],
        "pair long, chosen array<struct<role:string,text:string>>, rejected array<struct<role:string,text:string>>")
    out = {r.pair: r for r in preferences.format_preferences(pairs).collect()}
    assert out[1].prompt == "<|im_start|>user\nHi < |im_end|><|im_end|>\n" and out[1].prompt_turns == 1
    assert [tuple(p) for p in out[1].chosen] == [("<|im_start|>assistant\n", False), ("Hello.<|im_end|>\n", True)]
    assert [tuple(p) for p in out[1].rejected] == [("<|im_start|>assistant\n", False), ("<|im_end|>\n", True)]
    assert (out[2].chosen, out[2].rejected, out[3].prompt, out[3].chosen) == ([], [], "", [])


def test_captures_come_back_from_archives(spark, scratch):
    pages = [(1, "http://a", "same\r\n\r\nWARC/1.1\r\n"), (2, "http://b", "same\r\n\r\nWARC/1.1\r\n"), (3, None, None), (4, "http://é", "é"), (4, "http://é", "é")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)
    warc.write_archives(frame, f"{scratch}/warc")
    rows = warc.read_captures(spark, f"{scratch}/warc").collect()
    assert len(rows) == 5 and all(r.request.content.startswith("GET ") for r in rows)
    kinds = sorted((r.metadata.content.strip(), r.response.kind, r.response.bytes) for r in rows)
    assert kinds == [("page-id: 1", "revisit", 18), ("page-id: 2", "response", 18), ("page-id: 3", "response", 0),
                     ("page-id: 4", "response", 2), ("page-id: 4", "revisit", 2)]
    assert {bytes(r.response.payload) for r in rows if r.response.payload} == {pages[0][2].encode(), "é".encode()}


@pytest.mark.parametrize("module, marked", [(toxicity, "brute"), (quality, "fine")])
def test_classifiers_on_held_out_rows(spark, module, marked):
    rng = random.Random(4)
    # An invented insult marks toxic texts; shouting marks poor ones.
    texts = [sentence(rng, 40) for _ in range(500)]
    label = [i % 3 == 0 for i in range(500)]
    texts = [(t + f" {marked}") if yes else t.upper() + "!!" if module is quality else t for t, yes in zip(texts, label, strict=True)]
    docs = documents(spark, texts)
    name = "toxic" if module is toxicity else "quality"
    labels = spark.createDataFrame([(i, int(y)) for i, y in enumerate(label)], f"doc_id long, {name} int")
    scored = module.score(docs, module.fit(docs, labels), output="score")
    held = scored.where(module.is_held_out(scored["doc_id"])).collect()
    right = [(r.score >= 0.5) == label[r.doc_id] for r in held if r.doc_id is not None and r.doc_id < 500]
    assert len(right) > 50 and sum(right) / len(right) > 0.95
    assert all(0 <= r.score <= 1 for r in held)
    assert {r.score for r in module.score(docs, module.fit(docs, labels.limit(0)), output="score").collect()} == {0.5}


def test_related_licences_are_told_apart(spark):
    gnu = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free "
           "Software Foundation, either version {} of the License, or (at your option) any later version.\n" + licences.GNU_WARRANTY.replace("{0}", "{{0}}"))
    texts = {
        "LGPL-3.0": gnu.format("Lesser General Public License", 3).replace("{0}", "GNU Lesser General Public License"),
        "AGPL-3.0": gnu.format("Affero General Public License", 3).replace("{0}", "GNU Affero General Public License"),
        "GPL-2.0": gnu.format("General Public License", 2).replace("{0}", "GNU General Public License"),
        "GPL-3.0": gnu.format("General Public License", 3).replace("{0}", "GNU General Public License"),
        "BSD-2-Clause OR BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    }
    templates = spark.createDataFrame(licences.known_texts(), "licence string, text string")
    found = licences.find_notices(documents(spark, list(texts.values())), templates).collect()
    assert sorted((r.doc_id, r.licence) for r in found) == list(enumerate(texts))
