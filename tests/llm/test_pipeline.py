"""Pipeline stages on documents made up for the tests."""

import random

import corpus_pipeline
from tests.llm.test_operators import sentence

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in texts], DOCS)


def lines(rng, n):
    return [sentence(rng, 12) for _ in range(n)]


def test_no_line_is_lost_with_a_near_copy(spark, tmp_path):
    rng = random.Random(3)
    first, extra, other = lines(rng, 20), sentence(rng, 12), lines(rng, 3)
    docs = table(spark, [(1, "\n".join(first)), (2, "\n".join([*first, extra])), (3, "\n".join([extra, *other]))])
    for stage in (corpus_pipeline.drop_repeated_lines, corpus_pipeline.drop_near_copies):
        docs = stage(spark, docs, str(tmp_path)).select(docs.columns)
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert kept == {1: "\n".join(first), 3: "\n".join([extra, *other])}


def test_one_row_of_each_group_stays(spark, tmp_path):
    rng = random.Random(4)
    a, b = (" ".join(lines(rng, 9)) for _ in range(2))
    rows = [(5, a), (5, a), (None, a), (7, a + " end"), (None, b), (None, b), (9, None), (10, ""), (10, "")]
    kept = corpus_pipeline.drop_near_copies(spark, table(spark, rows), str(tmp_path)).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == sorted([(5, a), (0, b), (9, ""), (10, ""), (10, "")])


def test_all_stages(spark, tmp_path):
    rng = random.Random(6)
    clean = [" ".join(lines(rng, 6)) for _ in range(40)]
    passage = " ".join(lines(rng, 2))
    texts = [*clean, clean[0], clean[1] + " more", clean[2] + "\n" + passage, None, ""]
    texts += [" ".join(f"vile{rng.randrange(20)}" for _ in range(30)) for _ in range(40)]
    table(spark, list(enumerate(texts))).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int("vile" in (t or ""))) for i, t in enumerate(texts)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("item", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r.doc_id: r.n_tokens for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) == {*range(40), 43, 44} | ({42} & set(found))
    assert found[43] == found[44] == 0 and all(found[i] > 50 for i in range(40))
