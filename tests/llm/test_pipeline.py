"""The corpus pipeline stage by stage, on small made-up tables with odd rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

STAGES = dict(pipeline.STAGES)
NAMES = ("key", "doc", "toxicity", "overlap", "pii", "chunk", "row", "_key")


def _prose(seed, n=40):
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choices("abdefgilmnorstu", k=rnd.randint(3, 9))) for _ in range(n))


PASSAGE = _prose("benchmark", 25)
#: Made-up documents: an insult, copies, a near copy, a benchmark passage, an address, nulls, a repeated row, a long text.
ROWS = [
    (1, _prose(1)), (2, _prose(1)), (3, _prose(1, 39) + " end"), (4, "you bleepword " + _prose(4)), (5, _prose(5) + " " + PASSAGE),
    (6, "write to someone@example.com " + _prose(6)), (7, None), (8, ""), (None, _prose(9)), (10, _prose(10)), (10, _prose(10)),
    (11, " ".join([_prose(11)] * 500))]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    learned = [(1000 + i, ("you bleepword " if i % 3 == 0 else "") + _prose(1000 + i), int(i % 3 == 0)) for i in range(300)]
    rows = [(*r, None) for r in ROWS] + learned
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int").withColumn("lang", F.lit("en"))
    docs.drop("toxic").withColumn("n_chars", F.length("text").cast("long")).write.parquet(f"{folder}/documents.parquet")
    docs.where("toxic is not null").select("doc_id", "toxic").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE), (2, None)], "item_id int, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def _documents(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name in NAMES:
        docs = docs.withColumn(name, F.lit(name))
    return docs


#: Ids below 1000 that each stage keeps when it is given all documents.
KEPT = {
    "toxicity": [None, 1, 2, 3, 5, 6, 7, 8, 10, 10, 11],
    "near duplicates": [None, 1, 4, 5, 6, 7, 8, 10, 11],
    "benchmark contamination": [None, 1, 2, 3, 4, 6, 7, 8, 10, 10, 11],
    "personal data": [None, 1, 2, 3, 4, 5, 6, 7, 8, 10, 10, 11],
    "tokens": [None, 1, 2, 3, 4, 5, 6, 7, 8, 10, 10, 11],
}


@pytest.mark.parametrize("name", STAGES)
def test_stage_keeps_what_it_should(spark, root, name):
    docs = _documents(spark, root)
    found = STAGES[name](spark, docs, root)
    rows = found.where("coalesce(doc_id, 0) < 1000").collect()
    assert sorted((r.doc_id for r in rows), key=lambda i: i or 0) == KEPT[name]
    assert all(r[c] == c for r in rows for c in NAMES)
    if name != "tokens":
        assert found.columns == docs.columns
        before = dict(ROWS)
        assert all(r.text == before[r.doc_id] for r in rows if r.doc_id != 6)
    if name == "personal data":
        text = next(r for r in rows if r.doc_id == 6)
        assert text.text.startswith("write to <EMAIL> ") and text.n_chars == len(text.text)
        assert STAGES[name](spark, docs.drop("n_chars"), root).count() == docs.count()
    assert STAGES[name](spark, docs.limit(0), root).count() == 0


def test_all_stages_in_a_row(spark, root):
    found = pipeline.run(spark, root)
    assert sorted((r.doc_id or 0, r.n_tokens > 0) for r in found.where("coalesce(doc_id, 0) < 1000").collect()) == [
        (0, True), (1, True), (6, True), (7, False), (8, False), (10, True), (11, True)]
