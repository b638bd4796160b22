"""Every text operator accepts nulls, empty texts, repeated rows, clashing columns and empty tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tripmart.llm import archives, bpe, pii, quotations, toxicity
from tripmart.llm.contamination import with_overlap
from tripmart.llm.licenses import with_licenses
from tripmart.llm.quality import with_line_quality
from tripmart.llm.repeats import without_repeats
from tripmart.llm.similar import similar_groups

# Made-up rows; "chunk", "row", "rest" and "text_hash" are names that operators might use inside.
LONG = "word " * 30_000
ROWS = [(1, "a few words", "en"), (1, "a few words", "en"), (2, None, None), (None, "", "en"), (3, " \n\t ", "fr"),
        (4, LONG, None), (None, None, "en")]
SCHEMA = "doc_id long, text string, lang string"


def _ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def _items(docs):
    return docs.sparkSession.createDataFrame([(1, "few words"), (2, None), (None, "a")], "item_id int, text string")


def _toxic(docs):
    return toxicity.with_toxicity(docs, toxicity.train(docs.withColumn("toxic", F.lit(1)).limit(0)))


OPERATORS = {
    "toxicity": ("toxicity", _toxic),
    "contamination": ("overlap", lambda docs: with_overlap(docs, _items(docs))),
    "licenses": ("licenses", with_licenses),
    "personal data": ("pii", lambda docs: pii.with_pii(docs, pii.train(docs))),
    "quality": ("quality", lambda docs: with_line_quality(docs, host="lang")),
    "repeats": ("kept", without_repeats),
    "tokens": ("tokens", lambda docs: bpe.with_tokens(docs, _ranks())),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_rows_and_columns_are_kept(spark, name):
    column, operator = OPERATORS[name]
    docs = spark.createDataFrame(ROWS, SCHEMA)
    for clash in ("chunk", "row", "rest", "text_hash", column):
        docs = docs.withColumn(clash, F.lit("kept as it is"))
    found = operator(docs)
    rows = found.collect()
    assert sorted((r.doc_id or 0, r.lang or "", r.chunk, r.row, r.rest, r.text_hash) for r in rows) == sorted(
        (i or 0, lang or "", *["kept as it is"] * 4) for i, _, lang in ROWS)
    assert found.columns.count(column) == 1 and found.schema[column].dataType.simpleString() != "string"
    assert all(r[column] is not None for r in rows)
    assert operator(docs.limit(0)).count() == 0


def test_groups_of_odd_documents(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA).withColumn("chunk", F.lit(1))
    found = similar_groups(docs)
    assert sorted((r.doc_id or 0, r.n_grams, r.group_id or 0) for r in found.collect()) == [
        (0, 0, 0), (0, 0, 0), (1, 1, 1), (1, 1, 1), (2, 0, 2), (3, 0, 3), (4, 1, 4)]
    assert similar_groups(docs.limit(0)).count() == 0


def test_archives_and_conversations_of_empty_tables(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    archives.write_archives(pages, str(tmp_path / "empty"))
    assert archives.captures(archives.read_archives(spark, str(tmp_path / "empty"))).count() == 0
    assert quotations.conversations(spark.createDataFrame([], "message_id int, sent int, body string")).count() == 0
