"""Turn raw documents into training tokens: filter, deduplicate, decontaminate, redact, encode.

Each stage takes ``(spark, docs, root)`` and returns what it keeps; ``root`` is the folder with the
tables that belong to the documents. ``run`` writes every stage's result before the next reads it.
Every stage keeps all columns, whatever their names, and turns an empty table into an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import pii
from tripmart.llm.contamination import with_overlap
from tripmart.llm.queries import tokens_of, toxicity_model
from tripmart.llm.similar import similar_groups
from tripmart.llm.staging import discard, stage
from tripmart.llm.toxicity import with_toxicity


def _free(docs: DataFrame, name: str) -> str:
    """A column name that ``docs`` does not use yet."""
    while name in docs.columns:
        name += "_"
    return name


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents below the toxicity threshold of their language. Null and empty texts score as no evidence and stay."""
    model = toxicity_model(docs, spark.read.parquet(f"{root}/labels.parquet"))
    found = _free(docs, "toxicity")
    return with_toxicity(docs, model, column=found).where(~F.col(f"{found}.toxic")).drop(found)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id, ties by the text's hash.

    Texts without words have no duplicates and stay. Of rows that repeat both id and text one stays.
    """
    first = similar_groups(docs).where("first").select(F.xxhash64("doc_id", "text_hash").alias("key"))
    keyed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), F.xxhash64("doc_id", F.xxhash64("text")).alias("key"))
    return keyed.join(first, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that share no passage with a benchmark item. Texts without words share none."""
    found = _free(docs, "overlap")
    marked = with_overlap(docs, spark.read.parquet(f"{root}/benchmark.parquet"), column=found)
    return marked.where(F.col(f"{found}.n_hit") == 0).drop(found)


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with the kind of each piece of personal data in its place; ``n_chars``, if there, is counted anew.

    Null texts stay null.
    """
    found = _free(docs, "pii")
    text = pii.redacted(F.col("text"), F.concat(f"{found}.base", f"{found}.added"))
    clean = pii.with_pii(docs, pii.train(docs), column=found).withColumn("text", text).drop(found)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents with packed token ids in ``tokens`` and their number in place of the text; a null text has none."""
    return tokens_of(docs).withColumn("n_tokens", (F.octet_length("tokens") / 4).cast("long")).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark contamination", drop_contaminated),
    ("personal data", redact_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, step in STAGES:
        done = stage(step(spark, docs, root), name.replace(" ", "-"))
        if name != STAGES[0][0]:
            discard(docs)
        docs = done
    return docs
