"""The text operators applied to the delivered tables, each a function of ``(spark, root)``.

``root`` is a folder holding the tables as ``<name>.parquet``. Every query reads its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import archives, bpe, pii, toxicity
from tripmart.llm.collocations import collocations
from tripmart.llm.contamination import with_overlap
from tripmart.llm.licenses import with_licenses
from tripmart.llm.negatives import hard_negatives
from tripmart.llm.quality import with_line_quality
from tripmart.llm.repeats import without_repeats
from tripmart.llm.similar import similar_groups
from tripmart.llm.token_files import read_tokens, write_tokens
from tripmart.sources.storage import scratch_path

#: Kinds of personal data in the order that results list them.
PII_KINDS = ("email", "ip", "card", "phone", "name", "secret")


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _sha256_of_list(items: Column) -> Column:
    return F.sha2(F.array_join(items, ","), 256)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that stand in a ten-word passage of a benchmark item."""
    found = with_overlap(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "overlap.n_words", "overlap.n_hit",
        F.size("overlap.items").cast("long").alias("n_items"),
        _sha256_of_list(F.col("overlap.items")).alias("items_sha256"),
        (F.col("overlap.n_hit") > 0).alias("contaminated"),
    )


def toxicity_model(docs: DataFrame, labels: DataFrame, rows: int = toxicity.TRAINING_ROWS) -> toxicity.ToxicityModel:
    """A model fitted on at most ``rows`` labelled documents, none of them held out."""
    picked = (labels.where(~_held_out()).select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return toxicity.train(docs.select("doc_id", "text", "lang").join(F.broadcast(picked), "doc_id"))


def _held_out() -> Column:
    """Documents whose labels only measure accuracy: a fifth, by the checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, from a model that never saw the held-out labels."""
    docs = _table(spark, root, "documents")
    model = toxicity_model(docs, _table(spark, root, "labels"))
    scored = toxicity.with_toxicity(docs, model)
    return scored.select(
        "doc_id", _held_out().alias("held_out"), "toxicity.score",
        (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"),
        "toxicity.threshold", "toxicity.toxic",
    )


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures of every document, whether it is kept (long, not repetitive, not mostly boilerplate), and a digest of
    its text without boilerplate lines."""
    rated = with_line_quality(_table(spark, root, "documents").select("doc_id", "source", "text"))
    words = F.col("quality.n_words")
    failed = (words < 50) | (100 * F.col("quality.n_repeat_words") > 50 * words)
    return rated.select(
        "doc_id", *(f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        failed.alias("base_failed"), (~failed & F.col("quality.kept")).alias("kept"), "quality.boilerplate_words",
        F.sha2("quality.text", 256).alias("left_sha256"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and spans of the fixed patterns, and all spans."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    found = pii.with_pii(docs, pii.train(docs))
    base, every = F.col("pii.base"), F.concat("pii.base", "pii.added")

    def listed(spans: Column) -> Column:
        rank = lambda s: F.array_position(F.array(*map(F.lit, PII_KINDS)), s["kind"])
        ordered = F.sort_array(F.transform(spans, lambda s: F.struct(
            rank(s).alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
        return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, PII_KINDS[:4]),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(every).alias("spans"))


def _vocabulary() -> str:
    """The multilingual ranks in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def tokens_of(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``docs`` with the packed token ids of its text in ``tokens``."""
    return bpe.with_tokens(docs, vocabulary or _vocabulary())


def byte_pair_tokens(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and of the bytes decoded from them."""
    vocabulary = vocabulary or _vocabulary()
    encoded = tokens_of(_table(spark, root, "documents").select("doc_id", "text"), vocabulary)
    return bpe.with_decoded(encoded, vocabulary).select(
        "doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def archived_captures(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to WARC archives and read back: its payload's size and digest, and what it revisits."""
    path = scratch_path(spark, "archives")
    pages = _table(spark, root, "pages")
    archives.write_archives(pages, path)
    found = archives.captures(archives.read_archives(spark, path, payload=False))
    kind = pages.schema["page_id"].dataType
    return found.select(
        archives.page_of(F.col("capture")).cast(kind).alias("page_id"), "response.payload_bytes", "response.payload_digest",
        "response.record_type", archives.page_of(F.col("response.refers_to")).cast(kind).alias("refers_to"),
        F.col("request.target_uri").alias("url"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that stand in a passage found elsewhere, and a digest of the others."""
    done = without_repeats(_table(spark, root, "documents").select("doc_id", "text"))
    return done.select("doc_id", "kept.n_words", "kept.n_removed", F.sha2("kept.text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of every document whose three-word shingles agree with others' to 90 percent."""
    found = similar_groups(_table(spark, root, "documents").select("doc_id", "text"), words=3, percent=90)
    return found.select("doc_id", F.col("n_grams").alias("n_shingles"), F.col("group_id").alias("component_id"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """The licenses that every document states, with the share of the template and the span of each."""
    return with_licenses(_table(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", F.size("licenses").alias("n_licenses"), "licenses")


#: The id that ends every document in the token files.
END_OF_DOCUMENT = 2


def token_files(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """All documents written to Huffman-coded token files and read back: each one's position, length and checksum."""
    path = scratch_path(spark, "tokens")
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_tokens(_table(spark, root, "documents"), path, tokenizer, end=END_OF_DOCUMENT)
    return read_tokens(spark, path).select(
        "doc_id", "start", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))


def contrastive_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every fiftieth vector, with components in steps of 1/256 and the label of every seventh vector moved on."""
    rows = _table(spark, root, "embeddings").where(
        F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    steps = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    return hard_negatives(rows.select("vec_id", label.alias("label"), steps.alias("vector")), F.col("vec_id") % 50 == 0)


def phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of every language whose words belong together most."""
    return collocations(_table(spark, root, "documents"))
