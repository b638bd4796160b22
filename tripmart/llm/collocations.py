"""Find phrases whose words stand together more often than chance explains.

Texts become slices of local word ids beside a list of the slice's words. Words frequent enough
to be part of a phrase get ids for the whole corpus, and every slice counts its pairs and
triples of them in counting quotient filters, one for each shard. Merged filters give
the exact count of every frequent phrase, and with it the scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripmart.llm import hashing
from tripmart.llm.filters import Packing
from tripmart.llm.staging import discard, stage

#: Bytes of text in one slice, and words whose phrases one shard counts.
SLICE_BYTES, SHARD_WORDS = 8_000_000, 2_000_000
#: Words numbered by one task.
_NUMBERED = 20_000
#: Parts in which the best phrases of a language are found before they meet.
_PARTS = 64

#: For every byte its lower-case form, and whether it is part of a word (0), a blank (1) or ends a piece (2).
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_KIND = np.zeros(256, np.uint8)
_KIND[list(b" \t")] = 1
_KIND[list(b".,;:!?\n\v\f\r")] = 2


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The lower-case words of all texts in order, and for each the number of the piece that it stands in."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    cuts = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[cuts[0]:cuts[-1]]
    cuts = cuts - cuts[0]
    kind = _KIND[raw]
    inside = kind == 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = cuts[:-1][np.diff(cuts) > 0]
    begins[first] = inside[first]
    starts = np.flatnonzero(begins)
    before = np.cumsum(inside, dtype=np.int64)
    offsets = np.append(before[starts] - 1, before[-1] if len(before) else 0)
    words = pa.Array.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(_LOWER[raw[inside]])])
    return words, np.cumsum(kind == 2, dtype=np.int32)[starts] + np.searchsorted(cuts[1:], starts, "right")


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of one language as local word ids from 1, with 0 between pieces, and the words they stand for."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        langs = batch.column(0).dictionary_encode()
        for code, lang in enumerate(langs.dictionary):
            for texts in hashing.slices(batch.column(1).filter(pa.array(np.asarray(langs.indices) == code)), SLICE_BYTES):
                words, piece = split_words(texts)
                if not len(words):
                    continue
                coded = words.dictionary_encode()
                ids = np.asarray(coded.indices)
                counts = np.bincount(ids)
                yield pa.RecordBatch.from_pydict({
                    "slice": pa.array([number], pa.int64()), "lang": pa.array([lang.as_py()]), "n": pa.array([len(words)], pa.int64()),
                    "words": pa.array([coded.dictionary.cast(pa.string()).to_pylist()], pa.list_(pa.string())),
                    "counts": pa.array([counts], pa.list_(pa.int32())),
                    "ids": pa.array([np.insert(ids + 1, np.flatnonzero(np.diff(piece)) + 1, 0).astype("<u4").tobytes()], pa.binary())})
                number += 1


def _phrase_counts(slices: DataFrame, frequent: DataFrame, packing: Packing, least: int) -> DataFrame:
    """Pairs (``third`` is 0) and triples of frequent words that occur ``least`` times, with their counts in ``f``."""
    def count(key: tuple, texts: pa.Table, known: pa.Table) -> pa.Table:
        shards, filters = [], []
        for ids in texts["ids"]:
            ids = np.frombuffer(ids.as_buffer(), "<u4")
            table = np.zeros(int(ids.max()) + 1, np.int64)
            table[np.asarray(known["place"]) + 1] = np.asarray(known["id"])
            ids = np.append(table[ids], [0, 0])
            grams = np.column_stack([ids[:-2], ids[1:-1], ids[2:]])
            pairs = grams[(grams[:, 0] > 0) & (grams[:, 1] > 0)]
            triples = pairs[pairs[:, 2] > 0]
            pairs[:, 2] = 0
            shard, rest = packing.permuted(np.concatenate([pairs, triples]))
            order = np.argsort(shard, kind="stable")
            shard, rest = shard[order], rest[order]
            cuts = [0, *(np.flatnonzero(np.diff(shard)) + 1).tolist(), len(shard)] if len(shard) else [0]
            for a, b in zip(cuts[:-1], cuts[1:]):
                shards.append(int(shard[a]))
                filters.append(packing.packed(*np.unique(rest[a:b], return_counts=True)))
        return pa.table({"shard": pa.array(shards, pa.int64()), "filter": pa.array(filters, pa.binary())})

    def merge(key: tuple, found: pa.Table) -> pa.Table:
        numbers, counts = packing.merged(found["filter"].to_pylist())
        often = counts >= least
        ids = packing.restored(key[0].as_py(), numbers[often])
        return pa.table([*ids.T, counts[often]], names=["first", "second", "third", "f"])

    places = slices.select("slice", "lang", F.posexplode("words").alias("place", "word")).join(
        frequent.select("lang", "word", "id"), ["lang", "word"]).select(F.col("slice").alias("of"), "place", "id")
    filters = slices.select("slice", "ids").groupBy("slice").cogroup(places.groupBy("of")).applyInArrow(
        count, "shard bigint, filter binary")
    return filters.groupBy("shard").applyInArrow(merge, "first bigint, second bigint, third bigint, f bigint")


def _numbered(words: DataFrame) -> tuple[DataFrame, int]:
    """``words`` with an ``id`` from 1, and the largest id given; ids leave few gaps."""
    buckets = words.count() // _NUMBERED + 1
    turn = F.row_number().over(Window.partitionBy("bucket").orderBy("lang", "word"))
    words = stage(words.withColumn("bucket", F.pmod(F.xxhash64("word", "lang"), F.lit(buckets)))
                  .select("lang", "word", "f", (F.col("bucket") + buckets * (turn - 1) + 1).alias("id")), "vocabulary")
    return words, words.agg(F.coalesce(F.max("id"), F.lit(1))).first()[0]


def _score(a: str, left: str, right: str) -> Column:
    """How much more often the parts meet than expected, in millionths of the most possible; exact for counts up to 10**15."""
    whole = lambda c: f"cast({c} as decimal(16, 0))"
    return F.expr(f"(cast(1000000 as decimal(7, 0)) * ({whole(a)} * {whole(a)})) div ({whole(left)} * {whole(right)})")


def collocations(docs: DataFrame, *, text: str = "text", lang: str = "lang", least: int = 10, absorbed: int = 50,
                 top: int = 2000) -> DataFrame:
    """The best phrases of two and three words of every language: ``lang``, ``rank``, ``phrase``, counts and ``score``.

    Words are split at blanks and phrases end at punctuation and line ends; A-Z is lower-cased. A
    phrase occurs ``a`` times, its two parts ``l`` and ``r`` times among ``n`` words, and its score is
    a * a / (l * r) in millionths, for the cut into parts where that is lowest. Phrases under ``least`` occurrences
    do not count, and a pair inside a triple that makes up ``absorbed`` percent of it is left
    out. Ties are ranked by occurrences, then by the phrase's bytes. Null languages count as ``und``; null
    and empty texts have no words. Repeated rows count each.
    """
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    slices = stage(texts.mapInArrow(
        _slices, "slice bigint, lang string, n bigint, words array<string>, counts array<int>, ids binary"), "slices")
    totals = stage(slices.groupBy("lang").agg(F.sum("n").alias("n")), "totals")
    listed = slices.select("lang", F.explode(F.arrays_zip("words", "counts")).alias("w"))
    frequent = listed.groupBy("lang", F.col("w.words").alias("word")).agg(F.sum("w.counts").alias("f")).where(F.col("f") >= least)
    found = stage(frequent, "frequent")
    words, largest = _numbered(found)
    n = totals.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    counted = stage(_phrase_counts(slices, words, Packing(largest, n // SHARD_WORDS + 1), least), "phrases")
    discard(found)
    discard(slices)

    pairs, triples = counted.where("third = 0").drop("third"), counted.where("third > 0")
    inner = triples.select(F.explode(F.array(F.struct("first", "second"), F.struct(
        F.col("second").alias("first"), F.col("third").alias("second")))).alias("pair"), "f")
    inside = inner.groupBy("pair.first", "pair.second").agg(F.max("f").alias("longer"))
    as_word = lambda c: words.select(F.col("id").alias(c), F.col("word").alias(f"{c}_word"), F.col("f").alias(f"{c}_f"),
                                     *(["lang"] if c == "first" else []))

    cut = lambda k, left, right: F.struct(
        _score("f", left, right).alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r"))

    two = (pairs.join(inside, ["first", "second"], "left").where(F.coalesce(100 * F.col("longer") < absorbed * F.col("f"), F.lit(True)))
           .join(as_word("first"), "first").join(as_word("second"), "second")
           .select("lang", F.concat_ws(" ", "first_word", "second_word").alias("phrase"), F.col("f").alias("a"),
                   cut(1, "first_f", "second_f").alias("cut")))
    head = pairs.select("first", "second", F.col("f").alias("head_f"))
    tail = pairs.select(F.col("first").alias("second"), F.col("second").alias("third"), F.col("f").alias("tail_f"))
    three = (triples.join(head, ["first", "second"]).join(tail, ["second", "third"])
             .join(as_word("first"), "first").join(as_word("second"), "second").join(as_word("third"), "third")
             .select("lang", F.concat_ws(" ", "first_word", "second_word", "third_word").alias("phrase"), F.col("f").alias("a"),
                     F.least(cut(1, "first_f", "tail_f"), cut(2, "head_f", "third_f")).alias("cut")))

    order = F.desc("cut.score"), F.desc("a"), F.asc("phrase")
    part = F.pmod(F.xxhash64("phrase"), F.lit(_PARTS))
    best = two.union(three).withColumn("part", part)
    for group in (["lang", "part"], ["lang"]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= top)
    return best.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
