"""Token files for training: the ids of all documents in order, Huffman-coded in independent blocks.

``blocks`` holds one row per block: the position of its first id in the whole corpus, the
documents in it with their numbers of ids, the code words, and checkpoints into them. ``code``
holds the length of every id's code word. A block is read with these two alone, so any range
of positions can be read without the rest.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripmart.llm import hashing, packing
from tripmart.llm.huffman import Code, code_lengths
from tripmart.llm.staging import discard, stage

#: Bytes of text whose ids make up a block; documents are never cut.
BLOCK_BYTES = 1_000_000
#: Bytes of text that one task puts in order.
PART_BYTES = 32_000_000
#: Bits of the longest code word; a vocabulary of more than 2**18 ids gets longer ones.
LONGEST = 18

#: White space of one byte, and all other white space in UTF-8.
_WHITE = np.isin(np.arange(256), list(b"\t\n\v\f\r "))
_WIDE = re.compile(rb"\xC2[\x85\xA0]|\xE1\x9A\x80|\xE2\x80[\x80-\x8A\xA8\xA9\xAF]|\xE2\x81\x9F|\xE3\x80\x80")
#: Runs whose ids a worker remembers.
_REMEMBERED = 1_000_000


class RunEncoder:
    """Encodes texts run by run; every distinct run goes through the tokenizer once.

    A run begins with a blank that follows other text. The tokenizer never joins text across such a
    blank, so the ids of runs in a row are those of the text.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        #: Bytes that each id stands for; byte-level vocabularies write every byte as one character.
        words = self.tokenizer.get_vocab()
        self.widths = np.zeros(max(words.values(), default=0) + 1, np.int64)
        self.widths[list(words.values())] = [len(word) for word in words]
        self._forget()

    def _forget(self) -> None:
        #: Hashes of known runs in order, where the ids of each begin and how many there are.
        self.hashes, self.begins, self.sizes = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        self.ids = array("I")

    def _each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.array([i for ids in found for i in ids], np.uint32), np.array([len(ids) for ids in found], np.int64)

    def _joined(self, runs: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """As :meth:`_each`, for runs that begin with a blank and end with none: they are encoded in one go.

        The bytes that each id stands for tell where a run ends. If these do not add up, the tokenizer
        changes its text and the runs are encoded one by one.
        """
        ids, _ = self._each([str(b"".join(runs[at:at + 500]), "utf-8") for at in range(0, len(runs), 500)])
        ends, stops = np.cumsum(self.widths[ids]), np.cumsum([len(r) for r in runs])
        at = np.searchsorted(ends, stops)
        if len(ends) and ends[-1] == stops[-1] and (ends[at] == stops).all():
            return ids, np.diff(at + 1, prepend=0)
        return self._each([str(r, "utf-8") for r in runs])

    def _learn(self, hashes: np.ndarray, runs: list[bytes], joinable: np.ndarray) -> None:
        """Remember the ids of new runs, whose hashes are in order."""
        for which, encoded in ((joinable, self._joined), (~joinable, lambda rest: self._each([str(r, "utf-8") for r in rest]))):
            picked = np.flatnonzero(which)
            for first in range(0, len(picked), 20_000):
                some = picked[first:first + 20_000]
                ids, sizes = encoded([runs[i] for i in some])
                at = np.searchsorted(self.hashes, hashes[some])
                self.begins = np.insert(self.begins, at, len(self.ids) + np.cumsum(sizes) - sizes)
                self.sizes = np.insert(self.sizes, at, sizes)
                self.hashes = np.insert(self.hashes, at, hashes[some])
                self.ids.frombytes(ids.tobytes())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text ends. Special tokens are ordinary text; null is empty."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        cuts = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        if cuts[0] == cuts[-1]:
            return np.empty(0, np.uint32), np.zeros(len(texts), np.int64)
        data = memoryview(texts.buffers()[2])[cuts[0]:cuts[-1]]
        raw, cuts = np.frombuffer(data, np.uint8), cuts - cuts[0]
        white = _WHITE[raw]
        for wide in _WIDE.finditer(data):
            white[wide.start():wide.end()] = True
        begins = raw == ord(" ")
        begins[1:] &= ~white[:-1]
        begins[cuts[:-1][np.diff(cuts) > 0]] = True
        starts = np.flatnonzero(begins)
        hashes, place, run = np.unique(hashing.run_hashes(raw, starts), return_index=True, return_inverse=True)
        new = ~packing.within(hashes, self.hashes)
        if len(self.hashes) + new.sum() > _REMEMBERED:
            self._forget()
            new[:] = True
        stops = np.append(starts[1:], len(raw))
        first, stop = starts[place[new]], stops[place[new]]
        self._learn(hashes[new], [bytes(data[a:b]) for a, b in zip(first, stop)], (raw[first] == ord(" ")) & ~white[stop - 1])
        known = np.searchsorted(self.hashes, hashes)[run]
        sizes = self.sizes[known]
        ends = np.cumsum(sizes)
        ids = np.array(self.ids, copy=False)[np.repeat(self.begins[known] - ends + sizes, sizes) + np.arange(ends[-1])]
        return ids, np.append(0, ends)[np.searchsorted(starts, cuts[1:])]


@lru_cache(maxsize=1)
def _encoder(definition: str) -> RunEncoder:
    """The worker's encoder: its tasks share what it knows, and none leaves the memory of its own behind."""
    return RunEncoder(definition)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, *, end: int, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode all documents and write their ids, in ascending order of ``doc_id``, under ``path``.

    ``tokenizer`` is the path of a definition that Spark can read; its text must be cut at white
    space before it is encoded, as byte-level BPE does. Every document ends with the id ``end``;
    null and empty texts have no other. Documents without an id come first, and those that share
    one are ordered by their text's hash. Other columns are not written.
    """
    spark = docs.sparkSession
    definition = spark.read.text(tokenizer, wholetext=True).first()[0]
    shared = spark.sparkContext.broadcast(definition)
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.xxhash64(F.col(text)).alias("hash"))
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    kind = rows.schema["id"].dataType.simpleString()

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        encoder, part, first = _encoder(shared.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            at = 0
            for texts in hashing.slices(batch.column(1), BLOCK_BYTES):
                ids, ends = encoder.encode(texts)
                ids = np.insert(ids, ends, end)
                small = bool(ids.max() < 1 << 16)
                names = batch.column(0).slice(at, len(texts))
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part], pa.int32()), "first": pa.array([first], pa.int64()),
                    "ids": pa.array([names.to_pylist()], pa.list_(names.type)),
                    "lengths": pa.array([np.diff(ends, prepend=0) + 1], pa.list_(pa.int32())), "small": pa.array([small]),
                    "tokens": pa.array([ids.astype("<u2" if small else "<u4").tobytes()], pa.binary())})
                at, first = at + len(texts), first + len(ids)

    columns = f"part int, first bigint, ids array<{kind}>, lengths array<int>"
    plain = stage(rows.repartitionByRange(size // PART_BYTES + 1, "id", "hash").sortWithinPartitions("id", "hash")
                  .select("id", "text").mapInArrow(gather, f"{columns}, small boolean, tokens binary"), "ids")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in _ids(batch):
                new = np.bincount(ids, minlength=len(total))
                new[:len(total)] += total
                total = new
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"id": at, "n": total[at]})

    used = plain.select("small", "tokens").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max((r.id for r in used), default=0) + 1, np.int64)
    for r in used:
        counts[r.id] = r.n
    code = Code(code_lengths(counts, max(LONGEST, len(used).bit_length())))
    # One row for each task that wrote blocks.
    parts = plain.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, b: a + b)).alias("n"))
    before, starts = 0, {}
    for r in sorted(parts.collect()):
        starts[r.part], before = before, before + r.n

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coded = [code.encode(ids) for ids in _ids(batch)]
            first = [starts[p.as_py()] + f.as_py() for p, f in zip(batch.column("part"), batch.column("first"))]
            yield pa.RecordBatch.from_pydict({
                "first": pa.array(first, pa.int64()), "ids": batch.column("ids"), "lengths": batch.column("lengths"),
                "checkpoints": pa.array([c for _, c in coded], pa.binary()), "bits": pa.array([b for b, _ in coded], pa.binary())})

    blocks = plain.mapInArrow(encode, f"{columns.removeprefix('part int, ')}, checkpoints binary, bits binary")
    blocks.write.option("compression", "uncompressed").parquet(f"{path}/blocks")
    lengths = [(i, int(n)) for i, n in enumerate(code.lengths) if n]
    spark.createDataFrame(lengths, "id int, bits int").coalesce(1).write.parquet(f"{path}/code")
    discard(plain)


def _ids(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for small, tokens in zip(batch.column("small"), batch.column("tokens")):
        yield np.frombuffer(tokens.as_buffer(), "<u2" if small.as_py() else "<u4")


def read_tokens(spark: SparkSession, path: str, *, doc_id: str = "doc_id") -> DataFrame:
    """One row per document under ``path``: its id, ``start``, the number of ids before it, and ``tokens``, packed 32-bit ids.

    Blocks are decoded where they are read, in any order and without a shuffle.
    """
    blocks = spark.read.parquet(f"{path}/blocks")
    code = spark.read.parquet(f"{path}/code").collect()
    lengths = np.zeros(max((r.id for r in code), default=0) + 1, np.int64)
    for r in code:
        lengths[r.id] = r.bits
    kind = blocks.schema["ids"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = Code(lengths)
        for batch in batches:
            for i in range(len(batch)):
                first, ids, sizes, checkpoints, bits = (column[i] for column in batch.columns)
                sizes = np.array(sizes.as_py(), np.int64)
                tokens = shared.decode(bits.as_py(), checkpoints.as_py(), int(sizes.sum())).astype("<u4")
                ends = np.cumsum(sizes)
                cuts = pa.array(np.concatenate([[0], 4 * ends]).astype(np.int32)).buffers()[1]
                yield pa.RecordBatch.from_pydict({
                    doc_id: ids.values, "start": first.as_py() + ends - sizes,
                    "tokens": pa.Array.from_buffers(pa.binary(), len(sizes), [None, cuts, pa.py_buffer(tokens.tobytes())])})

    return blocks.select("first", "ids", "lengths", "checkpoints", "bits").mapInArrow(
        decode, f"`{doc_id}` {kind}, start bigint, tokens binary")
