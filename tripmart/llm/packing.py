"""Ask which hashes recur in a corpus without shuffling a row for each.

Hashes travel packed: one row holds all hashes that a slice of text sends to a bucket, each
once. A hash that a third of all texts share therefore costs its task one entry a slice.
Documents ask in chunks, and a chunk gets back those of its hashes that occur more than once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm import hashing

#: Text, in bytes, whose hashes one bucket holds, and text that one chunk of documents holds.
BUCKET_BYTES, CHUNK_BYTES = 8_000_000, 8_000_000

#: Hashes for a bucket: ``times`` each was seen, and the chunks that ask whether it recurs.
PACKED = "bucket bigint, times int, hashes binary, chunks binary"
#: Recurring hashes of a chunk in order, and how often each was counted.
ANSWER = "chunk int, hashes binary, counts binary"


def division(docs: DataFrame, text: str) -> tuple[int, int]:
    """How many buckets and chunks the texts need."""
    size = docs.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()[0]
    return math.ceil((size + 1) / BUCKET_BYTES), math.ceil((size + 1) / CHUNK_BYTES)


def chunk_of(docs: DataFrame, chunks: int) -> Column:
    """The chunk of a row, by the hash of its whole content."""
    hashed = (F.col(f"`{c}`") for c, kind in docs.dtypes if "map<" not in kind)
    return F.pmod(F.xxhash64(*hashed), F.lit(chunks)).cast("int")


def distinct(hashes: np.ndarray, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs in order of the hash, and how often each was given."""
    order = np.lexsort((chunks, hashes))
    hashes, chunks = hashes[order], chunks[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (chunks[1:] != chunks[:-1])
    at = np.flatnonzero(new)
    return hashes[at], chunks[at], np.diff(np.append(at, len(hashes)))


def packed(hashes: np.ndarray, times: int, chunks: np.ndarray | None, buckets: int) -> list[tuple]:
    """Rows for the buckets of sorted hashes."""
    if not len(hashes):
        return []
    bucket = ((hashes >> np.uint64(40)) * np.uint64(buckets)) >> np.uint64(24)
    cuts = [0, *(np.flatnonzero(np.diff(bucket)) + 1).tolist(), len(hashes)]
    return [(int(bucket[a]), times, hashes[a:b].tobytes(), None if chunks is None else chunks[a:b].tobytes())
            for a, b in zip(cuts[:-1], cuts[1:])]


def counted(hashes: np.ndarray, chunk: int | None, buckets: int) -> list[tuple]:
    """Rows for hashes in any order, each sent once with whether it was seen once or more often."""
    found, counts = np.unique(hashes, return_counts=True)
    rows = []
    for times, part in ((1, found[counts == 1]), (2, found[counts > 1])):
        rows += packed(part, times, None if chunk is None else np.full(len(part), chunk, np.int32), buckets)
    return rows


def hash_rows(rows: list[tuple]) -> pa.Table:
    columns = zip(*rows) if rows else [[]] * 4
    kinds = pa.int64(), pa.int32(), pa.binary(), pa.binary()
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=["bucket", "times", "hashes", "chunks"])


def unpacked(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(x for x in column.to_pylist() if x), kind)


def within(values: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Which values stand in the sorted array ``found``."""
    return np.searchsorted(found, values, "right") > np.searchsorted(found, values)


def answers(table: pa.Table) -> pa.Table:
    """For each chunk, those of the hashes it asked for that were seen at least twice."""
    hashing.give_back_memory()
    times = np.asarray(table["times"])
    once, twice = (unpacked(table["hashes"].filter(pa.array(times == n)), np.uint64) for n in (1, 2))
    found, counts = np.unique(np.concatenate([once, twice, twice]), return_counts=True)
    found, counts = found[counts > 1], counts[counts > 1]
    asking = table.filter(table["chunks"].is_valid())
    hashes, chunks = unpacked(asking["hashes"], np.uint64), unpacked(asking["chunks"], np.int32)
    hit = within(hashes, found)
    hashes, chunks, _ = distinct(hashes[hit], chunks[hit])
    order = np.argsort(chunks, kind="stable")
    hashes, chunks = hashes[order], chunks[order]
    counts = counts[np.searchsorted(found, hashes)].astype(np.int32)
    cuts = [0, *(np.flatnonzero(np.diff(chunks)) + 1).tolist(), len(chunks)] if len(chunks) else [0]
    rows = [(int(chunks[a]), hashes[a:b].tobytes(), counts[a:b].tobytes()) for a, b in zip(cuts[:-1], cuts[1:])]
    columns = zip(*rows) if rows else [[]] * 3
    return pa.table([pa.array(c, k) for c, k in zip(columns, (pa.int32(), pa.binary(), pa.binary()))],
                    names=["chunk", "hashes", "counts"])


def parts(texts: pa.ChunkedArray) -> Iterator[pa.Array]:
    """The texts of a group in slices of bounded size."""
    for piece in texts.chunks:
        yield from hashing.slices(piece)


def nullable(kind: pa.DataType) -> pa.DataType:
    """The type with nulls allowed at every level, as Spark expects it back."""
    if pa.types.is_struct(kind):
        return pa.struct([pa.field(f.name, nullable(f.type)) for f in kind])
    if pa.types.is_list(kind):
        return pa.list_(nullable(kind.value_type))
    return kind
