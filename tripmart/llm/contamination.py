"""Find training texts that contain passages of evaluation items, by winnowed fingerprints.

Within every window of ``span`` words the smallest hash of its ``gram``-word runs is the
window's fingerprint. Equal windows have equal fingerprints, so each shared passage of
``span`` words or more is found. A document window whose fingerprint also occurs among the
items is compared as a whole, and neighbouring hits grow into the full shared passage.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm import hashing
from tripmart.llm.staging import stage

#: Item text matched in one scan of the documents, in characters. More items take more scans.
BLOCK_CHARS = 20_000_000

OVERLAP = "struct<n_words:bigint,n_hit:bigint,spans:array<struct<start:int,end:int>>,items:array<string>>"
_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_OVERLAP = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("spans", pa.list_(_SPAN)),
                      ("items", pa.list_(pa.string()))])


def _fingerprints(words: hashing.Words, size: int, gram: int) -> np.ndarray:
    """The smallest ``gram``-word hash within the window of ``size`` words at every position."""
    low, width, wanted = words.rolling(gram), 1, size - gram + 1
    while width < wanted:
        step = min(width, wanted - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    return low


class _Windows:
    """Distinct item windows of one length, with the items that hold each, and their fingerprints."""

    def __init__(self, words: hashing.Words, starts: np.ndarray, size: int, gram: int):
        self.size, self.gram = size, min(gram, size)
        pairs = np.unique(np.rec.fromarrays([words.hash_at(starts, size), words.texts()[starts]]))
        self.hashes, self.items = np.ascontiguousarray(pairs.f0), np.ascontiguousarray(pairs.f1)
        marks = np.unique(_fingerprints(words, size, self.gram)[starts])
        self.shift = np.uint64(64 - max(16, math.ceil(math.log2(len(marks) + 1)) + 6))
        self.marked = np.zeros(1 << (64 - int(self.shift)), bool)
        self.marked[marks >> self.shift] = True

    def find(self, words: hashing.Words, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start positions of equal windows, and for each the range of its entries in ``items``."""
        near = starts[self.marked[_fingerprints(words, self.size, self.gram)[starts] >> self.shift]]
        found = words.hash_at(near, self.size)
        low, high = (np.searchsorted(self.hashes, found, side) for side in ("left", "right"))
        hit = high > low
        return near[hit], low[hit], high[hit]


class ItemIndex:
    """Windows of ``span`` words of every item; an item with fewer words is one window."""

    def __init__(self, rows: list[tuple[str | None, str | None]], span: int, gram: int):
        self.ids = np.array([r[0] for r in rows], dtype=object)
        words = hashing.words(pa.array([r[1] for r in rows], pa.string()), hashing.ALPHANUMERIC)
        sizes = np.minimum(words.counts(), span)
        self.windows = []
        for size in np.unique(sizes[sizes > 0]).tolist():
            starts = words.starts(size)
            self.windows.append(_Windows(words, starts[sizes[words.texts()[starts]] == size], size, gram))

    def match(self, texts: pa.Array, before: pa.Array | None) -> pa.Array:
        """One overlap per text, added to the overlap found ``before``."""
        words = hashing.words(texts, hashing.ALPHANUMERIC)
        edges = np.zeros(len(words.hashes) + 1, np.int64)
        named: dict[int, set[str]] = {}
        owner = words.texts()
        for windows in self.windows:
            at, low, high = windows.find(words, words.starts(windows.size))
            np.add.at(edges, at, 1)
            np.add.at(edges, at + windows.size, -1)
            for text, a, b in set(zip(owner[at].tolist(), low.tolist(), high.tolist())):
                named.setdefault(text, set()).update(i for i in self.ids[windows.items[a:b]] if i is not None)
        for text, old in enumerate(before.to_pylist() if before is not None else []):
            for s in old["spans"]:
                edges[words.bounds[text] + s["start"]] += 1
                edges[words.bounds[text] + s["end"]] -= 1
            named.setdefault(text, set()).update(old["items"])
        hit = np.cumsum(edges[:-1]) > 0
        return _overlaps(words, owner, hit, named)


def _overlaps(words: hashing.Words, owner: np.ndarray, hit: np.ndarray, named: dict[int, set[str]]) -> pa.Array:
    """Turn marked words into spans per text, counted from the text's first word."""
    n = len(words.bounds) - 1
    new = np.ones(len(hit), bool)
    new[1:] = owner[1:] != owner[:-1]
    previous, following = np.zeros_like(hit), np.zeros_like(hit)
    previous[1:], following[:-1] = hit[:-1] & ~new[1:], hit[1:] & ~new[1:]
    first, last = np.flatnonzero(hit & ~previous), np.flatnonzero(hit & ~following)
    offset = words.bounds[owner[first]]
    spans = pa.StructArray.from_arrays([pa.array(first - offset, pa.int32()), pa.array(last + 1 - offset, pa.int32())],
                                       fields=list(_SPAN))
    ends = np.concatenate([[0], np.cumsum(np.bincount(owner[first], minlength=n))])
    totals = np.concatenate([[0], np.cumsum(hit)])
    return pa.StructArray.from_arrays([
        pa.array(words.counts(), pa.int64()),
        pa.array(totals[words.bounds[1:]] - totals[words.bounds[:-1]], pa.int64()),
        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spans),
        pa.array([sorted(named.get(i, ())) for i in range(n)], pa.list_(pa.string())),
    ], fields=list(_OVERLAP))


def with_overlap(docs: DataFrame, items: DataFrame, *, text: str = "text", item_id: str = "item_id",
                 item_text: str = "text", span: int = 10, gram: int = 4, column: str = "overlap",
                 block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` with ``column``: how much of each text also stands in ``items``.

    Words are runs of letters and digits, with A-Z lower-cased; every character beyond ASCII
    belongs to a word. ``overlap`` holds the text's words, the words inside shared passages,
    the passages as word ranges, and the sorted ids of the items they come from.

    Items are matched in blocks of bounded size, each against all documents in one scan
    without a shuffle. Null and empty texts overlap nothing. Repeated documents and items are
    each matched; an item without an id counts for hits and is not listed. Without items
    nothing overlaps. A column already named ``column`` is replaced.
    """
    sc = docs.sparkSession.sparkContext
    rows = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text"))
    chars = rows.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = max(1, math.ceil(chars / block_chars))
    block = F.pmod(F.xxhash64("id", "text"), F.lit(blocks))
    docs = docs.drop(column)
    for k in range(blocks):
        index = sc.broadcast(ItemIndex([tuple(r) for r in rows.where(block == k).collect()], span, gram))
        if k:
            docs = stage(docs, "overlap")

        @F.arrow_udf(OVERLAP)
        def first(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in texts:
                yield pa.concat_arrays([index.value.match(part, None) for part in hashing.slices(batch)])

        @F.arrow_udf(OVERLAP)
        def further(texts: pa.Array, before: pa.Array) -> pa.Array:
            return index.value.match(texts, before)

        docs = docs.withColumn(column, further(F.col(text), F.col(column)) if k else first(F.col(text)))
    return docs
