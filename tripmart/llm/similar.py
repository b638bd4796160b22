"""Group documents whose sets of word n-grams overlap: a size-aware Jaccard join.

Small sets are joined by enumeration: two sets are similar exactly if they share a subset of a
size that follows from theirs, so equal subsets are links. Large sets have too many subsets and
are joined over inverted lists: similar sets share one of their few rarest n-grams, and the sets
on a list are compared. The boundary lies where enumerating costs more than comparing.

Only the links that connect a group are emitted, never all its pairs; no link between different
sets goes unnoticed.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm import hashing, packing
from tripmart.llm.components import components
from tripmart.llm.staging import discard, stage

#: N-grams of the sets that one task compares at once.
_CELL = 1_000_000

_NODE = "n int, node binary, lists array<bigint>, subsets array<struct<size:int,hash:bigint>>, grams binary"


class Overlap:
    """What a similarity of ``percent`` means for sets of given sizes."""

    def __init__(self, percent: int):
        self.percent = percent
        self.boundary = 0
        while self.subsets(self.boundary + 1) <= self.prefix(self.boundary + 1) * (self.boundary + 1):
            self.boundary += 1

    def least(self, n: int, m: int) -> int:
        """Common elements that sets of sizes ``n`` and ``m`` need."""
        return -(-self.percent * (n + m) // (100 + self.percent))

    def partners(self, n: int) -> range:
        """Sizes that can be similar to ``n``."""
        return range(-(-self.percent * n // 100), 100 * n // self.percent + 1)

    def prefix(self, n: int) -> int:
        """How many of its elements, in an order common to all sets, a set must be listed under."""
        return n - self.least(n, self.partners(n)[0]) + 1

    def subset_sizes(self, n: int) -> list[int]:
        """Sizes of the subsets that a set of ``n`` elements shares with exactly the sets it is similar to."""
        return sorted({size for m in self.partners(n) if (size := self.least(n, m)) <= n})

    def subsets(self, n: int) -> int:
        return sum(math.comb(n, size) for size in self.subset_sizes(n))

    def listed(self, n: int) -> bool:
        """Whether a set is or may be similar to a large one."""
        return self.partners(n)[-1] > self.boundary


def _grams(words: hashing.Words, size: int) -> Iterator[np.ndarray]:
    """The distinct n-grams of each text in order; a shorter text is one n-gram as a whole."""
    hashes, starts = np.zeros(len(words.hashes), np.uint64), words.starts(size)
    hashes[starts] = words.hash_at(starts, size)
    for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if b - a >= size:
            yield np.unique(hashes[a:b - size + 1])
        else:
            yield words.hash_at(np.array([a]), b - a) if b > a else hashes[:0]


def _described(grams: np.ndarray, shared: np.ndarray, counts: np.ndarray, overlap: Overlap) -> tuple:
    """A set's row: size, identity, the lists and subsets it is found by, and its content if it is listed."""
    n = len(grams)
    if not n:
        return 0, None, [], [], None
    node, lists, subsets = hashlib.blake2b(grams.tobytes(), digest_size=16).digest(), np.empty(0, np.uint64), []
    if n <= overlap.boundary:
        for size in overlap.subset_sizes(n):
            for part in combinations(grams, size):
                subsets.append((size, int(hashing.mix(np.sum(np.array(part), keepdims=True)).view(np.int64)[0])))
    if overlap.listed(n) and len(shared):
        at = np.minimum(np.searchsorted(shared, grams), len(shared) - 1)
        often = np.where(shared[at] == grams, counts[at], 1)
        first = np.lexsort((grams, often))[:overlap.prefix(n)]
        lists = grams[first[often[first] > 1]]
    return n, node, lists.view(np.int64).tolist(), subsets, grams.tobytes() if len(lists) else None


def _links(sets: pa.Table, overlap: Overlap) -> list[tuple[bytes, bytes]]:
    """Links that connect all similar sets of a cell, smallest sets first."""
    nodes = sets["node"].to_pylist()
    sizes = np.asarray(sets["n"], np.int64)
    every, ids = np.unique(packing.unpacked(sets["grams"], np.uint64), return_inverse=True)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    group, links, mark = np.arange(len(nodes)), [], np.zeros(len(every), np.int32)
    for i in range(len(nodes) - 1):
        last = int(np.searchsorted(sizes, overlap.partners(int(sizes[i]))[-1], "right"))
        others = i + 1 + np.flatnonzero(group[i + 1:last] != group[i])
        if not len(others):
            continue
        own = ids[bounds[i]:bounds[i + 1]]
        mark[own] = 1
        if 2 * len(others) > last - i:
            common = np.add.reduceat(mark[ids[bounds[i + 1]:bounds[last]]], bounds[i + 1:last] - bounds[i + 1])[others - i - 1]
        else:
            common = np.array([mark[ids[bounds[j]:bounds[j + 1]]].sum() for j in others])
        mark[own] = 0
        for j in others[100 * common >= overlap.percent * (sizes[i] + sizes[others] - common)].tolist():
            if group[j] != group[i]:
                links.append((nodes[i], nodes[j]))
                group[group == group[j]] = group[i]
    return links


def similar_groups(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", words: int = 5,
                   percent: int = 80) -> DataFrame:
    """For each document its id, ``n_grams``, the size of its set, ``group_id``, and whether it is ``first``.

    A text's set holds its distinct runs of ``words`` words, A-Z lower-cased; a shorter text is one
    run. Two documents link if their common n-grams are at least ``percent`` of all they have,
    and a group is what links connect. ``group_id`` is its smallest id that is not null, and one document
    with that id is ``first``. Null, empty and blank texts have no n-grams and stand alone. Equal sets are
    compared once. ``text_hash`` tells apart documents that share an id.
    """
    overlap = Overlap(percent)
    buckets, chunks = packing.division(docs, text)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk = np.asarray(batch.column(0), np.int32)
            for part in hashing.slices(batch.column(1)):
                sets = list(_grams(hashing.words(part, hashing.FOLDED), words))
                found, own, counts = packing.distinct(
                    np.concatenate(sets), np.repeat(chunk[:len(part)], list(map(len, sets))))
                chunk = chunk[len(part):]
                rows = []
                for times, which in ((1, counts == 1), (2, counts > 1)):
                    rows += packing.packed(found[which], times, own[which], buckets)
                yield from packing.hash_rows(rows).to_batches()

    def describe(key: tuple, texts: pa.Table, answers: pa.Table) -> pa.Table:
        shared, counts = packing.unpacked(answers["hashes"], np.uint64), packing.unpacked(answers["counts"], np.int32)
        order = np.argsort(shared)
        shared, counts, rows = shared[order], counts[order], []
        for part in packing.parts(texts["text"]):
            rows += [_described(grams, shared, counts, overlap) for grams in _grams(hashing.words(part, hashing.FOLDED), words)]
        kinds = (pa.int32(), pa.binary(), pa.list_(pa.int64()),
                 pa.list_(pa.struct([("size", pa.int32()), ("hash", pa.int64())])), pa.binary())
        table = texts.select(["id", "text_hash"])
        for name, kind, column in zip(("n", "node", "lists", "subsets", "grams"), kinds, zip(*rows)):
            values = [[{"size": a, "hash": b} for a, b in x] for x in column] if name == "subsets" else column
            table = table.append_column(name, pa.array(values, kind))
        return table

    dealt = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    dealt = dealt.select(packing.chunk_of(dealt, chunks).alias("chunk"), "text", "id", F.xxhash64("text").alias("text_hash"))
    shared = stage(dealt.select("chunk", "text").mapInArrow(ask, packing.PACKED).groupBy("bucket")
                   .applyInArrow(packing.answers, packing.ANSWER), "shared")
    id_type = dealt.schema["id"].dataType.simpleString()
    sets = stage(dealt.groupBy("chunk").cogroup(shared.groupBy("chunk"))
                 .applyInArrow(describe, f"id {id_type}, text_hash bigint, {_NODE}"), "sets")
    discard(shared)

    members = _list_members(sets)
    links = stage(_subset_links(sets, overlap).union(_list_links(sets, members, overlap)), "similar")
    discard(members)
    roots = components(links)
    discard(links)
    grouped = (sets.select("id", "text_hash", "n", "node").join(roots, "node", "left")
               .withColumn("root", F.coalesce("root", "node")))
    # Staged, so that the join can split the documents of a very large group.
    first = stage(grouped.where("root is not null").groupBy("root").agg(
        F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_hash")).alias("least")), "groups")
    return grouped.join(first, "root", "left").select(
        F.col("id").alias(doc_id), "text_hash", F.col("n").cast("long").alias("n_grams"),
        F.coalesce("least.id", "id").alias("group_id"),
        (F.col("least").isNull() | (F.col("id").eqNullSafe(F.col("least.id")) & F.col("text_hash").eqNullSafe(F.col("least.text_hash")))).alias("first"))


def _subset_links(sets: DataFrame, overlap: Overlap) -> DataFrame:
    """Links between small sets that share a subset: each with the smallest set that holds it.

    What is similar to any holder is similar to the smallest, so no link is lost.
    """
    held = sets.select("node", "n", F.explode("subsets").alias("subset")).distinct()
    hubs = held.groupBy("subset").agg(F.min(F.struct("n", "node")).alias("hub"), F.count("*").alias("holders"))
    need = F.ceil(F.lit(overlap.percent) * (F.col("n") + F.col("hub.n")) / F.lit(100 + overlap.percent))
    return (held.join(hubs.where("holders > 1"), "subset")
            .where((F.col("node") != F.col("hub.node")) & (need <= F.col("subset.size")))
            .select(F.col("hub.node").alias("a"), F.col("node").alias("b")).distinct())


def _list_members(sets: DataFrame) -> DataFrame:
    """The sets on common lists. Lists with the same smallest set are one, so that a set is sent once for them."""
    listed = stage(sets.where("grams is not null").select("node", "n", F.explode("lists").alias("list")).distinct(), "lists")
    hubs = (listed.groupBy("list").agg(F.min(F.struct("n", "node")).alias("hub"), F.count("*").alias("holders"))
            .where("holders > 1").select("list", F.col("hub.node").alias("hub")))
    members = stage(listed.join(hubs, "list").select("hub", "node", "n").distinct(), "members")
    discard(listed)
    return members


def _list_links(sets: DataFrame, members: DataFrame, overlap: Overlap) -> DataFrame:
    """Links between sets on common lists.

    A list with more content than one task should hold is cut into blocks, and every two
    blocks meet in one cell.
    """
    blocks = members.groupBy("hub").agg(F.ceil(2 * F.sum("n") / F.lit(_CELL)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.sequence(F.lit(0), F.col("blocks") - 1)
    cells = members.join(blocks, "hub").select("hub", "node", "n", own.alias("own"), F.explode(other).alias("other")).select(
        "hub", "node", "n", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    content = sets.where("grams is not null").groupBy("node").agg(F.first("grams").alias("grams"))

    def compare(key: tuple, cell: pa.Table) -> pa.Table:
        links = _links(cell.sort_by([("n", "ascending"), ("node", "ascending")]), overlap)
        return pa.table([pa.array([x[k] for x in links], pa.binary()) for k in (0, 1)], names=["a", "b"])

    return cells.join(content, "node").groupBy("hub", "i", "j").applyInArrow(compare, "a binary, b binary")
