"""Hard negatives for contrastive training: rows of another label that score just below an anchor's best partners.

Anchors meet all rows in blocks of packed vectors, and every cell of two blocks passes on only
what can still count. The pairs left are shuffled once, keyed by anchor and sorted by descending
score within it, and stream through an iterator: a positive opens a window of scores, and the
negatives that follow fall into it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripmart.llm.staging import stage

#: Vectors in one block.
BLOCK_ROWS = 4_096

_BLOCK = "block int, ids binary, labels binary, vectors binary, bounds binary"
_PAIR = "anchor bigint, other bigint, score bigint"


def _packed(rows: DataFrame, n: int, bounds: int) -> DataFrame:
    """Rows of ``id``, ``label``, ``vector`` and ``bounds`` as ``n`` blocks of one row each, in order of the id."""
    def pack(key: tuple, block: pa.Table) -> pa.Table:
        block = block.sort_by("id").combine_chunks()
        vectors = _matrix(block["vector"], 0)
        return pa.table({
            "block": pa.array([key[0].as_py()], pa.int32()),
            **{name: pa.array([value.tobytes()], pa.binary()) for name, value in (
                ("ids", np.asarray(block["id"], np.int64)), ("labels", np.asarray(block["label"], np.int64)),
                ("vectors", vectors), ("bounds", _matrix(block["bounds"], bounds)))}})

    return rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")).groupBy("block").applyInArrow(pack, _BLOCK)


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of integers as rows; shorter ones are filled up with zeros."""
    lists = column.to_pylist()
    width = max([width, *map(len, lists)])
    return np.array([x + [0] * (width - len(x)) for x in lists], np.int64).reshape(len(lists), width)


def _side(cell: dict, name: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, labels, vectors = (np.frombuffer(cell[f"{name}_{part}"], np.int64) for part in ("ids", "labels", "vectors"))
    return ids, labels, vectors.reshape(len(ids), -1)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of two integer matrices."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * width < 2**53:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


def _first(groups: np.ndarray, k: int) -> np.ndarray:
    """Which entries are among the first ``k`` of their run of equal values."""
    starts = np.flatnonzero(np.diff(groups, prepend=-1))
    return np.arange(len(groups)) - np.repeat(starts, np.diff(np.append(starts, len(groups)))) < k


def _ranked(anchor: np.ndarray, other: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs by anchor, then descending score, then the position of the other row."""
    order = np.lexsort((other, -scores, anchor))
    return anchor[order], other[order], scores[order]


def _best_partners(cell: dict, k: int) -> list[tuple]:
    """For every anchor of the cell its first ``k`` rows of the same label."""
    ids, labels, vectors = _side(cell, "anchor")
    other_ids, other_labels, others = _side(cell, "row")
    found = []
    for label in np.intersect1d(labels, other_labels):
        own, with_label = np.flatnonzero(labels == label), np.flatnonzero(other_labels == label)
        scores = _products(vectors[own], others[with_label])
        fits = ids[own][:, None] != other_ids[with_label]
        if len(with_label) > k + 1:
            # The anchor itself may be among the best, so one more is looked at.
            fits &= scores >= np.partition(scores, -k - 1, axis=1)[:, -k - 1:-k]
        a, b = np.nonzero(fits)
        a, b, score = _ranked(a, b, scores[a, b])
        keep = _first(a, k)
        found.append((ids[own[a[keep]]], other_ids[with_label[b[keep]]], score[keep]))
    return found


def _near_misses(cell: dict, k: int, low: int, high: int) -> list[tuple]:
    """For every positive of the cell's anchors the first ``k`` rows of another label in its window."""
    ids, labels, vectors = _side(cell, "anchor")
    other_ids, other_labels, others = _side(cell, "row")
    bounds = np.frombuffer(cell["anchor_bounds"], np.int64).reshape(len(ids), -1)
    scores = _products(vectors, others)
    least, most = low * bounds.min(axis=1, initial=2**50), high * bounds.max(axis=1, initial=-2**50)
    fits = (100 * scores >= least[:, None]) & (100 * scores <= most[:, None]) & (labels[:, None] != other_labels)
    a, b = np.nonzero(fits)
    a, b, score = _ranked(a, b, scores[a, b])
    keep = np.zeros(len(a), bool)
    for positive in bounds.T:
        inside = np.flatnonzero((100 * score >= low * positive[a]) & (100 * score <= high * positive[a]))
        keep[inside[_first(a[inside], k)]] = True
    return [(ids[a[keep]], other_ids[b[keep]], score[keep])]


def _pairs(rows: DataFrame, anchors: DataFrame, blocks: int, search) -> DataFrame:
    """What ``search`` finds in every cell of a block of anchors and a block of rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                cell = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                for found in search(cell):
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["anchor", "other", "score"])

    side = lambda df, name: df.select(*(F.col(c).alias(f"{name}_{c}") for c in df.columns))
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("anchor_block")
    return side(rows, "row").select("*", every).join(side(anchors, "anchor"), "anchor_block").mapInArrow(run, _PAIR)


def hard_negatives(rows: DataFrame, anchors: Column, *, row_id: str = "vec_id", label: str = "label", vector: str = "vector",
                   positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """Negatives for every anchor and positive: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.

    ``vector`` holds whole numbers and a score is the inner product with the anchor. Rows are
    ranked by descending score, then ascending id. An anchor's positives are the first other
    rows of its label; a positive's negatives are the first rows of other labels that score
    from ``low`` to ``high`` percent of it. ``anchors`` says which rows are anchors.

    Rows without an id, label or vector take no part. Rows that repeat an id count each, but make
    one anchor, the least by label and vector. Missing components are zeros. Inner products must fit 57 bits.
    """
    valid = rows.where(F.col(row_id).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull())
    rows = valid.select(
        F.col(row_id).cast("bigint").alias("id"), F.xxhash64(label).alias("label"),
        F.transform(vector, lambda x: F.coalesce(x.cast("bigint"), F.lit(0))).alias("vector"),
        F.array().cast("array<bigint>").alias("bounds"), anchors.alias("anchor"))
    total, n_anchors = rows.agg(F.count("*"), F.count_if("anchor")).first()
    blocks = total // BLOCK_ROWS + 1, n_anchors // BLOCK_ROWS + 1

    chosen = rows.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector", "bounds")).alias("row")).select("id", "row.*")
    packed = stage(_packed(rows.drop("anchor"), blocks[0], 0), "vectors")
    first = _pairs(packed, _packed(chosen, blocks[1], 0), blocks[1], lambda cell: _best_partners(cell, positives))
    turn = F.row_number().over(Window.partitionBy("anchor").orderBy(F.desc("score"), "other"))
    partners = stage(first.withColumn("turn", turn).where(F.col("turn") <= positives).drop("turn"), "positives")

    scores = partners.groupBy(F.col("anchor").alias("id")).agg(F.collect_list("score").alias("bounds"))
    # A short list is filled up with its first score, which opens no other window.
    full = F.concat("bounds", F.array_repeat(F.col("bounds")[0], F.lit(positives) - F.size("bounds")))
    bounded = chosen.drop("bounds").join(scores, "id").select("id", "label", "vector", full.alias("bounds"))
    misses = _pairs(packed, _packed(bounded, blocks[1], positives), blocks[1],
                    lambda cell: _near_misses(cell, negatives, low, high))

    pairs = partners.withColumn("positive", F.lit(True)).union(misses.withColumn("positive", F.lit(False)))
    keyed = pairs.repartition("anchor").sortWithinPartitions("anchor", F.desc("score"), F.desc("positive"), "other")

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, windows = None, []
        for batch in batches:
            found = []
            for anchor, other, score, positive in zip(*(column.to_pylist() for column in batch.columns)):
                if anchor != now:
                    now, windows = anchor, []
                if positive:
                    windows.append([other, score, 0])
                    continue
                for window in windows:
                    if window[2] < negatives and low * window[1] <= 100 * score <= high * window[1]:
                        window[2] += 1
                        found.append((anchor, window[0], window[2], other, window[1], score))
            columns = zip(*found) if found else [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int32() if i == 2 else pa.int64()) for i, c in enumerate(columns)],
                ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])

    return keyed.mapInArrow(emit, "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, "
                                  "positive_score bigint, negative_score bigint")
