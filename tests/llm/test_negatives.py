"""Hard negatives against a brute-force search over small made-up vectors."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tripmart.llm import negatives
from tripmart.llm.negatives import hard_negatives


def _brute_force(rows, step):
    """All windows by sorting every row for every anchor."""
    rows = [r for r in rows if None not in r]
    found = []
    for anchor, label, vector in rows:
        if anchor % step:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, other, v in rows if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            inside = [s for s in scored if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p]
            found += [(anchor, positive, k + 1, i, -p, -n) for k, (n, i, _) in enumerate(inside[:3])]
    return sorted(found)


@pytest.mark.parametrize("size", [2, 60, 10_000])
def test_windows_of_every_positive(spark, monkeypatch, size):
    """Few distinct values make ties, zero scores and negative ones; a third of the rows share one vector."""
    monkeypatch.setattr(negatives, "BLOCK_ROWS", max(size, 20))
    rnd = random.Random(size)
    rows = [(i, rnd.choice("abc"), [3, 3, 1] if i % 3 == 0 else [rnd.randint(-4, 6) for _ in range(3)]) for i in range(min(size, 150))]
    rows += [(1000, None, [1, 1, 1]), (1005, "a", None), (None, "a", [1, 2, 3])]
    frame = spark.createDataFrame(rows, "vec_id long, label string, vector array<int>").withColumn("anchor", F.lit("kept apart"))
    found = hard_negatives(frame, F.col("vec_id") % 5 == 0).collect()
    assert sorted(map(tuple, found)) == _brute_force(rows, 5)


def test_repeated_rows_short_vectors_and_empty_tables(spark):
    rows = [(0, 1, [4, 4]), (0, 1, [4, 4]), (1, 1, [9]), (2, 2, [7, 0]), (2, 2, [7, 0]), (3, 2, [])]
    frame = spark.createDataFrame(rows, "vec_id int, label int, vector array<int>")
    found = hard_negatives(frame, F.col("vec_id") == 0)
    assert [tuple(r) for r in found.collect()] == [(0, 1, 1, 2, 36, 28), (0, 1, 2, 2, 36, 28)]
    assert hard_negatives(frame.limit(0), F.col("vec_id") == 0).count() == 0
    assert hard_negatives(frame, F.lit(False)).count() == 0
