"""Phrases against plain counting, and filters against the numbers they were made from."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tripmart.llm import collocations as module
from tripmart.llm.collocations import collocations
from tripmart.llm.filters import Packing


def _brute_force(rows, least=10, top=2000):
    counts, totals, found = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        phrases = {g: a for g, a in f.items() if len(g) > 1 and a >= least}
        ranked = []
        for g, a in phrases.items():
            if any(len(h) > len(g) and g in (h[:2], h[1:]) and 100 * b >= 50 * a for h, b in phrases.items()):
                continue
            score, k = min((1_000_000 * a * a // (f[g[:k]] * f[g[k:]]), k) for k in range(1, len(g)))
            ranked.append((-score, -a, " ".join(g).encode(), f[g[:k]], f[g[k:]]))
        found += [(lang, i + 1, g.decode(), -a, left, right, totals[lang], -score)
                  for i, (score, a, g, left, right) in enumerate(sorted(ranked)[:top])]
    return sorted(found)


def test_phrases_of_every_language(spark, monkeypatch):
    """Made-up texts of few words, with a phrase in a third of them, odd characters and a long text."""
    monkeypatch.setattr(module, "SLICE_BYTES", 700)
    monkeypatch.setattr(module, "SHARD_WORDS", 500)
    monkeypatch.setattr(module, "_NUMBERED", 5)
    rnd = random.Random(4)
    words = ["New", "york", "CITY", "É", "é", "a\tb", "x.", "y,", "z\n", "😀", "the", "of", "\x0b"]
    rows = [(rnd.choice(["en", "de", None, "und"]), " ".join(
        ["new york city"] * (i % 3 == 0) + rnd.choices(words, k=rnd.randint(0, 30)))) for i in range(300)]
    rows += [("en", None), ("en", ""), ("fr", " . "), (None, None), ("fr", "over and over again " * 3_000)] + [("es", "same text")] * 12
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(4)
    for column in ("n", "word", "rank", "slice"):
        docs = docs.withColumn(column, docs["text"])
    assert sorted(map(tuple, collocations(docs).collect())) == _brute_force(rows)
    assert sorted(map(tuple, collocations(docs, top=3).collect())) == _brute_force(rows, top=3)
    assert collocations(docs.limit(0)).count() == 0


@pytest.mark.parametrize("largest, shards", [(1, 1), (900, 5), (2**21 - 1, 8), (2**28, 2), (2**31, 100)])
def test_filters_lose_nothing(largest, shards):
    packing, rng = Packing(largest, shards), np.random.default_rng(largest)
    ids = rng.integers(0, largest + 1, (2_000, 3))
    shard, rest = packing.permuted(ids)
    for one in np.unique(shard)[:5]:
        own = np.unique(rest[shard == one])
        counts = rng.integers(1, 600, len(own))
        filters = [packing.packed(own, counts), packing.packed(own[::2], counts[::2]), packing.packed(own[:0], counts[:0])]
        numbers, total = packing.merged(filters)
        counts[::2] *= 2
        assert (numbers == own).all() and (total == counts).all()
        assert {tuple(r) for r in packing.restored(int(one), numbers)} == {tuple(r) for r in ids[shard == one]}
