"""Huffman codes against plain ones, and token files against the tokenizer itself."""

from __future__ import annotations

import heapq
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripmart.llm.huffman import Code, code_lengths
from tripmart.llm.token_files import read_tokens, write_tokens


def _least_bits(counts):
    """Total bits of the best code without a limit: every merge adds the sum of what it merges."""
    heap, total = [int(c) for c in counts if c], 0
    heapq.heapify(heap)
    while len(heap) > 1:
        both = heapq.heappop(heap) + heapq.heappop(heap)
        total += both
        heapq.heappush(heap, both)
    return total


@pytest.mark.parametrize("symbols, longest", [(2, 5), (40, 30), (3000, 24), (300, 9), (256, 8)])
def test_codes_are_short_and_decode_back(symbols, longest):
    rng = np.random.default_rng(symbols)
    counts = rng.integers(1, 1000, symbols)
    lengths = code_lengths(counts, longest)
    assert lengths.max() <= longest and sum(2.0 ** -lengths) == 1
    if longest > 20 or symbols == 2:
        assert (lengths * counts).sum() == _least_bits(counts)
    code, text = Code(lengths), rng.integers(0, symbols, 5_000)
    for n in (0, 1, 255, 256, 257, 5_000):
        assert (code.decode(*code.encode(text[:n]), n) == text[:n]).all()


def test_one_symbol_and_too_many():
    code = Code(code_lengths(np.array([0, 7]), 4))
    assert code.decode(*code.encode(np.ones(9, int)), 9).tolist() == [1] * 9
    with pytest.raises(ValueError):
        code_lengths(np.ones(17, int), 4)


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_files_hold_what_the_tokenizer_gives(spark, tmp_path, path, monkeypatch):
    """Made-up texts with unusual white space, special tokens written out, nulls, repeated rows and a long text."""
    monkeypatch.setattr("tripmart.llm.token_files.PART_BYTES", 40_000)
    monkeypatch.setattr("tripmart.llm.token_files.BLOCK_BYTES", 2_000)
    rnd = random.Random(2)
    parts = ["word", "it's", " ", "  ", "\n", "\t", "\x1c", "\xa0", " ", "　", "9", "é", "😀", ".", "<|endoftext|>", "Not"]
    texts = [None, "", " ", "same", "same", "long text " * 20_000] + [
        "".join(rnd.choice(parts) for _ in range(rnd.randint(1, 80))) for _ in range(400)]
    rows = [(i * 7 % 1000 if i > 4 else 3, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3)
    write_tokens(docs, str(tmp_path / "tokens"), path, end=2)
    found = read_tokens(spark, str(tmp_path / "tokens")).orderBy("start").collect()

    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    expected = sorted((i is not None, i or 0, plain.encode(t or "", add_special_tokens=False).ids + [2]) for i, t, _ in rows)
    assert sorted((r.doc_id is not None, r.doc_id or 0, np.frombuffer(r.tokens, "<u4").tolist()) for r in found) == expected
    assert [r.doc_id or -1 for r in found] == sorted(r.doc_id or -1 for r in found)
    assert [r.start for r in found] == np.cumsum([0] + [len(r.tokens) // 4 for r in found])[:-1].tolist()
    assert spark.read.parquet(str(tmp_path / "tokens" / "blocks")).count() > 10


def test_no_documents_make_empty_files(spark, tmp_path, path):
    docs = spark.createDataFrame([], "doc_id string, text string")
    write_tokens(docs, str(tmp_path / "none"), path, end=2)
    assert read_tokens(spark, str(tmp_path / "none")).select("doc_id", F.length("tokens")).collect() == []
