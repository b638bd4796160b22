"""Encode text with a byte-level BPE vocabulary, and decode the ids again.

The rank file becomes a sentencepiece model: every token is a piece whose characters stand for
its bytes, scored by its negative rank, so that the best-scored merge is the one of lowest rank.
Text is cut into pre-tokens first, and each is encoded on its own.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.hashing import give_back_memory

#: How text is cut into pre-tokens, as the vocabulary's ranks expect.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A byte's character in the model: none of these is white space or has a special meaning.
_FIRST_CHARACTER = 0x4E00
_SPREAD = [chr(_FIRST_CHARACTER + b) for b in range(256)]
#: Encoded pre-tokens that a worker remembers.
_REMEMBERED = 100_000


def parse_ranks(lines: bytes) -> list[bytes]:
    """Tokens in the order of their ranks, from lines of a base64 token and its rank."""
    ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines.splitlines()))
    if [r for r, _ in ranked] != list(range(len(ranked))):
        raise ValueError("ranks must count up from 0 without gaps")
    return [token for _, token in ranked]


def _field(number: int, value: int | float | bool | bytes) -> bytes:
    """One protocol-buffer field: a varint, a 32-bit float, or bytes with their length."""
    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 127:
            out.append(n & 127 | 128)
            n >>= 7
        return bytes(out + bytes([n]))

    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, bytes):
        return varint(number << 3 | 2) + varint(len(value)) + value
    return varint(number << 3) + varint(int(value))


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised BPE model whose piece ids are the tokens' ranks; the id after them is unknown."""
    pieces = [_field(1, "".join(_SPREAD[b] for b in token).encode()) + _field(2, float(-rank))
              for rank, token in enumerate(tokens)]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    trainer = _field(3, 2) + _field(4, len(pieces)) + _field(40, len(tokens)) + b"".join(
        # No sentence marks or padding: varint -1 takes ten bytes.
        _field(n, 2**64 - 1) for n in (41, 42, 43))
    normalizer = _field(1, b"identity") + _field(3, False) + _field(4, False) + _field(5, False)
    return b"".join(_field(1, p) for p in pieces) + _field(2, trainer) + _field(3, normalizer)


class Codec:
    """Encodes texts; ids are little-endian unsigned 32-bit integers."""

    def __init__(self, tokens: list[bytes], pattern: str = PATTERN):
        self.pieces = regex.compile(pattern)
        self.model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(tokens))
        self.whole = {token: struct.pack("<I", rank) for rank, token in enumerate(tokens)}
        self.seen: dict[str, bytes] = {}

    def _learn(self, pieces: set[str]) -> dict[str, bytes]:
        """The ids of new pieces; short ones are remembered while there is room."""
        raw = {piece: piece.encode() for piece in pieces}
        found = {piece: self.whole[r] for piece, r in raw.items() if r in self.whole}
        rest = [piece for piece in pieces if piece not in found]
        spread = ["".join(map(_SPREAD.__getitem__, raw[piece])) for piece in rest]
        for piece, ids in zip(rest, self.model.encode(spread, num_threads=1) if rest else ()):
            found[piece] = struct.pack(f"<{len(ids)}I", *ids)
        if len(self.seen) + len(found) > _REMEMBERED:
            self.seen.clear()
        self.seen.update((piece, ids) for piece, ids in found.items() if len(piece) < 50)
        return found

    def encode(self, text: str) -> bytes:
        pieces = self.pieces.findall(text)
        distinct = set(pieces)
        known = {piece: self.seen[piece] for piece in distinct if piece in self.seen}
        if len(known) < len(distinct):
            known |= self._learn(distinct.difference(known))
        return b"".join(map(known.__getitem__, pieces))



def decoded(ids: bytes, tokens: np.ndarray) -> bytes:
    """The bytes that packed ids stand for, with ``tokens`` in the order of their ids."""
    return b"".join(tokens[np.frombuffer(ids, "<u4")])


def with_tokens(docs: DataFrame, vocabulary: str, *, text: str = "text", column: str = "tokens") -> DataFrame:
    """``docs`` with ``column``: the ids of the text as packed unsigned 32-bit integers.

    ``vocabulary`` is the path of a rank file that Spark can read. Null and empty texts have no
    ids. A column already named ``column`` is replaced.
    """
    shared = _shared_tokens(docs, vocabulary)

    @F.arrow_udf("binary")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(shared.value)
        for batch in texts:
            yield pa.array((codec.encode(t.as_py() or "") for t in batch), pa.binary())
        del codec
        give_back_memory()

    return docs.withColumn(column, encode(F.col(text)))


def with_decoded(docs: DataFrame, vocabulary: str, *, tokens: str = "tokens", column: str = "decoded") -> DataFrame:
    """``docs`` with ``column``: the bytes that the packed ids in ``tokens`` stand for; null ids give no bytes."""
    shared = _shared_tokens(docs, vocabulary)

    @F.arrow_udf("binary")
    def decode(ids: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = np.array(shared.value, dtype=object)
        for batch in ids:
            yield pa.array((decoded(i.as_py() or b"", tokens) for i in batch), pa.binary())

    return docs.withColumn(column, decode(F.col(tokens)))


def _shared_tokens(docs: DataFrame, vocabulary: str) -> Broadcast:
    """The tokens of a rank file, sent to every worker."""
    spark = docs.sparkSession
    return spark.sparkContext.broadcast(
        parse_ranks(spark.read.format("binaryFile").load(vocabulary).select("content").first()[0]))
