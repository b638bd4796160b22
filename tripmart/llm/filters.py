"""Counting quotient filters: compact, mergeable counts of short sequences of word ids, without loss.

A sequence is packed into one number, which an invertible permutation spreads evenly. Its first
bits, the quotient, name the shard and the slot; the others, the remainder, are stored in
full, so that every sequence can be read back. A filter is written in order: how many
remainders each slot has, the remainders in as few bytes as they need, and the counts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from tripmart.llm.hashing import mix

_ROUNDS = 4
#: A count of a byte's largest value stands in a list of its own.
_MANY = 255


@dataclass(frozen=True)
class Packing:
    """How sequences of up to three ids from 1 to ``largest`` become numbers in ``shards`` shards.

    Numbers have an even number of bits, twice ``half``. The shard takes ``shard_bits`` of them
    and more if the rest would not fit 64.
    """

    largest: int
    shards: int

    @property
    def id_bits(self) -> int:
        return max(2, self.largest.bit_length())

    @property
    def half(self) -> int:
        return -(-3 * self.id_bits // 2)

    @property
    def shard_bits(self) -> int:
        return min(self.half, max(math.ceil(math.log2(max(1, self.shards))), 2 * self.half - 64))

    @property
    def rest_bits(self) -> int:
        return 2 * self.half - self.shard_bits

    def _mixed(self, x: np.ndarray, turn: int) -> np.ndarray:
        return mix(x + np.uint64(turn + 1 << 48)) & np.uint64((1 << self.half) - 1)

    def permuted(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The shard and the remaining bits of every row of three ids; 0 fills up shorter sequences."""
        first, second, third = (ids[:, k].astype(np.uint64) for k in range(3))
        b, h = self.id_bits, self.half
        low = second << np.uint64(b) | third
        right = low & np.uint64((1 << h) - 1)
        left = first << np.uint64(2 * b - h) | low >> np.uint64(h)
        for turn in range(_ROUNDS):
            left, right = right, left ^ self._mixed(right, turn)
        inner = np.uint64(h - self.shard_bits)
        return left >> inner, (left & np.uint64((1 << int(inner)) - 1)) << np.uint64(h) | right

    def restored(self, shard: int, rest: np.ndarray) -> np.ndarray:
        """The rows of ids that :meth:`permuted` was given."""
        b, h = self.id_bits, self.half
        left = np.uint64(shard << (h - self.shard_bits)) | rest >> np.uint64(h)
        right = rest & np.uint64((1 << h) - 1)
        for turn in reversed(range(_ROUNDS)):
            left, right = right ^ self._mixed(left, turn), left
        mask = np.uint64((1 << b) - 1)
        low = (left & np.uint64((1 << (2 * b - h)) - 1)) << np.uint64(h) | right
        return np.column_stack([left >> np.uint64(2 * b - h), low >> np.uint64(b), low & mask]).astype(np.int64)

    def _slot_bits(self, n: int) -> int:
        """About one slot for every entry."""
        return max(0, min(self.rest_bits, n.bit_length() - 1))

    def packed(self, rest: np.ndarray, counts: np.ndarray) -> bytes:
        """A filter of distinct numbers in order with their counts."""
        slot = self._slot_bits(len(rest))
        left = self.rest_bits - slot
        runs = np.bincount((rest >> np.uint64(left)).astype(np.int64) if slot else np.zeros(len(rest), int), minlength=1 << slot)
        width = 1 if runs.max(initial=0) < 256 else 8
        size = -(-left // 8)
        kept = (rest & np.uint64((1 << left) - 1)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size]
        return b"".join([
            np.array([len(rest), width], "<u8").tobytes(), runs.astype(f"<u{width}").tobytes(), kept.tobytes(),
            np.minimum(counts, _MANY).astype(np.uint8).tobytes(), counts[counts >= _MANY].astype("<i8").tobytes()])

    def unpacked(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The numbers and counts of a filter."""
        n, width = map(int, np.frombuffer(data, "<u8", 2))
        slot, at = self._slot_bits(n), 16
        left = self.rest_bits - slot
        runs = np.frombuffer(data, f"<u{width}", 1 << slot, at).astype(np.int64)
        at += width << slot
        size = -(-left // 8)
        kept = np.zeros((n, 8), np.uint8)
        kept[:, :size] = np.frombuffer(data, np.uint8, n * size, at).reshape(n, size)
        at += n * size
        counts = np.frombuffer(data, np.uint8, n, at).astype(np.int64)
        counts[counts == _MANY] = np.frombuffer(data, "<i8", -1, at + n)
        slots = np.repeat(np.arange(1 << slot, dtype=np.uint64), runs)
        return slots << np.uint64(left) | kept.view("<u8").ravel(), counts

    def merged(self, filters: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All numbers of several filters of one shard in order, with their counts added up."""
        parts = [self.unpacked(f) for f in filters]
        return summed(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]))


def summed(numbers: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct numbers in order, with the sum of the counts given for each."""
    order = np.argsort(numbers, kind="stable")
    numbers = numbers[order]
    first = np.flatnonzero(np.concatenate([[True], numbers[1:] != numbers[:-1]])) if len(numbers) else np.empty(0, np.int64)
    return numbers[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]
