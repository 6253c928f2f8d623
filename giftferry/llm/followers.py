"""A Bloom filter recording which class members have followed a context. A single probe tests all members.

Each key identifies a (context, class) pair and hashes to one 32-bit cell. Each half of the cell has one bit per member,
rotated by a key-dependent amount, so keys that collide on a cell rarely cause a false positive in both halves.
"""

from __future__ import annotations

import numpy as np

from giftferry.llm.word_classes import WIDTH, WIDTH_BITS

# Odd multiplier for Fibonacci hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HALF_MASK = (1 << WIDTH) - 1
# Multiplying a half-cell by this concatenates it with itself, so a shift acts as a bit rotation.
_DUPLICATE_BITS_MULTIPLIER = (1 << WIDTH) + 1
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float32)


class FilterProbe:
    """A batch lookup of ``keys`` in the filter, exposing a ``members`` bitmask per key.

    The number of ``cells`` must be a power of two.
    """

    def __init__(self, cells: np.ndarray, keys: np.ndarray):
        hash_bits = len(cells).bit_length() - 1 + 2 * WIDTH_BITS
        hashes = (
            keys.view(np.uint64) * HASH_MULTIPLIER >> np.uint64(64 - hash_bits)
        ).view(np.int64)
        self._cells = cells
        self._places = hashes >> 2 * WIDTH_BITS
        shifts = hashes.astype(np.uint32)
        self._low_turn = shifts & (WIDTH - 1)
        self._high_turn = shifts >> WIDTH_BITS & (WIDTH - 1)
        self._found = values = cells.take(self._places)
        bitmask = (
            (values & _HALF_MASK) * _DUPLICATE_BITS_MULTIPLIER >> self._low_turn
        ) & ((values >> WIDTH) * _DUPLICATE_BITS_MULTIPLIER >> self._high_turn)
        self.members = bitmask.astype("<u2")

    def indicators(self) -> np.ndarray:
        """Unpack the ``members`` bitmasks into 0/1 indicators along a new last axis."""
        return _BYTE_TO_BITS.take(self.members.view(np.uint8), axis=0).reshape(
            *self.members.shape, WIDTH
        )

    def counts(self) -> np.ndarray:
        """Return the number of members per key, using a bit-parallel popcount."""
        pairs = self.members - (self.members >> 1 & 0x5555)
        nibbles = (pairs & 0x3333) + (pairs >> 2 & 0x3333)
        return (nibbles + (nibbles >> 4) & 0x0F0F) * 0x0101 >> 8

    def has(self, members: np.ndarray) -> np.ndarray:
        """Return 1 for each key that contains the corresponding member, and 0 otherwise."""
        return (self.members >> members.astype(np.uint16) & 1).astype(np.float32)

    def add(self, members: np.ndarray) -> None:
        """Insert one member per key into the filter."""
        low, high = (
            (members.astype(np.uint32) + shift) & (WIDTH - 1)
            for shift in (self._low_turn, self._high_turn)
        )
        indices = self._places
        bits = 1 << low | 1 << WIDTH << high
        current = self._found
        # When several writes target the same cell only one takes effect, so retry the others.
        while len(missing := np.flatnonzero(current & bits != bits)):
            indices = indices.take(missing)
            bits = bits.take(missing)
            self._cells[indices] = current.take(missing) | bits
            current = self._cells.take(indices)
