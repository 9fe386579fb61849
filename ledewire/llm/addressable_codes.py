"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Ids are replaced by their frequency rank, and each rank is split into bytes. Level 0 holds the
lowest byte of every rank, level 1 the next byte of those that need one, and so on. Each level has a
bitmap of continuation bits. A value's position in the next level is the number of set bits before
it, which a two-tier rank directory provides in constant time. This allows random access to any
token in a few steps, without decoding its neighbours.
"""

from collections.abc import Sequence
from itertools import batched
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from ledewire.llm.arrays import lengths_to_offsets

CHUNK_BITS = 8
WORDS_PER_SPAN = 4
_LEVEL_TYPES = ("u1", "<u8", "<u4", "u1")


class Level(NamedTuple):
    """Chunks, their continuation bitmap, and prefix popcounts per span and per word within it."""

    chunks: np.ndarray
    bitmap: np.ndarray
    before_span: np.ndarray
    before_word: np.ndarray

    @classmethod
    def build(cls, chunks: np.ndarray, has_next: np.ndarray) -> Self:
        """Build the bitmap and rank directory. The last level has no continuations or bitmap."""
        packed_bits = np.packbits(
            has_next if has_next.any() else has_next[:0], bitorder="little"
        )
        bitmap = np.pad(
            packed_bits, (0, -len(packed_bits) % (8 * WORDS_PER_SPAN))
        ).view("<u8")
        prefix_sums = lengths_to_offsets(np.bitwise_count(bitmap))[:-1].reshape(
            -1, WORDS_PER_SPAN
        )
        relative_sums = (prefix_sums - prefix_sums[:, :1]).astype("u1").ravel()
        return cls(chunks, bitmap, prefix_sums[:, 0].astype("<u4"), relative_sums)

    def follow(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the ``positions`` that continue, and their next-level positions."""
        word_idx = positions >> 6
        bit_mask = np.uint64(1) << (positions & 63).astype(np.uint64)
        words = self.bitmap[word_idx]
        has_next = (words & bit_mask) > 0
        rank = (
            self.before_span[word_idx // WORDS_PER_SPAN].astype(np.int64)
            + self.before_word[word_idx]
        )
        return has_next, (rank + np.bitwise_count(words & (bit_mask - 1)))[has_next]


class AddressableCodes(NamedTuple):
    """An encoded sequence of ids. ``symbols`` lists the distinct ids, most frequent first."""

    symbols: np.ndarray
    levels: list[Level]

    @classmethod
    def encode(cls, ids: np.ndarray) -> Self:
        """Encode fewer than 2**32 unsigned 32-bit ids."""
        encoded = pa.array(ids).dictionary_encode()
        codes = encoded.indices.to_numpy()
        by_frequency = np.argsort(-np.bincount(codes), kind="stable")
        ranks = np.argsort(by_frequency).astype(np.uint32)[codes]
        levels = []
        while len(ranks) or not levels:
            high_bits = ranks >> CHUNK_BITS
            has_next = high_bits > 0
            levels.append(Level.build(ranks.astype("u1"), has_next))
            ranks = high_bits[has_next]
        return cls(encoded.dictionary.to_numpy()[by_frequency].astype("<u4"), levels)

    @classmethod
    def from_sections(cls, sections: Sequence[pa.Buffer]) -> Self:
        """Build a zero-copy view over the serialized output of :meth:`sections`."""
        levels = batched(sections[1:], len(_LEVEL_TYPES))
        return cls(
            np.frombuffer(sections[0], "<u4"),
            [Level(*map(np.frombuffer, level, _LEVEL_TYPES)) for level in levels],
        )

    def sections(self) -> list[np.ndarray]:
        """Return the arrays to serialize."""
        return [self.symbols, *(array for level in self.levels for array in level)]

    def take(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at ``positions``, reading only their chunks and continuation bits."""
        ranks = self.levels[0].chunks[positions].astype(np.uint32)
        active_idx = np.arange(len(positions))
        for depth, (level, next_level) in enumerate(
            zip(self.levels, self.levels[1:]), 1
        ):
            has_next, positions = level.follow(positions)
            active_idx = active_idx[has_next]
            ranks[active_idx] |= (
                next_level.chunks[positions].astype(np.uint32) << CHUNK_BITS * depth
            )
        return self.symbols[ranks]

    def decode(self) -> np.ndarray:
        """Decode all ids. Continuations are stored in order, so no rank directory is needed."""
        ranks = self.levels[-1].chunks.astype(np.uint32)
        for level in reversed(self.levels[:-1]):
            has_next = np.unpackbits(level.bitmap.view("u1"), bitorder="little").view(
                bool
            )
            high_bits = ranks << CHUNK_BITS
            ranks = level.chunks.astype(np.uint32)
            ranks[np.flatnonzero(has_next)] |= high_bits
        return self.symbols[ranks]
