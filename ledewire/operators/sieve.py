"""A fixed-size Bloom filter for finding candidate name matches in text.

It stores a hash of every name and of its prefixes of length 1, 2, 4 and so on. The search is
vectorised over all start offsets and prunes an offset at its first prefix not in the filter.
There are no false negatives; a saturated filter only produces more false positives.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2^64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BITS_PER_KEY = 4


class Sieve(NamedTuple):
    """A blocked Bloom filter stored as 64-bit words. All bits of a key are in the same word."""

    words: np.ndarray

    @classmethod
    def of(cls, names: DataFrame, size_bytes: int) -> "Sieve":
        """Build a filter of ``size_bytes`` bytes from any number of ``name`` values."""
        words = np.zeros(max(size_bytes // 8, 1), np.int64)
        word_count = len(words)

        def compute_bitmasks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for keys in _keys(batch["name"].to_pylist()):
                    yield pa.record_batch(
                        list(_bloom_positions(keys, word_count)), ["word", "bits"]
                    )

        bitmasks = names.select("name").mapInArrow(
            compute_bitmasks, "word bigint, bits bigint"
        )
        merged_masks = (
            bitmasks.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
        )
        words[merged_masks["word"].to_numpy()] = merged_masks["bits"].to_numpy()
        return cls(words)

    def stretches(self, texts: Sequence[str]) -> list[list[str]]:
        """Return the candidate substrings of each text that might match a name.

        Among candidates with the same start offset and lengths between the same two powers of two,
        only the longest is returned. The others are its prefixes.
        """
        joined = "".join(texts)
        lengths = np.array([len(text) for text in texts], int)
        text_ids = np.arange(len(texts)).repeat(lengths)
        candidates = [set() for _ in texts]
        for starts, ends in self._search(
            _code_points(joined), lengths.cumsum()[text_ids]
        ):
            for text_id, start, end in zip(
                text_ids[starts].tolist(), starts.tolist(), ends.tolist()
            ):
                candidates[text_id].add(joined[start:end])
        return [sorted(substrings) for substrings in candidates]

    def _search(
        self, code_points: np.ndarray, text_ends: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        starts = np.arange(len(code_points))
        hashes = np.zeros(len(code_points), np.uint64)
        prefix_len = 1
        while len(starts):
            hashes = _extend_hashes(
                hashes, code_points.take(starts + prefix_len - 1, mode="clip")
            )
            is_candidate = (starts + prefix_len <= text_ends[starts]) & self._holds(
                hashes
            )
            starts = starts[is_candidate]
            hashes = hashes[is_candidate]

            remaining_chars = text_ends[starts] - starts
            longest = np.where(self._holds(_full_name_hashes(hashes)), prefix_len, 0)
            for length in range(
                prefix_len + 1, min(2 * prefix_len, remaining_chars.max(initial=0) + 1)
            ):
                hashes = _extend_hashes(
                    hashes, code_points.take(starts + length - 1, mode="clip")
                )
                longest[
                    (length <= remaining_chars) & self._holds(_full_name_hashes(hashes))
                ] = length
            yield starts[longest > 0], (starts + longest)[longest > 0]
            prefix_len *= 2

    def _holds(self, keys: np.ndarray) -> np.ndarray:
        word_indices, bitmasks = _bloom_positions(keys, len(self.words))
        return self.words[word_indices] & bitmasks == bitmasks


def _keys(names: Sequence[str]) -> Iterator[np.ndarray]:
    """Yield the hashes of the full names and of their prefixes of length 1, 2, 4 and so on."""
    code_points = _code_points("".join(names))
    lengths = np.array([len(name) for name in names], int)
    starts = lengths.cumsum() - lengths
    hashes = np.zeros(len(names), np.uint64)
    for length in range(1, lengths.max(initial=0) + 1):
        is_active = lengths >= length
        starts = starts[is_active]
        lengths = lengths[is_active]
        hashes = _extend_hashes(hashes[is_active], code_points[starts + length - 1])
        yield _full_name_hashes(hashes[lengths == length])
        if length.bit_count() == 1:
            yield hashes


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _extend_hashes(hashes: np.ndarray, code_points: np.ndarray) -> np.ndarray:
    mixed = (hashes + code_points + 1) * _HASH_MULTIPLIER
    return mixed ^ (mixed >> 32)


def _full_name_hashes(hashes: np.ndarray) -> np.ndarray:
    """Invert the hashes to distinguish a full name from a prefix with the same text."""
    return ~hashes


def _bloom_positions(
    keys: np.ndarray, word_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index (from its high 32 bits) and bitmask (from its low 32 bits)."""
    signed_keys = keys.view(np.int64)
    bitmasks = np.zeros(len(keys), np.int64)
    for i in range(_BITS_PER_KEY):
        bitmasks |= 1 << ((signed_keys >> 6 * i) & 63)
    return (((keys >> 32) * word_count) >> 32).view(np.int64), bitmasks
