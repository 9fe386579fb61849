"""Task-level text utilities: size-bounded slicing and dictionary-encoded word splitting."""

import hashlib
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledewire.llm.arrays import lengths_to_offsets

# Each byte of text expands to several 8-byte values, which should fit in the CPU caches.
SLICE_BYTES = 2**20
DIGEST_BYTES = 16


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of a text batch. Text ``i`` is ``codes[offsets[i]:offsets[i + 1]]``.

    Computations that depend only on the word itself run once per ``vocabulary`` entry.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def text_digest() -> Column:
    """Return the first 128 bits of the text's SHA-256 hash, for use as a grouping key."""
    return F.substring(F.unhex(F.sha2(sanitized_text(), 256)), 1, DIGEST_BYTES)


def compute_digests(texts: pa.Array) -> list[bytes]:
    """Compute the same digest as :func:`text_digest` for each text in an Arrow array."""
    return [hashlib.sha256(text.as_buffer()).digest()[:DIGEST_BYTES] for text in texts]


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``max_bytes``, not counting each slice's first text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    boundaries = np.flatnonzero(np.diff(end_offsets // max_bytes)) + 1
    for start, end in pairwise([0, *boundaries.tolist(), len(texts)]):
        yield texts[start:end]
    # Workers are reused across tasks, and NumPy cannot use memory held by Arrow's pool.
    pa.default_memory_pool().release_unused()


def map_texts(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply ``func`` to the ``text`` column in slices. It must return one value per text."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in slice_by_bytes(texts)])

    return F.arrow_udf(apply, return_type)(sanitized_text())


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace (space and U+0009 to U+000D)."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    # Leading or trailing whitespace produces empty strings.
    non_empty = pc.binary_length(words).to_numpy() > 0
    if not non_empty.all():
        words = words.filter(non_empty)
        offsets = lengths_to_offsets(non_empty)[offsets]
    encoded = words.dictionary_encode()
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    word_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
