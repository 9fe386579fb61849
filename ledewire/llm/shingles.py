"""Word shingle sets, each sorted by ascending document frequency.

A shingle is stored as a 64-bit hash, called a token. Frequencies are counted over all distinct
texts. Texts are hash-partitioned into blocks. Each block shuffles its packed, pre-aggregated token
counts to the partitions that own those tokens, and gets totals back only for tokens that occur in
more than one text. The other tokens cannot match anything, so a set stores only how many it has.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledewire.llm.arrays import mix_hashes, lengths_to_offsets, remaining_in_row, unpack
from ledewire.llm.blocks import count_blocks
from ledewire.llm.texts import (
    compute_digests,
    hash_words,
    slice_by_bytes,
    split_words,
    sanitized_text,
)

_BLOCK_COUNTS_SCHEMA = "block long, owner long, counters binary, counts binary"
_SETS_SCHEMA = "digest binary, set_id long, size long, rarest long, tokens array<long>"


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's sorted, distinct tokens. Words are compared after ASCII lowercasing.

    A text with fewer than ``width`` words has one shingle, and a text with no words has none.
    """
    for chunk in slice_by_bytes(texts):
        words = split_words(pc.ascii_lower(chunk))
        hashes = hash_words(words.vocabulary)[words.codes]
        remaining = remaining_in_row(words.offsets)
        shingle_hashes = mix_hashes(hashes)
        for shift in range(1, width):
            shingle_hashes = mix_hashes(
                shingle_hashes + np.roll(hashes, -shift) * (remaining > shift)
            )
        tokens = shingle_hashes.view(np.int64)
        for start, end in pairwise(words.offsets.tolist()):
            sorted_tokens = np.sort(
                tokens[start : min(end, max(start + 1, end - width + 1))]
            )
            yield np.delete(
                sorted_tokens, np.flatnonzero(sorted_tokens[1:] == sorted_tokens[:-1])
            )


def build_ordered_sets(
    docs: DataFrame, width: int, min_overlap: Callable[[int], int], block_bytes: int
) -> DataFrame:
    """Return one row per distinct text with its ``digest``, ``set_id`` and shingle set ``size``.

    ``tokens`` lists the tokens that may also occur in other texts, rarest first, and is left empty
    if there are fewer than ``min_overlap(size)``. ``rarest`` is the document frequency of the set's
    rarest token.
    """
    n_blocks = count_blocks(docs, block_bytes)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"text": pc.unique(batch["text"])}) for batch in batches
        )

    def count_tokens(key: tuple, block: pa.Table) -> pa.Table:
        sets = shingle_sets(block["text"].combine_chunks(), width)
        return _pack_block_counts(
            key[0].as_py(), _counter_keys(np.concatenate(list(sets)), n_blocks)
        )

    def build_block_sets(
        key: tuple, block: pa.Table, block_totals: pa.Table
    ) -> pa.Table:
        texts = block["text"].combine_chunks().sort()
        sets = list(shingle_sets(texts, width))
        sizes = [len(tokens) for tokens in sets]
        counts = _look_up_totals(
            _counter_keys(np.concatenate(sets), n_blocks), block_totals
        )
        counts = np.split(counts, lengths_to_offsets(sizes)[1:-1])
        shared_tokens = (
            _shared_tokens(*pair, min_overlap) for pair in zip(sets, counts)
        )
        return pa.table(
            {
                "digest": compute_digests(texts),
                "set_id": (key[0].as_py() << 32) + np.arange(len(texts)),
                "size": sizes,
                "rarest": [int(freqs.min()) if len(freqs) else 0 for freqs in counts],
                "tokens": pa.array(shared_tokens, pa.list_(pa.int64())),
            }
        )

    # Deduplicate before and after the shuffle, so each text is shuffled at most once per batch.
    blocks = (
        docs.select(sanitized_text())
        .mapInArrow(deduplicate_batches, "text string")
        .withColumn("block", F.pmod(F.xxhash64("text"), F.lit(n_blocks)))
        .repartition("block")
        .distinct()
        .groupBy("block")
    )
    totals = (
        blocks.applyInArrow(count_tokens, _BLOCK_COUNTS_SCHEMA)
        .groupBy("owner")
        .applyInArrow(_aggregate_block_counts, _BLOCK_COUNTS_SCHEMA)
    )
    return blocks.cogroup(totals.groupBy("block")).applyInArrow(
        build_block_sets, _SETS_SCHEMA
    )


def _counter_keys(tokens: np.ndarray, n_owners: int) -> np.ndarray:
    """Build each token's counter key from its owner partition and its low 32 bits.

    The number of owners scales with the corpus, so about one token in 4,000 has a key collision at
    any corpus size. A collision overestimates the token's frequency, which can cause an extra
    comparison but never a missed match.
    """
    return (tokens >> 32) % n_owners << 32 | tokens & 0xFFFFFFFF


def _pack_block_counts(block_id: int, keys: np.ndarray) -> pa.Table:
    """Pack a block's counts into one row per owner partition."""
    keys, counts = np.unique(keys, return_counts=True)
    owners, starts = np.unique(keys >> 32, return_index=True)
    return _build_counts_table(
        np.full(len(owners), block_id), owners, keys, counts, [*starts, len(keys)]
    )


def _aggregate_block_counts(tallies: pa.Table) -> pa.Table:
    """Sum one owner's counts by key and return, per block, the totals above 1 for its keys."""
    keys, offsets = unpack(tallies["counters"].combine_chunks(), "<u4")
    counts, _ = unpack(tallies["counts"].combine_chunks(), "<u4")
    codes, _ = pd.factorize(keys, size_hint=len(keys))
    totals = np.bincount(codes, counts).clip(max=2**32 - 1)[codes]
    is_shared = totals > 1
    shared_offsets = lengths_to_offsets(is_shared)[offsets]
    return _build_counts_table(
        tallies["block"],
        tallies["owner"],
        keys[is_shared],
        totals[is_shared],
        shared_offsets,
    )


def _build_counts_table(
    block_ids, owners, keys: np.ndarray, counts: np.ndarray, offsets
) -> pa.Table:
    def pack(values: np.ndarray) -> pa.Array:
        as_uint32 = values.astype("<u4")
        return pa.array(
            (as_uint32[start:end].tobytes() for start, end in pairwise(offsets)),
            pa.binary(),
        )

    columns = [block_ids, owners, pack(keys), pack(counts)]
    return pa.table(columns, ["block", "owner", "counters", "counts"])


def _look_up_totals(keys: np.ndarray, block_totals: pa.Table) -> np.ndarray:
    """Return the total for each counter key, defaulting to 1 for keys not in ``block_totals``."""
    low_bits, offsets = unpack(block_totals["counters"].combine_chunks(), "<u4")
    totals, _ = unpack(block_totals["counts"].combine_chunks(), "<u4")
    index = pd.Index(
        np.repeat(block_totals["owner"].to_numpy(), np.diff(offsets)) << 32 | low_bits
    )
    return np.append(totals, 1)[index.get_indexer(keys)]


def _shared_tokens(
    tokens: np.ndarray, counts: np.ndarray, min_overlap: Callable[[int], int]
) -> np.ndarray:
    is_shared = counts > 1
    if np.count_nonzero(is_shared) < min_overlap(len(tokens)):
        return tokens[:0]
    return tokens[is_shared][np.argsort(counts[is_shared], kind="stable")]
