"""Bin packing of documents into training sequences: large-item matching, then best-fit decreasing.

A sequence holds at most two pieces longer than a third of its capacity, so those are paired by
greedy matching. Shorter pieces are then placed, longest first, into the smallest gap that fits.

Pieces of equal length are interchangeable, so the plan is built from a histogram of lengths. It
consists of runs of identically filled sequences, and its size depends only on the capacity. Spark
assigns each piece a row number, from which its placement is computed. The result is the same as
packing the whole corpus sequentially on one machine.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledewire.llm.arrays import lengths_to_offsets, row_indices, unpack
from ledewire.llm.texts import slice_by_bytes, sanitized_text
from ledewire.llm.tokenizing import ENCODED_SLICE_BYTES, ID_BYTES, ID_TYPE, Encoder
from ledewire.operators.running import SUM, RunningTotal, with_running
from ledewire.workspace import prepare_lookup, materialize_as_table

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


class PackingRun(NamedTuple):
    """A run of ``sequences`` consecutive sequences, starting at sequence id ``first``.

    Every sequence in the run gets ``each`` pieces of ``length`` tokens, starting at ``offset``.
    """

    length: int
    first: int
    sequences: int
    each: int
    offset: int


def split_into_pieces(docs: DataFrame, encode: Encoder, capacity: int) -> DataFrame:
    """Tokenize the texts and return their pieces as ``(doc_id, piece, start, length, ids)``.

    Only documents longer than ``capacity`` tokens are split, into full pieces and a remainder. A
    null or empty text yields one piece containing the end token. Duplicate rows are preserved.
    """

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["doc_id"]
            for texts in slice_by_bytes(batch["text"], ENCODED_SLICE_BYTES):
                yield _build_piece_batch(
                    doc_ids, *unpack(encode(texts), ID_TYPE), capacity
                )
                doc_ids = doc_ids[len(texts) :]

    return docs.select(F.col("doc_id").cast("long"), sanitized_text()).mapInArrow(
        encode_and_split, PIECE_SCHEMA
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add contiguous, 0-based ``sequence_id`` and ``offset`` to ``(doc_id, piece, length, ...)``.

    Pieces of equal length are ordered by ``doc_id`` (nulls first), then ``piece``. Duplicate rows
    are placed separately. Raises ``ValueError`` if a length is null or outside 1 to ``capacity``.
    """
    pieces = pieces.drop("sequence_id", "offset")
    # Materializing makes the row keys stable, so pieces can be sorted without their token ids.
    keyed_pieces = materialize_as_table(
        pieces.select(
            F.struct("*").alias("row"), F.monotonically_increasing_id().alias("key")
        )
    )
    piece_lengths = keyed_pieces.select("key", "row.length", "row.doc_id", "row.piece")
    counts = dict(piece_lengths.groupBy("length").count().head(capacity + 1))
    sort_cols = [F.desc("length"), "doc_id", "piece", "key"]
    placement = _piece_placement(
        plan_runs(counts, capacity), F.coalesce("number", F.lit(0))
    )
    numbered = with_running(
        piece_lengths, sort_cols, number=RunningTotal(SUM, F.lit(1))
    )
    placements = prepare_lookup(numbered.select("key", placement.alias("place")))
    return keyed_pieces.join(placements, "key").select("row.*", "place.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return ``(sequence_id, doc_ids, lengths, ids)`` per sequence, with pieces in offset order."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
        )
    )


def plan_runs(counts: Mapping[int, int], capacity: int) -> list[PackingRun]:
    """Return the packing runs for ``counts[length]`` pieces of each length, longest first."""
    if not all(length and 0 < length <= capacity for length in counts):
        raise ValueError(f"Every piece must hold from 1 to {capacity} tokens.")
    large_counts = {
        length: count for length, count in counts.items() if 3 * length > capacity
    }
    runs, gaps, next_id = [], [], 0
    for longer, shorter, n_sequences in _pair_lengths(large_counts, capacity):
        runs.append(PackingRun(longer, next_id, n_sequences, 1, 0))
        if shorter:
            runs.append(PackingRun(shorter, next_id, n_sequences, 1, longer))
        insort(gaps, (capacity - longer - shorter, next_id, n_sequences))
        next_id += n_sequences

    # Treat unused sequences as the largest gap; one per piece is always enough.
    gaps.append((capacity, next_id, sum(counts.values())))
    for length in sorted(counts.keys() - large_counts.keys(), reverse=True):
        remaining = counts[length]
        while remaining:
            gap, first_id, n_available = gaps.pop(bisect_left(gaps, (length,)))
            per_sequence = min(gap // length, remaining)
            n_sequences = min(remaining // per_sequence, n_available)
            runs.append(
                PackingRun(length, first_id, n_sequences, per_sequence, capacity - gap)
            )
            remaining -= n_sequences * per_sequence
            insort(gaps, (gap - per_sequence * length, first_id, n_sequences))
            if n_sequences < n_available:
                insort(gaps, (gap, first_id + n_sequences, n_available - n_sequences))
    return sorted(runs, key=lambda run: -run.length)


def _pair_lengths(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, int, int]]:
    """Greedily pair the longest remaining piece with the longest one that still fits.

    Yields ``(longer, shorter, n_pairs)``, where ``shorter`` is 0 if no second piece fits.
    """
    remaining, lengths = dict(counts), sorted(counts)
    while lengths:
        longer = lengths[-1]
        n_fitting = bisect_left(
            lengths, capacity - longer + 1, hi=len(lengths) - (remaining[longer] == 1)
        )
        shorter = lengths[n_fitting - 1] if n_fitting else 0
        n_pairs = min(remaining[longer], remaining[shorter or longer]) // (
            2 if shorter == longer else 1
        )
        yield longer, shorter, n_pairs
        for length in filter(None, (longer, shorter)):
            remaining[length] -= n_pairs
            if not remaining[length]:
                lengths.pop(bisect_left(lengths, length))


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_offsets = lengths_to_offsets(-(-np.diff(offsets) // capacity))
    doc_idx = row_indices(piece_offsets)
    piece_idx = np.arange(len(doc_idx)) - piece_offsets[doc_idx]
    boundaries = np.append(offsets[doc_idx] + piece_idx * capacity, offsets[-1])
    buffers = [
        None,
        pa.py_buffer((ID_BYTES * boundaries).astype(np.int32)),
        pa.py_buffer(token_ids),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * capacity,
            "length": np.diff(boundaries),
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_idx), buffers),
        }
    )


def _piece_placement(runs: list[PackingRun], row_number: Column) -> Column:
    """Map a piece's 0-based ``row_number``, in run order, to its sequence id and offset."""
    lengths, first_ids, n_sequences, per_sequence, offsets = (
        np.array(runs, np.int64).reshape(-1, 5).T
    )
    run_starts = lengths_to_offsets(n_sequences * per_sequence)

    def locate_pieces(row_numbers: pa.Array) -> pa.Array:
        run_idx = np.searchsorted(run_starts, row_numbers.to_numpy(), side="right") - 1
        sequence_idx, piece_idx = np.divmod(
            row_numbers.to_numpy() - run_starts[run_idx], per_sequence[run_idx]
        )
        placements = [
            first_ids[run_idx] + sequence_idx,
            offsets[run_idx] + piece_idx * lengths[run_idx],
        ]
        return pa.StructArray.from_arrays(placements, ["sequence_id", "offset"])

    return F.arrow_udf(locate_pieces, "sequence_id long, offset long")(row_number)
