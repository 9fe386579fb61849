"""Chunked byte-level BPE that produces the same ids as running ``tiktoken`` on the whole text.

Pre-tokenization is the expensive, sequential part of encoding, so long texts are split into
overlapping chunks that are pre-tokenized in parallel. A chunk that starts inside a pre-token may be
misaligned at first, but two scans that share a boundary agree from that point on. Chunks are merged
at shared boundaries. If an overlap has none, the text is scanned sequentially until one is found.
BPE merges then convert the pre-tokens to ids, with results cached per distinct pre-token.
"""

import base64
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledewire.llm.arrays import join_rows, unpack
from ledewire.llm.blocks import BLOCK_BYTES, into_bundles, unbundle
from ledewire.llm.texts import SLICE_BYTES, slice_by_bytes, text_digest, sanitized_text
from ledewire.llm.tokenizing import ID_BYTES, ID_TYPE, pack_ids

# GPT-2 pre-tokenization: contractions, then runs of letters, digits, other symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Truncation can change a chunk's last two pre-tokens, e.g. turning "'ll" into "'" and "l".
UNSETTLED_PRE_TOKENS = 2
REMEMBERED_PRE_TOKENS = 500_000
_CHUNK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "digest": pa.binary(),
        "per_bundle": pa.int64(),
        "start": pa.int64(),
        "chunk": pa.string(),
    }
)


class ByteVocabulary(NamedTuple):
    """Token ranks and a split pattern, which must cover all text and must not use lookbehind."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN


def load_vocabulary(path: str, pattern: str = SPLIT_PATTERN) -> ByteVocabulary:
    """Read a file with a Base64 token and its rank on each line. Executors do not need the file."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return ByteVocabulary(
        {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
    )


def encode_texts(
    docs: DataFrame,
    vocabulary: ByteVocabulary,
    chunk_chars: int = 32_768,
    overlap: int = 256,
) -> DataFrame:
    """Return ``(doc_id, n_tokens, ids)`` for every row. A null or empty text has no ids.

    Special token strings are treated as ordinary text. Texts of at most ``chunk_chars`` bytes are
    encoded as a single chunk, without a shuffle. Neither ``chunk_chars`` nor ``overlap`` affects
    the result.
    """
    splitter = regex.compile(vocabulary.pattern)
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(vocabulary.ranks)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe_merge = None
        for batch in batches:
            bpe_merge = bpe_merge or _make_bpe_merger(broadcast_ranks.value)
            if "chunks" in batch.column_names:
                doc_chunks = (chunks.as_py() for chunks in batch["chunks"])
                pretokenized = (
                    _merge_chunk_pretokens(chunks, chunk_chars, splitter.pattern)
                    for chunks in doc_chunks
                )
            else:
                pretokenized = (
                    splitter.findall(text.as_py()) for text in batch["text"]
                )
            rows = batch.select(["doc_id", "copies"])
            for ids in _iter_slices(
                b"".join(map(bpe_merge, pre_tokens)) for pre_tokens in pretokenized
            ):
                yield rows[: len(ids)].append_column("ids", ids)
                rows = rows[len(ids) :]

    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text())
    is_short = F.octet_length("text") <= chunk_chars
    encoded_short, encoded_long = (
        df.mapInArrow(encode_batches, "doc_id long, copies long, ids binary")
        for df in (
            texts.filter(is_short).withColumn("copies", F.lit(1).cast("long")),
            _split_in_chunks(texts.filter(~is_short), splitter, chunk_chars, overlap),
        )
    )
    encoded = encoded_short.drop("copies").unionByName(unbundle(encoded_long))
    n_tokens = (F.octet_length("ids") / ID_BYTES).cast("long")
    return encoded.select("doc_id", n_tokens.alias("n_tokens"), "ids")


def decode_ids(ids: Column, vocabulary: ByteVocabulary) -> Column:
    """Decode packed token ids to raw bytes. Return null for null input or any unknown id.

    The result is binary because a partial sequence may start or end inside a multi-byte character.
    """
    token_by_rank = {rank: token for token, rank in vocabulary.ranks.items()}
    unknown_id = max(token_by_rank) + 1
    tokens = pa.array(
        [token_by_rank.get(rank) for rank in range(unknown_id + 1)], pa.binary()
    )

    def decode(packed_ids: pa.Array) -> pa.Array:
        decoded = []
        for id_slice in slice_by_bytes(packed_ids.fill_null(pack_ids([unknown_id]))):
            ranks, offsets = unpack(id_slice, ID_TYPE)
            decoded.append(
                join_rows(tokens.take(np.minimum(ranks, unknown_id)), offsets)
            )
        return pa.concat_arrays(decoded)

    return F.arrow_udf(decode, "binary")(ids)


def _make_bpe_merger(ranks: dict[bytes, int]) -> Callable[[str], bytes]:
    """Return a memoized function that BPE-encodes one pre-token as packed ids."""
    encoding = tiktoken.Encoding(
        "whole", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={}
    )

    class MergeCache(dict):
        def __missing__(self, pre_token: str) -> bytes:
            if len(self) >= REMEMBERED_PRE_TOKENS:
                self.clear()
            return self.setdefault(
                pre_token, pack_ids(encoding.encode_ordinary(pre_token))
            )

    return MergeCache().__getitem__


def _iter_slices(values: Iterator[bytes]) -> Iterator[pa.Array]:
    """Yield arrays of about ``SLICE_BYTES`` to avoid holding all of a batch's ids in memory."""
    buffer, buffered_bytes = [], 0
    for value in values:
        buffer.append(value)
        buffered_bytes += len(value)
        if buffered_bytes >= SLICE_BYTES:
            yield pa.array(buffer, pa.binary())
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.array(buffer, pa.binary())


def _split_in_chunks(
    texts: DataFrame, splitter: regex.Pattern, chunk_chars: int, overlap: int
) -> DataFrame:
    """Split each text into overlapping ``chunks``, each with its pre-token lengths.

    Duplicate rows are pre-tokenized once and returned in bundles whose ``copies`` add up to about
    one block of text.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx in range(len(batch)):
                (doc,) = batch.slice(row_idx, 1).to_pylist()
                chunks = [
                    {
                        **doc,
                        "start": start,
                        "chunk": doc["text"][start : start + chunk_chars + overlap],
                    }
                    for start in range(0, len(doc["text"]), chunk_chars)
                ]
                yield pa.RecordBatch.from_pylist(chunks, _CHUNK_SCHEMA)

    def compute_pretoken_lengths(chunks: pa.Array) -> pa.Array:
        lengths = (
            pack_ids(list(map(len, splitter.findall(chunk.as_py()))))
            for chunk in chunks
        )
        return pa.array(lengths, pa.binary())

    sorted_chunks = F.sort_array(F.collect_list(F.struct("start", "chunk", "lengths")))
    copies_per_bundle = F.ceil(BLOCK_BYTES / F.octet_length("text"))
    return (
        texts.withColumns({"digest": text_digest(), "per_bundle": copies_per_bundle})
        .mapInArrow(
            chunk_batches,
            "doc_id long, digest binary, per_bundle long, start long, chunk string",
        )
        # The shuffle that counts duplicates also distributes each text's chunks across tasks.
        .groupBy(*_CHUNK_SCHEMA.names)
        .agg(F.count("*").alias("copies"))
        .withColumn("lengths", F.arrow_udf(compute_pretoken_lengths, "binary")("chunk"))
        .transform(into_bundles, F.col("per_bundle"))
        .groupBy("doc_id", "digest", "bundle", "copies")
        .agg(sorted_chunks.alias("chunks"))
    )


def _merge_chunk_pretokens(
    chunks: Sequence[dict], chunk_chars: int, pattern: str
) -> Iterator[str]:
    """Yield the pre-tokens of the full text by merging its chunks at shared boundaries."""
    splitter = regex.compile(pattern)
    text = "".join(chunk["chunk"][:chunk_chars] for chunk in chunks)
    offset = 0
    for chunk in chunks:
        lengths = np.frombuffer(chunk["lengths"], ID_TYPE)[
            :-UNSETTLED_PRE_TOKENS
        ].tolist()
        boundaries = list(accumulate(lengths, initial=chunk["start"]))
        while offset < boundaries[-1]:
            boundary_idx = bisect_left(boundaries, offset)
            if boundaries[boundary_idx] == offset:
                yield from [
                    text[start:end]
                    for start, end in pairwise(boundaries[boundary_idx:])
                ]
                offset = boundaries[-1]
            else:
                next_match = splitter.match(text, offset)
                yield next_match[0]
                offset = next_match.end()
    yield from splitter.findall(text, offset)
