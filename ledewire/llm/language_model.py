"""Score texts with context-tree weighting and a unigram baseline.

Both models represent a text as its ASCII-lowercased words followed by an end-of-text token. The
context tree predicts the bytes of those words joined by single spaces. Both are fitted on every
training text and stored unpruned, in a table that grows with the corpus.

For scoring, documents are hash-partitioned into blocks and the most frequent table entries are
broadcast. Each block emits one lookup key per remaining distinct word or gram. These keys are joined
to the table, and the results are cogrouped with the block. This keeps hot keys out of the join, and
each key is joined at most once per block.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from ledewire.llm import context_tree
from ledewire.llm.arrays import join_rows, row_sums
from ledewire.llm.blocks import BLOCK_BYTES, bundle_repeats, count_blocks, unbundle
from ledewire.llm.context_tree import TopLevels, TreeLevel
from ledewire.llm.texts import (
    TokenizedTexts,
    slice_by_bytes,
    split_words,
    sanitized_text,
)
from ledewire.workspace import materialize_as_table

GRAMS_PER_TASK = 30_000
LONGEST_FREQUENT_WORD = 32
# Words and grams share one table. These sentinels fill the unused key column.
NO_GRAM, NO_WORD = -1, ""
_KEY = ["word", "gram"]
_SCORES = (
    "doc_id long, learned boolean, n_tokens long, n_known long, n_bytes long, "
    "base_score double, bits double, copies long"
)


class _CorpusTotals(NamedTuple):
    """Text and word counts for the training set, and the distinct gram count across all texts."""

    texts: int
    words: int
    distinct_words: int
    distinct_grams: int


def score_language(
    docs: DataFrame,
    learn: Column,
    depth: int = 4,
    max_broadcast_entries: int = 500_000,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Fit both models on the rows where ``learn`` is true, and score every row.

    Besides ``doc_id`` and ``learned``, the result has:

    - ``n_tokens``, the number of words plus the end-of-text token;
    - ``n_known``, the number of those tokens seen in training;
    - ``train_tokens``, the number N of training tokens;
    - ``base_score``, the sum of log10((count + 1) / (N + V + 1)), for V distinct training tokens;
    - ``score``, the log10 probability using up to ``depth`` context bytes, and ``bits_per_byte``.

    A null text is treated as empty and has only the end-of-text token. Duplicate rows are each
    counted in training and scored, but do not skew block sizes. Without training rows, every byte
    costs 8 bits. Each task holds complete branches of the tree, which have at most 2**24 grams at
    the default depth. ``max_broadcast_entries`` and ``block_bytes`` do not affect the result.
    """
    if not context_tree.BRANCH_DEPTH <= depth <= context_tree.MAX_DEPTH:
        raise ValueError("The depth must be from 2 to 6 bytes.")
    is_training = F.coalesce(learn, F.lit(False)).alias("learned")
    texts = docs.select(F.col("doc_id").cast("long"), is_training, sanitized_text())
    counts = materialize_as_table(_count_entries(texts, depth))
    totals = _compute_totals(counts)

    branches = _group_by_branch(counts, depth, totals.distinct_grams)
    grams = materialize_as_table(
        _compute_code_lengths(branches, depth, _fit_top_levels(branches, depth))
    )
    words = counts.where(F.col("gram") == NO_GRAM).withColumn(
        "value", F.col("count") * 1.0
    )
    entries = words.unionByName(grams)
    broadcast_entries = docs.sparkSession.sparkContext.broadcast(
        _collect_frequent_entries(entries, max_broadcast_entries)
    )

    def get_lookup_keys(key: tuple, block: pa.Table) -> pa.Table:
        missing_keys = _unknown_entries(
            block["text"].combine_chunks(), depth, broadcast_entries.value
        )
        return missing_keys.append_column("block", pa.repeat(key[0], len(missing_keys)))

    def score_cogroup(block: pa.Table, block_entries: pa.Table) -> pa.Table:
        known = [
            broadcast_entries.value,
            block_entries.select([*_KEY, "value"]).cast(broadcast_entries.value.schema),
        ]
        return _score_block(block, pa.concat_tables(known), depth, totals)

    block_id = F.pmod(
        F.xxhash64("doc_id", "text", "bundle"), F.lit(count_blocks(docs, block_bytes))
    )
    blocks = (
        bundle_repeats(texts, block_bytes)
        .withColumn("block", block_id)
        .groupBy("block")
    )
    lookup_keys = blocks.applyInArrow(
        get_lookup_keys, "word string, gram long, block long"
    )
    matched_entries = lookup_keys.join(entries.drop("count").hint("merge"), _KEY)
    return (
        blocks.cogroup(matched_entries.groupBy("block"))
        .applyInArrow(score_cogroup, _SCORES)
        .transform(unbundle)
        .select(
            "doc_id",
            "learned",
            "n_tokens",
            "n_known",
            F.lit(totals.words + totals.texts).cast("long").alias("train_tokens"),
            "base_score",
            (F.col("bits") * -math.log10(2)).alias("score"),
            (F.col("bits") / F.col("n_bytes")).alias("bits_per_byte"),
        )
    )


def _count_entries(texts: DataFrame, depth: int) -> DataFrame:
    """Return ``(word, gram, count)``. Grams seen only outside the training set have count 0."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for weight, mask in (
                (1, batch["learned"]),
                (0, pc.invert(batch["learned"])),
            ):
                for text_slice in slice_by_bytes(
                    batch["text"].filter(mask), BLOCK_BYTES
                ):
                    tokenized_slices = _split(text_slice)
                    words, word_counts = _count_words(tokenized_slices)
                    grams, gram_counts = _count_grams(tokenized_slices, depth)
                    counts = weight * np.concatenate([word_counts, gram_counts])
                    entries = _keys(words, grams).append_column("count", [counts])
                    yield from entries[0 if weight else len(words) :].to_batches()

    partial_counts = texts.mapInArrow(
        count_batches, "word string, gram long, count long"
    )
    return partial_counts.groupBy(*_KEY).agg(F.sum("count").alias("count"))


def _compute_totals(counts: DataFrame) -> _CorpusTotals:
    is_word = F.col("gram") == NO_GRAM
    is_end_of_text = ~is_word & (
        F.col("gram").bitwiseAND(255) == ord(context_tree.BOUNDARY_BYTE)
    )
    totals = counts.agg(
        F.sum(F.when(is_end_of_text, F.col("count"))),
        F.sum(F.when(is_word, F.col("count"))),
        F.count_if(is_word),
        F.count_if(~is_word),
    )
    return _CorpusTotals(*(total or 0 for total in totals.first()))


def _group_by_branch(counts: DataFrame, depth: int, n_grams: int) -> GroupedData:
    n_partitions = max(
        n_grams // GRAMS_PER_TASK, counts.sparkSession.sparkContext.defaultParallelism
    )
    branch_id = F.shiftright("gram", context_tree.branch_shift(depth))
    grams = counts.where(F.col("gram") != NO_GRAM)
    return grams.withColumn(
        "part", F.pmod(F.xxhash64(branch_id), F.lit(n_partitions))
    ).groupBy("part")


def _fit_top_levels(branches: GroupedData, depth: int) -> TopLevels:
    """Fit the top levels by aggregating the branches into fewer than 2**16 depth-1 nodes."""

    def aggregate_branches(grams: pa.Table) -> pa.Table:
        level_one = context_tree.sum_branches(
            grams["gram"].to_numpy(), grams["count"].to_numpy(), depth
        )
        return pa.table(
            [level_one.keys, *level_one.counts, level_one.below],
            ["node", "zeros", "ones", "below"],
        )

    partial_sums = branches.applyInArrow(
        aggregate_branches, "node long, zeros double, ones double, below double"
    )
    sums = partial_sums.groupBy("node").sum("zeros", "ones", "below").toArrow()
    keys, zeros, ones, child_log_probs = (column.to_numpy() for column in sums.columns)
    return context_tree.build_top_levels(
        TreeLevel(keys, np.stack([zeros, ones]), child_log_probs)
    )


def _compute_code_lengths(
    branches: GroupedData, depth: int, top_levels: TopLevels
) -> DataFrame:
    broadcast_levels = branches.session.sparkContext.broadcast(tuple(top_levels))

    def add_code_lengths(grams: pa.Table) -> pa.Table:
        keys = grams["gram"].to_numpy()
        counts = grams["count"].to_numpy()
        bits = context_tree.code_lengths(
            keys, counts, depth, TopLevels(*broadcast_levels.value)
        )
        return grams.drop_columns("part").append_column("value", [bits])

    return branches.applyInArrow(
        add_code_lengths, "word string, gram long, count long, value double"
    )


def _collect_frequent_entries(entries: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` of the most frequent short entries, using a power-of-two cutoff."""
    candidates = entries.where(
        (F.col("count") > 0) & (F.octet_length("word") <= LONGEST_FREQUENT_WORD)
    )
    count_bucket = F.floor(F.log2("count"))
    running_total, min_bucket = 0, math.inf
    for bucket, size in sorted(
        candidates.groupBy(count_bucket).count().collect(), reverse=True
    ):
        running_total += size
        if running_total <= limit:
            min_bucket = bucket
    return candidates.where(count_bucket >= min_bucket).select(*_KEY, "value").toArrow()


def _split(texts: pa.Array) -> list[TokenizedTexts]:
    """Tokenize texts into ASCII-lowercased words, returning one result per slice."""
    return [
        split_words(pc.ascii_lower(text_slice)) for text_slice in slice_by_bytes(texts)
    ]


def _extract_grams(words: TokenizedTexts, depth: int) -> tuple[np.ndarray, np.ndarray]:
    joined_texts = join_rows(words.vocabulary.take(words.codes), words.offsets, " ")
    return context_tree.text_grams(joined_texts, depth)


def _count_words(tokenized_slices: list[TokenizedTexts]) -> tuple[pa.Array, np.ndarray]:
    return _merge_counts(
        (words.vocabulary, np.bincount(words.codes)) for words in tokenized_slices
    )


def _count_grams(
    tokenized_slices: list[TokenizedTexts], depth: int
) -> tuple[pa.Array, np.ndarray]:
    return _merge_counts(
        np.unique(_extract_grams(words, depth)[0], return_counts=True)
        for words in tokenized_slices
    )


def _merge_counts(partial_counts: Iterator[tuple]) -> tuple[pa.Array, np.ndarray]:
    keys, counts = zip(*partial_counts)
    encoded = pa.chunked_array(keys).combine_chunks().dictionary_encode()
    # Release the hash table's memory. Arrow would otherwise retain it, and NumPy cannot reuse it.
    pa.default_memory_pool().release_unused()
    return encoded.dictionary, np.bincount(
        encoded.indices, np.concatenate(counts)
    ).astype(np.int64)


def _keys(words: pa.Array, grams: pa.Array) -> pa.Table:
    return pa.table(
        {
            "word": pa.concat_arrays(
                [words, pa.repeat(NO_WORD, len(grams)).cast(words.type)]
            ),
            "gram": pa.concat_arrays([pa.repeat(NO_GRAM, len(words)), grams]),
        }
    )


def _unknown_entries(texts: pa.Array, depth: int, known: pa.Table) -> pa.Table:
    tokenized_slices = _split(texts)
    (words, _), (grams, _) = _count_words(tokenized_slices), _count_grams(
        tokenized_slices, depth
    )
    return _keys(
        words.filter(pc.invert(pc.is_in(words, known["word"]))),
        grams.filter(pc.invert(pc.is_in(grams, known["gram"]))),
    )


def _score_block(
    block: pa.Table, known: pa.Table, depth: int, totals: _CorpusTotals
) -> pa.Table:
    """Score a block of documents using the word counts and gram code lengths in ``known``."""
    tokenized_slices = _split(block["text"].combine_chunks())
    vocabularies = pa.chunked_array([words.vocabulary for words in tokenized_slices])
    flat_counts = (
        known["value"]
        .take(pc.index_in(vocabularies, known["word"]))
        .fill_null(0)
        .to_numpy()
    )
    word_counts = np.split(
        flat_counts, np.cumsum([len(words.vocabulary) for words in tokenized_slices])
    )
    gram_entries = known.filter(pc.not_equal(known["gram"], NO_GRAM))
    gram_index = pd.Index(gram_entries["gram"].to_numpy())
    code_lengths = gram_entries["value"].to_numpy()
    end_token_seen = totals.texts > 0
    denominator = (
        totals.words + totals.texts + totals.distinct_words + end_token_seen + 1
    )

    def score_slice(words: TokenizedTexts, counts: np.ndarray) -> pa.Table:
        grams, offsets = _extract_grams(words, depth)
        base_score = row_sums(
            np.log10((counts + 1) / denominator)[words.codes], words.offsets
        )
        return pa.table(
            {
                "n_tokens": np.diff(words.offsets) + 1,
                "n_known": row_sums((counts > 0)[words.codes], words.offsets)
                + end_token_seen,
                "n_bytes": np.diff(offsets),
                "base_score": base_score + math.log10((totals.texts + 1) / denominator),
                "bits": row_sums(code_lengths[gram_index.get_indexer(grams)], offsets),
            }
        )

    scores = pa.concat_tables(map(score_slice, tokenized_slices, word_counts))
    scores = scores.append_column("copies", block["copies"])
    scores = scores.add_column(0, "doc_id", block["doc_id"])
    return scores.add_column(1, "learned", block["learned"])
