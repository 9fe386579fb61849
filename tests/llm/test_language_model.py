import math
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledewire.llm import context_tree
from ledewire.llm.language_model import score_language
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    split_lowercase_words,
    generate_text,
)
from tests.support import assert_rows_equal


def iter_bit_contexts(text, depth):
    """Yield each bit's context (most recent byte first), prefix within its byte, and value."""
    stream = b"\xff" * depth + " ".join(split_lowercase_words(text)).encode() + b"\xff"
    for i in range(depth, len(stream)):
        bits = f"{stream[i]:08b}"
        yield from (
            (stream[i - depth : i][::-1], bits[:n], int(bits[n])) for n in range(8)
        )


def train_reference_scorer(texts, depth):
    """Train a context tree weighting model bit by bit and return a log10 probability scorer.

    A bit's probability is the factor by which it would change the root's weighted probability.
    """
    counts = defaultdict(lambda: [0, 0])
    estimates = defaultdict(float)
    children = defaultdict(set)

    def kt_log_prob(node, bit):
        return math.log((counts[node][bit] + 0.5) / (sum(counts[node]) + 1))

    for context, prefix, bit in (
        item for text in texts for item in iter_bit_contexts(text, depth)
    ):
        for length in range(depth + 1):
            node = (context[:length], prefix)
            estimates[node] += kt_log_prob(node, bit)
            counts[node][bit] += 1
            children[node].add((context[: length + 1], prefix))

    @cache
    def children_log_prob(node):
        return sum(map(weighted_log_prob, children[node]))

    def weighted_log_prob(node):
        if len(node[0]) == depth:
            return estimates[node]
        return np.logaddexp(estimates[node], children_log_prob(node)) - math.log(2)

    @cache
    def bit_log_prob(context, prefix, bit):
        updated = estimates[context, prefix] + kt_log_prob((context, prefix), bit)
        for length in reversed(range(depth)):
            node = (context[:length], prefix)
            child = (context[: length + 1], prefix)
            updated_children = (
                children_log_prob(node) - weighted_log_prob(child) + updated
            )
            updated = np.logaddexp(
                estimates[node] + kt_log_prob(node, bit), updated_children
            ) - math.log(2)
        return updated - weighted_log_prob((b"", prefix))

    return lambda text: sum(
        bit_log_prob(*item) for item in iter_bit_contexts(text, depth)
    ) / math.log(10)


@pytest.mark.parametrize("depth, frequent_entries", [(2, 0), (4, 60)])
def test_scores_match_sequential_reference(
    spark, cluster_like, depth, frequent_entries
):
    rows = [row for row in EDGE_CASE_ROWS if len(row[1] or "") < 1000]
    train_texts = [text for doc_id, text in rows if doc_id and doc_id % 2]
    token_counts = Counter(
        token for text in train_texts for token in [*split_lowercase_words(text), None]
    )
    score = train_reference_scorer(train_texts, depth)
    expected = []
    for doc_id, text in rows:
        counts = [token_counts[token] for token in [*split_lowercase_words(text), None]]
        base_score = sum(
            math.log10((count + 1) / (token_counts.total() + len(token_counts) + 1))
            for count in counts
        )
        n_known = sum(count > 0 for count in counts)
        expected.append(
            (
                doc_id,
                len(counts),
                n_known,
                token_counts.total(),
                base_score,
                float(score(text)),
            )
        )
    is_train = F.col("doc_id") % 2 == 1
    result = score_language(
        make_documents(spark, rows), is_train, depth, frequent_entries, block_bytes=300
    )
    assert_rows_equal(result.drop("learned", "bits_per_byte"), expected)


@pytest.mark.parametrize("context", [b"kare", b"zzka", b"????"])
def test_next_byte_probabilities_sum_to_one(context):
    train_grams, _ = context_tree.text_grams(pa.array([generate_text(1, 300)]), 4)
    query_grams = int.from_bytes(context, "little") << 8 | np.arange(256)
    grams = np.append(train_grams, query_grams)
    counts = np.append(np.ones(len(train_grams)), np.zeros(256))
    top_levels = context_tree.build_top_levels(
        context_tree.sum_branches(grams, counts, 4)
    )
    bits = context_tree.code_lengths(grams, counts, 4, top_levels)[-256:]
    assert np.exp2(-bits).sum() == pytest.approx(1)


def test_long_texts_are_not_truncated_and_foreign_text_costs_more_bits(spark):
    rows = [
        (1, generate_text(1, 30_000)),
        (2, generate_text(2, 30_000)),
        (3, "qwjx zzgh 0192 " * 20),
    ]
    scores = score_language(make_documents(spark, rows), F.col("doc_id") == 1)
    _, in_domain, out_of_domain = sorted(scores.collect())
    assert in_domain.n_tokens == 30_001 and not in_domain.learned
    assert in_domain.bits_per_byte < 2 < 7 < out_of_domain.bits_per_byte


def test_untrained_model_scores_eight_bits_per_byte(spark):
    (row,) = score_language(make_documents(spark, [(1, "a b")]), F.lit(False)).collect()
    assert (row.n_known, row.train_tokens, row.base_score) == (0, 0, 0.0)
    assert row.bits_per_byte == pytest.approx(8)


def test_empty_table(spark):
    assert score_language(make_documents(spark, []), F.lit(True)).collect() == []
