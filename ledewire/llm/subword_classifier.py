"""A fastText-style text classifier using supervised subword embeddings (Joulin et al., 2017).

Words, word bigrams and character n-grams are hashed to rows of an embedding matrix. A text is
represented by the average of its rows, and a softmax layer on that average predicts the two
classes. The three feature types are weighted equally, so a word's many character n-grams do not
dominate. Case and punctuation are preserved because they are strong signals of text quality.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledewire.llm.arrays import (
    mix_hashes,
    lengths_to_offsets,
    concat_ranges,
    remaining_in_row,
    row_sums,
    sigmoid,
)
from ledewire.llm.labelled import labelled_sample
from ledewire.llm.texts import (
    TokenizedTexts,
    hash_words,
    map_texts,
    slice_by_bytes,
    split_words,
)

SHORTEST_NGRAM, LONGEST_NGRAM = 2, 4
FEATURE_KINDS = 3

# Bucket 0 pads n-grams that would run past the end of a word; its vector stays zero. All bigrams of
# two identical words share bucket 1, so repetition is also detected for out-of-vocabulary words.
PADDING, DOUBLED_WORD, RESERVED_BUCKETS = 0, 1, 2


class SubwordModel(NamedTuple):
    """Weights: ``embeddings`` (buckets, dimensions), ``output`` (dimensions, 2), ``bias`` (2,)."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


class _Features(NamedTuple):
    """Hash buckets per distinct word, per bigram occurrence, and per character and n-gram size."""

    words: np.ndarray
    pairs: np.ndarray
    ngrams: np.ndarray
    ngram_offsets: np.ndarray
    ngram_counts: np.ndarray


def fit_subword_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 4000,
    max_bytes: int = 16 * 2**20,
    buckets: int = 2**19,
    dimensions: int = 8,
    epochs: int = 5,
    learning_rate: float = 0.2,
) -> SubwordModel:
    """Train by stochastic gradient descent on a sample of ``labels`` (``doc_id``, ``label``).

    The sample is limited to ``max_rows`` full texts and ``max_bytes`` bytes. Embeddings start at
    zero and the bias is fixed to the class prior. A text with only unseen features, or any text if
    there are no labels, therefore scores the prior probability.
    """
    sample = labelled_sample(docs, labels, max_rows, max_bytes).toArrow()
    sample = sample.sort_by([("example", "ascending"), ("label", "ascending")])
    targets = sample["label"].to_numpy()
    bags = [
        bag
        for chunk in slice_by_bytes(sample["text"].combine_chunks())
        for bag in _build_feature_bags(split_words(chunk), buckets)
    ]

    rng = np.random.default_rng(0)
    embeddings = np.zeros((buckets, dimensions), np.float32)
    output = rng.normal(0, dimensions**-0.5, (dimensions, 2)).astype(np.float32)
    bias = np.log(np.bincount(targets, minlength=2) + 1.0).astype(np.float32)
    non_empty_idx = np.flatnonzero([len(bucket_ids) for bucket_ids, _ in bags])
    order = np.concatenate([rng.permutation(non_empty_idx) for _ in range(epochs)])
    for step, example_idx in enumerate(order):
        bucket_ids, weights = bags[example_idx]
        lr = learning_rate * (1 - step / len(order))
        vectors = embeddings.take(bucket_ids, axis=0)
        hidden = weights @ vectors
        error = _softmax(hidden @ output + bias)
        error[targets[example_idx]] -= 1
        # Divide by the squared norm so the update to the average is independent of text length.
        embeddings[bucket_ids] = vectors - np.outer(
            weights * lr / (weights @ weights), output @ error
        )
        output -= lr * np.outer(hidden, error)
    return SubwordModel(embeddings, output, bias)


def classify(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Add ``score``, the probability of label 1. A null, empty or blank text scores 0.

    No shuffle is needed: each score depends only on the row's full text, so duplicates score the
    same. The output layer is multiplied into the embeddings first, so only one value per bucket is
    sent to the executors.
    """
    log_odds = model.embeddings @ (model.output[:, 1] - model.output[:, 0])
    prior = float(model.bias[1] - model.bias[0])

    def score_texts(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        features = _extract_features(words, len(log_odds))
        ngram_sums = row_sums(
            log_odds[features.ngrams].sum(axis=0), features.ngram_offsets
        )
        word_scores = log_odds[features.words] + ngram_sums / features.ngram_counts
        totals = row_sums(
            word_scores[words.codes] + log_odds[features.pairs], words.offsets
        )
        sizes = FEATURE_KINDS * np.diff(words.offsets)
        return pa.array(
            np.where(sizes > 0, sigmoid(prior + totals / np.maximum(sizes, 1)), 0.0)
        )

    return docs.withColumn("score", map_texts(score_texts, "double"))


def _extract_features(words: TokenizedTexts, buckets: int) -> _Features:
    def hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
        scaled = (hashes >> 32) * np.uint64(buckets - RESERVED_BUCKETS) >> 32
        return scaled.astype(np.int32) + RESERVED_BUCKETS

    vocab_hashes = hash_words(words.vocabulary)
    word_hashes = vocab_hashes[words.codes]
    next_hashes = np.where(
        remaining_in_row(words.offsets) > 1, np.roll(word_hashes, -1), 0
    )
    bigrams = np.where(
        word_hashes == next_hashes,
        DOUBLED_WORD,
        hash_to_bucket(mix_hashes(mix_hashes(word_hashes) + next_hashes)),
    )

    padded_words = "".join(
        f" {word} " for word in words.vocabulary.to_numpy(zero_copy_only=False)
    )
    code_points = np.frombuffer(padded_words.encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    offsets = lengths_to_offsets(pc.utf8_length(words.vocabulary).to_numpy() + 2)
    remaining = remaining_in_row(offsets)
    ngram_hashes = mix_hashes(code_points)
    ngrams_by_length = []
    for length in range(SHORTEST_NGRAM, LONGEST_NGRAM + 1):
        ngram_hashes = mix_hashes(ngram_hashes + np.roll(code_points, 1 - length))
        ngrams_by_length.append(
            np.where(remaining >= length, hash_to_bucket(ngram_hashes), PADDING)
        )
    ngrams = np.stack(ngrams_by_length)
    counts = row_sums((ngrams != PADDING).sum(axis=0), offsets)
    return _Features(hash_to_bucket(vocab_hashes), bigrams, ngrams, offsets, counts)


def _build_feature_bags(
    words: TokenizedTexts, buckets: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's distinct bucket ids and their weights in the average embedding."""
    features = _extract_features(words, buckets)
    lengths = np.diff(features.ngram_offsets)
    bags = []
    for start, end in zip(words.offsets, words.offsets[1:]):
        codes, counts = np.unique(words.codes[start:end], return_counts=True)
        ngrams = features.ngrams[
            :, concat_ranges(features.ngram_offsets[codes], lengths[codes])
        ]
        ngram_weights = np.tile(
            np.repeat(counts / features.ngram_counts[codes], lengths[codes]),
            len(ngrams),
        )
        all_bucket_ids = np.concatenate(
            [features.words[codes], features.pairs[start:end], ngrams.ravel()]
        )
        bucket_ids, inverse = np.unique(all_bucket_ids, return_inverse=True)
        weights = np.bincount(
            inverse, np.concatenate([counts, np.ones(end - start), ngram_weights])
        )
        weights = weights[bucket_ids != PADDING] / (FEATURE_KINDS * (end - start))
        bags.append((bucket_ids[bucket_ids != PADDING], weights.astype(np.float32)))
    return bags


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()
