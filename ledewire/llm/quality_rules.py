"""Document quality filtering from text statistics: two fixed rules, then boosted trees."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledewire.llm.boosted_trees import Forest, fit_forest
from ledewire.llm.labelled import labelled_sample
from ledewire.llm.text_statistics import STATISTICS, count_statistics
from ledewire.llm.texts import map_texts

WORSE, FREE, BETTER = -1, 0, 1
# Each feature is a ratio of counts: (numerator, denominator, monotonic constraint on the score).
FEATURES = (
    ("n_symbols", "word_chars", WORSE),
    ("n_capital_words", "n_words", WORSE),
    ("n_doubled_words", "n_words", WORSE),
    ("n_exclamations", "n_words", WORSE),
    ("n_repeat_words", "n_words", WORSE),
    ("n_dup_lines", "n_lines", WORSE),
    ("n_letter_words", "n_words", BETTER),
    ("n_distinct_words", "n_words", BETTER),
    ("word_chars", "n_words", FREE),
    ("n_words", "n_lines", FREE),
)
_COUNTS_SCHEMA = ", ".join(f"{name} long" for name in STATISTICS)


def fit_quality_trees(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 128 * 2**20,
) -> Forest:
    """Fit a boosted-tree classifier to the binary ``labels`` (``doc_id``, ``label``).

    Training uses a sample of at most ``max_rows`` full texts and ``max_bytes`` bytes. Only their
    statistics are collected to the driver. With no labels, the model accepts every text.
    """
    stats_col = map_texts(
        lambda texts: _as_struct(count_statistics(texts)), _COUNTS_SCHEMA
    )
    sample = labelled_sample(docs, labels, max_rows, max_bytes).withColumn(
        "counts", stats_col
    )
    table = sample.select("example", "label", "counts.*").toArrow()
    table = table.sort_by([("example", "ascending"), ("label", "ascending")])
    features = _compute_features({name: table[name].to_numpy() for name in STATISTICS})
    constraints = np.array([constraint for _, _, constraint in FEATURES])
    return fit_forest(features, table["label"].to_numpy(), constraints)


def apply_quality_rules(
    docs: DataFrame,
    forest: Forest,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_score: float = 0.5,
) -> DataFrame:
    """Add the ``STATISTICS`` columns, the model ``score``, ``base_failed`` and ``kept``.

    A text fails the base rules if it has fewer than ``min_words`` words (including null and empty
    texts) or if more than ``max_repeat_percent`` of its words are in repeated word trigrams.
    ``kept`` is true if it passes both rules and scores at least ``min_score``. No shuffle is needed:
    each result depends only on the row's full text, so duplicates get the same result.
    """

    def score_texts(texts: pa.Array) -> pa.Array:
        counts = count_statistics(texts)
        return _as_struct(
            {**counts, "score": forest.probabilities(_compute_features(counts))}
        )

    metrics = map_texts(score_texts, f"{_COUNTS_SCHEMA}, score double")
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < min_words) | (
        100 * n_repeat_words > max_repeat_percent * n_words
    )
    return docs.withColumns(
        {name: metrics[name] for name in [*STATISTICS, "score"]}
    ).withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (F.col("score") >= min_score),
        }
    )


def _compute_features(counts: dict[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [counts[num] / np.maximum(counts[denom], 1) for num, denom, _ in FEATURES]
    )


def _as_struct(columns: dict[str, np.ndarray]) -> pa.StructArray:
    return pa.record_batch(columns).to_struct_array()
