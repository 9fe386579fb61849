"""Toxicity scoring with a weighted lexicon, using Aho-Corasick matching on normalized text.

A term is a word, a phrase, or a stem ending in ``*`` that matches any word with that prefix.
Match weights are summed per text and divided by the square root of its length. A few insults are
enough to flag a short text, while a long one needs more but only partly dilutes them. Matches
inside an exception phrase are ignored.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledewire.llm.arrays import sigmoid
from ledewire.llm.folding import fold
from ledewire.llm.labelled import labelled_sample
from ledewire.llm.near_duplicates import near_duplicate_groups
from ledewire.llm.texts import map_texts
from ledewire.workspace import prepare_lookup, materialize

# Harmless English phrases that contain a word also used as an insult.
EXCEPTION_PHRASES = (
    "circus clown",
    "clown fish",
    "dumb waiter",
    "garbage collection",
    "garbage collector",
    "garbage truck",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash bin",
    "trash can",
    "trash collection",
)
STEM_LENGTHS = range(4, 9)
# Smoothing added to every word count, so one match in a very short text is not overweighted.
PADDING_WORDS = 30
# Fraction of texts containing a toxic term that are labelled toxic.
MARKER_PRECISION = 0.9
# Without a high-confidence term, a toxic label is attributed to this many words; others are noise.
MAX_ATTRIBUTED_WORDS = 3
# High-confidence threshold: such a term explains the label, so the text's weaker terms are ignored.
CERTAIN_WEIGHT = 0.99
DEFAULT_CURVE = (-5.0, 20.0)


class Lexicon(NamedTuple):
    """Weighted terms and the logistic ``curve`` (intercept, slope) used for scoring."""

    terms: Mapping[str, float]
    exceptions: Sequence[str] = EXCEPTION_PHRASES
    curve: tuple[float, float] = DEFAULT_CURVE


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    known: Lexicon = Lexicon({}),
    max_rows: int = 20_000,
    max_bytes: int = 128 * 2**20,
) -> Lexicon:
    """Extend ``known`` with terms that predict label 1 in ``labels`` (``doc_id``, ``label``).

    Trains on a sample of at most ``max_rows`` full texts and ``max_bytes`` bytes, which stays on
    the executors. Adds every high-confidence term, plus the top three candidates from each toxic
    text that has no such term. Returns ``known`` unchanged unless the sample contains both
    classes.
    """
    sample = labelled_sample(docs, labels, max_rows, max_bytes)
    words = F.array_remove(
        F.array_distinct(F.split(map_texts(fold, "string"), " ")), ""
    )
    sample = materialize(sample.withColumn("words", words))
    label, size = F.col("label"), F.size("words")
    n_words, n_toxic, n_attributed = sample.agg(
        F.sum(size),
        F.sum(label * size),
        F.sum(label * F.least(size, F.lit(MAX_ATTRIBUTED_WORDS))),
    ).first()
    if not n_toxic or n_toxic == n_words:
        return known
    learned_terms = _learn_term_weights(
        sample, n_toxic / n_words, n_attributed / n_toxic
    )
    lexicon = known._replace(terms={**learned_terms, **known.terms})
    scorer = _make_intensity_scorer(lexicon)
    intensity = map_texts(lambda texts: pa.array(scorer(texts)), "double").alias(
        "intensity"
    )
    points = np.array(sorted(sample.select(intensity, "label").collect()))
    return lexicon._replace(curve=_fit_logistic_curve(*points.T, start=known.curve))


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add a ``score`` column in [0, 1]. Null, empty and non-matching texts score lowest.

    Rows are scored without a shuffle, using only their full text, so duplicates score the same. If
    several terms start at the same word, only the highest weight counts.
    """
    scorer, (intercept, slope) = _make_intensity_scorer(lexicon), lexicon.curve

    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(sigmoid(intercept + slope * scorer(texts)))

    return docs.withColumn("score", map_texts(score_texts, "double"))


def _learn_term_weights(
    sample: DataFrame, base_rate: float, prior_odds: float
) -> dict[str, float]:
    """Weight each term by the posterior probability that it indicates toxicity.

    A neutral term is assumed to occur in toxic texts at random, with probability ``base_rate``.
    Each distinct word in a text counts as one occurrence of the word and of each of its stems.
    """
    word, star = F.col("word"), F.lit("*")
    stems = (
        F.when(F.length(word) >= n, F.concat(word.substr(1, n), star))
        for n in STEM_LENGTHS
    )
    occurrences = _deduplicate_example_words(sample).withColumn(
        "term", F.explode(F.array_compact(F.array(word, *stems)))
    )
    toxic_log_ratio = math.log(MARKER_PRECISION / base_rate)
    clean_log_ratio = math.log((1 - MARKER_PRECISION) / (1 - base_rate))
    n_toxic = F.sum("label")
    n_clean = F.sum(1 - F.col("label"))
    log_odds = (
        math.log(prior_odds) + toxic_log_ratio * n_toxic + clean_log_ratio * n_clean
    )
    candidates = (
        occurrences.groupBy("term")
        .agg(log_odds.alias("evidence"))
        .withColumn("weight", 1 / (1 + F.exp(-F.col("evidence"))))
        .filter(F.col("weight") > 0.05)
    )
    # To limit false positives, break ties by preferring whole words, then longer stems.
    sort_key = F.struct(
        "evidence", ~F.col("term").endswith("*"), F.length("term"), "term", "weight"
    )
    best_terms = (
        occurrences.filter(F.col("label") == 1)
        .join(prepare_lookup(candidates), "term")
        .groupBy("example", "word")
        .agg(F.max(sort_key).alias("best"))
    )
    is_confident = F.col("best.weight") >= CERTAIN_WEIGHT
    window = Window.partitionBy("example")
    selected_terms = (
        best_terms.withColumn(
            "position", F.row_number().over(window.orderBy(F.desc("best")))
        )
        .withColumn("explained", F.bool_or(is_confident).over(window))
        .filter(
            is_confident
            | (~F.col("explained") & (F.col("position") <= MAX_ATTRIBUTED_WORDS))
        )
    )
    return dict(
        sorted(selected_terms.select("best.term", "best.weight").distinct().collect())
    )


def _deduplicate_example_words(sample: DataFrame) -> DataFrame:
    """Return ``(example, label, word)``, merging toxic near-duplicates' words into one example.

    Counting near-duplicates separately would inflate the confidence of any rare word they share.
    """
    is_toxic = F.col("label") == 1
    texts = sample.filter(is_toxic).select(F.col("example").alias("doc_id"), "text")
    groups = near_duplicate_groups(texts).select(
        F.col("doc_id").alias("example"), "component_id"
    )
    words = sample.select("example", "label", F.explode("words").alias("word"))
    merged = words.filter(is_toxic).join(prepare_lookup(groups), "example")
    return words.filter(~is_toxic).union(
        merged.select("component_id", "label", "word").distinct()
    )


def _make_intensity_scorer(lexicon: Lexicon) -> Callable[[pa.Array], np.ndarray]:
    """Return a function that computes the square root of each text's weighted match density."""
    automaton = _build_automaton(lexicon)

    def compute_intensity(texts: pa.Array) -> np.ndarray:
        if not len(automaton):
            return np.zeros(len(texts))
        densities = [
            _matched_weight(automaton, f" {text}")
            / math.sqrt(text.count(" ") + PADDING_WORDS)
            for text in fold(texts).to_pylist()
        ]
        return np.sqrt(densities)

    return compute_intensity


def _build_automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    """Map normalized, space-delimited patterns to (length, weight); exceptions have weight None."""
    entries = {**lexicon.terms, **dict.fromkeys(lexicon.exceptions)}
    normalized_entries = fold(pa.array(list(entries), pa.string())).to_pylist()
    automaton = ahocorasick.Automaton()
    for (entry, weight), normalized in zip(entries.items(), normalized_entries):
        if normalized:
            pattern = f" {normalized.rstrip() if entry.endswith('*') else normalized}"
            automaton.add_word(pattern, (len(pattern), weight))
    automaton.make_automaton()
    return automaton


def _matched_weight(automaton: ahocorasick.Automaton, text: str) -> float:
    weights, excluded_offsets = {}, set()
    for end, (length, weight) in automaton.iter(text):
        start = end + 1 - length
        if weight is None:
            excluded_offsets.update(range(start, end))
        else:
            weights[start] = max(weight, weights.get(start, 0.0))
    return sum(
        weight for start, weight in weights.items() if start not in excluded_offsets
    )


def _fit_logistic_curve(
    intensities: np.ndarray, labels: np.ndarray, start: tuple[float, float]
) -> tuple[float, float]:
    """Fit a logistic curve with damped Newton steps, L2-regularized towards ``start``."""
    features = np.column_stack([np.ones(len(labels)), intensities])
    l2_penalty = np.diag([0.5, 0.05])
    coefs = np.array(start)
    for _ in range(100):
        scores = sigmoid(features @ coefs)
        gradient = features.T @ (scores - labels) + l2_penalty @ (coefs - start)
        hessian = (features.T * scores * (1 - scores)) @ features + l2_penalty
        step = np.linalg.solve(hessian, gradient)
        coefs -= step / max(1.0, np.abs(step).max())
    return float(coefs[0]), max(float(coefs[1]), 0.0)
