"""Tests for the quality and toxicity classifiers. All junk text and insults are synthetic."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledewire.llm.boosted_trees import fit_forest
from ledewire.llm.folding import fold
from ledewire.llm.labelled import labelled_sample
from ledewire.llm.quality_rules import apply_quality_rules, fit_quality_trees
from ledewire.llm.subword_classifier import classify, fit_subword_model
from ledewire.llm.text_statistics import count_statistics
from ledewire.llm.toxicity import Lexicon, fit_lexicon, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents,
    make_labels,
    generate_text,
    split_words,
)

BASE_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
CORRUPTIONS = [
    lambda w: f"{w.upper()}!!",
    "{} |".format,
    "{}###".format,
    "{0} {0}".format,
]
INSULTS = ["nitwit", "dolt", "blockhead", "grumbax", "grumbol", "grumbet"]


def junk(seed: int) -> str:
    return " ".join(map(CORRUPTIONS[seed // 3 % 4], generate_text(seed, 70).split()))


def insulting(seed: int, insults=INSULTS) -> str:
    first, second = (insults[n % len(insults)] for n in (seed // 3, seed // 7))
    return (
        f"{generate_text(seed, 30)} {first}, {generate_text(seed + 1000, 30)} {second}"
    )


def make_half_labelled_corpus(spark, make_bad_text, bad_text_label):
    """Build 600 documents, every third one bad; label the first half and add unusable labels."""
    rows = [
        (n, make_bad_text(n) if n % 3 == 0 else generate_text(n, 60 + n % 50))
        for n in range(600)
    ]
    labels = [(n, int((n % 3 == 0) == bad_text_label)) for n in range(300)]
    return make_documents(spark, rows), make_labels(
        spark, labels * 2 + [(None, 1), (301, None), (9999, 0)]
    )


def held_out(df, column):
    return {row.doc_id: row[column] for row in df.filter("doc_id >= 300").collect()}


def score_texts(spark, lexicon, texts):
    scored = score_toxicity(make_documents(spark, enumerate(texts)), lexicon)
    return [score for _, score in sorted(scored.select("doc_id", "score").collect())]


def plain_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_labelled_sample_respects_limits_regardless_of_partitioning(spark):
    docs, labels = make_half_labelled_corpus(spark, junk, 0)
    sample = labelled_sample(docs, labels, 40, 10**9)
    assert sample.count() == 40
    assert to_multiset(sample) == to_multiset(
        labelled_sample(docs.repartition(7), labels, 40, 10**9)
    )
    byte_limited_rows = labelled_sample(docs, labels, 40, 3000).collect()
    assert 2000 < sum(len(row.text.encode()) for row in byte_limited_rows) <= 3000


def test_subword_classifier_detects_held_out_junk(spark):
    docs, labels = make_half_labelled_corpus(spark, junk, 0)
    model = fit_subword_model(docs, labels)
    scores = held_out(classify(docs, model), "score")
    assert all((score >= 0.7) == (n % 3 > 0) for n, score in scores.items())
    # The junk appears only after a long clean prefix, but it should still dominate the score.
    text_with_junk_suffix = f"{generate_text(1, 5000)} {junk(0) * 400}"
    assert (
        classify(make_documents(spark, [(1, text_with_junk_suffix)]), model)
        .first()
        .score
        < 0.3
    )


def test_quality_trees_detect_held_out_junk(spark):
    docs, labels = make_half_labelled_corpus(spark, junk, 0)
    kept_by_id = held_out(
        apply_quality_rules(docs, fit_quality_trees(docs, labels)), "kept"
    )
    assert kept_by_id == {n: n % 3 > 0 for n in range(300, 600)}


def test_learned_lexicon_detects_held_out_and_obfuscated_insults(spark, cluster_like):
    docs, labels = make_half_labelled_corpus(spark, insulting, 1)
    lexicon = fit_lexicon(docs, labels)
    scores = held_out(score_toxicity(docs, lexicon), "score")
    assert all((score >= 0.7) == (n % 3 == 0) for n, score in scores.items())
    unseen = ["N1TW!T", "d0l7", "blоckhеad", "ｄｏ​ｌｔ", "grumbish"]
    assert (
        min(score_texts(spark, lexicon, [insulting(1, [word]) for word in unseen]))
        >= 0.7
    )


def test_lexicon_learns_rare_insult_that_only_cooccurs_with_common_ones(spark):
    def make_toxic_text(seed):
        return f"{generate_text(seed, 60)} nitwit dolt blockhead {'grumbax' if seed % 30 == 0 else ''}"

    lexicon = fit_lexicon(*make_half_labelled_corpus(spark, make_toxic_text, 1))
    (folded,) = fold(pa.array(["nitwit dolt blockhead grumbax"])).to_pylist()
    assert set(folded.split()) <= set(lexicon.terms)
    clean_score, toxic_score = score_texts(
        spark, lexicon, [generate_text(1, 60), generate_text(1, 60) + " grumbax" * 3]
    )
    assert clean_score < 0.7 <= toxic_score


def test_lexicon_excludes_benign_words_from_toxic_near_duplicates(spark):
    def make_toxic_text(seed):
        return (
            f"{insulting(0)} teapot {generate_text(seed, 1)}"
            if seed % 30 == 0
            else insulting(seed)
        )

    terms = fit_lexicon(*make_half_labelled_corpus(spark, make_toxic_text, 1)).terms
    assert "nitwit" in terms and "teapot" not in terms


def test_toxicity_score_accounts_for_word_boundaries_exceptions_and_text_length(spark):
    lexicon = Lexicon(
        {"trash": 1.0, "tras*": 0.5, "shut up": 2.0}, exceptions=["trash can"]
    )
    texts = [
        "a b c",
        "a Trash-can",
        "a xtrash c",
        "a trashy c",
        "a trash c",
        "a shut  up",
    ]
    no_match, exception, substring, stem, word, phrase, long_text = score_texts(
        spark, lexicon, [*texts, f"{generate_text(1, 20_000)} trash"]
    )
    assert no_match == exception == substring < long_text < stem < word < phrase


def test_fold_normalizes_case_leetspeak_and_punctuation():
    folded = fold(
        pa.array(["", "$cum, W0R$E!! b@d\n«año» me$$ cash$$$ | ..."])
    ).to_pylist()
    assert folded == ["", "scum worse bad año mess cash "]


@given(st.lists(st.text("ab É#\n\r\t\xa0", max_size=40), max_size=6))
def test_statistics_match_reference_counts(texts):
    counts = count_statistics(pa.array(texts, pa.string()))
    assert list(zip(*(counts[name] for name in BASE_COUNTS))) == list(
        map(plain_counts, texts)
    )


def test_base_rules_at_boundary_values(spark):
    def make_text(n_distinct, n_repeated):
        return " ".join([f"w{n}" for n in range(n_distinct)] + ["x"] * n_repeated)

    docs = make_documents(
        spark,
        enumerate(
            [make_text(49, 0), make_text(50, 0), make_text(25, 25), make_text(25, 26)]
        ),
    )
    scored = apply_quality_rules(docs, fit_quality_trees(docs, make_labels(spark, [])))
    actual = sorted(scored.select("doc_id", "base_failed", "kept").collect())
    assert actual == [
        (0, True, False),
        (1, False, True),
        (2, False, True),
        (3, True, False),
    ]


def test_monotonic_constraints_hold_for_non_monotonic_labels():
    rng = np.random.default_rng(0)
    points = rng.random((3000, 3))
    x, y, z = points.T
    target = np.sin(9 * x) + 2 * x - 2 * y + np.cos(9 * z)
    forest = fit_forest(points, (target > 0).astype(int), np.array([1, -1, 0]))
    assert ((forest.probabilities(points) > 0.5) == (target > 0)).mean() > 0.8
    deltas = []
    for feature in range(3):
        perturbed = points + np.eye(3)[feature] * rng.random((3000, 1))
        deltas.append(forest.probabilities(perturbed) - forest.probabilities(points))
    assert (
        deltas[0].min() >= 0 >= deltas[1].max()
        and deltas[2].min() < 0 < deltas[2].max()
    )


@pytest.mark.parametrize(
    "fit, apply",
    [
        (fit_subword_model, classify),
        (fit_lexicon, score_toxicity),
        (fit_quality_trees, apply_quality_rules),
    ],
)
@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, [(1, None)], []], ids=["odd", "null", "empty"]
)
def test_edge_case_rows_each_get_one_score(spark, fit, apply, rows):
    docs = make_documents(spark, rows)
    labels = make_labels(spark, [(doc_id, n % 2) for n, (doc_id, _) in enumerate(rows)])
    scored = (
        apply(docs, fit(docs, labels))
        .select("doc_id", "text", "label", "score")
        .collect()
    )
    assert to_multiset(row[:3] for row in scored) == to_multiset(
        (*row, "own") for row in rows
    )
    assert all(0 <= row.score <= 1 for row in scored)
    assert len({(row.text or "", row.score) for row in scored}) == len(
        {t or "" for _, t in rows}
    )
