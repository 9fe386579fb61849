import random
from itertools import combinations

import numpy as np
import pytest

from ledewire.llm import near_duplicates
from ledewire.llm.group_join import JaccardThreshold, TokenSet, find_spanning_edges
from ledewire.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents,
    apply_random_edits,
    split_lowercase_words,
    generate_text,
)
from tests.support import fail_first_task_attempt, capture_return_values


def brute_force_near_duplicates(rows, percent=75, width=5):
    shingle_sets = []
    for words in (split_lowercase_words(text) for _, text in rows):
        starts = range(max(len(words) - width + 1, min(len(words), 1)))
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    components = list(range(len(rows)))
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= percent * (len(left) + len(right) - overlap):
            components = [
                components[a] if c == components[b] else c for c in components
            ]
    expected = []
    for (doc_id, _), shingles, component in zip(rows, shingle_sets, components):
        ids = [row[0] for row, c in zip(rows, components) if c == component]
        min_id = min((id for id in ids if id is not None), default=None)
        expected.append((doc_id, len(shingles), min_id, len(ids)))
    return to_multiset(expected)


def make_near_duplicate_corpus() -> list[tuple]:
    """Build a corpus of near-duplicates around the similarity threshold.

    Includes clusters with and without their source text, a chain of overlapping texts,
    and texts that share a passage.
    """
    original = generate_text(1, 120)
    omitted_original = generate_text(2, 90)
    passage = generate_text(3, 60)
    texts = [original] * 30 + [
        apply_random_edits(original, seed, 1 + seed % 7) for seed in range(90)
    ]
    texts += [
        apply_random_edits(omitted_original, seed, 2 + seed % 2) for seed in range(60)
    ]
    texts += [
        " ".join(generate_text(4, 400).split()[start : start + 100])
        for start in range(0, 300, 12)
    ]
    texts += [f"{passage} {generate_text(100 + size, size)}" for size in range(1, 40)]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts, 100))


@pytest.mark.parametrize("percent, width", [(75, 5), (90, 2)])
def test_groups_match_brute_force_across_many_cells(
    spark, cluster_like, percent, width
):
    rows = make_near_duplicate_corpus() + EDGE_CASE_ROWS
    groups = near_duplicate_groups(
        make_documents(spark, rows), percent / 100, width, 700, 30_000
    )
    assert to_multiset(groups) == brute_force_near_duplicates(rows, percent, width)


def test_threshold_is_inclusive_with_task_retries(spark):
    words = [f"w{n}" for n in range(200)]
    texts = [words[:10], words[:12], words[100:178], words[100:203] + ["x", "y", "z"]]
    rows = list(enumerate(map(" ".join, texts)))
    groups = near_duplicate_groups(
        fail_first_task_attempt(make_documents(spark, rows).select("doc_id", "text"))
    )
    assert sorted(groups.collect()) == [
        (0, 6, 0, 2),
        (1, 8, 0, 2),
        (2, 74, 2, 1),
        (3, 99, 3, 1),
    ]


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark, monkeypatch):
    visits = capture_return_values(monkeypatch, near_duplicates, "_visits")
    original = generate_text(1, 200)
    rows = [
        (seed, apply_random_edits(original, seed, seed % 3)) for seed in range(1500)
    ]
    groups = near_duplicate_groups(make_documents(spark, rows), tokens_per_cell=5000)
    assert groups.select("component_id", "component_size").distinct().collect() == [
        (0, 1500)
    ]
    assert visits[0].count() < len(rows)


def test_candidates_in_same_group_are_verified():
    suffixes = [range(10, 15), range(10, 15), range(20, 25)]
    token_sets = [
        TokenSet(node, 8, np.array([1, 2, 3, *suffix]))
        for node, suffix in enumerate(suffixes)
    ]
    assert list(
        find_spanning_edges(token_sets, [], JaccardThreshold.of(0.75), among_hosts=True)
    ) == [(0, 1)]


def test_deduplication_keeps_one_full_row_per_group(spark):
    docs = make_documents(spark, EDGE_CASE_ROWS)
    deduplicated = drop_near_duplicates(docs)
    dropped_rows = [(5, "one"), (9, generate_text(9, 80)), (None, generate_text(9, 80))]
    assert deduplicated.columns == docs.columns
    assert to_multiset(deduplicated.select("doc_id", "text")) == to_multiset(
        EDGE_CASE_ROWS
    ) - to_multiset(dropped_rows)


def test_empty_table(spark):
    assert near_duplicate_groups(make_documents(spark, [])).collect() == []
