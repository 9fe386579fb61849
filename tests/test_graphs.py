"""Tests for connected components and PageRank."""

import random
from collections import Counter

import pytest

from ledewire.operators.graphs import connected_components, page_rank
from ledewire.plans.entities import actor_influence
from tests import brute_force
from tests.support import assert_rows_equal, make_dataframe, read_records, rows


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = [(n, n + 1) for n in range(299)]
    star = [(1000, n) for n in range(1001, 1200)]
    cycle = [(2000, 2001), (2001, 2002), (2002, 2000), (2000, 2002)]
    edges = make_dataframe(
        spark, [*chain, *star, *cycle, (3000, 3000), (3000, None)], "a int, b int"
    )
    components = brute_force.group_by(
        rows(connected_components(edges)), lambda row: row[1]
    )
    members = [[node for node, _ in component] for component in components.values()]
    assert members == [list(range(300)), list(range(1000, 1200)), [2000, 2001, 2002]]


def test_actor_influence_matches_brute_force(spark, data_dir):
    pairs = (
        (
            brute_force.entity_name(event["actor1name"]),
            brute_force.entity_name(event["actor2name"]),
        )
        for event in read_records(data_dir, "world_events")
    )
    weights = Counter(pair for pair in pairs if None not in pair and pair[0] != pair[1])
    scores = rows(actor_influence(spark, data_dir))
    assert_rows_equal(scores, brute_force.page_rank(weights, iterations=20).items())
    assert sum(score for _, score in scores) == pytest.approx(1)


@pytest.mark.parametrize("iterations", [0, 1, 7])
def test_page_rank_with_high_degree_node_split_across_tasks(
    spark, cluster_like, iterations
):
    random_node = random.Random(1).randrange
    weights = Counter((0, random_node(1, 60)) for _ in range(99))
    weights.update((random_node(30), random_node(60)) for _ in range(99))
    weighted_edges = [(*edge, weight) for edge, weight in weights.items()]
    edges = make_dataframe(spark, weighted_edges, "node int, target int, weight int")
    scores = page_rank(edges, iterations, links_per_task=5)
    assert_rows_equal(scores, brute_force.page_rank(weights, iterations).items())
