import numpy as np
import pytest
from pyspark.sql import functions as F

from ledewire.llm import vector_search
from ledewire.llm.vector_search import quantize, top_inner_products
from tests.llm.corpus import to_multiset
from tests.support import make_dataframe, capture_return_values

SCHEMA = "vec_id long, vector array<long>"


def brute_force_search(queries, data, k):
    neighbours = []
    for query_id, query in queries:
        scored = sorted(
            (-min(sum(a * b for a, b in zip(query, vector)), 2**63 - 1), vec_id)
            for vec_id, vector in data
            if vec_id != query_id
        )
        neighbours += [
            (query_id, rank, id, -score)
            for rank, (score, id) in enumerate(scored[:k], 1)
        ]
    return to_multiset(neighbours)


def search(spark, queries, data, **options):
    input_dfs = (
        make_dataframe(spark, rows, SCHEMA).withColumn("cell", F.lit("x"))
        for rows in (queries, data)
    )
    return to_multiset(top_inner_products(*input_dfs, **options))


def make_clustered_vectors(count: int, spread: float) -> list[tuple]:
    rng = np.random.default_rng(1)
    centroids = rng.normal(0, 300, (8, 6))[rng.integers(8, size=count)]
    return list(enumerate(rng.normal(centroids, spread).astype(int).tolist()))


@pytest.mark.parametrize("spread", [0, 10, 1000], ids=["ties", "clusters", "noise"])
def test_search_matches_brute_force_across_many_tiles(spark, cluster_like, spread):
    data = make_clustered_vectors(400, spread)
    actual = search(
        spark, data[::10], data, k=5, pivots=12, queries_per_group=6, rows_per_task=70
    )
    assert actual == brute_force_search(data[::10], data, 5)


def test_clustered_data_is_not_replicated_to_every_group(spark, monkeypatch):
    bounds = capture_return_values(monkeypatch, vector_search, "_bounds")
    data = make_clustered_vectors(400, 10)
    search(spark, data[::5], data, k=3, pivots=16, queries_per_group=8)
    n_groups, n_cells = (
        bounds[0].agg(F.count_distinct("group"), F.count_distinct("cell")).first()
    )
    assert bounds[0].count() < 0.6 * n_groups * n_cells


def test_dense_cells_form_larger_groups(spark, monkeypatch):
    groups = capture_return_values(monkeypatch, vector_search, "_into_groups")
    data = make_clustered_vectors(400, 10)
    actual = search(spark, data, data, k=2, pivots=2, queries_per_group=20)
    assert actual == brute_force_search(data, data, 2)
    assert groups[0].select("group").distinct().count() == 2


def test_edge_case_vectors(spark):
    data = [(0, [1, 2]), (1, []), (2, [0, 0]), (3, [5]), (3, [5]), (4, [-1, -9, 7])]
    data += [(5, [2**31 + 1, 1]), (6, [2**31 + 1, 2]), (7, [2**40, 0])]
    null_rows = [(8, None), (None, [9, 9])]
    distinct_rows = [row for i, row in enumerate(data) if row not in data[:i]]
    assert search(spark, data + null_rows, data + null_rows) == brute_force_search(
        distinct_rows, data, 10
    )


def test_empty_queries_or_data_return_no_rows(spark):
    assert not search(spark, [], [(1, [1])])
    assert not search(spark, [(1, [1])], [])


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    inputs = [[0.5, -0.0001], [], None, [1.0, None], [float("nan")], [float("-inf")]]
    df = make_dataframe(spark, zip(inputs), "embedding array<float>")
    vectors = [
        vector for (vector,) in df.select(quantize(F.col("embedding"), 1024)).collect()
    ]
    assert vectors == [[512, -1], [], None, None, None, None]
