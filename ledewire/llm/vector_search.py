"""Exact top-k inner product search using a Voronoi kNN join (Lu, Shen, Chen and Ooi, 2012).

Queries and data are assigned to their nearest pivot. Each data cell is summarised by its radius,
its maximum norm and the few rows nearest to its pivot. Those rows give a lower bound on each query's
k-th best score. Since ``q·x <= q·pivot + |q| × |x - pivot|``, a row must be a minimum distance from
its pivot to reach that bound. Neighbouring query cells form a group, which receives only the rows
at or beyond the smallest such distance across its queries. Each group is then searched locally.

Pruning depends on the distribution: most rows are pruned for clustered data, and none for uniform
high-dimensional data. In both cases each task holds a bounded tile of queries and rows.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledewire.operators.ranking import top_k
from ledewire.workspace import prepare_lookup, materialize_as_table

SAMPLE_PER_PIVOT = 32
QUERIES_PER_PRODUCT = 128
# Maximum query group size, as a multiple of the minimum size.
GROUP_GROWTH = 16
# Bounds are widened by this fraction of the norms involved to allow for floating-point error.
ROUNDING_MARGIN = 1e-6
LARGEST_SCORE = 2**63 - 1
_NEIGHBOURS = "query_id long, vec_id long, score long"


class _CellSummary(NamedTuple):
    """Per-cell pivot, row count, radius and maximum norm, plus the rows nearest to each pivot."""

    pivots: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    norms: np.ndarray
    witness_ids: np.ndarray
    witnesses: np.ndarray


def quantize(embedding: Column, scale: int) -> Column:
    """Quantize each component x to floor(scale × x); return null if any is null or non-finite."""
    values = embedding.cast("array<double>")
    all_finite = F.forall(values, lambda x: F.abs(x) < float("inf"))
    return F.when(all_finite, F.transform(values, lambda x: F.floor(x * scale)))


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int = 10,
    pivots: int = 64,
    queries_per_group: int = 1024,
    rows_per_task: int = 8192,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for up to ``k`` top-scoring rows per query.

    Both inputs need ``vec_id`` and an integer array ``vector``; rows where either is null are
    dropped. A query never matches its own id, and ties go to the smaller ``vec_id``. Scores are
    exact but clamped to ±(2**63 - 1). Missing and null components count as zero. Duplicate data
    rows match separately; duplicate queries are deduplicated, and different queries with the same
    id share one ranking.

    Samples 32 rows per pivot. The last three arguments do not affect the result.
    """
    queries, data = (
        df.select(
            F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
        ).dropna()
        for df in (queries, data)
    )
    centroids = _choose_pivots(data, pivots)
    data = _assign_cells(data, centroids)
    queries = _into_groups(
        _assign_cells(queries.distinct(), centroids), queries_per_group
    )
    bounds = prepare_lookup(
        _bounds(queries, _summarise_cells(data, centroids, k), k, rows_per_task)
    )

    candidates = data.join(bounds, "cell").filter(
        F.col("distance") >= F.col("least_distance")
    )
    data_tile = F.pmod(F.xxhash64("key"), "tiles").alias("tile")
    tiled_data = candidates.select("group", data_tile, "vec_id", "vector")
    tile_counts = prepare_lookup(bounds.select("group", "tiles").distinct())
    all_tiles = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile")
    tiled_queries = queries.join(tile_counts, "group").select(
        "group", all_tiles, "vec_id", "vector"
    )

    def search_tile(query_rows: pa.Table, rows: pa.Table) -> pa.Table:
        matches = [
            np.empty((3, 0), np.int64),
            *_solve_tile(query_rows, rows.sort_by("vec_id"), k),
        ]
        return pa.table(
            list(np.concatenate(matches, axis=1)), ["query_id", "vec_id", "score"]
        )

    tiles = tiled_queries.groupBy("group", "tile").cogroup(
        tiled_data.groupBy("group", "tile")
    )
    matches = tiles.applyInArrow(search_tile, _NEIGHBOURS)
    top_matches = top_k(matches, [F.desc("score"), F.col("vec_id")], k, ["query_id"])
    return top_matches.withColumnRenamed("position", "rank")


def _choose_pivots(data: DataFrame, n_pivots: int) -> np.ndarray:
    """Run a few k-means iterations on a sample and return the pivots in nearest-neighbour order."""
    sample = (
        data.orderBy(F.xxhash64("vec_id")).limit(n_pivots * SAMPLE_PER_PIVOT).toArrow()
    )
    points = _stack_vectors(sample["vector"].combine_chunks()).astype(float)
    if not len(points):
        return np.zeros((1, 0))
    pivots = points[:n_pivots]
    for _ in range(5):
        cells = _distances(points, pivots).argmin(axis=1)
        pivots = np.stack(
            [points[cells == cell].mean(axis=0) for cell in np.unique(cells)]
        )
    distances, order = _distances(pivots, pivots), [0]
    while len(order) < len(pivots):
        distances[:, order[-1]] = np.inf
        order.append(distances[order[-1]].argmin())
    return pivots[order]


def _assign_cells(rows: DataFrame, pivots: np.ndarray) -> DataFrame:
    def find_cells(vectors: pa.Array) -> pa.Array:
        points = _stack_vectors(vectors).astype(float)
        distances = _distances(points, pivots)
        columns = [
            distances.argmin(axis=1),
            distances.min(axis=1),
            np.linalg.norm(points, axis=1),
        ]
        return pa.StructArray.from_arrays(columns, ["cell", "distance", "norm"])

    assignment = F.arrow_udf(find_cells, "cell long, distance double, norm double")(
        "vector"
    )
    # Row ids are stable once materialized, and spread rows evenly across tiles despite duplicates.
    row_id = F.monotonically_increasing_id().alias("key")
    assigned = rows.withColumn("place", assignment).select(
        row_id, "vec_id", "vector", "place.*"
    )
    return materialize_as_table(assigned)


def _into_groups(queries: DataFrame, group_size: int) -> DataFrame:
    """Split queries into evenly sized groups by cell, merging small cells and splitting large ones.

    Candidate rows are replicated to each group, and groups from the same cell need nearly the same
    rows. Groups therefore grow from ``group_size`` towards the average cell size.
    """
    sizes = dict(queries.groupBy("cell").count().collect())
    avg_cell_size = sum(sizes.values()) // max(len(sizes), 1)
    group_size = min(max(group_size, avg_cell_size), GROUP_GROWTH * group_size)
    counts = [sizes.get(cell, 0) for cell in range(max(sizes, default=0) + 1)]
    cell = F.col("cell").cast("int")
    cell_offset = F.lit(np.cumsum([0, *counts]))[cell]
    cell_size = F.lit(np.array(counts))[cell]
    position = cell_offset + F.pmod(F.xxhash64("vec_id"), cell_size)
    return queries.withColumn("group", F.floor(position / group_size))


def _summarise_cells(data: DataFrame, pivots: np.ndarray, k: int) -> _CellSummary:
    stats = np.zeros((len(pivots), 3))
    aggregates = data.groupBy("cell").agg(
        F.count("*"), F.max("distance"), F.max("norm")
    )
    for cell, *cell_stats in aggregates.collect():
        stats[cell] = cell_stats
    nearest = top_k(
        data, [F.col("distance"), F.col("vec_id")], k + 1, ["cell"]
    ).toArrow()
    nearest_vectors = _stack_vectors(nearest["vector"].combine_chunks()).astype(float)
    return _CellSummary(pivots, *stats.T, nearest["vec_id"].to_numpy(), nearest_vectors)


def _bounds(
    queries: DataFrame, summary: _CellSummary, k: int, rows_per_task: int
) -> DataFrame:
    """Return each group's candidate cells, their minimum pivot distances and its tile count."""

    def compute_group_bounds(key: tuple, group: pa.Table) -> pa.Table:
        lower_bounds = np.full(len(summary.pivots), np.inf)
        for batch in group.to_batches(QUERIES_PER_PRODUCT):
            ids = batch["vec_id"].to_numpy()
            points = _stack_vectors(batch["vector"]).astype(float)
            lower_bounds = np.minimum(
                lower_bounds, _distance_lower_bounds(ids, points, summary, k)
            )
        cells = np.flatnonzero(lower_bounds <= summary.radii)
        n_tiles = max(1, -(-int(summary.sizes[cells].sum()) // rows_per_task))
        columns = np.broadcast_arrays(
            key[0].as_py(), cells, lower_bounds[cells], n_tiles
        )
        return pa.table(list(columns), ["group", "cell", "least_distance", "tiles"])

    schema = "group long, cell long, least_distance double, tiles long"
    return queries.groupBy("group").applyInArrow(compute_group_bounds, schema)


def _distance_lower_bounds(
    ids: np.ndarray, points: np.ndarray, summary: _CellSummary, k: int
) -> np.ndarray:
    """Return, per cell, the minimum pivot distance at which a row can be in any query's top k."""
    query_norms = np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1.0)
    scores = _inner_products(points, summary.witnesses)
    scores[ids[:, None] == summary.witness_ids] = -np.inf
    scores = np.pad(scores, ((0, 0), (k, 0)), constant_values=-np.inf)
    threshold = np.partition(scores, -k, axis=1)[:, [-k]]
    threshold = np.where(
        threshold <= -LARGEST_SCORE, -np.inf, np.minimum(threshold, LARGEST_SCORE)
    )
    threshold -= ROUNDING_MARGIN * query_norms * summary.norms.max()
    distances = (threshold - _inner_products(points, summary.pivots)) / query_norms
    return np.where(query_norms * summary.norms >= threshold, distances, np.inf).min(
        axis=0
    )


def _solve_tile(queries: pa.Table, rows: pa.Table, k: int) -> Iterator[np.ndarray]:
    """Yield query ids, row ids and scores of the top-k matches. ``rows`` must be sorted by id."""
    ids = rows["vec_id"].to_numpy()
    points = _stack_vectors(rows["vector"].combine_chunks())
    k = min(k, len(ids))
    for batch in queries.to_batches(QUERIES_PER_PRODUCT) if k else ():
        query_ids = batch["vec_id"].to_numpy()
        scores = _exact_inner_products(_stack_vectors(batch["vector"]), points)
        is_self = query_ids[:, None] == ids
        scores[is_self] = -LARGEST_SCORE - 1
        kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
        above_kth = scores > kth_score
        tied = scores == kth_score
        tied &= tied.cumsum(axis=1, dtype=np.int32) <= k - above_kth.sum(
            axis=1, keepdims=True
        )
        query_idx, row_idx = np.nonzero((above_kth | tied) & ~is_self)
        yield np.stack([query_ids[query_idx], ids[row_idx], scores[query_idx, row_idx]])


def _exact_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute inner products with floats if all partial sums are exact, else with Python ints."""
    norms = (
        np.linalg.norm(side.astype(float), axis=1).max(initial=0)
        for side in (left, right)
    )
    if next(norms) * next(norms) < 2**52:
        return _inner_products(left.astype(float), right.astype(float)).astype(np.int64)
    products = _inner_products(left.astype(object), right.astype(object))
    return products.clip(-LARGEST_SCORE, LARGEST_SCORE).astype(np.int64)


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    n_dims = min(left.shape[1], right.shape[1])
    return left[:, :n_dims] @ right[:, :n_dims].T


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_norms = (points**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1)
    return np.sqrt(np.maximum(squared_norms - 2 * _inner_products(points, pivots), 0))


def _stack_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Stack vectors into a matrix, padding the shorter ones with zeros."""
    lengths = vectors.value_lengths().to_numpy()
    mask = np.arange(lengths.max(initial=0)) < lengths[:, None]
    matrix = np.zeros(mask.shape, np.int64)
    matrix[mask] = vectors.flatten().fill_null(0).to_numpy()
    return matrix
