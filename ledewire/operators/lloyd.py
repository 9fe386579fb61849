"""Distributed k-means (Lloyd's algorithm) for cases that MLlib's estimator does not support.

MLlib fits one model at a time, and its initialisation depends on the partitioning. Here the caller
supplies the initial centres, and many models share one scan of the titles. Tasks sum integer term
counts and IDF weights are applied afterwards, so the sums are exact and independent of partitioning.

Input rows are ``(buckets, counts, headlines)``. With several models, the column named by ``by``
holds each row's model ID; without it, every model uses every row.
"""

from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledewire.operators.terms import NUM_BUCKETS, inverse_document_frequency
from ledewire.workspace import cached

VECTOR_COLUMNS = ("buckets", "counts", "headlines")


class Titles(NamedTuple):
    """A batch of title vectors as a sparse COO matrix, with the headline count of each row."""

    row: np.ndarray
    bucket: np.ndarray
    count: np.ndarray
    headlines: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "Titles":
        """Build the sparse matrix from an Arrow batch of title vectors."""
        lengths = batch["buckets"].value_lengths().to_numpy()
        flattened = (batch[name].flatten().to_numpy() for name in ("buckets", "counts"))
        return cls(
            np.arange(len(batch)).repeat(lengths),
            *flattened,
            batch["headlines"].to_numpy()
        )

    def tally(self, topics: np.ndarray, k: int) -> np.ndarray:
        """Return a matrix of per-topic partial sums that can be added across batches.

        Row ``t + 1`` holds topic ``t``'s term counts per bucket, and row 0 holds each bucket's
        document frequency. The last column holds each row's headline count.
        """
        sums = np.zeros((k + 1, NUM_BUCKETS + 1), np.int64)
        weight = self.headlines[self.row]
        np.add.at(sums[0], self.bucket, weight)
        np.add.at(sums, (topics[self.row] + 1, self.bucket), weight * self.count)
        np.add.at(sums[:, NUM_BUCKETS], topics + 1, self.headlines)
        sums[0, NUM_BUCKETS] = self.headlines.sum()
        return sums


class Centres(NamedTuple):
    """IDF weights per bucket and one cluster centre per topic. An empty topic's centre is NaN."""

    weights: np.ndarray
    points: np.ndarray
    rows: int

    @classmethod
    def of(cls, sums: np.ndarray) -> "Centres":
        """Compute each centre as the mean vector of its topic's headlines."""
        num_rows = int(sums[0, NUM_BUCKETS])
        sizes = sums[1:, NUM_BUCKETS:]
        weights = inverse_document_frequency(num_rows, sums[0, :NUM_BUCKETS])
        return cls(
            weights,
            weights * sums[1:, :NUM_BUCKETS] / np.where(sizes, sizes, np.nan),
            num_rows,
        )

    def split(self, k: int, seed: int) -> "Centres":
        """Split the global mean into ``k`` initial centres spaced evenly around it.

        This is the splitting initialisation of Linde, Buzo and Gray (1980). Titles cannot all lie
        on one side of their mean, so distinct vectors never all start in one topic. Unlike with
        random sampling, no centre is initialised on an outlier.
        """
        axes, _ = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((NUM_BUCKETS, k))
        )
        return self._replace(points=self.points[0] + axes.T - axes.T.mean(axis=0))

    def nearest(self, titles: Titles) -> tuple[np.ndarray, np.ndarray]:
        """Return each title's nearest topic and squared distance. Ties go to the lowest topic."""
        tfidf = titles.count * self.weights[titles.bucket]
        num_titles = len(titles.headlines)
        # |x - c|^2 = |c|^2 - 2 dot(x, c) + |x|^2, and the last term is the same for every centre.
        partial_distances = np.stack(
            [
                np.square(centre).sum()
                - 2 * np.bincount(titles.row, tfidf * centre[titles.bucket], num_titles)
                for centre in self.points
            ]
        )
        distances = np.nanmin(partial_distances, axis=0) + np.bincount(
            titles.row, tfidf * tfidf, num_titles
        )
        return np.nanargmin(partial_distances, axis=0), distances.clip(min=0)

    def same_as(self, other: "Centres") -> bool:
        """Return whether all centres are equal, treating NaNs as equal."""
        return np.array_equal(self.points, other.points, equal_nan=True)


Models = Mapping[int, Centres]
# Maps a batch of titles to (model ID, partial sums) pairs; see :meth:`Titles.tally`.
PartialSumsFn = Callable[[pa.RecordBatch], Iterator[tuple[int, np.ndarray]]]


def compute_centres(vectors: DataFrame, k: int, by: str | None = None) -> Models:
    """Compute each model's centres from the ``topic`` column. Without ``by``, the model ID is 0."""

    def compute_partial_sums(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        for model_id, rows in _split_by_model(batch, by):
            yield model_id, Titles.of(rows).tally(rows["topic"].to_numpy(), k)

    return _aggregate_partial_sums(
        vectors.select(*VECTOR_COLUMNS, "topic", *filter(None, [by])),
        compute_partial_sums,
    )


def refine_centres(
    vectors: DataFrame, models: Models, max_iterations: int, by: str | None = None
) -> Models:
    """Update each centre to the mean of its nearest titles, up to ``max_iterations`` times.

    A model whose centres stop changing has converged and is skipped in later iterations.
    """
    models, unconverged = dict(models), models
    with cached(
        _serialize_batches(vectors.select(*VECTOR_COLUMNS, *filter(None, [by])))
    ) as serialized_df:
        for _ in range(max_iterations):
            if not unconverged:
                break
            updated = _update_centres(serialized_df, unconverged, by)
            unconverged = {
                key: centres
                for key, centres in updated.items()
                if not centres.same_as(models[key])
            }
            models.update(updated)
    return models


def assign_nearest_centres(
    vectors: DataFrame, models: Models, by: str | None = None
) -> DataFrame:
    """Replace the vector columns with ``model``, the nearest ``topic`` and squared ``distance``."""
    passthrough_fields = [
        field for field in vectors.schema if field.name not in ("buckets", "counts", by)
    ]
    schema = StructType(
        [
            *passthrough_fields,
            *StructType.fromDDL("model bigint, topic int, distance double"),
        ]
    )
    passthrough_cols = [field.name for field in passthrough_fields]
    output_cols = schema.names

    def assign_topics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for model_id, rows in _split_by_model(batch, by, models):
                topics, distances = models[model_id].nearest(Titles.of(rows))
                predictions = [
                    np.full(len(rows), model_id),
                    topics.astype(np.int32),
                    distances,
                ]
                yield pa.record_batch(
                    rows.select(passthrough_cols).columns + predictions, output_cols
                )

    return vectors.mapInArrow(assign_topics, schema)


def fit_in_task(titles: Titles, k: int, seed: int, max_iterations: int) -> np.ndarray:
    """Run k-means within one task, returning the same topic assignments as the distributed fit."""
    centres = Centres.of(titles.tally(np.zeros(len(titles.headlines), int), 1)).split(
        k, seed
    )
    for _ in range(max_iterations):
        previous = centres
        centres = Centres.of(titles.tally(centres.nearest(titles)[0], k))
        if centres.same_as(previous):
            break
    return centres.nearest(titles)[0]


def _split_by_model(
    batch: pa.RecordBatch, by: str | None, models: Models | None = None
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split a batch into (model ID, rows) pairs, restricted to ``models`` if given."""
    if by is None:
        return ((model_id, batch) for model_id in ([0] if models is None else models))
    model_ids = batch[by].to_numpy()
    selected_ids = (
        model_id
        for model_id in np.unique(model_ids).tolist()
        if models is None or model_id in models
    )
    return (
        (model_id, batch.filter(model_ids == model_id)) for model_id in selected_ids
    )


def _serialize_batches(vectors: DataFrame) -> DataFrame:
    """Serialize each Arrow batch to one binary value, so later passes avoid row conversion."""

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema) as writer:
                writer.write(batch)
            yield pa.record_batch({"block": [sink.getvalue().to_pybytes()]})

    return vectors.mapInArrow(serialize, "block binary")


def _update_centres(serialized_df: DataFrame, models: Models, by: str | None) -> Models:
    def compute_partial_sums(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        for block in batch["block"]:
            deserialized = pa.ipc.open_stream(block.as_buffer()).read_next_batch()
            for model_id, rows in _split_by_model(deserialized, by, models):
                titles = Titles.of(rows)
                centres = models[model_id]
                yield model_id, titles.tally(
                    centres.nearest(titles)[0], len(centres.points)
                )

    return _aggregate_partial_sums(serialized_df, compute_partial_sums)


def _aggregate_partial_sums(
    vectors: DataFrame, partial_sums_fn: PartialSumsFn
) -> Models:
    """Merge fixed-size partial sums within and then across partitions into each model's centres."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for model_id, partial_sums in partial_sums_fn(batch):
                sums[model_id] = sums.get(model_id, 0) + partial_sums.ravel()
        for model_id, cells in sums.items():
            columns = [np.full(cells.size, model_id), np.arange(cells.size), cells]
            yield pa.record_batch(columns, ["model", "cell", "total"])

    cell_totals = (
        vectors.mapInArrow(sum_partition, "model bigint, cell bigint, total bigint")
        .groupBy("model", "cell")
        .agg(F.sum("total").alias("total"))
        .toArrow()
        .sort_by("cell")
    )
    model_ids = cell_totals["model"].to_numpy()
    totals = cell_totals["total"].to_numpy()
    return {
        model_id: Centres.of(totals[model_ids == model_id].reshape(-1, NUM_BUCKETS + 1))
        for model_id in np.unique(model_ids).tolist()
    }
