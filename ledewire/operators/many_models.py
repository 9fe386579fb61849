"""Fit multiple topic models using shared scans: one per topic count, or one per source."""

from collections.abc import Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledewire.operators import lloyd
from ledewire.operators.lloyd import Titles, fit_in_task
from ledewire.operators.terms import deduplicate_titles, materialize_title_vectors
from ledewire.operators.topic_model import (
    MAX_ITERATIONS,
    SEED,
    DEFAULT_NUM_TOPICS,
    has_enough_rows,
)
from ledewire.sources.stored import BatchTable
from ledewire.workspace import prepare_lookup, new_scratch_path, row_bytes

SOURCE_BYTES_PER_TASK = 16 * 2**20
MODELS_PER_PASS = 256
_SOURCE_TOPIC_SCHEMA = "source string, title string, headlines bigint, topic int"


def topic_count_sweep(
    headlines: DataFrame, topic_counts: Sequence[int] = range(1, 7), seed: int = SEED
) -> DataFrame:
    """Fit a model for each topic count ``k`` and return every topic's centre, size and cost.

    ``cost`` is the sum of squared distances from the topic's headlines to its ``centre``.
    """
    vectors = materialize_title_vectors(deduplicate_titles(headlines)).drop("title")
    initial_models = {
        k: mean.split(k, seed)
        for mean in lloyd.compute_centres(
            vectors.withColumn("topic", F.lit(0)), 1
        ).values()
        for k in topic_counts
        if has_enough_rows(mean.rows, k)
    }
    models = lloyd.refine_centres(vectors, initial_models, MAX_ITERATIONS)
    topic_stats = (
        lloyd.assign_nearest_centres(vectors, models)
        .groupBy(F.col("model").cast("int").alias("k"), "topic")
        .agg(
            F.sum("headlines").alias("headlines"),
            F.sum(F.col("headlines") * F.col("distance")).alias("cost"),
        )
    )
    centres = headlines.sparkSession.createDataFrame(
        [
            (k, *pair)
            for k, model in models.items()
            for pair in enumerate(model.points.tolist())
        ],
        "k int, topic int, centre array<double>",
    )
    return centres.join(topic_stats, ["k", "topic"])


def source_topics(
    headlines: DataFrame,
    k: int = DEFAULT_NUM_TOPICS,
    seed: int = SEED,
    bytes_per_task: int = SOURCE_BYTES_PER_TASK,
) -> DataFrame:
    """Fit a separate model for every source with enough rows, and label its distinct titles.

    Sources of up to ``bytes_per_task`` bytes are fitted in parallel, each within one task. Larger
    sources use a distributed fit with shared scans. Both paths produce the same topics.
    """
    vectors = materialize_title_vectors(
        deduplicate_titles(headlines.dropna(subset="source"), "source")
    )
    large_sources = prepare_lookup(
        vectors.groupBy("source")
        .agg(F.sum(row_bytes(vectors)).alias("size"))
        .filter(F.col("size") > bytes_per_task)
    )

    spark = headlines.sparkSession
    large_source_topics = BatchTable(
        spark, new_scratch_path(spark, "source-topics"), _SOURCE_TOPIC_SCHEMA
    )
    source_names = (row.source for row in large_sources.toLocalIterator())
    for batch_id, sources in enumerate(batched(source_names, MODELS_PER_PASS)):
        large_source_topics.append(
            _fit_across_tasks(vectors, list(sources), k, seed), batch_id
        )

    small_source_topics = _fit_in_tasks(
        vectors.join(large_sources, "source", "left_anti"), k, seed
    )
    return small_source_topics.unionByName(large_source_topics.read())


def _fit_in_tasks(vectors: DataFrame, k: int, seed: int) -> DataFrame:
    def fit_source(table: pa.Table) -> pa.Table:
        (batch,) = table.combine_chunks().to_batches()
        titles = Titles.of(batch)
        topics = pa.array(fit_in_task(titles, k, seed, MAX_ITERATIONS), pa.int32())
        labelled = table.select(["source", "title", "headlines"]).append_column(
            "topic", topics
        )
        return (
            labelled
            if has_enough_rows(titles.headlines.sum(), k)
            else labelled.slice(0, 0)
        )

    return vectors.groupBy("source").applyInArrow(fit_source, _SOURCE_TOPIC_SCHEMA)


def _fit_across_tasks(
    vectors: DataFrame, sources: list[str], k: int, seed: int
) -> DataFrame:
    indexed_vectors = vectors.filter(F.col("source").isin(sources)).withColumn(
        "owner", F.array_position(F.lit(sources), F.col("source"))
    )
    means = lloyd.compute_centres(
        indexed_vectors.withColumn("topic", F.lit(0)), 1, by="owner"
    )
    initial_models = {
        key: mean.split(k, seed)
        for key, mean in means.items()
        if has_enough_rows(mean.rows, k)
    }
    models = lloyd.refine_centres(
        indexed_vectors, initial_models, MAX_ITERATIONS, by="owner"
    )
    return lloyd.assign_nearest_centres(indexed_vectors, models, by="owner")
