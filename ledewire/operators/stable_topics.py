"""Topic clustering with IDs that are stable across runs, cluster layouts and daily refits."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledewire.functions.times import DAY, EPOCH, utc_hour
from ledewire.operators import lloyd
from ledewire.operators.keywords import (
    TOP_KEYWORDS,
    distinctive_keywords,
    title_keyword_counts,
)
from ledewire.operators.terms import (
    deduplicate_titles,
    with_term_frequencies,
    title_text,
    materialize_title_vectors,
)
from ledewire.operators.topic_model import (
    MAX_ITERATIONS,
    DEFAULT_NUM_TOPICS,
    has_enough_rows,
    build_overview_from_counts,
    filter_by_topic,
)
from ledewire.sources.stored import VERSION_COLUMN, BatchTable
from ledewire.workspace import prepare_lookup, materialize

REFRESH_ITERATIONS = 5


def reproducible_topics(headlines: DataFrame, k: int = DEFAULT_NUM_TOPICS) -> DataFrame:
    """Return ``(title, topic, headlines)`` per distinct title; empty if there are too few rows.

    Initialization is deterministic: a title's initial topic comes from its lowest hash bucket.
    """
    return _cluster_titles(deduplicate_titles(headlines), k)


def reproducible_members(
    headlines: DataFrame, topic: int | None = None, k: int = DEFAULT_NUM_TOPICS
) -> DataFrame:
    """Return ``(source, title, topic)`` for every headline in one topic.

    Defaults to the topic with the most rows, breaking ties by lowest topic ID.
    """
    titles = materialize(reproducible_topics(headlines, k))
    if topic is None:
        sizes = titles.groupBy("topic").agg(F.sum("headlines").alias("rows"))
        topic = sizes.agg(F.min_by("topic", F.struct(-F.col("rows"), "topic"))).first()[
            0
        ]
    return _with_topics(
        headlines.select("source", "title"), filter_by_topic(titles, topic)
    )


def reproducible_overview(
    headline_counts: DataFrame, k: int = DEFAULT_NUM_TOPICS
) -> DataFrame:
    """Return topic sizes and samples from distinct ``(source, title)`` rows with ``copies``."""
    titles = headline_counts.groupBy(title_text().alias("title")).agg(
        F.sum("copies").alias("headlines")
    )
    return build_overview_from_counts(
        _with_topics(headline_counts, _cluster_titles(titles, k))
    )


def topic_labels(titles: DataFrame, n: int = TOP_KEYWORDS) -> DataFrame:
    """Label each topic from :func:`reproducible_topics` with its top ``n`` distinctive keywords."""
    return distinctive_keywords(
        title_keyword_counts(titles, ["topic"]), "topic", n
    ).drop("total")


def topic_hourly_volume(headlines: DataFrame, k: int = DEFAULT_NUM_TOPICS) -> DataFrame:
    """Return each reproducible topic's ``count`` and ``share`` per publication hour."""
    # Rows without a timestamp are included in the fit under a null hour.
    hourly = headlines.withColumn("hour", utc_hour("ts"))
    vectors = materialize_title_vectors(deduplicate_titles(hourly, "hour")).drop(
        "title"
    )
    model = _fit_centres(vectors, _initial_topic(k), k, MAX_ITERATIONS)
    return (
        lloyd.assign_nearest_centres(vectors.dropna(subset="hour"), model)
        .groupBy("hour", "topic")
        .agg(F.sum("headlines").alias("count"))
        .withColumn(
            "share", F.col("count") / F.sum("count").over(Window.partitionBy("hour"))
        )
    )


class TopicHistory:
    """Versioned topic refits, persisted so that each can warm-start from the previous one."""

    def __init__(self, spark: SparkSession, path: str, k: int = DEFAULT_NUM_TOPICS):
        schema = (
            "day date, title string, headlines bigint, topic int, previous_topic int, "
            "vector struct<buckets: array<int>, counts: array<int>>"
        )
        self.refits = BatchTable(spark, path, schema)
        self._k = k

    def refresh(self, headlines: DataFrame, day: date) -> bool:
        """Refit on all rows polled by the end of ``day`` and return whether a refit was stored.

        The input must be complete through ``day``. Refits are versioned by day number. Days that
        were already processed or have too few rows are skipped.
        """
        day_number = (day - EPOCH.date()).days
        latest_version = self.refits.latest()
        new_headlines = headlines.filter(
            F.col("polled_at") < EPOCH + (day_number + 1) * DAY
        )
        if latest_version is not None:
            if day_number <= latest_version:
                return False
            new_headlines = new_headlines.filter(
                F.col("polled_at") >= EPOCH + (latest_version + 1) * DAY
            )
        return self.refit(new_headlines, day, day_number)

    def refit(self, new_headlines: DataFrame, day: date, version: int) -> bool:
        """Merge new headlines into the latest version and refit, unless there are too few rows.

        Existing titles are loaded with their stored vectors and start in their previous topic.
        """
        vector = F.struct("buckets", "counts").alias("vector")
        vectors = materialize(
            with_term_frequencies(deduplicate_titles(new_headlines))
            .select("title", "headlines", vector)
            .unionByName(self.refits.read_latest(), allowMissingColumns=True)
            .groupBy("title", "vector")
            .agg(
                F.sum("headlines").alias("headlines"),
                F.max("topic").alias("previous_topic"),
            )
            .select("*", "vector.*")
        )
        initial_topic = F.coalesce("previous_topic", _initial_topic(self._k))
        model = _fit_centres(vectors, initial_topic, self._k, REFRESH_ITERATIONS)
        assignments = lloyd.assign_nearest_centres(vectors, model).withColumn(
            "day", F.lit(day)
        )
        return bool(model) and self.refits.append(assignments, version)

    def movements(self) -> DataFrame:
        """Count ``headlines`` per refit ``day`` and topic, and those ``moved`` in from another."""
        moved = F.when(
            F.col("topic") != F.col("previous_topic"), F.col("headlines")
        ).otherwise(0)
        return (
            self.refits.read_with_version()
            .groupBy(VERSION_COLUMN, "day", "topic")
            .agg(F.sum("headlines").alias("headlines"), F.sum(moved).alias("moved"))
            .drop(VERSION_COLUMN)
        )


def _cluster_titles(titles: DataFrame, k: int) -> DataFrame:
    vectors = materialize_title_vectors(titles)
    assignments = lloyd.assign_nearest_centres(
        vectors, _fit_centres(vectors, _initial_topic(k), k, MAX_ITERATIONS)
    )
    return assignments.select("title", "topic", "headlines")


def _with_topics(df: DataFrame, titles: DataFrame) -> DataFrame:
    """Add ``topic`` by inner-joining to the clustered ``titles``."""
    topics = prepare_lookup(titles.select(F.col("title").alias("clustered"), "topic"))
    return df.join(topics, title_text() == F.col("clustered")).drop("clustered")


def _initial_topic(k: int) -> Column:
    return F.coalesce(F.array_min("buckets") % k, F.lit(0))


def _fit_centres(
    vectors: DataFrame, initial_topic: Column, k: int, iterations: int
) -> lloyd.Models:
    """Return the centres for the final assignment step; empty if there are too few rows."""
    model = lloyd.compute_centres(vectors.withColumn("topic", initial_topic), k)
    if not model or not has_enough_rows(model[0].rows, k):
        return {}
    return lloyd.refine_centres(vectors, model, iterations - 1)
