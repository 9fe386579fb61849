"""The standard topic model: an MLlib pipeline that runs k-means on TF-IDF title vectors."""

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledewire.operators import terms
from ledewire.operators.ranking import top_k
from ledewire.workspace import materialize

DEFAULT_NUM_TOPICS = 3
SEED = 42
MAX_ITERATIONS = 20
TOLERANCE = 1e-4
MIN_ROWS_PER_TOPIC = 3
SAMPLES_PER_TOPIC = 10


def has_enough_rows(row_count: int, k: int = DEFAULT_NUM_TOPICS) -> bool:
    """Return whether ``row_count`` headlines are enough to fit ``k`` topics."""
    return row_count >= MIN_ROWS_PER_TOPIC * k


def fit_topic_model(
    headlines: DataFrame, k: int = DEFAULT_NUM_TOPICS, seed: int = SEED
) -> PipelineModel | None:
    """Fit IDF weights and ``k`` centres on all headlines, or return None if there are too few.

    Titles are deduplicated and weighted by row count. The result is a standard ``PipelineModel``
    that supports ``save`` and ``load``.
    """
    titles = terms.deduplicate_titles(headlines)
    vectors = materialize(terms.with_term_frequencies(titles).drop("title"))
    row_count, idf_weights = terms.fit_bucket_weights(vectors)
    if not has_enough_rows(row_count, k):
        return None
    idf_scaler = ElementwiseProduct(
        scalingVec=Vectors.dense(idf_weights),
        inputCol="frequencies",
        outputCol="features",
    )
    k_means = KMeans(
        k=k,
        seed=seed,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
        weightCol="headlines",
        predictionCol="topic",
        # The block solver fails when there are fewer distinct vectors than topics.
        solver="row",
    )
    return PipelineModel(
        [
            *terms.build_term_stages(),
            idf_scaler,
            k_means.fit(idf_scaler.transform(vectors)),
        ]
    )


def assign_topics(headlines: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``topic``, the nearest centre, without a shuffle. Supports streaming DataFrames.

    If ``model`` is None, return an empty DataFrame with the same output columns.
    """
    if model is None:
        return empty_topic_assignments(headlines)
    predictions = model.transform(
        headlines.withColumn(terms.TEXT_COLUMN, terms.title_text())
    )
    return predictions.select(*headlines.columns, "topic")


def empty_topic_assignments(df: DataFrame) -> DataFrame:
    """Return an empty result with a ``topic`` column, for inputs too small to cluster."""
    return df.filter(F.lit(False)).withColumn("topic", F.lit(None).cast("int"))


def cluster_topics(headlines: DataFrame, k: int = DEFAULT_NUM_TOPICS) -> DataFrame:
    """Fit a model and return ``(source, title, topic)`` for every headline."""
    return assign_topics(
        headlines.select("source", "title"), fit_topic_model(headlines, k)
    )


def filter_by_topic(assignments: DataFrame, topic: int) -> DataFrame:
    """Return the headlines assigned to ``topic``."""
    return assignments.filter(F.col("topic") == topic)


def topic_sizes(headline_counts: DataFrame) -> DataFrame:
    """Return ``(topic, headlines)`` by summing ``copies`` per topic."""
    return headline_counts.groupBy("topic").agg(F.sum("copies").alias("headlines"))


def topic_samples(headline_counts: DataFrame, n: int = SAMPLES_PER_TOPIC) -> DataFrame:
    """Return each topic's first ``n`` headlines by source and title, including duplicates."""
    copy_index = F.explode(F.sequence(F.lit(1), F.least("copies", F.lit(n))))
    candidates = headline_counts.withColumn("copies", copy_index).drop("copies")
    return top_k(
        candidates,
        [F.asc_nulls_last("source"), F.asc_nulls_last("title")],
        n,
        ["topic"],
    )


def topic_overview(
    headlines: DataFrame, model: PipelineModel | None, n: int = SAMPLES_PER_TOPIC
) -> DataFrame:
    """Return each topic's samples, with its total row count in ``headlines``.

    Duplicate headlines are assigned a topic once, and sizes and samples reuse those assignments.
    """
    headline_counts = headlines.groupBy("source", "title").agg(
        F.count("*").alias("copies")
    )
    return build_overview_from_counts(assign_topics(headline_counts, model), n)


def build_overview_from_counts(
    headline_counts: DataFrame, n: int = SAMPLES_PER_TOPIC
) -> DataFrame:
    """Build the topic overview from ``(source, title, topic)`` rows weighted by ``copies``."""
    headline_counts = materialize(headline_counts)
    return (
        topic_samples(headline_counts, n)
        .join(topic_sizes(headline_counts), "topic")
        .select("topic", "position", "headlines", "source", "title")
    )
