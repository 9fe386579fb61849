"""Jobs that cluster headlines into topics by their TF-IDF vectors."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledewire.functions.times import DAY, floor_time, utc_date
from ledewire.operators import many_models, stable_topics, terms, topic_model
from ledewire.sources.tables import read_table, spread
from ledewire.streaming import stories as streams
from ledewire.streaming.replay import Replay, backfill
from ledewire.workspace import new_scratch_path


def title_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the distinct titles for clustering and flag stop words."""
    return terms.tokenize_titles(read_table(spark, data_dir, "headlines"))


def tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hashed term frequencies and TF-IDF weights for each distinct title."""
    return terms.tf_idf(read_table(spark, data_dir, "headlines"))


def cluster_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all headlines into three topics."""
    headlines = read_table(spark, data_dir, "headlines").select("source", "title")
    return topic_model.assign_topics(
        spread(headlines), topic_model.fit_topic_model(headlines)
    )


def topic_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's size and ten of its headlines for the dashboard's topic panel."""
    headlines = read_table(spark, data_dir, "headlines")
    return topic_model.topic_overview(headlines, topic_model.fit_topic_model(headlines))


def topic_model_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model with the last day held out, then reload it to label all headlines."""
    headlines = read_table(spark, data_dir, "headlines")
    cutoff_micros = headlines.agg(
        F.unix_micros(floor_time(F.max("polled_at"), DAY))
    ).first()[0]
    is_held_out = F.col("polled_at") >= F.timestamp_micros(F.lit(cutoff_micros or 0))
    dataset = headlines.select("source", "title", is_held_out.alias("held_out"))
    model = topic_model.fit_topic_model(dataset.filter("not held_out"))
    if model is None:
        return topic_model.empty_topic_assignments(dataset)
    model_dir = new_scratch_path(spark, "topic-model")
    model.save(model_dir)
    return topic_model.assign_topics(spread(dataset), PipelineModel.load(model_dir))


def stream_topic_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model, then use it to assign topics to the headline stream."""
    headlines = read_table(spark, data_dir, "headlines").drop("url")
    model = topic_model.fit_topic_model(headlines)
    if model is None:
        return topic_model.empty_topic_assignments(headlines.drop("polled_at"))
    model_dir = new_scratch_path(spark, "topic-model")
    output_dir = new_scratch_path(spark, "topics")
    model.save(model_dir)
    replay = Replay.in_periods(spread(headlines), "polled_at")
    job = streams.stream_topic_assign(
        replay.stream.drop("polled_at"), model_dir, output_dir
    )
    return backfill(job, replay)


def topic_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and evaluate models with one to six topics, to help choose the topic count."""
    return many_models.topic_count_sweep(read_table(spark, data_dir, "headlines"))


def source_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate three-topic model per source to find source-specific topics."""
    return many_models.source_topics(read_table(spark, data_dir, "headlines"))


def reproducible_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the titles into three topics deterministically."""
    return stable_topics.reproducible_topics(read_table(spark, data_dir, "headlines"))


def topic_members(
    spark: SparkSession, data_dir: str, topic: int | None = None
) -> DataFrame:
    """Return all headlines assigned to one reproducible topic, by default the largest."""
    return stable_topics.reproducible_members(
        read_table(spark, data_dir, "headlines"), topic
    )


def topic_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each reproducible topic with its ten most representative keywords."""
    return stable_topics.topic_labels(reproducible_topics(spark, data_dir))


def topic_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reproducible topic's share of headlines per hour."""
    return stable_topics.topic_hourly_volume(read_table(spark, data_dir, "headlines"))


def topic_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit each day's topics from the previous day and count the reassigned headlines."""
    headlines = read_table(spark, data_dir, "headlines")
    history = stable_topics.TopicHistory(
        spark, new_scratch_path(spark, "topic-history")
    )
    for (day,) in sorted(headlines.select(utc_date("polled_at")).distinct().collect()):
        history.refresh(headlines, day)
    return history.movements()
