"""Streaming jobs for incoming headlines: story deduplication, entity matching and topic assignment."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledewire.operators.entities import build_entity_matcher, flag_headlines
from ledewire.operators.stories import STORY_KEY, story_sightings
from ledewire.operators.topic_model import assign_topics
from ledewire.sources.stored import CompactingTable
from ledewire.streaming.sinks import StreamingJob, append_sink, batch_sink


def open_new_story_table(spark: SparkSession, path: str) -> CompactingTable:
    """Open the output of :func:`stream_new_stories`, from any process."""
    schema = (
        "source string, url string, title string, ts timestamp, first_seen timestamp"
    )
    return CompactingTable(spark, path, schema)


def stream_new_stories(headlines: DataFrame, path: str, **trigger) -> StreamingJob:
    """Append the first occurrence of each story as ``(source, url, title, ts, first_seen)``.

    ``dropDuplicates`` would keep an arbitrary row and shuffle every duplicate. An aggregation picks
    the earliest row and combines duplicates before the shuffle. A story is new as long as it has
    appeared in only one batch.
    """
    sort_key = F.struct(
        "polled_at", F.col("ts").isNull(), "ts", F.col("title").isNull(), "title"
    )
    new_stories = (
        story_sightings(headlines)
        # In a stream this is the batch timestamp, which stays the same if the batch is retried.
        .withColumn("batch", F.current_timestamp())
        .groupBy(*STORY_KEY)
        .agg(
            F.min(sort_key).alias("first"),
            (F.min("batch") == F.max("batch")).alias("new"),
        )
        .filter("new")
        .select(
            *STORY_KEY,
            "first.title",
            "first.ts",
            F.col("first.polled_at").alias("first_seen"),
        )
    )
    table = open_new_story_table(headlines.sparkSession, path)
    return batch_sink(new_stories, path, table.append, table.read, **trigger)


def open_match_table(spark: SparkSession, path: str) -> CompactingTable:
    """Open the output of :func:`stream_match_headlines`, from any process."""
    schema = "headline string, source string, ts timestamp, polled_at timestamp"
    return CompactingTable(spark, path, f"{schema}, entity_match string")


def stream_match_headlines(
    headlines: DataFrame, events: DataFrame, path: str, **trigger
) -> StreamingJob:
    """Append incoming headlines that mention an entity present in ``events`` when the job started."""
    matcher = build_entity_matcher(events)
    table = open_match_table(headlines.sparkSession, path)

    def write_batch(batch_df: DataFrame, batch_id: int) -> bool:
        return table.append(
            flag_headlines(batch_df, matcher, keep=["ts", "polled_at"]), batch_id
        )

    return batch_sink(headlines, path, write_batch, table.read, **trigger)


def stream_topic_assign(
    headlines: DataFrame, model_dir: str, path: str, **trigger
) -> StreamingJob:
    """Append incoming headlines with the ``topic`` predicted by a saved model, without refitting."""
    return append_sink(
        assign_topics(headlines, PipelineModel.load(model_dir)), path, **trigger
    )
