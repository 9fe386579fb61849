"""Streaming jobs that ingest feed polls into the log and monitor feed health."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledewire.operators.feed_health import feed_health
from ledewire.operators.ingest import ingest, poll_feeds, polled_headlines
from ledewire.sources import folders
from ledewire.sources.fetchers import Fetcher, build_recorded_fetcher
from ledewire.sources.headline_log import scan_headlines, write_headlines
from ledewire.sources.stored import VERSION_COLUMN, KeyedTable
from ledewire.streaming.sinks import StreamingJob, batch_sink
from ledewire.workspace import cached

POLL_INTERVAL = "60 seconds"

_HEALTH_SCHEMA = "url string, polls bigint, failures bigint, failing_streak bigint, last_success_at timestamp"


def start_polling(
    registry: DataFrame,
    fetcher_factory: Callable[[int], Fetcher],
    log_dir: str,
    state_dir: str,
    interval: str = POLL_INTERVAL,
    salvage: bool = False,
) -> StreamingJob:
    """Poll the registered feeds every ``interval`` and append to the log until stopped.

    Each micro-batch polls once, using ``fetcher_factory(batch_id)``. Batch IDs continue across
    restarts and each batch is written exactly once. Reports are written to ``<state_dir>/reports``.
    """
    spark = registry.sparkSession
    folders.ensure_folder(spark, log_dir)

    def poll(_: DataFrame, batch_id: int) -> bool:
        batch_name = _batch_name(spark, batch_id)
        ingest(
            registry,
            fetcher_factory(batch_id),
            log_dir,
            f"{state_dir}/reports",
            batch_name,
            salvage,
        )
        return True

    rate_stream = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    read_log = partial(scan_headlines, spark, log_dir)
    return batch_sink(rate_stream, state_dir, poll, read_log, processingTime=interval)


def stream_ingest(
    polls: DataFrame, registry: DataFrame, log_dir: str, state_dir: str, **trigger
) -> StreamingJob:
    """Append headlines from polls fetched by another process to the log, exactly once."""
    spark = polls.sparkSession
    folders.ensure_folder(spark, log_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> bool:
        headlines = polled_headlines(
            poll_feeds(registry, build_recorded_fetcher(batch))
        )
        return write_headlines(headlines, log_dir, _batch_name(spark, batch_id))

    return batch_sink(
        polls,
        state_dir,
        write_batch,
        partial(scan_headlines, spark, log_dir),
        **trigger,
    )


def open_feed_health_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the output table of :func:`stream_feed_health` from any process."""
    return KeyedTable(spark, path, _HEALTH_SCHEMA, ["url"], _merge_health)


def stream_feed_health(
    outcomes: DataFrame, path: str, name: str = "feed_health", **trigger
) -> StreamingJob:
    """Publish health metrics per URL after every batch. Batches must arrive in fetch order.

    ``outcomes`` is a stream of ``poll_outcomes``, so it does not need to carry the feed payloads.
    Each batch is aggregated separately and the partial aggregates are merged, so the polls of a
    high-volume URL are never collected in a single task.
    """
    table = open_feed_health_table(outcomes.sparkSession, path)

    def write_batch(batch: DataFrame, batch_id: int) -> bool:
        with cached(batch):
            return table.upsert(feed_health(batch), batch_id)

    return batch_sink(outcomes, path, write_batch, table.read, name, **trigger)


def _batch_name(spark: SparkSession, batch_id: int) -> str:
    """Build a batch name from the streaming query ID and the batch ID.

    This makes replayed batches idempotent while letting other queries write to the same log.
    """
    query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"{query_id}-{batch_id}"


def _merge_health(summaries: DataFrame) -> DataFrame:
    success_version = F.when(
        F.col("last_success_at").isNotNull(), F.col(VERSION_COLUMN)
    )
    has_later_success = F.col(VERSION_COLUMN) < F.max(success_version).over(
        Window.partitionBy("url")
    )
    open_streak = F.when(has_later_success, 0).otherwise(F.col("failing_streak"))
    return (
        summaries.withColumn("open_streak", open_streak)
        .groupBy("url")
        .agg(
            F.sum("polls").alias("polls"),
            F.sum("failures").alias("failures"),
            F.sum("open_streak").alias("failing_streak"),
            F.max("last_success_at").alias("last_success_at"),
        )
    )
