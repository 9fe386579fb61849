"""Continuous tailing of the headline log, with a per-trigger cost independent of its history."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledewire.functions.times import DAY
from ledewire.sources.headline_log import stream_sightings
from ledewire.streaming.replay import process_all_available
from ledewire.streaming.sinks import stopping

TRIGGER_INTERVAL = "1 second"
FULL_SCAN_INTERVAL_SECONDS = int(DAY.total_seconds())


def tail_log(
    spark: SparkSession,
    log_dir: str,
    start_queries: Callable[[DataFrame], Iterable[StreamingQuery]],
    max_files: int | None = None,
) -> None:
    """Run the queries from ``start_queries`` on the sightings stream until one stops or fails.

    The queries normally scan only the recent part of the log. On startup and then once a day, they
    run against the full log until caught up, so each file is processed once wherever it is written.
    """
    while True:
        with stopping(
            start_queries(stream_sightings(spark, log_dir, max_files))
        ) as queries:
            process_all_available(queries)
            if not all(query.isActive for query in queries):
                return
        spark.streams.resetTerminated()
        with stopping(
            start_queries(stream_sightings(spark, log_dir, max_files, recent=True))
        ):
            if spark.streams.awaitAnyTermination(FULL_SCAN_INTERVAL_SECONDS):
                return
