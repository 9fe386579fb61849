"""Durable, exactly-once streaming sinks."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledewire.sources import folders
from ledewire.sources.stored import KeyedTable

_STREAMING = "org.apache.spark.sql.execution.streaming"
_STATE_PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"
# RocksDB keeps state on the executors' disks, so state can exceed executor memory.
_STATE_DEFAULTS = {
    _STATE_PROVIDER_SETTING: f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # With this format, a join keeps one state store per partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
# On a local disk, Spark's default checkpoint file manager spawns a shell command for every rename.
_LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


class StreamingJob(NamedTuple):
    """A started streaming query and a function that reads its current output.

    Once the query is permanently stopped, ``finish`` flushes output that was waiting for later rows.
    """

    query: StreamingQuery
    read: Callable[[], DataFrame]
    finish: Callable[[], None] = lambda: None


def append_sink(rows: DataFrame, path: str, **trigger) -> StreamingJob:
    """Append finalized rows to Parquet through Spark's transactional file sink."""
    spark = rows.sparkSession
    query = _start_query(
        spark, rows.writeStream.format("parquet").option("path", path), path, trigger
    )
    return StreamingJob(query, lambda: spark.read.schema(rows.schema).parquet(path))


def batch_sink(
    rows: DataFrame,
    path: str,
    store: Callable[[DataFrame, int], bool],
    read_output: Callable[[], DataFrame],
    view_name: str | None = None,
    **trigger,
) -> StreamingJob:
    """Pass each micro-batch's new or updated rows and its batch ID to ``store``.

    ``store`` returns False for a batch it has already committed. If ``view_name`` is set, the result
    of ``read_output`` is registered as a temp view at startup and refreshed after every batch.
    """

    def refresh_view() -> None:
        if view_name is not None:
            read_output().createOrReplaceTempView(view_name)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not store(batch_df, batch_id):
            # Spark's state store only advances if the retried batch is fully evaluated.
            batch_df.write.format("noop").mode("append").save()
        refresh_view()

    refresh_view()
    writer = rows.writeStream.outputMode("update").foreachBatch(process_batch)
    return StreamingJob(
        _start_query(rows.sparkSession, writer, path, trigger), read_output
    )


def upsert_sink(
    aggregate_df: DataFrame, table: KeyedTable, view_name: str | None = None, **trigger
) -> StreamingJob:
    """Keep a stored table in sync with a streaming aggregate by upserting the changed rows."""
    return batch_sink(
        aggregate_df, table.path, table.upsert, table.read, view_name, **trigger
    )


def find_active_query(spark: SparkSession, path: str) -> StreamingQuery | None:
    """Return the session's active query that writes to ``path``, if there is one."""
    return next((query for query in spark.streams.active if query.name == path), None)


@contextmanager
def stopping(queries: Iterable[StreamingQuery]) -> Iterator[list[StreamingQuery]]:
    """Stop ``queries`` when the block exits, even on error."""
    queries = list(queries)
    try:
        yield queries
    finally:
        for query in queries:
            query.stop()


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, path: str, trigger: Mapping
) -> StreamingQuery:
    defaults = {}
    if spark.conf.get(_STATE_PROVIDER_SETTING, None) is None:
        defaults |= _STATE_DEFAULTS
    if folders.is_on_local_disk(spark, path):
        defaults |= _LOCAL_DISK_DEFAULTS
    if spark.sparkContext.master.startswith("local"):
        # AQE never coalesces state partitions, and the default of 200 overloads a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    if trigger:
        writer = writer.trigger(**trigger)
    with _temporary_conf_defaults(spark, defaults):
        return (
            writer.queryName(path)
            .option("checkpointLocation", f"{path}/_checkpoint")
            .start()
        )


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` to unset config keys so that a new query inherits them."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
