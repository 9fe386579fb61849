"""Buffered state for streams whose rows wait for another stream or for their hourly window to end.

Each batch is stored once, with the high-water mark (``front``) of each side: its maximum event time
so far. High-water marks never decrease, so a binary search finds the batches that are still
relevant, and older ones are never read again. The buffer is an ordinary table, so queries on it are
planned and partitioned again for every batch.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledewire.sources import folders
from ledewire.sources.stored import VERSION_COLUMN, BatchTable
from ledewire.streaming.sinks import StreamingJob, batch_sink

# Times are microseconds since the epoch. These sentinels lie outside the range of real timestamps.
NEVER, FOREVER = -(2**62), 2**62


class EventTimeProgress(NamedTuple):
    """One side's high-water mark, minimum event time in the batch and cumulative late row count."""

    front: int = NEVER
    oldest: int = FOREVER
    late_rows: int = 0


class StreamBuffer:
    """Persisted batches of rows with a ``side``, an event time ``at`` and ``payload_ddl`` columns."""

    def __init__(
        self, spark: SparkSession, path: str, sides: tuple[str, ...], payload_ddl: str
    ):
        schema = StructType.fromDDL(
            f"side string, at bigint, late boolean, {payload_ddl}"
        )
        self._spark, self._sides = spark, sides
        self._batches = BatchTable(spark, f"{path}/inbox", schema)
        self.path = path

    def receive(self, rows: DataFrame, batch_id: int, max_delay: int = FOREVER) -> None:
        """Store a batch. Rows more than ``max_delay`` behind their side's high-water mark are late."""
        side = F.col("side")
        event_time = F.col("at")
        previous_progress = self.progress(batch_id - 1)
        is_late, metrics = F.lit(False), []
        for side_name, progress in previous_progress.items():
            side_event_time = F.when(side == side_name, event_time)
            is_late |= (side == side_name) & (event_time < progress.front - max_delay)
            high_water_mark = F.greatest(F.max(side_event_time), F.lit(progress.front))
            min_event_time = F.least(F.min(side_event_time), F.lit(FOREVER))
            late_count = (
                F.count_if((side == side_name) & F.col("late")) + progress.late_rows
            )
            metrics.append(
                F.array(high_water_mark, min_event_time, late_count).alias(side_name)
            )

        def write_batch(batch_dir: str) -> None:
            observation = Observation()
            rows.withColumn("late", is_late).observe(
                observation, *metrics
            ).write.parquet(batch_dir)
            self._record(batch_dir, observation.get)

        self._publish(batch_id, write_batch)

    def close(self) -> int:
        """Mark the end of input by writing an empty final batch, and return its batch ID."""
        if not self.closed():
            final_progress = {
                side: progress._replace(front=FOREVER)
                for side, progress in self.progress().items()
            }
            self._publish(
                self._last() + 1,
                lambda batch_dir: self._record(batch_dir, final_progress),
            )
        return self._last()

    def closed(self) -> bool:
        """Return whether :meth:`close` has been called."""
        return all(progress.front == FOREVER for progress in self.progress().values())

    def progress(self, batch_id: int | None = None) -> dict[str, EventTimeProgress]:
        """Return each side's event-time progress as of ``batch_id``, by default the latest batch."""
        batch_id = self._last() if batch_id is None else batch_id
        if batch_id < 0:
            return dict.fromkeys(self._sides, EventTimeProgress())
        text = folders.read_text(
            self._spark, f"{self._batches.path}/{VERSION_COLUMN}={batch_id}/_progress"
        )
        return {
            side: EventTimeProgress(*metrics)
            for side, metrics in json.loads(text).items()
        }

    def read(self, side: str, start_time: int, batch_id: int) -> DataFrame:
        """Read one side of batch ``batch_id``, flagged ``new``, and earlier rows from ``start_time`` on.

        Late rows are excluded.
        """
        first_batch_id = bisect_left(
            range(batch_id), start_time, key=lambda n: self.progress(n)[side].front
        )
        rows = self._batches.read_with_version(range(first_batch_id, batch_id + 1))
        rows = rows.withColumn("new", F.col(VERSION_COLUMN) == batch_id)
        predicate = (
            (F.col("side") == side)
            & ~F.col("late")
            & (F.col("new") | (F.col("at") >= start_time))
        )
        return rows.filter(predicate).drop("side", "late", VERSION_COLUMN)

    def front_before(self, side: str, cutoff: int, batch_id: int) -> int:
        """Return the side's last high-water mark before ``batch_id`` that is at most ``cutoff``."""
        next_batch_id = bisect_right(
            range(batch_id), cutoff, key=lambda n: self.progress(n)[side].front
        )
        return self.progress(next_batch_id - 1)[side].front

    def _last(self) -> int:
        return (
            folders.count_sequential_partitions(
                self._spark, self._batches.path, VERSION_COLUMN
            )
            - 1
        )

    def _publish(self, batch_id: int, write_batch: Callable[[str], None]) -> None:
        folders.write_atomically(
            self._spark, self._batches.path, f"{VERSION_COLUMN}={batch_id}", write_batch
        )

    def _record(
        self, batch_dir: str, progress: Mapping[str, EventTimeProgress]
    ) -> None:
        folders.write_text(self._spark, f"{batch_dir}/_progress", json.dumps(progress))


def buffered_sink(
    rows: DataFrame,
    buffer: StreamBuffer,
    buffer_batch: Callable[[DataFrame, int], None],
    process_batch: Callable[[int], None],
    read_output: Callable[[], DataFrame],
    **trigger,
) -> StreamingJob:
    """Write each batch to the buffer with ``buffer_batch``, then pass its ID to ``process_batch``.

    Both callbacks may be retried for the last batch. Finishing the job flushes all pending rows,
    after which it cannot be restarted.
    """
    if buffer.closed():
        raise ValueError(
            f"The job in {buffer.path} was finished; start the next in a new folder."
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> bool:
        buffer_batch(batch_df, batch_id)
        process_batch(batch_id)
        return True

    job = batch_sink(rows, buffer.path, write_batch, read_output, **trigger)
    return job._replace(finish=lambda: process_batch(buffer.close()))
