"""Backfill: replay a stored table through an unmodified streaming job, in arrival order."""

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledewire.functions.times import EPOCH, utc_date
from ledewire.sources import folders
from ledewire.sources.headline_log import NO_AGE_LIMIT
from ledewire.streaming.sinks import StreamingJob, stopping
from ledewire.workspace import new_scratch_path

DEFAULT_NUM_PERIODS = 3
_PERIOD_COLUMN = "period"


def compute_period_cutoffs(
    rows: DataFrame, time_column: str, periods: int = DEFAULT_NUM_PERIODS
) -> list[datetime]:
    """Split the range of ``time_column`` into equal periods and return the inclusive end of each."""
    min_micros, max_micros = rows.agg(
        F.unix_micros(F.min(time_column)), F.unix_micros(F.max(time_column))
    ).first()
    if min_micros is None:
        return []
    cutoffs = {
        min_micros + (max_micros - min_micros) * i // periods
        for i in range(1, periods + 1)
    }
    return [EPOCH + timedelta(microseconds=cutoff) for cutoff in sorted(cutoffs)]


class Replay:
    """Replays a table as a ``stream``, one period at a time.

    All periods are staged in one pass. A period's files then move to the source directory together,
    so each period forms one micro-batch that is read by as many tasks as it needs.
    """

    def __init__(self, rows: DataFrame, period: Column):
        self._spark = rows.sparkSession
        scratch_dir = new_scratch_path(self._spark, "replay")
        self._waiting = f"{scratch_dir}/waiting"
        self._watched = f"{scratch_dir}/watched"
        rows.withColumn(_PERIOD_COLUMN, period).write.partitionBy(
            _PERIOD_COLUMN
        ).parquet(self._waiting)
        self._periods = folders.partition_numbers(
            self._spark, self._waiting, _PERIOD_COLUMN
        )
        folders.ensure_folder(self._spark, self._watched)
        reader = self._spark.readStream.schema(rows.schema).option(
            "recursiveFileLookup", "true"
        )
        self.stream = reader.options(**NO_AGE_LIMIT).parquet(self._watched)

    @classmethod
    def in_periods(
        cls,
        rows: DataFrame,
        time_column: str,
        cutoffs: Sequence[datetime] | None = None,
    ) -> "Replay":
        """Replay in equal periods of ``time_column``, or in periods ending at the given ``cutoffs``."""
        cutoffs = (
            compute_period_cutoffs(rows, time_column) if cutoffs is None else cutoffs
        )
        return cls(
            rows,
            sum(
                ((F.col(time_column) > cutoff).cast("int") for cutoff in cutoffs[:-1]),
                F.lit(0),
            ),
        )

    @classmethod
    def day_by_day(cls, rows: DataFrame, time_column: str) -> "Replay":
        """Replay one UTC day of ``time_column`` at a time."""
        return cls(rows, F.unix_date(utc_date(time_column)))

    def release(self) -> bool:
        """Release the next period to the stream. Return False if none is left."""
        if not self._periods:
            return False
        period = self._periods.pop(0)
        staged_path = f"{self._waiting}/{_PERIOD_COLUMN}={period}"
        folders.reveal(self._spark, staged_path, f"{self._watched}/{period}")
        return True

    def release_all(self) -> None:
        """Release all remaining periods to the stream at once."""
        while self.release():
            pass


def process_all_available(queries: Iterable[StreamingQuery]) -> None:
    """Block until the queries have processed all available input."""
    for query in queries:
        query.processAllAvailable()


def replay_remaining(queries: Iterable[StreamingQuery], *replays: Replay) -> None:
    """Release and process the remaining periods one at a time, then stop the queries."""
    with stopping(queries) as queries:
        process_all_available(queries)
        while sum(replay.release() for replay in replays):
            process_all_available(queries)


def backfill(job: StreamingJob, *replays: Replay) -> DataFrame:
    """Replay the remaining input through a job and return its output."""
    replay_remaining([job.query], *replays)
    return job.read()


def run_to_completion(job: StreamingJob, *replays: Replay) -> DataFrame:
    """Replay the remaining input, finalize the job to flush pending rows, and return its output."""
    replay_remaining([job.query], *replays)
    job.finish()
    return job.read()
