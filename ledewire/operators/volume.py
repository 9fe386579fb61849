"""Headline volume by source and time. The basic counts also support streaming DataFrames."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledewire.functions.times import HOUR, to_micros, micros_between, utc_hour
from ledewire.operators.ranking import rank_all
from ledewire.operators.running import MAX, RunningTotal, with_running
from ledewire.workspace import prepare_lookup

WATERMARK_DELAY = timedelta(hours=2)


def count_by_source(headlines: DataFrame) -> DataFrame:
    """Return ``(source, count)``; null sources form their own group."""
    return headlines.groupBy("source").count()


def count_by_window(headlines: DataFrame, size: str = "1 hour") -> DataFrame:
    """Return ``(window, count)`` for tumbling windows over ``ts``, excluding null timestamps."""
    return headlines.groupBy(F.window("ts", size)).count()


def with_window_start(counts: DataFrame) -> DataFrame:
    """Replace ``window`` with its start time, ``hour``."""
    passthrough_columns = [column for column in counts.columns if column != "window"]
    return counts.select(F.col("window.start").alias("hour"), *passthrough_columns)


def count_by_source_and_hour(headlines: DataFrame) -> DataFrame:
    """Return ``(source, hour, count)``; null timestamps are counted under a null hour."""
    return headlines.groupBy("source", utc_hour("ts").alias("hour")).count()


def rank_sources(counts: DataFrame) -> DataFrame:
    """Add ``position``, ranking sources by descending count and breaking ties by name."""
    return rank_all(counts, [F.desc("count"), F.asc_nulls_last("source")])


def hourly_volume(counts: DataFrame) -> DataFrame:
    """Convert windowed counts to an ordered time series without filling gaps."""
    return with_window_start(counts).orderBy("hour")


def late_arrival_report(
    headlines: DataFrame, delay: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Report per source how many rows would be late or dropped with a watermark of ``delay``.

    Each row is compared with ``front``, the maximum event time (``ts``) from earlier polls. It is
    ``late`` if its ``ts`` is more than ``delay`` behind ``front``, and ``lost`` if its hourly
    window ends at least ``delay`` before ``front``.
    """
    max_ts_by_poll = headlines.groupBy("polled_at").agg(F.max("ts").alias("newest"))
    running_max_ts = with_running(
        max_ts_by_poll, ["polled_at"], front=RunningTotal(MAX, F.col("newest"))
    )
    is_window_closed = micros_between(utc_hour("ts"), "front") >= to_micros(
        delay + HOUR
    )
    return (
        headlines.join(
            prepare_lookup(running_max_ts.drop("newest")), "polled_at", "left"
        )
        .groupBy("source")
        .agg(
            F.count("*").alias("headlines"),
            F.count_if(F.col("ts").isNull()).alias("no_time"),
            F.count_if(micros_between("ts", "front") > to_micros(delay)).alias("late"),
            F.count_if(is_window_closed).alias("lost"),
        )
    )
