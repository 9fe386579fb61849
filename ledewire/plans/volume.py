"""Jobs that measure headline volume and arrival lag."""

from pyspark.sql import DataFrame, SparkSession

from ledewire.operators import sketches, volume
from ledewire.plans import sql
from ledewire.sources.tables import read_table
from ledewire.streaming import counts
from ledewire.streaming.replay import Replay, backfill
from ledewire.workspace import new_scratch_path


def rank_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sources by headline count."""
    return volume.rank_sources(
        volume.count_by_source(read_table(spark, data_dir, "headlines"))
    )


RANK_SOURCES_SQL = """
    SELECT source, count(*) AS count,
           (row_number() OVER (ORDER BY count(*) DESC, source NULLS LAST))::INT AS position
    FROM headlines GROUP BY source
"""


def hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count headlines per hour of publish time."""
    return volume.hourly_volume(
        volume.count_by_window(read_table(spark, data_dir, "headlines"))
    )


HOURLY_VOLUME_SQL = f"""
    SELECT hour, count(*) AS count FROM {sql.HEADLINES} WHERE ts IS NOT NULL GROUP BY hour
"""


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each source's headlines over two hours late, and those the watermark would drop."""
    return volume.late_arrival_report(read_table(spark, data_dir, "headlines"))


LATE_ARRIVAL_REPORT_SQL = f"""
    SELECT source, count(*) AS headlines, count(*) FILTER (ts IS NULL) AS no_time,
           count(*) FILTER (ts + INTERVAL 2 HOUR < front) AS late,
           count(*) FILTER (hour + INTERVAL 3 HOUR <= front) AS lost
    FROM (SELECT *, max(ts) OVER (ORDER BY epoch_us(polled_at)
                                  RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
          FROM {sql.HEADLINES})
    GROUP BY source
"""


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each source's median and tail arrival lag, to help choose a watermark delay."""
    return sketches.arrival_lag_quantiles(read_table(spark, data_dir, "headlines"))


def stream_source_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a stored table of headline counts per source and hour, including late rows."""
    headlines = read_table(spark, data_dir, "headlines").select(
        "source", "ts", "polled_at"
    )
    replay = Replay.in_periods(headlines, "polled_at")
    return backfill(
        counts.stream_source_volume(replay.stream, new_scratch_path(spark, "volume")),
        replay,
    )


STREAM_SOURCE_VOLUME_SQL = f"""
    SELECT source, hour, count(*) AS count FROM {sql.HEADLINES} GROUP BY ALL
"""


def stream_drop_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit final hourly counts in daily batches, dropping rows whose window has already closed."""
    headlines = read_table(spark, data_dir, "headlines").select("ts", "polled_at")
    replay = Replay.day_by_day(headlines, "polled_at")
    return backfill(
        counts.stream_drop_late(replay.stream, new_scratch_path(spark, "hours")), replay
    )


STREAM_DROP_LATE_SQL = f"""
    WITH days AS (
        SELECT day, max(max(ts)) OVER () AS newest,
               max(max(ts)) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                   AS newest_before
        FROM {sql.HEADLINES} GROUP BY day)
    SELECT hour, count(*) AS count
    FROM {sql.HEADLINES} JOIN days USING (day)
    WHERE hour + INTERVAL 3 HOUR <= newest
      AND (newest_before IS NULL OR hour + INTERVAL 3 HOUR > newest_before)
    GROUP BY hour
"""
