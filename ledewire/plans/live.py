"""Jobs for the three live tables: headline counts by source, hour and keyword."""

from pyspark.sql import DataFrame, SparkSession

from ledewire.plans import sql
from ledewire.plans.headline_log import SCAN_HEADLINE_LOG_SQL
from ledewire.sources import headline_log
from ledewire.sources.tables import read_table, read_tables, spread
from ledewire.streaming import live_tables as tables
from ledewire.streaming.dashboard import refresh_dashboard
from ledewire.streaming.replay import Replay, replay_remaining
from ledewire.workspace import new_scratch_path


def _replay_headlines(spark: SparkSession, data_dir: str) -> Replay:
    headlines = read_table(spark, data_dir, "headlines").drop("url")
    return Replay.in_periods(spread(headlines), "polled_at")


def _write_raw_log(spark: SparkSession, data_dir: str) -> str:
    log_dir = new_scratch_path(spark, "log")
    headline_log.write_lines(
        spread(read_table(spark, data_dir, "log_lines"), "line_id"), log_dir
    )
    return log_dir


def live_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw lines from a log directory and return the three live tables once caught up."""
    tables.catch_up_live_tables(
        spark, _write_raw_log(spark, data_dir), new_scratch_path(spark, "live")
    )
    return tables.read_all_live_counts(spark)


LIVE_TABLES_SQL = sql.live_counts_query(f"({SCAN_HEADLINE_LOG_SQL})")


def live_tables_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the live queries midway, release the remaining input, and restart with counts intact."""
    replay = _replay_headlines(spark, data_dir)
    state_dir = new_scratch_path(spark, "live")
    replay.release()
    replay_remaining(tables.start_live_tables(replay.stream, state_dir))
    replay.release_all()
    replay_remaining(tables.start_live_tables(replay.stream, state_dir))
    return tables.read_all_live_counts(spark)


LIVE_TABLES_RESTART_SQL = sql.live_counts_query(sql.HEADLINES)


def dashboard_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the headlines into the live tables and read the dashboard's three panels from them."""
    replay = _replay_headlines(spark, data_dir)
    replay_remaining(
        tables.start_live_tables(replay.stream, new_scratch_path(spark, "live")), replay
    )
    return tables.dashboard_panels(spark)


DASHBOARD_PANELS_SQL = f"""
    SELECT CASE table_name WHEN 'by_source' THEN 'sources' WHEN 'by_window' THEN 'hours'
                ELSE 'keywords' END AS panel,
           (row_number() OVER (PARTITION BY table_name
                               ORDER BY hour, count DESC, item NULLS LAST))::INT AS position,
           item AS label, hour, count
    FROM ({LIVE_TABLES_RESTART_SQL})
    QUALIFY table_name <> 'top_words' OR position <= 10
"""


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all seven dashboard panels from the raw log and the latest event export."""
    exports = read_tables(spark, data_dir, "export_manifests", "export_archives")
    return refresh_dashboard(
        _write_raw_log(spark, data_dir), new_scratch_path(spark, "live"), *exports
    )
