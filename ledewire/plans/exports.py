"""Jobs that process world event export manifests and ZIP archives."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledewire.functions.text import to_number
from ledewire.functions.times import parse_compact_time
from ledewire.operators import entities, events, maintenance
from ledewire.sources import exports
from ledewire.sources.headline_log import parse_headlines
from ledewire.sources.tables import read_table, read_tables, spread
from ledewire.streaming import events as streams
from ledewire.streaming.replay import Replay, backfill, run_to_completion
from ledewire.workspace import new_scratch_path


def _read_manifests_and_archives(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "export_manifests", "export_archives")


def _load_exported_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.load_event_exports(*_read_manifests_and_archives(spark, data_dir))


def select_export_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the event export URL from each manifest."""
    return exports.select_export_url(read_table(spark, data_dir, "export_manifests"))


SELECT_EXPORT_URL_SQL = r"""
    SELECT manifest_id, list_filter(third_fields, lambda f: contains(lower(f), 'export'))[1] AS url
    FROM (SELECT manifest_id,
                 [regexp_extract_all(line, '\S+')[3] FOR line IN string_split(body, chr(10))]
                     AS third_fields
          FROM export_manifests)
    WHERE url IS NOT NULL
"""


def unzip_first_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the lines of each archive's first member, flagging unreadable archives."""
    return exports.unzip_first_member(read_table(spark, data_dir, "export_archives"))


def load_event_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all 61 event columns from every export listed in a manifest."""
    return events.coerce_event_numbers(_load_exported_events(spark, data_dir))


def export_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each manifest's export, report reasons for empty loads, and quarantine bad lines."""
    manifests, archives = _read_manifests_and_archives(spark, data_dir)
    return events.export_load_report(
        manifests, archives, new_scratch_path(spark, "export-quarantine")
    )


def export_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export's top 15 countries by event count, with their average tone."""
    summary = events.country_summary(
        _load_exported_events(spark, data_dir), by=["export_url"]
    )
    return events.top_countries(summary, by=["export_url"])


def export_headline_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match headlines from the raw log against entities from the raw exports."""
    headlines = parse_headlines(
        spread(read_table(spark, data_dir, "log_lines"), "line_id")
    )
    return entities.match_headlines(headlines, _load_exported_events(spark, data_dir))


def event_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the exports into the event history, keeping the latest version of each event."""
    history = maintenance.open_event_history(
        spark, new_scratch_path(spark, "event-history")
    )
    maintenance.upsert_events(
        history, read_table(spark, data_dir, "world_events"), "history"
    )
    maintenance.upsert_events(history, _load_exported_events(spark, data_dir), "export")
    return history.read().select(
        "globaleventid",
        "origin",
        parse_compact_time("dateadded").alias("added_at"),
        F.col("actiongeo_countrycode").alias("country"),
        to_number("avgtone").alias("avgtone"),
    )


def stream_country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running event counts and average tone per country as export archives arrive."""
    replay = Replay.in_periods(
        read_table(spark, data_dir, "export_archives"), "published_at"
    )
    job = streams.stream_country_summary(
        replay.stream, new_scratch_path(spark, "countries")
    )
    return backfill(job, replay)


def stream_export_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match streaming headlines against entities refreshed from the latest export."""
    manifests, archives = _read_manifests_and_archives(spark, data_dir)
    headlines = read_table(spark, data_dir, "headlines").select(
        "source", "title", "polled_at"
    )
    headline_replay = Replay.in_periods(headlines, "polled_at")
    manifest_replay = Replay.in_periods(manifests, "fetched_at")
    load_exports = partial(exports.load_event_exports, archives=archives)
    scratch_dir = new_scratch_path(spark, "matches")
    job = streams.stream_export_matches(
        headline_replay.stream, manifest_replay.stream, load_exports, scratch_dir
    )
    return run_to_completion(job, headline_replay, manifest_replay)
