"""Jobs that process the stored world event history."""

from pyspark.sql import DataFrame, SparkSession

from ledewire.operators import events, sketches
from ledewire.plans import sql
from ledewire.sources.tables import read_table, read_tables
from ledewire.streaming import events as streams
from ledewire.streaming.replay import Replay, backfill, compute_period_cutoffs
from ledewire.workspace import new_scratch_path


def coerce_event_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the three numeric event columns from strings, setting invalid values to null."""
    world_events = read_table(spark, data_dir, "world_events")
    return events.coerce_event_numbers(
        world_events.select("globaleventid", *events.NUMERIC_COLUMNS)
    )


COERCE_EVENT_NUMBERS_SQL = f"""
    SELECT globaleventid, impact AS goldsteinscale, articles AS numarticles, tone AS avgtone
    FROM {sql.EVENTS}
"""


def country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the event count and average tone per country."""
    return events.country_summary(read_table(spark, data_dir, "world_events"))


COUNTRY_SUMMARY_SQL = f"""
    SELECT country, count(*) AS events, avg(tone) AS avg_tone
    FROM {sql.EVENTS} WHERE country IS NOT NULL GROUP BY country
"""


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 countries by event count."""
    return events.top_countries(country_summary(spark, data_dir))


TOP_COUNTRIES_SQL = f"""
    SELECT (row_number() OVER (ORDER BY events DESC, country))::INT AS position, *
    FROM ({COUNTRY_SUMMARY_SQL}) QUALIFY position <= 15
"""


def country_tone_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's daily event count, article-weighted tone and average impact."""
    return events.country_tone_daily(read_table(spark, data_dir, "world_events"))


COUNTRY_TONE_DAILY_SQL = rf"""
    SELECT country, try_strptime(sqldate, '%Y%m%d')::DATE AS day, count(*) AS events,
           sum(tone * articles) FILTER (articles > 0)
               / sum(articles) FILTER (articles > 0 AND tone IS NOT NULL) AS weighted_tone,
           avg(impact) AS avg_impact
    FROM {sql.EVENTS}
    WHERE country IS NOT NULL AND regexp_full_match(sqldate, '\d{{8}}') AND day IS NOT NULL
    GROUP BY ALL
"""


def approx_tone_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate event tone quantiles per country, since the mean does not capture spread."""
    return sketches.tone_quantiles(read_table(spark, data_dir, "world_events"))


def export_slice_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 15-minute slices that are missing from the event history and need a backfill."""
    return events.export_slice_gaps(read_table(spark, data_dir, "world_events"))


EXPORT_SLICE_GAPS_SQL = f"""
    WITH slices AS (
        SELECT DISTINCT time_bucket(INTERVAL 15 MINUTE, added_at) AS slice
        FROM {sql.EVENTS} WHERE added_at IS NOT NULL)
    SELECT *, date_diff('minute', gap_start, gap_end) // 15 AS missing_slices
    FROM (SELECT lag(slice) OVER (ORDER BY slice) + INTERVAL 15 MINUTE AS gap_start,
                 slice AS gap_end
          FROM slices)
    WHERE gap_start < gap_end
"""


def stream_event_story_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streaming events and headlines on article URL, within two hours of each other."""
    headlines, world_events = read_tables(spark, data_dir, "headlines", "world_events")
    timestamped_events = events.filter_events_with_timestamp(
        world_events.select("globaleventid", "dateadded", "sourceurl")
    )
    cutoffs = compute_period_cutoffs(headlines, "polled_at")
    headline_replay = Replay.in_periods(
        headlines.select("source", "url", "polled_at"), "polled_at", cutoffs
    )
    event_replay = Replay.in_periods(timestamped_events, "added_at", cutoffs)
    scratch_dir = new_scratch_path(spark, "citations")
    job = streams.stream_event_story_join(
        headline_replay.stream, event_replay.stream, scratch_dir
    )
    return backfill(job, headline_replay, event_replay)


STREAM_EVENT_STORY_JOIN_SQL = f"""
    SELECT url, source, polled_at, globaleventid, added_at
    FROM {sql.HEADLINES} JOIN {sql.EVENTS} ON url = sourceurl
    WHERE url <> '' AND added_at BETWEEN polled_at - INTERVAL 2 HOUR AND polled_at + INTERVAL 2 HOUR
"""
