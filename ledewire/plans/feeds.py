"""Jobs that process the feed registry and recorded feed polls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledewire.operators import feed_health, ingest
from ledewire.sources import feeds
from ledewire.sources.fetchers import build_recorded_fetcher
from ledewire.sources.tables import read_table, read_tables, spread
from ledewire.streaming import briefing
from ledewire.streaming import feeds as streams
from ledewire.streaming.replay import Replay, backfill
from ledewire.workspace import new_scratch_path

_POLLS = """(
    SELECT url, poll_id, timezone('UTC', p.fetched_at) AS fetched_at,
           error IS NOT NULL OR body IS NULL AS failed,
           count_if(error IS NULL AND body IS NOT NULL)
               OVER (PARTITION BY url ORDER BY p.fetched_at, poll_id) AS successes_so_far
    FROM feed_polls p
)"""


def _read_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "feed_polls"), "poll_id")


def parse_feed_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse well-formed feed documents into entries, with raw and parsed publish times."""
    return feeds.parse_feed_entries(
        _read_polls(spark, data_dir).select("poll_id", "body")
    )


def salvage_broken_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover parseable entries from truncated or malformed feed documents."""
    return feeds.salvage_entries(_read_polls(spark, data_dir).select("poll_id", "body"))


def ingest_feed_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all polls of registered feeds into a new headline log and return the headlines."""
    registry = read_table(spark, data_dir, "feed_registry")
    scratch_dir = new_scratch_path(spark, "ingest")
    fetch = build_recorded_fetcher(_read_polls(spark, data_dir))
    return ingest.ingest(registry, fetch, f"{scratch_dir}/log", f"{scratch_dir}/report")


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each registered poll's entry count or error, and its polling cycle's record count."""
    registry = read_table(spark, data_dir, "feed_registry")
    fetch = build_recorded_fetcher(_read_polls(spark, data_dir))
    return ingest.ingest_report(ingest.poll_feeds(registry, fetch))


def ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the polls across two restarts and summarize the resulting log by source."""
    registry = read_table(spark, data_dir, "feed_registry")
    scratch_dir = new_scratch_path(spark, "ingest")
    replay = Replay.in_periods(_read_polls(spark, data_dir), "fetched_at")

    def run_ingest(*pending_replays: Replay) -> DataFrame:
        job = streams.stream_ingest(
            replay.stream, registry, f"{scratch_dir}/log", f"{scratch_dir}/state"
        )
        return backfill(job, *pending_replays)

    replay.release()
    run_ingest()
    run_ingest(replay)
    return (
        run_ingest()
        .groupBy("source")
        .agg(
            F.count("*").alias("headlines"),
            F.count_distinct("url").alias("urls"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def feeds_to_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from feed documents through the log and live counts to a keyword summary."""
    registry = read_table(spark, data_dir, "feed_registry")
    scratch_dir = new_scratch_path(spark, "briefing")
    fetch = build_recorded_fetcher(_read_polls(spark, data_dir))
    summary = briefing.run_briefing(
        registry, fetch, f"{scratch_dir}/log", f"{scratch_dir}/live"
    )
    return summary.drop("completion", "error")


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each feed's runs of consecutive failed polls, with start, length and recovery time."""
    return feed_health.feed_outages(read_table(spark, data_dir, "feed_polls"))


FEED_OUTAGES_SQL = f"""
    SELECT first(f.poll_id ORDER BY f.fetched_at, f.poll_id) AS first_poll_id, f.url,
           min(f.fetched_at) AS started_at, count(*) AS failed_polls,
           min(r.fetched_at) AS recovered_at
    FROM {_POLLS} f LEFT JOIN {_POLLS} r
      ON r.url = f.url AND NOT r.failed AND r.successes_so_far = f.successes_so_far + 1
    WHERE f.failed
    GROUP BY f.url, f.successes_so_far
"""


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each feed's poll and failure counts, current failure streak and last success."""
    outcomes = feed_health.poll_outcomes(read_table(spark, data_dir, "feed_polls"))
    replay = Replay.in_periods(outcomes, "fetched_at")
    return backfill(
        streams.stream_feed_health(replay.stream, new_scratch_path(spark, "health")),
        replay,
    )


STREAM_FEED_HEALTH_SQL = f"""
    SELECT url, count(*) AS polls, count(*) FILTER (failed) AS failures,
           count(*) FILTER (failed AND successes_so_far = successes) AS failing_streak,
           max(fetched_at) FILTER (NOT failed) AS last_success_at
    FROM (SELECT *, max(successes_so_far) OVER (PARTITION BY url) AS successes FROM {_POLLS})
    GROUP BY url
"""


def feed_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the polls per feed that return a new article, to help tune polling intervals."""
    return feed_health.feed_yield(_read_polls(spark, data_dir))


def feed_registry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag feeds that are unregistered, never polled, dead or registered more than once."""
    registry, polls = read_tables(spark, data_dir, "feed_registry", "feed_polls")
    return feed_health.registry_audit(registry, polls)


FEED_REGISTRY_AUDIT_SQL = f"""
    SELECT url,
           (SELECT count(*) FROM feed_registry r WHERE r.url = u.url) AS sources,
           count(poll_id) AS polls, max(fetched_at) AS last_poll_at,
           max(fetched_at) FILTER (NOT failed) AS last_success_at,
           CASE WHEN url NOT IN (SELECT url FROM feed_registry) THEN 'unregistered'
                WHEN polls = 0 THEN 'never_polled'
                WHEN last_success_at IS NULL THEN 'dead'
                WHEN last_success_at + INTERVAL 1 DAY <= last_poll_at THEN 'dead'
                WHEN url IN (SELECT url FROM feed_registry GROUP BY url HAVING count(*) > 1)
                    THEN 'shared'
                ELSE 'ok' END AS finding
    FROM (SELECT url FROM feed_registry UNION SELECT url FROM feed_polls) u
    LEFT JOIN {_POLLS} USING (url)
    GROUP BY url
"""
