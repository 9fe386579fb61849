"""Jobs that process stories: articles deduplicated across repeated feed polls."""

from pyspark.sql import DataFrame, SparkSession

from ledewire.operators import maintenance, sketches, stories
from ledewire.plans import sql
from ledewire.sources.tables import read_table, read_tables, spread
from ledewire.streaming import stories as streams
from ledewire.streaming.replay import Replay, backfill, compute_period_cutoffs
from ledewire.workspace import new_scratch_path

_WORDED = f"(SELECT *, nullif(lower({sql.strip('title')}), '') AS wording FROM {sql.HEADLINES})"


def source_story_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count headline records, distinct stories and new stories per source and day."""
    return stories.source_story_counts(read_table(spark, data_dir, "headlines"))


SOURCE_STORY_COUNTS_SQL = f"""
    SELECT source, day, count(*) AS sightings, count(DISTINCT nullif(url, '')) AS stories,
           count(DISTINCT nullif(url, '')) FILTER (day = first_day) AS new_stories
    FROM (SELECT *, min(day) OVER (PARTITION BY source, url) AS first_day FROM {sql.HEADLINES})
    GROUP BY source, day
"""


def approx_distinct_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write distinct-URL sketches per source and day, then roll them up to coarser levels."""
    sketch_dir = new_scratch_path(spark, "story-sketches")
    sketches.story_sketches(read_table(spark, data_dir, "headlines")).write.parquet(
        sketch_dir
    )
    daily_sketches = spark.read.schema(sketches.STORY_SKETCH_SCHEMA).parquet(sketch_dir)
    return sketches.roll_up_story_sketches(daily_sketches)


def story_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert stories and their latest titles into the story table, one batch at a time."""
    headlines = read_table(spark, data_dir, "headlines")
    table = maintenance.story_table(spark, new_scratch_path(spark, "stories"))
    for cutoff in compute_period_cutoffs(headlines, "polled_at"):
        maintenance.upsert_stories(table, headlines, cutoff)
    return table.read().drop("titled_at")


STORY_TABLE_UPSERT_SQL = f"""
    SELECT source, url,
           first(title ORDER BY polled_at DESC, title DESC) FILTER (title IS NOT NULL) AS title,
           min(ts) AS published, min(polled_at) AS first_seen, max(polled_at) AS last_seen,
           count(*) AS sightings
    FROM {sql.HEADLINES} WHERE url <> '' GROUP BY source, url
"""


def story_title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each story's title with its validity interval (SCD Type 2)."""
    return stories.story_title_history(read_table(spark, data_dir, "headlines"))


STORY_TITLE_HISTORY_SQL = f"""
    WITH shown AS (
        SELECT source, url, polled_at, max(title) AS title
        FROM {sql.HEADLINES} WHERE url <> '' AND title IS NOT NULL GROUP BY ALL),
    changes AS (
        FROM shown
        QUALIFY title IS DISTINCT FROM
                lag(title) OVER (PARTITION BY source, url ORDER BY polled_at))
    SELECT source, url, (row_number() OVER story)::INT AS version, title,
           polled_at AS valid_from, lead(polled_at) OVER story AS valid_to
    FROM changes WINDOW story AS (PARTITION BY source, url ORDER BY polled_at)
"""


def first_to_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sources that share a headline by publish time, with their lag behind the earliest."""
    return stories.first_to_publish(read_table(spark, data_dir, "headlines"))


FIRST_TO_PUBLISH_SQL = f"""
    SELECT *, (rank() OVER (PARTITION BY wording ORDER BY first_ts))::INT AS place,
           (epoch_us(first_ts) - min(epoch_us(first_ts)) OVER (PARTITION BY wording)) // 1000000
               AS lag_seconds
    FROM (SELECT wording, source, min(ts) AS first_ts FROM {_WORDED}
          WHERE wording IS NOT NULL AND source IS NOT NULL AND ts IS NOT NULL GROUP BY ALL)
    QUALIFY count(*) OVER (PARTITION BY wording) > 1
"""


def source_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each source's stories cited by world events, with the feed's average lead time."""
    return stories.source_citations(
        *read_tables(spark, data_dir, "headlines", "world_events")
    )


SOURCE_CITATIONS_SQL = f"""
    WITH stories AS (
        SELECT source, url, count(DISTINCT e.id) AS citing,
               (epoch_us(min(added_at)) - epoch_us(min(polled_at))) / 1e6 AS lead
        FROM {sql.HEADLINES} LEFT JOIN {sql.EVENTS} e ON sourceurl = url AND added_at IS NOT NULL
        WHERE url <> '' GROUP BY source, url)
    SELECT source, count(*) AS stories, count(lead) AS cited_stories,
           sum(citing)::BIGINT AS events, avg(lead) AS lead_seconds
    FROM stories GROUP BY source
"""


def story_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster article URLs into connected components linked by title changes and syndication."""
    return stories.story_families(read_table(spark, data_dir, "headlines"))


STORY_FAMILIES_SQL = f"""
    WITH RECURSIVE worded AS MATERIALIZED (
        SELECT DISTINCT url, wording FROM {_WORDED} WHERE url <> ''),
    reach(url, relative) AS (
        SELECT url, url FROM worded
        UNION
        SELECT b.url, relative
        FROM reach JOIN worded a USING (url) JOIN worded b USING (wording) WHERE relative < b.url)
    SELECT *, count(*) OVER (PARTITION BY family) AS family_size
    FROM (SELECT url, min(relative) AS family FROM reach GROUP BY url)
"""


def stream_new_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the headline stream, emitting each story on its first occurrence."""
    replay = Replay.in_periods(
        spread(read_table(spark, data_dir, "headlines")), "polled_at"
    )
    return backfill(
        streams.stream_new_stories(replay.stream, new_scratch_path(spark, "new")),
        replay,
    )


STREAM_NEW_STORIES_SQL = f"""
    SELECT source, url, title, ts, polled_at AS first_seen FROM {sql.HEADLINES} WHERE url <> ''
    QUALIFY row_number() OVER (PARTITION BY source, url
                               ORDER BY polled_at, ts NULLS LAST, title NULLS LAST) = 1
"""
