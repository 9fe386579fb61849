"""Jobs that match world event entities (actors and locations) to headlines."""

from pyspark.sql import DataFrame, SparkSession

from ledewire.operators import entities, pickup
from ledewire.plans import sql
from ledewire.schemas import HEADLINE_COLUMNS
from ledewire.sources.tables import read_table, read_tables, spread
from ledewire.streaming import stories as streams
from ledewire.streaming.replay import Replay, backfill
from ledewire.workspace import new_scratch_path


def _read_headlines_and_events(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "headlines", "world_events")


def entity_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dictionary of distinct actor and location names in world events."""
    return entities.entity_dictionary(read_table(spark, data_dir, "world_events"))


ENTITY_DICTIONARY_SQL = f"SELECT DISTINCT name FROM {sql.EVENT_NAMES}"


def entity_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each headline to every entity name that its title contains."""
    headlines, events = _read_headlines_and_events(spark, data_dir)
    return entities.entity_mentions(headlines.select(*HEADLINE_COLUMNS), events)


ENTITY_MENTIONS_SQL = f"SELECT source, title, url, ts, name FROM {sql.MENTIONS}"


def match_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headlines that mention an entity, with up to three matched names."""
    return entities.match_headlines(*_read_headlines_and_events(spark, data_dir))


MATCH_HEADLINES_SQL = f"""
    SELECT title AS headline, source, {sql.FIRST_NAMES} AS entity_match
    FROM {sql.MENTIONS} GROUP BY id, title, source
"""


def match_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 15 headlines that mention an entity."""
    return entities.match_preview(match_headlines(spark, data_dir))


MATCH_PREVIEW_SQL = f"""
    SELECT (row_number() OVER (ORDER BY source NULLS LAST, headline))::INT AS position, *
    FROM ({MATCH_HEADLINES_SQL}) QUALIFY position <= 15
"""


def timely_entity_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each headline against only the latest event slice as of its poll time."""
    return entities.timely_entity_matches(*_read_headlines_and_events(spark, data_dir))


TIMELY_ENTITY_MATCHES_SQL = f"""
    SELECT title AS headline, source, polled_at, slice_at, {sql.FIRST_NAMES} AS entity_match
    FROM {sql.HEADLINES}
    ASOF JOIN (SELECT DISTINCT added_at AS slice_at FROM {sql.EVENTS}) ON polled_at >= slice_at
    JOIN (SELECT DISTINCT added_at, name FROM {sql.EVENT_NAMES})
      ON added_at = slice_at AND contains(lower(title), name)
    GROUP BY id, title, source, polled_at, slice_at
"""


def stream_match_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match streaming headlines against entity names."""
    headlines, events = _read_headlines_and_events(spark, data_dir)
    replay = Replay.in_periods(spread(headlines.drop("url")), "polled_at")
    job = streams.stream_match_headlines(
        replay.stream, events, new_scratch_path(spark, "matches")
    )
    return backfill(job, replay)


STREAM_MATCH_HEADLINES_SQL = f"""
    SELECT title AS headline, source, ts, polled_at, {sql.FIRST_NAMES} AS entity_match
    FROM {sql.MENTIONS} GROUP BY id, title, source, ts, polled_at
"""


def entity_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare event and headline counts per entity to find gaps in feed coverage."""
    return entities.entity_coverage(*_read_headlines_and_events(spark, data_dir))


ENTITY_COVERAGE_SQL = f"""
    SELECT name, events, count(id) AS headlines, count(DISTINCT source) AS sources
    FROM (SELECT name, count(*) AS events FROM {sql.EVENT_NAMES} GROUP BY name)
    LEFT JOIN {sql.MENTIONS} USING (name)
    GROUP BY name, events
"""


def entity_match_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entity's whole-word match rate to find names prone to false positives."""
    return entities.entity_match_precision(*_read_headlines_and_events(spark, data_dir))


ENTITY_MATCH_PRECISION_SQL = rf"""
    SELECT name, count(*) AS headlines,
           count(*) FILTER (regexp_matches(
               lower(title), '(^|[^\pL\pN])' || regexp_escape(name) || '($|[^\pL\pN])')) AS as_word,
           as_word / count(*) AS "precision"
    FROM {sql.MENTIONS} GROUP BY name
"""


def country_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each country's events and the headlines that mention its locations."""
    return entities.country_coverage(*_read_headlines_and_events(spark, data_dir))


COUNTRY_COVERAGE_SQL = f"""
    WITH places AS (
        SELECT DISTINCT country, {sql.name("actiongeo_fullname")} AS name FROM {sql.EVENTS})
    SELECT country, events, count(DISTINCT id) AS headlines
    FROM (SELECT country, count(*) AS events FROM {sql.EVENTS} GROUP BY country)
    JOIN places USING (country) LEFT JOIN {sql.MENTIONS} USING (name)
    GROUP BY country, events
"""


def source_entity_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each source by the average event tone of the entities in its headlines."""
    return entities.source_entity_tone(*_read_headlines_and_events(spark, data_dir))


SOURCE_ENTITY_TONE_SQL = f"""
    WITH name_tones AS (SELECT name, avg(tone) AS tone FROM {sql.EVENT_NAMES} GROUP BY name),
    title_tones AS (
        SELECT title, avg(tone) AS tone
        FROM (SELECT DISTINCT title FROM headlines) JOIN name_tones ON contains(lower(title), name)
        GROUP BY title)
    SELECT source, count(*) AS headlines, count(tone) AS toned, avg(tone) AS avg_tone
    FROM headlines LEFT JOIN title_tones USING (title) GROUP BY source
"""


def event_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the headlines and sources that mention each event's actors within two hours of it."""
    return pickup.event_pickup(*_read_headlines_and_events(spark, data_dir))


EVENT_PICKUP_SQL = f"""
    SELECT globaleventid, added_at, count(h.id) AS headlines, count(DISTINCT source) AS sources,
           min(polled_at) AS first_seen
    FROM (SELECT *, {sql.name("actor1name")} AS one, {sql.name("actor2name")} AS other
          FROM {sql.EVENTS}) e
    LEFT JOIN {sql.HEADLINES} h
      ON polled_at BETWEEN added_at - INTERVAL 2 HOUR AND added_at + INTERVAL 2 HOUR
     AND contains(lower(title), coalesce(one, other))
     AND contains(lower(title), coalesce(other, one))
    WHERE added_at IS NOT NULL AND coalesce(one, other) IS NOT NULL
    GROUP BY e.id, globaleventid, added_at
"""


def actor_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank world event actors by centrality in the directed actor interaction graph."""
    return entities.actor_influence(read_table(spark, data_dir, "world_events"))
