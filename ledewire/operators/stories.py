"""Story-level aggregations over polled headlines.

A story is a distinct pair of source and non-empty URL; a null source is treated as a regular value.
Every poll repeats the entries still in a feed, so a story can have many rows (sightings).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledewire.functions.text import empty_to_null, normalize_title
from ledewire.functions.times import SECOND, to_micros, micros_between, utc_date
from ledewire.operators.events import filter_events_with_timestamp
from ledewire.operators.graphs import connected_components
from ledewire.operators.running import (
    MAX,
    MIN,
    SUM,
    RunningTotal,
    into_blocks,
    totals_over_blocks,
)
from ledewire.workspace import prepare_lookup, materialize

STORY_KEY = ("source", "url")


def story_sightings(headlines: DataFrame) -> DataFrame:
    """Filter to rows with a non-empty URL."""
    return headlines.filter(F.col("url") != "")


def source_story_counts(headlines: DataFrame) -> DataFrame:
    """Count ``sightings``, distinct ``stories`` and ``new_stories`` per source and day."""
    daily_counts = headlines.groupBy(
        "source", empty_to_null("url").alias("url"), utc_date("polled_at").alias("day")
    ).count()
    # Pre-aggregation limits each story's window partition to one row per day.
    first_day = F.min("day").over(Window.partitionBy(*STORY_KEY))
    return (
        daily_counts.withColumn(
            "is_new", F.col("url").isNotNull() & (F.col("day") == first_day)
        )
        .groupBy("source", "day")
        .agg(
            F.sum("count").alias("sightings"),
            F.count("url").alias("stories"),
            F.count_if("is_new").alias("new_stories"),
        )
    )


def story_title_history(headlines: DataFrame) -> DataFrame:
    """Return every ``version`` of each story's title, with ``valid_from`` and ``valid_to``.

    This is an SCD Type 2 history: reverting to an earlier title starts a new version. A live page
    can have any number of versions, so a story is not assumed to fit in one task.
    """
    title_snapshots = (
        story_sightings(headlines)
        .dropna(subset="title")
        .groupBy(*STORY_KEY, F.col("polled_at").alias("valid_from"))
        .agg(F.max("title").alias("title"))
        .select(F.struct(*STORY_KEY).alias("story"), "valid_from", "title")
    )
    window_args = {"order": ["valid_from"], "key": "story"}
    with_previous = totals_over_blocks(
        into_blocks(title_snapshots, **window_args),
        **window_args,
        previous=RunningTotal(MAX, F.struct("valid_from", "title")),
    )
    changes = with_previous.filter(
        ~F.col("title").eqNullSafe(F.col("previous.title"))
    ).drop("previous")
    versions = totals_over_blocks(
        changes,
        **window_args,
        earlier=RunningTotal(SUM, F.lit(1)),
        valid_to=RunningTotal(MIN, F.col("valid_from"), ahead=True),
    )
    version = (F.coalesce("earlier", F.lit(0)) + 1).cast("int")
    return versions.select(
        "story.*", version.alias("version"), "title", "valid_from", "valid_to"
    )


def first_to_publish(headlines: DataFrame) -> DataFrame:
    """Return each source's publication rank (``place``) and lag per shared normalized title."""
    first_publications = (
        headlines.withColumn("wording", normalize_title("title"))
        .dropna(subset=["wording", "source", "ts"])
        .groupBy("wording", "source")
        .agg(F.min("ts").alias("first_ts"))
    )
    # Pre-aggregation limits each title's window partition to one row per source.
    title_window = Window.partitionBy("wording")
    ranked = first_publications.withColumns(
        {
            "sources": F.count("*").over(title_window),
            "earliest": F.min("first_ts").over(title_window),
            "place": F.rank().over(title_window.orderBy("first_ts")),
        }
    )
    lag = F.expr("(unix_micros(first_ts) - unix_micros(earliest)) div 1000000")
    return ranked.filter(F.col("sources") > 1).select(
        "wording", "source", "first_ts", "place", lag.alias("lag_seconds")
    )


def source_citations(headlines: DataFrame, events: DataFrame) -> DataFrame:
    """Report per source how many ``stories`` are cited by world events, and their lead time.

    ``lead_seconds`` is the mean time from a cited story's first poll to its first event.
    Both sides are aggregated before the join, so repeated URLs do not cause join fan-out.
    """
    citations = (
        filter_events_with_timestamp(events)
        .groupBy(F.col("sourceurl").alias("url"))
        .agg(F.count("*").alias("events"), F.min("added_at").alias("first_cited"))
    )
    lead_seconds = micros_between("first_seen", "first_cited") / to_micros(SECOND)
    return (
        story_sightings(headlines)
        .groupBy(*STORY_KEY)
        .agg(F.min("polled_at").alias("first_seen"))
        .join(prepare_lookup(citations), "url", "left")
        .groupBy("source")
        .agg(
            F.count("*").alias("stories"),
            F.count("events").alias("cited_stories"),
            F.coalesce(F.sum("events"), F.lit(0)).alias("events"),
            F.avg(lead_seconds).alias("lead_seconds"),
        )
    )


def story_families(headlines: DataFrame) -> DataFrame:
    """Return ``(url, family, family_size)``, clustering URLs by shared normalized titles.

    A family is a connected component, identified by its minimum URL. Each shared title is
    represented by its minimum URL (``hub``), and each URL maps to its minimum hub (``home``). Only
    URLs with multiple hubs create edges, so a boilerplate title shared by a million URLs adds none.
    """
    url_titles = materialize(
        story_sightings(headlines)
        .select("url", normalize_title("title").alias("wording"))
        .distinct()
    )
    title_hubs = (
        url_titles.dropna(subset="wording")
        .groupBy("wording")
        .agg(F.min("url").alias("hub"), F.count("*").alias("urls"))
        .filter(F.col("urls") > 1)
        .drop("urls")
    )
    url_hubs = materialize(
        url_titles.join(prepare_lookup(title_hubs), "wording").select("url", "hub")
    )
    min_hubs = prepare_lookup(url_hubs.groupBy("url").agg(F.min("hub").alias("home")))
    edges = url_hubs.join(min_hubs, "url").select("hub", "home").toDF("a", "b")
    url_components = materialize(
        url_hubs.join(
            connected_components(edges).toDF("hub", "component"), "hub", "left"
        )
        .select("url", F.coalesce("component", "hub").alias("component"))
        .distinct()
    )
    clusters = url_components.groupBy("component").agg(
        F.min("url").alias("family"), F.count("*").alias("family_size")
    )
    return (
        url_titles.select("url")
        .distinct()
        .join(url_components.join(prepare_lookup(clusters), "component"), "url", "left")
        .select(
            "url",
            F.coalesce("family", "url").alias("family"),
            F.coalesce("family_size", F.lit(1)).alias("family_size"),
        )
    )
