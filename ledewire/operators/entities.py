"""Extract actor and location entities from events and match them against headlines.

A name matches a title if it is a literal substring of the lower-cased title. Word boundaries are
ignored, so "iran" matches "Tirana", and overlapping names all match.
"""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from ledewire.functions.text import contains_word, join_first, strip
from ledewire.operators.events import (
    coerce_event_numbers,
    filter_events_with_country,
    filter_events_with_timestamp,
)
from ledewire.operators.graphs import page_rank
from ledewire.operators.ranking import top_k
from ledewire.operators.running import as_of
from ledewire.operators.substring_join import (
    Matcher,
    get_automaton_limit,
    build_automaton,
    build_matcher,
    find_names,
)
from ledewire.workspace import prepare_lookup, materialize, materialize_with_sum

NAME_COLUMNS = ("actor1name", "actor2name", "actiongeo_fullname")
MIN_NAME_LENGTH = 3
NAMES_SHOWN = 3
PREVIEW_ROWS = 15
TITLES_PER_TASK = 200_000


def clean_entity_name(name: Column | str) -> Column:
    """Strip and lower-case a name, returning null if it is too short to match meaningfully."""
    stripped = strip(name)
    return F.when(F.length(stripped) >= MIN_NAME_LENGTH, F.lower(stripped))


def event_names(events: DataFrame, columns: Sequence[str] = NAME_COLUMNS) -> DataFrame:
    """Explode each event into one row per distinct entity ``name``, skipping missing columns."""
    names = F.array(
        *(clean_entity_name(name) for name in columns if name in events.columns)
    )
    distinct_names = F.array_distinct(names.cast("array<string>"))
    return events.withColumn("name", F.explode(distinct_names)).dropna(subset="name")


def entity_dictionary(
    events: DataFrame, columns: Sequence[str] = NAME_COLUMNS
) -> DataFrame:
    """Return the distinct ``name`` values across the given columns in a single scan."""
    return event_names(events, columns).select("name").distinct()


def build_entity_matcher(events: DataFrame) -> Matcher:
    """Build a matcher from the events' entity names, reusable across headline batches."""
    return build_matcher(entity_dictionary(events))


def explode_mentions(df: DataFrame, matcher: Matcher) -> DataFrame:
    """Explode each row into one row per entity ``name`` found in its title."""
    return matcher(df, F.lower("title")).select(
        *df.columns, F.explode("hits").alias("name")
    )


def entity_mentions(headlines: DataFrame, events: DataFrame) -> DataFrame:
    """Pair each headline with every actor or location that its title contains."""
    return explode_mentions(headlines, build_entity_matcher(events))


def flag_headlines(
    headlines: DataFrame,
    matcher: Matcher,
    keep: Sequence[str] = (),
    max_hits: int = NAMES_SHOWN,
) -> DataFrame:
    """Return ``(headline, source, *keep, entity_match)`` for titles that match an entity."""
    matched = matcher(headlines.select("title", "source", *keep), F.lower("title"))
    return _format_matches(matched.where(F.size("hits") > 0), keep, max_hits)


def match_headlines(
    headlines: DataFrame, events: DataFrame, max_hits: int = NAMES_SHOWN
) -> DataFrame:
    """Return headlines that mention an actor or location, with the first ``max_hits`` names."""
    return flag_headlines(headlines, build_entity_matcher(events), max_hits=max_hits)


def match_preview(matches: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``n`` matches, ordered by source and headline."""
    return top_k(matches, [F.asc_nulls_last("source"), F.asc("headline")], n)


def entity_coverage(headlines: DataFrame, events: DataFrame) -> DataFrame:
    """Count the ``events``, matching ``headlines`` and distinct ``sources`` for each entity."""
    event_counts = materialize(
        event_names(events).groupBy("name").agg(F.count("*").alias("events"))
    )
    headline_counts = (
        explode_mentions(
            headlines.select("source", "title"), build_matcher(event_counts)
        )
        .groupBy("name")
        .agg(
            F.count("*").alias("headlines"), F.count_distinct("source").alias("sources")
        )
    )
    return event_counts.join(headline_counts, "name", "left").fillna(0)


def entity_match_precision(headlines: DataFrame, events: DataFrame) -> DataFrame:
    """Count matching ``headlines`` and whole-word matches (``as_word``) per matched entity.

    Low ``precision`` means the name mostly occurs inside other words, causing false positives.
    """
    is_whole_word = contains_word(F.lower("title"), F.col("name"))
    return (
        entity_mentions(headlines.select("title"), events)
        .groupBy("name")
        .agg(
            F.count("*").alias("headlines"), F.count_if(is_whole_word).alias("as_word")
        )
        .withColumn("precision", F.col("as_word") / F.col("headlines"))
    )


def country_coverage(headlines: DataFrame, events: DataFrame) -> DataFrame:
    """Count each country's ``events`` and the ``headlines`` that mention any of its locations."""
    location_counts = materialize(
        filter_events_with_country(events)
        .groupBy("country", clean_entity_name("actiongeo_fullname").alias("name"))
        .count()
    )
    country_lookup = prepare_lookup(location_counts.select("name", "country").dropna())
    matcher = build_matcher(location_counts.select("name").dropna().distinct())
    headline_counts = (
        _count_match_sets(headlines, matcher)
        .join(country_lookup, "name")
        .select("hits", "rows", "country")
        .distinct()
        .groupBy("country")
        .agg(F.sum("rows").alias("headlines"))
    )
    event_counts = location_counts.groupBy("country").agg(
        F.sum("count").alias("events")
    )
    return event_counts.join(headline_counts, "country", "left").fillna(0)


def source_entity_tone(headlines: DataFrame, events: DataFrame) -> DataFrame:
    """Score each source by the event tone of the entities that its headlines mention.

    Tone is averaged over each entity's events, then over each headline's entities.
    ``avg_tone`` is the mean over the source's headlines that have a tone, counted in ``toned``.
    """
    events_with_tone = coerce_event_numbers(events).dropna(subset="avgtone")
    entity_tones = materialize(
        event_names(events_with_tone)
        .groupBy("name")
        .agg(F.avg("avgtone").alias("tone"))
    )
    rows_with_tone = F.when(F.col("tone").isNotNull(), F.col("rows"))
    return (
        _count_match_sets(headlines, build_matcher(entity_tones), by=["source"])
        .join(prepare_lookup(entity_tones), "name", "left")
        .groupBy("source", "hits", "rows")
        .agg(F.avg("tone").alias("tone"))
        .groupBy("source")
        .agg(
            F.sum("rows").alias("headlines"),
            F.coalesce(F.sum(rows_with_tone), F.lit(0)).alias("toned"),
            (F.sum(F.col("tone") * F.col("rows")) / F.sum(rows_with_tone)).alias(
                "avg_tone"
            ),
        )
    )


def timely_entity_matches(
    headlines: DataFrame, events: DataFrame, max_hits: int = NAMES_SHOWN
) -> DataFrame:
    """Match each headline against only the latest event slice as of its poll time."""
    names = F.explode(F.array(*map(clean_entity_name, NAME_COLUMNS))).alias("name")
    version = F.struct(F.col("added_at").alias("at")).alias("edition")
    slices = materialize(
        filter_events_with_timestamp(events).select(version, names).distinct()
    )
    matches = matches_as_of(headlines, slices, max_hits).withColumnRenamed(
        "edition", "slice_at"
    )
    return matches.withColumn("slice_at", F.col("slice_at.at"))


def matches_as_of(
    headlines: DataFrame,
    versions: DataFrame,
    max_hits: int = NAMES_SHOWN,
    titles_per_task: int = TITLES_PER_TASK,
) -> DataFrame:
    """Match each headline against the latest dictionary version as of its ``polled_at``.

    ``versions`` contains distinct rows of ``edition`` (the version key, see ``as_of``) and
    ``name``. A null name only marks that the version exists. Returns
    ``(headline, source, polled_at, edition, entity_match)``.

    Titles are shuffled once to co-locate them with their version's names, and skewed versions are
    salted across tasks. Only versions whose names exceed the per-task limit fall back to joins.
    """
    headlines = headlines.select("title", "source", "polled_at")
    names = versions.dropna(subset="name")
    poll_versions = as_of(headlines.groupBy("polled_at").count(), "polled_at", versions)
    is_oversized = F.sum(F.length("name")) > get_automaton_limit(headlines.sparkSession)
    version_stats = (
        poll_versions.unionByName(names, allowMissingColumns=True)
        .groupBy("edition")
        .agg(
            F.ceil(F.sum("count") / titles_per_task).alias("shares"),
            is_oversized.alias("oversized"),
        )
        .dropna()
    )
    version_stats, oversized_count = materialize_with_sum(
        version_stats, F.col("oversized").cast("int")
    )
    titles = headlines.join(
        prepare_lookup(poll_versions.drop("count").join(version_stats, "edition")),
        "polled_at",
    )
    names = names.join(prepare_lookup(version_stats), "edition")

    matched = _match_in_tasks(
        titles.where("not oversized"), names.where("not oversized")
    )
    if oversized_count:
        fallback_matches = _match_by_joins(
            titles.where("oversized"), names.where("oversized")
        )
        matched = matched.unionByName(fallback_matches)
    return _format_matches(matched, ["polled_at", "edition"], max_hits)


def actor_influence(events: DataFrame, iterations: int = 20) -> DataFrame:
    """Return ``(name, score)`` with each actor's PageRank in the directed interaction graph."""
    edges = (
        events.select(
            clean_entity_name("actor1name").alias("node"),
            clean_entity_name("actor2name").alias("target"),
        )
        .where(F.col("node") != F.col("target"))
        .groupBy("node", "target")
        .agg(F.count("*").alias("weight"))
    )
    return page_rank(edges, iterations).withColumnRenamed("node", "name")


def _count_match_sets(
    headlines: DataFrame, matcher: Matcher, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``rows`` per distinct ``hits`` array, then explode to one row per matched ``name``.

    Only the counts are shuffled, not the titles. Unmatched rows get a null name.
    """
    return (
        matcher(headlines.select(*by, "title"), F.lower("title"))
        .groupBy(*by, "hits")
        .agg(F.count("*").alias("rows"))
        .withColumn("name", F.explode_outer("hits"))
    )


def _match_in_tasks(titles: DataFrame, names: DataFrame) -> DataFrame:
    """Salt titles into ``shares`` buckets per version and match each against all its names."""

    def match_group(rows: pa.Table, dictionary: pa.Table) -> pa.Table:
        hits = find_names(
            build_automaton(dictionary["name"]), rows["text"].combine_chunks()
        )
        result = rows.drop_columns(["share", "text"]).append_column("hits", hits)
        return result.filter(pc.greater(hits.value_lengths(), 0)).cast(
            to_arrow_schema(schema)
        )

    passthrough_cols = ["title", "source", "polled_at", "edition"]
    group_keys = ["edition", "share"]
    salted_titles = titles.select(
        *passthrough_cols,
        F.pmod(F.xxhash64(*passthrough_cols), "shares").alias("share"),
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share")
    schema = titles.select(
        *passthrough_cols, F.lit(None).cast("array<string>").alias("hits")
    ).schema
    return (
        salted_titles.repartition(*group_keys)
        .withColumn("text", F.lower("title"))
        .groupBy(group_keys)
        .cogroup(names.select("edition", all_salts, "name").groupBy(group_keys))
        .applyInArrow(match_group, schema)
    )


def _match_by_joins(titles: DataFrame, names: DataFrame) -> DataFrame:
    """Match titles against all versions' names, then filter to each title's own version."""
    matcher = build_matcher(names.select("name").distinct())
    hits = (
        explode_mentions(titles.select("title", "edition").distinct(), matcher)
        .join(prepare_lookup(names), ["edition", "name"], "left_semi")
        .groupBy("title", "edition")
        .agg(F.sort_array(F.collect_list("name")).alias("hits"))
    )
    return titles.drop("shares", "oversized").join(
        prepare_lookup(hits), ["title", "edition"]
    )


def _format_matches(
    matched: DataFrame, keep: Sequence[str], max_hits: int
) -> DataFrame:
    entity_match = join_first("hits", max_hits).alias("entity_match")
    return matched.select(
        F.col("title").alias("headline"), "source", *keep, entity_match
    )
