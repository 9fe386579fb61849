"""Dashboard refresh from the headline log and the latest event export."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledewire.operators import entities, events, stable_topics
from ledewire.sources.exports import load_event_exports
from ledewire.sources.headline_log import scan_headlines
from ledewire.sources.model_clients import ModelClient
from ledewire.sources.tables import union_with_label
from ledewire.streaming import live_tables
from ledewire.streaming.briefing import current_summary
from ledewire.workspace import materialize

PANEL_COLUMNS = {
    "sources": ["source", "count"],
    "hours": ["hour", "count"],
    "keywords": ["label", "count"],
    "summary": ["label", "summary"],
    "countries": ["label", "count", "avg_tone"],
    "matches": ["source", "label", "entity_match"],
    "topics": ["topic", "count", "source", "label"],
}


def refresh_dashboard(
    log_dir: str,
    state_dir: str,
    manifests: DataFrame,
    archives: DataFrame,
    client: ModelClient | None = None,
) -> DataFrame:
    """Update the live tables from the log and return the rows of all seven panels.

    Each ``panel`` numbers its rows in ``position`` and populates the columns listed in
    ``PANEL_COLUMNS``. Events come from the latest manifest only. If its export is unreadable, only
    the countries and matches panels are empty; with too few headlines, only the topics panel is.
    """
    spark = manifests.sparkSession
    live_tables.catch_up_live_tables(spark, log_dir, state_dir)
    tables = (
        live_tables.open_live_table(spark, state_dir, n)
        for n in live_tables.LIVE_TABLES
    )
    sources, hours, keywords = live_tables.ranked_counts(
        *(table.read() for table in tables)
    )
    summary = current_summary(spark, state_dir, client).withColumn("position", F.lit(1))

    latest_manifest = manifests.orderBy(
        F.desc("fetched_at"), F.desc("manifest_id")
    ).limit(1)
    event_cols = [*entities.NAME_COLUMNS, "actiongeo_countrycode", "avgtone"]
    events_df = materialize(
        load_event_exports(latest_manifest, archives).select(event_cols)
    )
    countries = events.top_countries(events.country_summary(events_df))

    headlines = scan_headlines(spark, log_dir)
    headline_counts = materialize(
        headlines.groupBy("source", "title").agg(F.count("*").alias("copies"))
    )
    # Cap each headline's duplicates at the preview size, since no more can be displayed.
    copy_index = F.explode(
        F.sequence(F.lit(1), F.least("copies", F.lit(entities.PREVIEW_ROWS)))
    )
    matches = entities.match_headlines(
        headline_counts.withColumn("copies", copy_index), events_df
    )
    topics = stable_topics.reproducible_overview(headline_counts)

    panels = union_with_label(
        "panel",
        sources=sources,
        hours=hours,
        keywords=keywords.withColumnRenamed("word", "label"),
        summary=summary.select("position", F.col("digest").alias("label"), "summary"),
        countries=countries.withColumnsRenamed({"country": "label", "events": "count"}),
        matches=entities.match_preview(matches).withColumnRenamed("headline", "label"),
        topics=topics.withColumnsRenamed({"title": "label", "headlines": "count"}),
    )
    value_cols = [
        "source",
        "hour",
        "label",
        "count",
        "avg_tone",
        "entity_match",
        "summary",
    ]
    return panels.select("panel", "topic", "position", *value_cols)
