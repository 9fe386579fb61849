"""Handlers for the CLI subcommands."""

from argparse import Namespace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledewire.operators import entities, maintenance, stable_topics, topic_model
from ledewire.operators import events as world_events
from ledewire.operators import ingest as ingestion
from ledewire.plans.catalog import JOBS
from ledewire.schemas import TABLE_SCHEMAS
from ledewire.sources import exports, headline_log
from ledewire.sources.fetchers import Fetcher, live_fetcher, build_recorded_fetcher
from ledewire.sources.model_clients import get_configured_client
from ledewire.streaming import briefing, counts, feeds, live_tables, stories
from ledewire.streaming.dashboard import PANEL_COLUMNS, refresh_dashboard
from ledewire.streaming.events import match_live_exports
from ledewire.streaming.following import TRIGGER_INTERVAL, tail_log
from ledewire.workspace import materialize, new_scratch_path

LOG_STREAMS = {
    "source-volume": counts.stream_source_volume,
    "top-words": counts.stream_top_words,
    "approx-top-words": counts.stream_approx_top_words,
    "closed-hours": counts.stream_drop_late,
    "hourly-keywords": counts.stream_windowed_keywords,
    "new-stories": stories.stream_new_stories,
    "briefings": lambda sightings, path, **trigger: briefing.stream_briefings(
        sightings, get_configured_client(sightings.sparkSession), path, **trigger
    ),
}


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Poll every registered feed once and append the headlines to the log."""
    reports_dir = args.reports or new_scratch_path(spark, "report")
    batch_id = f"tick-{args.tick}"
    registry = _read_registry(spark, args)
    fetcher = _build_fetcher(spark, args)
    ingestion.ingest(registry, fetcher, args.log, reports_dir, batch_id, args.salvage)
    _show(
        spark.read.parquet(f"{reports_dir}/batch={batch_id}").orderBy("tick", "source"),
        args,
    )


def poll(spark: SparkSession, args: Namespace) -> None:
    """Continuously poll the registered feeds into the log until stopped."""
    registry = _read_registry(spark, args)
    job = feeds.start_polling(
        registry, live_fetcher, args.log, args.state, args.every, args.salvage
    )
    job.query.awaitTermination()


def live(spark: SparkSession, args: Namespace) -> None:
    """Keep the live tables up to date from the log until stopped."""
    live_tables.run_live_tables(spark, args.log, args.state, args.max_files)


def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Print sources, hours, top keywords and a summary from the stored live tables."""
    live_tables.register_live_tables(spark, args.state)
    panels = live_tables.dashboard_panels(spark).orderBy("position")
    for name, label_col in {
        "sources": "label",
        "hours": "hour",
        "keywords": "label",
    }.items():
        panel = panels.filter(panels["panel"] == name)
        _show(panel.select("position", panel[label_col].alias(name), "count"), args)
    summary = briefing.current_summary(spark, args.state, get_configured_client(spark))
    _show(summary.select("summary", "error"), args)


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Process new log files, download the latest events and print all seven panels."""
    downloads = _download_exports(spark, args)
    panels = refresh_dashboard(
        args.log, args.state, *downloads, get_configured_client(spark)
    )
    panels = materialize(panels).orderBy("topic", "position")
    for name, columns in PANEL_COLUMNS.items():
        print(name.capitalize())
        _show(panels.filter(panels["panel"] == name).select(columns), args)


def brief(spark: SparkSession, args: Namespace) -> None:
    """Poll the feeds, update the live counts and print a summary of the news."""
    registry = _read_registry(spark, args)
    fetcher = _build_fetcher(spark, args)
    client = get_configured_client(spark)
    summary = briefing.run_briefing(
        registry, fetcher, args.log, args.state, client, args.max_files
    )
    _show(summary.select("headlines", "kind", "summary", "error"), args)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run one streaming job on the log, resuming from its last checkpoint."""
    start_job = partial(LOG_STREAMS[args.stream], path=args.state)

    def start_queries(sightings: DataFrame) -> list[StreamingQuery]:
        return [start_job(sightings, processingTime=TRIGGER_INTERVAL).query]

    if args.once:
        sightings = headline_log.stream_sightings(spark, args.log, args.max_files)
        job = start_job(sightings, availableNow=True)
        job.query.awaitTermination()
        _show(job.read(), args)
    else:
        tail_log(spark, args.log, start_queries, args.max_files)


def events(spark: SparkSession, args: Namespace) -> None:
    """Download the latest world events and print the top countries and matching headlines."""
    manifests, archives = _download_exports(spark, args)
    failure = manifests.select("error").union(archives.select("error")).dropna().first()
    if failure:
        raise SystemExit(f"Could not download the events: {failure.error}")

    events_df = exports.load_event_exports(manifests, archives)
    if args.history:
        maintenance.upsert_events(
            maintenance.open_event_history(spark, args.history), events_df
        )
    quarantine_dir = f"{args.history or new_scratch_path(spark, 'events')}/quarantine"
    _show(world_events.export_load_report(manifests, archives, quarantine_dir), args)
    _show(world_events.top_countries(world_events.country_summary(events_df)), args)
    matches_df = entities.match_headlines(
        headline_log.scan_headlines(spark, args.log), events_df
    )
    _show(entities.match_preview(matches_df), args)


def matches(spark: SparkSession, args: Namespace) -> None:
    """Match incoming headlines against the latest world events until stopped."""
    sightings = headline_log.stream_sightings(spark, args.log, args.max_files)
    job = match_live_exports(
        sightings, args.manifest_url, args.state, processingTime=args.every
    )
    job.query.awaitTermination()


def topics(spark: SparkSession, args: Namespace) -> None:
    """Cluster the log and print each topic's size and ten of its headlines."""
    headlines = headline_log.scan_headlines(spark, args.log)
    model = topic_model.fit_topic_model(headlines, args.topics)
    if model is None:
        raise SystemExit(f"The log has too few headlines for {args.topics} topics.")
    if args.save_model:
        model.save(args.save_model)
    _show(
        topic_model.topic_overview(headlines, model).orderBy("topic", "position"), args
    )


def members(spark: SparkSession, args: Namespace) -> None:
    """List all headlines in the log that belong to one topic."""
    headlines = headline_log.scan_headlines(spark, args.log)
    _write_or_show(
        stable_topics.reproducible_members(headlines, args.topic, args.topics), args
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact new log files into a table partitioned by day, and quarantine invalid lines."""
    compacted_log = maintenance.CompactedLog(spark, args.store)
    compacted_log.compact(headline_log.scan_lines(spark, args.log))
    _show(compacted_log.verdict_counts().orderBy("verdict", "day"), args)


def maintain(spark: SparkSession, args: Namespace) -> None:
    """Merge the log's new files into the story and keyword tables, and refit the topics."""
    updated_by_table = maintenance.maintain_from_log(
        spark, args.log, args.store, args.until
    )
    for table, updated in updated_by_table.items():
        print(f"{table}: {'updated' if updated else 'nothing to do'}")


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined job over a directory of tables."""
    _write_or_show(JOBS[args.job].run(spark, args.data), args)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.out:
        df.write.parquet(args.out)
    else:
        _show(df, args)


def _download_exports(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    return exports.download_exports(
        spark.createDataFrame([(args.manifest_url,)], "url string")
    )


def _read_registry(spark: SparkSession, args: Namespace) -> DataFrame:
    reader = spark.read.schema(TABLE_SCHEMAS["feed_registry"])
    if args.registry.endswith(".csv"):
        return reader.csv(args.registry, header=True, enforceSchema=False)
    return reader.parquet(args.registry)


def _build_fetcher(spark: SparkSession, args: Namespace) -> Fetcher:
    if args.polls:
        return build_recorded_fetcher(
            spark.read.schema(TABLE_SCHEMAS["feed_polls"]).parquet(args.polls)
        )
    return live_fetcher(args.tick)


def _show(df: DataFrame, args: Namespace) -> None:
    df.show(args.rows, truncate=False)
