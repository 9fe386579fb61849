"""Streaming aggregations and joins over world events."""

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledewire.functions.times import to_micros
from ledewire.operators.entities import event_names, matches_as_of
from ledewire.operators.events import country_summary, filter_events_with_timestamp
from ledewire.operators.stories import story_sightings
from ledewire.sources.exports import (
    archive_events,
    download_archives,
    export_url,
    stream_manifests,
)
from ledewire.sources.remote import Download
from ledewire.sources.stored import CompactingTable, KeyedTable
from ledewire.sources.tables import union_with_label
from ledewire.streaming.inbox import StreamBuffer, buffered_sink
from ledewire.streaming.sinks import StreamingJob, upsert_sink
from ledewire.workspace import (
    prepare_lookup,
    broadcast_if_small,
    materialize_with_sum,
    row_bytes,
)

CITATION_REACH = timedelta(hours=2)
ALLOWED_DISORDER = timedelta(minutes=15)
ROWS_PER_SHARE = 2000

_SIDES = ("sightings", "events")
_MEETING = ["url", "bucket"]


def open_country_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the output table of :func:`stream_country_summary` from any process."""
    schema = "country string, events bigint, avg_tone double"
    return KeyedTable(spark, path, schema, keys=["country"])


def stream_country_summary(
    archives: DataFrame, path: str, name: str = "by_country", **trigger
) -> StreamingJob:
    """Publish running ``(country, events, avg_tone)`` as exports arrive, skipping invalid ones."""
    table = open_country_table(archives.sparkSession, path)
    return upsert_sink(
        country_summary(archive_events(archives)), table, name, **trigger
    )


def open_export_match_table(spark: SparkSession, path: str) -> CompactingTable:
    """Open the output table of :func:`stream_export_matches` from any process."""
    schema = "headline string, source string, polled_at timestamp, manifest_id bigint"
    return CompactingTable(spark, path, f"{schema}, entity_match string")


def stream_export_matches(
    headlines: DataFrame,
    manifests: DataFrame,
    load_events: Callable[[DataFrame], DataFrame],
    path: str,
    **trigger,
) -> StreamingJob:
    """Append headlines that mention an entity from the latest export as of their poll time.

    ``load_events`` returns the events for incoming manifests, like ``load_event_exports``.
    Manifests must arrive in fetch order. A headline is buffered until a later manifest arrives or
    the job is finished, so either stream may run ahead. A manifest with no events produces no
    matches.
    """
    spark = headlines.sparkSession
    fields = "title string, source string, manifest_id bigint, name string"
    buffer = StreamBuffer(spark, path, ("headlines", "exports"), fields)
    table = open_export_match_table(spark, path)

    def buffer_batch(batch: DataFrame, batch_id: int) -> None:
        new_manifests = batch.filter(F.col("side") == "exports").select(
            "at", "manifest_id", "body"
        )
        new_manifests, num_manifests = materialize_with_sum(new_manifests, F.lit(1))
        names = new_manifests.withColumn("name", F.lit(None).cast("string"))
        if num_manifests:
            export_names = (
                event_names(load_events(new_manifests))
                .select("export_url", "name")
                .distinct()
            )
            join_condition = export_url("body") == F.col("export_url")
            names = new_manifests.join(
                prepare_lookup(export_names), join_condition, "left"
            )
        new_headlines = batch.filter(F.col("side") == "headlines").select(
            "at", "title", "source"
        )
        exports = names.select("at", "manifest_id", "name")
        buffer.receive(
            union_with_label("side", headlines=new_headlines, exports=exports), batch_id
        )

    def emit_matches(batch_id: int) -> None:
        prev_export_time = buffer.progress(batch_id - 1)["exports"].front
        progress = buffer.progress(batch_id)
        min_time = min(prev_export_time, progress["headlines"].oldest)
        if min_time >= progress["exports"].front or table.has(batch_id):
            return
        event_time = F.timestamp_micros("at")
        ready_df = buffer.read("headlines", prev_export_time, batch_id).filter(
            F.col("at") < progress["exports"].front
        )
        names = buffer.read(
            "exports", buffer.front_before("exports", min_time, batch_id), batch_id
        )
        versioned_names = names.select(
            F.struct(event_time.alias("at"), "manifest_id").alias("edition"), "name"
        )
        matches = matches_as_of(
            ready_df.withColumn("polled_at", event_time), versioned_names
        )
        table.append(matches.select("*", "edition.manifest_id"), batch_id)

    input_stream = union_with_label(
        "side",
        headlines=headlines.select(
            F.unix_micros("polled_at").alias("at"), "title", "source"
        ),
        exports=manifests.select(
            F.unix_micros("fetched_at").alias("at"), "manifest_id", "body"
        ),
    )
    return buffered_sink(
        input_stream, buffer, buffer_batch, emit_matches, table.read, **trigger
    )


def match_live_exports(
    headlines: DataFrame,
    manifest_url: str,
    path: str,
    download: Download | None = None,
    **trigger,
) -> StreamingJob:
    """Run :func:`stream_export_matches`, downloading the latest export on every trigger."""

    def load_events(manifests: DataFrame) -> DataFrame:
        return archive_events(download_archives(manifests, download))

    manifests = stream_manifests(headlines.sparkSession, manifest_url, download)
    return stream_export_matches(headlines, manifests, load_events, path, **trigger)


def open_citation_table(spark: SparkSession, path: str) -> CompactingTable:
    """Open the output table of :func:`stream_event_story_join` from any process."""
    schema = "url string, source string, polled_at timestamp, globaleventid string"
    return CompactingTable(spark, path, f"{schema}, added_at timestamp")


def count_late_citation_rows(spark: SparkSession, path: str) -> dict[str, int]:
    """Count the sightings and events that arrived too late for :func:`stream_event_story_join`."""
    progress = _open_citation_buffer(spark, path).progress()
    return {side: side_progress.late_rows for side, side_progress in progress.items()}


def stream_event_story_join(
    headlines: DataFrame,
    events: DataFrame,
    path: str,
    reach: timedelta = CITATION_REACH,
    disorder: timedelta = ALLOWED_DISORDER,
    rows_per_share: int = ROWS_PER_SHARE,
    **trigger,
) -> StreamingJob:
    """Join events to sightings of the cited article at most ``reach`` apart, and append the pairs.

    A row stays buffered until the other stream advances past it, so either may run ahead. A row
    more than ``disorder`` behind its own stream is late; it is stored and counted, but not joined.
    A URL with more than ``rows_per_share`` rows in one time bucket is salted to spread the join
    across tasks.
    """
    spark = headlines.sparkSession
    max_gap_us = to_micros(reach)
    lateness_us = to_micros(disorder)
    buffer = _open_citation_buffer(spark, path)
    table = open_citation_table(spark, path)

    def emit_pairs(batch_id: int) -> None:
        prev_progress = buffer.progress(batch_id - 1)
        sightings, citations = (
            buffer.read(
                side, prev_progress[other].front - lateness_us - max_gap_us, batch_id
            )
            for side, other in zip(_SIDES, reversed(_SIDES))
        )
        table.append(
            _new_pairs(sightings, citations, max_gap_us, rows_per_share), batch_id
        )

    events_with_url = (
        filter_events_with_timestamp(events)
        .withColumn("url", F.col("sourceurl"))
        .filter(F.col("url") != "")
    )
    input_stream = union_with_label(
        "side",
        sightings=story_sightings(headlines).select(
            F.unix_micros("polled_at").alias("at"), "url", "source"
        ),
        events=events_with_url.select(
            F.unix_micros("added_at").alias("at"), "url", "globaleventid"
        ),
    )

    def buffer_batch(batch: DataFrame, batch_id: int) -> None:
        buffer.receive(
            batch.withColumn("row", F.monotonically_increasing_id()),
            batch_id,
            lateness_us,
        )

    return buffered_sink(
        input_stream, buffer, buffer_batch, emit_pairs, table.read, **trigger
    )


def _open_citation_buffer(spark: SparkSession, path: str) -> StreamBuffer:
    return StreamBuffer(
        spark,
        path,
        _SIDES,
        "row bigint, url string, source string, globaleventid string",
    )


def _new_pairs(
    sightings: DataFrame, events: DataFrame, max_gap_us: int, rows_per_share: int
) -> DataFrame:
    """Join on URL and time bucket, keeping only pairs with at least one ``new`` row."""
    event_time = F.col("at")
    bucket_width = 2 * max_gap_us + 1
    buckets = F.sequence(
        F.floor((event_time - max_gap_us) / bucket_width),
        F.floor((event_time + max_gap_us) / bucket_width),
    )
    sightings = sightings.drop("globaleventid").withColumn(
        "bucket", F.floor(event_time / bucket_width)
    )
    events = events.drop("source").withColumn("bucket", F.explode(buckets))

    salt_counts = (
        F.ceil(F.count_if(F.col("side") == s) / rows_per_share).alias(s) for s in _SIDES
    )
    hot_keys = (
        union_with_label("side", sightings=sightings, events=events)
        .groupBy(_MEETING)
        .agg(*salt_counts)
    )
    hot_keys = hot_keys.filter(F.col("sightings") * F.col("events") > 1)
    hot_keys, hot_key_bytes = materialize_with_sum(hot_keys, row_bytes(hot_keys))
    add_salt = partial(
        _salt_join_side,
        hot=broadcast_if_small(hot_keys, hot_key_bytes) if hot_key_bytes else None,
    )
    sightings = add_salt(sightings, *_SIDES).withColumnRenamed("at", "polled_at")
    events = add_salt(events, *reversed(_SIDES)).withColumnRenamed("at", "added_at")

    join_keys = [*_MEETING, *_SIDES]
    return (
        sightings.filter("new")
        .join(events, join_keys)
        .union(sightings.filter("not new").join(events.filter("new"), join_keys))
        .filter(F.abs(F.col("polled_at") - F.col("added_at")) <= max_gap_us)
        .withColumns(
            {name: F.timestamp_micros(name) for name in ("polled_at", "added_at")}
        )
    )


def _salt_join_side(
    rows: DataFrame, own: str, other: str, hot: DataFrame | None
) -> DataFrame:
    """Assign each row one ``own`` salt value and replicate it for every ``other`` salt value."""
    if hot is None:
        return rows.withColumns({own: F.lit(0), other: F.lit(0)})
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        rows.join(hot, _MEETING, "left")
        .fillna(1, [own, other])
        .withColumn(own, F.pmod(F.xxhash64("row", "at"), own))
        .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
        # The join has high fan-out, so stop AQE from coalescing the small salted partitions.
        .repartition(num_partitions, *_MEETING, *_SIDES)
    )
