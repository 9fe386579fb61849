"""News summaries, generated from a snapshot of the live tables or hourly from a stream."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledewire.functions.times import utc_hour
from ledewire.operators.ingest import poll_feeds, polled_headlines
from ledewire.operators.keywords import (
    ROW_COUNT_SENTINEL,
    TOP_KEYWORDS,
    keyword_and_row_counts,
    top_keywords,
)
from ledewire.operators.summaries import keyword_lists, summarize_digests, with_request
from ledewire.sources.fetchers import Fetcher
from ledewire.sources.headline_log import write_headlines
from ledewire.sources.model_clients import ModelClient
from ledewire.sources.stored import CompactingTable, KeyedTable
from ledewire.sources.tables import union_with_label
from ledewire.streaming.inbox import NEVER, StreamBuffer, buffered_sink
from ledewire.streaming.live_tables import catch_up_live_tables, open_live_table
from ledewire.streaming.sinks import StreamingJob
from ledewire.workspace import prepare_lookup, materialize

_BRIEFING_SCHEMA = (
    "hour timestamp, digest string, request string, kind string, completion string, "
    "summary string, error string"
)


def current_summary(
    spark: SparkSession, state_dir: str, client: ModelClient | None = None
) -> DataFrame:
    """Return one row with the headline count and a summary of the live tables in ``state_dir``."""
    by_source, top_words = (
        open_live_table(spark, state_dir, name).read()
        for name in ("by_source", "top_words")
    )
    total = by_source.agg(F.coalesce(F.sum("count"), F.lit(0))).scalar()
    return summarize_digests(keyword_lists(top_words), client).select(
        total.alias("headlines"), "*"
    )


def run_briefing(
    registry: DataFrame,
    fetch: Fetcher,
    log_dir: str,
    state_dir: str,
    client: ModelClient | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Ingest the feeds into the log, update the live counts and summarize the news.

    The aggregation queries share only ``log_dir`` with ingestion, and read only unprocessed files.
    Live table queries already active in this session are reused and left running.
    """
    spark = registry.sparkSession
    write_headlines(polled_headlines(poll_feeds(registry, fetch)), log_dir)
    catch_up_live_tables(
        spark, log_dir, state_dir, ["by_source", "top_words"], max_files
    )
    return current_summary(spark, state_dir, client)


def open_briefing_table(spark: SparkSession, path: str) -> CompactingTable:
    """Open the output table of :func:`stream_briefings` from any process."""
    return CompactingTable(spark, path, _BRIEFING_SCHEMA)


def stream_briefings(
    headlines: DataFrame,
    client: ModelClient | None,
    path: str,
    model: str | None = None,
    **trigger,
) -> StreamingJob:
    """Append a summary of the cumulative top keywords for each polling ``hour``.

    An hour is summarized with one ``client`` call once a later hour starts or the job is finished.
    Late headlines are counted from the next briefing onward. A failed call falls back to the
    keyword sentence and records the cause in ``error``.
    """
    spark = headlines.sparkSession
    buffer = StreamBuffer(spark, path, ("counts",), "word string, count bigint")
    briefings = open_briefing_table(spark, path)
    totals = KeyedTable.of_counts(spark, f"{path}/totals", "word string")

    def buffer_batch(batch: DataFrame, batch_id: int) -> None:
        open_hour = F.lit(buffer.progress(batch_id - 1)["counts"].front)
        hourly_df = batch.withColumn(
            "at", F.greatest(F.unix_micros(utc_hour("polled_at")), open_hour)
        )
        buffer.receive(
            union_with_label("side", counts=keyword_and_row_counts(hourly_df, ["at"])),
            batch_id,
        )

    def emit_briefings(batch_id: int) -> None:
        prev_hour, open_hour = (
            buffer.progress(n)["counts"].front for n in (batch_id - 1, batch_id)
        )
        if prev_hour == open_hour:
            return
        ready_df = buffer.read("counts", prev_hour, batch_id).filter(
            F.col("at") < open_hour
        )
        closed_counts = materialize(
            ready_df.groupBy("at", "word").agg(F.sum("count").alias("count"))
        )
        if not briefings.has(batch_id):
            requests = with_request(
                _running_top_keywords(totals.read(), closed_counts), model
            )
            briefings.append(summarize_digests(requests, client, model), batch_id)
        by_word = closed_counts.filter(F.col("word") != ROW_COUNT_SENTINEL).groupBy(
            "word"
        )
        totals.upsert(by_word.agg(F.sum("count").alias("count")), batch_id)

    input_stream = headlines.select("title", "polled_at")
    return buffered_sink(
        input_stream, buffer, buffer_batch, emit_briefings, briefings.read, **trigger
    )


def _running_top_keywords(
    prior_totals: DataFrame, hourly_counts: DataFrame
) -> DataFrame:
    """Return cumulative ``(hour, keywords)`` from prior totals and subsequent hourly counts.

    Counts only increase, so an hour's top words come from the previous hour's top words and the
    highest-ranked words seen in that hour. Only these few candidates per hour are sent to the
    single task that processes the hours in order.
    """

    def track_top_words(candidates: pa.Table) -> pa.Table:
        top_counts, keywords_by_hour = {}, {}
        for row in candidates.sort_by("at").to_pylist():
            if row["word"] != ROW_COUNT_SENTINEL:
                updated_counts = top_counts | {row["word"]: row["count"]}
                ranked = sorted(
                    updated_counts.items(), key=lambda item: (-item[1], item[0])
                )
                top_counts = dict(ranked[:TOP_KEYWORDS])
            keywords_by_hour[row["at"]] = list(top_counts)
        keywords = pa.array(keywords_by_hour.values(), pa.list_(pa.string()))
        return pa.table(
            {"at": pa.array(keywords_by_hour, pa.int64()), "keywords": keywords}
        )

    is_sentinel = F.col("word") == ROW_COUNT_SENTINEL
    new_counts = hourly_counts.filter(~is_sentinel)
    prior_totals = prior_totals.withColumn("at", F.lit(NEVER))
    counts = new_counts.unionByName(
        prior_totals.join(
            prepare_lookup(new_counts.select("word")), "word", "left_semi"
        )
    )
    running_total = F.sum("count").over(Window.partitionBy("word").orderBy("at"))
    return (
        top_keywords(counts.withColumn("count", running_total), by=["at"])
        .unionByName(top_keywords(prior_totals))
        .drop("position")
        .unionByName(hourly_counts.filter(is_sentinel))
        .groupBy()
        .applyInArrow(track_top_words, "at bigint, keywords array<string>")
        .filter(F.col("at") > NEVER)
        .select(F.timestamp_micros("at").alias("hour"), "keywords")
    )
