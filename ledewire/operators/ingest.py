"""Ingest headlines from registered feeds into the headline log."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledewire.schemas import HEADLINE_COLUMNS
from ledewire.sources import folders
from ledewire.sources.feeds import (
    explode_entries,
    normalize_entries,
    salvage_entries,
    with_entries,
)
from ledewire.sources.fetchers import Fetcher
from ledewire.sources.headline_log import write_headlines
from ledewire.workspace import prepare_lookup, materialize

INVALID_FEED_ERROR = "The document is not a well-formed RSS or Atom feed"


def ingest(
    registry: DataFrame,
    fetcher: Fetcher,
    log_dir: str,
    report_dir: str | None = None,
    batch: str | None = None,
    salvage: bool = False,
) -> DataFrame:
    """Poll the registered feeds, append their headlines to the log and return those headlines.

    A failed feed never stops the others. With ``salvage``, parseable entries from malformed feeds
    are also ingested. If ``report_dir`` is set, the :func:`ingest_report` is appended there as
    Parquet. Reruns with the same ``batch`` ID are idempotent.
    """
    batch = batch or uuid.uuid4().hex
    polls = fetcher(registry.select("source", "url"))
    parsed_polls = materialize(_parse_poll_results(polls))
    headlines = polled_headlines(parsed_polls)
    if salvage:
        recovered_entries = salvage_entries(polls.filter(F.col("error").isNull()))
        headlines = headlines.unionByName(_as_headlines(recovered_entries))
    write_headlines(headlines, log_dir, batch)
    if report_dir is not None:
        write_report = ingest_report(parsed_polls).write.parquet
        folders.write_atomically(
            registry.sparkSession, report_dir, f"batch={batch}", write_report
        )
    return headlines


def poll_feeds(registry: DataFrame, fetcher: Fetcher) -> DataFrame:
    """Return one row per poll and registered source, with either ``entries`` or an ``error``."""
    return _parse_poll_results(fetcher(registry.select("source", "url")))


def polled_headlines(parsed_polls: DataFrame) -> DataFrame:
    """Return ``(tick, source, title, url, ts)`` for each entry from :func:`poll_feeds`."""
    return _as_headlines(
        explode_entries(parsed_polls.select("tick", "source", "fetched_at", "entries"))
    )


def ingest_report(parsed_polls: DataFrame) -> DataFrame:
    """Return each feed's entry count or error, along with the ``batch_total`` for its tick."""
    entry_counts = materialize(
        parsed_polls.select(
            "poll_id",
            "source",
            "tick",
            F.coalesce(F.array_size("entries"), F.lit(0))
            .cast("bigint")
            .alias("entries"),
            F.col("error").isNotNull().alias("failed"),
            "error",
        )
    )
    totals = entry_counts.groupBy("tick").agg(F.sum("entries").alias("batch_total"))
    return entry_counts.join(prepare_lookup(totals), "tick").select(
        *entry_counts.columns, "batch_total"
    )


def _parse_poll_results(polls: DataFrame) -> DataFrame:
    return with_entries(polls.drop("url")).withColumns(
        {
            "entries": F.when(F.col("error").isNull(), F.col("entries")),
            "error": F.coalesce(
                "error", F.when(F.col("entries").isNull(), INVALID_FEED_ERROR)
            ),
        }
    )


def _as_headlines(entries: DataFrame) -> DataFrame:
    return normalize_entries(entries, now="fetched_at").select(
        "tick", *HEADLINE_COLUMNS
    )
