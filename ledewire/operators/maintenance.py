"""Scheduled jobs that keep stored tables up to date.

Runs are incremental and idempotent: a repeated or interrupted run never double-counts.
"""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledewire.functions.text import is_blank, to_number
from ledewire.functions.times import (
    EPOCH,
    to_micros,
    parse_compact_time,
    utc_date,
    utc_hour,
)
from ledewire.operators.keywords import keyword_counts
from ledewire.operators.ranking import top_k
from ledewire.operators.stable_topics import TopicHistory
from ledewire.operators.stories import STORY_KEY, story_sightings
from ledewire.schemas import EVENT_COLUMNS, EVENT_SCHEMA, HEADLINE_SCHEMA
from ledewire.sources.headline_log import (
    decode_lines,
    list_files,
    read_sightings_from_files,
)
from ledewire.sources.stored import BatchTable, CompactingTable, KeyedTable
from ledewire.workspace import materialize, materialize_with_sum

_STORY_SCHEMA = (
    "source string, url string, title string, titled_at timestamp, published timestamp, "
    "first_seen timestamp, last_seen timestamp, sightings bigint"
)


def story_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table with one row per story; ``title`` is the latest, polled at ``titled_at``."""
    return KeyedTable(spark, path, _STORY_SCHEMA, STORY_KEY, _merge_stories)


def upsert_stories(table: KeyedTable, headlines: DataFrame, until: datetime) -> bool:
    """Upsert sightings polled since the last run. The input must be complete up to ``until``."""
    return _upsert_arrivals(table, headlines, until, _as_stories)


def _as_stories(arrivals: DataFrame) -> DataFrame:
    single_sightings = story_sightings(arrivals).withColumns(
        {
            "titled_at": F.when(F.col("title").isNotNull(), F.col("polled_at")),
            "published": F.col("ts"),
            "first_seen": F.col("polled_at"),
            "last_seen": F.col("polled_at"),
            "sightings": F.lit(1),
        }
    )
    return _merge_stories(single_sightings)


def _merge_stories(stories: DataFrame) -> DataFrame:
    latest_title = F.max(F.struct("titled_at", "title"))
    return stories.groupBy(*STORY_KEY).agg(
        latest_title["title"].alias("title"),
        latest_title["titled_at"].alias("titled_at"),
        F.min("published").alias("published"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("sightings").alias("sightings"),
    )


def hourly_keyword_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of ``(hour, word, count)``."""
    return KeyedTable.of_counts(spark, path, "hour timestamp, word string")


def upsert_hourly_keywords(
    table: KeyedTable, headlines: DataFrame, until: datetime
) -> bool:
    """Upsert keywords polled since the last run. The input must be complete up to ``until``.

    Keywords are counted in their publication hour, no matter how late they arrive.
    """
    return _upsert_arrivals(table, headlines, until, _as_hourly_keywords)


def _as_hourly_keywords(arrivals: DataFrame) -> DataFrame:
    return keyword_counts(
        arrivals.dropna(subset="ts").withColumn("hour", utc_hour("ts")), ["hour"]
    )


def maintain_from_log(
    spark: SparkSession, log_dir: str, store_dir: str, until: datetime | None = None
) -> dict[str, bool]:
    """Merge new log files into the story, hourly keyword and topic tables; return which changed.

    A run first records its input files in a manifest, and its run ID becomes each table's version.
    Every file is therefore processed exactly once regardless of its date, and a table that missed
    runs catches up. Files dated after ``until`` are deferred to a later run.
    """
    manifest = CompactingTable(
        spark, f"{store_dir}/merged_files", "file_name string, run bigint"
    )
    files, run_id = list_files(spark, log_dir), manifest.version() or 0
    if until is not None:
        files = files.filter(F.col("polled_at") <= until)
    new_files, new_file_count = materialize_with_sum(
        files.join(manifest.read(), "file_name", "anti"), F.lit(1)
    )
    if new_file_count:
        run_id += 1
        manifest.append(
            new_files.withColumn("run", F.lit(run_id).cast("bigint")), run_id
        )

    @cache
    def read_sightings_after(last_run_id: int) -> DataFrame:
        return materialize(
            read_sightings_from_files(
                manifest.read().filter(F.col("run") > last_run_id), log_dir
            )
        )

    def merge_pending_runs(
        last_run_id: int | None, merge_fn: Callable[[DataFrame], bool]
    ) -> bool:
        return (last_run_id or 0) < run_id and merge_fn(
            read_sightings_after(last_run_id or 0)
        )

    def upsert(
        table: KeyedTable, aggregate_fn: Callable[[DataFrame], DataFrame]
    ) -> bool:
        return merge_pending_runs(
            table.version(), lambda df: table.upsert(aggregate_fn(df), run_id)
        )

    topics = TopicHistory(spark, f"{store_dir}/topics")
    day = (until or datetime.now(UTC)).date()
    keywords = hourly_keyword_table(spark, f"{store_dir}/hourly_keywords")
    return {
        "stories": upsert(story_table(spark, f"{store_dir}/stories"), _as_stories),
        "hourly_keywords": upsert(keywords, _as_hourly_keywords),
        "topics": merge_pending_runs(
            topics.refits.latest(), lambda df: topics.refit(df, day, run_id)
        ),
    }


def _upsert_arrivals(
    table: KeyedTable,
    headlines: DataFrame,
    until: datetime,
    aggregate_fn: Callable[[DataFrame], DataFrame],
) -> bool:
    # The watermark is also the upsert version, so data and progress are committed together.
    watermark = to_micros(until - EPOCH)
    previous_watermark = table.version()
    arrivals = headlines.filter(
        F.col("polled_at") <= F.timestamp_micros(F.lit(watermark))
    )
    if previous_watermark is not None:
        arrivals = arrivals.filter(
            F.col("polled_at") > F.timestamp_micros(F.lit(previous_watermark))
        )
    return table.upsert(aggregate_fn(arrivals), watermark)


def open_event_history(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table with the latest version of each event: its 61 columns and its ``origin``.

    A stored row hash, ``fingerprint``, is the final tie-breaker, so readers can prune columns.
    """
    schema = f"{EVENT_SCHEMA}, origin string, fingerprint bigint"
    return KeyedTable(spark, path, schema, ["globaleventid"], _deduplicate_events)


def upsert_events(table: KeyedTable, events: DataFrame, origin: str = "export") -> None:
    """Upsert events. The operation is idempotent and independent of merge order."""
    serialized_row = F.array_join(F.array(*EVENT_COLUMNS), "\t", null_replacement="\n")
    keyed_events = events.dropna(subset="globaleventid").withColumns(
        {"origin": F.lit(origin), "fingerprint": F.xxhash64(serialized_row)}
    )
    table.upsert(_deduplicate_events(keyed_events), (table.version() or 0) + 1)


def _deduplicate_events(events: DataFrame) -> DataFrame:
    precedence = [
        parse_compact_time("dateadded"),
        F.col("origin") == "export",
        to_number("avgtone"),
        F.col("actiongeo_countrycode"),
        F.col("fingerprint"),
    ]
    order = [criterion.desc_nulls_last() for criterion in precedence]
    return top_k(events, order, 1, by=["globaleventid"]).drop("position")


class CompactedLog:
    """The raw log as typed ``headlines`` partitioned by day, with bad lines in ``quarantine``."""

    def __init__(self, spark: SparkSession, path: str):
        self.headlines = BatchTable(
            spark, f"{path}/headlines", f"{HEADLINE_SCHEMA}, day date"
        )
        self.quarantine = BatchTable(
            spark,
            f"{path}/quarantine",
            "line_id bigint, file_name string, line string, verdict string",
        )
        self._claimed_files = BatchTable(spark, f"{path}/files", "file_name string")

    def compact(self, lines: DataFrame) -> None:
        """Ingest the ``(line_id, file_name, line)`` rows of all files not yet compacted.

        A run records its input files first and writes its quarantine last. A run interrupted in
        between is completed with the same files before any new files are processed.
        """
        run_id = self._claimed_files.latest()
        if run_id != self.quarantine.latest():
            self._rewrite(lines, run_id)
        run_id = (run_id or 0) + 1
        files = lines.select("file_name").distinct()
        self._claimed_files.append(
            files.join(self._claimed_files.read(), "file_name", "anti"), run_id
        )
        self._rewrite(lines, run_id)

    def verdict_counts(self) -> DataFrame:
        """Count the stored ``lines`` per ``verdict`` and, for valid lines, per ``day``."""
        valid_df = self.headlines.read().select(F.lit("ok").alias("verdict"), "day")
        quarantined_df = self.quarantine.read().select("verdict")
        combined_df = valid_df.unionByName(quarantined_df, allowMissingColumns=True)
        return combined_df.groupBy("verdict", "day").agg(F.count("*").alias("lines"))

    def _rewrite(self, lines: DataFrame, run_id: int) -> None:
        verdict = (
            F.when(is_blank("line"), "blank")
            .when(F.col("broken"), "broken")
            .when(F.col("ts").isNull(), "no_time")
            .otherwise("ok")
        )
        is_valid = F.col("verdict") == "ok"
        validated_df = materialize(
            decode_lines(
                lines.join(self._claimed_files.read([run_id]), "file_name", "left_semi")
            )
            .withColumn("verdict", verdict)
            .withColumns(
                {"day": utc_date("ts"), "line": F.when(~is_valid, F.col("line"))}
            )
        )
        # Rebalancing coalesces small daily partitions into few files and splits skewed ones.
        self.headlines.append(
            validated_df.filter(is_valid).hint("rebalance", "day"), run_id, ["day"]
        )
        self.quarantine.append(validated_df.filter(~is_valid).hint("rebalance"), run_id)
