"""The three live tables, ``by_source``, ``by_window`` and ``top_words``, and their dashboard.

Each is a persisted table, published as a view, and a batch upserts only the counts it changes. As a
result, the vocabulary never has to fit in one process, the counts survive a restart, and other
processes can read them. Late rows are always counted.
"""

from collections.abc import Callable, Iterable
from functools import partial
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledewire.operators.keywords import keyword_counts, top_keywords
from ledewire.operators.ranking import rank_all
from ledewire.operators.volume import (
    count_by_source,
    count_by_window,
    rank_sources,
    with_window_start,
)
from ledewire.sources.headline_log import stream_headlines
from ledewire.sources.stored import KeyedTable
from ledewire.sources.tables import union_with_label
from ledewire.streaming.following import TRIGGER_INTERVAL, tail_log
from ledewire.streaming.replay import process_all_available
from ledewire.streaming.sinks import find_active_query, stopping, upsert_sink


class LiveTableSpec(NamedTuple):
    """The aggregation, key column and schema of a live table."""

    count: Callable[[DataFrame], DataFrame]
    key: str
    schema: str


LIVE_TABLES = {
    "by_source": LiveTableSpec(
        count_by_source, "source", "source string, count bigint"
    ),
    "by_window": LiveTableSpec(
        count_by_window,
        "window",
        "window struct<start: timestamp, end: timestamp>, count bigint",
    ),
    "top_words": LiveTableSpec(keyword_counts, "word", "word string, count bigint"),
}


def open_live_table(spark: SparkSession, state_dir: str, name: str) -> KeyedTable:
    """Open one of the live tables in ``state_dir``, from any process."""
    spec = LIVE_TABLES[name]
    return KeyedTable(spark, _table_path(state_dir, name), spec.schema, [spec.key])


def get_live_queries(spark: SparkSession, state_dir: str) -> dict[str, StreamingQuery]:
    """Return the session's active queries for the tables in ``state_dir``, keyed by table name."""
    queries = {
        name: find_active_query(spark, _table_path(state_dir, name))
        for name in LIVE_TABLES
    }
    return {name: query for name, query in queries.items() if query is not None}


def start_live_tables(
    headlines: DataFrame, state_dir: str, names: Iterable[str] = LIVE_TABLES, **trigger
) -> list[StreamingQuery]:
    """Start a query for each table that has no active one, and return the new queries."""
    active_queries = get_live_queries(headlines.sparkSession, state_dir)

    def start_query(name: str) -> StreamingQuery:
        table = open_live_table(headlines.sparkSession, state_dir, name)
        return upsert_sink(
            LIVE_TABLES[name].count(headlines), table, name, **trigger
        ).query

    return [start_query(name) for name in names if name not in active_queries]


def catch_up_live_tables(
    spark: SparkSession,
    log_dir: str,
    state_dir: str,
    names: Iterable[str] = LIVE_TABLES,
    max_files: int | None = None,
) -> None:
    """Update the counts with new log records. Queries already active in this session keep running."""
    headlines = stream_headlines(spark, log_dir, max_files)
    with stopping(start_live_tables(headlines, state_dir, names)):
        process_all_available(get_live_queries(spark, state_dir).values())


def run_live_tables(
    spark: SparkSession,
    log_dir: str,
    state_dir: str,
    max_files: int | None = None,
    interval: str = TRIGGER_INTERVAL,
) -> None:
    """Keep the tables up to date from the headline log until one of their queries stops or fails."""
    start_queries = partial(
        start_live_tables, state_dir=state_dir, processingTime=interval
    )
    tail_log(spark, log_dir, start_queries, max_files)


def register_live_tables(spark: SparkSession, state_dir: str) -> None:
    """Register a snapshot of each table as a temp view, for a session that doesn't run the queries."""
    for name in LIVE_TABLES:
        open_live_table(spark, state_dir, name).read().createOrReplaceTempView(name)


def query_live_table(spark: SparkSession, sql: str, schema: str) -> DataFrame:
    """Run SQL on the live tables. If one doesn't exist yet, return an empty result with ``schema``."""
    try:
        return spark.sql(sql)
    except AnalysisException as error:
        if error.getCondition() != "TABLE_OR_VIEW_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_live_table(spark: SparkSession, name: str) -> DataFrame:
    """Read one live table as of its latest batch."""
    return query_live_table(spark, f"SELECT * FROM {name}", LIVE_TABLES[name].schema)


def read_all_live_counts(spark: SparkSession) -> DataFrame:
    """Return the union of all three tables as ``(table_name, item, hour, count)``."""
    combined_df = union_with_label(
        "table_name",
        by_source=read_live_table(spark, "by_source").withColumnRenamed(
            "source", "item"
        ),
        by_window=with_window_start(read_live_table(spark, "by_window")),
        top_words=read_live_table(spark, "top_words").withColumnRenamed("word", "item"),
    )
    return combined_df.select("table_name", "item", "hour", "count")


def ranked_counts(
    by_source: DataFrame, by_window: DataFrame, top_words: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Compute the source ranking, the hourly series and the top keywords from the three tables."""
    hourly_counts = rank_all(with_window_start(by_window), [F.asc("hour")])
    return rank_sources(by_source), hourly_counts, top_keywords(top_words)


def dashboard_panels(spark: SparkSession) -> DataFrame:
    """Return the source ranking, the hourly series and the top keywords, labelled by ``panel``."""
    sources, hourly_counts, keywords = ranked_counts(
        *(read_live_table(spark, n) for n in LIVE_TABLES)
    )
    combined_df = union_with_label(
        "panel",
        sources=sources.withColumnRenamed("source", "label"),
        hours=hourly_counts,
        keywords=keywords.withColumnRenamed("word", "label"),
    )
    return combined_df.select("panel", "position", "label", "hour", "count")


def _table_path(state_dir: str, name: str) -> str:
    return f"{state_dir.rstrip('/')}/{name}"
