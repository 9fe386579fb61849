"""Tests that writes to the headline log and stored tables are lossless, idempotent and atomic."""

import json
import os
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledewire.operators import maintenance
from ledewire.operators.maintenance import CompactedLog
from ledewire.plans.keywords import HOURLY_KEYWORD_MERGE_SQL
from ledewire.plans.stories import STORY_TABLE_UPSERT_SQL
from ledewire.schemas import HEADLINE_SCHEMA
from ledewire.sources import folders
from ledewire.sources.headline_log import (
    scan_headlines,
    scan_lines,
    scan_sightings,
    write_headlines,
)
from ledewire.sources.stored import CompactingTable, KeyedTable
from ledewire.sources.tables import read_table
from ledewire.workspace import BROADCAST_SETTING, DEFAULT_BROADCAST_BYTES
from tests.support import (
    assert_rows_equal,
    utc_timestamp,
    fail_first_task_attempt,
    make_dataframe,
    capture_return_values,
    rows,
    run_duckdb_sql,
)
from tests.support import settings as session_settings

TEXT_STRATEGY = (
    st.none() | st.text() | st.sampled_from(['"\\\r\n\u2028', " padded ", "null"])
)
TIMESTAMP_STRATEGY = st.none() | st.datetimes(
    datetime(1, 1, 2), datetime(9999, 1, 1), timezones=st.just(UTC)
)
ONE_HEADLINE = [("alpha", "Title", "u1", utc_timestamp("10:00:00.000001"))]


def read_visible_files(directory: Path) -> dict:
    paths = (path for path in directory.rglob("*") if path.is_file())
    return {
        path: path.read_bytes()
        for path in paths
        if not any(part[0] in "._" for part in path.relative_to(directory).parts)
    }


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    headlines=st.lists(
        st.tuples(TEXT_STRATEGY, TEXT_STRATEGY, TEXT_STRATEGY, TIMESTAMP_STRATEGY),
        min_size=30,
        max_size=60,
    )
)
def test_headline_log_round_trip(spark, tmp_path_factory, headlines):
    log_dir = str(tmp_path_factory.mktemp("log") / "new")
    write_headlines(make_dataframe(spark, headlines, HEADLINE_SCHEMA), log_dir)
    assert_rows_equal(scan_headlines(spark, log_dir), headlines)


def test_append_does_not_modify_existing_files(spark, tmp_path):
    headlines = make_dataframe(spark, ONE_HEADLINE, HEADLINE_SCHEMA)
    assert write_headlines(headlines, str(tmp_path), "first")
    original_files = read_visible_files(tmp_path)
    assert (
        json.loads(b"".join(original_files.values()))["ts"]
        == "2024-01-01T10:00:00.000001+00:00"
    )

    assert not write_headlines(headlines, str(tmp_path), "first")
    assert write_headlines(headlines, str(tmp_path))
    assert original_files.items() < read_visible_files(tmp_path).items()
    assert rows(scan_headlines(spark, str(tmp_path))) == ONE_HEADLINE * 2


def test_failed_write_commits_nothing_and_can_be_retried(spark, tmp_path):
    headlines = spark.range(0, 100, 1, 4).selectExpr(
        "'s' AS source",
        "string(id) AS title",
        "'u' AS url",
        "timestamp_seconds(id) AS ts",
    )
    failing_expr = F.when(
        F.col("title") == "99", F.raise_error(F.lit("disk full"))
    ).otherwise("u")
    with pytest.raises(Exception, match="disk full"):
        write_headlines(
            headlines.withColumn("url", failing_expr), str(tmp_path), "only"
        )
    assert scan_headlines(spark, str(tmp_path)).isEmpty()
    write_headlines(headlines, str(tmp_path), "only")
    assert scan_headlines(spark, str(tmp_path)).count() == 100


def test_task_retry_does_not_append_duplicates(spark, tmp_path):
    headlines = make_dataframe(spark, ONE_HEADLINE * 5, HEADLINE_SCHEMA)
    write_headlines(fail_first_task_attempt(headlines), str(tmp_path))
    assert rows(scan_headlines(spark, str(tmp_path))) == ONE_HEADLINE * 5


def test_arrival_time_filter_prunes_older_files(spark, tmp_path):
    # The older file is corrupted on purpose: reading it would fail.
    files = {
        "old.json.gz": ("no gzip", utc_timestamp("09:00")),
        "new.json": ('{"title": "a"}', utc_timestamp("11:00")),
    }
    for name, (content, modified_at) in files.items():
        (tmp_path / name).write_text(content)
        os.utime(tmp_path / name, (modified_at.timestamp(),) * 2)
    recent_df = scan_sightings(spark, str(tmp_path)).filter(
        F.col("polled_at") > utc_timestamp("10:00")
    )
    assert rows(recent_df) == [(None, "a", None, None, utc_timestamp("11:00"))]


def test_upserts_keep_latest_values_across_compactions(spark, tmp_path):
    schema, expected = "key string, value int", {}
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], merge_every=2)
    assert table.version() is None and rows(table.read()) == []
    for version in range(7):
        changes = {None: version, f"k{version % 4}": None if version == 5 else version}
        expected |= changes
        assert table.upsert(make_dataframe(spark, changes.items(), schema), version)
        assert not table.upsert(make_dataframe(spark, [("stale", 0)], schema), version)
        assert table.version() == version and dict(rows(table.read())) == expected
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 2


def test_small_upserts_do_not_rewrite_or_shuffle_large_table(spark, tmp_path):
    table = KeyedTable.of_counts(spark, str(tmp_path), "key bigint")
    table.upsert(spark.range(100_000).selectExpr("id AS key", "id AS count"), 0)
    base_files = set(table.read().inputFiles())
    for version in range(1, 41):
        changes = make_dataframe(
            spark, [(version % 4, 1), (None, 1)], "key bigint, count bigint"
        )
        table.upsert(changes, version)
    assert base_files < set(table.read().inputFiles())
    assert (
        sum(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        < 100_200
    )

    merge_input_counts = []
    original_merge = table._merge
    table._merge = lambda df: original_merge(
        merge_input_counts.append(df.count()) or df
    )
    for broadcast_bytes in (DEFAULT_BROADCAST_BYTES, 0):
        with session_settings(spark, {BROADCAST_SETTING: str(broadcast_bytes)}):
            changed_df = table.read().filter("key IS DISTINCT FROM count")
            assert rows(changed_df) == [(0, 10), (1, 11), (2, 12), (3, 13), (None, 40)]
    assert max(merge_input_counts) < 100


def test_read_amplification_is_bounded_as_versions_accumulate(
    spark, tmp_path, monkeypatch
):
    table = CompactingTable(spark, str(tmp_path), "id bigint", merge_every=2)
    for version in range(21):
        table.append(spark.range(version * 1000, (version + 1) * 1000, 1, 1), version)
    listings = capture_return_values(monkeypatch, folders, "partition_numbers")
    result = table.read()
    assert rows(result) == list(zip(range(21_000)))
    assert sum(map(len, listings)) <= 3 and len(result.inputFiles()) <= 5


@pytest.mark.parametrize(
    ("open_table", "upsert", "statement"),
    [
        (maintenance.story_table, maintenance.upsert_stories, STORY_TABLE_UPSERT_SQL),
        (
            maintenance.hourly_keyword_table,
            maintenance.upsert_hourly_keywords,
            HOURLY_KEYWORD_MERGE_SQL,
        ),
    ],
    ids=["stories", "keywords"],
)
def test_incremental_upserts_are_idempotent(
    spark, odd_dir, tmp_path, open_table, upsert, statement
):
    headlines = read_table(spark, odd_dir, "headlines")
    cutoffs = [
        utc_timestamp("12:00"),
        utc_timestamp("12:00"),
        utc_timestamp("11:00"),
        utc_timestamp("15:00"),
        utc_timestamp("00:00", day=9),
    ]
    applied = [
        upsert(open_table(spark, str(tmp_path)), headlines, cutoff)
        for cutoff in cutoffs
    ]
    assert applied == [True, False, False, True, True]
    result = open_table(spark, str(tmp_path)).read()
    assert_rows_equal(result.drop("titled_at"), run_duckdb_sql(statement, odd_dir))


def test_compaction_processes_each_file_exactly_once_after_crash(
    spark, tmp_path, monkeypatch
):
    log_dir = tmp_path / "log"
    store_dir = str(tmp_path / "store")
    log_dir.mkdir()
    # Synthetic input: one valid line and one deliberately truncated line.
    content = '{"title": "a", "ts": "2024-01-01T23:00:00Z"}\n{"title": "cut\n'
    (log_dir / "1.json").write_text(content)

    failing_log = CompactedLog(spark, store_dir)
    monkeypatch.setattr(failing_log.quarantine, "append", lambda *args: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        failing_log.compact(scan_lines(spark, str(log_dir)))

    (log_dir / "2.json").write_text(content)
    for _ in range(2):
        compacted_log = CompactedLog(spark, store_dir)
        compacted_log.compact(scan_lines(spark, str(log_dir)))
        status_counts = rows(compacted_log.verdict_counts())
        assert status_counts == [
            ("broken", None, 2),
            ("ok", utc_timestamp("00:00").date(), 2),
        ]
    assert rows(compacted_log.quarantine.read().select("line").distinct()) == [
        ('{"title": "cut',)
    ]
    assert list(tmp_path.glob("store/headlines/*/day=2024-01-01/*.parquet"))
