"""Tests for streaming restarts, batch replays, late data and state eviction."""

import os
import threading
import time
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from ledewire.operators.feed_health import poll_outcomes
from ledewire.plans import keywords as keyword_jobs
from ledewire.plans import live as live_jobs
from ledewire.plans.catalog import JOBS
from ledewire.schemas import HEADLINE_SCHEMA
from ledewire.sources import folders
from ledewire.sources.fetchers import live_fetcher
from ledewire.sources.headline_log import (
    stream_headlines,
    stream_sightings,
    write_headlines,
)
from ledewire.sources.tables import read_table
from ledewire.streaming import briefing, counts, feeds, live_tables, stories
from ledewire.streaming.replay import (
    Replay,
    backfill,
    process_all_available,
    replay_remaining,
)
from ledewire.streaming.sinks import stopping
from tests import brute_force
from tests.odd_rows import make_rss
from tests.support import (
    assert_rows_equal,
    utc_timestamp,
    make_dataframe,
    read_records,
    capture_return_values,
    rows,
    run_duckdb_sql,
    sample_dir,
)


def replay_one_row_per_batch(spark, *headlines) -> Replay:
    headline_rows = [
        (title, ts, utc_timestamp("00:00", day))
        for day, (title, ts) in enumerate(headlines, start=1)
    ]
    schema = "title string, ts timestamp, polled_at timestamp"
    return Replay.day_by_day(make_dataframe(spark, headline_rows, schema), "polled_at")


def get_state_row_count(query) -> int:
    return query.lastProgress["stateOperators"][0]["numRowsTotal"]


@pytest.mark.parametrize("moment", ["before", "after"])
@pytest.mark.parametrize(
    "name",
    [
        "stream_source_volume",
        "stream_top_words",
        "stream_new_stories",
        "stream_match_headlines",
        "stream_feed_health",
        "stream_ingest",
    ],
)
def test_writes_exactly_once_despite_crash_before_or_after_commit(
    spark, odd_dir, tmp_path, monkeypatch, name, moment
):
    def load_table(table_name):
        return read_table(spark, odd_dir, table_name)

    if name in ("stream_feed_health", "stream_ingest"):
        replay = Replay.in_periods(load_table("feed_polls"), "fetched_at")
    else:
        replay = Replay.in_periods(load_table("headlines"), "polled_at")
    stream, path = replay.stream, f"{tmp_path}/job"
    start_job = {
        "stream_source_volume": lambda: counts.stream_source_volume(stream, path),
        "stream_top_words": lambda: counts.stream_top_words(stream, path),
        "stream_new_stories": lambda: stories.stream_new_stories(stream, path),
        "stream_match_headlines": lambda: stories.stream_match_headlines(
            stream, load_table("world_events"), path
        ),
        "stream_feed_health": lambda: feeds.stream_feed_health(
            poll_outcomes(stream), path
        ),
        "stream_ingest": lambda: feeds.stream_ingest(
            stream, load_table("feed_registry"), f"{tmp_path}/log", path
        ),
    }[name]

    def fail_commit(*args, original_commit=folders.reveal):
        if moment == "after":
            original_commit(*args)
        raise OSError("power cut")

    replay.release()
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(folders, "reveal", fail_commit)
        backfill(start_job())

    if name == "stream_ingest":
        expected = [
            headline[1:] for headline in brute_force.ingested_headlines(odd_dir)
        ]
    else:
        expected = run_duckdb_sql(JOBS[name].sql, odd_dir)
    assert_rows_equal(backfill(start_job(), replay), expected)


def test_polling_resumes_after_crash_and_writes_each_tick_once(spark, tmp_path):
    registry = make_dataframe(spark, [("alpha", "f")], "feed_registry")

    def poll_until_failure(failing_tick: int):
        def build_fetcher(tick: int):
            if tick == failing_tick:
                raise OSError("power cut")
            document = make_rss(f"<title>{tick}</title>").encode()
            return live_fetcher(tick, lambda url: document)

        log_dir = f"{tmp_path}/log"
        state_dir = f"{tmp_path}/state"
        job = feeds.start_polling(
            registry, build_fetcher, log_dir, state_dir, interval="0 seconds"
        )
        with pytest.raises(StreamingQueryException, match="power cut"):
            job.query.awaitTermination()
        return job.read()

    for failing_tick in range(3):
        poll_until_failure(failing_tick)
    assert rows(poll_until_failure(3).select("title")) == [("0",), ("1",), ("2",)]
    reports = spark.read.parquet(f"{tmp_path}/state/reports")
    assert rows(reports.select("tick", "entries")) == [(0, 1), (1, 1), (2, 1)]


def test_another_session_can_read_table_during_streaming_writes(
    spark, odd_dir, tmp_path
):
    replay = Replay.day_by_day(read_table(spark, odd_dir, "headlines"), "polled_at")
    other_session_table = counts.open_source_volume_table(
        spark.newSession(), str(tmp_path)
    )
    totals = []
    with stopping(
        [counts.stream_source_volume(replay.stream, str(tmp_path)).query]
    ) as queries:
        while replay.release():
            process_all_available(queries)
            totals.append(
                sum(count for _, _, count in rows(other_session_table.read()))
            )
    assert totals == [19, 22, 25]


def test_story_deduplication_state_persists_across_restarts(spark, odd_dir, tmp_path):
    replay = Replay.day_by_day(read_table(spark, odd_dir, "headlines"), "polled_at")
    while replay.release():
        new_stories = backfill(stories.stream_new_stories(replay.stream, str(tmp_path)))
    assert_rows_equal(
        new_stories, run_duckdb_sql(JOBS["stream_new_stories"].sql, odd_dir)
    )


def test_late_row_is_dropped_and_window_state_is_evicted(spark, tmp_path):
    event_times = ["10:10", "12:59:59", "10:20", "13:00", "10:30"]
    replay = replay_one_row_per_batch(
        spark, *(("x", utc_timestamp(event_time)) for event_time in event_times)
    )
    job = counts.stream_drop_late(replay.stream, str(tmp_path))
    assert rows(backfill(job, replay)) == [(utc_timestamp("10:00"), 2)]
    assert get_state_row_count(job.query) == 2


@pytest.mark.parametrize("title", [None, "the"])
def test_row_without_keywords_advances_watermark(spark, tmp_path, title):
    replay = replay_one_row_per_batch(
        spark, ("Oil, oil", utc_timestamp("10:10")), (title, utc_timestamp("13:00"))
    )
    job = counts.stream_windowed_keywords(replay.stream, str(tmp_path))
    assert rows(backfill(job, replay)) == [(utc_timestamp("10:00"), "oil", 2)]
    assert get_state_row_count(job.query) == 0


def test_windowed_keywords_drop_only_late_rows(spark, data_dir):
    timestamped_rows = [row for row in read_records(data_dir, "headlines") if row["ts"]]
    final_max_ts = max(row["ts"] for row in timestamped_rows)
    on_time_counts = Counter()
    all_counts = Counter()
    max_ts, max_ts_before_poll = None, {}
    for polled_at, poll_rows in sorted(
        brute_force.group_by(timestamped_rows, lambda r: r["polled_at"]).items()
    ):
        max_ts_before_poll[polled_at] = max_ts
        max_ts = max(filter(None, [max_ts, *(row["ts"] for row in poll_rows)]))
    for row in timestamped_rows:
        hour, max_ts = (
            brute_force.truncate_to_hour(row["ts"]),
            max_ts_before_poll[row["polled_at"]],
        )
        window_expiry = hour + timedelta(hours=3)
        words = [
            (hour, word)
            for word in brute_force.extract_keywords(row["title"])
            if window_expiry <= final_max_ts
        ]
        all_counts.update(words)
        if max_ts is None or max_ts < window_expiry:
            on_time_counts.update(words)
    result = rows(keyword_jobs.stream_windowed_keywords(spark, data_dir))
    actual_counts = Counter({(hour, word): count for hour, word, count in result})
    assert (
        len(actual_counts) == len(result)
        and on_time_counts <= actual_counts <= all_counts
    )


def test_backlog_is_read_five_files_per_trigger(spark, monkeypatch):
    started_queries = capture_return_values(
        monkeypatch, live_tables, "start_live_tables"
    )
    monkeypatch.setattr(
        live_jobs, "spread", lambda lines, key: lines.repartition(16, key)
    )
    result = live_jobs.live_tables(spark, sample_dir())
    assert_rows_equal(result, run_duckdb_sql(live_jobs.LIVE_TABLES_SQL, sample_dir()))
    assert (
        sum(batch["numInputRows"] > 0 for batch in started_queries[0][0].recentProgress)
        == 4
    )


def test_old_files_are_processed_and_summaries_are_isolated_by_directory(
    spark, tmp_path
):
    def write_and_process(directory: str, title: str, age_days: int) -> None:
        file = tmp_path / directory / f"{title}.json"
        file.parent.mkdir(exist_ok=True)
        file.write_text(f'{{"title": "{title}"}}')
        os.utime(file, (time.time() - age_days * 86_400,) * 2)
        table_names = ["by_source", "top_words"]
        live_tables.catch_up_live_tables(
            spark, str(file.parent), f"{file.parent}-state", table_names
        )

    write_and_process("a", "oil", 0)
    write_and_process("a", "gas", 30)
    write_and_process("b", "tea", 0)
    summary = briefing.current_summary(spark, f"{tmp_path}/a-state")
    assert rows(summary.select("headlines", "digest")) == [(2, "gas, oil")]


def test_live_tables_are_readable_while_running_and_start_is_idempotent(
    spark, tmp_path
):
    log_dir = tmp_path / "log"
    state_dir = str(tmp_path / "state")
    stream = stream_headlines(spark, str(log_dir))
    line = '{"source": "a", "title": "Oil", "ts": "2024-01-01T15:00:00Z"}'
    for i in range(6):
        (log_dir / f"{i}.json").write_text(line)

    with stopping(live_tables.start_live_tables(stream, state_dir)) as queries:
        assert (
            len(queries) == 3 and live_tables.start_live_tables(stream, state_dir) == []
        )
        process_all_available(queries)
        assert [batch["numInputRows"] for batch in queries[0].recentProgress][:2] == [
            5,
            1,
        ]
        assert rows(spark.sql("SELECT * FROM top_words")) == [("oil", 6)]

        live_tables.get_live_queries(spark, state_dir)["top_words"].stop()
        write_headlines(
            make_dataframe(
                spark, [("a", "Oil", "", utc_timestamp("01:00"))], HEADLINE_SCHEMA
            ),
            str(log_dir),
        )
        with stopping(live_tables.start_live_tables(stream, state_dir)) as (
            restarted_query,
        ):
            process_all_available(
                live_tables.get_live_queries(spark, state_dir).values()
            )
            assert (
                sum(batch["numInputRows"] for batch in restarted_query.recentProgress)
                == 1
            )

    other_session = spark.newSession()
    live_tables.register_live_tables(other_session, state_dir)
    for session in (spark, other_session):
        assert rows(session.sql("SELECT * FROM top_words")) == [("oil", 7)]
        hourly_counts = session.sql("SELECT window.start, count FROM by_window")
        assert rows(hourly_counts) == [
            (utc_timestamp("01:00"), 1),
            (utc_timestamp("15:00"), 6),
        ]


def test_recent_scan_skips_old_partitions_and_full_scan_includes_them(spark, tmp_path):
    log_dir = tmp_path / "log"
    state_dir = str(tmp_path / "state")
    headline = make_dataframe(spark, [("today", None, None, None)], HEADLINE_SCHEMA)
    write_headlines(headline, str(log_dir))
    subdirs_by_source = {
        "old": "@2020-01-01/batch=old",
        "foreign": "more",
        "unfinished": "_staging-1",
    }
    for source, subdir in subdirs_by_source.items():
        (log_dir / subdir).mkdir(parents=True)
        (log_dir / subdir / "1.json").write_text(f'{{"source": "{source}"}}')
    assert not write_headlines(headline, str(log_dir), "old")

    def refresh_source_counts(recent: bool) -> dict:
        sightings = stream_sightings(spark, str(log_dir), recent=recent)
        replay_remaining(
            live_tables.start_live_tables(sightings, state_dir, ["by_source"])
        )
        return dict(rows(spark.table("by_source")))

    assert refresh_source_counts(recent=True) == {"foreign": 1, "today": 1}
    assert (
        refresh_source_counts(recent=False)
        == refresh_source_counts(recent=True)
        == {"foreign": 1, "old": 1, "today": 1}
    )


def test_live_service_runs_until_any_query_stops(spark, tmp_path, monkeypatch):
    started_queries = capture_return_values(
        monkeypatch, live_tables, "start_live_tables"
    )
    service_args = (spark, str(tmp_path / "log"), str(tmp_path / "state"))
    service = threading.Thread(
        target=live_tables.run_live_tables, args=service_args, daemon=True
    )
    service.start()
    while service.is_alive() and len(started_queries) < 2:
        time.sleep(0.1)
    write_headlines(
        make_dataframe(
            spark, [("a", "Oil", "", utc_timestamp("01:00"))], HEADLINE_SCHEMA
        ),
        service_args[1],
    )
    process_all_available(started_queries[1])
    assert rows(spark.table("top_words")) == [("oil", 1)]
    spark.streams.active[0].stop()
    service.join(60)
    assert not service.is_alive() and not spark.streams.active


def test_dashboard_panels_are_empty_before_tables_exist(spark):
    new_session = spark.newSession()
    panels = live_tables.dashboard_panels(new_session)
    assert (
        panels.columns == ["panel", "position", "label", "hour", "count"]
        and panels.isEmpty()
    )
    with pytest.raises(AnalysisException, match="UNRESOLVED_COLUMN"):
        live_tables.query_live_table(
            new_session, "SELECT misspelt FROM range(1)", "id bigint"
        )
