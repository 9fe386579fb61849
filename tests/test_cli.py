"""End-to-end CLI tests, from the feed registry to the dashboard."""

import json
import os

import pytest

from ledewire import cli
from ledewire.operators.maintenance import (
    open_event_history,
    hourly_keyword_table,
    story_table,
)
from ledewire.operators.stable_topics import TopicHistory
from ledewire.plans.catalog import JOBS
from ledewire.sources import exports
from ledewire.streaming.stories import open_new_story_table
from tests.odd_rows import make_event_line, make_zip
from tests.support import assert_rows_equal, utc_timestamp, rows, run_duckdb_sql


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)

    def run_command(*args) -> str:
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_pipeline_runs_end_to_end(run, odd_dir, tmp_path):
    registry = tmp_path / "feeds.csv"
    log_dir = tmp_path / "log"
    state_dir = tmp_path / "state"
    registry.write_text("source,url\nalpha,f1\n")
    feed_args = [
        "--registry",
        registry,
        "--polls",
        f"{odd_dir}/feed_polls.parquet",
        "--log",
        log_dir,
    ]

    assert "timed out" in run("ingest", *feed_args)
    assert "|20 " in run("brief", *feed_args, "--state", state_dir)
    dashboard = run("dashboard", "--state", state_dir)
    assert "alpha" in dashboard and "Current coverage centres on storm." in dashboard
    assert "<b>B</b> storm" in run("topics", "--log", log_dir)
    assert "alpha" in run("members", "--log", log_dir)
    assert "|ok " in run("compact", "--log", log_dir, "--store", tmp_path / "store")


def write_log_file(log_dir, day, *titles):
    """Write a headline log file with its modification time set to noon UTC on ``day``."""
    log_dir.mkdir(exist_ok=True)
    path = log_dir / f"{day}.json"
    noon = utc_timestamp("12:00", day)
    headlines = (
        {"title": title, "url": title, "ts": noon.isoformat()} for title in titles
    )
    path.write_text("\n".join(map(json.dumps, headlines)))
    os.utime(path, (noon.timestamp(),) * 2)


def test_stream_resumes_from_checkpoint(spark, run, tmp_path):
    log_dir = tmp_path / "log"
    state_dir = tmp_path / "state"
    for day, titles in enumerate([["oil"], ["oil", "gas"]], start=1):
        write_log_file(log_dir, day, *titles)
        run("stream", "new-stories", "--log", log_dir, "--state", state_dir, "--once")
    new_stories = (
        open_new_story_table(spark, str(state_dir)).read().select("title", "first_seen")
    )
    assert rows(new_stories) == [
        ("gas", utc_timestamp("12:00", day=2)),
        ("oil", utc_timestamp("12:00")),
    ]


def test_maintenance_processes_each_file_once(spark, run, tmp_path):
    log_dir = tmp_path / "log"
    store_dir = tmp_path / "store"
    write_log_file(log_dir, 1, *["oil"] * 9)
    write_log_file(log_dir, 2, "oil", "gas")

    def run_maintenance(day: int) -> str:
        return run(
            "maintain",
            "--log",
            log_dir,
            "--store",
            store_dir,
            "--until",
            utc_timestamp("00:00", day),
        )

    assert [run_maintenance(day).count("updated") for day in (2, 2, 3)] == [3, 0, 3]
    stories = story_table(spark, f"{store_dir}/stories").read()
    assert rows(stories.select("title", "sightings")) == [("gas", 1), ("oil", 10)]


def test_maintenance_processes_file_backdated_by_a_month(spark, run, tmp_path):
    log_dir = tmp_path / "a log"
    store_dir = tmp_path / "store"
    write_log_file(log_dir, 31, *["oil"] * 9)
    run("maintain", "--log", log_dir, "--store", store_dir)
    write_log_file(log_dir, 1, "gas")
    outputs = [
        run("maintain", "--log", log_dir, "--store", store_dir) for _ in range(2)
    ]
    assert [output.count("updated") for output in outputs] == [3, 0]
    for counts in (
        story_table(spark, f"{store_dir}/stories").read().select("title", "sightings"),
        hourly_keyword_table(spark, f"{store_dir}/hourly_keywords")
        .read()
        .select("word", "count"),
        TopicHistory(spark, f"{store_dir}/topics")
        .refits.read_latest()
        .select("title", "headlines"),
    ):
        assert rows(counts) == [("gas", 1), ("oil", 9)]


def test_latest_events_are_ranked_and_matched(spark, run, tmp_path, monkeypatch):
    archive = make_zip(
        make_event_line(
            globaleventid="1", actor1name="IRAN", actiongeo_countrycode="IR"
        )
    )
    responses = {"list": b"1 a export.zip", "export.zip": archive}
    monkeypatch.setattr(exports, "http_get", lambda url, timeout=None: responses[url])
    log_dir = tmp_path / "log"
    history_dir = str(tmp_path / "history")
    write_log_file(log_dir, 1, "Tirana talks")

    output = run(
        "events", "--manifest-url", "list", "--log", log_dir, "--history", history_dir
    )
    assert "|IR " in output and "Tirana talks" in output
    assert rows(open_event_history(spark, history_dir).read().select("actor1name")) == [
        ("IRAN",)
    ]
    panels = run(
        "refresh",
        "--manifest-url",
        "list",
        "--log",
        log_dir,
        "--state",
        tmp_path / "state",
    )
    assert "|IR " in panels and "Tirana talks" in panels and "talks, tirana" in panels
    with pytest.raises(SystemExit, match="Could not download"):
        run("events", "--manifest-url", "down", "--log", log_dir)


def test_jobs_are_listed_and_run_by_name(spark, run, odd_dir, tmp_path):
    assert [line.split()[0] for line in run("jobs").splitlines()] == list(JOBS)
    run("run", "top_keywords", "--data", odd_dir, "--out", tmp_path / "out")
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out"),
        run_duckdb_sql(JOBS["top_keywords"].sql, odd_dir),
    )
