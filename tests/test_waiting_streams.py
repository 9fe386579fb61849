"""Tests for streaming jobs that buffer rows until another stream arrives or an hourly window closes.

All headlines, events, exports and model replies here are synthetic test data.
"""

import json
import uuid
from collections import Counter, defaultdict
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ledewire.operators.entities import NAME_COLUMNS
from ledewire.plans.catalog import JOBS
from ledewire.sources import folders
from ledewire.sources.exports import load_event_exports
from ledewire.sources.headline_log import stream_sightings, write_headlines
from ledewire.sources.model_clients import build_http_client
from ledewire.streaming import briefing, events
from ledewire.streaming.replay import Replay, backfill, run_to_completion
from tests import brute_force
from tests.odd_rows import make_event, make_event_line, make_zip
from tests.support import (
    assert_rows_equal,
    utc_timestamp,
    make_dataframe,
    read_records,
    capture_return_values,
    rows,
    run_duckdb_sql,
)


def make_citation_replays(spark, sighting_times, event_times) -> list[Replay]:
    """Build daily replays of the sightings and events for a single URL at the given times."""
    headlines = make_dataframe(
        spark, [{"url": "u", "polled_at": time} for time in sighting_times], "headlines"
    )
    event_rows = [
        make_event(added, *[None] * 5, added, sourceurl="u") for added in event_times
    ]
    timestamped = events.filter_events_with_timestamp(
        make_dataframe(spark, event_rows, "world_events")
    )
    return [
        Replay.day_by_day(headlines, "polled_at"),
        Replay.day_by_day(timestamped, "added_at"),
    ]


def run_with_crash_after_each_write(monkeypatch, start_job, *replays):
    """Backfill a job, injecting a crash and restarting it after each versioned write."""

    def publish_then_crash(spark, staged, target, publish=folders.reveal):
        publish(spark, staged, target)
        if "version=" in target:
            raise OSError("power cut")

    with monkeypatch.context() as patch:
        patch.setattr(folders, "reveal", publish_then_crash)
        while True:
            try:
                return backfill(start_job(), *replays)
            except StreamingQueryException as exc:
                assert "power cut" in str(exc)


@pytest.mark.parametrize("ahead", [0, 1], ids=["headlines", "events"])
def test_join_handles_either_stream_running_ahead(spark, tmp_path, ahead):
    days = [1, 2, 3]
    event_times = [
        f"2024010{day + 1}{hhmmss}" for day in days for hhmmss in ("010000", "010001")
    ]
    replays = make_citation_replays(
        spark, [utc_timestamp("23:00", day) for day in days] * 2, event_times
    )
    job = events.stream_event_story_join(
        *(replay.stream for replay in replays), str(tmp_path)
    )
    replays[ahead].release_all()
    pairs = backfill(job, replays[1 - ahead]).select("polled_at", "globaleventid")
    assert_rows_equal(
        pairs,
        [(utc_timestamp("23:00", day), f"2024010{day + 1}010000") for day in days] * 2,
    )


def test_join_splits_newly_skewed_url_and_prunes_old_batches(
    spark, tmp_path, monkeypatch
):
    joined = capture_return_values(monkeypatch, events, "_new_pairs")
    sighting_times = [utc_timestamp("10:00", day) for day in (1, 2)] + [
        utc_timestamp("10:00", 3)
    ] * 200
    replays = make_citation_replays(
        spark,
        sighting_times,
        ["20240101100000", "20240102100000"] + ["20240103100000"] * 30,
    )
    streams = [replay.stream for replay in replays]
    job = events.stream_event_story_join(*streams, str(tmp_path), rows_per_share=10)
    assert backfill(job, *replays).count() == 2 + 200 * 30

    partition_counts = joined[-1].groupBy(F.spark_partition_id()).count().collect()
    assert max(pair_count for _, pair_count in partition_counts) < 200 * 30 / 2
    assert "version=0" not in {
        Path(file).parent.name for file in joined[-1].inputFiles()
    }


def test_join_produces_no_duplicates_after_repeated_crashes(
    spark, tmp_path, monkeypatch
):
    replays = make_citation_replays(
        spark, [utc_timestamp("23:00")] * 9, ["20240101230000", "20240102003000"]
    )
    start_job = partial(
        events.stream_event_story_join, *(r.stream for r in replays), str(tmp_path)
    )
    assert (
        run_with_crash_after_each_write(monkeypatch, start_job, *replays).count() == 18
    )


def test_join_counts_dropped_late_rows(spark, tmp_path):
    records = [
        ("1", "u", utc_timestamp("12:00")),
        ("2", "u", utc_timestamp("11:45")),
        ("2", "u", utc_timestamp("11:44:59")),
    ]
    sightings = make_dataframe(
        spark, records, "source string, url string, polled_at timestamp"
    )
    _, event_replay = make_citation_replays(spark, [], ["20240101120000"])
    replays = [Replay(sightings, F.col("source").cast("int")), event_replay]
    job = events.stream_event_story_join(
        *(replay.stream for replay in replays), str(tmp_path)
    )
    assert rows(backfill(job, *replays).select("polled_at")) == [
        (utc_timestamp("11:45"),),
        (utc_timestamp("12:00"),),
    ]
    assert events.count_late_citation_rows(spark, str(tmp_path)) == {
        "sightings": 1,
        "events": 0,
    }


@pytest.mark.parametrize("ahead", [0, 1], ids=["headlines", "manifests"])
def test_matching_uses_latest_export_as_of_poll_time(spark, tmp_path, ahead):
    contents = {
        name: make_zip(make_event_line(actor1name=name.upper()))
        for name in ("iran", "peru")
    }
    archives = [
        (f"export-{name}", None, payload)
        for name, payload in {**contents, "bad": b"?"}.items()
    ]
    entries = [
        ("iran", utc_timestamp("10:00")),
        ("iran", utc_timestamp("10:00", 2)),
        ("peru", utc_timestamp("10:00", 2)),
    ]
    entries += [("bad", utc_timestamp("10:00", 3)), ("iran", utc_timestamp("11:00", 3))]
    manifests = [
        (n, time, f"1 x export-{name}") for n, (name, time) in enumerate(entries)
    ]
    poll_times = [
        utc_timestamp("09:59"),
        utc_timestamp("10:00"),
        utc_timestamp("09:59", 2),
        utc_timestamp("10:00", 2),
    ]
    poll_times += [utc_timestamp("10:30", 3), utc_timestamp("01:00", 4)]
    headlines = [{"title": "Iran and Peru", "polled_at": time} for time in poll_times]

    replays = [
        Replay.day_by_day(make_dataframe(spark, headlines, "headlines"), "polled_at"),
        Replay.day_by_day(
            make_dataframe(spark, manifests, "export_manifests"), "fetched_at"
        ),
    ]
    load_exports = partial(
        load_event_exports, archives=make_dataframe(spark, archives, "export_archives")
    )
    start_job = partial(
        events.stream_export_matches,
        *(r.stream for r in replays),
        load_exports,
        str(tmp_path),
    )
    backfill(start_job(), replays[ahead])
    matches = run_to_completion(start_job(), replays[1 - ahead])
    assert rows(matches.select("polled_at", "manifest_id", "entity_match")) == [
        (utc_timestamp("10:00"), 0, "iran"),
        (utc_timestamp("09:59", 2), 0, "iran"),
        (utc_timestamp("10:00", 2), 2, "peru"),
        (utc_timestamp("01:00", 4), 4, "iran"),
    ]
    with pytest.raises(ValueError, match="finished"):
        start_job()


def test_live_matching_downloads_manifest_and_export(spark, tmp_path):
    responses = {
        "list": b"1 a export.zip",
        "export.zip": make_zip(make_event_line(actor1name="IRAN")),
    }
    log_dir = f"{tmp_path}/log"
    state_dir = f"{tmp_path}/state"
    for title in ("Iran before the first manifest", "Iran after it"):
        write_headlines(make_dataframe(spark, [{"title": title}], "headlines"), log_dir)
        sightings = stream_sightings(spark, log_dir)
        job = events.match_live_exports(
            sightings, "list", state_dir, responses.get, once=True
        )
        job.query.awaitTermination()
    assert rows(job.read().select("headline", "manifest_id")) == [("Iran after it", 0)]


def test_export_matches_equal_brute_force(spark, data_dir):
    names_by_url = defaultdict(set)
    exports = (
        JOBS["load_event_exports"]
        .run(spark, data_dir)
        .select("export_url", *NAME_COLUMNS)
    )
    for url, *raw_names in exports.collect():
        names_by_url[url].update(
            name.strip().lower() for name in raw_names if len((name or "").strip()) > 2
        )
    urls = dict(rows(run_duckdb_sql(JOBS["select_export_url"].sql, data_dir)))
    fetches = [
        (m["fetched_at"], m["manifest_id"])
        for m in read_records(data_dir, "export_manifests")
    ]
    expected = []
    for row in read_records(data_dir, "headlines"):
        title, polled_at = row["title"], row["polled_at"]
        _, latest_id = max(
            (fetch for fetch in fetches if fetch[0] <= polled_at), default=(0, None)
        )
        if matches := sorted(
            n for n in names_by_url[urls.get(latest_id)] if n in (title or "").lower()
        ):
            expected.append(
                (title, row["source"], polled_at, latest_id, ", ".join(matches[:3]))
            )
    assert_rows_equal(JOBS["stream_export_matches"].run(spark, data_dir), expected)


def test_model_is_called_once_per_hour_across_crashes(spark, tmp_path, monkeypatch):
    def fake_post(request):
        (tmp_path / f"call-{uuid.uuid4().hex}").write_text(json.loads(request)["model"])
        if "gas, oil" in request:
            raise ConnectionError("no route")
        return 200, '{"choices": [{"message": {"content": "Calm."}}]}'

    records = [
        (None, utc_timestamp("09:00")),
        ("oil", utc_timestamp("23:59")),
        ("gas gas", utc_timestamp("00:00", 2)),
    ]
    records += [("oil oil", utc_timestamp("05:00", 2))]
    headlines = make_dataframe(spark, records, "title string, polled_at timestamp")
    replay = Replay.day_by_day(headlines, "polled_at")
    client = build_http_client(fake_post)
    start_job = partial(
        briefing.stream_briefings, replay.stream, client, f"{tmp_path}/job", "tiny"
    )
    assert run_with_crash_after_each_write(monkeypatch, start_job, replay).count() == 3
    assert rows(
        run_to_completion(start_job()).select("hour", "digest", "kind", "error")
    ) == [
        (utc_timestamp("09:00"), "", "waiting", None),
        (utc_timestamp("23:00"), "oil", "model", None),
        (
            utc_timestamp("00:00", 2),
            "gas, oil",
            "fallback",
            "no_reply: ConnectionError: no route",
        ),
        (utc_timestamp("05:00", 2), "oil, gas", "model", None),
    ]
    assert [call.read_text() for call in tmp_path.glob("call-*")] == ["tiny"] * 3


def test_hour_spanning_batches_retains_all_top_keywords(spark, tmp_path):
    words = [letter * 3 for letter in "abcdefghijk"]
    records = [
        (batch, " ".join(words), utc_timestamp(f"10:0{batch}")) for batch in range(2)
    ]
    headlines = make_dataframe(
        spark, records, "batch int, title string, polled_at timestamp"
    )
    replay = Replay(headlines, F.col("batch"))
    briefings = run_to_completion(
        briefing.stream_briefings(replay.stream, None, str(tmp_path)), replay
    )
    assert rows(briefings.select("digest", "kind")) == [
        (", ".join(words[:10]), "unconfigured")
    ]


def test_briefings_use_cumulative_keyword_counts_and_latest_reply(spark, data_dir):
    completions = {
        row[0]: row[1]
        for row in rows(run_duckdb_sql(JOBS["check_completions"].sql, data_dir))
    }
    usable_completions = {
        row["list_id"]: completions[row["list_id"]]
        for row in read_records(data_dir, "model_replies")
        if (row["status"] or 400) < 400 and row["elapsed_ms"] <= 15_000
    }
    requests = [
        (row["asked_at"], row["list_id"])
        for row in read_records(data_dir, "keyword_lists")
    ]
    headlines_by_hour = brute_force.group_by(
        read_records(data_dir, "headlines"),
        lambda row: brute_force.truncate_to_hour(row["polled_at"]),
    )
    counts, expected = Counter(), []
    for hour, headlines in sorted(headlines_by_hour.items()):
        counts.update(
            word
            for row in headlines
            for word in brute_force.extract_keywords(row["title"])
        )
        digest = ", ".join(sorted(counts, key=lambda word: (-counts[word], word))[:10])
        window_end = hour + timedelta(hours=1)
        _, latest_id = max(
            (request for request in requests if request[0] < window_end),
            default=(0, None),
        )
        completion = usable_completions.get(latest_id) if digest else None
        kind = (
            "waiting" if not digest else "fallback" if completion is None else "model"
        )
        model = "brief-small" if digest else None
        expected.append((hour, digest, model, kind, completion, kind == "fallback"))

    model = F.get_json_object("request", "$.model")
    has_error = F.col("error").isNotNull()
    result = JOBS["stream_briefings"].run(spark, data_dir)
    assert_rows_equal(
        result.select("hour", "digest", model, "kind", "completion", has_error),
        expected,
    )
