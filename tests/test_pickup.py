"""Tests that event pickup returns exact results with bounded task sizes, using synthetic data."""

import random
from datetime import UTC, datetime, timedelta

import pytest

from ledewire.operators import pickup
from ledewire.operators.substring_join import AUTOMATON_SETTING
from ledewire.workspace import BROADCAST_SETTING
from tests.support import (
    assert_rows_equal,
    utc_timestamp,
    make_dataframe,
    get_max_rows_per_task,
    capture_return_values,
    rows,
    settings,
)

HEADLINES_SCHEMA = "title string, source string, polled_at timestamp"
EVENTS_SCHEMA = (
    "globaleventid string, actor1name string, actor2name string, dateadded string"
)


@pytest.fixture
def busy_day(spark):
    """Return a headline repeated by two sources every minute for a day, and an event at noon."""
    poll_times = [utc_timestamp("00:00") + timedelta(minutes=n) for n in range(24 * 60)]
    headline_rows = [
        ("Peru votes", source, polled_at) for source in "ab" for polled_at in poll_times
    ]
    events = make_dataframe(
        spark, [("1", "Peru", None, "20240101120000")], EVENTS_SCHEMA
    )
    return make_dataframe(spark, headline_rows, HEADLINES_SCHEMA).coalesce(1), events


def test_sorts_one_row_per_source_and_period_in_event_window(busy_day, monkeypatch):
    running_total_dfs = capture_return_values(monkeypatch, pickup, "with_running")
    assert rows(pickup.event_pickup(*busy_day)) == [
        ("1", utc_timestamp("12:00"), 482, 2, utc_timestamp("10:00"))
    ]
    assert running_total_dfs[0].count() == 4


def test_task_size_is_bounded_for_long_timeline(spark, busy_day, monkeypatch):
    running_total_dfs = capture_return_values(monkeypatch, pickup, "with_running")
    with settings(
        spark, {"spark.ledewire.taskRows": "100", "spark.ledewire.windowRows": "50"}
    ):
        assert rows(pickup.event_pickup(*busy_day)) == [
            ("1", utc_timestamp("12:00"), 482, 2, utc_timestamp("10:00"))
        ]
    assert get_max_rows_per_task(running_total_dfs[-1]) <= 500


@pytest.mark.parametrize("seconds", [0, 7])
def test_handles_sightings_interleaved_across_partitions_and_periods(
    spark, cluster_like, seconds
):
    rng = random.Random(seconds)
    tolerance = timedelta(seconds=seconds)
    timestamps = [datetime.fromtimestamp(second, UTC) for second in range(-60, 60)]
    headline_rows = [
        (
            rng.choice(["peru", "chad", "chad meets peru", "mali"]),
            rng.choice(["a", "a", "a", "b", "c", None]),
            rng.choice(timestamps) + timedelta(microseconds=rng.choice([-1, 0, 0, 1])),
        )
        for _ in range(400)
    ]
    actor_pairs = [
        ("peru", "peru"),
        ("peru", "chad"),
        ("chad", "peru"),
        ("chad", "mali"),
    ]
    events, expected = [], []
    for n in range(80):
        actors, added_at = rng.choice(actor_pairs), rng.choice(timestamps)
        rows_in_window = [
            row for row in headline_rows if abs(row[2] - added_at) <= tolerance
        ]
        matching_rows = [
            row for row in rows_in_window if all(name in row[0] for name in actors)
        ]
        sources = {source for _, source, _ in matching_rows} - {None}
        first_seen = min((polled_at for *_, polled_at in matching_rows), default=None)
        events.append((str(n), *actors, f"{added_at:%Y%m%d%H%M%S}"))
        expected.append(
            (str(n), added_at, len(matching_rows), len(sources), first_seen)
        )

    headlines = make_dataframe(spark, headline_rows, HEADLINES_SCHEMA).repartition(4)
    # Match without a shuffle so that rows for the same source and period span several partitions.
    with settings(spark, {BROADCAST_SETTING: "100000", AUTOMATON_SETTING: "100"}):
        assert_rows_equal(
            pickup.event_pickup(
                headlines, make_dataframe(spark, events, EVENTS_SCHEMA), tolerance
            ),
            expected,
        )
