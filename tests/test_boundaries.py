"""Boundary tests for the jobs, using synthetic rows and hand-computed expected results."""

import pyarrow.parquet as pq
import pytest

from ledewire.functions.keywords import STOP_WORDS
from ledewire.plans.catalog import JOBS
from ledewire.schemas import EVENT_COLUMNS
from ledewire.sources.exports import MISSING_MARKERS
from tests.odd_rows import make_event, make_event_line, make_zip
from tests.support import utc_timestamp, rows, sample_dir, write_tables

# Stop words excluded from keywords, and the values treated as null in an export.
EXPECTED_STOP_WORDS = """
    a about above after again all also an and any are around as at back be because been before being
    between both but by can come could day did do does down during each even every few find first
    for from get going had has have he her here him his how if in into is it its just know last like
    long made make man many may me might more most much my new news no nor not now of off on one
    only or other our out over own part said same say says shall she should so some still such take
    than that the their them then these they thing this those through to too two under until up us
    very video was way we well were what when where which who whom why will with would year years
    your
"""
EXPECTED_NULL_MARKERS = (
    "#N/A,#N/A N/A,#NA,-1.#IND,-1.#QNAN,-NaN,-nan,1.#IND,1.#QNAN,<NA>,N/A,NA,NULL,NaN,None,n/a,nan,"
    "null"
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: JOBS[name].run(
        spark, write_tables(tmp_path, **tables)
    )


def make_headline_row(title, ts, polled_at=None, source="a"):
    return source, title, "u", ts, polled_at or ts


def test_shared_constants_match_expected_values():
    assert sorted(STOP_WORDS) == EXPECTED_STOP_WORDS.split()
    assert sorted(MISSING_MARKERS) == EXPECTED_NULL_MARKERS.split(",")
    assert (
        list(EVENT_COLUMNS)
        == pq.read_schema(f"{sample_dir()}/world_events.parquet").names
    )


def test_log_scan_rejects_lines_that_escape_json_wrapper(run):
    lines = [
        '{"title":"x"},null] junk',
        '{"title":"x"},{"_seal":""}]',
        '{"title":"y","_seal":1}',
    ]
    result = run(
        "scan_headline_log", log_lines=[(n, "f", line) for n, line in enumerate(lines)]
    )
    assert rows(result.select("title")) == [("y",), (None,), (None,)]


def test_completion_uses_only_first_choice_of_valid_reply(run):
    choice = '"message":{"content":"ok"}'
    cases = {
        f'{{"choices":[{{{choice}}}]}},null]': None,
        f'{{"choices":{{{choice}}}}}': None,
        f'{{"choices":[7,{{{choice}}}]}}': None,
        f'{{"choices":[{{"index":0,"index":0,{choice}}}]}}': "ok",
        f'{{"choices":[{{{choice}}},{{"message":[1]}}],"id":{{}}}}': "ok",
        f'{{"choices":[{{{choice}}},7]}}': "ok",
    }
    result = run(
        "check_completions", model_replies=[(n, 200, 1, b) for n, b in enumerate(cases)]
    )
    assert rows(result.select("list_id", "completion")) == list(
        enumerate(cases.values())
    )


def test_episode_ends_only_when_gap_exceeds_two_hours(run):
    times = [
        utc_timestamp("10:00"),
        utc_timestamp("12:00"),
        utc_timestamp("14:00:00.000001"),
    ]
    episodes = run(
        "keyword_episodes", headlines=[make_headline_row("oil", ts) for ts in times]
    )
    assert [row[1:3] for row in rows(episodes)] == [
        (times[0], times[1]),
        (times[2], times[2]),
    ]


def test_delay_of_exactly_two_hours_is_not_late(run):
    delayed = [
        make_headline_row("x", utc_timestamp(time), utc_timestamp("13:00"))
        for time in ("10:30", "10:29:59.999999")
    ]
    report = run(
        "late_arrival_report",
        headlines=[make_headline_row("x", utc_timestamp("12:30")), *delayed],
    )
    assert rows(report.select("late", "lost")) == [(1, 0)]


def test_trend_lookback_window_is_exactly_one_day(run):
    times = (
        [utc_timestamp("09:59")] * 2
        + [utc_timestamp("10:00")]
        + [utc_timestamp("10:00", day=2)] * 9
    )
    trends = run(
        "trending_keywords", headlines=[make_headline_row("oil", ts) for ts in times]
    )
    assert rows(trends.select("hour", "count", "prior_count"))[-1] == (
        utc_timestamp("10:00", day=2),
        9,
        1,
    )


def test_sources_with_same_publish_time_share_rank(run):
    publications = zip(
        "abc", [utc_timestamp("10:00"), utc_timestamp("10:00"), utc_timestamp("10:01")]
    )
    ranking = run(
        "first_to_publish",
        headlines=[make_headline_row("Oil", ts, source=s) for s, ts in publications],
    )
    assert rows(ranking.select("source", "place")) == [("a", 1), ("b", 1), ("c", 3)]


def test_event_pickup_requires_all_actors_within_two_hour_window(run):
    both_actors = "Peru meets Tirana"
    records = [
        (both_actors, "07:59:59.999999", "x"),
        (both_actors, "08:00", "a"),
        (both_actors, "09:00", "a"),
    ]
    records += [
        (both_actors, "12:00", None),
        (both_actors, "12:00:00.000001", "x"),
        ("Peru", "10:00", "b"),
    ]
    actor_pairs = [
        ("IRAN", "Peru"),
        ("peru ", "Iran"),
        ("US", "PERU"),
        ("Chad", None),
        ("US", None),
    ]
    pickup = run(
        "event_pickup",
        headlines=[
            make_headline_row(title, utc_timestamp(time), source=source)
            for title, time, source in records
        ],
        world_events=[
            make_event(str(n), *actors, None, None, None)
            for n, actors in enumerate(actor_pairs)
        ],
    )
    assert rows(pickup.drop("added_at")) == [
        ("0", 3, 1, utc_timestamp("08:00")),
        ("1", 3, 1, utc_timestamp("08:00")),
        ("2", 4, 2, utc_timestamp("08:00")),
        ("3", 0, 0, None),
    ]


@pytest.mark.parametrize(
    ("newest", "copies", "sizes"),
    [
        ("good", 20, {"countries": 1, "matches": 15, "topics": 10}),
        ("good", 8, {"countries": 1, "matches": 8}),
        ("missing", 9, {"topics": 9}),
    ],
)
def test_refresh_empties_only_panels_with_insufficient_input(
    run, newest, copies, sizes
):
    line = '{"source": "a", "title": "Iran talks", "ts": "2024-01-01T10:30:00Z"}'
    export = make_zip(
        make_event_line(actor1name="IRAN", actiongeo_countrycode="IR", avgtone="2")
    )
    manifests = [
        (1, utc_timestamp("10:00"), "1 x export-good"),
        (2, utc_timestamp("10:00"), f"1 x export-{newest}"),
    ]
    panels = run(
        "dashboard_refresh",
        log_lines=[(n, "f", line) for n in range(copies)],
        export_manifests=manifests,
        export_archives=[("export-good", utc_timestamp("10:00"), export)],
    ).drop("summary")
    actual = [
        tuple(value for value in row if value is not None) for row in rows(panels)
    ]
    row_builders = {
        "countries": lambda position: (position, "IR", 1, 2.0),
        "matches": lambda position: (position, "a", "Iran talks", "iran"),
        "topics": lambda position: (actual[-1][1], position, "a", "Iran talks", copies),
    }
    assert actual == sorted(
        [
            ("sources", 1, "a", copies),
            ("hours", 1, utc_timestamp("10:00"), copies),
            ("keywords", 1, "iran", copies),
            ("keywords", 2, "talks", copies),
            ("summary", 1, "iran, talks"),
            *(
                (name, *row_builders[name](n + 1))
                for name in sizes
                for n in range(sizes[name])
            ),
        ]
    )
