"""Tests for export manifests, archives and event loading."""

from datetime import UTC, datetime

from ledewire.operators import maintenance
from ledewire.operators.events import NUMERIC_COLUMNS, export_load_report
from ledewire.plans import exports as jobs
from ledewire.plans.headline_log import SCAN_HEADLINE_LOG_SQL
from ledewire.schemas import EVENT_COLUMNS
from ledewire.sources import exports
from ledewire.sources.tables import read_table
from tests import brute_force
from tests.odd_rows import make_event_line, make_zip
from tests.support import (
    assert_rows_equal,
    make_dataframe,
    read_records,
    rows,
    run_duckdb_sql,
)


def test_unzip_returns_all_lines_or_one_error_row(spark, data_dir):
    expected = []
    for archive in read_records(data_dir, "export_archives"):
        lines = brute_force.archive_lines(archive["content"])
        numbered_lines = [(0, None)] if lines is None else enumerate(lines, start=1)
        expected += [
            (archive["url"], *line, lines is None, lines is None)
            for line in numbered_lines
        ]
    result = jobs.unzip_first_member(spark, data_dir)
    has_error = "coalesce(error != '', false) AS has_error"
    assert_rows_equal(
        result.selectExpr("url", "line_no", "line", "failed", has_error), expected
    )


def test_loaded_events_match_reference_parser(spark, data_dir):
    expected = [
        tuple(
            brute_force.parse_number(v) if k in NUMERIC_COLUMNS else v
            for k, v in event.items()
        )
        for event in brute_force.exported_events(data_dir)
    ]
    assert_rows_equal(jobs.load_event_exports(spark, data_dir), expected)


def test_ranks_top_countries_per_export(spark, data_dir):
    all_events = brute_force.exported_events(data_dir)
    by_export = brute_force.group_by(all_events, lambda event: event["export_url"])
    expected = [
        (url, position, *country)
        for url, events in by_export.items()
        for position, country in enumerate(
            brute_force.country_summary(events)[:15], start=1
        )
    ]
    assert_rows_equal(jobs.export_top_countries(spark, data_dir), expected)


def test_streaming_summary_includes_all_archives(spark, data_dir):
    expected = brute_force.country_summary(
        brute_force.exported_events(data_dir, named_only=False)
    )
    assert_rows_equal(jobs.stream_country_summary(spark, data_dir), expected)
    assert_rows_equal(spark.table("by_country"), expected)


def test_raw_headlines_are_matched_against_export_entity_names(spark, data_dir):
    entity_names = sorted(
        {
            name
            for event in brute_force.exported_events(data_dir)
            for column in ("actor1name", "actor2name", "actiongeo_fullname")
            if (name := brute_force.entity_name(event[column]))
        }
    )
    expected = [
        (title, source, ", ".join(matches[:3]))
        for source, title, _, _ in rows(run_duckdb_sql(SCAN_HEADLINE_LOG_SQL, data_dir))
        if (matches := [name for name in entity_names if name in (title or "").lower()])
    ]
    assert_rows_equal(jobs.export_headline_matches(spark, data_dir), expected)


def test_load_report_has_status_and_line_counts_per_manifest(spark, data_dir):
    archives = {
        row["url"]: row["content"] for row in read_records(data_dir, "export_archives")
    }
    expected = []
    for manifest in read_records(data_dir, "export_manifests"):
        url = brute_force.export_url(manifest["body"])
        lines = brute_force.archive_lines(archives.get(url))
        if url in archives:
            status = "unreadable" if lines is None else "loaded"
        else:
            status = "missing" if url else "no_export"
        field_counts = [
            len(brute_force.split_fields(line))
            for line in lines or []
            if line.strip(" ")
        ]
        line_counts = (
            sum(n <= 61 for n in field_counts),
            sum(n < 61 for n in field_counts),
            sum(n > 61 for n in field_counts),
        )
        expected.append((manifest["manifest_id"], url, status, *line_counts))
    assert_rows_equal(jobs.export_load_report(spark, data_dir), expected)


def test_skipped_lines_are_quarantined_once(spark, odd_dir, tmp_path):
    tables = [
        read_table(spark, odd_dir, name)
        for name in ("export_manifests", "export_archives")
    ]
    for _ in range(2):
        export_load_report(*tables, str(tmp_path))
    line = make_event_line(globaleventid="23", actiongeo_countrycode="IR") + "\textra"
    quarantined = spark.read.parquet(str(tmp_path)).select("url", "line_no", "line")
    assert rows(quarantined) == [("good.export.zip", 7, line)]


def test_upsert_keeps_latest_version_of_each_event(spark, data_dir):
    def parse_added_at(text):
        try:
            return datetime.strptime(text, "%Y%m%d%H%M%S").replace(tzinfo=UTC)
        except (TypeError, ValueError):
            return None

    def precedence_key(row):
        _, origin, added_at, country, tone = row
        return [
            (v is not None, v) for v in (added_at, origin == "export", tone, country)
        ]

    events_by_origin = {
        "history": read_records(data_dir, "world_events"),
        "export": brute_force.exported_events(data_dir),
    }
    versions = [
        (
            event["globaleventid"],
            origin,
            parse_added_at(event["dateadded"]),
            event["actiongeo_countrycode"],
            brute_force.parse_number(event["avgtone"]),
        )
        for origin, events in events_by_origin.items()
        for event in events
        if event["globaleventid"] is not None
    ]
    by_id = brute_force.group_by(versions, lambda row: row[0])
    expected = [
        max(event_versions, key=precedence_key) for event_versions in by_id.values()
    ]
    assert_rows_equal(jobs.event_history_upsert(spark, data_dir), expected)


def test_upsert_is_idempotent_and_order_independent(spark, tmp_path):
    tied = [
        make_dataframe(spark, [{"globaleventid": "1", "actor1name": n}], "world_events")
        for n in "AB"
    ]
    results = []
    for subdir, batches in {"one": tied, "other": [tied[1], tied[0], tied[0]]}.items():
        history = maintenance.open_event_history(spark, f"{tmp_path}/{subdir}")
        for batch in batches:
            maintenance.upsert_events(history, batch)
        results.append(rows(history.read().select(*EVENT_COLUMNS)))
    assert results[0] == results[1] and len(results[0]) == 1


def test_exports_load_from_remote_service_or_local_directory(spark, tmp_path):
    archive = make_zip(make_event_line(globaleventid="1"))
    responses = {"list": b"1 a \xff.zip\n2 b new.export.zip", "new.export.zip": archive}
    urls = make_dataframe(spark, [("list",), ("down",)], "url string")
    remote_events = exports.load_event_exports(
        *exports.download_exports(urls, responses.__getitem__)
    )
    assert rows(remote_events.select("export_url", "globaleventid")) == [
        ("new.export.zip", "1")
    ]

    (tmp_path / "new.export.zip").write_bytes(archive)
    local_events = exports.archive_events(exports.read_archives(spark, str(tmp_path)))
    assert rows(local_events.select("globaleventid")) == [("1",)]
