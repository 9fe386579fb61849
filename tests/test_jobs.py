"""Common tests for every job in the catalog."""

from pathlib import Path

import pytest

from ledewire.plans.catalog import JOBS
from tests.support import assert_rows_equal, run_duckdb_sql

JOB_DOC_LINES = (
    (Path(__file__).parents[1] / "docs" / "jobs.md").read_text().splitlines()
)
STATED_IN_SQL = [name for name, job in JOBS.items() if job.sql]
SINGLE_ROW_JOBS = {"dashboard_refresh", "feeds_to_summary", "narrative_summary"}
JOBS_WITH_LARGE_INPUT_PATH = [
    "country_coverage",
    "entity_coverage",
    "entity_mentions",
    "event_pickup",
    "export_slice_gaps",
    "feed_outages",
    "keyword_cooccurrence",
    "keyword_episodes",
    "late_arrival_report",
    "rank_sources",
    "source_citations",
    "source_entity_tone",
    "story_families",
    "story_title_history",
    "stream_match_headlines",
    "timely_entity_matches",
]


def assert_matches_sql(spark, job_name, data_dir):
    result = JOBS[job_name].run(spark, data_dir)
    expected = run_duckdb_sql(JOBS[job_name].sql, data_dir)
    assert result.columns == expected.column_names
    assert_rows_equal(result, expected)
    assert not spark.streams.active


@pytest.mark.parametrize("name", STATED_IN_SQL)
def test_job_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(spark, name, data_dir)


@pytest.mark.parametrize("name", STATED_IN_SQL)
def test_job_matches_reference_sql_on_all_null_input(spark, null_dir, name):
    assert_matches_sql(spark, name, null_dir)


@pytest.mark.parametrize("name", JOBS_WITH_LARGE_INPUT_PATH)
def test_job_matches_reference_sql_without_broadcasts(
    spark, odd_dir, cluster_like, name
):
    assert_matches_sql(spark, name, odd_dir)


@pytest.mark.parametrize("name", JOBS)
def test_job_returns_documented_columns_on_empty_tables(spark, empty_dir, name):
    result = JOBS[name].run(spark, empty_dir)
    assert len(result.collect()) == (name in SINGLE_ROW_JOBS)
    (doc_line,) = (line for line in JOB_DOC_LINES if line.startswith(f"| `{name}` |"))
    assert JOBS[name].purpose in doc_line
    assert doc_line.endswith(f"| {', '.join(result.columns)} |")
