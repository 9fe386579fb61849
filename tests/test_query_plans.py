"""Tests for the physical plan properties that determine how jobs scale."""

import re

import pytest

from ledewire.operators import events
from ledewire.plans.catalog import JOBS
from ledewire.sources import exports
from ledewire.sources.tables import read_tables
from tests.support import assert_rows_equal, get_executed_plan, sample_dir, settings


def get_job_plan(spark, job_name: str) -> str:
    return get_executed_plan(JOBS[job_name].run(spark, sample_dir()))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("top_keywords", "title:string"),
        ("hourly_volume", "ts:timestamp"),
        ("trending_keywords", "title:string,ts:timestamp"),
        ("top_countries", "avgtone:string,actiongeo_countrycode:string"),
        ("match_headlines", "source:string,title:string"),
    ],
)
def test_job_uses_single_scan_with_column_pruning(spark, name, columns):
    assert re.findall(r"ReadSchema: struct<(.*)>", get_job_plan(spark, name)) == [
        columns
    ]


@pytest.mark.parametrize(
    ("name", "parser"),
    [
        ("parse_feed_entries", "from_xml("),
        ("scan_headline_log", "from_json("),
        ("check_completions", "from_json("),
        ("summarize_digests", "from_json("),
    ],
)
def test_documents_are_parsed_once_in_the_jvm(spark, name, parser):
    plan = get_job_plan(spark, name)
    assert plan.count(parser) == 1 and not re.search("Python|Arrow|Pandas", plan)


def test_export_lines_are_unzipped_and_split_once(spark):
    plan = get_job_plan(spark, "export_top_countries")
    assert plan.count("MapInArrow") == plan.count("split(") == 1


@pytest.mark.parametrize(
    "name", ["top_keywords", "keyword_digest", "country_coverage", "source_entity_tone"]
)
def test_aggregations_do_not_shuffle_by_title(spark, name):
    assert not re.search(r"hashpartitioning\([^)]*title", get_job_plan(spark, name))


@pytest.mark.parametrize("read", [exports.archive_events, events._count_archive_lines])
def test_archives_are_not_shuffled_when_urls_cannot_be_broadcast(spark, read):
    tables = read_tables(spark, sample_dir(), "export_manifests", "export_archives")
    broadcast_df = exports.read_referenced_archives(*tables, read).drop("skipped")
    no_broadcast_conf = {
        "spark.ledewire.broadcastBytes": "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, no_broadcast_conf):
        sort_merge_df = exports.read_referenced_archives(*tables, read).drop("skipped")
        plan_above_scan = get_executed_plan(sort_merge_df).split("content:binary")[0]
    assert "SortMergeJoin" in plan_above_scan
    assert "Exchange" not in plan_above_scan.split("MapInArrow")[1]
    assert_rows_equal(sort_merge_df, broadcast_df)


def test_point_in_time_matching_shuffles_titles_once(spark):
    # The second shuffle is for the entity names.
    plan = get_job_plan(spark, "timely_entity_matches")
    assert (
        plan.count("Exchange hashpartitioning") == 2 and plan.count("title:string") == 1
    )


def test_small_dictionary_matching_avoids_shuffle(spark):
    assert not re.search("Exchange|Join", get_job_plan(spark, "match_headlines"))


@pytest.mark.parametrize(
    "name", ["trending_keywords", "keyword_digest", "source_signature_keywords"]
)
def test_window_group_limit_is_applied_before_shuffle(spark, name):
    assert re.search(r"WindowGroupLimit .*Partial", get_job_plan(spark, name))


@pytest.mark.parametrize("name", ["top_keywords", "top_countries", "match_preview"])
def test_top_n_jobs_avoid_global_sort(spark, name):
    plan = get_job_plan(spark, name)
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
