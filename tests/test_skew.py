"""Tests that a hot key with a third of all rows is split across tasks, even without broadcasts."""

import pytest
from pyspark.sql import functions as F

from ledewire.operators.feed_health import feed_health, poll_outcomes
from ledewire.operators.ingest import poll_feeds
from ledewire.operators.stories import story_families
from ledewire.operators.volume import late_arrival_report
from ledewire.sources.fetchers import build_recorded_fetcher
from tests.support import get_executed_plan, rows, settings

SKEW_JOIN_NODE = "SortMergeJoin(skew=true)"


@pytest.fixture
def keyed(spark):
    """Yield skewed ``(id, key, text)`` rows, with thresholds lowered to simulate a large input."""
    large_input_conf = {
        "spark.ledewire.broadcastBytes": "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, large_input_conf):
        yield spark.range(0, 30_000, 1, 4).selectExpr(
            "id", "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
        )


@pytest.fixture
def polls(keyed):
    return keyed.selectExpr(
        "id AS poll_id",
        "id AS tick",
        "string(key) AS url",
        "timestamp_seconds(id) AS fetched_at",
        "string(NULL) AS error",
        "'<rss/>' AS body",
    )


def test_poll_feeds_uses_skew_join_for_hot_feed(spark, polls):
    registry = spark.range(100).selectExpr("string(id) AS source", "string(id) AS url")
    assert SKEW_JOIN_NODE in get_executed_plan(
        poll_feeds(registry, build_recorded_fetcher(polls))
    )


def test_feed_health_uses_skew_join_for_hot_feed(polls):
    assert SKEW_JOIN_NODE in get_executed_plan(feed_health(poll_outcomes(polls)))


def test_late_arrival_report_uses_skew_join_for_hot_timestamp(keyed):
    headlines = keyed.selectExpr(
        "text AS source",
        "timestamp_seconds(id) AS ts",
        "timestamp_seconds(key) AS polled_at",
    )
    assert SKEW_JOIN_NODE in get_executed_plan(late_arrival_report(headlines))


def test_heavily_duplicated_title_forms_one_cluster(keyed):
    clusters = story_families(keyed.selectExpr("string(key) AS title", "text AS url"))
    cluster_sizes = clusters.groupBy("family_size").agg(F.count_distinct("family"))
    assert rows(cluster_sizes) == [(1, 20_000), (10_000, 1)]
