"""Tests for the shared checkpoint directory and the size check applied before every broadcast."""

import re
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from ledewire import workspace
from tests.support import (
    get_executed_plan,
    fail_first_task_attempt,
    make_dataframe,
    rows,
    settings,
)


def mock_cluster_session(**conf) -> Mock:
    session = Mock(conf=conf)
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(mock_cluster_session())

    session = mock_cluster_session(**{"spark.checkpoint.dir": "hdfs:///shared"})
    assert workspace.new_scratch_path(session, "job").startswith("hdfs:///shared/job-")
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing = set(checkpoint_dir.glob("*/rdd-*"))
    materialized, total = workspace.materialize_with_sum(spark.range(5), F.col("id"))
    assert (materialized.count(), total) == (5, 10) and set(
        checkpoint_dir.glob("*/rdd-*")
    ) - existing


@pytest.mark.parametrize(
    "store", [workspace.materialize, workspace.materialize_as_table]
)
def test_task_retry_does_not_duplicate_rows_or_inflate_sum(spark, store):
    numbers = fail_first_task_attempt(spark.range(0, 100, 1, 2))
    materialized, total = workspace.materialize_with_sum(numbers, F.col("id"), store)
    assert (materialized.count(), total) == (100, 4950)


def test_iterative_self_joins_do_not_inflate_size_estimate(spark, capsys):
    table = spark.range(10)
    for _ in range(4):
        table = workspace.materialize_as_table(table.join(table, "id"))
    table.explain("cost")
    assert re.search(r"sizeInBytes=[\d.]+ (B|KiB)\b", capsys.readouterr().out)


def test_row_size_includes_nested_strings(spark):
    schema = "s struct<t: string>, a array<string>"
    nested = make_dataframe(
        spark, [(None, None), ({"t": "é" * 50}, ["x" * 200])], schema
    )
    (null_bytes,), (populated_bytes,) = rows(nested.select(workspace.row_bytes(nested)))
    assert 300 <= populated_bytes - null_bytes <= 320


def test_lookup_uses_broadcast_join_when_small_and_skew_join_when_large(spark):
    facts = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "hash(id) AS value"
    )
    totals = facts.groupBy("key").count()

    def get_join_plan() -> str:
        return get_executed_plan(facts.join(workspace.prepare_lookup(totals), "key"))

    assert "BroadcastHashJoin" in get_join_plan()
    skew_join_conf = {
        workspace.BROADCAST_SETTING: "1000",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        assert "SortMergeJoin(skew=true)" in get_join_plan()
