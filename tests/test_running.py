"""Tests that block-wise running totals match native window functions and split hot keys."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledewire.operators.ranking import rank_all
from ledewire.operators.running import (
    BLOCK,
    MAX,
    MIN,
    SUM,
    WINDOW_SETTING,
    RunningTotal,
    into_blocks,
    with_running,
)
from tests.support import assert_rows_equal, get_max_rows_per_task, rows, settings


@pytest.fixture
def skewed(spark, cluster_like):
    return spark.range(600).selectExpr(
        "id",
        "struct(if(id % 3 > 0, 5, nullif(id % 11, 0)) AS name) AS key",
        "if(id % 7 > 0 AND id NOT BETWEEN 100 AND 400, hash(id) % 100, NULL) AS value",
    )


@pytest.mark.parametrize("key", [None, "key"])
def test_running_totals_match_native_window_functions(skewed, key):
    value = F.col("value")
    window = Window.partitionBy(*filter(None, [key])).orderBy("id")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    totals = {
        "a": RunningTotal(SUM, value),
        "b": RunningTotal(MAX, value),
        "c": RunningTotal(MIN, value, ahead=True),
    }
    assert_rows_equal(
        with_running(skewed, ["id"], key, **totals).select("id", "a", "b", "c"),
        skewed.select(
            "id",
            F.sum(value).over(preceding),
            F.max(value).over(preceding),
            F.min(value).over(following),
        ),
    )


def test_hot_key_is_split_across_blocks(skewed):
    block_sizes = rows(into_blocks(skewed, ["id"], "key").groupBy(BLOCK).count())
    assert len(block_sizes) == 5 and max(size for _, size in block_sizes) < 150


def test_only_hot_keys_are_split(spark, skewed):
    preceding_count = F.row_number().over(Window.partitionBy("key").orderBy("id")) - 1
    with settings(spark, {WINDOW_SETTING: "100"}):
        blocks_per_key = (
            into_blocks(skewed, ["id"], "key")
            .groupBy("key.name")
            .agg(F.count_distinct(BLOCK))
        )
        result = with_running(
            skewed, ["id"], "key", earlier=RunningTotal(SUM, F.lit(1))
        )
    assert {name: count for name, count in rows(blocks_per_key) if count > 1} == {5: 5}
    assert_rows_equal(
        result.select("id", "earlier").fillna(0), skewed.select("id", preceding_count)
    )


def test_task_size_is_bounded_for_many_small_groups(spark):
    df = spark.range(3000).selectExpr("id", "id DIV 3 AS key")
    with settings(spark, {"spark.ledewire.taskRows": "300"}):
        result = with_running(df, ["id"], "key", earlier=RunningTotal(SUM, F.lit(1)))
    assert get_max_rows_per_task(result) <= 450
    assert_rows_equal(
        result.select("id", "earlier").fillna(0), df.selectExpr("id", "id % 3")
    )


def test_ranking_with_many_ties(skewed):
    order = [F.desc_nulls_last("value"), F.asc("id")]
    expected = skewed.select("id", F.row_number().over(Window.orderBy(*order)))
    assert_rows_equal(rank_all(skewed, order).select("id", "position"), expected)
