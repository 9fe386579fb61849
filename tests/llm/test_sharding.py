import random
from collections import defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledewire.llm.sharding import assign_shards, difference_partition
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, make_documents
from tests.support import fail_first_task_attempt


def reference_differencing(weights, n_parts):
    partitions = [[weight] + [0] * (n_parts - 1) for weight in weights]
    while len(partitions) > 1:
        indices = sorted(
            range(len(partitions)), key=lambda i: partitions[i][-1] - partitions[i][0]
        )
        first, second = indices[:2]
        combined = map(sum, zip(partitions[first], reversed(partitions[second])))
        partitions[first] = sorted(combined, reverse=True)
        del partitions[second]
    return partitions[0]


def check_shards_and_get_sizes(docs, n_shards, **options):
    """Shard by text, validate grouping and slot order, and return sorted shard sizes in bytes."""
    result = assign_shards(
        docs, n_shards, F.col("text"), F.octet_length("text"), **options
    )
    sharded_rows = result.orderBy("shard", "slot").collect()
    assert to_multiset(row[:-2] for row in sharded_rows) == to_multiset(
        docs.drop("shard", "slot")
    )
    assert len({(row.text, row.shard) for row in sharded_rows}) == len(
        {row.text for row in sharded_rows}
    )
    rows_by_shard = defaultdict(list)
    for row in sharded_rows:
        assert row.slot == len(rows_by_shard[row.shard]) and 0 <= row.shard < n_shards
        rows_by_shard[row.shard].append(row)
    for doc_ids in ([row.doc_id for row in rows] for rows in rows_by_shard.values()):
        assert doc_ids == sorted(doc_ids, key=lambda id: (id is not None, id or 0))
    return sorted(
        sum(len((row.text or "").encode()) for row in rows)
        for rows in rows_by_shard.values()
    )


@given(st.lists(st.integers(0, 1000), min_size=1, max_size=30), st.integers(2, 6))
def test_partition_sums_match_reference_differencing(weights, parts):
    sums = np.bincount(difference_partition(weights, parts), weights, parts)
    assert sums.tolist() == reference_differencing(weights, parts)


def test_differencing_beats_greedy_partitioning_on_textbook_example():
    weights = [8, 7, 6, 5, 4]
    assert np.bincount(difference_partition(weights, 2), weights).tolist() == [16, 14]


def test_multilevel_sharding_isolates_hot_key_and_balances_other_shards(
    spark, cluster_like
):
    rng = random.Random(0)
    rows = [(n, f"{n:x}".ljust(rng.randint(5, 400))) for n in range(1200)]
    rows += [(n, "copy" * 60) for n in range(1200, 1800)]
    *other_sizes, hot_size = check_shards_and_get_sizes(
        make_documents(spark, rows), 4, items_per_shard=8
    )
    assert hot_size == 600 * 240 and other_sizes[-1] - other_sizes[0] <= 10


def test_edge_case_rows_are_all_assigned_with_and_without_task_retries(spark):
    check_shards_and_get_sizes(make_documents(spark, EDGE_CASE_ROWS), 16)
    check_shards_and_get_sizes(
        fail_first_task_attempt(
            make_documents(spark, EDGE_CASE_ROWS).select("doc_id", "text")
        ),
        1,
    )


def test_empty_table(spark):
    assert check_shards_and_get_sizes(make_documents(spark, []), 16) == []
