"""Byte-balanced sharding of indivisible groups using the Karmarkar-Karp differencing method.

Differencing is sequential, so it is applied hierarchically. Groups are hashed into buckets, and
each bucket is partitioned into one bundle per shard. The bundles become the items of the next
level, until few enough remain to partition directly into shards. Bundles have similar weights and
are too coarse to correct the residual imbalance, so the items of two buckets are passed to the top
level unbundled for fine-grained balancing.
"""

import heapq
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledewire.operators.running import (
    SUM,
    RunningTotal,
    into_blocks,
    totals_over_blocks,
)
from ledewire.workspace import prepare_lookup, materialize, materialize_with_sum

ITEMS_PER_SHARD_AND_BUCKET = 128
UNBUNDLED_BUCKETS = 2
BUCKETS_AT_THE_TOP = 4


def difference_partition(weights: Sequence[int], n_parts: int) -> np.ndarray:
    """Assign each weight to one of ``n_parts`` parts so that their sums are nearly equal.

    Each weight starts as its own partial partition. The two with the largest spread are merged,
    pairing the heaviest subset of one with the lightest of the other, until one remains. Part 0 is
    the heaviest. Ties in spread are broken by input order.
    """
    empty_subset = (0, -1)
    heap = [(-weight, item, [(weight, item)]) for item, weight in enumerate(weights)]
    heapq.heapify(heap)
    # A subset is stored as (total weight, representative item).
    merges = []
    while len(heap) > 1:
        (_, tiebreaker, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        subsets = first + [empty_subset] * (n_parts - len(first))
        for rank, (weight, item) in enumerate(second, 1):
            total, representative = subsets[-rank]
            if representative >= 0:
                merges.append((item, representative))
            subsets[-rank] = (
                total + weight,
                representative if representative >= 0 else item,
            )
        subsets.sort(reverse=True)
        non_empty = [subset for subset in subsets if subset != empty_subset]
        heapq.heappush(heap, (subsets[-1][0] - subsets[0][0], tiebreaker, non_empty))

    assignments = np.zeros(len(weights), np.int64)
    for part, (_, item) in enumerate(heap[0][2] if heap else []):
        assignments[item] = part
    for item, representative in reversed(merges):
        assignments[item] = assignments[representative]
    return assignments


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    group: Column,
    size: Column,
    items_per_shard: int = ITEMS_PER_SHARD_AND_BUCKET,
) -> DataFrame:
    """Add a 0-based ``shard`` and ``slot``, the 0-based row number by ``doc_id`` within the shard.

    Rows with the same ``group`` go to the same shard, and the total ``size`` per shard is as even
    as that allows: a group larger than an even share gets a dedicated shard. Null is treated as a
    regular group, a null size counts as 0, and null ids sort first. Duplicate rows each get a slot.

    Each task partitions about ``items_per_shard * n_shards`` items, or a few times as many at the
    top level. All columns of ``docs`` are shuffled, so drop unneeded ones first.
    """
    if n_shards < 1 or items_per_shard < 4:
        raise ValueError(
            "There must be at least one shard, and four items per shard in a bucket."
        )
    rows = materialize(
        docs.select(
            F.struct("*").alias("row"),
            # A hash collision is harmless: it only puts both groups in the same shard.
            F.xxhash64(group).alias("item"),
            F.coalesce(size.cast("long"), F.lit(0)).alias("weight"),
            # A unique key lets duplicate rows be numbered across multiple blocks.
            F.monotonically_increasing_id().alias("key"),
        )
    )
    sharded = rows.join(
        _assign_item_shards(rows, n_shards, n_shards * items_per_shard), "item"
    )
    sort_cols = [F.col("row.doc_id"), F.col("item"), F.col("key")]
    blocks = into_blocks(sharded, ["shard", *sort_cols])
    numbered = totals_over_blocks(
        blocks, sort_cols, "shard", slot=RunningTotal(SUM, F.lit(1))
    )
    passthrough_cols = [
        name for name in docs.columns if name.lower() not in ("shard", "slot")
    ]
    return numbered.fillna({"slot": 0}).select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols),
        F.col("shard").cast("int"),
        "slot"
    )


def _partition_weights(weights: np.ndarray, n_parts: int) -> np.ndarray:
    """Assign each weight above an even share its own part, and partition the rest by differencing.

    An oversized weight would otherwise have the largest spread at every step, so the remaining
    weights would be merged into its partition one at a time.
    """
    order = np.argsort(-weights, kind="stable")
    n_oversized = 0
    descending = weights[order].tolist()
    while n_oversized < len(descending) and descending[n_oversized] * (
        n_parts - n_oversized
    ) > sum(descending[n_oversized:]):
        n_oversized += 1
    remaining_parts = n_oversized + difference_partition(
        descending[n_oversized:], n_parts - n_oversized
    )
    return np.append(np.arange(n_oversized), remaining_parts)[np.argsort(order)]


def _assign_item_shards(
    rows: DataFrame, n_shards: int, bucket_size: int, level: int = 0
) -> DataFrame:
    """Return ``(item, shard)`` for ``(item, weight)`` rows, which may contain repeated items."""
    items = rows.groupBy("item").agg(F.sum("weight").alias("weight"))
    items, n_items = materialize_with_sum(items, F.lit(1))
    is_top_level = (
        n_items <= (BUCKETS_AT_THE_TOP + level * UNBUNDLED_BUCKETS) * bucket_size
    )

    def assign_bundles(key: tuple, bucket: pa.Table) -> pa.Table:
        bucket_id = key[0].as_py()
        bucket = bucket.sort_by("item")
        if is_top_level or bucket_id >= UNBUNDLED_BUCKETS:
            parts = _partition_weights(bucket["weight"].to_numpy(), n_shards)
        else:
            parts = np.arange(len(bucket))
        return bucket.drop_columns("bucket").append_column(
            "bundle", [(bucket_id << 32) + parts]
        )

    n_buckets = 1 if is_top_level else -(-n_items // bucket_size)
    # Above the first level, the high 32 bits of an item id identify its source bucket.
    is_unbundled = F.lit(level > 0) & (F.shiftright("item", 32) < UNBUNDLED_BUCKETS)
    hash_bucket = F.pmod(F.xxhash64("item", F.lit(level)), F.lit(n_buckets))
    bundled = (
        items.withColumn("bucket", F.when(is_unbundled, 0).otherwise(hash_bucket))
        .groupBy("bucket")
        .applyInArrow(assign_bundles, "item long, weight long, bundle long")
    )
    if is_top_level:
        return prepare_lookup(bundled.select("item", F.col("bundle").alias("shard")))
    bundled = materialize(bundled)
    bundles = bundled.select(F.col("bundle").alias("item"), "weight")
    bundle_shards = _assign_item_shards(bundles, n_shards, bucket_size, level + 1).toDF(
        "bundle", "shard"
    )
    return prepare_lookup(bundled.join(bundle_shards, "bundle").select("item", "shard"))
