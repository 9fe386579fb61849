"""Helpers for sizing blocks and splitting skewed groups so that each task fits in memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledewire.workspace import prepare_lookup

BLOCK_BYTES = 16 * 2**20
ROW_OVERHEAD_BYTES = 64
COPIES_PER_BUNDLE = 2**16


def count_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> int:
    """Return how many ``block_bytes`` blocks the texts need, at least the default parallelism."""
    total_bytes = docs.agg(F.sum(_row_size())).first()[0] or 0
    return max(
        -(-total_bytes // block_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )


def find_oversized_groups(
    df: DataFrame, keys: Sequence[str], row_size: Column, max_size: int
) -> DataFrame:
    """Find groups larger than ``max_size`` and the number of splits (``shares``) each needs."""
    split_counts = df.groupBy(*keys).agg(
        F.ceil(F.sum(row_size) / max_size).alias("shares")
    )
    return prepare_lookup(split_counts.filter(F.col("shares") > 1))


def with_split_counts(df: DataFrame, oversized_groups: DataFrame) -> DataFrame:
    """Add ``shares`` from :func:`find_oversized_groups`, defaulting to 1 for all other groups."""
    join_keys = oversized_groups.drop("shares").columns
    return df.join(oversized_groups, join_keys, "left").fillna({"shares": 1})


def bundle_repeats(
    docs: DataFrame, block_bytes: int = BLOCK_BYTES, per_bundle: int = COPIES_PER_BUNDLE
) -> DataFrame:
    """Collapse duplicate rows that would overflow a block into a few bundles with copy counts.

    Adds ``copies`` and ``bundle`` as :func:`into_bundles` does; any other row is a bundle of one.
    Duplicates are counted with map-side aggregation, so they are never all shuffled to one task.
    """
    hashed = docs.withColumn("row_hash", F.xxhash64(*docs.columns))
    hot_keys = find_oversized_groups(hashed, ["row_hash"], _row_size(), block_bytes)
    defaults = {"copies": F.lit(1).cast("long"), "bundle": F.lit(0).cast("long")}
    if hot_keys.isEmpty():
        return docs.withColumns(defaults)
    unskewed = (
        hashed.join(hot_keys, "row_hash", "left_anti")
        .select(docs.columns)
        .withColumns(defaults)
    )
    skewed = hashed.join(hot_keys, "row_hash", "left_semi").groupBy(docs.columns)
    return unskewed.unionByName(
        into_bundles(skewed.agg(F.count("*").alias("copies")), per_bundle)
    )


def into_bundles(counted: DataFrame, per_bundle: Column | int) -> DataFrame:
    """Split each row's ``copies`` across rows of at most ``per_bundle``, indexed by ``bundle``."""
    copies = F.col("copies")
    max_copies = F.lit(per_bundle).cast("long")
    bundle_ids = F.sequence(F.lit(0), F.ceil(copies / max_copies) - 1)
    bundles = counted.withColumn("bundle", F.explode(bundle_ids))
    return bundles.withColumn(
        "copies", F.least(max_copies, copies - F.col("bundle") * max_copies)
    )


def unbundle(bundles: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, and drop that column."""
    return bundles.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).drop(
        "copies"
    )


def _row_size() -> Column:
    return (
        F.coalesce(F.octet_length("text").cast("long"), F.lit(0)) + ROW_OVERHEAD_BYTES
    )
