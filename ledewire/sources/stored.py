"""Versioned Parquet tables with exactly-once batch writes."""

import json
from collections.abc import Callable, Sequence
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledewire.sources import folders
from ledewire.workspace import get_broadcast_threshold

VERSION_COLUMN = "version"
GENERATION_COLUMN = "generation"
BATCHES_PER_GENERATION = 16
# A distinct key takes at least 1 byte on disk, and its hash takes 8 bytes in a broadcast.
_HASH_BYTES_PER_STORED_BYTE = 8

Merge = Callable[[DataFrame], DataFrame]


def _with_version(schema: StructType) -> StructType:
    return StructType([*schema, StructField(VERSION_COLUMN, LongType())])


class BatchTable:
    """An append-only Parquet table with one ``version=<n>`` partition per batch."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def versions(self) -> list[int]:
        """Return the stored batch versions in ascending order."""
        return folders.partition_numbers(self.spark, self.path, VERSION_COLUMN)

    def latest(self) -> int | None:
        """Return the latest version, or None if no batch has been written."""
        return max(self.versions(), default=None)

    def append(
        self, df: DataFrame, version: int, partition_by: Sequence[str] = ()
    ) -> bool:
        """Write a batch atomically. Skip it and return False if ``version`` already exists."""
        writer = df.select(self.schema.names).write.partitionBy(*partition_by)
        return folders.write_atomically(
            self.spark, self.path, f"{VERSION_COLUMN}={version}", writer.parquet
        )

    def read(self, versions: Sequence[int] | None = None) -> DataFrame:
        """Read the given versions, or all versions by default."""
        return self.read_with_version(versions).drop(VERSION_COLUMN)

    def read_latest(self) -> DataFrame:
        """Read the latest batch, or return an empty DataFrame if there is none."""
        return self.read(self.versions()[-1:])

    def read_with_version(self, versions: Sequence[int] | None = None) -> DataFrame:
        """Read batches, including the ``version`` partition column."""
        selected_versions = self.versions() if versions is None else versions
        paths = [
            f"{self.path}/{VERSION_COLUMN}={version}" for version in selected_versions
        ]
        reader = self.spark.read.schema(_with_version(self.schema))
        if paths:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*paths)


class _Segment(NamedTuple):
    """A directory holding one batch, or compacted batches up to and including ``version``."""

    generation: int
    version: int


class CompactingTable:
    """An append-only table that compacts small batches. Supports one writer at a time.

    Batches are written to the latest ``generation=<g>`` directory. When it is full, they are
    compacted into one segment, which starts the next generation. An older segment is included only
    if it is no larger than all newer segments combined. A row is therefore rewritten at most once
    each time the table doubles in size, and a reader lists one directory and scans O(log n)
    segments, however long the history.

    The active segments are those in the latest generation, plus the older ones listed in its
    ``_inherited`` file.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge_every: int = BATCHES_PER_GENERATION,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._merge_every = merge_every

    def version(self) -> int | None:
        """Return the latest version, or None if no batch has been written."""
        return max((segment.version for segment in self._parts()), default=None)

    def has(self, version: int) -> bool:
        """Return whether the table is at or past ``version``."""
        return any(segment.version >= version for segment in self._parts())

    def append(self, df: DataFrame, version: int) -> bool:
        """Write a batch atomically. Skip it and return False if already at or past ``version``."""
        segments = self._parts()
        if segments and segments[-1].version >= version:
            return False
        generation = segments[-1].generation if segments else 0
        BatchTable(self.spark, self._folder(generation), self.schema).append(
            df, version
        )
        segments.append(_Segment(generation, version))
        if (
            sum(segment.generation == generation for segment in segments)
            > self._merge_every
        ):
            self._begin_generation(segments)
        return True

    def read(self) -> DataFrame:
        """Read a snapshot of the table; later batches do not affect the returned DataFrame."""
        return self._combine(self._parts())

    def _combine(self, segments: Sequence[_Segment]) -> DataFrame:
        return self._scan(segments).drop(VERSION_COLUMN)

    def _arrange(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance")

    def _begin_generation(self, segments: Sequence[_Segment]) -> None:
        sizes = list(map(self._size, segments))
        num_inherited = len(segments) - self._merge_every
        while num_inherited and sizes[num_inherited - 1] <= sum(sizes[num_inherited:]):
            num_inherited -= 1
        generation, version = segments[-1]

        def write(folder: str) -> None:
            compacted_df = self._arrange(self._combine(segments[num_inherited:]))
            compacted_df.write.parquet(f"{folder}/{VERSION_COLUMN}={version}")
            folders.write_text(
                self.spark, f"{folder}/_inherited", json.dumps(segments[:num_inherited])
            )

        folders.write_atomically(
            self.spark, self.path, f"{GENERATION_COLUMN}={generation + 1}", write
        )

    def _parts(self) -> list[_Segment]:
        """Return the active segments, oldest first."""
        generation = max(
            folders.count_sequential_partitions(
                self.spark, self.path, GENERATION_COLUMN
            )
            - 1,
            0,
        )
        folder = self._folder(generation)
        inherited_json = (
            folders.read_text(self.spark, f"{folder}/_inherited")
            if generation
            else "[]"
        )
        current = (
            (generation, n)
            for n in folders.partition_numbers(self.spark, folder, VERSION_COLUMN)
        )
        return [
            _Segment(*segment) for segment in (*json.loads(inherited_json), *current)
        ]

    def _scan(self, segments: Sequence[_Segment]) -> DataFrame:
        reader = self.spark.read.schema(_with_version(self.schema))
        if segments:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*map(self._location, segments)).select(
            *self.schema.names, VERSION_COLUMN
        )

    def _size(self, segment: _Segment) -> int:
        return folders.size(self.spark, self._location(segment))

    def _location(self, segment: _Segment) -> str:
        return f"{self._folder(segment.generation)}/{VERSION_COLUMN}={segment.version}"

    def _folder(self, generation: int) -> str:
        return f"{self.path}/{GENERATION_COLUMN}={generation}"


class KeyedTable(CompactingTable):
    """A merge-on-read table with one row per key. An upsert writes only the changed rows.

    ``merge`` receives rows with their ``version`` and returns one row per key; the default keeps
    the latest. Only changed keys are merged: the remaining rows of the base (oldest and largest)
    segment pass through without a shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        merge: Merge | None = None,
        merge_every: int = BATCHES_PER_GENERATION,
    ):
        super().__init__(spark, path, schema, merge_every)
        self._keys = list(keys)
        self._merge = merge or self._newest

    @classmethod
    def of_counts(cls, spark: SparkSession, path: str, key_fields: str) -> Self:
        """Open a table in which upserts increment each key's ``count``."""
        keys = StructType.fromDDL(key_fields).names

        def sum_counts(counts: DataFrame) -> DataFrame:
            return counts.groupBy(keys).agg(F.sum("count").alias("count"))

        return cls(spark, path, f"{key_fields}, count bigint", keys, sum_counts)

    def upsert(self, df: DataFrame, version: int) -> bool:
        """Upsert a batch that has at most one row per key.

        Skip the write and return False if the table is already at or past ``version``.
        """
        return self.append(df, version)

    def _combine(self, segments: Sequence[_Segment]) -> DataFrame:
        if len(segments) < 2:
            return super()._combine(segments)
        base_bytes, *update_bytes = map(self._size, segments)
        if base_bytes <= sum(update_bytes):
            return self._merge(self._scan(segments)).select(self.schema.names)
        base = self._scan(segments[:1])
        updates = self._scan(segments[1:])
        affected_df, unaffected_df = self._split(base, updates, sum(update_bytes))
        merged_df = self._merge(affected_df.unionByName(updates)).select(
            self.schema.names
        )
        return unaffected_df.drop(VERSION_COLUMN).unionByName(merged_df)

    def _split(
        self, base: DataFrame, updates: DataFrame, update_bytes: int
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``base`` into rows that ``updates`` may affect and unaffected rows.

        Small updates are matched by key hash, large ones by the range of the first key column.
        """
        if update_bytes * _HASH_BYTES_PER_STORED_BYTE <= get_broadcast_threshold(
            self.spark
        ):
            key_hash = F.xxhash64(*self._keys)
            changed_keys = F.broadcast(updates.select(key_hash.alias("changed_key")))
            condition = key_hash == F.col("changed_key")
            return base.join(changed_keys, condition, "left_semi"), base.join(
                changed_keys, condition, "left_anti"
            )
        # Wrap the key in a struct so that null keys are comparable too.
        key = F.struct(self._keys[0])
        in_range = key.between(
            updates.agg(F.min(key)).scalar(), updates.agg(F.max(key)).scalar()
        )
        in_range = in_range.eqNullSafe(True)
        return base.filter(in_range), base.filter(~in_range)

    def _arrange(self, df: DataFrame) -> DataFrame:
        """Sort each file by key to enable data skipping for key filters."""
        return super()._arrange(df).sortWithinPartitions(self._keys)

    def _newest(self, df: DataFrame) -> DataFrame:
        value_cols = [
            column
            for column in df.columns
            if column not in (*self._keys, VERSION_COLUMN)
        ]
        latest_values = (
            F.max_by(name, VERSION_COLUMN).alias(name) for name in value_cols
        )
        return df.groupBy(self._keys).agg(*latest_values)
