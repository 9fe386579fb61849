"""Intermediate results that survive the loss of an executor.

They are written under the shared directory configured in ``spark.checkpoint.dir``.
"""

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, DataType, StringType, StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BROADCAST_SETTING = "spark.ledewire.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20
TASK_ROWS_SETTING = "spark.ledewire.taskRows"
DEFAULT_TASK_ROWS = 1_000_000


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, and make it the checkpoint directory if unset.

    The setting is optional only in local mode, which falls back to a temporary directory that is
    removed when the process exits.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or _temporary_folder())
    return configured_dir or sc.getCheckpointDir()


def _temporary_folder() -> str:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="ledewire-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once, checkpoint them to durable storage and truncate their lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet, for use in iterative self-joins.

    A checkpoint inherits the optimizer's size estimate. Every self-join squares that estimate, until
    computing it takes longer than the query. Writing a table resets the estimate to the actual size.
    """
    path = new_scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_sum(
    rows: DataFrame,
    value: Column,
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> tuple[DataFrame, float]:
    """Materialize ``rows`` and sum ``value`` over them in the same pass."""
    observation = Observation()
    materialized_df = store(rows.observe(observation, F.sum(value).alias("total")))
    return materialized_df, observation.get["total"] or 0


def compute_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Return the number of partitions for ``row_count`` rows: either one, or at least one per core."""
    min_partitions = -(
        -row_count // int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    return (
        max(min_partitions, spark.sparkContext.defaultParallelism)
        if min_partitions > 1
        else 1
    )


def repartition_by_row_count(rows: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Partition up to ``count`` rows by ``keys``, about ``spark.ledewire.taskRows`` to a task.

    Adaptive execution sizes tasks by compressed bytes, while the memory of a sort or of a grouping
    with many keys follows the number of rows. Rows that fit one task are returned as they are.
    """
    num_partitions = compute_num_partitions(rows.sparkSession, row_count)
    return rows.repartition(num_partitions, *keys) if num_partitions > 1 else rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for a block that reads them repeatedly, and unpersist them on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a table is broadcast."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def broadcast_if_small(
    rows: DataFrame, size_bytes: float, otherwise: str = "merge"
) -> DataFrame:
    """Add a broadcast hint if ``size_bytes`` is within the threshold, else the ``otherwise`` hint."""
    return (
        F.broadcast(rows)
        if size_bytes <= get_broadcast_threshold(rows.sparkSession)
        else rows.hint(otherwise)
    )


def prepare_lookup(rows: DataFrame, otherwise: str = "merge") -> DataFrame:
    """Prepare the lookup side of a many-to-one join whose "many" side may have skewed keys.

    The rows are materialized and measured. A small lookup is broadcast, so the other side is not
    shuffled at all. A large one enters a sort-merge join as a plain shuffle, the only plan shape in
    which AQE splits a skewed key across tasks; it skips this optimization when that side comes
    directly from an aggregation on the join key. With ``otherwise="shuffle_hash"``, each task builds
    a hash table from its partition of a large lookup instead, and the other side is not sorted.
    """
    return broadcast_if_small(*materialize_with_sum(rows, row_bytes(rows)), otherwise)


def row_bytes(rows: DataFrame) -> Column:
    """Return an expression for the uncompressed size of a row, in bytes."""
    return sum(
        (_value_bytes(F.col(field.name), field.dataType) for field in rows.schema),
        F.lit(8),
    )


def _value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(value), F.lit(0)) + 8
    if isinstance(data_type, AtomicType):
        return F.lit(8)
    if isinstance(data_type, StructType):
        return sum(
            (_value_bytes(value[field.name], field.dataType) for field in data_type),
            F.lit(16),
        )
    return F.aggregate(
        F.coalesce(value, F.array()),
        F.lit(16).cast("bigint"),
        lambda acc, element: acc + _value_bytes(element, data_type.elementType),
    )
