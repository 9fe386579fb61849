"""Running totals over sequences that are too large for one task.

A plain window function processes all rows of a key, or the whole table if there is no key, in one
task. Here a large sequence is range-partitioned into blocks. Each block evaluates its own window,
and the result is combined with the total of the preceding blocks.
"""

import operator
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledewire.workspace import (
    broadcast_if_small,
    repartition_by_row_count,
    materialize,
    materialize_as_table,
    materialize_with_sum,
    row_bytes,
    compute_num_partitions,
)

BLOCK = "block"
WINDOW_SETTING = "spark.ledewire.windowRows"
DEFAULT_WINDOW_ROWS = 500_000

# Block ID for keys that are small enough not to need splitting.
_UNSPLIT_BLOCK = -1

Order = Sequence[Column | str]


class Aggregator(NamedTuple):
    """An aggregate function and the function that combines two of its partial results."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


SUM = Aggregator(F.sum, operator.add)
MAX = Aggregator(F.max, F.greatest)
MIN = Aggregator(F.min, F.least)
SKETCH_UNION = Aggregator(F.hll_union_agg, F.hll_union)


class RunningTotal(NamedTuple):
    """The ``fold`` aggregate of ``value`` over rows strictly before a row, or after if ``ahead``."""

    fold: Aggregator
    value: Column
    ahead: bool = False


def with_running(
    rows: DataFrame, order: Order, key: str | None = None, **totals: RunningTotal
) -> DataFrame:
    """Add one column per :class:`RunningTotal`, null where there are no values to aggregate.

    ``order`` must be unique within each key. ``key`` must not be null, though a struct key may have
    null fields. Totals that look ``ahead`` require plain column names in ``order``.
    """
    return totals_over_blocks(into_blocks(rows, order, key), order, key, **totals).drop(
        BLOCK
    )


def as_of(rows: DataFrame, time_col: str, editions: DataFrame) -> DataFrame:
    """As-of join each row to the latest ``edition`` at or before ``time_col``, or null if none.

    ``editions`` has an ``edition`` struct whose first field, ``at``, is its effective time; ties go
    to the greatest struct. The timestamps in ``rows`` must be distinct.
    """
    editions_by_time = editions.groupBy(F.col("edition.at").alias(time_col)).agg(
        F.max("edition").alias("issued")
    )
    timeline = rows.unionByName(editions_by_time, allowMissingColumns=True)
    is_input_row = F.col("issued").isNull()
    filled_df = with_running(
        timeline, [time_col, is_input_row], edition=RunningTotal(MAX, F.col("issued"))
    )
    return filled_df.filter(is_input_row).drop("issued")


def into_blocks(rows: DataFrame, order: Order, key: str | None = None) -> DataFrame:
    """Add a ``block`` column that splits rows into balanced, contiguous ``(key, order)`` ranges.

    With a ``key``, only skewed keys with more than ``spark.ledewire.windowRows`` rows are split.
    The rest cost no more than a plain window, with a task count that scales with the row count.
    """
    if key is None:
        return materialize(_assign_blocks(rows, order))
    rows, row_count = materialize_with_sum(rows, F.lit(1))
    max_window_rows = int(
        rows.sparkSession.conf.get(WINDOW_SETTING, str(DEFAULT_WINDOW_ROWS))
    )
    skewed_keys = (
        rows.groupBy(key).count().filter(F.col("count") > max_window_rows).select(key)
    )
    skewed_keys, size_bytes = materialize_with_sum(skewed_keys, row_bytes(skewed_keys))
    unsplit_df = rows.withColumn(BLOCK, F.lit(_UNSPLIT_BLOCK))
    if not size_bytes:
        return repartition_by_row_count(unsplit_df, row_count, key)
    skewed_keys = broadcast_if_small(skewed_keys, size_bytes)
    # Use a table: a checkpoint retains its plan's constraints, which break a union that is read twice.
    split_df = materialize_as_table(
        _assign_blocks(
            rows.join(skewed_keys, key, "left_semi"), [key, *order], row_count
        )
    )
    return repartition_by_row_count(
        unsplit_df.join(skewed_keys, key, "left_anti").unionByName(split_df),
        row_count,
        BLOCK,
        key,
    )


def totals_over_blocks(
    blocks: DataFrame, order: Order, key: str | None = None, **totals: RunningTotal
) -> DataFrame:
    """Add running totals to the result of :func:`into_blocks`, or to a subset of it."""
    keys = [key] if key else []
    block_totals = (
        blocks.filter(F.col(BLOCK) != _UNSPLIT_BLOCK)
        .groupBy(BLOCK, *keys)
        .agg(
            *(
                total.fold.aggregate(total.value).alias(name)
                for name, total in totals.items()
            )
        )
    )
    offset_cols = {
        f"carried_{name}": _scan(total._replace(value=F.col(name)), keys, [BLOCK])
        for name, total in totals.items()
    }
    # Only keys that cross a block boundary have an offset, so there are at most two rows per block.
    block_offsets = (
        block_totals.withColumns(offset_cols)
        .drop(*totals)
        .dropna("all", subset=list(offset_cols))
    )
    joined_df = blocks.withColumns(
        {name: _scan(total, [BLOCK, *keys], order) for name, total in totals.items()}
    ).join(F.broadcast(block_offsets), [BLOCK, *keys], "left")

    def combine_with_offset(name: str) -> Column:
        local_total = F.col(name)
        offset = F.col(f"carried_{name}")
        return F.coalesce(
            totals[name].fold.combine(local_total, offset), local_total, offset
        )

    return joined_df.select(
        *blocks.columns, *(combine_with_offset(name).alias(name) for name in totals)
    )


def _assign_blocks(rows: DataFrame, order: Order, row_count: int = 0) -> DataFrame:
    """Add ``block``. Range bounds are sampled, so materialize the result for consistent reads."""
    num_partitions = compute_num_partitions(rows.sparkSession, row_count)
    partitioned_df = (
        rows.repartitionByRange(num_partitions, *order)
        if num_partitions > 1
        else rows.repartitionByRange(*order)
    )
    return partitioned_df.withColumn(BLOCK, F.spark_partition_id())


def _scan(total: RunningTotal, partition_cols: Sequence[str], order: Order) -> Column:
    sort_cols = [F.desc(name) for name in order] if total.ahead else order
    window = Window.partitionBy(*partition_cols).orderBy(*sort_cols)
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    running_total = total.fold.aggregate(total.value).over(preceding_frame)
    return F.when(F.count(total.value).over(preceding_frame) > 0, running_total)
