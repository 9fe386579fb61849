"""Ranking operators. Each adds a 1-based ``position`` column in the given sort order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledewire.operators.running import SUM, RunningTotal, with_running


def top_k(
    df: DataFrame, order: Sequence[Column], k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows, overall or within each ``by`` group.

    In both cases Spark limits each input partition to ``k`` rows per group before the shuffle, so a
    skewed group costs no more than a small one.
    """
    candidates = df if by else df.orderBy(*order).limit(k)
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    non_key_cols = [column for column in df.columns if column not in by]
    ranked_df = candidates.select(*by, position.alias("position"), *non_key_cols)
    return ranked_df.filter(F.col("position") <= k) if by else ranked_df


def rank_all(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Assign global row numbers without moving all rows to a single partition."""
    counted_df = with_running(df, order, rows_before=RunningTotal(SUM, F.lit(1)))
    position = (F.coalesce("rows_before", F.lit(0)) + 1).cast("int")
    return counted_df.select(*df.columns, position.alias("position"))
