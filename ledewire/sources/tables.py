"""Parquet input tables for the built-in jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledewire.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``data_dir``."""
    return [read_table(spark, data_dir, name) for name in names]


def spread(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a scan with too few partitions so that downstream parsing uses every core.

    A DataFrame with at least one partition per core is returned unchanged, without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism, *unique_key)
    )


def union_with_label(label_col: str, **dfs: DataFrame) -> DataFrame:
    """Union batch or streaming DataFrames, recording each input's name in ``label_col``."""
    union_df, *remaining_dfs = (
        df.withColumn(label_col, F.lit(name)) for name, df in dfs.items()
    )
    for df in remaining_dfs:
        union_df = union_df.unionByName(df, allowMissingColumns=True)
    return union_df
