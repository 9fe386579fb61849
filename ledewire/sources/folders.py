"""Directory utilities and atomic writes for any Hadoop file system.

Like Spark's own streaming checkpoints, this relies on an atomic rename. Nothing is ever
overwritten or deleted.
"""

import uuid
from bisect import bisect_left
from collections.abc import Callable
from contextlib import closing

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a glob."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def is_on_local_disk(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` resolves to the local file system (the ``file`` scheme)."""
    fs, _ = _get_filesystem_and_path(spark, path)
    return fs.getUri().getScheme() == "file"


def to_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so non-Hadoop libraries resolve it identically."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def ensure_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def partition_numbers(spark: SparkSession, folder: str, column: str) -> list[int]:
    """Return, in ascending order, every ``n`` for which ``<folder>/<column>=<n>`` exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    prefix = f"{column}="
    return sorted(
        int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
    )


def count_sequential_partitions(spark: SparkSession, folder: str, column: str) -> int:
    """Count the partitions ``<column>=0``, ``<column>=1`` and so on, without listing them."""

    def is_missing(partition_number: int) -> bool:
        return not exists(spark, f"{folder}/{column}={partition_number}")

    upper_bound = 1
    while not is_missing(upper_bound - 1):
        upper_bound *= 2
    return bisect_left(
        range(upper_bound - 1), True, lo=upper_bound // 2, key=is_missing
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file and its parent directories."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as output_stream:
        output_stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as input_stream:
        return input_stream.readAllBytes().decode()


def reveal(spark: SparkSession, staged: str, target: str) -> None:
    """Commit the ``staged`` directory by atomically renaming it to ``target``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, staged)
    if not fs.rename(hadoop_path, _get_filesystem_and_path(spark, target)[1]):
        raise OSError(f"Could not rename {staged} to {target}")


def write_atomically(
    spark: SparkSession, folder: str, name: str, write: Callable[[str], None]
) -> bool:
    """Create ``<folder>/<name>`` with ``write`` unless it exists; return whether it was created.

    ``write`` populates a hidden staging directory that Spark readers ignore. Readers never see
    partial output, and an interrupted write is safe to retry.
    """
    target = f"{folder}/{name}"
    if exists(spark, target):
        return False
    staging_dir = f"{folder}/_staging-{uuid.uuid4().hex}"
    write(staging_dir)
    reveal(spark, staging_dir, target)
    return True
