"""Helpers for building small inputs and comparing results."""

import io
import math
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledewire.schemas import TABLE_SCHEMAS


def sample_dir(scale: str = "sf0.001") -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables {scale}."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def utc_timestamp(time_of_day: str, day: int = 1) -> datetime:
    """Return a UTC timestamp for the given time and day in January 2024."""
    return datetime.fromisoformat(f"2024-01-{day:02}T{time_of_day}").replace(tzinfo=UTC)


def make_arrow_table(data: Iterable, schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing fields with null."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in data
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_dataframe(spark: SparkSession, data: Iterable, schema: str) -> DataFrame:
    """Build a DataFrame; ``schema`` is a DDL string or a table name."""
    return spark.createDataFrame(make_arrow_table(data, schema))


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Make the first attempt of every task fail after emitting its rows."""

    def yield_then_fail(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return df.mapInArrow(yield_then_fail, df.schema)


def write_tables(data_dir, **tables: Iterable) -> str:
    """Write all tables to ``data_dir`` as Parquet; omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(tables.get(name, []), name), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def read_records(data_dir: str, name: str) -> list[dict]:
    """Read a table as a list of dicts without Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return a result as sorted tuples, with timestamps normalized to UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted((tuple(map(_normalize_to_utc, row)) for row in result), key=_sort_key)


def assert_rows_equal(actual, expected) -> None:
    """Assert that two results are equal as multisets, within a floating-point tolerance."""
    actual, expected = rows(actual), rows(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(map(_is_close, left, right)), (
            left,
            right,
        )
    assert len(actual) == len(expected)


def run_duckdb_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(statement))


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


def get_max_rows_per_task(df: DataFrame) -> int:
    """Run a query and return the row count of its largest output partition."""
    return max(df.rdd.glom().map(len).collect())


def capture_return_values(monkeypatch, module, name: str) -> list:
    """Patch a function with a spy and return the list that collects its return values."""
    results, original = [], getattr(module, name)

    def spy(*args, **kwargs):
        results.append(original(*args, **kwargs))
        return results[-1]

    monkeypatch.setattr(module, name, spy)
    return results


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _normalize_to_utc(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _sort_key(row: tuple) -> list:
    return [(value is None, 0 if value is None else value) for value in row]


def _is_close(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return ours == theirs
