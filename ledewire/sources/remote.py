"""Per-row network calls on the executors, with failures recorded as data instead of raised."""

import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledewire.workspace import materialize

DOWNLOAD_TIMEOUT_SECONDS = 30
CALLS_PER_TASK = 8
_MAX_BUFFERED_ROWS = 64

Download = Callable[[str], bytes]


def http_get(url: str, timeout: float = DOWNLOAD_TIMEOUT_SECONDS) -> bytes:
    """Download an HTTP(S) URL. URLs are untrusted input, so other schemes are rejected."""
    if urllib.parse.urlsplit(url).scheme not in ("http", "https"):
        raise ValueError(f"Not a web address: {url}")
    request = urllib.request.Request(url, headers={"User-Agent": "ledewire"})
    with urllib.request.urlopen(request, timeout=timeout) as response:
        return response.read()


def format_error(exc: Exception) -> str:
    """Return a non-empty message for an ``error`` column."""
    return f"{type(exc).__name__}: {exc}"


def call_per_row(
    df: DataFrame, column: str, func: Callable[[str], dict], result_ddl: str
) -> DataFrame:
    """Apply ``func`` to each value of ``column``, adding the columns declared in ``result_ddl``.

    Calls are I/O-bound, so rows are repartitioned across all cores and each task runs several calls
    concurrently. The result is materialized, so reusing it does not repeat any calls.
    """
    result_schema = StructType.fromDDL(result_ddl)
    arrow_schema = to_arrow_schema(result_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(CALLS_PER_TASK) as pool:
            for batch in batches:
                for start in range(0, batch.num_rows, _MAX_BUFFERED_ROWS):
                    chunk = batch.slice(start, _MAX_BUFFERED_ROWS)
                    results = list(pool.map(func, chunk[column].to_pylist()))
                    result_batch = pa.RecordBatch.from_pylist(results, arrow_schema)
                    names = chunk.column_names + result_batch.column_names
                    yield pa.record_batch(chunk.columns + result_batch.columns, names)

    repartitioned_df = df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return materialize(
        repartitioned_df.mapInArrow(
            process_batches, StructType([*df.schema, *result_schema])
        )
    )


def fetch_payloads(urls: DataFrame, download: Download = http_get) -> DataFrame:
    """Download each ``url``, adding ``fetched_at`` and either ``content`` or an ``error``."""

    def fetch(url: str) -> dict:
        try:
            result = {"content": download(url)}
        except Exception as exc:
            result = {"error": format_error(exc)}
        return {"fetched_at": datetime.now(UTC), **result}

    return call_per_row(
        urls, "url", fetch, "fetched_at timestamp, content binary, error string"
    )
