"""Load world events from manifests and zipped, tab-separated exports."""

import io
import zipfile
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledewire.functions.text import empty_to_null
from ledewire.schemas import EVENT_COLUMNS, TABLE_SCHEMAS
from ledewire.sources.remote import Download, format_error, fetch_payloads, http_get
from ledewire.workspace import get_broadcast_threshold, materialize_with_sum, row_bytes

MANIFEST_TIMEOUT_SECONDS = 15

# Export fields that are empty or exactly match one of these values are parsed as null.
MISSING_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_LINE_SCHEMA = "url string, line_no int, line string, failed boolean, error string"
_LINES_PER_BATCH = 10_000
_CHARACTERS_PER_READ = 2**20

# Match a manifest line through its third field, capturing that field if it is an export URL.
_GAP = r"[\s&&[^\n]]"
_EXPORT_LINE = rf"(?U)(?:^|\n){_GAP}*+\S++{_GAP}++\S++{_GAP}++(\S*?(?i:export)\S*)"
# Match a quoted field, capturing the quoted text and any trailing text up to the next tab.
_QUOTED = r'"((?:[^"]++|"")*+)"?([^\t]*+)'
_FIELD = rf"\t({_QUOTED}|[^\t]*+)"


def export_url(body: Column | str) -> Column:
    """Extract the first export URL from a manifest's ``size checksum url`` lines."""
    return empty_to_null(F.regexp_extract(body, _EXPORT_LINE, 1))


def select_export_url(manifests: DataFrame) -> DataFrame:
    """Return ``(manifest_id, url)`` for each manifest that references an export."""
    return manifests.select("manifest_id", export_url("body").alias("url")).dropna(
        subset="url"
    )


def read_referenced_archives(
    manifests: DataFrame, archives: DataFrame, reader: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``reader`` to the archives referenced by the manifests.

    ``reader`` must return an ``export_url`` column. Archives are never shuffled: if the URL set is
    too large to broadcast, all archives are read and unreferenced rows are filtered out afterwards.
    """
    urls = select_export_url(manifests).select("url").distinct()
    urls, size_bytes = materialize_with_sum(urls, row_bytes(urls))
    if size_bytes <= get_broadcast_threshold(archives.sparkSession):
        return reader(archives.join(F.broadcast(urls), "url", "left_semi"))
    # Spark would push a semi-join down to the raw lines; an inner join gets only the used columns.
    return reader(archives).join(urls.toDF("export_url").hint("merge"), "export_url")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory of downloaded zip files as ``(url, content)``."""
    files = spark.read.format("binaryFile").load(folder)
    return files.select(F.col("path").alias("url"), "content")


def download_exports(
    manifest_urls: DataFrame, download: Download | None = None
) -> tuple[DataFrame, DataFrame]:
    """Download the manifest at each ``url``, then the referenced exports; return both tables."""
    responses = fetch_payloads(
        manifest_urls.select("url").distinct(),
        download or partial(http_get, timeout=MANIFEST_TIMEOUT_SECONDS),
    )
    manifests = responses.select(
        F.xxhash64("url", "fetched_at").alias("manifest_id"),
        "fetched_at",
        F.make_valid_utf8(F.col("content").cast("string")).alias("body"),
        "error",
    )
    return manifests, download_archives(manifests, download)


def download_archives(
    manifests: DataFrame, download: Download | None = None
) -> DataFrame:
    """Download each distinct export referenced by the manifests."""
    export_urls = select_export_url(manifests).select("url").distinct()
    return fetch_payloads(export_urls, download or http_get)


def stream_manifests(
    spark: SparkSession, url: str, download: Download | None = None
) -> DataFrame:
    """Fetch the manifest at ``url`` once per micro-batch.

    On failure, ``error`` is set and ``body`` is null.
    """
    downloader = download or partial(http_get, timeout=MANIFEST_TIMEOUT_SECONDS)
    schema = StructType.fromDDL(f"{TABLE_SCHEMAS['export_manifests']}, error string")
    arrow_schema = to_arrow_schema(schema)

    def fetch_manifests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tick in (tick for batch in batches for tick in batch["value"].to_pylist()):
            try:
                result = {"body": downloader(url).decode("utf-8", "replace")}
            except Exception as exc:
                result = {"error": format_error(exc)}
            manifest = {"manifest_id": tick, "fetched_at": datetime.now(UTC), **result}
            yield pa.RecordBatch.from_pylist([manifest], arrow_schema)

    rate_reader = spark.readStream.format("rate-micro-batch").options(
        rowsPerBatch=1, numPartitions=1
    )
    return rate_reader.load().mapInArrow(fetch_manifests, schema)


def unzip_first_member(archives: DataFrame) -> DataFrame:
    """Return ``(url, line_no, line, failed, error)`` for each line of each archive's first member.

    An archive that cannot be read in full produces only a single failed row with line number 0.
    Members are streamed, so they are never fully decompressed in memory.
    """
    schema = StructType.fromDDL(_LINE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def unzip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for url, content in zip(batch["url"], batch["content"])
            for row in _iter_archive_rows(url.as_py(), content.as_py())
        )
        for chunk in batched(rows, _LINES_PER_BATCH):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    return archives.select("url", "content").mapInArrow(unzip, schema)


def is_event_line(line: Column | str) -> Column:
    """Return whether a line contains any character other than a space."""
    return F.trim(line) != ""


def split_fields(line: Column) -> Column:
    """Split a tab-delimited line. A field that starts with a quote may contain tabs and ``""``."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.regexp_extract(field, _QUOTED, 1), F.lit('""'), F.lit('"')
        )
        unquoted = F.concat(unescaped, F.regexp_extract(field, _QUOTED, 2))
        return F.when(field.startswith('"'), unquoted).otherwise(field)

    raw_fields = F.regexp_extract_all(F.concat(F.lit("\t"), line), F.lit(_FIELD))
    return F.when(line.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(line, "\t")
    )


def parse_event_rows(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with the 61 event columns, as strings.

    Blank lines and lines with too many fields are skipped, short lines are padded with nulls, and
    missing-value markers become null. None of Spark's CSV modes combines these rules.
    """
    passthrough_cols = [column for column in lines.columns if column != "line"]
    # Exploding zero or one arrays stops downstream filters from re-evaluating the split.
    valid_field_arrays = F.filter(
        F.array(split_fields(F.col("line"))),
        lambda fields: F.size(fields) <= len(EVENT_COLUMNS),
    )
    null_markers = ", ".join(f"'{marker}'" for marker in ("", *MISSING_MARKERS))
    event_cols = (
        F.expr(
            f"if(get(fields, {index}) IN ({null_markers}), NULL, get(fields, {index})) AS {name}"
        )
        for index, name in enumerate(EVENT_COLUMNS)
    )
    return (
        lines.where(is_event_line("line"))
        .select(*passthrough_cols, F.explode(valid_field_arrays).alias("fields"))
        .select(*passthrough_cols, *event_cols)
    )


def archive_events(archives: DataFrame) -> DataFrame:
    """Return ``export_url`` and the 61 string columns for each event in a readable archive."""
    lines = unzip_first_member(archives)
    return parse_event_rows(lines.select(F.col("url").alias("export_url"), "line"))


def load_event_exports(manifests: DataFrame, archives: DataFrame) -> DataFrame:
    """Load events from every export referenced by a manifest, skipping unreadable archives."""
    return read_referenced_archives(manifests, archives, archive_events)


def _open_first_member(content: bytes | None) -> io.TextIOWrapper:
    archive = zipfile.ZipFile(io.BytesIO(content or b""))
    if not archive.infolist():
        raise zipfile.BadZipFile("The archive has no member")
    return io.TextIOWrapper(archive.open(archive.infolist()[0]), "utf-8", newline="\n")


def _iter_archive_rows(url: str, content: bytes | None) -> Iterator[tuple]:
    # A checksum error only surfaces at EOF, so validate the whole member before yielding any line.
    try:
        with _open_first_member(content) as member:
            while member.read(_CHARACTERS_PER_READ):
                pass
    except Exception as exc:
        yield url, 0, None, True, format_error(exc)
        return
    with _open_first_member(content) as member:
        for line_no, line in enumerate(member, start=1):
            yield url, line_no, line.removesuffix("\r\n").removesuffix(
                "\n"
            ), False, None
