"""The headline log: JSON Lines files, with one ``@<day>/batch=<name>`` directory per append.

Files that other producers write directly to the log are read as well. Lines are read as text
and then parsed with an explicit schema, because Spark's JSON source accepts a line with invalid
trailing content and expands an array into multiple rows.
"""

import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledewire.functions.text import is_blank, parse_json_object
from ledewire.functions.times import DAY, parse_iso_time, utc_hour
from ledewire.schemas import HEADLINE_COLUMNS
from ledewire.sources import folders
from ledewire.workspace import prepare_lookup

MAX_FILES_SETTING = "spark.ledewire.maxFilesPerBatch"
DEFAULT_MAX_FILES = 5
# By default, a file stream silently skips files over a week older than the newest it has seen.
NO_AGE_LIMIT = {"maxFileAge": "3650000d"}

# Schema of a log line. ``ts`` is read as a string so that an invalid value nulls only that field.
RECORD_SCHEMA = "source string, title string, url string, ts string"

_READ_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}


def headline_json() -> Column:
    """Serialize a headline as one JSON line, with a microsecond-precision UTC timestamp."""
    return F.to_json(F.struct(*HEADLINE_COLUMNS), _JSON_OPTIONS)


def decode_lines(lines: DataFrame) -> DataFrame:
    """Add the headline fields of each ``line``, flagging invalid JSON objects as ``broken``."""
    return lines.withColumn("record", parse_json_object("line", RECORD_SCHEMA)).select(
        *lines.columns,
        "record.source",
        "record.title",
        "record.url",
        parse_iso_time("record.ts").alias("ts"),
        F.col("record").isNull().alias("broken"),
    )


def parse_headlines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse each non-blank ``line`` into a headline. Malformed lines produce all-null fields."""
    return decode_lines(lines.filter(~is_blank("line"))).select(
        *HEADLINE_COLUMNS, *keep
    )


def scan_lines(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read raw log lines as ``(line_id, file_name, line)``. IDs are unique within one scan."""
    return (
        spark.read.options(**_READ_OPTIONS)
        .text(log_dir)
        .select(
            F.monotonically_increasing_id().alias("line_id"),
            F.col("_metadata.file_path").alias("file_name"),
            F.col("value").alias("line"),
        )
    )


def scan_headlines(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read all headlines currently in the log."""
    return scan_sightings(spark, log_dir).drop("polled_at")


def stream_headlines(
    spark: SparkSession, log_dir: str, max_files: int | None = None
) -> DataFrame:
    """Stream the log, creating it if missing, with at most ``max_files`` files per micro-batch.

    Defaults to ``spark.ledewire.maxFilesPerBatch``, or five if unset. There is no file age limit.
    """
    return stream_sightings(spark, log_dir, max_files).drop("polled_at")


def scan_sightings(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read headlines with their file's modification time as ``polled_at``.

    A filter on ``polled_at`` prunes whole files.
    """
    return _parse_sightings(spark.read.options(**_READ_OPTIONS).text(log_dir))


def list_files(spark: SparkSession, log_dir: str) -> DataFrame:
    """Return ``(file_name, polled_at)`` for each log file without opening it."""
    files = spark.read.format("binaryFile").options(**_READ_OPTIONS).load(log_dir)
    return files.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("modificationTime").alias("polled_at"),
    )


def read_sightings_from_files(files: DataFrame, log_dir: str) -> DataFrame:
    """Read headlines with ``polled_at`` from the files listed in ``file_name``.

    Files modified in other hours are pruned without being opened.
    """
    spark = files.sparkSession
    files = prepare_lookup(
        list_files(spark, log_dir).join(files, "file_name", "left_semi")
    )
    hours = files.agg(F.collect_set(F.unix_seconds(utc_hour("polled_at")))).first()[0]
    return _parse_sightings(
        spark.read.options(**_READ_OPTIONS)
        .text(log_dir)
        .select("value", "_metadata")
        .filter(
            F.unix_seconds(utc_hour("_metadata.file_modification_time")).isin(hours)
        )
        .join(files, F.col("_metadata.file_path") == F.col("file_name"), "left_semi")
    )


def stream_sightings(
    spark: SparkSession,
    log_dir: str,
    max_files: int | None = None,
    recent: bool = False,
) -> DataFrame:
    """Stream the log like :func:`stream_headlines`, adding ``polled_at``.

    With ``recent``, only the directories for yesterday, today and tomorrow are listed, along with
    files from other producers. The stream must then be restarted daily, as ``tail_log`` does.
    """
    folders.ensure_folder(spark, log_dir)
    recent_globs = ",".join(["[^@_.]*", *map(_day_folder, (-1, 0, 1))])
    limit = max_files or spark.conf.get(MAX_FILES_SETTING, str(DEFAULT_MAX_FILES))
    reader = spark.readStream.options(
        **_READ_OPTIONS, **NO_AGE_LIMIT, maxFilesPerTrigger=limit
    )
    return _parse_sightings(
        reader.text(f"{log_dir}/{{{recent_globs}}}" if recent else log_dir)
    )


def write_lines(lines: DataFrame, log_dir: str, batch_name: str | None = None) -> bool:
    """Append each ``line`` to the log unchanged; see :func:`write_headlines`."""
    spark = lines.sparkSession
    dir_name = f"batch={batch_name or uuid.uuid4().hex}"
    if batch_name and folders.glob_exists(spark, f"{log_dir}/@*/{dir_name}"):
        return False
    today_dir = f"{log_dir}/{_day_folder()}"
    return folders.write_atomically(
        spark, today_dir, dir_name, lines.select("line").write.text
    )


def write_headlines(
    headlines: DataFrame, log_dir: str, batch_name: str | None = None
) -> bool:
    """Atomically append headlines to the log, leaving existing files untouched.

    Passing ``batch_name`` makes the append idempotent: a repeat writes nothing and returns False.
    """
    return write_lines(
        headlines.select(headline_json().alias("line")), log_dir, batch_name
    )


def _day_folder(days_ahead: int = 0) -> str:
    return f"@{datetime.now(UTC).date() + days_ahead * DAY}"


def _parse_sightings(raw_lines: DataFrame) -> DataFrame:
    modified_at = F.col("_metadata.file_modification_time")
    lines = raw_lines.select(
        F.col("value").alias("line"), modified_at.alias("polled_at")
    )
    return parse_headlines(lines, keep=["polled_at"])
