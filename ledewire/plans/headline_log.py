"""Jobs that write, read and compact the JSON Lines headline log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledewire.functions.times import EPOCH
from ledewire.operators.maintenance import CompactedLog
from ledewire.plans import sql
from ledewire.sources.headline_log import scan_headlines, write_headlines, write_lines
from ledewire.sources.tables import read_table, spread
from ledewire.streaming.replay import compute_period_cutoffs
from ledewire.workspace import new_scratch_path

_DECODED_LINES = rf"""(
    SELECT {sql.strip("line")} = '' AS blank, record IS NULL AS broken,
           record->>'source' AS source, record->>'title' AS title, record->>'url' AS url,
           CASE WHEN regexp_full_match(record->>'ts', '\d{{4}}-.*T.*(Z|[+-]\d\d:\d\d)')
                THEN timezone('UTC', try_cast(record->>'ts' AS TIMESTAMPTZ)) END AS ts
    FROM (SELECT line, if(json_type(try_cast(line AS JSON)) = 'OBJECT', line, NULL) AS record
          FROM log_lines)
)"""


def scan_headline_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines as a log directory with the headline schema, tolerating malformed ones."""
    log_dir = new_scratch_path(spark, "log")
    write_lines(spread(read_table(spark, data_dir, "log_lines"), "line_id"), log_dir)
    return scan_headlines(spark, log_dir)


SCAN_HEADLINE_LOG_SQL = (
    f"SELECT source, title, url, ts FROM {_DECODED_LINES} WHERE NOT blank"
)


def write_headline_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the headlines to a new log in two batches, oldest first, and read the log back."""
    headlines = read_table(spark, data_dir, "headlines")
    log_dir = new_scratch_path(spark, "log")
    is_older = F.col("polled_at") <= min(
        compute_period_cutoffs(headlines, "polled_at", periods=2), default=EPOCH
    )
    for predicate in (is_older, ~is_older):
        write_headlines(spread(headlines.filter(predicate)), log_dir)
    return scan_headlines(spark, log_dir)


WRITE_HEADLINE_LOG_SQL = f"SELECT source, title, url, ts FROM {sql.HEADLINES}"


def compact_headline_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw log into daily partitions, quarantine bad lines, and return line counts."""
    compacted_log = CompactedLog(spark, new_scratch_path(spark, "compacted-log"))
    compacted_log.compact(spread(read_table(spark, data_dir, "log_lines"), "line_id"))
    return compacted_log.verdict_counts()


COMPACT_HEADLINE_LOG_SQL = f"""
    SELECT CASE WHEN blank THEN 'blank' WHEN broken THEN 'broken'
                WHEN ts IS NULL THEN 'no_time' ELSE 'ok' END AS verdict,
           ts::DATE AS day, count(*) AS lines
    FROM {_DECODED_LINES} GROUP BY ALL
"""
