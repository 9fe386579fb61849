"""Event aggregations by country and time, and data quality reports for event exports."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledewire.functions.text import to_number
from ledewire.functions.times import (
    floor_time,
    to_micros,
    micros_between,
    parse_compact_date,
    parse_compact_time,
)
from ledewire.operators.ranking import top_k
from ledewire.operators.running import MAX, RunningTotal, with_running
from ledewire.schemas import EVENT_COLUMNS
from ledewire.sources import exports
from ledewire.sources.stored import BatchTable
from ledewire.workspace import prepare_lookup, materialize

NUMERIC_COLUMNS = ("goldsteinscale", "numarticles", "avgtone")
SLICE_LENGTH = timedelta(minutes=15)
TOP_COUNTRIES = 15
QUARANTINE_SCHEMA = "url string, line_no int, line string"


def coerce_event_numbers(events: DataFrame) -> DataFrame:
    """Cast any string-typed ``NUMERIC_COLUMNS`` to numbers; invalid values become null."""
    string_cols = [
        name for name in NUMERIC_COLUMNS if (name, "string") in events.dtypes
    ]
    return events.withColumns({name: to_number(name) for name in string_cols})


def filter_events_with_country(events: DataFrame) -> DataFrame:
    """Return events with a non-null ``country``, with their numeric columns cast."""
    events_with_country = events.withColumnRenamed(
        "actiongeo_countrycode", "country"
    ).dropna(subset="country")
    return coerce_event_numbers(events_with_country)


def filter_events_with_timestamp(events: DataFrame) -> DataFrame:
    """Parse the publication timestamp into ``added_at`` and drop events without a valid one."""
    return events.withColumn("added_at", parse_compact_time("dateadded")).dropna(
        subset="added_at"
    )


def country_summary(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(*by, country, events, avg_tone)``, counting null tones too. Supports streaming."""
    return (
        filter_events_with_country(events)
        .groupBy(*by, "country")
        .agg(F.count("*").alias("events"), F.avg("avgtone").alias("avg_tone"))
    )


def top_countries(
    summary: DataFrame, k: int = TOP_COUNTRIES, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` countries by event count, overall or per ``by`` group."""
    return top_k(summary, [F.desc("events"), F.asc("country")], k, by)


def country_tone_daily(events: DataFrame) -> DataFrame:
    """Return the event count, article-weighted tone and mean impact per country and day."""
    weight = F.when(
        F.col("avgtone").isNotNull() & (F.col("numarticles") > 0), F.col("numarticles")
    )
    return (
        filter_events_with_country(events)
        .groupBy("country", parse_compact_date("sqldate").alias("day"))
        .agg(
            F.count("*").alias("events"),
            (F.sum(weight * F.col("avgtone")) / F.sum(weight)).alias("weighted_tone"),
            F.avg("goldsteinscale").alias("avg_impact"),
        )
        .dropna(subset="day")
    )


def export_slice_gaps(
    events: DataFrame, interval: timedelta = SLICE_LENGTH
) -> DataFrame:
    """Return ``(gap_start, gap_end, missing_slices)`` for each run of slices without events."""
    slices = (
        filter_events_with_timestamp(events)
        .select(floor_time("added_at", interval).alias("slice"))
        .distinct()
    )
    missing_slices = micros_between("previous", "slice") / to_micros(interval) - 1
    return (
        with_running(slices, ["slice"], previous=RunningTotal(MAX, F.col("slice")))
        .filter(missing_slices > 0)
        .select(
            F.timestamp_micros(F.unix_micros("previous") + to_micros(interval)).alias(
                "gap_start"
            ),
            F.col("slice").alias("gap_end"),
            missing_slices.cast("bigint").alias("missing_slices"),
        )
    )


def export_load_report(
    manifests: DataFrame, archives: DataFrame, quarantine_dir: str
) -> DataFrame:
    """Report the export load status and the valid and malformed line counts for each manifest.

    ``status`` is ``no_export``, ``missing``, ``unreadable`` or ``loaded``. Lines with too many
    fields are appended to the Parquet table at ``quarantine_dir`` unless already quarantined.
    """
    line_counts = materialize(
        exports.read_referenced_archives(manifests, archives, _count_archive_lines)
    )
    extra_fields = F.col("surplus")
    skipped_lines = line_counts.filter(extra_fields > 0).select(
        F.col("export_url").alias("url"), "skipped.*"
    )
    _write_quarantine(skipped_lines, quarantine_dir)

    metric_conditions = {
        "events": extra_fields <= 0,
        "padded_lines": extra_fields < 0,
        "skipped_lines": extra_fields > 0,
    }
    load_stats = line_counts.groupBy("export_url").agg(
        F.when(F.bool_or("failed"), "unreadable").otherwise("loaded").alias("status"),
        *(
            F.sum(F.when(condition, F.col("count"))).alias(name)
            for name, condition in metric_conditions.items()
        ),
    )
    fallback_status = F.when(F.col("export_url").isNull(), "no_export").otherwise(
        "missing"
    )
    return (
        manifests.select("manifest_id", exports.export_url("body").alias("export_url"))
        .join(prepare_lookup(load_stats), "export_url", "left")
        .select(
            "manifest_id",
            "export_url",
            F.coalesce("status", fallback_status).alias("status"),
            *(F.coalesce(name, F.lit(0)).alias(name) for name in metric_conditions),
        )
    )


def _count_archive_lines(archives: DataFrame) -> DataFrame:
    """Count lines by archive and ``surplus`` field count; ``skipped`` lines get one row each."""
    field_count = F.when(
        exports.is_event_line("line"), F.size(exports.split_fields(F.col("line")))
    )
    return (
        exports.unzip_first_member(archives)
        .withColumn("surplus", field_count - len(EVENT_COLUMNS))
        .withColumn(
            "skipped", F.when(F.col("surplus") > 0, F.struct("line_no", "line"))
        )
        .groupBy("url", "failed", "surplus", "skipped")
        .count()
        # An empty ZIP member yields no lines, so add a placeholder row for every archive.
        .unionByName(archives.select("url"), allowMissingColumns=True)
        .withColumnRenamed("url", "export_url")
    )


def _write_quarantine(lines: DataFrame, quarantine_dir: str) -> None:
    table = BatchTable(lines.sparkSession, quarantine_dir, QUARANTINE_SCHEMA)
    new_lines = lines.join(table.read(), ["url", "line_no"], "left_anti")
    table.append(new_lines, (table.latest() or 0) + 1)
