"""Approximate distinct counts and quantiles using mergeable sketches of bounded size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledewire.functions.keywords import extract_keywords, is_stop_word
from ledewire.functions.times import (
    SECOND,
    to_micros,
    micros_between,
    utc_date,
    utc_hour,
)
from ledewire.operators.events import filter_events_with_country
from ledewire.operators.running import SKETCH_UNION, SUM, RunningTotal, with_running
from ledewire.operators.stories import story_sightings

# HyperLogLog with 2^14 registers: at most 16 KB, with a standard error of 0.8%.
SKETCH_BITS = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
STORY_SKETCH_SCHEMA = "source string, day date, sightings bigint, sketch binary"


def story_sketches(headlines: DataFrame) -> DataFrame:
    """Return exact ``sightings`` counts and an HLL ``sketch`` of URLs per source and day."""
    return (
        story_sightings(headlines)
        .groupBy("source", utc_date("polled_at").alias("day"))
        .agg(
            F.count("*").alias("sightings"),
            F.hll_sketch_agg("url", SKETCH_BITS).alias("sketch"),
        )
    )


def roll_up_story_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ``stories`` per source and day, per source, per day and overall."""
    levels = F.array(*map(F.lit, ("source_day", "source", "day", "all")))
    return (
        sketches.cube("source", "day")
        .agg(
            F.get(levels, F.grouping_id().cast("int")).alias("level"),
            F.sum("sightings").alias("sightings"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("stories"),
        )
        .select("level", "source", "day", "sightings", "stories")
    )


def vocabulary_growth(headlines: DataFrame) -> DataFrame:
    """Return cumulative keyword ``occurrences`` and estimated ``vocabulary`` size per poll hour."""
    # Missing words and stop words become null, so an hour without keywords still produces a row.
    word = F.when(~is_stop_word(F.col("token")), F.col("token"))
    hourly = (
        headlines.withColumn("token", F.explode_outer(extract_keywords("title")))
        .groupBy(utc_hour("polled_at").alias("hour"))
        .agg(
            F.count(word).alias("added"),
            F.hll_sketch_agg(word, SKETCH_BITS).alias("sketch"),
        )
    )
    running_totals = with_running(
        hourly,
        ["hour"],
        earlier=RunningTotal(SUM, F.col("added")),
        known=RunningTotal(SKETCH_UNION, F.col("sketch")),
    )
    cumulative_sketch = F.coalesce(F.hll_union("known", "sketch"), "sketch")
    return running_totals.select(
        "hour",
        (F.col("added") + F.coalesce("earlier", F.lit(0))).alias("occurrences"),
        F.hll_sketch_estimate(cumulative_sketch).alias("vocabulary"),
    )


def arrival_lag_quantiles(headlines: DataFrame) -> DataFrame:
    """Estimate each source's p50, p90 and p99 lag from publication to polling, in seconds."""
    lags = headlines.withColumn(
        "lag", micros_between("ts", "polled_at") / to_micros(SECOND)
    )
    return _percentiles(lags, "source", "lag", [50, 90, 99])


def tone_quantiles(events: DataFrame) -> DataFrame:
    """Estimate the p10, p50 and p90 event tone for each country."""
    return _percentiles(
        filter_events_with_country(events), "country", "avgtone", [10, 50, 90]
    )


def _percentiles(
    df: DataFrame, key_col: str, value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    estimates = F.percentile_approx(
        value_col, [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        df.dropna(subset=value_col)
        .groupBy(key_col)
        .agg(F.count("*").alias("n"), estimates.alias("estimates"))
        .select(
            key_col,
            "n",
            *(F.get("estimates", i).alias(f"p{p}") for i, p in enumerate(percentiles)),
        )
    )
