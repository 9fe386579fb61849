"""Tests that sketch estimates stay within their documented error bounds."""

import math
from collections import Counter

from pyspark.sql import functions as F

from ledewire.operators import sketches
from ledewire.plans.catalog import JOBS
from ledewire.streaming.counts import stream_approx_top_words
from ledewire.streaming.replay import Replay, backfill
from tests import brute_force
from tests.support import utc_timestamp, make_dataframe, read_records, rows


def assert_within_tolerance(estimate, exact):
    assert abs(estimate - exact) <= max(0.05 * exact, 2)


def assert_quantiles(result, values_by_key, probabilities):
    result = rows(result)
    assert {key for key, *_ in result} == set(values_by_key)
    for key, n, *estimates in result:
        values = sorted(value for _, value in values_by_key[key])
        assert n == len(values) and estimates == sorted(estimates)
        for probability, estimate in zip(probabilities, estimates):
            min_rank = math.floor((probability - 0.005) * n)
            max_rank = math.ceil((probability + 0.005) * n) + 1
            assert (
                values[max(min_rank, 1) - 1] <= estimate <= values[min(max_rank, n) - 1]
            )


def test_distinct_story_counts_at_all_grouping_levels(spark, data_dir):
    urls_by_group = {}
    for row in read_records(data_dir, "headlines"):
        source = row["source"]
        day = row["polled_at"].date()
        groups = [
            ("source_day", source, day),
            ("source", source, None),
            ("day", None, day),
        ]
        for group in [*groups, ("all", None, None)] if row["url"] else []:
            urls_by_group.setdefault(group, []).append(row["url"])
    result = rows(JOBS["approx_distinct_stories"].run(spark, data_dir))
    assert {row[:3]: row[3] for row in result} == {
        group: len(urls) for group, urls in urls_by_group.items()
    }
    for row in result:
        assert_within_tolerance(row[4], len(set(urls_by_group[row[:3]])))


def test_vocabulary_growth(spark, data_dir, cluster_like):
    headlines_by_hour = brute_force.group_by(
        read_records(data_dir, "headlines"),
        lambda row: brute_force.truncate_to_hour(row["polled_at"]),
    )
    result = rows(JOBS["approx_vocabulary_growth"].run(spark, data_dir))
    word_counts = Counter()
    assert [hour for hour, _, _ in result] == sorted(headlines_by_hour)
    for hour, occurrences, vocabulary_size in result:
        word_counts.update(
            word
            for row in headlines_by_hour[hour]
            for word in brute_force.extract_keywords(row["title"])
        )
        assert occurrences == word_counts.total()
        assert_within_tolerance(vocabulary_size, len(word_counts))


def test_vocabulary_size_is_zero_until_first_keyword(spark):
    titles = [
        (title, utc_timestamp(f"0{hour}:00"))
        for hour, title in enumerate([None, "the", "oil oil", ""])
    ]
    growth = sketches.vocabulary_growth(
        make_dataframe(spark, titles, "title string, polled_at timestamp")
    )
    assert [row[1:] for row in rows(growth)] == [(0, 0), (0, 0), (2, 1), (2, 1)]


def test_story_sketch_size_is_bounded(spark):
    headlines = spark.range(300_000).select(
        F.lit("one").alias("source"),
        F.col("id").cast("string").alias("url"),
        F.lit(utc_timestamp("10:00")).alias("polled_at"),
    )
    sketch_df = sketches.story_sketches(headlines)
    assert len(sketch_df.first().sketch) < 17_000
    assert_within_tolerance(
        sketches.roll_up_story_sketches(sketch_df).first().stories, 300_000
    )


def test_arrival_lag_quantiles(spark, data_dir):
    lags = [
        (row["source"], (row["polled_at"] - row["ts"]).total_seconds())
        for row in read_records(data_dir, "headlines")
        if row["ts"]
    ]
    result = JOBS["approx_arrival_lag"].run(spark, data_dir)
    assert_quantiles(
        result, brute_force.group_by(lags, lambda pair: pair[0]), [0.5, 0.9, 0.99]
    )


def test_tone_quantiles(spark, data_dir):
    events = read_records(data_dir, "world_events")
    tones = [
        (row["actiongeo_countrycode"], brute_force.parse_number(row["avgtone"]))
        for row in events
    ]
    tones_by_country = brute_force.group_by(
        (t for t in tones if None not in t), lambda pair: pair[0]
    )
    result = JOBS["approx_tone_quantiles"].run(spark, data_dir)
    assert_quantiles(result, tones_by_country, [0.1, 0.5, 0.9])


def assert_top_words(result, titles, tracked):
    counts = Counter(
        word for title in titles for word in brute_force.extract_keywords(title)
    )
    result, max_error = rows(result), counts.total() / tracked
    assert [position for position, _, _ in result] == list(range(1, 11))
    assert result == sorted(result, key=lambda row: (-row[2], row[1]))
    for _, word, estimate in result:
        assert counts[word] - max_error <= estimate <= counts[word]
    min_returned_count = min(counts.pop(word) for _, word, _ in result)
    assert max(counts.values()) <= min_returned_count + max_error


def test_streaming_approx_top_words(spark, data_dir):
    titles = [row["title"] for row in read_records(data_dir, "headlines")]
    assert_top_words(
        JOBS["stream_approx_top_words"].run(spark, data_dir), titles, tracked=10_000
    )


def test_heavy_hitter_is_retained_when_bursts_exceed_sketch_capacity(spark, tmp_path):
    bursts = [
        (f"{day * 'x'}burst{letter} " * 5, utc_timestamp("10:00", day))
        for day in range(1, 6)
        for letter in "abcdefghijklm"
    ]
    titles = bursts + [
        ("steady " * 8, utc_timestamp("10:00", day)) for day in range(1, 6)
    ]
    headlines = make_dataframe(spark, titles, "title string, polled_at timestamp")
    replay = Replay.day_by_day(headlines, "polled_at")
    result = backfill(
        stream_approx_top_words(replay.stream, str(tmp_path), tracked=12), replay
    )
    assert_top_words(result, [title for title, _ in titles], tracked=12)
    assert rows(spark.table("approx_top_words"))[0] == (1, "steady", 40)
    sketch_sizes = (
        spark.read.parquet(f"{tmp_path}/summaries").groupBy("version").count()
    )
    assert rows(sketch_sizes) == [(batch_id, 12) for batch_id in range(5)]
