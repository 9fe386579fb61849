"""Streaming headline aggregations: running totals, windowed counts and approximate top-k."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledewire.functions.times import EPOCH, HOUR, floor_time, to_micros
from ledewire.operators.keywords import TOP_KEYWORDS, keyword_counts
from ledewire.operators.ranking import top_k
from ledewire.operators.volume import WATERMARK_DELAY, count_by_source_and_hour
from ledewire.sources import folders
from ledewire.sources.stored import VERSION_COLUMN, BatchTable, KeyedTable
from ledewire.streaming.sinks import StreamingJob, append_sink, batch_sink, upsert_sink

MAX_TRACKED_WORDS = 10_000


def open_source_volume_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the output table of :func:`stream_source_volume` from any process."""
    schema = "source string, hour timestamp, count bigint"
    return KeyedTable(spark, path, schema, keys=["source", "hour"])


def stream_source_volume(headlines: DataFrame, path: str, **trigger) -> StreamingJob:
    """Maintain a ``(source, hour, count)`` table. Late rows count toward their original hour."""
    table = open_source_volume_table(headlines.sparkSession, path)
    return upsert_sink(count_by_source_and_hour(headlines), table, **trigger)


def open_word_count_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the output table of :func:`stream_top_words` from any process."""
    return KeyedTable(spark, path, "word string, count bigint", keys=["word"])


def stream_top_words(headlines: DataFrame, path: str, **trigger) -> StreamingJob:
    """Maintain a ``(word, count)`` table of all keywords seen so far."""
    table = open_word_count_table(headlines.sparkSession, path)
    return upsert_sink(keyword_counts(headlines), table, **trigger)


def stream_drop_late(
    headlines: DataFrame,
    path: str,
    size: timedelta = HOUR,
    delay: timedelta = WATERMARK_DELAY,
    **trigger,
) -> StreamingJob:
    """Append each window's final ``(hour, count)`` once event time is ``delay`` past its end.

    The window's state is then evicted, and late rows for it are dropped.
    """
    counts = (
        _with_watermarked_window(headlines, size, delay)
        .groupBy("window", "hour")
        .count()
    )
    return append_sink(counts.drop("window"), path, **trigger)


def stream_windowed_keywords(
    headlines: DataFrame,
    path: str,
    size: timedelta = HOUR,
    delay: timedelta = WATERMARK_DELAY,
    **trigger,
) -> StreamingJob:
    """Append ``(hour, word, count)`` as windows close, keeping state only for open windows."""
    counts = keyword_counts(
        _with_watermarked_window(headlines, size, delay), ["window", "hour"]
    )
    return append_sink(counts.drop("window"), path, **trigger)


def _with_watermarked_window(
    headlines: DataFrame, size: timedelta, delay: timedelta
) -> DataFrame:
    """Add each row's window start as ``hour``, and the watermarked ``window`` that finalizes it.

    Spark's watermark starts at the epoch. Pre-epoch timestamps are assigned to the epoch's
    ``window``, so they are only dropped once the stream has actually advanced past them.
    """
    window = F.window("clock", f"{to_micros(size)} microseconds")
    return (
        headlines.dropna(subset="ts")
        .withColumn("clock", F.greatest("ts", F.lit(EPOCH)))
        .withWatermark("clock", f"{to_micros(delay)} microseconds")
        .select(*headlines.columns, window, floor_time("ts", size).alias("hour"))
    )


def stream_approx_top_words(
    headlines: DataFrame,
    path: str,
    k: int = TOP_KEYWORDS,
    tracked: int = MAX_TRACKED_WORDS,
    name: str = "approx_top_words",
    **trigger,
) -> StreamingJob:
    """Publish the top ``k`` keywords after each batch, keeping at most ``tracked`` words in state.

    ``estimate`` never overcounts, and undercounts by less than ``1 / tracked`` of all keyword
    occurrences, regardless of input order and batching.
    """
    schema = "word string, credit bigint, estimate bigint"
    summaries = BatchTable(headlines.sparkSession, f"{path}/summaries", schema)

    def read_summary_after(num_batches: int) -> DataFrame:
        return summaries.read(range(num_batches)[-1:])

    def write_batch(batch: DataFrame, batch_id: int) -> bool:
        summary = merge_into_summary(
            read_summary_after(batch_id), keyword_counts(batch), tracked
        )
        return summaries.append(summary, batch_id)

    def read_top_words() -> DataFrame:
        num_batches = folders.count_sequential_partitions(
            summaries.spark, summaries.path, VERSION_COLUMN
        )
        estimates = read_summary_after(num_batches).select("word", "estimate")
        return top_k(estimates, [F.desc("estimate"), F.asc("word")], k)

    return batch_sink(
        headlines.select("title"), path, write_batch, read_top_words, name, **trigger
    )


def merge_into_summary(
    summary: DataFrame, counts: DataFrame, tracked: int
) -> DataFrame:
    """Merge exact counts into a Misra-Gries summary (Agarwal et al., Mergeable Summaries, 2012).

    Keep the ``tracked`` words with the highest ``credit`` counters, and decrement each by the
    highest evicted counter. ``estimate`` counts a word's occurrences since it last entered the
    summary, so it is exact for words that were never evicted.
    """
    count = F.col("count")
    increments = counts.select("word", count.alias("credit"), count.alias("estimate"))
    merged_df = (
        increments.unionByName(summary)
        .groupBy("word")
        .agg(F.sum("credit").alias("credit"), F.sum("estimate").alias("estimate"))
    )
    is_evicted = F.col("position") > tracked
    decrement = F.max(F.when(is_evicted, F.col("credit")).otherwise(0)).over(
        Window.partitionBy()
    )
    return (
        top_k(merged_df, [F.desc("credit"), F.asc("word")], tracked + 1)
        .withColumn("credit", F.col("credit") - decrement)
        .filter(~is_evicted)
        .drop("position")
    )
