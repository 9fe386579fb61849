"""Keyword analytics: counts, trends, distinctive terms, co-occurrence and sessionization."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledewire.functions.keywords import (
    MIN_KEYWORD_LENGTH,
    STOP_WORDS,
    distinct_keywords,
    extract_keywords,
    is_stop_word,
)
from ledewire.functions.times import (
    HOUR,
    floor_time,
    to_micros,
    micros_between,
    utc_hour,
)
from ledewire.operators.ranking import top_k
from ledewire.workspace import prepare_lookup, materialize

TOP_KEYWORDS = 10
EPISODE_GAP = timedelta(hours=2)
# Sentinel word used to store row counts alongside keyword counts.
ROW_COUNT_SENTINEL = ""
_FIRST_WORDS_PER_ROW = 64


def explode_keywords(
    headlines: DataFrame, min_length: int = MIN_KEYWORD_LENGTH
) -> DataFrame:
    """Replace ``title`` with one ``word`` row per occurrence, dropping null and empty titles."""
    words = F.explode(extract_keywords("title", min_length))
    return headlines.withColumn("word", words).drop("title")


def drop_stop_words(
    words: DataFrame, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Remove the rows whose ``word`` is a stop word."""
    return words.filter(~is_stop_word(F.col("word"), stop_words))


def drop_short_words(
    words: DataFrame, min_length: int = MIN_KEYWORD_LENGTH
) -> DataFrame:
    """Remove words shorter than ``min_length``, for example from previously stored counts."""
    return words.filter(F.length("word") >= min_length)


def keyword_occurrences(headlines: DataFrame) -> DataFrame:
    """Return one ``word`` row per keyword occurrence, excluding stop words."""
    return drop_stop_words(explode_keywords(headlines))


def keyword_counts(headlines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(*by, word, count)``, counting every occurrence. Supports streaming.

    Titles are tokenized map-side, so only partial counts are shuffled.
    """
    return keyword_occurrences(headlines).groupBy(*by, "word").count()


def keyword_and_row_counts(headlines: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count keywords and rows per group in one pass; rows use the word ``ROW_COUNT_SENTINEL``."""
    words = F.array_append(
        extract_keywords(F.coalesce("title", F.lit(""))), ROW_COUNT_SENTINEL
    )
    occurrences = drop_stop_words(headlines.select(*by, F.explode(words).alias("word")))
    return occurrences.groupBy(*by, "word").count()


def title_keyword_counts(titles: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count keywords in pre-aggregated titles, weighting each by its ``headlines`` count."""
    return (
        keyword_occurrences(titles)
        .groupBy(*by, "word")
        .agg(F.sum("headlines").alias("count"))
    )


def top_keywords(
    counts: DataFrame, k: int = TOP_KEYWORDS, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` most frequent words, overall or per ``by`` group, breaking ties by word."""
    return top_k(counts, [F.desc("count"), F.asc("word")], k, by)


def distinctive_keywords(
    counts: DataFrame, by: str, k: int = TOP_KEYWORDS
) -> DataFrame:
    """Return the ``k`` most distinctive words for each group.

    ``score`` is the word's count in the group times the group's fraction of the word's ``total``.
    """
    counts = materialize(counts)
    totals = counts.groupBy("word").agg(F.sum("count").alias("total"))
    score = F.col("count").cast("double") * F.col("count") / F.col("total")
    scored = counts.join(prepare_lookup(totals), "word").withColumn("score", score)
    return top_k(scored, [F.desc("score"), F.asc("word")], k, [by])


def trending_keywords(
    headlines: DataFrame, k: int = TOP_KEYWORDS, lookback_hours: int = 24
) -> DataFrame:
    """Return each hour's top ``k`` trending words relative to the preceding ``lookback_hours``.

    ``score`` is count / (prior hourly mean + 1), so a new word needs volume to rank highly.
    """
    headlines_with_hour = headlines.dropna(subset="ts").withColumn(
        "hour", utc_hour("ts")
    )
    # Counts are pre-aggregated, so even a frequent word has at most one row per hour in its window.
    lookback_window = (
        Window.partitionBy("word")
        .orderBy(F.unix_micros("hour"))
        .rangeBetween(-to_micros(lookback_hours * HOUR), -1)
    )
    scored = (
        keyword_counts(headlines_with_hour, ["hour"])
        .withColumn(
            "prior_count", F.coalesce(F.sum("count").over(lookback_window), F.lit(0))
        )
        .withColumn(
            "score",
            lookback_hours * F.col("count") / (F.col("prior_count") + lookback_hours),
        )
    )
    return top_k(scored, [F.desc("score"), F.desc("count"), F.asc("word")], k, ["hour"])


def keyword_cooccurrence(headlines: DataFrame) -> DataFrame:
    """Return ``(word_a, word_b, together, lift)`` for keywords that co-occur in a title.

    ``lift`` is the ratio of ``together`` to the count expected under independence. Pairs are only
    generated within each distinct title, and very long titles are split across tasks.
    """
    title_counts = headlines.groupBy("title").agg(F.count("*").alias("headlines"))
    word_sets = materialize(
        title_counts.select(distinct_keywords("title").alias("words"), "headlines")
    )
    total_headlines = word_sets.agg(F.sum("headlines").cast("double")).scalar()
    doc_frequencies = prepare_lookup(
        word_sets.select(F.explode("words").alias("word"), "headlines")
        .groupBy("word")
        .agg(F.sum("headlines").cast("double").alias("holding"))
    )
    lift = (
        F.col("together") * total_headlines / (F.col("holding_a") * F.col("holding_b"))
    )
    return (
        _word_pairs(word_sets)
        .groupBy("word_a", "word_b")
        .agg(F.sum("headlines").alias("together"))
        .join(doc_frequencies.toDF("word_a", "holding_a"), "word_a")
        .join(doc_frequencies.toDF("word_b", "holding_b"), "word_b")
        .select("word_a", "word_b", "together", lift.alias("lift"))
    )


def _word_pairs(word_sets: DataFrame) -> DataFrame:
    size = F.size("words")
    small_sets = word_sets.filter(size <= _FIRST_WORDS_PER_ROW).withColumn(
        "start", F.lit(1)
    )
    large_set_chunks = (
        word_sets.filter(size > _FIRST_WORDS_PER_ROW)
        .withColumn(
            "start", F.explode(F.sequence(F.lit(1), size, F.lit(_FIRST_WORDS_PER_ROW)))
        )
        .repartition("words", "start")
    )
    left_words = F.posexplode(F.slice("words", F.col("start"), _FIRST_WORDS_PER_ROW))
    right_words = F.explode(
        F.slice("words", F.col("start") + F.col("offset") + 1, size)
    )
    return (
        small_sets.unionByName(large_set_chunks)
        .select("*", left_words.alias("offset", "word_a"))
        .select("word_a", right_words.alias("word_b"), "headlines")
    )


def keyword_episodes(headlines: DataFrame, gap: timedelta = EPISODE_GAP) -> DataFrame:
    """Sessionize each word's mentions into episodes, splitting on inactivity longer than ``gap``.

    Returns ``(word, first_ts, last_ts, headlines, sources)``. A split cannot fall inside a time
    bucket of length ``gap``, so mentions are pre-aggregated by bucket. A word's window then has one
    row per bucket, even if the word appears in every headline.
    """
    time_range_aggs = [
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    ]
    bucketed_mentions = materialize(
        headlines.dropna(subset="ts")
        .withColumn("word", F.explode(F.array_distinct(extract_keywords("title"))))
        .transform(drop_stop_words)
        .groupBy("word", floor_time("ts", gap).alias("slot"), "source")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("rows"),
        )
    )

    word_window = Window.partitionBy("word").orderBy("slot")
    idle_micros = micros_between(F.lag("last_ts").over(word_window), "first_ts")
    episodes = (
        bucketed_mentions.groupBy("word", "slot")
        .agg(*time_range_aggs)
        .withColumn(
            "opens",
            F.when(
                idle_micros.isNull() | (idle_micros > to_micros(gap)), F.col("slot")
            ),
        )
        .select("word", "slot", F.max("opens").over(word_window).alias("episode"))
    )
    return (
        bucketed_mentions.join(prepare_lookup(episodes), ["word", "slot"])
        .groupBy("word", "episode")
        .agg(
            *time_range_aggs,
            F.sum("rows").alias("headlines"),
            F.count_distinct("source").alias("sources")
        )
        .drop("episode")
    )
