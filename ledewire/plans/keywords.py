"""Jobs that analyze headline keywords."""

from pyspark.sql import DataFrame, SparkSession

from ledewire.operators import keywords, maintenance, sketches
from ledewire.plans import sql
from ledewire.sources.tables import read_table, spread
from ledewire.streaming import counts
from ledewire.streaming.replay import Replay, backfill, compute_period_cutoffs
from ledewire.workspace import new_scratch_path


def _read_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "headlines"))


def _replay_titles(spark: SparkSession, data_dir: str, *also: str) -> Replay:
    headlines = read_table(spark, data_dir, "headlines").select(
        "title", "polled_at", *also
    )
    return Replay.in_periods(spread(headlines), "polled_at")


def keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each keyword across all titles."""
    return keywords.keyword_counts(_read_headlines(spark, data_dir))


KEYWORD_COUNTS_SQL = f"SELECT word, count(*) AS count FROM {sql.KEYWORDS} GROUP BY word"


def top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent keywords."""
    return keywords.top_keywords(keyword_counts(spark, data_dir))


TOP_KEYWORDS_SQL = f"""
    SELECT (row_number() OVER (ORDER BY count DESC, word))::INT AS position, word, count
    FROM ({KEYWORD_COUNTS_SQL}) QUALIFY position <= 10
"""


def trending_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's top 10 keywords by count relative to their trailing 24-hour baseline."""
    return keywords.trending_keywords(_read_headlines(spark, data_dir))


TRENDING_KEYWORDS_SQL = f"""
    WITH hourly AS (
        SELECT hour, word, count(*) AS count FROM {sql.KEYWORDS} WHERE ts IS NOT NULL GROUP BY ALL),
    scored AS (
        SELECT h.hour, h.word, h.count, coalesce(sum(p.count), 0)::BIGINT AS prior_count,
               24 * h.count / (prior_count + 24) AS score
        FROM hourly h LEFT JOIN hourly p
          ON p.word = h.word AND p.hour < h.hour AND p.hour >= h.hour - INTERVAL 24 HOUR
        GROUP BY h.hour, h.word, h.count)
    SELECT hour,
           (row_number() OVER (PARTITION BY hour ORDER BY score DESC, count DESC, word))::INT
               AS position,
           word, count, prior_count, score
    FROM scored QUALIFY position <= 10
"""


def source_signature_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most distinctive keywords for each source."""
    counts_by_source = keywords.keyword_counts(
        _read_headlines(spark, data_dir), ["source"]
    )
    return keywords.distinctive_keywords(counts_by_source, "source")


SOURCE_SIGNATURE_KEYWORDS_SQL = f"""
    WITH counted AS (
        SELECT source, word, count(*) AS count,
               (sum(count(*)) OVER (PARTITION BY word))::BIGINT AS total
        FROM {sql.KEYWORDS} GROUP BY source, word)
    SELECT source,
           (row_number() OVER (PARTITION BY source ORDER BY count * count / total DESC, word))::INT
               AS position,
           word, count, total, count * count / total AS score
    FROM counted QUALIFY position <= 10
"""


def keyword_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for keyword pairs in headlines to identify topics."""
    return keywords.keyword_cooccurrence(read_table(spark, data_dir, "headlines"))


KEYWORD_COOCCURRENCE_SQL = f"""
    WITH held AS MATERIALIZED (
        SELECT id, word, count(*) OVER (PARTITION BY word) AS holding
        FROM (SELECT DISTINCT id, word FROM {sql.KEYWORDS}))
    SELECT a.word AS word_a, b.word AS word_b, count(*) AS together,
           count(*) * (SELECT count(*) FROM headlines) / (a.holding * b.holding) AS lift
    FROM held a JOIN held b ON a.id = b.id AND a.word < b.word
    GROUP BY a.word, b.word, a.holding, b.holding
"""


def keyword_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize keyword mentions into episodes, with time range and headline and source counts."""
    return keywords.keyword_episodes(_read_headlines(spark, data_dir))


KEYWORD_EPISODES_SQL = f"""
    WITH marked AS (
        SELECT *,
               coalesce(ts > lag(ts) OVER (PARTITION BY word ORDER BY ts) + INTERVAL 2 HOUR, true)
                   AS opens
        FROM (SELECT DISTINCT id, word, source, ts FROM {sql.KEYWORDS} WHERE ts IS NOT NULL))
    SELECT word, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS headlines,
           count(DISTINCT source) AS sources
    FROM (SELECT *, count_if(opens) OVER (PARTITION BY word ORDER BY ts) AS episode FROM marked)
    GROUP BY word, episode
"""


def hourly_keyword_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly keyword count table incrementally, merging only new headlines per run."""
    headlines = read_table(spark, data_dir, "headlines")
    table = maintenance.hourly_keyword_table(
        spark, new_scratch_path(spark, "hourly-keywords")
    )
    for cutoff in compute_period_cutoffs(headlines, "polled_at"):
        maintenance.upsert_hourly_keywords(table, headlines, cutoff)
    return table.read()


HOURLY_KEYWORD_MERGE_SQL = f"""
    SELECT hour, word, count(*) AS count FROM {sql.KEYWORDS} WHERE ts IS NOT NULL GROUP BY ALL
"""


def approx_vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct keywords seen by each hour, to size the streaming state."""
    return sketches.vocabulary_growth(_read_headlines(spark, data_dir))


def stream_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of all keywords on disk and upsert them into a table."""
    replay = _replay_titles(spark, data_dir)
    return backfill(
        counts.stream_top_words(replay.stream, new_scratch_path(spark, "words")), replay
    )


STREAM_TOP_WORDS_SQL = KEYWORD_COUNTS_SQL


def stream_windowed_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count keywords in hourly windows, emitting each window and evicting its state on close."""
    replay = _replay_titles(spark, data_dir, "ts")
    job = counts.stream_windowed_keywords(
        replay.stream, new_scratch_path(spark, "hourly-words")
    )
    return backfill(job, replay)


def stream_approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the stream's top 10 keywords in fixed memory, regardless of vocabulary size."""
    replay = _replay_titles(spark, data_dir)
    job = counts.stream_approx_top_words(
        replay.stream, new_scratch_path(spark, "top-words")
    )
    return backfill(job, replay)
