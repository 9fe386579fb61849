"""Jobs that generate summaries from keywords."""

from pyspark.sql import DataFrame, SparkSession

from ledewire.operators import summaries
from ledewire.operators.keywords import keyword_counts
from ledewire.operators.summaries import (
    FALLBACK_SUMMARY_TEMPLATE,
    SETUP_HINT,
    WAITING_MESSAGE,
)
from ledewire.plans import sql
from ledewire.sources.model_clients import (
    ModelClient,
    get_configured_client,
    build_recorded_client,
)
from ledewire.sources.tables import read_table, read_tables, spread
from ledewire.streaming import briefing
from ledewire.streaming.replay import Replay, run_to_completion
from ledewire.workspace import new_scratch_path

_DIGESTS = """(
    SELECT list_id, asked_at, coalesce(array_to_string(kept[:15], ', '), '') AS digest,
           coalesce(len(kept), 0) = 0 AS waiting
    FROM (SELECT *, list_filter(keywords, lambda word: word IS NOT NULL) AS kept FROM keyword_lists)
)"""
_COMPLETIONS = f"""(
    SELECT *, try_cast(body AS JSON)->'$.choices[0].message.content' AS content,
           if(json_type(content) = 'VARCHAR', {sql.strip("content->>'$'")}, NULL) AS completion
    FROM model_replies
)"""


def keyword_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a digest of the top ten keywords per source and hour, as input for summarisation."""
    return summaries.keyword_digest(spread(read_table(spark, data_dir, "headlines")))


KEYWORD_DIGEST_SQL = f"""
    WITH counted AS (SELECT source, hour, word, count(*) AS count FROM {sql.KEYWORDS} GROUP BY ALL)
    SELECT g.*,
           coalesce(array_to_string(list(word ORDER BY count DESC, word)[:10], ', '), '') AS digest
    FROM (SELECT source, hour, count(*) AS headlines
          FROM {sql.HEADLINES} WHERE ts IS NOT NULL GROUP BY ALL) g
    LEFT JOIN counted c ON c.source IS NOT DISTINCT FROM g.source AND c.hour = g.hour
    GROUP BY ALL
"""


def fallback_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each keyword list's keyword-only summary, the fallback when no model is configured."""
    keyword_lists = read_table(spark, data_dir, "keyword_lists").drop("asked_at")
    return summaries.fallback_summary(keyword_lists)


FALLBACK_SUMMARY_SQL = f"""
    SELECT list_id, digest, if(waiting, 'waiting', 'unconfigured') AS kind,
           if(waiting, '{WAITING_MESSAGE}', printf('{FALLBACK_SUMMARY_TEMPLATE}{SETUP_HINT}', digest))
               AS summary
    FROM {_DIGESTS}
"""


def summary_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the chat request that asks a language model to summarise each keyword list."""
    keyword_lists = read_table(spark, data_dir, "keyword_lists").drop("asked_at")
    return summaries.build_summary_requests(keyword_lists)


def check_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the completion from each model response and validate it against the prompt rules."""
    responses = summaries.with_completion(read_table(spark, data_dir, "model_replies"))
    return summaries.check_completions(responses.select("list_id", "completion"))


CHECK_COMPLETIONS_SQL = f"""
    SELECT list_id, completion,
           len(regexp_extract_all(completion, '[^{sql.WHITE_SPACE}]+'))::INT AS words,
           NOT contains(completion, chr(10)) AS one_paragraph,
           regexp_matches(completion, '(?m)^[-*•] ') AS bulleted,
           coalesce(words BETWEEN 1 AND 80 AND one_paragraph AND NOT bulleted, false)
               AS follows_rules
    FROM {_COMPLETIONS}
"""


def summarize_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each keyword list using recorded responses, with a fallback for failed calls."""
    keyword_lists = read_table(spark, data_dir, "keyword_lists").drop("asked_at")
    client = build_recorded_client(read_table(spark, data_dir, "model_replies"))
    return summaries.summarize_digests(keyword_lists, client).drop("error")


SUMMARIZE_DIGESTS_SQL = f"""
    SELECT d.list_id, digest,
           CASE WHEN waiting THEN 'waiting' WHEN completion IS NULL THEN 'fallback' ELSE 'model' END
               AS kind,
           completion,
           if(waiting, '{WAITING_MESSAGE}',
              coalesce(completion, printf('{FALLBACK_SUMMARY_TEMPLATE}', digest))) AS summary
    FROM {_DIGESTS} d LEFT JOIN {_COMPLETIONS} c
      ON c.list_id = d.list_id AND NOT waiting AND status < 400 AND elapsed_ms <= 15000
"""


def model_call_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report model call counts, latency and prompt-rule compliance by day and outcome."""
    keyword_lists, responses = read_tables(
        spark, data_dir, "keyword_lists", "model_replies"
    )
    return summaries.model_call_report(
        summaries.call_model(keyword_lists, build_recorded_client(responses))
    )


MODEL_CALL_REPORT_SQL = f"""
    SELECT timezone('UTC', asked_at)::DATE AS day,
           CASE WHEN status IS NULL THEN 'no_reply' WHEN status >= 400 THEN 'refused'
                WHEN elapsed_ms > 15000 THEN 'too_slow' WHEN completion IS NULL THEN 'unreadable'
                ELSE 'answered' END AS outcome,
           count(*) AS calls,
           count(*) FILTER (follows_rules AND status < 400 AND elapsed_ms <= 15000)
               AS following_rules,
           avg(elapsed_ms) AS avg_ms, max(elapsed_ms) AS max_ms
    FROM {_DIGESTS} LEFT JOIN model_replies USING (list_id)
    LEFT JOIN ({CHECK_COMPLETIONS_SQL}) USING (list_id)
    WHERE NOT waiting GROUP BY day, outcome
"""


def hourly_briefings(
    spark: SparkSession, data_dir: str, client: ModelClient | None = None
) -> DataFrame:
    """Summarise each source and hour with the configured language model or a fallback template."""
    keyword_lists = summaries.build_hourly_keyword_lists(
        spread(read_table(spark, data_dir, "headlines"))
    )
    briefings = summaries.summarize_digests(
        keyword_lists, client or get_configured_client(spark)
    )
    return briefings.drop("completion", "error")


HOURLY_BRIEFINGS_SQL = f"""
    SELECT *, if(digest = '', 'waiting', 'unconfigured') AS kind,
           if(digest = '', '{WAITING_MESSAGE}', printf('{FALLBACK_SUMMARY_TEMPLATE}{SETUP_HINT}', digest))
               AS summary
    FROM ({KEYWORD_DIGEST_SQL})
"""


def narrative_summary(
    spark: SparkSession, data_dir: str, client: ModelClient | None = None
) -> DataFrame:
    """Generate and validate a one-paragraph summary of the top keywords with the configured model.

    Falls back to a keyword-only summary if ``spark.ledewire.model.url`` is unset or the call fails.
    """
    headlines = spread(read_table(spark, data_dir, "headlines"))
    keywords = summaries.keyword_lists(keyword_counts(headlines))
    summary = summaries.summarize_digests(
        keywords, client or get_configured_client(spark)
    )
    return summaries.check_completions(summary).select(
        "digest", "kind", "summary", "follows_rules"
    )


def stream_briefings(
    spark: SparkSession, data_dir: str, model: str = "brief-small"
) -> DataFrame:
    """Stream hourly briefings on the running top keywords, using recorded model responses."""
    headlines, keyword_lists, responses = read_tables(
        spark, data_dir, "headlines", "keyword_lists", "model_replies"
    )
    replay = Replay.in_periods(
        spread(headlines.select("title", "polled_at")), "polled_at"
    )
    client = summaries.build_latest_response_client(keyword_lists, responses)
    output_dir = new_scratch_path(spark, "briefings")
    return run_to_completion(
        briefing.stream_briefings(replay.stream, client, output_dir, model), replay
    )
