"""Generate one-paragraph summaries of ranked keywords with a language model or fallback template.

The operators take a DataFrame with one ``keywords`` array per row and preserve its other columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledewire.functions.text import join_first, json_value_at, parse_json_object, strip
from ledewire.functions.times import utc_date, utc_hour
from ledewire.operators.keywords import (
    ROW_COUNT_SENTINEL,
    TOP_KEYWORDS,
    keyword_and_row_counts,
    top_keywords,
)
from ledewire.operators.ranking import top_k
from ledewire.operators.running import as_of
from ledewire.sources.model_clients import (
    TIMEOUT_MS,
    URL_SETTING,
    ModelClient,
    build_recorded_client,
)
from ledewire.workspace import materialize

MODEL_SETTING = "spark.ledewire.model.name"
# Chat completion request parameters.
DEFAULT_MODEL = "gpt-4o-mini"
MAX_TOKENS = 150
TEMPERATURE = 0.7

MAX_DIGEST_KEYWORDS = 15
MAX_SUMMARY_WORDS = 80

PROMPT = (
    "The terms below dominate current headlines, most frequent first. Brief a reader on what is "
    f"happening in exactly one paragraph of at most {MAX_SUMMARY_WORDS} words. Include at least "
    "three named storylines, each tied to a person, a place or an event. Write running prose "
    "with no bullet points.\nTerms: "
)
WAITING_MESSAGE = "Waiting for headlines: there is nothing to summarise so far."
FALLBACK_SUMMARY_TEMPLATE = "Current coverage centres on %s."
SETUP_HINT = f" To get a written summary, set up a language model with {URL_SETTING}."

# Parse content as a variant to distinguish strings from other types. The rest of the response is
# typed because variants reject duplicate keys.
_RESPONSE_SCHEMA = "choices array<struct<message: struct<content: variant>>>"
_CONTENT_PATH = "choices[0].message.content"
_MIN_ERROR_STATUS = 400


def keyword_lists(
    counts: DataFrame, by: Sequence[str] = (), k: int = TOP_KEYWORDS
) -> DataFrame:
    """Collect the top ``k`` ``keywords`` in rank order per ``by`` group; one row if ungrouped."""
    ranked = F.sort_array(F.collect_list(F.struct("position", "word")))
    return (
        top_keywords(counts, k, by).groupBy(*by).agg(ranked["word"].alias("keywords"))
    )


def digest(keywords: Column | str) -> Column:
    """Render the first fifteen non-null keywords as text; ``""`` if there are none."""
    return F.coalesce(
        join_first(F.array_compact(keywords), MAX_DIGEST_KEYWORDS), F.lit("")
    )


def build_hourly_keyword_lists(
    headlines: DataFrame, k: int = TOP_KEYWORDS
) -> DataFrame:
    """Return the ``headlines`` count and top ``keywords`` (possibly empty) per source and hour."""
    by = ["source", "hour"]
    hourly = headlines.dropna(subset="ts").withColumn("hour", utc_hour("ts"))
    is_sentinel = F.col("word") == ROW_COUNT_SENTINEL
    order = [is_sentinel.desc(), F.desc("count"), F.asc("word")]
    ranked = F.sort_array(
        F.collect_list(F.when(~is_sentinel, F.struct("position", "word")))
    )
    return (
        top_k(keyword_and_row_counts(hourly, by), order, k + 1, by)
        .groupBy(*by)
        .agg(
            F.min_by("count", "position").alias("headlines"),
            ranked["word"].alias("keywords"),
        )
    )


def keyword_digest(headlines: DataFrame, k: int = TOP_KEYWORDS) -> DataFrame:
    """Return the ``headlines`` count and a ``digest`` of the top keywords per source and hour."""
    return _replace_keywords_with_digest(build_hourly_keyword_lists(headlines, k))


def with_request(keyword_lists: DataFrame, model: str | None = None) -> DataFrame:
    """Add a JSON chat ``request`` column, which is null for an empty keyword list.

    ``model`` defaults to the value of ``spark.ledewire.model.name``.
    """
    content = F.concat(F.lit(PROMPT), digest("keywords"))
    request = F.struct(
        F.lit(
            model or keyword_lists.sparkSession.conf.get(MODEL_SETTING, DEFAULT_MODEL)
        ).alias("model"),
        F.lit(MAX_TOKENS).alias("max_tokens"),
        F.lit(TEMPERATURE).alias("temperature"),
        F.array(F.struct(F.lit("user").alias("role"), content.alias("content"))).alias(
            "messages"
        ),
    )
    return keyword_lists.withColumn(
        "request", F.when(_has_keywords(), F.to_json(request))
    )


def build_summary_requests(
    keyword_lists: DataFrame, model: str | None = None
) -> DataFrame:
    """Replace ``keywords`` with ``digest`` and a JSON chat ``request``, dropping empty lists."""
    digests = keyword_lists.filter(_has_keywords()).withColumn(
        "digest", digest("keywords")
    )
    return with_request(digests, model).drop("keywords")


def build_latest_response_client(
    keyword_lists: DataFrame, responses: DataFrame
) -> ModelClient:
    """Build a client that replays the response to the last request before each ``hour`` ends."""
    hour = utc_hour("asked_at").alias("at")
    latest_request = F.max(F.struct(hour, "asked_at", "list_id")).alias("edition")
    latest_by_hour = materialize(keyword_lists.groupBy(hour).agg(latest_request))

    def replay_responses(requests: DataFrame) -> DataFrame:
        keyed_requests = as_of(requests, "hour", latest_by_hour).select(
            *requests.columns, "edition.list_id"
        )
        return build_recorded_client(responses)(keyed_requests).drop("list_id")

    return replay_responses


def with_completion(responses: DataFrame) -> DataFrame:
    """Add ``completion``, the stripped text of the first choice in ``body``, or null if absent."""
    choices = parse_json_object("body", _RESPONSE_SCHEMA)["choices"]
    typed_content = F.get(choices, 0)["message"]["content"]
    # One malformed element invalidates a typed array, so fall back to schemaless parsing.
    parsed_content = F.coalesce(typed_content, json_value_at("body", _CONTENT_PATH))
    content = F.col("reply_content")
    text = F.when(F.schema_of_variant(content) == "STRING", content.cast("string"))
    return (
        responses.withColumn("reply_content", parsed_content)
        .withColumn("completion", strip(text))
        .drop("reply_content")
    )


def check_completions(completions: DataFrame) -> DataFrame:
    """Add checks of each ``completion`` against the prompt's length, paragraph and bullet rules."""
    completion = F.col("completion")
    with_metrics = completions.withColumns(
        {
            "words": F.array_size(
                F.regexp_extract_all(completion, F.lit(r"(?U)\S+"), 0)
            ),
            "one_paragraph": ~completion.contains("\n"),
            "bulleted": completion.rlike(r"(?:^|\n)[-*•] "),
        }
    )
    is_prose = F.col("one_paragraph") & ~F.col("bulleted")
    follows_rules = is_prose & F.col("words").between(1, MAX_SUMMARY_WORDS)
    return with_metrics.withColumn(
        "follows_rules", F.coalesce(follows_rules, F.lit(False))
    )


def call_model(
    keyword_lists: DataFrame, client: ModelClient, model: str | None = None
) -> DataFrame:
    """Call the model once per non-empty list and add the response, ``outcome`` and ``completion``.

    ``outcome`` is ``no_reply``, ``refused``, ``too_slow``, ``unreadable`` or ``answered``. Only
    ``answered`` rows have a completion.
    """
    failure_reason = (
        F.when(F.col("status").isNull(), "no_reply")
        .when(F.col("status") >= _MIN_ERROR_STATUS, "refused")
        .when(F.col("elapsed_ms") > TIMEOUT_MS, "too_slow")
    )
    responses = client(build_summary_requests(keyword_lists, model))
    checked_responses = responses.withColumn(
        "body", F.when(failure_reason.isNull(), F.col("body"))
    )
    parse_outcome = F.when(F.col("completion").isNull(), "unreadable").otherwise(
        "answered"
    )
    return with_completion(checked_responses).withColumn(
        "outcome", F.coalesce(failure_reason, parse_outcome)
    )


def model_call_report(calls: DataFrame) -> DataFrame:
    """Aggregate :func:`call_model` results by UTC ``day`` of ``asked_at`` and ``outcome``."""
    return (
        check_completions(calls)
        .groupBy(utc_date("asked_at").alias("day"), "outcome")
        .agg(
            F.count("*").alias("calls"),
            F.count_if("follows_rules").alias("following_rules"),
            F.avg("elapsed_ms").alias("avg_ms"),
            F.max("elapsed_ms").alias("max_ms"),
        )
    )


def fallback_summary(keyword_lists: DataFrame) -> DataFrame:
    """Return ``digest``, ``kind`` and a ``summary`` with a setup hint, without calling a model."""
    return summarize_digests(keyword_lists, client=None).drop("completion", "error")


def summarize_digests(
    keyword_lists: DataFrame, client: ModelClient | None, model: str | None = None
) -> DataFrame:
    """Replace ``keywords`` with ``digest``, ``kind``, ``completion``, ``summary`` and ``error``.

    Every row gets a summary, and ``kind`` records how it was produced:

    * ``waiting``: the list is empty, so no call is made;
    * ``unconfigured``: there is no client, so the fallback template is used with a setup hint;
    * ``model``: the single call for this list succeeded within the timeout;
    * ``fallback``: the call failed for the reason in ``error``, so the fallback template is used.
    """
    kind = F.when(_has_keywords(), "unconfigured").otherwise("waiting")
    null_columns = dict.fromkeys(["completion", "error"], F.lit(None).cast("string"))
    outcomes = _replace_keywords_with_digest(
        keyword_lists.withColumn("kind", kind)
    ).withColumns(null_columns)
    if client is not None:
        is_success = F.col("outcome") == "answered"
        error_detail = F.concat(
            F.lit("HTTP "), "status", F.lit(" after "), "elapsed_ms", F.lit(" ms")
        )
        call_results = call_model(keyword_lists, client, model).withColumns(
            {
                "kind": F.when(is_success, "model").otherwise("fallback"),
                "error": F.when(
                    ~is_success, F.concat_ws(": ", "outcome", error_detail, "error")
                ),
            }
        )
        waiting = outcomes.filter(F.col("kind") == "waiting")
        outcomes = waiting.unionByName(call_results.select(waiting.columns))

    fallback_text = F.format_string(FALLBACK_SUMMARY_TEMPLATE, "digest")
    summary = (
        F.when(F.col("kind") == "waiting", WAITING_MESSAGE)
        .when(
            F.col("kind") == "unconfigured", F.concat(fallback_text, F.lit(SETUP_HINT))
        )
        .otherwise(F.coalesce("completion", fallback_text))
    )
    passthrough_columns = [
        column for column in keyword_lists.columns if column != "keywords"
    ]
    summary_columns = [
        "digest",
        "kind",
        "completion",
        summary.alias("summary"),
        "error",
    ]
    return outcomes.select(*passthrough_columns, *summary_columns)


def _has_keywords() -> Column:
    return F.coalesce(F.exists("keywords", lambda word: word.isNotNull()), F.lit(False))


def _replace_keywords_with_digest(keyword_lists: DataFrame) -> DataFrame:
    return keyword_lists.withColumn("digest", digest("keywords")).drop("keywords")
