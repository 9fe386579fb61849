"""Feed monitoring: outage detection, health and yield metrics, and registry audits."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledewire.functions.times import DAY, to_micros, micros_between
from ledewire.operators.running import MIN, RunningTotal, with_running
from ledewire.sources.feeds import with_entries
from ledewire.workspace import prepare_lookup

POLL_ORDER = ("fetched_at", "poll_id")


def fetch_failed() -> Column:
    """Return whether a poll has an error or a null body. The body's content is not validated."""
    return F.col("error").isNotNull() | F.col("body").isNull()


def poll_outcomes(polls: DataFrame) -> DataFrame:
    """Project polls to ``(url, fetched_at, poll_id, failed)``."""
    return polls.select("url", *POLL_ORDER, fetch_failed().alias("failed"))


def feed_outages(polls: DataFrame) -> DataFrame:
    """Return the start, length and recovery time of each run of consecutive failures per URL.

    Failed polls belong to the same outage if and only if they share the next successful poll.
    """
    poll_key = F.struct(*POLL_ORDER)
    next_success = RunningTotal(MIN, F.when(~F.col("failed"), poll_key), ahead=True)
    return (
        with_running(poll_outcomes(polls), POLL_ORDER, key="url", recovery=next_success)
        .filter("failed")
        .groupBy("url", "recovery")
        .agg(F.min(poll_key).alias("first"), F.count("*").alias("failed_polls"))
        .select(
            F.col("first.poll_id").alias("first_poll_id"),
            "url",
            F.col("first.fetched_at").alias("started_at"),
            "failed_polls",
            F.col("recovery.fetched_at").alias("recovered_at"),
        )
    )


def feed_health(outcomes: DataFrame) -> DataFrame:
    """Return each URL's poll and failure counts, last success time and current failure streak."""
    poll_key = F.struct(*POLL_ORDER)
    last_successes = (
        outcomes.filter("not failed")
        .groupBy("url")
        .agg(F.max(poll_key).alias("last_success"))
    )
    in_failure_streak = F.col("last_success").isNull() | (
        poll_key > F.col("last_success")
    )
    return (
        outcomes.join(prepare_lookup(last_successes), "url", "left")
        # Grouping directly by the join key would prevent skew join optimisation for hot URLs.
        .groupBy(F.struct("url").alias("feed"))
        .agg(
            F.count("*").alias("polls"),
            F.count_if("failed").alias("failures"),
            F.count_if(in_failure_streak).alias("failing_streak"),
            F.max("last_success.fetched_at").alias("last_success_at"),
        )
        .select("feed.url", "polls", "failures", "failing_streak", "last_success_at")
    )


def feed_yield(polls: DataFrame) -> DataFrame:
    """Measure how often each URL returns new links, to help tune its polling interval.

    ``polls`` counts parseable responses, and ``fruitful_polls`` those with a previously unseen
    link. ``entries`` is the total entry count, and ``articles`` the number of distinct links.
    """
    responses = polls.withColumn("body", F.when(~fetch_failed(), F.col("body")))
    links = with_entries(responses).select(
        "url",
        F.struct(*POLL_ORDER).alias("poll"),
        F.col("entries").isNotNull().alias("is_feed"),
        F.posexplode_outer("entries.link").alias("index", "link"),
    )
    is_first_row_of_poll = F.col("is_feed") & (F.coalesce("index", F.lit(0)) == 0)
    first_seen_poll_id = F.when(F.col("link").isNotNull(), F.col("first.poll_id"))
    return (
        links.groupBy("url", "link")
        .agg(
            F.count_if(is_first_row_of_poll).alias("polls"),
            F.count("index").alias("entries"),
            F.min("poll").alias("first"),
        )
        .groupBy("url")
        .agg(
            F.sum("polls").alias("polls"),
            F.count_distinct(first_seen_poll_id).alias("fruitful_polls"),
            F.sum("entries").alias("entries"),
            F.count("link").alias("articles"),
        )
    )


def registry_audit(
    registry: DataFrame, polls: DataFrame, stale_after: timedelta = DAY
) -> DataFrame:
    """Classify each registered or polled URL with the first ``finding`` that applies.

    ``unregistered`` and ``never_polled`` URLs appear in only one table. ``dead`` URLs never
    succeeded, or last succeeded at least ``stale_after`` before their latest poll. ``shared`` URLs
    belong to multiple sources, so their headlines are counted more than once. The rest are ``ok``.
    """
    source_counts = registry.groupBy("url").agg(F.count("*").alias("sources"))
    poll_stats = polls.groupBy("url").agg(
        F.count("*").alias("polls"),
        F.max("fetched_at").alias("last_poll_at"),
        F.max(F.when(~fetch_failed(), F.col("fetched_at"))).alias("last_success_at"),
    )
    micros_since_success = micros_between("last_success_at", "last_poll_at")
    finding = (
        F.when(F.col("sources") == 0, "unregistered")
        .when(F.col("polls") == 0, "never_polled")
        .when(
            micros_since_success.isNull()
            | (micros_since_success >= to_micros(stale_after)),
            "dead",
        )
        .when(F.col("sources") > 1, "shared")
        .otherwise("ok")
    )
    return (
        source_counts.join(poll_stats, "url", "full")
        .fillna(0)
        .withColumn("finding", finding)
    )
