"""Pluggable fetchers for feed documents.

A fetcher takes a DataFrame of feeds with a ``url`` column and returns each row once per poll of that
URL, adding ``(poll_id, tick, fetched_at, error, body)``. A tick is one pass over the feed registry.
"""

import codecs
import re
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledewire.sources.remote import Download, fetch_payloads, http_get

Fetcher = Callable[[DataFrame], DataFrame]

_DECLARED_ENCODING = re.compile(rb"""<\?xml[^>]*\sencoding\s*=\s*["']([\w.-]+)""")


def build_recorded_fetcher(polls: DataFrame) -> Fetcher:
    """Build a fetcher that replays recorded polls, for backfills and offline use."""
    return lambda feeds: polls.join(feeds, "url")


def live_fetcher(tick: int, download: Download = http_get) -> Fetcher:
    """Build a fetcher that downloads each URL once on the executors and tags it with ``tick``."""

    def fetch(feeds: DataFrame) -> DataFrame:
        polls = fetch_payloads(feeds.select("url").distinct(), download).select(
            F.xxhash64("url", F.lit(tick)).alias("poll_id"),
            F.lit(tick).cast("bigint").alias("tick"),
            "url",
            "fetched_at",
            "error",
            F.pandas_udf(_decode_documents, "string")("content").alias("body"),
        )
        return polls.join(feeds, "url")

    return fetch


def _decode_documents(contents: pd.Series) -> pd.Series:
    return contents.map(_decode_document, na_action="ignore")


def _decode_document(content: bytes) -> str:
    """Decode XML using its byte-order mark or declared encoding, defaulting to UTF-8."""
    if content.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return content.decode("utf-16", "replace")
    encoding_match = _DECLARED_ENCODING.match(content)
    try:
        return content.decode(
            encoding_match[1].decode() if encoding_match else "utf-8-sig", "replace"
        )
    except (LookupError, UnicodeError):
        return content.decode("utf-8", "replace")
