"""Pluggable clients for calling a language model.

A client takes a DataFrame with a JSON ``request`` column and returns the same rows with ``status``,
``elapsed_ms``, ``body`` and ``error`` added. If no response was received, ``status`` is null and
``error`` holds the cause, when known.
"""

import os
import time
import urllib.error
import urllib.request
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledewire.sources.remote import call_per_row, format_error

URL_SETTING = "spark.ledewire.model.url"
TOKEN_ENV_VAR = "LEDEWIRE_MODEL_TOKEN"
TIMEOUT_MS = 15_000

ModelClient = Callable[[DataFrame], DataFrame]
Post = Callable[[str], tuple[int, str]]


def build_recorded_client(responses: DataFrame, key: str = "list_id") -> ModelClient:
    """Build a client that replays recorded responses. Expects at most one per ``key``."""
    null_error = F.lit(None).cast("string").alias("error")
    recorded_df = responses.select(key, "status", "elapsed_ms", "body", null_error)
    return lambda requests: requests.join(recorded_df, key, "left")


def build_http_client(post: Post) -> ModelClient:
    """Build a client that calls ``post(request) -> (status, body)`` once per row.

    Calls run on the executors and are not retried.
    """

    def send_request(request: str) -> dict:
        start_time = time.monotonic()
        try:
            result = dict(zip(("status", "body"), post(request)))
        except Exception as exc:
            result = {"error": format_error(exc)}
        return {"elapsed_ms": int((time.monotonic() - start_time) * 1000), **result}

    return lambda requests: call_per_row(
        requests,
        "request",
        send_request,
        "status int, elapsed_ms int, body string, error string",
    )


def get_configured_client(spark: SparkSession) -> ModelClient | None:
    """Return a client for the chat endpoint in ``spark.ledewire.model.url``, or None if unset."""
    url = spark.conf.get(URL_SETTING, None)
    return build_http_client(partial(post_chat_request, url)) if url else None


def post_chat_request(url: str, request: str) -> tuple[int, str]:
    """POST one request. The token is read on the executor to keep it out of query plans."""
    http_request = urllib.request.Request(
        url, request.encode(), {"Content-Type": "application/json"}
    )
    if token := os.environ.get(TOKEN_ENV_VAR, "").strip():
        if not token.isprintable():
            # The HTTP library would also reject the token, but leak it into the stored error.
            raise ValueError(f"{TOKEN_ENV_VAR} holds a control character")
        # A regular header would be forwarded on redirect, even to another host.
        http_request.add_unredirected_header("Authorization", f"Bearer {token}")
    try:
        response = urllib.request.urlopen(http_request, timeout=TIMEOUT_MS / 1000)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        return response.status, response.read().decode("utf-8", "replace")
