"""Tests for summary requests, model calls and fallbacks. All responses and tokens are fake."""

import io
import json
import urllib.error
import urllib.request
import urllib.response
import uuid
from collections import Counter

import pytest

from ledewire.operators import summaries
from ledewire.plans import summaries as jobs
from ledewire.sources import model_clients
from tests import brute_force
from tests.odd_rows import make_chat_response
from tests.support import make_dataframe, read_records, rows, settings


def test_requests_are_valid_json_with_digest_appended_to_prompt(spark, data_dir):
    digests = {
        row["list_id"]: ", ".join(non_null_keywords[:15])
        for row in read_records(data_dir, "keyword_lists")
        if (
            non_null_keywords := [
                word for word in row["keywords"] or [] if word is not None
            ]
        )
    }
    result = rows(jobs.summary_requests(spark, data_dir))
    assert [row[:2] for row in result] == sorted(digests.items())
    for _, digest, request in result:
        assert json.loads(request) == {
            "model": "gpt-4o-mini",
            "max_tokens": 150,
            "temperature": 0.7,
            "messages": [{"role": "user", "content": summaries.PROMPT + digest}],
        }


def test_prompt_includes_formatting_rules():
    for rule in (
        "one paragraph",
        "at most 80 words",
        "three named storylines",
        "no bullet",
    ):
        assert rule in summaries.PROMPT


@pytest.mark.parametrize(
    ("content", "obedient"), [("Calm day.", True), ("- one\n- two", False)]
)
def test_summary_jobs_return_configured_model_response(
    spark, odd_dir, content, obedient
):
    body = make_chat_response(content)
    client = model_clients.build_http_client(
        lambda request: (200 if json.loads(request)["model"] == "own" else 404, body)
    )
    with settings(spark, {summaries.MODEL_SETTING: "own"}):
        narrative = jobs.narrative_summary(spark, odd_dir, client)
        briefings = jobs.hourly_briefings(spark, odd_dir, client).filter("digest != ''")
    assert rows(narrative.drop("digest")) == [("model", content, obedient)]
    assert rows(briefings.select("kind", "summary").distinct()) == [("model", content)]


def test_calls_model_once_per_keyword_list_and_falls_back_on_failure(spark, tmp_path):
    def fake_post(request):
        word = json.loads(request)["messages"][0]["content"].split()[-1]
        (tmp_path / uuid.uuid4().hex).write_text(word)
        body = '{"choices": [{"message": {"content": " Calm. "}}]}'
        return {"fine": (200, body), "busy": (429, body), "garbled": (200, "<html>")}[
            word
        ]

    words = ["busy", "down", "fine", "garbled"]
    keyword_lists = make_dataframe(
        spark,
        [([word],) for word in words] + [([],), (None,)],
        "keywords array<string>",
    )
    result = summaries.summarize_digests(
        keyword_lists, model_clients.build_http_client(fake_post)
    )
    for _ in range(2):
        assert rows(result.select("digest", "kind", "summary")) == [
            ("", "waiting", summaries.WAITING_MESSAGE),
            ("", "waiting", summaries.WAITING_MESSAGE),
            ("busy", "fallback", "Current coverage centres on busy."),
            ("down", "fallback", "Current coverage centres on down."),
            ("fine", "model", "Calm."),
            ("garbled", "fallback", "Current coverage centres on garbled."),
        ]
    assert sorted(call_file.read_text() for call_file in tmp_path.iterdir()) == words


def test_narrative_falls_back_to_top_keywords_without_model_response(spark, data_dir):
    titles = (row["title"] for row in read_records(data_dir, "headlines"))
    counts = Counter(
        word for title in titles for word in brute_force.extract_keywords(title)
    )
    digest = ", ".join(sorted(counts, key=lambda word: (-counts[word], word))[:10])
    fallback_summary = summaries.FALLBACK_SUMMARY_TEMPLATE % digest

    unconfigured_row = (
        digest,
        "unconfigured",
        fallback_summary + summaries.SETUP_HINT,
        False,
    )
    assert rows(jobs.narrative_summary(spark, data_dir)) == [unconfigured_row]
    with settings(spark, {model_clients.URL_SETTING: "no address"}):
        fallback_rows = rows(jobs.narrative_summary(spark, data_dir))
    assert fallback_rows == [(digest, "fallback", fallback_summary, False)]


def test_chat_request_sends_bearer_token_and_returns_http_error(monkeypatch):
    def fake_urlopen(request, timeout):
        assert (request.get_method(), request.data, timeout) == ("POST", b"{}", 15)
        assert request.get_header("Authorization") == "Bearer made-up"
        raise urllib.error.HTTPError(
            request.full_url, 429, "Busy", {}, io.BytesIO(b"later")
        )

    monkeypatch.setenv(model_clients.TOKEN_ENV_VAR, "made-up")
    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert model_clients.post_chat_request("https://model.example/chat", "{}") == (
        429,
        "later",
    )


def test_chat_request_returns_response_and_omits_token_on_redirect(monkeypatch):
    def fake_urlopen(request, timeout):
        redirect = urllib.request.HTTPRedirectHandler().redirect_request
        redirected_request = redirect(
            request, None, 302, "Found", {}, "http://elsewhere.example/"
        )
        assert request.has_header(
            "Authorization"
        ) and not redirected_request.has_header("Authorization")
        return urllib.response.addinfourl(
            io.BytesIO("é".encode()), {}, request.full_url, 200
        )

    monkeypatch.setenv(model_clients.TOKEN_ENV_VAR, "made-up")
    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert model_clients.post_chat_request("https://model.example/chat", "{}") == (
        200,
        "é",
    )
