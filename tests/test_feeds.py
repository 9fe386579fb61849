"""Tests for feed parsing and ingestion. The malformed documents are synthetic test data."""

from collections import Counter

import pytest

from ledewire.operators.ingest import ingest
from ledewire.plans import feeds as jobs
from ledewire.sources.feeds import salvage_entries, with_entries
from ledewire.sources.fetchers import live_fetcher, build_recorded_fetcher
from ledewire.sources.headline_log import scan_headlines
from ledewire.sources.remote import fetch_payloads
from tests import brute_force
from tests.odd_rows import make_atom, make_rss
from tests.support import (
    assert_rows_equal,
    utc_timestamp,
    make_dataframe,
    read_records,
    rows,
)


def test_entries_match_standard_xml_parser(spark, data_dir):
    expected = [
        (poll["poll_id"], position, *entry)
        for poll in read_records(data_dir, "feed_polls")
        for position, entry in enumerate(
            brute_force.parse_feed_entries(poll["body"]) or [], start=1
        )
    ]
    assert_rows_equal(jobs.parse_feed_entries(spark, data_dir), expected)


def test_ingestion_emits_each_entry_once_per_registered_source(spark, data_dir):
    assert_rows_equal(
        jobs.ingest_feed_polls(spark, data_dir),
        brute_force.ingested_headlines(data_dir),
    )


def test_report_includes_entry_counts_and_errors(spark, data_dir):
    polls = brute_force.registered_polls(data_dir)
    totals = Counter()
    for poll, _, entries in polls:
        totals[poll["tick"]] += len(entries or [])
    report = jobs.ingest_report(spark, data_dir)
    expected = []
    for poll, source, entries in polls:
        tick, count = poll["tick"], len(entries or [])
        expected.append(
            (poll["poll_id"], source, tick, count, entries is None, totals[tick])
        )
    assert_rows_equal(report.drop("error"), expected)
    errors = dict(rows(report.select("poll_id", "error")))
    for poll, _, entries in polls:
        if poll["error"] is None and entries is None:
            assert errors[poll["poll_id"]]
        else:
            assert errors[poll["poll_id"]] == poll["error"]


def test_resumed_ingestion_matches_uninterrupted_run(spark, data_dir):
    expected = []
    by_source = brute_force.group_by(
        brute_force.ingested_headlines(data_dir), lambda row: row[1]
    )
    for source, headlines in by_source.items():
        *_, urls, times = zip(*headlines)
        expected.append(
            (source, len(headlines), len(set(urls)), min(times), max(times))
        )
    assert_rows_equal(jobs.ingest_resume(spark, data_dir), expected)


def test_pipeline_summarises_top_feed_keywords(spark, data_dir):
    headlines = brute_force.ingested_headlines(data_dir)
    counts = Counter(
        word for row in headlines for word in brute_force.extract_keywords(row[2])
    )
    top_keywords = ", ".join(
        sorted(counts, key=lambda word: (-counts[word], word))[:10]
    )
    (result,) = jobs.feeds_to_summary(spark, data_dir).collect()
    assert result[:3] == (len(headlines), top_keywords, "unconfigured")
    assert top_keywords in result.summary


def test_only_well_formed_rss_and_atom_documents_are_parsed(spark):
    item = "<title>T</title>"
    expected_counts = {
        "<rss/>": 0,
        "<feed></feed>": 0,
        '\ufeff<?xml version="1.0"?><!-- a --><!DOCTYPE rss SYSTEM "a.dtd">'
        + make_rss(item): 1,
        make_rss(item + item, "<title><![CDATA[</rss>]]></title>"): 2,
        make_rss("<title><![CDATA[</rss><rss>]]></title><!-- </rss> -->"): 1,
        make_rss(item) + "junk": None,
        make_rss(item) + "junk</rss>": None,
        make_rss(item) + make_rss(item): None,
        make_rss("<title>a & b</title>"): None,
        make_rss("<title>a</b>"): None,
        '<!DOCTYPE rss [<!ENTITY e SYSTEM "file:///absent">]>'
        + make_rss("<title>&e;</title>"): None,
        f"<html><channel><item>{item}</item></channel></html>": None,
        "<rss><channel><item>": None,
    }
    documents = make_dataframe(
        spark, [(body, body) for body in expected_counts], "text string, body string"
    )
    assert (
        dict(rows(with_entries(documents).selectExpr("text", "array_size(entries)")))
        == expected_counts
    )


@pytest.mark.parametrize(
    ("body", "recovered"),
    [
        (make_rss("<title>Fine</title>"), []),
        ("<html><item><title>No feed</title></item>", []),
        (
            "<rss><channel><item><title>A</title></item><item><title>B</title><link>https://cut",
            [(1, "A", None), (2, "B", None)],
        ),
        ("<rss><channel><item><title><![CDATA[Cut", []),
        (
            make_rss(
                "<title>R&D &amp; <![CDATA[Q&A</item>]]> $1\x00</title><link>u?a=1&b=2</link>"
            ),
            [(1, "R&D & Q&A</item> $1", "u?a=1&b=2")],
        ),
        (
            make_rss(
                "<title>Lost <b></title>",
                "<description><br></description><title>Kept</title>",
            ),
            [(2, "Kept", None)],
        ),
        (
            make_atom(
                '<source><title>S</title></source><title>A & B</title><link href="a"/>'
            ),
            [(1, "A & B", "a")],
        ),
    ],
)
def test_salvage_recovers_intact_fields(spark, body, recovered):
    salvaged = salvage_entries(make_dataframe(spark, [(body,)], "body string"))
    assert rows(salvaged.select("position", "title", "link")) == recovered


def test_salvage_handles_rss_1_and_html_named_entities(spark):
    title = "<title>&nbsp;It&rsquo;s R&D &madeup; caf&eacute;</title>"
    item = f'<item rdf:about="a">{title}<dc:date>2024-01-01T10:00:00Z</dc:date></item>'
    body = f"<rdf:RDF><channel><title>Own</title><items/></channel>{item}</rdf:RDF>"
    salvaged = salvage_entries(make_dataframe(spark, [(body,)], "body string"))
    expected = [("It’s R&D &madeup; café", utc_timestamp("10:00"))]
    assert rows(salvaged.select("title", "published_at")) == expected


def test_salvage_recovers_complete_entries_from_truncated_feed(spark, data_dir):
    valid_polls = [
        p
        for p in read_records(data_dir, "feed_polls")
        if brute_force.parse_feed_entries(p["body"])
    ]
    truncated = {
        poll["poll_id"]: poll["body"][: len(poll["body"]) * 3 // 4]
        for poll in valid_polls
    }
    complete_counts = {
        poll_id: body.count("</item>") + body.count("</entry>")
        for poll_id, body in truncated.items()
    }
    salvaged = rows(
        salvage_entries(
            make_dataframe(spark, truncated.items(), "poll_id bigint, body string")
        )
    )
    expected = [
        (poll["poll_id"], position, *entry)
        for poll in valid_polls
        for position, entry in enumerate(
            brute_force.parse_feed_entries(poll["body"]), start=1
        )
        if position <= complete_counts[poll["poll_id"]] and any(entry[:2])
    ]
    assert_rows_equal(
        [row for row in salvaged if row[1] <= complete_counts[row[0]]], expected
    )


def test_ingestion_writes_entries_salvaged_from_malformed_feed(spark, tmp_path):
    malformed_feed = make_rss("<title>Q&A</title><link>a</link>")
    polls = [
        (1, 0, "f", utc_timestamp("10:00"), None, make_rss("<title>Whole</title>")),
        (2, 1, "f", utc_timestamp("11:00"), None, malformed_feed),
        (3, 2, "f", utc_timestamp("12:00"), "refused", malformed_feed),
    ]
    registry = make_dataframe(spark, [("alpha", "f")], "feed_registry")
    fetch = build_recorded_fetcher(make_dataframe(spark, polls, "feed_polls"))
    ingest(registry, fetch, str(tmp_path), salvage=True)
    assert rows(scan_headlines(spark, str(tmp_path))) == [
        ("alpha", "Q&A", "a", utc_timestamp("11:00")),
        ("alpha", "Whole", "", utc_timestamp("10:00")),
    ]


def test_feed_yield_counts_polls_with_new_links(spark, data_dir):
    polls = sorted(
        read_records(data_dir, "feed_polls"),
        key=lambda p: (p["fetched_at"], p["poll_id"]),
    )
    expected = []
    for url, feed_polls in brute_force.group_by(
        polls, lambda poll: poll["url"]
    ).items():
        parsed = (
            brute_force.parse_feed_entries(poll["body"])
            for poll in feed_polls
            if poll["error"] is None
        )
        valid_feeds = [entries for entries in parsed if entries is not None]
        seen_links, polls_with_new_links = set(), 0
        for entries in valid_feeds:
            links = {link for _, link, _, _ in entries if link}
            polls_with_new_links += bool(links - seen_links)
            seen_links |= links
        expected.append(
            (
                url,
                len(valid_feeds),
                polls_with_new_links,
                sum(map(len, valid_feeds)),
                len(seen_links),
            )
        )
    assert_rows_equal(jobs.feed_yield(spark, data_dir), expected)


def test_live_ingestion_tolerates_failed_feed_and_is_idempotent(spark, tmp_path):
    declaration = '<?xml version="1.0" encoding="ISO-8859-1"?>'
    documents = {
        "latin": (declaration + make_rss("<title>Café</title>")).encode("latin-1"),
        "wide": make_rss("<title>Zürich</title>").encode("utf-16"),
        "plain": make_rss("<title>Øre</title>").encode(),
    }
    registry = make_dataframe(
        spark, [(url.title(), url) for url in [*documents, "dead"]], "feed_registry"
    )
    log_dir = f"{tmp_path}/log"
    report_dir = f"{tmp_path}/reports"
    for _ in range(2):
        ingest(
            registry,
            live_fetcher(7, lambda url: documents[url]),
            log_dir,
            report_dir,
            batch="7",
        )

    ingested = (
        scan_headlines(spark, log_dir)
        .filter("ts is not null")
        .select("source", "title")
    )
    assert rows(ingested) == [("Latin", "Café"), ("Plain", "Øre"), ("Wide", "Zürich")]
    failures = spark.read.parquet(report_dir).filter("failed")
    assert rows(failures.select("source", "tick", "error", "batch_total")) == [
        ("Dead", 7, "KeyError: 'dead'", 3)
    ]


def test_downloads_never_read_local_files(spark):
    (result,) = fetch_payloads(
        make_dataframe(spark, [(f"file://{__file__}",)], "url string")
    ).collect()
    assert result.content is None and "Not a web address" in result.error
