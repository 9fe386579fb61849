"""Tests for column expressions using hand-picked values."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from ledewire.functions import keywords, text, times
from ledewire.operators.keywords import (
    drop_short_words,
    drop_stop_words,
    explode_keywords,
)
from tests.support import utc_timestamp, make_dataframe, rows, settings

CASES = {
    text.strip: {"\xa0\t a  b \u2003\n": "a  b", " ": "", "\u200bx": "\u200bx"},
    text.to_number: {
        **{"+4": 4.0, ".5": 0.5, "7.": 7.0, "1e1": 10.0, " -2.5 ": -2.5},
        **dict.fromkeys(
            ["", ".", "NaN", "Infinity", "1e999", "1d", "0x1A", "3,5", "1\n", "٣"]
        ),
    },
    times.parse_published: {
        "Mon, 01 Jan 2024 10:00:00 GMT": utc_timestamp("10:00"),
        "1 Jan 24 10:00 -0330": utc_timestamp("13:30"),
        "Mon, 1 Jan 2024 02:00:07 PDT": utc_timestamp("09:00:07"),
        "2024-01-01T12:00:00.999+02:00": utc_timestamp("10:00"),
        "2024-01-01T10:00Z": utc_timestamp("10:00"),
        "2024-01-01 12:00+02": utc_timestamp("10:00"),
        "Monday, 1  January 2024 9:05:00 +01:00": utc_timestamp("08:05"),
        "mon, 01 jan 2024 05:00:00 est": utc_timestamp("10:00"),
        "1969-12-31T23:59:59.5Z": datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),
        "1 Jan 99 00:00 UT": datetime(2099, 1, 1, tzinfo=UTC),
        **dict.fromkeys(
            [
                "",
                "yesterday",
                "2024",
                "31 Jun 2024 10:00:00 GMT",
                "1 Jan 2024 24:00:00 GMT",
                "1 Jan 2024 10:00:60 GMT",
                "1 Jan 2024 10:00:00 XYZ",
                "1 Junk 2024 10:00:00 GMT",
                "2023-02-29T10:00:00Z",
                "2024-01-01T25:00:00Z",
                "0000-01-01T00:00:00Z",
            ]
        ),
    },
    times.parse_compact_time: {
        "20240101101500": utc_timestamp("10:15"),
        **dict.fromkeys(
            ["20241301000000", "2024010110150", "20240101101560", " 20240101101500"]
        ),
    },
    times.parse_compact_date: {
        "20240229": date(2024, 2, 29),
        "20230229": None,
        "2024011": None,
    },
    keywords.extract_keywords: {
        "Zürich DON'T covid-19s of": ["rich", "don", "covid"],
        "": [],
    },
    keywords.distinct_keywords: {"The storm, a STORM and oil": ["oil", "storm"]},
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_column_functions_return_expected_values(spark, function, ansi):
    expected = {None: None, **CASES[function]}
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        df = make_dataframe(spark, [(value,) for value in expected], "value string")
        assert dict(rows(df.select("value", function("value")))) == expected


def test_hour_and_date_truncation_use_utc(spark):
    end_of_day = utc_timestamp("23:59:59.999999")
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 1, tzinfo=UTC)
    df = make_dataframe(spark, [(end_of_day,), (pre_epoch,)], "ts timestamp")
    assert rows(df.select(times.utc_hour("ts"), times.utc_date("ts"))) == [
        (datetime(1969, 12, 31, 23, tzinfo=UTC), date(1969, 12, 31)),
        (utc_timestamp("23:00"), date(2024, 1, 1)),
    ]


def test_parse_json_object_requires_single_complete_object(spark):
    # Synthetic malformed JSON.
    trailing_data = ['{"a": 1} x', '{"a": 1}]', '{"a": 1}, {}', '{"a": 1}, {"a": 2}]']
    invalid = [*trailing_data, '{"a": 1', "[{}]", "1", "null", '{"a": NaN}']
    df = make_dataframe(
        spark, [(value,) for value in [*invalid, "{}", ' {"a": 1} ']], "value string"
    )
    parsed = df.select(text.parse_json_object("value", "a int").alias("parsed"))
    assert rows(parsed.filter(F.col("parsed").isNotNull()).select("parsed.a")) == [
        (1,),
        (None,),
    ]


def test_contains_word_respects_word_boundaries(spark):
    cases = [
        ("iran", "iran", True),
        ("in iran, talks", "iran", True),
        ("tirana", "iran", False),
        ("tirana and iran's bid", "iran", True),
        ("éiran iran2", "iran", False),
        ("(c++) rises", "c++", True),
        ("c++x", "c++", False),
    ]
    is_match = text.contains_word(F.col("title"), F.col("name"))
    df = make_dataframe(spark, cases, "title string, name string")
    assert rows(df.select("title", "name", is_match)) == sorted(cases)


def test_keyword_filters_are_configurable(spark):
    words = explode_keywords(
        make_dataframe(spark, [("UN to sign the deal",)], "title string"), min_length=2
    )
    assert rows(drop_stop_words(words, ["to", "sign"])) == [
        ("deal",),
        ("the",),
        ("un",),
    ]
    assert rows(drop_short_words(words, min_length=4)) == [("deal",), ("sign",)]
