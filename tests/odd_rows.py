"""A small dataset of edge cases.

All rows are synthetic test data, including the model responses and the corrupted documents.
"""

import io
import json
import zipfile
from datetime import UTC, datetime

from ledewire.schemas import EVENT_COLUMNS
from tests.support import utc_timestamp


def make_rss(*items: str) -> str:
    entries = "".join(f"<item>{item}</item>" for item in items)
    return (
        f'<rss xmlns:media="urn:m"><channel><title>Own</title>{entries}</channel></rss>'
    )


def make_atom(*entries: str) -> str:
    content = "".join(f"<entry>{entry}</entry>" for entry in entries)
    return f'<?xml version="1.0"?>\n<feed xmlns="http://www.w3.org/2005/Atom">{content}</feed>\n'


def make_event_line(**fields: str) -> str:
    return "\t".join(fields.get(column, "") for column in EVENT_COLUMNS)


def make_zip(*members: str | bytes, method: int = zipfile.ZIP_DEFLATED) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as archive:
        for index, member in enumerate(members):
            archive.writestr(f"{9 - index}.csv", member)
    return buffer.getvalue()


def make_chat_response(content) -> str:
    return json.dumps(
        {"choices": [{"message": {"content": text}} for text in (content, "2")]}
    )


def make_event(
    event_id,
    actor1,
    actor2,
    location,
    country,
    tone,
    date_added="20240101100000",
    **overrides,
) -> dict:
    return {
        "globaleventid": event_id,
        "sqldate": "20240101",
        "actor1name": actor1,
        "actor2name": actor2,
        "actiongeo_fullname": location,
        "actiongeo_countrycode": country,
        "avgtone": tone,
        "dateadded": date_added,
        **overrides,
    }


LONG_TITLE = " ".join(a + b + c for a in "bcdfg" for b in "aeiou" for c in "klmnpr")
_ACCENTED_TITLE = "Café in Zürich says COVID-19 is over, don't"

HEADLINES = [
    (
        "alpha",
        "Storm hits Paris as storm season starts",
        "u1",
        utc_timestamp("10:05"),
        utc_timestamp("10:06"),
    ),
    (
        "alpha",
        "Oil prices rise in Iran",
        "u2",
        utc_timestamp("10:59:59"),
        utc_timestamp("11:00"),
    ),
    (
        "alpha",
        "Oil prices rise in Iran",
        "u2",
        utc_timestamp("10:59:59"),
        utc_timestamp("11:00"),
    ),
    (
        "alpha",
        "Oil prices soar in Iran",
        "u2",
        utc_timestamp("10:59:59"),
        utc_timestamp("12:00"),
    ),
    (
        "alpha",
        "Oil prices rise in Iran",
        "u2",
        utc_timestamp("10:59:59"),
        utc_timestamp("12:00:00.000001"),
    ),
    ("alpha", None, "u2", None, utc_timestamp("09:00", day=2)),
    (
        "beta",
        "Tirana hosts oil talks",
        "u3",
        utc_timestamp("12:59:59"),
        utc_timestamp("13:00"),
    ),
    (
        "beta",
        "\xa0OIL PRICES SOAR IN IRAN\t",
        "u3",
        utc_timestamp("14:59:59.000001"),
        utc_timestamp("15:00"),
    ),
    (
        "beta",
        _ACCENTED_TITLE,
        "u4",
        utc_timestamp("11:30:00.123456"),
        utc_timestamp("15:00"),
    ),
    (
        "Beta",
        "Tirana hosts oil talks",
        "u10",
        utc_timestamp("12:59:59"),
        utc_timestamp("15:00"),
    ),
    (
        "gamma",
        "France, Iran, China and India sign oil deal",
        "u5",
        utc_timestamp("15:00"),
        utc_timestamp("15:01"),
    ),
    ("gamma", "", "", utc_timestamp("15:10"), utc_timestamp("15:10")),
    ("gamma", "   ", "u6", utc_timestamp("13:10"), utc_timestamp("15:11")),
    (
        "gamma",
        ' the  Paris, France "quote" \\ line\nbreak 📈 ',
        "u7",
        utc_timestamp("12:59"),
        utc_timestamp("15:11"),
    ),
    (
        "gamma",
        "Before the epoch",
        "u11",
        datetime(1969, 12, 31, 23, 30, tzinfo=UTC),
        utc_timestamp("09:00"),
    ),
    (
        "gamma",
        "At the epoch",
        "u12",
        datetime(1970, 1, 1, tzinfo=UTC),
        utc_timestamp("09:00"),
    ),
    (None, "The new year", "u8", None, utc_timestamp("09:00")),
    (None, "Zebra c++ (50%) one", "u8", utc_timestamp("08:00"), utc_timestamp("09:00")),
    (None, None, "u8", utc_timestamp("08:00"), utc_timestamp("09:00")),
    (None, None, None, None, utc_timestamp("09:00")),
    (
        "beta",
        LONG_TITLE,
        None,
        utc_timestamp("01:00", day=2),
        utc_timestamp("02:00", day=2),
    ),
    (
        "alpha",
        "Storm hits Paris as storm season starts",
        "u1",
        utc_timestamp("10:05"),
        utc_timestamp("03:00", day=2),
    ),
    (
        "alpha",
        "Storm \U0001f300 leaves India",
        "u1",
        utc_timestamp("05:00", day=3),
        utc_timestamp("06:00", day=3),
    ),
    (
        "alpha",
        "Storm ～ leaves India",
        "u1",
        utc_timestamp("05:00", day=3),
        utc_timestamp("06:00", day=3),
    ),
    ("beta", None, "u9", utc_timestamp("08:00", day=3), utc_timestamp("07:00", day=3)),
]

WORLD_EVENTS = [
    make_event(
        "1",
        "FRANCE",
        " IRAN ",
        "Paris, France",
        "FR",
        "2.0",
        numarticles="3",
        sourceurl="u2",
    ),
    make_event(
        "1",
        "FRANCE",
        " IRAN ",
        "Paris, France",
        "FR",
        "2.0",
        numarticles="3",
        sourceurl="u2",
    ),
    make_event(
        "2",
        "IRAN",
        "US",
        "Tehran, Iran",
        "IR",
        "-4.",
        "20240101110000",
        goldsteinscale="+4",
    ),
    make_event(
        "3", "CHINA", None, "India", "IN", "bad", "20240101130000", sourceurl="u2"
    ),
    make_event(
        "4",
        None,
        "FRANCE",
        "Paris, France",
        "FR",
        " -1e0 ",
        "20240101150030",
        numarticles="1",
    ),
    make_event("5", "ONE", "one", None, None, "9.0", "20241301000000", sourceurl="u1"),
    make_event(
        "6", "IRAN", "CHINA", "India", "IR", "NaN", "20240101150030", numarticles="0"
    ),
    make_event(
        "7",
        "C++ (50%)",
        "\xa0Zürich\t",
        "  ",
        "NA",
        "1e999",
        "20240101083000",
        sourceurl="",
    ),
    make_event("8", None, None, None, "fr", "1d", "20240102000000", sqldate="20240230"),
    make_event(
        None, "RAN", "FRANCE", "Iran", "IR", ".5", "20240101095960", sqldate="2024011"
    ),
    make_event(
        "9", "INDIA", "IRAN", None, "IN", None, "20240103060000", sourceurl="u1"
    ),
]

FEED_REGISTRY = [("alpha", "f1"), ("alias", "f1"), ("beta", "f2"), ("idle", "f3")]
_FULL_RSS = make_rss(
    "<title><![CDATA[A & <b>B</b> storm]]></title><link> u1 </link>"
    "<pubDate>Mon, 01 Jul 2024 10:00:00 EST</pubDate>",
    "<media:title>Picture</media:title><link>u2</link><pubDate>1 Jan 24 09:05 +0530</pubDate>",
    "<title>C &amp; D&#x27;s\n storm</title><pubDate>Mon, 31 Jun 2024 10:00:00 GMT</pubDate>",
    "<title/><pubDate>junk</pubDate>",
    "",
)
_FULL_ATOM = make_atom(
    '<title type="text">Talks</title><link rel="self" href="s"/><link href="a"/>'
    "<published>2024-01-01T12:00:00.999+02:00</published>",
    '<title> </title><link rel="alternate" href="b"/><updated>2024-01-01T00:00:00Z</updated>',
)
FEED_POLLS = [
    (1, 0, "f1", utc_timestamp("10:00:00.000007"), None, _FULL_RSS),
    (2, 0, "f2", utc_timestamp("10:00:01"), None, _FULL_ATOM),
    (3, 0, "retired", utc_timestamp("10:00:02"), None, _FULL_RSS),
    (4, 1, "f1", utc_timestamp("11:00"), "timed out", None),
    (5, 1, "f2", utc_timestamp("11:00"), None, "<html><body><item/></body></html>"),
    (7, 2, "f1", utc_timestamp("12:00"), None, _FULL_RSS[:-40]),
    (6, 2, "f1", utc_timestamp("12:00"), None, None),
    (8, 2, "f2", utc_timestamp("12:00"), "refused", _FULL_ATOM),
    (9, 4, "f1", utc_timestamp("13:00"), None, make_rss()),
    (10, 4, "f2", utc_timestamp("13:00"), "", None),
    (11, 5, "f1", utc_timestamp("14:00"), None, ""),
    (12, 5, "f1", utc_timestamp("15:00"), None, _FULL_RSS + "<script/>"),
    (13, 6, "f1", utc_timestamp("16:00"), None, _FULL_RSS + "<!-- cached -->\n"),
    (14, 6, "f2", utc_timestamp("16:00"), "refused", None),
    (15, 6, "dead", utc_timestamp("16:00"), "refused", None),
]

_LINES = [
    '{"source": "alpha", "title": "Oil in Iran", "url": "u2", "ts": "2024-01-01T10:59:59+00:00"}',
    '{"source": "alpha", "title": "Oil in Iran", "url": "u2", "ts": "2024-01-01T10:59:59+00:00"}',
    '{"ts": "2024-01-01T23:30:00.123456-05:00", "title": "Caf\\u00e9 a\\tb x", "meta": {"url": 1}}',
    '{"source": "", "Title": "wrong case", "url": null, "ts": "2024-02-30T10:00:00Z"}',
    ' {"source": "beta", "title": "France \\"one\\" bloc", "ts": "now"} ',
    '{"source": "cut", "title": "off',
    '{"source": "followed"} by text',
    '[{"source": "in a list"}]',
    "{'source': 'single quotes'}",
    "null",
    "{}",
    "",
    " \t\xa0",
]
LOG_LINES = [
    (index, f"batch_{index // 4}.json", line) for index, line in enumerate(_LINES)
]

_EXPORT = "\r\n".join(
    [
        make_event_line(
            globaleventid="1",
            actor1name="IRAN",
            avgtone="1",
            dateadded="20240101100000",
        ),
        make_event_line(
            globaleventid="2", actiongeo_countrycode="FR", dateadded="20230101100000"
        ),
        make_event_line(
            globaleventid="20",
            actor1name='"A\tB"',
            actiongeo_countrycode="FR",
            avgtone="3",
        ),
        make_event_line(
            globaleventid="20",
            actor2name='"""ONE"" BLOC"',
            actiongeo_countrycode='"NA"',
        ),
        make_event_line(
            globaleventid="21", actor1name='12" CLUB', eventcode="010", avgtone="nan"
        ),
        make_event_line(
            globaleventid="22", actor1name='"UNCLOSED', actiongeo_countrycode="IR"
        ),
        make_event_line(globaleventid="23", actiongeo_countrycode="IR") + "\textra",
        make_event_line(globaleventid="24", actiongeo_countrycode="IR", avgtone="1d")[
            :-1
        ],
        "",
        "   ",
        "\t",
        "25\tlone\rreturn\r",
    ]
)
_UNCOMPRESSED_ZIP = make_zip("checksum\n", method=zipfile.ZIP_STORED)
_ARCHIVES = {
    "good.export.zip": make_zip(_EXPORT, "second member"),
    "unnamed.export.zip": make_zip(
        make_event_line(actiongeo_countrycode="FR", avgtone="-7") + "\n"
    ),
    "empty.EXPORT.zip": make_zip(""),
    "null.export.zip": None,
    "text.export.zip": b"no zip",
    "cut.export.zip": _UNCOMPRESSED_ZIP[:-30],
    "hollow.export.zip": make_zip(),
    "checksum.export.zip": _UNCOMPRESSED_ZIP.replace(b"checksum", b"checksun"),
    "latin.export.zip": make_zip(b"fine\n\xff\n"),
}
EXPORT_ARCHIVES = [
    (url, utc_timestamp(f"1{n}:00"), body)
    for n, (url, body) in enumerate(_ARCHIVES.items())
]
_MANIFEST_BODIES = [
    None,
    "",
    "export only\n1 export\nexport.zip\n1 a mentions.zip export.zip",
    "1 a lost.export.zip",
    *(f"1 a {url}\n" for url in _ARCHIVES if url != "unnamed.export.zip"),
    "1 a mentions.zip\r\n \t2\tb   good.export.zip more\r\n3 c text.export.zip\r\n",
]
EXPORT_MANIFESTS = [
    (index, utc_timestamp(f"10:{index:02}"), body)
    for index, body in enumerate(_MANIFEST_BODIES)
]

_KEYWORD_LIST_CASES = [
    None,
    [],
    [None],
    [""],
    [None, *"abcdefghijklmnop"],
    ['"q"', "100%s", "\\", "a\nb", "é"],
]
_REPLY_CASES = [
    (200, 1, make_chat_response("to an empty list")),
    (200, 1, None),
    (200, 1, make_chat_response("x") + " trailing"),
    (200, 15000, make_chat_response("\xa0 hi \n")),
    (399, 1, make_chat_response("")),
    (200, 15001, make_chat_response("slow")),
    (400, 1, make_chat_response("One.\n- two")),
    (None, 1, make_chat_response("• dropped")),
    (200, 1, make_chat_response(42)),
    (200, 1, make_chat_response("42")),
    (200, 1, make_chat_response(None)),
    (200, 1, make_chat_response({"text": "nested"})),
    (200, 1, make_chat_response("cut")[:-1]),
    (200, 1, '{"choices": []}'),
    (200, 1, '{"choices": "none"}'),
    (200, 1, '{"choices": [{"message": {"content": "first"}}, 7]}'),
    (200, 1, make_chat_response("word\xa0" * 80)),
    (200, 1, make_chat_response("word-word " * 81)),
]
KEYWORD_LISTS = [
    (n, utc_timestamp("10:00"), (_KEYWORD_LIST_CASES + [["oil", "oil"]] * 20)[n])
    for n in range(20)
]
MODEL_REPLIES = [(list_id, *reply) for list_id, reply in enumerate(_REPLY_CASES)]

TABLES = {
    "feed_registry": FEED_REGISTRY,
    "feed_polls": FEED_POLLS,
    "log_lines": LOG_LINES,
    "headlines": HEADLINES,
    "export_manifests": EXPORT_MANIFESTS,
    "export_archives": EXPORT_ARCHIVES,
    "world_events": WORLD_EVENTS,
    "keyword_lists": KEYWORD_LISTS,
    "model_replies": MODEL_REPLIES,
}

# Tables with every nullable column set to null.
NULL_TABLES = {
    "feed_registry": [("alpha", "f1")],
    "feed_polls": [(poll_id, 0, "f1", utc_timestamp("10:00")) for poll_id in range(2)],
    "log_lines": [(0, "batch_0.json", "")],
    "headlines": [{"polled_at": utc_timestamp("10:00")}] * 9,
    "export_manifests": [(0, utc_timestamp("10:00"))],
    "export_archives": [("null.export.zip", utc_timestamp("10:00"))],
    "world_events": [{}] * 2,
    "keyword_lists": [(0, utc_timestamp("10:00"))],
    "model_replies": [(0, None, 0)],
}
