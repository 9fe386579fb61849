"""Parse entries from RSS and Atom documents with Spark's XML parser."""

from html.entities import name2codepoint

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledewire.functions.text import empty_to_null, strip
from ledewire.functions.times import default_event_time, parse_published

# Every element is declared as an array so that repeated elements do not break parsing.
_RSS_ITEM = "struct<title: array<string>, link: array<string>, pubDate: array<string>>"
_ATOM_LINK = "struct<_href: string, _rel: string>"
_ATOM_ENTRY = (
    f"struct<title: array<string>, link: array<{_ATOM_LINK}>, published: array<string>>"
)
_DOCUMENT = (
    f"channel array<struct<item: array<{_RSS_ITEM}>>>, entry array<{_ATOM_ENTRY}>"
)

_CDATA = r"<!\[CDATA\[.*?\]\]>"
_COMMENT = r"<!--.*?-->"
_XML_MISC = rf"(?:\s++|<\?.*?\?>|{_COMMENT})*+"
_DOCTYPE = r"(?:<!DOCTYPE[^>\[]*+(?:\[.*?\]\s*)?>)?"

# The parser ignores the root element's name and any trailing content, so these patterns check them.
# Both capture the name; the second only matches if the document ends with the root element.
_PROLOG = rf"(?s)^\ufeff?{_XML_MISC}{_DOCTYPE}{_XML_MISC}"
_ROOT_START = rf"{_PROLOG}<(rss|feed)(?=[\s/>])"
_COMPLETE_ROOT = rf"{_ROOT_START}(?:[^>]*/>|(?:[^<]++|{_CDATA}|{_COMMENT}|<(?!/\1\s*>))*+</\1\s*>){_XML_MISC}\z"

# Patterns that extract entries and their fields from malformed or RSS 1.0 documents.
_SALVAGEABLE_ROOT = rf"{_PROLOG}<(rss|feed|rdf:RDF)(?=[\s/>])"
_ENTRY_CONTENT = rf"(?s)<(?:item|entry)(?:\s[^>]*)?>((?:[^<]++|{_CDATA}|<(?!/?(?:item|entry)[\s/>]))*+)"
_COMPLETE_FIELD = (
    r"(?s)<(title|link|pubDate|published|dc:date|source|image)(?:\s[^>]*?)?"
    rf"(?:/>|>(?:[^<]++|{_CDATA}|<(?!/\1\s*>))*+</\1\s*>)"
)
_UP_TO_BARE_AMPERSAND = (
    rf"(?s)\G((?:[^<&]++|{_CDATA}|<|&(?:amp|lt|gt|quot|apos|#\d+|#x\p{{XDigit}}+);)*+)&"
)
_CONTROL_CHARACTER = r"[\x00-\x08\x0B\x0C\x0E-\x1F]"


def with_entries(polls: DataFrame) -> DataFrame:
    """Replace ``body`` with ``entries``, an array of ``(title, link, published)`` structs.

    Document order is preserved. ``entries`` is null if the body is not a well-formed RSS or Atom
    feed. Fields are decoded and stripped; missing or empty fields are null.
    """
    passthrough_cols = [column for column in polls.columns if column != "body"]
    documents = polls.select(
        *passthrough_cols,
        F.regexp_extract("body", _COMPLETE_ROOT, 1).alias("root"),
        _parse_document(F.col("body")).alias("document"),
    )
    return documents.select(
        *passthrough_cols,
        _extract_entries(F.col("root"), F.col("document")).alias("entries"),
    )


def explode_entries(feeds: DataFrame) -> DataFrame:
    """Explode ``entries`` into rows, adding a 1-based ``position`` and ``published_at``."""
    passthrough_cols = [column for column in feeds.columns if column != "entries"]
    # An inner explode would make Spark add a filter that parses every document again.
    entries = feeds.select(
        *passthrough_cols, F.posexplode_outer("entries").alias("index", "entry")
    )
    return entries.filter(F.col("index").isNotNull()).select(
        *passthrough_cols,
        (F.col("index") + 1).alias("position"),
        "entry.*",
        parse_published("entry.published").alias("published_at"),
    )


def parse_feed_entries(polls: DataFrame) -> DataFrame:
    """Return one row per entry of each well-formed ``body``, keeping the other columns."""
    return explode_entries(with_entries(polls))


def normalize_entries(entries: DataFrame, now: Column | str | None = None) -> DataFrame:
    """Convert entries to headlines, defaulting null text to ``""`` and null times to ``now``."""
    return entries.withColumns(
        {
            "title": F.coalesce("title", F.lit("")),
            "url": F.coalesce("link", F.lit("")),
            "ts": default_event_time("published_at", now),
        }
    ).drop("position", "link", "published", "published_at")


def salvage_entries(polls: DataFrame) -> DataFrame:
    """Recover entries from feeds that :func:`parse_feed_entries` rejects, with the same schema.

    Each entry is extracted and parsed separately, so a malformed entry does not affect the others.
    Bare ampersands are escaped, control characters removed, and named HTML entities in titles
    decoded. RSS 1.0 is also supported. Truncated fields become null, and entries with neither a
    title nor a link are dropped.
    """
    passthrough_cols = [column for column in polls.columns if column != "body"]
    parsed = with_entries(polls.withColumn("text", F.col("body")))
    rejected_text = F.when(F.col("entries").isNull(), F.col("text"))
    root = F.regexp_extract("text", _SALVAGEABLE_ROOT, 1)
    rejected = parsed.select(
        *passthrough_cols, rejected_text.alias("text"), root.alias("root")
    )
    entry_contents = F.regexp_extract_all("text", F.lit(_ENTRY_CONTENT))
    fragments = rejected.select(
        *passthrough_cols, "root", F.posexplode(entry_contents).alias("index", "piece")
    )
    fields = F.array_join(F.regexp_extract_all("piece", F.lit(_COMPLETE_FIELD), 0), "")
    sanitized_fields = F.regexp_replace(
        F.regexp_replace(fields, _CONTROL_CHARACTER, ""),
        _UP_TO_BARE_AMPERSAND,
        "$1&amp;",
    )
    rss_xml = F.format_string(
        "<rss><channel><item>%s</item></channel></rss>", sanitized_fields
    )
    atom_xml = F.format_string("<feed><entry>%s</entry></feed>", sanitized_fields)
    body = (
        F.when(F.col("root") == "rss", rss_xml)
        .when(F.col("root") == "feed", atom_xml)
        .when(
            F.col("root") == "rdf:RDF",
            F.regexp_replace(rss_xml, "(</?)dc:date", "$1pubDate"),
        )
    )
    original_position = (F.col("index") + 1).alias("place")
    single_entry_feeds = fragments.select(
        *passthrough_cols, original_position, body.alias("body")
    )
    return (
        parse_feed_entries(single_entry_feeds)
        .filter(F.col("title").isNotNull() | F.col("link").isNotNull())
        .withColumns(
            {"position": F.col("place"), "title": _decode_html_entities("title")}
        )
        .drop("place")
    )


def _decode_html_entities(text: str) -> Column:
    """Decode named HTML entities that XML does not define, such as ``&rsquo;``."""
    pairs = (
        f"&{name};={chr(code)}" for name, code in name2codepoint.items() if code > 127
    )
    entity_map = F.str_to_map(F.lit(",".join(pairs)), F.lit(","), F.lit("="))
    tokens = F.split(text, "(?=&)|(?<=;)")
    decoded = F.transform(tokens, lambda token: F.coalesce(entity_map[token], token))
    return empty_to_null(strip(F.array_join(decoded, "")))


def _parse_document(body: Column) -> Column:
    schema = f"{_DOCUMENT}, unreadable string"
    return F.from_xml(body, schema, {"columnNameOfCorruptRecord": "unreadable"})


def _extract_entries(root: Column, document: Column) -> Column:
    items = F.flatten(F.array_compact(document["channel"]["item"]))
    rss_entries = F.coalesce(F.transform(items, _rss_entry), F.array())
    atom_entries = F.coalesce(F.transform(document["entry"], _atom_entry), F.array())
    entries = F.when(root == "rss", rss_entries).when(root == "feed", atom_entries)
    return F.when(document["unreadable"].isNull(), entries)


def _rss_entry(item: Column) -> Column:
    return _build_entry(
        title=item["title"], link=item["link"], published=item["pubDate"]
    )


def _atom_entry(entry: Column) -> Column:
    def is_article_link(link: Column) -> Column:
        return link["_href"].isNotNull() & (
            link["_rel"].isNull() | (link["_rel"] == "alternate")
        )

    links = F.filter(entry["link"], is_article_link)["_href"]
    return _build_entry(title=entry["title"], link=links, published=entry["published"])


def _build_entry(**candidates: Column) -> Column:
    return F.struct(
        *(
            empty_to_null(strip(F.get(values, 0))).alias(name)
            for name, values in candidates.items()
        )
    )
