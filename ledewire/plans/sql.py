"""DuckDB SQL fragments shared by the jobs' queries."""

from ledewire.functions.keywords import STOP_WORDS

WHITE_SPACE = r"\t-\r\x{85}\p{Z}"


def strip(expr: str) -> str:
    """Build SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$', '', 'g')"


def parse_number(expr: str) -> str:
    """Build SQL that parses a decimal string as a finite double, or null if invalid."""
    is_decimal = (
        rf"regexp_full_match({expr}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
    )
    value = f"try_cast({expr} AS DOUBLE)"
    return f"CASE WHEN {is_decimal} AND isfinite({value}) THEN {value} END"


def name(expr: str) -> str:
    """Build SQL that trims and lowercases an entity name, or null if under three characters."""
    return f"CASE WHEN length({strip(expr)}) > 2 THEN lower({strip(expr)}) END"


def explode_keywords(table: str) -> str:
    """Build SQL that explodes ``table`` to one row per keyword occurrence, in column ``word``."""
    return f"""(
        FROM (SELECT *, unnest(regexp_extract_all(lower(title), '[a-z]{{3,}}')) AS word
              FROM {table})
        WHERE word NOT IN {STOP_WORDS}
    )"""


def live_counts_query(table: str) -> str:
    """Build SQL that counts the headlines in ``table`` by source, by hour and by keyword."""
    return f"""
        SELECT 'by_source' AS table_name, source AS item, NULL::TIMESTAMP AS hour, count(*) AS count
        FROM {table} GROUP BY source
        UNION ALL
        SELECT 'by_window', NULL, date_trunc('hour', ts), count(*)
        FROM {table} WHERE ts IS NOT NULL GROUP BY 3
        UNION ALL
        SELECT 'top_words', word, NULL, count(*) FROM {explode_keywords(table)} GROUP BY word
    """


# Headlines with timezone-naive UTC timestamps, publish hour, poll date and a row ID.
HEADLINES = """(
    SELECT source, title, url, timezone('UTC', h.ts) AS ts,
           timezone('UTC', h.polled_at) AS polled_at,
           date_trunc('hour', timezone('UTC', h.ts)) AS hour,
           timezone('UTC', h.polled_at)::DATE AS day, row_number() OVER () AS id
    FROM headlines h
)"""
KEYWORDS = explode_keywords(HEADLINES)

# Events with country, parsed numeric columns, publish timestamp and a row ID.
EVENTS = rf"""(
    SELECT *, actiongeo_countrycode AS country, {parse_number("avgtone")} AS tone,
           {parse_number("numarticles")} AS articles, {parse_number("goldsteinscale")} AS impact,
           CASE WHEN regexp_full_match(dateadded, '\d{{14}}')
                THEN try_strptime(dateadded, '%Y%m%d%H%M%S') END AS added_at,
           row_number() OVER () AS id
    FROM world_events
)"""
EVENT_NAMES = f"""(
    SELECT DISTINCT id, tone, added_at, {name("raw")} AS name
    FROM (SELECT *, unnest([actor1name, actor2name, actiongeo_fullname]) AS raw FROM {EVENTS})
    WHERE name IS NOT NULL
)"""
MENTIONS = f"""(
    FROM {HEADLINES} JOIN (SELECT DISTINCT name FROM {EVENT_NAMES}) ON contains(lower(title), name)
)"""
FIRST_NAMES = "array_to_string(list_sort(list(name))[:3], ', ')"
