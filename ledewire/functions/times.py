"""Timestamp parsing and bucketing in UTC, independent of the session time zone.

All parsers return null for malformed input and invalid dates instead of raising.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledewire.functions.text import empty_to_null, null_unless_matches

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# RFC 822 time zone abbreviations. Offsets are fixed year-round, so EST in July is still -0500.
ZONE_OFFSETS = {
    "GMT": "+0000",
    "UT": "+0000",
    "UTC": "+0000",
    "Z": "+0000",
    "EST": "-0500",
    "EDT": "-0400",
    "CST": "-0600",
    "CDT": "-0500",
    "MST": "-0700",
    "MDT": "-0600",
    "PST": "-0800",
    "PDT": "-0700",
}

_YEAR = r"(?!0000)\d{4}"
_OFFSET = r"[+-]\d\d:?\d\d"
_ISO_8601 = (
    rf"^{_YEAR}-\d\d-\d\d[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|{_OFFSET}|[+-]\d\d)\z"
)
_AFTER_MINUTES = len("yyyy-MM-ddTHH:mm") + 1
_RFC_822 = (
    r"^(?:[A-Z]+, ?)?"
    rf"(\d\d? [A-Z]+ (?:{_YEAR}|\d\d) \d\d?:\d\d(?::\d\d)?) (?:{_OFFSET}|[A-Z]+)\z"
)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the time from ``start`` to ``end`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def floor_time(ts: Column | str, interval: timedelta) -> Column:
    """Round ``ts`` down to the start of its epoch-aligned window of length ``interval``."""
    epoch_micros = F.unix_micros(ts)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(interval)))
    )


def utc_hour(ts: Column | str) -> Column:
    """Truncate ``ts`` to the start of its UTC hour."""
    return floor_time(ts, HOUR)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC calendar date of ``ts``."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(ts) / DAY.total_seconds()).cast("int")
    )


def parse_compact_date(text: Column | str) -> Column:
    """Parse ``yyyyMMdd`` as a date."""
    return F.try_to_date(null_unless_matches(text, rf"^{_YEAR}\d{{4}}\z"), "yyyyMMdd")


def parse_compact_time(text: Column | str) -> Column:
    """Parse ``yyyyMMddHHmmss`` as a UTC timestamp."""
    digits = null_unless_matches(text, rf"^{_YEAR}\d{{10}}\z")
    return F.try_to_timestamp(F.concat(digits, F.lit("Z")), F.lit("yyyyMMddHHmmssX"))


def parse_iso_time(text: Column | str) -> Column:
    """Parse an ISO-8601 timestamp with an explicit offset or ``Z``, preserving microseconds."""
    has_seconds = F.substring(text, _AFTER_MINUTES, 1) == ":"
    with_seconds = F.overlay(
        text, F.when(has_seconds, "").otherwise(":00"), _AFTER_MINUTES, 0
    )
    return F.when(F.rlike(text, F.lit(_ISO_8601)), with_seconds.try_cast("timestamp"))


def parse_rfc_822_time(text: Column | str) -> Column:
    """Parse a date like ``Fri, 27 Jun 2025 10:00:00 GMT``; weekday and seconds are optional."""
    normalized = F.upper(F.regexp_replace(text, r"\s+", " "))
    local_time = empty_to_null(F.regexp_extract(normalized, _RFC_822, 1))
    zone = F.replace(F.substring_index(normalized, " ", -1), F.lit(":"))
    offsets = F.create_map(
        *(F.lit(item) for pair in ZONE_OFFSETS.items() for item in pair)
    )
    offset = F.coalesce(F.try_element_at(offsets, zone), zone)
    return F.try_to_timestamp(
        F.concat(local_time, F.lit(" "), offset),
        F.lit("d [MMMM][MMM] [yyyy][yy] H:mm[:ss] Z"),
    )


def parse_published(text: Column | str) -> Column:
    """Parse a feed entry's RFC 822 or ISO-8601 publish time, truncated to seconds."""
    ts = F.coalesce(parse_rfc_822_time(text), parse_iso_time(text))
    return F.timestamp_seconds(F.unix_seconds(ts))


def default_event_time(ts: Column | str, now: Column | str | None = None) -> Column:
    """Fall back to processing time when an entry has no valid publish time."""
    return F.coalesce(ts, F.current_timestamp() if now is None else now)
