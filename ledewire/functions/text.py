"""Column expressions for cleaning, joining and parsing strings."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_BOUNDARY = "¦"
_DECIMAL = r"^ *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Randomly generated per process so that it cannot collide with input data.
_JSON_SENTINEL = uuid.uuid4().hex


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's ``trim`` removes only spaces."""
    return F.regexp_extract(text, r"(?Us)\S(?:.*\S)?", 0)


def is_blank(text: Column | str) -> Column:
    """Return whether ``text`` is empty or contains only Unicode whitespace."""
    return ~F.rlike(text, F.lit(r"(?U)\S"))


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def normalize_title(title: Column | str) -> Column:
    """Strip and lowercase a title for use as a deduplication key; return null if it is blank."""
    return empty_to_null(F.lower(strip(title)))


def contains_word(text: Column, phrase: Column) -> Column:
    """Return whether ``phrase`` occurs in ``text`` with no adjacent letter or digit on either side.

    Word boundaries are marked in both strings, which avoids compiling a regex for every phrase.
    """

    def mark_boundaries(value: Column) -> Column:
        marked = F.regexp_replace(
            value, r"[^\p{L}\p{N}]", f"{_WORD_BOUNDARY}$0{_WORD_BOUNDARY}"
        )
        return F.concat(F.lit(_WORD_BOUNDARY), marked, F.lit(_WORD_BOUNDARY))

    return F.contains(mark_boundaries(text), mark_boundaries(phrase))


def join_first(items: Column | str, n: int) -> Column:
    """Join the first ``n`` items of an array with commas."""
    return F.array_join(F.slice(items, 1, n), ", ")


def null_unless_matches(text: Column | str, pattern: str) -> Column:
    """Return ``text`` if it matches ``pattern``, otherwise null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(pattern), text)


def to_number(text: Column | str) -> Column:
    """Parse a finite decimal or return null. A plain cast would also accept ``NaN`` and ``1d``."""
    number = null_unless_matches(text, _DECIMAL).try_cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def parse_json_object(text: Column | str, fields: str) -> Column:
    """Parse exactly one JSON object into a struct of ``fields``; return null for any other input.

    ``from_json`` ignores anything after the first value and returns a struct of nulls for malformed
    input, which is indistinguishable from ``{}``. The text is therefore wrapped in an array with a
    sentinel, which parses as the second item only if the text is complete with no trailing content.
    """

    def unwrap(items: Column) -> Column:
        is_valid = (F.size(items) == 2) & (F.get(items, 1)["_seal"] == _JSON_SENTINEL)
        return F.when(is_valid, F.get(items, 0).dropFields("_seal"))

    parsed = F.from_json(
        _wrap_with_sentinel(text),
        f"array<struct<{fields}, _seal string>>",
        _STRICT_JSON,
    )
    # Bind the result through a higher-order function so the JSON is parsed once, not per reference.
    return F.get(F.transform(F.array(parsed), unwrap), 0)


def json_value_at(text: Column | str, path: str) -> Column:
    """Return the value at ``path`` as a variant, or null for malformed JSON or duplicate keys."""

    def unwrap(items: Column) -> Column:
        is_valid = F.try_variant_get(items, "$[1]._seal", "string") == _JSON_SENTINEL
        return F.when(is_valid, F.try_variant_get(items, f"$[0].{path}", "variant"))

    return F.get(
        F.transform(F.array(F.try_parse_json(_wrap_with_sentinel(text))), unwrap), 0
    )


def _wrap_with_sentinel(text: Column | str) -> Column:
    return F.concat(F.lit("["), text, F.lit(f',{{"_seal":"{_JSON_SENTINEL}"}}]'))
