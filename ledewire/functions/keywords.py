"""Keyword extraction from headlines."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_KEYWORD_LENGTH = 3

# Function words and generic news terms that are never reported as keywords, in alphabetical order.
STOP_WORDS = tuple("""
    a about above after again all also an and any are around as at back be because been before
    being between both but by can come could day did do does down during each even every few find
    first for from get going had has have he her here him his how if in into is it its just know
    last like long made make man many may me might more most much my new news no nor not now of
    off on one only or other our out over own part said same say says shall she should so some
    still such take than that the their them then these they thing this those through to too two
    under until up us very video was way we well were what when where which who whom why will with
    would year years your
    """.split())


def extract_keywords(
    title: Column | str, min_length: int = MIN_KEYWORD_LENGTH
) -> Column:
    """Extract tokens of at least ``min_length`` letters (a-z) from the lowercased title.

    Any other character is a delimiter, so "don't" yields "don". Stop words are not removed.
    """
    return F.regexp_extract_all(F.lower(title), F.lit(f"[a-z]{{{min_length},}}"), 0)


def is_stop_word(word: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Return whether ``word`` is in ``stop_words``."""
    return word.isin(list(stop_words))


def distinct_keywords(title: Column | str) -> Column:
    """Return a title's distinct keywords in alphabetical order, excluding stop words."""
    words = F.array_distinct(extract_keywords(title))
    return F.sort_array(F.filter(words, lambda word: ~is_stop_word(word)))
