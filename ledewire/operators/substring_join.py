"""Find all dictionary names that occur as substrings of each text, without a cross join.

The measured dictionary size selects one of two exact, equivalent strategies:

* Up to a size limit, the dictionary is broadcast as an Aho-Corasick automaton, and texts are
  matched map-side in one pass with no shuffle.
* Above the limit, matching uses two many-to-one equi-joins, so neither side has to fit on one
  machine. Fixed-size Bloom filters, one per dictionary shard, prune nearly all of the text before
  the joins.
"""

from collections.abc import Callable
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledewire.operators.sieve import Sieve
from ledewire.workspace import (
    prepare_lookup,
    get_broadcast_threshold,
    materialize_with_sum,
)

AUTOMATON_SETTING = "spark.ledewire.automatonCharacters"
# An automaton uses up to about 50 bytes per character in every Python worker.
DEFAULT_AUTOMATON_CHARACTERS = 4_000_000
# Above this load, the Bloom filter's false positive rate keeps rising.
CHARACTERS_PER_FILTER_BYTE = 4
MIN_SHARD_CHARACTERS = 1_000_000

# Takes a DataFrame and a text column, and adds ``hits``: distinct matches in code-point order.
Matcher = Callable[[DataFrame, Column], DataFrame]


def get_automaton_limit(spark: SparkSession) -> int:
    """Return the maximum total length, in characters, of the names in one automaton."""
    return int(spark.conf.get(AUTOMATON_SETTING, str(DEFAULT_AUTOMATON_CHARACTERS)))


def build_automaton(names: pa.ChunkedArray) -> ahocorasick.Automaton:
    """Build an Aho-Corasick automaton for :func:`find_names` from one or more names."""
    automaton = ahocorasick.Automaton()
    for name in names.to_pylist():
        automaton.add_word(name, name)
    automaton.make_automaton()
    return automaton


def find_names(automaton: ahocorasick.Automaton, texts: pa.Array) -> pa.Array:
    """Return the distinct names in each text, in code-point order."""
    encoded_texts = texts.fill_null("").dictionary_encode()
    matches = [
        sorted({name for _, name in automaton.iter(text)})
        for text in encoded_texts.dictionary.to_numpy(zero_copy_only=False)
    ]
    return pa.array(matches, pa.list_(pa.string())).take(encoded_texts.indices)


def build_matcher(names: DataFrame) -> Matcher:
    """Build a reusable matcher from a DataFrame of distinct, non-empty ``name`` values."""
    names, total_chars = materialize_with_sum(names.select("name"), F.length("name"))
    if not total_chars:
        return lambda df, text: df.withColumn("hits", F.array().cast("array<string>"))
    if total_chars <= get_automaton_limit(names.sparkSession):
        return _build_automaton_matcher(names)
    return _build_join_matcher(names, total_chars)


def _build_automaton_matcher(names: DataFrame) -> Matcher:
    broadcast_automaton = names.sparkSession.sparkContext.broadcast(
        build_automaton(names.toArrow()["name"])
    )

    @F.arrow_udf("array<string>")
    def find_names_udf(texts: pa.Array) -> pa.Array:
        return find_names(broadcast_automaton.value, texts)

    # Prevent Spark from evaluating the UDF twice: to filter on the hits and again to project them.
    nondeterministic_udf = find_names_udf.asNondeterministic()
    return lambda df, text: df.withColumn("hits", nondeterministic_udf(text))


def _build_join_matcher(names: DataFrame, total_chars: int) -> Matcher:
    """Build a matcher that joins on ``anchor``, the hash of a name's longest power-of-two prefix.

    Bloom filters select a few candidate substrings per text. The first join finds the lengths of
    the names that share a candidate's anchor, and the second looks up the candidate's prefix of
    each length. Names that share an anchor cause no fan-out in either join.
    """
    broadcast_threshold = get_broadcast_threshold(names.sparkSession)
    num_shards = -(
        -total_chars
        // max(CHARACTERS_PER_FILTER_BYTE * broadcast_threshold, MIN_SHARD_CHARACTERS)
    )
    shard_id = F.pmod(F.xxhash64("name"), F.lit(num_shards))
    candidate_exprs = [
        _candidate_substrings(
            names.filter(shard_id == n), min(total_chars, broadcast_threshold)
        )
        for n in range(num_shards)
    ]
    lengths_by_prefix = prepare_lookup(
        names.groupBy(_prefix_hash("name")).agg(
            F.collect_set(F.length("name")).alias("lengths")
        )
    )
    dictionary = prepare_lookup(names)

    def match(df: DataFrame, text: Column) -> DataFrame:
        texts = df.select(text.alias("text")).distinct()
        # Run one pass per Bloom filter so that no task holds more than one in memory.
        shard_candidates = (
            texts.select(_text_id(F.col("text")), expr) for expr in candidate_exprs
        )
        matches = (
            reduce(DataFrame.union, shard_candidates)
            .select("*", _prefix_hash("stretch"))
            .join(lengths_by_prefix, "anchor")
            .withColumn("length", F.explode("lengths"))
            .filter(F.col("length") <= F.length("stretch"))
            .select("text_id", F.left("stretch", F.col("length")).alias("name"))
            .join(dictionary, "name", "left_semi")
            .groupBy("text_id")
            .agg(F.sort_array(F.collect_set("name")).alias("hits"))
        )
        return (
            df.select("*", _text_id(text))
            .join(prepare_lookup(matches), "text_id", "left")
            .select(*df.columns, F.coalesce("hits", F.array()).alias("hits"))
        )

    return match


def _candidate_substrings(names: DataFrame, size_bytes: int) -> Column:
    """Build a Bloom filter and explode ``text`` into the substrings (``stretch``) that pass it."""
    broadcast_filter = names.sparkSession.sparkContext.broadcast(
        Sieve.of(names, size_bytes).words
    )

    @F.arrow_udf("array<string>")
    def find_candidates_udf(texts: pa.Array) -> pa.Array:
        candidates = Sieve(broadcast_filter.value).stretches(
            texts.fill_null("").to_numpy(zero_copy_only=False)
        )
        return pa.array(candidates, pa.list_(pa.string()))

    return F.explode(find_candidates_udf("text")).alias("stretch")


def _prefix_hash(column: str) -> Column:
    prefix_length = F.expr(f"shiftleft(1, length(bin(length({column}))) - 1)")
    return F.xxhash64(F.left(column, prefix_length)).alias("anchor")


def _text_id(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256)).alias("text_id")
