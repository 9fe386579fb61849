"""Near-duplicate document clustering using an exact Jaccard similarity join on word shingles.

The join itself is the grouped prefix join in ``group_join``. This module partitions the sets across
tasks so that a large cluster of near duplicates is never expanded into all of its pairs:

1. Each set is compared with one likely match, its *hub*. The sets that match their hub form its
   *core*. They are already connected through the hub, so they need no pairwise comparison.
2. Each hub's sets are partitioned into *cells* of bounded size, with core and non-core sets in
   separate cells. The sets assigned to a cell are its *hosts*.
3. Sets with the same size and prefix are collapsed into groups. A join on prefix tokens finds the
   other cells that may contain a match for a group, and its members are copied there as *guests*.
4. Each cell is joined with its guests, across several tasks if there are many, and emits only the
   edges needed to connect similar sets. Connected components then give the final clusters.

Hub selection affects performance only, never the result.
"""

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledewire.llm.blocks import find_oversized_groups, with_split_counts
from ledewire.llm.group_join import JaccardThreshold, TokenSet, find_spanning_edges
from ledewire.llm.shingles import build_ordered_sets
from ledewire.llm.texts import text_digest
from ledewire.operators.graphs import connected_components
from ledewire.workspace import prepare_lookup, materialize, materialize_as_table

BLOCK_BYTES = 8 * 2**20
TOKENS_PER_CELL = 100_000
HUB_TOKENS = 3
_CELL = ["hub", "core", "cell"]
_LINKS = pa.schema({"a": pa.int64(), "b": pa.int64()})


def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    tokens_per_cell: int = TOKENS_PER_CELL,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, component_size)`` for every input row.

    Two documents are connected if their sets of ``width``-word shingles have a Jaccard similarity
    of at least ``threshold``. ``component_id`` is the smallest ``doc_id`` in the connected
    component, and is null only if all of its ids are null. A text that is null or has no words
    matches nothing. Rows with duplicate ids are treated as separate documents. ``tokens_per_cell``
    and ``block_bytes`` do not affect the result.
    """
    grouped = _group_documents(
        docs, JaccardThreshold.of(threshold), width, tokens_per_cell, block_bytes
    )
    return grouped.select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("first.doc_id", "doc_id").alias("component_id"),
        F.coalesce("rows", F.lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Deduplicate ``docs`` to one full row per component of :func:`near_duplicate_groups`.

    The row with the smallest ``doc_id`` is kept, with nulls ordered last. Ties are broken by a hash
    of the text, and any remaining ties arbitrarily.
    """
    grouped = _group_documents(
        docs, JaccardThreshold.of(threshold), width, TOKENS_PER_CELL, BLOCK_BYTES
    )
    join_key = F.struct(F.col("doc_id").cast("long"), "digest").alias("key")
    is_canonical = (_dedup_sort_key() == F.col("first")).alias("wins")
    # A canonical row only needs a lookup entry if its key is duplicated.
    duplicate_keys = (
        grouped.filter(F.col("rows") > 1)
        .groupBy(join_key, is_canonical)
        .count()
        .filter(~F.col("wins") | (F.col("count") > 1))
    )
    duplicate_keys = prepare_lookup(duplicate_keys.drop("count"))
    rows = docs.select(
        F.struct("*").alias("row"), "doc_id", text_digest().alias("digest")
    )
    rows = rows.select("row", join_key)
    deduped = rows.join(duplicate_keys, "key", "left_anti")
    if not (tied_keys := duplicate_keys.filter("wins")).isEmpty():
        deduped = deduped.unionByName(
            rows.join(tied_keys, "key", "left_semi").dropDuplicates(["key"])
        )
    return deduped.select("row.*")


def _group_documents(
    docs: DataFrame,
    similarity: JaccardThreshold,
    width: int,
    tokens_per_cell: int,
    block_bytes: int,
) -> DataFrame:
    """Cluster the documents and return each row's text ``digest`` and shingle set ``size``.

    Rows in multi-row clusters also get the row count (``rows``) and minimum sort key (``first``).
    """
    sets = materialize_as_table(
        build_ordered_sets(docs, width, similarity.least_shared, block_bytes)
    )
    hosts = _attach_to_hubs(sets.filter(F.size("tokens") > 0), similarity)
    # Each core is a single node identified by its hub, which may itself be in another hub's core.
    hubs = prepare_lookup(
        hosts.filter("core").select(F.col("hub").alias("set_id")).distinct()
    )
    hub_edges = hosts.join(hubs, "set_id").select("set_id", "node").toDF("a", "b")
    cell_edges = _join_cells(
        _assign_cells(hosts, tokens_per_cell), similarity, tokens_per_cell
    )
    components = connected_components(cell_edges.unionByName(hub_edges))

    clusters = hosts.select("set_id", "node").join(components, "node", "left")
    cluster_id = F.when(F.col("size") > 0, F.coalesce("component", "node", "set_id"))
    texts = sets.join(clusters, "set_id", "left").select(
        "digest", "size", cluster_id.alias("cluster")
    )
    rows = docs.select(F.col("doc_id").cast("long"), text_digest().alias("digest"))
    rows = materialize(rows.join(prepare_lookup(texts), "digest"))
    duplicate_clusters = (
        rows.dropna(subset="cluster")
        .groupBy("cluster")
        .agg(F.min(_dedup_sort_key()).alias("first"), F.count("*").alias("rows"))
        .filter(F.col("rows") > 1)
    )
    return rows.join(prepare_lookup(duplicate_clusters), "cluster", "left")


def _dedup_sort_key() -> Column:
    return F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "digest")


def _prefix_length(similarity: JaccardThreshold) -> Column:
    min_overlap = F.ceil(F.col("size") * similarity.numerator / similarity.denominator)
    return (F.size("tokens") - min_overlap + 1).cast("int")


def _attach_to_hubs(sets: DataFrame, similarity: JaccardThreshold) -> DataFrame:
    """Assign each set a ``hub``, a ``core`` membership flag and a graph ``node``.

    Similar sets tend to share the smallest hashes among their frequent tokens. The candidate hub
    for each such token is its most typical set: the one whose rarest token is most frequent, then
    the one with the fewest tokens unique to it. Each set takes its highest-ranked candidate.
    """
    frequent_tokens = F.slice("tokens", _prefix_length(similarity), F.size("tokens"))
    typicality = F.floor(F.log2("rarest")) + F.size("tokens") / F.col("size")
    signatures = materialize(
        sets.select(
            "set_id",
            F.struct(typicality.alias("typicality"), "size", "set_id").alias("merit"),
            F.explode(F.slice(F.sort_array(frequent_tokens), 1, HUB_TOKENS)).alias(
                "token"
            ),
        )
    )
    candidates = prepare_lookup(
        signatures.groupBy("token").agg(F.max("merit").alias("nominee"))
    )
    best_hub = F.max("nominee")["set_id"].alias("hub")
    assignments = prepare_lookup(
        signatures.join(candidates, "token").groupBy("set_id").agg(best_hub)
    )

    hub_ids = (
        assignments.filter(F.col("hub") != F.col("set_id")).select("hub").distinct()
    )
    hubs = sets.select("set_id", "size", "tokens").toDF("hub", "hub_size", "hub_tokens")
    hubs = materialize(hubs.join(prepare_lookup(hub_ids), "hub")).hint("merge")
    overlap = F.size(F.array_intersect("tokens", "hub_tokens")).cast("long")
    matches_hub = similarity.holds(F.col("size"), F.col("hub_size"), overlap)
    sets_with_hubs = (
        sets.join(assignments, "set_id")
        .join(hubs, "hub", "left")
        .withColumn("core", (F.col("hub") == F.col("set_id")) | matches_hub)
        .withColumn(
            "node", F.when(F.col("core"), F.col("hub")).otherwise(F.col("set_id"))
        )
    )
    return materialize_as_table(
        sets_with_hubs.select("set_id", "size", "tokens", "hub", "core", "node")
    )


def _assign_cells(hosts: DataFrame, tokens_per_cell: int) -> DataFrame:
    """Add the ``cell`` index and ``cells``, the number of cells in the ``(hub, core)`` group."""
    oversized_groups = find_oversized_groups(
        hosts, ["hub", "core"], F.col("size"), tokens_per_cell
    )
    with_cell_counts = with_split_counts(hosts, oversized_groups).withColumnRenamed(
        "shares", "cells"
    )
    return with_cell_counts.withColumn("cell", F.pmod(F.xxhash64("set_id"), "cells"))


def _visits(hosts: DataFrame, similarity: JaccardThreshold) -> DataFrame:
    """Return ``(set_id, hub, core, cell)`` for other cells that may hold a smaller matching set."""
    prefixed = hosts.withColumns(
        {
            "prefix": F.slice("tokens", 1, _prefix_length(similarity)),
            "shared": F.size("tokens"),
        }
    ).withColumn("group", F.xxhash64("size", "prefix", "hub", "core"))
    # Index a whole core as one cell range so its members are not joined with each of its cells.
    cell_range = F.struct(
        "hub",
        "core",
        F.when(F.col("core"), 0).otherwise(F.col("cell")).alias("first_cell"),
        F.when(F.col("core"), F.col("cells") - 1)
        .otherwise(F.col("cell"))
        .alias("last_cell"),
    )
    groups = prefixed.select(
        "group", "size", "shared", "prefix", cell_range.alias("home")
    ).distinct()
    remaining_tokens = F.col("shared").cast("long") - F.col("position")
    probes = groups.select(
        "*", F.posexplode("prefix").alias("position", "token")
    ).select(
        "group",
        "home",
        "token",
        (similarity.numerator * F.col("size")).alias("weight"),
        similarity.slack(F.col("size"), remaining_tokens).alias("slack"),
    )
    inverted_index = (
        probes.filter(F.col("weight") <= F.col("slack"))
        .groupBy("token", F.col("home").alias("place"))
        .agg(F.min("weight").alias("least_weight"), F.max("slack").alias("most_slack"))
    )
    is_candidate = (F.col("least_weight") <= F.least("weight", "slack")) & (
        F.col("weight") <= F.col("most_slack")
    )
    cell = F.explode(F.sequence("place.first_cell", "place.last_cell")).alias("cell")
    targets = (
        probes.join(materialize_as_table(inverted_index).hint("merge"), "token")
        .filter(is_candidate & (F.col("home") != F.col("place")))
        .select("group", "place")
        .distinct()
    )
    members = prefixed.select("group", "set_id", cell_range.alias("home"))
    return (
        members.join(prepare_lookup(targets), "group")
        .filter(F.col("home") != F.col("place"))
        .select("set_id", "place.hub", "place.core", cell)
    )


def _join_cells(
    hosts: DataFrame, similarity: JaccardThreshold, tokens_per_cell: int
) -> DataFrame:
    """Run the similarity join in each cell and return the edges ``(a, b)`` between nodes."""
    set_cols = ["node", "size", "tokens"]
    guests = hosts.select("set_id", *set_cols).join(
        prepare_lookup(_visits(hosts, similarity)), "set_id"
    )
    n_salts = F.ceil(F.sum("size") / tokens_per_cell).alias("turns")
    salt_counts = prepare_lookup(guests.groupBy(*_CELL).agg(n_salts))
    guest_salt = F.pmod(F.xxhash64("set_id", *_CELL), "turns").alias("turn")
    guests = guests.join(salt_counts, _CELL).select(
        *_CELL, guest_salt, F.lit(True).alias("guest"), *set_cols
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.coalesce("turns", F.lit(1)) - 1))
    replicated_hosts = (
        hosts.join(salt_counts, _CELL, "left")
        .filter(F.col("turns").isNotNull() | ~F.col("core"))
        .select(*_CELL, all_salts.alias("turn"), F.lit(False).alias("guest"), *set_cols)
    )

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, is_core, _, salt), rows in groupby(
            _read_token_sets(batches), key=lambda row: row[0]
        ):
            join_sides = ([], [])
            for _, is_guest, token_set in rows:
                join_sides[is_guest].append(token_set)
            if edges := list(
                find_spanning_edges(*join_sides, similarity, not is_core and salt == 0)
            ):
                yield pa.record_batch(list(zip(*edges)), schema=_LINKS)

    partitioned = replicated_hosts.unionByName(guests).repartition(*_CELL, "turn")
    return partitioned.sortWithinPartitions(*_CELL, "turn", "node").mapInArrow(
        join_partition, "a long, b long"
    )


def _read_token_sets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, bool, TokenSet]]:
    """Yield ``((hub, core, cell, turn), is_guest, token_set)`` per row; ``turn`` is the salt."""
    for batch in batches:
        scalar_cols = (
            batch[name].to_pylist()
            for name in [*_CELL, "turn", "guest", "node", "size"]
        )
        for *partition_key, is_guest, node, size, tokens in zip(
            *scalar_cols, batch["tokens"]
        ):
            yield tuple(partition_key), is_guest, TokenSet(
                node, size, tokens.values.to_numpy()
            )
