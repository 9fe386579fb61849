"""Connected components and PageRank, implemented with iterative joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledewire.workspace import (
    prepare_lookup,
    broadcast_if_small,
    cached,
    materialize_as_table,
    materialize_with_sum,
    row_bytes,
)

EDGES_PER_TASK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node in the edges ``(a, b)``, ignoring self-loops.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each step relabels every node
    with the lowest-hash node among itself and its neighbours. A new hash seed shrinks the graph by
    a constant factor in expectation, so even a long chain converges in logarithmically many steps.
    Each seed is used twice so that the second step collapses a star of any size.
    ``component`` is an arbitrary representative node of the component.
    """
    mappings = []
    edges, edge_count = _materialize_distinct_edges(edges)
    while edge_count:
        mapping = prepare_lookup(
            _choose_representatives(edges, seed=len(mappings) // 2)
        )
        mappings.append(mapping)
        edges, edge_count = _materialize_distinct_edges(
            edges.join(mapping.toDF("a", "new_a"), "a")
            .join(mapping.toDF("b", "new_b"), "b")
            .select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
        )

    components = (mappings.pop() if mappings else edges).toDF("node", "component")
    for mapping in reversed(mappings):
        joined = mapping.join(components.toDF("leader", "component"), "leader", "left")
        component = F.coalesce("component", "leader").alias("component")
        components = prepare_lookup(joined.select("node", component))
    return components


def _materialize_distinct_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Materialize and count the deduplicated undirected edges, excluding self-loops."""
    endpoints = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    distinct_edges = (
        edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()
    )
    return materialize_with_sum(distinct_edges, F.lit(1), store=materialize_as_table)


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = (
        F.struct(F.xxhash64(endpoint, F.lit(seed)), F.col(endpoint).alias("node"))
        for endpoint in "ab"
    )
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(*hashed_endpoints).alias("first"),
        )
        .groupBy("node")
        .agg(F.min("first")["node"].alias("leader"))
    )


def page_rank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    links_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Return PageRank ``(node, score)`` for distinct weighted edges ``(node, target, weight)``.

    Scores start uniform and always sum to 1: any mass not propagated along an edge, including that
    of dangling nodes, is redistributed evenly. Edges are partitioned once, with high-degree nodes
    salted across partitions, so each iteration moves only the scores.
    """
    edges, edge_count = materialize_with_sum(edges, F.lit(1))
    if not edge_count:
        return edges.select("node", F.lit(0.0).alias("score"))
    nodes = _summarise_nodes(edges, links_per_task)
    nodes, node_bytes = materialize_with_sum(nodes, row_bytes(nodes) * F.col("parts"))
    node_count = nodes.count()

    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    links = (
        edges.join(broadcast_if_small(nodes, node_bytes), "node")
        .select(
            "node",
            F.pmod(F.xxhash64("target"), "parts").alias("part"),
            "target",
            (damping * F.col("weight") / F.col("outgoing")).alias("share"),
        )
        .repartition(max(parallelism, edge_count // links_per_task), "node", "part")
        .sortWithinPartitions("node", "part")
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    scores = nodes.select("node", "parts", F.lit(1 / node_count).alias("score"))
    with cached(links):
        for _ in range(iterations):
            salted_scores = broadcast_if_small(
                scores.withColumn("part", all_salts), node_bytes
            )
            incoming_scores, propagated_mass = materialize_with_sum(
                _sum_incoming_scores(nodes, links, salted_scores), F.col("score")
            )
            scores = incoming_scores.withColumn(
                "score", F.col("score") + (1 - propagated_mass) / node_count
            )
    return scores.drop("parts")


def _summarise_nodes(edges: DataFrame, links_per_task: int) -> DataFrame:
    """Return each node's total ``outgoing`` weight and number of salt buckets (``parts``)."""
    endpoints = edges.select("node", "weight").unionByName(
        edges.select(F.col("target").alias("node")), allowMissingColumns=True
    )
    bucket_count = F.greatest(F.ceil(F.count("weight") / links_per_task), F.lit(1))
    return endpoints.groupBy("node").agg(
        F.sum("weight").alias("outgoing"), bucket_count.alias("parts")
    )


def _sum_incoming_scores(
    nodes: DataFrame, links: DataFrame, salted_scores: DataFrame
) -> DataFrame:
    """Sum incoming ``score`` contributions per node; nodes without incoming edges get zero."""
    contributions = links.join(salted_scores, ["node", "part"]).select(
        F.col("target").alias("node"), (F.col("score") * F.col("share")).alias("score")
    )
    return (
        nodes.select("node", "parts", F.lit(0.0).alias("score"))
        .unionByName(contributions, allowMissingColumns=True)
        .groupBy("node")
        .agg(F.max("parts").alias("parts"), F.sum("score").alias("score"))
    )
