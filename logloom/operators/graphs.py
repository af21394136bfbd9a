"""Connected components and PageRank over edge lists with ``src`` and ``dst`` columns.

Both algorithms checkpoint every iteration to shared storage, so query plans stay small and losing
an executor costs at most one iteration.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from logloom.operators.joins import lookup_join
from logloom.session import get_shuffle_partitions
from logloom.workspace import Scratch, materialize

# Target number of a node's outgoing edges per salt bucket.
LINKS_PER_SLICE = 50_000

# A star graph contracts in two iterations under a fixed node ordering, but only halves per
# iteration if the ordering is reseeded each time.
_STEPS_PER_ORDER = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Labels each ``node`` of an undirected graph with a representative node as its ``component``.

    The graph is contracted until no edges remain: each node picks as leader whichever of itself
    and its neighbours ranks first in a pseudo-random ordering. Each new ordering removes a constant
    fraction of the nodes regardless of topology, so even a long path takes O(log n) iterations.
    """
    with Scratch(edges.sparkSession) as scratch:
        edges, levels = scratch.keep(edges.select("src", "dst")), []
        while not levels or not edges.isEmpty():
            levels.append(
                scratch.keep(_choose_leaders(edges, len(levels) // _STEPS_PER_ORDER))
            )
            edges = scratch.keep(_contract_graph(edges, levels[-1]))

        labels = levels.pop().withColumnRenamed("leader", "component")
        for leaders in reversed(levels):
            leader_labels = scratch.keep(labels.withColumnRenamed("node", "leader"))
            labels = lookup_join(
                leaders, leader_labels, ["leader"], "left", ["node"]
            ).selectExpr("node", "coalesce(component, leader) AS component")
        return materialize(labels)


def component_stats(edges: DataFrame) -> DataFrame:
    """Returns each ``node`` with its component's minimum node, node count and edge row count."""
    edge_counts = materialize(edges.groupBy("src", "dst").count())
    components = connected_components(edge_counts)
    out_degrees = edge_counts.groupBy(F.col("src").alias("node")).agg(
        F.sum("count").alias("links")
    )
    stats = (
        components.join(out_degrees, "node", "left")
        .groupBy("component")
        .agg(
            F.min("node").alias("lowest_node"),
            F.count("*").alias("nodes"),
            F.sum("links").alias("links"),
        )
    )
    enriched = lookup_join(
        components, materialize(stats), ["component"], "inner", ["node"]
    )
    return enriched.drop("component")


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Computes the PageRank ``score`` of each ``node``. Duplicate edges increase the edge weight.

    Scores of dangling nodes are not propagated explicitly. Their mass is inferred from the scores
    summing to one, using the propagated total observed while each iteration is written.
    """
    with Scratch(edges.sparkSession) as scratch:
        weighted_edges = scratch.keep(
            edges.groupBy("src", "dst").agg(F.count("*").alias("weight"))
        )
        nodes = scratch.keep(_node_stats(weighted_edges))
        uniform_score = 1 / max(nodes.count(), 1)
        scores = nodes.withColumn("score", F.lit(uniform_score))
        transitions = _normalize_edge_weights(weighted_edges, nodes).persist()
        try:
            for _ in range(iterations):
                observation = Observation()
                contribs = _propagate_scores(scores, transitions, nodes)
                contribs = scratch.keep(
                    contribs.observe(observation, F.sum("received").alias("total"))
                )
                base_score = (
                    1 - damping * (observation.get["total"] or 0)
                ) * uniform_score
                scores = contribs.withColumn(
                    "score", base_score + damping * F.col("received")
                )
        finally:
            transitions.unpersist()
        return materialize(scores.select("node", "score"))


def _to_undirected(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    ).distinct()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Picks each node's leader from itself and its neighbours, by lowest seeded hash."""
    candidates = (
        f"struct(xxhash64({seed}, {endpoint}) AS rank, {endpoint} AS leader)"
        for endpoint in ("src", "dst")
    )
    return (
        edges.selectExpr(
            "explode(array(src, dst)) AS node",
            f"least({', '.join(candidates)}) AS offer",
        )
        .groupBy("node")
        .agg(F.min("offer")["leader"].alias("leader"))
    )


def _contract_graph(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    labeled = edges
    for endpoint, opposite in (("src", "dst"), ("dst", "src")):
        endpoint_leaders = leaders.toDF(endpoint, f"{endpoint}_leader")
        labeled = lookup_join(
            labeled, endpoint_leaders, [endpoint], "inner", [opposite], keys_from=edges
        )
    leader_edges = labeled.selectExpr("src_leader AS src", "dst_leader AS dst")
    return _to_undirected(leader_edges.filter("src != dst"))


def _node_stats(weighted_edges: DataFrame) -> DataFrame:
    """Returns each node's total outgoing weight and the number of salt buckets for its edges."""
    return (
        weighted_edges.selectExpr("stack(2, src, weight, dst, NULL) AS (node, weight)")
        .groupBy("node")
        .agg(
            F.sum("weight").alias("sent"),
            F.ceil(F.count("weight") / LINKS_PER_SLICE).alias("slices"),
        )
    )


def _normalize_edge_weights(weighted_edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Computes each edge's transition probability, partitioned once for reuse in every join."""
    sources = nodes.withColumnRenamed("node", "src")
    return (
        lookup_join(weighted_edges, sources, ["src"], "inner", ["dst"])
        .selectExpr(
            "src",
            "pmod(xxhash64(dst), slices) AS slice",
            "dst",
            "weight / sent AS share",
        )
        .repartition(
            get_shuffle_partitions(weighted_edges.sparkSession), "src", "slice"
        )
    )


def _propagate_scores(
    scores: DataFrame, transitions: DataFrame, nodes: DataFrame
) -> DataFrame:
    source_scores = scores.filter("slices > 0").selectExpr(
        "node AS src", "explode(sequence(0L, slices - 1)) AS slice", "score"
    )
    contribs = transitions.join(
        source_scores.hint("shuffle_hash"), ["src", "slice"]
    ).selectExpr("dst AS node", "0L AS slices", "score * share AS received")
    return (
        contribs.unionByName(nodes.selectExpr("node", "slices", "0D AS received"))
        .groupBy("node")
        .agg(F.max("slices").alias("slices"), F.sum("received").alias("received"))
    )
