"""Groups near-duplicate documents by the Jaccard similarity of their word shingles.

Documents with identical shingle sets collapse into one *node*, so exact duplicates cost one row
each and never generate pairs. An LSH forest generates candidate pairs, which are verified against
their full sets. In dense regions only each node's top candidates are verified, which connects a
group of near-duplicates in linear work, and :mod:`logloom.llm.crowds` finds the remaining edges.
Every step is materialized to shared storage, and only candidate texts are ever shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm.bloom import BlockedBloom
from logloom.llm.crowds import find_remaining_edges
from logloom.llm.frames import (
    eager_shuffle_cleanup,
    small_arrow_batches,
    unwrap_rows,
    join_pair_nodes,
    wrap_rows,
)
from logloom.llm.lsh_forest import LshForestConfig, filter_candidates, search_forest
from logloom.llm.shingles import PARITY_COLUMNS, shingle_set, sketch
from logloom.operators.barrier import with_struct_fields
from logloom.operators.graphs import connected_components
from logloom.operators.joins import lookup_join
from logloom.workspace import SEQUENCE_COLUMN, Scratch, materialize

# Candidates to verify per node in dense regions, where the exact search covers the rest.
TRIES_IN_CROWDS = 3


def near_duplicate_groups(
    docs: DataFrame, config: LshForestConfig = LshForestConfig()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``kept`` for each (``doc_id``, ``text``) row.

    The component id is the smallest ``doc_id`` in the connected component, and that document is
    kept. Text that is null or has no words matches nothing. Matching uses only the text, so
    duplicate rows get identical results, and a null id is kept only if its group has no other id.
    Extra columns are ignored. Empty input returns an empty result.
    """
    return _compute_groups(docs, config).drop("row_key")


def drop_near_duplicates(
    docs: DataFrame, config: LshForestConfig = LshForestConfig()
) -> DataFrame:
    """Return the rows kept by :func:`near_duplicate_groups`, deduplicated and with all columns.

    A Bloom filter lets rows in singleton groups skip the shuffle.
    """
    duplicate_keys = materialize(
        _compute_groups(docs, config)
        .groupBy("doc_id", "row_key", "kept")
        .count()
        .filter("NOT kept OR count > 1")
    )
    possible_duplicates, unique_docs = BlockedBloom.of(duplicate_keys, "row_key").split(
        docs, _row_key()
    )
    keys_to_drop = duplicate_keys.filter("NOT kept").select(
        _row_identity(F.col("row_key"))
    )
    deduplicated = (
        wrap_rows(possible_duplicates, identity=_row_identity(_row_key()))
        .dropDuplicates(["identity"])
        .join(keys_to_drop, "identity", "left_anti")
    )
    return unique_docs.union(unwrap_rows(deduplicated))


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text").alias("row_key")


def _row_identity(row_key: Column) -> Column:
    """Build a composite key that distinguishes rows even when ids are null or duplicated."""
    return F.struct("doc_id", row_key).alias("identity")


def _compute_groups(docs: DataFrame, config: LshForestConfig) -> DataFrame:
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", _row_key())
    with eager_shuffle_cleanup(spark), small_arrow_batches(spark), Scratch(
        spark
    ) as scratch:
        with_sketch = docs.withColumn(
            "sketch", sketch("text", config.shingle_words, config.trees)
        )
        sketches = scratch.keep_numbered(
            with_sketch.select("doc_id", "row_key", "sketch.*")
        )
        nodes = scratch.keep_numbered(_distinct_sets(sketches)).withColumnRenamed(
            SEQUENCE_COLUMN, "node"
        )
        labels = _label_nodes(docs, nodes, config, scratch)
        return materialize(_assign_component_ids(sketches, nodes, labels, scratch))


def _label_nodes(
    docs: DataFrame, nodes: DataFrame, config: LshForestConfig, scratch: Scratch
) -> DataFrame:
    """Return the ``component`` of each ``node``. Nodes without edges may be omitted."""
    search_results = scratch.keep(search_forest(nodes, config))
    regions = search_results.filter("other IS NULL").select("node", "region")
    dense_counts = (
        regions.groupBy("node").count().filter(F.col("count") >= config.crowded_trees)
    )
    dense_nodes = scratch.keep(dense_counts.select("node"))
    candidates = scratch.keep(filter_candidates(search_results, nodes, config))
    pairs = scratch.keep(_select_pairs_to_verify(candidates, dense_nodes))
    required_nodes = scratch.keep(_nodes_needing_text(pairs, dense_nodes))
    texts = _fetch_texts(docs, nodes.join(required_nodes, "node"), scratch)

    components = connected_components(_verify_pairs(pairs, texts, config)).join(
        dense_nodes, "node", "full"
    )
    labels = scratch.keep(
        components.selectExpr("node", "nvl(component, node) AS component")
    )
    shingles = shingle_set("text", config.shingle_words).alias("shingles")
    shingle_sets = scratch.keep(texts.filter("crowded").select("node", shingles))
    # Two dense nodes may have collided only in a small region, and must still be searched together.
    pair_regions = candidates.filter("depth = 1").selectExpr(
        "explode(array(node, other))", "xxhash64(node, other)"
    )
    remaining_edges = find_remaining_edges(
        shingle_sets, labels, regions.union(pair_regions), config.percent, scratch
    )
    remaining_edges = scratch.keep(remaining_edges)
    if remaining_edges.isEmpty():
        return labels
    merged = connected_components(remaining_edges).toDF("component", "merged")
    relabelled = lookup_join(labels, merged, ["component"], "left", ["node"])
    return relabelled.selectExpr("node", "nvl(merged, component) AS component")


def _distinct_sets(sketches: DataFrame) -> DataFrame:
    sketch_aggs = (
        F.first(name).alias(name)
        for name in ("n_shingles", "signature", *PARITY_COLUMNS)
    )
    return (
        sketches.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.min(_row_identity(F.col("row_key"))).alias("identity"),
            F.count("*").alias("copies"),
            *sketch_aggs,
        )
    )


def _select_pairs_to_verify(candidates: DataFrame, dense_nodes: DataFrame) -> DataFrame:
    """Select all pairs not covered by the dense-region search, plus each node's top candidates."""
    flagged = candidates
    for side in ("other", "node"):
        flagged = flagged.join(
            dense_nodes.selectExpr(f"node AS {side}", f"1 AS {side}_crowded"),
            side,
            "left",
        )
    rank_window = Window.partitionBy("node").orderBy(F.desc("votes"), "other")
    is_uncovered = F.expr(
        "depth = 1 AND (node_crowded IS NULL OR other_crowded IS NULL)"
    )
    return (
        flagged.withColumn("place", F.row_number().over(rank_window))
        .filter(is_uncovered | (F.col("place") <= TRIES_IN_CROWDS))
        .select("node", "other")
    )


def _nodes_needing_text(pairs: DataFrame, dense_nodes: DataFrame) -> DataFrame:
    """Return each paired or dense ``node``. The ``crowded`` flag avoids a later join on the texts."""
    pair_nodes = pairs.selectExpr(
        "explode(array(node, other)) AS node", "false AS crowded"
    )
    required_nodes = pair_nodes.union(dense_nodes.withColumn("crowded", F.lit(True)))
    return required_nodes.groupBy("node").agg(F.bool_or("crowded").alias("crowded"))


def _fetch_texts(docs: DataFrame, nodes: DataFrame, scratch: Scratch) -> DataFrame:
    """Fetch one representative text per node. A text is about half the size of its shingle set."""
    node_keys = scratch.keep(
        nodes.select("node", "crowded", "identity", "identity.row_key")
    )
    possible_matches, _ = BlockedBloom.of(node_keys, "row_key").split(
        docs, F.col("row_key")
    )
    # Stored fields are nullable. Cast the key up front, as a cast in the join would reshuffle the texts.
    join_key = _row_identity(F.col("row_key")).cast(
        node_keys.schema["identity"].dataType
    )
    texts = possible_matches.select(join_key.alias("identity"), "text").dropDuplicates(
        ["identity"]
    )
    return scratch.keep(
        texts.join(node_keys, "identity").select("node", "crowded", "text")
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: LshForestConfig
) -> DataFrame:
    """Return the pairs that meet the Jaccard similarity threshold, as edges.

    Each node has at most one leaf of candidates per tree, so neither join is skewed.
    """
    pair_texts = join_pair_nodes(pairs, texts.select("node", "text"))
    node_set, other_set = (
        shingle_set(text_col, config.shingle_words)
        for text_col in ("node_text", "other_text")
    )
    overlap = F.size(F.array_intersect(node_set, other_set)).cast("long")
    total_size = F.size(node_set).cast("long") + F.size(other_set)
    # The union size is ``total_size - overlap``. Solving for ``overlap`` intersects the sets only once.
    is_match = (100 + config.percent) * overlap >= config.percent * total_size
    compared = with_struct_fields(pair_texts, F.struct(is_match.alias("linked")))
    return compared.filter("linked").selectExpr("node AS src", "other AS dst")


def _assign_component_ids(
    sketches: DataFrame, nodes: DataFrame, labels: DataFrame, scratch: Scratch
) -> DataFrame:
    grouped_nodes = scratch.keep(
        nodes.join(labels, "node", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .selectExpr("fingerprint", "first_id", "nvl(component, node) AS component")
    )
    component_ids = scratch.keep(
        grouped_nodes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    id_lookup = lookup_join(
        grouped_nodes, component_ids, ["component"], "inner", ["fingerprint"]
    )
    id_lookup = scratch.keep(id_lookup.select("fingerprint", "component_id"))
    component_id = F.coalesce("component_id", "doc_id")
    return lookup_join(
        sketches, id_lookup, ["fingerprint"], "left", [SEQUENCE_COLUMN]
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "row_key",
    )
