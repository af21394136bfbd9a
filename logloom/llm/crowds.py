"""Exact search for the edges that an LSH forest misses in its crowded regions.

Only edges between different connected components matter. Three steps narrow the search:

1. Drop sets with too few shingles that occur in any other set. This removes documents that only
   share a long passage.
2. Group components that still share a region into a candidate cluster (a *crowd*). Near duplicates
   that are already connected form no crowd and need no further work.
3. Within a crowd, compare the sets outside the largest component (the *fringe*) with all others,
   in tiles of bounded size. A tile emits one edge for each pair of components it merges.

The cost is therefore crowd size times fringe size, spread over a proportional number of tasks.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.text_blocks import sizes_to_bounds
from logloom.operators.graphs import connected_components
from logloom.operators.joins import lookup_join
from logloom.session import get_shuffle_partitions
from logloom.workspace import Scratch

# Approximate maximum weight of each of a tile's two blocks. A set's weight is its shingle count
# plus a fixed overhead.
BLOCK_WEIGHT = 1 << 19
_WEIGHT_PER_SET = 256


def find_remaining_edges(
    sets_df: DataFrame,
    labels_df: DataFrame,
    regions_df: DataFrame,
    threshold_pct: int,
    scratch: Scratch,
) -> DataFrame:
    """Return enough (``src``, ``dst``) edges between components to connect all near duplicates.

    For each crowded ``node``, ``sets_df`` holds its ``shingles``, ``labels_df`` its current
    ``component``, and ``regions_df`` every crowded ``region`` it belongs to.
    """

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, threshold_pct)

    candidates_df = scratch.keep(
        _filter_by_shared_shingles(sets_df, threshold_pct).join(labels_df, "node")
    )
    region_components_df = scratch.keep(
        regions_df.join(candidates_df, "node").select("region", "component").distinct()
    )
    shared_regions_df = scratch.keep(
        region_components_df.groupBy("region")
        .agg(F.min("component").alias("dst"), F.count("*").alias("components"))
        .filter("components > 1")
    )
    region_edges_df = lookup_join(
        region_components_df, shared_regions_df, ["region"], "inner", ["component"]
    )
    region_edges_df = region_edges_df.selectExpr("component AS src", "dst")
    if shared_regions_df.isEmpty():
        return region_edges_df

    crowds_df = connected_components(region_edges_df).toDF("component", "crowd")
    members_df = scratch.keep(
        lookup_join(candidates_df, crowds_df, ["component"], "inner", ["node"])
    )
    tiles_df = _assign_tiles(members_df, scratch).join(
        sets_df.select("node", "shingles"), "node"
    )
    return (
        tiles_df.select("crowd", "component", "shingles", "block", F.inline("tiles"))
        .groupBy("crowd", "probing", "probed")
        .applyInArrow(find_edges, "src BIGINT, dst BIGINT")
    )


def _filter_by_shared_shingles(sets_df: DataFrame, threshold_pct: int) -> DataFrame:
    unshared_counts_df = (
        sets_df.select("node", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("node").alias("node"))
        .filter("holders = 1")
        .groupBy("node")
        .agg(F.count("*").alias("own"))
    )
    return (
        sets_df.select("node", F.size("shingles").cast("long").alias("size"))
        .join(unshared_counts_df, "node", "left")
        .filter(f"100 * (size - coalesce(own, 0)) >= {threshold_pct} * size")
        .select("node", (F.col("size") + _WEIGHT_PER_SET).alias("weight"))
    )


def _assign_tiles(members_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Assign each member a ``block`` and the ``tiles`` that block is compared in.

    Fringe blocks are numbered first, and each probes itself and all later blocks. Blocks are small
    enough that a single crowd holding most of the weight still yields a tile for every task.
    """
    (total_weight,) = members_df.agg(F.sum("weight")).first()
    weight_per_block = min(
        BLOCK_WEIGHT,
        total_weight / (2 * math.sqrt(get_shuffle_partitions(members_df.sparkSession))),
    )
    block_counts_df = scratch.keep(
        members_df.groupBy("crowd", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("crowd")
        .agg(
            F.max_by("component", "weight").alias("core"),
            F.ceil(F.max("weight") / weight_per_block).alias("core_blocks"),
            F.ceil((F.sum("weight") - F.max("weight")) / weight_per_block).alias(
                "fringe_blocks"
            ),
        )
    )
    block_expr = """if(component = core,
        fringe_blocks + pmod(xxhash64(node), core_blocks), pmod(xxhash64(node), fringe_blocks))"""
    tiles_expr = """transform(
        sequence(0L, fringe_blocks + if(component = core, 0, core_blocks) - 1),
        other -> struct(least(block, other) AS probing, greatest(block, other) AS probed))"""
    return (
        lookup_join(members_df, block_counts_df, ["crowd"], "inner", ["node"])
        .withColumn("block", F.expr(block_expr))
        .selectExpr("node", "crowd", "component", "block", f"{tiles_expr} AS tiles")
    )


def _find_tile_edges(tile: pa.Table, threshold_pct: int) -> pa.Table:
    blocks = tile["block"].to_numpy()
    component_ids, labels = np.unique(tile["component"].to_numpy(), return_inverse=True)
    index = _SetDifferenceIndex(tile["shingles"].combine_chunks())
    edges = []
    for row in np.flatnonzero(blocks == tile["probing"].to_numpy()).tolist():
        distances = index.distances(row)
        size_sums = index.sizes[row] + index.sizes
        is_similar = 100 * (size_sums - distances) >= threshold_pct * (
            size_sums + distances
        )
        if len(
            matched_labels := np.unique(labels[is_similar & (labels != labels[row])])
        ):
            edges += [
                (component_ids[labels[row]], dst)
                for dst in component_ids[matched_labels]
            ]
            labels[np.isin(labels, matched_labels)] = labels[row]
    endpoints = np.array(edges, np.int64).reshape(-1, 2)
    return pa.table({"src": endpoints[:, 0], "dst": endpoints[:, 1]})


class _SetDifferenceIndex:
    """Inverted index of each set's delta from the majority set (the shingles most sets contain).

    Two sets have the same symmetric difference as their deltas, which are small for similar sets.
    """

    def __init__(self, sets: pa.ListArray):
        self.sizes = np.diff(sets.offsets.to_numpy()).astype(np.int64)
        rows = np.repeat(np.arange(len(sets)), self.sizes)
        shingles = sets.flatten().to_numpy()
        _, codes, doc_freqs = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        majority_codes = np.flatnonzero(2 * doc_freqs > len(sets))
        is_majority = 2 * doc_freqs[codes] > len(sets)
        is_missing = np.ones((len(sets), len(majority_codes)), bool)
        is_missing[
            rows[is_majority], np.searchsorted(majority_codes, codes[is_majority])
        ] = False
        missing_rows, missing_cols = np.nonzero(is_missing)
        rows = np.concatenate([rows[~is_majority], missing_rows])
        codes = np.concatenate([codes[~is_majority], majority_codes[missing_cols]])

        self._departures = np.bincount(rows, minlength=len(sets))
        self._codes_by_row = np.split(
            codes[np.argsort(rows)], sizes_to_bounds(self._departures)[1:-1]
        )
        self._postings = rows[np.argsort(codes)]
        self._posting_bounds = sizes_to_bounds(
            np.bincount(codes, minlength=len(doc_freqs))
        )

    def distances(self, row: int) -> np.ndarray:
        """Return the size of the symmetric difference between the set at ``row`` and every set."""
        codes = self._codes_by_row[row]
        starts = self._posting_bounds[codes]
        lengths = self._posting_bounds[codes + 1] - starts
        offsets = sizes_to_bounds(lengths)
        posting_indices = np.arange(offsets[-1]) + np.repeat(
            starts - offsets[:-1], lengths
        )
        overlap_counts = np.bincount(
            self._postings[posting_indices], minlength=len(self.sizes)
        )
        return self._departures[row] + self._departures - 2 * overlap_counts
