"""Candidate pair generation with an LSH forest (Bawa, Condie and Ganesan 2005) in one sorted table.

Each tree sorts the sets by a different rotation of their signatures, so sets with a long common
prefix are adjacent. Sets that share the first four values form a bucket (a *region*). Within a
region the prefix is extended until at most ``leaf_size`` sets share it, so dense regions are searched
deeper than sparse ones. Candidates are pairs in the same leaf or adjacent in sort order.

All trees are sorted in one range shuffle, which splits even the largest region. A region that is
larger than a leaf, or may continue in another batch, is flagged as *crowded*: not all its pairs are
candidates. The shuffle has one row per set and tree, so it carries only the sort key. Sizes and
parity bits are joined in afterwards, once per pair.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.frames import join_pair_nodes
from logloom.llm.shingles import HASHES_PER_WORD, PARITY_BITS, PARITY_COLUMNS
from logloom.session import get_shuffle_partitions

# Number of tree levels below a region. Each level is one byte of an additional MinHash value.
_LEVELS = 8
_EVEN_BYTES_MASK = 0x00FF00FF00FF00FF

_SEARCH_RESULT_COLUMNS = ("node", "other", "depth", "region")


@dataclass(frozen=True)
class LshForestConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    Two sets of ``shingle_words``-word shingles match if their Jaccard similarity, as a percentage,
    is at least ``percent``. The forest is sized so that a pair exactly at the threshold has a false
    negative probability of at most ``miss_chance``; it is far lower for more similar pairs. A set
    counts as crowded if it belongs to at least ``crowded_trees`` crowded regions.
    """

    shingle_words: int = 5
    percent: int = 80
    leaf_size: int = 8
    crowded_trees: int = 3
    miss_chance: float = 3e-5

    def __post_init__(self) -> None:
        if not 50 <= self.percent <= 100:
            raise ValueError("percent must lie between 50 and 100")

    @property
    def trees(self) -> int:
        """Number of trees needed for a matching pair to collide in at least ``crowded_trees``."""
        collision_prob = (self.percent / 100) ** HASHES_PER_WORD
        return next(
            n_trees
            for n_trees in count(self.crowded_trees)
            if _binomial_cdf(self.crowded_trees - 1, n_trees, collision_prob)
            <= self.miss_chance / 2
        )

    @property
    def max_parity_distance(self) -> int:
        """Maximum Hamming distance allowed between the parity bits of a matching pair."""
        mismatch_prob = (1 - self.percent / 100) / 2
        return next(
            n_bits
            for n_bits in range(PARITY_BITS + 1)
            if _binomial_cdf(PARITY_BITS - n_bits - 1, PARITY_BITS, 1 - mismatch_prob)
            <= self.miss_chance / 2
        )


def search_forest(sketches_df: DataFrame, forest: LshForestConfig) -> DataFrame:
    """Search sketches keyed by ``node``, returning candidate pairs and crowded-region markers.

    A candidate row has a ``node``, a smaller ``other`` id and their leaf's ``depth``, and appears
    once per tree that finds it. A row with a null ``other`` marks its node's ``region`` as crowded.
    """
    n_trees = forest.trees

    def get_signature_word(offset: int):
        return F.col("signature")[(F.col("tree") + offset) % n_trees]

    path = (
        get_signature_word(1)
        .bitwiseAND(_EVEN_BYTES_MASK)
        .bitwiseOR(get_signature_word(2).bitwiseAND(~_EVEN_BYTES_MASK))
    )
    sort_cols = ("region", "path", "node")
    return (
        sketches_df.select("*", F.posexplode("signature").alias("tree", "region"))
        .select("region", path.alias("path"), "node")
        .repartitionByRange(
            get_shuffle_partitions(sketches_df.sparkSession), *sort_cols
        )
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(
            partial(_search_batches, forest),
            ", ".join(f"{name} BIGINT" for name in _SEARCH_RESULT_COLUMNS),
        )
    )


def filter_candidates(
    search_results_df: DataFrame, sketches_df: DataFrame, forest: LshForestConfig
) -> DataFrame:
    """Deduplicate :func:`search_forest` candidates and filter them by size and parity distance.

    For each pair, ``votes`` is the sum of its leaf depths and ``depth`` is their minimum.
    """
    pairs_df = (
        search_results_df.filter("other < node")
        .groupBy("node", "other")
        .agg(F.sum("depth").alias("votes"), F.min("depth").alias("depth"))
    )
    hamming_distance = sum(
        F.expr(f"bit_count(node_{name} ^ other_{name})") for name in PARITY_COLUMNS
    )
    size_cols = ("node_n_shingles", "other_n_shingles")
    return (
        join_pair_nodes(
            pairs_df, sketches_df.select("node", "n_shingles", *PARITY_COLUMNS)
        )
        .filter(hamming_distance <= forest.max_parity_distance)
        .filter(100 * F.least(*size_cols) >= forest.percent * F.greatest(*size_cols))
        .select(*pairs_df.columns)
    )


def leaf_depths(prefix_lengths: np.ndarray, leaf_size: int) -> np.ndarray:
    """Return each sorted row's first level at which at most ``leaf_size`` rows share its prefix.

    ``prefix_lengths`` holds the number of levels each row shares with the previous row, counting the
    region as the first. Rows that no level separates get the number of levels plus one.
    """
    depths = np.ones(len(prefix_lengths), np.int64)
    for level in range(1, _LEVELS + 2):
        group_ids = np.cumsum(prefix_lengths < level)
        depths += np.bincount(group_ids)[group_ids] > leaf_size
    return depths


def _search_batches(
    forest: LshForestConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        regions, paths, nodes = (
            batch[name].to_numpy() for name in ("region", "path", "node")
        )
        prefix_lengths = _common_prefix_lengths(regions, paths)
        depths = leaf_depths(prefix_lengths, forest.leaf_size)

        left, right = _candidate_pairs(prefix_lengths, depths, forest.leaf_size)
        min_ids, max_ids = np.sort([nodes[left], nodes[right]], axis=0)
        yield _build_result_batch(node=max_ids, other=min_ids, depth=depths[left])

        is_crowded = (depths > 1) | (regions == regions[0]) | (regions == regions[-1])
        yield _build_result_batch(node=nodes[is_crowded], region=regions[is_crowded])


def _common_prefix_lengths(regions: np.ndarray, paths: np.ndarray) -> np.ndarray:
    prefix_lengths = np.zeros(len(regions), np.int64)
    same_region_rows = np.flatnonzero(regions[1:] == regions[:-1]) + 1
    diff_bits = (paths[same_region_rows] ^ paths[same_region_rows - 1]).view(np.uint64)
    prefix_lengths[same_region_rows] = 1 + sum(
        diff_bits >> np.uint64(8 * byte) == 0 for byte in range(_LEVELS)
    )
    return prefix_lengths


def _candidate_pairs(
    prefix_lengths: np.ndarray, depths: np.ndarray, leaf_size: int
) -> np.ndarray:
    """Return the row indices of pairs that are adjacent within a region or share a leaf."""
    leaf_ids = np.cumsum(prefix_lengths < depths)
    adjacent = np.flatnonzero(prefix_lengths)
    pairs = [(adjacent - 1, adjacent)]
    for gap in range(2, leaf_size):
        left = np.flatnonzero(leaf_ids[gap:] == leaf_ids[:-gap])
        pairs.append((left, left + gap))
    return np.hstack(pairs)


def _build_result_batch(**columns: np.ndarray) -> pa.RecordBatch:
    nulls = pa.nulls(len(columns["node"]), pa.int64())
    return pa.record_batch(
        {name: columns.get(name, nulls) for name in _SEARCH_RESULT_COLUMNS}
    )


def _binomial_cdf(successes: int, trials: int, prob: float) -> float:
    return sum(
        math.comb(trials, k) * prob**k * (1 - prob) ** (trials - k)
        for k in range(successes + 1)
    )
