"""Exact top-k search by integer inner product, with block-max pruning.

The index sorts vectors by id and splits them into small blocks. Each block stores its vectors (the
forward index) and the maximum and minimum of each dimension. Summing the larger of a query's
products with those two over all dimensions gives an upper bound on its score in the block. Each
query visits blocks in descending bound order and stops once a bound falls below its k-th score
(Mallia, Suel and Tonellotto 2024). Pruning works best when vectors are sparse or adjacent ids have
similar vectors.

Neither side is broadcast. Queries and blocks are each partitioned into groups of bounded size, each
pair of a query group and an index shard is searched in one task, and the top-k results are merged.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm.text_blocks import sizes_to_bounds
from logloom.workspace import SEQUENCE_COLUMN, Scratch

# Target number of vector components per task, for the index and the queries respectively.
INDEX_VALUES_PER_TASK = 1 << 22
QUERY_VALUES_PER_TASK = 1 << 21

# Number of (query, block) upper bounds sorted per batch.
_BOUNDS_PER_BATCH = 1 << 20

_INDEX_SCHEMA = "ids ARRAY<BIGINT>, forward ARRAY<ARRAY<BIGINT>>, maxima ARRAY<BIGINT>, minima ARRAY<BIGINT>"
_NO_SCORE = np.iinfo(np.int64).min


def quantize(embeddings: DataFrame, scale: float) -> DataFrame:
    """Quantize each ``embedding`` with ``floor(scale * x)``, returning ``vec_id`` and ``vector``.

    Rows are dropped if the id or embedding is null, or any component is null or not finite.
    """
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.filter(F.col("vec_id").isNotNull() & is_finite).select(
        F.col("vec_id").cast("long"), vector.alias("vector")
    )


def build_index(vectors_df: DataFrame, block_size: int = 64) -> DataFrame:
    """Build a block index over ``vec_id`` and ``vector``, materialized for reuse across searches."""
    sorted_df = (
        vectors_df.select("vec_id", "vector")
        .repartitionByRange("vec_id", F.xxhash64("vector"))
        .sortWithinPartitions("vec_id")
    )
    blocks_df = sorted_df.mapInArrow(
        partial(_build_index_blocks, block_size), _INDEX_SCHEMA
    )
    return Scratch(vectors_df.sparkSession).keep_numbered(blocks_df)


def search(index_df: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` ``vec_id`` matches per ``query_id``, with 1-based ``rank`` and ``score``.

    Queries have ``vec_id`` and ``vector`` columns and never match their own id. Ties go to the
    smaller id, and shorter vectors are zero-padded. Duplicate index rows match separately, and
    queries with the same id share one ranking. The result is empty if either input is empty.
    The search fails if a score overflows 64 bits.
    """
    queries = Scratch(index_df.sparkSession).keep_numbered(
        queries.select("vec_id", "vector")
    )
    n_query_values = queries.agg(F.sum(F.size("vector") + k)).first()[0] or 1
    n_index_values = (
        index_df.agg(F.sum(F.size("ids") * (F.size("maxima") + 1))).first()[0] or 1
    )
    n_groups = math.ceil(n_query_values / QUERY_VALUES_PER_TASK)
    n_shards = math.ceil(n_index_values / INDEX_VALUES_PER_TASK)
    n_groups = max(
        n_groups,
        math.ceil(index_df.sparkSession.sparkContext.defaultParallelism / n_shards),
    )

    def group_by_tile(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ):
        bucketed_df = df.withColumn(
            bucket_col, F.pmod(F.col(SEQUENCE_COLUMN), F.lit(n_buckets)).cast("int")
        )
        replicated_df = bucketed_df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )
        n_tiles = n_shards * n_groups
        return replicated_df.repartition(2 * n_tiles, "group", "shard").groupBy(
            "group", "shard"
        )

    candidates_df = (
        group_by_tile(queries, "group", n_groups, "shard", n_shards)
        .cogroup(group_by_tile(index_df, "shard", n_shards, "group", n_groups))
        .applyInArrow(
            partial(_search_tile, k), "query_id BIGINT, vec_id BIGINT, score BIGINT"
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked_df = candidates_df.select(
        "query_id", F.row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked_df.filter(F.col("rank") <= k)


class Shard:
    """Index blocks searched by one task. ``scored`` counts the (query, block) pairs evaluated."""

    def __init__(self, blocks: pa.Table, width: int, max_abs_query_value: int):
        ids = blocks["ids"].combine_chunks()
        self._ids = ids.flatten().to_numpy()
        self._bounds = sizes_to_bounds(ids.value_lengths().to_numpy())
        forward = _to_matrix(blocks["forward"].combine_chunks().flatten(), width)
        # float64 multiplication is fastest, and is exact as long as every sum fits in 53 bits.
        max_abs_score = _largest(forward) * max_abs_query_value * width
        self._number = float if max_abs_score < 1 << 53 else object
        self._forward = forward.astype(self._number)
        self._maxima = _to_matrix(blocks["maxima"].combine_chunks(), width).astype(
            self._number
        )
        self._minima = _to_matrix(blocks["minima"].combine_chunks(), width).astype(
            self._number
        )
        self.scored = 0

    def top(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-k scores and ids for each query. Unfilled slots score ``_NO_SCORE``."""
        queries = queries.astype(self._number)
        upper_bounds = (
            np.maximum(queries, 0) @ self._maxima.T
            + np.minimum(queries, 0) @ self._minima.T
        )
        block_order = np.argsort(-upper_bounds, axis=1, kind="stable")
        scores = np.full((len(queries), k), _NO_SCORE)
        ids = np.zeros_like(scores)

        # Advance all queries together in doubling windows, to score a block for many at once.
        start, end = 0, 1
        while start < block_order.shape[1]:
            window = block_order[:, start:end]
            query_rows, positions = np.nonzero(
                np.take_along_axis(upper_bounds, window, 1) >= scores[:, -1:]
            )
            if not len(query_rows):
                break
            candidate_blocks = window[query_rows, positions]
            by_block = np.argsort(candidate_blocks, kind="stable")
            blocks, offsets = np.unique(candidate_blocks[by_block], return_index=True)
            for block, rows in zip(
                blocks.tolist(), np.split(query_rows[by_block], offsets[1:])
            ):
                min_id = self._ids[self._bounds[block]]
                rows = rows[
                    _outranks_kth(
                        upper_bounds[rows, block],
                        min_id,
                        scores[rows, -1],
                        ids[rows, -1],
                    )
                ]
                self._score(block, rows, query_ids, queries, scores, ids)
            start, end = end, 2 * end
        return scores, ids

    def _score(
        self,
        block: int,
        rows: np.ndarray,
        query_ids: np.ndarray,
        queries: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
    ) -> None:
        """Score a block against the given query rows and update their top-k results in place."""
        self.scored += len(rows)
        block_slice = slice(self._bounds[block], self._bounds[block + 1])
        vec_ids = self._ids[block_slice]
        new_scores = (queries[rows] @ self._forward[block_slice].T).astype(np.int64)
        new_scores[query_ids[rows, None] == vec_ids] = _NO_SCORE
        is_improved = _outranks_kth(
            new_scores, vec_ids, scores[rows, -1:], ids[rows, -1:]
        ).any(axis=1)
        rows = rows[is_improved]
        new_scores = new_scores[is_improved]
        all_scores = np.hstack([scores[rows], new_scores])
        all_ids = np.hstack([ids[rows], np.broadcast_to(vec_ids, new_scores.shape)])
        top_indices = np.lexsort((all_ids, ~all_scores))[:, : scores.shape[1]]
        scores[rows] = np.take_along_axis(all_scores, top_indices, 1)
        ids[rows] = np.take_along_axis(all_ids, top_indices, 1)


def _outranks_kth(
    scores: np.ndarray, ids: np.ndarray, kth_scores: np.ndarray, kth_ids: np.ndarray
) -> np.ndarray:
    return (scores > kth_scores) | ((scores == kth_scores) & (ids < kth_ids))


def _search_tile(k: int, queries: pa.Table, blocks: pa.Table) -> pa.Table:
    query_ids = queries["vec_id"].to_numpy()
    scores = np.full((len(query_ids), k), _NO_SCORE)
    ids = np.zeros_like(scores)
    if len(queries) and len(blocks):
        vectors = _to_matrix(queries["vector"].combine_chunks())
        shard = Shard(
            blocks.sort_by(SEQUENCE_COLUMN), vectors.shape[1], _largest(vectors)
        )
        batch_size = max(_BOUNDS_PER_BATCH // max(len(blocks), 64), 1)
        for start in range(0, len(query_ids), batch_size):
            batch = slice(start, start + batch_size)
            scores[batch], ids[batch] = shard.top(query_ids[batch], vectors[batch], k)
    has_score = scores != _NO_SCORE
    result_query_ids = np.repeat(query_ids, has_score.sum(axis=1))
    return pa.table(
        {
            "query_id": result_query_ids,
            "vec_id": ids[has_score],
            "score": scores[has_score],
        }
    )


def _build_index_blocks(
    block_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = _to_matrix(batch["vector"])
        starts = np.arange(0, len(batch), block_size)
        maxima = np.maximum.reduceat(vectors, starts)
        minima = np.minimum.reduceat(vectors, starts)
        block_offsets = np.append(starts, len(batch))
        extrema_offsets = np.arange(len(starts) + 1) * vectors.shape[1]
        yield pa.record_batch(
            {
                "ids": pa.ListArray.from_arrays(block_offsets, batch["vec_id"]),
                "forward": pa.ListArray.from_arrays(block_offsets, batch["vector"]),
                "maxima": pa.ListArray.from_arrays(extrema_offsets, maxima.ravel()),
                "minima": pa.ListArray.from_arrays(extrema_offsets, minima.ravel()),
            }
        )


def _to_matrix(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to ``width`` (default: the longest vector)."""
    lengths = pc.list_value_length(vectors).to_numpy()
    padded_width = max(lengths.max(initial=0), width or 0)
    matrix = np.zeros((len(vectors), padded_width), np.int64)
    matrix[np.arange(padded_width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _largest(values: np.ndarray) -> int:
    return max(int(values.max(initial=0)), -int(values.min(initial=0)))
