"""Tests for block-max vector search against a brute-force reference."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from logloom.llm import block_max_search, queries
from logloom.llm.block_max_search import Shard, build_index, quantize, search
from tests.llm.support import (
    assert_matches_sql,
    collect_multiset,
    make_df,
    with_clashing_columns,
)

EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
)
VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "vector": pa.list_(pa.int64())})


def brute_force_search(vectors, query_vectors, k):
    results = Counter()
    for query_id in {query_id for query_id, _ in query_vectors}:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for query_vec_id, query in query_vectors
            for vec_id, vector in vectors
            if query_vec_id == query_id != vec_id
        )
        top_k = enumerate(scored[:k], start=1)
        results.update(
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in top_k
        )
    return results


def test_search_is_exact_for_edge_case_vectors_across_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(block_max_search, "INDEX_VALUES_PER_TASK", 400)
    monkeypatch.setattr(block_max_search, "QUERY_VALUES_PER_TASK", 100)
    vectors_with_ties = np.random.default_rng(0).integers(-2, 3, (200, 4)) / 8
    valid_rows = [(n - 40, row) for n, row in enumerate(vectors_with_ties.tolist())]
    valid_rows += [(n, [0.25] * 4) for n in range(200, 260)]
    valid_rows += [
        valid_rows[40],
        valid_rows[41],
        (300, []),
        (301, [9.0]),
        (320, [-0.001, 0, 0, 0, 0, 5.0]),
    ]
    invalid_rows = [
        (400, None),
        (420, [None, 1]),
        (440, [math.nan]),
        (460, [-math.inf]),
        (None, [9]),
    ]
    embeddings = make_df(spark, valid_rows + invalid_rows, EMBEDDING_SCHEMA)
    vectors = quantize(with_clashing_columns(embeddings, "vector", "score"), 64)

    quantized_rows = [
        (vec_id, [math.floor(64 * x) for x in row]) for vec_id, row in valid_rows
    ]
    expected = brute_force_search(
        quantized_rows, [row for row in quantized_rows if row[0] % 20 == 0], 7
    )
    assert (
        collect_multiset(
            search(build_index(vectors, 4), vectors.filter("vec_id % 20 = 0"), 7)
        )
        == expected
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(0, [1])],
        [(0, [2**31, 1]), (1, [2**31, 1]), (2, [2**31, 2]), (3, [-(2**31), 0])],
    ],
)
def test_search_handles_small_inputs_and_scores_beyond_double_precision(spark, rows):
    vectors = make_df(spark, rows, VECTOR_SCHEMA)
    assert collect_multiset(
        search(build_index(vectors, 2), vectors, 20)
    ) == brute_force_search(rows, rows, 20)


def test_search_prunes_most_blocks_for_clustered_vectors(spark):
    noise = np.random.default_rng(1).integers(0, 4, (1024, 16))
    matrix = noise + 40 * np.eye(16, dtype=int).repeat(64, axis=0)
    rows = list(enumerate(matrix.tolist()))
    blocks = build_index(make_df(spark, rows, VECTOR_SCHEMA), 16).toArrow()

    shard = Shard(blocks, 16, int(matrix.max()))
    scores, ids = shard.top(np.arange(0, 1024, 100), matrix[::100], 5)
    actual = {
        (100 * q, n + 1, ids[q, n], scores[q, n]) for q, n in np.ndindex(ids.shape)
    }
    assert actual == set(brute_force_search(rows, rows[::100], 5))
    assert shard.scored <= 0.1 * len(ids) * len(blocks)


def test_nearest_vectors_query_matches_reference_sql(spark, data_root):
    result = queries.nearest_vectors(spark, f"{data_root}/sf0.1")
    sql = queries.reference_sql("nearest_vectors")
    assert_matches_sql(result, sql, embeddings=f"{data_root}/sf0.1/embeddings.parquet")
