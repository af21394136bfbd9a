"""Tests for best-fit bin packing, its lower bounds, token matrices and certified packing."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from logloom.llm import queries
from logloom.llm.best_fit import best_fit_decreasing, bin_count_lower_bound
from logloom.llm.certified_packing import (
    PIECE_COLUMNS,
    pack_certified,
    tokenize_into_pieces,
)
from logloom.llm.token_matrices import (
    MatrixLayout,
    as_array,
    document_pieces,
    pack_matrices,
    read_matrices,
    write_matrices,
)
from logloom.llm.tokenizing import tokenizer_file
from tests.llm.support import (
    collect_multiset,
    make_documents_df,
    make_df,
    edge_case_documents,
    with_clashing_columns,
)


def reference_pieces(rows, tokenizer_name, capacity, end_id):
    """Yield the document id, start offset and token ids of each piece."""
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for start in range(0, len(ids), capacity):
            yield doc_id, start, ids[start : start + capacity]


def summarize_pieces(pieces, capacity):
    return Counter(
        (doc_id, start // capacity, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, ids in pieces
    )


def reference_best_fit(lengths, capacity):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    return sorted(bin_loads)


def optimal_bin_count(lengths, capacity):
    states = {()}
    for length in lengths:
        states = {
            tuple(sorted((*bins[:i], load + length, *bins[i + 1 :])))
            for bins in states
            for i, load in enumerate((*bins, 0))
            if load + length <= capacity
        }
    return min(map(len, states))


def bound(lengths, capacity):
    return bin_count_lower_bound(*np.unique(lengths, return_counts=True), capacity)


def count_gapless_sequences(placements, capacity):
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == end_offsets[sequence_id] and offset + length <= capacity
        end_offsets[sequence_id] += length
    return len(end_offsets)


def count_sequences(pieces, capacity):
    placements = collect_multiset(pieces, "sequence_id", "offset", "length").elements()
    return count_gapless_sequences(placements, capacity)


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_segment_tree_best_fit_matches_linear_scan(capacity):
    lengths = np.random.default_rng(capacity).integers(1, capacity + 1, 500)
    bins, offsets = best_fit_decreasing(lengths, capacity)
    count_gapless_sequences(zip(bins, offsets, lengths), capacity)
    assert sorted(np.bincount(bins, lengths)) == reference_best_fit(lengths, capacity)


def test_lower_bound_never_exceeds_optimum_and_improves_on_sum_bound():
    rng, n_tight = random.Random(1), 0
    for _ in range(300):
        capacity = rng.choice([12, 20, 31])
        lengths = [rng.randint(1, capacity) for _ in range(8)]
        optimum = optimal_bin_count(lengths, capacity)
        assert -(-sum(lengths) // capacity) <= bound(lengths, capacity) <= optimum
        n_tight += bound(lengths, capacity) == optimum
    assert n_tight >= 285
    assert bound([34] * 10, 100) == 5


def test_exchanges_between_partitions_reduce_sequence_count(spark):
    lengths = np.random.default_rng(3).integers(10, 71, 600).tolist()
    schema = pa.schema(dict.fromkeys(PIECE_COLUMNS, pa.int64()))
    pieces = make_df(
        spark, [(n, 0, 0, length, 0) for n, length in enumerate(lengths)], schema
    )
    baseline = pack_certified(pieces, 100, partition_pieces=40, exchanges=0)
    exchanged = pack_certified(pieces, 100, partition_pieces=40)
    assert exchanged.lower_bound == bound(lengths, 100)
    assert exchanged.lower_bound <= exchanged.n_sequences < baseline.n_sequences
    assert count_sequences(exchanged.pieces, 100) == exchanged.n_sequences
    assert collect_multiset(exchanged.pieces, *PIECE_COLUMNS) == collect_multiset(
        pieces
    )
    with pytest.raises(ValueError, match="no length"):
        pack_certified(pieces, 50)


@pytest.mark.parametrize("rows", [edge_case_documents(), []])
def test_packs_edge_case_documents_without_losing_tokens(spark, rows):
    docs = with_clashing_columns(
        make_documents_df(spark, rows), "piece", "length", "offset"
    )
    pieces = tokenize_into_pieces(
        docs, tokenizer_file(queries.WORD_TOKENIZER), 128, end_id=1
    )
    packing = pack_certified(pieces, 128)
    expected = summarize_pieces(
        reference_pieces(rows, queries.WORD_TOKENIZER, 128, 1), 128
    )
    assert collect_multiset(packing.pieces, *PIECE_COLUMNS) == expected
    assert count_sequences(packing.pieces, 128) == packing.n_sequences


def test_documents_table_packing_is_complete_and_near_optimal(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    rows = queries.read_table(spark, data_dir, "documents").collect()
    result = queries.packed_sequences(spark, data_dir)
    expected = summarize_pieces(
        reference_pieces(rows, queries.WORD_TOKENIZER, 4096, 1), 4096
    )
    assert collect_multiset(result, *PIECE_COLUMNS) == expected
    assert count_sequences(result, 4096) <= result.first().lower_bound + 1


@pytest.mark.parametrize(
    ("rows", "end_id"),
    [(edge_case_documents(), 9), (edge_case_documents(), 70_000), ([], 9)],
)
def test_documents_round_trip_through_written_matrices(spark, at, rows, end_id):
    docs = with_clashing_columns(make_documents_df(spark, rows), "matrix_id", "starts")
    layout = MatrixLayout(end_id, width=96, n_rows=5, window_ids=2000)
    write_matrices(docs, at("matrices"), tokenizer_file(queries.BYTE_TOKENIZER), layout)
    matrices = read_matrices(spark, at("matrices"))
    id_dtype = "<u2" if end_id < 65_536 else "<u4"

    expected = reference_pieces(rows, queries.BYTE_TOKENIZER, 96, end_id)
    assert collect_multiset(
        document_pieces(matrices), "doc_id", "start", "ids"
    ) == Counter(
        (doc_id, start, np.array(ids, id_dtype).tobytes())
        for doc_id, start, ids in expected
    )
    stored = matrices.collect()
    assert len({matrix.matrix_id for matrix in stored}) == len(stored)
    for matrix in stored:
        assert as_array(matrix).shape == (matrix.n_rows, 96) and matrix.n_rows <= 5
        assert set(range(0, 96 * matrix.n_rows + 1, 96)) <= set(matrix.cu_seqlens)
        expected_positions = [
            pos for size in np.diff(matrix.cu_seqlens) for pos in range(size)
        ]
        assert as_array(matrix, "position_ids").ravel().tolist() == expected_positions


def test_documents_table_matrices_need_little_padding_and_no_shuffle(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    docs = queries.read_table(spark, data_dir, "documents")
    pieces = reference_pieces(
        docs.collect(), queries.BYTE_TOKENIZER, 2048, queries.BYTE_END_ID
    )
    n_tokens = sum(len(ids) for *_, ids in pieces)
    n_rows = sum(
        matrix.n_rows for matrix in queries.token_matrices(spark, data_dir).collect()
    )
    assert n_tokens <= 2048 * n_rows <= 1.02 * n_tokens

    packed = pack_matrices(
        docs, tokenizer_file(queries.BYTE_TOKENIZER), MatrixLayout(0)
    )
    assert "Exchange" not in packed._jdf.queryExecution().executedPlan().toString()
