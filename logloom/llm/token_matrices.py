"""Training batches: documents tokenized and packed into token id matrices by best-fit decreasing.

Each row of the output table is one ``n_rows`` x ``width`` matrix:

- ``input_ids`` and ``position_ids`` are stored in row-major order as little-endian unsigned
  integers of ``id_bytes`` bytes. Positions restart at 0 for each segment.
- ``cu_seqlens`` are the cumulative segment lengths over the flattened matrix, from 0 to its size,
  as expected by variable-length attention kernels. Segments never span rows.
- ``doc_ids`` and ``starts`` give each segment's document and its token offset within that document.
  Padding at the end of a row is a segment with a null start.

Each task packs its own partition one window at a time, so tokens are never shuffled and a failed
task can simply be retried. A window holds thousands of documents, which keeps padding minimal.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import count
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from logloom.llm.best_fit import best_fit_decreasing, split_into_pieces
from logloom.llm.text_blocks import iter_text_blocks, sizes_to_bounds, sanitize_text
from logloom.llm.tokenizing import CHUNKED_BLOCK_BYTES, Encoder, WorkerCache

_MATRIX_SCHEMA = pa.schema(
    {
        "matrix_id": pa.int64(),
        "n_rows": pa.int32(),
        "width": pa.int32(),
        "id_bytes": pa.int32(),
        "input_ids": pa.binary(),
        "position_ids": pa.binary(),
        "cu_seqlens": pa.list_(pa.int32()),
        "doc_ids": pa.list_(pa.int64()),
        "starts": pa.list_(pa.int64()),
    }
)

# Readers load one row group at a time, and these rows are far larger than Parquet defaults assume.
_WRITE_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "4",
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class MatrixLayout:
    """``end_id`` terminates each document and pads rows. ``window_ids`` limits per-task memory."""

    end_id: int
    width: int = 2048
    n_rows: int = 32
    window_ids: int = 1 << 23


def pack_matrices(
    docs: DataFrame, tokenizer_path: str, layout: MatrixLayout
) -> DataFrame:
    """Tokenize the ``text`` of each ``doc_id`` and pack every token into a matrix exactly once.

    Only documents longer than a row are split, into full rows and a remainder. Null or empty text
    yields only the end id. Null ids, duplicate ids and duplicate rows are treated as ordinary
    documents, extra columns are ignored, and empty input produces no matrices. The last matrix in
    a window may have fewer rows.
    """
    encoder = WorkerCache(docs.sparkSession, tokenizer_path, Encoder)
    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    return texts.mapInArrow(
        partial(_pack_task, encoder, layout), from_arrow_schema(_MATRIX_SCHEMA)
    )


def write_matrices(
    docs: DataFrame, path: str, tokenizer_path: str, layout: MatrixLayout
) -> None:
    """Write the output of :func:`pack_matrices` to a new Parquet table."""
    pack_matrices(docs, tokenizer_path, layout).write.options(**_WRITE_OPTIONS).parquet(
        path
    )


def read_matrices(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_MATRIX_SCHEMA)).parquet(path)


def as_array(matrix: Mapping[str, Any], column: str = "input_ids") -> np.ndarray:
    """Return a zero-copy view of a row's ``input_ids`` or ``position_ids`` for data loaders."""
    return np.frombuffer(matrix[column], f"<u{matrix['id_bytes']}").reshape(
        -1, matrix["width"]
    )


def document_pieces(matrices: DataFrame) -> DataFrame:
    """Return each segment's ``doc_id``, ``start`` and ``ids``, for reconstructing documents."""
    segments_expr = """transform(starts, (start, i) -> struct(
        doc_ids[i] AS doc_id,
        start AS start,
        substring(
            input_ids, cu_seqlens[i] * id_bytes + 1, (cu_seqlens[i + 1] - cu_seqlens[i]) * id_bytes
        ) AS ids))"""
    return matrices.selectExpr("matrix_id", f"inline({segments_expr})").where(
        "start IS NOT NULL"
    )


def _pack_task(
    encoder: WorkerCache[Encoder],
    layout: MatrixLayout,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    matrix_ids = count(TaskContext.get().partitionId() << 32)
    for window in _iter_encoded_windows(encoder.get(), layout, batches):
        doc_ids, token_ids, sizes = zip(*window)
        bounds = sizes_to_bounds(np.concatenate(sizes))
        for matrix in _pack_window(
            pa.concat_arrays(doc_ids), np.concatenate(token_ids), bounds, layout
        ):
            yield pa.RecordBatch.from_pylist(
                [{"matrix_id": next(matrix_ids), **matrix}], _MATRIX_SCHEMA
            )


def _iter_encoded_windows(
    encoder: Encoder, layout: MatrixLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[list[tuple[pa.Array, np.ndarray, np.ndarray]]]:
    """Yield windows of encoded blocks. Each block is (document ids, token ids, document sizes)."""
    max_id = max(encoder.vocabulary_size - 1, layout.end_id, layout.width - 1)
    id_dtype = "<u2" if max_id < 1 << 16 else "<u4"
    window, n_tokens = [], 0
    for batch in batches:
        doc_ids = batch["doc_id"]
        for block in iter_text_blocks(
            batch["text"], min(CHUNKED_BLOCK_BYTES, layout.window_ids)
        ):
            token_ids, bounds = encoder.encode(block, layout.end_id)
            sizes = np.diff(bounds)
            window.append((doc_ids[: len(sizes)], token_ids.astype(id_dtype), sizes))
            doc_ids = doc_ids[len(sizes) :]
            n_tokens = n_tokens + len(token_ids)
            if n_tokens >= layout.window_ids:
                yield window
                window, n_tokens = [], 0
    if window:
        yield window


def _pack_window(
    doc_ids: pa.Array, token_ids: np.ndarray, bounds: np.ndarray, layout: MatrixLayout
) -> Iterator[dict[str, Any]]:
    doc_indices, starts, lengths = split_into_pieces(bounds, layout.width)
    row_indices, row_offsets = best_fit_decreasing(lengths, layout.width)
    piece_doc_ids = doc_ids.take(doc_indices).to_pylist()
    token_offsets = bounds[doc_indices] + starts

    segments_by_row = [[] for _ in range(row_indices.max() + 1)]
    for piece in np.argsort(row_offsets, kind="stable").tolist():
        tokens = token_ids[token_offsets[piece] : token_offsets[piece] + lengths[piece]]
        segments_by_row[row_indices[piece]].append(
            (piece_doc_ids[piece], int(starts[piece]), tokens)
        )
    for segments in segments_by_row:
        if pad_length := layout.width - sum(len(tokens) for *_, tokens in segments):
            segments.append(
                (None, None, np.full(pad_length, layout.end_id, token_ids.dtype))
            )

    positions = np.arange(layout.width, dtype=token_ids.dtype)
    for first_row in range(0, len(segments_by_row), layout.n_rows):
        rows = segments_by_row[first_row : first_row + layout.n_rows]
        segment_doc_ids, segment_starts, segment_tokens = zip(
            *(segment for row in rows for segment in row)
        )
        sizes = [len(tokens) for tokens in segment_tokens]
        yield {
            "n_rows": len(rows),
            "width": layout.width,
            "id_bytes": token_ids.itemsize,
            "input_ids": np.concatenate(segment_tokens).tobytes(),
            "position_ids": np.concatenate(
                [positions[:size] for size in sizes]
            ).tobytes(),
            "cu_seqlens": sizes_to_bounds(np.array(sizes)).tolist(),
            "doc_ids": segment_doc_ids,
            "starts": segment_starts,
        }
