"""Pack documents into sequences, with a provable bound on the optimality gap.

Pieces are hashed into partitions of bounded size, and each is packed with best-fit-decreasing. A
partition whose bin count meets its lower bound is *certified*: its packing is optimal. The others
release all their partially filled bins, which are reshuffled and repacked so that documents from
different partitions can share a bin. Packing only uses lengths; tokens are never shuffled.
"""

import math
import zlib
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.best_fit import (
    best_fit_decreasing,
    split_into_pieces,
    bin_count_lower_bound,
)
from logloom.llm.frames import small_arrow_batches
from logloom.llm.text_blocks import TextBlock, map_blocks, struct_array
from logloom.llm.tokenizing import CHUNKED_BLOCK_BYTES, Encoder, WorkerCache
from logloom.workspace import SEQUENCE_COLUMN, Scratch, materialize

PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32")


@dataclass(frozen=True)
class PackingResult:
    """Pieces packed into ``n_sequences`` sequences. Any packing needs at least ``lower_bound``."""

    pieces: DataFrame
    n_sequences: int
    lower_bound: int


def tokenize_into_pieces(
    docs_df: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize documents, append ``end_id`` and return one row of ``PIECE_COLUMNS`` per piece.

    A document is only split if it exceeds ``capacity``. ``ids_crc32`` is the checksum of the piece's
    token ids as little-endian 32-bit integers. Null or empty text yields one single-token piece.
    Null ids, duplicate ids and duplicate rows get no special treatment. Extra columns are ignored.
    """
    encoder = WorkerCache(docs_df.sparkSession, tokenizer_path, Encoder)

    def compute_piece_metadata(block: TextBlock) -> pa.Array:
        token_ids, bounds = encoder.get().encode(block, end_id)
        doc_indices, starts, lengths = split_into_pieces(bounds, capacity)
        spans = zip((bounds[doc_indices] + starts).tolist(), lengths.tolist())
        checksums = np.array(
            [
                zlib.crc32(token_ids[offset : offset + length])
                for offset, length in spans
            ]
        )
        pieces = struct_array(start=starts, length=lengths, ids_crc32=checksums)
        return pa.ListArray.from_arrays(
            np.searchsorted(doc_indices, np.arange(len(bounds))), pieces
        )

    return_type = "ARRAY<STRUCT<start BIGINT, length BIGINT, ids_crc32 BIGINT>>"
    piece_metadata = map_blocks(
        "text", compute_piece_metadata, return_type, CHUNKED_BLOCK_BYTES
    )
    exploded_df = docs_df.select(
        "doc_id", F.posexplode_outer(piece_metadata).alias("piece", "described")
    )
    return exploded_df.select("doc_id", "piece", "described.*")


def pack_certified(
    pieces_df: DataFrame,
    capacity: int,
    partition_pieces: int = 50_000,
    exchanges: int = 3,
) -> PackingResult:
    """Assign each piece from :func:`tokenize_into_pieces` a ``sequence_id`` and gapless ``offset``.

    ``certified`` is true if the last partition to pack the piece met its lower bound. Exchange
    rounds never add sequences, and stop early once the global lower bound is met or fewer than two
    partitions remain. Equal-length pieces are packed in input order. Empty input yields no rows.
    """

    def repack_partition(partition: pa.Table) -> pa.Table:
        return _repack(partition, capacity)

    with Scratch(pieces_df.sparkSession) as scratch:
        with small_arrow_batches(pieces_df.sparkSession):
            numbered_df = scratch.keep_numbered(pieces_df.select(*PIECE_COLUMNS))
        lengths, counts = _length_counts(numbered_df, capacity)
        lower_bound, n_pending_pieces = bin_count_lower_bound(
            lengths, counts, capacity
        ), int(counts.sum())

        pending_df = numbered_df.selectExpr(
            "*",
            f"{SEQUENCE_COLUMN} AS sequence_id",
            "0L AS offset",
            "false AS certified",
            "true AS loose",
        )
        finalized_dfs, n_finalized_bins = [], 0
        for iteration in range(exchanges + 1):
            n_partitions = max(math.ceil(n_pending_pieces / partition_pieces), 1)
            partition_key = F.pmod(
                F.xxhash64("sequence_id", F.lit(iteration)), F.lit(n_partitions)
            )
            packed_df = scratch.keep(
                pending_df.groupBy(partition_key).applyInArrow(
                    repack_partition, pending_df.schema
                )
            )
            n_pending_pieces, n_pending_bins, n_newly_finalized = packed_df.selectExpr(
                "count_if(loose)",
                "count_if(loose AND offset = 0)",
                "count_if(NOT loose AND offset = 0)",
            ).first()
            finalized_dfs.append(packed_df.filter("NOT loose"))
            pending_df, n_finalized_bins = (
                packed_df.filter("loose"),
                n_finalized_bins + n_newly_finalized,
            )
            if (
                n_partitions == 1
                or not n_pending_pieces
                or n_finalized_bins + n_pending_bins == lower_bound
            ):
                break
        result_df = reduce(DataFrame.unionByName, finalized_dfs, pending_df).drop(
            SEQUENCE_COLUMN, "loose"
        )
        return PackingResult(
            materialize(result_df), n_finalized_bins + n_pending_bins, lower_bound
        )


def _length_counts(
    pieces_df: DataFrame, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the distinct piece lengths (at most ``capacity`` of them) and their counts."""
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(pieces_df.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    lengths = sorted(counts)
    return np.array(lengths, np.int64), np.array(
        [counts[length] for length in lengths], np.int64
    )


def _repack(pieces: pa.Table, capacity: int) -> pa.Table:
    """Repack whole bins unless that adds bins. A bin's id is the row number of its first piece."""
    pieces = pieces.sort_by(SEQUENCE_COLUMN)
    lengths = pieces["length"].to_numpy()
    row_numbers = pieces[SEQUENCE_COLUMN].to_numpy()
    bins, offsets = best_fit_decreasing(lengths, capacity)
    _, previous_bins = np.unique(pieces["sequence_id"].to_numpy(), return_inverse=True)
    if bins.max() > previous_bins.max():
        bins = previous_bins
        offsets = pieces["offset"].to_numpy()

    bin_loads = np.bincount(bins, lengths)
    is_certified = len(bin_loads) == bin_count_lower_bound(
        *np.unique(lengths, return_counts=True), capacity
    )
    # Even certified partitions release their emptiest bin, since several of those may fit in one.
    is_released = (
        np.arange(len(bin_loads)) == bin_loads.argmin() if is_certified else True
    )
    sequence_ids = np.empty(len(bin_loads), np.int64)
    sequence_ids[bins[offsets == 0]] = row_numbers[offsets == 0]
    return pa.table(
        {
            **{name: pieces[name] for name in (*PIECE_COLUMNS, SEQUENCE_COLUMN)},
            "sequence_id": sequence_ids[bins],
            "offset": offsets,
            "certified": np.full(len(bins), is_certified),
            "loose": (is_released & (bin_loads < capacity))[bins],
        }
    )
