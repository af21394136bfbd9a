"""Blocks of texts stored as flat byte arrays for vectorized processing without per-word loops.

Per-text values are concatenated into one array. The ``bounds`` offsets array has one more entry
than there are texts, and the values of text ``i`` are ``values[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Word delimiters and the regex that matches a word.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# UTF-8 continuation bytes, which never start a character.
CONTINUATION_BYTES = range(0x80, 0xC0)

# Approximate number of bytes a task processes at a time. A longer text gets its own block.
BLOCK_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class Spans:
    """Byte ranges within a block, such as its words."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class TextBlock:
    """The concatenated UTF-8 bytes of consecutive texts."""

    data: bytes
    bounds: np.ndarray

    def mask(self, byte_values: Iterable[int]) -> np.ndarray:
        """Return a boolean mask of the bytes that are in ``byte_values``."""
        lookup_table = np.zeros(256, np.uint8)
        lookup_table[list(byte_values)] = 1
        return np.frombuffer(self.data.translate(lookup_table.tobytes()), bool)

    def count(self, byte_values: Iterable[int]) -> np.ndarray:
        """Count the bytes of each text that are in ``byte_values``."""
        return count_per_text(self.mask(byte_values), self.bounds)

    def split(self, separators: bytes) -> Spans:
        """Split each text on the separator bytes and return the non-empty spans."""
        in_span = ~self.mask(separators)
        continues_span = np.zeros(len(in_span) + 1, bool)
        continues_span[1:-1] = in_span[:-1] & in_span[1:]
        continues_span[self.bounds] = False
        starts = np.flatnonzero(in_span & ~continues_span[:-1])
        ends = np.flatnonzero(in_span & ~continues_span[1:]) + 1
        return Spans(starts, ends, np.searchsorted(starts, self.bounds))

    def hashes(self, spans: Spans) -> np.ndarray:
        """Compute a 64-bit hash of each span, reading eight bytes at a time."""
        lengths = spans.ends - spans.starts
        lane_counts = (lengths + 7) >> 3
        lane_bounds = sizes_to_bounds(lane_counts)
        lane_indices = np.arange(lane_bounds[-1]) - np.repeat(
            lane_bounds[:-1], lane_counts
        )
        unaligned_view = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        values = unaligned_view[
            np.repeat(spans.starts, lane_counts) + (lane_indices << 3)
        ]
        values[lane_bounds[1:] - 1] <<= ((-lengths & 7) << 3).view(np.uint64)
        values += (lane_indices + 1).view(np.uint64) * _GOLDEN_GAMMA
        sums = np.add.reduceat(mix64(values), lane_bounds[:-1])
        return mix64(sums + lengths.view(np.uint64))


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[TextBlock]:
    """Split an array of texts into consecutive blocks. The array must not contain nulls."""
    data, bounds = flatten_bytes(texts)
    start = 0
    while start < len(texts):
        end = max(
            start + 1, np.searchsorted(bounds, bounds[start] + block_bytes, "right") - 1
        )
        offsets = bounds[start : end + 1]
        yield TextBlock(data[offsets[0] : offsets[-1]].tobytes(), offsets - offsets[0])
        start = end


def sanitize_text(column: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def map_blocks(
    column: Column | str,
    func: Callable[[TextBlock], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` block by block, producing one value of SQL type ``return_type`` per text."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(block) for block in iter_text_blocks(texts, block_bytes)]
        )

    return F.arrow_udf(process_batch, return_type)(sanitize_text(column))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and bounds of an Arrow string or binary array."""
    _, offsets, data = (large_array := values.cast(pa.large_binary())).buffers()
    bounds = np.frombuffer(
        offsets, np.int64, len(large_array) + 1, large_array.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(data: bytes | np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and bounds; the inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    return np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)


def count_per_text(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))


def sort_per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sort each text's values in place and return a mask of first occurrences within each text."""
    for start, end in pairwise(bounds.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[bounds] = True
    return is_first[:-1]


def window_hashes(
    word_hashes: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, Spans]:
    """Return the hash and word range of every sliding window of ``width`` words in each text."""
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    window_bounds = sizes_to_bounds(counts)
    starts = np.arange(window_bounds[-1]) + np.repeat(
        bounds[:-1] - window_bounds[:-1], counts
    )
    rolling_hashes = word_hashes[: max(len(word_hashes) - width + 1, 0)].copy()
    for shift in range(1, width):
        rolling_hashes *= _GOLDEN_GAMMA
        rolling_hashes += word_hashes[shift : shift + len(rolling_hashes)]
    return mix64(rolling_hashes[starts]), Spans(starts, starts + width, window_bounds)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to uint64 values in place."""
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values
