"""Word shingle sets and their MinHash sketches.

A text's shingle set holds the 64-bit hashes of its distinct ``width``-word n-grams, with ASCII
letters lowercased. A shorter text yields one shingle, and a text with no words yields an empty set.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from logloom.llm.text_blocks import (
    WHITE_SPACE,
    TextBlock,
    sizes_to_bounds,
    count_per_text,
    map_blocks,
    mix64,
    sort_per_text,
    struct_array,
    window_hashes,
)

# Number of MinHash values, truncated to 16 bits, packed into each 64-bit signature word.
HASHES_PER_WORD = 4

# An additional 1-bit MinHash sketch, stored in two words, cheaply rejects clearly dissimilar sets.
PARITY_BITS = 128
PARITY_COLUMNS = ("parity_0", "parity_1")


def shingle_set(text: Column | str, width: int) -> Column:
    """Return a text's distinct shingle hashes as an array in ascending order."""

    def compute_shingles(block: TextBlock) -> pa.Array:
        shingles, bounds = _shingle_sets(block, width)
        return pa.ListArray.from_arrays(bounds, shingles)

    return map_blocks(text, compute_shingles, "ARRAY<BIGINT>")


def sketch(text: Column | str, width: int, n_words: int) -> Column:
    """Build a struct of the set's ``fingerprint``, ``n_shingles``, ``signature`` and parity bits."""
    n_hashes = max(n_words * HASHES_PER_WORD, PARITY_BITS)

    def compute_sketches(block: TextBlock) -> pa.Array:
        shingles, bounds = _shingle_sets(block, width)
        minhashes = _minhash_signatures(shingles, bounds, n_hashes)
        signature = minhashes[:, : n_words * HASHES_PER_WORD].astype("<u2").view("<i8")
        parity = np.packbits(minhashes[:, :PARITY_BITS] & 1, axis=1).view("<i8")
        return struct_array(
            fingerprint=_fingerprints(shingles, bounds),
            n_shingles=np.diff(bounds),
            signature=pa.ListArray.from_arrays(
                np.arange(len(bounds)) * n_words, signature.ravel()
            ),
            **dict(zip(PARITY_COLUMNS, parity.T)),
        )

    parity_fields = ", ".join(f"{name} BIGINT" for name in PARITY_COLUMNS)
    schema = f"fingerprint BINARY, n_shingles BIGINT, signature ARRAY<BIGINT>, {parity_fields}"
    return map_blocks(text, compute_sketches, schema)


def _shingle_sets(block: TextBlock, width: int) -> tuple[np.ndarray, np.ndarray]:
    lowercased = TextBlock(block.data.lower(), block.bounds)
    words = lowercased.split(WHITE_SPACE)
    word_counts = np.diff(words.bounds)
    pad_counts = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    padded = np.insert(
        lowercased.hashes(words), np.repeat(words.bounds[1:], pad_counts), 0
    )
    hashes, windows = window_hashes(
        padded, sizes_to_bounds(word_counts + pad_counts), width
    )
    shingles = hashes.view(np.int64)
    distinct_mask = sort_per_text(shingles, windows.bounds)
    return shingles[distinct_mask], sizes_to_bounds(
        count_per_text(distinct_mask, windows.bounds)
    )


def _fingerprints(shingles: np.ndarray, bounds: np.ndarray) -> pa.Array:
    shingle_sets = (shingles[start:end] for start, end in pairwise(bounds.tolist()))
    return pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary())


def _minhash_signatures(
    shingles: np.ndarray, bounds: np.ndarray, n_hashes: int
) -> np.ndarray:
    """Hash the minimum shingle per set and permutation. All empty sets share one signature."""
    multipliers = (
        mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    values = shingles.astype(np.uint32)
    non_empty = np.flatnonzero(np.diff(bounds))
    permuted = np.empty_like(values)
    minhashes = np.zeros((len(bounds) - 1, n_hashes), np.uint64)
    for i, multiplier in enumerate(multipliers):
        np.multiply(values, multiplier, out=permuted)
        minhashes[non_empty, i] = np.minimum.reduceat(permuted, bounds[non_empty])
    return mix64(minhashes)
