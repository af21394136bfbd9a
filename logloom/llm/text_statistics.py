"""Per-text count statistics. Words and lines are compared by their 64-bit hashes.

- ``n_words``, ``word_chars``: whitespace-delimited words and the code points they contain.
- ``n_symbols``, ``n_capitals``, ``n_exclamations``, ``n_stops``: characters in each class.
- ``n_lines``, ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line.
- ``n_repeat_words``: words covered by repeated 8-word windows, including the first occurrence.
- ``n_echo_words``: words identical to the preceding word.
- ``n_short_words``: words of at most three bytes, a proxy for function words in prose.
"""

import string

import numpy as np

from logloom.llm.text_blocks import (
    CONTINUATION_BYTES,
    WHITE_SPACE,
    Spans,
    TextBlock,
    sizes_to_bounds,
    count_per_text,
    sort_per_text,
    window_hashes,
)

REPEAT_WINDOW = 8

# The characters counted by each character-class statistic.
_CHAR_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_exclamations": b"!",
    "n_stops": b".,;:?",
}

STATISTICS = (
    "n_words",
    "word_chars",
    *_CHAR_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_echo_words",
    "n_short_words",
)


def text_statistics(block: TextBlock) -> dict[str, np.ndarray]:
    """Compute all ``STATISTICS`` for each text in the block."""
    words = block.split(WHITE_SPACE)
    hashes = block.hashes(words)
    lengths = words.ends - words.starts
    equals_previous = np.zeros(len(hashes) + 1, bool)
    equals_previous[1:-1] = hashes[1:] == hashes[:-1]
    equals_previous[words.bounds] = False
    n_lines, n_distinct_lines = _count_lines(block, words)
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": np.diff(sizes_to_bounds(lengths)[words.bounds])
        - block.count(CONTINUATION_BYTES),
        **{name: block.count(chars) for name, chars in _CHAR_CLASSES.items()},
        "n_lines": n_lines,
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": _count_repeat_words(hashes, words.bounds),
        "n_echo_words": count_per_text(equals_previous, words.bounds),
        "n_short_words": count_per_text(lengths <= 3, words.bounds),
    }


def _count_lines(block: TextBlock, words: Spans) -> tuple[np.ndarray, np.ndarray]:
    lines = block.split(b"\n")
    has_words = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    counts = count_per_text(has_words, lines.bounds)
    bounds = sizes_to_bounds(counts)
    return counts, count_per_text(
        sort_per_text(block.hashes(lines)[has_words], bounds), bounds
    )


def _count_repeat_words(word_hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    hashes, windows = window_hashes(word_hashes, bounds, REPEAT_WINDOW)
    hashes += np.repeat(
        np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(windows.bounds)
    )
    order = np.argsort(hashes)
    duplicate_indices = np.flatnonzero(np.diff(hashes[order]) == 0)
    starts = windows.starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    covered = np.zeros(len(word_hashes), bool)
    for shift in range(REPEAT_WINDOW):
        covered[starts + shift] = True
    return count_per_text(covered, bounds)
