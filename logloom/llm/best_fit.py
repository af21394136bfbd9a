"""Best-fit-decreasing bin packing of one task's pieces, and lower bounds on the bin count."""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np

from logloom.llm.text_blocks import sizes_to_bounds

# Number of parameters to try per family of dual-feasible functions. Any choice gives a valid bound.
_MAX_THRESHOLDS = 256
_MAX_STEP_FUNCTIONS = 20


class CapacityTree:
    """Max segment tree that indexes open bins by remaining capacity."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._bins: dict[int, list[int]] = defaultdict(list)

    def add(self, bin_id: int, remaining: int) -> None:
        self._bins[remaining].append(bin_id)
        node = self._leaves + remaining
        max_remaining = self._largest
        while node and max_remaining[node] < remaining:
            max_remaining[node] = remaining
            node >>= 1

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for a positive length and return its id and remaining capacity."""
        node, max_remaining = 1, self._largest
        if max_remaining[node] < length:
            return None
        while node < self._leaves:
            node = 2 * node + (max_remaining[2 * node] < length)
        remaining = node - self._leaves
        bin_id = self._bins[remaining].pop()
        if not self._bins[remaining]:
            max_remaining[node] = 0
            while (node := node >> 1) and max_remaining[node] == remaining:
                max_remaining[node] = (
                    max_remaining[2 * node + 1] or max_remaining[2 * node]
                )
        return bin_id, remaining


def split_into_pieces(
    bounds: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each piece's document index, start offset within the document and length.

    Only the last piece of a document can be shorter than ``capacity``.
    """
    doc_sizes = np.diff(bounds)
    piece_counts = -(-doc_sizes // capacity)
    doc_indices = np.repeat(np.arange(len(doc_sizes)), piece_counts)
    starts = (
        np.arange(len(doc_indices)) - sizes_to_bounds(piece_counts)[doc_indices]
    ) * capacity
    return doc_indices, starts, np.minimum(doc_sizes[doc_indices] - starts, capacity)


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's zero-based bin id and offset in that bin. Ties keep their input order."""
    order = np.argsort(-lengths, kind="stable")
    tree = CapacityTree(capacity)
    n_bins = 0
    sorted_assignments = []
    for length in lengths[order].tolist():
        bin_id, remaining = tree.take_tightest(length) or (n_bins, capacity)
        n_bins += bin_id == n_bins
        sorted_assignments.append((bin_id, capacity - remaining))
        if remaining > length:
            tree.add(bin_id, remaining - length)
    assignments = np.empty((len(order), 2), np.int64)
    assignments[order] = np.reshape(sorted_assignments, (-1, 2))
    return assignments[:, 0], assignments[:, 1]


def bin_count_lower_bound(
    lengths: np.ndarray, counts: np.ndarray, capacity: int
) -> int:
    """Return a lower bound on the bins needed for ``counts`` pieces of ascending ``lengths``.

    A dual-feasible function rescales lengths so that any pieces that fit in a bin still fit. The
    rescaled total divided by the rescaled capacity is therefore a lower bound. This returns the
    tightest bound over many such functions.
    """
    rescaled = _dual_feasible_values(lengths.astype(np.int64), capacity)
    return max(
        -(-int(values @ counts) // scaled_capacity)
        for values, scaled_capacity in rescaled
    )


def _dual_feasible_values(
    lengths: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, int]]:
    yield lengths, capacity

    # Fekete and Schepers (2001): round lengths down with a step function.
    for n_steps in range(1, _MAX_STEP_FUNCTIONS + 1):
        steps, remainder = np.divmod(lengths * (n_steps + 1), capacity)
        yield np.where(
            remainder == 0, lengths * n_steps, steps * capacity
        ), capacity * n_steps

    small_lengths = lengths[2 * lengths <= capacity]
    for threshold in small_lengths[
        :: len(small_lengths) // _MAX_THRESHOLDS + 1
    ].tolist():
        # Martello and Toth (1990): ignore pieces below the threshold, and round a piece up to a
        # full bin if it leaves less than the threshold free.
        yield np.where(
            lengths > capacity - threshold, capacity, lengths * (lengths >= threshold)
        ), capacity

        # Carlier, Clautiaux and Moukrim (2007): count the threshold-sized pieces each one displaces.
        per_bin = capacity // threshold
        displaced = np.where(
            2 * lengths > capacity,
            per_bin - (capacity - lengths) // threshold,
            lengths // threshold,
        )
        yield np.where(2 * lengths == capacity, per_bin, 2 * displaced), 2 * per_bin
