"""Suffix mergesort that uses prefix hashes to compare suffixes in logarithmic time.

The comparisons in each step of the sort are vectorized.
"""

from itertools import count

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from sensorlake.llm.arrays import sizes_to_offsets, concat_ranges

MODULUS = 2**31 - 1


class PrefixHashes:
    """Polynomial hashes of every prefix of a text, for constant-time substring equality checks."""

    def __init__(self, text: np.ndarray, base: int, modulus: int):
        powers = np.ones(1, np.uint64)
        while len(powers) < len(text):
            next_powers = (
                powers[: len(text) - len(powers)]
                * pow(base, len(powers), modulus)
                % modulus
            )
            powers = np.concatenate([powers, next_powers])
        self._text = text
        self._modulus = modulus
        self._powers = powers
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(powers[: len(text)] * text)]
        )

    def equal(
        self, left: np.ndarray, right: np.ndarray, size: np.ndarray | int
    ) -> np.ndarray:
        def shifted_hash(start: np.ndarray, shift: np.ndarray) -> np.ndarray:
            return (
                (self._sums[start + size] - self._sums[start])
                % self._modulus
                * self._powers[shift]
                % self._modulus
            )

        return shifted_hash(left, right) == shifted_hash(right, left)

    def precedes(self, left: np.ndarray, right: np.ndarray, depth: int) -> np.ndarray:
        """Return whether each left suffix sorts strictly before the right one, comparing the first `depth` bytes.

        Binary-searches for the longest common prefix, then compares the next byte.
        """
        result = ~self.equal(left, right, depth)
        left, right = left[result], right[result]
        lcp = np.zeros(len(left), np.int64)
        for bit in reversed(range((depth - 1).bit_length() if len(left) else 0)):
            candidate = np.minimum(lcp + (1 << bit), depth - 1)
            lcp = np.where(self.equal(left, right, candidate), candidate, lcp)
        result[result] = self._text[left + lcp] < self._text[right + lcp]
        return result


def _mergesort(
    hashes: PrefixHashes, starts: np.ndarray, bucket_sizes: np.ndarray, depth: int
) -> np.ndarray:
    """Return the stable sort order of the suffixes within each bucket, using bottom-up mergesort."""
    order = np.arange(len(starts))
    bucket_offsets = sizes_to_offsets(bucket_sizes)
    width = 1
    while (active_buckets := np.flatnonzero(bucket_sizes > width)).size:
        merge_counts = (bucket_sizes[active_buckets] + width - 1) // (2 * width)
        midpoints = np.repeat(bucket_offsets[active_buckets], merge_counts) + width * (
            2 * concat_ranges(0, merge_counts) + 1
        )
        ends = np.minimum(
            midpoints + width,
            np.repeat(bucket_offsets[active_buckets + 1], merge_counts),
        )
        needs_merge = hashes.precedes(
            starts[order[midpoints]], starts[order[midpoints - 1]], depth
        )
        midpoints, right_sizes = midpoints[needs_merge], (ends - midpoints)[needs_merge]

        # Binary-search the left run for each right-run suffix's insertion point; left-run suffixes then fill the gaps.
        right = concat_ranges(midpoints, right_sizes)
        right_starts = np.repeat(midpoints, right_sizes)
        low = right_starts - width
        high = right_starts.copy()
        while (pending := np.flatnonzero(low < high)).size:
            probe = (low[pending] + high[pending]) // 2
            is_before = hashes.precedes(
                starts[order[right[pending]]], starts[order[probe]], depth
            )
            high[pending[is_before]], low[pending[~is_before]] = (
                probe[is_before],
                probe[~is_before] + 1,
            )
        # The running maximum keeps positions distinct if a hash collision corrupted a search; otherwise it is a no-op.
        positions = np.maximum.accumulate(low) + right - right_starts
        is_gap = np.zeros(len(order), bool)
        is_gap[concat_ranges(midpoints - width, width + right_sizes)] = True
        is_gap[positions] = False
        order[positions], order[is_gap] = (
            order[right],
            order[concat_ranges(midpoints - width, np.full(len(midpoints), width))],
        )
        width *= 2
    return order


def sort_suffixes(
    text: np.ndarray,
    starts: np.ndarray,
    bucket_sizes: np.ndarray,
    depth: int,
    modulus: int = MODULUS,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at `starts`, grouped into consecutive buckets, by their first `depth` bytes.

    Returns the stable sort order within each bucket and the offsets of the runs with identical `depth`-byte prefixes.
    Adjacent suffixes are verified byte by byte. If a hash collision put any out of order, the sort is retried with
    a different base, so the result is always exact.
    """
    is_boundary = np.zeros(len(starts) + 1, bool)
    is_boundary[sizes_to_offsets(bucket_sizes)] = True
    for attempt in count():
        base = int(np.random.default_rng(attempt).integers(2, modulus - 1))
        order = _mergesort(
            PrefixHashes(text, base, modulus), starts, bucket_sizes, depth
        )
        prefixes = (
            sliding_window_view(text, depth)[starts[order]].view(f"S{depth}").ravel()
        )
        mismatches = np.flatnonzero(
            (prefixes[:-1] != prefixes[1:]) & ~is_boundary[1:-1]
        )
        if (prefixes[mismatches] < prefixes[mismatches + 1]).all():
            is_boundary[mismatches + 1] = True
            return order, np.flatnonzero(is_boundary)
