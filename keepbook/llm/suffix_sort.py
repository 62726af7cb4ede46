"""Sort a task's suffixes using mergesort with hash-based comparisons.

Polynomial prefix hashes test two substrings for equality in constant time. A binary search over
them finds the longest common prefix (LCP) of two suffixes, and the next byte determines their
order. Hashes can collide, so the result is verified against the raw bytes, and the sort is retried
with another base on failure. Each step is vectorised over all pending comparisons.
"""

from collections.abc import Sequence

import numpy as np

from keepbook.llm.arrays import run_start_mask, run_indices, concat_ranges, slices

# Arbitrary odd numbers, which have inverses modulo 2**64.
BASES = (0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3)

_VERIFY_BATCH_SIZE = 2**18


class PrefixHashes:
    """Polynomial prefix hashes of ``data`` modulo 2**64, for constant-time substring hashing."""

    def __init__(self, data: np.ndarray, base: int = BASES[0]):
        self.data, self.base = data, base
        self._sums = _powers(base, len(data) + 1)
        self._sums[0] = 0
        self._sums[1:] *= data
        np.cumsum(self._sums, out=self._sums)
        self._shifts = _powers(pow(base, -1, 2**64), len(data) + 1)

    def at(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Return the hashes of the substrings with the given starts and sizes."""
        return (self._sums[starts + sizes] - self._sums[starts]) * self._shifts[starts]

    def sliding(self, start: int, end: int, size: int) -> np.ndarray:
        """Compute ``at(arange(start, end), size)`` using slices instead of index arrays."""
        sums = self._sums[start + size : end + size] - self._sums[start:end]
        return sums * self._shifts[start:end]

    def common_extension(
        self, left: np.ndarray, right: np.ndarray, max_lcp: np.ndarray
    ) -> np.ndarray:
        """Return the hash-based LCP length of each pair of positions, capped at ``max_lcp``."""
        lcp = max_lcp.copy()
        mismatches = np.flatnonzero(self.at(left, max_lcp) != self.at(right, max_lcp))
        left = left[mismatches]
        right = right[mismatches]
        high = max_lcp[mismatches]
        low = np.zeros_like(high)
        for _ in range(int(high.max(initial=1) - 1).bit_length()):
            mid = (low + high) >> 1
            is_equal = self.at(left, mid) == self.at(right, mid)
            low = np.where(is_equal, mid, low)
            high = np.where(is_equal, high, mid)
        lcp[mismatches] = low
        return lcp


def sort_suffixes(
    hashes: PrefixHashes,
    starts: np.ndarray,
    sizes: np.ndarray,
    buckets: np.ndarray,
    spare_bases: Sequence[int] = BASES[1:],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and LCP array of the given suffixes, truncated to ``sizes`` bytes.

    The suffix array holds indices into ``starts``, sorted by bucket and then by bytes. The LCP
    array holds the length of the prefix each suffix shares with the previous one in its bucket.
    """
    order = np.argsort(buckets)
    is_bucket_start = run_start_mask(buckets[order])
    suffixes = _Suffixes(hashes, starts, sizes)
    suffixes.mergesort(order, np.append(np.flatnonzero(is_bucket_start), len(order)))

    successors = np.flatnonzero(~is_bucket_start)
    lcp = np.zeros(len(order), np.int64)
    lcp[successors], is_valid = suffixes.verify(
        order[successors - 1], order[successors]
    )
    if is_valid:
        return order, lcp
    if not spare_bases:
        raise ArithmeticError("Different substrings had equal hashes under every base.")
    rehashed = PrefixHashes(hashes.data, spare_bases[0])
    return sort_suffixes(rehashed, starts, sizes, buckets, spare_bases[1:])


class _Suffixes:
    def __init__(self, hashes: PrefixHashes, starts: np.ndarray, sizes: np.ndarray):
        self.hashes = hashes
        self.starts = starts
        self.sizes = sizes

    def mergesort(self, order: np.ndarray, bounds: np.ndarray) -> None:
        """Sort ``order`` in place within each range between consecutive ``bounds``.

        Runs that are already in order skip the merge, so equal suffixes cost one comparison each.
        """
        starts, ends, width = bounds[:-1], bounds[1:], 1
        while (unsorted := ends - starts > width).any():
            starts, ends = starts[unsorted], ends[unsorted]
            merge_counts = (ends - starts + width - 1) // (2 * width)
            bucket = run_indices(merge_counts)
            run_starts = starts[bucket] + 2 * width * concat_ranges(0, merge_counts)
            right_sizes = np.minimum(ends[bucket] - run_starts - width, width)
            _, left_byte, right_byte = self._compare(
                order[run_starts + width - 1], order[run_starts + width]
            )
            self._merge(
                order,
                run_starts[left_byte > right_byte],
                width,
                right_sizes[left_byte > right_byte],
            )
            width *= 2

    def _merge(
        self, order: np.ndarray, starts: np.ndarray, width: int, right_sizes: np.ndarray
    ) -> None:
        """Merge each sorted run of ``width`` items at ``starts`` with the next ``right_sizes`` items.

        Binary search locates the insertion point of each right run's median, then of its quartiles
        within the narrowed bounds, and so on. Like a sequential merge, this takes a linear number
        of comparisons.
        """
        offset = concat_ranges(0, right_sizes)
        start = np.repeat(starts, right_sizes)
        size = np.repeat(right_sizes, right_sizes)
        right_items = order[start + width + offset]
        insertion_points = np.zeros(len(offset), np.int64)
        stride = width
        while stride:
            pivots = np.flatnonzero((offset + 1) & (2 * stride - 1) == stride)
            lower, upper = (
                insertion_points.take(pivots + step, mode="clip")
                for step in (-stride, stride)
            )
            low = np.where(offset[pivots] >= stride, lower, 0)
            high = np.where(offset[pivots] + stride < size[pivots], upper, width)
            while (active := np.flatnonzero(low < high)).size:
                mid = (low[active] + high[active]) >> 1
                pending = pivots[active]
                _, right_byte, left_byte = self._compare(
                    right_items[pending], order[start[pending] + mid]
                )
                low[active] = np.where(right_byte >= left_byte, mid + 1, low[active])
                high[active] = np.where(right_byte >= left_byte, high[active], mid)
            insertion_points[pivots] = low
            stride //= 2

        left_items = order[concat_ranges(starts, np.full(len(starts), width))]
        slots = concat_ranges(starts, right_sizes + width)
        order[slots] = -1
        order[start + offset + insertion_points] = right_items
        order[slots[order[slots] < 0]] = left_items

    def _compare(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each pair's LCP length and the next byte of both suffixes (-1 past the end)."""
        max_lcp = np.minimum(self.sizes[left], self.sizes[right])
        lcp = self.hashes.common_extension(
            self.starts[left], self.starts[right], max_lcp
        )
        return lcp, self._byte(left, lcp), self._byte(right, lcp)

    def _byte(self, suffix: np.ndarray, offset: np.ndarray) -> np.ndarray:
        value = self.hashes.data.take(self.starts[suffix] + offset, mode="clip").astype(
            np.int16
        )
        return np.where(offset < self.sizes[suffix], value, -1)

    def verify(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, bool]:
        """Return adjacent suffixes' LCP lengths and whether the bytes confirm them and the order."""
        lcp, left_byte, right_byte = self._compare(left, right)
        data, starts = self.hashes.data, self.starts
        return lcp, bool(((left_byte < right_byte) | (left_byte < 0)).all()) and all(
            np.array_equal(
                data[concat_ranges(starts[left[chunk]], lcp[chunk])],
                data[concat_ranges(starts[right[chunk]], lcp[chunk])],
            )
            for chunk in slices(lcp, _VERIFY_BATCH_SIZE)
        )


def _powers(base: int, count: int) -> np.ndarray:
    powers, filled = np.empty(count, np.uint64), 1
    powers[0] = 1
    while filled < count:
        step = min(filled, count - filled)
        np.multiply(
            powers[:step],
            np.uint64(pow(base, filled, 2**64)),
            out=powers[filled : filled + step],
        )
        filled += step
    return powers
