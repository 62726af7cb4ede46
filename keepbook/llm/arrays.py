"""NumPy helpers for hashing and for ragged arrays stored as flat values with offsets."""

from collections.abc import Iterator

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser, so each output bit depends on every input bit."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def scale_hashes(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map 64-bit hashes to integers in ``[0, n_buckets)``, preserving sort order."""
    return ((hashes >> 32) * np.uint64(n_buckets) >> 32).view(np.int64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_indices(sizes: np.ndarray) -> np.ndarray:
    """Return each element's run index, given the sizes of consecutive runs."""
    return np.repeat(np.arange(len(sizes)), sizes)


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Flag the first element and every element that differs from the previous one in any key."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_run_start


def assign_group_ids(
    sort_order: np.ndarray, is_group_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group id and the index of one representative per group.

    ``is_group_start`` marks the group boundaries in ``sort_order``.
    """
    group_ids = np.empty(len(sort_order), np.int64)
    group_ids[sort_order] = np.cumsum(is_group_start) - 1
    return group_ids, sort_order[is_group_start]


def min_by_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the minimum value per group. Group ids must be contiguous and start at 0."""
    group_mins = np.full(group_ids.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(group_mins, group_ids, np.ascontiguousarray(values))
    return group_mins


def slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size up to ``limit``; an oversized element gets its own."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end
