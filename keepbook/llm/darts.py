"""Weighted word shingles, DartMinHash signatures (Christiani, 2020) and exact Jaccard similarity.

A shingle of weight w is a region of width w and unbounded rank. The region is split into one cell
per occurrence, whose width is the weight that occurrence adds. Darts in each cell follow a Poisson
process seeded only by the cell's hash, so two texts share the same darts where their regions
overlap. Each dart maps to one signature coordinate, which keeps the minimum-rank dart. The
probability that two texts match in a coordinate equals their weighted Jaccard similarity.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from keepbook.llm.arrays import (
    GOLDEN_RATIO_64,
    run_start_mask,
    mix64,
    sizes_to_offsets,
    run_indices,
    concat_ranges,
    scale_hashes,
)
from keepbook.llm.texts import Texts, window_hashes

# Functions that map a shingle's occurrence count in a text to its weight.
WEIGHTINGS = {
    "count": lambda counts: counts.astype(float),
    "log": lambda counts: np.log2(1 + counts),
    "presence": lambda counts: np.minimum(counts, 1.0),
}

_NO_DART = np.iinfo(np.uint64).max
_CELLS_PER_BATCH = 2048


class Regions(NamedTuple):
    """The cells of a batch of texts, as parallel arrays of text index, cell hash and width."""

    text: np.ndarray
    cell: np.ndarray
    width: np.ndarray

    def weights(self) -> np.ndarray:
        """Return the total weight of each text."""
        return np.bincount(self.text, self.width)


def shingle_regions(
    column: pa.Array | pa.ChunkedArray, shingle_size: int, weighting: str
) -> Regions:
    """Build shingles of ``shingle_size`` lowercase words. Shorter or empty texts get one shingle."""
    texts = Texts.of(pc.utf8_lower(column))
    words = texts.words()
    word_counts = np.diff(words.offsets)
    padded_counts = np.maximum(word_counts, shingle_size)
    offsets = sizes_to_offsets(padded_counts)
    shingle_counts = padded_counts - shingle_size + 1
    padded_hashes = np.zeros(offsets[-1], np.uint64)
    padded_hashes[concat_ranges(offsets[:-1], word_counts)] = texts.hashes(
        words.starts, words.ends
    )
    shingle_hashes = window_hashes(
        padded_hashes, concat_ranges(offsets[:-1], shingle_counts), shingle_size
    )
    text_indices = run_indices(shingle_counts)

    text_shingle_keys = shingle_hashes + text_indices.view(np.uint64)
    order = np.argsort(text_shingle_keys)
    occurrence_indices = np.empty(len(order), np.int64)
    frequencies = np.diff(
        np.flatnonzero(run_start_mask(text_shingle_keys[order])), append=len(order)
    )
    occurrence_indices[order] = concat_ranges(0, frequencies)

    widths = np.diff(WEIGHTINGS[weighting](np.arange(frequencies.max(initial=0) + 1)))[
        occurrence_indices
    ]
    cell_hashes = mix64(shingle_hashes + occurrence_indices.view(np.uint64))
    return Regions(
        *(field[widths > 0] for field in (text_indices, cell_hashes, widths))
    )


def signatures(regions: Regions, num_hashes: int) -> np.ndarray:
    """Return the 32-bit fingerprint of the minimum-rank dart for each text and coordinate.

    Only darts below a rank limit are generated, enough to fill all coordinates 95% of the time
    regardless of text length. Texts with an empty coordinate are retried with the limit doubled.
    """
    rank_limits = num_hashes * (math.log(num_hashes) + 3) / regions.weights()
    min_darts = np.full((len(rank_limits), num_hashes), _NO_DART, np.uint64)
    while len(regions.cell):
        _throw_darts(regions, rank_limits, min_darts)
        needs_retry = (min_darts == _NO_DART).any(axis=1)[regions.text]
        regions, rank_limits = (
            Regions(*(field[needs_retry] for field in regions)),
            2 * rank_limits,
        )
    return min_darts.astype(np.uint32)


def _throw_darts(
    regions: Regions, rank_limits: np.ndarray, min_darts: np.ndarray
) -> None:
    """Update ``min_darts`` with growing batches of darts until each cell reaches its rank limit."""
    text_indices, cell_hashes, widths = regions
    last_ranks = np.zeros(len(cell_hashes))
    num_generated = 0
    num_hashes = min_darts.shape[1]
    while len(cell_hashes):
        dart_indices = np.arange(
            num_generated, num_generated + 1 + num_generated // 2, dtype=np.uint64
        )
        darts = mix64(cell_hashes + dart_indices[:, None] * GOLDEN_RATIO_64)
        rank_gaps = -np.log(((darts >> 11).view(np.int64) + 1) * 2.0**-53) / widths
        ranks = last_ranks + np.cumsum(rank_gaps, axis=0)
        below_limit = ranks < rank_limits[text_indices]

        fingerprints = mix64(darts[below_limit])
        # Positive floats sort like their bit patterns, so one minimum keeps both rank and fingerprint.
        rank_bits = (
            ranks[below_limit].astype(np.float32).view(np.uint32).astype(np.uint64)
            << 32
        )
        slots = np.broadcast_to(text_indices, darts.shape)[
            below_limit
        ] * num_hashes + scale_hashes(fingerprints, num_hashes)
        np.minimum.at(
            min_darts.ravel(), slots, rank_bits | fingerprints.astype(np.uint32)
        )

        active = np.flatnonzero(below_limit[-1])
        text_indices = text_indices[active]
        cell_hashes = cell_hashes[active]
        widths = widths[active]
        last_ranks = ranks[-1][active]
        num_generated += len(dart_indices)


def pairwise_jaccard(regions: Regions) -> np.ndarray:
    """Return the exact weighted Jaccard similarity matrix. Only off-diagonal entries are valid."""
    weights = regions.weights()
    order = np.argsort(regions.cell)
    is_run_start = run_start_mask(regions.cell[order])
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    order = order[is_shared]
    column_indices = np.cumsum(is_run_start[is_shared]) - 1

    intersection = np.zeros((len(weights), len(weights)))
    for start in range(0, column_indices.max(initial=-1) + 1, _CELLS_PER_BATCH):
        batch = slice(
            *np.searchsorted(column_indices, [start, start + _CELLS_PER_BATCH])
        )
        incidence = np.zeros((len(weights), column_indices[batch.stop - 1] - start + 1))
        cell_indices = order[batch]
        incidence[regions.text[cell_indices], column_indices[batch] - start] = np.sqrt(
            regions.width[cell_indices]
        )
        intersection += incidence @ incidence.T
    return intersection / (weights[:, None] + weights - intersection)
