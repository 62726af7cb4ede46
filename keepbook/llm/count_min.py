"""A sharded count-min sketch (Cormode and Muthukrishnan, 2005) that scales with the corpus.

A sketch small enough to broadcast saturates on a large corpus and reports every key as repeated.
This one is partitioned into independent shards: a key's high bits select its shard, and its low 32
bits select its counters in that shard. Each chunk builds its own sparse sketch, each shard merges
its partition of those sketches, and each chunk receives only the estimates for its own keys.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from keepbook.llm.arrays import mix64, scale_hashes
from keepbook.llm.chunks import ShardResponses, ChunkedCorpus

MAX_COUNT = 2**16 - 1

# With these settings, about 1% of the keys that occur once are overestimated.
DEPTH = 3
COUNTERS_PER_ENTRY = 4

_ENTRY_DTYPE = np.dtype([("probe", "<u4"), ("count", "<u2")])
_ESTIMATE_DTYPE = np.dtype("<u2")


def estimate_counts(
    corpus: ChunkedCorpus, key_fn: Callable[[pa.Table], np.ndarray], shard_bytes: int
) -> ShardResponses:
    """Estimate corpus-wide counts of each chunk's 64-bit keys, for :func:`lookup_estimates`.

    Estimates are capped at ``MAX_COUNT`` but otherwise never undercount. A key gets the same
    estimate in every chunk.
    """
    return corpus.ask(
        lambda rows: sparse_sketch(key_fn(rows)),
        merged_estimates,
        (_ENTRY_DTYPE, _ESTIMATE_DTYPE),
        shard_bytes,
    )


def lookup_estimates(keys: np.ndarray, estimates: np.ndarray) -> np.ndarray:
    """Return the estimated count of each key that a chunk added to the sketch."""
    return estimates[np.unique(keys, return_inverse=True)[1]]


def sparse_sketch(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and, for each, an entry with its counter probe and increment."""
    distinct_keys, counts = np.unique(keys, return_counts=True)
    entries = np.empty(len(distinct_keys), _ENTRY_DTYPE)
    entries["probe"] = distinct_keys.astype(np.uint32)
    entries["count"] = np.minimum(counts, MAX_COUNT)
    return distinct_keys, entries


def merged_estimates(entries: np.ndarray) -> np.ndarray:
    """Merge sparse sketches row by row and return the minimum counter for each entry."""
    width = COUNTERS_PER_ENTRY * len(entries)
    probes = entries["probe"].astype(np.uint64)
    # float32 counts are exact well beyond MAX_COUNT and, unlike integers, never wrap around.
    counts = entries["count"].astype(np.float32)
    estimates = np.full(len(entries), MAX_COUNT, np.float32)
    for row in range(DEPTH):
        buckets = scale_hashes(mix64(probes + np.uint64(row << 32)), width)
        counters = np.zeros(width, np.float32)
        np.add.at(counters, buckets, counts)
        np.minimum(estimates, counters[buckets], out=estimates)
    return estimates.astype(_ESTIMATE_DTYPE)
