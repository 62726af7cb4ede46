"""Deduplicate word windows (n-grams) across documents, using a count-min sketch as a prefilter.

The first pass estimates the frequency of each window. Most occur only once and are filtered out.
The second pass groups the rest by a 128-bit fingerprint and finds the earliest document for each.
The sketch never underestimates, so no duplicate window is missed.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from keepbook.llm import count_min
from keepbook.llm.arrays import (
    run_start_mask,
    assign_group_ids,
    concat_ranges,
    min_by_group,
)
from keepbook.llm.chunks import ChunkedCorpus, precedence_ids
from keepbook.llm.columns import alias_passthrough_columns, restore_passthrough_columns
from keepbook.llm.tasks import with_columns
from keepbook.llm.texts import Texts, window_hashes

_OCCURRENCE_DTYPE = np.dtype([("high", "<u8"), ("low", "<u8"), ("doc", "<i8")])
_ADDED_COLUMNS_SCHEMA = "n_words long, n_removed long"
_CHUNKS_PER_SHARD = 2


def remove_repeated_windows(
    docs: DataFrame, window_words: int = 13, chunk_bytes: int = 4 * 2**20
) -> DataFrame:
    """Remove words covered by a window that also occurs in a document with a smaller ``doc_id``.

    Words are runs of characters other than ASCII whitespace, compared without normalisation.
    Windows are matched against the original text, before any removals. All rows are returned.
    ``text`` excludes the removed words and their trailing whitespace, ``n_words`` is the original
    word count, and ``n_removed`` is the number removed; these overwrite columns of the same names.

    Null text stays null and has no words. Rows with the same id are not deduplicated against each
    other, and null ids sort last. Each task holds ``chunk_bytes`` of text at a time, or a single
    document if it is larger.
    """
    if window_words < 1:
        raise ValueError("window_words must be at least 1.")
    input_df = alias_passthrough_columns(docs)
    corpus = ChunkedCorpus(input_df, chunk_bytes)
    shard_bytes = _CHUNKS_PER_SHARD * chunk_bytes
    estimates = count_min.estimate_counts(
        corpus, lambda chunk: _Windows(chunk, window_words).keys, shard_bytes
    )
    duplicate_flags = corpus.ask(
        partial(_emit_occurrences, window_words),
        _has_earlier_occurrence,
        (_OCCURRENCE_DTYPE, np.dtype(bool)),
        shard_bytes,
        estimates,
    )
    added_schema = StructType.fromDDL(_ADDED_COLUMNS_SCHEMA)
    schema = StructType(input_df.schema.fields + added_schema.fields)
    deduplicated_df = corpus.rewrite(
        partial(_remove_duplicate_windows, window_words),
        schema,
        estimates,
        duplicate_flags,
    )
    return restore_passthrough_columns(deduplicated_df, docs, *added_schema.names)


class _Candidates(NamedTuple):
    """Candidate duplicate windows in a chunk.

    Identical windows share one occurrence record in ``claims``, holding their earliest document.
    """

    firsts: np.ndarray
    docs: np.ndarray
    claim_of: np.ndarray
    claims: np.ndarray


class _Windows:
    """All word windows in a chunk, identified by the index of their first word."""

    def __init__(self, chunk: pa.Table, size: int):
        self.size, self.docs = size, precedence_ids(chunk)
        self.texts = Texts.of(chunk["text"])
        self.words = self.texts.words()
        window_counts = np.maximum(np.diff(self.words.offsets) - size + 1, 0)
        self.firsts = concat_ranges(self.words.offsets[:-1], window_counts)
        self.keys = self._hashes(self.firsts, seed=0)

    def _hashes(self, window_starts: np.ndarray, seed: int) -> np.ndarray:
        word_hashes = self.texts.hashes(self.words.starts, self.words.ends, seed)
        return window_hashes(word_hashes, window_starts, self.size)

    def candidates(self, estimates: np.ndarray) -> _Candidates:
        is_candidate = count_min.lookup_estimates(self.keys, estimates) > 1
        window_starts = self.firsts[is_candidate]
        high = self.keys[is_candidate]
        low = self._hashes(window_starts, seed=1)
        doc_ids = self.docs[self.texts.text_at(self.words.starts[window_starts])]
        group_ids, unique_idx = _group_equal_windows(high, low)
        fields = [high[unique_idx], low[unique_idx], min_by_group(group_ids, doc_ids)]
        return _Candidates(
            window_starts,
            doc_ids,
            group_ids,
            np.rec.fromarrays(fields, dtype=_OCCURRENCE_DTYPE),
        )


def _group_equal_windows(
    high: np.ndarray, low: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((low, high))
    return assign_group_ids(order, run_start_mask(high[order], low[order]))


def _emit_occurrences(
    size: int, chunk: pa.Table, estimates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    occurrences = _Windows(chunk, size).candidates(estimates).claims
    return occurrences["high"], occurrences


def _has_earlier_occurrence(claims: np.ndarray) -> np.ndarray:
    """Flag each occurrence record whose window also appears in an earlier document."""
    group_ids, _ = _group_equal_windows(claims["high"], claims["low"])
    return min_by_group(group_ids, claims["doc"])[group_ids] < claims["doc"]


def _remove_duplicate_windows(
    size: int, chunk: pa.Table, estimates: np.ndarray, beaten: np.ndarray
) -> pa.Table:
    windows = _Windows(chunk, size)
    texts = windows.texts
    words = windows.words
    candidates = windows.candidates(estimates)
    is_local_duplicate = candidates.docs > candidates.claims["doc"][candidates.claim_of]
    window_starts = candidates.firsts[is_local_duplicate | beaten[candidates.claim_of]]

    next_word_start = np.append(words.starts, len(texts.data))[window_starts + size]
    text_end = texts.offsets[texts.text_at(words.starts[window_starts]) + 1]
    starts, ends = texts.merged(
        words.starts[window_starts], np.minimum(next_word_start, text_end)
    )
    words_per_span = np.searchsorted(words.starts, ends) - np.searchsorted(
        words.starts, starts
    )
    return with_columns(
        chunk,
        text=texts.without(starts, ends).to_arrow(
            chunk["text"].type, nulls_of=chunk["text"]
        ),
        n_words=np.diff(words.offsets),
        n_removed=np.bincount(texts.text_at(starts), words_per_span, len(chunk)).astype(
            np.int64
        ),
    )
