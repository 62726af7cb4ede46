"""Deduplicate byte substrings across documents using a distributed suffix array.

Suffixes with the same ``min_bytes``-byte prefix must be processed by the same task. They are
bucketed by their anchor (minimizer): the half-length substring of that prefix with the smallest
hash. Adjacent suffixes usually share an anchor, so they are shuffled together as one short segment,
and segments whose anchor is unique in the corpus skip the shuffle. Each task sorts the suffixes in
its buckets (see ``suffix_sort``) and finds duplicates from the longest common prefix (LCP) array.

A very frequent anchor would produce a skewed bucket of unbounded size. Its suffixes are instead
shuffled individually, bucketed by their full ``min_bytes``-byte prefix. Hashes are used only for
partitioning and speed: every match is verified against the actual bytes.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from keepbook.llm import count_min
from keepbook.llm.arrays import (
    run_start_mask,
    assign_group_ids,
    mix64,
    run_indices,
    concat_ranges,
    min_by_group,
)
from keepbook.llm.chunks import ChunkedCorpus, precedence_ids
from keepbook.llm.columns import alias_passthrough_columns, restore_passthrough_columns
from keepbook.llm.suffix_sort import PrefixHashes, sort_suffixes
from keepbook.llm.tasks import with_columns
from keepbook.llm.texts import Texts

# Above this limit, segments could hold strings that collide under any polynomial hash mod 2**64.
MIN_BYTES_LIMIT = 512

_ADDED_COLUMNS_SCHEMA = (
    "n_bytes long, removed_spans array<struct<start:long,end:long>>, kept_bytes binary"
)
_CHUNKS_PER_SKETCH_SHARD = 4
_CHUNKS_PER_SUFFIX_SHARD = 2
_SORT_BATCH_SIZE = 2**15
_SCAN_BATCH_SIZE = 2**15
_POSITION_MASK = np.uint64(2**32 - 1)


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 50,
    chunk_bytes: int = 4 * 2**20,
    frequent_anchor: int = 20_000,
) -> DataFrame:
    """Remove all ``min_bytes``-byte substrings that also occur in a document with a smaller id.

    Text is treated as UTF-8 bytes, and substrings are matched against the original text, before
    any removals. All rows are returned with ``n_bytes``, the maximal ``removed_spans`` as half-open
    byte ranges, and ``kept_bytes``; these overwrite columns of the same names. If a span boundary
    falls inside a multi-byte character, the whole character is removed from ``text``.

    Null text stays null and has no bytes. Rows with the same id are not deduplicated against each
    other, and null ids sort last. Each task holds ``chunk_bytes`` of text at a time, or a single
    document if it is larger. Buckets with at least ``frequent_anchor`` occurrences are split.
    Neither setting affects the result.
    """
    if not 2 <= min_bytes <= MIN_BYTES_LIMIT:
        raise ValueError(f"min_bytes must lie between 2 and {MIN_BYTES_LIMIT}.")
    input_df = alias_passthrough_columns(docs)
    corpus = ChunkedCorpus(input_df, chunk_bytes)
    search = _MatchSearch(min_bytes, min(frequent_anchor, count_min.MAX_COUNT))
    estimates = count_min.estimate_counts(
        corpus, search.anchors, _CHUNKS_PER_SKETCH_SHARD * chunk_bytes
    )
    shard_bytes = _CHUNKS_PER_SUFFIX_SHARD * chunk_bytes
    duplicate_bitmaps = corpus.ask(
        search.claims, search.beaten, search.kinds, shard_bytes, estimates
    )
    added_schema = StructType.fromDDL(_ADDED_COLUMNS_SCHEMA)
    schema = StructType(input_df.schema.fields + added_schema.fields)
    return restore_passthrough_columns(
        corpus.rewrite(search.cut, schema, estimates, duplicate_bitmaps),
        docs,
        *added_schema.names,
    )


class _Segments(NamedTuple):
    """Runs of ``count`` consecutive suffixes from ``start``, anchored at ``start + lead``."""

    start: np.ndarray
    count: np.ndarray
    lead: np.ndarray
    bucket: np.ndarray

    def only(self, selector: np.ndarray) -> "_Segments":
        return _Segments(*(field[selector] for field in self))


class _SegmentGroups(NamedTuple):
    """Segments grouped by identical content.

    ``distinct`` holds one segment per group in bucket order, and ``first_doc`` holds each group's
    earliest document. For each input segment, ``copy_of`` is its group index and ``is_later`` is
    true if its document comes after the group's earliest.
    """

    distinct: _Segments
    first_doc: np.ndarray
    copy_of: np.ndarray
    is_later: np.ndarray

    def spread(self, duplicate_mask: np.ndarray) -> np.ndarray:
        """Expand a duplicate-suffix mask from the distinct segments to all input segments."""
        return duplicate_mask[self.copy_of] | self.is_later[:, None]


class _Candidates(NamedTuple):
    """A chunk's candidate duplicate segments, and the parts of the distinct ones to shuffle.

    Each part is either the whole segment at index ``part_of`` or its suffix at offset ``place``.
    """

    segments: _Segments
    copies: _SegmentGroups
    part_of: np.ndarray
    place: np.ndarray
    parts: _SegmentGroups


@dataclass(frozen=True)
class _MatchSearch:
    """Executor-side steps of the duplicate search for a given match length."""

    min_bytes: int
    frequent_anchor: int

    @property
    def reach(self) -> int:
        """Number of possible anchor positions, which is also the maximum suffixes per segment."""
        return self.min_bytes - self.min_bytes // 2 + 1

    @property
    def width(self) -> int:
        """Maximum segment length in bytes."""
        return self.reach + self.min_bytes - 1

    @property
    def kinds(self) -> tuple[np.dtype, np.dtype]:
        """Dtypes of a segment occurrence record and its response bitmap (one bit per suffix)."""
        header_fields = [
            ("bucket", "<u4"),
            ("doc", "<i8"),
            ("count", "<u2"),
            ("lead", "<u2"),
        ]
        occurrence_dtype = np.dtype([*header_fields, ("bytes", "u1", self.width)])
        return occurrence_dtype, np.dtype(("u1", (math.ceil(self.reach / 8),)))

    def anchors(self, chunk: pa.Table) -> np.ndarray:
        """Return the anchor hash of each segment."""
        texts = Texts.of(chunk["text"])
        return self._segments(texts, PrefixHashes(texts.data)).bucket

    def claims(
        self, chunk: pa.Table, estimates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return bucket keys and occurrence records for a chunk's distinct candidate segments."""
        texts = Texts.of(chunk["text"])
        distinct, first_doc, *_ = self._candidates(
            texts, precedence_ids(chunk), estimates
        ).parts
        padded = np.concatenate([texts.data, np.zeros(self.width, np.uint8)])
        content = np.lib.stride_tricks.sliding_window_view(padded, self.width)[
            distinct.start
        ]

        occurrences = np.empty(len(first_doc), self.kinds[0])
        occurrences["bucket"] = distinct.bucket.astype(np.uint32)
        occurrences["doc"] = first_doc
        occurrences["count"], occurrences["lead"] = distinct.count, distinct.lead
        occurrences["bytes"] = content * (
            np.arange(self.width) < self._sizes(distinct.count)[:, None]
        )
        return distinct.bucket, occurrences

    def beaten(self, occurrences: np.ndarray) -> np.ndarray:
        """Return per-segment bitmaps of the suffixes whose prefix occurs in an earlier document."""
        num_batches = math.ceil(len(occurrences) / _SORT_BATCH_SIZE)
        batch_ids = occurrences["bucket"] % num_batches
        bitmaps = np.empty(len(occurrences), self.kinds[1])
        for batch_id in range(num_batches):
            bitmaps[batch_ids == batch_id] = self._beaten_in_buckets(
                occurrences[batch_ids == batch_id]
            )
        return bitmaps

    def _beaten_in_buckets(self, occurrences: np.ndarray) -> np.ndarray:
        """Sort the suffixes of complete buckets and flag those that match an earlier document.

        The first suffix of each segment is sorted over the full segment length, which makes
        identical segments adjacent. Only one segment per group is then needed when sorting all
        suffixes by their first ``min_bytes`` bytes.
        """
        hashes = PrefixHashes(occurrences["bytes"].ravel())
        fields = (
            occurrences[name].astype(np.int64) for name in ("count", "lead", "bucket")
        )
        segments = _Segments(np.arange(len(occurrences)) * self.width, *fields)
        groups = self._copies(hashes, segments, occurrences["doc"])

        distinct = groups.distinct
        is_bucket_start = run_start_mask(distinct.bucket)
        suffix_counts = np.where(
            is_bucket_start & np.roll(is_bucket_start, -1), 0, distinct.count
        )
        segment_idx = run_indices(suffix_counts)
        suffix_offset = concat_ranges(0, suffix_counts)
        # Suffixes with identical prefixes have the same anchor offset.
        anchor_offset = distinct.lead[segment_idx] - suffix_offset
        suffixes = _Segments(
            distinct.start[segment_idx] + suffix_offset,
            np.ones_like(suffix_offset),
            anchor_offset,
            distinct.bucket[segment_idx] * self.reach + anchor_offset,
        )
        duplicate_mask = np.zeros((len(suffix_counts), self.reach), bool)
        duplicate_mask[segment_idx, suffix_offset] = self._copies(
            hashes, suffixes, groups.first_doc[segment_idx]
        ).is_later
        return np.packbits(groups.spread(duplicate_mask), axis=1)

    def cut(
        self, chunk: pa.Table, estimates: np.ndarray, duplicate_bitmaps: np.ndarray
    ) -> pa.Table:
        """Remove substrings that occur in an earlier document, in this chunk or any other."""
        texts = Texts.of(chunk["text"])
        candidates = self._candidates(texts, precedence_ids(chunk), estimates)
        part_mask = candidates.parts.spread(
            np.unpackbits(duplicate_bitmaps, axis=1, count=self.reach).view(bool)
        )
        segment_mask = part_mask[candidates.place == 0]
        segment_mask[candidates.part_of, candidates.place] = part_mask[:, 0]
        in_bounds = np.arange(self.reach) < candidates.segments.count[:, None]
        segment_idx, suffix_offset = np.nonzero(
            candidates.copies.spread(segment_mask) & in_bounds
        )
        duplicate_starts = candidates.segments.start[segment_idx] + suffix_offset
        starts, ends = texts.merged(duplicate_starts, duplicate_starts + self.min_bytes)

        doc_starts = texts.offsets[texts.text_at(starts)]
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        span_offsets = np.searchsorted(starts, texts.offsets).astype(np.int32)
        cleaned_texts = texts.without(
            *_align_to_utf8_boundaries(texts.data, starts, ends)
        )
        return with_columns(
            chunk,
            text=cleaned_texts.to_arrow(chunk["text"].type, nulls_of=chunk["text"]),
            n_bytes=np.diff(texts.offsets),
            removed_spans=pa.ListArray.from_arrays(span_offsets, spans),
            kept_bytes=texts.without(starts, ends).to_arrow(),
        )

    def _segments(self, texts: Texts, hashes: PrefixHashes) -> _Segments:
        anchor_pos = self._anchor_positions(hashes)
        is_segment_start = run_start_mask(anchor_pos)
        boundaries = np.concatenate([texts.offsets, texts.offsets - self.min_bytes + 1])
        is_segment_start[
            boundaries[(boundaries >= 0) & (boundaries < len(is_segment_start))]
        ] = True
        start = np.flatnonzero(is_segment_start)
        anchor_pos = anchor_pos[start].astype(np.int64)
        bucket = mix64(hashes.at(anchor_pos, self.min_bytes // 2))
        segments = _Segments(
            start,
            np.diff(start, append=len(is_segment_start)),
            anchor_pos - start,
            bucket,
        )
        return segments.only(
            start + self.min_bytes <= texts.offsets[texts.text_at(start) + 1]
        )

    def _anchor_positions(self, hashes: PrefixHashes) -> np.ndarray:
        """Return each suffix's anchor position using a sliding minimum (leftmost on ties)."""
        positions = np.empty(max(len(hashes.data) - self.min_bytes + 1, 0), np.uint32)
        for start in range(0, len(positions), _SCAN_BATCH_SIZE):
            end = min(start + _SCAN_BATCH_SIZE, len(positions)) + self.reach - 1
            minima = hashes.sliding(start, end, self.min_bytes // 2) & ~_POSITION_MASK
            minima |= np.arange(start, end, dtype=np.uint64)
            window_size = 1
            while step := min(window_size, self.reach - window_size):
                minima = np.minimum(minima[:-step], minima[step:])
                window_size += step
            positions[start : start + len(minima)] = minima
        return positions

    def _candidates(
        self, texts: Texts, doc_ids: np.ndarray, estimates: np.ndarray
    ) -> _Candidates:
        hashes = PrefixHashes(texts.data)
        segments = self._segments(texts, hashes)
        anchor_counts = count_min.lookup_estimates(segments.bucket, estimates)
        frequent_buckets = segments.bucket[anchor_counts >= self.frequent_anchor]
        segments = segments.only(anchor_counts > 1)
        groups = self._copies(hashes, segments, doc_ids[texts.text_at(segments.start)])

        is_frequent = np.isin(groups.distinct.bucket, frequent_buckets)
        part_counts = np.where(is_frequent, groups.distinct.count, 1)
        segment_idx = run_indices(part_counts)
        suffix_offset = concat_ranges(0, part_counts)
        parts = groups.distinct.only(segment_idx)
        is_split = is_frequent[segment_idx]
        parts.start[is_split] += suffix_offset[is_split]
        parts.count[is_split], parts.lead[is_split] = 1, 0
        parts.bucket[is_split] = mix64(hashes.at(parts.start[is_split], self.min_bytes))
        part_groups = self._copies(hashes, parts, groups.first_doc[segment_idx])
        return _Candidates(segments, groups, segment_idx, suffix_offset, part_groups)

    def _copies(
        self, hashes: PrefixHashes, segments: _Segments, docs: np.ndarray
    ) -> _SegmentGroups:
        """Group identical segments by sorting their first suffixes and scanning the LCP array."""
        sizes = self._sizes(segments.count)
        order, lcp = sort_suffixes(hashes, segments.start, sizes, segments.bucket)
        group_ids, unique_idx = assign_group_ids(order, lcp < sizes[order])
        first_doc = min_by_group(group_ids, docs)
        return _SegmentGroups(
            segments.only(unique_idx), first_doc, group_ids, docs > first_doc[group_ids]
        )

    def _sizes(self, suffix_counts: np.ndarray) -> np.ndarray:
        return suffix_counts + self.min_bytes - 1


def _align_to_utf8_boundaries(data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
    """Expand byte ranges to UTF-8 character boundaries. A character is at most four bytes long."""
    is_continuation = np.append(data & 0xC0 == 0x80, False)
    for _ in range(3):
        starts = starts - is_continuation[starts]
        ends = ends + is_continuation[ends]
    return starts, ends
