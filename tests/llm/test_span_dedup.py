"""Compare span deduplication, the count-min sketch and suffix sorting with brute force."""

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keepbook.llm import chunks, count_min
from keepbook.llm.arrays import mix64
from keepbook.llm.substring_dedup import remove_repeated_windows
from keepbook.llm.suffix_dedup import remove_repeated_bytes
from keepbook.llm.suffix_sort import PrefixHashes, sort_suffixes
from tests.comparing import physical_plan
from tests.llm import corpora
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    make_random_text,
    count_values,
)


def reference_duplicate_coverage(rows: list[tuple], tokenize, size: int) -> list[tuple]:
    """Return (doc_id, tokens, mask) per row, flagging windows also found under a lower doc_id."""
    tokenized = [(row[0], tokenize((row[1] or "").encode())) for row in rows]
    min_ids = {}
    for doc_id, tokens in tokenized:
        for i in range(len(tokens) - size + 1):
            window = tokens[i : i + size]
            min_ids[window] = min(
                min_ids.get(window, math.inf), math.inf if doc_id is None else doc_id
            )
    results = []
    for doc_id, tokens in tokenized:
        dup_mask = np.zeros(len(tokens), bool)
        for i in range(len(tokens) - size + 1):
            if min_ids[tokens[i : i + size]] < (math.inf if doc_id is None else doc_id):
                dup_mask[i : i + size] = True
        results.append((doc_id, tokens, dup_mask))
    return results


def make_overlapping_documents(seed: int, count: int) -> list[tuple]:
    """Generate documents that mix random text with overlapping substrings of shared passages."""
    rng = random.Random(seed)
    passages = [make_random_text(seed + n, 80) for n in range(3)] + [
        "ab " * 90,
        "é" * 150,
    ]

    def sample_substring() -> str:
        passage = rng.choice(passages)
        start = rng.randrange(len(passage))
        return passage[start : start + rng.choice([30, 49, 50, 51, 80, 300])]

    ids = rng.sample(range(-50, 800), count)
    return [
        (
            n,
            "".join(
                sample_substring() + make_random_text(rng.random(), 2) for _ in range(4)
            ),
            "web",
        )
        for n in ids
    ]


@pytest.mark.parametrize("size, chunk_bytes", [(13, 4_000), (13, 2**22), (2, 9_000)])
def test_window_removal_matches_brute_force(spark, size, chunk_bytes):
    rows = make_overlapping_documents(1, 120) + make_edge_case_documents()
    docs = corpora.with_clashing_columns(documents(spark, rows), "N_WORDS")
    result = remove_repeated_windows(docs, size, chunk_bytes).collect()

    expected = Counter(
        (
            doc_id,
            len(words),
            dup_mask.sum(),
            tuple(w for w, is_dup in zip(words, dup_mask) if not is_dup),
        )
        for doc_id, words, dup_mask in reference_duplicate_coverage(
            rows, lambda t: tuple(t.split()), size
        )
    )
    actual = Counter(
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            tuple((row.text or "").encode().split()),
        )
        for row in result
    )
    assert actual == expected and sum(row.n_removed for row in result) > 1000
    unchanged = count_values(
        [row for row in result if row.n_removed == 0], "doc_id", "text"
    )
    assert unchanged <= Counter(row[:2] for row in rows) and (901, None) in unchanged
    corpora.assert_clashing_columns_survive(result)


def test_window_removal_preserves_whitespace_in_remaining_text(spark):
    docs = documents(spark, [(1, "a b c"), (2, "x\ny  a\tb c\nz\n")])
    assert count_values(remove_repeated_windows(docs, 3), "text") == Counter(
        [("a b c",), ("x\ny  z\n",)]
    )


@pytest.mark.parametrize(
    "size, chunk_bytes, frequent",
    [(50, 4_000, 20_000), (50, 2**21, 20_000), (50, 9_000, 5), (7, 9_000, 40)],
)
def test_byte_removal_matches_brute_force(spark, size, chunk_bytes, frequent):
    rows = make_overlapping_documents(2, 150) + make_edge_case_documents()
    docs = corpora.with_clashing_columns(documents(spark, rows), "n_bytes")
    result = remove_repeated_bytes(docs, size, chunk_bytes, frequent).collect()

    expected = Counter()
    for doc_id, data, dup_mask in reference_duplicate_coverage(rows, bytes, size):
        span_bounds = np.flatnonzero(np.diff(dup_mask, prepend=False, append=False))
        expected[
            doc_id,
            len(data),
            tuple(span_bounds),
            np.frombuffer(data, "u1")[~dup_mask].tobytes(),
        ] += 1
    actual = Counter(
        (
            row.doc_id,
            row.n_bytes,
            sum(map(tuple, row.removed_spans), ()),
            bytes(row.kept_bytes),
        )
        for row in result
    )
    assert actual == expected
    assert (901, None) in count_values(result, "doc_id", "text")
    corpora.assert_clashing_columns_survive(result)


@pytest.mark.parametrize("remove", [remove_repeated_windows, remove_repeated_bytes])
def test_relayed_shuffle_for_large_corpora_matches_direct_shuffle(
    spark, monkeypatch, remove
):
    docs = documents(spark, make_overlapping_documents(3, 300))
    direct = count_values(remove(docs), "doc_id", "text")
    monkeypatch.setattr(chunks, "MAX_DIRECT_SHARDS", 1)
    relayed = remove(docs, chunk_bytes=2_000)
    assert physical_plan(relayed).count("pass_back") >= 2
    assert (
        count_values(relayed, "doc_id", "text")
        == direct
        != count_values(docs, "doc_id", "text")
    )


def test_text_stays_valid_utf8_when_span_splits_a_character(spark):
    docs = documents(spark, [(1, "abcdé"), (2, "-abcdè!")])
    row = remove_repeated_bytes(docs, 4).filter("doc_id = 2").first()
    assert (row.text, bytes(row.kept_bytes)) == ("-!", b"-\xa8!")


@pytest.mark.parametrize("remove", [remove_repeated_windows, remove_repeated_bytes])
@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_text_is_unchanged(spark, remove, rows):
    assert count_values(remove(documents(spark, rows)), "doc_id", "text") == Counter(
        rows
    )


def test_merged_sketches_never_underestimate_and_rarely_overcount_unique_keys():
    rng = np.random.default_rng(0)
    chunks = [mix64(rng.integers(0, 500_000, 30_000, np.uint64)) for _ in range(4)]
    chunks.append(np.zeros(70_000, np.uint64))
    keys, entries = map(np.concatenate, zip(*map(count_min.sparse_sketch, chunks)))
    counts = Counter(np.concatenate(chunks).tolist())
    true_counts = np.array(
        [min(counts[key], count_min.MAX_COUNT) for key in keys.tolist()]
    )
    estimates = count_min.merged_estimates(entries)
    assert (estimates >= true_counts).all() and (
        estimates[true_counts == 1] > 1
    ).mean() < 0.02


def assert_suffix_order_matches_reference(
    data: bytes, buckets: np.ndarray, hashes: PrefixHashes
) -> None:
    starts = np.arange(len(data))
    order, lcp = sort_suffixes(hashes, starts, len(data) - starts, buckets)
    assert order.tolist() == sorted(
        starts.tolist(), key=lambda i: (buckets[i], data[i:])
    )
    for prev, curr, prefix_len in zip(order, order[1:], lcp[1:]):
        expected = len(os.path.commonprefix([data[prev:], data[curr:]]))
        assert prefix_len == (expected if buckets[prev] == buckets[curr] else 0)


@settings(deadline=None, max_examples=60, database=None)
@given(st.text("ab\x00é", max_size=120), st.integers(1, 4))
def test_suffix_and_lcp_arrays_match_brute_force(text, num_buckets):
    data = text.encode()
    hashes = PrefixHashes(np.frombuffer(data, np.uint8))
    assert_suffix_order_matches_reference(
        data, np.arange(len(data)) % num_buckets, hashes
    )


def test_suffix_sort_detects_hash_collisions_and_retries():
    data = b"abbabaabbaababbaabab"
    # Base 1 forces collisions because all anagrams have the same hash.
    colliding = PrefixHashes(np.frombuffer(data, np.uint8), base=1)
    starts = np.arange(len(data))
    assert_suffix_order_matches_reference(data, 0 * starts, colliding)
    with pytest.raises(ArithmeticError):
        sort_suffixes(colliding, starts, len(data) - starts, 0 * starts, spare_bases=())
