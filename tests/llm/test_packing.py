"""Test that sequence packing preserves tokens, fills windows and follows deficit round-robin."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from keepbook.llm.packing import Schedule, assemble_windows, pack_mixture
from keepbook.llm.word_bpe import tokenizer_path
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    make_random_text,
    with_clashing_columns,
)

SOURCES = ["web"] * 6 + ["news"] * 3 + [None]
MIXED_SOURCE_DOCUMENTS = [
    (n, make_random_text(n, 5 + n % 70), SOURCES[n % 10]) for n in range(300)
]


def assert_packed(pieces: list, rows: list[tuple], window_size: int) -> None:
    """Assert that each token is in exactly one piece and pieces fill the windows contiguously."""
    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        expected.update((doc_id, len(ids), i, token) for i, token in enumerate(ids))
    assert expected == Counter(
        (piece.doc_id, piece.doc_tokens, piece.start + i, token)
        for piece in pieces
        for i, token in enumerate(np.frombuffer(piece.ids, "<u4").tolist())
    )
    num_packed = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert divmod(num_packed, window_size) == (piece.sequence_id, piece.offset)
        assert 0 < piece.length == len(piece.ids) // 4 <= window_size - piece.offset
        num_packed += piece.length


def get_window_mixtures(pieces: list) -> list[Counter]:
    by_window = defaultdict(Counter)
    for piece in pieces:
        by_window[piece.sequence_id][piece.source] += piece.length
    return [by_window[sequence_id] for sequence_id in sorted(by_window)]


def test_schedule_matches_deficit_round_robin():
    lengths = np.array([500, 7, 90, 0])
    quanta = np.array([700_001, 9_000, 333_333, 5])
    schedule = Schedule(lengths, quanta)
    remaining = lengths.copy()
    deficits = 0 * quanta
    position = 0
    for cycle in range(60):
        for queue in range(4):
            turn = np.array([cycle]), np.array([queue])
            assert schedule.stream_position(*turn) == position
            assert schedule.sent(*turn) == lengths[queue] - remaining[queue]
            sent, deficits[queue] = divmod(deficits[queue] + quanta[queue], 2**16)
            sent = min(sent, remaining[queue])
            remaining[queue], position = remaining[queue] - sent, position + sent
    assert not remaining.any()


def test_each_window_matches_corpus_source_proportions(spark):
    pieces = pack_mixture(
        documents(spark, MIXED_SOURCE_DOCUMENTS), window=256
    ).collect()
    assert_packed(pieces, MIXED_SOURCE_DOCUMENTS, 256)
    windows = get_window_mixtures(pieces)
    totals = sum(windows, Counter())
    for source, num_tokens in totals.items():
        target = 256 * num_tokens / totals.total()
        actual = np.array([window[source] for window in windows[:-1]])
        assert (
            np.abs(actual - target).max() < 3
            and np.abs(np.cumsum(actual - target)).max() < 3
        )


def test_source_weights_apply_until_a_queue_is_exhausted(spark):
    weights = {"web": 1, "news": 2, None: 1, "absent": 5}
    pieces = pack_mixture(
        documents(spark, MIXED_SOURCE_DOCUMENTS), window=128, weights=weights
    ).collect()
    assert_packed(pieces, MIXED_SOURCE_DOCUMENTS, 128)
    windows = get_window_mixtures(pieces)
    assert all(window == {"web": 32, "news": 64, None: 32} for window in windows[:50])
    assert windows[-2] == {"web": 128}
    with pytest.raises(ValueError, match="news"):
        pack_mixture(
            documents(spark, MIXED_SOURCE_DOCUMENTS), weights={"web": 1, None: 1}
        )


@pytest.mark.parametrize("max_queues", [3, 256])
def test_packs_edge_case_documents_and_many_small_sources(spark, max_queues):
    rows = make_edge_case_documents() + [
        (n, make_random_text(n, 4), f"site{n}") for n in range(30)
    ]
    docs = with_clashing_columns(documents(spark, rows), "ids", "start")
    assert_packed(pack_mixture(docs, max_queues=max_queues).collect(), rows, 2048)


def test_assemble_windows_concatenates_pieces_in_order(spark):
    pieces = pack_mixture(documents(spark, MIXED_SOURCE_DOCUMENTS[:20]), window=100)
    ordered = pieces.orderBy("sequence_id", "offset").collect()
    windows = assemble_windows(pieces).orderBy("sequence_id").collect()
    assert b"".join(window.ids for window in windows) == b"".join(
        piece.ids for piece in ordered
    )
    assert [offset for window in windows for offset in window.offsets] == [
        p.offset for p in ordered
    ]


def test_empty_input_returns_no_rows(spark):
    assert pack_mixture(documents(spark, [])).collect() == []
