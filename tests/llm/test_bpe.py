"""Test that BPE encoding and decoding match the tokenizers library, however the text is split."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from keepbook.llm import bpe
from keepbook.llm.word_bpe import Encoder, tokenizer_path
from keepbook.operators.frames import create_small_df
from tests.llm import corpora
from tests.llm.corpora import documents, make_edge_case_documents

# Synthetic edge cases: contractions, special tokens, combining marks, unusual spaces and casing.
FRAGMENTS = [
    "the",
    "Thing",
    "aaaa",
    " ",
    "\n",
    "'s",
    "'",
    "'LL",
    "!!",
    "12",
    "<|endoftext|>",
    "<|",
    "É",
    "é",
    "̣",
    "İ",
    "ΟΔΟΣ",
    "ß",
    "ǅ",
    "Жук",
    "中文",
    "😀",
    " ",
    "\x1c",
    "\x00",
    "ª",
    "각",
    "½",
    "-",
    ".",
]
REPEATED_FRAGMENTS = st.tuples(
    st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 90])
)
TEXTS = st.lists(REPEATED_FRAGMENTS, max_size=40).map(
    lambda runs: "".join(part * times for part, times in runs)
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def vocabulary(request) -> tuple[str, Tokenizer, Encoder]:
    path = tokenizer_path(request.param)
    tokenizer = Tokenizer.from_file(path)
    return path, tokenizer, Encoder(tokenizer.to_str())


def encode_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=150, database=None)
@given(
    st.lists(
        st.none() | TEXTS | st.text(st.characters(max_codepoint=0x520)), max_size=5
    )
)
def test_batch_encode_and_decode_match_reference_tokenizer(vocabulary, texts):
    _, tokenizer, encoder = vocabulary
    expected = [encode_token_ids(tokenizer, text) for text in texts]
    encoded = encoder.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == expected
    assert encoder.decode(encoded).to_pylist() == [
        tokenizer.decode(ids, False) for ids in expected
    ]


def test_encodes_low_code_points_alone_and_in_context(vocabulary):
    _, tokenizer, encoder = vocabulary
    texts = [f"{c} a{c} {c}a .{c}{c}1" for c in map(chr, range(0x600))]
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        encode_token_ids(tokenizer, text) for text in texts
    ]


@settings(deadline=None, max_examples=150, database=None)
@given(TEXTS, st.sampled_from([5, 70, 300]))
def test_merged_leaf_ids_match_full_text_encoding(vocabulary, text, leaf_size):
    _, tokenizer, encoder = vocabulary
    bounds = bpe.leaf_bounds(len(text), leaf_size)
    leaves = [
        np.array(encode_token_ids(tokenizer, text[a:b]), np.int32)
        for a, b in zip(bounds, bounds[1:])
    ]
    assert bpe.merge_leaf_ids(
        text, bounds, leaves, encoder.encode_one
    ).tolist() == encode_token_ids(tokenizer, text)


def test_merging_leaves_of_typical_text_uses_only_initial_window(vocabulary):
    _, tokenizer, _ = vocabulary
    text = corpora.make_random_text(1, 5_000)
    windows = []
    bounds = bpe.leaf_bounds(len(text), 4_000)
    leaves = [
        np.array(encode_token_ids(tokenizer, text[a:b]))
        for a, b in zip(bounds, bounds[1:])
    ]
    bpe.merge_leaf_ids(
        text,
        bounds,
        leaves,
        lambda window: windows.append(window) or encode_token_ids(tokenizer, window),
    )
    assert max(map(len, windows)) == 2 * bpe.INITIAL_WINDOW_SIZE


def test_encodes_and_decodes_edge_case_documents(spark, vocabulary):
    path, tokenizer, _ = vocabulary
    rows = make_edge_case_documents()
    docs = corpora.with_clashing_columns(documents(spark, rows), "ids")
    result = bpe.encode(docs, path, decoded=True, leaf_size=250).collect()
    assert Counter((row.doc_id, row.text, tuple(row.ids)) for row in result) == Counter(
        (doc_id, text, tuple(encode_token_ids(tokenizer, text)))
        for doc_id, text, _ in rows
    )
    assert all(row.decoded == tokenizer.decode(row.ids, False) for row in result)
    corpora.assert_clashing_columns_survive(result)


def test_decodes_token_id_column(spark, vocabulary):
    path, tokenizer, _ = vocabulary
    df = create_small_df(spark, [([5, 300, 49407],), ([],), (None,)], "ids array<long>")
    decoded = [row.decoded for row in bpe.decode(df, path).collect()]
    assert decoded == [tokenizer.decode([5, 300, 49407], False), "", None]


def test_empty_input_returns_no_rows(spark):
    assert bpe.encode(documents(spark, [])).collect() == []
