"""Byte-pair encoding and decoding, with long texts encoded by tree concatenation.

A long text is recursively split at its midpoint, regardless of token boundaries, and the leaves
are encoded in separate tasks. The halves are then merged bottom-up. A window around each boundary
is re-encoded and doubled until its token ids match both sides. Short texts need no shuffle.
"""

import math
import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    monotonically_increasing_id,
    octet_length,
)
from pyspark.sql.types import StructType

from keepbook.llm.columns import (
    alias_passthrough_columns,
    text_or_empty,
    restore_passthrough_columns,
)
from keepbook.llm.tasks import arrow_schema, blocks, with_columns
from keepbook.llm.word_bpe import shared_encoder
from keepbook.sources.workspace import materialize

ENCODE_BATCH_SIZE = 4 * 2**20

# The initial window is wider than any special token. A splice needs at least MIN_MATCHING_IDS
# matching token ids.
INITIAL_WINDOW_SIZE = 64
MIN_MATCHING_IDS = 4


def encode(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    decoded: bool = False,
    leaf_size: int = 2**15,
) -> DataFrame:
    """Tokenise ``text`` into an ``ids`` column using the ``tokenizers`` file at ``tokenizer_path``.

    No special tokens are added, and nothing is truncated or padded. If ``decoded`` is true, the
    result of :func:`decode` is added as a ``decoded`` column in the same pass. Texts longer than
    ``leaf_size`` bytes are encoded as trees, with leaves of at most ``leaf_size`` characters.

    All rows are preserved, including duplicates and rows with a null id. The new columns overwrite
    existing columns of the same name. A null text produces no token ids.
    """
    aliased_df = alias_passthrough_columns(docs)
    get_encoder = shared_encoder(docs.sparkSession, tokenizer_path)
    added_schema = StructType.fromDDL("ids array<int>" + ", decoded string" * decoded)
    schema = StructType(aliased_df.schema.fields + added_schema.fields)
    output_arrow_schema = arrow_schema(docs.sparkSession, schema)

    def add_output_columns(batch: pa.RecordBatch | pa.Table, ids: pa.ListArray):
        decoded_columns = {"decoded": get_encoder().decode(ids)} if decoded else {}
        return with_columns(batch, ids=ids, **decoded_columns).cast(output_arrow_schema)

    def encode_short_docs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, ENCODE_BATCH_SIZE):
            yield add_output_columns(block, get_encoder().encode(block["text"]))

    def encode_leaves(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, ENCODE_BATCH_SIZE):
            yield with_columns(
                block.drop_columns("text"), ids=get_encoder().encode(block["text"])
            )

    def merge_leaves(doc: pa.Table, leaves: pa.Table) -> pa.Table:
        text = doc["text"][0].as_py()
        leaf_token_ids = leaves.sort_by("place")["ids"].to_numpy()
        ids = merge_leaf_ids(
            text,
            leaf_bounds(len(text), leaf_size),
            leaf_token_ids,
            get_encoder().encode_one,
        )
        return add_output_columns(
            doc.drop_columns("tree"), pa.array([ids], pa.list_(pa.int32()))
        )

    is_long = octet_length(text_or_empty()) > leaf_size
    long_docs_df = materialize(
        aliased_df.filter(is_long).withColumn("tree", monotonically_increasing_id())
    )
    leaves_df = (
        long_docs_df.select("tree", "text")
        .mapInArrow(
            lambda batches: _split_into_leaves(batches, leaf_size),
            "tree long, place long, text string",
        )
        .repartition("tree", "place")
        .mapInArrow(encode_leaves, "tree long, place long, ids array<int>")
    )
    merged_df = (
        long_docs_df.groupBy("tree")
        .cogroup(leaves_df.groupBy("tree"))
        .applyInArrow(merge_leaves, schema)
    )
    encoded_df = (
        aliased_df.filter(~is_long)
        .mapInArrow(encode_short_docs, schema)
        .unionByName(merged_df)
    )
    return restore_passthrough_columns(encoded_df, docs, *added_schema.names)


def decode(
    df: DataFrame, tokenizer_path: str | None = None, ids_col: str = "ids"
) -> DataFrame:
    """Decode the token ids in ``ids_col`` into a ``decoded`` column, keeping special tokens.

    Null ids decode to null. If the tokenizer has no decoder, tokens are joined with spaces.
    """
    get_encoder = shared_encoder(df.sparkSession, tokenizer_path)

    @arrow_udf("string")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return get_encoder().decode(id_lists)

    return df.withColumn("decoded", decode_ids(col(ids_col).cast("array<int>")))


def leaf_bounds(length: int, leaf_size: int) -> list[int]:
    """Return the boundary offsets from halving a text until no leaf exceeds ``leaf_size``."""
    n_leaves = 2 ** math.ceil(math.log2(max(length / leaf_size, 1)))
    return [length * i // n_leaves for i in range(n_leaves + 1)]


def merge_leaf_ids(
    text: str,
    bounds: Sequence[int],
    leaf_token_ids: Sequence[np.ndarray],
    encode_one: Callable[[str], list[int]],
) -> np.ndarray:
    """Merge per-leaf token ids into the encoding of ``text[bounds[0]:bounds[-1]]``."""
    if len(leaf_token_ids) == 1:
        return leaf_token_ids[0]
    mid = len(leaf_token_ids) // 2
    left_ids = merge_leaf_ids(text, bounds[: mid + 1], leaf_token_ids[:mid], encode_one)
    right_ids = merge_leaf_ids(text, bounds[mid:], leaf_token_ids[mid:], encode_one)

    boundary = bounds[mid]
    radius = INITIAL_WINDOW_SIZE
    while True:
        left_text = text[max(boundary - radius, bounds[0]) : boundary]
        right_text = text[boundary : min(boundary + radius, bounds[-1])]
        window_ids, tail_ids, head_ids = (
            np.array(encode_one(part), np.int32)
            for part in (left_text + right_text, left_text, right_text)
        )
        left_splice = _find_splice(
            left_ids,
            tail_ids,
            window_ids,
            left_text,
            whole=boundary - radius <= bounds[0],
        )
        right_splice = _find_splice(
            right_ids[::-1],
            head_ids[::-1],
            window_ids[::-1],
            right_text,
            whole=boundary + radius >= bounds[-1],
        )
        if (
            left_splice
            and right_splice
            and left_splice.skipped + right_splice.skipped <= len(window_ids)
        ):
            middle_ids = window_ids[
                left_splice.skipped : len(window_ids) - right_splice.skipped
            ]
            suffix_ids = right_ids[len(right_ids) - right_splice.kept :]
            return np.concatenate(
                [left_ids[: left_splice.kept], middle_ids, suffix_ids]
            )
        radius *= 2


class _Splice(NamedTuple):
    """A splice point: the number of token ids to keep from one side and to skip in the window."""

    kept: int
    skipped: int


def _find_splice(
    side_ids: np.ndarray,
    edge_ids: np.ndarray,
    window_ids: np.ndarray,
    edge_text: str,
    whole: bool,
) -> _Splice | None:
    """Find the splice point between one side and the window, or None if their ids do not align.

    ``edge_ids`` is the side's part of the window encoded alone. It starts where the window starts
    and ends where the side ends, so token ids shared with both are at the same text offset.
    """
    if whole:
        return _Splice(0, 0)
    prefix_len = _common_prefix_length(edge_ids, window_ids)
    suffix_len = _common_prefix_length(edge_ids[::-1], side_ids[::-1])
    # Unicode normalisation reorders a whole run of combining marks, so the window must extend past it.
    n_base_chars = sum(
        not unicodedata.category(char).startswith("M") for char in edge_text
    )
    if (
        prefix_len + suffix_len - len(edge_ids) < MIN_MATCHING_IDS
        or n_base_chars < INITIAL_WINDOW_SIZE // 2
    ):
        return None
    match_start = len(edge_ids) - suffix_len
    return _Splice(len(side_ids) - suffix_len + 1, match_start + 1)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.argmax(np.append(left[:length] != right[:length], True)))


def _split_into_leaves(
    batches: Iterable[pa.RecordBatch], leaf_size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tree_id, text_scalar in zip(batch["tree"].to_pylist(), batch["text"]):
            text = text_scalar.as_py()
            bounds = leaf_bounds(len(text), leaf_size)
            leaf_texts = pa.array(
                [text[start:end] for start, end in pairwise(bounds)], text_scalar.type
            )
            positions = np.arange(len(leaf_texts))
            yield pa.record_batch(
                {
                    "tree": np.full_like(positions, tree_id),
                    "place": positions,
                    "text": leaf_texts,
                }
            )
