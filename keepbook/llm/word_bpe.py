"""Batch BPE encoding from a ``tokenizers`` file, producing the same ids as that library.

The library takes microseconds per word. A vocabulary with an end-of-word suffix never merges across
whitespace, so each distinct word in a batch is encoded once, and the merges of all supported words
are vectorised in NumPy. Other words and vocabulary types fall back to the library.
"""

import json
import os
import string
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from keepbook.llm.arrays import run_start_mask, sizes_to_offsets, concat_ranges, slices
from keepbook.llm.tasks import ship_package
from keepbook.llm.texts import Texts

DEFAULT_VOCABULARY = "word_bpe_49k.json"

# The normalizers and pre-tokenizers that a tokenizer file must declare to use the fast path.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# The fast path supports short words of Latin, Greek or Cyrillic letters, digits and ASCII
# punctuation.
_OTHER, _LETTER, _DIGIT, _SYMBOL = range(4)
_LAST_CODE_POINT = 0x500
_MAX_WORD_LENGTH = 48
_MERGE_BATCH_SIZE = 2**16


def tokenizer_path(name: str = DEFAULT_VOCABULARY, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """A tokenizer without truncation, padding or added special tokens."""

    def __init__(self, definition: str):
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        self.size = max(self.library.get_vocab().values()) + 1
        self._tokens = pa.array(
            map(self.library.id_to_token, range(self.size)), pa.string()
        )
        settings = json.loads(definition)
        self._merges = (
            _Merges(settings, self.library)
            if _uses_end_of_word_suffix(settings)
            else None
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or an empty list for a null text."""
        if self._merges is None:
            return self._by_library(texts.fill_null(""))
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        words = word_lists.flatten().dictionary_encode()
        supported = self._merges.can_encode(words.dictionary)
        encoded = pa.concat_arrays(
            [
                self._merges.encode(words.dictionary.filter(supported)),
                self._by_library(words.dictionary.filter(~supported)),
            ]
        )
        positions = (
            np.where(
                supported, np.cumsum(supported), supported.sum() + np.cumsum(~supported)
            )
            - 1
        )
        return _concat_lists(
            encoded, positions[words.indices.to_numpy()], word_lists.offsets.to_numpy()
        )

    def encode_one(self, text: str) -> list[int]:
        """Return the token ids of a single short text."""
        return self.library.encode(text, add_special_tokens=False).ids

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids, keeping special tokens. Null lists decode to null."""
        if self.library.decoder is not None:
            decode = self.library.decode
            texts = [
                None if row is None else decode(row, False) for row in ids.to_pylist()
            ]
            return pa.array(texts, pa.string())
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        tokens = self._tokens.take(ids.flatten())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), " "
        )

    def _by_library(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(map(self.encode_one, texts.to_pylist()), pa.list_(pa.int32()))


def shared_encoder(spark: SparkSession, path: str | None) -> Callable[[], Encoder]:
    """Broadcast a local tokenizer file and return an encoder getter, cached per Python worker."""
    ship_package(spark)
    definition = spark.sparkContext.broadcast(
        Path(path or tokenizer_path()).read_text("utf-8")
    )
    return lambda: _get_encoder(definition.value)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    return Encoder(definition)


def _uses_end_of_word_suffix(settings: dict) -> bool:
    model = settings["model"]
    added_tokens = settings["added_tokens"]
    return (
        (settings["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and (settings["pre_tokenizer"] or {}).get("pretokenizers") == _PRE_TOKENIZERS
        and bool(model.get("end_of_word_suffix"))
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and all(
            token["content"].startswith("<") and " " not in token["content"]
            for token in added_tokens
        )
    )


class _Merges:
    """Fast-path pre-tokenization and BPE merges for a vocabulary with an end-of-word suffix."""

    def __init__(self, settings: dict, tokenizer: Tokenizer):
        vocabulary = settings["model"]["vocab"]
        suffix = settings["model"]["end_of_word_suffix"]
        # The vocabulary maps unprintable bytes to code points starting at 256.
        unprintable = [
            byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
        ]
        byte_tokens = [
            chr(256 + unprintable.index(b) if b in unprintable else b)
            for b in range(256)
        ]
        self._inner_ids = np.array(
            [vocabulary[token] for token in byte_tokens], np.int32
        )
        self._final_ids = np.array(
            [vocabulary[token + suffix] for token in byte_tokens], np.int32
        )

        pairs = [
            m.split(" ") if isinstance(m, str) else m
            for m in settings["model"]["merges"]
        ]
        self._never = len(pairs)
        self._merged_ids = np.array(
            [vocabulary[left + right] for left, right in pairs], np.int32
        )
        self._pairs = pd.Index(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in pairs]
        )

        self._kinds = np.zeros(_LAST_CODE_POINT + 1, np.uint8)
        self._lower = np.arange(_LAST_CODE_POINT + 1, dtype=np.uint32)
        for letter in filter(str.isalpha, map(chr, range(_LAST_CODE_POINT))):
            if len(lower := tokenizer.normalizer.normalize_str(letter)) == 1:
                self._kinds[ord(letter)], self._lower[ord(letter)] = _LETTER, ord(lower)
        self._kinds[list(string.digits.encode())] = _DIGIT
        # Exclude apostrophes and "<", which may start a contraction or a special token.
        self._kinds[[ord(char) for char in string.punctuation if char not in "'<"]] = (
            _SYMBOL
        )

    def can_encode(self, words: pa.Array) -> np.ndarray:
        """Return a mask of the words that the fast path supports."""
        code_points, offsets = _code_points(words)
        unsupported = np.flatnonzero(
            self._kinds.take(code_points, mode="clip") == _OTHER
        )
        has_unsupported = np.diff(np.searchsorted(unsupported, offsets)) > 0
        return ~has_unsupported & (np.diff(offsets) <= _MAX_WORD_LENGTH)

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Split words into letter runs, symbol runs and single digits, then apply BPE to each."""
        code_points, offsets = _code_points(words)
        char_classes = self._kinds[code_points]
        is_boundary = np.append(
            run_start_mask(char_classes) | (char_classes == _DIGIT), True
        )
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)

        data = np.frombuffer(
            self._lower[code_points].tobytes().decode("utf-32-le").encode(), np.uint8
        )
        byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        pieces = Texts(data, byte_offsets[bounds]).to_arrow().dictionary_encode()
        chunks = slices(
            pc.binary_length(pieces.dictionary).to_numpy(), _MERGE_BATCH_SIZE
        )
        merged = [self._merge(Texts.of(pieces.dictionary[chunk])) for chunk in chunks]
        encoded = pa.chunked_array(merged, pa.list_(pa.int32())).combine_chunks()
        return _concat_lists(
            encoded, pieces.indices.to_numpy(), np.searchsorted(bounds, offsets)
        )

    def _merge(self, pieces: Texts) -> pa.ListArray:
        """Merge the leftmost lowest-rank pair of every piece at once until no merge applies."""
        sizes = np.diff(pieces.offsets)
        last = pieces.offsets[1:] - 1
        ids = self._inner_ids[pieces.data]
        ids[last] = self._final_ids[pieces.data[last]]
        # Store symbols as doubly linked lists, so that a merge only updates its two neighbours.
        next_idx = np.arange(1, len(ids) + 1)
        prev_idx = np.arange(-1, len(ids) - 1)
        next_idx[last] = prev_idx[pieces.offsets[:-1]] = -1
        keep_mask = np.ones(len(ids), bool)
        candidates = np.empty(len(ids), np.int64)

        def update_candidates(left: np.ndarray) -> None:
            right = next_idx[left]
            ranks = self._pairs.get_indexer(
                ids[left].astype(np.int64) << 32 | ids[right]
            )
            candidates[left] = (
                np.where((ranks < 0) | (right < 0), self._never, ranks) << 32 | left
            )

        update_candidates(np.arange(len(ids)))
        while True:
            best = np.minimum.reduceat(candidates, pieces.offsets[:-1])
            mergeable = np.flatnonzero(best >> 32 < self._never)
            if not len(mergeable):
                return pa.ListArray.from_arrays(
                    sizes_to_offsets(sizes).astype(np.int32), ids[keep_mask]
                )
            left = best[mergeable] & (2**32 - 1)
            right = next_idx[left]
            ids[left], next_idx[left] = (
                self._merged_ids[best[mergeable] >> 32],
                next_idx[right],
            )
            keep_mask[right], candidates[right] = False, self._never << 32
            sizes[mergeable] -= 1
            non_final = left[next_idx[left] >= 0]
            prev_idx[next_idx[non_final]] = non_final
            update_candidates(
                np.concatenate([left, prev_idx[left][prev_idx[left] >= 0]])
            )


def _code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    utf32_bytes = Texts.of(words).data.tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, np.int32), sizes_to_offsets(
        pc.utf8_length(words).to_numpy()
    )


def _concat_lists(
    lists: pa.ListArray, indices: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Gather ``lists[indices]`` and concatenate each group between consecutive ``offsets``."""
    bounds = lists.offsets.to_numpy()
    sizes = np.diff(bounds)[indices]
    values = lists.values.to_numpy()[concat_ranges(bounds[indices], sizes)]
    return pa.ListArray.from_arrays(
        sizes_to_offsets(sizes)[offsets].astype(np.int32), values
    )
