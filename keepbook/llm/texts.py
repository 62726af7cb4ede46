"""A batch of texts stored as one UTF-8 byte array, with word splitting and hashing."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import xxhash

from keepbook.llm.arrays import GOLDEN_RATIO_64, mix64, sizes_to_offsets

# Lookup tables that flag which byte values are part of a word.
NOT_SPACE = bytes(not bytes([value]).isspace() for value in range(256))
ALPHANUMERIC = bytes(bytes([value]).isalnum() or value >= 0x80 for value in range(256))

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


class Words(NamedTuple):
    """Byte ranges of words. Text ``i`` contains words ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class Texts(NamedTuple):
    """Texts in a contiguous buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Self:
        """Build from an Arrow string or binary column, treating nulls as empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if len(column) == 0:
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(
        self, dtype: pa.DataType = pa.binary(), nulls_of: pa.Array | None = None
    ):
        """Convert to an Arrow array, copying the null mask from ``nulls_of`` if given."""
        validity = None
        if nulls_of is not None and nulls_of.null_count:
            validity = pa.py_buffer(
                np.packbits(np.asarray(nulls_of.is_valid()), bitorder="little")
            )
        buffers = [validity, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        ).cast(dtype)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def words(self, word_bytes: bytes = NOT_SPACE) -> Words:
        """Split each text into maximal runs of the bytes flagged in ``word_bytes``."""
        in_word = np.frombuffer(self.data.tobytes().translate(word_bytes), bool)
        continues_word = np.zeros(len(in_word) + 1, bool)
        np.logical_and(in_word[:-1], in_word[1:], out=continues_word[1:-1])
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word > continues_word[:-1])
        ends = np.flatnonzero(in_word > continues_word[1:]) + 1
        return Words(starts, ends, np.searchsorted(starts, self.offsets))

    def hashes(self, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each byte range. Short ranges are hashed in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=1)
        sizes = ends - starts
        hashes = (sizes + (seed << 32)).view(np.uint64) * GOLDEN_RATIO_64
        hashes = mix64(
            hashes ^ (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        )
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = sizes[pending] - offset
            chunk = (
                uint64_view[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining > 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                padded[starts[index] : ends[index]], seed
            )
        return hashes

    def merged(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge sorted byte ranges that are adjacent or overlap within the same text."""
        text_idx = self.text_at(starts)
        is_start = np.ones(len(starts), bool)
        is_start[1:] = (starts[1:] > ends[:-1]) | (text_idx[1:] != text_idx[:-1])
        return starts[is_start], ends[np.roll(is_start, -1)]

    def without(self, starts: np.ndarray, ends: np.ndarray) -> Self:
        """Return the texts with the sorted byte ranges removed. No range may span two texts."""
        starts, ends = self.merged(starts, ends)
        bounds = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(self.data)]]
        )
        keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
        removed_before = sizes_to_offsets(ends - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        return type(self)(self.data[keep_mask], self.offsets - removed_before)


def window_hashes(word_hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Hash the n-gram of ``size`` words beginning at each word index in ``starts``."""
    num_windows = max(len(word_hashes) - size + 1, 0)
    hashes = np.zeros(num_windows, np.uint64)
    for offset in range(size):
        hashes *= GOLDEN_RATIO_64
        hashes += word_hashes[offset : offset + num_windows]
    return mix64(hashes[starts])
