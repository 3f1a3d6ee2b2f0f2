"""Split batches of texts into words without allocating a Python object per word."""

import functools
import sys
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdfast.llm.arrays import (
    lengths_to_offsets,
    sliding_uint64,
    mixed,
    concat_ranges,
    to_string_array,
    to_utf8_buffer,
)

# Byte translation tables that lowercase A-Z and map non-word ASCII characters to zero.
_ALPHANUMERIC_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else 0 for code in range(256)
).lower()
_ALPHABETIC_TABLE = bytes(
    code if code > 127 or chr(code).isalpha() else 0 for code in range(256)
).lower()
PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


@dataclass
class Words:
    """The words in a batch of texts, stored as byte ranges of ``data``. ``bounds`` holds each text's word offsets."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def between_zeros(cls, data: np.ndarray, text_offsets: np.ndarray) -> "Words":
        """Split each text into words, using zero bytes as delimiters."""
        data = np.insert(data, text_offsets, 0)
        is_word_byte = data != 0
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        starts = boundaries[::2].copy()
        first_word_indices = np.searchsorted(
            starts, text_offsets + np.arange(len(text_offsets))
        )
        return cls(data, starts, boundaries[1::2] - starts, first_word_indices)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def spellings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        return to_string_array(
            np.frombuffer(self.data.tobytes().translate(None, b"\0"), np.uint8),
            lengths_to_offsets(self.lengths),
        )

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a byte buffer of all words, each followed by one space, and the word offsets into it."""
        data = self.data.copy()
        data[self.starts + self.lengths] = ord(" ")
        return np.frombuffer(
            data.tobytes().translate(None, b"\0"), np.uint8
        ), lengths_to_offsets(self.lengths + 1)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        chunks = sliding_uint64(self.data)
        hashes = mixed(
            chunks[self.starts] & PREFIX_BYTE_MASKS.take(self.lengths, mode="clip")
        )
        long_words = np.flatnonzero(self.lengths > 8)
        tail_counts = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, tail_counts)
        offsets = concat_ranges(np.full(len(long_words), 8), tail_counts, step=8)
        tail_chunks = chunks[
            self.starts[word_indices] + offsets
        ] & PREFIX_BYTE_MASKS.take(self.lengths[word_indices] - offsets, mode="clip")
        np.add.at(
            hashes, word_indices, mixed(mixed(tail_chunks) + offsets.view(np.uint64))
        )
        return hashes


def _translate_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(bytearray(data).translate(table), np.uint8)


def split_alphanumeric_words(texts: pa.Array) -> Words:
    """Split texts into runs of ASCII letters, ASCII digits and non-ASCII characters, lowercasing A-Z."""
    data, offsets = to_utf8_buffer(texts)
    return Words.between_zeros(_translate_bytes(data, _ALPHANUMERIC_TABLE), offsets)


@functools.cache
def _build_letter_mask() -> np.ndarray:
    return np.array(
        [
            unicodedata.category(chr(code))[0] in "LM"
            for code in range(sys.maxunicode + 1)
        ]
    )


def split_letter_words(texts: pa.Array) -> Words:
    """Split texts into lowercased runs of Unicode letters and combining marks."""
    data, offsets = to_utf8_buffer(pc.utf8_lower(texts))
    code_points = np.frombuffer(
        data[data > 127].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    non_letter_starts = np.flatnonzero(data >= 0xC0)[~_build_letter_mask()[code_points]]
    byte_widths = (
        2 + (data[non_letter_starts] >= 0xE0) + (data[non_letter_starts] >= 0xF0)
    )
    data = _translate_bytes(data, _ALPHABETIC_TABLE)
    data[concat_ranges(non_letter_starts, byte_widths)] = 0
    return Words.between_zeros(data, offsets)
