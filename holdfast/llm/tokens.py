"""Encode texts as token ids with the ``tokenizers`` library, caching the result for each distinct word."""

import functools
import itertools
import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from holdfast.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    to_string_array,
    to_utf8_buffer,
)
from holdfast.llm.frames import configure_text_session

BATCH_BYTES = 4_500_000
_MAX_CACHE_BYTES = 56 << 20
_WORDS_PER_CALL = 2_000
# If word-by-word and whole-text tokenization disagree on this text, the encoder falls back to whole texts.
_PROBE_TEXT = "It's a test, e.g. of\ncafé  au 12 345.\n\n Lait,\t'so' ... - ÉTÉ \n  end. New York of the\r\nx "


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of split points: whitespace after a visible character, or a period or comma after a letter."""
    is_boundary = np.zeros(len(data) + 1, bool)
    previous, current = data[:-1], data[1:]
    is_visible = (previous > 0x20) & (previous < 0x7F)
    is_visible[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    is_letter = (previous | 0x20) - np.uint8(ord("a")) < 26
    is_space = (current == ord(" ")) | (current == ord("\n"))
    is_punct = (current == ord(".")) | (current == ord(","))
    is_boundary[1:-1] = is_visible & is_space | is_letter & is_punct
    return is_boundary


class _WordTokenCache:
    """A tokenizer with a cache of token ids per word. The cache is cleared when it exceeds its size limit."""

    def __init__(self, tokenizer_json: str):
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_type = np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        self._forget()
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = _PROBE_TEXT + " ".join(added_tokens) + _PROBE_TEXT
        self._by_word = True
        self._by_word = (
            self.encode(pa.array([probe]))[0].tolist() == self._library_ids([probe])[0]
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids, self._bounds = np.empty(0, self._id_type), np.zeros(1, np.int32)

    def _library_ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _learn(self, words: pa.Array) -> None:
        ids, lengths = [self._ids], []
        for start in range(0, len(words), _WORDS_PER_CALL):
            encoded = self._library_ids(
                words[start : start + _WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            ids.append(
                np.fromiter(itertools.chain.from_iterable(encoded), self._id_type)
            )
            lengths.extend(map(len, encoded))
        self._bounds = np.concatenate(
            [self._bounds, len(self._ids) + lengths_to_offsets(lengths)[1:]],
            dtype=np.int32,
        )
        self._words, self._ids = pa.concat_arrays([self._words, words]), np.concatenate(
            ids
        )

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, tokenizing and inserting any cache misses."""
        if (
            self._words.nbytes + self._ids.nbytes + self._bounds.nbytes
            > _MAX_CACHE_BYTES
        ):
            self._forget()
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[pc.index_in(self._words, words).fill_null(-1).to_numpy()] = (
            np.arange(len(self._words))
        )
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._learn(words.take(misses))
        return cache_indices[:-1]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = to_utf8_buffer(texts)
        boundaries = _find_word_boundaries(data) & self._by_word
        boundaries[text_offsets] = True
        boundaries = np.flatnonzero(boundaries)
        words = to_string_array(data, boundaries).dictionary_encode()
        cache_indices = self._entries(words.dictionary)
        word_indices = words.indices.to_numpy()
        starts = self._bounds[cache_indices]
        lengths = (self._bounds[cache_indices + 1] - starts)[word_indices]
        return (
            self._ids[concat_ranges(starts[word_indices], lengths)],
            lengths_to_offsets(lengths)[np.searchsorted(boundaries, text_offsets)],
        )


_get_word_cache = functools.lru_cache(maxsize=1)(_WordTokenCache)


class DocumentEncoder:
    """Tokenizes documents and appends ``end_id`` to each. The tokenizer file is read on the driver and broadcast.

    Token ids match ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.
    """

    def __init__(self, spark: SparkSession, path: str | Path, end_id: int):
        configure_text_session(spark)
        self._definition = spark.sparkContext.broadcast(
            Path(path).read_text(encoding="utf-8")
        )
        self._end_id = end_id

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. A null or empty text encodes to just ``end_id``."""
        ids, offsets = _get_word_cache(self._definition.value).encode(texts)
        return np.insert(
            ids.astype(np.int32), offsets[1:], self._end_id
        ), offsets + np.arange(len(offsets))


def compute_checksums(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the CRC-32 of each token sequence, with ids serialized as little-endian unsigned 32-bit integers."""
    ids = ids.astype("<u4")
    return np.array(
        [
            zlib.crc32(ids[start:end])
            for start, end in itertools.pairwise(offsets.tolist())
        ],
        np.int64,
    )
