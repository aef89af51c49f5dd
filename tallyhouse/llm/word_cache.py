"""Batch tokenization with a word-level cache, so each distinct word is tokenized once.

A byte-level BPE tokenizer pre-tokenizes text with `SPLIT_PATTERN` and never merges across a split.
Most split points can be detected from the two adjacent bytes. Splitting there yields words that
can be tokenized independently, and these cache well because words repeat heavily in a corpus.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Pre-tokenization regex used by GPT-2-style byte-level tokenizers.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Token ids are stored as unsigned little-endian integers of this size.
ID_BYTES = 4

# Enough for about a million words and their token ids.
_CACHE_BYTES = 32 * 1024 * 1024

# UTF-8 lead bytes of non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

_BLANK, _OTHER_SPACE, _MAYBE_SPACE, _ALPHANUMERIC, _PUNCTUATION, _OTHER = range(6)


def pack_ids(ids: Sequence[int]) -> bytes:
    """Serialize token ids using `ID_BYTES` bytes each."""
    return struct.pack(f"<{len(ids)}I", *ids)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the value offsets into them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


class WordCache:
    """Wraps a word tokenizer with a size-bounded cache of its results."""

    def __init__(
        self, tokenize: Callable[[list[str]], Iterable[Sequence[int]]]
    ) -> None:
        self._tokenize = tokenize
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.binary())
        self._byte_kinds = np.array(
            [_classify_byte(byte) for byte in range(256)], np.uint8
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text. ``texts`` must not contain nulls."""
        data, offsets = get_bytes_and_offsets(texts)
        word_offsets = np.flatnonzero(
            _find_safe_splits(self._byte_kinds[data], offsets)
        )
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        ).dictionary_encode()
        ids = self._ids_of(words.dictionary)
        ids_by_text = pa.ListArray.from_arrays(
            word_offsets.searchsorted(offsets), ids.take(words.indices)
        )
        return pc.binary_join(ids_by_text, b"")

    def _ids_of(self, words: pa.Array) -> pa.Array:
        cache_indices = pc.index_in(words, value_set=self._words)
        new_words = words.filter(cache_indices.is_null())
        tokenized = self._tokenize(new_words.to_numpy(zero_copy_only=False).tolist())
        new_ids = pa.array(map(pack_ids, tokenized), pa.binary())
        ids = pc.replace_with_mask(
            self._ids.take(cache_indices), cache_indices.is_null(), new_ids
        )

        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, new_ids])
        # Frequent words tend to be seen first, so evict the newest entries.
        while self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            num_retained = len(self._words) * 3 // 4
            self._words, self._ids = (
                self._words[:num_retained],
                self._ids[:num_retained],
            )
        return ids


def _classify_byte(byte: int) -> int:
    char = bytes([byte])
    if char.isspace():
        return _BLANK if char == b" " else _OTHER_SPACE
    if char.isalnum():
        return _ALPHANUMERIC
    if b"!" <= char <= b"~":
        return _PUNCTUATION
    return _MAYBE_SPACE if byte in _MULTIBYTE_SPACE_LEAD_BYTES else _OTHER


def _find_safe_splits(byte_kinds: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets, including the end, where `SPLIT_PATTERN` always splits.

    Besides text boundaries, it splits before the last whitespace character preceding a word in the
    same text, after that character too unless it is a plain space, and between a letter or digit
    and the punctuation that follows it.
    """
    is_split = np.zeros(len(byte_kinds) + 1, bool)
    is_split[text_offsets] = True
    current = byte_kinds[:-1]
    following = byte_kinds[1:]
    word_follows = (following > _MAYBE_SPACE) & ~is_split[1:-1]
    is_split[:-2] |= (current <= _OTHER_SPACE) & word_follows
    is_split[1:-1] |= (current == _OTHER_SPACE) & word_follows
    is_split[1:-1] |= (current == _ALPHANUMERIC) & (following == _PUNCTUATION)
    return is_split
