"""Byte-level BPE encoding and decoding using a table of merge ranks.

Text is pre-tokenized with `SPLIT_PATTERN`. Within each piece, the lowest-ranked adjacent pair is
merged until no merges remain, with ties going to the leftmost pair. A segment tree over the byte
positions keeps that pair at its root, so even a long unsplit piece of n bytes takes O(n log n).
"""

from __future__ import annotations

import base64
from collections.abc import Mapping
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from tallyhouse.llm.tasks import WorkerModelCache, make_batch_udf
from tallyhouse.llm.word_cache import (
    ID_BYTES,
    SPLIT_PATTERN,
    WordCache,
    get_bytes_and_offsets,
)

Ranks = Mapping[bytes, int]

_TOKEN_IDS_TYPE = pa.list_(pa.int32())


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file, which has one Base64-encoded token and its rank per line."""
    entries = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in entries}


class ByteBpeTokenizer:
    """Column functions to encode and decode with a vocabulary whose ranks are also token ids."""

    def __init__(self, spark: SparkSession, ranks: Ranks) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._encoder = WorkerModelCache(spark, lambda: _build_word_encoder(ranks))
        self._tokens = WorkerModelCache(spark, lambda: _build_decode_table(ranks))

    def encode(self, text: Column | str) -> Column:
        """Encode text as an array of token ids. Null or empty text yields an empty array.

        There are no special tokens, so text that looks like one is encoded as ordinary text.
        """
        encoder = self._encoder

        def encode_texts(texts: pa.Array) -> pa.Array:
            packed_ids, offsets = get_bytes_and_offsets(encoder.get().encode(texts))
            return pa.ListArray.from_arrays(offsets // ID_BYTES, packed_ids.view("<i4"))

        return make_batch_udf(encode_texts, _TOKEN_IDS_TYPE)(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to bytes, or to null if the array or any id is null.

        The result is binary because a token sequence can end in the middle of a character. An id
        beyond the vocabulary raises an error.
        """

        @arrow_udf("binary")
        def decode_ids(id_lists: pa.Array) -> pa.Array:
            return pa.array(map(self.spell, id_lists), pa.binary())

        return decode_ids(ids)

    def spell(self, ids: pa.ListScalar) -> bytes | None:
        """Decode a single row as `decode` does, for use inside a task."""
        tokens = self._tokens.get().take(ids.values) if ids.is_valid else pa.nulls(1)
        return None if tokens.null_count else get_bytes_and_offsets(tokens)[0].tobytes()


def merge_bytes(piece: bytes, ranks: Ranks, sentinel_rank: int) -> list[int]:
    """Apply BPE merges to a piece and return its ids. ``sentinel_rank`` must exceed all ranks.

    Each token is indexed by the position of its first byte. Its leaf packs the rank of its pair
    with the next token into the high bits and the position into the low bits, so the minimum of
    the tree is the leftmost pair of lowest rank.
    """
    if piece in ranks:
        return [ranks[piece]]
    size, get_rank = len(piece), ranks.get
    depth = (size - 1).bit_length()
    n_leaves = 1 << depth
    no_pair = sentinel_rank << depth
    tree = [no_pair] * (2 * n_leaves)
    tree[n_leaves : n_leaves + size - 1] = [
        get_rank(piece[start : start + 2], sentinel_rank) << depth | start
        for start in range(size - 1)
    ]
    for node in range(n_leaves - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right

    next_pos = list(range(1, size + 1))
    prev_pos = list(range(-1, size))
    while tree[1] < no_pair:
        start = tree[1] & (n_leaves - 1)
        right_start = next_pos[start]
        end = next_pos[start] = next_pos[right_start]
        prev_pos[end] = start
        _update_leaf(tree, n_leaves + right_start, no_pair)
        if start:
            prev = prev_pos[start]
            _update_leaf(
                tree,
                n_leaves + prev,
                get_rank(piece[prev:end], sentinel_rank) << depth | prev,
            )
        rank = (
            get_rank(piece[start : next_pos[end]], sentinel_rank)
            if end < size
            else sentinel_rank
        )
        _update_leaf(tree, n_leaves + start, rank << depth | start)

    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_pos[start]]])
        start = next_pos[start]
    return ids


def _update_leaf(tree: list[int], node: int, value: int) -> None:
    """Set a leaf and propagate the minimum upward, stopping at the first unchanged node."""
    while node and tree[node] != value:
        tree[node] = value
        if tree[node ^ 1] < value:
            value = tree[node ^ 1]
        node >>= 1


def _build_word_encoder(ranks: Ranks) -> WordCache:
    pretokenize = regex.compile(SPLIT_PATTERN).findall
    sentinel_rank = max(ranks.values()) + 1

    def tokenize(word: str) -> list[int]:
        merged = (
            merge_bytes(piece.encode(), ranks, sentinel_rank)
            for piece in pretokenize(word)
        )
        return [token for tokens in merged for token in tokens]

    return WordCache(lambda words: map(tokenize, words))


def _build_decode_table(ranks: Ranks) -> pa.Array:
    tokens = {rank: token for token, rank in ranks.items()}
    return pa.array([tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary())
