"""Test byte-level BPE against tiktoken and a naive merge implementation."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.byte_bpe import merge_bytes, read_ranks
from tallyhouse.llm.queries import token_round_trip, get_vocabulary_path
from tallyhouse.llm.word_cache import SPLIT_PATTERN, WordCache, pack_ids

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(get_vocabulary_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def encode(ranks):
    return reference_encoder(ranks)


def naive_merge(piece, ranks):
    parts = [piece] if piece in ranks else [bytes([byte]) for byte in piece]
    while pairs := [
        (ranks[left + right], index)
        for index, (left, right) in enumerate(zip(parts, parts[1:]))
        if left + right in ranks
    ]:
        _, index = min(pairs)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return [ranks[part] for part in parts]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.text("ab", min_size=1, max_size=40),
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
)
def test_merges_leftmost_lowest_rank_pair_first(piece, tokens):
    ranks = SINGLE_BYTE_RANKS | {
        token.encode(): 256 + rank for rank, token in enumerate(tokens)
    }
    assert merge_bytes(piece.encode(), ranks, len(ranks)) == naive_merge(
        piece.encode(), ranks
    )


def test_word_splitting_preserves_tokens(encode):
    rng = random.Random(1)
    characters = "   \n\n\t\r\x0b\x1c\x85\xa0 　aslté1'.,“字\x00"
    texts = [
        "".join(rng.choices(characters, k=rng.randrange(12))) for _ in range(20_000)
    ]
    actual = WordCache(lambda words: map(encode, words)).encode(pa.array(texts)[1:])
    assert actual.to_pylist() == [pack_ids(encode(text)) for text in texts[1:]]


def test_encodes_correctly_when_cache_is_full(encode, monkeypatch):
    monkeypatch.setattr("tallyhouse.llm.word_cache._CACHE_BYTES", 70)
    cache = WordCache(lambda words: map(encode, words))
    for text in ["one two three four", "four five one two", "", "one two six"]:
        assert cache.encode(pa.array([text])).to_pylist() == [pack_ids(encode(text))]
