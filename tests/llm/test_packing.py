"""Tests for sequence packing: hand-computed placements and lossless round trips."""

from __future__ import annotations

import zlib
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm.packing import (
    BestFitPacker,
    Piece,
    merge_windows,
)
from tallyhouse.llm.queries import packed_documents, get_vocabulary_path
from tallyhouse.llm.word_cache import pack_ids

BYTE_BPE_FILE = "byte_bpe_50k.json"


def make_document(doc_id, length):
    return Piece(doc_id, 0, length, pack_ids(range(length)))


def window_contents(windows):
    return [
        [(piece.doc_id, piece.length) for piece in window.pieces] for window in windows
    ]


def reference_token_ids(texts, name=BYTE_BPE_FILE):
    tokenizer = Tokenizer.from_file(str(get_vocabulary_path(name)))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for text in texts
    ]


def sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous and non-empty."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


def test_uses_best_fit_window_and_emits_fullest_when_none_fits():
    packer = BestFitPacker(capacity=10, limit=2, slack=10)
    emitted = [
        window
        for doc in enumerate([5, 6, 3, 7])
        for window in packer.add(make_document(*doc))
    ]
    assert window_contents(emitted) == [[(1, 6), (2, 3)]]
    assert window_contents(packer.open_windows) == [[(3, 7)], [(0, 5)]]


def test_fills_window_with_excess_padding_before_emitting():
    packer = BestFitPacker(capacity=10, limit=1, slack=1)
    emitted = [
        window
        for doc in enumerate([6, 6])
        for window in packer.add(make_document(*doc))
    ]
    assert window_contents(emitted) == [[(0, 6), (1, 4)]]


@settings(deadline=None, database=None, max_examples=200)
@given(st.lists(st.integers(1, 50)), st.integers(1, 5), st.integers(0, 16))
def test_packs_each_token_once_with_bounded_open_windows(lengths, limit, slack):
    packer, windows = BestFitPacker(16, limit, slack), []
    for doc in enumerate(lengths):
        windows += packer.add(make_document(*doc))
        assert len(packer.open_windows) <= limit
    windows += merge_windows(packer.open_windows, slack)
    assert sum(window.room > slack for window in windows) <= 1
    assert all(
        window.room == 16 - sum(p.length for p in window.pieces) >= 0
        for window in windows
    )
    reconstructed = defaultdict(bytes)
    for piece in sorted(piece for window in windows for piece in window.pieces):
        assert 4 * piece.start == len(reconstructed[piece.doc_id])
        assert slack < 16 or piece.start % 16 == 0
        reconstructed[piece.doc_id] += piece.ids
    assert reconstructed == {
        doc_id: pack_ids(range(length)) for doc_id, length in enumerate(lengths)
    }
