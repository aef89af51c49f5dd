"""Tests for near-duplicate document detection against a brute-force pairwise comparison."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from tallyhouse.llm.minhash import MinHasher
from tallyhouse.llm.queries import near_duplicate_documents
from tests.llm.support import random_words, connected_components


def shingles(text, length):
    lowered = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - length + 1, 1) if words else 0)
    return {" ".join(words[start : start + length]) for start in starts}


def brute_force_dedup(rows, shingle_length, threshold_pct):
    shingle_sets = {doc_id: shingles(text, shingle_length) for doc_id, text in rows}

    def is_near_duplicate(left, right):
        smaller, larger = sorted([len(left), len(right)])
        overlap = len(left & right) if 100 * smaller >= threshold_pct * larger else 0
        return overlap and 100 * overlap >= threshold_pct * (smaller + larger - overlap)

    edges = [
        pair
        for pair in itertools.combinations(shingle_sets, 2)
        if is_near_duplicate(*map(shingle_sets.get, pair))
    ]
    components = connected_components(shingle_sets, edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), root_id, root_id == doc_id)
        for doc_id, root_id in components.items()
    ]


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for position, word in zip(
        rng.sample(range(len(words)), num_edits), random_words(rng, num_edits)
    ):
        words[position] = word
    return words


@pytest.fixture(scope="module")
def tangled_rows():
    """Exact duplicates, a large near-threshold cluster, a long chain and unrelated texts sharing a passage."""
    rng = random.Random(3)
    base, chain_words, passage = (random_words(rng, count) for count in (120, 700, 60))
    texts = [base] * 70 + [
        apply_random_edits(rng, base, rng.randrange(1, 6)) for _ in range(150)
    ]
    texts += [apply_random_edits(rng, rng.choice(texts[70:]), 2) for _ in range(60)]
    texts += [chain_words[start : start + 100] for start in range(0, 600, 7)]
    texts += [passage + random_words(rng, rng.randrange(3, 30)) for _ in range(60)]
    rng.shuffle(texts)
    return [(doc_id - 50, " ".join(words)) for doc_id, words in enumerate(texts)]


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize(("shared", "own"), [(0, 50), (2, 1), (17, 1), (300, 150)])
def test_jaccard_estimates_are_unbiased_with_variance_of_independent_hashes(
    bits, shared, own
):
    rng = random.Random(5)
    hasher = MinHasher(shingle_words=1, bits=bits)
    estimates = []
    for _ in range(100):
        shared_words = random_words(rng, shared)
        pair = pa.array(
            [" ".join(shared_words + random_words(rng, own)) for _ in range(2)]
        )
        signatures = hasher.unpack(hasher.sketch(pair).field("signature").to_pylist())
        estimates.append(hasher.estimate(signatures[0], signatures[1:])[0])
    similarity = shared / (shared + 2 * own)
    collision_prob = 0.5**bits
    match_prob = collision_prob + (1 - collision_prob) * similarity
    expected_std = np.sqrt(match_prob * (1 - match_prob) / 256) / (1 - collision_prob)
    assert np.mean(estimates) == pytest.approx(similarity, abs=0.4 * expected_std)
    assert np.std(estimates) < 1.25 * expected_std
