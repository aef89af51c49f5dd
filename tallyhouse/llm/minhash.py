"""b-bit MinHash sketches of word shingles (Li and König, 2010), and exact shingle sets."""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash

from tallyhouse.llm.hashing import binomial_lower_bound, hash_ngrams, mix64

SKETCH_TYPE = pa.struct(
    {
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "signature": pa.binary(),
        "buckets": pa.list_(pa.int64()),
    }
)

# Permutations are applied to chunks of this many shingles so the working set fits in the CPU cache.
_SHINGLES_PER_CHUNK = 512


def split_words(text: str) -> list[bytes]:
    """Encode the text as UTF-8, lowercase its ASCII letters and split on ASCII whitespace."""
    return text.encode().lower().split()


class MinHasher:
    """Compute MinHash sketches for near-duplicate detection at a given similarity threshold.

    Two texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``percent`` percent. A text with fewer words forms a single shingle.

    A signature keeps the lowest ``bits`` bits of each of ``permutations`` minimum hashes. The LSH
    bands and the cutoff on estimated similarity each have a false negative rate of at most
    ``risk`` for a pair exactly at the threshold; the rate drops steeply for more similar pairs.
    """

    def __init__(
        self,
        shingle_words: int = 5,
        percent: int = 80,
        permutations: int = 256,
        bits: int = 2,
        risk: float = 5e-6,
        seed: int = 0,
    ) -> None:
        if shingle_words < 1 or not 0 < percent <= 100:
            raise ValueError(
                "A shingle needs a word, and percent must be from 1 to 100"
            )
        if permutations < 64 or permutations % 64 or not 1 <= bits <= 8:
            raise ValueError(
                "permutations must be a multiple of 64, and bits from 1 to 8"
            )
        self.shingle_words = shingle_words
        self.percent = percent
        self._permutations = permutations
        self._bits = bits
        self.band_rows = _max_rows_per_band(percent / 100, permutations, risk)
        self._accidental = 0.5**bits
        match_probability = self._accidental + (1 - self._accidental) * percent / 100
        self.lowest_estimate = self._corrected(
            binomial_lower_bound(permutations, match_probability, risk)
        )
        permutation_seeds = np.arange(permutations, dtype=np.uint64) + np.uint64(
            seed * permutations + 1
        )
        self._multipliers = _to_odd_uint32(mix64(permutation_seeds))

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return a `SKETCH_TYPE` struct per text. Digests match only for equal shingle sets."""
        min_hashes = np.full(
            (len(texts), self._permutations), np.iinfo(np.uint32).max, np.uint32
        )
        shingle_counts, digests = [], []
        for text, row_min_hashes in zip(texts.to_pylist(), min_hashes):
            shingles = self._shingle_hashes(text)
            shingle_counts.append(len(shingles))
            digests.append(xxhash.xxh3_128_digest(shingles))
            keys = _to_odd_uint32(shingles)[:, None]
            for start in range(0, len(keys), _SHINGLES_PER_CHUNK):
                permuted = keys[start : start + _SHINGLES_PER_CHUNK] * self._multipliers
                np.minimum(row_min_hashes, permuted.min(axis=0), out=row_min_hashes)
        # Rehash each minimum with its permutation index so that low bits collide only by chance.
        min_hashes = mix64(
            min_hashes | np.arange(self._permutations, dtype=np.uint64) << np.uint64(32)
        )
        columns = (
            shingle_counts,
            digests,
            self._signatures(min_hashes),
            list(self._buckets(min_hashes)),
        )
        arrays = [
            pa.array(values, field.type) for values, field in zip(columns, SKETCH_TYPE)
        ]
        return pa.StructArray.from_arrays(arrays, fields=list(SKETCH_TYPE))

    def unpack(self, signatures: Sequence[bytes]) -> np.ndarray:
        """Unpack signatures into an array of 64-bit words, indexed by text and bit plane."""
        words = np.frombuffer(b"".join(signatures), np.uint64)
        return words.reshape(len(signatures), self._bits, -1)

    def estimate(self, query: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of ``query`` to each candidate, correcting for collisions.

        Both arguments are unpacked signatures.
        """
        mismatch_counts = np.bitwise_count(
            np.bitwise_or.reduce(candidates ^ query, axis=1)
        )
        return self._corrected(
            self._permutations - mismatch_counts.sum(axis=1, dtype=np.int64)
        )

    def _corrected(self, num_matches: np.ndarray | int) -> np.ndarray | float:
        return (num_matches / self._permutations - self._accidental) / (
            1 - self._accidental
        )

    def _shingle_hashes(self, text: str) -> np.ndarray:
        words = split_words(text)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        if not words:
            return hashes
        shingles = np.sort(hash_ngrams(hashes, min(self.shingle_words, len(words))))
        return shingles[np.append(True, shingles[1:] != shingles[:-1])]

    def _signatures(self, min_hashes: np.ndarray) -> list[bytes]:
        masks = (1 << np.arange(self._bits, dtype=np.uint8))[:, None]
        bit_planes = np.packbits(
            min_hashes.astype(np.uint8)[:, None, :] & masks, axis=2
        )
        return [signature.tobytes() for signature in bit_planes]

    def _buckets(self, min_hashes: np.ndarray) -> np.ndarray:
        num_bands = self._permutations // self.band_rows
        bands = min_hashes[:, : num_bands * self.band_rows].reshape(
            len(min_hashes), num_bands, self.band_rows
        )
        return bands.sum(axis=2).view(np.int64)


class ShingleSetCache:
    """A cache of exact shingle sets, each built lazily when its text is first compared."""

    def __init__(self, texts: pa.ChunkedArray, hasher: MinHasher) -> None:
        self._texts, self._hasher = texts, hasher
        self._numbers: dict[tuple[bytes, ...], int] = defaultdict(
            itertools.count().__next__
        )
        self._sets: dict[int, np.ndarray] = {}

    def near(self, query_row: int, candidate_rows: np.ndarray) -> np.ndarray:
        """Return the candidate rows that are near duplicates of ``query_row`` by exact Jaccard.

        All of the compared texts must be non-empty.
        """
        query_set = self._set(query_row)
        candidate_sets = [self._set(row) for row in candidate_rows.tolist()]
        sizes = np.fromiter(map(len, candidate_sets), np.int64, len(candidate_sets))
        is_shared = np.isin(np.concatenate(candidate_sets), query_set, kind="table")
        intersection_sizes = np.add.reduceat(
            is_shared, np.cumsum(sizes) - sizes, dtype=np.int64
        )
        return candidate_rows[
            100 * intersection_sizes
            >= self._hasher.percent * (len(query_set) + sizes - intersection_sizes)
        ]

    def _set(self, row: int) -> np.ndarray:
        if row not in self._sets:
            words = split_words(self._texts[row].as_py())
            shingle_size = min(self._hasher.shingle_words, len(words))
            shingles = set(zip(*(words[offset:] for offset in range(shingle_size))))
            self._sets[row] = np.fromiter(
                map(self._numbers.__getitem__, shingles), np.int32
            )
        return self._sets[row]


def _to_odd_uint32(hashes: np.ndarray) -> np.ndarray:
    """Convert hashes to odd 32-bit integers, on which multiplying by an odd value is a permutation."""
    return (hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def _max_rows_per_band(similarity: float, permutations: int, risk: float) -> int:
    for rows in range(permutations, 0, -1):
        if (1 - similarity**rows) ** (permutations // rows) <= risk:
            return rows
    raise ValueError(
        f"{permutations} permutations are too few for this threshold and risk"
    )
