"""Vectorized hashing of integers, words and word n-grams."""

from __future__ import annotations

import math
import unicodedata

import numpy as np

SPACE = ord(" ")

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

# Unicode has no letters or digits beyond its first four planes.
_CODE_POINTS = 0x40000


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 values with full avalanche."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST_MULTIPLIER
    values = (values ^ (values >> np.uint64(27))) * _SECOND_MULTIPLIER
    return values ^ (values >> np.uint64(31))


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash every window of ``n`` consecutive word hashes, in order."""
    count = max(len(word_hashes) - n + 1, 0)
    hashes = word_hashes[:count]
    for offset in range(1, n):
        hashes = hashes * _GOLDEN_RATIO + word_hashes[offset : offset + count]
    return mix64(hashes)


def binomial_lower_bound(trials: int, success_prob: float, alpha: float) -> int:
    """Return a lower bound on binomial successes that holds with confidence ``1 - alpha``."""
    if success_prob >= 1:
        return trials
    cdf = 0.0
    for successes in range(trials):
        log_comb = math.log(math.comb(trials, successes))
        log_prob = successes * math.log(success_prob) + (
            trials - successes
        ) * math.log1p(-success_prob)
        cdf += math.exp(log_comb + log_prob)
        if cdf > alpha:
            return successes
    return trials


class UnicodeCharClass:
    """A character class of major Unicode categories, such as ``"LN"`` for letters and numbers."""

    def __init__(self, categories: str) -> None:
        self._folded = np.array(
            [
                (
                    ord(char.lower()[0])
                    if unicodedata.category(char)[0] in categories
                    else SPACE
                )
                for char in map(chr, range(_CODE_POINTS))
            ],
            np.uint32,
        )

    def fold(self, text: str) -> np.ndarray:
        """Return each character's lowercase code point, or `SPACE` if it is outside the class."""
        return self._folded.take(
            np.frombuffer(text.encode("utf-32-le"), "<u4"), mode="clip"
        )

    def words(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hashes, start and end offsets of words (runs of characters in the class)."""
        folded = self.fold(text)
        in_word = folded != SPACE
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
        starts, ends = boundaries[::2], boundaries[1::2]
        lengths = ends - starts
        word_offsets = np.cumsum(lengths) - lengths
        char_positions = np.arange(lengths.sum()) - np.repeat(word_offsets, lengths)
        char_hashes = mix64((char_positions << 32 | folded[in_word]).view(np.uint64))
        return np.add.reduceat(char_hashes, word_offsets), starts, ends
