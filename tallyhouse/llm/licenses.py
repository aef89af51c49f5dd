"""Detect license texts and notices in documents, including reworded, reformatted or partial ones.

The word trigrams of each template are winnowed to a few fingerprints (Schleimer, Wilkerson and
Aiken, 2003) and stored in an inverted index, in which each document's trigrams are looked up. Hits
on one template at similar offsets form a candidate, which is scored by banded local alignment.
Only the index is distributed to workers; the documents are read once and never shuffled.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tallyhouse.llm.alignment import Alignment, banded_local_align
from tallyhouse.llm.hashing import UnicodeCharClass, hash_ngrams
from tallyhouse.llm.license_templates import LicenseTemplate, load_common_templates
from tallyhouse.llm.tasks import WorkerModelCache, make_text_udf

_NGRAM_WORDS = 3

# Each window of this many trigrams yields one fingerprint. Short templates use a smaller window.
_WINNOWING_WINDOW = 4

# Alignment band padding around the hit offsets, in words. Capped at a third of the template length.
_BAND_MARGIN = 16

# Templates with more words than this are indexed only by the fingerprints that occur once in them.
_LONG_TEMPLATE_WORDS = 500

# Trigrams are prefiltered with a lookup table keyed on this many high bits of the fingerprints.
_FILTER_BITS = 20

_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "form": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


class LicenseMatch(NamedTuple):
    """A template match, with the fraction of template words matched and its code point offsets."""

    license: str
    form: str
    coverage: float
    start: int
    end: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    min_coverage: float = 0.6,
) -> DataFrame:
    """Add a ``license_matches`` column with every `LicenseMatch` in ``text``, ordered by position.

    A match must cover at least ``min_coverage`` of its template and all of its key phrases.
    Overlapping matches are resolved by highest alignment score, then highest coverage, then
    license name. ``templates`` defaults to `load_common_templates`.

    Null or empty text has no matches, and duplicate rows get identical results. All rows and other
    columns are preserved; an existing ``license_matches`` column is replaced.
    """
    index = LicenseIndex(
        load_common_templates() if templates is None else templates, min_coverage
    )
    index_cache = WorkerModelCache(docs.sparkSession, lambda: index)
    scan_udf = make_text_udf(
        lambda text: index_cache.get().scan(text), pa.list_(_MATCH_TYPE)
    )
    return docs.withColumn("license_matches", scan_udf("text"))


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the distinct positions of the rightmost minimum hash in each sliding window."""
    offsets_from_right = sliding_window_view(hashes, window)[:, ::-1].argmin(axis=1)
    return np.unique(np.arange(window - 1, len(hashes)) - offsets_from_right)


class _HashedTemplate(NamedTuple):
    """A template's word hashes, with the word positions of each bracketed key phrase."""

    template: LicenseTemplate
    words: np.ndarray
    key_phrases: list[list[int]]
    key_words: frozenset[int]
    fingerprints: int


class LicenseIndex:
    """An inverted index from fingerprints to (template, position) postings."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], min_coverage: float
    ) -> None:
        if not 0 < min_coverage <= 1:
            raise ValueError("min_coverage must be above 0 and at most 1")
        self._min_coverage = min_coverage
        self._alphabet = UnicodeCharClass("LMN")
        spellings, *_ = self._alphabet.words("licence license licenced licensed")
        self._spellings = spellings.reshape(-1, 2)
        self._entries: list[_HashedTemplate] = []
        self._postings: dict[int, list[tuple[int, int]]] = {}
        self._filter = np.zeros(1 << _FILTER_BITS, bool)
        for template in templates:
            self._add(template)

    def scan(self, text: str) -> list[LicenseMatch]:
        """Return the non-overlapping matches in ``text``, ordered by position."""
        words, starts, ends = self._words(text)
        scored_matches = []
        for entry, low, high in self._candidates(words):
            alignment = banded_local_align(entry.words, words, low, high)
            coverage = len(alignment.matched) / len(entry.words)
            if coverage >= self._min_coverage and _has_key_phrases(entry, alignment):
                positions = list(alignment.matched.values())
                scored_matches.append(
                    (
                        alignment.score,
                        coverage,
                        entry.template,
                        positions[0],
                        positions[-1],
                    )
                )

        matches = []
        is_covered = np.zeros(len(words), bool)
        scored_matches.sort(key=lambda match: (-match[0], -match[1], *match[2:]))
        for _, coverage, template, first, last in scored_matches:
            if not is_covered[first : last + 1].any():
                is_covered[first : last + 1] = True
                span = int(starts[first]), int(ends[last])
                matches.append(
                    LicenseMatch(template.license, template.form, coverage, *span)
                )
        return sorted(matches, key=lambda match: match.start)

    def _words(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words, starts, ends = self._alphabet.words(text)
        for british, american in self._spellings:
            words[words == british] = american
        return words, starts, ends

    def _add(self, template: LicenseTemplate) -> None:
        words, starts, _ = self._words(template.text)
        ngrams = hash_ngrams(words, _NGRAM_WORDS)
        if not len(ngrams):
            raise ValueError(
                f"A template of {template.license} has under {_NGRAM_WORDS} words"
            )
        positions = winnow(ngrams, int(np.clip(len(ngrams) // 8, 1, _WINNOWING_WINDOW)))
        # Repeated phrases in a long template would hit at distant offsets and only widen the band.
        _, inverse, counts = np.unique(ngrams, return_inverse=True, return_counts=True)
        is_unique = counts[inverse[positions]] == 1
        if len(words) > _LONG_TEMPLATE_WORDS and is_unique.mean() > 0.5:
            positions = positions[is_unique]
        for pos in positions.tolist():
            self._postings.setdefault(int(ngrams[pos]), []).append(
                (len(self._entries), pos)
            )
        self._filter[_get_filter_slots(ngrams[positions])] = True
        key_phrases = [
            list(range(*starts.searchsorted(bracket_match.span())))
            for bracket_match in re.finditer(r"\[[^]]*]", template.text)
        ]
        key_words = frozenset(
            int(words[pos]) for phrase in key_phrases for pos in phrase
        )
        self._entries.append(
            _HashedTemplate(template, words, key_phrases, key_words, len(positions))
        )

    def _candidates(
        self, words: np.ndarray
    ) -> Iterator[tuple[_HashedTemplate, int, int]]:
        """Yield the candidate templates for a text, each with the band of offsets to search."""
        ngrams = hash_ngrams(words, _NGRAM_WORDS)
        offsets_by_template = defaultdict(list)
        for pos in np.flatnonzero(self._filter[_get_filter_slots(ngrams)]).tolist():
            for template_idx, template_pos in self._postings.get(int(ngrams[pos]), ()):
                offsets_by_template[template_idx].append(pos - template_pos)

        # A trigram survives scattered edits only if all its words do. Require half the expected rate.
        min_hit_ratio = self._min_coverage**_NGRAM_WORDS / 2
        for template_idx, offsets in offsets_by_template.items():
            entry = self._entries[template_idx]
            margin = min(_BAND_MARGIN, len(entry.words) // 3)
            for hits in _cluster_offsets(sorted(offsets), len(entry.words) // 2):
                low, high = hits[0] - margin, hits[-1] + margin
                band_words = words[max(low, 0) : high + len(entry.words)]
                if len(
                    hits
                ) >= min_hit_ratio * entry.fingerprints and entry.key_words.issubset(
                    band_words.tolist()
                ):
                    yield entry, low, high


def _get_filter_slots(ngrams: np.ndarray) -> np.ndarray:
    return (ngrams >> np.uint64(64 - _FILTER_BITS)).view(np.int64)


def _cluster_offsets(sorted_offsets: list[int], max_width: int) -> list[list[int]]:
    """Group sorted offsets into consecutive clusters that each span at most ``max_width``."""
    clusters = []
    for offset in sorted_offsets:
        if not clusters or offset - clusters[-1][0] > max_width:
            clusters.append([])
        clusters[-1].append(offset)
    return clusters


def _has_key_phrases(entry: _HashedTemplate, alignment: Alignment) -> bool:
    """Return whether every key phrase is matched in full, with no inserted words."""
    matched = alignment.matched
    return all(
        pos in matched and matched[pos] - pos == matched[phrase[0]] - phrase[0]
        for phrase in entry.key_phrases
        for pos in phrase
    )
