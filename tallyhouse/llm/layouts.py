"""Detect boilerplate specific to a section, language or layout of a host.

A layout is the set of pages that share a trait. A trait is the host, a URL directory, the tags,
classes and language around a block, or a shared passage before or after the article. A passage is
boilerplate if it occurs on most pages of any layout the page belongs to. Each (trait, passage)
pair is hashed to a key so that its page count can be aggregated across the whole host.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tallyhouse.llm.article_blocks import ArticleExtractor
from tallyhouse.llm.hashing import mix64
from tallyhouse.llm.html_pages import Page
from tallyhouse.llm.page_shards import KeyIndices
from tallyhouse.llm.suffix_array import max_covering_counts

# A block is covered if this fraction of its words is in shared passages. The rest may be a date.
_MIN_COVERAGE_RATIO = 0.8

# Minimum number of a host's pages that must contain a passage for it to count as shared.
_MIN_SHARED_PAGES = 2

# Minimum number and fraction of a layout's pages that must contain a passage for it to count as
# boilerplate. If the host has fewer pages than this, the passage must occur on all of them.
_MIN_TEMPLATE_PAGES = 4
_MIN_TEMPLATE_RATIO = 2 / 3

# A host has many layouts, and ratios over a few pages are noisy. In a layout smaller than the host,
# a passage must exceed the threshold by this many standard deviations or occur on every page.
_MARGIN = 2

# With many small layouts, some contain a frequent passage by chance. A layout must therefore hold
# this fraction of the pages with the passage, or have a count with a p-value below the given level.
_MIN_CONCENTRATION_RATIO = 0.9
_SIGNIFICANCE_LEVEL = 1e-9


class ProvisionalExtraction(NamedTuple):
    """A page's host-level block classification, pending refinement with layout-level counts.

    Refinement determines which of the ``passages`` at ``spans`` co-occur with which ``traits``.
    Both are arrays of hash keys, stored with the number of the host's pages containing each key.
    """

    is_shared: np.ndarray
    is_template: np.ndarray
    is_kept: np.ndarray
    host_pages: int
    traits: np.ndarray
    trait_pages: np.ndarray
    spans: np.ndarray
    passages: np.ndarray
    passage_pages: np.ndarray

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the keys, trait indices and passage indices of the candidate boilerplate pairs."""
        trait_idx, passage_idx = _can_be_boilerplate(
            self.trait_pages, self.passage_pages, self.host_pages
        ).nonzero()
        return (
            mix64(mix64(self.traits)[trait_idx] + self.passages[passage_idx]),
            trait_idx,
            passage_idx,
        )

    def settle(self, page: Page, pair_pages: np.ndarray) -> np.ndarray:
        """Return the final mask of article blocks, given the page count of each of `pairs`."""
        _, trait_idx, passage_idx = self.pairs()
        page_counts = (
            self.trait_pages[trait_idx],
            self.passage_pages[passage_idx],
            self.host_pages,
        )
        is_boilerplate_pair = _is_boilerplate(pair_pages, *page_counts)
        if not is_boilerplate_pair.any():
            return self.is_kept
        extractor = ArticleExtractor(page, self.is_shared, self.is_template)
        is_boilerplate_block = self.is_template.copy()
        for trait in np.unique(trait_idx[is_boilerplate_pair]):
            is_covered = _covered_block_mask(
                page,
                *self.spans[passage_idx[is_boilerplate_pair & (trait_idx == trait)]].T,
            )
            is_small_layout = self.trait_pages[trait] < _MIN_TEMPLATE_PAGES
            if not extractor.is_copied(self.is_kept, is_covered, is_small_layout):
                is_boilerplate_block |= is_covered
        return ArticleExtractor(
            page, self.is_shared, is_boilerplate_block
        ).kept_blocks()


def classify_blocks_by_host(
    page: Page,
    key_indices: KeyIndices,
    keys: np.ndarray,
    totals: np.ndarray,
    passage_tokens: int,
) -> tuple[np.ndarray, ProvisionalExtraction | None]:
    """Classify a page's blocks using the host-level page counts in ``totals``.

    Return the mask of kept blocks, and a `ProvisionalExtraction` if layout-level counts could
    still change that mask (otherwise None).
    """
    starts, ends = _get_block_bounds(page)
    counts = totals[key_indices.passages]
    host_pages = int(totals[key_indices.folders[0]])
    token_page_counts = max_covering_counts(counts, passage_tokens)
    template_threshold = max(_MIN_TEMPLATE_PAGES, _MIN_TEMPLATE_RATIO * host_pages)
    is_shared, is_template = (
        _is_mostly_marked(token_page_counts >= min_pages, starts, ends)
        for min_pages in (_MIN_SHARED_PAGES, template_threshold)
    )
    extractor = ArticleExtractor(page, is_shared, is_template)
    is_kept = extractor.kept_blocks()
    is_undecided = extractor.is_content & is_shared & ~is_template
    if not is_undecided.any():
        return is_kept, None

    def get_overlap_mask(span_starts: np.ndarray, span_ends: np.ndarray) -> np.ndarray:
        return _within(
            np.maximum(span_starts - passage_tokens + 1, 0), span_ends, len(counts)
        )

    # Collapse each run of consecutive passages with the same page count into a single trait.
    context_counts = np.where(
        get_overlap_mask(starts[is_kept][:1], ends[is_kept][-1:]), 0, counts
    )
    run_starts = np.flatnonzero(np.diff(context_counts, prepend=-1))
    context_traits = np.minimum.reduceat(key_indices.passages, run_starts)[
        context_counts[run_starts] > 0
    ]
    traits = np.concatenate(
        [context_traits, key_indices.folders, key_indices.paths[~(is_kept & is_shared)]]
    )
    traits = np.union1d(
        traits[totals[traits] >= _MIN_TEMPLATE_PAGES], key_indices.folders[:1]
    )

    candidates = np.flatnonzero(
        get_overlap_mask(starts[is_undecided], ends[is_undecided])
        & (counts >= _MIN_SHARED_PAGES)
    )
    unique_counts, inverse = np.unique(counts[candidates], return_inverse=True)
    is_eligible = _can_be_boilerplate(totals[traits], unique_counts, host_pages)
    if not is_eligible[:, unique_counts < template_threshold].any():
        return is_kept, None
    traits = traits[is_eligible.any(axis=1)]
    candidates = candidates[is_eligible.any(axis=0)[inverse]]
    passage_fields = (
        candidates[:, None] + [0, passage_tokens],
        keys[key_indices.passages[candidates]],
        counts[candidates],
    )
    block_masks = is_shared, is_template, is_kept
    return is_kept, ProvisionalExtraction(
        *block_masks, host_pages, keys[traits], totals[traits], *passage_fields
    )


def _can_be_boilerplate(
    layout_pages: np.ndarray, passage_pages: np.ndarray, host_pages: int
) -> np.ndarray:
    """Evaluate `_is_boilerplate` for every layout and passage, assuming maximum co-occurrence."""
    return _is_boilerplate(
        np.minimum.outer(layout_pages, passage_pages),
        layout_pages[:, None],
        passage_pages,
        host_pages,
    )


def _is_boilerplate(
    pair_pages: np.ndarray,
    layout_pages: np.ndarray,
    passage_pages: np.ndarray,
    host_pages: int,
) -> np.ndarray:
    """Return whether a passage is boilerplate in a layout. All arguments are page counts."""
    margin = (
        _MARGIN
        * np.sqrt(_MIN_TEMPLATE_RATIO * (1 - _MIN_TEMPLATE_RATIO) * layout_pages)
        * (layout_pages < host_pages)
    )
    min_pages = np.maximum(
        _MIN_TEMPLATE_PAGES, _MIN_TEMPLATE_RATIO * layout_pages + margin
    )
    min_pages = np.maximum(np.minimum(min_pages, layout_pages), _MIN_SHARED_PAGES)
    # Chernoff bound under the null hypothesis that pages are sampled at random from the host.
    expected = layout_pages * (passage_pages / host_pages)
    pages_without = layout_pages - pair_pages
    neg_log_bound = pair_pages * np.log(pair_pages / expected)
    neg_log_bound += pages_without * np.log(
        np.maximum(pages_without, 1)
        / np.maximum(layout_pages - expected, _SIGNIFICANCE_LEVEL)
    )
    is_significant = (pair_pages > expected) & (
        neg_log_bound >= -np.log(_SIGNIFICANCE_LEVEL)
    )
    return (pair_pages >= min_pages) & (
        (pair_pages >= _MIN_CONCENTRATION_RATIO * passage_pages) | is_significant
    )


def _get_block_bounds(page: Page) -> np.ndarray:
    return np.array([block[:2] for block in page.blocks]).T


def _within(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions inside at least one span."""
    start_counts, end_counts = (
        np.bincount(bounds, minlength=size)[:size] for bounds in (starts, ends)
    )
    return np.cumsum(start_counts - end_counts) > 0


def _covered_block_mask(page: Page, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return _is_mostly_marked(
        _within(starts, ends, page.blocks[-1].end), *_get_block_bounds(page)
    )


def _is_mostly_marked(
    is_marked: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    prefix_sums = np.concatenate([[0], np.cumsum(is_marked)])
    return prefix_sums[ends] - prefix_sums[starts] >= _MIN_COVERAGE_RATIO * (
        ends - starts
    )
