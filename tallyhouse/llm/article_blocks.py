"""Extract a page's article from its blocks, given which blocks also appear on other pages.

Shared blocks are treated as boilerplate and runs of unique blocks as the article. The page
structure corrects two cases that repetition alone misclassifies. Reader comments and rotating ads
are unique, so unique runs are also dropped if marked as boilerplate or outside the main run.
Articles get quoted and republished, so prose in the main run is dropped only if it appears on
most pages with the same layout, such as a subscription prompt.
"""

from __future__ import annotations

import numpy as np

from tallyhouse.llm.html_pages import Element, Page

# Word weights for locating the main run: the weight of a shared word relative to a unique one, and
# the multiplier for words in the same container as the title.
_SHARED_BLOCK_WEIGHT = 0.25
_TITLE_BONUS = 4

# Template text that exceeds this word count and makes up most of an article is a republished copy.
_MAX_BOILERPLATE_LENGTH = 100

# Fewer unique words than this may be a byline or a date rather than an article.
_MIN_RUN_LENGTH = 12

# HTML tags that contain body text.
_PROSE_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)


class ArticleExtractor:
    """Select the article blocks of a non-empty page using per-block feature arrays.

    ``is_shared`` marks blocks found on several pages, and ``is_template`` marks blocks found on
    most pages with the same layout.
    """

    def __init__(
        self, page: Page, is_shared: np.ndarray, is_template: np.ndarray
    ) -> None:
        starts, ends, tags, paths, containers, link_flags = zip(*page.blocks)
        self._marked = page.marked
        self._is_template = is_template
        self._paths = np.array(paths)
        self._containers = np.array(containers)
        self._words = np.subtract(ends, starts)
        is_text = ~np.array(link_flags)
        self._is_prose = is_text & [tag in _PROSE_TAGS for tag in tags]
        is_heading = np.array([tag == "h1" for tag in tags])
        self.is_content = ~self._furniture(self._words * is_text, is_heading)
        # A heading inside a header counts as the title if it differs on the host's other pages.
        is_title_candidate = self.is_content | (~is_shared & is_template.any())
        self._is_title = is_heading & is_title_candidate & ~is_template
        self._is_unique = self.is_content & is_text & ~is_shared
        weights = self._words * np.where(is_shared, _SHARED_BLOCK_WEIGHT, 1)
        self._has_own_title = (self._is_title & ~is_shared).any()
        self._weights = weights * (self.is_content & is_text & ~is_template)

    def kept_blocks(self) -> np.ndarray:
        """Return a mask of the blocks that make up the article."""
        main_element = self._declared_element()
        in_scope = self._within(main_element.blocks if main_element else slice(None))
        if not main_element or main_element.role == "main":
            in_scope = self._main_run(in_scope)
        is_representative = (
            self._is_unique if self._is_original(in_scope) else self.is_content
        )
        has_dominant_path = _dominant_label_mask(
            self._paths, self._words * (in_scope & is_representative)
        )
        is_article = (
            in_scope
            & self.is_content
            & (self._is_unique | self._is_prose | has_dominant_path)
        )
        return (is_article & ~self._standing_text(is_article)) | self._is_title

    def is_copied(
        self, is_article: np.ndarray, is_common: np.ndarray, has_few_pages: bool
    ) -> bool:
        """Return whether pages with these common blocks are duplicates, not just the same layout."""
        common_words = self._words[is_article & is_common].sum()
        total_words = self._words[is_article].sum()
        shares_title = self._is_title.any() and is_common[self._is_title].all()
        is_mostly_common = 2 * common_words > total_words and not self._is_original(
            is_article
        )
        if has_few_pages:
            return shares_title or is_mostly_common
        is_all_common = is_common[is_article & ~self._is_title].all()
        return (
            is_all_common
            or is_mostly_common
            and (shares_title or common_words > _MAX_BOILERPLATE_LENGTH)
        )

    def _is_original(self, mask: np.ndarray) -> bool:
        """Return whether the title is unique and the masked blocks have enough unique text."""
        unique_words = self._words[mask & self._is_unique & ~self._is_title].sum()
        return self._has_own_title and unique_words >= _MIN_RUN_LENGTH

    def _furniture(self, word_counts: np.ndarray, is_heading: np.ndarray) -> np.ndarray:
        """Return a mask of the blocks marked up as boilerplate, such as menus, ads and comments.

        A marked element containing the heading and most of the words is only a wrapper, such as a
        form around the whole page, a "with-sidebar" layout or a "has-comments" article.
        """
        is_boilerplate = np.zeros(len(word_counts), bool)
        half_total = word_counts.sum() / 2
        for element in self._marked:
            span = element.blocks
            if not is_heading[span].any() or not (
                element.role or word_counts[span].sum() > half_total
            ):
                is_boilerplate[span] |= element.is_furniture
        return is_boilerplate

    def _declared_element(self) -> Element | None:
        """Return the innermost element marked as main or article, ignoring teasers."""
        best, parent_weight = None, self._weights.sum()
        for element in self._marked:
            if element.role and (not best or element.first < best.end):
                weight = self._weights[element.blocks].sum()
                if self._is_title[element.blocks].any() or 2 * weight >= parent_weight:
                    best, parent_weight = element, weight
        return best

    def _main_run(self, in_scope: np.ndarray) -> np.ndarray:
        """Return a mask of the main run of blocks.

        The run extends from the title through the container with the most unique text and any
        blocks with the same layout.
        """
        title_indices = np.flatnonzero(self._is_title & in_scope)
        in_title_container = np.isin(self._containers, self._containers[title_indices])
        weights = (
            self._weights * in_scope * np.where(in_title_container, _TITLE_BONUS, 1)
        )
        weights[title_indices] = 0
        # Ignore shared text, regardless of length, if there is a unique run next to the title.
        weights_after_title = weights * self._within(
            slice(title_indices.min(initial=len(weights)), None)
        )
        next_container = self._containers[np.flatnonzero(weights_after_title)[:1]]
        is_near_title = (weights_after_title > 0) & (
            in_title_container | np.isin(self._containers, next_container)
        )
        candidate_weights = (
            weights * self._is_unique if self._is_original(is_near_title) else weights
        )
        is_core = _dominant_label_mask(self._containers, candidate_weights)
        has_core_path = _dominant_label_mask(self._paths, candidate_weights * is_core)
        has_unique_core = (is_core & self._is_unique).any()
        is_continuation = has_core_path & (
            self._is_unique if has_unique_core else is_core
        )
        indices = np.flatnonzero(
            (is_core & (self._is_prose | has_core_path) | is_continuation)
            & (weights > 0)
        )
        if not len(indices):
            return self._within(slice(0))
        title_index = title_indices[title_indices < indices[0]].max(initial=-1)
        return self._within(
            slice(indices[0] if title_index < 0 else title_index, indices[-1] + 1)
        )

    def _standing_text(self, is_article: np.ndarray) -> np.ndarray:
        """Mask the template blocks to drop, or none if most pages of the layout copy this article."""
        template_words = self._words[is_article & self._is_template].sum()
        total_words = self._words[is_article].sum()
        is_long = template_words > max(total_words / 2, _MAX_BOILERPLATE_LENGTH)
        is_copy = (
            template_words == total_words
            or is_long
            and not self._is_original(is_article)
        )
        return self._is_template & (not is_copy)

    def _within(self, span: slice) -> np.ndarray:
        mask = np.zeros(len(self._words), bool)
        mask[span] = True
        return mask


def _dominant_label_mask(labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Mask the blocks whose label has the highest total weight, breaking ties by page order."""
    _, label_ids = np.unique(labels, return_inverse=True)
    return labels == labels[np.bincount(label_ids, weights)[label_ids].argmax()]
