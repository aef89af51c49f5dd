"""Banded local alignment of two word sequences (Smith and Waterman, 1981)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

MATCH, MISMATCH, GAP = 2, -1, -1

# Penalty for positions outside the text, large enough to outweigh any alignment score.
_OUT_OF_BAND_SCORE = -(2**40)


class Alignment(NamedTuple):
    """An alignment score and an ordered mapping of matched template positions to text positions."""

    score: int
    matched: dict[int, int]


def banded_local_align(
    template: np.ndarray, text: np.ndarray, low: int, high: int
) -> Alignment:
    """Find the best local alignment, comparing template word i to text words i + low to i + high.

    Time and memory are O(template length * band width), independent of the text length.
    """
    width = high - low + 1
    positions = sliding_window_view(np.arange(low, high + len(template)), width)
    is_match = text.take(positions, mode="clip") == template[:, None]
    match_scores = np.where(is_match, MATCH, MISMATCH)
    match_scores[(positions < 0) | (positions >= len(text))] = _OUT_OF_BAND_SCORE

    # Row i + 1 corresponds to template word i, and each column to a diagonal. The last column is 0.
    scores = np.zeros((len(template) + 1, width + 1), np.int64)
    gap_costs = -GAP * np.arange(width)
    for prev_row, row, match_row in zip(scores, scores[1:], match_scores):
        best = np.maximum(np.maximum(prev_row[:-1] + match_row, prev_row[1:] + GAP), 0)
        row[:-1] = np.maximum.accumulate(best + gap_costs) - gap_costs

    row, column = (
        int(index) for index in np.unravel_index(scores.argmax(), scores.shape)
    )
    score, matched = int(scores[row, column]), []
    while cell_score := scores[row, column]:
        if cell_score == scores[row - 1, column] + match_scores[row - 1, column]:
            row -= 1
            if is_match[row, column]:
                matched.append((row, row + low + column))
        elif cell_score == scores[row - 1, column + 1] + GAP:
            row, column = row - 1, column + 1
        else:
            column -= 1
    return Alignment(score, dict(reversed(matched)))
