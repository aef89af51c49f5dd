"""Find passages (token n-grams) shared between token streams using a suffix array."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def sort_suffixes(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of an array of non-negative token ids by their first ``depth`` tokens.

    Uses prefix doubling (Manber and Myers, 1990), stopping at that depth. Returns the suffix start
    positions in sorted order and a group id for each, shared by suffixes with the same prefix.
    Start positions are ascending within a group.
    """
    keys, sorted_depth = tokens.astype(np.int64), 1
    while True:
        # Pack as many ranks as fit into one sort key, which eliminates most of the passes.
        ranks = keys + 1
        base = int(keys.max(initial=0)) + 2
        span = sorted_depth
        keys, key_range = ranks, base
        while sorted_depth < depth and key_range * base < 2**63:
            sorted_depth = min(sorted_depth + span, depth)
            shift = min(sorted_depth - span, len(ranks))
            keys = keys * base + np.pad(ranks[shift:], (0, shift))
            key_range = key_range * base
        order = np.argsort(keys)
        group_ids = np.cumsum(np.diff(keys[order], prepend=-1) != 0) - 1
        if sorted_depth >= depth:
            # Sorting positions within groups once at the end is much faster than a stable sort.
            offsets = group_ids * len(order)
            return np.sort(offsets + order) - offsets, group_ids
        keys = np.empty_like(group_ids)
        keys[order] = group_ids


def find_distinct_passages(
    streams: Sequence[np.ndarray], length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the distinct passages of ``length`` tokens in the concatenated streams.

    A separator follows each stream. Returns the first position of each distinct passage, the number
    of streams containing it, and the id of the passage starting at each position. Duplicates within
    a stream count once.
    """
    sizes = np.array([len(stream) + 1 for stream in streams])
    # Each stream ends with a unique separator, so no shared passage crosses a stream boundary.
    concatenated = np.concatenate(
        [
            np.append(stream + len(streams), separator)
            for separator, stream in enumerate(streams)
        ]
    )
    order, group_ids = sort_suffixes(concatenated, length)
    stream_ids = np.repeat(np.arange(len(streams)), sizes)[order]
    is_new_group = np.diff(group_ids, prepend=-1) != 0
    is_new_stream = is_new_group | (np.diff(stream_ids, prepend=-1) != 0)
    passage_ids = np.empty_like(group_ids)
    passage_ids[order] = group_ids
    return order[is_new_group], np.bincount(group_ids[is_new_stream]), passage_ids


def max_covering_counts(counts: np.ndarray, length: int) -> np.ndarray:
    """Return, for each token, the maximum count among the consecutive passages that cover it."""
    max_counts = np.zeros(len(counts) + length - 1, counts.dtype)
    for offset in range(length):
        window = max_counts[offset : offset + len(counts)]
        np.maximum(window, counts, out=window)
    return max_counts


def count_sharing_streams(
    streams: Sequence[np.ndarray], length: int
) -> list[np.ndarray]:
    """Return, for each token, the maximum number of streams sharing a passage that covers it.

    Passages have ``length`` tokens; any longer shared passage is made up of these. Duplicates
    within a stream count once, so a token in no shared passage has a count of 1.
    """
    _, counts, passage_ids = find_distinct_passages(streams, length)
    max_counts = max_covering_counts(counts[passage_ids], length)
    ends = np.cumsum([len(stream) + 1 for stream in streams]) - 1
    return [max_counts[end - len(stream) : end] for end, stream in zip(ends, streams)]
