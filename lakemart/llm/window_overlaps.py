"""Sliding-window overlaps between two token sequences."""

from collections import Counter, defaultdict
from functools import lru_cache

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Compare windows in batches to bound memory usage on very long texts.
WINDOW_BATCH_SIZE = 8192


def compute_thresholded_overlaps(
    query: np.ndarray, reference: np.ndarray, width: int, min_overlap: int
) -> np.ndarray:
    """Return :func:`compute_max_overlaps` with values below ``min_overlap`` set to 0.

    If each token in a window has a unique position in ``reference``, the overlap is the largest
    number of those positions that fit in one window. Only windows with repeated tokens need the
    incremental comparison.
    """
    vocab, first_positions, freqs = np.unique(
        reference, return_index=True, return_counts=True
    )
    vocab_ids = np.searchsorted(vocab, query).clip(max=len(vocab) - 1)
    is_match = vocab[vocab_ids] == query
    positions = np.where(
        is_match, first_positions[vocab_ids], -width * np.arange(1, len(query) + 1)
    )
    prefix_sums = np.zeros((2, len(query) + 1), np.int64)
    np.cumsum(
        (is_match, is_match & (freqs[vocab_ids] > 1)), axis=1, out=prefix_sums[:, 1:]
    )
    match_counts, repeat_counts = prefix_sums[:, width:] - prefix_sums[:, :-width]

    overlaps = np.zeros(len(match_counts), np.int64)
    candidates = np.flatnonzero(match_counts >= min_overlap)
    for start in range(0, len(candidates), WINDOW_BATCH_SIZE):
        windows = candidates[start : start + WINDOW_BATCH_SIZE]
        sorted_positions = np.sort(
            sliding_window_view(positions, width)[windows]
        ).T.copy()
        for count in range(min_overlap, width + 1):
            in_window = (
                sorted_positions[count - 1 :] - sorted_positions[: width - count + 1]
                < width
            )
            overlaps[windows[in_window.any(axis=0)]] = count
        may_increase = (repeat_counts[windows] > 0) & (
            overlaps[windows] < match_counts[windows]
        )
        if len(
            ambiguous := windows[
                may_increase
                | (sorted_positions[1:] == sorted_positions[:-1]).any(axis=0)
            ]
        ):
            segment = query[ambiguous[0] : ambiguous[-1] + width].tolist()
            overlaps[ambiguous[0] : ambiguous[-1] + 1] = compute_max_overlaps(
                segment, reference.tolist(), width
            )
    return np.where(overlaps >= min_overlap, overlaps, 0)


def compute_max_overlaps(
    query: list[int], reference: list[int], width: int
) -> np.ndarray:
    """Return each ``query`` window's maximum token overlap with any ``reference`` window.

    Windows are compared as multisets. Sliding by one token only updates the overlaps with
    reference windows that contain the incoming or outgoing token.
    """
    positions = defaultdict(list)
    for i, token in enumerate(reference):
        positions[token].append(i)
    overlaps = np.zeros(len(reference), np.int32)

    @lru_cache(maxsize=4 * width)
    def find_window_ranges(token: int, min_count: int) -> list[list[int]]:
        """Return disjoint ranges of windows that contain ``token`` at least ``min_count`` times."""
        ranges = []
        for first, last in zip(positions[token], positions[token][min_count - 1 :]):
            start = max(last - width + 1, 0)
            if start > first:
                continue
            if ranges and start <= ranges[-1][1]:
                ranges[-1][1] = first + 1
            else:
                ranges.append([start, first + 1])
        return ranges

    counts = Counter()
    max_overlaps = np.zeros(len(query), np.int64)
    for i, token in enumerate(query):
        if i >= width:
            outgoing = query[i - width]
            if outgoing == token:
                max_overlaps[i] = max_overlaps[i - 1]
                continue
            for start, stop in find_window_ranges(outgoing, counts[outgoing]):
                overlaps[start:stop] -= 1
            counts[outgoing] -= 1
        counts[token] += 1
        for start, stop in find_window_ranges(token, counts[token]):
            overlaps[start:stop] += 1
        if i >= width - 1:
            max_overlaps[i] = overlaps.max()
    return max_overlaps[width - 1 :]
