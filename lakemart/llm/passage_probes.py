"""Probe selection: shingles to look up to find every document that could match more of a text.

Highly repetitive text has no rare shingles. In that case the lookup key pairs a shingle with a
nearby repeated shingle, which a matching source document must also contain.
"""

from collections.abc import Iterator

import numpy as np

from lakemart.llm.words import splitmix64, counts_to_offsets, offsets_to_range_ids

# Rank spans in batches to bound memory usage on very long texts.
SPAN_BATCH_SIZE = 8192

# Minimum number of occurrences within one window for a shingle to count as repeated.
REPEATED_SHINGLE_THRESHOLD = 4


def probes(
    shingles: np.ndarray,
    doc_freqs: np.ndarray,
    unmatched_mask: np.ndarray,
    offsets: np.ndarray,
    width: int,
    min_matches: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and lookup keys of the probe shingles.

    A source must contain at least one key to match any shingle flagged in ``unmatched_mask``.
    ``doc_freqs`` gives each shingle's frequency, or 0 if no earlier document contains it.
    ``offsets`` gives the start of each text.

    A match starts and ends with a shingle from its source, with gaps of at most
    ``2 * (width - min_matches)`` shingles. Each matched word therefore lies in a span at most that
    much longer than ``width``, where the source matches both endpoints, an inner window, and a
    window covering each shingle. To match a window, it must contain at least one of any
    ``width - min_matches + 1`` shingles in it. Each span is probed by the most selective of these
    conditions, so a frequent shingle is selected only where equally frequent ones suffice for a
    match, not where near duplicates merely share some edits.
    """
    size = len(doc_freqs)
    text_ids = offsets_to_range_ids(offsets)
    cum_seen = counts_to_offsets(doc_freqs > 0)
    windows = np.flatnonzero(cum_seen[width:] - cum_seen[:-width] >= min_matches)
    windows = windows[text_ids[windows] == text_ids[windows + width - 1]]
    cum_unmatched = counts_to_offsets(
        unmatched_mask & _bridge_shingle_gaps(doc_freqs, windows, width, min_matches)
    )
    max_span = 3 * width - 2 * min_matches
    lookahead = max_span + width
    windows = windows[
        cum_unmatched[(windows + lookahead).clip(0, size)]
        > cum_unmatched[(windows - max_span).clip(0)]
    ]
    # Break frequency ties by power-of-two alignment so neighbouring spans select the same shingles.
    ordinals = np.arange(1, size + 1) - offsets[text_ids]
    scores = doc_freqs + 0.5 / (ordinals & -ordinals)
    rarest = _find_rarest_shingles(scores, windows, width, width - min_matches + 1)
    window_cost, cover_cost = np.zeros((2, size), np.int64)
    window_cost[windows] = costs = doc_freqs[rarest].max(axis=1)
    for step in range(width):
        cover_cost[windows + step] = np.maximum(cover_cost[windows + step], costs)

    starts = np.flatnonzero((doc_freqs > 0) & (cover_cost > 0))
    starts = starts[
        cum_unmatched[np.minimum(starts + max_span, size)] > cum_unmatched[starts]
    ]
    inner_cost = window_cost[starts]
    min_cover_pos = starts
    window_ranges, packed_probes = [], []
    for length in range(1, max_span + 1):
        last = np.minimum(starts + length, size) - 1
        min_cover_pos = np.where(
            cover_cost[last] < cover_cost[min_cover_pos], last, min_cover_pos
        )
        if length < width:
            continue
        inner_cost = np.maximum(inner_cost, window_cost[last - width + 1])
        endpoints = np.where(scores[starts] <= scores[last], starts, last)
        strategy_costs = np.stack(
            (inner_cost, doc_freqs[endpoints], cover_cost[min_cover_pos])
        )
        is_candidate = (starts + length <= offsets[text_ids[starts] + 1]) & (
            cum_unmatched[last + 1] > cum_unmatched[starts]
        )
        strategy = np.where(
            is_candidate & strategy_costs.all(axis=0), strategy_costs.argmin(axis=0), -1
        )
        by_inner, by_end, by_cover = (strategy == i for i in range(len(strategy_costs)))
        window_ranges.append((starts[by_inner], last[by_inner] - width + 2))
        window_ranges.append(
            (
                np.maximum(min_cover_pos[by_cover] - width + 1, 0),
                min_cover_pos[by_cover] + 1,
            )
        )
        packed_probes += _add_repeated_shingle_positions(
            shingles,
            doc_freqs,
            starts[by_end],
            endpoints[by_end, None],
            length,
            min_matches,
        )
    selected = (
        count_range_coverage(*map(np.concatenate, zip(*window_ranges)), size)[windows]
        > 0
    )
    packed_probes += _add_repeated_shingle_positions(
        shingles, doc_freqs, windows[selected], rarest[selected], width, min_matches
    )
    repeat_positions, positions = np.divmod(np.concatenate(packed_probes), 2**32)
    keys = np.where(
        repeat_positions < 0,
        shingles[positions],
        make_shingle_pair_keys(shingles[positions], shingles[repeat_positions]),
    )
    order = np.lexsort((positions, keys))
    positions = positions[order]
    keys = keys[order]
    is_first = np.ones(len(order), np.bool_)
    is_first[1:] = (np.diff(positions) != 0) | (np.diff(keys) != 0)
    return positions[is_first], keys[is_first]


def count_range_coverage(
    starts: np.ndarray, stops: np.ndarray, size: int
) -> np.ndarray:
    """Count the half-open ranges that cover each position."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:-1])


def make_shingle_pair_keys(
    shingles: np.ndarray, repeated_shingles: np.ndarray
) -> np.ndarray:
    """Combine each shingle and its paired repeated shingle into a lookup key."""
    return shingles ^ splitmix64(repeated_shingles)


def find_repeated_shingle_runs(
    shingles: np.ndarray, text_ids: np.ndarray, positions: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text id, first and last position of each repeated-shingle run in ascending ``positions``."""
    # Prefilter by sorting 32-bit hashes packed with their indices, so few positions reach the stable sort.
    packed = np.sort(
        shingles[positions].view(np.int64) << 32 | np.arange(len(positions))
    )
    lag = REPEATED_SHINGLE_THRESHOLD - 1
    run_starts = np.flatnonzero(packed[lag:] - packed[:-lag] < width)
    candidates = (
        packed[
            count_range_coverage(
                run_starts, run_starts + REPEATED_SHINGLE_THRESHOLD, len(packed)
            )
            > 0
        ]
        & 2**32 - 1
    )
    order = candidates[np.argsort(shingles[positions[candidates]], stable=True)]
    text_ids = text_ids[order]
    positions = positions[order]
    group_keys = shingles[positions].view(np.int64) + text_ids
    is_repeated = (group_keys[lag:] == group_keys[:-lag]) & (
        positions[lag:] - positions[:-lag] < width
    )
    edges = np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
    return text_ids[edges[::2]], positions[edges[::2]], positions[edges[1::2] + lag - 1]


def _bridge_shingle_gaps(
    doc_freqs: np.ndarray, windows: np.ndarray, width: int, min_matches: int
) -> np.ndarray:
    """Return a mask of previously seen shingles in ``windows`` and the gaps a match could bridge."""
    seen_positions = np.flatnonzero(
        (doc_freqs > 0)
        & (count_range_coverage(windows, windows + width, len(doc_freqs)) > 0)
    )
    distances = np.diff(seen_positions, append=seen_positions[-1:] + 1)
    distances[distances > 2 * (width - min_matches) + 1] = 1
    return (
        count_range_coverage(seen_positions, seen_positions + distances, len(doc_freqs))
        > 0
    )


def _batch_slices(count: int) -> Iterator[slice]:
    return (
        slice(start, start + SPAN_BATCH_SIZE)
        for start in range(0, count + 1, SPAN_BATCH_SIZE)
    )


def _find_rarest_shingles(
    scores: np.ndarray, windows: np.ndarray, width: int, count: int
) -> np.ndarray:
    """Return the positions of the ``count`` rarest (lowest-scoring) shingles in each window."""
    positions = np.empty((len(windows), count), np.int64)
    for batch in _batch_slices(len(windows)):
        spans = windows[batch, None] + np.arange(width)
        positions[batch] = (
            np.argpartition(scores[spans], count - 1)[:, :count] + spans[:, :1]
        )
    return positions


def _add_repeated_shingle_positions(
    shingles: np.ndarray,
    doc_freqs: np.ndarray,
    starts: np.ndarray,
    positions: np.ndarray,
    length: int,
    min_matches: int,
) -> Iterator[np.ndarray]:
    """Yield each span's ``positions`` with a required repeated shingle's position (or -1) in the high 32 bits.

    Uses the rarest repeated shingle, pairing a shingle with itself only if the span has no alternative.
    """
    lag = length - min_matches + REPEATED_SHINGLE_THRESHOLD - 1
    for batch in _batch_slices(len(starts)):
        spans = starts[batch, None] + np.arange(length)
        probe_positions = positions[batch]
        sorted_shingles = np.sort(shingles[spans])
        repeat_positions = np.full(probe_positions.shape, -1)
        is_repeated = sorted_shingles[:, lag:] == sorted_shingles[:, :-lag]
        if len(rows := np.flatnonzero(is_repeated.any(axis=1))):
            candidates = (
                np.argsort(shingles[spans[rows]], stable=True)[:, :-lag]
                + spans[rows, :1]
            )
            priorities = is_repeated[rows] * (1 + 1 / (1 + doc_freqs[candidates]))
            for column, probe_shingles in enumerate(shingles[probe_positions[rows]].T):
                best = np.where(
                    sorted_shingles[rows, lag:] == probe_shingles[:, None],
                    is_repeated[rows],
                    priorities,
                ).argmax(1)
                repeat_positions[rows, column] = candidates[np.arange(len(rows)), best]
        yield (repeat_positions << 32 | probe_positions)[doc_freqs[probe_positions] > 0]
