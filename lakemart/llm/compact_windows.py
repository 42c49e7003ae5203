"""Compact windows: a linear-space representation of the min-hashes of all subsequences of a text.

Based on Peng, Wang and Deng, "Near-Duplicate Sequence Search at Scale for Large Language Model
Memorization Evaluation" (2023). Each node of the Cartesian tree over the token hashes spans a range
in which its pivot is the minimum, so it represents all subsequences of that range containing the
pivot. Only nodes at least as wide as a passage are needed, about 2 per passage length.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from lakemart.llm.words import GOLDEN_GAMMA, splitmix64, counts_to_offsets

LOW_32_BITS_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class CompactWindows:
    """Ranges ``[left[i], right[i])`` whose subsequences containing ``pivot[i]`` share a min-hash."""

    left: np.ndarray
    pivot: np.ndarray
    right: np.ndarray

    @classmethod
    def of(
        cls, hashes: np.ndarray, left: np.ndarray, right: np.ndarray, width: int
    ) -> Self:
        """Build one tree per range and return the nodes of at least ``width`` tokens, in text order.

        All trees are built together, level by level. Hash ties are broken pseudo-randomly so that
        repetitive text does not produce deeper trees.
        """
        tie_breakers = (
            np.arange(len(hashes), dtype=np.uint64) * np.uint64(GOLDEN_GAMMA)
            & LOW_32_BITS_MASK
        )
        keys = np.append(
            hashes & ~LOW_32_BITS_MASK | tie_breakers, LOW_32_BITS_MASK
        ).view(np.int64)
        gamma_inverse = np.uint64(pow(GOLDEN_GAMMA, -1, 2**32))
        spans = np.column_stack((left, right))
        levels = [(spans[:0], np.empty(0, np.int64))]
        while len(spans := spans.compress(spans[:, 1] - spans[:, 0] >= width, axis=0)):
            min_keys = np.minimum.reduceat(keys[: spans[-1, 1] + 1], spans.ravel())[::2]
            pivots = (min_keys.view(np.uint64) * gamma_inverse & LOW_32_BITS_MASK).view(
                np.int64
            )
            levels.append((spans, pivots))
            spans = spans.repeat(2, axis=0)
            spans[::2, 1], spans[1::2, 0] = pivots, pivots + 1
        spans, pivots = map(np.concatenate, zip(*levels))
        order = np.argsort(pivots)
        return cls(spans[order, 0], pivots[order], spans[order, 1])

    def starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last start position of each window's ``width``-token passages."""
        first_starts = np.maximum(self.left, self.pivot - width + 1)
        return first_starts, np.minimum(self.pivot, self.right - width)


def compute_signature_intervals(
    tokens: np.ndarray, left: np.ndarray, right: np.ndarray, width: int, seeds: range
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the interval join of the compact windows from several hash functions.

    Returns a signature and the first and last start position for each run of passages that agree
    on all the min-hashes. Two passages with Jaccard similarity J share a signature with
    probability approximately ``J ** len(seeds)``.
    """
    trees = [
        CompactWindows.of(splitmix64(tokens, seed), left, right, width)
        for seed in seeds
    ]
    intervals = [tree.starts(width) for tree in trees]
    sorted_bounds = (np.sort(np.concatenate(bounds)) for bounds in zip(*intervals))
    first_starts, last_starts = (
        bounds[np.diff(bounds, prepend=-1) > 0] for bounds in sorted_bounds
    )
    signatures = np.zeros(len(first_starts), np.uint64)
    for seed, tree, (_, ends) in zip(seeds, trees, intervals):
        signatures = splitmix64(
            signatures ^ tokens[tree.pivot[np.searchsorted(ends, first_starts)]], seed
        )

    # Repeated tokens produce adjacent intervals with the same signature, so merge them.
    is_run_start = np.ones(len(first_starts), np.bool_)
    is_run_start[1:] = (signatures[1:] != signatures[:-1]) | (
        first_starts[1:] != last_starts[:-1] + 1
    )
    is_run_start[np.searchsorted(first_starts, left[right - left >= width])] = True
    run_ends = (
        counts_to_offsets(
            np.diff(np.flatnonzero(is_run_start), append=len(is_run_start))
        )[1:]
        - 1
    )
    return (
        signatures[is_run_start].view(np.int64),
        first_starts[is_run_start],
        last_starts[run_ends],
    )
