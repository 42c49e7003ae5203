"""Groups of similar token sets, dictionary-encoded as a token union and per-member indices."""

from dataclasses import dataclass
from fractions import Fraction
from typing import Self

import numpy as np
import pyarrow as pa

from lakemart.llm.words import counts_to_offsets, offsets_to_range_ids, concat_ranges
from lakemart.llm.workers import unpack

GROUP_FIELDS = {
    "set_ids": np.int64,
    "copies": np.int64,
    "sizes": np.int32,
    "tokens": np.int64,
    "places": np.int32,
}
GROUP_TYPE = f"struct<{', '.join(f'{name}: binary' for name in GROUP_FIELDS)}>"

# Overlaps are accumulated in blocks of this many tokens to limit the size of the dense matrices.
MATMUL_BLOCK_TOKENS = 4096


@dataclass(frozen=True)
class GroupMatches:
    """Pairwise comparison results for two groups, with members identified by index in their group."""

    queries: np.ndarray
    targets: np.ndarray
    linked: np.ndarray
    similarity: np.ndarray


@dataclass(frozen=True)
class TokenGroup:
    """A group of sets. Member ``i`` has ``sizes[i]`` tokens and represents ``copies[i]`` documents."""

    set_ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, members: pa.StructArray) -> Self:
        """Build a group from each member's ``set_id``, ``copies`` and packed ``shingles``."""
        shingles, offsets = unpack(members.field("shingles"), np.int64)
        set_ids, copies = (
            members.field(name).to_numpy() for name in ("set_id", "copies")
        )
        return cls(
            set_ids, copies, np.diff(offsets), *np.unique(shingles, return_inverse=True)
        )

    @classmethod
    def unpacked(cls, serialized: pa.StructScalar) -> Self:
        fields = GROUP_FIELDS.items()
        return cls(
            *(np.frombuffer(serialized[name].as_py(), dtype) for name, dtype in fields)
        )

    def packed(self) -> dict[str, bytes]:
        fields = GROUP_FIELDS.items()
        return {
            name: getattr(self, name).astype(dtype).tobytes() for name, dtype in fields
        }

    def links_to(self, other: Self, threshold: Fraction) -> GroupMatches | None:
        """Find Jaccard matches with another group or within this one. Return None if there are none.

        A set's overlap with any member of a group cannot exceed its overlap with the group's token
        union, so that overlap divided by the set's size is an upper bound on similarity. Exact
        similarity is computed only for sets whose upper bound reaches the threshold.
        """
        if other is self:
            self_indices = other_indices = np.flatnonzero(np.bincount(self.places) > 1)
        else:
            _, self_indices, other_indices = np.intersect1d(
                self.tokens, other.tokens, True, return_indices=True
            )
        queries, query_coords = self._qualifying(self_indices, threshold)
        if not len(queries):
            return None
        targets, target_coords = other._qualifying(other_indices, threshold)

        overlap = np.zeros((len(queries), len(targets)), np.int64)
        for start in range(0, len(self_indices), MATMUL_BLOCK_TOKENS):
            column_range = range(
                start, min(start + MATMUL_BLOCK_TOKENS, len(self_indices))
            )
            left = _to_dense_matrix(query_coords, len(queries), column_range)
            right = _to_dense_matrix(target_coords, len(targets), column_range)
            overlap += (left @ right.T).astype(np.int64)
        union = self.sizes[queries, None] - overlap + other.sizes[targets]
        is_match = overlap * threshold.denominator >= union * threshold.numerator
        if other is self:
            is_match = np.triu(is_match, 1)
        return (
            GroupMatches(queries, targets, is_match, overlap / union)
            if is_match.any()
            else None
        )

    def _qualifying(
        self, shared_indices: np.ndarray, threshold: Fraction
    ) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
        """Return members with enough shared tokens and their sparse (member, token) coordinates."""
        token_to_column = np.full(len(self.tokens), -1, np.int32)
        token_to_column[shared_indices] = np.arange(len(shared_indices))
        columns = token_to_column[self.places]
        starts = counts_to_offsets(self.sizes)[:-1]
        max_overlaps = np.add.reduceat(columns >= 0, starts, dtype=np.int64)
        sizes = self.sizes.astype(np.int64)
        candidates = np.flatnonzero(
            max_overlaps * threshold.denominator >= sizes * threshold.numerator
        )
        rows = offsets_to_range_ids(counts_to_offsets(sizes[candidates]))
        return candidates, (
            rows,
            columns[concat_ranges(starts[candidates], sizes[candidates])],
        )


def find_component_min_ids(
    ids: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum id in each node's connected component.

    ``ids`` must be sorted ascending. ``src`` and ``dst`` are edge endpoints, as indices into ``ids``.
    """
    roots = np.arange(len(ids))
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
        roots_differ = src != dst
        src, dst = src[roots_differ], dst[roots_differ]
    return ids[roots]


def _to_dense_matrix(
    coords: tuple[np.ndarray, np.ndarray], n_rows: int, column_range: range
) -> np.ndarray:
    rows, columns = coords
    in_range = (columns >= column_range.start) & (columns < column_range.stop)
    matrix = np.zeros((n_rows, len(column_range)), np.float32)
    matrix[rows[in_range], columns[in_range] - column_range.start] = 1
    return matrix
