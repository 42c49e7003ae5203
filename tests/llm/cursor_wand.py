"""Cursor-based block-max WAND as published, used as a reference to test the array implementation."""

import heapq
import math
from bisect import bisect_left
from itertools import accumulate

from lakemart.llm.wand import BLOCK_DOCUMENTS


class PostingCursor:
    """A cursor over a term's posting list, which maps document numbers to quantized scores."""

    def __init__(self, scores: dict[int, float]) -> None:
        self.gains = scores
        self.maximum = max(scores.values())
        self.block_maxima: dict[int, float] = {}
        for doc_number, score in scores.items():
            block = doc_number // BLOCK_DOCUMENTS
            self.block_maxima[block] = max(score, self.block_maxima.get(block, 0))
        self._numbers = [*sorted(scores), math.inf]
        self.number = self._numbers[0]

    def seek(self, doc_number: float) -> None:
        self.number = self._numbers[bisect_left(self._numbers, doc_number)]


def wand_top_k(
    cursors: list[PostingCursor], doc_ids: list[int], k: int
) -> list[tuple[int, float]]:
    """Return the IDs and quantized scores of the top ``k`` documents, breaking ties by lowest ID."""
    heap: list[tuple[float, int]] = []
    while True:
        threshold = heap[0][0] if len(heap) == k else 1
        cursors.sort(key=lambda cursor: cursor.number)
        upper_bounds = zip(cursors, accumulate(cursor.maximum for cursor in cursors))
        pivot = next(
            (cursor.number for cursor, bound in upper_bounds if bound >= threshold),
            math.inf,
        )
        if pivot == math.inf:
            return [
                (-negated_id, score) for score, negated_id in sorted(heap, reverse=True)
            ]

        leading = [cursor for cursor in cursors if cursor.number <= pivot]
        block, target = pivot // BLOCK_DOCUMENTS, pivot
        if sum(cursor.block_maxima.get(block, 0) for cursor in leading) < threshold:
            next_doc_numbers = [
                cursor.number for cursor in cursors[len(leading) : len(leading) + 1]
            ]
            target = min([(block + 1) * BLOCK_DOCUMENTS, *next_doc_numbers])
        elif leading[0].number == pivot:
            hit = sum(cursor.gains[pivot] for cursor in leading), -doc_ids[pivot]
            (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, hit)
            target = pivot + 1
        for cursor in leading:
            cursor.seek(target)
