"""Block-max WAND search over one shard of an inverted index.

Based on Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011). The
original algorithm advances cursors one document at a time, which is slow in Python, so each step
is vectorized over all documents in the shard:

- The *pivot* splits the query's posting lists. Lists before it cannot reach the threshold even
  when combined, so they produce no candidates and are never traversed.
- A *shallow* check adds the block maxima of the skipped lists to each candidate's partial score
  and prunes the candidate if this upper bound is below the threshold.
- A *deep* evaluation looks up the remaining candidates in the skipped lists, highest bound first.
  Each batch raises the threshold, which prunes more of the pending candidates.

Each term's contribution is quantized to an integer, so scores are independent of summation order
and duplicate documents tie exactly across shards.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakemart.llm.words import counts_to_offsets

SHARD_FIELDS = {
    "doc_ids": np.int64,
    "lengths": np.int64,
    "holders": np.uint16,
    "repeats": np.uint32,
}
MAX_SHARD_DOCUMENTS = 2**16

BLOCK_DOCUMENTS = 16
# Posting lists covering at least 1 in N documents are long: they get block maxima and are skippable.
LONG_LIST_DENSITY = 8
SCORE_SCALE = 2.0**30

# Fraction of the threshold that the skipped lists may contribute. Any value up to 1 is safe, but
# traversing a list is cheaper than looking up most documents in it.
SKIPPED_SHARE = 0.7


@dataclass(frozen=True)
class Postings:
    """The posting lists of one shard, concatenated in term order.

    Term ``i`` has ``spread[i]`` consecutive entries in ``holders`` (document indices) and
    ``repeats`` (term frequencies).
    """

    terms: np.ndarray
    spread: np.ndarray
    doc_ids: np.ndarray
    lengths: np.ndarray
    holders: np.ndarray
    repeats: np.ndarray

    @classmethod
    def invert(
        cls,
        doc_ids: np.ndarray,
        terms_per_doc: np.ndarray,
        terms: np.ndarray,
        freqs: np.ndarray,
    ) -> Self:
        """Build posting lists from documents with ``terms_per_doc[i]`` distinct terms each.

        Documents are ordered by length so that scores within a block are similar, which keeps the
        upper bounds tight.
        """
        lengths = np.diff(counts_to_offsets(freqs)[counts_to_offsets(terms_per_doc)])
        by_length = np.lexsort((doc_ids, lengths))
        doc_indices = np.repeat(np.argsort(by_length).astype(np.uint16), terms_per_doc)
        encoded = pa.array(terms).dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy()
        by_term = np.argsort(vocabulary)
        term_ids = np.argsort(by_term)[encoded.indices.to_numpy()]
        doc_freqs = np.bincount(term_ids)
        order = np.argsort(term_ids * MAX_SHARD_DOCUMENTS + doc_indices)
        documents = doc_ids[by_length], lengths[by_length]
        return cls(
            vocabulary[by_term], doc_freqs, *documents, doc_indices[order], freqs[order]
        )


class BM25Searcher:
    """BM25 search over one shard, with document lengths normalized by the corpus-wide mean."""

    def __init__(
        self, postings: Postings, mean_length: float, k1: float, b: float
    ) -> None:
        self._terms = postings.terms
        self._spread = postings.spread
        self._ids = postings.doc_ids
        self._starts = counts_to_offsets(postings.spread)
        self._holders = postings.holders
        norms = k1 * (1 - b + b * postings.lengths / mean_length)
        self._impacts = (
            postings.repeats * (k1 + 1) / (postings.repeats + norms[self._holders])
        )
        self._maxima = np.maximum.reduceat(self._impacts, self._starts[:-1])

        is_long = postings.spread * LONG_LIST_DENSITY >= len(self._ids)
        self._rows = np.where(is_long, np.cumsum(is_long) - 1, -1)
        num_blocks = -(-len(self._ids) // BLOCK_DOCUMENTS)
        self._long_lists = np.zeros((is_long.sum(), num_blocks * BLOCK_DOCUMENTS))
        for row, span in enumerate(self._spans(np.flatnonzero(is_long))):
            self._long_lists[row, self._holders[span]] = self._impacts[span]
        self._block_maxima = self._long_lists.reshape(
            -1, num_blocks, BLOCK_DOCUMENTS
        ).max(axis=2)
        self.postings_read = 0

    def lists_of(self, terms: np.ndarray) -> np.ndarray:
        """Return each term's posting list index, or -1 if the term is not in the shard."""
        return pc.index_in(terms, pa.array(self._terms)).fill_null(-1).to_numpy()

    def top(
        self, lists: np.ndarray, weights: np.ndarray, k: int, min_score: float = 0.0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and scores of the top ``k`` matches that score at least ``min_score``."""
        lists, weights = (
            lists[lists >= 0].astype(np.intp),
            weights[lists >= 0] * SCORE_SCALE,
        )
        bounds = np.ceil(weights * self._maxima[lists])
        bounds[self._rows[lists] < 0] = np.inf
        order = np.argsort(bounds / self._spread[lists])
        lists = lists[order]
        weights = weights[order]
        cumulative_bounds = np.cumsum(bounds[order])

        partial_scores = np.zeros(self._long_lists.shape[1])
        num_unread = len(lists)
        threshold = min_score * SCORE_SCALE
        if not threshold:
            num_unread = np.searchsorted(cumulative_bounds, np.inf)
            self._traverse(lists[num_unread:], weights[num_unread:], partial_scores)
            threshold = max(_kth_largest(partial_scores, k), 1.0)
        pivot = np.searchsorted(cumulative_bounds, threshold * SKIPPED_SHARE)
        self._traverse(
            lists[pivot:num_unread], weights[pivot:num_unread], partial_scores
        )

        rows = self._rows[lists[:pivot]]
        weights = weights[:pivot, None]
        block_bounds = np.ceil(weights * self._block_maxima[rows]).sum(axis=0)
        upper_bounds = (
            partial_scores.reshape(-1, BLOCK_DOCUMENTS) + block_bounds[:, None]
        ).ravel()
        candidates = np.flatnonzero(upper_bounds >= threshold)
        candidates = candidates[np.argsort(-upper_bounds[candidates])]

        top_docs = candidates[:0]
        scores = partial_scores[:0]
        batch_size = 2 * k
        while len(candidates):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            impacts = self._long_lists[rows[:, None], batch]
            self.postings_read += impacts.size
            exact = partial_scores[batch] + np.ceil(weights * impacts).sum(axis=0)
            top_docs = np.concatenate((top_docs, batch))
            scores = np.concatenate((scores, exact))
            top_k = np.lexsort((self._ids[top_docs], -scores))[:k]
            top_docs = top_docs[top_k]
            scores = scores[top_k]
            batch_size = 8 * batch_size
            threshold = max(threshold, _kth_largest(scores, k))
            candidates = candidates[upper_bounds[candidates] >= threshold]
        meets_threshold = scores >= threshold
        return (
            self._ids[top_docs[meets_threshold]],
            scores[meets_threshold] / SCORE_SCALE,
        )

    def _spans(self, lists: np.ndarray) -> list[slice]:
        return list(
            map(slice, self._starts[lists].tolist(), self._starts[lists + 1].tolist())
        )

    def _traverse(
        self, lists: np.ndarray, weights: np.ndarray, scores: np.ndarray
    ) -> None:
        """Add the weighted impacts of the given posting lists to ``scores`` in place."""
        if spans := self._spans(lists):
            doc_indices = np.concatenate(
                [self._holders[span] for span in spans]
            ).astype(np.intp)
            impacts = np.concatenate([self._impacts[span] for span in spans])
            impacts *= np.repeat(weights, self._spread[lists])
            np.add.at(scores, doc_indices, np.ceil(impacts, out=impacts))
            self.postings_read += len(doc_indices)


def _kth_largest(values: np.ndarray, k: int) -> float:
    return np.partition(values, -k)[-k] if len(values) >= k else 0.0
