"""Substring deduplication: find and remove passages that already occur in an earlier document.

Every minimum-length passage gets a few signatures, each built from the compact windows of several
hash functions. An interval of passages is verified against the first document with its signature,
so a passage in a third of all documents costs one comparison per document, not one per pair.

That first document may fall below the similarity threshold even though two later ones match.
Passages around such high-frequency signatures therefore go through an exact join on their rarest
shingles. Each round checks more of these shingles' postings, until the passage is matched or the
postings are exhausted. Partial duplicates enter that join with their full text, since a match may
extend to regions with no signature collision. Exact duplicates are always found; near duplicates
are found with the probability that at least one signature collides.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count_if, desc, expr, lit

from lakemart.llm.compact_windows import compute_signature_intervals
from lakemart.llm.corpus import join_wide_table, get_texts_by_id
from lakemart.llm.passage_probes import (
    count_range_coverage,
    make_shingle_pair_keys,
    probes,
    find_repeated_shingle_runs,
)
from lakemart.llm.window_overlaps import compute_thresholded_overlaps
from lakemart.llm.words import (
    FastHashedWords,
    HashedWords,
    counts_to_offsets,
    offsets_to_range_ids,
    concat_ranges,
)
from lakemart.llm.workers import Batches, chunk_batches, map_batches
from lakemart.operators.combine import join_dimension, prefilter_by_key, union_by_name
from lakemart.sources.scratch import ScratchTables, materialize

# Candidates that start in the same source segment of this size share one excerpt.
EXCERPT_SIZE_BYTES = 8192

# Approximate postings checked per shingle in the first round, and the growth factor per round.
FIRST_HOLDERS, HOLDER_GROWTH = 4, 12

PASSAGE_SCHEMA = "doc_id long, start int, stop int, source_id long, similarity double"
SHINGLE_SCHEMA = "doc_id long, shingle long, extent long"


@dataclass(frozen=True)
class SubstringDedup:
    """Finds passages of at least ``min_words`` words that occur in a document with a smaller id.

    Two passages match if their multisets of ``shingle_words``-word shingles have at least
    ``threshold`` Jaccard similarity, ignoring ASCII case and whitespace differences. Each
    passage has ``bands`` signatures of ``hashes_per_band`` min-hashes.

    Duplicates within one document are ignored. A null, empty or short text has no passages. Ids are
    read as in :func:`get_texts_by_id`, and all other columns are ignored.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 3
    hashes_per_band: int = 2

    def __post_init__(self) -> None:
        if not 0 < self.shingle_words <= self.min_words or not 0 < self.threshold <= 1:
            raise ValueError(
                "A passage must hold a shingle, and threshold lie above 0, up to 1"
            )
        if min(self.bands, self.hashes_per_band) < 1:
            raise ValueError("A passage needs a signature of at least one hash")

    def passages(self, docs: DataFrame) -> DataFrame:
        """Return duplicate passages: ``doc_id``, ``start``, ``stop``, ``source_id``, ``similarity``.

        Offsets are zero-based UTF-8 byte offsets, and ``stop`` is exclusive. The source is an
        earlier document containing the passage. Passages from different sources may overlap.
        If a span matches only through its minimum-length windows, it gets their lowest similarity.
        """
        return self._passages(get_texts_by_id(docs))

    def remove(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``doc_id``, deduplicated ``text`` and removal details.

        ``spans`` are the disjoint byte ranges removed, ``removed_bytes`` their total length and
        ``source_ids`` the earlier documents containing them. ``shares_passage`` flags both documents
        that had a passage removed and the source documents that retain it.
        """
        texts = get_texts_by_id(docs)
        matches = self._passages(texts)
        removals = (
            _merge_overlaps(
                matches, ["doc_id"], collect_set("source_id").alias("sources")
            )
            .groupBy("doc_id")
            .agg(
                expr("sort_array(collect_list(struct(start, stop))) AS spans"),
                expr("sum(stop - start) AS removed_bytes"),
                expr(
                    "sort_array(array_distinct(flatten(collect_list(sources)))) AS source_ids"
                ),
            )
        )
        sources = matches.selectExpr(
            "source_id AS doc_id", "true AS is_source"
        ).distinct()
        return (
            texts.join(removals, "doc_id", "left")
            .join(sources, "doc_id", "left")
            .selectExpr(
                "doc_id",
                "spans IS NOT NULL OR is_source IS NOT NULL AS shares_passage",
                "coalesce(removed_bytes, 0) AS removed_bytes",
                "coalesce(spans, array()) AS spans",
                "coalesce(source_ids, array()) AS source_ids",
                f"if(spans IS NULL, text, {_TEXT_OUTSIDE_SPANS}) AS text",
            )
        )

    @property
    def _width(self) -> int:
        """The number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1

    @property
    def _needed(self) -> int:
        """The number of shingles two minimum-length passages must share to match."""
        return ceil(2 * self.threshold / (1 + self.threshold) * self._width - 1e-9)

    @property
    def _reach(self) -> int:
        """The number of words in the longest span that :func:`probes` considers."""
        return self.min_words + 2 * (self._width - self._needed)

    def _passages(self, texts: DataFrame) -> DataFrame:
        signature_rows = map_batches(
            texts, self._sign, "doc_id long, extent long, signature long"
        )
        with ScratchTables() as scratch:
            intervals = scratch.store(signature_rows)
            signatures = scratch.store(_shared(intervals))
            prefiltered = prefilter_by_key(intervals, signatures, col("signature"))
            collisions = scratch.store(prefiltered.join(signatures, "signature"))
            scratch.release(intervals, signatures)
            candidates = scratch.store(_build_candidate_pairs(collisions))
            frequent_regions = scratch.store(
                collisions.filter("crowded").select("doc_id", "extent")
            )
            scratch.release(collisions)
            matches = scratch.store(self._verified(candidates, texts, with_alike=True))
            unresolved = scratch.store(
                _get_unresolved_regions(
                    union_by_name(
                        [frequent_regions, _find_partial_duplicates(matches)]
                    ),
                    matches,
                    texts,
                )
            )
            scratch.release(candidates, frequent_regions)
            extra_matches = self._among_all_holders(unresolved, scratch)
            return materialize(
                _drop_nested_passages(
                    union_by_name([matches, *extra_matches]).filter("start IS NOT NULL")
                )
            )

    def _verified(
        self, candidates: DataFrame, texts: DataFrame, with_alike: bool
    ) -> DataFrame:
        verify = partial(self._verify, with_alike=with_alike)
        return map_batches(_with_excerpts(candidates, texts), verify, PASSAGE_SCHEMA)

    def _among_all_holders(
        self, unresolved: DataFrame, scratch: ScratchTables
    ) -> Iterator[DataFrame]:
        """Yield additional matches among the unresolved regions, one DataFrame per round."""
        schema = "doc_id long, shingle long, at int, is_open boolean"
        shingles = map_batches(unresolved, self._shingle, schema)
        shared = scratch.store(_find_shared_shingles(shingles))
        seen = scratch.store(
            _find_previously_seen_shingles(shingles, shared, self._needed)
        )
        pending_docs = scratch.store(join_wide_table(seen, unresolved))
        scratch.release(shared, seen)
        lookups = scratch.store(self._asked(pending_docs))
        contexts = map_batches(unresolved, self._surround, SHINGLE_SCHEMA)
        postings = scratch.store(
            _build_shingle_postings(prefilter_by_key(contexts, lookups, col("shingle")))
        )
        pending_postings = scratch.store(_assign_lookup_rounds(postings))
        scratch.release(postings)
        texts = unresolved.select("doc_id", "text")
        posting_limit = FIRST_HOLDERS
        while not lookups.isEmpty():
            pairs = join_dimension(
                lookups, pending_postings.filter(f"turn < {posting_limit}"), "shingle"
            )
            candidates = scratch.store(
                _merge_extents_by_source_segment(pairs.filter("source_id < doc_id"))
            )
            matches = scratch.store(self._verified(candidates, texts, with_alike=False))
            yield matches
            stale_tables = pending_docs, lookups, candidates
            pending_postings = pending_postings.filter(f"turn >= {posting_limit}")
            posting_limit = posting_limit * HOLDER_GROWTH
            pending_docs = scratch.store(
                _update_pending_cuts(pending_docs, lookups, matches)
            )
            lookups = scratch.store(
                _filter_lookups_with_earlier_sources(
                    self._asked(pending_docs), pending_postings
                )
            )
            scratch.release(*stale_tables)

    def _asked(self, pending_docs: DataFrame) -> DataFrame:
        """Return the shingles to look up, deduplicated per document."""
        lookups = map_batches(pending_docs, self._probe, SHINGLE_SCHEMA)
        return lookups.groupBy("doc_id", "shingle").agg(expr(_MERGED_EXTENT_SQL))

    def _sign(self, batches: Batches) -> Iterator[dict]:
        """Yield each interval's signature and its passages' byte range, packed as an ``extent``."""
        for chunk in chunk_batches(batches):
            words = HashedWords.of(chunk["text"])
            ids = chunk["doc_id"].to_numpy()
            shingles = words.runs(self.shingle_words)
            left = words.offsets[:-1]
            right = words.offsets[1:] - self.shingle_words + 1
            for band in range(self.bands):
                seeds = range(
                    band * self.hashes_per_band, (band + 1) * self.hashes_per_band
                )
                signatures, first, last = compute_signature_intervals(
                    shingles, left, right, self._width, seeds
                )
                yield {
                    "doc_id": ids[np.searchsorted(words.offsets, first, "right") - 1],
                    "extent": words.starts[first] << 32
                    | words.ends[last + self.min_words - 1],
                    "signature": signatures,
                }

            # MinHash counts a repeated shingle once, even if it makes up most of the overlap.
            positions = concat_ranges(
                left, np.where(right - left >= self._width, right - left, 0)
            )
            text_indices = offsets_to_range_ids(words.offsets)[positions]
            text_indices, first, last = find_repeated_shingle_runs(
                shingles, text_indices, positions, self._width
            )
            start = _context_ranges(words, text_indices, first, self.min_words)[0]
            stop = _context_ranges(words, text_indices, last, self.min_words)[1]
            extents = words.starts[start] << 32 | words.ends[stop - 1]
            yield {
                "doc_id": ids[text_indices],
                "extent": extents,
                "signature": shingles[first].view("i8"),
            }

    def _shingle(self, batches: Batches) -> Iterator[dict]:
        """Yield the regions' shingles and word offsets; ``is_open`` means near an unmatched word."""
        for chunk in chunk_batches(batches):
            words = FastHashedWords.of(chunk["text"])
            text_indices, positions = self._in_regions(words, chunk)
            unmatched_prefix_sums = counts_to_offsets(
                ~_coverage_mask(words, chunk["cuts"])
            )
            first, stop = _context_ranges(words, text_indices, positions, self._reach)
            yield {
                "doc_id": chunk["doc_id"].to_numpy()[text_indices],
                "shingle": words.runs(self.shingle_words)[positions].view(np.int64),
                "at": positions - words.offsets[text_indices],
                "is_open": unmatched_prefix_sums[stop] > unmatched_prefix_sums[first],
            }

    def _surround(self, batches: Batches) -> Iterator[dict]:
        """Yield the regions' join keys, each with the context ``extent`` needed to verify a match."""
        for chunk in chunk_batches(batches):
            words = FastHashedWords.of(chunk["text"])
            text_indices, positions = self._in_regions(words, chunk)
            shingles = words.runs(self.shingle_words)
            yield self._surroundings(chunk, words, positions, shingles[positions])

            text_indices, first, last = find_repeated_shingle_runs(
                shingles, text_indices, positions, self._width
            )
            left = _context_ranges(words, text_indices, first, self._reach)[0]
            counts = _context_ranges(words, text_indices, last, self._reach)[1] - left
            context_positions = concat_ranges(left, counts)
            keys = make_shingle_pair_keys(
                shingles[context_positions], np.repeat(shingles[first], counts)
            )
            yield self._surroundings(chunk, words, context_positions, keys)

    def _probe(self, batches: Batches) -> Iterator[dict]:
        """Yield the shingles whose postings may produce matches beyond a document's ``cuts``."""
        for chunk in chunk_batches(batches):
            words = FastHashedWords.of(chunk["text"])
            seen = chunk["seen"].flatten()
            unmatched = ~_coverage_mask(words, chunk["cuts"])
            frequencies = np.zeros(len(words.hashes), np.int64)
            positions = (
                words.offsets[_rows(chunk["seen"])] + seen.field("at").to_numpy()
            )
            frequencies[positions] = seen.field("holders").to_numpy()
            prefix_sums = counts_to_offsets(unmatched)
            unmatched_shingles = np.zeros(len(unmatched), np.bool_)
            size = self.shingle_words
            shingles = words.runs(self.shingle_words)
            unmatched_shingles[
                np.flatnonzero(prefix_sums[size:] > prefix_sums[:-size])
            ] = True
            selected_probes = probes(
                shingles,
                frequencies,
                unmatched_shingles,
                words.offsets,
                self._width,
                self._needed,
            )
            yield self._surroundings(chunk, words, *selected_probes)

    def _in_regions(
        self, words: HashedWords, chunk: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and word position of each shingle in a region.

        Regions are padded to include shingles close enough to end a match.
        """
        margin = self._reach - self.min_words
        positions = np.flatnonzero(
            _coverage_mask(words, chunk["regions"], self.shingle_words, margin)
        )
        return offsets_to_range_ids(words.offsets)[positions], positions

    def _surroundings(
        self,
        chunk: pa.RecordBatch,
        words: HashedWords,
        positions: np.ndarray,
        keys: np.ndarray,
    ) -> dict:
        """Return one row, with its context ``extent``, per run of equal keys in a text."""
        text_indices = offsets_to_range_ids(words.offsets)[positions]
        first, stop = _context_ranges(
            words, text_indices, positions, self._reach + self.min_words
        )
        is_run_start, is_run_end = np.ones((2, len(positions)), np.bool_)
        is_run_start[1:] = is_run_end[:-1] = (
            (np.diff(keys) != 0) | (np.diff(positions) != 1) | np.diff(text_indices)
        )
        return {
            "doc_id": chunk["doc_id"].to_numpy()[text_indices[is_run_start]],
            "shingle": keys[is_run_start].view(np.int64),
            "extent": words.starts[first[is_run_start]] << 32
            | words.ends[stop[is_run_end] - 1],
        }

    def _verify(self, batches: Batches, with_alike: bool) -> Iterator[dict]:
        """Yield verified passages and, if ``with_alike``, partial duplicates with null offsets."""
        for chunk in chunk_batches(batches, "excerpt_bytes"):
            words = FastHashedWords.of(chunk["text"])
            excerpts = chunk["excerpts"].flatten()
            source_words = FastHashedWords.of(excerpts.field("excerpt"))
            text_indices = _rows(chunk["excerpts"])
            word_ranges = _extents_to_word_ranges(
                words, text_indices, excerpts.field("extent").to_numpy()
            )

            exact_comparison = _Comparison(
                words, *word_ranges, source_words, self.min_words
            )
            shingle_comparison = _Comparison(
                words, *word_ranges, source_words, self.shingle_words
            )
            excerpt_indices, begin, end, similarity = self._confirmed(
                exact_comparison, shingle_comparison
            )
            ids = chunk["doc_id"].to_numpy()
            source_ids = excerpts.field("source_id").to_numpy()
            yield {
                "doc_id": ids[text_indices[excerpt_indices]],
                "start": words.starts[begin],
                "stop": words.ends[end - 1],
                "source_id": source_ids[excerpt_indices],
                "similarity": similarity,
            }
            if not with_alike:
                continue

            fully_matched = text_indices[excerpt_indices][
                end - begin == words.counts[text_indices[excerpt_indices]]
            ]
            is_partial = (
                2 * shingle_comparison.found_counts() >= self._needed
            ) & ~np.isin(text_indices, fully_matched)
            null_columns = dict.fromkeys(
                ("start", "stop", "similarity"), pa.nulls(is_partial.sum())
            )
            yield {
                "doc_id": ids[text_indices[is_partial]],
                "source_id": source_ids[is_partial],
                **null_columns,
            }

    def _confirmed(
        self, exact_comparison: "_Comparison", shingle_comparison: "_Comparison"
    ) -> list[np.ndarray]:
        """Return each match's excerpt index, start word, exclusive end word and similarity."""
        begin, end = shingle_comparison.dense_runs(self._width, self._needed)
        exact_begin, exact_end = exact_comparison.dense_runs(1, 1)
        exact = exact_comparison.passages(exact_begin, exact_end)
        near = shingle_comparison.passages(begin, end)

        is_inexact = ~_containment_mask(near, exact)
        similarity = np.zeros(len(begin))
        similarity[is_inexact] = list(
            map(shingle_comparison.similarity, begin[is_inexact], end[is_inexact])
        )
        is_match = similarity >= self.threshold

        # A span can fall below the threshold even though some or all of its windows meet it.
        below_threshold = is_inexact & ~is_match
        window_matches = shingle_comparison.matching_runs(
            begin[below_threshold], end[below_threshold], self._width, self._needed
        )
        span_matches = begin[is_match], end[is_match], similarity[is_match]
        begin, end, similarity = map(np.concatenate, zip(span_matches, window_matches))
        near_indices = np.argsort(begin)
        near_indices = near_indices[
            ~_containment_mask(
                shingle_comparison.passages(begin[near_indices], end[near_indices]),
                exact,
            )
        ]
        near = shingle_comparison.passages(begin[near_indices], end[near_indices])
        exact = exact[:, ~_containment_mask(exact, near)]
        scores = np.concatenate((similarity[near_indices], np.ones(exact.shape[1])))
        return [*np.concatenate((near, exact), axis=1), scores]


class _Comparison:
    """Tracks which ``size``-word n-grams in each document range occur in its source excerpt."""

    def __init__(
        self,
        words: HashedWords,
        first: np.ndarray,
        stop: np.ndarray,
        source_words: HashedWords,
        size: int,
    ) -> None:
        counts = stop - first - size + 1
        source_counts = source_words.counts - size + 1
        self.hashes = words.runs(size)
        self.positions = concat_ranges(first, counts)
        self._size = size
        self._excerpts = offsets_to_range_ids(counts_to_offsets(counts))
        self._source_offsets = counts_to_offsets(source_counts)
        # Add the excerpt index to each hash so that all excerpts can share one hash table.
        self._here = self.hashes[self.positions].view(np.int64) + self._excerpts
        source_hashes = source_words.runs(size)[
            concat_ranges(source_words.offsets[:-1], source_counts)
        ]
        self._there = source_hashes.view(np.int64) + offsets_to_range_ids(
            self._source_offsets
        )
        in_source = pc.is_in(pa.array(self._here), pa.array(self._there))
        self.found = in_source.to_numpy(zero_copy_only=False)

    def found_counts(self) -> np.ndarray:
        """Return the number of matched n-grams per excerpt."""
        return np.bincount(self._excerpts, self.found)

    def dense_runs(self, width: int, min_overlap: int) -> tuple[np.ndarray, np.ndarray]:
        """Merge overlapping windows with enough matched n-grams into spans, trimmed to matches."""
        prefix_sums = counts_to_offsets(self.found)
        windows = np.flatnonzero(
            prefix_sums[width:] - prefix_sums[:-width] >= min_overlap
        )
        windows = windows[
            self._excerpts[windows] == self._excerpts[windows + width - 1]
        ]
        return self._stretches(windows, width)

    def matching_runs(
        self, begin: np.ndarray, end: np.ndarray, width: int, min_overlap: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the subspans formed by matching windows, each with its lowest similarity."""
        overlaps = np.zeros(len(self.found), np.int64)
        for first, stop, excerpt_index in zip(begin, end, self._excerpts[begin]):
            left, right = np.searchsorted(
                self._excerpts, (excerpt_index, excerpt_index + 1)
            )
            first, stop = max(first - width + min_overlap, left), min(
                stop + width - min_overlap, right
            )
            source_hashes = self._there[
                self._source_offsets[excerpt_index] : self._source_offsets[
                    excerpt_index + 1
                ]
            ]
            span_hashes = self._here[first:stop]
            overlaps[first : stop - width + 1] = compute_thresholded_overlaps(
                span_hashes, source_hashes, width, min_overlap
            )
        begin, end = self._stretches(np.flatnonzero(overlaps >= min_overlap), width)
        span_overlaps = (
            overlaps[first : stop - width + 1] for first, stop in zip(begin, end)
        )
        lowest_overlaps = np.array(
            [
                min(counts[counts >= min_overlap], default=min_overlap)
                for counts in span_overlaps
            ]
        )
        return begin, end, lowest_overlaps / (2 * width - lowest_overlaps)

    def _stretches(
        self, windows: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        prefix_sums = counts_to_offsets(self.found)
        positions = np.flatnonzero(self.found)
        is_boundary = (np.diff(windows) > width) | (
            np.diff(self._excerpts[windows]) != 0
        )
        is_run_start, is_run_end = np.ones((2, len(windows)), np.bool_)
        is_run_start[1:] = is_run_end[:-1] = is_boundary
        begin = positions[prefix_sums[windows[is_run_start]]]
        end = positions[prefix_sums[windows[is_run_end] + width] - 1] + 1
        return begin[end - begin >= width], end[end - begin >= width]

    def passages(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Convert spans to three rows: excerpt index, start word and exclusive end word."""
        stop = self.positions[end - 1] + self._size
        return np.stack((self._excerpts[begin], self.positions[begin], stop))

    def similarity(self, begin: int, end: int) -> float:
        """Return the Jaccard similarity of a span to the best-matching window of its excerpt."""
        excerpt_index = self._excerpts[begin]
        span_counts = Counter(self._here[begin:end].tolist())
        source_hashes = self._there[
            self._source_offsets[excerpt_index] : self._source_offsets[
                excerpt_index + 1
            ]
        ]
        source_hashes = source_hashes.tolist()
        length = min(end - begin, len(source_hashes))
        prefix_sums = counts_to_offsets(
            np.fromiter(
                map(span_counts.__contains__, source_hashes),
                np.bool_,
                len(source_hashes),
            )
        )
        start = np.argmax(prefix_sums[length:] - prefix_sums[:-length])
        best_window = source_hashes[start : start + length]
        if len(span_counts) == end - begin:
            overlap = len(span_counts.keys() & best_window)
        else:
            overlap = (span_counts & Counter(best_window)).total()
        return overlap / (end - begin + length - overlap)


_EXTENT_SQL = "shiftleft(bigint(start), 32) | stop"
_MERGED_EXTENT_SQL = "(min(extent) & ~4294967295) | max(extent & 4294967295) AS extent"

_TEXT_OUTSIDE_SPANS = """
    transform(array(binary(text)), bytes -> array_join(transform(sequence(0, size(spans)), at ->
        string(substring(
            bytes,
            coalesce(get(spans, at - 1).stop, 0) + 1,
            coalesce(get(spans, at).start, length(bytes)) - coalesce(get(spans, at - 1).stop, 0)
        ))), ''))[0]
"""


def _shared(intervals: DataFrame) -> DataFrame:
    """Return the signatures shared by multiple documents, with the first document as the source.

    ``crowded`` flags signatures that occur more than twice.
    """
    return (
        intervals.groupBy("signature")
        .agg(
            expr("min(doc_id) source_id"), expr("max(doc_id) last"), expr("count(*) n")
        )
        .filter("source_id < last")
        .selectExpr("signature", "source_id", "n > 2 AS crowded")
    )


def _build_candidate_pairs(collisions: DataFrame) -> DataFrame:
    """Pair each later document with the first document that has the same signature."""
    source_bounds = (
        collisions.filter("doc_id = source_id")
        .groupBy("signature")
        .agg(*_extent_bounds())
    )
    return _merge_extents_by_source_segment(
        join_dimension(
            collisions.filter("doc_id <> source_id"), source_bounds, "signature"
        )
    )


def _extent_bounds() -> tuple[Column, Column]:
    start = expr("int(min(shiftright(extent, 32))) AS start")
    return start, expr("int(max(extent & 4294967295)) AS stop")


def _merge_extents_by_source_segment(pairs: DataFrame) -> DataFrame:
    """Merge colliding extents into one ``extent`` per document, source and source segment."""
    segment = expr(f"start div {EXCERPT_SIZE_BYTES} AS stretch")
    return pairs.groupBy("doc_id", "source_id", segment).agg(
        F.min("start").alias("start"),
        F.max("stop").alias("stop"),
        expr(_MERGED_EXTENT_SQL),
    )


def _with_excerpts(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each candidate's ``text`` and source ``excerpts``, sliced before they are shuffled."""
    keyed_by_source = candidates.withColumnsRenamed(
        {"doc_id": "suspect_id", "source_id": "doc_id"}
    )
    excerpt_sql = "substring(binary(text), start + 1, stop - start) AS excerpt"
    excerpts_by_doc = (
        join_wide_table(keyed_by_source, texts)
        .selectExpr(
            "suspect_id AS doc_id",
            f"(doc_id AS source_id, {excerpt_sql}, extent) AS one",
        )
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(
            expr("collect_list(one) excerpts"),
            expr("sum(length(one.excerpt)) excerpt_bytes"),
        )
    )
    return join_wide_table(excerpts_by_doc, texts, keys=candidates)


def _find_partial_duplicates(matches: DataFrame) -> DataFrame:
    """Return both documents of each partial-duplicate pair, with a full-text ``extent``."""
    doc_ids_sql = "explode(array(doc_id, source_id)) AS doc_id"
    return matches.filter("start IS NULL").selectExpr(
        doc_ids_sql, f"{2**31 - 1}L AS extent"
    )


def _get_unresolved_regions(
    regions: DataFrame, matches: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return each ``text`` with its unresolved ``regions`` and current ``cuts``, both as extents."""
    cuts = matches.selectExpr("doc_id", f"{_EXTENT_SQL} AS cut")
    aggregates = collect_set("extent").alias("regions"), collect_set("cut").alias(
        "cuts"
    )
    return join_wide_table(
        union_by_name([regions, cuts]).groupBy("doc_id").agg(*aggregates),
        texts,
        keys=regions,
    )


def _find_shared_shingles(shingles: DataFrame) -> DataFrame:
    """Return shingles marked ``is_open`` in a document after their ``first``, with frequencies."""
    last_open = expr("max(if(is_open, doc_id, NULL)) last")
    return (
        shingles.groupBy("shingle")
        .agg(expr("min(doc_id) first"), last_open, expr("count(*) holders"))
        .filter("first < last")
        .drop("last")
    )


def _find_previously_seen_shingles(
    shingles: DataFrame, shared: DataFrame, min_overlap: int
) -> DataFrame:
    """Collect each document's ``is_open`` shingles that also occur in an earlier document.

    Documents with fewer than ``min_overlap`` such shingles are dropped.
    """
    return (
        join_dimension(
            prefilter_by_key(shingles.filter("is_open"), shared, col("shingle")),
            shared,
            "shingle",
        )
        .filter("first < doc_id")
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(expr("collect_list(struct(at, holders)) seen"))
        .filter(f"size(seen) >= {min_overlap}")
    )


def _build_shingle_postings(shingles: DataFrame) -> DataFrame:
    """Build an inverted index from each shingle to the source excerpts that contain it."""
    segment = expr(f"shiftright(extent, 32) div {EXCERPT_SIZE_BYTES} AS stretch")
    bounds = shingles.groupBy("shingle", "doc_id", segment).agg(*_extent_bounds())
    return bounds.selectExpr("shingle", "doc_id AS source_id", "start", "stop")


def _assign_lookup_rounds(postings: DataFrame) -> DataFrame:
    """Assign ``turn`` 0 to each shingle's first source and a hash-based ``turn`` to the rest.

    Using row numbers instead would cause skew: all postings of a frequent shingle in one task.
    """
    shingle_stats = postings.groupBy("shingle").agg(
        expr("min(source_id) first"), expr("count(*) n")
    )
    turn_sql = f"if(source_id = first, 0, 1 + floor(pmod(xxhash64(source_id), {2**32}) / {2**32} * n))"
    return (
        join_dimension(postings, shingle_stats, "shingle")
        .withColumn("turn", expr(turn_sql))
        .drop("first", "n")
    )


def _filter_lookups_with_earlier_sources(
    lookups: DataFrame, postings: DataFrame
) -> DataFrame:
    """Keep the lookups whose shingle still has a posting from an earlier document."""
    earliest = postings.groupBy("shingle").agg(expr("min(source_id) first"))
    return (
        join_dimension(lookups, earliest, "shingle")
        .filter("first < doc_id")
        .drop("first")
    )


def _update_pending_cuts(
    pending_docs: DataFrame, lookups: DataFrame, matches: DataFrame
) -> DataFrame:
    """Keep the documents that still have lookups and add the new matches to their ``cuts``."""
    new_cuts = matches.groupBy("doc_id").agg(expr(f"collect_set({_EXTENT_SQL}) added"))
    return (
        pending_docs.join(lookups.select("doc_id").distinct(), "doc_id", "left_semi")
        .join(new_cuts, "doc_id", "left")
        .withColumn("cuts", expr("array_union(cuts, coalesce(added, array()))"))
        .drop("added")
    )


def _drop_nested_passages(passages: DataFrame) -> DataFrame:
    """Deduplicate passages and drop those contained in another from the same source."""
    window = Window.partitionBy("doc_id", "source_id").orderBy(
        "start", desc("stop"), "similarity"
    )
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        passages.withColumn("reach", prev_max_stop)
        .filter("reach IS NULL OR reach < stop")
        .drop("reach")
    )


def _merge_overlaps(spans: DataFrame, keys: list[str], aggregate: Column) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", coalesce(col("start") > prev_max_stop, lit(True)))
        .withColumn("run", count_if("opens").over(window))
        .groupBy(*keys, "run")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"), aggregate)
        .drop("run")
    )


def _extents_to_word_ranges(
    words: HashedWords, text_indices: np.ndarray, extents: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Convert byte extents in the given texts to half-open word ranges."""
    word_keys = offsets_to_range_ids(words.offsets) << 32 | words.starts
    bounds = extents >> 32, extents & 2**32 - 1
    return tuple(
        np.searchsorted(word_keys, text_indices << 32 | offset) for offset in bounds
    )


def _rows(lists: pa.Array) -> np.ndarray:
    """Return the parent row index of each list element."""
    return offsets_to_range_ids(counts_to_offsets(lists.value_lengths().to_numpy()))


def _context_ranges(
    words: HashedWords, text_indices: np.ndarray, positions: np.ndarray, radius: int
) -> tuple[np.ndarray, ...]:
    """Return the word range within ``radius`` of each position, clipped to its text."""
    first = np.maximum(positions - radius, words.offsets[text_indices])
    return first, np.minimum(positions + radius, words.offsets[text_indices + 1])


def _coverage_mask(
    words: HashedWords, extents: pa.Array, size: int = 1, margin: int = 0
) -> np.ndarray:
    """Flag each word that starts a ``size``-word n-gram inside an extent padded by ``margin``."""
    text_indices = _rows(extents)
    first, stop = _extents_to_word_ranges(
        words, text_indices, extents.flatten().to_numpy()
    )
    first = _context_ranges(words, text_indices, first, margin)[0]
    stop = _context_ranges(words, text_indices, stop, margin)[1]
    return count_range_coverage(first, stop - size + 1, len(words.hashes)) > 0


def _containment_mask(inner: np.ndarray, outer: np.ndarray) -> np.ndarray:
    """Flag inner passages contained in an outer one of the same excerpt. Inputs must be sorted."""
    if not outer.shape[1]:
        return np.zeros(inner.shape[1], np.bool_)
    preceding = (
        np.searchsorted(outer[0] << 32 | outer[1], inner[0] << 32 | inner[1], "right")
        - 1
    )
    return (
        (preceding >= 0)
        & (outer[0, preceding] == inner[0])
        & (outer[2, preceding] >= inner[2])
    )
