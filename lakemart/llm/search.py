"""Exact BM25 top-k search over an inverted index split into shards of bounded size.

Each task indexes its own partition, so neither text nor postings are shuffled. Shards store raw
counts. Document frequencies and the mean document length are aggregated over all shards, which
makes scores comparable across shards and the merged result exact.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    desc,
    expr,
    inline,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from lakemart.llm.corpus import ASCII_WHITESPACE, get_texts_by_id
from lakemart.llm.wand import MAX_SHARD_DOCUMENTS, SHARD_FIELDS, Postings, BM25Searcher
from lakemart.llm.words import HashedWords, counts_to_offsets, count_values_by_range
from lakemart.llm.workers import Batches, chunk_batches, list_array, map_batches
from lakemart.sources.scratch import ScratchTables, materialize

SEPARATORS = ASCII_WHITESPACE + string.punctuation

SHARD_SCHEMA = (
    "shard_id long, n_documents long, n_words long, terms array<long>, spread array<int>, "
    + ", ".join(f"{name} binary" for name in SHARD_FIELDS)
)

# Approximate number of terms in each query block that is joined to the shards.
BLOCK_TERMS = 1_000_000
# One in this many shards is searched first. The resulting k-th best scores prune the other shards.
PILOT_SAMPLE_INTERVAL = 8


@dataclass(frozen=True)
class SearchIndex:
    """An inverted index with one row per shard and a lexicon of document frequencies (``holders``).

    Both DataFrames can be stored as Parquet. Text is lowercased and split into terms on ASCII
    whitespace and punctuation. Documents and queries are read with :func:`get_texts_by_id`. A null
    or empty document counts towards the corpus statistics but never matches; a null or empty query
    returns no results.
    """

    shards: DataFrame
    lexicon: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, shard_postings: int = 2_000_000) -> Self:
        """Index all documents, flushing each shard once it reaches ``shard_postings`` postings."""

        def index_partition(batches: Batches) -> Iterator[dict]:
            for postings in _build_shards(batches, shard_postings):
                offsets = np.array([0, len(postings.terms)])
                yield {
                    "shard_id": [postings.doc_ids.min()],
                    "n_documents": [len(postings.doc_ids)],
                    "n_words": [postings.lengths.sum()],
                    "terms": list_array(postings.terms, offsets),
                    "spread": list_array(postings.spread.astype(np.int32), offsets),
                } | {
                    name: [getattr(postings, name).astype(dtype).tobytes()]
                    for name, dtype in SHARD_FIELDS.items()
                }

        shards = materialize(
            map_batches(_get_valid_utf8_texts(docs), index_partition, SHARD_SCHEMA)
        )
        doc_freqs = shards.select(
            inline(arrays_zip("terms", "spread")).alias("term", "spread")
        )
        return cls(
            shards,
            materialize(doc_freqs.groupBy("term").agg(expr("sum(spread) AS holders"))),
        )

    def search(
        self, queries: DataFrame, k: int = 10, k1: float = 1.2, b: float = 0.75
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``doc_id`` and ``score`` for each query's top ``k`` hits.

        ``queries`` has a ``query_id`` and a ``text`` of any length. Each occurrence of a query term
        is weighted by its IDF, ln(1 + (N - n + 0.5) / (n + 0.5)), where n of N documents contain
        it. Only documents that share a term with the query are ranked, with ties broken by lowest id.
        """
        if k < 1 or k1 < 0 or not 0 <= b <= 1:
            raise ValueError("k must be positive, k1 not negative and b from 0 to 1")
        stats = self.shards.selectExpr(
            "coalesce(sum(n_documents), 0) AS documents",
            "try_divide(sum(n_words), sum(n_documents)) AS mean_length",
            f"coalesce(percentile_approx(hash(shard_id), {1 / PILOT_SAMPLE_INTERVAL}), 0) AS last_pilot",
        ).first()
        is_pilot = F.hash("shard_id") <= stats.last_pilot

        def find_hits(shards: DataFrame, blocks: DataFrame) -> DataFrame:
            def search_shards(batches: Batches) -> Iterator[dict]:
                for batch in batches:
                    for row in batch.to_struct_array():
                        searcher = BM25Searcher(
                            _deserialize_postings(row), stats.mean_length, k1, b
                        )
                        yield _search_block(searcher, row["queries"].values, k)

            # Cross join the shards with the query blocks; each shard and block has a bounded size.
            shard_block_pairs = shards.filter("n_words > 0").join(blocks)
            return map_batches(
                shard_block_pairs,
                search_shards,
                "query_id long, doc_id long, score double",
            )

        with ScratchTables() as scratch:
            weighted_queries = scratch.store(
                self._weighted(queries, stats.documents, scratch)
            )
            n_terms = weighted_queries.selectExpr(
                "coalesce(sum(size(terms)), 0)"
            ).first()[0]
            n_blocks = n_terms // BLOCK_TERMS + 1

            blocks = scratch.store(
                _group_queries_into_blocks(
                    weighted_queries.withColumn("floor", lit(0.0)), n_blocks
                )
            )
            pilot_hits = scratch.store(
                _get_top_k_hits(find_hits(self.shards.filter(is_pilot), blocks), k)
            )
            thresholds = pilot_hits.filter(col("rank") == k).selectExpr(
                "query_id", "score AS floor"
            )
            with_thresholds = weighted_queries.join(
                thresholds, "query_id", "left"
            ).fillna({"floor": 0.0})
            remaining_hits = find_hits(
                self.shards.filter(~is_pilot),
                scratch.store(_group_queries_into_blocks(with_thresholds, n_blocks)),
            )
            return materialize(
                _get_top_k_hits(remaining_hits.unionByName(pilot_hits.drop("rank")), k)
            )

    def _weighted(
        self, queries: DataFrame, n_documents: int, scratch: ScratchTables
    ) -> DataFrame:
        """Return each query's weighted ``terms``, dropping terms that are not in the corpus."""

        def count_query_terms(batches: Batches) -> Iterator[dict]:
            for query_ids, sizes, terms, term_freqs in _count_terms(batches):
                yield {
                    "query_id": np.repeat(query_ids, sizes),
                    "term": terms,
                    "repeats": term_freqs,
                }

        texts = _get_valid_utf8_texts(queries.selectExpr("query_id AS doc_id", "text"))
        schema = "query_id long, term long, repeats long"
        query_terms = scratch.store(map_batches(texts, count_query_terms, schema))
        weight_expr = f"repeats * ln(1 + ({n_documents} - holders + 0.5D) / (holders + 0.5D)) AS weight"
        return (
            query_terms.join(self.lexicon, "term")
            .groupBy("query_id")
            .agg(
                expr(f"sort_array(collect_list(struct(term, {weight_expr}))) AS terms")
            )
        )


def _get_valid_utf8_texts(docs: DataFrame) -> DataFrame:
    return get_texts_by_id(docs).withColumn("text", make_valid_utf8("text"))


def _count_terms(batches: Batches) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield document ids, distinct term counts, terms and term frequencies, one chunk at a time."""
    for chunk in chunk_batches(batches):
        for start in range(0, len(chunk), MAX_SHARD_DOCUMENTS // 2):
            docs = chunk.slice(start, MAX_SHARD_DOCUMENTS // 2)
            words = HashedWords.of(pc.utf8_lower(docs["text"]), SEPARATORS)
            terms, term_freqs, offsets = count_values_by_range(
                words.hashes.view(np.int64), words.offsets
            )
            doc_ids = docs["doc_id"].to_numpy().copy()
            yield doc_ids, np.diff(offsets), terms, term_freqs.astype(np.uint32)


def _build_shards(batches: Batches, shard_postings: int) -> Iterator[Postings]:
    chunks, n_documents, n_postings = [], 0, 0
    for chunk in _count_terms(batches):
        chunks.append(chunk)
        n_documents = n_documents + len(chunk[0])
        n_postings = n_postings + len(chunk[2])
        if n_postings >= shard_postings or n_documents >= MAX_SHARD_DOCUMENTS // 2:
            yield Postings.invert(*map(np.concatenate, zip(*chunks)))
            chunks, n_documents, n_postings = [], 0, 0
    if chunks:
        yield Postings.invert(*map(np.concatenate, zip(*chunks)))


def _deserialize_postings(shard: pa.StructScalar) -> Postings:
    list_fields = (shard[name].values.to_numpy() for name in ("terms", "spread"))
    binary_fields = (
        np.frombuffer(shard[name].as_buffer(), dtype)
        for name, dtype in SHARD_FIELDS.items()
    )
    return Postings(*list_fields, *binary_fields)


def _group_queries_into_blocks(queries: DataFrame, n_blocks: int) -> DataFrame:
    block_id = pmod(xxhash64("query_id"), lit(n_blocks))
    query_list = collect_list(struct("query_id", "floor", "terms")).alias("queries")
    return (
        queries.groupBy(block_id).agg(query_list).select("queries").coalesce(n_blocks)
    )


def _search_block(searcher: BM25Searcher, queries: pa.StructArray, k: int) -> dict:
    query_terms = queries.field("terms").flatten()
    posting_lists = searcher.lists_of(query_terms.field("term").to_numpy())
    weights = query_terms.field("weight").to_numpy()
    offsets = counts_to_offsets(queries.field("terms").value_lengths().to_numpy())
    hits = [
        searcher.top(posting_lists[start:stop], weights[start:stop], k, min_score)
        for start, stop, min_score in zip(
            offsets, offsets[1:], queries.field("floor").to_numpy()
        )
    ]
    doc_ids, scores = zip(*hits)
    return {
        "query_id": np.repeat(
            queries.field("query_id").to_numpy(), list(map(len, doc_ids))
        ),
        "doc_id": np.concatenate(doc_ids),
        "score": np.concatenate(scores),
    }


def _get_top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    """Return each query's top hits. Spark keeps only ``k`` per task and query before the shuffle."""
    window = Window.partitionBy("query_id").orderBy(desc("score"), "doc_id")
    ranked = hits.select(
        "query_id", row_number().over(window).alias("rank"), "doc_id", "score"
    )
    return ranked.filter(col("rank") <= k)
