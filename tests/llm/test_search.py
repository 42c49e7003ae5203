import math
import random
import re
import string
from collections import Counter

import numpy as np
import pytest

from lakemart.definitions import load_definition
from lakemart.llm import queries, search
from lakemart.llm.search import SearchIndex
from lakemart.llm.wand import SCORE_SCALE, Postings, BM25Searcher
from lakemart.llm.words import counts_to_offsets
from tests.llm.cursor_wand import PostingCursor, wand_top_k
from tests.llm.texts import EDGE_CASE_TEXTS, assert_matches_corpus_sql


def term_frequencies(text):
    term_pattern = rf"[^\x20\x09-\x0D{re.escape(string.punctuation)}]+"
    return Counter(re.findall(term_pattern, (text or "").lower()))


def brute_force_search(docs, query_rows, k):
    tf_by_doc = {doc_id: term_frequencies(text) for doc_id, text in docs}
    doc_freqs = Counter(term for tf in tf_by_doc.values() for term in tf)
    mean_length = sum(tf.total() for tf in tf_by_doc.values()) / len(tf_by_doc)

    def compute_bm25(query_tf, tf):
        length_norm = 1.2 * (0.25 + 0.75 * tf.total() / mean_length)
        return math.fsum(
            query_freq
            * math.log(
                1 + (len(tf_by_doc) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
            )
            * (tf[term] * 2.2 / (tf[term] + length_norm))
            for term, query_freq in query_tf.items()
        )

    for query_id, text in query_rows:
        query_tf = term_frequencies(text)
        ranked = sorted(
            (-compute_bm25(query_tf, tf), doc_id) for doc_id, tf in tf_by_doc.items()
        )
        for rank, (neg_score, doc_id) in enumerate(ranked[:k], 1):
            if neg_score:
                yield query_id, rank, doc_id, pytest.approx(-neg_score, abs=1e-6)


def zipf_text(rng, length):
    return " ".join(f"t{int(rng.paretovariate(0.4))}" for _ in range(length))


def test_corpus_matches_sql(spark, medium_data):
    result_df = queries.exact_top_k_search(spark, medium_data)
    assert_matches_corpus_sql(
        result_df, load_definition("best_bm25_matches"), medium_data
    )


@pytest.mark.parametrize("k", [1, 7])
def test_search_across_shards_and_blocks_matches_brute_force(
    corpus, table, monkeypatch, k
):
    rng = random.Random(k)
    texts = [zipf_text(rng, rng.randrange(1, 80)) for _ in range(1500)]
    texts += [texts[0]] * 700 + EDGE_CASE_TEXTS + [zipf_text(rng, 200_000)]
    docs = list(zip(rng.sample(range(10_000), len(texts)), texts))
    query_texts = [zipf_text(rng, length) for length in (1, 2, 3, 5, 40) * 8]
    query_rows = list(enumerate([texts[0], "unheard", *EDGE_CASE_TEXTS, *query_texts]))
    monkeypatch.setattr(search, "BLOCK_TERMS", 150)

    index = SearchIndex.build(corpus(docs).repartition(11))
    result_df = index.search(table("query_id long, text string", query_rows), k)
    assert index.shards.count() >= 11
    assert sorted(map(tuple, result_df.collect())) == list(
        brute_force_search(docs, query_rows, k)
    )


def test_edge_case_rows_and_empty_tables(table):
    schema = "doc_id long, text string, score int, terms int"
    docs_df = table(
        schema, [(1, "b", 0, 0), (1, "a", 0, 0), (None, "b", 0, 0), (2, None, 0, 0)]
    )
    queries_df = table(
        "query_id long, text string", [(7, "a b"), (7, "a b"), (None, "b"), (8, None)]
    )
    assert [
        row[:3] for row in SearchIndex.build(docs_df).search(queries_df).collect()
    ] == [(7, 1, 1)]
    assert SearchIndex.build(docs_df).search(queries_df.limit(0)).collect() == []
    assert SearchIndex.build(table(schema, [])).search(queries_df).collect() == []


def test_text_with_invalid_utf8_is_searchable(spark):
    # The text deliberately ends with invalid UTF-8 bytes.
    docs_df = spark.sql("SELECT 1L AS doc_id, 'Found ' || string(X'FFC3') AS text")
    queries_df = spark.sql("SELECT 7L AS query_id, 'found' AS text")
    assert SearchIndex.build(docs_df).search(queries_df).first().doc_id == 1


def test_skips_posting_lists_of_common_terms():
    n_docs = 20_000
    doc_terms = [[1, 2, 3] if doc_id % 500 == 0 else [1, 2] for doc_id in range(n_docs)]
    terms = np.concatenate(doc_terms)
    sizes = np.array(list(map(len, doc_terms)))
    postings = Postings.invert(
        np.arange(n_docs), sizes, terms, np.ones(len(terms), np.uint32)
    )
    searcher = BM25Searcher(postings, mean_length=2, k1=1.2, b=0.75)
    ids, _ = searcher.top(
        searcher.lists_of(np.array([1, 2, 3])), np.array([0.1, 0.1, 6.0]), k=3
    )
    assert ids.tolist() == [0, 500, 1000]
    assert searcher.postings_read < len(terms) / 100


def build_cursors(postings, list_ids, weights, mean_length):
    offsets = counts_to_offsets(postings.spread)
    for list_id, weight in zip(list_ids[list_ids >= 0], weights[list_ids >= 0]):
        span = slice(offsets[list_id], offsets[list_id + 1])
        doc_indices = postings.holders[span]
        term_freqs = postings.repeats[span]
        length_norm = 1.2 * (0.25 + 0.75 * postings.lengths[doc_indices] / mean_length)
        term_scores = np.ceil(
            term_freqs * 2.2 / (term_freqs + length_norm) * (weight * SCORE_SCALE)
        )
        yield PostingCursor(dict(zip(doc_indices.tolist(), term_scores.tolist())))


@pytest.mark.parametrize("k", [1, 10, 5000])
def test_vectorized_wand_matches_cursor_based_wand(k):
    rng = np.random.default_rng(k)
    term_vectors = [
        np.unique(rng.zipf(1.3, rng.integers(1, 90)), return_counts=True)
        for _ in range(900)
    ]
    term_vectors += term_vectors[:1] * 300
    terms, term_freqs = map(np.concatenate, zip(*term_vectors))
    sizes = np.array([len(doc_terms) for doc_terms, _ in term_vectors])
    postings = Postings.invert(
        rng.permutation(len(term_vectors)), sizes, terms, term_freqs
    )
    searcher = BM25Searcher(postings, mean_length=45, k1=1.2, b=0.75)
    for query_terms, query_freqs in term_vectors[:30]:
        list_ids = searcher.lists_of(query_terms)
        weights = query_freqs * np.log1p(len(term_vectors) / postings.spread[list_ids])
        ids, scores = searcher.top(list_ids, weights, k)
        cursors = list(build_cursors(postings, list_ids, weights, mean_length=45))
        expected = wand_top_k(cursors, postings.doc_ids.tolist(), k)
        assert list(zip(ids, scores * SCORE_SCALE)) == expected
