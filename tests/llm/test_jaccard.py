import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from lakemart.definitions import load_definition
from lakemart.llm import queries
from lakemart.llm.group_matrix import GroupMatrix
from lakemart.llm.jaccard import JaccardJoin
from lakemart.llm.token_groups import TokenGroup
from tests.comparison import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    apply_random_edits,
    random_words,
    split_words,
)


def make_shingles(text, width):
    words = split_words(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_clusters(rows, width, threshold):
    shingles = {doc_id: make_shingles(text, width) for doc_id, text in rows}
    roots, n_links = {doc_id: doc_id for doc_id in shingles}, dict.fromkeys(shingles, 0)
    for (id_a, a), (id_b, b) in combinations(shingles.items(), 2):
        if a & b and Fraction(len(a & b), len(a | b)) >= Fraction(str(threshold)):
            n_links[id_a] += 1
            n_links[id_b] += 1
            low, high = sorted((roots[id_a], roots[id_b]))
            if low != high:
                roots = {
                    doc_id: low if root == high else root
                    for doc_id, root in roots.items()
                }
    return [
        (doc_id, len(shingles[doc_id]), roots[doc_id], n_links[doc_id])
        for doc_id in shingles
    ]


def make_near_duplicate_corpus(seed):
    """Generate rows with exact and near duplicates, chained edits, shared passages and short texts."""
    rng = random.Random(seed)
    texts = [random_words(rng, rng.randrange(1, 9), vocabulary=3) for _ in range(80)]
    for length, n_variants in ((20, 30), (90, 90), (400, 25)):
        base = random_words(rng, length)
        texts += [
            apply_random_edits(rng, base, rng.randrange(1 + length // 15))
            for _ in range(n_variants)
        ]
        texts += [base + random_words(rng, rng.randrange(length)) for _ in range(20)]
    for _ in range(40):
        texts.append(apply_random_edits(rng, texts[-1], 6))
    all_texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    return list(zip(rng.sample(range(-1000, 1000), len(all_texts)), all_texts))


def test_corpus_matches_sql(spark, medium_data):
    result_df = queries.ngram_jaccard_join(spark, medium_data)
    assert_matches_corpus_sql(
        result_df, load_definition("shingle_components"), medium_data
    )


@pytest.mark.parametrize(
    ("width", "threshold", "group_sets"),
    [(3, 0.9, 7), (5, 0.8, 1024), (1, 0.5, 16), (2, 1.0, 4)],
)
def test_components_and_link_counts_match_brute_force(
    corpus, width, threshold, group_sets
):
    rows = make_near_duplicate_corpus(seed=width)
    result_df = JaccardJoin(width, threshold, group_sets).components(corpus(rows))
    assert_same_rows(result_df.collect(), brute_force_clusters(rows, width, threshold))


def test_components_match_brute_force_without_link_counts(corpus):
    rows = make_near_duplicate_corpus(seed=9)
    result_df = JaccardJoin(3, 0.8, group_sets=3).components(
        corpus(rows), count_links=False
    )
    assert_same_rows(
        result_df.collect(), [row[:3] for row in brute_force_clusters(rows, 3, 0.8)]
    )


def test_group_comparisons_scale_linearly_with_cluster_size(corpus, monkeypatch):
    rng = random.Random(1)
    comparison_counts = []
    original_link_summaries = GroupMatrix.link_summaries
    base = random_words(rng, 200)

    def count_comparisons(matrix, planned_df):
        comparison_counts.append(planned_df.count())
        return original_link_summaries(matrix, planned_df)

    monkeypatch.setattr(GroupMatrix, "link_summaries", count_comparisons)
    docs_df = corpus(
        (i, " ".join(apply_random_edits(rng, base, 2))) for i in range(4000)
    )
    assert [
        row.doc_id for row in JaccardJoin(group_sets=20).deduplicate(docs_df).collect()
    ] == [0]
    assert sum(comparison_counts) < 5 * 4000 / 20


def test_pairs_include_threshold_matches_and_exact_duplicates(corpus):
    letters = list("abcdefghij")
    rows = [
        (1, letters),
        (2, letters[:9]),
        (3, letters[:8]),
        (4, [*map(str.upper, letters)]),
    ]
    links_df, duplicates_df = JaccardJoin(1, 0.9).pairs(
        corpus((i, " ".join(words)) for i, words in rows)
    )
    assert links_df.collect() == [(1, 2, 0.9)]
    assert_same_rows(duplicates_df.collect(), [(1, 1), (4, 1)])


def test_very_long_texts(corpus):
    rng = random.Random(0)
    base = random_words(rng, 300_000)
    rows = [(1, base), (2, apply_random_edits(rng, base, 100)), (3, base[:200_000])]
    result_df = JaccardJoin().components(
        corpus((i, " ".join(words)) for i, words in rows)
    )
    assert dict(result_df.select("doc_id", "component_id").collect()) == {
        1: 1,
        2: 1,
        3: 3,
    }


def test_deduplicate_handles_edge_case_rows(table):
    schema = "component_id string, doc_id long, text string, row int"
    expected = [
        ("a", 1, "same text", 1),
        ("d", 3, None, 1),
        ("e", 4, None, 1),
        ("f", 5, "z", 1),
    ]
    expected += [("g", None, "same text", 1)]
    duplicates = [
        ("a", 1, "same text", 1),
        ("b", 2, "Same  TEXT", 1),
        ("h", 5, "same text", 1),
    ]
    assert_same_rows(
        JaccardJoin().deduplicate(table(schema, expected + duplicates)).collect(),
        expected,
    )
    assert JaccardJoin().deduplicate(table(schema, [])).collect() == []


def test_group_prunes_queries_by_overlap_with_its_token_union():
    def make_group(*token_sets):
        members = [
            {
                "set_id": set_id,
                "copies": 1,
                "shingles": np.array(tokens, np.int64).tobytes(),
            }
            for set_id, tokens in enumerate(token_sets)
        ]
        return TokenGroup.of(pa.array(members))

    target = make_group(range(10), range(5, 15))
    links = make_group(range(20, 30), range(9), range(3, 13)).links_to(
        target, Fraction(9, 10)
    )
    assert links.queries.tolist() == [1, 2]
    assert links.linked.tolist() == [[True], [False]]
    assert make_group(range(10, 20)).links_to(target, Fraction(9, 10)) is None
