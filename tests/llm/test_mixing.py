import random
from collections import Counter, defaultdict

import pytest

from lakemart.llm import mixing, queries
from lakemart.llm.mixing import (
    SourceMix,
    compute_document_sizes,
    named_weights,
    cyclic_weights,
)
from tests.comparison import assert_same_rows, executed_plan
from tests.llm.texts import EDGE_CASE_TEXTS, load_documents, split_words

SIZES_SCHEMA = "doc_id long, source string, size long"


def water_fill(sizes, weight_pattern=(5, 2, 1), budget_ratio=1.5, max_epochs=2):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: weight_pattern[i % len(weight_pattern)]
        for i, source in enumerate(sorted_sources)
    }
    targets = {}
    while weights:
        level = (budget_ratio * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if weights[source] * level > max_epochs * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * level for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = max_epochs * sizes[source]
            del weights[source]
    return targets


def assert_valid_mixture(rows):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in water_fill(sizes).items():
        source_rows = by_source[source]
        assert all(row.source_size == sizes[source] for row in source_rows)
        assert all(row.target == pytest.approx(target) for row in source_rows)
        sampled_size = sum(row.size * row.copies for row in source_rows)
        assert (
            abs(sampled_size - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        copies = [row.copies for row in source_rows]
        assert max(copies) <= min(min(copies) + 1, 2)


def test_corpus_is_mixed_without_python_udfs(spark, medium_data):
    result_df = queries.source_mixing(spark, medium_data)
    docs = load_documents(medium_data)
    rows = result_df.collect()
    assert {row.doc_id: row.size for row in rows} == {
        i: len(split_words(t)) for i, t in docs.items()
    }
    assert all(row.taken == row.size * row.copies for row in rows)
    assert_valid_mixture(rows)
    assert "Python" not in executed_plan(result_df)


def test_skewed_source_allocation_is_independent_of_partitioning(table):
    rng = random.Random(0)
    counts = {
        "hot": 20_000,
        "a": 9000,
        "B": 7000,
        "": 3,
        None: 4000,
        "😀": 50,
        "\uffff": 8000,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [(i, source, rng.randrange(100)) for i, source in enumerate(sources)]
    sizes_df = table(SIZES_SCHEMA, [*rows, (-1, "wordless", 0)])

    def allocate(n_partitions, seed):
        mix = SourceMix.plan(
            sizes_df.repartition(n_partitions), cyclic_weights((5, 2, 1)), seed=seed
        )
        return sorted(mix.allot(sizes_df).collect())

    baseline = allocate(1, seed=0)
    assert_valid_mixture(baseline)
    assert allocate(7, seed=0) == baseline != allocate(1, seed=1)


def test_splitting_oversized_buckets_samples_the_same_documents(table, monkeypatch):
    rng = random.Random(1)
    rows = [(i, "hot" if i % 9 else None, rng.randrange(3)) for i in range(9000)]
    sizes_df = table(SIZES_SCHEMA, rows)

    def allocate():
        return sorted(
            SourceMix.plan(sizes_df, named_weights({"hot": 8, None: 1}))
            .allot(sizes_df)
            .collect()
        )

    baseline = allocate()
    monkeypatch.setattr(mixing, "STRETCH_BITS", 3)
    monkeypatch.setattr(mixing, "MAX_SORTED_DRAWS", 50)
    assert allocate() == baseline
    assert len({(row.source, row.copies) for row in baseline}) == 4


def test_cascading_caps_and_budget_exceeding_all_caps(table):
    sizes_df = table(
        SIZES_SCHEMA, [(1, "a", 10), (2, "b", 30), (3, None, 160), (4, "unwanted", 0)]
    )
    weights = named_weights({"a": 8, "b": 1, None: 1})
    for budget_ratio, null_source_target in ((1.0, 120.0), (9.0, 320.0)):
        targets_df = SourceMix.plan(sizes_df, weights, budget_ratio).sources.select(
            "source", "target"
        )
        assert dict(targets_df.collect()) == {
            "a": 20.0,
            "b": 60.0,
            None: null_source_target,
            "unwanted": 0.0,
        }
    with pytest.raises(ValueError, match="negative"):
        SourceMix.plan(sizes_df, named_weights({"a": -1}))


def test_sample_handles_edge_case_rows_and_empty_table(table):
    schema = "doc_id long, text string, source string, plan int, copies int"
    rows = [
        (i % 3 or None, text, None, 1, 9) for i, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    rows.append((5, "word " * 500_000, "long", 1, 9))
    docs_df = table(schema, rows)
    empty_df = table(schema, [])
    sizes_df = compute_document_sizes(docs_df)
    assert_same_rows(
        sizes_df.select("size").collect(), [(len(split_words(row[1])),) for row in rows]
    )
    mixed_df = SourceMix.plan(sizes_df, cyclic_weights([1]), budget_ratio=2).sample(
        docs_df
    )
    assert Counter(map(tuple, mixed_df.collect())) == Counter(rows * 2)
    assert (
        SourceMix.plan(compute_document_sizes(empty_df), cyclic_weights([1]))
        .sample(empty_df)
        .collect()
        == []
    )
