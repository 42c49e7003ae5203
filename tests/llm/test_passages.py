import random
import re
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lakemart.llm import queries
from lakemart.llm.compact_windows import CompactWindows, compute_signature_intervals
from lakemart.llm.passages import SubstringDedup
from lakemart.llm.window_overlaps import (
    compute_max_overlaps,
    compute_thresholded_overlaps,
)
from lakemart.llm.words import FastHashedWords, HashedWords
from tests.comparison import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    load_documents,
    apply_random_edits,
    random_words,
    split_words,
)


def duplicate_word_positions(docs, width):
    """Return each document's word positions covered by an n-gram seen in an earlier document."""
    first_doc_ids, covered = {}, defaultdict(set)
    for doc_id in sorted(docs):
        words = split_words(docs[doc_id])
        for i in range(len(words) - width + 1):
            if (
                first_doc_ids.setdefault(hash(tuple(words[i : i + width])), doc_id)
                != doc_id
            ):
                covered[doc_id].update(range(i, i + width))
    return covered


def near_duplicate_word_positions(docs):
    """Return each document's word positions in matches of 50+ words, comparing all window pairs."""
    shingles = {}
    inverted_index = defaultdict(set)
    covered = defaultdict(set)
    for doc_id in sorted(docs):
        words = split_words(docs[doc_id])
        hashes = shingles[doc_id] = [
            hash(tuple(words[i : i + 5])) for i in range(len(words) - 4)
        ]
        for source_id, n_shared in Counter(
            other_id for h in hashes for other_id in inverted_index[h]
        ).items():
            if n_shared >= 41:
                covered[doc_id] |= matching_words(hashes, shingles[source_id])
        for h in hashes:
            inverted_index[h].add(doc_id)
    return covered


def matching_words(doc_shingles, source_shingles):
    common = set(doc_shingles) & set(source_shingles)
    matched_positions = set()
    word_positions = set()
    doc_windows, source_windows = (
        [
            Counter(filter(common.__contains__, shingles[i : i + 46]))
            for i in range(len(shingles) - 45)
        ]
        for shingles in (doc_shingles, source_shingles)
    )
    source_windows = [window for window in source_windows if window.total() >= 41]
    for i, window in enumerate(doc_windows):
        if window.total() >= 41 and any(
            (window & other).total() >= 41 for other in source_windows
        ):
            matched_positions.update(range(i, i + 46))
    for is_match, run in groupby(
        range(len(doc_shingles)), matched_positions.__contains__
    ):
        shared_positions = [i for i in run if doc_shingles[i] in common]
        if is_match and shared_positions[-1] - shared_positions[0] >= 45:
            word_positions.update(range(shared_positions[0], shared_positions[-1] + 5))
    return word_positions


def signatures(text):
    tokens = HashedWords.of(pa.array([text])).runs(5)
    bounds = np.array([0]), np.array([len(tokens) - 4])
    bands = (
        compute_signature_intervals(tokens, *bounds, 46, range(seed, seed + 2))
        for seed in (0, 2, 4)
    )
    return {signature for band in bands for signature in band[0]}


def removed_word_positions(row, docs):
    content = (docs[row.doc_id] or "").encode()
    starts = [word.start() for word in re.finditer(rb"[^\x20\x09-\x0D]+", content)]
    return {
        i
        for span in row.spans
        for i, start in enumerate(starts)
        if start in range(*span)
    }


def assert_valid_removals(result, docs, min_words):
    """Assert all exact duplicates are removed and removed text mostly occurs in earlier documents."""
    exact_matches = duplicate_word_positions(docs, min_words)
    shingle_matches = duplicate_word_positions(docs, 5)
    assert sorted(row.doc_id for row in result) == sorted(docs)
    source_ids = {source_id for row in result for source_id in row.source_ids}
    for row in result:
        assert row.shares_passage == (bool(row.spans) or row.doc_id in source_ids)
        content = (docs[row.doc_id] or "").encode()
        starts = [word.start() for word in re.finditer(rb"[^\x20\x09-\x0D]+", content)]
        removed = {
            i
            for span in row.spans
            for i, start in enumerate(starts)
            if start in range(*span)
        }
        assert exact_matches[row.doc_id] <= removed
        assert len(removed & shingle_matches[row.doc_id]) >= 0.85 * len(removed)
        assert not removed or (
            len(removed) >= min_words and max(row.source_ids) < row.doc_id
        )
        remaining = [
            word
            for i, word in enumerate(split_words(docs[row.doc_id]))
            if i not in removed
        ]
        assert split_words(row.text) == remaining
        assert len(row.text.encode()) + row.removed_bytes == len(content)


def test_removes_all_and_only_duplicate_passages_from_corpus(spark, medium_data):
    result = queries.substring_dedup(spark, medium_data).collect()
    assert_valid_removals(result, load_documents(medium_data), 50)


@pytest.mark.parametrize("min_words", [20, 50])
def test_removes_duplicates_in_large_cluster_of_edited_copies(corpus, min_words):
    rng = random.Random(min_words)
    base = random_words(rng, 150)
    texts = [apply_random_edits(rng, base, rng.randrange(25)) for _ in range(150)]
    texts += [
        random_words(rng, 30) + rng.choice(texts)[40:95] + random_words(rng, 9)
        for _ in range(100)
    ]
    texts += [["la"] * 300, ["la"] * 70, ["ti", "ta"] * 200, ["ta", "ti"] * 30]
    docs = dict(enumerate([*map(" ".join, texts), *EDGE_CASE_TEXTS]))
    result = SubstringDedup(min_words).remove(corpus(docs.items())).collect()
    assert_valid_removals(result, docs, min_words)


def test_detects_passages_with_substituted_words(corpus):
    rng = random.Random(1)
    docs = {}
    for doc_id in range(100):
        passage = random_words(rng, 120)
        changed = [
            f"new{doc_id}" if i in (35, 80) else word for i, word in enumerate(passage)
        ]
        docs[doc_id] = " ".join(random_words(rng, 60) + passage + random_words(rng, 60))
        docs[1000 + doc_id] = " ".join(
            random_words(rng, 25) + changed + random_words(rng, 90)
        )
    result = SubstringDedup().passages(corpus(docs.items())).collect()
    for row in result:
        words = docs[row.doc_id][row.start : row.stop].split()
        n_shingles = len(words) - 4
        changed = 5 * words.count(f"new{row.source_id}")
        assert row.doc_id == 1000 + row.source_id
        assert row.similarity == pytest.approx(
            (n_shingles - changed) / (n_shingles + changed)
        )
    # Signature matching is probabilistic, so it can miss a passage's boundaries or its interior.
    assert len({row.doc_id for row in result}) >= 98
    assert sum(row.similarity == pytest.approx(106 / 126) for row in result) >= 85


@pytest.mark.parametrize("line_words", [40, 47])
def test_near_duplicates_adjacent_to_boilerplate(corpus, line_words):
    rng = random.Random(line_words)
    boilerplate = random_words(rng, line_words)
    texts = [
        random_words(rng, 30) + boilerplate + random_words(rng, 30) for _ in range(40)
    ]
    for pair_id in range(60):
        suffix = random_words(rng, 9)
        texts += [
            [*boilerplate, f"one{pair_id}", *suffix],
            [*boilerplate, f"other{pair_id}", *suffix],
        ]
    docs = dict(enumerate(map(" ".join, texts)))
    expected = near_duplicate_word_positions(docs)
    duplicate_ids = range(41, len(docs), 2)
    colliding_ids = {
        i for i in duplicate_ids if signatures(docs[i]) & signatures(docs[i - 1])
    }
    assert all(expected[i] for i in duplicate_ids) and len(colliding_ids) >= 50
    for row in SubstringDedup().remove(corpus(docs.items())).collect():
        if row.spans or row.doc_id in colliding_ids:
            assert removed_word_positions(row, docs) == expected[row.doc_id]


def test_finds_single_matching_source_among_many_candidates(corpus):
    rng = random.Random(5)
    passage = random_words(rng, 50)
    fragments = passage[:38], passage[12:]
    texts = [
        random_words(rng, 20) + fragments[i % 2] + random_words(rng, 20)
        for i in range(400)
    ]
    texts += [
        passage,
        *([*passage[:pos], "new", *passage[pos + 1 :]] for pos in range(8, 45, 6)),
    ]
    docs = dict(enumerate(map(" ".join, texts)))
    expected = near_duplicate_word_positions(docs)
    result = SubstringDedup().remove(corpus(docs.items())).collect()
    assert [
        row.doc_id
        for row in result
        if removed_word_positions(row, docs) != expected[row.doc_id]
    ] == []


def test_large_cluster_with_recurring_edits_avoids_all_pairs_comparison(corpus):
    base = random_words(random.Random(7), 130)
    edit_positions = (60, 75, 90)

    def make_variant(edits):
        return " ".join(edits.get(pos, word) for pos, word in enumerate(base))

    texts = [make_variant({}), *(make_variant({3: f"own{i}"}) for i in range(200))]
    # Each edit in the final variants occurs in an earlier variant, but never two of them together.
    texts += [
        make_variant({pos: f"late{i}"}) for i in range(40) for pos in edit_positions
    ]
    texts += [
        make_variant(dict.fromkeys(edit_positions, f"late{i}")) for i in range(40)
    ]
    docs = dict(enumerate(texts))
    result = SubstringDedup().remove(corpus(docs.items())).collect()
    assert_valid_removals(result, docs, 50)
    assert max(len(row.source_ids) for row in result) < 100
    last_row = max(result, key=lambda row: row.doc_id)
    related_docs = {
        doc_id: docs[doc_id]
        for doc_id in docs
        if doc_id == 0 or "late39" in docs[doc_id]
    }
    assert (
        removed_word_positions(last_row, docs)
        == near_duplicate_word_positions(related_docs)[last_row.doc_id]
    )


def test_near_duplicates_with_runs_of_frequent_words(corpus):
    rng = random.Random(6)
    texts = [
        [word for word in rng.sample("abcdef", 2) for _ in range(rng.randrange(25, 40))]
        for _ in range(60)
    ]
    docs = dict(enumerate(map(" ".join, texts)))
    expected = near_duplicate_word_positions(docs)
    result = SubstringDedup().remove(corpus(docs.items())).collect()
    assert [
        row.doc_id
        for row in result
        if expected[row.doc_id] - removed_word_positions(row, docs)
    ] == []


@pytest.mark.parametrize("length", [50, 150])
def test_most_near_duplicates_at_threshold_are_detected_and_fully_removed(
    corpus, length
):
    rng, docs = random.Random(length), {}
    for doc_id in range(300):
        words = random_words(rng, length)
        variant = ["new" if i % 50 == 25 else word for i, word in enumerate(words)]
        docs[doc_id], docs[1000 + doc_id] = " ".join(words), " ".join(variant)
    expected = near_duplicate_word_positions(docs)
    result = (
        SubstringDedup()
        .remove(corpus(docs.items()))
        .filter("removed_bytes > 0")
        .collect()
    )
    assert len(result) >= 0.9 * sum(map(bool, expected.values())) == 270
    assert [
        row.doc_id
        for row in result
        if removed_word_positions(row, docs) != expected[row.doc_id]
    ] == []


def test_long_near_duplicates_matching_only_at_window_level(corpus):
    rng, docs = random.Random(4), {}
    for step in (30, 35, 40):
        words = random_words(rng, 1000)
        variant = [
            "new" if i % step == step // 2 else word for i, word in enumerate(words)
        ]
        docs[step], docs[100 + step] = " ".join(words), " ".join(variant)
    for row in SubstringDedup().remove(corpus(docs.items())).collect():
        assert row.shares_passage
        if row.doc_id < 100:
            assert row.text == docs[row.doc_id]
        else:
            assert len(split_words(row.text)) < 50


@given(*[st.lists(st.integers(0, 5), min_size=6, max_size=30)] * 2, st.integers(1, 6))
def test_max_overlaps_match_brute_force(doc_tokens, source_tokens, width):
    doc_windows, source_windows = (
        [Counter(tokens[i : i + width]) for i in range(len(tokens) - width + 1)]
        for tokens in (doc_tokens, source_tokens)
    )
    expected = [
        max((window & other).total() for other in source_windows)
        for window in doc_windows
    ]
    assert compute_max_overlaps(doc_tokens, source_tokens, width).tolist() == expected


@given(
    *[st.lists(st.integers(0, 14), min_size=6, max_size=30)] * 2,
    st.integers(1, 6),
    st.data(),
)
def test_thresholded_overlaps_keep_only_maxima_meeting_threshold(
    doc_tokens, source_tokens, width, data
):
    threshold = data.draw(st.integers(1, width))
    max_overlaps = compute_max_overlaps(doc_tokens, source_tokens, width)
    actual = compute_thresholded_overlaps(
        np.array(doc_tokens), np.array(source_tokens), width, threshold
    )
    assert actual.tolist() == [
        overlap if overlap >= threshold else 0 for overlap in max_overlaps
    ]


@given(
    st.lists(st.lists(st.sampled_from(["a", "A", "é", "\0", " ", "b" * 7, "b" * 24])))
)
def test_fast_and_standard_hashes_distinguish_the_same_words(texts):
    texts = pa.array(map("".join, texts), pa.string())
    standard = HashedWords.of(texts).hashes.tolist()
    fast = FastHashedWords.of(texts).hashes.tolist()
    assert (
        len(set(standard))
        == len(set(fast))
        == len(set(zip(standard, fast, strict=True)))
    )


def test_reports_byte_offsets_and_ignores_short_or_intra_document_duplicates(corpus):
    passage = [f"wörd{i}" for i in range(50)]
    text = " ".join(passage)
    short_text = " ".join(passage[:49])
    repetitive_text = " ".join(random_words(random.Random(2), 80) * 3)
    rows = [
        (1, text),
        (2, f"é {text.replace('w', 'W')}\nend"),
        (3, f"{short_text} x y z"),
        (4, repetitive_text),
    ]
    result_df = SubstringDedup().passages(corpus(rows))
    assert result_df.collect() == [(2, 3, 3 + len(text.encode()), 1, 1.0)]


def test_very_long_texts(corpus):
    words = random_words(random.Random(3), 300_000)
    rows = [
        (1, words),
        (2, ["own", *words[1000:250_000]]),
        (3, ["o"] * 300_000),
        (4, ["o"] * 999),
    ]
    result = (
        SubstringDedup()
        .remove(corpus((i, " ".join(doc_words)) for i, doc_words in rows))
        .collect()
    )
    lengths = {row.doc_id: len(split_words(row.text)) for row in result}
    assert lengths == {1: 300_000, 2: 1, 3: 300_000, 4: 0}


def test_edge_case_rows_and_empty_table(table):
    schema = "doc_id long, text string, spans int, start int"
    text = "word " * 60
    rows = [(1, text, 0, 0), (1, text, 0, 0), (None, text, 0, 0), (2, None, 0, 0)]
    expected = [(1, False, 0, [], [], text), (2, False, 0, [], [], "")]
    assert_same_rows(SubstringDedup().remove(table(schema, rows)).collect(), expected)
    assert SubstringDedup().remove(table(schema, [])).collect() == []


@given(st.lists(st.integers(0, 6), max_size=30), st.integers(1, 6))
def test_each_subsequence_maps_to_one_window_with_its_minimum_as_pivot(values, width):
    hashes = np.array(values, np.uint64) << np.uint64(32)
    windows = CompactWindows.of(hashes, np.array([0]), np.array([len(values)]), width)
    for start in range(len(values)):
        for stop in range(start + width, len(values) + 1):
            contains_span = (windows.left <= start) & (stop <= windows.right)
            (pivot,) = windows.pivot[
                contains_span & (start <= windows.pivot) & (windows.pivot < stop)
            ]
            assert values[pivot] == min(values[start:stop])


@given(st.lists(st.integers(0, 3), max_size=60), st.integers(1, 4))
def test_equal_passages_have_equal_signatures(values, width):
    bounds = np.array([0]), np.array([len(values)])
    intervals = compute_signature_intervals(
        np.array(values, np.uint64), *bounds, width, range(2)
    )
    window_signatures = [
        (i, sig) for sig, first, last in zip(*intervals) for i in range(first, last + 1)
    ]
    assert [i for i, _ in window_signatures] == list(range(len(values) - width + 1))
    seen = {}
    assert all(
        seen.setdefault(frozenset(values[i : i + width]), sig) == sig
        for i, sig in window_signatures
    )
