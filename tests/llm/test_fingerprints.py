import random

import pytest
from pyspark.sql.functions import col, xxhash64

from lakemart.llm.fingerprints import (
    CHARACTER_UNIT_PATTERN,
    Syncmers,
    fingerprint,
    fingerprint_documents,
    fingerprint_similarity,
    matching_anchors,
)
from tests.comparison import executed_plan
from tests.llm.texts import EDGE_CASE_TEXTS, random_words


@pytest.mark.parametrize(
    "syncmers", [Syncmers(), Syncmers(3, 2), Syncmers(12, 4, CHARACTER_UNIT_PATTERN)]
)
def test_anchors_match_closed_syncmers(corpus, table, syncmers):
    text = " ".join(random_words(random.Random(0), 300, vocabulary=6)) + " 😀\n"
    tokens = list(text) if syncmers.unit == CHARACTER_UNIT_PATTERN else text.split()

    def hash_ngrams(n):
        ngrams = [(tokens[start : start + n],) for start in range(len(tokens) - n + 1)]
        hashes_df = table("run array<string>", ngrams).select(xxhash64("run"))
        return [value for (value,) in hashes_df.collect()]

    smer_hashes = hash_ngrams(syncmers.s)
    span = syncmers.k - syncmers.s
    expected = [
        (start, kmer_hash)
        for start, kmer_hash in enumerate(hash_ngrams(syncmers.k))
        if min(smer_hashes[start : start + span + 1])
        in (smer_hashes[start], smer_hashes[start + span])
    ]
    assert (
        fingerprint_documents(corpus([(1, text)]), syncmers).first().anchors == expected
    )


def test_shifted_passage_preserves_anchors(table):
    rng = random.Random(1)
    passage = random_words(rng, 500)
    texts = (
        random_words(rng, 30) + passage + random_words(rng, 470),
        random_words(rng, 500) + passage,
    )
    pair_df = table("one string, other string", [tuple(map(" ".join, texts))])
    left_anchors, right_anchors = (
        Syncmers().anchors(col(name)) for name in pair_df.columns
    )
    matches, pair_similarity, self_similarity = pair_df.select(
        matching_anchors(left_anchors, right_anchors),
        fingerprint_similarity(fingerprint(left_anchors), fingerprint(right_anchors)),
        fingerprint_similarity(fingerprint(left_anchors), fingerprint(left_anchors)),
    ).first()
    assert {right_pos - left_pos for left_pos, right_pos in matches} == {470}
    positions = [left_pos for left_pos, _ in matches]
    assert max(b - a for a, b in zip([29, *positions], [*positions, 526])) <= 3
    assert pair_similarity == pytest.approx(1 / 3, abs=0.05) and self_similarity == 1


def test_text_without_spaces_has_anchors_throughout(corpus):
    text = "".join(map(chr, random.Random(2).choices(range(0x4E00, 0x5E00), k=400)))
    assert len(fingerprint_documents(corpus([(1, text)])).first().anchors) > 150


def test_handles_edge_case_long_and_duplicate_documents(table):
    schema = "doc_id long, text string, anchors int"
    texts = [*EDGE_CASE_TEXTS, " ".join(random_words(random.Random(3), 200_000))]
    result_df = fingerprint_documents(
        table(schema, [(None, text, 1) for text in texts * 2])
    )
    fingerprints = [
        row.fingerprint for row in result_df.select("fingerprint").collect()
    ]
    assert fingerprints[: len(texts)] == fingerprints[len(texts) :]
    assert fingerprints[0] == fingerprints[1] and all(fingerprints)
    assert len(fingerprints[-1]) == pytest.approx(100_000, rel=0.02)
    assert fingerprint_documents(table(schema, [])).collect() == []


def test_plan_has_no_python_udf_or_shuffle(spark, small_data):
    docs_df = spark.read.parquet(f"{small_data}/documents.parquet")
    plan = executed_plan(fingerprint_documents(docs_df))
    assert "Python" not in plan and "Exchange" not in plan
