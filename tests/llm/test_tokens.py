import hashlib
import random
import sys
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from lakemart.llm import bpe, queries
from lakemart.llm.pieces import SPLIT_PATTERN, get_tokenizer_path
from lakemart.llm.settings import COUNTING_TOKENIZER, ENCODING_RANKS
from lakemart.llm.token_counts import count_tokens
from tests.comparison import assert_same_rows
from tests.llm.texts import EDGE_CASE_TEXTS, load_documents

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


@cache
def library_encoding(name=ENCODING_RANKS):
    ranks = bpe.read_ranks(Path(get_tokenizer_path(name)).read_bytes())
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def reference_token_counts(texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(COUNTING_TOKENIZER))
    non_null_texts = [text or "" for text in texts]
    return map(len, tokenizer.encode_batch(non_null_texts, add_special_tokens=False))


def make_stress_texts():
    """Return edge cases, very long pre-tokens, and diverse code points interleaved with contractions."""
    rng = random.Random(0)
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, sys.maxunicode, 97),
    ]
    return [
        *EDGE_CASE_TEXTS,
        *(
            "a" * 50_001,
            " " * 5000 + "x",
            "-" * 9999,
            "".join(rng.choices("aeinrst", k=30_000)),
        ),
        *(
            "".join(f"{chr(code_point)}'s" for code_point in code_points[i::20])
            for i in range(20)
        ),
    ]


def test_corpus_token_counts_match_reference(spark, medium_data):
    docs = load_documents(medium_data)
    expected = [
        (doc_id, len(text.encode()), count, count > 1024)
        for (doc_id, text), count in zip(
            docs.items(), reference_token_counts(docs.values())
        )
    ]
    assert_same_rows(queries.token_counts(spark, medium_data).collect(), expected)


def test_stress_text_token_counts_match_reference(corpus):
    texts = make_stress_texts()
    result_df = count_tokens(
        corpus(enumerate(texts)), get_tokenizer_path(COUNTING_TOKENIZER)
    )
    assert_same_rows(
        result_df.select("doc_id", "n_tokens").collect(),
        enumerate(reference_token_counts(texts)),
    )


def test_rejects_non_byte_level_tokenizers(corpus):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(corpus([]), get_tokenizer_path("word_bpe_49k.json"))


def test_corpus_encoding_matches_tiktoken(spark, medium_data):
    expected = []
    for doc_id, text in load_documents(medium_data).items():
        token_ids = np.array(library_encoding().encode_ordinary(text), "<u4")
        digests = (
            hashlib.sha256(content).hexdigest()
            for content in (token_ids, text.encode())
        )
        expected.append((doc_id, len(token_ids), *digests))
    assert_same_rows(queries.byte_level_bpe(spark, medium_data).collect(), expected)


@pytest.mark.parametrize("name", [ENCODING_RANKS, "byte_bpe_50k.tiktoken"])
def test_stress_text_encoding_matches_tiktoken_and_round_trips(corpus, name):
    path = get_tokenizer_path(name)
    for row in bpe.decode(
        bpe.encode(corpus(enumerate(make_stress_texts())), path), path
    ).collect():
        assert row.token_ids == library_encoding(name).encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()


@settings(max_examples=300)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", max_size=40),
)
def test_merges_match_tiktoken_for_arbitrary_ranks(tokens, text):
    ranks = BYTE_VOCAB | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    reference = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    (packed,) = bpe.BpeCodec(ranks).encode(pa.array([text])).to_pylist()
    assert np.frombuffer(packed, "<u4").tolist() == reference.encode_ordinary(text)


def test_duplicate_rows_column_name_collisions_and_empty_tables(table):
    schema = "doc_id long, text string, n_tokens string, encoded int"
    docs_df = table(
        schema, [(1, "a", "old", 7), (1, "a", "old", 7), (None, None, None, None)]
    )
    tokenizer_path = get_tokenizer_path(COUNTING_TOKENIZER)
    ranks_path = get_tokenizer_path(ENCODING_RANKS)
    expected_counts = [(1, "a", 1, 7, 1), (1, "a", 1, 7, 1), (None, None, 0, None, 0)]
    assert_same_rows(count_tokens(docs_df, tokenizer_path).collect(), expected_counts)
    expected_encodings = [
        (1, "a", 1, 7, [64]),
        (1, "a", 1, 7, [64]),
        (None, None, 0, None, []),
    ]
    assert_same_rows(bpe.encode(docs_df, ranks_path).collect(), expected_encodings)
    assert count_tokens(table(schema, []), tokenizer_path).collect() == []
    assert (
        bpe.decode(bpe.encode(table(schema, []), ranks_path), ranks_path).collect()
        == []
    )


def test_decoding_of_packed_null_and_unknown_ids(table):
    ranks_path = get_tokenizer_path(ENCODING_RANKS)
    packed_df = table("token_ids binary", [(b"@\0\0\0A\0\0\0",), (None,)])
    assert [row.decoded for row in bpe.decode(packed_df, ranks_path).collect()] == [
        b"ab",
        b"",
    ]
    assert (
        bpe.decode(table("token_ids array<int>", [(None,)]), ranks_path).first().decoded
        == b""
    )
    with pytest.raises(PythonException):
        bpe.decode(table("token_ids array<int>", [([10**6],)]), ranks_path).collect()
