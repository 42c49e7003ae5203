"""Synthetic test texts and helpers for comparing job output with reference SQL on a corpus."""

import random
import re

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.comparison import SPARK_TYPES, assert_same_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "a",
    "It's   we'll  I'M\n\n\nok \u00a0\u2003x\x1c\x85 y\r\n",
    "İstanbul ǅ ß ẞ Σίσυφος e\u0301 👩‍👩‍👧‍👦 🇧🇷",
    "日本語のテキスト、句読点つき。ภาษาไทย 한국어 العربية",
    "before<|endoftext|>after <|endoftext|><|endoftext|> <|endoftext",
    "\x00\x01 nul\x00led \ufeff \ufffd \U0010ffff",
    "new\u088fletters a\U000323b0b 1\U00011de02",
    "1234567890 3.14 1e-9 ½ ²",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def random_words(rng: random.Random, length: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of the words with random substitutions, insertions and deletions."""
    result = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(result))
        result[index : index + rng.randrange(2)] = random_words(rng, rng.randrange(2))
    return result


def load_documents(data_dir: str) -> dict[int, str]:
    columns = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns["text"]))


def assert_matches_corpus_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM read_parquet('{data_dir}/documents.parquet')"
    )
    expected = connection.sql(sql)
    expected_types = [SPARK_TYPES[str(duckdb_type)] for duckdb_type in expected.types]
    assert actual_df.dtypes == list(zip(expected.columns, expected_types, strict=True))
    assert_same_rows(actual_df.collect(), expected.fetchall())
