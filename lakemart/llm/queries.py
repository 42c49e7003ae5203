"""Queries that run each operator on a full corpus directory with production settings.

The directory contains ``documents.parquet`` (doc_id, text, lang, source, n_chars),
``pages.parquet`` (page_id, url, html) and ``labels.parquet`` (doc_id, quality).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from lakemart.llm import bpe, settings
from lakemart.llm.jaccard import JaccardJoin
from lakemart.llm.lines import drop_duplicate_lines
from lakemart.llm.mixing import compute_document_sizes
from lakemart.llm.passages import SubstringDedup
from lakemart.llm.pieces import get_tokenizer_path
from lakemart.llm.quality import CoTraining
from lakemart.llm.search import SearchIndex
from lakemart.llm.tables import load_document_metadata, read_table
from lakemart.llm.token_counts import count_tokens
from lakemart.llm.url_filters import filter_urls, create_rule_table


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text, metadata and combined quality probabilities and prediction."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return CoTraining().score(docs, load_document_metadata(docs, data_dir), labels)


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and matches at 90% Jaccard similarity of 3-word shingles."""
    return JaccardJoin(words=3, threshold=0.9).components(
        read_table(spark, data_dir, "documents")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts and a hash of its deduplicated text."""
    return drop_duplicate_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def exact_top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches in the corpus for each document with an id divisible by 100."""
    docs = read_table(spark, data_dir, "documents")
    queries = docs.filter("doc_id % 100 = 0").selectExpr("doc_id AS query_id", "text")
    return SearchIndex.build(docs).search(queries, k=10)


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's size and target, and its sampled word count."""
    sizes = compute_document_sizes(read_table(spark, data_dir, "documents"))
    return (
        settings.plan_mix(sizes)
        .allot(sizes)
        .selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "source",
            "copies",
        )
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context length."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(
        docs, get_tokenizer_path(settings.COUNTING_TOKENIZER)
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_tokens",
        f"n_tokens > {settings.CONTEXT_TOKENS} AS over_limit",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    return SubstringDedup().remove(read_table(spark, data_dir, "documents"))


def url_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, best matching rule and verdict, propagating blocks to aliases."""
    rules = create_rule_table(spark, settings.URL_RULES)
    page_verdicts = filter_urls(read_table(spark, data_dir, "pages"), rules)
    return page_verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "blocked_by"
    )


def byte_level_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    ranks_path = get_tokenizer_path(settings.ENCODING_RANKS)
    return bpe.encode(docs, ranks_path, packed=True, round_trip=True).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
