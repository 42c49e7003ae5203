"""Text and metadata feature views used to train the document quality classifiers."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    col,
    collect_set,
    explode,
    lit,
    log2,
    pmod,
    regexp_count,
    regexp_extract,
    rint,
    signum,
    size,
    split,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from lakemart.functions.text import quoted
from lakemart.llm import links
from lakemart.llm.words import (
    HashedWords,
    counts_to_offsets,
    offsets_to_range_ids,
    count_values_by_range,
)
from lakemart.llm.workers import (
    Batches,
    chunk_batches,
    map_batches,
    packed_array,
    unpack,
)

WORD_BUCKETS = 64
METADATA_BUCKETS = 256

# Letters, digits, control and non-ASCII bytes are grouped; other ASCII bytes get a class each.
ALPHANUMERIC_BYTE_GROUPS = (
    range(ord("a"), ord("z") + 1),
    range(ord("A"), ord("Z") + 1),
    range(48, 58),
)
OTHER_BYTE_GROUPS = (
    (*range(9), *range(14, 32), 127),
    range(128, 192),
    range(192, 224),
    range(224, 256),
)
NUM_WORD_STATISTICS = 7


def _build_byte_classes() -> np.ndarray:
    classes = np.arange(256)
    for byte_group in (*ALPHANUMERIC_BYTE_GROUPS, *OTHER_BYTE_GROUPS):
        classes[list(byte_group)] = byte_group[0]
    return np.unique(classes, return_inverse=True)[1]


BYTE_CLASSES = _build_byte_classes()
NUM_TEXT_FEATURES = BYTE_CLASSES.max() + 1 + WORD_BUCKETS + NUM_WORD_STATISTICS


def build_text_view(texts: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and packed ``content`` features for each full text."""

    def extract_features(batches: Batches) -> Iterator[dict]:
        for chunk in chunk_batches(batches):
            words = HashedWords.of(chunk["text"])
            features = _extract_content_features(chunk["text"], words).astype(
                np.float16
            )
            packed = packed_array(
                features.ravel(), np.arange(len(chunk) + 1) * NUM_TEXT_FEATURES
            )
            yield {
                "doc_id": chunk["doc_id"],
                "n_words": words.counts,
                "content": packed,
            }

    return map_batches(
        texts, extract_features, "doc_id long, n_words long, content binary"
    )


def build_metadata_view(metadata: DataFrame) -> DataFrame:
    """Hash all metadata columns and collect the features into ``traits`` for each ``doc_id``.

    Numbers are binned by order of magnitude, other types are hashed by value, and nulls are skipped.
    """

    def hash_feature(name: str, data_type: object) -> Column:
        value = col(quoted(name))
        if isinstance(data_type, NumericType):
            number = value.cast("double")
            value = signum(number) * rint(log2(1 + F.abs(number)))
        bucket = pmod(xxhash64(lit(name), value.cast("string")), lit(METADATA_BUCKETS))
        return when(value.isNotNull(), bucket.cast("int"))

    features = [
        hash_feature(field.name, field.dataType)
        for field in metadata.schema
        if field.name != "doc_id"
    ]
    exploded = explode(array(lit(None).cast("int"), *features)).alias("trait")
    doc_features = metadata.select(col("doc_id").cast("long"), exploded).dropna()
    return doc_features.groupBy("doc_id").agg(collect_set("trait").alias("traits"))


def extract_page_metadata(pages: DataFrame) -> DataFrame:
    """Return each page's ``doc_id`` with features from its ``url`` and ``html`` title and links."""
    url = col("url")
    title = regexp_extract("html", r"(?i)<title\b[^<>]*>([^<]*)", 1)
    page_features = pages.select(
        "doc_id",
        links.host(url).alias("host"),
        regexp_count(links.path(url), lit("/")).alias("path_depth"),
        url.contains("?").alias("has_query"),
        regexp_count("html", lit("<a ")).alias("n_links"),
        title.alias("title"),
    )
    title_words = split("title", " ")
    return page_features.withColumns(
        {
            "top_domain": substring_index("host", ".", -1),
            "title_capitals": regexp_count("title", lit(r"\p{Lu}")),
            "title_symbols": regexp_count("title", lit(r"[^\p{L}\p{N}\s.,]")),
            "title_repeats": array_size(title_words)
            - size(array_distinct(title_words)),
        }
    ).drop("title")


def content_matrix(packed: pa.Array) -> np.ndarray:
    """Unpack a ``content`` column into a feature matrix with one row per document."""
    return (
        unpack(packed, np.float16)[0].reshape(-1, NUM_TEXT_FEATURES).astype(np.float64)
    )


def trait_matrix(traits: pa.Array) -> np.ndarray:
    """Encode a ``traits`` column as a multi-hot matrix with one row per document."""
    matrix = np.zeros((len(traits), METADATA_BUCKETS))
    row_indices = offsets_to_range_ids(
        counts_to_offsets(traits.value_lengths().fill_null(0).to_numpy())
    )
    matrix[row_indices, traits.flatten().to_numpy()] = 1
    return matrix


def _extract_content_features(texts: pa.Array, words: HashedWords) -> np.ndarray:
    """Compute byte class and hashed word frequencies, plus length and repetition statistics."""
    text_bytes, byte_offsets = unpack(texts)
    n_words = np.maximum(words.counts, 1)
    buckets = (words.hashes % np.uint64(WORD_BUCKETS)).view(np.int64)
    _, term_freqs, offsets = count_values_by_range(words.hashes, words.offsets)
    max_term_freq = np.ones(len(texts), np.int64)
    np.maximum.at(max_term_freq, offsets_to_range_ids(offsets), term_freqs)

    def compute_duplicate_ngram_ratio(n: int) -> np.ndarray:
        n_distinct = np.diff(count_values_by_range(words.runs(n), words.offsets)[2])
        return (words.counts - n_distinct) / n_words

    doc_indices = offsets_to_range_ids(words.offsets)
    is_adjacent_repeat = (words.hashes[1:] == words.hashes[:-1]) & (
        doc_indices[1:] == doc_indices[:-1]
    )
    statistics = [
        np.log(n_words) / 10,
        np.log1p(np.diff(byte_offsets) / n_words) / 2,
        (words.counts - np.diff(offsets)) / n_words,
        compute_duplicate_ngram_ratio(2),
        compute_duplicate_ngram_ratio(5),
        (max_term_freq - 1) / n_words,
        np.bincount(doc_indices[1:][is_adjacent_repeat], minlength=len(texts))
        / n_words,
    ]
    byte_proportions = _class_proportions(
        BYTE_CLASSES[text_bytes], byte_offsets, BYTE_CLASSES.max() + 1
    )
    word_proportions = _class_proportions(buckets, words.offsets, WORD_BUCKETS)
    return np.column_stack((np.sqrt(byte_proportions), word_proportions, *statistics))


def _class_proportions(
    classes: np.ndarray, offsets: np.ndarray, n_classes: int
) -> np.ndarray:
    sizes = np.diff(offsets)
    counts = np.bincount(
        offsets_to_range_ids(offsets) * n_classes + classes,
        minlength=len(sizes) * n_classes,
    )
    return counts.reshape(-1, n_classes) / np.maximum(sizes, 1)[:, None]
