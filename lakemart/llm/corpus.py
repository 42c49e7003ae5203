"""Shared corpus helpers for word splitting, case folding, and handling nulls and duplicate ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    max_by,
    octet_length,
    regexp_count,
    struct,
    to_json,
    translate,
    when,
)

from lakemart.operators.combine import prefilter_by_key

# Words are separated by these characters, and only A to Z count as upper case.
ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    # translate() is slow, so use lower() for pure ASCII text, where the two are equivalent.
    return when(octet_length(text) == length(text), lower(text)).otherwise(
        translate(text, ASCII_UPPERCASE, ASCII_UPPERCASE.lower())
    )


def word_count(text: Column) -> Column:
    """Return the number of words, or 0 for null text."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def get_texts_by_id(docs_df: DataFrame) -> DataFrame:
    """Return exactly one non-null ``text`` per ``doc_id``, for cross-document operators.

    Null text is treated as empty. Rows with a null id cannot be referenced and are dropped.
    Duplicate ids are resolved by keeping the lexicographically greatest text. Ids are checked for
    duplicates first, to avoid shuffling the texts when ids are already unique.
    """
    texts_df = docs_df.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    texts_df = texts_df.filter("doc_id IS NOT NULL")
    if has_duplicate_ids(texts_df):
        return texts_df.groupBy("doc_id").agg(F.max("text").alias("text"))
    return texts_df


def deduplicate_by_id(docs_df: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id`` as :func:`get_texts_by_id` does, preserving all columns."""
    valid_df = docs_df.filter("doc_id IS NOT NULL")
    if not has_duplicate_ids(valid_df):
        return valid_df
    row = struct("*")
    ranked_df = valid_df.select(
        row.alias("row"), struct(text_or_empty(), to_json(row)).alias("rank")
    )
    return (
        ranked_df.groupBy("row.doc_id")
        .agg(max_by("row", "rank").alias("row"))
        .select("row.*")
    )


def has_duplicate_ids(docs_df: DataFrame) -> bool:
    return not docs_df.groupBy("doc_id").count().filter("count > 1").isEmpty()


def join_wide_table(
    df: DataFrame,
    wide_df: DataFrame,
    join_key: str = "doc_id",
    keys: DataFrame | None = None,
) -> DataFrame:
    """Join to a table of wide rows, such as texts, prefiltering it by key to reduce the shuffle.

    Both sides grow with the corpus, so neither is ever broadcast. ``df`` is read twice unless
    ``keys`` provides a cheaper DataFrame with the same join keys.
    """
    prefiltered_df = prefilter_by_key(
        wide_df, df if keys is None else keys, col(join_key)
    )
    return df.hint("merge").join(prefiltered_df, join_key)


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
