"""Line deduplication: removing menus, footers and other lines that many documents share."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    isnull,
    length,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from lakemart.llm.corpus import (
    ASCII_WHITESPACE,
    ascii_lower,
    text_or_empty,
    make_unique_column_name,
)
from lakemart.operators.combine import join_dimension
from lakemart.sources.scratch import ScratchTables, materialize


def drop_duplicate_lines(
    docs: DataFrame, min_documents: int = 3, min_length: int = 20
) -> DataFrame:
    """Remove duplicate lines from ``text`` and add ``n_lines`` (original count) and ``n_dropped``.

    Text is split on ``\\n`` and lines are compared by a normalized key (trimmed, ASCII lowercase).
    A key of at least ``min_length`` code points that appears in at least ``min_documents``
    documents is kept only in the one with the largest ``doc_id``, which retains all occurrences.

    Duplicate detection shuffles only 128-bit line hashes and positions. Each text is shuffled once
    to join it to its drop positions. Very common lines are partially aggregated in each task.

    Null or empty text counts as one empty line and yields an empty string, as does text whose
    lines are all removed. Rows that share an id count as one document, and each is cleaned. Rows
    with a null id are neither counted nor deduplicated. Other columns are preserved unless their
    names collide with the output columns.
    """
    text = text_or_empty()
    lines = split(text, "\n")
    row_key = struct(
        col("doc_id").cast("long").alias("id"), xxhash64(text).alias("version")
    )
    key_col = make_unique_column_name(docs, "row_key")
    dropped_col = make_unique_column_name(docs, "dropped")

    with ScratchTables() as scratch:
        doc_lines = docs.filter("doc_id IS NOT NULL").select(
            row_key.alias("row"), lines.alias("all")
        )
        line_hashes = scratch.store(_hash_lines(doc_lines, min_length))
        drop_positions = materialize(
            _find_positions_to_drop(line_hashes, min_documents).toDF(
                key_col, dropped_col
            )
        )

    joined = docs.withColumn(key_col, row_key).join(drop_positions, key_col, "left")
    cleaned = joined.withColumns(
        {
            "text": when(isnull(dropped_col), text).otherwise(
                _join_remaining_lines(lines, dropped_col)
            ),
            "n_lines": size(lines).cast("long"),
            "n_dropped": coalesce(array_size(dropped_col), lit(0)).cast("long"),
        }
    )
    return cleaned.drop(key_col, dropped_col)


def _hash_lines(doc_lines: DataFrame, min_length: int) -> DataFrame:
    stripped = doc_lines.select(
        "row", posexplode("all").alias("position", "line")
    ).select("row", "position", btrim("line", lit(ASCII_WHITESPACE)).alias("line"))
    keys = stripped.filter(length("line") >= min_length).select(
        "row", "position", ascii_lower(col("line")).alias("key")
    )
    return keys.selectExpr(
        "row", "position", "xxhash64(key) AS high", "xxhash64(1, key) AS low"
    )


def _find_positions_to_drop(line_hashes: DataFrame, min_documents: int) -> DataFrame:
    duplicates = (
        line_hashes.groupBy("high", "low")
        .agg(
            count_distinct("row.id").alias("documents"), F.max("row.id").alias("keeper")
        )
        .filter(col("documents") >= min_documents)
    )
    lines_to_drop = join_dimension(line_hashes, duplicates, ["high", "low"]).filter(
        "row.id <> keeper"
    )
    return lines_to_drop.groupBy("row").agg(collect_set("position"))


def _join_remaining_lines(lines: Column, dropped_col: str) -> Column:
    """Concatenate the lines in order, excluding the positions listed in ``dropped_col``."""

    def reassemble(parts: Column) -> Column:
        kept_positions = array_except(sequence(lit(0), size(parts) - 1), dropped_col)
        return array_join(
            transform(kept_positions, lambda position: parts[position]), "\n"
        )

    # Bind the lines to a lambda argument so the text is split once, not once per retained line.
    return transform(array(lines), reassemble)[0]
