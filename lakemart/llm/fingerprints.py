"""Document fingerprints based on closed syncmers, using only DataFrame expressions.

A k-mer (k consecutive units) is a closed syncmer if its smallest s-mer is its first or its last
(Edgar, "Syncmers are more sensitive than minimizers", 2021). Selection depends only on the k-mer,
so a passage has the same anchors wherever it appears, and an edit changes only the anchors it
overlaps. About 2 in k - s + 1 k-mers are selected, and at least one in any k - s consecutive ones.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_size,
    coalesce,
    col,
    get,
    least,
    lit,
    map_from_entries,
    map_values,
    map_zip_with,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from lakemart.llm.corpus import text_or_empty

# Thai, kana and Han are written without spaces, so each character is a separate unit.
UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0E7F\u3040-\u9FFF"
WORD_UNIT_PATTERN = (
    rf"[^\x20\x09-\x0D{UNSPACED_SCRIPT_RANGES}]+|[{UNSPACED_SCRIPT_RANGES}]"
)
CHARACTER_UNIT_PATTERN = r"(?s)."


@dataclass(frozen=True)
class Syncmers:
    """Closed syncmers of ``k`` units with s-mers of ``s`` units; ``unit`` is the regex for a unit."""

    k: int = 5
    s: int = 2
    unit: str = WORD_UNIT_PATTERN

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k:
            raise ValueError("The inner runs must be shorter than k and not empty")

    def anchors(self, text: Column) -> Column:
        """Return the text's syncmers in order, each as a ``position`` in units and a 64-bit ``hash``.

        Text too short to have any, including null or empty text, gets one whole-text anchor at 0.
        """

        def hash_ngram(units: Column, start: Column, width: int) -> Column:
            return xxhash64(
                units[start], *(units[start + offset] for offset in range(1, width))
            )

        def get_ngram_starts(units: Column, width: int) -> Column:
            return sequence(lit(0), size(units) - width)

        def is_closed_syncmer(hashes: Column, start: Column) -> Column:
            last_offset = self.k - self.s
            boundary_min = least(hashes[start], hashes[start + last_offset])
            interior_hashes = [
                hashes[start + offset] for offset in range(1, last_offset)
            ]
            return (
                boundary_min <= least(*interior_hashes, lit(2**63 - 1))
                if interior_hashes
                else lit(True)
            )

        def make_anchor(position: Column, hash_value: Column) -> Column:
            return struct(position.alias("position"), hash_value.alias("hash"))

        def find_syncmers(units: Column) -> Column:
            smer_starts = get_ngram_starts(units, self.s)
            smer_hashes = transform(
                smer_starts, lambda start: hash_ngram(units, start, self.s)
            )
            syncmer_starts = let(
                smer_hashes,
                lambda hashes: F.filter(
                    get_ngram_starts(units, self.k),
                    lambda start: is_closed_syncmer(hashes, start),
                ),
            )
            return transform(
                syncmer_starts,
                lambda start: make_anchor(start, hash_ngram(units, start, self.k)),
            )

        def find_anchors_with_fallback(units: Column) -> Column:
            fallback = array(make_anchor(lit(0), xxhash64(units)))
            return let(
                when(size(units) >= self.k, find_syncmers(units)),
                lambda syncmers: when(array_size(syncmers) > 0, syncmers).otherwise(
                    fallback
                ),
            )

        units = regexp_extract_all(coalesce(text, lit("")), lit(self.unit), lit(0))
        return let(units, find_anchors_with_fallback)


def fingerprint_documents(
    docs_df: DataFrame, syncmers: Syncmers = Syncmers()
) -> DataFrame:
    """Add ``anchors`` and ``fingerprint`` columns computed from each row's full ``text``.

    Equal texts have equal fingerprints, and null text is treated as empty. Rows are processed
    independently of their ``doc_id``, with no shuffle. Other columns are preserved unless an
    output has the same name.
    """
    anchored_df = docs_df.withColumn("anchors", syncmers.anchors(text_or_empty()))
    return anchored_df.withColumn("fingerprint", fingerprint(col("anchors")))


def fingerprint(anchors: Column) -> Column:
    """Return the top 32 bits of each anchor hash, deduplicated and in ascending order."""
    truncated_hashes = transform(
        anchors, lambda anchor: shiftrightunsigned(anchor["hash"], 32)
    )
    return sort_array(array_distinct(truncated_hashes))


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as space-separated hexadecimal numbers."""
    return array_join(transform(fingerprint, lambda value: F.hex(value)), " ")


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints, an estimate of that of the k-mer sets."""
    intersection_size = size(array_intersect(left, right))
    return intersection_size / (size(left) + size(right) - intersection_size)


def matching_anchors(left: Column, right: Column) -> Column:
    """Return the ``position`` and ``other_position`` of each anchor shared by two texts.

    An anchor repeated in ``right`` is matched to its first occurrence there. Matches with the same
    offset between their positions belong to the same copied passage.
    """

    def map_first_positions(sorted_entries: Column) -> Column:
        first_entries = F.filter(
            sorted_entries,
            lambda entry, i: ~entry["hash"].eqNullSafe(
                get(sorted_entries, i - 1)["hash"]
            ),
        )
        return map_from_entries(first_entries)

    def index_by_hash(anchors: Column) -> Column:
        entries = transform(
            anchors,
            lambda anchor: struct(anchor["hash"].alias("hash"), anchor["position"]),
        )
        return let(sort_array(entries), map_first_positions)

    positions_by_hash = map_zip_with(
        index_by_hash(left),
        index_by_hash(right),
        lambda _, left_pos, right_pos: struct(
            left_pos.alias("position"), right_pos.alias("other_position")
        ),
    )
    matches = F.filter(
        map_values(positions_by_hash),
        lambda pair: (pair["position"] + pair["other_position"]).isNotNull(),
    )
    return sort_array(matches)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda uses it per element."""
    return transform(array(value), lambda bound: body(bound))[0]
