"""Word shingle sets and prefix filtering to generate candidates for a set similarity join.

A set's *slack* is the maximum number of its tokens that a matching set can lack. Under any global
token order, two similar sets must share a token in their prefixes of length slack + 1 (the *probe*
tokens). The order used here starts with a fixed fraction of the hash space, sorted by ascending
exact document frequency, followed by the remaining hashes. It affects performance, not results.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    row_number,
)

from lakemart.llm.corpus import join_wide_table
from lakemart.llm.words import HashedWords, counts_to_offsets, concat_ranges
from lakemart.llm.workers import (
    Batches,
    chunk_batches,
    list_array,
    map_batches,
    packed_array,
)
from lakemart.operators.combine import join_dimension
from lakemart.sources.scratch import ScratchTables

# Extra fraction of the hash space counted beyond the slack, so probes can avoid frequent tokens.
SPARE_SHARE = 0.15


@dataclass(frozen=True)
class CandidateSets:
    """Similarity join candidates. Each distinct set is identified by its lowest ``doc_id``.

    Attributes:
        sizes: ``doc_id`` and ``n_shingles`` of every document.
        members: ``doc_id``, ``set_id`` and the number of documents with that set (``copies``).
        probes: ``set_id``, ``n_shingles``, each shared probe ``token`` and the number of sets that
            probe with it (``probers``).
    """

    sizes: DataFrame
    members: DataFrame
    probes: DataFrame


@dataclass(frozen=True)
class ShingleSets:
    """The sets of ``words``-word shingles for texts with unique ids."""

    texts: DataFrame
    words: int
    threshold: Fraction

    def candidates(self, scratch: ScratchTables) -> CandidateSets:
        profiles = scratch.store(self._profiles())
        counts = scratch.store(_count_tokens(profiles))
        singleton_counts = counts.filter("doc_id IS NOT NULL").select("doc_id", "count")
        # Prune documents with more unshared tokens than their slack, since they cannot match.
        candidate_docs = (
            profiles.join(singleton_counts, "doc_id", "left")
            .filter(
                (col("n_shingles") > 0) & (coalesce("count", lit(0)) <= self._slack())
            )
            .select("doc_id", "digest")
        )
        set_aggs = expr("min(doc_id) AS set_id"), expr("count(*) AS copies")
        with_set_ids = join_dimension(
            candidate_docs, candidate_docs.groupBy("digest").agg(*set_aggs), "digest"
        )
        members = scratch.store(with_set_ids.drop("digest"))

        distinct_sets = join_wide_table(members.filter("doc_id = set_id"), profiles)
        probes = scratch.store(self._probes(distinct_sets, counts))
        probe_counts = probes.groupBy("token").agg(expr("count(*) AS probers"))
        shared_probes = scratch.store(
            join_dimension(probes, probe_counts.filter("probers > 1"), "token")
        )
        return CandidateSets(
            profiles.select("doc_id", "n_shingles"), members, shared_probes
        )

    def with_shingles(self, df: DataFrame) -> DataFrame:
        """Add a packed ``shingles`` column with the full shingle set for each row's ``doc_id``."""
        shingle_size = self.words
        input_columns = df.columns

        def add_shingles(batches: Batches) -> Iterator[dict]:
            for chunk in chunk_batches(batches):
                shingles = packed_array(
                    *HashedWords.of(chunk["text"]).shingle_sets(shingle_size)
                )
                yield {
                    **{name: chunk[name] for name in input_columns},
                    "shingles": shingles,
                }

        schema = f"{df.schema.toNullable().toDDL()}, shingles binary"
        return map_batches(join_wide_table(df, self.texts), add_shingles, schema)

    def _slack(self) -> Column:
        max_distance = 1 - self.threshold
        return expr(
            f"n_shingles * {max_distance.numerator} div {max_distance.denominator}"
        )

    def _profiles(self) -> DataFrame:
        """Return each set's size, ``digest`` and the prefix (``front``) to select probes from."""
        shingle_size = self.words
        max_distance = 1 - self.threshold
        hash_cutoff = min(int((max_distance + SPARE_SHARE - 0.5) * 2**64), 2**63 - 1)

        def build_profiles(batches: Batches) -> Iterator[dict]:
            for chunk in chunk_batches(batches):
                tokens, offsets = HashedWords.of(chunk["text"]).shingle_sets(
                    shingle_size
                )
                sizes = np.diff(offsets)
                packed_sets = packed_array(tokens, offsets).to_pylist()
                n_within_cutoff = np.diff(
                    np.searchsorted(np.flatnonzero(tokens <= hash_cutoff), offsets)
                )
                slack = sizes * max_distance.numerator // max_distance.denominator
                prefix_lengths = np.minimum(
                    np.maximum(n_within_cutoff, slack + 1), sizes
                )
                yield {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": sizes,
                    "digest": list(map(xxhash.xxh3_128_digest, packed_sets)),
                    "front": list_array(
                        tokens[concat_ranges(offsets[:-1], prefix_lengths)],
                        counts_to_offsets(prefix_lengths),
                    ),
                }

        schema = "doc_id long, n_shingles long, digest binary, front array<long>"
        return map_batches(self.texts, build_profiles, schema)

    def _probes(self, sets: DataFrame, counts: DataFrame) -> DataFrame:
        """Return the tokens among each set's first slack + 1 that also occur in another document."""
        shared_counts = counts.filter("token IS NOT NULL").select("token", "count")
        prefix_tokens = sets.select(
            "set_id", "n_shingles", explode("front").alias("token")
        )
        frequency_window = Window.partitionBy("set_id").orderBy(
            asc_nulls_first("count"), "token"
        )
        return (
            prefix_tokens.join(shared_counts, "token", "left")
            .withColumn("rank", row_number().over(frequency_window))
            .filter((col("rank") <= self._slack() + 1) & isnotnull("count"))
            .select("set_id", "n_shingles", "token")
        )


def _count_tokens(profiles: DataFrame) -> DataFrame:
    """Count the documents per shared ``token`` and the unshared tokens per ``doc_id``."""
    return (
        profiles.select("doc_id", explode("front").alias("token"))
        .groupBy("token")
        .agg(expr("count(*) AS holders"), expr("min(doc_id) AS holder"))
        .groupBy(
            expr("if(holders = 1, holder, NULL) AS doc_id"),
            expr("if(holders > 1, token, NULL) AS token"),
        )
        .agg(F.sum("holders").alias("count"))
    )
