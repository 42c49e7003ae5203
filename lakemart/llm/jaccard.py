"""An exact Jaccard self-join on word shingles, using a token-group matrix."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, xxhash64

from lakemart.llm.corpus import deduplicate_by_id, get_texts_by_id
from lakemart.llm.group_matrix import GroupMatrix
from lakemart.llm.shingle_sets import CandidateSets, ShingleSets
from lakemart.operators.combine import join_dimension
from lakemart.operators.components import connected_components
from lakemart.sources.scratch import ScratchTables, materialize

# A bucket with more groups than this is skewed, and its sets are pre-clustered before the join.
CROWD_GROUPS = 8


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of ``words``-word shingles have at least ``threshold`` similarity.

    Matching is ASCII case-insensitive. A text shorter than ``words`` words forms a single shingle.
    Null, empty or blank texts have no shingles and are never linked, even to each other. The
    threshold is inclusive. Ids are handled as in :func:`get_texts_by_id`, and other columns are
    ignored. ``group_sets`` and ``group_tokens`` are approximate limits on the size of a group.
    """

    words: int = 5
    threshold: float = 0.8
    group_sets: int = 1024
    group_tokens: int = 400_000

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "words must be positive, and threshold above 0 and at most 1"
            )

    def components(self, docs_df: DataFrame, count_links: bool = True) -> DataFrame:
        """Return ``n_shingles``, ``component_id`` and optionally ``n_links`` for each ``doc_id``.

        ``component_id`` is the smallest id in the connected component, and ``n_links`` is the
        number of other documents linked directly. Exact duplicates cost nothing to count, but
        counting links between near-duplicates compares their groups pairwise. Without the count,
        a large cluster of near-duplicates takes linear time.
        """
        shingle_sets = self._sets(docs_df)
        with ScratchTables() as scratch:
            candidates = shingle_sets.candidates(scratch)
            assignments_df = scratch.store(self._partition(candidates))
            clusters_df = (
                None
                if count_links
                else self._clans(
                    shingle_sets, candidates.probes, assignments_df, scratch
                )
            )
            if clusters_df is not None:
                assignments_df = scratch.store(self._partition(candidates, clusters_df))
            matrix = GroupMatrix.build(shingle_sets, assignments_df, scratch)
            group_pairs_df = scratch.store(matrix.visits(candidates.probes))
            summaries_df = scratch.store(matrix.link_summaries(group_pairs_df))

            edges_df = summaries_df.select("set_id", "root")
            roots_df = connected_components(
                edges_df if clusters_df is None else edges_df.union(clusters_df)
            )
            link_counts_df = summaries_df.groupBy("set_id").agg(
                F.sum("links").alias("links")
            )
            member_roots_df = join_dimension(
                candidates.members, roots_df.toDF("set_id", "root"), "set_id", "left"
            )
            enriched_df = (
                join_dimension(member_roots_df, link_counts_df, "set_id", "left")
                if count_links
                else member_roots_df
            )
            output_columns = [
                "doc_id",
                "n_shingles",
                "coalesce(root, set_id, doc_id) AS component_id",
            ]
            if count_links:
                output_columns.append(
                    "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links"
                )
            return materialize(
                candidates.sizes.join(enriched_df, "doc_id", "left").selectExpr(
                    *output_columns
                )
            )

    def pairs(self, docs_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all links between distinct sets, and the documents that share an identical set.

        The first DataFrame has ``set_id``, a larger ``other_id`` and their ``similarity``; the
        second has ``doc_id`` and ``set_id``. A set's id is the smallest ``doc_id`` with that set.
        """
        shingle_sets = self._sets(docs_df)
        with ScratchTables() as scratch:
            candidates = shingle_sets.candidates(scratch)
            matrix = GroupMatrix.build(
                shingle_sets, scratch.store(self._partition(candidates)), scratch
            )
            links_df = matrix.links(scratch.store(matrix.visits(candidates.probes)))
            duplicates_df = candidates.members.filter("copies > 1").select(
                "doc_id", "set_id"
            )
            return materialize(links_df), materialize(duplicates_df)

    def deduplicate(self, docs_df: DataFrame) -> DataFrame:
        """Keep the row with the smallest id in each component, plus all rows with a null id."""
        components_df = self.components(docs_df, count_links=False)
        duplicates_df = components_df.filter("doc_id <> component_id").select("doc_id")
        deduped_df = deduplicate_by_id(docs_df)
        deduped_df = deduped_df.join(
            duplicates_df, deduped_df["doc_id"] == duplicates_df["doc_id"], "left_anti"
        )
        return deduped_df.union(docs_df.filter("doc_id IS NULL"))

    def _sets(self, docs_df: DataFrame) -> ShingleSets:
        ratio = Fraction(self.threshold).limit_denominator(1_000_000)
        return ShingleSets(get_texts_by_id(docs_df), self.words, ratio)

    def _partition(
        self, candidates: CandidateSets, clusters_df: DataFrame | None = None
    ) -> DataFrame:
        """Assign each set a ``group_id``, with its bucket's first group and group count (``parts``).

        Sets with the same cluster, similar size and the same most frequent probe token share a
        bucket (``family``), which is hash-partitioned into as many groups as needed. Each probe
        token then maps to few buckets, however many sets use it.
        """
        bucket_key = expr(
            "xxhash64(max_by(token, (probers, token)), floor(log2(n_shingles)))"
        )
        sets_df = candidates.probes.groupBy("set_id", "n_shingles").agg(
            bucket_key.alias("family")
        )
        sets_df = sets_df.join(
            candidates.members.filter("doc_id = set_id").drop("doc_id"), "set_id"
        )
        if clusters_df is not None:
            sets_df = sets_df.join(clusters_df, "set_id", "left")
            sets_df = sets_df.withColumn("family", xxhash64("family", "clan"))
        load_factor_sql = f"greatest(count(*) / {self.group_sets}, sum(n_shingles) / {self.group_tokens})"
        buckets_df = sets_df.groupBy("family").agg(
            expr(f"ceil({load_factor_sql}) AS parts")
        )
        group_id_exprs = {
            "group_id": expr("xxhash64(family, pmod(xxhash64(set_id), parts))"),
            "first_group_id": expr("xxhash64(family, 0L)"),
        }
        return (
            join_dimension(sets_df, buckets_df, "family")
            .withColumns(group_id_exprs)
            .drop("family", "n_shingles")
        )

    def _clans(
        self,
        shingle_sets: ShingleSets,
        probes_df: DataFrame,
        assignments_df: DataFrame,
        scratch: ScratchTables,
    ) -> DataFrame | None:
        """Pre-cluster the sets of skewed buckets, or return None if no bucket is skewed.

        A cluster (``clan``) holds more than ``group_sets`` sets known to be connected. Each group
        that shares a probe token with a skewed bucket is compared with only that bucket's first
        group, which links most near-duplicates. The join then skips pairs within a cluster, which
        cannot change the components, and compares all others.
        """
        is_skewed = col("parts") > CROWD_GROUPS
        if assignments_df.filter(is_skewed).isEmpty():
            return None
        group_probes_df = probes_df.join(assignments_df, "set_id")
        target_group_agg = expr(
            "max((parts, first_group_id)).first_group_id AS host_id"
        )
        targets_df = (
            group_probes_df.filter(is_skewed).groupBy("token").agg(target_group_agg)
        )
        group_pairs_df = scratch.store(
            join_dimension(group_probes_df, targets_df, "token")
            .select("group_id", "host_id")
            .distinct()
        )
        matrix = GroupMatrix.build(
            shingle_sets,
            assignments_df.join(group_pairs_df, "group_id", "left_semi"),
            scratch,
        )
        cross_group_pairs_df = group_pairs_df.filter("group_id <> host_id").toDF(
            "visitor_id", "host_id"
        )
        summaries_df = scratch.store(matrix.link_summaries(cross_group_pairs_df))

        components_df = connected_components(
            summaries_df.select("set_id", "root")
        ).toDF("set_id", "clan")
        large_components_df = (
            components_df.groupBy("clan")
            .count()
            .filter(col("count") >= self.group_sets)
        )
        clusters_df = join_dimension(components_df, large_components_df, "clan").select(
            "set_id", "clan"
        )
        clusters_df = clusters_df.union(
            large_components_df.selectExpr("clan AS set_id", "clan")
        )
        return scratch.store(clusters_df)
