"""The token-group matrix: groups of similar sets and the candidate group pairs to compare.

Based on Li, Yu and Koudas, "LES3: Learning-based Exact Set Similarity Search" (2021). Each group is
stored with the union of its tokens. A set's overlap with that union bounds its similarity to every
member, so groups whose bound is below the threshold are pruned. The matrix is looked up by probe
token, so bounds are computed only for groups that share one. Thousands of near-duplicates are thus
compared in a few matrix products, without materializing a row per pair.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from lakemart.llm.corpus import join_wide_table
from lakemart.llm.shingle_sets import ShingleSets
from lakemart.llm.token_groups import (
    GROUP_TYPE,
    GroupMatches,
    TokenGroup,
    find_component_min_ids,
)
from lakemart.llm.workers import Batches, map_batches
from lakemart.operators.combine import join_dimension
from lakemart.sources.scratch import ScratchTables


@dataclass(frozen=True)
class GroupMatrix:
    """``groups`` with their ``members`` and token count (``load``); ``placed`` maps sets to groups."""

    groups: DataFrame
    placed: DataFrame
    threshold: Fraction

    @classmethod
    def build(
        cls,
        shingle_sets: ShingleSets,
        assignments_df: DataFrame,
        scratch: ScratchTables,
    ) -> Self:
        """Build the matrix from a materialized table of ``group_id`` and ``copies`` per ``set_id``."""

        def build_groups(batches: Batches) -> Iterator[dict]:
            for batch in batches:
                groups = [TokenGroup.of(members.values) for members in batch["members"]]
                yield {
                    "group_id": batch["group_id"],
                    "load": [len(group.places) for group in groups],
                    "members": [group.packed() for group in groups],
                }

        shingled_df = shingle_sets.with_shingles(
            assignments_df.selectExpr("set_id AS doc_id", "group_id", "copies")
        )
        members_agg = expr(
            "collect_list(struct(doc_id AS set_id, copies, shingles)) AS members"
        )
        schema = f"group_id long, load long, members {GROUP_TYPE}"
        groups_df = map_batches(
            shingled_df.groupBy("group_id").agg(members_agg), build_groups, schema
        )
        return cls(scratch.store(groups_df), assignments_df, shingle_sets.threshold)

    def visits(self, probes_df: DataFrame) -> DataFrame:
        """Return candidate group pairs that share a probe token and pass the set size filter.

        The group with the smaller ``load`` is the query (``visitor_id``), and the other is the
        target (``host_id``). If sets have a cluster id (``clan``), same-cluster pairs are skipped.
        """
        cluster_columns = ["clan"] if "clan" in self.placed.columns else []
        targets_df = queries_df = (
            probes_df.join(self.placed, "set_id")
            .groupBy("token", "group_id", *cluster_columns)
            .agg(F.min("n_shingles").alias("low"), F.max("n_shingles").alias("high"))
            .join(self.groups.select("group_id", "load"), "group_id")
        )
        numerator, denominator = self.threshold.as_integer_ratio()
        join_condition = f"""v.token = h.token AND (v.load, v.group_id) < (h.load, h.group_id)
            AND v.high * {denominator} >= h.low * {numerator} AND h.high * {denominator} >= v.low * {numerator}"""
        if cluster_columns:
            clusters_df = targets_df.selectExpr("token", "clan AS host_clan").distinct()
            queries_df = join_dimension(targets_df, clusters_df, "token").filter(
                "(clan = host_clan) IS NOT TRUE"
            )
            join_condition += " AND v.host_clan <=> h.clan"
        pairs_df = queries_df.alias("v").join(
            targets_df.alias("h"), expr(join_condition)
        )
        return pairs_df.selectExpr(
            "v.group_id AS visitor_id", "h.group_id AS host_id"
        ).distinct()

    def link_summaries(self, group_pairs_df: DataFrame) -> DataFrame:
        """Return the smallest reachable id (``root``) and ``links`` per linked set and group pair."""
        threshold = self.threshold

        def summarise_links(batches: Batches) -> Iterator[dict]:
            for query, target, matches in _compare_group_pairs(batches, threshold):
                all_ids = np.concatenate(
                    (query.set_ids[matches.queries], target.set_ids[matches.targets])
                )
                ids, id_indices = np.unique(all_ids, return_inverse=True)
                rows, columns = np.nonzero(matches.linked)
                roots = find_component_min_ids(
                    ids, id_indices[rows], id_indices[len(matches.queries) + columns]
                )
                query_counts = matches.linked @ target.copies[matches.targets]
                target_counts = query.copies[matches.queries] @ matches.linked
                link_counts = np.zeros(len(ids), np.int64)
                np.add.at(
                    link_counts,
                    id_indices,
                    np.concatenate((query_counts, target_counts)),
                )
                has_links = link_counts > 0
                yield {
                    "set_id": ids[has_links],
                    "root": roots[has_links],
                    "links": link_counts[has_links],
                }

        return map_batches(
            self._meetings(group_pairs_df),
            summarise_links,
            "set_id long, root long, links long",
        )

    def links(self, group_pairs_df: DataFrame) -> DataFrame:
        """Return one row per link: ``set_id``, a larger ``other_id`` and their ``similarity``."""
        threshold = self.threshold

        def emit_links(batches: Batches) -> Iterator[dict]:
            for query, target, matches in _compare_group_pairs(batches, threshold):
                rows, columns = np.nonzero(matches.linked)
                endpoints = (
                    query.set_ids[matches.queries[rows]],
                    target.set_ids[matches.targets[columns]],
                )
                yield {
                    "set_id": np.minimum(*endpoints),
                    "other_id": np.maximum(*endpoints),
                    "similarity": matches.similarity[rows, columns],
                }

        schema = "set_id long, other_id long, similarity double"
        return map_batches(self._meetings(group_pairs_df), emit_links, schema)

    def _meetings(self, group_pairs_df: DataFrame) -> DataFrame:
        """Join members onto each pair and add a self-comparison row (null ``visitor``) per group."""
        queries_df, targets_df = (
            self.groups.selectExpr(f"group_id AS {role}_id", f"members AS {role}")
            for role in ("visitor", "host")
        )
        joined_df = join_wide_table(
            join_wide_table(group_pairs_df, queries_df, "visitor_id"),
            targets_df,
            "host_id",
            keys=group_pairs_df,
        )
        return joined_df.select("visitor", "host").union(
            targets_df.selectExpr("NULL", "host")
        )


def _compare_group_pairs(
    batches: Batches, threshold: Fraction
) -> Iterator[tuple[TokenGroup, TokenGroup, GroupMatches]]:
    for batch in batches:
        for packed_query, packed_target in zip(batch["visitor"], batch["host"]):
            target = TokenGroup.unpacked(packed_target)
            query = (
                TokenGroup.unpacked(packed_query) if packed_query.is_valid else target
            )
            if matches := query.links_to(target, threshold):
                yield query, target, matches
