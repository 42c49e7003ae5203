"""URL filtering that propagates blocks to every alias of a blocked page.

Redirects and canonical links group addresses into connected components. A rule that blocks one
address blocks its whole component, except for URLs that a rule explicitly allows. Allow rules do
not propagate; otherwise any page could bypass a block by declaring an allowed canonical URL.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, expr, lit, struct, when

from lakemart.llm import links
from lakemart.llm.corpus import ascii_lower, make_unique_column_name
from lakemart.operators.combine import join_dimension, union_by_name
from lakemart.operators.components import connected_components
from lakemart.sources.literals import literal_table
from lakemart.sources.scratch import ScratchTables, materialize


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a small DataFrame of (action, host, path) rules. Actions are ``allow`` or ``block``."""
    return literal_table(spark, rules, "action string, host string, path string")


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_by`` for each page's ``url``.

    ``rules`` has the schema of :func:`create_rule_table` and can be any size. A rule matches URLs
    on its host or any subdomain by path prefix. The longest match takes precedence, with ties
    resolved to allow. A URL with no matching rule is blocked if any alias is blocked, and allowed
    otherwise; ``blocked_by`` identifies the blocking rule. Aliases come from the optional ``html``
    column and from ``redirects`` (``url``, ``target``), and may chain through URLs not in ``pages``.

    A null or malformed URL has an empty host and path and is allowed. Rules and redirects with
    nulls are ignored, and duplicates have no effect. Duplicate pages get the same verdict. Existing
    columns are preserved unless they share a name with an output column.
    """
    url = coalesce(col("url").cast("string"), lit(""))
    edge_sources = [literal_table(pages.sparkSession, [], "url string, target string")]
    if "html" in pages.columns:
        edge_sources.append(links.extract_declared_aliases(pages))
    if redirects is not None:
        edge_sources.append(
            redirects.select("url", "target").filter("url <> '' AND target <> ''")
        )

    struct_name = make_unique_column_name(pages, "judged")
    with ScratchTables() as scratch:
        edges = scratch.store(union_by_name(edge_sources))
        endpoints = edges.select(explode(array("url", "target")))
        urls = pages.select(url.alias("url")).union(endpoints).distinct()
        urls_with_rules = scratch.store(_with_best_rule(urls, rules))
        verdicts = materialize(
            _propagate_blocks(urls_with_rules, edges).select(
                struct("*").alias(struct_name)
            )
        )

    verdict_struct = col(struct_name)
    output_columns = {
        "host": links.host(url),
        "path": links.path(url),
        "rule": verdict_struct["rule"],
        "verdict": when(verdict_struct["blocked_by"].isNull(), "allow").otherwise(
            "block"
        ),
        "blocked_by": verdict_struct["blocked_by"],
    }
    return (
        pages.join(verdicts, url == verdict_struct["url"], "left")
        .withColumns(output_columns)
        .drop(struct_name)
    )


def _with_best_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each ``url`` with its ``address``, best matching ``rule`` and ``allows`` flag.

    A host may have millions of rules, so URLs are never joined against all of them. Instead, each
    path is truncated to the distinct prefix lengths of those rules, and the prefixes are join keys.
    """
    rules = rules.dropna(subset=["action", "host", "path"]).filter("host <> ''")
    rule_stats = rules.selectExpr(
        "coalesce(max(size(split(host, '[.]'))), 1) AS labels",
        "count_if(action NOT IN ('allow', 'block')) AS unknown",
    ).first()
    if rule_stats.unknown:
        raise ValueError("A rule's action must be allow or block")
    rules_by_prefix = rules.groupBy(
        ascii_lower(col("host")).alias("domain"), col("path").alias("prefix")
    ).agg(expr("any(action = 'allow') AS allows"))
    prefix_lengths = rules_by_prefix.groupBy("domain").agg(
        expr("collect_set(length(prefix)) AS lengths")
    )

    url = col("url")
    parsed_urls = urls.select(
        url, links.host(url).alias("host"), links.path(url).alias("path")
    )
    depths_expr = f"sequence(1, least(size(split(host, '[.]')), {rule_stats.labels}))"
    domains_expr = f"explode(transform({depths_expr}, n -> substring_index(host, '.', -n))) AS domain"
    prefixes_expr = (
        "transform(filter(lengths, n -> n <= length(path)), n -> left(path, n))"
    )
    prefixes = join_dimension(
        parsed_urls.selectExpr("url", "path", domains_expr),
        prefix_lengths,
        "domain",
        "left",
    )
    prefixes = prefixes.selectExpr(
        "url", "domain", f"explode_outer({prefixes_expr}) AS prefix"
    )
    return (
        join_dimension(prefixes, rules_by_prefix, ["domain", "prefix"], "left")
        .selectExpr(
            "url", "allows", "if(allows IS NULL, NULL, domain || prefix) AS rule"
        )
        .groupBy("url")
        .agg(expr("max(struct(length(rule), allows, rule)) AS best"))
        .select(url, links.address(url).alias("address"), "best.rule", "best.allows")
    )


def _propagate_blocks(urls_with_rules: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``url``, ``rule`` and ``blocked_by`` for URLs with a matching rule or blocked alias."""
    address_edges = edges.select(
        *(links.address(col(name)).alias(name) for name in ("url", "target"))
    )
    components = connected_components(address_edges).withColumnRenamed(
        "node", "address"
    )
    urls_with_components = urls_with_rules.join(
        components, "address", "left"
    ).withColumn("component", coalesce("component", "address"))
    blocked_components = (
        urls_with_components.filter("NOT allows")
        .groupBy("component")
        .agg(F.min("rule").alias("inherited"))
    )
    return (
        join_dimension(urls_with_components, blocked_components, "component", "left")
        .filter("coalesce(rule, inherited) IS NOT NULL")
        .selectExpr(
            "url", "rule", "if(allows, NULL, coalesce(rule, inherited)) AS blocked_by"
        )
    )
