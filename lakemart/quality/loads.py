"""Ingestion audits: row counts, volume anomalies, replayed loads and late-arriving data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lakemart.catalog import SOURCES_BY_NAME
from lakemart.functions.money import share, total
from lakemart.functions.text import quoted
from lakemart.marts.revenue import aggregate_daily_sales
from lakemart.operators.arrivals import ARRIVAL_DAY, filter_by_arrival_days
from lakemart.operators.combine import union_by_name
from lakemart.operators.conform import snapshot, source_columns
from lakemart.sources.scratch import materialize


def row_count_audit(bronze_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Count ingested files, Bronze rows and Silver rows per source and ingestion date."""
    lineage_columns = ("ingestion_date", "ingestion_timestamp", "source_file")
    layer_dfs = []
    for name, bronze_df in bronze_dfs.items():
        source = SOURCES_BY_NAME[name]
        source_name_sql = f"'{name}' AS source_name"
        in_silver_sql = f"{not source.snapshot_key} AS in_silver"
        layer_dfs.append(
            bronze_df.selectExpr(
                source_name_sql, *lineage_columns, "true AS in_bronze", in_silver_sql
            )
        )
        if source.snapshot_key:
            layer_dfs.append(
                snapshot(bronze_df, source).selectExpr(
                    source_name_sql, *lineage_columns, "true AS in_silver"
                )
            )
    return (
        union_by_name(layer_dfs)
        .groupBy("source_name", "ingestion_date")
        .agg(
            expr("count(DISTINCT ingestion_timestamp, source_file) AS files"),
            expr("count_if(in_bronze) AS bronze_rows"),
            expr("count_if(in_silver) AS silver_rows"),
        )
        .selectExpr("*", "bronze_rows - silver_rows AS dropped_rows")
    )


def detect_volume_anomalies(
    bronze_dfs: Mapping[str, DataFrame], lookback_days: int = 6, factor: float = 1.5
) -> DataFrame:
    """Flag ingestion dates with a row count ``factor`` times above or below the source's baseline.

    This is the first sign of a duplicated or truncated file. The baseline is the median of the
    previous ``lookback_days`` ingestion dates, which is robust to a single earlier outlier.
    """
    ingestion_dates_df = union_by_name(
        df.selectExpr(f"'{name}' AS source_name", "ingestion_date")
        for name, df in bronze_dfs.items()
    )
    lookback_window = f"""OVER (PARTITION BY source_name ORDER BY ingestion_date
        ROWS BETWEEN {lookback_days} PRECEDING AND 1 PRECEDING)"""
    return (
        ingestion_dates_df.groupBy("source_name", "ingestion_date")
        .agg(expr("count(*) AS row_count"))
        .selectExpr("*", f"percentile(row_count, 0.5) {lookback_window} AS usual_rows")
        .selectExpr(
            "*",
            f"""CASE WHEN row_count > usual_rows * {factor} THEN 'spike'
                     WHEN row_count * {factor} < usual_rows THEN 'drop' END AS anomaly""",
        )
    )


def replayed_loads(bronze_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Find loads with the same multiset of raw rows as an earlier load of the same table.

    Loads are compared by fingerprint rather than row by row: the row count and the sums of two
    independent 64-bit row hashes. The sums are order-independent and allow partial aggregation
    within each task. The probability of a collision on both sums is about one in 2**128.

    Row counts are computed first, from the lineage columns only. Data columns are read only for
    the dates of loads with matching counts, so most of a long history is never decoded.
    """
    candidates_df = materialize(_find_replay_candidates(bronze_dfs))
    candidate_days = (
        candidates_df.selectExpr("source_name", "inline(days)").distinct().collect()
    )

    def hash_rows(name: str) -> DataFrame:
        # Spark's hash functions skip nulls, so precede each value with a null indicator.
        columns = map(quoted, source_columns(bronze_dfs[name]))
        hash_args = "".join(f", {column} IS NULL, {column}" for column in columns)
        source_days = {
            day for source_name, day in candidate_days if source_name == name
        }
        return filter_by_arrival_days(bronze_dfs[name], source_days).selectExpr(
            f"'{name}' AS source_name",
            "ingestion_timestamp",
            "source_file",
            *(
                f"CAST(xxhash64({seed}{hash_args}) AS decimal(19)) AS hash_{seed}"
                for seed in (1, 2)
            ),
        )

    fingerprints_df = (
        union_by_name(map(hash_rows, bronze_dfs))
        .groupBy("source_name", "ingestion_timestamp", "source_file")
        .agg(
            expr("count(*) AS row_count"),
            expr("struct(sum(hash_1), sum(hash_2)) AS content"),
        )
    )
    # The scanned dates may include parts of other loads, which must not be treated as complete.
    join_keys = ("source_name", "ingestion_timestamp", "source_file")
    join_condition = expr(
        " AND ".join(f"loads.{key} <=> sizes.{key}" for key in join_keys)
    )
    fingerprints_df = fingerprints_df.alias("loads").join(
        candidates_df.alias("sizes"), join_condition, "left_semi"
    )
    arrival_sql = "struct(ingestion_timestamp AS original_timestamp, source_file AS original_file)"
    original_load_sql = f"min({arrival_sql}) OVER (PARTITION BY source_name, row_count, content) AS original"
    return (
        fingerprints_df.selectExpr("*", original_load_sql)
        .filter(f"original <> {arrival_sql}")
        .selectExpr(
            "source_name",
            "ingestion_timestamp",
            "source_file",
            "row_count",
            "original.*",
        )
    )


def _find_replay_candidates(bronze_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return loads that share a row count within their table, with the ``days`` they span."""
    load_keys = ("ingestion_timestamp", "source_file")
    daily_counts_df = union_by_name(
        df.groupBy(*load_keys, "ingestion_date")
        .count()
        .selectExpr(
            f"'{name}' AS source_name", *load_keys, f"{ARRIVAL_DAY} AS day", "count"
        )
        for name, df in bronze_dfs.items()
    )
    return (
        daily_counts_df.groupBy("source_name", *load_keys)
        .agg(expr("sum(count) AS size"), expr("collect_list(struct(day)) AS days"))
        .selectExpr("*", "count(*) OVER (PARTITION BY source_name, size) AS peers")
        .filter("peers > 1")
        .drop("size", "peers")
    )


def replay_inflation(
    published: tuple[DataFrame, DataFrame], deduplicated: tuple[DataFrame, DataFrame]
) -> DataFrame:
    """Return monthly sales from conformed and deduplicated ``(items, orders)``, and their ratio."""

    def get_sales_with_month(
        prefix: str, items_df: DataFrame, orders_df: DataFrame
    ) -> DataFrame:
        return aggregate_daily_sales(items_df, orders_df).selectExpr(
            "trunc(order_purchase_date, 'month') AS purchase_month",
            f"units AS {prefix}_items",
            f"revenue AS {prefix}_revenue",
        )

    return (
        union_by_name(
            [
                get_sales_with_month("published", *published),
                get_sales_with_month("deduplicated", *deduplicated),
            ]
        )
        .groupBy("purchase_month")
        .agg(
            expr("coalesce(sum(published_items), 0) AS published_items"),
            expr("coalesce(sum(deduplicated_items), 0) AS deduplicated_items"),
            total("published_revenue").alias("published_revenue"),
            total("deduplicated_revenue").alias("deduplicated_revenue"),
        )
        .withColumn("inflation", share("published_revenue", "deduplicated_revenue"))
    )


def arrival_lags(orders_df: DataFrame, child_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Count deduplicated child rows by ingestion lag, in days relative to their order.

    The cumulative share shows the refresh window needed to capture a given fraction of the rows.
    The lag is negative for rows that arrived before their order, and null if it never arrived.
    """
    child_arrivals_df = union_by_name(
        df.selectExpr(
            f"'{name}' AS source_name", "order_id", "date(ingestion_timestamp) AS came"
        )
        for name, df in child_dfs.items()
    )
    order_arrivals_df = orders_df.selectExpr(
        "order_id", "date(ingestion_timestamp) AS order_came"
    )
    matched_count_sql = "sum(if(lag_days IS NULL, NULL, row_count))"
    return (
        child_arrivals_df.groupBy("source_name", "order_id", "came")
        .count()
        .join(order_arrivals_df, "order_id", "left")
        .groupBy("source_name", expr("datediff(came, order_came) AS lag_days"))
        .agg(expr("sum(count) AS row_count"))
        .selectExpr(
            "*",
            f"{matched_count_sql} OVER (PARTITION BY source_name ORDER BY lag_days NULLS FIRST)"
            f" / {matched_count_sql} OVER (PARTITION BY source_name) AS cumulative_share",
        )
    )
