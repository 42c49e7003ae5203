"""Gold layer: marts built from Silver and published as Parquet tables with CSV exports."""

import logging
from collections import ChainMap
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lakemart import catalog
from lakemart.marts.registry import MARTS, MARTS_BY_NAME, Mart
from lakemart.operators.combine import union_by_name
from lakemart.operators.conform import typed
from lakemart.operators.time_layouts import Layouts
from lakemart.session import default_settings, parallelism_defaults, run_concurrently
from lakemart.sources.lake import Lake
from lakemart.sources.literals import literal_table
from lakemart.sources.snapshots import WriteResult

log = logging.getLogger(__name__)

REQUIRED_SOURCES = (
    catalog.ORDERS,
    catalog.CUSTOMERS,
    catalog.ITEMS,
    catalog.PAYMENTS,
    catalog.REVIEWS,
    catalog.PRODUCTS,
    catalog.SELLERS,
)
OPTIONAL_SOURCES = (catalog.GEOLOCATION, catalog.CATEGORIES)


def read_silver(
    lake: Lake, time_layouts: Layouts | None = None
) -> dict[str, DataFrame]:
    """Return the typed Silver snapshots, keyed by source name.

    Missing optional tables are skipped. A table that exists but is unreadable raises an error.
    """
    sources = [
        *REQUIRED_SOURCES,
        *(source for source in OPTIONAL_SOURCES if lake.silver(source).exists()),
    ]
    tables = run_concurrently(
        lake.spark,
        lambda source: typed(lake.silver(source).read(), source, time_layouts),
        sources,
    )
    return {source.name: table for source, table in zip(sources, tables, strict=True)}


def publish(
    lake: Lake, csv_twins: bool = True, time_layouts: Layouts | None = None
) -> dict[str, WriteResult]:
    """Publish every mart whose inputs exist in Silver and return the write results by name.

    Timestamps must be ISO unless ``time_layouts`` specifies a fallback layout for their column.

    Raises:
        FileNotFoundError: If a required snapshot is missing. Raised before any write.
    """
    return publish_marts(lake, read_silver(lake, time_layouts), MARTS, csv_twins)


def publish_marts(
    lake: Lake,
    tables: Mapping[str, DataFrame],
    marts: Sequence[Mart],
    csv_twins: bool = True,
) -> dict[str, WriteResult]:
    """Publish marts concurrently from typed tables, skipping any with missing input columns.

    Nearly all marts read orders and six use ``order_id`` as a key, so orders is parsed and
    repartitioned once, then cached. A mart that is a projection of another is derived from its
    parent's output, so items are read only once.
    """
    eligible_marts = {}
    for mart in marts:
        if missing := mart.missing_columns(tables):
            reason = f"skipped, as Silver lacks {', '.join(missing)}"
            log.warning("Gold %s: %s", mart.name, reason)
            lake.gold(mart.name).mark_stale(reason)
            lake.gold_csv(mart.name).mark_stale(reason)
        else:
            eligible_marts[mart.name] = mart
    root_marts = [
        mart for mart in eligible_marts.values() if mart.part_of not in eligible_marts
    ]

    with _persist_orders(tables["orders"], root_marts) as orders:
        inputs = {**tables, "orders": orders}

        def publish_with_children(mart: Mart) -> dict[str, WriteResult]:
            parent_result = write_table(
                lake, mart.name, mart.compute(inputs), csv_twins
            )
            results = {mart.name: parent_result}
            for child in (
                candidate
                for candidate in eligible_marts.values()
                if candidate.part_of == mart.name
            ):
                child_df = _restore_sort_order(parent_result.rows).select(
                    child.compute(inputs).columns
                )
                results[child.name] = write_table(lake, child.name, child_df, csv_twins)
            return results

        published = ChainMap(
            *run_concurrently(lake.spark, publish_with_children, root_marts)
        )
    return {name: published[name] for name in eligible_marts}


def write_table(
    lake: Lake, name: str, rows: DataFrame, csv_twin: bool = True
) -> WriteResult:
    """Overwrite a Gold table and optionally export its Parquet files to CSV, preserving row order.

    Any existing CSV export is marked stale first and remains stale unless this job replaces it.
    """
    lake.gold_csv(name).mark_stale("the table has been published again without it")
    result = lake.gold(name).write(rows)
    if csv_twin:
        lake.gold_csv(name).write(_restore_sort_order(result.rows))
    log.info("Gold %s: published %d rows", name, result.row_count)
    return result


def control_totals(lake: Lake, published: Mapping[str, WriteResult]) -> DataFrame:
    """Compute each mart's Parquet and CSV row counts and control total from its output files."""
    dfs = [literal_table(lake.spark, [(name,) for name in published], "mart string")]
    for name, (parquet_df, _) in published.items():
        control_expr = f"double({MARTS_BY_NAME[name].control_column}) AS control"
        csv_df = lake.gold_csv(name).read(parquet_df.schema)
        dfs.append(
            parquet_df.selectExpr(
                f"'{name}' AS mart", "true AS in_parquet", control_expr
            )
        )
        dfs.append(csv_df.selectExpr(f"'{name}' AS mart", "true AS in_csv"))
    return (
        union_by_name(dfs)
        .groupBy("mart")
        .agg(
            expr("count(in_parquet) AS row_count"),
            expr("count(in_csv) AS csv_row_count"),
            expr("coalesce(sum(control), 0) AS total"),
        )
    )


def publication_status(lake: Lake, published: Mapping[str, WriteResult]) -> DataFrame:
    """Report whether each mart was published, with row count and revenue where applicable."""
    revenue_marts = {
        name for name, (df, _) in published.items() if "revenue" in df.columns
    }
    default_rows = [
        (name, name in published, 0.0 if name in revenue_marts else None)
        for name in MARTS_BY_NAME
    ]
    dfs = [
        literal_table(
            lake.spark, default_rows, "mart string, published boolean, revenue double"
        )
    ]
    for name, (df, _) in published.items():
        revenue_expr = "revenue" if name in revenue_marts else "double(NULL) AS revenue"
        dfs.append(
            df.selectExpr(
                f"'{name}' AS mart", "true AS published", "1 AS row", revenue_expr
            )
        )
    return (
        union_by_name(dfs)
        .groupBy("mart", "published")
        .agg(
            expr("if(published, count(row), NULL) AS row_count"),
            expr("sum(revenue) AS revenue_total"),
        )
    )


def revenue_series(lake: Lake) -> DataFrame:
    """Return published daily revenue with dates cast to midnight timestamps for charting tools.

    Raises:
        FileNotFoundError: If the mart has not been published.
    """
    timestamp_expr = "CAST(order_purchase_date AS timestamp_ntz) AS order_purchase_date"
    revenue_df = (
        lake.gold("revenue_by_day").read().selectExpr(timestamp_expr, "revenue")
    )
    return revenue_df.orderBy("order_purchase_date")


@contextmanager
def _persist_orders(orders: DataFrame, marts: Sequence[Mart]) -> Iterator[DataFrame]:
    columns_per_mart = [
        mart.needs["orders"] for mart in marts if "orders" in mart.needs
    ]
    if len(columns_per_mart) < 2:
        yield orders
        return
    shared_df = orders.selectExpr(*sorted(set().union(*columns_per_mart)))
    if "order_id" in shared_df.columns:
        shared_df = shared_df.repartition("order_id")
    try:
        with default_settings(
            orders.sparkSession, parallelism_defaults(orders.sparkSession)
        ):
            yield shared_df.persist()
    finally:
        shared_df.unpersist()


def _restore_sort_order(stored: DataFrame) -> DataFrame:
    """Restore a multi-file table's write order, since Spark reads the largest files first."""
    if len(stored.inputFiles()) < 2:
        return stored
    return stored.orderBy("_metadata.file_name", "_metadata.row_index")
