"""Dry runs of the lake jobs, each using a data directory's tables and its own temporary lake.

They show what a job would write without modifying the input directory.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lakemart import catalog
from lakemart.catalog import (
    LINEAGE_COLUMNS,
    ROW_ID_COLUMN,
    SOURCES,
    SOURCES_BY_NAME,
    Source,
)
from lakemart.functions.text import quoted
from lakemart.marts.registry import MARTS_BY_NAME
from lakemart.operators.combine import union_by_name
from lakemart.operators.conform import select_or_null, source_columns, typed
from lakemart.operators.inference import with_inferred_types
from lakemart.operators.ordered import RangePartitionedRows
from lakemart.plans import bronze, gold, repairs, runs, silver, star
from lakemart.session import run_concurrently
from lakemart.sources.deliveries import CsvFile
from lakemart.sources.lake import Lake
from lakemart.sources.literals import literal_table
from lakemart.sources.records import FILE_KEY, filter_records_by_source, unpack_records
from lakemart.sources.scratch import materialize
from lakemart.sources.tables import BronzeTables


def bronze_ingest_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all pending files and count the rows and non-null values per file."""
    lake = Lake.temporary(spark)
    bronze.ingest(lake, _unpack_pending_files(lake, data_dir))

    def count_non_null_values(source: Source) -> DataFrame:
        df = lake.read_bronze(source)
        columns = source_columns(df)
        count_expr = (
            " + ".join(f"int({quoted(name)} IS NOT NULL)" for name in columns) or "0"
        )
        return df.selectExpr(
            f"'{source.name}' AS source_name",
            *LINEAGE_COLUMNS,
            f"{count_expr} AS filled",
        )

    return (
        union_by_name(run_concurrently(spark, count_non_null_values, SOURCES))
        .groupBy("source_name", *LINEAGE_COLUMNS)
        .agg(expr("count(*) AS row_count"), expr("sum(filled) AS filled_values"))
    )


def bronze_ingest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest pending review files and return the stored rows, numbered within each file."""
    lake = Lake.temporary(spark)
    source = catalog.REVIEWS
    bronze.ingest(lake, _unpack_pending_files(lake, data_dir, [source]), [source])
    bronze_df = select_or_null(
        lake.read_bronze(source), [ROW_ID_COLUMN, *source.columns, *LINEAGE_COLUMNS]
    )
    ordered_rows = RangePartitionedRows.of(
        bronze_df, ["ingestion_timestamp", "source_file"], [ROW_ID_COLUMN]
    )
    return (
        ordered_rows.with_running_totals({"source_row": "1L"})
        .rows()
        .drop(ROW_ID_COLUMN)
    )


def bronze_incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest pending files not already in Bronze and report the action taken for each file."""
    lake = Lake.temporary(spark)
    bronze.import_history(lake, BronzeTables(spark, data_dir))
    files = _unpack_pending_files(lake, data_dir)
    actions = bronze.ingest_new_files(lake, files)
    # Rerun before counting so that any idempotency violation shows up in the row counts.
    bronze.ingest_new_files(lake, files)

    actions_df = literal_table(
        spark,
        {
            (f.source, f.name, f.received_at, action.value)
            for f, action in actions.items()
        },
        "source_name string, source_file string, received_at timestamp_ntz, action string",
    )
    tables = BronzeTables(spark, lake.root.path)
    lineage_df = union_by_name(
        tables.raw(source).selectExpr(
            f"'{source.name}' AS source_name",
            "source_file",
            "ingestion_timestamp AS received_at",
        )
        for source in SOURCES
    )
    return actions_df.join(
        lineage_df.groupBy(*FILE_KEY).count(), list(FILE_KEY), "left"
    ).selectExpr(
        *FILE_KEY,
        "action",
        f"if(action = '{bronze.IngestAction.LOADED}', coalesce(count, 0), 0) AS rows_loaded",
    )


def bronze_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the orders table in arrival order."""
    return bronze.preview(BronzeTables(spark, data_dir).raw(catalog.ORDERS))


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders snapshot: the earliest record per raw order ID, with values unchanged."""
    return _build_silver_snapshot(spark, data_dir, catalog.ORDERS)


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers snapshot typed for Gold, with IDs and addresses trimmed."""
    return typed(
        _build_silver_snapshot(spark, data_dir, catalog.CUSTOMERS), catalog.CUSTOMERS
    )


def silver_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items snapshot typed for Gold, with numeric prices and freight."""
    return typed(_build_silver_snapshot(spark, data_dir, catalog.ITEMS), catalog.ITEMS)


def silver_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments snapshot typed for Gold, with numeric amounts and installments."""
    return typed(
        _build_silver_snapshot(spark, data_dir, catalog.PAYMENTS), catalog.PAYMENTS
    )


def silver_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews snapshot typed for Gold: scores and times parsed, comments unchanged."""
    return typed(
        _build_silver_snapshot(spark, data_dir, catalog.REVIEWS), catalog.REVIEWS
    )


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products snapshot typed for Gold, with numeric weights and sizes."""
    return typed(
        _build_silver_snapshot(spark, data_dir, catalog.PRODUCTS), catalog.PRODUCTS
    )


def silver_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sellers snapshot typed for Gold, with IDs and addresses trimmed."""
    return typed(
        _build_silver_snapshot(spark, data_dir, catalog.SELLERS), catalog.SELLERS
    )


def silver_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the geolocation snapshot typed for Gold, with numeric coordinates."""
    geolocation_df = _build_silver_snapshot(spark, data_dir, catalog.GEOLOCATION).drop(
        ROW_ID_COLUMN
    )
    return typed(geolocation_df, catalog.GEOLOCATION)


def silver_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category translations typed for Gold, with both names trimmed."""
    return typed(
        _build_silver_snapshot(spark, data_dir, catalog.CATEGORIES), catalog.CATEGORIES
    )


def silver_marketing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the marketing snapshot after ingesting the pending files, which have schema drift."""
    lake = Lake.temporary(spark)
    source = catalog.MARKETING
    bronze.import_history(lake, BronzeTables(spark, data_dir), [source])
    bronze.ingest(lake, _unpack_pending_files(lake, data_dir, [source]), [source])
    snapshot_df = silver.rebuild_snapshot(lake, source).rows
    return select_or_null(
        snapshot_df, [*source.columns, "export_note", *LINEAGE_COLUMNS]
    )


def marketing_with_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer and cast the numeric columns of the marketing history, which has no declared types."""
    history_df = BronzeTables(spark, data_dir).history(catalog.MARKETING)
    return with_inferred_types(history_df, skip=LINEAGE_COLUMNS)


def gold_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all marts with CSV exports and return control totals from the output files."""
    tables = BronzeTables(spark, data_dir)
    lake = Lake.temporary(spark)
    histories = {
        source.name: tables.raw(source)
        for source in (*gold.REQUIRED_SOURCES, *gold.OPTIONAL_SOURCES)
    }
    silver.write_snapshots(lake, histories)
    return gold.control_totals(lake, gold.publish(lake))


def revenue_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily revenue and read it back as a time series for charts."""
    tables = BronzeTables(spark, data_dir)
    lake = Lake.temporary(spark)
    mart = MARTS_BY_NAME["revenue_by_day"]
    inputs = {name: tables.conformed(SOURCES_BY_NAME[name]) for name in mart.needs}
    gold.publish_marts(lake, inputs, [mart], csv_twins=False)
    return gold.revenue_series(lake)


def sales_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema and return the fact rows joined to three dimension attributes."""
    lake = Lake.temporary(spark)
    star.publish_star(lake, BronzeTables(spark, data_dir))
    return star.denormalize_sales(lake)


def lake_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on only the pending files and return daily average order values."""
    lake = Lake.temporary(spark)
    runs.Run.start(lake, _unpack_pending_files(lake, data_dir)).advance()
    return lake.gold("aov_by_day").read().orderBy("order_purchase_date")


def lake_resume_after_stop(
    spark: SparkSession, data_dir: str, stop_after: int = 4
) -> DataFrame:
    """Interrupt a run after ``stop_after`` sources, resume it and return row counts per table."""
    lake = Lake.temporary(spark)
    bronze.import_history(lake, BronzeTables(spark, data_dir))
    runs.Run.start(lake, _unpack_pending_files(lake, data_dir)).ingest(
        SOURCES[:stop_after]
    )

    reopened_lake = Lake.at(spark, lake.root.path)
    runs.resume(reopened_lake)
    # Resume again before counting so that any idempotency violation shows up in the row counts.
    runs.resume(reopened_lake)
    return runs.table_row_counts(reopened_lake)


def lake_retract_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retract duplicate loads and return table row counts and control totals before and after."""
    lake = Lake.temporary(spark)
    bronze.import_history(lake, BronzeTables(spark, data_dir))
    silver.rebuild_snapshots(lake)
    gold.publish(lake)
    before_df = materialize(_table_metrics(lake, "before"))
    repairs.retract_loads(lake)
    return before_df.join(
        _table_metrics(lake, "after"), ["layer", "table_name"]
    ).select(
        "layer",
        "table_name",
        "rows_before",
        "rows_after",
        "total_before",
        "total_after",
    )


def _table_metrics(lake: Lake, suffix: str) -> DataFrame:
    def compute_control_total(name: str) -> DataFrame:
        total_expr = f"coalesce(sum(double({MARTS_BY_NAME[name].control_column})), 0) AS total_{suffix}"
        return (
            lake.gold(name)
            .read()
            .selectExpr("'gold' AS layer", f"'{name}' table_name", total_expr)
        )

    totals_df = union_by_name(
        run_concurrently(lake.spark, compute_control_total, MARTS_BY_NAME)
    )
    counts_df = runs.table_row_counts(lake).withColumnRenamed(
        "row_count", f"rows_{suffix}"
    )
    return counts_df.join(totals_df, ["layer", "table_name"], "left")


def _unpack_pending_files(
    lake: Lake, data_dir: str, sources: Sequence[Source] = SOURCES
) -> list[CsvFile]:
    records_df = BronzeTables(lake.spark, data_dir).csv_records()
    return unpack_records(filter_records_by_source(records_df, sources), lake.landing)


def _build_silver_snapshot(
    spark: SparkSession, data_dir: str, source: Source
) -> DataFrame:
    lake = Lake.temporary(spark)
    bronze.import_history(lake, BronzeTables(spark, data_dir), [source])
    return select_or_null(
        silver.rebuild_snapshot(lake, source).rows,
        [ROW_ID_COLUMN, *source.columns, *LINEAGE_COLUMNS],
    )
