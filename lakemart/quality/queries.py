"""Data quality reports for a data directory. Reports that write tables use a temporary lake."""

from pyspark.sql import DataFrame, SparkSession

from lakemart.catalog import (
    CUSTOMERS,
    GEOLOCATION,
    ITEMS,
    ORDERS,
    PAYMENTS,
    ROW_ID_COLUMN,
    REVIEWS,
    SELLERS,
    SOURCES,
)
from lakemart.functions.text import strip
from lakemart.marts.registry import MARTS_BY_NAME
from lakemart.plans.gold import publish_marts
from lakemart.quality import (
    deliveries,
    duplicates,
    links,
    loads,
    orders,
    reconciliation,
    values,
)
from lakemart.quality.times import recover_times
from lakemart.sources.lake import Lake
from lakemart.sources.records import filter_records_by_source
from lakemart.sources.tables import BronzeTables


def row_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an audit of Bronze and Silver row counts per source and ingestion date."""
    tables = BronzeTables(spark, data_dir)
    audit_df = loads.row_count_audit(
        {source.name: tables.raw(source) for source in SOURCES}
    )
    return Lake.temporary(spark).audit("row_counts").write(audit_df).rows


def load_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each source's daily row count with its baseline, and flag spikes and drops."""
    tables = BronzeTables(spark, data_dir)
    return loads.detect_volume_anomalies(
        {source.name: tables.raw(source) for source in SOURCES}
    )


def replayed_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate file loads, regardless of file name, each with its original load."""
    tables = BronzeTables(spark, data_dir)
    return loads.replayed_loads(
        {source.name: tables.whole(source) for source in SOURCES}
    )


def revenue_replay_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate rows and replayed files inflate published monthly revenue."""
    tables = BronzeTables(spark, data_dir)
    return loads.replay_inflation(
        published=(tables.conformed(ITEMS), tables.conformed(ORDERS)),
        deduplicated=(tables.keyed(ITEMS), tables.keyed(ORDERS)),
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ingestion lag in days of items, payments and reviews relative to their orders."""
    tables = BronzeTables(spark, data_dir)
    child_dfs = {
        source.name: tables.keyed(source) for source in (ITEMS, PAYMENTS, REVIEWS)
    }
    return loads.arrival_lags(tables.keyed(ORDERS), child_dfs)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, blank, padded and distinct values in every source column."""
    tables = BronzeTables(spark, data_dir)
    return values.column_profile(
        {source.name: tables.whole(source) for source in SOURCES}
    )


def failed_cast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the numeric and timestamp values that fail to cast and become null."""
    tables = BronzeTables(spark, data_dir)
    sources_with_casts = [
        source
        for source in SOURCES
        if set(source.columns.values()) & set(values.PARSED_KINDS)
    ]
    return values.count_failed_casts(
        {source.name: tables.raw(source) for source in sources_with_casts}
    )


def time_layout_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reparse timestamps that fail strict parsing, using each column's inferred date format."""
    tables = BronzeTables(spark, data_dir)
    bronze_dfs = {source.name: tables.whole(source) for source in (ORDERS, REVIEWS)}
    recovered_df, _ = recover_times(Lake.temporary(spark), bronze_dfs)
    return recovered_df


def city_spelling_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every city name variant in the lake to its canonical spelling."""
    tables = BronzeTables(spark, data_dir)
    sources_by_prefix = {
        "geolocation": GEOLOCATION,
        "customer": CUSTOMERS,
        "seller": SELLERS,
    }
    return values.build_city_spelling_map(
        [
            tables.typed(source).selectExpr(
                f"{prefix}_state AS state", f"{prefix}_city AS city"
            )
            for prefix, source in sources_by_prefix.items()
        ]
    )


def csv_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed records in pending CSV files and return them with rejection reasons."""
    records = BronzeTables(spark, data_dir).csv_records()
    _, rejected_df = deliveries.quarantine_records(Lake.temporary(spark), records)
    return rejected_df.drop("received_at", "header_text", "record_text")


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report extra and missing columns in pending files, relative to their source schemas."""
    return deliveries.schema_drift(
        filter_records_by_source(BronzeTables(spark, data_dir).csv_records())
    )


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest type that fits all values in each column of each pending file."""
    return deliveries.infer_column_types(
        filter_records_by_source(BronzeTables(spark, data_dir).csv_records())
    )


def orphan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with no parent or multiple parents for each foreign key."""
    tables = BronzeTables(spark, data_dir)
    fixed_schema_sources = [source for source in SOURCES if not source.open_schema]
    return links.orphan_report(
        {source.name: tables.conformed(source) for source in fixed_schema_sources}
    )


def orders_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine orders with invalid keys or timestamps and return them with rejection reasons."""
    bronze_df = BronzeTables(spark, data_dir).whole(ORDERS)
    _, rejected_df = orders.quarantine_orders(Lake.temporary(spark), bronze_df)
    return rejected_df.select(
        ROW_ID_COLUMN, strip("order_id").alias("order_id"), "reasons"
    )


def stale_order_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the order statuses in the marts with the latest ingested statuses."""
    return orders.count_status_transitions(BronzeTables(spark, data_dir).typed(ORDERS))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose payment total does not match their item total."""
    tables = BronzeTables(spark, data_dir)
    return orders.find_payment_mismatches(*map(tables.keyed, (ORDERS, ITEMS, PAYMENTS)))


def silver_dedup_business_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a typed, deduplicated table per source with a business key, and report row counts."""
    tables = BronzeTables(spark, data_dir)
    bronze_dfs = {
        source.name: tables.whole(source) for source in SOURCES if source.business_key
    }
    return duplicates.deduplicate_all(Lake.temporary(spark), bronze_dfs)


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the marts and reconcile their totals to detect dropped or double-counted rows."""
    tables = BronzeTables(spark, data_dir)
    lake = Lake.temporary(spark)
    input_dfs = {
        source.name: tables.conformed(source)
        for source in (ORDERS, CUSTOMERS, ITEMS, REVIEWS)
    }
    marts = [MARTS_BY_NAME[name] for name in reconciliation.ROW_WEIGHTS]
    publish_marts(lake, input_dfs, marts, csv_twins=False)
    return reconciliation.reconcile_marts(lake)
