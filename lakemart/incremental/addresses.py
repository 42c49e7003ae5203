"""Customer address history with validity periods, as a type 2 slowly changing dimension (SCD2)."""

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from lakemart.catalog import ARRIVAL_ORDER_COLUMNS, CUSTOMERS
from lakemart.functions.text import strip
from lakemart.functions.times import timestamp_ntz_literal
from lakemart.incremental.increments import Increment
from lakemart.operators.combine import join_dimension, prefilter_by_key, union_by_name
from lakemart.operators.conform import typed
from lakemart.operators.ordered import RangePartitionedRows
from lakemart.sources.lake import Lake
from lakemart.sources.versions import Version, VersionedTable

_ADDRESS_STRUCT = (
    "struct(customer_zip_code_prefix, customer_city, customer_state) AS address"
)


def address_history(lake: Lake) -> VersionedTable:
    """Return the SCD2 table: one row per customer and address version, dated by ingestion time."""
    return lake.merged("customer_addresses", ("customer_id", "version_no"))


def merge_addresses(lake: Lake) -> Version:
    """Merge new customer loads, closing superseded address versions and inserting new ones.

    A record starts a version if its address differs from the customer's previous record. The
    stored current version represents all earlier records, so incremental merges match a full
    rebuild. A customer with a backdated record (at or before the high-water mark) is rebuilt from
    the full history, which can add versions but never removes any.
    """
    table = address_history(lake)
    increment = Increment.of(lake, table, [CUSTOMERS])
    if not increment.is_due:
        return increment.stored
    records_df = _extract_address_records(increment.new_rows(CUSTOMERS))
    max_timestamp = (
        records_df.selectExpr("max(ingestion_timestamp)").first()[0] or datetime.min
    )
    if not increment.is_first:
        high_water_mark = datetime.fromisoformat(increment.stored.progress["newest"])
        records_df = union_by_name(
            [records_df, *_read_prior_records(increment, records_df, high_water_mark)]
        )
        max_timestamp = max(max_timestamp, high_water_mark)
    return increment.commit(
        _build_changed_versions(_find_version_starts(records_df)),
        newest=max_timestamp.isoformat(),
    )


def _extract_address_records(raw_df: DataFrame) -> DataFrame:
    customers_df = typed(raw_df, CUSTOMERS).filter("customer_id IS NOT NULL")
    return customers_df.selectExpr(
        "customer_id", _ADDRESS_STRUCT, *ARRIVAL_ORDER_COLUMNS, "int(NULL) AS stored_no"
    )


def _read_prior_records(
    increment: Increment, new_df: DataFrame, high_water_mark: datetime
) -> Iterator[DataFrame]:
    """Yield current versions for customers in ``new_df``, or all merged records if backdated."""
    is_backdated = (
        F.min("ingestion_timestamp") <= timestamp_ntz_literal(high_water_mark)
    ).alias("backdated")
    customers_df = new_df.groupBy("customer_id").agg(is_backdated)
    in_order_keys_df = customers_df.filter("NOT backdated").select("customer_id")
    current_df = increment.table.read(increment.stored, keys=in_order_keys_df).filter(
        "is_current"
    )
    yield current_df.selectExpr(
        "customer_id",
        _ADDRESS_STRUCT,
        "valid_from AS ingestion_timestamp",
        "version_no AS stored_no",
    )
    backdated_keys_df = customers_df.filter("backdated").select("customer_id")
    if not backdated_keys_df.isEmpty():
        history_df = prefilter_by_key(
            increment.earlier_rows(CUSTOMERS), backdated_keys_df, strip("customer_id")
        )
        yield join_dimension(
            _extract_address_records(history_df),
            backdated_keys_df,
            "customer_id",
            "left_semi",
        )


def _find_version_starts(records_df: DataFrame) -> DataFrame:
    """Return the records that start an address version, numbered per customer."""
    address_changed = "address IS DISTINCT FROM previous"
    return (
        RangePartitionedRows.of(records_df, ["customer_id"], ARRIVAL_ORDER_COLUMNS)
        .with_previous("previous", "address")
        .with_running_totals(
            {"number": f"if({address_changed}, coalesce(stored_no, 1), 0)"}
        )
        .rows()
        .filter(address_changed)
    )


def _build_changed_versions(version_starts_df: DataFrame) -> DataFrame:
    """Build the new and updated SCD2 rows.

    Each input record starts one version and ends the previous one, so it is exploded to both
    version numbers before grouping.
    """
    return (
        version_starts_df.selectExpr(
            "*", "explode(array(int(number), int(number) - 1)) AS version_no"
        )
        .groupBy("customer_id", "version_no")
        .agg(
            expr("max(address) FILTER (WHERE number = version_no) AS address"),
            expr(
                "max(ingestion_timestamp) FILTER (WHERE number = version_no) AS valid_from"
            ),
            expr(
                "max(ingestion_timestamp) FILTER (WHERE number > version_no) AS valid_to"
            ),
            expr("any(stored_no IS NULL) AS changed"),
        )
        .filter("changed AND valid_from IS NOT NULL")
        .selectExpr(
            "customer_id",
            "version_no",
            "address.*",
            "valid_from",
            "valid_to",
            "valid_to IS NULL AS is_current",
        )
    )
