"""Dry runs of the incremental jobs that replay a folder's history into a temporary lake.

``cutoffs`` are the ingestion timestamps that split the history into consecutive loads.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakemart.catalog import CUSTOMERS, ITEMS, ORDERS, Source
from lakemart.functions.times import timestamp_ntz_literal
from lakemart.incremental import addresses, backfill, orders, revenue
from lakemart.plans.bronze import append_loads
from lakemart.sources.lake import Lake
from lakemart.sources.tables import BronzeTables
from lakemart.sources.versions import Version

JULY_2022 = datetime(2022, 7, 1)
DECEMBER_2022 = datetime(2022, 12, 1)


def silver_orders_merge_new(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = (JULY_2022, DECEMBER_2022),
) -> DataFrame:
    """Build Silver orders by inserting only new orders, each tagged with its increment number."""
    lake = Lake.temporary(spark)
    _replay_incremental_loads(
        lake, data_dir, [ORDERS], cutoffs, orders.merge_new_orders
    )
    return orders.first_seen_orders(lake).read()


def silver_orders_upsert_latest(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = (DECEMBER_2022,)
) -> DataFrame:
    """Return the latest record for each order, with its first-seen time and status."""
    lake = Lake.temporary(spark)
    _replay_incremental_loads(
        lake, data_dir, [ORDERS], cutoffs, orders.refresh_current_orders
    )
    return orders.latest_states(lake)


def customer_address_history(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = (DECEMBER_2022,)
) -> DataFrame:
    """Return each account's address history, with the validity period of each address."""
    lake = Lake.temporary(spark)
    _replay_incremental_loads(
        lake, data_dir, [CUSTOMERS], cutoffs, addresses.merge_addresses
    )
    return addresses.address_history(lake).read()


def revenue_incremental_refresh(
    spark: SparkSession, data_dir: str, cutoff: datetime = DECEMBER_2022
) -> DataFrame:
    """Return daily revenue as published at the cutoff and as restated by later loads."""
    lake = Lake.temporary(spark)
    versions = _replay_incremental_loads(
        lake, data_dir, [ITEMS, ORDERS], [cutoff], revenue.refresh_revenue
    )
    return revenue.compare_revenue_versions(lake, *versions)


def delivery_kpis_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the delivery KPIs as of the end of each load day."""
    return backfill.delivery_kpis_as_of(BronzeTables(spark, data_dir).raw(ORDERS))


def _replay_incremental_loads(
    lake: Lake,
    data_dir: str,
    sources: Sequence[Source],
    cutoffs: Sequence[datetime],
    job: Callable[[Lake], Version],
) -> list[Version]:
    """Commit each period's rows to the Bronze layer as one load, and run the job after each."""
    history_dfs = list(map(BronzeTables(lake.spark, data_dir).whole, sources))
    ingested_at = col("ingestion_timestamp")
    versions = []
    for period_index, (start, end) in enumerate(
        pairwise([datetime.min, *cutoffs, datetime.max])
    ):
        in_period = (ingested_at >= timestamp_ntz_literal(start)) & (
            ingested_at < timestamp_ntz_literal(end)
        )
        for source, history_df in zip(sources, history_dfs, strict=True):
            append_loads(
                lake, source, history_df.filter(in_period), f"period-{period_index}"
            )
        versions.append(job(lake))
    return versions
