"""Tests for rebuilding Silver, publishing Gold, and resuming interrupted runs."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import lit

from lakemart.catalog import (
    CATEGORIES,
    GEOLOCATION,
    ITEMS,
    ORDERS,
    PAYMENTS,
    SELLERS,
    SOURCES,
)
from lakemart.plans import bronze, gold, runs, silver, star
from lakemart.sources.deliveries import find_files
from lakemart.sources.lake import Lake
from lakemart.sources.location import Location
from lakemart.sources.snapshots import StaleTableError
from lakemart.sources.tables import BronzeTables
from tests.shop import FIRST_RUN, get_file_mtimes, write_shop


@pytest.fixture
def shop_files(spark, tmp_path):
    return find_files(Location(spark, write_shop(tmp_path / "in")), SOURCES, FIRST_RUN)


@pytest.fixture
def fill_silver(spark, lake, small_data):
    """Return a function that writes Silver snapshots, optionally dropping columns."""

    def write_silver(sources, drop_cols=()):
        tables = BronzeTables(spark, small_data)
        bronze_dfs = {
            source.name: tables.raw(source).drop(*drop_cols) for source in sources
        }
        silver.write_snapshots(lake, bronze_dfs)

    return write_silver


def test_run_resumes_after_interruptions_in_two_stages(spark, lake, shop_files):
    runs.Run.start(lake, shop_files, csv_twins=False).ingest(SOURCES[:4])
    bronze_mtimes = get_file_mtimes(lake.root / "raw")
    assert not lake.bronze(ITEMS).folder.exists()

    reopened_lake = Lake.at(spark, lake.root.path)
    with mock.patch.object(gold, "publish", side_effect=OSError), pytest.raises(
        OSError
    ):
        runs.resume(reopened_lake)
    (counts,) = runs.resume(reopened_lake)

    assert bronze_mtimes.items() <= get_file_mtimes(lake.root / "raw").items()
    assert (counts["bronze"]["orders"], counts["silver"]["orders"]) == (8, 7)
    recorded_counts = {
        (stage, *entry) for stage in counts for entry in counts[stage].items()
    }
    assert recorded_counts == set(runs.table_row_counts(lake).collect())
    assert len(recorded_counts) == 31
    assert not lake.gold_csv("dim_date").folder.exists()

    final_mtimes = get_file_mtimes(lake.root)
    assert runs.resume(reopened_lake) == []
    assert runs.Run.start(reopened_lake, shop_files).advance() == counts
    assert get_file_mtimes(lake.root) == final_mtimes


def test_silver_rebuild_is_idempotent(lake, shop_files):
    bronze.ingest(lake, shop_files, [ORDERS])
    first_rows = sorted(silver.rebuild_snapshot(lake, ORDERS).rows.collect())
    second_result = silver.rebuild_snapshot(lake, ORDERS)
    assert sorted(second_result.rows.collect()) == first_rows
    assert (second_result.bronze_rows, second_result.silver_rows) == (8, 7)


def test_silver_rebuild_requires_bronze_directory_with_data_file(lake):
    with pytest.raises(FileNotFoundError, match="No table"):
        silver.rebuild_snapshot(lake, ITEMS)
    lake.bronze(ITEMS).folder.make_folder()
    with pytest.raises(FileNotFoundError, match="No data file"):
        silver.rebuild_snapshot(lake, ITEMS)


def test_gold_writes_nothing_when_required_table_is_missing(lake, fill_silver):
    fill_silver([source for source in gold.REQUIRED_SOURCES if source != SELLERS])
    with pytest.raises(FileNotFoundError, match="sellers"):
        gold.publish(lake)
    assert not (lake.root / "curated").exists()
    with pytest.raises(FileNotFoundError, match="revenue_by_day"):
        gold.revenue_series(lake)


def test_gold_fails_on_corrupt_optional_table(lake, fill_silver):
    fill_silver([*gold.REQUIRED_SOURCES, GEOLOCATION])
    # Simulate corruption with a data file that is not valid Parquet.
    Path(lake.silver(GEOLOCATION).folder.path, "damaged.parquet").write_text(
        "not a table"
    )
    with pytest.raises(Exception, match="damaged.parquet"):
        gold.publish(lake)
    assert not (lake.root / "curated").exists()


def test_gold_skips_marts_with_missing_columns(lake, fill_silver):
    fill_silver(
        gold.REQUIRED_SOURCES,
        drop_cols=["customer_unique_id", "freight_value", "payment_type"],
    )
    status = {
        row.mart: row
        for row in gold.publication_status(lake, gold.publish(lake)).collect()
    }
    skipped_marts = {name for name, row in status.items() if not row.published}
    assert skipped_marts == {"customers_by_state", "payment_mix_by_day"}
    assert status["revenue_by_day"].revenue_total > 0


def test_outputs_skipped_by_publish_are_stale_until_refreshed(lake, fill_silver):
    fill_silver(gold.REQUIRED_SOURCES)
    schema = gold.publish(lake)["dim_date"].rows.schema
    fill_silver([PAYMENTS], drop_cols=["payment_type"])
    gold.publish(lake, csv_twins=False)
    with pytest.raises(StaleTableError, match="payment_type"):
        lake.gold("payment_mix_by_day").read()
    with pytest.raises(StaleTableError, match="published again"):
        lake.gold_csv("dim_date").read(schema)
    assert runs.table_row_counts(lake).filter("layer = 'gold'").count() == 10

    fill_silver([PAYMENTS])
    assert gold.control_totals(lake, gold.publish(lake)).count() == 11


def test_gold_parses_custom_date_format_only_when_configured(
    spark, lake, fill_silver, small_data
):
    fill_silver(gold.REQUIRED_SOURCES)
    orders_df = BronzeTables(spark, small_data).raw(ORDERS)
    ts_col = "order_purchase_timestamp"
    silver.write_snapshot(
        lake, ORDERS, orders_df.withColumn(ts_col, lit("10/02/2017 10:56"))
    )
    assert gold.read_silver(lake)["orders"].filter(f"{ts_col} IS NOT NULL").isEmpty()
    published = gold.publish(lake, csv_twins=False, time_layouts={ts_col: "MM/DD/YYYY"})
    assert [row[1:4] for row in published["dim_date"].rows.collect()] == [(2017, 10, 2)]


def test_incremental_loads_preserve_surrogate_keys(spark, lake, small_data):
    dim_rows = []
    for load_id, date_filter in enumerate(("< '2022-01-01'", ">= '2022-01-01'")):
        for source in (ORDERS, ITEMS, CATEGORIES, *star.DIMENSIONS.values()):
            df = (
                BronzeTables(spark, small_data)
                .raw(source)
                .filter(f"ingestion_date {date_filter}")
            )
            bronze.append_loads(lake, source, df, str(load_id))
        star.publish_star(lake, BronzeTables(spark, lake.root.path))
        dim_rows.append(set(lake.gold("dim_customer").read().collect()))
    assert dim_rows[0] < dim_rows[1]
    assert sorted(row.customer_key for row in dim_rows[1]) == list(
        range(len(dim_rows[1]))
    )

    gold.write_table(
        lake, "dim_seller", spark.sql("SELECT 0L AS seller_key"), csv_twin=False
    )
    assert {
        row.dimension for row in star.find_invalid_foreign_keys(lake).collect()
    } == {"dim_seller"}


def test_csv_export_preserves_row_order_and_text_across_part_files(
    lake, table, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    expected_csv = {None: "", "": '""', " a ": " a ", 'b"\\,': '"b""\\,"'}
    rows = [(index, text) for index, text in enumerate(list(expected_csv) * 50)]
    for _ in range(2):
        gold.write_table(
            lake,
            "texts",
            table("n int, text string", rows).orderBy("n", ascending=False),
        )
    part_files = sorted(Path(lake.gold_csv("texts").folder.path).glob("*.csv"))
    lines = [
        line
        for part_file in part_files
        for line in part_file.read_text().splitlines()[1:]
    ]
    assert len(part_files) > 1
    assert lines == [f"{index},{expected_csv[text]}" for index, text in reversed(rows)]
