"""Test the CLI against a lake built from the synthetic shop data."""

import io
import json
from contextlib import redirect_stdout

import pytest

from lakemart.cli import main
from lakemart.sources.lake import Lake
from tests.shop import FIRST_RUN, write_shop


def command(spark, lake, *arguments):
    """Run a CLI command, assert that it succeeds and return its stdout."""
    with redirect_stdout(io.StringIO()) as stdout:
        assert main([*map(str, arguments), "--lake", lake.root.path], spark) == 0
    return stdout.getvalue()


@pytest.fixture(scope="module")
def shop_lake(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("cli")
    lake = Lake.at(spark, str(base_dir / "lake"))
    run_args = ["--source-dir", write_shop(base_dir / "in"), "--run-time", FIRST_RUN]
    assert list(
        json.loads(command(spark, lake, "run", *run_args, "--stage", "bronze"))
    ) == ["bronze"]
    (counts,) = json.loads(command(spark, lake, "resume"))
    assert counts["gold"]["revenue_by_day"] == 3
    return lake


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        ("consolidate --source orders", '"silver_rows": 7'),
        ("run --stage gold --no-csv", '"dim_date": 4'),
        ("publish-star", '"fact_sales": 8'),
        ("preview items", "shop_order_items.csv"),
        ("series", "2017-01-01 00:00:00"),
        ("sizes", "aov_by_day"),
        ("refresh refreshed_revenue", '"version": 1'),
        ("refresh address_history", '"customers": 1'),
        ("superseded", "[]"),
        ("check orders", "times_backwards"),
        ("check times --time-layout order_approved_at=DD/MM/YYYY", "DD/MM/YYYY"),
        ("check marts", "located_orders"),
        ("check row-counts", "dropped_rows"),
        ("report revenue_forecast_by_state --cutoff 2017-01-03", "2017-01-30"),
        ("report revenue_by_day", "165.0"),
    ],
)
def test_command_prints_expected_output(spark, shop_lake, arguments, expected):
    assert expected in command(spark, shop_lake, *arguments.split())


def test_show_prints_streaming_table(spark, shop_lake):
    command(spark, shop_lake, "stream", "live_order_counts")
    assert "canceled" in command(spark, shop_lake, "show", "live_order_counts")


def test_report_publishes_to_gold(spark, shop_lake):
    command(spark, shop_lake, "report", "revenue_trend", "--publish-to", shop_lake.root)
    assert shop_lake.gold("revenue_trend").read().count() == 730


def test_ingests_single_file_with_arbitrary_name(spark, lake, tmp_path):
    (tmp_path / "export.txt").write_text("seller_id\ns1\n")
    arguments = ["ingest", "--file", tmp_path / "export.txt", "--source", "sellers"]
    assert json.loads(command(spark, lake, *arguments)) == {"sellers": 1}
    assert "in_bronze" in command(spark, lake, *arguments, "--only-new")


def test_failure_prints_error_and_returns_nonzero_exit_code(spark, lake, capsys):
    assert main(["publish", "--lake", lake.root.path], spark) == 1
    assert "staging/ecommerce/orders" in capsys.readouterr().err
