"""Build, refresh, check and analyse a marketplace data lake."""

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from inspect import signature
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lakemart.catalog import ORDERS, SOURCES, SOURCES_BY_NAME, Source
from lakemart.functions.casts import DATE_LAYOUTS
from lakemart.incremental import addresses, orders, revenue
from lakemart.operators.time_layouts import time_columns
from lakemart.plans import bronze, gold, repairs, runs, silver, star
from lakemart.quality.deliveries import quarantine_records
from lakemart.quality.duplicates import deduplicate_all
from lakemart.quality.loads import row_count_audit
from lakemart.quality.orders import quarantine_orders
from lakemart.quality.reconciliation import reconcile_marts
from lakemart.quality.times import recover_times
from lakemart.reports import discover_all_reports, discover_reports
from lakemart.session import build_session
from lakemart.sources.deliveries import CsvFile, find_files
from lakemart.sources.lake import Lake
from lakemart.sources.literals import literal_table
from lakemart.sources.location import Location
from lakemart.sources.records import (
    read_records,
    filter_records_by_source,
    unpack_records,
)
from lakemart.sources.retractions import LOAD_SCHEMA
from lakemart.sources.tables import BronzeTables
from lakemart.streaming.flows import run_available_now, start_flows
from lakemart.streaming.ingest import ingest_flows
from lakemart.streaming.orders import (
    live_overdue_orders,
    order_count_flows,
    order_counts,
    overdue_flows,
)
from lakemart.streaming.revenue import (
    live_payment_mix,
    live_revenue,
    payment_mix_flows,
    revenue_flows,
)
from lakemart.streaming.reviews import live_review_windows, review_window_flows

type Options = argparse.Namespace
type Command = Callable[[Lake, Options], Any]

REFRESH_JOBS = {
    "first_seen_orders": orders.merge_new_orders,
    "current_orders": orders.refresh_current_orders,
    "address_history": addresses.merge_addresses,
    "refreshed_revenue": revenue.refresh_revenue,
}

STREAMS = {
    "live_order_counts": order_count_flows,
    "overdue_alerts": overdue_flows,
    "live_revenue": revenue_flows,
    "live_payment_mix": payment_mix_flows,
    "live_review_windows": review_window_flows,
}

# How to read what the refreshes and streams maintain.
MAINTAINED_TABLES = {
    "first_seen_orders": lambda lake: orders.first_seen_orders(lake).read(),
    "current_orders": lambda lake: orders.current_orders(lake).read(),
    "address_history": lambda lake: addresses.address_history(lake).read(),
    "refreshed_revenue": lambda lake: revenue.refreshed_revenue(lake).read(),
    "live_order_counts": lambda lake: order_counts(lake).read(),
    "overdue_alerts": live_overdue_orders,
    "live_revenue": live_revenue,
    "live_payment_mix": live_payment_mix,
    "live_review_windows": live_review_windows,
}


def run(lake: Lake, options: Options) -> dict:
    """Take a folder of CSV files through Bronze, Silver and Gold, or run one of these stages."""
    if options.stage == "silver":
        return {"silver": consolidate(lake, options)}
    if options.stage == "gold":
        return {"gold": publish(lake, options)}
    if not options.source_dir:
        raise ValueError("--source-dir is needed unless --stage is silver or gold")
    files = find_files(
        Location(lake.spark, options.source_dir), SOURCES, options.run_time
    )
    started = runs.Run.start(lake, files, options.csv_twins)
    return started.advance(options.stage or runs.STAGES[-1])


def resume(lake: Lake, options: Options) -> list:
    """Finish the runs that stopped halfway."""
    return runs.resume(lake)


def ingest(lake: Lake, options: Options) -> dict | list:
    """Append CSV files, or an archive of their records, to Bronze."""
    sources = _get_selected_sources(options)
    if options.file:
        if len(sources) != 1:
            raise ValueError("--file needs exactly one --source")
        files = [
            CsvFile.inspect(
                Location(lake.spark, options.file), sources[0], options.run_time
            )
        ]
    elif options.records:
        records = read_records(Location(lake.spark, options.records))
        if options.quarantine:
            records, _ = quarantine_records(lake, records)
        files = unpack_records(filter_records_by_source(records, sources), lake.landing)
    else:
        files = find_files(
            Location(lake.spark, options.source_dir), sources, options.run_time
        )
    if not options.only_new:
        return bronze.ingest(lake, files, sources)
    actions = bronze.ingest_new_files(lake, files)
    return [
        {"source": file.source, "file": file.name, "action": actions[file]}
        for file in files
    ]


def import_history(lake: Lake, options: Options) -> dict:
    """Copy the Bronze tables of an export, or of another lake, into this one."""
    sources = _get_selected_sources(options)
    if options.inferred_types:
        return bronze.import_typed_lake(
            lake, Location(lake.spark, options.folder), sources
        )
    return bronze.import_history(
        lake, BronzeTables(lake.spark, options.folder), sources
    )


def consolidate(lake: Lake, options: Options) -> dict:
    """Rebuild Silver snapshots from all Bronze history."""
    return {
        name: {"bronze_rows": rebuilt.bronze_rows, "silver_rows": rebuilt.silver_rows}
        for name, rebuilt in silver.rebuild_snapshots(
            lake, _get_selected_sources(options)
        ).items()
    }


def publish(lake: Lake, options: Options) -> dict:
    """Publish the Gold marts from Silver."""
    published = gold.publish(lake, options.csv_twins, dict(options.time_layout))
    return {name: mart.row_count for name, mart in published.items()}


def publish_star(lake: Lake, options: Options) -> dict:
    """Publish the sales facts and their customer, product and seller dimensions from Bronze."""
    return star.publish_star(lake, _get_bronze_tables(lake))


def retract(lake: Lake, options: Options) -> dict:
    """Take replayed or named loads out of Bronze, and restate Silver and Gold without them."""
    named = [
        (source, _wall_clock_time(time), file) for source, time, file in options.load
    ]
    if unknown := {source for source, _, _ in named} - SOURCES_BY_NAME.keys():
        raise ValueError(f"Unknown source: {', '.join(sorted(unknown))}")
    schema = f"source_name string, {LOAD_SCHEMA}"
    loads = literal_table(lake.spark, named, schema) if named else None
    return repairs.retract_loads(
        lake, loads, options.csv_twins, dict(options.time_layout)
    )


def preview(lake: Lake, options: Options) -> DataFrame:
    """Show the rows of a Bronze table that arrived first."""
    return bronze.preview(lake.read_bronze(SOURCES_BY_NAME[options.table]))


def series(lake: Lake, options: Options) -> DataFrame:
    """Show the published daily revenue as a time series."""
    return gold.revenue_series(lake)


def sizes(lake: Lake, options: Options) -> DataFrame:
    """Count the rows of every Bronze, Silver and Gold table."""
    return runs.table_row_counts(lake).orderBy("layer", "table_name")


def refresh(lake: Lake, options: Options) -> dict:
    """Merge new Bronze loads into an incrementally maintained table."""
    version = REFRESH_JOBS[options.table](lake)
    merged = {source: len(loads) for source, loads in version.progress["loads"].items()}
    return {"version": version.number, "merged_loads": merged}


def superseded(lake: Lake, options: Options) -> list:
    """List the folders of old table versions, which your retention rules may remove."""
    return [folder.path for folder in lake.superseded(options.keep)]


def check(lake: Lake, options: Options) -> DataFrame:
    """Run a quality job that leaves its tables in the lake."""
    tables = _get_bronze_tables(lake)
    match options.job:
        case "orders":
            _, rejected = quarantine_orders(lake, tables.whole(ORDERS))
            return rejected.groupBy("reasons").count().orderBy("reasons")
        case "duplicates":
            with_keys = [source for source in SOURCES if source.business_key]
            return deduplicate_all(
                lake, {each.name: tables.whole(each) for each in with_keys}
            )
        case "row-counts":
            audit = row_count_audit(
                {source.name: tables.raw(source) for source in SOURCES}
            )
            return lake.audit("row_counts").write(audit).rows
        case "times":
            histories = {
                each.name: tables.whole(each) for each in SOURCES if time_columns(each)
            }
            return recover_times(lake, histories, dict(options.time_layout))[1]
        case _:
            return reconcile_marts(lake)


def stream(lake: Lake, options: Options) -> None:
    """Run a stream through what is available now, or with --every until it is stopped."""
    if options.job in STREAMS:
        flows = STREAMS[options.job](lake)
    elif options.inbox:
        inbox = Location(lake.spark, options.inbox)
        per_source = (
            ingest_flows(lake, inbox, each, options.name)
            for each in _get_selected_sources(options)
        )
        flows = [flow for each in per_source for flow in each]
    else:
        raise ValueError("The ingest stream needs --inbox")
    if options.every:
        start_flows(lake, flows, options.every)
        lake.spark.streams.awaitAnyTermination()
    else:
        run_available_now(lake, flows)


def show(lake: Lake, options: Options) -> DataFrame | dict:
    """Show a table that a refresh or a stream maintains, or publish it as it stands."""
    return _publish_if_requested(MAINTAINED_TABLES[options.name](lake), options)


def report(lake: Lake, options: Options) -> DataFrame | dict:
    """Compute a mart, check, analysis or model from a lake or an export of Bronze tables."""
    job = discover_all_reports()[options.name]
    arguments = {}
    if options.cutoff:
        if (
            options.name not in discover_reports("models")
            or "cutoff" not in signature(job).parameters
        ):
            raise ValueError(f"{options.name} takes no --cutoff")
        arguments["cutoff"] = options.cutoff
    return _publish_if_requested(job(lake.spark, lake.root.path, **arguments), options)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lakemart", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Command, *shared: Callable, **details: Any
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        sub = commands.add_parser(name, help=summary, description=summary, **details)
        sub.set_defaults(command=command, source=None, time_layout=[])
        sub.add_argument("--lake", required=True, help="the lake's root folder")
        for add_options in shared:
            add_options(sub)
        return sub

    sub = add(run, _run_time_option, _twin_option)
    sub.add_argument(
        "--source-dir", help="the folder with ecommerce/ and marketing/ CSV files"
    )
    sub.add_argument("--stage", choices=runs.STAGES, help="run only this stage")

    add(resume)

    sub = add(ingest, _run_time_option, _source_option)
    origin = sub.add_mutually_exclusive_group(required=True)
    origin.add_argument(
        "--source-dir", help="the folder with ecommerce/ and marketing/ CSV files"
    )
    origin.add_argument("--file", help="one CSV file of any name")
    origin.add_argument("--records", help="a Parquet archive of CSV records")
    sub.add_argument(
        "--only-new", action="store_true", help="skip file names already in Bronze"
    )
    sub.add_argument(
        "--quarantine", action="store_true", help="set malformed --records aside"
    )

    sub = add(import_history, _source_option)
    sub.add_argument("folder", help="the export, or the other lake's root")
    sub.add_argument(
        "--inferred-types",
        action="store_true",
        help="the other lake has one Parquet file per load, each with its own column types",
    )

    add(consolidate, _source_option)
    add(publish, _twin_option, _layout_option)
    add(publish_star)
    add(retract, _twin_option, _layout_option).add_argument(
        "--load",
        action="append",
        nargs=3,
        default=[],
        metavar=("SOURCE", "TIME", "FILE"),
        help="a load by its ingestion time and file name (default: all that repeat an earlier one)",
    )
    add(preview, _rows_option).add_argument("table", choices=SOURCES_BY_NAME)
    add(series, _rows_option)
    add(sizes, _rows_option)

    add(refresh).add_argument("table", choices=REFRESH_JOBS)
    add(superseded).add_argument(
        "--keep", type=int, default=2, help="versions that stay readable"
    )

    sub = add(check, _rows_option, _layout_option)
    sub.add_argument(
        "job", choices=["orders", "duplicates", "row-counts", "times", "marts"]
    )

    sub = add(stream, _source_option)
    sub.add_argument("job", choices=["ingest", *STREAMS])
    sub.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    sub.add_argument(
        "--inbox", help="for ingest: the folder in which record archives appear"
    )
    sub.add_argument(
        "--name", default="ingest", help="for ingest: each inbox needs its own name"
    )

    add(show, _output_options).add_argument("name", choices=MAINTAINED_TABLES)

    listing = (
        f"  {name}\n      {job.__doc__}" for name, job in discover_all_reports().items()
    )
    sub = add(
        report,
        _output_options,
        epilog="\n".join(["reports:", *listing]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    sub.add_argument("name", choices=discover_all_reports(), metavar="name")
    sub.add_argument(
        "--cutoff", type=date.fromisoformat, help="the day a model predicts from"
    )
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command, print what it reports, and return the exit status."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lakemart").setLevel(logging.INFO)
    try:
        outcome = options.command(
            Lake.at(spark or build_session(), options.lake), options
        )
    except (OSError, ValueError) as error:
        print(f"lakemart: {error}", file=sys.stderr)
        return 1
    if isinstance(outcome, DataFrame):
        outcome.show(options.rows, truncate=40)
    elif outcome is not None:
        print(json.dumps(outcome, indent=2))
    return 0


def _run_time_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--run-time",
        type=_wall_clock_time,
        default=datetime.now(),
        help="the ingestion time to stamp (default: now); a retry with the same one adds nothing",
    )


def _twin_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--no-csv", dest="csv_twins", action="store_false", help="Parquet only"
    )


def _layout_option(parser: argparse.ArgumentParser) -> None:
    def time_layout(text: str) -> tuple[str, str]:
        column, _, layout = text.partition("=")
        if layout not in DATE_LAYOUTS or not any(
            column in time_columns(each) for each in SOURCES
        ):
            raise ValueError(text)
        return column, layout

    summary = (
        f"read a time column as one of {', '.join(DATE_LAYOUTS)} where it is not ISO"
    )
    parser.add_argument(
        "--time-layout",
        action="append",
        type=time_layout,
        metavar="COLUMN=LAYOUT",
        help=summary,
    )


def _source_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--source", action="append", choices=SOURCES_BY_NAME, help="default: all"
    )


def _rows_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--rows", type=int, default=40, help="how many rows to print")


def _output_options(parser: argparse.ArgumentParser) -> None:
    _rows_option(parser)
    _twin_option(parser)
    parser.add_argument(
        "--publish-to", metavar="LAKE", help="write it as a Gold table there"
    )


def _publish_if_requested(rows: DataFrame, options: Options) -> DataFrame | dict:
    if not options.publish_to:
        return rows
    target = Lake.at(rows.sparkSession, options.publish_to)
    return {
        options.name: gold.write_table(
            target, options.name, rows, options.csv_twins
        ).row_count
    }


def _wall_clock_time(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=None)


def _get_selected_sources(options: Options) -> list[Source]:
    return [
        source
        for source in SOURCES
        if source.name in (options.source or SOURCES_BY_NAME)
    ]


def _get_bronze_tables(lake: Lake) -> BronzeTables:
    return BronzeTables(lake.spark, lake.root.path)
