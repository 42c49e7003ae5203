"""Replay historical data through a stream, one ingestion period at a time."""

from collections.abc import Callable, Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from lakemart.catalog import Source
from lakemart.functions.times import timestamp_ntz_literal
from lakemart.plans.bronze import append_loads
from lakemart.session import run_concurrently
from lakemart.sources.lake import Lake
from lakemart.sources.tables import BronzeTables
from lakemart.streaming.flows import Flow, run_available_now

NUM_PERIODS = 3


def build_period_filters(
    df: DataFrame, time_column: str, num_periods: int = NUM_PERIODS
) -> list[Column]:
    """Return filters for up to ``num_periods`` ranges of similar row count that cover all timestamps."""
    percentiles = ", ".join(f"{step / num_periods}D" for step in range(1, num_periods))
    split_points = df.selectExpr(
        f"percentile_approx({time_column}, array({percentiles}), 100)"
    ).first()[0]
    bounds = [datetime.min, *sorted(set(split_points or ())), datetime.max]
    return [
        (col(time_column) >= timestamp_ntz_literal(start))
        & (col(time_column) < timestamp_ntz_literal(end))
        for start, end in pairwise(bounds)
    ]


def replay_bronze(
    lake: Lake,
    tables: BronzeTables,
    sources: Sequence[Source],
    make_flows: Callable[[Lake], list[Flow]],
) -> None:
    """Load each source's history into the lake by period, restarting the flows after each period."""
    history_dfs = {source.name: tables.raw(source) for source in sources}

    def load_period(period_index: int, period_filter: Column) -> None:
        def load_source(source: Source) -> int:
            period_df = history_dfs[source.name].filter(period_filter)
            return append_loads(lake, source, period_df, f"period-{period_index}")

        run_concurrently(lake.spark, load_source, sources)

    for period_index, period_filter in enumerate(
        build_period_filters(history_dfs[sources[0].name], "ingestion_timestamp")
    ):
        load_period(period_index, period_filter)
        run_available_now(lake, make_flows(lake))
