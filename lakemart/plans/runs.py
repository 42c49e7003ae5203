"""End-to-end pipeline runs, from delivered files to Gold, resumable after any interruption."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lakemart.catalog import SOURCES, Source
from lakemart.marts.registry import MARTS
from lakemart.operators.combine import union_by_name
from lakemart.plans import bronze, gold, silver
from lakemart.sources.deliveries import CsvFile, delivery_id
from lakemart.sources.lake import Lake
from lakemart.sources.literals import literal_table
from lakemart.sources.location import Location
from lakemart.sources.retractions import LOAD_SCHEMA

STAGES = ("bronze", "silver", "gold")


@dataclass(frozen=True)
class Run:
    """A resumable pipeline run for one batch of files.

    All state needed for a restart is persisted in the lake: the file manifest, a commit receipt
    for each loaded source and a checkpoint with row counts for each completed stage.
    """

    lake: Lake
    files: tuple[CsvFile, ...]
    csv_twins: bool = True

    @classmethod
    def start(
        cls, lake: Lake, files: Sequence[CsvFile], csv_twins: bool = True
    ) -> Self:
        """Register a run in the lake. A run is identified by its files and their arrival times."""
        run = cls(lake, tuple(files), csv_twins)
        plan_path = run._record("plan")
        if not plan_path.exists():
            plan_path.create_json(
                {"files": [file.to_json() for file in files], "csv_twins": csv_twins}
            )
        return run

    @classmethod
    def unfinished(cls, lake: Lake) -> list[Self]:
        """Return the runs that were started in this lake but have not published Gold."""
        plans = [
            plan_path.read_json()
            for plan_path in lake.runs.glob("*/plan.json")
            if not (plan_path.parent / f"{STAGES[-1]}.json").exists()
        ]
        return [
            cls(lake, tuple(map(CsvFile.from_json, plan["files"])), plan["csv_twins"])
            for plan in plans
        ]

    def ingest(self, sources: Sequence[Source] = SOURCES) -> dict[str, int]:
        """Ingest the given sources, skipping any that this run has already loaded."""
        return bronze.ingest(self.lake, self.files, sources)

    def advance(self, last_stage: str = STAGES[-1]) -> dict[str, dict[str, int]]:
        """Run pending stages through ``last_stage`` and return row counts by stage and table."""
        counts = {}
        for stage in STAGES[: STAGES.index(last_stage) + 1]:
            checkpoint = self._record(stage)
            if not checkpoint.exists():
                checkpoint.create_json(self._execute(stage))
            counts[stage] = checkpoint.read_json()
        return counts

    def _execute(self, stage: str) -> dict[str, int]:
        if stage == "bronze":
            return self.ingest()
        if stage == "silver":
            return {
                name: result.silver_rows
                for name, result in silver.rebuild_snapshots(self.lake).items()
            }
        published = gold.publish(self.lake, self.csv_twins)
        return {name: result.row_count for name, result in published.items()}

    def _record(self, name: str) -> Location:
        return self.lake.runs / delivery_id(self.files) / f"{name}.json"


def resume(lake: Lake) -> list[dict[str, dict[str, int]]]:
    """Resume all unfinished runs using only the state persisted in the lake."""
    return [run.advance() for run in Run.unfinished(lake)]


def table_row_counts(lake: Lake) -> DataFrame:
    """Return the row count of every existing Bronze, Silver and non-stale Gold table."""
    current_marts = [mart for mart in MARTS if not lake.gold(mart.name).is_stale()]
    tables = {
        **{("bronze", source.name): lake.bronze(source) for source in SOURCES},
        **{("silver", source.name): lake.silver(source) for source in SOURCES},
        **{("gold", mart.name): lake.gold(mart.name) for mart in current_marts},
    }
    existing_tables = {
        key: table for key, table in tables.items() if table.folder.exists()
    }
    # Counting needs only the columns that identify retracted loads, so skip schema inference.
    count_dfs = [
        table.read(LOAD_SCHEMA).selectExpr(
            f"'{layer}' AS layer", f"'{name}' AS table_name", "count(*) AS row_count"
        )
        for (layer, name), table in existing_tables.items()
    ]
    table_names_df = literal_table(
        lake.spark, existing_tables, "layer string, table_name string"
    )
    return (
        union_by_name([table_names_df, *count_dfs])
        .groupBy("layer", "table_name")
        .agg(expr("coalesce(sum(row_count), 0) AS row_count"))
    )
