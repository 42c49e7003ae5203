"""Read Bronze loads written by a dataframe library that infers each file's schema separately."""

from collections import defaultdict

from pyspark.sql import DataFrame

from lakemart.catalog import LINEAGE_COLUMNS, ROW_ID_COLUMN
from lakemart.functions.text import quoted
from lakemart.operators.combine import union_by_name
from lakemart.sources.location import Location, parallel_map


def read_typed_loads(folder: Location) -> DataFrame:
    """Read all files in a date-partitioned folder as Bronze rows, casting data columns to strings.

    A column may be an integer in one load and a double or string in another. Spark cannot merge
    those schemas, so files are grouped by schema and each group is read separately. A row's index
    within its file becomes its row ID.

    Raises:
        FileNotFoundError: If the folder contains no data files.
    """
    files = folder.glob("ingestion_date=*/*.parquet")
    if not files:
        raise FileNotFoundError(f"No data file in {folder}")
    paths_by_schema = defaultdict(list)
    for file, schema in zip(
        files, parallel_map(Location.parquet_schema, files), strict=True
    ):
        paths_by_schema[schema].append(file.literal)

    def read_as_strings(paths: list[str]) -> DataFrame:
        df = folder.spark.read.parquet(*paths)
        target_types = {**dict.fromkeys(df.columns, "string"), **LINEAGE_COLUMNS}
        casts = [
            f"CAST({quoted(name)} AS {dtype}) AS {quoted(name)}"
            for name, dtype in target_types.items()
        ]
        return df.selectExpr(f"_metadata.row_index AS {ROW_ID_COLUMN}", *casts)

    return union_by_name(map(read_as_strings, paths_by_schema.values()))
