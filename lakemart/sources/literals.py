"""Small metadata tables, such as lists of files or expected columns."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_BROADCAST_BYTES = 32 * 1024 * 1024


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame via Arrow, so it has a known size and needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow(rows, struct_type), struct_type)


def lookup_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a lookup DataFrame via Arrow, with a broadcast hint if it is small enough."""
    struct_type = StructType.fromDDL(schema)
    arrow_table = _to_arrow(rows, struct_type)
    df = spark.createDataFrame(arrow_table, struct_type)
    return broadcast(df) if arrow_table.nbytes <= MAX_BROADCAST_BYTES else df


def _to_arrow(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
