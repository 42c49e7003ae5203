"""Utilities for running this package's Python code in Spark tasks."""

import gc
import io
import zipfile
from collections.abc import Callable, Hashable, Iterator
from functools import cache
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakemart.sources.scratch import scratch_folder

# Process texts in chunks of about this size so that a task's arrays fit in the CPU cache.
TARGET_CHUNK_BYTES = 1024 * 1024

# Limit Arrow batch size: both the JVM (off-heap) and the worker hold a few copies of each batch.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * TARGET_CHUNK_BYTES

type Batches = Iterator[pa.RecordBatch]

_worker_cache: dict[tuple, Any] = {}


def get_or_build_cached[T](build: Callable[..., T], *args: Hashable) -> T:
    """Return ``build(*args)``, cached per worker until the worker runs a different operation."""
    key = (build, *args)
    if key not in _worker_cache:
        _clear_worker_cache()
        _worker_cache[key] = build(*args)
    return _worker_cache[key]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterator[dict]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields dictionaries of the ``schema`` columns."""
    prepare_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        _clear_worker_cache()
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def chunk_batches(batches: Batches, extra_bytes_column: str | None = None) -> Batches:
    """Split batches on row boundaries into chunks of about ``TARGET_CHUNK_BYTES`` of ``text``.

    ``extra_bytes_column`` names a column with each row's additional payload size.
    """
    for batch in batches:
        extra_bytes = batch[extra_bytes_column].to_numpy() if extra_bytes_column else 0
        for start, stop in iter_chunk_bounds(batch["text"], extra_bytes):
            yield batch.slice(start, stop - start)


def iter_chunk_bounds(
    texts: pa.Array, extra_bytes: np.ndarray | int = 0
) -> Iterator[tuple[int, int]]:
    """Return the row ranges that :func:`chunk_batches` uses to split non-null texts."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy() + extra_bytes, dtype=np.int64)
        // TARGET_CHUNK_BYTES
    )
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return zip(starts, [*starts[1:], len(texts)])


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array whose element ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def packed_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each range as a binary value, which Spark stores and transfers much faster than lists."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack(
    packed: pa.Array, dtype: np.dtype | type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return values and offsets of non-null strings or bytes. Inverse of :func:`packed_array`."""
    packed = packed.cast(pa.large_binary())
    _, offset_buf, data_buf = packed.buffers()
    offsets = np.frombuffer(offset_buf, np.int64)[
        packed.offset : packed.offset + len(packed) + 1
    ]
    values = np.frombuffer(data_buf or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the executors and limit the Arrow batch size if it is unset."""
    _ship_library(spark.sparkContext)
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def _clear_worker_cache() -> None:
    if _worker_cache:
        _worker_cache.clear()
        gc.collect()


@cache
def _ship_library(context: SparkContext) -> None:
    """Make the library importable on executors even if it is only installed on the driver."""
    package = Path(__file__).parents[1]
    if not package.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package.rglob("*.py")):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    folder = scratch_folder(SparkSession.active(), "code")
    zip_path = folder / f"{folder.name}.zip"
    zip_path.create_bytes(buffer.getvalue())
    context.addPyFile(zip_path.uri())
