"""Paths on any storage available to the Spark session: local disk, HDFS or an object store."""

import json
import re
from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import dataclass, field
from functools import cached_property, lru_cache
from typing import Any, Self
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Storage calls mostly wait on network I/O, so many can run concurrently.
_storage_executor = ThreadPoolExecutor(32, thread_name_prefix="lakemart-storage")


def parallel_map[T, R](func: Callable[[T], R], items: Collection[T]) -> list[R]:
    """Run a storage call on each item concurrently, waiting for all before raising any error."""
    if len(items) < 2:
        return list(map(func, items))
    futures = [_storage_executor.submit(func, item) for item in items]
    wait(futures)
    return [future.result() for future in futures]


@dataclass(frozen=True)
class Location:
    """A file or directory accessed via Hadoop's FileSystem API. For metadata, not row data."""

    spark: SparkSession = field(repr=False)
    path: str

    def __truediv__(self, name: str) -> Self:
        return type(self)(self.spark, f"{self.path.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> Self:
        return type(self)(self.spark, self.path.rstrip("/").rpartition("/")[0])

    @property
    def literal(self) -> str:
        """The path with glob characters escaped for Spark's readers."""
        return "".join(
            f"\\{char}" if char in "\\*?[]{}" else char for char in self.path
        )

    def uri(self) -> str:
        """Return the absolute URI in the format of Spark's ``_metadata.file_path``."""
        qualified_path = self._storage.makeQualified(self._path).toString()
        return (
            _get_hadoop_class(self.spark, "fs.Path")(qualified_path).toUri().toString()
        )

    def exists(self) -> bool:
        return self._storage.exists(self._path)

    def size(self) -> int:
        return self._storage.getFileStatus(self._path).getLen()

    def glob(self, pattern: str) -> list[Self]:
        """Return sorted matches for ``pattern`` in this directory, or ``[]`` if it is missing."""
        statuses = self._storage.globStatus(
            Location(self.spark, f"{self.literal}/{pattern}")._path
        )
        paths = sorted(status.getPath().toString() for status in statuses or ())
        return [type(self)(self.spark, path) for path in paths]

    def first_bytes(self, size: int) -> bytes:
        """Read the first ``size`` bytes, decompressing if the file extension matches a codec."""
        factory_class = _get_hadoop_class(
            self.spark, "io.compress.CompressionCodecFactory"
        )
        codec = factory_class(self._storage.getConf()).getCodec(self._path)
        stream = self._storage.open(self._path)
        try:
            return bytes(
                (codec.createInputStream(stream) if codec else stream).readNBytes(size)
            )
        finally:
            stream.close()

    def parquet_schema(self) -> str:
        """Return the Parquet footer's schema as a string, without running a Spark job."""
        input_file_class = getattr(
            self.spark._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
        )
        reader_class = getattr(
            self.spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
        )
        reader = reader_class.open(
            input_file_class.fromPath(self._path, self._storage.getConf())
        )
        try:
            return reader.getFileMetaData().getSchema().toString()
        finally:
            reader.close()

    def read_json(self) -> Any:
        stream = self._storage.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, content: Any) -> None:
        self.create_bytes(json.dumps(content, indent=1).encode())

    def create_bytes(self, content: bytes) -> None:
        """Create a new file atomically."""
        temp_file = self.parent / f"_draft-{uuid4().hex}"
        stream = self._storage.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists():
            raise FileExistsError(
                f"{self} has already been written, perhaps by another job"
            )
        temp_file.move_to(self)

    def move_to(self, target: Self) -> None:
        """Rename to ``target``, whose parent must exist. Tolerates the same move by another job."""
        cause = None
        try:
            if self._storage.rename(self._path, target._path):
                return
        except Py4JJavaError as error:
            cause = error
        if self.exists() or not target.exists():
            raise OSError(f"Could not move {self} to {target}") from cause

    def make_folder(self) -> None:
        self._storage.mkdirs(self._path)

    def discard(self) -> None:
        """Recursively delete a temporary directory that the caller created and no longer needs."""
        self._storage.delete(self._path, True)

    def new_temporary_folder(self, prefix: str) -> Self:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        folder = self / f"{prefix}-{uuid4().hex}"
        folder.make_folder()
        self._storage.deleteOnExit(folder._path)
        return folder

    @cached_property
    def _path(self) -> JavaObject:
        return _get_hadoop_class(self.spark, "fs.Path")(self.path)

    @property
    def _storage(self) -> JavaObject:
        scheme_and_host = re.match(r"([\w+.-]+:(//[^/]*)?)?", self.path)[0]
        return _get_file_system(self.spark, f"{scheme_and_host}/")


@lru_cache
def _get_hadoop_class(spark: SparkSession, class_name: str) -> JavaClass:
    return getattr(spark._jvm, f"org.apache.hadoop.{class_name}")


@lru_cache
def _get_file_system(spark: SparkSession, root: str) -> JavaObject:
    return _get_hadoop_class(spark, "fs.Path")(root).getFileSystem(
        spark._jsc.hadoopConfiguration()
    )
