"""I/O for individually named files on shared storage, which Spark's writers cannot produce.

Each file is written under a hidden temporary name and then renamed, so readers never see a
partial file.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing
from functools import cache

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_CHUNK_BYTES = 4 * 1024 * 1024


class HadoopFolder:
    """Driver-side folder access using the session's Hadoop file systems and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        statuses = (
            self._files.listStatus(self._path) if self._files.exists(self._path) else []
        )
        return sorted(
            name
            for status in statuses
            if (name := status.getPath().getName())[0] not in "._"
        )

    def read(self, name: str) -> bytes:
        with closing(self._files.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes())

    def write_new(self, name: str, content: bytes) -> bool:
        """Write a small file if it does not already exist. Return whether it was written."""
        temp_path = self._child(_temp_file_name())
        with closing(self._files.create(temp_path)) as stream:
            stream.write(content)
        return not self.has(name) and self._files.rename(temp_path, self._child(name))

    def _child(self, name: str):
        return self._new_path(self._path, name)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Resolve `path` to a fully qualified URI against the cluster's default file system."""
    return HadoopFolder(spark, path).uri


class ArrowFolder:
    """Folder access by fully qualified URI through pyarrow, for tasks that have no SparkSession."""

    def __init__(self, uri: str):
        scheme, _, location = uri.partition(":")
        if scheme == "file":
            self._files = fs.LocalFileSystem()
            self._path = "/" + location.lstrip("/")
        else:
            authority, _, path = location.removeprefix("//").partition("/")
            scheme = _ARROW_SCHEMES.get(scheme, scheme)
            self._files, base_path = fs.FileSystem.from_uri(f"{scheme}://{authority}/")
            self._path = posixpath.join(base_path, path)

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        return self._files.open_input_file(f"{self._path}/{name}")

    def read(self, name: str) -> Iterator[bytes]:
        """Yield a file's content in chunks of bounded size."""
        with self._files.open_input_stream(
            f"{self._path}/{name}", compression=None
        ) as stream:
            while chunk := stream.read(_CHUNK_BYTES):
                yield chunk

    def write(self, name: str, chunks: Iterable[bytes]) -> int:
        """Stream `chunks` to a file, overwriting any existing one, and return its size in bytes."""
        target = f"{self._path}/{name}"
        parent = posixpath.dirname(target)
        temp_path = f"{parent}/{_temp_file_name()}"
        self._files.create_dir(parent)
        with self._files.open_output_stream(temp_path, compression=None) as stream:
            size = sum(map(stream.write, chunks))
        self._files.move(temp_path, target)
        return size


def write_files(files: DataFrame) -> DataFrame:
    """Write each row's binary `content` to `file_name` in `folder`, on the executors.

    Returns the other columns plus `file_size`, emitting a row only once its file is complete. The
    write is lazy: nothing happens until the result is evaluated. Task retries are idempotent.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_folder = cache(ArrowFolder)
        for batch in batches:
            for folder, name, content in zip(
                batch["folder"], batch["file_name"], batch["content"]
            ):
                open_folder(folder.as_py()).write(name.as_py(), [content.as_buffer()])
            yield batch.drop_columns("content")

    files_with_size = files.withColumn(
        "file_size", F.octet_length("content").cast("bigint")
    )
    return files_with_size.mapInArrow(
        write_partition, files_with_size.drop("content").schema
    )


def _temp_file_name() -> str:
    return f".{uuid.uuid4().hex}"
