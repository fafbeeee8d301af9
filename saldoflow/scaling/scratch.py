"""Working storage under `spark.checkpoint.dir`, which outlives any executor."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_scoped_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "short_lived", default=None
)


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique folder path under the shared checkpoint directory.

    The checkpoint directory must be configured, except in local mode, which falls back to a
    temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="saldoflow-")
        sc.setCheckpointDir(checkpoint_dir)
    folder = f"{checkpoint_dir.rstrip('/')}/saldoflow-{sc.applicationId}/{purpose}-{uuid.uuid4().hex}"
    if (tracked_folders := _scoped_scratch_folders.get()) is not None:
        tracked_folders.append(folder)
    return folder


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Track the scratch folders created inside the block and delete only those on exit."""
    tracked_folders: list[str] = []
    token = _scoped_scratch_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in tracked_folders:
            _delete_scratch_folder(spark, folder)


@contextmanager
def short_lived_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new scratch folder path and delete the folder on exit."""
    folder = new_scratch_folder(spark, purpose)
    try:
        yield folder
    finally:
        _delete_scratch_folder(spark, folder)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write the DataFrame to Parquet and read it back to truncate its lineage.

    Unlike a checkpoint, Parquet gives downstream steps column pruning and accurate size statistics
    for query planning.
    """
    spark = df.sparkSession
    folder = new_scratch_folder(spark, purpose)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def materialize_partitioned(
    df: DataFrame, partition_column: str, purpose: str
) -> DataFrame:
    """Like `materialize`, but partitioned by `partition_column` to enable partition pruning."""
    spark = df.sparkSession
    folder = new_scratch_folder(spark, purpose)
    df.write.partitionBy(partition_column).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def _delete_scratch_folder(spark: SparkSession, scratch_folder: str) -> None:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(scratch_folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
