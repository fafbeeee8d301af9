"""Parquet table storage with atomic multi-table commits.

A batch writes each table's rows to a new folder, then writes a small commit record that lists the
current folders of every table::

    <root>/<table>/<number>-<attempt>/part-*.parquet
    <root>/_commits/<number>.json

Readers use the latest commit record, so they never see a partial batch, and jobs use it to check
which of their batches have already run. Nothing is modified in place or deleted. A warehouse
supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from saldoflow.scaling.scratch import new_scratch_folder
from saldoflow.schemas import Table
from saldoflow.sources.folders import HadoopFolder, qualify_path


class ConcurrentWriteError(RuntimeError):
    """Another batch committed after this one began, so this one may be based on stale data."""


@dataclass
class CommitRecord:
    """Warehouse state after a commit: the folders per table and the last step per batch name."""

    number: int = 0
    batch_name: str | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    last_steps: dict[str, int] = field(default_factory=dict)


class Warehouse:
    """A set of tables stored under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = qualify_path(spark, root)
        self.commits = HadoopFolder(spark, f"{self.root}/_commits")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse under the shared checkpoint directory."""
        return cls(spark, new_scratch_folder(spark, "warehouse"))

    def latest(self) -> CommitRecord:
        """Return the latest commit. Numbers are contiguous, so a binary search avoids a listing."""

        def is_unused(number: int) -> bool:
            return not self.commits.has(_commit_file_name(number))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        latest_number = bisect_left(range(1, upper_bound), True, key=is_unused)
        if not latest_number:
            return CommitRecord()
        return CommitRecord(
            **json.loads(self.commits.read(_commit_file_name(latest_number)))
        )

    def has_table(self, table: Table) -> bool:
        return table.name in self.latest().folders

    def read(self, table: Table) -> DataFrame:
        """Read a table as of the latest commit. The result is empty if it was never written."""
        return self.read_together(table)[0]

    def read_together(self, *tables: Table) -> list[DataFrame]:
        """Read a consistent snapshot of several tables from the same commit."""
        folders = self.latest().folders
        return [
            _read_table_folders(self.spark, table, folders.get(table.name, []))
            for table in tables
        ]

    def is_committed(self, batch_name: str, step: int = 0) -> bool:
        """Return whether a batch with this name has been committed at `step` or later."""
        return self.latest().last_steps.get(batch_name, -1) >= step

    def begin(self, batch_name: str, step: int = 0) -> WriteBatch:
        """Start a batch. As a context manager, it commits on exit unless the block raises.

        Multi-batch jobs, such as streams, use one batch name with increasing steps.
        """
        return WriteBatch(self, batch_name, step)

    def compact(self, table: Table) -> None:
        """Compact a table built from many small appends into a single folder."""
        with self.begin("compact") as batch:
            batch.replace(table, self.read(table).hint("rebalance"))

    def obsolete_folders(self) -> list[str]:
        """List superseded or orphaned folders for a retention job to delete while no batch runs."""
        active_folders = {
            folder for folders in self.latest().folders.values() for folder in folders
        }
        all_folders = [
            f"{self.root}/{table}/{attempt}"
            for table in HadoopFolder(self.spark, self.root).names()
            for attempt in HadoopFolder(self.spark, f"{self.root}/{table}").names()
        ]
        return [folder for folder in all_folders if folder not in active_folders]


class WriteBatch:
    """A transaction over any number of tables. Readers do not see its writes until `commit`."""

    def __init__(self, warehouse: Warehouse, name: str, step: int):
        self.warehouse = warehouse
        self.record = warehouse.latest()
        self.record.number += 1
        self.record.batch_name = name
        self.record.last_steps[name] = step

    def __enter__(self) -> WriteBatch:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_value is None:
            self.commit()

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append rows to a table and return them read back from storage."""
        attempt = f"{self.record.number:010d}-{uuid.uuid4().hex}"
        folder = f"{self.warehouse.root}/{table.name}/{attempt}"
        rows.select(table.columns).write.parquet(folder)
        self.adopt(table, folder)
        return _read_table_folders(self.warehouse.spark, table, [folder])

    def append_all(
        self, rows_by_table: Mapping[Table, DataFrame]
    ) -> dict[Table, DataFrame]:
        """Append to several tables using concurrent Spark jobs."""
        spark = self.warehouse.spark
        with ThreadPoolExecutor(len(rows_by_table)) as pool:
            futures = {
                table: pool.submit(
                    inheritable_thread_target(spark)(self.append), table, rows
                )
                for table, rows in rows_by_table.items()
            }
            return {table: future.result() for table, future in futures.items()}

    def clear(self, *tables: Table) -> None:
        """Truncate tables so they contain only what this batch appends afterwards."""
        self.record.folders.update({table.name: [] for table in tables})

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite a table with `rows` and return them read back from storage."""
        self.clear(table)
        return self.append(table, rows)

    def adopt(self, table: Table, path: str) -> None:
        """Register existing Parquet data with a table in place, without rewriting it."""
        self.record.folders.setdefault(table.name, []).append(
            qualify_path(self.warehouse.spark, path)
        )

    def commit(self) -> None:
        content = json.dumps(asdict(self.record), indent=1).encode()
        if not self.warehouse.commits.write_new(
            _commit_file_name(self.record.number), content
        ):
            raise ConcurrentWriteError(
                f"the warehouse changed during {self.record.batch_name}"
            )


def _commit_file_name(number: int) -> str:
    return f"{number:010d}.json"


def _read_table_folders(
    spark: SparkSession, table: Table, folders: list[str]
) -> DataFrame:
    if folders:
        return spark.read.schema(table.ddl).parquet(*folders)
    null_columns = ", ".join(
        f"CAST(NULL AS {dtype}) AS {column}" for column, dtype in table.types.items()
    )
    return spark.sql(f"SELECT {null_columns} WHERE false")
