"""Exactly-once streaming sink for the warehouse, with one commit per micro-batch."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saldoflow.scaling.scratch import short_lived_scratch
from saldoflow.schemas import Table
from saldoflow.sources.warehouse import WriteBatch, Warehouse

# Compact a keyed table, dropping superseded row versions, once it has this many folders.
FOLDERS_BEFORE_COMPACTION = 32


def start_stream(
    name: str,
    stream: DataFrame,
    warehouse: Warehouse,
    write_fn: Callable[[WriteBatch, DataFrame], object],
    every: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch's new or updated rows to `write_fn` and commit its output.

    If `every` is a trigger interval such as `"1 minute"`, the query runs until it is stopped.
    Otherwise it processes the available data and terminates. Scratch folders are cleaned up after
    each micro-batch.
    """

    def process_micro_batch(rows: DataFrame, micro_batch_id: int) -> None:
        if warehouse.is_committed(name, micro_batch_id):
            # Spark only saves a micro-batch's state when its rows are consumed.
            rows.write.format("noop").mode("append").save()
        else:
            with short_lived_scratch(warehouse.spark), warehouse.begin(
                name, micro_batch_id
            ) as batch:
                write_fn(batch, rows)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
        .trigger(**trigger)
        .foreachBatch(process_micro_batch)
        .start()
    )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key.

    An upsert appends only the changed rows, and reads return the latest version of each key.
    """

    table: Table
    key: Sequence[str]

    def upsert(self, batch: WriteBatch, rows: DataFrame) -> None:
        versioned_table = self._versioned()
        if (
            len(batch.record.folders.get(versioned_table.name, []))
            >= FOLDERS_BEFORE_COMPACTION
        ):
            batch.replace(versioned_table, self._newest(batch.warehouse))
        batch.append(
            versioned_table,
            rows.withColumn("version", F.lit(batch.record.number).cast("bigint")),
        )

    def read(self, warehouse: Warehouse) -> DataFrame:
        return self._newest(warehouse).select(self.table.columns)

    def _versioned(self) -> Table:
        return Table.of(self.table.name, **self.table.types, version="bigint")

    def _newest(self, warehouse: Warehouse) -> DataFrame:
        version_window = Window.partitionBy(*self.key).orderBy(F.desc("version"))
        versions_df = warehouse.read(self._versioned())
        return versions_df.withColumn(
            "age", F.row_number().over(version_window)
        ).filter("age = 1")
