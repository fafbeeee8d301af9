"""Streaming ingestion from a drop folder. Each delivery is processed exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saldoflow.jobs.ingest import (
    failed_lots_key,
    plan_load,
    build_quarantine_entries,
    replace_staging,
)
from saldoflow.model import MasterData, StagedData
from saldoflow.operators.rules import DateRules
from saldoflow.scaling.combine import union_all
from saldoflow.scaling.scratch import materialize
from saldoflow.schemas import FILE_KINDS, RECEIPTS, Table
from saldoflow.sources.drop_folder import DropFolder, get_latest_receipts
from saldoflow.sources.warehouse import WriteBatch, Warehouse
from saldoflow.streaming.sink import start_stream

WAITING_FILES = Table("waiting_files", RECEIPTS.types)
FINISHED_DELIVERIES = Table.of(
    "finished_deliveries",
    delivery_id="bigint",
    status="string",
    completed_at="timestamp_ntz",
    failed_rule="int",
    header_rows="bigint",
    line_rows="bigint",
)


def ingest_new_files(
    drop_folder: DropFolder,
    warehouse: Warehouse,
    master: MasterData,
    date_config: DateRules = DateRules(),
    every: str | None = None,
) -> StreamingQuery:
    """Stream the drop folder's receipts and load each delivery once both of its files arrive.

    Unpaired files are tracked in `WAITING_FILES` with no timeout. Status, error log and ledger
    rows are committed atomically. A finished delivery is never reprocessed, so a correction needs
    a new delivery ID.
    """

    def process_batch(batch: WriteBatch, receipts: DataFrame) -> None:
        pending_files = materialize(
            _get_pending_files(warehouse, receipts), "unfinished-files"
        )
        batch.clear(WAITING_FILES)
        rows_by_table = {WAITING_FILES: pending_files.filter("NOT is_paired")}
        paired_files = pending_files.filter("is_paired")
        if not paired_files.isEmpty():
            rows_by_table |= _process_paired_deliveries(
                drop_folder, batch, paired_files, master, date_config
            )
        batch.append_all(rows_by_table)

    return start_stream(
        "intake", drop_folder.receipt_stream(), warehouse, process_batch, every
    )


def delivery_statuses(warehouse: Warehouse) -> DataFrame:
    """Return each known delivery's status: `waiting`, `malformed`, `rejected` or `accepted`."""
    finished, waiting_files = warehouse.read_together(
        FINISHED_DELIVERIES, WAITING_FILES
    )
    waiting = waiting_files.select("delivery_id", F.lit("waiting").alias("status"))
    return union_all([finished, waiting]).fillna(0, ["header_rows", "line_rows"])


def _get_pending_files(warehouse: Warehouse, receipts: DataFrame) -> DataFrame:
    finished, waiting_files = warehouse.read_together(
        FINISHED_DELIVERIES, WAITING_FILES
    )
    delivery_file_count = F.count("*").over(Window.partitionBy("delivery_id"))
    return (
        get_latest_receipts(waiting_files.unionByName(receipts))
        .join(finished, "delivery_id", "left_anti")
        .withColumn("is_paired", delivery_file_count == len(FILE_KINDS))
    )


def _process_paired_deliveries(
    drop_folder: DropFolder,
    batch: WriteBatch,
    paired_files: DataFrame,
    master: MasterData,
    date_config: DateRules,
) -> dict[Table, DataFrame]:
    """Stage the deliveries that have both files and return the rows to append to each table."""
    loaded_files = drop_folder.open(paired_files)
    is_malformed = F.col("headers_malformed") | F.col("lines_malformed")
    staged = StagedData(
        loaded_files.deliveries().filter(~is_malformed),
        *replace_staging(batch, loaded_files),
    )
    load_plan = plan_load(
        batch.warehouse, staged, master, date_config, failed_lots_key()
    )
    malformed = loaded_files.deliveries().filter(is_malformed)
    finished = union_all(
        [
            load_plan.verdicts,
            malformed.selectExpr("delivery_id", "received_at", "'malformed' AS status"),
        ]
    ).withColumnsRenamed(
        {
            "received_at": "completed_at",
            "headers_rows": "header_rows",
            "lines_rows": "line_rows",
        }
    )
    quarantine_entries = build_quarantine_entries(batch.warehouse, loaded_files)
    return {**load_plan.entries, **quarantine_entries, FINISHED_DELIVERIES: finished}
