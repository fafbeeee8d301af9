"""Plans that ingest delivered files."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldoflow.jobs import ingest, publish
from saldoflow.plans.workspace import (
    ARRIVAL_MONTH,
    FILING_METADATA,
    create_drop_folder_from_inbox,
    create_warehouse_with_ledger,
)
from saldoflow.scaling.combine import union_all
from saldoflow.scaling.scratch import materialize, new_scratch_folder
from saldoflow.schemas import (
    FILE_LAYOUTS,
    HEADER_FILE,
    INBOX_FILES,
    LINE_FILE,
    MALFORMED_ROWS,
)
from saldoflow.sources.dataset import Dataset
from saldoflow.sources.delimited import parse_well_formed_files
from saldoflow.sources.drop_folder import DropFolder, find_file_errors
from saldoflow.sources.warehouse import Warehouse
from saldoflow.streaming.intake import delivery_statuses, ingest_new_files
from saldoflow.streaming.replay import split_in_half


def read_header_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the data rows of all well-formed header files as string columns."""
    drop_folder = create_drop_folder_from_inbox(Dataset(spark, data_dir), HEADER_FILE)
    return parse_well_formed_files(
        drop_folder.read_rows(drop_folder.receipts()), HEADER_FILE, ["delivery_id"]
    )


def read_line_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the data rows of all well-formed line files as string columns."""
    drop_folder = create_drop_folder_from_inbox(Dataset(spark, data_dir), LINE_FILE)
    return parse_well_formed_files(
        drop_folder.read_rows(drop_folder.receipts()), LINE_FILE, ["delivery_id"]
    )


def find_malformed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rows that prevent a file from loading, and return them with their reasons."""
    drop_folder = create_drop_folder_from_inbox(Dataset(spark, data_dir), *FILE_LAYOUTS)
    with Warehouse.scratch(spark).begin("quarantine") as batch:
        malformed_rows = materialize(
            drop_folder.read_rows(drop_folder.receipts()).filter("faulty"),
            "faulty-rows",
        )
        return batch.append(MALFORMED_ROWS, find_file_errors(malformed_rows)).drop(
            "lot"
        )


def replace_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the staging tables month by month, and report their contents after each run."""
    dataset = Dataset(spark, data_dir)
    run_month = F.expr(ARRIVAL_MONTH)
    drop_folder = create_drop_folder_from_inbox(dataset, *FILE_LAYOUTS)
    warehouse = Warehouse.scratch(spark)

    def build_monthly_report(month: date | None) -> DataFrame:
        month_column = F.lit(month).cast("date").alias("run_month")
        return ingest.build_staging_report(warehouse).select(month_column, "*")

    reports = []
    for (month,) in sorted(
        dataset.read(INBOX_FILES).select(run_month).distinct().collect()
    ):
        with warehouse.begin("replace-staging") as batch:
            ingest.replace_staging(
                batch,
                drop_folder.open(drop_folder.receipts().filter(run_month == month)),
            )
        reports.append(build_monthly_report(month))
    return union_all(reports) if reports else build_monthly_report(None).limit(0)


def ingest_header_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the header ingestion job, and report each file as accepted, rejected or malformed."""
    dataset = Dataset(spark, data_dir)
    drop_folder = create_drop_folder_from_inbox(dataset, HEADER_FILE)
    return ingest.ingest_headers(
        drop_folder, Warehouse.scratch(spark), dataset.master()
    )


def ingest_line_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the line ingestion job, and report what each line file added to the ledger."""
    dataset = Dataset(spark, data_dir)
    drop_folder = create_drop_folder_from_inbox(dataset, *FILE_LAYOUTS)
    return ingest.ingest_lines(
        drop_folder, create_warehouse_with_ledger(dataset), dataset.master()
    )


def intake_drop_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all files as a stream, restarting midway, and report each delivery's status."""
    dataset = Dataset(spark, data_dir)
    drop_folder = DropFolder.scratch(spark)
    warehouse = create_warehouse_with_ledger(dataset)
    master = dataset.master()
    for upload_no, files in enumerate(
        split_in_half(dataset.read(INBOX_FILES)), start=1
    ):
        drop_folder.upload(files, lot=f"upload-{upload_no}")
        ingest_new_files(drop_folder, warehouse, master).awaitTermination()
    return delivery_statuses(warehouse)


def files_to_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from delivered files to XML files, and return the manifest."""
    dataset = Dataset(spark, data_dir)
    manifest = publish.files_to_documents(
        create_drop_folder_from_inbox(dataset, *FILE_LAYOUTS),
        create_warehouse_with_ledger(dataset),
        dataset.master(),
        new_scratch_folder(spark, "filings"),
        FILING_METADATA,
    )
    return manifest.drop("path")
