"""Scratch storage helpers and constants shared by the plans."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from saldoflow.jobs.ledger import bootstrap_ledger
from saldoflow.operators.documents import Filing
from saldoflow.schemas import INBOX_FILES, LEDGER_LINES, LEDGER_STATEMENTS, FileLayout
from saldoflow.sources.dataset import Dataset
from saldoflow.sources.drop_folder import DropFolder
from saldoflow.sources.warehouse import Warehouse

# Fix the generation timestamp so plans render identical documents on every run.
FILING_METADATA = Filing(generated_at=datetime(2024, 10, 1, 8, 0, 0, 250_000))

ARRIVAL_MONTH = "trunc(date(arrived_at), 'month')"


def create_drop_folder_from_inbox(dataset: Dataset, *layouts: FileLayout) -> DropFolder:
    """Create a drop folder with the inbox files of the given kinds, one lot per arrival month."""
    files = dataset.read(INBOX_FILES).filter(
        F.col("file_kind").isin([layout.kind for layout in layouts])
    )
    drop_folder = DropFolder.scratch(dataset.spark)
    drop_folder.upload(files, lot=F.expr(ARRIVAL_MONTH).cast("string"))
    return drop_folder


def create_warehouse_with_ledger(dataset: Dataset) -> Warehouse:
    """Create a scratch warehouse seeded with the dataset's ledger."""
    warehouse = Warehouse.scratch(dataset.spark)
    bootstrap_ledger(
        warehouse, dataset.path(LEDGER_STATEMENTS), dataset.path(LEDGER_LINES)
    )
    return warehouse
