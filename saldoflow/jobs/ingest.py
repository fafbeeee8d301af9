"""File ingestion jobs: load header files into staging, and line files through to the ledger.

Each run processes every file not yet marked as consumed. Malformed or rejected files stay
unconsumed so they are retried, for example after the account has been registered. Files are
identified by receipt, so a resent file counts as new and is reported, logged and quarantined again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldoflow.jobs.error_log import ValidationResult, build_log_entries
from saldoflow.jobs.ledger import build_ledger_entries, read_ledger
from saldoflow.model import MasterData, StagedData
from saldoflow.operators.promotion import is_promoted, promote_statements
from saldoflow.operators.rules import DateRules
from saldoflow.operators.validation import (
    LAST_HEADER_RULE,
    validate_batch,
    validate_headers,
)
from saldoflow.scaling.combine import missing_from, union_all
from saldoflow.schemas import (
    CONSUMED_FILES,
    FILE_LAYOUTS,
    HEADER_FILE,
    LINE_FILE,
    MALFORMED_ROWS,
    RAW_HEADERS,
    RECEIPT_KEY,
    STATEMENT_OUTCOMES,
    FileLayout,
    Table,
)
from saldoflow.sources.drop_folder import DropFolder, LoadedFiles, find_file_errors
from saldoflow.sources.warehouse import WriteBatch, Warehouse


@dataclass(frozen=True)
class LoadPlan:
    """Per-delivery verdicts and the rows to append to the error log and the ledger."""

    verdicts: DataFrame
    entries: dict[Table, DataFrame]


def plan_load(
    warehouse: Warehouse,
    staged: StagedData,
    master: MasterData,
    dates: DateRules,
    attempt: Column,
) -> LoadPlan:
    """Validate complete deliveries and build the ledger entries and the log entries for `attempt`."""
    validation = ValidationResult.run(
        staged.deliveries, validate_batch(staged, master, dates)
    )
    outcomes = promote_statements(
        staged, validation.verdicts, read_ledger(warehouse).statements
    )
    log_entries = build_log_entries(warehouse, validation, attempt)
    return LoadPlan(
        validation.verdicts,
        {**log_entries, **build_ledger_entries(outcomes, staged.lines)},
    )


def failed_lots_key() -> Column:
    """Build a failure's attempt key from the lots of the files that the failed rule checks."""
    lines_lot = F.when(F.col("failed_rule") > LAST_HEADER_RULE, F.col("lines_lot"))
    return F.concat_ws(" ", "headers_lot", lines_lot)


def replace_staging(batch: WriteBatch, loaded_files: LoadedFiles) -> list[DataFrame]:
    """Overwrite the staging tables with the well-formed files. Returns headers and lines."""
    rows_by_table = {
        layout.staging_table: loaded_files.data_rows(layout) for layout in FILE_LAYOUTS
    }
    batch.clear(*rows_by_table)
    return list(batch.append_all(rows_by_table).values())


def build_staging_report(warehouse: Warehouse) -> DataFrame:
    """Count the staged rows, files and distinct statement numbers for each `file_kind`."""
    return union_all(
        warehouse.read(layout.staging_table).agg(
            F.lit(layout.kind).alias("file_kind"),
            F.count("*").alias("staged_rows"),
            F.count_distinct("delivery_id").alias("staged_files"),
            F.count_distinct("statement_no").alias("statement_numbers"),
        )
        for layout in FILE_LAYOUTS
    )


def build_quarantine_entries(
    warehouse: Warehouse, loaded_files: LoadedFiles
) -> dict[Table, DataFrame]:
    """Return the invalid rows of malformed files that are not yet quarantined."""
    quarantined = warehouse.read(MALFORMED_ROWS)
    return {
        MALFORMED_ROWS: missing_from(
            find_file_errors(loaded_files.rows), quarantined, RECEIPT_KEY
        )
    }


def ingest_headers(
    drop: DropFolder,
    warehouse: Warehouse,
    master: MasterData,
    dates: DateRules = DateRules(),
) -> DataFrame:
    """Stage pending header files, apply rules 1 to 7 to each, and log the failures.

    Returns each file's `status`, `staged_rows`, `failed_rule` and `detail_count`.
    """
    with warehouse.begin("ingest-headers") as batch:
        receipts = drop.receipts().filter(F.col("file_kind") == HEADER_FILE.kind)
        loaded_files = drop.open(
            _filter_unconsumed_receipts(receipts, warehouse, HEADER_FILE)
        )
        headers = batch.replace(RAW_HEADERS, loaded_files.data_rows(HEADER_FILE))
        deliveries = loaded_files.deliveries().filter("NOT headers_malformed")
        violations = validate_headers(deliveries, headers, master, dates)
        validation = ValidationResult.run(deliveries, violations)
        batch.append_all(
            {
                **build_log_entries(warehouse, validation, failed_lots_key()),
                **build_quarantine_entries(warehouse, loaded_files),
                CONSUMED_FILES: _get_accepted_files(validation.verdicts, HEADER_FILE),
            }
        )
    return _get_file_statuses(loaded_files, validation.verdicts, HEADER_FILE)


def ingest_lines(
    drop: DropFolder,
    warehouse: Warehouse,
    master: MasterData,
    dates: DateRules = DateRules(),
) -> DataFrame:
    """Stage pending line files with their headers, validate, log failures and promote statements.

    All rules apply. A missing or malformed header file is treated as empty. Returns each line
    file's `status`, `staged_rows`, `failed_rule`, and counts of promoted statements and lines.
    """
    with warehouse.begin("ingest-lines") as batch:
        loaded_files = drop.open(
            _filter_unconsumed_receipts(drop.receipts(), warehouse, LINE_FILE)
        )
        deliveries = loaded_files.deliveries().filter("NOT lines_malformed")
        staged = StagedData(deliveries, *replace_staging(batch, loaded_files))
        load_plan = plan_load(warehouse, staged, master, dates, failed_lots_key())
        written = batch.append_all(
            {
                **load_plan.entries,
                **build_quarantine_entries(warehouse, loaded_files),
                CONSUMED_FILES: _get_accepted_files(load_plan.verdicts, LINE_FILE),
            }
        )
    promotion_counts = count_promotions_by_delivery(written[STATEMENT_OUTCOMES])
    statuses = _get_file_statuses(loaded_files, load_plan.verdicts, LINE_FILE).drop(
        "detail_count"
    )
    return statuses.join(promotion_counts, "delivery_id", "left").fillna(
        0, promotion_counts.columns[1:]
    )


def count_promotions_by_delivery(outcomes: DataFrame) -> DataFrame:
    """Count promoted statements, promoted lines and refused statements per delivery."""
    return outcomes.groupBy("delivery_id").agg(
        F.count_if(is_promoted()).alias("promoted_statements"),
        F.sum(F.when(is_promoted(), F.col("line_count"))).alias("promoted_lines"),
        F.count_if(~is_promoted()).alias("refused_statements"),
    )


def _filter_unconsumed_receipts(
    receipts: DataFrame, warehouse: Warehouse, layout: FileLayout
) -> DataFrame:
    """Return all receipts of deliveries that have an unconsumed file of the given kind."""
    consumed = warehouse.read(CONSUMED_FILES).withColumn("is_consumed", F.lit(True))
    is_pending = (F.col("file_kind") == layout.kind) & F.isnull("is_consumed")
    return (
        receipts.join(consumed, RECEIPT_KEY, "left")
        .withColumn(
            "is_needed", F.bool_or(is_pending).over(Window.partitionBy("delivery_id"))
        )
        .filter("is_needed")
        .select(receipts.columns)
    )


def _get_accepted_files(verdicts: DataFrame, layout: FileLayout) -> DataFrame:
    receipt_columns = {
        "file_kind": F.lit(layout.kind),
        "lot": F.col(f"{layout.kind}_lot"),
    }
    return verdicts.filter("status = 'accepted'").withColumns(receipt_columns)


def _get_file_statuses(
    loaded_files: LoadedFiles, verdicts: DataFrame, layout: FileLayout
) -> DataFrame:
    files = loaded_files.of_kind(layout)
    return files.join(verdicts, "delivery_id", "left").selectExpr(
        "delivery_id",
        "if(malformed, 'malformed', status) AS status",
        "data_rows AS staged_rows",
        "failed_rule",
        "coalesce(detail_count, 0) AS detail_count",
    )
