"""Plans that load master data and the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldoflow.functions.totals import sum_money, nulls_to_zero
from saldoflow.jobs import ledger, master_data
from saldoflow.jobs.backfill import Backfill
from saldoflow.operators import promotion
from saldoflow.operators.document_layout import CORRECTION
from saldoflow.operators.reports import net_totals
from saldoflow.operators.validation import validate_deliveries
from saldoflow.plans.workspace import create_warehouse_with_ledger
from saldoflow.scaling.combine import union_all
from saldoflow.scaling.scratch import materialize
from saldoflow.schemas import LEDGER_STATEMENTS, STATEMENT_OUTCOMES
from saldoflow.sources.dataset import Dataset
from saldoflow.sources.warehouse import Warehouse


def load_master_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the master tables twice and return each run's input, inserted and final row counts."""
    warehouse = Warehouse.scratch(spark)
    master = Dataset(spark, data_dir).master()
    return union_all(
        master_data.load_master_data(warehouse, master).select(
            F.lit(run_no).alias("run_no"), "*"
        )
        for run_no in (1, 2)
    )


def promote_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote statements from valid deliveries and return the outcome for each statement."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_warehouse_with_ledger(dataset)
    ledger.append_ledger(
        warehouse, dataset.staged(), dataset.master(), "staged-deliveries"
    )
    return warehouse.read(STATEMENT_OUTCOMES)


def append_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append promoted statements twice to exercise idempotency, then return the ledger."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_warehouse_with_ledger(dataset)
    staged = dataset.staged()
    master = dataset.master()
    for _ in range(2):
        ledger.append_ledger(warehouse, staged, master, "staged-deliveries")
    return net_totals(ledger.read_ledger(warehouse)).selectExpr(
        *LEDGER_STATEMENTS.columns,
        "delivery_id IS NOT NULL AS appended",
        "line_count",
        "net_amount",
    )


def resume_ledger_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a monthly backfill between the two writes of its last batch, then resume it.

    Returns the totals visible to readers for each batch, at the interruption and after completion.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = create_warehouse_with_ledger(dataset)
    first_run = Backfill(warehouse, "staged-deliveries")
    first_run.prepare(dataset.staged(), dataset.master())
    last_month = max(first_run.months(), default=None)
    for month, _ in first_run.steps():
        if month == last_month:
            break
    counts_at_stop = _summarize_loaded_months(warehouse).selectExpr(
        "batch_month",
        "statement_count AS statements_at_stop",
        "line_count AS lines_at_stop",
    )

    Backfill(Warehouse(spark, warehouse.root), "staged-deliveries").run()
    return (
        _summarize_loaded_months(warehouse)
        .join(counts_at_stop, "batch_month", "left")
        .select(
            "batch_month",
            *nulls_to_zero("statements_at_stop", "lines_at_stop"),
            "statement_count",
            "line_count",
            "net_amount",
            F.when(F.isnull("statements_at_stop"), 2)
            .otherwise(1)
            .alias("finished_in_run"),
        )
    )


def _summarize_loaded_months(warehouse: Warehouse) -> DataFrame:
    return (
        net_totals(ledger.filter_delivered_rows(ledger.read_ledger(warehouse)))
        .groupBy(F.expr(ledger.BATCH_MONTH))
        .agg(
            F.count("*").alias("statement_count"),
            F.sum("line_count").alias("line_count"),
            sum_money("net_amount"),
        )
    )


def merge_corrected_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert delivered statements and label each ledger statement kept, inserted or replaced."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_warehouse_with_ledger(dataset)
    ledger.merge_corrected_statements(warehouse, dataset.staged(), dataset.master())
    action = (
        F.when(F.isnull("delivery_id"), "kept")
        .when(F.col("filing_purpose") == CORRECTION, "replaced")
        .otherwise("inserted")
    )
    return net_totals(ledger.read_ledger(warehouse)).select(
        "statement_no",
        action.alias("action"),
        "delivery_id",
        "filing_purpose",
        "account_no",
        "closing_balance",
        "line_count",
        "net_amount",
    )


def compact_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge by month, compact, and return each statement with its dropped and retained row counts."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_warehouse_with_ledger(dataset)
    ledger.merge_statements_by_month(warehouse, dataset.staged(), dataset.master())
    compaction_counts = ledger.compact_ledger(warehouse)
    statements = net_totals(ledger.read_ledger(warehouse))
    return statements.select(
        *LEDGER_STATEMENTS.columns, "line_count", "net_amount"
    ).join(compaction_counts, "statement_no")


def diff_resent_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each resent statement with its stored version, line by line."""
    dataset = Dataset(spark, data_dir)
    staged = dataset.staged()
    stored_ledger = dataset.ledger()
    verdicts = materialize(validate_deliveries(staged, dataset.master()), "verdicts")
    checked_statements = promotion.check_statements(staged, verdicts)
    return promotion.diff_resent_statements(
        checked_statements, staged.lines, stored_ledger
    )
