"""Incremental loading of staged deliveries, with retries for rejected ones.

Each run validates against the master data stored at that time. Its validation results, log
entries and ledger rows are committed atomically.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldoflow.functions import totals
from saldoflow.jobs.ingest import count_promotions_by_delivery, plan_load
from saldoflow.jobs.ledger import filter_delivered_rows, read_ledger
from saldoflow.jobs.master_data import read_master_data
from saldoflow.model import StagedData
from saldoflow.operators.rules import DateRules
from saldoflow.scaling.combine import matching, missing_from
from saldoflow.scaling.scratch import materialize
from saldoflow.schemas import DELIVERY_VERDICTS, STATEMENT_OUTCOMES
from saldoflow.sources.warehouse import Warehouse

_BATCH_NAME = "load-deliveries"


def load_deliveries(
    warehouse: Warehouse, staged: StagedData, dates: DateRules = DateRules()
) -> None:
    """Validate, log and promote the deliveries that have not been processed yet."""
    _run_load(
        warehouse,
        _filter_staged(staged, missing_from, warehouse.read(DELIVERY_VERDICTS)),
        dates,
    )


def retry_rejected_deliveries(
    warehouse: Warehouse, staged: StagedData, dates: DateRules = DateRules()
) -> None:
    """Reprocess the currently rejected deliveries, as of their original time of receipt."""
    rejected = _get_delivery_statuses(warehouse.read(DELIVERY_VERDICTS)).filter(
        "status = 'rejected'"
    )
    _run_load(
        warehouse,
        _filter_staged(staged, matching, materialize(rejected, "rejected")),
        dates,
    )


def get_delivery_history(warehouse: Warehouse) -> DataFrame:
    """Return each delivery's status: `accepted` on the first run, `cured` on retry, or `rejected`.

    `first_failed_rule` comes from its first run and `last_failed_rule` from its latest retry. The
    remaining columns summarize what the delivery added to the ledger.
    """
    validation_results, outcomes = warehouse.read_together(
        DELIVERY_VERDICTS, STATEMENT_OUTCOMES
    )
    statement_counts = count_promotions_by_delivery(outcomes).drop("promoted_lines")
    line_totals = (
        filter_delivered_rows(read_ledger(warehouse))
        .lines.groupBy("delivery_id")
        .agg(F.count("*").alias("promoted_lines"), totals.net_amount())
    )
    history = _get_delivery_statuses(validation_results).join(
        statement_counts, "delivery_id", "left"
    )
    return history.join(line_totals, "delivery_id", "left").fillna(
        0, statement_counts.columns + line_totals.columns
    )


def _run_load(warehouse: Warehouse, staged: StagedData, dates: DateRules) -> None:
    run_no = warehouse.latest().last_steps.get(_BATCH_NAME, 0) + 1
    with warehouse.begin(_BATCH_NAME, step=run_no) as batch:
        master = read_master_data(warehouse)
        load_plan = plan_load(
            warehouse, staged, master, dates, attempt=F.lit(f"run {run_no}")
        )
        validation_results = load_plan.verdicts.withColumn("run_no", F.lit(run_no))
        batch.append_all({**load_plan.entries, DELIVERY_VERDICTS: validation_results})


def _filter_staged(
    staged: StagedData, filter_fn: Callable[..., DataFrame], deliveries: DataFrame
) -> StagedData:
    tables = staged.deliveries, staged.headers, staged.lines
    return StagedData(*(filter_fn(df, deliveries, ["delivery_id"]) for df in tables))


def _get_delivery_statuses(validation_results: DataFrame) -> DataFrame:
    status_expr = """CASE WHEN count(failed_rule) = 0 THEN 'accepted'
                     WHEN count(failed_rule) < count(*) THEN 'cured' ELSE 'rejected' END"""
    return validation_results.groupBy("delivery_id").agg(
        F.expr(f"{status_expr} AS status"),
        F.expr("min_by(failed_rule, run_no) AS first_failed_rule"),
        F.expr(
            "if(count(*) > 1, max_by(failed_rule, run_no), NULL) AS last_failed_rule"
        ),
    )
