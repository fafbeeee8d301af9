"""Validation results and the persistent log of validation errors."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldoflow.operators.error_log import build_error_details, build_error_events
from saldoflow.operators.validation import build_delivery_verdicts
from saldoflow.scaling.scratch import materialize
from saldoflow.schemas import LOG_DETAILS, LOG_EVENTS, Table
from saldoflow.sources.warehouse import Warehouse


@dataclass(frozen=True)
class ValidationResult:
    """Rule violations and the resulting verdicts, materialized once for downstream steps."""

    violations: DataFrame
    verdicts: DataFrame

    @classmethod
    def run(cls, deliveries: DataFrame, violations: DataFrame) -> ValidationResult:
        violations = materialize(violations, "violations")
        return cls(
            violations,
            materialize(build_delivery_verdicts(deliveries, violations), "verdicts"),
        )


def bootstrap_error_log(
    warehouse: Warehouse, events_path: str, details_path: str
) -> None:
    """Initialize the error log from existing Parquet tables, which are treated as read-only."""
    if not warehouse.is_committed("adopt-error-log"):
        with warehouse.begin("adopt-error-log") as batch:
            batch.adopt(LOG_EVENTS, events_path)
            batch.adopt(LOG_DETAILS, details_path)


def build_log_entries(
    warehouse: Warehouse, validation: ValidationResult, attempt: Column | str = ""
) -> dict[Table, DataFrame]:
    """Build the events and details to append: one event per delivery, failed rule and attempt.

    `attempt` is a string literal or a column expression over the verdicts. A failure that is
    already logged for the same attempt is treated as a replay and skipped.
    """
    existing_events = warehouse.read(LOG_EVENTS)
    logged_keys = existing_events.selectExpr(
        "delivery_id", "rule_no AS failed_rule", "attempt"
    )
    verdicts = validation.verdicts.withColumn("attempt", F.lit(attempt))
    new_verdicts = verdicts.join(logged_keys, logged_keys.columns, "left_anti")
    last_event_id = existing_events.agg(F.max("event_id")).first()[0] or 0
    events = build_error_events(new_verdicts, last_event_id)
    return {
        LOG_EVENTS: events,
        LOG_DETAILS: build_error_details(validation.violations, events),
    }


def log_validation_errors(
    warehouse: Warehouse, validation: ValidationResult, batch_name: str
) -> None:
    """Append rejections to the error log. Idempotent, even under a different batch name."""
    if not warehouse.is_committed(batch_name):
        with warehouse.begin(batch_name) as batch:
            batch.append_all(build_log_entries(warehouse, validation))
