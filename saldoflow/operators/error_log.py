"""The error log: one event per rejected delivery, with its invalid values as detail rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldoflow.operators.validation import rule_message, rule_stage
from saldoflow.scaling.combine import skew_safe_join, replicate_rows

_NUM_ID_BUCKETS = 4096


def build_error_events(validation_results: DataFrame, last_event_id: int) -> DataFrame:
    """Build one event per rejected delivery and its `attempt`, with ids above `last_event_id`.

    Deliveries are hashed into buckets that assign interleaved ids. This keeps the ids unique and
    deterministic without a global window, as each task numbers only its own buckets.
    """
    bucket = F.pmod(F.xxhash64("delivery_id"), F.lit(_NUM_ID_BUCKETS))
    row_index = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy("delivery_id"))
        .cast("bigint")
        - 1
    )
    rule_no = F.col("failed_rule")
    return validation_results.filter(rule_no.isNotNull()).select(
        (row_index * _NUM_ID_BUCKETS + bucket + last_event_id + 1).alias("event_id"),
        rule_message(rule_no).alias("message"),
        F.col("received_at").alias("logged_at"),
        "user_name",
        "host_name",
        "delivery_id",
        rule_no.alias("rule_no"),
        rule_stage(rule_no).alias("stage"),
        "attempt",
    )


def build_error_details(violations: DataFrame, events: DataFrame) -> DataFrame:
    """Build the detail rows for each event, one per violation counted by its rule."""
    join_keys = ["delivery_id", "rule_no"]
    event_violations = skew_safe_join(
        violations, events.select(*join_keys, "event_id"), join_keys
    )
    return replicate_rows(
        event_violations.select("event_id", "detail", "subject", "copies"), "copies"
    )
