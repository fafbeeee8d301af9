"""Decide which statements of accepted deliveries are promoted to the ledger, and why others aren't.

A failed validation rule rejects a whole delivery. The checks here reject a single statement with
all its lines, without affecting the rest of its delivery.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldoflow.functions import totals
from saldoflow.functions.keys import normalize_key_columns, null_to_empty
from saldoflow.model import Ledger, StagedData
from saldoflow.operators.conversion import parse_headers, type_lines
from saldoflow.operators.line_blocks import build_line_bitmaps
from saldoflow.scaling.combine import skew_safe_join, matching, prefilter_by_key_hash
from saldoflow.scaling.scratch import materialize
from saldoflow.schemas import LEDGER_STATEMENTS, STAGED_STATEMENT_KEY

BAD_VALUE = "bad_value"
REPEATED_LINE = "repeated_line"
ALREADY_STORED = "already_stored"
RESENT = "resent"
PROMOTED = "promoted"

_HEADER_COLUMNS = ["delivery_id", "received_at", *LEDGER_STATEMENTS.columns]


def is_promoted() -> Column:
    """Return a predicate for the rows of `promote_statements` that are promoted to the ledger."""
    return F.col("outcome") == PROMOTED


def promote_statements(
    staged: StagedData, validation_results: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return typed headers of accepted deliveries with `outcome`, `line_count` and `net_amount`.

    The first matching outcome applies: `bad_value` (unparseable header or line value),
    `repeated_line` (duplicate line number), `already_stored` (statement number exists in `stored`),
    `resent` (an earlier delivery has a valid statement with the same number), then `promoted`.
    `net_amount` is null unless the statement is promoted.
    """
    # There are usually few incoming keys, in which case the ledger is filtered without a shuffle.
    incoming_keys = staged.headers.select(normalize_key_columns("statement_no"))
    conflicts = matching(stored, incoming_keys, ["statement_no"]).select(
        "statement_no", F.lit(ALREADY_STORED).alias("conflict")
    )
    checked = skew_safe_join(
        check_statements(staged, validation_results),
        conflicts,
        ["statement_no"],
        "left",
    )
    checked = materialize(
        checked.withColumn("refusal", F.coalesce("fault", "conflict")), "checked"
    )

    arrival_order = F.struct("received_at", "delivery_id")
    duplicate_keys = (
        checked.filter("refusal IS NULL")
        .groupBy("statement_no")
        .agg(F.min(arrival_order).alias("first_arrival"), F.count("*").alias("claims"))
        .filter("claims > 1")
    )
    is_resent = arrival_order > F.col("first_arrival")
    return (
        skew_safe_join(checked, duplicate_keys, ["statement_no"], "left")
        .withColumn(
            "outcome", F.coalesce("refusal", F.when(is_resent, RESENT), F.lit(PROMOTED))
        )
        .withColumn("net_amount", F.when(is_promoted(), F.col("net_amount")))
        .select(*_HEADER_COLUMNS, "outcome", "line_count", "net_amount")
    )


def check_statements(staged: StagedData, validation_results: DataFrame) -> DataFrame:
    """Return typed headers of accepted deliveries with a statement-level `fault`, null if valid.

    Lines of rejected deliveries are prefiltered before parsing. This reads `validation_results` a
    second time, so materialize it first.
    """
    accepted = validation_results.filter("status = 'accepted'").select(
        "delivery_id", "received_at"
    )
    lines = prefilter_by_key_hash(staged.lines, accepted, ["delivery_id"])
    is_parseable = F.col("complete") & F.col("lines_complete")
    has_duplicate_line_no = F.col("line_numbers") < F.col("line_count")
    error_code = F.when(~is_parseable, BAD_VALUE).when(
        has_duplicate_line_no, REPEATED_LINE
    )
    return (
        skew_safe_join(parse_headers(staged.headers), accepted, ["delivery_id"])
        .join(_aggregate_line_stats(lines), STAGED_STATEMENT_KEY)
        .select(*_HEADER_COLUMNS, error_code.alias("fault"), "line_count", "net_amount")
    )


def _aggregate_line_stats(raw_lines: DataFrame) -> DataFrame:
    """Compute total and distinct line counts, net amount and parse status per staged statement."""
    bitmaps = build_line_bitmaps(
        type_lines(raw_lines),
        STAGED_STATEMENT_KEY,
        F.bool_and("complete").alias("complete"),
        totals.line_count(),
        totals.net_amount(),
    )
    return bitmaps.groupBy(STAGED_STATEMENT_KEY).agg(
        F.sum("numbers").alias("line_numbers"),
        F.bool_and("complete").alias("lines_complete"),
        F.sum("line_count").alias("line_count"),
        totals.sum_money("net_amount"),
    )


def get_typed_lines(
    statements: DataFrame, raw_lines: DataFrame, carried: Sequence[str] = ()
) -> DataFrame:
    """Return the typed lines of `statements`, with the `carried` statement columns joined on."""
    if not carried:
        return skew_safe_join(
            type_lines(raw_lines), statements, STAGED_STATEMENT_KEY, "left_semi"
        )
    statement_lookup = statements.select(*STAGED_STATEMENT_KEY, *carried).distinct()
    return skew_safe_join(type_lines(raw_lines), statement_lookup, STAGED_STATEMENT_KEY)


def get_latest_valid_versions(checked: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the latest valid `check_statements` row for each `statement_no` and `per` group."""
    latest_first = Window.partitionBy("statement_no", *per).orderBy(
        F.desc("received_at"), F.desc("delivery_id")
    )
    return (
        checked.filter("fault IS NULL")
        .withColumn("age", F.row_number().over(latest_first))
        .filter("age = 1")
        .select(*_HEADER_COLUMNS, *per)
    )


def diff_resent_statements(
    checked: DataFrame, raw_lines: DataFrame, ledger: Ledger
) -> DataFrame:
    """Return the lines `added`, `removed` or `changed` by each valid copy of a stored statement."""
    valid_keys = checked.filter("fault IS NULL").select(STAGED_STATEMENT_KEY)
    resent = materialize(
        skew_safe_join(valid_keys, ledger.statements, ["statement_no"], "left_semi"),
        "resent",
    )
    join_keys = [*STAGED_STATEMENT_KEY, "line_no"]
    line_values = F.struct(
        "op_date",
        "amount",
        "balance_after",
        null_to_empty("counterparty"),
        null_to_empty("description"),
    )
    new_lines = get_typed_lines(resent, raw_lines)
    stored_lines = ledger.lines.drop("delivery_id").join(resent, "statement_no")
    return (
        new_lines.select(*join_keys, line_values.alias("new"))
        .join(
            stored_lines.select(*join_keys, line_values.alias("stored")),
            join_keys,
            "full",
        )
        .filter("new IS DISTINCT FROM stored")
        .selectExpr(
            *join_keys,
            "CASE WHEN stored IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'"
            " ELSE 'changed' END AS change",
            "stored.amount AS stored_amount",
            "new.amount AS new_amount",
        )
    )
