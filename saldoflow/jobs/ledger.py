"""Jobs that append statements to the ledger, merge corrections, and read the current state.

Corrections are merge-on-read: the new version is appended and the old one is recorded in
`retired_versions`. Readers filter out retired versions until `compact_ledger` removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldoflow.model import Ledger, MasterData, StagedData
from saldoflow.operators import promotion
from saldoflow.operators.document_layout import CORRECTION, FIRST_FILING
from saldoflow.operators.rules import DateRules
from saldoflow.operators.validation import validate_deliveries
from saldoflow.scaling.combine import skew_safe_join, prefilter_by_key_hash
from saldoflow.scaling.scratch import materialize, materialize_partitioned
from saldoflow.schemas import (
    RETIRED_VERSIONS,
    STATEMENT_OUTCOMES,
    STORED_LINES,
    STORED_STATEMENTS,
    Table,
)
from saldoflow.sources.warehouse import WriteBatch, ConcurrentWriteError, Warehouse

BATCH_MONTH = "trunc(date(received_at), 'month') AS batch_month"

_ARRIVAL_ORDER = "struct(received_at, delivery_id)"


def bootstrap_ledger(
    warehouse: Warehouse, statements_path: str, lines_path: str
) -> None:
    """Initialize the ledger from existing Parquet tables, which are treated as read-only."""
    if not warehouse.is_committed("adopt-ledger"):
        with warehouse.begin("adopt-ledger") as batch:
            batch.adopt(STORED_STATEMENTS, statements_path)
            batch.adopt(STORED_LINES, lines_path)


def read_ledger(warehouse: Warehouse) -> Ledger:
    """Read the current version of every statement and its lines from a single snapshot."""
    statements, lines, retired = warehouse.read_together(
        STORED_STATEMENTS, STORED_LINES, RETIRED_VERSIONS
    )
    statements = statements.fillna({"filing_purpose": FIRST_FILING})
    return Ledger(
        exclude_versions(statements, retired), exclude_versions(lines, retired)
    )


def filter_delivered_rows(ledger: Ledger) -> Ledger:
    """Return the ledger rows that came from deliveries rather than from `bootstrap_ledger`."""
    has_delivery_id = F.isnotnull("delivery_id")
    return Ledger(
        ledger.statements.filter(has_delivery_id), ledger.lines.filter(has_delivery_id)
    )


def exclude_versions(df: DataFrame, versions: DataFrame) -> DataFrame:
    """Anti-join against `versions` on `statement_no` and the nullable `delivery_id`."""
    version = F.coalesce(F.col("delivery_id").cast("string"), F.lit("adopted"))
    keyed_df, excluded_df = (
        side.withColumn("version", version) for side in (df, versions)
    )
    return skew_safe_join(
        keyed_df, excluded_df, ["statement_no", "version"], "left_anti"
    ).drop("version")


def build_ledger_entries(
    outcomes: DataFrame, raw_lines: DataFrame
) -> dict[Table, DataFrame]:
    """Return the rows to append per table after `promote_statements`: promoted rows and all outcomes."""
    promoted = outcomes.filter(promotion.is_promoted())
    return {
        STORED_STATEMENTS: promoted.withColumn("filing_purpose", F.lit(FIRST_FILING)),
        STORED_LINES: promotion.get_typed_lines(promoted, raw_lines),
        STATEMENT_OUTCOMES: outcomes,
    }


def append_ledger(
    warehouse: Warehouse,
    staged: StagedData,
    master: MasterData,
    batch_name: str,
    date_config: DateRules = DateRules(),
) -> None:
    """Validate staged deliveries and append their valid statements with all their lines.

    Rerunning with the same batch name is a no-op. Under a new name, the same statements are
    rejected as already stored.
    """
    if warehouse.is_committed(batch_name):
        return
    with warehouse.begin(batch_name) as batch:
        validation_results = materialize(
            validate_deliveries(staged, master, date_config), "verdicts"
        )
        outcomes = promotion.promote_statements(
            staged, validation_results, read_ledger(warehouse).statements
        )
        batch.append_all(build_ledger_entries(outcomes, staged.lines))


def merge_corrected_statements(
    warehouse: Warehouse,
    staged: StagedData,
    master: MasterData,
    date_config: DateRules = DateRules(),
) -> None:
    """Upsert the latest valid version of each delivered statement, fully replacing the stored one.

    Replacements are flagged for a correction filing. Versions that are not newer than the stored
    one are skipped, so the merge is idempotent.
    """
    validation_results = materialize(
        validate_deliveries(staged, master, date_config), "verdicts"
    )
    latest = promotion.get_latest_valid_versions(
        promotion.check_statements(staged, validation_results)
    )
    with warehouse.begin("merge-corrections") as batch:
        upserts = materialize(
            _select_newer_versions(_with_stored_version(latest, warehouse)), "winners"
        )
        _upsert_versions(
            batch, upserts, promotion.get_typed_lines(upserts, staged.lines)
        )


def merge_statements_by_month(
    warehouse: Warehouse,
    staged: StagedData,
    master: MasterData,
    date_config: DateRules = DateRules(),
) -> None:
    """Merge like `merge_corrected_statements`, with one commit per month of receipt, oldest first.

    The stored statements are read only once for all months, so the merge aborts if another job
    writes between commits. Rerunning it merges the remaining months.
    """
    validation_results = materialize(
        validate_deliveries(staged, master, date_config), "verdicts"
    )
    candidates = promotion.check_statements(staged, validation_results)
    candidates = materialize(candidates.selectExpr("*", BATCH_MONTH), "candidates")
    latest = promotion.get_latest_valid_versions(candidates, per=["batch_month"])
    month_window = Window.partitionBy("statement_no").orderBy("batch_month")
    latest = latest.withColumn(
        "earlier", F.lag(F.expr(_ARRIVAL_ORDER)).over(month_window)
    )

    first_commit_no = warehouse.latest().number + 1
    # Compare each month against the stored version or an earlier month's, whichever is newer.
    versions = _with_stored_version(latest, warehouse)
    versions = versions.withColumn("stored", F.greatest("stored", "earlier")).drop(
        "earlier"
    )
    upserts = materialize_partitioned(
        _select_newer_versions(versions), "batch_month", "winners"
    )
    raw_lines = prefilter_by_key_hash(staged.lines, upserts, ["delivery_id"])
    lines = promotion.get_typed_lines(upserts, raw_lines, carried=["batch_month"])
    lines = materialize_partitioned(lines, "batch_month", "winning-lines")

    months = sorted(upserts.select("batch_month").distinct().collect())
    for expected_commit_no, (month,) in enumerate(months, first_commit_no):
        with warehouse.begin("merge-corrections") as batch:
            if batch.record.number != expected_commit_no:
                raise ConcurrentWriteError(
                    "the warehouse changed during merge-corrections"
                )
            in_month = F.col("batch_month") == month
            _upsert_versions(batch, upserts.filter(in_month), lines.filter(in_month))


def _with_stored_version(versions: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add a `stored` column with the current version's arrival order, or null for a new statement."""
    stored = read_ledger(warehouse).statements.selectExpr(
        "statement_no", f"{_ARRIVAL_ORDER} AS stored"
    )
    return versions.join(stored, "statement_no", "left")


def _select_newer_versions(versions: DataFrame) -> DataFrame:
    """Keep the versions that are newer than the `stored` one and set their filing purpose."""
    is_newer = F.isnull("stored.received_at") | (
        F.expr(_ARRIVAL_ORDER) > F.col("stored")
    )
    purpose = F.when(F.isnull("stored"), FIRST_FILING).otherwise(CORRECTION)
    return versions.filter(is_newer).withColumn("filing_purpose", purpose)


def _upsert_versions(
    batch: WriteBatch, statements: DataFrame, lines: DataFrame
) -> None:
    replacements = statements.filter("stored IS NOT NULL")
    batch.append_all(
        {
            STORED_STATEMENTS: statements,
            STORED_LINES: lines,
            RETIRED_VERSIONS: replacements.select("statement_no", "stored.delivery_id"),
        }
    )


def compact_ledger(warehouse: Warehouse) -> DataFrame:
    """Rewrite the ledger without retired versions, sorted so that lookups can skip most files.

    Readers see the same rows throughout, since the new files become visible only on commit.
    Returns the number of dropped and remaining header and line rows for each
    `statement_no`.
    """
    with warehouse.begin("compact-ledger") as batch:
        ledger = read_ledger(warehouse)
        counts_before = _count_stored_rows(warehouse, "earlier")
        batch.clear(STORED_STATEMENTS, STORED_LINES, RETIRED_VERSIONS)
        batch.append_all(
            {
                STORED_STATEMENTS: ledger.statements.orderBy("statement_no"),
                STORED_LINES: ledger.lines.orderBy("statement_no", "line_no"),
            }
        )
    return counts_before.join(
        _count_stored_rows(warehouse, "stored"), "statement_no"
    ).selectExpr(
        "statement_no",
        "earlier_headers - stored_headers AS dropped_headers",
        "earlier_lines - stored_lines AS dropped_lines",
        "stored_headers",
        "stored_lines",
    )


def _count_stored_rows(warehouse: Warehouse, prefix: str) -> DataFrame:
    """Count the stored header and line rows per `statement_no`, including retired versions."""
    statements, lines = warehouse.read_together(STORED_STATEMENTS, STORED_LINES)
    rows = statements.selectExpr("statement_no", "true AS is_header").union(
        lines.selectExpr("statement_no", "false")
    )
    return rows.groupBy("statement_no").agg(
        F.expr(f"count_if(is_header) AS {prefix}_headers"),
        F.expr(f"count_if(NOT is_header) AS {prefix}_lines"),
    )
