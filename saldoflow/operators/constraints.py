"""Primary key, foreign key and required-value checks, since Parquet enforces no constraints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldoflow.functions.keys import normalize_key_columns, null_to_empty
from saldoflow.functions.parsing import parse_line_no
from saldoflow.model import Ledger, MasterData, StagedData
from saldoflow.operators.conversion import HEADER_PARSERS, LINE_PARSERS, ColumnParser
from saldoflow.scaling.combine import skew_safe_join, matching, missing_from, union_all
from saldoflow.schemas import LINE_KEY, STAGED_STATEMENT_KEY


def check_primary_key(
    incoming: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return `incoming` keys that are duplicated within a delivery or already exist in `stored`.

    `stored` is prefiltered on the first key column, so that a small load never shuffles it.
    """
    key_counts = incoming.groupBy("delivery_id", *key).agg(
        F.count("*").alias("occurrences")
    )
    prefiltered = matching(stored, incoming, key[:1])
    stored_keys = prefiltered.select(*key, F.lit(True).alias("already_stored"))
    return (
        skew_safe_join(key_counts, stored_keys, key, "left")
        .filter("occurrences > 1 OR already_stored")
        .fillna({"already_stored": False})
    )


def check_primary_keys(staged: StagedData, ledger: Ledger) -> DataFrame:
    """Run `check_primary_key` on staged statements and lines, reporting each key as one string."""
    headers = staged.headers.select(
        "delivery_id", *normalize_key_columns("statement_no")
    )
    lines = staged.lines.select(
        "delivery_id",
        *normalize_key_columns("statement_no"),
        parse_line_no(F.col("line_no")).alias("line_no"),
    ).filter("line_no IS NOT NULL")
    tables = {
        "statements": (headers, ledger.statements, ["statement_no"]),
        "lines": (lines, ledger.lines, LINE_KEY),
    }
    return union_all(
        check_primary_key(incoming, stored, key).select(
            "delivery_id",
            F.lit(name).alias("table_name"),
            F.concat_ws("#", *key).alias("key_value"),
            "occurrences",
            "already_stored",
        )
        for name, (incoming, stored, key) in tables.items()
    )


def check_foreign_key(
    child: DataFrame, parent: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return `child` keys that are missing from `parent`, with their row count in `child_rows`."""
    key_counts = child.groupBy(*key).agg(F.count("*").alias("child_rows"))
    return missing_from(key_counts, parent, key)


def check_foreign_keys(
    master: MasterData,
    ledger: Ledger,
    staged: StagedData,
    events: DataFrame,
    details: DataFrame,
) -> DataFrame:
    """Check every foreign key across the master data, ledger, error log and staging tables."""
    headers = staged.headers.select(
        "delivery_id", *normalize_key_columns("statement_no", "account_no")
    )
    lines = staged.lines.select("delivery_id", *normalize_key_columns("statement_no"))
    lines_without_header = (
        check_foreign_key(lines, headers, STAGED_STATEMENT_KEY)
        .groupBy("statement_no")
        .agg(F.sum("child_rows").alias("child_rows"))
    )
    orphans_by_relation = {
        "account_entity": check_foreign_key(
            master.accounts, master.entities, ["entity_id"]
        ),
        "statement_account": check_foreign_key(
            ledger.statements, master.accounts, ["account_no"]
        ),
        "line_statement": check_foreign_key(
            ledger.lines, ledger.statements, ["statement_no"]
        ),
        "detail_event": check_foreign_key(details, events, ["event_id"]),
        "staged_header_account": check_foreign_key(
            headers, master.accounts, ["account_no"]
        ),
        "staged_line_statement": missing_from(
            lines_without_header, ledger.statements, ["statement_no"]
        ),
    }
    return union_all(
        orphans.select(
            F.lit(relation).alias("relation"),
            F.col(orphans.columns[0]).cast("string").alias("missing_key"),
            "child_rows",
        )
        for relation, orphans in orphans_by_relation.items()
    )


def check_required_values(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return staged values that the ledger requires but that are `missing` or `unreadable`."""
    reason = F.when(F.trim("raw_text") == "", "missing").otherwise("unreadable")
    return (
        _find_unparseable_values(headers, HEADER_PARSERS)
        .unionByName(_find_unparseable_values(lines, LINE_PARSERS))
        .groupBy(*STAGED_STATEMENT_KEY, "column_name", "raw_text")
        .agg(reason.alias("reason"), F.count("*").alias("occurrences"))
    )


def _find_unparseable_values(
    df: DataFrame, parsers: Mapping[str, ColumnParser]
) -> DataFrame:
    unparseable_values = [
        F.when(parser(F.col(column)).isNull(), null_to_empty(column)).alias(column)
        for column, parser in parsers.items()
    ]
    structs_sql = ", ".join(
        f"struct('{name}' AS column_name, {name} AS raw_text)" for name in parsers
    )
    return (
        df.select(*STAGED_STATEMENT_KEY, *unparseable_values)
        .selectExpr(*STAGED_STATEMENT_KEY, f"inline(array({structs_sql}))")
        .filter("raw_text IS NOT NULL")
        .select(
            "delivery_id",
            *normalize_key_columns("statement_no"),
            "column_name",
            "raw_text",
        )
    )
