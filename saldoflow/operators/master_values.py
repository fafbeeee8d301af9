"""Validate candidate entities and accounts, and decide which can be registered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldoflow.scaling.combine import skew_safe_join, union_all
from saldoflow.schemas import (
    ACCOUNTS,
    ENTITIES,
    MASTER_KEYS,
    MASTER_COLUMN_WIDTHS,
    Table,
)

REGISTERED = "registered"


def check_master_values(entities: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return one row per candidate and column that is `missing` (null) or `too_wide`.

    Empty strings are valid.
    """
    return union_all(
        candidates.select(*candidate_key_columns(table), F.inline(_value_errors(table)))
        for table, candidates in ((ENTITIES, entities), (ACCOUNTS, accounts))
    )


def classify_master_candidates(
    candidates: DataFrame, table: Table, stored: DataFrame
) -> DataFrame:
    """Assign an `outcome` to each candidate for a master table, independent of row order.

    The first matching outcome applies: `already_stored`, `bad_value`, `repeated_key` (several
    candidates share the key), then `registered`.
    """
    key = MASTER_KEYS[table]
    duplicate_keys = (
        candidates.groupBy(key).agg(F.count("*").alias("claims")).filter("claims > 1")
    )
    stored_keys = stored.select(key, F.lit(True).alias("is_stored"))
    outcome = (
        F.when(F.col("is_stored"), "already_stored")
        .when(F.size(_value_errors(table)) > 0, "bad_value")
        .when(F.isnotnull("claims"), "repeated_key")
        .otherwise(REGISTERED)
    )
    flagged = skew_safe_join(
        candidates.select(table.columns), stored_keys, [key], "left"
    )
    return skew_safe_join(flagged, duplicate_keys, [key], "left").select(
        *table.columns, outcome.alias("outcome")
    )


def reject_unknown_owners(
    classified_accounts: DataFrame, owners: DataFrame
) -> DataFrame:
    """Change `registered` to `unknown_owner` for accounts whose owner is not in `owners`.

    `owners` must be unique by `entity_id`.
    """
    known_owners = owners.select("entity_id", F.lit(True).alias("is_known"))
    is_orphan = (F.col("outcome") == REGISTERED) & F.isnull("is_known")
    outcome = F.when(is_orphan, "unknown_owner").otherwise(F.col("outcome"))
    flagged = skew_safe_join(classified_accounts, known_owners, ["entity_id"], "left")
    return flagged.select(*ACCOUNTS.columns, outcome.alias("outcome"))


def candidate_key_columns(table: Table) -> list[Column]:
    """Return `table_name`, `key_value` and `entity_id`, which identify a candidate in a report."""
    name = F.lit(table.name)
    key = F.col(MASTER_KEYS[table])
    return [name.alias("table_name"), key.alias("key_value"), F.col("entity_id")]


def _value_errors(table: Table) -> Column:
    def build_error_expr(column: str) -> str:
        width = MASTER_COLUMN_WIDTHS[column]
        return f"""if(length({column}) <= {width}, NULL, struct(
            '{column}' AS column_name,
            if({column} IS NULL, 'missing', 'too_wide') AS reason,
            {width} AS max_width,
            {column} AS offered_value
        ))"""

    return F.expr(
        f"array_compact(array({', '.join(map(build_error_expr, table.columns))}))"
    )
