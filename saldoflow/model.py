"""Containers for related DataFrames that are passed between operators."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class MasterData:
    """The filing companies, their registered bank accounts, and the allowed currencies."""

    entities: DataFrame
    accounts: DataFrame
    currencies: DataFrame


@dataclass(frozen=True)
class StagedData:
    """Deliveries with their statement headers and transaction lines, as unvalidated strings."""

    deliveries: DataFrame
    headers: DataFrame
    lines: DataFrame


@dataclass(frozen=True)
class Ledger:
    """Typed statements, keyed by `statement_no`, and lines, keyed by `statement_no`, `line_no`."""

    statements: DataFrame
    lines: DataFrame
