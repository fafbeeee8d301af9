"""Resumable ledger backfill, split into one batch per month."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

from pyspark.sql import functions as F

from saldoflow.jobs.ledger import BATCH_MONTH, build_ledger_entries, read_ledger
from saldoflow.model import MasterData, StagedData
from saldoflow.operators.promotion import promote_statements
from saldoflow.operators.rules import DateRules
from saldoflow.operators.validation import validate_deliveries
from saldoflow.scaling.combine import skew_safe_join
from saldoflow.scaling.scratch import materialize
from saldoflow.schemas import STORED_LINES, STORED_STATEMENTS, Table
from saldoflow.sources.warehouse import ConcurrentWriteError, Warehouse

_PENDING_TABLES = {
    table: Table.of(f"pending_{table.name}", **table.types, batch_month="date")
    for table in (STORED_STATEMENTS, STORED_LINES)
}


class Backfill:
    """Appends promoted statements month by month, oldest first.

    All state is stored in the warehouse, so a new instance with the same `name` resumes from the
    last commit. If another job has written in the meantime, the promotion decisions may be stale,
    so `ConcurrentWriteError` is raised. Start a backfill under a new name to load the rest.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        self.warehouse = warehouse
        self.name = name

    def prepare(
        self, staged: StagedData, master: MasterData, dates: DateRules = DateRules()
    ) -> None:
        """Select the rows to promote and write them to the pending tables, once per backfill."""
        if self.warehouse.is_committed(self.name):
            return
        with self.warehouse.begin(self.name) as batch:
            verdicts = materialize(
                validate_deliveries(staged, master, dates), "verdicts"
            )
            outcomes = promote_statements(
                staged, verdicts, read_ledger(self.warehouse).statements
            )
            entries = build_ledger_entries(outcomes, staged.lines)
            delivery_months = staged.deliveries.selectExpr("delivery_id", BATCH_MONTH)
            for table, pending_table in _PENDING_TABLES.items():
                with_month = skew_safe_join(
                    entries.pop(table), delivery_months, ["delivery_id"]
                )
                entries[pending_table] = with_month.sortWithinPartitions("batch_month")
            batch.clear(*_PENDING_TABLES.values())
            batch.append_all(entries)

    def months(self) -> list[date]:
        """Return the first day of each month with a promoted statement, oldest first."""
        pending_statements = self.warehouse.read(_PENDING_TABLES[STORED_STATEMENTS])
        return sorted(
            row[0]
            for row in pending_statements.select("batch_month").distinct().collect()
        )

    def steps(self) -> Iterator[tuple[date, Table]]:
        """Load the uncommitted months, yielding after each write. Safe to stop at any yield."""
        months = self.months()
        for month in months:
            if self.warehouse.is_committed(self.name, step=month.toordinal()):
                continue
            if self.warehouse.latest().batch_name != self.name:
                raise ConcurrentWriteError(f"the warehouse changed during {self.name}")
            batch = self.warehouse.begin(self.name, step=month.toordinal())
            for table, pending_table in _PENDING_TABLES.items():
                month_rows = self.warehouse.read(pending_table).filter(
                    F.col("batch_month") == month
                )
                batch.append(table, month_rows)
                yield month, table
            if month == months[-1]:
                batch.clear(*_PENDING_TABLES.values())
            batch.commit()

    def run(self) -> None:
        """Load all uncommitted months."""
        for _ in self.steps():
            pass
