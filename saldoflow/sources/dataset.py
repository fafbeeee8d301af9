"""Read-only access to a folder of input tables, each stored as `<name>.parquet`."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from saldoflow import schemas
from saldoflow.model import Ledger, MasterData, StagedData
from saldoflow.schemas import Table


@dataclass(frozen=True)
class Dataset:
    """Reads the tables in `folder` with their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.ddl).parquet(self.path(table))

    def master(self) -> MasterData:
        return MasterData(
            self.read(schemas.ENTITIES),
            self.read(schemas.ACCOUNTS),
            self.read(schemas.CURRENCIES),
        )

    def staged(self) -> StagedData:
        return StagedData(
            self.read(schemas.DELIVERIES),
            self.read(schemas.RAW_HEADERS),
            self.read(schemas.RAW_LINES),
        )

    def ledger(self) -> Ledger:
        return Ledger(
            self.read(schemas.LEDGER_STATEMENTS), self.read(schemas.LEDGER_LINES)
        )


def read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    """Read the given tables from a dataset folder and return them in the same order."""
    return [Dataset(spark, folder).read(table) for table in tables]
