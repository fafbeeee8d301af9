"""Initial load of entities, accounts and currencies, and incremental registration of new records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldoflow.model import MasterData
from saldoflow.operators import master_values
from saldoflow.scaling.combine import union_all
from saldoflow.scaling.scratch import materialize
from saldoflow.schemas import ACCOUNTS, CURRENCIES, ENTITIES, MASTER_KEYS, Table
from saldoflow.sources.warehouse import Warehouse

_MASTER_TABLES = (ENTITIES, ACCOUNTS, CURRENCIES)


def read_master_data(warehouse: Warehouse) -> MasterData:
    return MasterData(*warehouse.read_together(*_MASTER_TABLES))


def load_master_data(warehouse: Warehouse, source: MasterData) -> DataFrame:
    """Load the master tables that have not been loaded yet. Reruns are idempotent.

    Entities and accounts are loaded if their target table is missing or empty, currencies only if
    it is missing. Accounts whose owner is not among the stored entities are rejected. Returns
    `offered_rows`, `inserted_rows` and `stored_rows` for each `table_name`.
    """
    stored = read_master_data(warehouse)
    to_load = {}
    if stored.entities.isEmpty():
        to_load[ENTITIES] = source.entities
    if stored.accounts.isEmpty():
        owners = to_load.get(ENTITIES, stored.entities)
        to_load[ACCOUNTS] = source.accounts.join(owners, "entity_id", "left_semi")
    if not warehouse.has_table(CURRENCIES):
        to_load[CURRENCIES] = source.currencies

    inserted = {}
    if to_load:
        with warehouse.begin("load-master-data") as batch:
            inserted = batch.append_all(to_load)
            for table in inserted.keys() & MASTER_KEYS:
                _require_unique(inserted[table], table)

    return union_all(
        _count_rows(
            table,
            offered_rows=df,
            inserted_rows=inserted.get(table, df.limit(0)),
            stored_rows=warehouse.read(table),
        )
        for table, df in zip(
            _MASTER_TABLES, (source.entities, source.accounts, source.currencies)
        )
    )


def register_master_data(
    warehouse: Warehouse, entities: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Append valid new entities and accounts in one commit, and return each candidate's `outcome`.

    An account's owner may be registered in the same run. Stored rows are never updated, so a
    replay reports its keys as `already_stored` and inserts nothing.
    """
    is_registered = F.col("outcome") == master_values.REGISTERED
    with warehouse.begin("register-master-data") as batch:
        stored = read_master_data(warehouse)
        entities = master_values.classify_master_candidates(
            entities, ENTITIES, stored.entities
        )
        classified = {ENTITIES: materialize(entities, "entity-offers")}
        owners = union_all(
            [stored.entities, classified[ENTITIES].filter(is_registered)]
        )
        accounts = master_values.classify_master_candidates(
            accounts, ACCOUNTS, stored.accounts
        )
        accounts = master_values.reject_unknown_owners(accounts, owners)
        classified[ACCOUNTS] = materialize(accounts, "account-offers")
        batch.append_all(
            {table: df.filter(is_registered) for table, df in classified.items()}
        )
    return union_all(
        df.select(*master_values.candidate_key_columns(table), "outcome")
        for table, df in classified.items()
    )


def _require_unique(df: DataFrame, table: Table) -> None:
    key = MASTER_KEYS[table]
    duplicate = df.groupBy(key).count().filter("count > 1").first()
    if duplicate is not None:
        raise ValueError(f"{table.name} has {key} {duplicate[key]!r} more than once")


def _count_rows(table: Table, **named_dfs: DataFrame) -> DataFrame:
    tagged = union_all(
        df.select(F.lit(name).alias("tag")) for name, df in named_dfs.items()
    )
    counts = [F.count_if(F.col("tag") == name).alias(name) for name in named_dfs]
    return tagged.agg(F.lit(table.name).alias("table_name"), *counts)
