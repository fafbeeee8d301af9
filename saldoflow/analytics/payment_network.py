"""Graph analytics on payments between entities.

There is an edge from A to B if the counterparty name on one of A's debits uniquely matches B.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldoflow.analytics.payments import find_inter_entity_lines
from saldoflow.model import Ledger, MasterData
from saldoflow.scaling.combine import skew_safe_join
from saldoflow.scaling.graph import (
    connected_components,
    find_directed_triangles,
    shortest_paths,
)
from saldoflow.scaling.scratch import materialize


def entity_payments(ledger: Ledger, master: MasterData) -> DataFrame:
    """Return one row per debit from entity `src` to a different entity `dst`."""
    return (
        find_inter_entity_lines(ledger, master)
        .filter("amount < 0 AND named_id != entity_id")
        .selectExpr(
            "entity_id AS src", "named_id AS dst", "currency", "op_date", "amount"
        )
    )


def find_entity_payment_groups(ledger: Ledger, master: MasterData) -> DataFrame:
    """Label each entity with the minimum entity id and the size of its connected component."""
    components = connected_components(
        _build_payment_edges(ledger, master)
    ).withColumnRenamed("node", "entity_id")
    members = master.entities.join(components, "entity_id", "left").select(
        "entity_id", F.coalesce("component", "entity_id").alias("component")
    )
    groups = members.groupBy("component").agg(
        F.min("entity_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return skew_safe_join(members, groups, ["component"]).drop("component")


def trace_payment_reach(ledger: Ledger, master: MasterData) -> DataFrame:
    """Find shortest paths from the entity with the most payees to every reachable entity."""
    edges = materialize(_build_payment_edges(ledger, master), "payment-edges")
    source = edges.groupBy("src").count().orderBy(F.desc("count"), "src").limit(1)
    paths = shortest_paths(edges, source.selectExpr("src AS node"))
    return paths.selectExpr("node AS entity_id", "hops", "via AS via_id")


def find_circular_payments(ledger: Ledger, master: MasterData) -> DataFrame:
    """Find payment cycles between three entities within the same month and currency.

    `circulated` is the minimum of the three edge totals, i.e. the amount that completed the cycle.
    """
    weighted_edges = (
        entity_payments(ledger, master)
        .groupBy(
            "currency", F.trunc("op_date", "month").alias("op_month"), "src", "dst"
        )
        .agg(F.sum(F.abs("amount")).alias("weight"))
    )
    cycles = find_directed_triangles(
        materialize(weighted_edges, "payment-legs"), ["currency", "op_month"]
    )
    return cycles.toDF(
        "currency", "op_month", "entity_a", "entity_b", "entity_c", "circulated"
    )


def _build_payment_edges(ledger: Ledger, master: MasterData) -> DataFrame:
    return entity_payments(ledger, master).select("src", "dst").distinct()
