"""Shards by weighted rendezvous hashing, in built-in expressions only.

Every shard draws a number for a key, from a hash of the two, and the highest draw wins. A draw
does not depend on which other shards exist. So a new shard takes rows only into itself, and a
retired one gives up only its own.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldoflow.llm.tables import pack_rows, hash_to_uniform
from saldoflow.scaling.ordered import prefix_scan


def equal_weights(shards: int) -> dict[int, float]:
    """Shards 0 to `shards - 1`, all of one size."""
    return dict.fromkeys(range(shards), 1.0)


def rendezvous_shard(key: Column, weights: Mapping[int, float]) -> Column:
    """The shard of each key; a shard's share of the keys is its share of the weights.

    Keys are hashed as text, so widening their type moves nothing. Null is a key like any other.
    """
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "there must be at least one shard, and every weight must be positive"
        )
    listed = (
        f"struct({shard:d} AS id, {float(w)!r}D AS weight)"
        for shard, w in weights.items()
    )
    shards = F.expr(f"array({', '.join(listed)})")

    def winner(key_hash: Column) -> Column:
        def draw(shard: Column) -> Column:
            weighted = -shard.weight / F.log(hash_to_uniform(key_hash, shard.id))
            return F.struct(weighted.alias("draw"), shard.id.alias("id"))

        return F.array_max(F.transform(shards, draw)).id

    # Passing the hash through an array has it computed once per row, not once per shard.
    return F.transform(F.array(F.xxhash64(key.cast("string"))), winner)[0]


def assign_shards(
    rows: DataFrame,
    weights: Mapping[int, float],
    key: str = "doc_id",
    row_id: str = "doc_id",
) -> DataFrame:
    """All rows and columns, with `shard` and `slot`, the place in the shard, gapless from 0.

    Rows with equal `key` share a shard. Slots follow a hash of `row_id`, which shuffles each shard
    repeatably, and are counted in slices, so that no task holds a whole shard or a hot key.

    Null keys and ids are values like any other. Rows that repeat an id get neighbouring slots.
    Older columns named `shard` or `slot` are replaced, and an empty table gives an empty result.
    """
    sharded = rows.withColumn("shard", rendezvous_shard(F.col(key), weights)).drop(
        "slot"
    )
    drawn = pack_rows(sharded, shard=F.col("shard"), draw=F.xxhash64(row_id))
    return prefix_scan(drawn, ["shard"], ["draw"]).selectExpr(
        "row.*", "position - 1 AS slot"
    )


def write_shards(assigned: DataFrame, folder: str) -> None:
    """Store the result of `assign_shards` in a new folder, as `shard=<id>/` with sorted files."""
    in_order = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    in_order.write.partitionBy("shard").parquet(folder)
