"""Join and union helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of hash buckets in `prefilter_by_key_hash`, which caps the size of its broadcast.
SIEVE_SLOTS = 1 << 22

_KEY_HASH_COLUMN = "_key_hash"
_COPIES_PER_CHUNK = 10_000


def skew_safe_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows`, whose keys may be skewed, to a table with one row per key.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides read directly
    from the join's own shuffle and no later step relies on that partitioning. An aggregation on
    the same keys, before or after the join, silently disables this. Adding the key hash to the
    join keys gives the join a dedicated shuffle and a cheap leading sort key. Spark still
    broadcasts the table if it is below the broadcast threshold.
    """
    key_hash = F.xxhash64(*_cast_keys_to_common_types(rows, table, keys))
    hashed_rows, hashed_table = (
        df.withColumn(_KEY_HASH_COLUMN, key_hash) for df in (rows, table)
    )
    return hashed_rows.join(hashed_table, [_KEY_HASH_COLUMN, *keys], how).drop(
        _KEY_HASH_COLUMN
    )


def _cast_keys_to_common_types(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> list[Column]:
    """Cast the join keys to common types so that equal values have equal hashes.

    Hashes depend on the data type: they differ between int and bigint, and between decimal scales.
    """
    if all(left.schema[key].dataType == right.schema[key].dataType for key in keys):
        return [F.col(key) for key in keys]
    common_schema = left.select(*keys).union(right.select(*keys)).schema
    return [F.col(field.name).cast(field.dataType) for field in common_schema]


def matching(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key exists in `others` (semi join). Either side may be skewed."""
    return skew_safe_join(
        rows, others.select(*keys).distinct(), keys, "left_semi"
    ).select(rows.columns)


def missing_from(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key does not exist in `others` (anti join). Either side may be skewed."""
    return skew_safe_join(
        rows, others.select(*keys).distinct(), keys, "left_anti"
    ).select(rows.columns)


def prefilter_by_key_hash(
    rows: DataFrame, others: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows whose key exists in `others`, plus false positives, without shuffling `rows`.

    Use this to avoid expensive work before an exact join. Keys are hashed into a fixed number of
    buckets, so the false positive rate grows with the number of keys in `others`.
    """
    bucket = F.pmod(
        F.xxhash64(*_cast_keys_to_common_types(rows, others, keys)), F.lit(SIEVE_SLOTS)
    )
    occupied_buckets = others.select(bucket.alias(_KEY_HASH_COLUMN)).distinct()
    return rows.join(
        F.broadcast(occupied_buckets), bucket == F.col(_KEY_HASH_COLUMN), "left_semi"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def replicate_rows(rows: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row by its value in `count_column`, which must be positive.

    Large counts are split into chunks and distributed across tasks.
    """
    remaining_copies = F.expr(
        f"explode(sequence({count_column}, 1, -{_COPIES_PER_CHUNK}))"
    )
    num_partitions = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.withColumn("_left", remaining_copies)
        .repartition(num_partitions)
        .withColumn(
            "_copy", F.expr(f"explode(sequence(1, least(_left, {_COPIES_PER_CHUNK})))")
        )
        .drop(count_column, "_left", "_copy")
    )
