"""Tests for shard assignment by rendezvous hashing."""

import math
import zlib
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from saldoflow.llm import plans
from saldoflow.llm.sharding import (
    assign_shards,
    equal_weights,
    rendezvous_shard,
    write_shards,
)
from tests.llm.corpus import make_documents, uses_python_udf, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows


def reference_shard(key, weights):
    key_hash = 42 if key is None else xxhash.xxh64_intdigest(str(key).encode(), 42)
    seed = xxhash.xxh64_intdigest(key_hash.to_bytes(8, "little"), 42)

    def score_shard(shard):
        bits = xxhash.xxh64_intdigest(shard.to_bytes(4, "little"), seed) >> 12
        return -weights[shard] / math.log((bits + 0.5) / 2**52)

    return max(weights, key=score_shard)


def assert_contiguous_slots(rows):
    shard_sizes = Counter(row.shard for row in rows)
    expected = [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def test_plan_matches_reference_without_python_udfs(spark, sample_dir, sample_sql):
    result = plans.assign_shards(spark, sample_dir)
    expected = [
        (
            id_,
            len(text) + 1,
            zlib.crc32(text),
            "key",
            *(reference_shard(id_, equal_weights(n)) for n in (16, 17)),
        )
        for id_, text in sample_sql("SELECT doc_id, encode(text) FROM documents")
    ]
    assert_same_rows(result.drop("slot"), expected)
    assert_contiguous_slots(result.collect())
    assert not uses_python_udf(result)


def test_shard_sizes_follow_weights_and_keys_move_only_to_new_shard(spark):
    weights = {0: 1, 1: 2.5, 7: 0.5}
    before, after = (
        rendezvous_shard(F.col("id"), shard_weights)
        for shard_weights in (weights, weights | {3: 1})
    )
    transitions = collect_rows(
        spark.range(50_000).groupBy(before.alias("a"), after.alias("b")).count()
    )
    assert all(new in (old, 3) for old, new, _ in transitions)
    for shard, weight in (weights | {3: 1}).items():
        fraction = sum(count for _, new, count in transitions if new == shard) / 50_000
        assert fraction == pytest.approx(weight / 5, abs=0.01)


def test_hot_key_maps_to_one_shard_with_contiguous_slots(spark, tmp_path):
    df = spark.range(20_000).selectExpr("id AS doc_id", "if(id % 3 = 0, 0, id) AS site")
    write_shards(assign_shards(df, equal_weights(4), key="site"), str(tmp_path / "out"))
    written_rows = spark.read.parquet(str(tmp_path / "out")).collect()
    assert (
        len(written_rows) == 20_000
        and len({row.shard for row in written_rows if row.site == 0}) == 1
    )
    assert_contiguous_slots(written_rows)


def test_edge_case_rows(spark):
    rows = [(None, "a"), (None, "b"), (1, None), (2, ""), (2, ""), (3, "x" * 3_000_000)]
    docs = with_conflicting_columns(make_documents(spark, rows))
    sharded_df = assign_shards(
        docs.selectExpr("*", "'x' AS shard", "'x' AS slot"), equal_weights(3)
    )
    expected = [
        (*row, reference_shard(row[0], equal_weights(3))) for row in collect_rows(docs)
    ]
    assert_same_rows(sharded_df.drop("slot"), expected)
    assert_contiguous_slots(sharded_df.collect())
    assert assign_shards(docs.limit(0), equal_weights(3)).collect() == []


@pytest.mark.parametrize("weights", [{}, {0: 0}, {0: 1, 1: math.nan}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="positive"):
        rendezvous_shard(F.col("id"), weights)
