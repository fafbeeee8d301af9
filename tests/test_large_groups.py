"""Tests for the skew-resistant operators, checked against plain Python results."""

import random
import time
from collections import defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from saldoflow.operators.line_blocks import (
    build_line_bitmaps,
    find_line_number_jumps,
    add_line_positions,
)
from saldoflow.operators.rules import DateRules, build_statement_timeline
from saldoflow.scaling import combine, graph, ordered
from tests import examples
from tests.support import assert_same_rows, collect_rows, settings

MANY_SMALL_TASKS = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def get_max_task_share(df):
    """Return the largest fraction of rows produced by a single task in the final stage."""
    row_hash = F.xxhash64(*df.columns).alias("content")
    by_task = df.select(F.spark_partition_id().alias("task"), row_hash).groupBy("task")
    counts = [row[1] for row in by_task.agg(F.count("*"), F.max("content")).collect()]
    return max(counts) / sum(counts)


def make_skewed_df(spark):
    return spark.range(0, 200_000, 1, 16).selectExpr(
        "if(id % 2 = 0, 0, id DIV 20) AS key", "id"
    )


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("spacing", [1, 256])
def test_prefix_scan_is_independent_of_split_points(spark, monkeypatch, keys, spacing):
    monkeypatch.setattr(ordered, "CUT_SPACING", spacing)
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["hot", str(n % 90)]),
            rng.choice("aż📦～"),
            n,
            rng.choice([None, "x", "y"]),
        )
        for n in rng.sample(range(-1000, 1000), 1500)
    ]
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[1:3]):
        groups[row[0] if keys else None].append(row)
    expected = []
    for group in groups.values():
        running_sum = 0
        running_max = group[0][2]
        total = sum(row[2] for row in group)
        for index, row in enumerate(group):
            running_sum += row[2]
            previous_note = group[index - 1][3] if index else None
            running_max = max(running_max, row[2])
            expected.append(
                (*row, index + 1, previous_note, running_sum, total, running_max)
            )

    df = spark.createDataFrame(rows, "key string, letter string, n long, note string")
    actual = ordered.prefix_scan(
        df, keys, ["letter", "n"], ["note"], sums=["n"], maxima=["n"]
    )
    assert_same_rows(actual, expected)


def test_prefix_scan_distributes_hot_key_across_tasks(spark):
    with settings(spark, MANY_SMALL_TASKS):
        assert (
            get_max_task_share(
                ordered.prefix_scan(make_skewed_df(spark), ["key"], ["id"])
            )
            < 0.2
        )


def test_prefix_scan_plans_quickly_with_many_shuffle_partitions(spark):
    start_time = time.monotonic()
    with settings(spark, {"spark.sql.shuffle.partitions": "50000"}):
        ordered.prefix_scan(make_skewed_df(spark), ["key"], ["id"]).filter(
            "position > 1"
        ).explain()
    assert time.monotonic() - start_time < 30


def test_skew_safe_join_lets_aqe_split_hot_key_unlike_plain_join(spark):
    low_skew_thresholds = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    skewed_df = make_skewed_df(spark)
    key_counts = skewed_df.groupBy("key").count()
    with settings(spark, MANY_SMALL_TASKS | low_skew_thresholds):
        assert get_max_task_share(skewed_df.join(key_counts, "key")) >= 0.5
        assert (
            get_max_task_share(combine.skew_safe_join(skewed_df, key_counts, ["key"]))
            < 0.2
        )


@pytest.mark.parametrize(
    "types", [("int", "bigint"), ("decimal(9,1)", "decimal(29,4)")]
)
def test_join_keys_of_different_types_match_as_in_plain_join(spark, types):
    left_df = spark.range(6).select(F.col("id").cast(types[0]).alias("key"))
    right_df = spark.range(3, 9).select(F.col("id").cast(types[1]).alias("key"), "id")
    for how in ("inner", "left", "left_semi", "left_anti"):
        expected = collect_rows(left_df.join(right_df, "key", how))
        assert_same_rows(
            combine.skew_safe_join(left_df, right_df, ["key"], how), expected
        )
    assert combine.missing_from(left_df, right_df, ["key"]).count() == 3


@pytest.mark.parametrize(("slots", "most"), [(1, 1000), (400, 400), (1 << 22, 101)])
def test_hash_prefilter_has_no_false_negatives_at_any_size(
    spark, monkeypatch, slots, most
):
    monkeypatch.setattr(combine, "SIEVE_SLOTS", slots)
    df = spark.range(1000).selectExpr("int(id) AS id")
    passed_ids = [
        id_
        for (id_,) in collect_rows(
            combine.prefilter_by_key_hash(df, spark.range(0, 1000, 10), ["id"])
        )
    ]
    assert (
        set(range(0, 1000, 10)) <= set(passed_ids)
        and len(set(passed_ids)) == len(passed_ids) <= most
    )


def test_replicate_rows_handles_large_counts(spark):
    counts = [("one", 1), ("step", 10_000), ("huge", 200_001)]
    replicated = combine.replicate_rows(
        spark.createDataFrame(counts, "name string, n long"), "n"
    )
    assert_same_rows(replicated.groupBy("name").count(), counts)


def test_line_bitmaps_at_block_boundaries_and_int64_limits(spark):
    line_numbers = [
        -(2**63),
        -65,
        -64,
        -1,
        0,
        2,
        62,
        63,
        64,
        127,
        129,
        2**63 - 3,
        2**63 - 1,
    ]
    lines = spark.createDataFrame(
        [("A", n) for n in line_numbers], "statement_no string, line_no long"
    )
    numbered = add_line_positions(
        lines, build_line_bitmaps(lines, ["statement_no"]), "place"
    )
    assert_same_rows(
        numbered,
        [("A", n, position) for position, n in enumerate(line_numbers, start=1)],
    )

    non_negative = [0, *(n for n in line_numbers if n > 0)]
    expected_jumps = [
        ("A", n, prev)
        for prev, n in zip(non_negative, non_negative[1:])
        if n - prev > 1
    ]
    assert_same_rows(find_line_number_jumps(lines), expected_jumps)


def test_connected_components_of_chain_hub_and_pairs_across_many_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(graph, "EDGES_PER_SHARE", 100)
    chain = [(f"c{n}", f"c{n + 1}") for n in range(1500)]
    hub = [(f"h{n}", "h") for n in range(1500)]
    pairs = [(f"a{n}", f"b{n}") for n in range(50)]
    edges = spark.createDataFrame(
        chain + hub + pairs * 2 + [("z", "z")], "src string, dst string"
    )
    small_batches = {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    with settings(spark, MANY_SMALL_TASKS | small_batches):
        nodes_by_component = defaultdict(list)
        for node, component in collect_rows(graph.connected_components(edges)):
            nodes_by_component[component].append(node)

    expected = [set().union(*chain), set().union(*hub), *pairs, ["z"]]
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


@pytest.mark.parametrize(
    ("tasks", "share"),
    [({}, 100), (MANY_SMALL_TASKS, 2)],
    ids=["one share", "many shares"],
)
def test_shortest_paths_are_directed_and_prefer_lowest_predecessor(
    spark, monkeypatch, tasks, share
):
    monkeypatch.setattr(graph, "EDGES_PER_SHARE", share)
    pairs = [
        "sb",
        "sa",
        "bc",
        "ac",
        "cs",
        "cd",
        "de",
        "ef",
        "fg",
        "gh",
        "hi",
        "ij",
        "jk",
        "xs",
    ]
    edges = spark.createDataFrame(
        [tuple(pair) for pair in pairs], "src string, dst string"
    )
    with settings(spark, tasks):
        paths = graph.shortest_paths(
            edges, spark.createDataFrame([("s",)], "node string")
        )
    tail = [(node, hops, via) for hops, (via, node) in enumerate(pairs[5:-1], start=3)]
    assert_same_rows(
        paths, [("s", 0, None), ("a", 1, "s"), ("b", 1, "s"), ("c", 2, "a"), *tail]
    )


def test_shortest_paths_finish_quickly_on_long_chain(spark):
    edges = spark.range(200_000).selectExpr(
        "xxhash64(id) AS src", "xxhash64(id + 1) AS dst"
    )
    start_time = time.monotonic()
    paths = graph.shortest_paths(
        edges, spark.range(1).selectExpr("xxhash64(id) AS node")
    )
    is_correct = "node = xxhash64(bigint(hops)) AND via <=> if(hops > 0, xxhash64(hops - 1L), NULL)"
    assert paths.selectExpr("count(*)", f"count_if({is_correct})").first() == (
        200_001,
        200_001,
    )
    assert time.monotonic() - start_time < 40


def test_timeline_with_a_million_date_strings_is_distributed_across_tasks(spark):
    header_row = ("A", "", "PL1", "PLN", "1100000", "1899999", "0", "0")
    headers = examples.staged(spark, {1: ([header_row], [])}).headers
    lines = spark.range(1_000_000, 2_000_000, 1, 16).selectExpr(
        "1L AS delivery_id", "'A' AS statement_no", "string(id) AS op_date"
    )
    with settings(spark, MANY_SMALL_TASKS):
        timeline = build_statement_timeline(headers, lines, DateRules("text"))
        assert get_max_task_share(timeline) < 0.2
        out_of_period_counts = (
            timeline.filter("is_outside").groupBy("passes_inclusive").count()
        )
        assert_same_rows(out_of_period_counts, [(False, 200_000), (True, 2)])


def test_finds_directed_triangles_around_hub_node(spark):
    rng = random.Random(5)
    weights = {
        (scope, a, b): rng.randint(1, 99)
        for scope in "xy"
        for a, b in permutations(range(25), 2)
        if 7 in (a, b) or rng.random() < 0.2
    }
    expected = []
    for scope in "xy":
        for a, b, c in permutations(range(25), 3):
            edge_weights = [
                weights.get((scope, *edge)) for edge in ((a, b), (b, c), (c, a))
            ]
            if a < min(b, c) and all(edge_weights):
                expected.append((scope, a, b, c, min(edge_weights)))
    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges = spark.createDataFrame(rows, "scope string, src int, dst int, weight int")
    assert_same_rows(graph.find_directed_triangles(edges, ["scope"]), expected)
