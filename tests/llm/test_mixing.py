"""Tests for mixing sources by weighted fair queueing."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from saldoflow.llm import equivalent_sql, mixing, plans, recipe
from tests.llm.corpus import (
    make_documents,
    uses_python_udf,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows


def reference_targets(sizes, weights, budget):
    """Allocate the budget by weight, cap each source at 2x its size and redistribute the excess."""
    targets = {}
    while True:
        uncapped = sizes.keys() - targets.keys()
        budget_per_weight = (budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if budget_per_weight * weights[source] > 2 * sizes[source]
        }
        if not capped:
            return targets | {
                source: budget_per_weight * weights[source] for source in uncapped
            }
        targets |= capped


def test_plan_samples_each_source_close_to_its_target(spark, sample_dir, sample_sql):
    result = plans.mix_sources(spark, sample_dir)
    assert not uses_python_udf(result)
    assert_same_rows(
        result.select("doc_id", "size", "source_size"),
        sample_sql(equivalent_sql.WORD_COUNTS_SQL),
    )

    rows = result.collect()
    sizes = {row.source: row.source_size for row in rows}
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted(sizes))}
    budget = 1.5 * sum(sizes.values())
    max_doc_size = max(row.size for row in rows)
    targets = reference_targets(sizes, weights, budget)
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert 0 <= budget - sum(row.taken for row in rows) < max_doc_size
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )
        assert {row.taken / row.size for row in source_rows} in (
            {0, 1},
            {1},
            {1, 2},
            {2},
        )


def test_every_stream_window_has_target_proportions(spark):
    docs = spark.range(6000).selectExpr(
        "id AS doc_id",
        "'two words' AS text",
        "elt(int(id % 4) + 1, 'a', 'a', 'b', 'c') AS source",
    )
    word_counts_df = mixing.compute_word_counts(docs)
    weights = table(spark, "source string, weight int", [("a", 1), ("b", 3)])
    baseline, repartitioned, reseeded = (
        mixing.build_mixed_stream(
            docs, mixing.plan_mix(df, weights, 0.5, 2, seed)
        ).collect()
        for df, seed in (
            (word_counts_df, 0),
            (word_counts_df.repartition(7), 0),
            (word_counts_df, 1),
        )
    )
    assert baseline == repartitioned != reseeded and len(baseline) == 3000
    assert all(
        Counter(row.source for row in baseline[start : start + 4]) == {"a": 1, "b": 3}
        for start in range(0, 3000, 4)
    )
    source_b_ids = [row.doc_id for row in baseline if row.source == "b"]
    assert (
        len(set(source_b_ids[:1500])) == 1500
        and source_b_ids[:750] != source_b_ids[1500:]
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a\x0bb\xa0c", None, "Z"),
        (1, "a\x0bb\xa0c", None, "Z"),
        (None, "one", None, "a"),
        (2, None, None, ""),
        (3, " \t", None, "～"),
        *((n, "word " * 100_000, None, None) for n in range(4, 8)),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    mix = recipe.plan_source_mix(docs)
    expected_weights = [("", 5.0), ("Z", 2.0), ("a", 1.0), ("～", 5.0), (None, 2.0)]
    assert_same_rows(mixing.assign_cyclic_weights(docs, (5, 2, 1)), expected_weights)

    report = mixing.build_mix_report(mix)
    expected = [(1, 2, 4, 8.0)] * 2 + [
        (None, 1, 1, 2.0),
        (2, 0, 0, 0.0),
        (3, 0, 0, 0.0),
    ]
    expected += [(n, 100_000, 400_000, 599_997.5) for n in range(4, 8)]
    assert_same_rows(report.drop("taken", "source"), expected)

    stream = mixing.build_mixed_stream(docs, mix)
    repeat_counts_df = (
        report.filter("taken > 0").groupBy("doc_id").agg(F.expr("sum(taken DIV size)"))
    )
    assert stream.columns == docs.columns
    assert_same_rows(stream.groupBy("doc_id").count(), collect_rows(repeat_counts_df))
    assert {None, 1} <= {row.doc_id for row in repeat_counts_df.collect()}


def test_oversized_document_leaves_other_sources_on_target(spark):
    sizes = [(0, "long", 1000), *((n, "short", 1) for n in range(1, 1001))]
    word_counts_df = table(spark, "doc_id long, source string, size long", sizes)
    mix = mixing.plan_mix(
        word_counts_df,
        mixing.assign_cyclic_weights(word_counts_df, [1]),
        budget_share=1.5,
        max_epochs=2,
    )
    source_totals_df = (
        mixing.build_mix_report(mix).groupBy("source", "target").sum("taken")
    )
    assert_same_rows(
        source_totals_df, [("long", 1500.0, 1000), ("short", 1500.0, 1500)]
    )


def test_empty_input_returns_empty_mix(spark):
    assert (
        mixing.build_mix_report(
            recipe.plan_source_mix(make_documents(spark, []))
        ).collect()
        == []
    )
