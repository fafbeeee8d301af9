"""Tests for analyses with no SQL equivalent, via brute force, error bounds and holdout accuracy."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from saldoflow import schemas
from saldoflow.analytics.account_segments import segment_accounts
from saldoflow.analytics.amounts import approx_amount_quantiles
from saldoflow.analytics.counterparties import (
    approx_distinct_counterparties,
    cluster_counterparty_names,
)
from saldoflow.analytics.counterparty_suggestions import suggest_missing_counterparty
from saldoflow.analytics.line_direction import predict_line_direction
from saldoflow.model import Ledger
from saldoflow.plans import audit
from saldoflow.sources.dataset import Dataset
from tests import examples
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    make_df,
    collect_rows,
    uses_plan,
    run_equivalent_sql,
)

EARLY, LATE = date(2023, 1, 1), date(2023, 12, 1)


def make_ledger(spark, lines):
    """Build a ledger with one statement per account from (account, day, amount, counterparty)."""
    zero = Decimal(0)
    accounts = {row[0] for row in lines}
    statements = [
        (account, account, zero, zero, "PLN", LATE, EARLY, LATE) for account in accounts
    ]
    line_rows = [
        (account, line_no, day, Decimal(amount), zero, name, "text")
        for line_no, (account, day, amount, name) in enumerate(lines)
    ]
    return Ledger(
        make_df(spark, schemas.LEDGER_STATEMENTS, statements),
        make_df(spark, schemas.LEDGER_LINES, line_rows),
    )


def compute_expected_clusters(line_counts):
    def is_fuzzy_match(left, right):
        shorter, longer = sorted([left, right], key=len)
        if len(shorter) < 8 or len(longer) - len(shorter) > 1:
            return left == right
        if len(shorter) == len(longer):
            return sum(a != b for a, b in zip(left, right)) <= 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    unaccented = {
        key: key.translate(str.maketrans("ąćęłńóśźż", "acelnoszz"))
        for key in line_counts
    }
    clusters = {key: {key} for key in line_counts}
    for left, right in combinations(line_counts, 2):
        if is_fuzzy_match(unaccented[left], unaccented[right]):
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (
            key,
            line_counts[key],
            min(members, key=lambda key: (-line_counts[key], key)),
            len(members),
        )
        for key, members in clusters.items()
    ]


@uses_plan(audit.cluster_counterparty_names)
def test_name_clusters_match_brute_force(result, data_dir):
    keys = [
        key
        for (key,) in run_equivalent_sql(
            connect_duckdb(data_dir), "named_lines", "name_key"
        )
        if key
    ]
    assert_same_rows(result, compute_expected_clusters(Counter(keys)))


def test_name_clusters_match_brute_force_for_highly_similar_names(spark):
    rng = random.Random(2)
    names = ["".join(rng.choices("aąb📦", k=rng.randint(7, 10))) for _ in range(700)]
    lines = make_ledger(spark, [("A", EARLY, 1, name) for name in names]).lines
    assert_same_rows(
        cluster_counterparty_names(lines), compute_expected_clusters(Counter(names))
    )


@uses_plan(audit.trace_payment_reach)
def test_payment_reach_matches_breadth_first_search(result, data_dir):
    payees = defaultdict(set)
    for payer, payee in run_equivalent_sql(
        connect_duckdb(data_dir), "entity_payments", "payer, payee"
    ):
        payees[payer].add(payee)
    frontier = sorted(payees, key=lambda payer: (-len(payees[payer]), payer))[:1]
    reached = {source: (source, 0, None) for source in frontier}
    while frontier:
        visited = set(reached)
        for payer in frontier:
            for payee in payees[payer]:
                reached.setdefault(payee, (payee, reached[payer][1] + 1, payer))
        frontier = sorted(reached.keys() - visited)
    assert_same_rows(result, reached.values())


@uses_plan(audit.approx_distinct_counterparties)
def test_distinct_counterparty_estimates_are_within_tolerance(result, data_dir):
    exact = {
        row[:3]: row[3]
        for row in run_equivalent_sql(
            connect_duckdb(data_dir), "distinct_counterparties"
        )
    }
    estimates = collect_rows(result)
    assert {row[:3] for row in estimates} == exact.keys()
    assert all(
        abs(row[3] - exact[row[:3]]) <= max(1, 0.05 * exact[row[:3]])
        for row in estimates
    )


def test_distinct_counterparty_estimate_at_high_cardinality(spark):
    lines = [(examples.ACCOUNT, EARLY, 1, f"name {n // 2}") for n in range(120_000)]
    estimate = approx_distinct_counterparties(
        make_ledger(spark, lines), examples.master(spark)
    )
    assert estimate.first().counterparty_estimate == pytest.approx(60_000, rel=0.05)


@uses_plan(audit.approx_amount_quantiles)
def test_quantiles_are_observed_amounts_within_rank_error(result, data_dir):
    abs_amounts = defaultdict(list)
    for currency, amount in run_equivalent_sql(
        connect_duckdb(data_dir), "account_lines", "currency, amount"
    ):
        if amount:
            abs_amounts[currency, "debit" if amount < 0 else "credit"].append(
                abs(amount)
            )
    estimates = collect_rows(result)
    assert sorted(row[:3] for row in estimates) == sorted(
        (*group, percentile) for group in abs_amounts for percentile in (50, 90, 99)
    )
    for currency, direction, percentile, count, estimate in estimates:
        sorted_amounts = sorted(abs_amounts[currency, direction])
        min_rank = bisect_left(sorted_amounts, estimate) + 1
        max_rank = bisect_right(sorted_amounts, estimate)
        tolerance = count / 1000 + 1
        assert count == len(sorted_amounts) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


@pytest.mark.parametrize(
    "amount", ["2345678901321.4377", "999999999999999.9999", "0.0001"]
)
def test_quantiles_preserve_decimal_precision(spark, amount):
    estimates = approx_amount_quantiles(
        make_ledger(spark, [("A", EARLY, amount, None)])
    )
    assert [row.amount_estimate for row in estimates.collect()] == [Decimal(amount)] * 3


def test_line_direction_halves_majority_class_baseline_error(spark, sample_dir):
    lines = connect_duckdb(sample_dir).sql(
        "SELECT op_date, amount < 0 FROM ledger_lines WHERE amount <> 0"
    )
    train_counts = Counter(
        is_debit for day, is_debit in lines.fetchall() if day < audit.TRAIN_CUTOFF_DATE
    )
    predictions = audit.learn_line_direction(spark, sample_dir).collect()
    assert len(predictions) == len(lines) - train_counts.total()
    baseline_errors = sum(
        row.is_debit != train_counts.most_common()[0][0] for row in predictions
    )
    assert (
        sum(row.is_debit != row.predicted_debit for row in predictions)
        <= baseline_errors / 2
    )


def test_line_direction_has_no_target_leakage(spark, awkward_dir):
    lines = Dataset(spark, awkward_dir).ledger().lines
    sign = F.when(F.col("op_date") < audit.TRAIN_CUTOFF_DATE, 1).otherwise(-1)
    predictions, flipped_predictions = (
        predict_line_direction(df, audit.TRAIN_CUTOFF_DATE).drop("is_debit")
        for df in (lines, lines.withColumn("amount", F.col("amount") * sign))
    )
    assert all(0 <= row.debit_probability <= 1 for row in predictions.collect())
    assert_same_rows(flipped_predictions, collect_rows(predictions))


@pytest.mark.parametrize(
    ("amounts", "probability"), [([], 0.5), ([-1], 1.0), ([1, 0], 0.0)]
)
def test_line_direction_with_empty_or_single_class_training_set(
    spark, amounts, probability
):
    lines = [("A", EARLY, amount, "seen") for amount in amounts] + [
        ("A", LATE, 5, None)
    ]
    (row,) = predict_line_direction(
        make_ledger(spark, lines).lines, audit.TRAIN_CUTOFF_DATE
    ).collect()
    assert (row.debit_probability, row.predicted_debit) == (
        probability,
        probability >= 0.5,
    )


def test_suggestions_beat_most_frequent_name_baseline(spark, sample_dir):
    columns = "statement_no, line_no, account_no, op_date, name_key"
    train_counts = defaultdict(Counter)
    target_lines = {}
    for *key, account, day, name in run_equivalent_sql(
        connect_duckdb(sample_dir), "account_lines", columns
    ):
        if name and day < audit.TRAIN_CUTOFF_DATE:
            train_counts[account][name] += 1
        else:
            target_lines[tuple(key)] = account, name
    most_frequent = {
        account: min(names, key=lambda n: (-names[n], n))
        for account, names in train_counts.items()
    }
    baseline_hits = sum(
        name is not None and most_frequent.get(account) == name
        for account, name in target_lines.values()
    )

    suggestions = collect_rows(audit.suggest_missing_counterparty(spark, sample_dir))
    assert Counter(row[:3] for row in suggestions) == Counter(
        (*k, v[1]) for k, v in target_lines.items()
    )
    assert {row[3] for row in suggestions} <= {None}.union(*train_counts.values())
    assert (
        sum(row[2] is not None and row[2] == row[3] for row in suggestions)
        >= 1.5 * baseline_hits
    )


def test_suggestions_have_no_target_leakage(spark, awkward_dir):
    ledger = Dataset(spark, awkward_dir).ledger()
    train_only_name = F.when(
        F.col("op_date") < audit.TRAIN_CUTOFF_DATE, F.col("counterparty")
    )
    masked_ledger = Ledger(
        ledger.statements, ledger.lines.withColumn("counterparty", train_only_name)
    )
    suggestions, masked_suggestions = (
        suggest_missing_counterparty(input_ledger, audit.TRAIN_CUTOFF_DATE).drop(
            "actual_key"
        )
        for input_ledger in (ledger, masked_ledger)
    )
    assert_same_rows(masked_suggestions, collect_rows(suggestions))


@uses_plan(audit.segment_accounts)
def test_segments_are_compact_and_converged(result, data_dir):
    assert_same_rows(
        result.drop("segment"),
        run_equivalent_sql(connect_duckdb(data_dir), "account_features"),
    )
    if rows := collect_rows(result):
        points, segments = np.array([row[1:4] for row in rows]), np.array(
            [row[4] for row in rows]
        )
        assert set(segments) == {0, 1, 2, 3}
        points /= points.std(axis=0)
        centroids = np.array(
            [points[segments == segment].mean(axis=0) for segment in range(4)]
        )
        nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        assert (nearest == segments).mean() >= 0.95
        assert ((points - centroids[segments]) ** 2).sum() <= 0.7 * points.size


@pytest.mark.parametrize("different", [1, 2, 4, 5])
def test_segments_with_few_distinct_feature_vectors(spark, different):
    lines = [(f"A{n}", EARLY, 10 ** min(n, different - 1), None) for n in range(200)]
    segments = segment_accounts(make_ledger(spark, lines)).select("segment").distinct()
    assert sorted(collect_rows(segments)) == [
        (segment,) for segment in range(min(different, 4))
    ]
