"""Tests for Hilbert indexing, and for nearest neighbour search against brute force."""

import math
from itertools import product

import numpy as np
import pytest

from saldoflow.llm import plans
from saldoflow.llm.hilbert import hilbert_index
from saldoflow.llm.neighbours import CurveSettings, nearest_neighbours
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import assert_same_rows, settings

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def compute_recall(neighbours, vectors, query_stride):
    """Return recall@10, also asserting ranks and distances. Vector IDs are row indices."""
    rows = sorted(neighbours.collect())
    hits = []
    vectors = vectors.astype(float)
    for query_id in range(0, len(vectors), query_stride):
        distances = np.sqrt(np.square(vectors - vectors[query_id]).sum(axis=1))
        distances[query_id] = np.inf
        matches = [row for row in rows if row.query_id == query_id]
        assert [row.rank for row in matches] == list(range(1, 11))
        ranked = [(row.score, row.vec_id) for row in matches]
        assert ranked == sorted(
            {(distances[row.vec_id], row.vec_id) for row in matches}
        )
        hits += [
            row.vec_id in np.argsort(distances, kind="stable")[:10] for row in matches
        ]
    return np.mean(hits)


def search(spark, vectors, query_stride):
    df = table(spark, EMBEDDINGS_SCHEMA, enumerate(vectors))
    curve_settings = CurveSettings(block_rows=32, fit_rows=500, probe_queries=60)
    return nearest_neighbours(
        df, df.filter(f"vec_id % {query_stride} = 0"), settings=curve_settings
    )


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    indices = hilbert_index(cells, bits)
    assert sorted(indices) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[indices.argsort()], axis=0)).sum(axis=1) == 1).all()


def test_plan_meets_recall_target(spark, sample_dir, sample_sql):
    vectors = np.array(
        [
            row[0]
            for row in sample_sql("SELECT embedding FROM embeddings ORDER BY vec_id")
        ]
    )
    assert (
        compute_recall(plans.find_nearest_neighbours(spark, sample_dir), vectors, 100)
        >= 0.9
    )


@pytest.mark.parametrize(
    ("noise", "widest_reach"), [(0.1, 60), (30, 2500)], ids=["clustered", "uniform"]
)
def test_search_window_adapts_to_data_distribution(spark, noise, widest_reach):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(150, 32))[rng.integers(150, size=6000)]
    vectors = (centres + rng.normal(0, noise, centres.shape)).astype(np.float32)
    result = search(spark, vectors, 25)
    assert (
        result.reach < widest_reach
        and compute_recall(result.neighbours, vectors, 25) >= 0.9
    )


def test_duplicate_vectors_break_ties_by_id_across_blocks_and_batches(spark):
    vectors = np.random.default_rng(2).normal(1e4, 1, (900, 8)).astype(np.float32)
    vectors[::3] = vectors[0]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        assert compute_recall(search(spark, vectors, 30).neighbours, vectors, 30) == 1


def test_edge_case_rows(spark):
    valid_rows = [(1, [3, 0]), (2, [3, 4]), (2, [3, 4]), (3, [3, -4]), (3, [9, 9])]
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, math.nan],
        [-math.inf, 1],
        [1, 2, 3],
    ]
    df = with_conflicting_columns(
        table(
            spark,
            EMBEDDINGS_SCHEMA,
            [*valid_rows, (None, [1, 1]), *enumerate(invalid_vectors, 4)],
        )
    )
    expected = [
        (1, 1, 2, 4.0),
        (1, 2, 3, 4.0),
        (2, 1, 1, 4.0),
        (2, 2, 3, 8.0),
        (3, 1, 1, 4.0),
        (3, 2, 2, 8.0),
    ]
    assert_same_rows(nearest_neighbours(df, df).neighbours, expected)
    for small_df in (df.limit(0), df.filter("vec_id = 1")):
        assert nearest_neighbours(small_df, small_df).neighbours.collect() == []
