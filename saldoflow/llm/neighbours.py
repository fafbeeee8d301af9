"""Approximate nearest neighbour search along shifted Hilbert curves (after Liao et al., 2001).

Vectors and queries are ranked along several curves, and each curve is partitioned into equal-sized
blocks. A query is replicated to every block that its window overlaps on each curve. Tasks run an
exact search within each block, and the candidates are then merged and reranked.

The required window size depends on the data, so it is calibrated: a sample of queries is answered
by brute force, and the window is sized to reach the target recall on their true neighbours.
Clustered vectors get narrow windows. Unstructured vectors get wide ones, in which case the search
is no cheaper than brute force.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldoflow.llm.batches import iter_group_slices
from saldoflow.llm.hilbert import ShiftedCurves, fit_curves
from saldoflow.llm.tables import hash_to_uniform
from saldoflow.llm.vectors import (
    MATCH_SCHEMA,
    VectorBlock,
    select_top_k_matches,
    find_exact_neighbours,
    filter_valid_vectors,
)
from saldoflow.scaling.ordered import prefix_scan
from saldoflow.scaling.scratch import materialize

# Limit on block growth, in vector components, which a task holds in memory as doubles.
_MAX_BLOCK_VALUES = 1 << 22


@dataclass(frozen=True)
class CurveSettings:
    """Settings for the Hilbert curve search.

    `fit_rows` vectors are sampled to fit the curves and `probe_queries` to calibrate the window.
    No other vectors are collected to the driver. `axes` is the dimensionality of each curve, and
    `block_rows` is the minimum block size.
    """

    curves: int = 4
    axes: int = 12
    block_rows: int = 1024
    recall: float = 0.96
    fit_rows: int = 4096
    probe_queries: int = 200
    seed: int = 0


@dataclass(frozen=True)
class SearchResult:
    """The neighbours found and the window radius (`reach`), in positions on each side of a query."""

    neighbours: DataFrame
    reach: int


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: CurveSettings = CurveSettings(),
) -> SearchResult:
    """Find the `k` nearest `vectors` for each query. Both inputs have `vec_id` and `embedding`.

    The neighbours have `query_id`, a 1-based `rank`, `vec_id` and the exact Euclidean distance as
    `score`. Ties are broken by the smaller id. A query never matches its own id, and a query with
    fewer than `k` candidates returns all of them.

    A row is dropped if its id is null, or its vector is null, zero, contains a null or non-finite
    value, or does not have the most common dimension. Rows are deduplicated by id, keeping the
    vector that sorts first. Other columns are ignored, and empty input gives an empty result.

    `vectors` is scanned several times and never materialized, so persist it first if it is
    expensive to compute.
    """
    items = filter_valid_vectors(vectors)
    dimension_counts = items.groupBy(F.size("vector").alias("length")).count()
    modal_dimension = dimension_counts.orderBy(F.desc("count"), "length").first()
    has_modal_dimension = F.size("vector") == (
        modal_dimension.length if modal_dimension else 0
    )
    items = items.filter(has_modal_dimension)
    valid_queries = materialize(
        filter_valid_vectors(queries).filter(has_modal_dimension), "queries"
    )
    if not (query_count := valid_queries.count()):
        return SearchResult(
            select_top_k_matches(
                items.sparkSession.createDataFrame([], MATCH_SCHEMA), k
            ),
            0,
        )

    sample = _sample_vectors(items, modal_dimension["count"], settings.fit_rows).matrix
    curves = fit_curves(sample, settings.curves, settings.axes, settings.seed)
    combined = items.withColumn("is_item", F.lit(1)).union(
        valid_queries.withColumn("is_item", F.lit(0))
    )
    positions = _rank_along_curves(combined, curves)
    probes = _sample_vectors(valid_queries, query_count, settings.probe_queries)
    radius = _estimate_window_radius(items, probes, positions, k, settings.recall)

    row_radius = F.when(F.col("is_item") == 1, 0).otherwise(radius)
    window_bounds = (
        F.greatest(F.col("place") - row_radius, F.lit(0)),
        F.col("place") + row_radius,
    )
    # A query is replicated to each block in its window, so wide windows get larger blocks.
    block_rows = max(
        settings.block_rows,
        min(radius // 4, _MAX_BLOCK_VALUES // modal_dimension.length),
    )
    block_ids = F.sequence(*(F.floor(bound / block_rows) for bound in window_bounds))
    matches = (
        combined.join(positions, ["id", "is_item"])
        .select(
            "id", "is_item", "vector", F.posexplode("places").alias("curve", "place")
        )
        .select("id", "is_item", "vector", "curve", F.explode(block_ids).alias("block"))
        .repartitionByRange("curve", "block")
        .sortWithinPartitions("curve", "block", F.desc("is_item"))
        .mapInArrow(partial(_search_blocks, k=k, curves=settings.curves), MATCH_SCHEMA)
    )
    return SearchResult(select_top_k_matches(matches, k), radius)


def _sample_vectors(df: DataFrame, total_rows: int, sample_size: int) -> VectorBlock:
    """Collect up to `sample_size` rows, chosen by id hash. No other vectors leave their task."""
    id_hash = hash_to_uniform("id")
    # Prefilter to a small multiple of `sample_size` to bound the input of the final top-N task.
    candidates = df.select("id").filter(id_hash * total_rows <= 2 * sample_size + 100)
    sampled_ids = candidates.orderBy(id_hash, "id").limit(sample_size)
    return VectorBlock.of(
        df.join(F.broadcast(sampled_ids), "id").toArrow().sort_by("id")
    )


def _rank_along_curves(df: DataFrame, curves: ShiftedCurves) -> DataFrame:
    """Return `id`, `is_item` and `places`: the number of items before the row on each curve.

    Items with equal keys are ordered by id, so duplicate vectors can span multiple blocks. A query
    with the same key sorts before them, next to the small ids that win ties.
    """

    def compute_curve_keys(vectors: pa.Array) -> pa.Array:
        keys = curves.keys(vectors.flatten().to_numpy().reshape(-1, len(curves.centre)))
        return pa.ListArray.from_arrays(
            np.arange(len(keys) + 1) * keys.shape[1], keys.ravel()
        )

    keys = F.posexplode_outer(
        F.arrow_udf(compute_curve_keys, "array<long>")("vector")
    ).alias("curve", "key")
    keyed = materialize(df.select("id", "is_item", keys), "keys")
    ranked = prefix_scan(keyed, ["curve"], ["key", "is_item", "id"], sums=["is_item"])
    positions_expr = "sort_array(collect_list(struct(curve, running_is_item - is_item AS place))).place"
    positions = ranked.groupBy("id", "is_item").agg(
        F.expr(positions_expr).alias("places")
    )
    return materialize(positions, "places")


def _estimate_window_radius(
    items: DataFrame, probes: VectorBlock, positions: DataFrame, k: int, recall: float
) -> int:
    """Return the radius that covers `recall` of the probes' true neighbours on at least one curve.

    The radius is always greater than `k`, so that every window contains enough candidates.
    """
    pairs = find_exact_neighbours(items, probes, k)
    for join_key, is_item in (("query_id", 0), ("vec_id", 1)):
        side_positions = positions.filter(F.col("is_item") == is_item)
        side_positions = side_positions.selectExpr(
            f"id AS {join_key}", f"places AS of_{join_key}"
        )
        pairs = F.broadcast(pairs).join(side_positions, join_key)
    min_gap = F.expr(
        "array_min(zip_with(of_query_id, of_vec_id, (a, b) -> abs(a - b)))"
    )
    return max(pairs.agg(F.ceil(F.percentile(min_gap, recall))).first()[0] or 0, k + 1)


def _search_blocks(
    batches: Iterator[pa.RecordBatch], k: int, curves: int
) -> Iterator[pa.RecordBatch]:
    """Search each block by buffering its items, which must come first, and streaming its queries."""
    current_block, item_batches = None, []
    for batch in filter(len, batches):
        block_keys = batch["block"].to_numpy() * curves + batch["curve"].to_numpy()
        for group in iter_group_slices(block_keys):
            if block_keys[group.start] != current_block:
                current_block = block_keys[group.start]
                item_batches = []
            rows = batch[group]
            if item_count := pc.sum(rows["is_item"]).as_py():
                item_batches.append(rows[:item_count])
            if item_batches and item_count < len(rows):
                items = VectorBlock.of(pa.Table.from_batches(item_batches))
                yield from items.nearest_to(VectorBlock.of(rows[item_count:]), k)
