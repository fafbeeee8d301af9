"""Skew-safe lag values, running aggregates and row numbers for groups of any size.

A standard window sends an entire group to one task, and a single statement or account may hold a
third of all rows. This module first range-partitions large groups into consecutive slices. The
window runs within each slice, and a small table with one row per slice supplies the offsets
accumulated over the preceding slices.

Range boundaries are sampled by row hash, so slices stay small for any value distribution and
retried tasks choose the same boundaries. The boundaries affect only how work is distributed,
never the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Large groups get at most roughly one boundary per this many rows.
CUT_SPACING = 16
BOUNDARIES_PER_PARTITION = 8
# Caps everything this module broadcasts: the boundaries, and fewer than two slices per boundary.
MAX_BOUNDARIES = 2**17

_GROUP = "_group"
_CUTS = "_cuts"
_SLICE = "_slice"
_IS_CUT = "_is_cut"


def prefix_scan(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    previous: Sequence[str] = (),
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Compute row numbers, lag values and running aggregates per `keys` group, in `order_by` order.

    Adds the following columns:

    - `position`: the 1-based row number.
    - `previous_<column>` for each column in `previous`: the lag value, null in the first row.
    - `running_<column>` and `total_<column>` for each column in `sums`: the running sum including
      the current row, and the group total.
    - `highest_<column>` for each column in `maxima`: the running maximum including the current row.

    If `keys` is empty, the whole table is one group. `order_by` must be unique within a group.
    Key, ordering and summed columns must not be null. The input is scanned three times but
    shuffled once, so materialize it first if it is expensive to compute.
    """
    sliced = _assign_range_slices(rows, keys, order_by)
    slice_key = [_GROUP, *keys, _SLICE]
    offsets = _compute_slice_offsets(
        sliced.filter(_IS_CUT), slice_key, order_by, previous, sums, maxima
    )

    slice_window = Window.partitionBy(*slice_key).orderBy(*order_by)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    slice_results = sliced.select(
        "*",
        F.row_number().over(slice_window).alias("_position"),
        *(
            F.lag(name).over(slice_window).alias(f"_previous_{name}")
            for name in previous
        ),
        *(F.sum(name).over(running_window).alias(f"_running_{name}") for name in sums),
        *(F.sum(name).over(full_window).alias(f"_slice_{name}") for name in sums),
        *(
            F.max(name).over(running_window).alias(f"_highest_{name}")
            for name in maxima
        ),
    )
    return slice_results.join(F.broadcast(offsets), slice_key, "left").selectExpr(
        *rows.columns,
        "_position + coalesce(_rows_before, 0) AS position",
        *(
            f"if(_position = 1, _last_{c}, _previous_{c}) AS previous_{c}"
            for c in previous
        ),
        *(f"_running_{c} + coalesce(_sum_{c}, 0) AS running_{c}" for c in sums),
        *(f"coalesce(_total_{c}, _slice_{c}) AS total_{c}" for c in sums),
        *(f"greatest(_highest_{c}, _max_{c}) AS highest_{c}" for c in maxima),
    )


def _assign_range_slices(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Assign each row a slice index: the number of its group's boundaries at or before it."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    search_steps = (
        min(BOUNDARIES_PER_PARTITION * num_partitions, MAX_BOUNDARIES) - 1
    ).bit_length()
    grouped = rows.withColumn(_GROUP, _group_hash(keys, order_by))
    boundaries = _sample_range_boundaries(grouped, order_by, most=2**search_steps - 1)

    # Unroll the binary search so it runs as generated code over the broadcast array.
    sort_key = f"struct({', '.join(order_by)})"
    sliced = grouped.join(F.broadcast(boundaries), _GROUP, "left").withColumn(
        _SLICE, F.lit(0)
    )
    for step in reversed(range(search_steps)):
        candidate_slice = f"{_SLICE} + {2**step}"
        boundary_reached = f"get({_CUTS}, {candidate_slice} - 1) <= {sort_key}"
        sliced = sliced.withColumn(
            _SLICE, F.expr(f"if({boundary_reached}, {candidate_slice}, {_SLICE})")
        )
    sliced = sliced.withColumn(_IS_CUT, F.isnotnull(_CUTS)).drop(_CUTS)
    # The optimizer traces a join key back through its aliases, tripling the expression size at
    # every search step. The explode acts as a barrier, since tracing stops at a generator.
    return sliced.withColumn(_SLICE, F.explode(F.array(_SLICE)))


def _group_hash(keys: Sequence[str], order_by: Sequence[str]) -> Column:
    """Return one hash per group. Never a literal, which would leave the joins without a join key."""
    return F.xxhash64(*keys) if keys else F.xxhash64(*order_by).bitwiseAND(0)


def _sample_range_boundaries(
    grouped: DataFrame, order_by: Sequence[str], most: int
) -> DataFrame:
    """Sample up to `most` boundaries in total, as a sorted array per group with at least two."""
    candidates = grouped.select(
        F.xxhash64(_GROUP, *order_by).alias("draw"),
        _GROUP,
        F.struct(*order_by).alias("point"),
    )
    is_sampled = F.col("draw") <= -(2**63) + (2**64 - 1) // CUT_SPACING
    return (
        candidates.filter(is_sampled)
        .groupBy(F.pmod("draw", F.lit(most)))
        .agg(F.min(F.struct("draw", _GROUP, "point")).alias("winner"))
        .groupBy(f"winner.{_GROUP}")
        .agg(F.sort_array(F.collect_list("winner.point")).alias(_CUTS))
        .filter(F.size(_CUTS) > 1)
    )


def _compute_slice_offsets(
    sliced: DataFrame,
    slice_key: Sequence[str],
    order_by: Sequence[str],
    previous: Sequence[str],
    sums: Sequence[str],
    maxima: Sequence[str],
) -> DataFrame:
    """For each slice, compute the row count, sums, maxima and last values of preceding slices."""
    # A struct prevents hash aggregation, so use a single ordering column directly.
    sort_key = F.struct(*order_by) if len(order_by) > 1 else F.col(order_by[0])
    slice_stats = sliced.groupBy(*slice_key).agg(
        F.count("*").alias("_rows"),
        *(F.max_by(name, sort_key).alias(f"_last_{name}") for name in previous),
        *(F.sum(name).alias(f"_sum_{name}") for name in sums),
        *(F.max(name).alias(f"_max_{name}") for name in maxima),
    )
    group_window = Window.partitionBy(*slice_key[:-1]).orderBy(_SLICE)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return slice_stats.select(
        *slice_key,
        F.sum("_rows").over(preceding_window).alias("_rows_before"),
        *(
            F.lag(f"_last_{name}").over(group_window).alias(f"_last_{name}")
            for name in previous
        ),
        *(
            F.sum(f"_sum_{name}").over(preceding_window).alias(f"_sum_{name}")
            for name in sums
        ),
        *(
            F.sum(f"_sum_{name}").over(full_window).alias(f"_total_{name}")
            for name in sums
        ),
        *(
            F.max(f"_max_{name}").over(preceding_window).alias(f"_max_{name}")
            for name in maxima
        ),
    )
