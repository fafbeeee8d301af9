"""Bitmap encoding of line numbers, in blocks of 64 consecutive numbers.

Each block's bitmap records exactly which line numbers are present. Lines are aggregated into
blocks before any shuffle, so they can be counted, numbered and checked for gaps without sorting.
A join on a block matches at most 64 ledger lines, regardless of statement size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldoflow.scaling.combine import skew_safe_join
from saldoflow.scaling.ordered import prefix_scan

_BLOCK_INDEX_EXPR = "shiftright(line_no, 6)"
_BIT_MASK_EXPR = "shiftleft(1L, int(line_no & 63))"
_LOWER_BITS_EXPR = "(used & ~shiftleft(-1L, int(line_no & 63)))"


def build_line_bitmaps(
    lines: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate lines into one bitmap per `keys` and `block`.

    Each row has the bitmap in `used`, its bit count in `numbers`, and any extra `aggregates`.
    """
    return (
        lines.groupBy(*keys, F.expr(f"{_BLOCK_INDEX_EXPR} AS block"))
        .agg(F.expr(f"bit_or({_BIT_MASK_EXPR}) AS used"), *aggregates)
        .withColumn("numbers", F.bit_count("used"))
    )


def add_line_positions(
    lines: DataFrame,
    bitmaps: DataFrame,
    output_column: str,
    across_statements: bool = False,
) -> DataFrame:
    """Add each line's 1-based position, ordered by line number.

    Positions restart for each statement unless `across_statements` is set, in which case they
    continue in `statement_no` order. Lines whose block is not in `bitmaps` are dropped.
    """
    block_key = ["statement_no", "block"]
    partition_by, order_by = (
        ([], block_key) if across_statements else (["statement_no"], ["block"])
    )
    running_counts = prefix_scan(
        bitmaps.select(*block_key, "used", "numbers"),
        partition_by,
        order_by,
        sums=["numbers"],
    )
    block_starts = running_counts.selectExpr(
        *block_key, "used", "running_numbers - numbers + 1 AS start"
    )
    return skew_safe_join(
        lines.withColumn("block", F.expr(_BLOCK_INDEX_EXPR)), block_starts, block_key
    ).selectExpr(
        *lines.columns, f"start + bit_count({_LOWER_BITS_EXPR}) AS {output_column}"
    )


def find_line_number_jumps(lines: DataFrame) -> DataFrame:
    """Return each positive `line_no` that follows a gap in its statement's numbering.

    `previous_line_no` is the preceding positive line number, or 0 if there is none.
    """
    positive_lines = lines.filter("line_no >= 1")
    bitmaps = build_line_bitmaps(
        positive_lines, ["statement_no"], F.max("line_no").alias("highest")
    )
    previous_in_block = f"block * 64 + (length(bin({_LOWER_BITS_EXPR})) - 1)"
    return (
        prefix_scan(bitmaps, ["statement_no"], ["block"], previous=["highest"])
        .fillna({"previous_highest": 0})
        .filter("highest - previous_highest > numbers")
        .withColumn("line_no", F.expr("explode(sequence(block * 64, highest))"))
        .filter(f"(used & {_BIT_MASK_EXPR}) != 0")
        .selectExpr(
            "statement_no",
            "line_no",
            f"if({_LOWER_BITS_EXPR} = 0, previous_highest, {previous_in_block}) AS previous_line_no",
        )
        .filter("line_no - previous_line_no > 1")
    )
