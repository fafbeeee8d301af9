"""Counterparty analytics. Names are matched on `name_key`, which normalizes case and whitespace."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldoflow.functions import totals
from saldoflow.functions.keys import has_name, name_key, strip_accents
from saldoflow.model import Ledger, MasterData
from saldoflow.operators.reports import attach_statement
from saldoflow.scaling.combine import skew_safe_join, union_all
from saldoflow.scaling.graph import connected_components
from saldoflow.scaling.scratch import materialize

# Below this length, matching at edit distance 1 produces too many false positives.
MIN_FUZZY_MATCH_LENGTH = 8

# 2**14 HyperLogLog registers: 0.8% standard error, and effectively exact at low cardinality.
_SKETCH_SIZE_LOG2 = 14


def with_name_key(lines: DataFrame) -> DataFrame:
    """Filter to lines with a counterparty name and add its normalized `name_key`."""
    return lines.filter(has_name("counterparty")).withColumn(
        "name_key", name_key("counterparty")
    )


def top_counterparties(
    ledger: Ledger, master: MasterData, top_n: int = 10
) -> DataFrame:
    """Return the top counterparties per entity and currency, ranked by total absolute amount."""
    turnover_window = Window.partitionBy("entity_id", "currency").orderBy(
        F.desc("turnover"), "name_key"
    )
    return (
        with_name_key(attach_statement(ledger, master))
        .groupBy("entity_id", "currency", "name_key")
        .agg(
            F.sum(F.abs("amount")).alias("turnover"),
            totals.net_amount(),
            totals.line_count(),
        )
        .withColumn("place", F.row_number().over(turnover_window))
        .filter(F.col("place") <= top_n)
        .selectExpr(
            "entity_id", "currency", "place", "* EXCEPT (entity_id, currency, place)"
        )
    )


def find_frequent_counterparties(
    lines: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return names that appear on at least `min_share` of all lines with a counterparty.

    Counts are exact: map-side aggregation combines frequent names before the shuffle, so a sketch
    would save little.
    """
    named_lines = with_name_key(lines)
    return (
        named_lines.groupBy("name_key")
        .agg(F.count("*").alias("line_estimate"))
        .withColumn("total_lines", named_lines.select(F.count("*")).scalar())
        .filter(F.col("line_estimate") / F.col("total_lines") >= min_share)
    )


def approx_distinct_counterparties(ledger: Ledger, master: MasterData) -> DataFrame:
    """Estimate the distinct counterparty count per entity and year using HyperLogLog."""
    sketch = F.hll_sketch_agg("name_key", _SKETCH_SIZE_LOG2)
    return (
        with_name_key(attach_statement(ledger, master))
        .groupBy("entity_id", F.year("op_date").alias("op_year"))
        .agg(
            totals.line_count(),
            F.hll_sketch_estimate(sketch).alias("counterparty_estimate"),
        )
    )


def cluster_counterparty_names(lines: DataFrame) -> DataFrame:
    """Transitively cluster names that differ by accents or by a single-character edit.

    The most frequent name in each cluster becomes its canonical name.
    """
    names = materialize(
        with_name_key(lines)
        .groupBy("name_key")
        .agg(totals.line_count())
        .withColumn("node", strip_accents("name_key")),
        "names",
    )
    components = connected_components(
        _build_fuzzy_match_edges(names.select("node").distinct())
    )
    members = skew_safe_join(names, components, ["node"], "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    clusters = members.groupBy("component").agg(
        F.min_by("name_key", F.struct(-F.col("line_count"), "name_key")).alias(
            "canonical_name"
        ),
        F.count("*").alias("cluster_size"),
    )
    return skew_safe_join(members, clusters, ["component"]).select(
        "name_key", "line_count", "canonical_name", "cluster_size"
    )


def _build_fuzzy_match_edges(names: DataFrame) -> DataFrame:
    """Build edges that connect all names at edit distance 1, without pairwise comparison.

    Deleting one character from a name gives a blocking key (`stem`). Names with the same stem and
    deletion position differ by one substitution, so each is linked to the smallest of them. If the
    stem is itself a name, it is one deletion away from every name that produces it. The number of
    names sharing a stem and position is bounded by the alphabet size.
    """
    eligible_names = names.filter(F.length("node") >= MIN_FUZZY_MATCH_LENGTH)
    num_partitions = names.sparkSession.sparkContext.defaultParallelism
    deletion_variants = (
        eligible_names.repartition(num_partitions)
        .selectExpr("node", "explode(sequence(1, length(node))) AS place")
        .withColumn("stem", F.expr("overlay(node PLACING '' FROM place FOR 1)"))
    )
    originals = eligible_names.selectExpr("node", "0 AS place", "node AS stem")

    stem_window = Window.partitionBy("stem").orderBy("place")
    deletion_match = F.max(F.expr("if(place = 0, node, NULL)")).over(stem_window)
    substitution_match = F.min("node").over(stem_window.rangeBetween(0, 0))
    return (
        union_all([deletion_variants, originals])
        .select(
            F.col("node").alias("src"),
            F.coalesce(deletion_match, substitution_match).alias("dst"),
        )
        .filter("src != dst")
    )
