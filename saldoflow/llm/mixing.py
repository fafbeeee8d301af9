"""Mix sources to target weights with weighted fair queueing, using only built-in expressions.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is
the cumulative size of its queue up to and including it, divided by the source's target. Sorting by
finish time interleaves the queues so that every segment of the stream has the target proportions.
The stream is truncated at the budget.

Running sums are computed over range partitions, so neither a source nor the list of sources has to
fit in one task. Only ids and sizes are shuffled until `build_mixed_stream` joins the documents back.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldoflow.llm.tables import pack_rows
from saldoflow.scaling.combine import skew_safe_join
from saldoflow.scaling.ordered import prefix_scan
from saldoflow.scaling.scratch import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a source mix.

    `sized` holds the document sizes, `targets` has `source_size` and `target` for each `queue`,
    and `turns` has the stream `position` of each sampled occurrence of an `entry`.
    """

    sized: DataFrame
    targets: DataFrame
    turns: DataFrame


def compute_word_counts(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `source` and `size`: the ASCII-whitespace word count, or 0 for null text."""
    word_count = F.regexp_count(
        F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit(_WORD_PATTERN)
    )
    return materialize(
        docs.select("doc_id", "source", word_count.cast("long").alias("size")), "sizes"
    )


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return `source` and `weight`, assigning `weights` round-robin in code point order, null last."""
    sources = materialize(docs.select(_source_key()).distinct(), "sources")
    weight_index = ((F.col("position") - 1) % len(weights)).cast("int")
    weight = F.lit([float(weight) for weight in weights])[weight_index]
    return prefix_scan(sources, [], ["queue"]).select(
        "queue.source", weight.alias("weight")
    )


def plan_mix(
    doc_sizes: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> MixPlan:
    """Plan a stream of at most `budget_share` times the total size in `doc_sizes`.

    `doc_sizes` has `doc_id`, `source` and `size`, and `weights` has `source` and `weight`. The
    budget is split across sources by weight. No document is sampled more than `max_epochs` times,
    and a source's shortfall is redistributed to the others by weight. Each source ends within one
    of its own documents of its target. The plan is deterministic for a given `seed`.

    Null is a valid source and id. Rows with the same source and id are sampled together, and all
    count towards the sizes. Documents of size 0 and sources without a positive weight are never
    sampled. Ties in finish time are broken by shuffle order. Empty input gives an empty plan.
    """
    if max_epochs < 1 or budget_share < 0:
        raise ValueError(
            "max_epochs must be at least 1, and budget_share must not be negative"
        )
    budget = budget_share * (doc_sizes.agg(F.sum("size")).first()[0] or 0)
    targets = _allocate_budget(doc_sizes, weights, budget, max_epochs)

    entries = (
        doc_sizes.groupBy(_entry_key())
        .agg(F.sum("size").alias("size"))
        .filter("size > 0")
    )
    epoch = F.explode(F.sequence(F.lit(1), F.lit(max_epochs)))
    shuffled = (
        materialize(entries, "entries")
        .select("entry.queue", "entry", "size", epoch.alias("epoch"))
        .withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "entry"))
    )
    queued = prefix_scan(shuffled, ["queue"], ["epoch", "draw", "entry"], sums=["size"])
    # Cap each queue at its target so no source uses budget left over by another's long document.
    eligible = skew_safe_join(queued, targets, ["queue"]).filter(
        "running_size - size < target"
    )
    scheduled = eligible.selectExpr(
        "entry", "size", "draw", "running_size / target AS finish_time"
    )
    stream = prefix_scan(
        materialize(scheduled, "queues"),
        [],
        ["finish_time", "draw", "entry"],
        sums=["size"],
    )
    positions = stream.filter(F.col("running_size") <= budget).select(
        "entry", "position"
    )
    return MixPlan(doc_sizes, targets, materialize(positions, "turns"))


def build_mix_report(plan: MixPlan) -> DataFrame:
    """Return `doc_id`, `size`, `source_size`, `target`, `taken` and `source` for each input row.

    `taken` is the total size that the row contributes to the stream, including repeats.
    """
    sample_counts = plan.turns.groupBy("entry").agg(F.count("*").alias("times"))
    rows = plan.sized.select("doc_id", "source", "size", _source_key(), _entry_key())
    return skew_safe_join(
        skew_safe_join(rows, sample_counts, ["entry"], "left"), plan.targets, ["queue"]
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * coalesce(times, 0) AS taken",
        "source",
    )


def build_mixed_stream(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the sampled documents in stream order, with all columns and one row per occurrence."""
    return (
        pack_rows(docs, entry=_entry_key())
        .join(plan.turns, "entry")
        .orderBy("position")
        .select("row.*")
    )


def _allocate_budget(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target by water-filling: weight times a common level, capped at supply.

    Sources are exhausted in order of supply / weight. Assuming that a source is the first one not
    to be exhausted gives a candidate level, and the true level is the maximum candidate.
    """
    source_sizes = doc_sizes.groupBy(_source_key()).agg(
        F.sum("size").alias("source_size")
    )
    source_weights = (
        weights.filter("weight > 0")
        .groupBy(_source_key())
        .agg(F.sum("weight").alias("weight"))
    )
    sources = materialize(
        source_sizes.join(source_weights, "queue", "left").withColumn(
            "supply", F.col("source_size") * max_epochs
        ),
        "supplies",
    )
    active_sources = sources.filter("weight > 0 AND supply > 0").withColumn(
        "dry", F.expr("supply / weight")
    )
    remaining_budget = F.lit(float(budget)) - F.expr("running_supply - supply")
    remaining_weight = F.expr("total_weight - running_weight + weight")
    running_totals = prefix_scan(
        active_sources, [], ["dry", "queue"], sums=["supply", "weight"]
    )
    level = (
        running_totals.agg(F.max(remaining_budget / remaining_weight)).first()[0] or 0.0
    )
    target = F.least(F.col("supply"), F.coalesce("weight", F.lit(0)) * level)
    return sources.select("queue", "source_size", target.cast("double").alias("target"))


def _source_key() -> Column:
    """Return a null-safe join key for the source that sorts a null source last."""
    source = F.col("source").cast("string")
    return F.struct(source.isNull().alias("unnamed"), source.alias("source")).alias(
        "queue"
    )


def _entry_key() -> Column:
    return F.struct("doc_id", _source_key()).alias("entry")
