"""Operational monitoring streams for file arrivals, errors and report requests.

No watermark is set, because late data must always be counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saldoflow.functions.keys import normalize_key_columns
from saldoflow.operators.requests import normalize_return_mode
from saldoflow.scaling.combine import skew_safe_join, matching
from saldoflow.scaling.scratch import materialize
from saldoflow.schemas import FILE_KINDS, Table
from saldoflow.sources.warehouse import WriteBatch, Warehouse
from saldoflow.streaming.sink import KeyedTable, start_stream

PAIRING_TIMEOUT = "1 hour"
BURST_GAP = "30 minutes"

FILE_PAIRS = KeyedTable(
    Table.of(
        "file_pairs",
        delivery_id="bigint",
        headers_at="timestamp_ntz",
        lines_at="timestamp_ntz",
        status="string",
    ),
    ["delivery_id"],
)
ERROR_SLOTS = KeyedTable(
    Table.of(
        "error_slots",
        host_name="string",
        slot="timestamp_ntz",
        message="string",
        started_at="timestamp_ntz",
        ended_at="timestamp_ntz",
        event_count="bigint",
    ),
    ["host_name", "slot", "message"],
)
REQUEST_COUNTS = KeyedTable(
    Table.of(
        "request_counts",
        hour_start="timestamp_ntz",
        served_mode="string",
        request_count="bigint",
        unknown_count="bigint",
    ),
    key=["hour_start", "served_mode"],
)
COUNTED_REQUESTS = KeyedTable(
    Table.of("counted_requests", hour_start="timestamp_ntz", request_id="bigint"),
    key=["hour_start", "request_id"],
)


def stream_pair_files(
    arrivals: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert `FILE_PAIRS`. An unpaired file appears immediately and is updated once paired."""
    arrival_times = [
        F.max(F.when(F.col("file_kind") == kind, F.col("arrived_at"))).alias(
            f"{kind}_at"
        )
        for kind in FILE_KINDS
    ]
    status_expr = f"""CASE
        WHEN headers_at IS NULL THEN 'no_headers'
        WHEN lines_at IS NULL THEN 'no_lines'
        WHEN abs(lines_at - headers_at) <= INTERVAL {PAIRING_TIMEOUT} THEN 'on_time'
        ELSE 'late' END"""
    pairs = (
        arrivals.filter(F.col("file_kind").isin(FILE_KINDS))
        .groupBy("delivery_id")
        .agg(*arrival_times)
        .withColumn("status", F.expr(status_expr))
    )
    return start_stream("pair-files", pairs, warehouse, FILE_PAIRS.upsert, every)


def stream_error_bursts(
    events: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Aggregate errors per host and message into tumbling windows (slots) of `BURST_GAP`.

    `read_error_bursts` merges the slots into bursts. A gap that splits two bursts cannot fit inside
    one slot, so the pre-aggregation is lossless. A session window would require a watermark and
    would send all of a noisy host's events to one task.
    """
    slots = (
        events.groupBy("host_name", F.window("logged_at", BURST_GAP), "message")
        .agg(
            F.min("logged_at").alias("started_at"),
            F.max("logged_at").alias("ended_at"),
            F.count("*").alias("event_count"),
        )
        .withColumn("slot", F.col("window.start"))
    )
    return start_stream("error-bursts", slots, warehouse, ERROR_SLOTS.upsert, every)


def read_error_bursts(warehouse: Warehouse) -> DataFrame:
    """Sessionize each host's errors so far into bursts, splitting on gaps over `BURST_GAP`."""
    slots = ERROR_SLOTS.read(warehouse)
    time_bounds = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ]
    # With one row per slot, partition size is bounded by the time range, not the event count.
    host_window = Window.partitionBy("host_name").orderBy("slot")
    gap = F.col("started_at") - F.lag("ended_at").over(host_window)
    burst_ids = (
        slots.groupBy("host_name", "slot")
        .agg(*time_bounds)
        .withColumn("follows_a_pause", gap > F.expr(f"INTERVAL {BURST_GAP}"))
        .select(
            "host_name",
            "slot",
            F.count_if("follows_a_pause").over(host_window).alias("burst"),
        )
    )
    return (
        skew_safe_join(slots, burst_ids, ["host_name", "slot"])
        .groupBy("host_name", "burst")
        .agg(
            *time_bounds,
            F.sum("event_count").alias("event_count"),
            F.count_distinct("message").alias("message_count"),
        )
        .drop("burst")
    )


def stream_request_counts(
    requests: DataFrame,
    warehouse: Warehouse,
    statements: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `REQUEST_COUNTS` per hour and mode, deduplicating retried requests.

    A retry is an exact duplicate row, so each micro-batch only looks up the stored IDs and counts
    in its own hour range. Unlike streaming `dropDuplicates`, this collapses the duplicates from a
    retry storm before the shuffle.
    """

    def upsert_counts(batch: WriteBatch, rows: DataFrame) -> None:
        deduped = materialize(rows.distinct(), "calls")
        hour_bounds = deduped.selectExpr(
            "string(min(hour_start))", "string(max(hour_start))"
        ).first()
        in_hour_range = F.col("hour_start").between(
            *(F.lit(bound).cast("timestamp_ntz") for bound in hour_bounds)
        )
        new_requests = deduped.join(
            COUNTED_REQUESTS.read(warehouse).filter(in_hour_range),
            "request_id",
            "left_anti",
        )
        known_statements = statements.select(
            "statement_no", F.lit(True).alias("is_known")
        )
        increments = (
            skew_safe_join(
                new_requests,
                matching(known_statements, deduped, ["statement_no"]),
                ["statement_no"],
                "left",
            )
            .groupBy(*REQUEST_COUNTS.key)
            .agg(
                F.count("*").alias("calls"),
                F.count_if(F.isnull("is_known")).alias("unknown"),
            )
        )
        existing_counts = REQUEST_COUNTS.read(warehouse).filter(in_hour_range)
        updated_counts = increments.join(
            existing_counts, list(REQUEST_COUNTS.key), "left"
        ).selectExpr(
            *REQUEST_COUNTS.key,
            "calls + coalesce(request_count, 0) AS request_count",
            "unknown + coalesce(unknown_count, 0) AS unknown_count",
        )
        REQUEST_COUNTS.upsert(batch, updated_counts)
        COUNTED_REQUESTS.upsert(batch, new_requests)

    normalized_requests = requests.select(
        "request_id",
        F.window("requested_at", "1 hour").start.alias("hour_start"),
        *normalize_key_columns("statement_no"),
        normalize_return_mode("return_mode").alias("served_mode"),
    )
    return start_stream(
        "request-counts", normalized_requests, warehouse, upsert_counts, every
    )
