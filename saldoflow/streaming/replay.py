"""Replay a stored table through a streaming job, stopping and restarting the job midway."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saldoflow.scaling.scratch import new_scratch_folder


def split_in_half(rows: DataFrame) -> list[DataFrame]:
    """Split the rows into two parts by hash, regardless of their order or event time."""
    in_first_half = F.xxhash64(*rows.columns) < 0
    return [rows.filter(in_first_half), rows.filter(~in_first_half)]


def replay_with_restart(
    rows: DataFrame, start_query: Callable[[DataFrame], StreamingQuery]
) -> None:
    """Stream half of the rows to a query, wait for it to terminate, then restart it on the rest."""
    spark = rows.sparkSession
    folder = new_scratch_folder(spark, "stream")
    for half in split_in_half(rows):
        half.write.mode("append").parquet(folder)
        start_query(
            spark.readStream.schema(rows.schema).parquet(folder)
        ).awaitTermination()
