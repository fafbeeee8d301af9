"""SparkSession builder with default tuning for these jobs. The settings never affect results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    # One statement, account or delivery may hold a third of all rows: always split skewed joins.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Join lines to statements with a shuffled hash join (no sort) when the statements side fits.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Delivered files and documents are mostly a few kilobytes, so pack many into each task.
    "spark.sql.files.openCostInBytes": "512k",
    # One load generates several hundred classes; keep them cached for the next micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming state holds one row per key and is never evicted, so keep it on disk, off the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Spark renders the plan for its listeners after every stage; simple mode is far cheaper.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("saldoflow").config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    if master is not None:
        builder = builder.master(master)
    return builder.getOrCreate()
