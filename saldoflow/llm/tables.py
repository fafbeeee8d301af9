"""Corpus table access, and row-level helpers that preserve the caller's columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents`, `labels`, `pages` or `embeddings` from `<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string is `fold` mod `num_folds`; false if null."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def hash_to_uniform(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic pseudo-random number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12) + 0.5) / 2.0**52


def pack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the existing columns in a `row` struct to avoid name collisions, and add `columns`."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def filter_documents_by_id(docs: DataFrame, keep_ids: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is in `keep_ids`, deduplicated and with all columns.

    Among rows with the same id, the one whose text sorts last is kept. Rows with a null id cannot
    be referenced by a filter result, so they are always kept.
    """
    packed = pack_rows(docs, id=F.col("doc_id").cast("long"))
    matched = packed.join(
        keep_ids.select(F.col("doc_id").alias("id")), "id", "left_semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy("id").orderBy(F.desc("row.text"))
    )
    deduplicated = matched.withColumn("copy", row_number).filter("copy = 1")
    return deduplicated.select("row.*").union(docs.filter(F.col("doc_id").isNull()))
