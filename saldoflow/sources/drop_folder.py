"""The drop folder (landing zone) for incoming deliveries.

A delivery consists of one header file and one line file. After uploading a file, the sender writes
a receipt recording who sent it and when, so jobs never see partial files and still detect empty
ones. Files uploaded together share a lot (an upload batch), and a resent file goes into a new lot.
Jobs discover files only through their receipts, and open only the ones they need::

    <root>/files/<lot>/<headers or lines>/<delivery_id>.txt
    <root>/receipts/*.parquet
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saldoflow.scaling.combine import skew_safe_join, union_all
from saldoflow.scaling.scratch import materialize, new_scratch_folder
from saldoflow.schemas import (
    FILE_KEY,
    FILE_KINDS,
    FILE_LAYOUTS,
    RECEIPT_KEY,
    RECEIPTS,
    FileLayout,
)
from saldoflow.sources import delimited
from saldoflow.sources.folders import (
    HadoopFolder,
    ArrowFolder,
    qualify_path,
    write_files,
)

_FILE_NAME_EXPR = "concat(lot, '/', file_kind, '/', delivery_id, '.txt')"
_LOT_NAME_PATTERN = r"\A[A-Za-z0-9-]+\z"
_FILE_STAT_COLUMNS = {"malformed": "malformed", "rows": "data_rows", "lot": "lot"}


def get_latest_receipts(receipts: DataFrame) -> DataFrame:
    """Return the latest receipt for each file, so a resent file supersedes the earlier one."""
    latest_first = Window.partitionBy(FILE_KEY).orderBy(
        F.desc("arrived_at"), F.desc("lot")
    )
    ranked = receipts.withColumn("age", F.row_number().over(latest_first))
    return ranked.filter("age = 1").drop("age")


@dataclass(frozen=True)
class LoadedFiles:
    """Materialized files: `files` has one row per file and `rows` holds their raw text."""

    files: DataFrame
    rows: DataFrame

    def of_kind(self, layout: FileLayout) -> DataFrame:
        """Return the receipts of one file kind with `malformed` and `data_rows` (0 if malformed)."""
        return self.files.filter(F.col("file_kind") == layout.kind)

    def deliveries(self) -> DataFrame:
        """Return one row per delivery, with the arrival time, user and host of its latest file.

        Each file kind adds `<kind>_malformed`, `<kind>_rows` and `<kind>_lot`, all null if that
        file is missing.
        """
        stat_columns = [
            f"{kind}_{name}" for kind in FILE_KINDS for name in _FILE_STAT_COLUMNS
        ]
        return self.files.filter("is_latest").selectExpr(
            "delivery_id",
            "arrived_at AS received_at",
            "user_name",
            "host_name",
            *stat_columns,
        )

    def data_rows(self, layout: FileLayout) -> DataFrame:
        """Return `delivery_id` and the string columns of the well-formed files of one kind."""
        rows = self.rows.filter(F.col("file_kind") == layout.kind)
        well_formed = skew_safe_join(
            rows, self.files.filter("malformed"), FILE_KEY, "left_anti"
        )
        return delimited.split_fields(well_formed, layout, ["delivery_id"])


def find_file_errors(rows: DataFrame) -> DataFrame:
    """Return every error that prevents a file from loading, given `DropFolder.read_rows` output."""
    malformed_rows = rows.filter("faulty")
    return union_all(
        delimited.find_malformed_rows(
            malformed_rows.filter(F.col("file_kind") == kind), layout, RECEIPT_KEY
        )
        for kind, layout in zip(FILE_KINDS, FILE_LAYOUTS)
    )


class DropFolder:
    """Uploads to and reads from one drop folder. Delivered files are never moved or deleted."""

    def __init__(
        self, spark: SparkSession, root: str, encoding: str = delimited.DEFAULT_ENCODING
    ):
        self.spark = spark
        self.encoding = encoding
        self.files_path = qualify_path(spark, f"{root}/files")
        self.receipts_path = qualify_path(spark, f"{root}/receipts")
        HadoopFolder(spark, self.receipts_path).create()

    @classmethod
    def scratch(cls, spark: SparkSession) -> DropFolder:
        """Create an empty drop folder under the shared checkpoint directory."""
        return cls(spark, new_scratch_folder(spark, "drop"))

    def upload(self, files: DataFrame, lot: Column | str) -> None:
        """Write each row of an `INBOX_FILES` table to the folder as a file and add its receipt."""
        invalid_lot_error = F.raise_error(
            "a lot's name must consist of letters, digits and hyphens"
        )
        lot_name = F.when(F.lit(lot).rlike(_LOT_NAME_PATTERN), F.lit(lot)).otherwise(
            invalid_lot_error
        )
        delivery_files = files.filter(F.col("file_kind").isin(FILE_KINDS)).withColumn(
            "lot", lot_name
        )
        files_to_write = delivery_files.selectExpr(
            "* EXCEPT (file_bytes)",
            f"{_FILE_NAME_EXPR} AS file_name",
            "file_bytes AS content",
        )
        self._add_receipts(
            write_files(files_to_write.withColumn("folder", F.lit(self.files_path)))
        )

    def deliver(
        self,
        path: str,
        delivery_id: int,
        layout: FileLayout,
        arrived_at: datetime,
        user_name: str,
        host_name: str,
    ) -> None:
        """Copy a single file of any size into its own lot and write its receipt."""
        lot = f"{arrived_at:%Y%m%d-%H%M%S-%f}"
        source_folder, source_name = posixpath.split(qualify_path(self.spark, path))
        content = ArrowFolder(source_folder).read(source_name)
        size = ArrowFolder(self.files_path).write(
            f"{lot}/{layout.kind}/{delivery_id}.txt", content
        )
        receipt = (
            delivery_id,
            layout.kind,
            arrived_at,
            user_name,
            host_name,
            lot,
            size,
        )
        self._add_receipts(self.spark.createDataFrame([receipt], RECEIPTS.ddl))

    def receipts(self) -> DataFrame:
        """Return the latest receipt for each file received so far."""
        return get_latest_receipts(
            self.spark.read.schema(RECEIPTS.ddl).parquet(self.receipts_path)
        )

    def receipt_stream(self, max_files_per_trigger: int = 10_000) -> DataFrame:
        """Stream the receipts, reading at most `max_files_per_trigger` Parquet files per batch."""
        reader = self.spark.readStream.schema(RECEIPTS.ddl)
        return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(
            self.receipts_path
        )

    def open(self, receipts: DataFrame) -> LoadedFiles:
        """Read and validate each file exactly once. `receipts` must have one row per file."""
        rows = materialize(self.read_rows(receipts), "file-rows")
        file_stats = rows.groupBy(FILE_KEY).agg(
            F.bool_or("faulty").alias("faulty"),
            F.count_if(~F.col("is_first")).alias("rows"),
        )
        files = receipts.join(file_stats, FILE_KEY, "left").selectExpr(
            *RECEIPTS.columns,
            "faulty IS TRUE AS malformed",
            "if(NOT faulty, rows, 0) AS data_rows",
        )
        return LoadedFiles(materialize(_with_delivery_stats(files), "files"), rows)

    def read_rows(self, receipts: DataFrame) -> DataFrame:
        """Read every row of the receipts' files, with the receipt key and a `faulty` flag."""
        path = F.concat(F.lit(f"{self.files_path}/"), F.expr(_FILE_NAME_EXPR))
        files = receipts.select(*RECEIPT_KEY, "file_size", path.alias("path"))
        malformed_checks = [
            F.when(
                F.col("file_kind") == layout.kind, delimited.is_malformed_row(layout)
            )
            for layout in FILE_LAYOUTS
        ]
        rows = delimited.read_rows(files, self.encoding)
        return rows.select(
            *RECEIPT_KEY,
            "is_first",
            "raw_row",
            F.coalesce(*malformed_checks).alias("faulty"),
        )

    def _add_receipts(self, receipts: DataFrame) -> None:
        receipts.select(RECEIPTS.columns).write.mode("append").parquet(
            self.receipts_path
        )


def _with_delivery_stats(files: DataFrame) -> DataFrame:
    """Add the stats of both files in a delivery to each file's row, and flag the latest file."""
    latest_first = Window.partitionBy("delivery_id").orderBy(
        F.desc("arrived_at"), "file_kind"
    )
    delivery_window = latest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    stats = {"is_latest": F.row_number().over(latest_first) == 1}
    for kind in FILE_KINDS:
        is_this_kind = F.col("file_kind") == kind
        for name, column in _FILE_STAT_COLUMNS.items():
            stats[f"{kind}_{name}"] = F.max(F.when(is_this_kind, F.col(column))).over(
                delivery_window
            )
    return files.withColumns(stats)
