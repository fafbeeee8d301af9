"""Parse and validate the tab-separated header and line files that banks deliver.

CRLF is the only row terminator, the first row holds the column names, and nothing is quoted,
escaped or trimmed. A file is malformed, and none of its rows are loaded, if its column names are
wrong or any row has the wrong field count or a field that exceeds its maximum width.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saldoflow.scaling.combine import missing_from
from saldoflow.scaling.scratch import materialize
from saldoflow.schemas import HEADER_FILE, LINE_FILE, FileLayout
from saldoflow.sources.records import list_files, read_records

DEFAULT_ENCODING = "UTF-16LE"


def read_headers(
    spark: SparkSession, path: str, encoding: str = DEFAULT_ENCODING
) -> DataFrame:
    """Read the well-formed header files at `path` into `source_file` and eight string columns."""
    return _read_well_formed(spark, path, HEADER_FILE, encoding)


def read_lines(
    spark: SparkSession, path: str, encoding: str = DEFAULT_ENCODING
) -> DataFrame:
    """Read the well-formed line files at `path` into `source_file` and seven string columns."""
    return _read_well_formed(spark, path, LINE_FILE, encoding)


def _read_well_formed(
    spark: SparkSession, path: str, layout: FileLayout, encoding: str
) -> DataFrame:
    rows = read_rows(list_files(spark, path), encoding).withColumnRenamed(
        "path", "source_file"
    )
    return parse_well_formed_files(rows, layout, ["source_file"])


def parse_well_formed_files(
    rows: DataFrame, layout: FileLayout, file_key: Sequence[str]
) -> DataFrame:
    """Apply `split_fields` to the files that have no malformed rows, reading each file once."""
    flagged = rows.select(
        *file_key, "is_first", "raw_row", is_malformed_row(layout).alias("faulty")
    )
    flagged = materialize(flagged, "file-rows")
    return split_fields(
        missing_from(flagged, flagged.filter("faulty"), file_key), layout, file_key
    )


def read_rows(files: DataFrame, encoding: str) -> DataFrame:
    """Return each non-empty `raw_row` with `is_first` and its file columns (see `read_records`)."""
    return read_records(files, "\r\n", encoding).withColumnRenamed("record", "raw_row")


def is_malformed_row(layout: FileLayout) -> Column:
    """Return a predicate that is true when a row from `read_rows` makes its file malformed."""
    row = F.col("raw_row")
    valid_row_pattern = r"\t".join(
        rf"[^\t]{{0,{field.width}}}+" for field in layout.fields
    )
    return F.when(F.col("is_first"), row != layout.title_row).otherwise(
        ~row.rlike(rf"\A{valid_row_pattern}\z")
    )


def split_fields(
    rows: DataFrame, layout: FileLayout, lineage_columns: Sequence[str]
) -> DataFrame:
    """Split well-formed files' data rows into the declared columns, keeping `lineage_columns`."""
    field_exprs = [
        f"fields[{index}] AS {field.column}"
        for index, field in enumerate(layout.fields)
    ]
    data_rows = rows.filter("NOT is_first")
    return data_rows.withColumn("fields", F.split("raw_row", "\t")).selectExpr(
        *lineage_columns, *field_exprs
    )


def find_malformed_rows(
    rows: DataFrame, layout: FileLayout, lineage_columns: Sequence[str]
) -> DataFrame:
    """Return one row per error with `lineage_columns`, `reason`, `column_name` and `raw_row`.

    The reason is `bad_names`, `field_count` or `too_wide` (reported once per oversized field).
    """
    reason = (
        F.when(F.col("is_first"), "bad_names")
        .when(F.size("fields") != len(layout.fields), "field_count")
        .otherwise("too_wide")
    )
    width_checks = ", ".join(
        f"if(length(get(fields, {index})) > {field.width}, '{field.column}', NULL)"
        for index, field in enumerate(layout.fields)
    )
    oversized_columns = F.expr(
        f"if(reason = 'too_wide', array_compact(array({width_checks})), NULL)"
    )
    return (
        rows.filter(is_malformed_row(layout))
        .withColumn("fields", F.split("raw_row", "\t"))
        .withColumn("reason", reason)
        .select(
            *lineage_columns,
            "reason",
            F.explode_outer(oversized_columns).alias("column_name"),
            "raw_row",
        )
    )
