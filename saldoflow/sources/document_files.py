"""Read and write audit documents as XML files, one file per statement."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldoflow.operators import document_layout as layout
from saldoflow.scaling.scratch import materialize, short_lived_folder
from saldoflow.sources.folders import (
    HadoopFolder,
    ArrowFolder,
    qualify_path,
    write_files,
)
from saldoflow.sources.records import read_records

# Limits each concatenated XML string to a few megabytes. Does not affect the output files.
PIECES_PER_PART = 8192

# The XML does not contain the statement number, so it is URL-encoded into the file name.
_NAME_START, _NAME_END = "statement_", ".xml"

# Common prefix of the line and control section start tags, used as the record separator.
_SPLIT_TAG_PREFIX = "<" + os.path.commonprefix(
    [layout.STATEMENT_LINE.name, layout.CONTROL_TOTALS.name]
)


def write_documents(pieces: DataFrame, folder: str) -> DataFrame:
    """Write each document to its own file, overwriting any existing one.

    Returns `statement_no`, `path` and `file_size`. Large documents are sorted and written as part
    files in parallel. Only the final step, a byte-level concatenation of a document's part files,
    runs in a single task.
    """
    spark = pieces.sparkSession
    folder = qualify_path(spark, folder)
    HadoopFolder(spark, folder).create()
    with short_lived_folder(spark, "document-parts") as temp_folder:
        parts_folder = qualify_path(spark, temp_folder)
        written_parts = materialize(
            _write_parts(pieces, folder, parts_folder), "written-parts"
        )
        multipart_docs = written_parts.filter("is_last AND part_no > 1").select(
            _file_name(), "part_no"
        )
        if not multipart_docs.isEmpty():
            concat_parts = partial(
                _concat_part_files, source=parts_folder, target=folder
            )
            repartitioned = multipart_docs.repartition(
                spark.sparkContext.defaultParallelism
            )
            materialize(
                repartitioned.mapInArrow(concat_parts, multipart_docs.schema),
                "joined-parts",
            )
    file_sizes = written_parts.groupBy("statement_no").agg(
        F.sum("file_size").alias("file_size")
    )
    return file_sizes.withColumn("path", F.concat_ws("/", F.lit(folder), _file_name()))


def _file_name() -> Column:
    name = F.concat(F.lit(_NAME_START), F.url_encode("statement_no"), F.lit(_NAME_END))
    return name.alias("file_name")


def _write_parts(pieces: DataFrame, folder: str, parts_folder: str) -> DataFrame:
    """Write single-part documents directly to `folder` and all other parts to `parts_folder`."""
    name = _file_name()
    is_single_part = F.expr("part_no = 1 AND is_last")
    parts = _group_into_parts(pieces).select(
        "statement_no",
        "part_no",
        "is_last",
        F.when(is_single_part, folder).otherwise(parts_folder).alias("folder"),
        F.when(is_single_part, name)
        .otherwise(F.concat_ws("/", name, "part_no"))
        .alias("file_name"),
        F.col("xml").cast("binary").alias("content"),
    )
    return write_files(parts)


def _group_into_parts(pieces: DataFrame) -> DataFrame:
    """Concatenate consecutive pieces into `xml` parts with a 1-based `part_no` and `is_last`."""
    part_no = F.expr(f"(piece_no - 1) DIV {PIECES_PER_PART} + 1")
    sorted_pieces = F.sort_array(F.collect_list(F.struct("piece_no", "xml")))
    # Repartition first: a map-side partial collect_list would not reduce the shuffle size.
    return (
        pieces.withColumn("part_no", part_no)
        .repartition("statement_no", "part_no")
        .groupBy("statement_no", "part_no")
        .agg(
            F.bool_or(F.col("section") == "close").alias("is_last"),
            F.array_join(sorted_pieces["xml"], "").alias("xml"),
        )
    )


def _concat_part_files(
    batches: Iterator[pa.RecordBatch], source: str, target: str
) -> Iterator[pa.RecordBatch]:
    source_folder = ArrowFolder(source)
    target_folder = ArrowFolder(target)
    for batch in batches:
        for last_part in batch.to_pylist():
            name, part_count = last_part["file_name"], last_part["part_no"]
            contents = (
                source_folder.read(f"{name}/{part_no}")
                for part_no in range(1, part_count + 1)
            )
            target_folder.write(name, chain.from_iterable(contents))
        yield batch


def read_documents(files: DataFrame) -> DataFrame:
    """Read files from `write_documents` into one `statement_no`, `xml` row per section or line."""
    record = F.col("record")
    leading_sections = [
        F.regexp_extract(record, f"(?s)<{element.name}[ >].*</{element.name}>", 0)
        for element in layout.LEADING_SECTIONS.values()
    ]
    line_or_control = F.concat(
        F.lit(_SPLIT_TAG_PREFIX), F.replace(record, F.lit(f"</{layout.ROOT_TAG}>"))
    )
    pieces = F.when(
        record.contains(f"<{layout.ROOT_TAG}"), F.array(*leading_sections)
    ).otherwise(F.array(line_or_control))
    records = read_records(files, _SPLIT_TAG_PREFIX, "UTF-8")
    return records.select("statement_no", F.explode(pieces).alias("xml"))
