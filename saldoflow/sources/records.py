"""Split text files of any size into records on a separator.

The input files are given as DataFrame rows, so nothing is listed or collected and no other files
are opened. Each file is split into byte ranges, and a task decodes the records that start in its
ranges. Spark's built-in text source cannot do this for UTF-16, because it also splits where the
separator's byte sequence happens to occur across character boundaries.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldoflow.sources.folders import ArrowFolder

RANGE_BYTES = 4 * 1024 * 1024

# Code unit size per encoding. A separator only matches at offsets aligned to this size.
_CODE_UNIT_BYTES = {"utf-16le": 2, "utf-8": 1, "windows-1250": 1}
_SEARCH_BYTES = 16 * 1024
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return `path` and `file_size` for the files at a path or glob, without reading them."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr("path", "length AS file_size")
    )


def read_records(files: DataFrame, separator: str, encoding: str) -> DataFrame:
    """Return one row per non-empty `record`, with the columns of `files` and an `is_first` flag.

    `is_first` marks the first record in each file. `path` must be a fully qualified URI.
    `file_size` only controls how the file is split across tasks, and may be null. Supported
    encodings are `UTF-16LE`, `UTF-8` and `windows-1250`. Undecodable bytes are replaced with
    U+FFFD, and a leading byte order mark is stripped.
    """
    if encoding.lower() not in _CODE_UNIT_BYTES:
        raise ValueError(f"unsupported encoding {encoding!r}")
    starts = F.sequence(
        F.lit(0), F.greatest(F.col("file_size") - 1, F.lit(0)), F.lit(RANGE_BYTES)
    )
    end = F.col("start") + RANGE_BYTES
    ranges = files.withColumn("start", F.explode(starts))
    ranges = ranges.withColumn("end", F.when(end < F.col("file_size"), end))

    num_partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    decoded_ranges = ranges.repartition(num_partitions, "path", "start").mapInArrow(
        partial(_read_byte_ranges, separator=separator, encoding=encoding),
        ranges.selectExpr("*", "'' AS text", "true AS opens_file").schema,
    )
    records = F.posexplode(F.array_remove(F.split("text", re.escape(separator)), ""))
    indexed = decoded_ranges.select(
        *files.columns, "opens_file", records.alias("index", "record")
    )
    return indexed.selectExpr(
        *files.columns, "record", "opens_file AND index = 0 AS is_first"
    )


def _read_byte_ranges(
    batches: Iterator[pa.RecordBatch], separator: str, encoding: str
) -> Iterator[pa.RecordBatch]:
    open_folder = lru_cache(ArrowFolder)
    for batch in batches:
        texts, first_flags, buffered_chars = [], [], 0
        for num_read, row in enumerate(
            batch.select(["path", "start", "end"]).to_pylist(), start=1
        ):
            folder, name = posixpath.split(row["path"])
            with open_folder(folder).open(name) as file:
                reader = _RecordReader(file, separator, encoding)
                texts.append(reader.text(row["start"], row["end"] or file.size()))
                first_flags.append(
                    bool(texts[-1]) and reader.is_blank_before(row["start"])
                )
            buffered_chars += len(texts[-1])
            if buffered_chars >= RANGE_BYTES or num_read == len(batch):
                output = batch[num_read - len(texts) : num_read].append_column(
                    "text", pa.array(texts)
                )
                yield output.append_column("opens_file", pa.array(first_flags))
                texts, first_flags, buffered_chars = [], [], 0


class _RecordReader:
    def __init__(self, file: pa.NativeFile, separator: str, encoding: str):
        self._file = file
        self._separator = separator
        self._encoding = encoding

    def text(self, start: int, end: int) -> str:
        """Decode the complete records that start in a byte range, including their separators."""
        first_offset = self._next_record(start, end)
        if first_offset >= end:
            return ""
        content = self._file.read_at(
            self._next_record(end, self._file.size()) - first_offset, first_offset
        )
        text = content.decode(self._encoding, errors="replace")
        return text if first_offset else text.removeprefix(_BYTE_ORDER_MARK)

    def is_blank_before(self, offset: int) -> bool:
        """Return whether all records starting before `offset` are empty. Usually exits early."""
        return not any(
            self.text(pos, min(pos + _SEARCH_BYTES, offset)).replace(
                self._separator, ""
            )
            for pos in range(0, offset, _SEARCH_BYTES)
        )

    def _next_record(self, offset: int, limit: int) -> int:
        """Return the start of the first record at or after `offset`, searching up to `limit`."""
        if offset == 0 or offset >= limit:
            return offset
        sep_bytes = self._separator.encode(self._encoding)
        unit_size = _CODE_UNIT_BYTES[self._encoding.lower()]
        for pos in range(max(offset - len(sep_bytes), 0), limit, _SEARCH_BYTES):
            chunk = self._file.read_at(_SEARCH_BYTES + len(sep_bytes), pos)
            for match in re.finditer(b"(?=%b)" % re.escape(sep_bytes), chunk):
                if (pos + match.start()) % unit_size == 0:
                    return pos + match.start() + len(sep_bytes)
        return limit
