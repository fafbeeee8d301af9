"""Tests for reading delivered files. All malformed content is synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from saldoflow.plans import intake
from saldoflow.schemas import HEADER_FILE, LINE_FILE
from saldoflow.sources import delimited, records
from saldoflow.sources.delimited import read_headers, read_lines
from saldoflow.sources.drop_folder import DropFolder
from tests.examples import make_header, make_inbox, make_line
from tests.support import assert_same_rows, make_file_content, collect_rows

UTF16_CRLF = "\r\n".encode("utf-16-le")


@pytest.fixture(params=["whole", "split"])
def reading(request, monkeypatch):
    """Run a test twice: with one byte range per file, and with files split across many tasks."""
    if request.param == "split":
        monkeypatch.setattr(records, "RANGE_BYTES", 101)
    return request.param


def parse_rows_in_memory(content):
    """Decode an entire file in memory and return its non-empty rows."""
    text = content.decode("utf-16-le", errors="replace").removeprefix("\N{BOM}")
    return [row for row in text.split("\r\n") if row]


@pytest.mark.parametrize("encoding", ["UTF-16LE", "UTF-8", "windows-1250"])
def test_fields_are_read_verbatim(spark, tmp_path, reading, encoding):
    names = ['"Żółć', "a\\", " x\ny\rz ", "", "NULL", "#"]
    rows = [make_line("a ", n, counterparty=names[n % 6]) for n in range(100)]
    rows.append(tuple(LINE_FILE.title_row.split("\t")))
    (tmp_path / "lines.txt").write_bytes(
        make_file_content(LINE_FILE, rows, end="", encoding=encoding)
    )
    assert_same_rows(
        read_lines(spark, str(tmp_path), encoding).drop("source_file"), rows
    )


def test_malformed_row_rejects_only_its_own_file(spark, tmp_path, reading):
    rows = [make_header(f"N{n}") for n in range(40)]
    (tmp_path / "sound.txt").write_bytes(
        make_file_content(HEADER_FILE, rows, start="\N{BOM}\r\n")
    )
    (tmp_path / "wide.txt").write_bytes(
        make_file_content(HEADER_FILE, [*rows, make_header("x" * 21)])
    )
    (tmp_path / "untitled.txt").write_bytes(
        make_file_content(HEADER_FILE, rows, titles="numer")
    )
    (tmp_path / "empty.txt").write_bytes(b"")
    assert_same_rows(read_headers(spark, str(tmp_path)).drop("source_file"), rows)


@pytest.mark.parametrize(
    ("inserted", "tail", "is_sound"),
    [
        pytest.param(b"!", b"", False, id="stray byte"),
        pytest.param(b"", b"!", True, id="odd length"),
        pytest.param(b"\x00\xd8", b"", True, id="lone surrogate"),
        pytest.param(
            "\u0d15\u0a00\u4e00".encode("utf-16-le"), b"", True, id="bytes of a row end"
        ),
    ],
)
def test_small_and_large_files_match_in_memory_decoding(
    spark, tmp_path, inserted, tail, is_sound
):
    expected_rows, expected_errors = [], []
    for row_count in (10, 12_000):
        rows = [make_line("A", n, counterparty="x" * 240) for n in range(row_count)]
        content = make_file_content(LINE_FILE, rows, end="")
        row_end = content.index(UTF16_CRLF, len(content) // 2)
        content = content[:row_end] + inserted + content[row_end:] + tail
        (tmp_path / f"{row_count}.txt").write_bytes(content)
        parsed_rows = [row.split("\t") for row in parse_rows_in_memory(content)[1:]]
        expected_rows += parsed_rows if is_sound else []
        expected_errors += [
            ("too_wide", "\t".join(row)) for row in parsed_rows if len(row[-1]) > 256
        ]
    assert len(content) > records.RANGE_BYTES and bool(expected_errors) != is_sound

    assert_same_rows(
        read_lines(spark, str(tmp_path)).drop("source_file"), expected_rows
    )
    rows_df = delimited.read_rows(records.list_files(spark, str(tmp_path)), "UTF-16LE")
    malformed_df = delimited.find_malformed_rows(rows_df, LINE_FILE, [])
    assert_same_rows(malformed_df.select("reason", "raw_row"), expected_errors)


@pytest.mark.parametrize("range_bytes", [1, 6, 1000])
def test_records_from_random_bytes_are_independent_of_split_size(
    spark, tmp_path, monkeypatch, range_bytes
):
    monkeypatch.setattr(records, "RANGE_BYTES", range_bytes)
    rng, expected = random.Random(1), []
    byte_sequences = [
        UTF16_CRLF,
        UTF16_CRLF,
        UTF16_CRLF,
        b"\xff\xfe",
        b"A\x00",
        *(bytes([byte]) for byte in b"\0\r\n\xd8\xdc"),
    ]
    for file_no in range(200):
        content = b"".join(rng.choices(byte_sequences, k=rng.randint(0, 12)))
        (tmp_path / str(file_no)).write_bytes(content)
        expected += [
            (str(file_no), row, not index)
            for index, row in enumerate(parse_rows_in_memory(content))
        ]
    records_df = records.read_records(
        records.list_files(spark, str(tmp_path)), "\r\n", "UTF-16LE"
    )
    assert_same_rows(
        records_df.select(F.substring_index("path", "/", -1), "record", "is_first"),
        expected,
    )


def test_large_file_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "lines.txt").write_bytes((b"x\0" * 5000 + UTF16_CRLF) * 6000)
    records_df = records.read_records(
        records.list_files(spark, str(tmp_path)), "\r\n", "UTF-16LE"
    )
    partition_sizes = [
        row[1] for row in records_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) > 2 and sum(partition_sizes) == 6000


def test_unsupported_encoding_raises_error(spark, tmp_path):
    with pytest.raises(ValueError, match="unsupported encoding"):
        read_lines(spark, str(tmp_path), "EBCDIC")


@pytest.mark.parametrize("plan", [intake.read_line_files, intake.find_malformed_rows])
def test_split_and_unsplit_reads_match_on_malformed_files(
    spark, awkward_dir, monkeypatch, plan
):
    unsplit_rows = collect_rows(plan(spark, awkward_dir))
    monkeypatch.setattr(records, "RANGE_BYTES", 101)
    assert_same_rows(plan(spark, awkward_dir), unsplit_rows)


def test_redelivered_file_replaces_original_and_unregistered_files_are_ignored(
    spark, tmp_path
):
    drop = DropFolder(spark, str(tmp_path))
    drop.upload(
        make_inbox(spark, {1: (None, [make_line("OLD")]), 2: (None, [make_line("B")])}),
        lot="first",
    )
    drop.upload(make_inbox(spark, {1: (None, [make_line("NEW")])}), lot="second")
    for name in ("3.txt", "notes.txt"):
        (tmp_path / "files/first/lines" / name).write_bytes(
            make_file_content(LINE_FILE, [make_line("X")])
        )

    opened_files = drop.open(drop.receipts())
    assert_same_rows(
        opened_files.data_rows(LINE_FILE),
        [(1, *make_line("NEW")), (2, *make_line("B"))],
    )
    assert_same_rows(
        opened_files.deliveries().select("delivery_id", "lines_rows"), [(1, 1), (2, 1)]
    )
