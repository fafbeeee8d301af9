"""Compare the file ingestion plans with a reference: a pure Python parser plus the SQL rules."""

from collections import Counter, defaultdict
from dataclasses import dataclass, field
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from saldoflow.plans import intake
from saldoflow.schemas import DELIVERIES, FILE_LAYOUTS, RAW_HEADERS, RAW_LINES
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    uses_plan,
    run_equivalent_sql,
)

LAYOUTS = {layout.kind: layout for layout in FILE_LAYOUTS}


@dataclass
class ParsedFile:
    arrived_at: datetime
    rows: list = field(default_factory=list)
    problems: list = field(default_factory=list)


def parse_expected_file(layout, arrived_at, content):
    file = ParsedFile(arrived_at)
    text = content.decode("utf-16-le", errors="replace").removeprefix("\ufeff")
    rows = [row for row in text.split("\r\n") if row]
    if rows and rows[0] != layout.title_row:
        file.problems.append(("bad_names", None, rows[0]))
    for row in rows[1:]:
        values = row.split("\t")
        if len(values) != len(layout.fields):
            file.problems.append(("field_count", None, row))
            continue
        oversized_fields = [
            spec
            for spec, value in zip(layout.fields, values)
            if len(value) > spec.width
        ]
        file.problems += [("too_wide", spec.column, row) for spec in oversized_fields]
    if not file.problems:
        file.rows = [row.split("\t") for row in rows[1:]]
    return file


@pytest.fixture(scope="module")
def files(data_dir):
    """Return the parsed inbox files, keyed by file kind and then by delivery ID."""
    inbox = (
        connect_duckdb(data_dir)
        .view("inbox_files")
        .select("file_kind, delivery_id, arrived_at, file_bytes")
    )
    files_by_kind = {kind: {} for kind in LAYOUTS}
    for kind, delivery_id, arrived_at, content in inbox.fetchall():
        if kind in LAYOUTS:
            files_by_kind[kind][delivery_id] = parse_expected_file(
                LAYOUTS[kind], arrived_at, content
            )
    return files_by_kind


def data_rows(files, kind):
    return [
        (delivery_id, *row)
        for delivery_id, file in files[kind].items()
        for row in file.rows
    ]


def get_received_at(files, delivery_id):
    return max(
        by_delivery[delivery_id].arrived_at
        for by_delivery in files.values()
        if delivery_id in by_delivery
    )


def connect_with_staged_deliveries(data_dir, files, delivery_ids):
    """Return a DuckDB connection with the staged deliveries replaced by the given inbox deliveries."""
    deliveries = [
        (delivery_id, get_received_at(files, delivery_id), "", "")
        for delivery_id in delivery_ids
    ]
    raw_tables = {
        RAW_HEADERS: data_rows(files, "headers"),
        RAW_LINES: data_rows(files, "lines"),
    }
    return connect_duckdb(data_dir, {DELIVERIES: deliveries, **raw_tables})


def get_well_formed_delivery_ids(files, kind):
    return [
        delivery_id for delivery_id, file in files[kind].items() if not file.problems
    ]


def get_verdicts_by_delivery(conn, query_name):
    verdicts = defaultdict(lambda: ("malformed", None, 0))
    verdicts.update({row[0]: row[1:] for row in run_equivalent_sql(conn, query_name)})
    return verdicts


@uses_plan(intake.read_header_files)
def test_read_header_files(result, files):
    assert_same_rows(result, data_rows(files, "headers"))


@uses_plan(intake.read_line_files)
def test_read_line_files(result, files):
    assert_same_rows(result, data_rows(files, "lines"))


@uses_plan(intake.find_malformed_rows)
def test_find_malformed_rows(result, files):
    expected = [
        (delivery_id, kind, *error)
        for kind in files
        for delivery_id, file in files[kind].items()
        for error in file.problems
    ]
    assert_same_rows(result, expected)


@uses_plan(intake.replace_staging)
def test_replace_staging(result, files):
    def get_arrival_month(file):
        return file.arrived_at.date().replace(day=1)

    expected = []
    for run_month in {
        get_arrival_month(file)
        for by_delivery in files.values()
        for file in by_delivery.values()
    }:
        for kind in files:
            month_files = [
                file
                for file in files[kind].values()
                if get_arrival_month(file) == run_month
            ]
            staged_files = [file for file in month_files if file.rows]
            statement_nos = [row[0] for file in staged_files for row in file.rows]
            expected.append(
                (
                    run_month,
                    kind,
                    len(statement_nos),
                    len(staged_files),
                    len(set(statement_nos)),
                )
            )
    assert_same_rows(result, expected)


@uses_plan(intake.ingest_line_files)
def test_ingest_line_files(result, data_dir, files):
    conn = connect_with_staged_deliveries(
        data_dir, files, get_well_formed_delivery_ids(files, "lines")
    )
    verdicts = get_verdicts_by_delivery(conn, "validate_deliveries")
    statement_counts = Counter()
    line_counts = Counter()
    rejected_counts = Counter()
    for delivery_id, _, outcome, line_count, _ in run_equivalent_sql(
        conn, "promote_statements"
    ):
        if outcome == "promoted":
            statement_counts[delivery_id] += 1
            line_counts[delivery_id] += line_count
        else:
            rejected_counts[delivery_id] += 1

    expected = []
    for key, file in files["lines"].items():
        status, failed_rule, _ = verdicts[key]
        counts = statement_counts[key], line_counts[key], rejected_counts[key]
        expected.append((key, status, len(file.rows), failed_rule, *counts))
    assert_same_rows(result, expected)


@uses_plan(intake.intake_drop_folder)
def test_intake_drop_folder(result, data_dir, files):
    headers, lines = files["headers"], files["lines"]
    well_formed_ids = set(get_well_formed_delivery_ids(files, "headers")) & set(
        get_well_formed_delivery_ids(files, "lines")
    )
    verdicts = get_verdicts_by_delivery(
        connect_with_staged_deliveries(data_dir, files, well_formed_ids),
        "validate_deliveries",
    )
    expected = [
        (key, "waiting", None, None, 0, 0) for key in headers.keys() ^ lines.keys()
    ]
    for key in headers.keys() & lines.keys():
        status, failed_rule, _ = verdicts[key]
        counts = (
            (len(headers[key].rows), len(lines[key].rows))
            if key in well_formed_ids
            else (0, 0)
        )
        expected.append(
            (key, status, get_received_at(files, key), failed_rule, *counts)
        )
    assert_same_rows(result, expected)


@uses_plan(intake.files_to_documents)
def test_files_to_documents(result, data_dir, files):
    def format_amount(amount):
        return str(Decimal(amount).quantize(Decimal("0.01"), ROUND_HALF_UP) + 0)

    conn = connect_with_staged_deliveries(
        data_dir, files, get_well_formed_delivery_ids(files, "lines")
    )
    owners = conn.sql(
        "SELECT account_no, tax_id FROM accounts JOIN entities USING (entity_id)"
    )
    tax_ids = dict(owners.fetchall())
    amounts = defaultdict(list)
    for *key, amount in run_equivalent_sql(
        conn, "type_lines", "statement_no, delivery_id, amount"
    ):
        amounts[tuple(key)].append(amount)

    columns = """statement_no, delivery_id, outcome, account_no, currency,
                 opening_balance, closing_balance"""
    expected = []
    for row in run_equivalent_sql(conn, "statement_outcomes", columns):
        key, (outcome, account, currency), balances = (
            row[:2],
            row[2:5],
            map(format_amount, row[5:]),
        )
        if outcome == "promoted" and account in tax_ids:
            debits = format_amount(sum(amount for amount in amounts[key] if amount < 0))
            credits = format_amount(
                sum(amount for amount in amounts[key] if amount > 0)
            )
            totals = len(amounts[key]), debits, credits
            expected.append(
                (*key, tax_ids[account], account, currency, *balances, *totals)
            )
    assert_same_rows(result, expected)
