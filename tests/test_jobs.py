"""Multi-run job tests: how reruns, crashes and corrections affect the warehouse tables."""

import sys
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest

from saldoflow import schemas
from saldoflow.jobs import error_log, ingest, ledger, publish
from saldoflow.jobs.backfill import Backfill
from saldoflow.jobs.master_data import load_master_data
from saldoflow.operators.documents import Filing
from saldoflow.operators.rules import DateRules
from saldoflow.operators.validation import validate_batch, validate_deliveries
from saldoflow.plans.workspace import create_warehouse_with_ledger
from saldoflow.sources.dataset import Dataset
from saldoflow.sources.drop_folder import DropFolder
from saldoflow.sources.warehouse import WriteBatch, ConcurrentWriteError
from tests import examples
from tests.examples import ACCOUNT, make_header, make_inbox, make_line, staged
from tests.support import assert_same_rows, collect_rows, write_dataset


@pytest.fixture
def master(spark):
    return examples.master(spark)


@pytest.fixture
def drop(spark, tmp_path):
    return DropFolder(spark, str(tmp_path / "drop"))


def read_stored_line_keys(warehouse):
    lines = ledger.read_ledger(warehouse).lines
    return sorted(collect_rows(lines.select("statement_no", "line_no", "delivery_id")))


def test_empty_master_tables_are_reloaded_except_currencies(warehouse, master):
    empty_accounts = master.accounts.limit(0)
    empty_currencies = master.currencies.limit(0)
    load_master_data(
        warehouse, replace(master, accounts=empty_accounts, currencies=empty_currencies)
    )
    second_run = load_master_data(warehouse, master).select(
        "table_name", "inserted_rows"
    )
    assert_same_rows(second_run, [("entities", 0), ("accounts", 1), ("currencies", 0)])


def test_master_data_with_duplicate_key_is_rejected(spark, warehouse):
    with pytest.raises(ValueError, match="more than once"):
        load_master_data(warehouse, examples.master(spark, accounts=["PL1", "PL1"]))
    assert not warehouse.has_table(schemas.ENTITIES)


@pytest.mark.parametrize(
    ("dates", "failed_rules"),
    [
        (DateRules(), [10, None]),
        (DateRules(inclusive=True), [None, None]),
        (DateRules(compare="text", inclusive=True), [None, 10]),
    ],
)
def test_date_rule_options(spark, master, dates, failed_rules):
    on_period_start = [make_header("A")], [make_line("A", op_date="2024-02-01")]
    mixed_date_formats = [make_header("B")], [make_line("B", op_date="10.02.2024")]
    deliveries = staged(spark, {0: on_period_start, 1: mixed_date_formats})
    verdicts = validate_deliveries(deliveries, master, dates).select(
        "delivery_id", "failed_rule"
    )
    assert_same_rows(verdicts, enumerate(failed_rules))


def test_append_skips_only_rejected_statements_and_stores_no_duplicates(
    spark, warehouse, master
):
    lines = [
        make_line("A", 1),
        make_line("A", 2),
        make_line("B", 1),
        make_line("B", 2, amount="abc"),
    ]
    deliveries = staged(spark, {1: ([make_header("A"), make_header("B")], lines)})
    for batch_name in ("monday", "tuesday"):
        ledger.append_ledger(warehouse, deliveries, master, batch_name)
    assert read_stored_line_keys(warehouse) == [("A", 1, 1), ("A", 2, 1)]
    outcomes = warehouse.read(schemas.STATEMENT_OUTCOMES).select(
        "statement_no", "outcome"
    )
    rejected = [("A", "already_stored"), ("B", "bad_value"), ("B", "bad_value")]
    assert_same_rows(outcomes, [("A", "promoted"), *rejected])


def test_rejection_is_logged_once_across_batches(spark, warehouse, master):
    with_orphan_lines = [make_header("A")], [
        make_line("A"),
        make_line("X", 1),
        make_line("X", 2),
    ]
    for batch_name, rows in (
        ("monday", {1: with_orphan_lines}),
        ("tuesday", {1: with_orphan_lines, 2: ([], [])}),
    ):
        deliveries = staged(spark, rows)
        violations = validate_batch(deliveries, master)
        validation_result = error_log.ValidationResult.run(
            deliveries.deliveries, violations
        )
        error_log.log_validation_errors(warehouse, validation_result, batch_name)
    events, details = warehouse.read_together(schemas.LOG_EVENTS, schemas.LOG_DETAILS)
    logged_errors = events.join(details, "event_id").select(
        "delivery_id", "rule_no", "subject"
    )
    assert_same_rows(logged_errors, [(1, 9, "X"), (1, 9, "X"), (2, 1, "")])


def test_backfill_hides_uncommitted_month_and_detects_concurrent_writes(
    spark, warehouse, master
):
    deliveries = staged(spark, {1: ([make_header("A")], [make_line("A")])})
    interrupted_backfill = Backfill(warehouse, "history")
    interrupted_backfill.prepare(deliveries, master)
    next(interrupted_backfill.steps())
    assert ledger.read_ledger(warehouse).statements.isEmpty()

    warehouse.begin("another job").commit()
    with pytest.raises(ConcurrentWriteError):
        Backfill(warehouse, "history").run()


def test_correction_replaces_all_lines_and_is_filed_as_correction(
    spark, warehouse, master, tmp_path
):
    def export_new():
        manifest = publish.export_new_statements(
            warehouse, master, str(tmp_path / "out"), Filing()
        )
        return sorted(
            collect_rows(manifest.select("statement_no", "delivery_id", "line_count"))
        )

    original = staged(
        spark,
        {
            1: (
                [make_header("A"), make_header("B")],
                [make_line("A"), make_line("A", 2), make_line("B")],
            )
        },
    )
    correction = staged(
        spark, {2: ([make_header("A", closing="7")], [make_line("A", 3)])}
    )
    ledger.append_ledger(warehouse, original, master, "first")
    assert export_new() == [("A", 1, 2), ("B", 1, 1)]

    for deliveries in (correction, correction, original):
        ledger.merge_corrected_statements(warehouse, deliveries, master)
        assert read_stored_line_keys(warehouse) == [("A", 3, 2), ("B", 1, 1)]

    ledger.compact_ledger(warehouse)
    statements = warehouse.read(schemas.STORED_STATEMENTS)
    assert_same_rows(
        statements.select("statement_no", "closing_balance", "filing_purpose"),
        [("A", Decimal(7), 2), ("B", Decimal(0), 1)],
    )
    assert export_new() == [("A", 2, 1)]
    assert (
        "<tns:CelZlozenia>2<"
        in (tmp_path / "out/run-000002/statement_A.xml").read_text()
    )


def test_compaction_is_atomic_and_idempotent(spark, warehouse, master, monkeypatch):
    for delivery_id, lines in (
        (1, [make_line("A"), make_line("A", 2)]),
        (2, [make_line("A", 3)]),
    ):
        deliveries = staged(spark, {delivery_id: ([make_header("A")], lines)})
        ledger.merge_corrected_statements(warehouse, deliveries, master)
    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(WriteBatch, "commit", lambda batch: sys.exit("stopped"))
        ledger.compact_ledger(warehouse)

    for dropped_counts in ((1, 2), (0, 0)):
        assert read_stored_line_keys(warehouse) == [("A", 3, 2)]
        assert collect_rows(ledger.compact_ledger(warehouse)) == [
            ("A", *dropped_counts, 1, 1)
        ]


@pytest.fixture
def three_months(spark, tmp_path):
    """Build a synthetic ledger with duplicate, null and orphaned statement numbers, plus corrections."""
    sample_date = date(2024, 2, 10)
    amount = Decimal(1)
    deliveries = {
        1: (
            4,
            [make_header("A"), make_header("NEW")],
            [make_line("A"), make_line("A", 2), make_line("NEW")],
        ),
        2: (5, [make_header("A")], [make_line("A", 3)]),
        3: (
            5,
            [make_header("a "), make_header("TWICE")],
            [make_line("A", 4), make_line("TWICE", 2)],
        ),
        4: (
            6,
            [make_header("A"), make_header(None)],
            [make_line("A", 5), make_line("A", 5), make_line(None)],
        ),
        5: (
            6,
            [make_header("NEW"), make_header("TWICE")],
            [make_line("NEW", 2), make_line("TWICE", 3)],
        ),
    }
    tables = {
        schemas.ACCOUNTS: [(ACCOUNT, "0001")],
        schemas.CURRENCIES: [("Złoty", "PLN", "zł")],
        schemas.LEDGER_STATEMENTS: [
            (
                statement_no,
                ACCOUNT,
                amount,
                amount,
                "PLN",
                sample_date,
                sample_date,
                sample_date,
            )
            for statement_no in ("A", "EMPTY", "TWICE", "TWICE", None)
        ],
        schemas.LEDGER_LINES: [
            (statement_no, 1, sample_date, amount, amount, None, "Payment")
            for statement_no in ("A", "TWICE", "LOST", None)
        ],
        schemas.DELIVERIES: [
            (key, datetime(2024, delivery[0], 12), "u", "h")
            for key, delivery in deliveries.items()
        ],
        schemas.RAW_HEADERS: [
            (key, *row) for key, delivery in deliveries.items() for row in delivery[1]
        ],
        schemas.RAW_LINES: [
            (key, *row) for key, delivery in deliveries.items() for row in delivery[2]
        ],
    }
    return Dataset(spark, write_dataset(tmp_path, tables))


def assert_three_months_are_merged(warehouse):
    merged = ledger.filter_delivered_rows(ledger.read_ledger(warehouse))
    assert_same_rows(
        merged.statements.select("statement_no", "delivery_id", "filing_purpose"),
        [("", 4, 1), ("A", 3, 2), ("NEW", 5, 2), ("TWICE", 5, 2), ("TWICE", 5, 2)],
    )
    unchanged = [("", 0, 0, 1, 1), ("EMPTY", 0, 0, 1, 0), ("LOST", 0, 0, 0, 1)]
    replaced = [("A", 2, 3, 1, 1), ("NEW", 1, 1, 1, 1), ("TWICE", 4, 2, 2, 1)]
    assert_same_rows(ledger.compact_ledger(warehouse), unchanged + replaced)


def test_monthly_merge_upserts_statements_in_month_order(three_months):
    warehouse = create_warehouse_with_ledger(three_months)
    initial_version = warehouse.latest().number
    ledger.merge_statements_by_month(
        warehouse, three_months.staged(), three_months.master()
    )
    assert warehouse.latest().number == initial_version + 3
    assert_three_months_are_merged(warehouse)


def test_monthly_merge_fails_on_concurrent_write_and_can_be_rerun(
    three_months, monkeypatch
):
    warehouse = create_warehouse_with_ledger(three_months)
    original_commit = WriteBatch.commit

    def commit_with_concurrent_write(batch):
        original_commit(batch)
        original_commit(warehouse.begin("another job"))

    with monkeypatch.context() as patch, pytest.raises(ConcurrentWriteError):
        patch.setattr(WriteBatch, "commit", commit_with_concurrent_write)
        ledger.merge_statements_by_month(
            warehouse, three_months.staged(), three_months.master()
        )
    april_lines = ledger.filter_delivered_rows(ledger.read_ledger(warehouse)).lines
    assert_same_rows(
        april_lines.select(schemas.LINE_KEY), [("A", 1), ("A", 2), ("NEW", 1)]
    )

    for _ in range(2):
        ledger.merge_statements_by_month(
            warehouse, three_months.staged(), three_months.master()
        )
    assert_three_months_are_merged(warehouse)


def test_ingest_jobs_retry_only_failed_deliveries(spark, drop, warehouse, master):
    deliveries = {
        1: ([make_header("A")], [make_line("A")]),
        2: ([make_header("B", account="PL2")], [make_line("B")]),
        3: ([("too", "short")], [("too", "short")]),
    }
    drop.upload(make_inbox(spark, deliveries), lot="monday")
    updated_master = examples.master(spark, accounts=[ACCOUNT, "PL2"])
    for job in (ingest.ingest_headers, ingest.ingest_lines):
        first_run = job(drop, warehouse, master).select("delivery_id", "status")
        assert_same_rows(
            first_run, [(1, "accepted"), (2, "rejected"), (3, "malformed")]
        )
        second_run = job(drop, warehouse, updated_master).select(
            "delivery_id", "status"
        )
        assert_same_rows(second_run, [(2, "accepted"), (3, "malformed")])

    assert read_stored_line_keys(warehouse) == [("A", 1, 1), ("B", 1, 2)]
    assert collect_rows(warehouse.read(schemas.RAW_LINES)) == [(2, *make_line("B"))]
    assert collect_rows(
        warehouse.read(schemas.LOG_EVENTS).select("delivery_id", "rule_no")
    ) == [(2, 7)]
    assert warehouse.read(schemas.MALFORMED_ROWS).count() == 2


@pytest.mark.parametrize("job", [ingest.ingest_headers, ingest.ingest_lines])
def test_redelivered_file_is_reported_logged_and_quarantined_again(
    spark, drop, warehouse, master, job
):
    for lot in ("1", "2"):
        deliveries = {
            1: ([make_header(f"A{lot}")], [make_line(f"A{lot}")]),
            2: ([make_header("B", account=f"PL{lot}")], [make_line("B")]),
            3: ([("short", lot)], [make_line("C")]),
        }
        drop.upload(make_inbox(spark, deliveries), lot)
        statuses = job(drop, warehouse, master).filter("delivery_id < 3")
        assert_same_rows(
            statuses.select("delivery_id", "status"), [(1, "accepted"), (2, "rejected")]
        )

    accounts = (
        warehouse.read(schemas.LOG_DETAILS)
        .filter("subject LIKE 'PL%'")
        .select("subject")
    )
    assert_same_rows(accounts, [("PL1",), ("PL2",)])
    quarantined = warehouse.read(schemas.MALFORMED_ROWS).select("lot", "raw_row")
    assert_same_rows(quarantined, [("1", "short\t1"), ("2", "short\t2")])


def test_rerun_skips_consumed_files_and_logs_no_duplicates(
    spark, drop, warehouse, master, tmp_path
):
    drop.upload(
        make_inbox(
            spark,
            {1: ([make_header("A")], [make_line("A")]), 2: ([make_header("B")], [])},
        ),
        "monday",
    )
    ingest.ingest_lines(drop, warehouse, master)
    for kind in schemas.FILE_KINDS:
        (tmp_path / f"drop/files/monday/{kind}/1.txt").unlink()
    rerun = ingest.ingest_lines(drop, warehouse, master)
    assert collect_rows(rerun.select("delivery_id", "failed_rule")) == [(2, 8)]
    assert warehouse.read(schemas.LOG_EVENTS).count() == 1
