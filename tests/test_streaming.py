"""Tests for streaming jobs with late data, restarts and a crash immediately after a commit."""

from datetime import datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest

from saldoflow import schemas
from saldoflow.jobs.ledger import read_ledger
from saldoflow.scaling.scratch import materialize
from saldoflow.sources.drop_folder import DropFolder
from saldoflow.streaming import operations, sink, statements
from saldoflow.streaming.intake import delivery_statuses, ingest_new_files
from tests import examples
from tests.examples import make_header, make_inbox, make_line
from tests.support import assert_same_rows, make_df, collect_rows

NOON = datetime(2024, 3, 1, 12)


@pytest.fixture
def feed(spark, warehouse, tmp_path):
    """Return a function that appends rows to a stream source and runs a job until it catches up."""

    def append_and_run(table, rows, job, *static_inputs):
        source_dir = str(tmp_path / "stream")
        make_df(spark, table, rows).write.mode("append").parquet(source_dir)
        stream = spark.readStream.schema(table.ddl).parquet(source_dir)
        job(stream, warehouse, *static_inputs).awaitTermination()

    return append_and_run


@pytest.fixture
def crash_after_next_commit(monkeypatch):
    """Return a function that makes the next micro-batch fail after its rows are committed.

    The failure occurs before Spark records the micro-batch in its checkpoint.
    """
    original_commit = sink.WriteBatch.commit

    def commit_and_crash(batch):
        original_commit(batch)
        monkeypatch.setattr(sink.WriteBatch, "commit", original_commit)
        raise RuntimeError("power cut")

    return lambda: monkeypatch.setattr(sink.WriteBatch, "commit", commit_and_crash)


def test_totals_count_each_line_exactly_once_across_crash_and_compactions(
    feed, warehouse, crash_after_next_commit, monkeypatch
):
    def send_lines(*amounts):
        lines = [(1, *make_line("a", amount=amount)) for amount in amounts]
        feed(schemas.RAW_LINES, lines, statements.stream_control_totals)

    monkeypatch.setattr(sink, "FOLDERS_BEFORE_COMPACTION", 2)
    send_lines("1", "abc")
    crash_after_next_commit()
    with pytest.raises(Exception, match="power cut"):
        send_lines("-20")
    send_lines("300")
    send_lines("-4000")
    assert collect_rows(statements.RUNNING_TOTALS.read(warehouse)) == [
        (1, "A", 5, 1, -4020, 301)
    ]
    assert len(warehouse.latest().folders["running_totals"]) <= 2


def test_late_request_retries_are_deduplicated(
    spark, feed, warehouse, crash_after_next_commit
):
    def send_requests(*request_ids):
        requests = [(request_id, "A", None, NOON) for request_id in request_ids]
        empty_statements = make_df(spark, schemas.LEDGER_STATEMENTS, [])
        feed(
            schemas.REPORT_REQUESTS,
            requests,
            operations.stream_request_counts,
            empty_statements,
        )

    send_requests(1, 1, 2)
    crash_after_next_commit()
    with pytest.raises(Exception, match="power cut"):
        send_requests(2, 3)
    send_requests(1, 3, 4)
    assert collect_rows(operations.REQUEST_COUNTS.read(warehouse)) == [
        (NOON, "xml", 4, 4)
    ]


def test_micro_batch_cleans_up_only_its_own_scratch_files(spark, feed):
    existing_df = materialize(spark.range(3), "earlier")
    batch_files = []

    def start_job(stream, warehouse):
        def write_batch(batch, df):
            batch_files.extend(materialize(df, "rows").inputFiles())

        return sink.start_stream("test", stream, warehouse, write_batch)

    feed(schemas.REPORT_REQUESTS, [(1, "A", None, NOON)], start_job)
    assert batch_files and not any(
        Path(urlparse(file).path).exists() for file in batch_files
    )
    assert existing_df.count() == 3


def test_running_stream_updates_unpaired_file_when_matching_file_arrives(
    spark, warehouse, tmp_path
):
    drop_folder = DropFolder(spark, str(tmp_path / "drop"))
    query = operations.stream_pair_files(
        drop_folder.receipt_stream(), warehouse, every="1 second"
    )
    try:
        for files, status in ((([], None), "no_lines"), ((None, []), "on_time")):
            drop_folder.upload(make_inbox(spark, {1: files}), lot="today")
            query.processAllAvailable()
            assert collect_rows(
                operations.FILE_PAIRS.read(warehouse).select("status")
            ) == [(status,)]
    finally:
        query.stop()


def test_late_error_event_merges_two_bursts(feed, warehouse):
    def send_events(*minutes):
        events = [
            (n, f"message {n % 60}", NOON + timedelta(minutes=n), "u", "h")
            for n in minutes
        ]
        feed(schemas.ERROR_EVENTS, events, operations.stream_error_bursts)
        return collect_rows(operations.read_error_bursts(warehouse))

    assert len(send_events(0, 60)) == 2
    assert send_events(30) == [("h", NOON, NOON + timedelta(hours=1), 3, 2)]


def test_ingestion_waits_for_both_files_and_loads_each_delivery_exactly_once(
    spark, warehouse, tmp_path, crash_after_next_commit
):
    drop_folder = DropFolder(spark, str(tmp_path / "drop"))

    def upload_and_ingest(upload_name, deliveries):
        drop_folder.upload(make_inbox(spark, deliveries), upload_name)
        ingest_new_files(
            drop_folder, warehouse, examples.master(spark)
        ).awaitTermination()
        return dict(
            collect_rows(delivery_statuses(warehouse).select("delivery_id", "status"))
        )

    assert upload_and_ingest("first", {1: (None, [make_line("A")])}) == {1: "waiting"}
    crash_after_next_commit()
    with pytest.raises(Exception, match="power cut"):
        upload_and_ingest(
            "second", {1: ([make_header("A")], None), 2: ([make_header("B")], [])}
        )
    duplicate_statement = [make_header("A")], [make_line("A", 2)]
    statuses = upload_and_ingest(
        "third", {1: duplicate_statement, 3: duplicate_statement}
    )

    assert statuses == {1: "accepted", 2: "rejected", 3: "accepted"}
    assert delivery_statuses(warehouse).count() == 3
    assert_same_rows(
        read_ledger(warehouse).lines.select("statement_no", "line_no"), [("A", 1)]
    )
    assert_same_rows(
        warehouse.read(schemas.LOG_EVENTS).select("delivery_id", "rule_no"), [(2, 8)]
    )
    assert len(list(Path(tmp_path, "drop/files").rglob("*.txt"))) == 8
