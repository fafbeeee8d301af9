"""End-to-end tests for the command-line interface."""

import pytest

from saldoflow import schemas
from saldoflow.cli import main
from tests.examples import ACCOUNT, ENTITY, make_header, make_line, received_at_for
from tests.support import make_file_content, collect_rows, write_dataset


def test_ingests_files_and_writes_xml_and_report(spark, tmp_path, capsys):
    def run_cli(command):
        main(command.replace("@", f"{tmp_path}/").split())

    master_data = {
        schemas.ENTITIES: [tuple(ENTITY.values())],
        schemas.ACCOUNTS: [("PL1", "0001")],
        schemas.CURRENCIES: [(None, "PLN", None)],
    }
    write_dataset(tmp_path, master_data)
    lines = [make_line("1/24", 2), make_line("1/24", 1, op_date="2024-02-01")]
    (tmp_path / "h.txt").write_bytes(
        make_file_content(schemas.HEADER_FILE, [make_header("1/24")])
    )
    (tmp_path / "l.txt").write_bytes(make_file_content(schemas.LINE_FILE, lines))

    run_cli("deliver 7 --drop @drop --headers @h.txt --lines @l.txt")
    with pytest.raises(SystemExit, match="no master data"):
        run_cli("ingest-headers --drop @drop --warehouse @store")
    run_cli("load-master --warehouse @store --tables @")
    run_cli("ingest-headers --drop @drop --warehouse @store")
    assert "rejected" in capsys.readouterr().out

    write_dataset(tmp_path, {schemas.ACCOUNTS: [(ACCOUNT, "0001"), ("PL2", None)]})
    run_cli("check-master --tables @")
    assert "missing" in capsys.readouterr().out
    run_cli("register-master --warehouse @store --tables @")
    run_cli("run --drop @drop --warehouse @store --out @filings --inclusive")
    assert (tmp_path / "filings/run-000001/statement_1%2F24.xml").exists()
    assert "1/24" in capsys.readouterr().out

    run_cli("compact --warehouse @store")
    assert "/store/lines/" in capsys.readouterr().out
    run_cli("report 1/24 --warehouse @store --mode details --out @report")
    report = spark.read.parquet(str(tmp_path / "report"))
    assert sorted(collect_rows(report.select("row_no", "line_no"))) == [(1, 1), (2, 2)]


def test_staged_tables_are_loaded_retried_and_corrected(spark, tmp_path):
    def stage_delivery(delivery_id, accounts):
        tables = {
            schemas.ENTITIES: [tuple(ENTITY.values())],
            schemas.ACCOUNTS: [(account, "0001") for account in accounts],
            schemas.CURRENCIES: [(None, "PLN", None)],
            schemas.DELIVERIES: [(delivery_id, received_at_for(delivery_id), "u", "h")],
            schemas.RAW_HEADERS: [(delivery_id, *make_header("A"))],
            schemas.RAW_LINES: [(delivery_id, *make_line("A"))],
        }
        write_dataset(tmp_path, tables)

    def run_cli(*commands):
        for command in commands:
            main(f"{command} --warehouse @store".replace("@", f"{tmp_path}/").split())

    stage_delivery(1, ["PL1"])
    run_cli("load-master --tables @", "load --tables @")
    stage_delivery(1, [ACCOUNT])
    run_cli("register-master --tables @", "load --retry --tables @ --save @history")
    assert spark.read.parquet(str(tmp_path / "history")).first().status == "cured"

    stage_delivery(2, [])
    run_cli("merge --tables @", "file-corrections --save @corrections")
    corrections = spark.read.parquet(str(tmp_path / "corrections"))
    assert collect_rows(corrections.groupBy("statement_no", "delivery_id").count()) == [
        ("A", 2, 8)
    ]


def test_plan_command_saves_all_rows(spark, sample_dir, tmp_path):
    main(
        [
            "plan",
            "control_totals",
            "--tables",
            sample_dir,
            "--save",
            str(tmp_path / "totals"),
        ]
    )
    statements = spark.read.parquet(f"{sample_dir}/ledger_statements.parquet")
    assert spark.read.parquet(str(tmp_path / "totals")).count() == statements.count()
