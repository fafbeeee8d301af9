"""Tests for physical plan properties that affect performance at scale."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest

from saldoflow.jobs.ledger import merge_statements_by_month
from saldoflow.operators.promotion import check_statements
from saldoflow.operators.requests import build_statement_report
from saldoflow.plans.catalog import PLANS
from saldoflow.plans.workspace import create_warehouse_with_ledger
from saldoflow.sources.dataset import Dataset
from tests.support import settings

LAZY_PLANS = [
    *(name for name in PLANS if name.startswith(("check_", "type_", "normalize_"))),
    "validate_deliveries",
    "header_report",
    "line_report",
    "daily_account_balances",
    "turnover_rollup",
    "top_counterparties",
    "find_duplicate_payments",
    "find_running_balance_breaks",
    "suggest_missing_counterparty",
]


def explain(df, mode="formatted"):
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@pytest.fixture
def executed_plans(spark, monkeypatch):
    """Return a function that gets the physical plans of a result and of all preceding writes."""
    df_class, written_dfs = type(spark.range(0)), []
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class, "write", property(lambda df: written_dfs.append(df) or get_writer(df))
    )
    return lambda result: "".join(
        df._jdf.queryExecution().executedPlan().toString()
        for df in [*written_dfs, result]
    )


def get_table_scans(df, table):
    """Return one dict of plan node attributes, keyed by label, for each scan of the table."""
    nodes = [node for node in explain(df).split("\n\n") if f"/{table}.parquet]" in node]
    return [dict(re.findall(r"^(\w+): (.*)$", node, re.MULTILINE)) for node in nodes]


@pytest.mark.parametrize("name", LAZY_PLANS)
def test_plan_has_no_cross_join_single_partition_or_python_udf(spark, sample_dir, name):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = explain(PLANS[name](spark, sample_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|EvalPython", plan
    )


def test_validation_scans_lines_once_with_column_pruning(spark, sample_dir):
    (scan,) = get_table_scans(
        PLANS["validate_deliveries"](spark, sample_dir), "raw_lines"
    )
    assert (
        scan["ReadSchema"]
        == "struct<delivery_id:bigint,statement_no:string,op_date:string>"
    )


def test_lines_are_filtered_before_type_casting(spark, sample_dir):
    staged = Dataset(spark, sample_dir).staged()
    plan = explain(
        check_statements(staged, staged.deliveries.selectExpr("*", "'accepted' status"))
    )
    plan_after_scan = plan[plan.index("/raw_lines.parquet]") :]
    assert plan_after_scan.index("Join type: LeftSemi") < plan_after_scan.index(
        "RLIKE(amount"
    )


def test_header_report_scans_lines_once_with_column_pruning(spark, sample_dir):
    (scan,) = get_table_scans(PLANS["header_report"](spark, sample_dir), "ledger_lines")
    assert scan["ReadSchema"] == "struct<statement_no:string,amount:decimal(19,4)>"


@pytest.mark.parametrize("mode", ["headers", "details", "xml"])
def test_statement_number_filter_is_pushed_down_to_every_ledger_scan(
    spark, sample_dir, mode
):
    dataset = Dataset(spark, sample_dir)
    report = build_statement_report(dataset.ledger(), dataset.master(), "n/1 ", mode)
    scans = get_table_scans(report, "ledger_lines") + get_table_scans(
        report, "ledger_statements"
    )
    assert scans and all(
        "EqualTo(statement_no,N/1)" in scan["PushedFilters"] for scan in scans
    )


@pytest.mark.parametrize(
    "name",
    ["read_header_files", "read_line_files", "export_documents", "files_to_documents"],
)
def test_files_are_decoded_once(spark, sample_dir, executed_plans, name):
    plans = executed_plans(PLANS[name](spark, sample_dir))
    assert len(re.findall(r"MapInArrow .*opens_file", plans)) == 1


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("find_duplicate_payments", "ledger_lines"),
        ("find_duplicate_payments", "ledger_statements"),
        ("compare_date_rule_modes", "raw_lines"),
        ("compare_date_rule_modes", "raw_headers"),
        ("validate_headers", "raw_headers"),
    ],
)
def test_large_table_is_scanned_once(spark, sample_dir, executed_plans, name, table):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert (
            executed_plans(PLANS[name](spark, sample_dir)).count(f"/{table}.parquet]")
            == 1
        )


def test_monthly_merge_scans_ledger_once_and_prunes_partitions_by_month(
    spark, sample_dir, executed_plans
):
    dataset = Dataset(spark, sample_dir)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        merge_statements_by_month(
            create_warehouse_with_ledger(dataset), dataset.staged(), dataset.master()
        )
        plans = executed_plans(spark.range(0))
    assert plans.count("/ledger_statements.parquet") == 1
    partition_filters = re.findall(
        r"/winning-lines-\w+\], PartitionFilters: \[(.*?)\]", plans
    )
    assert len(partition_filters) > 1 and all(
        "batch_month" in predicate for predicate in partition_filters
    )


def test_document_line_is_formatted_once_for_both_text_and_xml(spark, sample_dir):
    dataset = Dataset(spark, sample_dir)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        codegen = explain(
            build_statement_report(dataset.ledger(), dataset.master(), mode="xml"),
            "codegen",
        )
    stages = [
        stage.partition("Generated code:")[2] for stage in codegen.split("== Subtree")
    ]
    (line_stage,) = [
        stage for stage in stages if "bitCount" in stage and "ROUND_HALF_UP" in stage
    ]
    # Each line has two amounts to round and two text fields to sanitize.
    assert line_stage.count("ROUND_HALF_UP") == 2
    assert line_stage.count(".appendTail(") == 2
