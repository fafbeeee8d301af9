"""Tests that every plan with a SQL equivalent returns the same rows as that SQL run in DuckDB."""

import pytest

from saldoflow.plans import equivalent_sql, filing, validation
from saldoflow.plans.catalog import PLANS
from saldoflow.schemas import ERROR_EVENTS
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    uses_plan,
    run_equivalent_sql,
)


@pytest.mark.parametrize(
    ("name", "result"),
    [
        pytest.param(name, name, id=name)
        for name in PLANS
        if equivalent_sql.exists(name)
    ],
    indirect=["result"],
)
def test_plan_matches_equivalent_sql(data_dir, name, result):
    expected = connect_duckdb(data_dir).sql(equivalent_sql.load(name))
    assert result.columns == expected.columns
    assert_same_rows(result, expected.fetchall())


@uses_plan(validation.log_validation_errors)
def test_every_violation_is_logged_under_one_new_event_per_delivery(result, data_dir):
    conn = connect_duckdb(data_dir)
    assert_same_rows(
        result.drop("event_id", "message", "detail"),
        run_equivalent_sql(conn, "logged_subjects"),
    )

    rows = result.collect()
    existing_ids = {
        row[0] for row in conn.sql("SELECT event_id FROM error_events").fetchall()
    }
    new_ids = {row.event_id for row in rows}
    assert not new_ids & existing_ids
    assert len(new_ids) == len({row.delivery_id for row in rows})
    assert len(new_ids) == len({(row.event_id, row.delivery_id) for row in rows})
    assert all(
        row.subject in row.detail and row.message.startswith(row.stage) for row in rows
    )


@uses_plan(validation.log_error_events)
def test_logging_preserves_existing_events_and_adds_one_per_rejection(result, data_dir):
    conn = connect_duckdb(data_dir)
    existing_events = result.filter("delivery_id IS NULL").select(ERROR_EVENTS.columns)
    assert_same_rows(existing_events, conn.view("error_events").fetchall())

    validation_results = run_equivalent_sql(
        conn, "validate_deliveries", "delivery_id, failed_rule"
    )
    new_events = result.filter("delivery_id IS NOT NULL").select(
        "delivery_id", "rule_no"
    )
    assert_same_rows(
        new_events,
        [(delivery_id, rule) for delivery_id, rule in validation_results if rule],
    )


@uses_plan(filing.export_documents)
def test_export_manifest_describes_the_requested_statements(result, data_dir):
    expected = run_equivalent_sql(connect_duckdb(data_dir), "exported_contents")
    assert_same_rows(result.drop("path"), expected)
    assert result.select("path").distinct().count() == len(expected)


@uses_plan(filing.file_corrections)
def test_corrections_are_rendered_from_replacement_statements(result, data_dir):
    conn = connect_duckdb(data_dir)
    load_sql = equivalent_sql.load
    replaced = (
        f"(FROM ({load_sql('merge_corrected_statements')}) WHERE action = 'replaced')"
    )
    for kind in ("headers", "lines"):
        semi_join = f"SEMI JOIN {replaced} USING (delivery_id, statement_no)"
        conn.execute(
            f"CREATE TABLE new_{kind} AS FROM ({load_sql(f'type_{kind}')}) {semi_join}"
        )
    conn.execute("CREATE OR REPLACE VIEW ledger_statements AS FROM new_headers")
    conn.execute("CREATE OR REPLACE VIEW ledger_lines AS FROM new_lines")
    expected = conn.sql(f"""
        SELECT statement_no, delivery_id, piece_no, section, line_no,
               if(section = 'filing', concat_ws('|', form_variant, 2, generated_at, f.date_from,
                                                f.date_to, f.currency, tax_office), leaf_text),
               d.xml.replace('<tns:CelZlozenia>1<', '<tns:CelZlozenia>2<')
        FROM ({load_sql("render_documents")}) d
        JOIN ({load_sql("filing_sections")}) f USING (statement_no)
        JOIN new_headers USING (statement_no)
    """)
    assert_same_rows(result, expected.fetchall())
