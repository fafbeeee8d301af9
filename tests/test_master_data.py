"""Tests for validating and registering synthetic master data and retrying rejected deliveries."""

from saldoflow import schemas
from saldoflow.jobs import staged_load
from saldoflow.jobs.master_data import (
    load_master_data,
    read_master_data,
    register_master_data,
)
from saldoflow.operators.master_values import check_master_values
from tests import examples
from tests.examples import ACCOUNT, ENTITY, make_header, make_line, staged
from tests.support import assert_same_rows, make_df


def make_master_data_updates(spark, entity_overrides=(), accounts=()):
    rows = [tuple({**ENTITY, **overrides}.values()) for overrides in entity_overrides]
    return make_df(spark, schemas.ENTITIES, rows), make_df(
        spark, schemas.ACCOUNTS, accounts
    )


def test_null_and_too_long_values_fail_while_empty_and_max_length_values_pass(spark):
    entities = [
        {"unit_no": None, "postcode": "00-001 ", "street": "", "tax_office": "📦📦📦"}
    ]
    expected = [
        ("entities", "0001", "0001", "unit_no", "missing", 40, None),
        ("entities", "0001", "0001", "postcode", "too_wide", 6, "00-001 "),
        ("accounts", None, "00001", "account_no", "missing", 28, None),
        ("accounts", None, "00001", "entity_id", "too_wide", 4, "00001"),
    ]
    violations = check_master_values(
        *make_master_data_updates(spark, entities, [(ACCOUNT, ""), (None, "00001")])
    )
    assert_same_rows(violations, expected)


def test_registration_assigns_first_matching_outcome_and_is_idempotent(
    spark, warehouse
):
    entities = [
        ({"entity_id": "0001", "city": None}, "already_stored"),
        ({"entity_id": "0002"}, "registered"),
        ({"entity_id": "0003", "city": None}, "bad_value"),
        ({"entity_id": "0003"}, "repeated_key"),
    ]
    accounts = [
        ((ACCOUNT, "0002"), "already_stored"),
        (("", "0001"), "registered"),
        (("PL2", "0002"), "registered"),
        (("PL3", "0003"), "unknown_owner"),
        (("PL4", "0001"), "repeated_key"),
        (("PL4", "0009"), "repeated_key"),
        (("PL5", None), "bad_value"),
    ]
    load_master_data(warehouse, examples.master(spark))
    updates = make_master_data_updates(
        spark, [row for row, _ in entities], [row for row, _ in accounts]
    )
    expected = [
        *(
            ("entities", row["entity_id"], row["entity_id"], outcome)
            for row, outcome in entities
        ),
        *(("accounts", *row, outcome) for row, outcome in accounts),
    ]
    assert_same_rows(register_master_data(warehouse, *updates), expected)
    assert (
        register_master_data(warehouse, *updates)
        .filter("outcome = 'registered'")
        .isEmpty()
    )

    stored = read_master_data(warehouse)
    assert_same_rows(
        stored.accounts, [(ACCOUNT, "0001"), ("", "0001"), ("PL2", "0002")]
    )
    cities = stored.entities.select("entity_id", "city")
    assert_same_rows(cities, [("0001", "Warszawa"), ("0002", "Warszawa")])


def test_rejected_delivery_passes_on_retry_after_its_account_is_registered(
    spark, warehouse
):
    deliveries = staged(
        spark,
        {
            1: (
                [make_header("A", "PL2"), make_header("B", "PL2")],
                [make_line("A"), make_line("B"), make_line("B", 2)],
            ),
            2: ([make_header("A")], [make_line("A")]),
            3: ([make_header("C", "PL2")], []),
            4: ([make_header("D", "PL9")], [make_line("D")]),
        },
    )
    load_master_data(warehouse, examples.master(spark))
    for _ in range(2):
        staged_load.load_deliveries(warehouse, deliveries)
    register_master_data(
        warehouse, *make_master_data_updates(spark, accounts=[("PL2", "0001")])
    )
    staged_load.retry_rejected_deliveries(warehouse, deliveries)

    expected = [
        (1, "cured", 7, None, 1, 1, 2, 20),
        (2, "accepted", None, None, 1, 0, 1, 10),
        (3, "rejected", 7, 8, 0, 0, 0, 0),
        (4, "rejected", 7, 7, 0, 0, 0, 0),
    ]
    assert_same_rows(staged_load.get_delivery_history(warehouse), expected)
    logged_events = warehouse.read(schemas.LOG_EVENTS).select("delivery_id", "rule_no")
    assert_same_rows(logged_events, [(1, 7), (3, 7), (3, 8), (4, 7), (4, 7)])
