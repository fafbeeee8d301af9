"""Plans that parse and validate raw staged data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saldoflow.analytics import intake_history, mentions, recipients
from saldoflow.jobs import error_log
from saldoflow.operators import constraints, conversion, rules, validation
from saldoflow.scaling.combine import skew_safe_join
from saldoflow.scaling.scratch import materialize
from saldoflow.schemas import (
    ACCOUNTS,
    CURRENCIES,
    DELIVERIES,
    ERROR_DETAILS,
    ERROR_EVENTS,
    LOG_DETAILS,
    LOG_EVENTS,
    RAW_DESCRIPTIONS,
    RAW_HEADERS,
    RAW_LINES,
)
from saldoflow.sources.dataset import Dataset, read_tables
from saldoflow.sources.warehouse import Warehouse

_VERDICT_COLUMNS = ["delivery_id", "status", "failed_rule", "detail_count"]


def normalize_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct amount string with its exact value, or null if it cannot be parsed."""
    return conversion.normalize_amounts(
        *read_tables(spark, data_dir, RAW_HEADERS, RAW_LINES)
    )


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct date string with its date and format, or null if it cannot be parsed."""
    return conversion.normalize_dates(
        *read_tables(spark, data_dir, RAW_HEADERS, RAW_LINES)
    )


def type_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all staged headers into the ledger's column types."""
    return conversion.parse_headers(*read_tables(spark, data_dir, RAW_HEADERS))


def type_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all staged lines into the ledger's column types."""
    return conversion.type_lines(*read_tables(spark, data_dir, RAW_LINES))


def derive_recipient_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the counterparty, purpose and document numbers from each staged line's description."""
    return recipients.derive_recipient_details(*read_tables(spark, data_dir, RAW_LINES))


def extract_description_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract names, accounts, tax IDs, documents and periods from the full-text descriptions."""
    return mentions.extract_mentions(*read_tables(spark, data_dir, RAW_DESCRIPTIONS))


def check_not_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule 1: find deliveries with no headers."""
    return rules.check_not_empty(*read_tables(spark, data_dir, DELIVERIES, RAW_HEADERS))


def check_unique_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule 2: statement numbers that a delivery holds more than once."""
    return rules.check_unique_statement(*read_tables(spark, data_dir, RAW_HEADERS))


def check_period_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule 3: find headers whose period ends before it starts."""
    return rules.check_period_order(*read_tables(spark, data_dir, RAW_HEADERS))


def check_created_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule 4: find headers whose creation date precedes their entire period."""
    return rules.check_created_date(*read_tables(spark, data_dir, RAW_HEADERS))


def check_no_future_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule 5: find headers with a date on or after the load date."""
    return rules.check_no_future_dates(
        *read_tables(spark, data_dir, RAW_HEADERS, DELIVERIES)
    )


def check_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule 6: find currency codes that are not in the currency table."""
    return rules.check_currency(*read_tables(spark, data_dir, RAW_HEADERS, CURRENCIES))


def check_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule 7: find account numbers that are not registered to an entity."""
    return rules.check_account(*read_tables(spark, data_dir, RAW_HEADERS, ACCOUNTS))


def check_header_has_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule 8: find headers delivered without any lines."""
    return rules.check_header_has_lines(
        *read_tables(spark, data_dir, RAW_HEADERS, RAW_LINES)
    )


def check_line_has_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule 9: find lines delivered without a matching header."""
    return rules.check_line_has_header(
        *read_tables(spark, data_dir, RAW_LINES, RAW_HEADERS)
    )


def check_line_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule 10: find line dates that are not strictly inside their statement's period."""
    return rules.check_line_in_period(
        *read_tables(spark, data_dir, RAW_LINES, RAW_HEADERS)
    )


def compare_date_rule_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cases where comparing raw date strings and parsed dates gives different results."""
    return rules.compare_date_rule_modes(
        *read_tables(spark, data_dir, RAW_HEADERS, RAW_LINES)
    )


def validate_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivery against the seven header rules, which do not depend on its lines."""
    dataset = Dataset(spark, data_dir)
    deliveries = dataset.read(DELIVERIES)
    violations = validation.validate_headers(
        deliveries, dataset.read(RAW_HEADERS), dataset.master()
    )
    return validation.build_delivery_verdicts(deliveries, violations).select(
        _VERDICT_COLUMNS
    )


def validate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivery against all ten rules, rejecting it on the first failed rule."""
    dataset = Dataset(spark, data_dir)
    return validation.validate_deliveries(dataset.staged(), dataset.master()).select(
        _VERDICT_COLUMNS
    )


def list_broken_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every rule each delivery violates so the sender can fix them all at once."""
    dataset = Dataset(spark, data_dir)
    staged = dataset.staged()
    violations = validation.validate_batch(staged, dataset.master())
    return validation.summarize_violations(staged.deliveries, violations)


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged keys that are duplicated within a delivery or already exist in the ledger."""
    dataset = Dataset(spark, data_dir)
    return constraints.check_primary_keys(dataset.staged(), dataset.ledger())


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys in the master data, ledger, error log and staging tables."""
    dataset = Dataset(spark, data_dir)
    log_tables = dataset.read(ERROR_EVENTS), dataset.read(ERROR_DETAILS)
    return constraints.check_foreign_keys(
        dataset.master(), dataset.ledger(), dataset.staged(), *log_tables
    )


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged values that the ledger requires but that are missing or cannot be parsed."""
    return constraints.check_required_values(
        *read_tables(spark, data_dir, RAW_HEADERS, RAW_LINES)
    )


def check_account_check_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the check digits of each registered or delivered account number."""
    tables = read_tables(spark, data_dir, ACCOUNTS, RAW_HEADERS)
    return intake_history.validate_account_check_digits(*tables)


def log_error_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append rejections to the error log and return all events, both existing and new."""
    return _warehouse_with_error_log(spark, data_dir).read(LOG_EVENTS).drop("attempt")


def log_validation_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append rejections to the error log and return each new detail row joined to its event."""
    warehouse = _warehouse_with_error_log(spark, data_dir)
    events, details = warehouse.read_together(LOG_EVENTS, LOG_DETAILS)
    return skew_safe_join(
        details, events.filter("delivery_id IS NOT NULL"), ["event_id"]
    ).select(
        "event_id",
        "delivery_id",
        "rule_no",
        "stage",
        "logged_at",
        "user_name",
        "host_name",
        "subject",
        "message",
        "detail",
    )


def error_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the stored error log by month and message."""
    tables = read_tables(spark, data_dir, ERROR_EVENTS, ERROR_DETAILS)
    return intake_history.summarize_error_log(*tables)


def track_resubmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each statement from a rejected delivery to its later accepted resubmission, if any."""
    dataset = Dataset(spark, data_dir)
    staged = dataset.staged()
    verdicts = materialize(
        validation.validate_deliveries(staged, dataset.master()), "verdicts"
    )
    return intake_history.track_resubmissions(staged.headers, verdicts)


def _warehouse_with_error_log(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse seeded with the dataset's error log and append the rejections to it.

    The rejections are logged twice to exercise idempotency.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    error_log.bootstrap_error_log(
        warehouse, dataset.path(ERROR_EVENTS), dataset.path(ERROR_DETAILS)
    )
    staged = dataset.staged()
    violations = validation.validate_batch(staged, dataset.master())
    validation_result = error_log.ValidationResult.run(staged.deliveries, violations)
    for _ in range(2):
        error_log.log_validation_errors(
            warehouse, validation_result, "staged-deliveries"
        )
    return warehouse
