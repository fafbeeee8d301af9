"""The ten delivery validation rules, each implemented as a check that returns its violations.

Every check takes staged string columns, compares normalized keys, and reports other values as
they were received.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldoflow.functions.keys import fold_key, normalize_key_columns, null_to_empty
from saldoflow.functions.parsing import parse_date
from saldoflow.model import MasterData
from saldoflow.scaling.combine import skew_safe_join, missing_from, union_all
from saldoflow.scaling.ordered import prefix_scan
from saldoflow.scaling.scratch import materialize
from saldoflow.schemas import ACCOUNT_KEY, STAGED_STATEMENT_KEY

HEADER_DATE_COLUMNS = ("created_date", "date_from", "date_to")

# Row-level header rules, as SQL predicates on the output of `enrich_headers`.
# A comparison with an unparseable date is null, so it is not a violation.
PERIOD_REVERSED = "date_to_value < date_from_value"
CREATED_BEFORE_PERIOD = (
    "date_from_value > created_date_value AND date_to_value > created_date_value"
)
DATE_NOT_IN_THE_PAST = "latest_date >= as_of"
UNKNOWN_CURRENCY = "is_listed_currency IS NULL"
UNKNOWN_ACCOUNT = "entity_id IS NULL"


@dataclass(frozen=True)
class DateRules:
    """Date comparison settings for rules 3, 4 and 10.

    `compare="text"` orders the raw strings by code point, as legacy loads did; this is correct only
    for year-first formats. `inclusive` lets a line fall on the first or last day of its period.
    """

    compare: Literal["typed", "text"] = "typed"
    inclusive: bool = False

    def __post_init__(self):
        if self.compare not in ("typed", "text"):
            raise ValueError(f"compare must be 'typed' or 'text', not {self.compare!r}")

    def value(self, column: str) -> Column:
        """Return the value to compare: the parsed date (null if unparseable) or the raw string."""
        return (
            parse_date(F.col(column))
            if self.compare == "typed"
            else null_to_empty(column)
        )


def check_not_empty(deliveries: DataFrame, headers: DataFrame) -> DataFrame:
    """Rule 1: find deliveries with no header rows."""
    return missing_from(deliveries, headers, ["delivery_id"]).select(
        "delivery_id", "received_at"
    )


def check_unique_statement(headers: DataFrame) -> DataFrame:
    """Rule 2: find duplicate statement numbers among each delivery's headers."""
    return _count_headers(headers, "statement_no").filter("header_count > 1")


def check_period_order(
    headers: DataFrame, date_config: DateRules = DateRules()
) -> DataFrame:
    """Rule 3: find headers whose period ends before it starts."""
    violations = with_date_values(headers, date_config).filter(PERIOD_REVERSED)
    return violations.select(*STAGED_STATEMENT_KEY, "date_from", "date_to")


def check_created_date(
    headers: DataFrame, date_config: DateRules = DateRules()
) -> DataFrame:
    """Rule 4: find headers created before both the start and the end of their period."""
    violations = with_date_values(headers, date_config).filter(CREATED_BEFORE_PERIOD)
    return violations.select(*STAGED_STATEMENT_KEY, "created_date", "date_from")


def check_no_future_dates(headers: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Rule 5: find headers with a date on or after `as_of`, the day their delivery was received."""
    with_as_of = skew_safe_join(
        with_date_values(headers, DateRules()),
        _delivery_as_of_dates(deliveries),
        ["delivery_id"],
    )
    return with_as_of.filter(DATE_NOT_IN_THE_PAST).select(
        *STAGED_STATEMENT_KEY, *HEADER_DATE_COLUMNS, "as_of"
    )


def check_currency(headers: DataFrame, currencies: DataFrame) -> DataFrame:
    """Rule 6: find each delivery's currency codes that are not in the currency table."""
    currency_counts = _count_headers(headers, "currency")
    return missing_from(
        currency_counts, _known_currency_codes(currencies), ["currency"]
    )


def check_account(headers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Rule 7: find each delivery's account numbers that are not in the account table."""
    account_counts = _count_headers(headers, "account_no")
    return account_counts.join(accounts, "account_no", "left_anti").select(
        account_counts.columns
    )


def check_header_has_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Rule 8: find headers with no matching line in the same delivery."""
    header_keys = headers.select(
        "delivery_id", *normalize_key_columns("statement_no", "account_no")
    )
    return missing_from(
        header_keys, _select_statement_keys(lines), STAGED_STATEMENT_KEY
    )


def check_line_has_header(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Rule 9: find lines with no matching header in the same delivery."""
    line_keys = _select_statement_keys(lines, null_to_empty("line_no").alias("line_no"))
    return missing_from(
        line_keys, _select_statement_keys(headers), STAGED_STATEMENT_KEY
    )


def check_line_in_period(
    lines: DataFrame, headers: DataFrame, date_config: DateRules = DateRules()
) -> DataFrame:
    """Rule 10: find each statement's distinct line dates outside all of its header periods."""
    violations = build_statement_timeline(headers, lines, date_config).filter(
        "is_outside"
    )
    return violations.select(
        *STAGED_STATEMENT_KEY, "op_date", "line_count", "passes_inclusive"
    )


def with_date_values(headers: DataFrame, date_config: DateRules) -> DataFrame:
    """Normalize keys and date strings; add `<date>_value` columns and the latest parseable date."""
    normalized_keys = {
        key: fold_key(key) for key in ("statement_no", "account_no", "currency")
    }
    raw_dates = {column: null_to_empty(column) for column in HEADER_DATE_COLUMNS}
    parsed_dates = {
        f"{column}_day": parse_date(F.col(column)) for column in HEADER_DATE_COLUMNS
    }
    compare_columns = parsed_dates if date_config.compare == "typed" else raw_dates
    value_columns = {
        f"{column}_value": F.col(name)
        for column, name in zip(HEADER_DATE_COLUMNS, compare_columns)
    }
    parsed_headers = headers.withColumns(
        {**normalized_keys, **raw_dates, **parsed_dates}
    )
    return parsed_headers.withColumns(
        {**value_columns, "latest_date": F.greatest(*parsed_dates)}
    )


def enrich_headers(
    headers: DataFrame,
    deliveries: DataFrame,
    master: MasterData,
    date_config: DateRules = DateRules(),
) -> DataFrame:
    """Add the columns required by the predicates of rules 3 to 7 to every header row."""
    known_currencies = _known_currency_codes(master.currencies).withColumn(
        "is_listed_currency", F.lit(True)
    )
    enriched = skew_safe_join(
        with_date_values(headers, date_config),
        known_currencies.distinct(),
        ["currency"],
        "left",
    )
    enriched = skew_safe_join(enriched, master.accounts, ["account_no"], "left")
    return skew_safe_join(
        enriched, _delivery_as_of_dates(deliveries), ["delivery_id"], "left"
    )


def build_statement_timeline(
    headers: DataFrame,
    lines: DataFrame,
    date_config: DateRules,
    line_copies: str = "1L",
) -> DataFrame:
    """Merge each staged statement's period starts and line dates into a timeline for rules 8 to 10.

    Each row aggregates `header_count` headers with the same start date, or `line_count` lines with
    the same `op_date` string. A line is in period if the latest end among the periods that started
    before it falls after it. Lines are therefore scanned once, and duplicate headers cause no
    fan-out. `line_copies` is a SQL expression for the number of lines each row of `lines` represents.
    """
    periods = (
        _select_statement_keys(
            headers,
            date_config.value("date_from").alias("day"),
            date_config.value("date_to").alias("ends"),
            *normalize_key_columns("account_no"),
        )
        .groupBy(*STAGED_STATEMENT_KEY, "day")
        .agg(
            F.lit(True).alias("is_header"),
            F.count("*").alias("header_count"),
            F.bool_or(F.isnull("ends")).alias("never_ends"),
            F.max("ends").alias("ends"),
            F.min("account_no").alias("account_no"),
        )
    )
    row_weight = F.expr(line_copies).alias("copies")
    line_dates = (
        _select_statement_keys(
            lines, date_config.value("op_date").alias("day"), "op_date", row_weight
        )
        .withColumn("op_date", F.when(F.isnotnull("day"), null_to_empty("op_date")))
        .groupBy(*STAGED_STATEMENT_KEY, "day", "op_date")
        .agg(F.lit(False).alias("is_header"), F.sum("copies").alias("line_count"))
    )
    scan_timeline = (
        _scan_timeline_by_date
        if date_config.compare == "typed"
        else _scan_timeline_by_text
    )
    in_period_column = "inside" if date_config.inclusive else "strictly_inside"
    return scan_timeline(union_all([periods, line_dates])).selectExpr(
        *STAGED_STATEMENT_KEY,
        "account_no",
        "op_date",
        "header_count",
        "line_count",
        "has_header",
        "has_lines",
        f"op_date IS NOT NULL AND {in_period_column} IS NOT TRUE AS is_outside",
        "inside IS TRUE AS passes_inclusive",
    )


def _scan_timeline_by_date(points: DataFrame) -> DataFrame:
    """Scan with one window partition per statement, as its distinct calendar dates are bounded."""
    # An unparseable start is null and sorts first; within a day, lines sort before period starts.
    statement_window = Window.partitionBy(STAGED_STATEMENT_KEY)
    exclusive_window = statement_window.orderBy("day", "is_header")
    inclusive_window = statement_window.orderBy("day")
    is_open_ended = F.max("never_ends")
    max_end = F.max("ends")
    day = F.col("day")
    return points.withColumns(
        {
            "has_header": F.max("is_header").over(statement_window),
            "has_lines": ~F.min("is_header").over(statement_window),
            "strictly_inside": is_open_ended.over(exclusive_window)
            | (max_end.over(exclusive_window) > day),
            "inside": is_open_ended.over(inclusive_window)
            | (max_end.over(inclusive_window) >= day),
        }
    )


def _scan_timeline_by_text(points: DataFrame) -> DataFrame:
    """Use a partitioned prefix scan, as a statement's distinct date strings are unbounded."""
    day_window = Window.partitionBy(*STAGED_STATEMENT_KEY, "day")
    scan_input = points.withColumns(
        {
            "ends_if_begun_today": F.max("ends").over(day_window),
            "starts": F.col("is_header").cast("int"),
            "lines": F.zeroifnull("line_count"),
        }
    )
    scanned = prefix_scan(
        materialize(scan_input, "date-texts"),
        STAGED_STATEMENT_KEY,
        ["day", "is_header"],
        sums=["starts", "lines"],
        maxima=["ends"],
    )
    return scanned.selectExpr(
        "*",
        "total_starts > 0 AS has_header",
        "total_lines > 0 AS has_lines",
        "highest_ends > day AS strictly_inside",
        "greatest(highest_ends, ends_if_begun_today) >= day AS inside",
    )


def compare_date_rule_modes(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Count rows flagged in text mode only, typed mode only, or both, per delivery and date rule."""
    headers = materialize(
        _select_statement_keys(headers, *HEADER_DATE_COLUMNS, *ACCOUNT_KEY),
        "header-dates",
    )
    line_dates = _select_statement_keys(lines, "op_date")
    line_dates = materialize(
        line_dates.groupBy(line_dates.columns).count(), "line-dates"
    )
    violations = union_all(
        _find_date_violations(headers, line_dates, DateRules(mode)).withColumnRenamed(
            "row_count", mode
        )
        for mode in ("text", "typed")
    )
    # Each mode flags either all rows with the same date strings or none of them.
    counts_by_mode = violations.groupBy(
        "rule_no", *STAGED_STATEMENT_KEY, *HEADER_DATE_COLUMNS, "op_date"
    ).agg(
        F.zeroifnull(F.sum("text")).alias("text"),
        F.zeroifnull(F.sum("typed")).alias("typed"),
    )
    overlap_count = F.least("text", "typed")
    return counts_by_mode.groupBy("delivery_id", "rule_no").agg(
        F.sum(F.col("text") - overlap_count).alias("text_only"),
        F.sum(F.col("typed") - overlap_count).alias("typed_only"),
        F.sum(overlap_count).alias("both_modes"),
    )


def _find_date_violations(
    headers: DataFrame, line_dates: DataFrame, date_config: DateRules
) -> DataFrame:
    """Return date strings that violate rule 3, 4 or 10, each representing `row_count` staged rows."""
    violated_rules_sql = (
        f"array(if({PERIOD_REVERSED}, 3, NULL), if({CREATED_BEFORE_PERIOD}, 4, NULL))"
    )
    header_violations = with_date_values(headers, date_config).selectExpr(
        *STAGED_STATEMENT_KEY,
        *HEADER_DATE_COLUMNS,
        f"explode({violated_rules_sql}) AS rule_no",
        "1L AS row_count",
    )
    timeline = build_statement_timeline(
        headers, line_dates, date_config, line_copies="count"
    )
    line_violations = timeline.filter("is_outside").selectExpr(
        *STAGED_STATEMENT_KEY, "op_date", "10 AS rule_no", "line_count AS row_count"
    )
    return union_all([header_violations.filter("rule_no IS NOT NULL"), line_violations])


def _select_statement_keys(df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    return df.select(
        "delivery_id", *normalize_key_columns("statement_no"), *extra_columns
    )


def _count_headers(headers: DataFrame, key: str) -> DataFrame:
    return headers.groupBy("delivery_id", *normalize_key_columns(key)).agg(
        F.count("*").alias("header_count")
    )


def _delivery_as_of_dates(deliveries: DataFrame) -> DataFrame:
    return deliveries.selectExpr("delivery_id", "date(received_at) AS as_of")


def _known_currency_codes(currencies: DataFrame) -> DataFrame:
    return currencies.filter("code IS NOT NULL").select(
        fold_key("code").alias("currency")
    )
