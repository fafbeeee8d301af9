"""Evaluate all validation rules together, and accept or reject each delivery.

A violation has `delivery_id`, `rule_no`, the offending key as `subject`, a `detail` that quotes the
offending values, and `copies`, the number of occurrences it counts as.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldoflow.model import MasterData, StagedData
from saldoflow.operators import rules
from saldoflow.operators.rules import DateRules

LAST_HEADER_RULE = 7


class Rule(NamedTuple):
    """A validation rule and how to report it. `broken`, `subject` and `copies` are SQL expressions."""

    number: int
    message: str
    broken: str
    quoted: Sequence[str]
    subject: str = "statement_no"
    copies: str = "1"


NOT_EMPTY = Rule(1, "file has no rows", "true", ["delivery_id"], subject="''")
UNIQUE_STATEMENT = Rule(2, "statement number repeated", "true", ["statement_no"])
HEADER_ROW_RULES = (
    Rule(
        3,
        "period ends before it starts",
        rules.PERIOD_REVERSED,
        ["statement_no", "date_from", "date_to"],
    ),
    Rule(
        4,
        "created before the period",
        rules.CREATED_BEFORE_PERIOD,
        ["statement_no", "created_date", "date_from"],
    ),
    Rule(
        5,
        "date not in the past",
        rules.DATE_NOT_IN_THE_PAST,
        ["statement_no", *rules.HEADER_DATE_COLUMNS],
    ),
    Rule(
        6, "unknown currency", rules.UNKNOWN_CURRENCY, ["currency"], subject="currency"
    ),
    Rule(
        7,
        "unknown account",
        rules.UNKNOWN_ACCOUNT,
        ["account_no"],
        subject="account_no",
    ),
)
CROSS_FILE_RULES = (
    Rule(
        8,
        "header without lines",
        "NOT has_lines",
        ["statement_no", "account_no"],
        copies="header_count",
    ),
    Rule(
        9,
        "line without header",
        "NOT has_header",
        ["statement_no"],
        copies="line_count",
    ),
    Rule(10, "date outside the period", "is_outside", ["statement_no", "op_date"]),
)
HEADER_RULES = (NOT_EMPTY, UNIQUE_STATEMENT, *HEADER_ROW_RULES)
RULES = (*HEADER_RULES, *CROSS_FILE_RULES)

# An empty file, a duplicate statement number and an unknown currency or account each count once.
_RULES_COUNTED_ONCE = (1, 2, 6, 7)


def rule_stage(rule_no: Column) -> Column:
    """Return the earliest ingestion stage at which the rule can run: `headers` or `lines`."""
    return F.when(rule_no <= LAST_HEADER_RULE, "headers").otherwise("lines")


def rule_message(rule_no: Column) -> Column:
    """Return the rule's error log message."""
    messages = F.lit([rule.message for rule in RULES])
    return F.concat_ws(": ", rule_stage(rule_no), F.element_at(messages, rule_no))


def validate_headers(
    deliveries: DataFrame,
    headers: DataFrame,
    master: MasterData,
    date_config: DateRules = DateRules(),
) -> DataFrame:
    """Return violations of rules 1 to 7, using one pass over the headers and one aggregation.

    Every header is a candidate for rules 1 and 2; the aggregated counts determine whether those
    rules are violated.
    """
    enriched_headers = rules.enrich_headers(headers, deliveries, master, date_config)
    candidates = _evaluate_rules(enriched_headers, HEADER_RULES).union(
        _evaluate_rules(deliveries, [NOT_EMPTY._replace(copies="0")])
    )
    rule_no = F.col("rule_no")
    header_count = F.col("header_count")
    is_uniqueness_rule = rule_no == UNIQUE_STATEMENT.number
    is_violation = F.when(rule_no == NOT_EMPTY.number, header_count == 0).when(
        is_uniqueness_rule, header_count > 1
    )
    count_detail = F.when(
        is_uniqueness_rule, F.format_string('header_count "%d"', header_count)
    )
    return (
        candidates.groupBy("delivery_id", "rule_no", "subject", "detail")
        .agg(F.sum("copies").alias("header_count"))
        .filter(is_violation.otherwise(True))
        .withColumn("detail", F.concat_ws(", ", "detail", count_detail))
        .withColumn(
            "copies",
            F.when(rule_no.isin(*_RULES_COUNTED_ONCE), 1).otherwise(header_count),
        )
        .drop("header_count")
    )


def validate_batch(
    staged: StagedData, master: MasterData, date_config: DateRules = DateRules()
) -> DataFrame:
    """Return violations of all ten rules, using one pass over three columns of the lines."""
    timeline = rules.build_statement_timeline(staged.headers, staged.lines, date_config)
    return validate_headers(
        staged.deliveries, staged.headers, master, date_config
    ).unionByName(_evaluate_rules(timeline, CROSS_FILE_RULES))


def _evaluate_rules(df: DataFrame, applicable_rules: Sequence[Rule]) -> DataFrame:
    """Return one violation for each row of `df` and each rule that it fails."""

    def build_violation_sql(rule: Rule) -> str:
        quoted_values_sql = ", ".join(
            f"""concat('{column} "', {column}, '"')""" for column in rule.quoted
        )
        return f"""if({rule.broken}, struct(
            {rule.number} AS rule_no,
            {rule.subject} AS subject,
            concat_ws(', ', {quoted_values_sql}) AS detail,
            bigint({rule.copies}) AS copies
        ), NULL)"""

    violations_sql = ", ".join(map(build_violation_sql, applicable_rules))
    return (
        df.selectExpr("delivery_id", f"explode(array({violations_sql})) AS violation")
        .filter("violation IS NOT NULL")
        .select("delivery_id", "violation.*")
    )


def summarize_violations(deliveries: DataFrame, violations: DataFrame) -> DataFrame:
    """Count violations per delivery and rule, and flag each delivery's first failed rule."""
    rule_no = F.col("rule_no")
    first_rule = F.min(rule_no).over(Window.partitionBy("delivery_id"))
    return (
        violations.groupBy("delivery_id", "rule_no")
        .agg(F.sum("copies").alias("detail_count"))
        .join(deliveries.select("delivery_id"), "delivery_id")
        .select(
            "delivery_id",
            rule_no,
            rule_stage(rule_no).alias("stage"),
            "detail_count",
            (rule_no == first_rule).alias("is_first"),
        )
    )


def build_delivery_verdicts(deliveries: DataFrame, violations: DataFrame) -> DataFrame:
    """Add `status`, `failed_rule` and `detail_count` to each delivery.

    Any violation rejects the entire delivery, and the lowest-numbered failed rule is reported.
    """
    rule_counts_sql = ", ".join(
        f"sum(copies) FILTER (WHERE rule_no = {rule.number})" for rule in RULES
    )
    first_failures = violations.groupBy("delivery_id").agg(
        F.min("rule_no").alias("failed_rule"),
        F.expr(f"element_at(array({rule_counts_sql}), min(rule_no)) AS detail_count"),
    )
    return deliveries.join(first_failures, "delivery_id", "left").selectExpr(
        *deliveries.columns,
        "if(failed_rule IS NULL, 'accepted', 'rejected') AS status",
        "failed_rule",
        "coalesce(detail_count, 0) AS detail_count",
    )


def validate_deliveries(
    staged: StagedData, master: MasterData, date_config: DateRules = DateRules()
) -> DataFrame:
    """Run all ten rules and return the verdicts from `build_delivery_verdicts`."""
    return build_delivery_verdicts(
        staged.deliveries, validate_batch(staged, master, date_config)
    )
