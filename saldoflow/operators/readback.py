"""Parse and reconcile rendered documents using only their XML, as a recipient would."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldoflow.operators import document_layout as layout

_FILED_MONEY_TYPE = "decimal(29,2)"

# The fields to extract from each section.
_FIELDS_BY_SECTION = {
    layout.FILING_HEADER: ["currency"],
    layout.OWNER: ["tax_id"],
    layout.ACCOUNT: ["account_no"],
    layout.BALANCES: ["opening_balance", "closing_balance"],
    layout.STATEMENT_LINE: ["line_no", "counterparty", "amount"],
    layout.CONTROL_TOTALS: ["line_count", "debit_total", "credit_total"],
}


def parse_and_reconcile_documents(pieces: DataFrame) -> DataFrame:
    """Return one row per `statement_no` with its declared values and recomputed line totals.

    `consistent` can be false for a valid document, because line amounts are rounded individually
    while control totals are rounded after summing.
    """
    sections = {
        f"section_{index}": element for index, element in enumerate(_FIELDS_BY_SECTION)
    }
    parsed = pieces.select(
        "statement_no",
        *(
            element.parse(F.col("xml")).alias(name)
            for name, element in sections.items()
        ),
    )
    leaf_columns = []
    for name, element in sections.items():
        section_fields = element.values(F.col(name))
        leaf_columns += [
            section_fields[column].alias(column)
            for column in _FIELDS_BY_SECTION[element]
        ]
    flattened = parsed.select("statement_no", *leaf_columns)

    line_no = F.col("line_no").try_cast("bigint")
    amount = F.col("amount").try_cast(_FILED_MONEY_TYPE)
    text_columns = [
        "tax_id",
        "account_no",
        "currency",
        "opening_balance",
        "closing_balance",
    ]
    summary = flattened.groupBy("statement_no").agg(
        *(F.max(column).alias(column) for column in text_columns),
        F.max("line_count").try_cast("bigint").alias("declared_lines"),
        F.max("debit_total").try_cast(_FILED_MONEY_TYPE).alias("declared_debit"),
        F.max("credit_total").try_cast(_FILED_MONEY_TYPE).alias("declared_credit"),
        F.count("line_no").alias("line_elements"),
        (F.count("line_no") - F.count("counterparty")).alias("unnamed_lines"),
        F.min(line_no).alias("first_line_no"),
        F.max(line_no).alias("last_line_no"),
        F.sum(F.least(amount, F.lit(0))).cast(_FILED_MONEY_TYPE).alias("summed_debit"),
        F.sum(F.greatest(amount, F.lit(0)))
        .cast(_FILED_MONEY_TYPE)
        .alias("summed_credit"),
    )
    is_consistent = (
        "declared_lines <=> line_elements AND declared_debit <=> summed_debit"
        " AND declared_credit <=> summed_credit"
    )
    return summary.withColumn("consistent", F.expr(is_consistent))
