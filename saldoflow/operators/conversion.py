"""Parse staged strings into ledger types, and format ledger types for a filing."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldoflow.functions.formatting import date_text, money_text
from saldoflow.functions.keys import normalize_key_columns, null_to_empty
from saldoflow.functions.parsing import (
    detect_date_format,
    parse_amount,
    parse_date,
    parse_line_no,
)
from saldoflow.scaling.combine import union_all

ColumnParser = Callable[[Column], Column]

# The columns that the ledger requires, mapped to their parsers.
HEADER_PARSERS: Mapping[str, ColumnParser] = {
    "opening_balance": parse_amount,
    "closing_balance": parse_amount,
    "created_date": parse_date,
    "date_from": parse_date,
    "date_to": parse_date,
}
LINE_PARSERS: Mapping[str, ColumnParser] = {
    "line_no": parse_line_no,
    "op_date": parse_date,
    "amount": parse_amount,
    "balance_after": parse_amount,
}


def parse_headers(raw_headers: DataFrame) -> DataFrame:
    """Normalize header keys and parse values. `complete` is false if any value fails to parse."""
    parsed = raw_headers.select(
        "delivery_id",
        *normalize_key_columns("statement_no", "account_no", "currency"),
        *_parse_columns(HEADER_PARSERS),
    )
    return parsed.withColumn("complete", _all_not_null(HEADER_PARSERS))


def type_lines(raw_lines: DataFrame) -> DataFrame:
    """Normalize `statement_no` and parse line values. `complete` is false if any fails to parse."""
    text_columns = [
        null_to_empty(column).alias(column)
        for column in ("counterparty", "description")
    ]
    parsed = raw_lines.select(
        "delivery_id",
        *normalize_key_columns("statement_no"),
        *_parse_columns(LINE_PARSERS),
        *text_columns,
    )
    return parsed.withColumn("complete", _all_not_null(LINE_PARSERS))


def _parse_columns(parsers: Mapping[str, ColumnParser]) -> list[Column]:
    return [parser(F.col(column)).alias(column) for column, parser in parsers.items()]


def _all_not_null(parsers: Mapping[str, ColumnParser]) -> Column:
    return F.expr(" AND ".join(f"{column} IS NOT NULL" for column in parsers))


def normalize_amounts(raw_headers: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Return each amount column's distinct raw strings with their exact value and count."""
    return (
        _count_distinct_texts(raw_headers, raw_lines, parse_amount)
        .withColumn("amount", parse_amount(F.col("raw_text")))
        .selectExpr(
            "source_column",
            "raw_text",
            "amount",
            "amount IS NOT NULL AS readable",
            "occurrences",
        )
    )


def normalize_dates(raw_headers: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Return each date column's distinct raw strings with their parsed date, format and count."""
    raw_text = F.col("raw_text")
    date_format = F.when(F.isnull("parsed_date"), "unreadable").otherwise(
        detect_date_format(raw_text)
    )
    return (
        _count_distinct_texts(raw_headers, raw_lines, parse_date)
        .withColumn("parsed_date", parse_date(raw_text))
        .select(
            "source_column",
            raw_text,
            "parsed_date",
            date_format.alias("notation"),
            "occurrences",
        )
    )


def _count_distinct_texts(
    raw_headers: DataFrame, raw_lines: DataFrame, parser: ColumnParser
) -> DataFrame:
    """Count the raw strings in each column that uses `parser`, so that each is parsed only once."""
    unpivoted = union_all(
        df.unpivot(
            [],
            [name for name in parsers if parsers[name] is parser],
            "source_column",
            "raw_text",
        )
        for df, parsers in ((raw_headers, HEADER_PARSERS), (raw_lines, LINE_PARSERS))
    )
    return unpivoted.groupBy(
        "source_column", null_to_empty("raw_text").alias("raw_text")
    ).agg(F.count("*").alias("occurrences"))


def format_amounts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Format the given money columns as strings for a filing."""
    return df.withColumns({column: money_text(F.col(column)) for column in columns})


def format_dates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Format the given date columns as strings for a filing."""
    return df.withColumns({column: date_text(F.col(column)) for column in columns})
