"""Parse amounts, dates and line numbers in the formats used by banks.

Each parser returns null for invalid input, including empty strings, and never fails a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from saldoflow.schemas import MONEY

# Spark's casts validate number syntax. These patterns reject extra input the casts would accept,
# such as exponents, tabs and non-ASCII digits.
_AMOUNT_CHARS_PATTERN = r"\A[-+ .,0123456789]++\z"
_PADDED_INTEGER_PATTERN = r"\A *+[+-]?\d++ *+\z"

# The minimum year is 1753. In year-first formats, the maximum year is 3999.
_YEARS_1753_TO_1999 = r"175[3-9]|17[6-9]\d|1[89]\d\d"
_LEADING_YEAR = rf"(?:[23]\d\d\d|{_YEARS_1753_TO_1999})"
_TRAILING_YEAR = rf"([2-9]\d\d\d|{_YEARS_1753_TO_1999})"
_SEPARATOR = "[-./_ ]"

_COMPACT_DATE_PATTERN = rf"\A{_LEADING_YEAR}\d\d\d\d\z"
_YEAR_FIRST_PATTERN = rf"\A{_LEADING_YEAR}{_SEPARATOR}\d\d{_SEPARATOR}\d\d\z"
_DAY_FIRST_PATTERN = rf"\A(\d\d?){_SEPARATOR}(\d\d?){_SEPARATOR}{_TRAILING_YEAR}\z"


def parse_amount(text: Column) -> Column:
    """Parse an amount in Polish, English or German format, rounded to four decimals.

    Spaces are ignored. If both separators occur, the comma is the thousands separator when it
    precedes a dot; otherwise the dot is. A lone separator is the decimal separator, so `1,234`
    parses as 1.234.
    """
    comma, dot = F.lit(","), F.lit(".")
    without_spaces = F.replace(text, F.lit(" "))
    ungrouped = (
        F.when(~(text.contains(comma) & text.contains(dot)), without_spaces)
        .when(text.like("%,%.%"), F.replace(without_spaces, comma))
        .otherwise(F.replace(without_spaces, dot))
    )
    return F.when(
        text.rlike(_AMOUNT_CHARS_PATTERN), F.replace(ungrouped, comma, dot)
    ).try_cast(MONEY)


def parse_date(text: Column) -> Column:
    """Parse `yyyyMMdd`, `yyyy.MM.dd` or `d.M.yyyy`; `-`, `/`, `_` or a space may replace a dot."""

    def to_iso_format(year_pos: int, month_pos: int, day_pos: int) -> Column:
        parts = (
            text.substr(year_pos, 4),
            text.substr(month_pos, 2),
            text.substr(day_pos, 2),
        )
        return F.concat_ws("-", *parts)

    # Fixed-position substrings are several times cheaper than regexp_replace with capture groups.
    day_first = F.when(F.octet_length(text) == 10, to_iso_format(7, 4, 1)).otherwise(
        F.regexp_replace(text, _DAY_FIRST_PATTERN, "$3-$2-$1")
    )
    iso_text = (
        F.when(text.rlike(_YEAR_FIRST_PATTERN), to_iso_format(1, 6, 9))
        .when(text.rlike(_DAY_FIRST_PATTERN), day_first)
        .when(text.rlike(_COMPACT_DATE_PATTERN), to_iso_format(1, 5, 7))
    )
    return iso_text.try_cast("date")


def detect_date_format(text: Column) -> Column:
    """Return the date format the text matches: `compact`, `year_first`, `day_first` or null."""
    return (
        F.when(text.rlike(_YEAR_FIRST_PATTERN), "year_first")
        .when(text.rlike(_DAY_FIRST_PATTERN), "day_first")
        .when(text.rlike(_COMPACT_DATE_PATTERN), "compact")
    )


def parse_line_no(text: Column) -> Column:
    """Parse a signed 32-bit line number that may be padded with spaces or zeros."""
    return (
        F.when(text.rlike(_PADDED_INTEGER_PATTERN), text).try_cast("int").cast("bigint")
    )
