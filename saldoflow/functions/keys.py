"""Normalize incoming identifiers and names for joins and comparisons."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POLISH_LETTERS = "ąćęłńóśźż"
ASCII_EQUIVALENTS = "acelnoszz"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string, since source files cannot distinguish the two."""
    return F.coalesce(text, F.lit(""))


def fold_key(text: Column | str) -> Column:
    """Right-trim and uppercase a statement number, account number or currency."""
    return F.upper(F.rtrim(null_to_empty(text)))


def normalize_key_columns(*columns: str) -> list[Column]:
    """Apply `fold_key` to the given columns, preserving their names."""
    return [fold_key(column).alias(column) for column in columns]


def normalize_spaces(text: Column | str) -> Column:
    """Trim leading and trailing spaces and collapse repeated spaces."""
    trimmed = F.trim(text)
    return F.when(
        trimmed.contains("  "), F.regexp_replace(trimmed, " +", " ")
    ).otherwise(trimmed)


def name_key(name: Column | str) -> Column:
    """Return the lowercased name with normalized spaces, or null if it is blank."""
    return F.when(has_name(name), F.lower(normalize_spaces(name)))


def has_name(name: Column | str) -> Column:
    """Check that the name is not blank. Cheaper in a filter than computing `name_key`."""
    return F.trim(name) != ""


def strip_accents(key: Column | str) -> Column:
    """Replace Polish diacritics in a lowercase name with their ASCII equivalents."""
    return F.translate(key, POLISH_LETTERS, ASCII_EQUIVALENTS)
