"""Declarative XML element definitions used to serialize, list and parse values.

Elements are serialized by concatenation rather than `to_xml`: this stays inside whole-stage code
generation, tolerates control characters, and escapes exactly `&`, `<`, `>` and carriage return.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from itertools import groupby
from xml.sax.saxutils import quoteattr

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

_INVALID_XML_CHARS_PATTERN = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"
# Fast path: nearly all text is in this range, and matching it costs a fifth of the replacement.
_SAFE_TEXT_PATTERN = r"\A[\x20-\x{D7FF}]*+\z"
_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#xD;"}


# The next two helpers build SQL strings, which take one call to Spark; the Column API takes dozens.
def _strip_invalid_chars(column: str) -> str:
    """Build a SQL expression that removes characters not allowed in XML 1.0."""
    cleaned = f"regexp_replace({column}, r'{_INVALID_XML_CHARS_PATTERN}', '')"
    return f"if({column} RLIKE r'{_SAFE_TEXT_PATTERN}', {column}, {cleaned})"


def _escape_text(sql_expr: str) -> str:
    """Build a SQL expression that escapes text for use as element content."""
    for character, entity in _ESCAPES.items():
        sql_expr = f"replace({sql_expr}, '{character}', '{entity}')"
    return sql_expr


def start_tag(name: str, attributes: Mapping[str, str]) -> str:
    attribute_text = "".join(
        f" {key}={quoteattr(value)}" for key, value in attributes.items()
    )
    return f"<{name}{attribute_text}>"


def _concat(parts: list[Column | str]) -> Column:
    """Concatenate columns and static markup, merging adjacent markup into one literal."""
    columns: list[Column] = []
    for is_markup, group in groupby(parts, key=lambda part: isinstance(part, str)):
        columns.extend([F.lit("".join(group))] if is_markup else group)
    return F.concat(*columns)


@dataclass(frozen=True)
class LeafElement:
    """An XML element that holds the value of one column.

    If `notation` is set, it formats the value and no escaping is needed; otherwise the value is
    treated as free text. An `optional` element is omitted when its column is null.
    """

    name: str
    column: str
    notation: Callable[[Column], Column] | None = None
    optional: bool = False
    attributes: Mapping[str, str] = field(default_factory=dict)

    def texts(self) -> list[Column]:
        if self.notation:
            return [self.notation(F.col(self.column))]
        return [F.expr(_strip_invalid_chars(self.column))]

    def parts(self) -> list[Column | str]:
        content = (
            self.texts()[0]
            if self.notation
            else F.expr(_escape_text(_strip_invalid_chars(self.column)))
        )
        parts = [start_tag(self.name, self.attributes), content, f"</{self.name}>"]
        return [F.coalesce(_concat(parts), F.lit(""))] if self.optional else parts

    def required_columns(self) -> list[str]:
        return [] if self.optional else [self.column]

    def schema(self) -> StringType:
        return StringType()

    def values(self, parsed: Column) -> dict[str, Column]:
        return {self.column: parsed}


class Element:
    """An XML element with an ordered sequence of child elements."""

    def __init__(self, name: str, *children: Element | LeafElement):
        self.name = name
        self.children = children

    def texts(self) -> list[Column]:
        """Return the unescaped text of all descendant leaves, in document order."""
        return [text for child in self.children for text in child.texts()]

    def parts(self) -> list[Column | str]:
        child_parts = [part for child in self.children for part in child.parts()]
        return [f"<{self.name}>", *child_parts, f"</{self.name}>"]

    def required_columns(self) -> list[str]:
        return [
            column for child in self.children for column in child.required_columns()
        ]

    def first_gap(self) -> Column:
        """Return the name of the first required column that is null, if any."""
        when_clauses = " ".join(
            f"WHEN {name} IS NULL THEN '{name}'" for name in self.required_columns()
        )
        return F.expr(f"CASE {when_clauses} END")

    def schema(self) -> StructType:
        """Return a schema with every leaf as a string, so that codes keep their leading zeros."""
        return StructType(
            [StructField(child.name, child.schema()) for child in self.children]
        )

    def render(self) -> Column:
        """Serialize to XML with no whitespace between tags. May be null if a required column is null."""
        return _concat(self.parts())

    def parse(self, xml: Column) -> Column:
        """Parse an XML fragment into a struct, or return null if it is a different element."""
        is_this_element = xml.startswith(f"<{self.name}>") | xml.startswith(
            f"<{self.name} "
        )
        options = {"ignoreSurroundingSpaces": "false"}
        return F.when(is_this_element, F.from_xml(xml, self.schema(), options))

    def values(self, parsed: Column) -> dict[str, Column]:
        """Flatten a struct from `parse` into its leaf values, keyed by source column name."""
        return {
            column: value
            for child in self.children
            for column, value in child.values(parsed[child.name]).items()
        }
