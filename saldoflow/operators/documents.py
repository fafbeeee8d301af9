"""Render one XML audit document per statement.

A document is stored as numbered pieces (XML fragments), one row per section and per line, because
a large statement's document does not fit in one value or one task. Incomplete documents are never
written: a null in a required column fails the job with an error naming the statement and column.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldoflow.functions import totals
from saldoflow.functions.formatting import midnight_text
from saldoflow.functions.xml import Element, start_tag
from saldoflow.model import Ledger, MasterData
from saldoflow.operators import document_layout as layout
from saldoflow.operators.line_blocks import build_line_bitmaps, add_line_positions
from saldoflow.operators.reports import (
    attach_owner,
    control_totals,
    filter_owned_statements,
)
from saldoflow.scaling.combine import skew_safe_join
from saldoflow.scaling.scratch import materialize
from saldoflow.schemas import LINE_KEY

_PIECES_BEFORE_LINES = 1 + len(layout.LEADING_SECTIONS)


@dataclass(frozen=True)
class Filing:
    """Document-level metadata for a filing.

    If `purpose` is unset, each statement's `filing_purpose` is used. If that column is absent,
    the purpose defaults to a first filing.
    """

    generated_at: datetime = field(default_factory=datetime.now)
    purpose: int | None = None
    namespaces: Mapping[str, str] = field(default_factory=layout.NAMESPACES.copy)


@dataclass(frozen=True)
class RenderedDocuments:
    """Rendered XML `pieces`, with each document's statement, owner and totals in `values`."""

    pieces: DataFrame
    values: DataFrame


def filing_sections(
    statements: DataFrame, master: MasterData, filing: Filing
) -> DataFrame:
    """Return the filing header fields and rendered `xml` for each statement with an owner."""
    return _with_form_values(attach_owner(statements, master), filing).select(
        "statement_no",
        F.lit(layout.SCHEMA_VERSION).alias("schema_version"),
        "form_variant",
        F.col("filing_purpose").cast("string"),
        "generated_at",
        *(
            midnight_text(F.col(column)).alias(column)
            for column in ("date_from", "date_to")
        ),
        "currency",
        "tax_office",
        _render_xml(layout.FILING_HEADER).alias("xml"),
    )


def owner_sections(statements: DataFrame, master: MasterData) -> DataFrame:
    """Render the owner's tax identity and address for each statement with an owner."""
    return _entity_sections(statements, master, layout.OWNER)


def identity_sections(statements: DataFrame, master: MasterData) -> DataFrame:
    """Render only the tax identity part of `owner_sections`."""
    return _entity_sections(statements, master, layout.IDENTITY)


def address_sections(statements: DataFrame, master: MasterData) -> DataFrame:
    """Render only the address part of `owner_sections`."""
    return _entity_sections(statements, master, layout.ADDRESS)


def _entity_sections(
    statements: DataFrame, master: MasterData, element: Element
) -> DataFrame:
    owned_statements = attach_owner(statements, _with_entity_xml(master, element))
    return owned_statements.select(
        "statement_no", "entity_id", _checked_entity_xml().alias("xml")
    )


def _with_entity_xml(master: MasterData, element: Element) -> MasterData:
    """Render an element once per entity instead of once per statement."""
    entities = master.entities.withColumn("country_code", F.lit(layout.COUNTRY_CODE))
    rendered_columns = {
        "entity_xml": element.render(),
        "entity_text": _leaf_text(element),
        "entity_gap": element.first_gap(),
    }
    return replace(master, entities=entities.withColumns(rendered_columns))


def account_balance_sections(statements: DataFrame) -> DataFrame:
    """Render the account and balance sections. Balances come from the header, not from line sums."""
    return statements.select(
        "statement_no",
        _render_xml(layout.ACCOUNT).alias("account_xml"),
        _render_xml(layout.BALANCES).alias("balances_xml"),
    )


def line_sections(lines: DataFrame) -> DataFrame:
    """Render each line's XML element, with its `line_position` in the document."""
    bitmaps = materialize(build_line_bitmaps(lines, ["statement_no"]), "line-blocks")
    numbered_lines = add_line_positions(lines, bitmaps, "line_position")
    return numbered_lines.select(
        *LINE_KEY, "line_position", _render_xml(layout.STATEMENT_LINE).alias("xml")
    )


def control_sections(ledger: Ledger) -> DataFrame:
    """Render each statement's line count, debit total and credit total."""
    return control_totals(ledger).select(
        "statement_no", _render_xml(layout.CONTROL_TOTALS).alias("xml")
    )


def render_documents(ledger: Ledger, master: MasterData, filing: Filing) -> DataFrame:
    """Render the document pieces for each statement with an owner.

    Concatenating a statement's pieces in `piece_no` order produces its XML document.
    """
    return build_documents(ledger, master, filing).pieces


def build_documents(
    ledger: Ledger, master: MasterData, filing: Filing, with_filing_text: bool = False
) -> RenderedDocuments:
    """Return the same pieces as `render_documents`, along with their source values.

    If `with_filing_text` is set, the filing header also gets a `leaf_text`, containing its values
    after the form code.
    """
    aggregates = totals.debit_total(), totals.credit_total()
    bitmaps = build_line_bitmaps(ledger.lines, ["statement_no"], *aggregates)
    owned_statements = filter_owned_statements(ledger.statements, master)
    bitmaps = materialize(
        skew_safe_join(bitmaps, owned_statements, ["statement_no"], "left_semi"),
        "line-blocks",
    )

    line_totals = bitmaps.groupBy("statement_no").agg(
        F.sum("numbers").alias("line_count"),
        totals.sum_money("debit_total"),
        totals.sum_money("credit_total"),
    )
    owned_statements = attach_owner(
        ledger.statements, _with_entity_xml(master, layout.OWNER)
    )
    values = owned_statements.join(line_totals, "statement_no", "left").fillna(
        0, line_totals.columns[1:]
    )

    piece_no = F.col("line_position") + _PIECES_BEFORE_LINES
    line_pieces = add_line_positions(ledger.lines, bitmaps, "line_position").select(
        "statement_no",
        *_section_piece_columns(
            piece_no, "line", layout.STATEMENT_LINE, F.col("line_no")
        ),
    )
    non_line_pieces = _render_non_line_pieces(values, filing, with_filing_text)
    return RenderedDocuments(non_line_pieces.unionByName(line_pieces), values)


def _render_non_line_pieces(
    values: DataFrame, filing: Filing, with_filing_text: bool
) -> DataFrame:
    xmlns_attributes = {
        f"xmlns:{prefix}": uri for prefix, uri in filing.namespaces.items()
    }
    filing_text = (
        F.concat_ws("|", *layout.FILING_HEADER.texts()[1:])
        if with_filing_text
        else None
    )
    trailer_offset = F.col("line_count") + _PIECES_BEFORE_LINES
    pieces = F.array(
        F.struct(
            *_piece_columns(
                1, "open", F.lit(start_tag(layout.ROOT_TAG, xmlns_attributes))
            )
        ),
        F.struct(
            *_piece_columns(2, "filing", _render_xml(layout.FILING_HEADER), filing_text)
        ),
        F.struct(
            *_piece_columns(3, "owner", _checked_entity_xml(), F.col("entity_text"))
        ),
        F.struct(*_section_piece_columns(4, "account", layout.ACCOUNT)),
        F.struct(*_section_piece_columns(5, "balances", layout.BALANCES)),
        F.struct(
            *_section_piece_columns(
                trailer_offset + 1, "control", layout.CONTROL_TOTALS
            )
        ),
        F.struct(
            *_piece_columns(trailer_offset + 2, "close", F.lit(f"</{layout.ROOT_TAG}>"))
        ),
    )
    return _with_form_values(values, filing).select("statement_no", F.inline(pieces))


def _render_xml(element: Element) -> Column:
    return _raise_if_missing_value(element.render(), element.first_gap())


def _checked_entity_xml() -> Column:
    return _raise_if_missing_value(F.col("entity_xml"), F.col("entity_gap"))


def _raise_if_missing_value(xml: Column, missing_column: Column) -> Column:
    message = F.format_string(
        "statement %s cannot be filed: %s is null", "statement_no", missing_column
    )
    # Spark's subexpression elimination does not apply inside a conditional branch. Keeping `xml`
    # outside the branch lets it reuse the values formatted and sanitized for `leaf_text`.
    return F.concat(
        F.when(missing_column.isNull(), "").otherwise(F.raise_error(message)), xml
    )


def _leaf_text(element: Element) -> Column:
    return F.concat_ws("|", *element.texts())


def _with_form_values(statements: DataFrame, filing: Filing) -> DataFrame:
    form_values = {
        "form_code": layout.FORM_CODE,
        "form_variant": layout.FORM_VARIANT,
        "generated_at": filing.generated_at.isoformat(timespec="milliseconds"),
    }
    if filing.purpose or "filing_purpose" not in statements.columns:
        form_values["filing_purpose"] = filing.purpose or layout.FIRST_FILING
    return statements.withColumns(
        {name: F.lit(value) for name, value in form_values.items()}
    )


def _section_piece_columns(
    piece_no: Column | int,
    section: str,
    element: Element,
    line_no: Column | None = None,
) -> list[Column]:
    return _piece_columns(
        piece_no, section, _render_xml(element), _leaf_text(element), line_no
    )


def _piece_columns(
    piece_no: Column | int,
    section: str,
    xml: Column,
    leaf_text: Column | None = None,
    line_no: Column | None = None,
) -> list[Column]:
    return [
        F.lit(piece_no).cast("bigint").alias("piece_no"),
        F.lit(section).alias("section"),
        F.lit(line_no).cast("bigint").alias("line_no"),
        F.lit(leaf_text).cast("string").alias("leaf_text"),
        xml.alias("xml"),
    ]
