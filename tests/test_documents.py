"""End-to-end XML document tests: a worked example, stored reports, and multi-part exports."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from saldoflow import schemas
from saldoflow.jobs import publish
from saldoflow.jobs.ledger import append_ledger, read_ledger
from saldoflow.model import Ledger
from saldoflow.operators import documents
from saldoflow.operators.document_layout import NAMESPACES
from saldoflow.operators.documents import Filing, render_documents
from saldoflow.operators.readback import parse_and_reconcile_documents
from saldoflow.operators.reports import (
    credit_totals,
    debit_totals,
    line_counts,
    sort_and_number_report,
)
from saldoflow.operators.requests import build_statement_report
from saldoflow.operators.rules import DateRules, check_line_in_period
from saldoflow.scaling.scratch import new_scratch_folder
from saldoflow.sources import document_files, records
from saldoflow.sources.dataset import Dataset
from saldoflow.sources.warehouse import Warehouse
from tests import examples
from tests.examples import ACCOUNT
from tests.support import assert_same_rows, make_df, collect_rows

STATEMENT_NUMBER = "12345AB6789"
HEADER = (
    STATEMENT_NUMBER,
    "01.05.2023",
    ACCOUNT,
    "PLN",
    "01.04.2023",
    "30.04.2023",
    "1000.00",
    "1500.00",
)
OPERATIONS = [
    ("01", "-500.00", "500.00", "Telekom S.A", "Opłata za usługi"),
    ("03", "2000.00", "2500.00", "Klient Sp. z o.o.", "Wpłata"),
    ("15", "-1000.00", "1500.00", "Dostawca", "Przelew wychodzący"),
    ("20", "-200.00", "1300.00", "Papier & Spinacz", "Zakup materiałów"),
    ("27", "500.00", "1800.00", "Właściciel", "Wpłata gotówkowa"),
]
FILING = Filing(datetime(2024, 4, 12, 17, 36, 16, 487_000))


@pytest.fixture(scope="module")
def master(spark):
    return examples.master(spark)


@pytest.fixture(scope="module")
def worked_example(spark):
    """Stage April 2024 lines with an April 2023 header (in period only under string comparison)."""
    lines = [
        (STATEMENT_NUMBER, str(line_no), f"{day}.04.2024", *rest)
        for line_no, (day, *rest) in enumerate(OPERATIONS, start=1)
    ]
    return examples.staged(spark, {1: ([HEADER], lines)})


@pytest.fixture(scope="module")
def example_ledger(spark, master, worked_example):
    warehouse = Warehouse.scratch(spark)
    append_ledger(
        warehouse, worked_example, master, "example", DateRules(compare="text")
    )
    return read_ledger(warehouse)


def element_to_tree(element):
    """Convert an XML element to nested (prefixed name, content) pairs."""
    uri, name = element.tag[1:].split("}")
    prefix = next(prefix for prefix in NAMESPACES if NAMESPACES[prefix] == uri)
    return (
        f"{prefix}:{name}",
        [element_to_tree(child) for child in element] or element.text,
    )


def elements(prefix, **contents):
    return [(f"{prefix}:{name}", content) for name, content in contents.items()]


def test_worked_example_fails_when_dates_are_compared_as_dates(worked_example):
    assert (
        check_line_in_period(worked_example.lines, worked_example.headers).count() == 5
    )


def test_worked_example_exports_expected_xml(example_ledger, master, tmp_path):
    fragments_df = build_statement_report(
        example_ledger, master, STATEMENT_NUMBER.lower(), filing=FILING
    )
    publish.export_documents(fragments_df, str(tmp_path))
    root = ElementTree.parse(tmp_path / f"statement_{STATEMENT_NUMBER}.xml").getroot()

    form_header = elements(
        "tns",
        KodFormularza="JPK_WB",
        WariantFormularza="1",
        CelZlozenia="1",
        DataWytworzeniaJPK="2024-04-12T17:36:16.487",
        DataOd="2023-04-01T00:00:00",
        DataDo="2023-04-30T00:00:00",
        DomyslnyKodWaluty="PLN",
        KodUrzedu="026",
    )
    identity = elements(
        "etd", NIP="1234567890", PelnaNazwa="firma XXX", REGON="012345678"
    )
    address = elements(
        "etd",
        KodKraju="PL",
        Wojewodztwo="Mazowieckie",
        Powiat="warszawski",
        Gmina="Warszawa",
        Ulica="Marszalkowska",
        NrDomu="100",
        NrLokalu="12A",
        Miejscowosc="Warszawa",
        KodPocztowy="00-001",
        Poczta="Warszawa",
    )
    expected = elements(
        "tns",
        Naglowek=form_header,
        Podmiot1=elements("tns", IdentyfikatorPodmiotu=identity, AdresPodmiotu=address),
        NumerRachunku=elements("tns", NumerRachunku=ACCOUNT),
        Salda=elements("tns", SaldoPoczatkowe="1000.00", SaldoKoncowe="1500.00"),
    )
    for line_no, (day, amount, balance, name, description) in enumerate(
        OPERATIONS, start=1
    ):
        values = elements(
            "tns",
            NumerWiersza=str(line_no),
            DataOperacji=f"2024-04-{day}",
            NazwaPodmiotu=name,
            OpisOperacji=description,
            KwotaOperacji=amount,
            SaldoOperacji=balance,
        )
        expected += elements("tns", WyciagWiersz=values)
    totals = elements(
        "tns", LiczbaWierszy="5", SumaObciazen="-1700.00", SumaUznan="2500.00"
    )
    assert element_to_tree(root) == (
        "tns:JPK",
        expected + elements("tns", WyciagCtrl=totals),
    )
    assert root[0][0].attrib == {"wersjaSchemy": "1-0", "kodSystemowy": "JPK_WB (1)"}


def test_worked_example_produces_expected_reports(example_ledger, master):
    headers = sort_and_number_report(
        build_statement_report(example_ledger, master, [STATEMENT_NUMBER], "Headers ")
    )
    values = "1000.00", "1500.00", "PLN", "2023-05-01", "2023-04-01", "2023-04-30"
    assert collect_rows(headers) == [
        (1, STATEMENT_NUMBER, ACCOUNT, *values, "-1700.00", "2500.00", 5)
    ]
    details = sort_and_number_report(
        build_statement_report(example_ledger, master, mode="details")
    )
    assert [row[4:] for row in collect_rows(details)] == [row[1:] for row in OPERATIONS]
    assert build_statement_report(example_ledger, master, "unknown").isEmpty()

    aggregations = (debit_totals, credit_totals, line_counts)
    assert [aggregate(example_ledger).first()[-1] for aggregate in aggregations] == [
        -1700,
        2500,
        5,
    ]


def test_filing_purpose_and_namespaces_are_configurable(example_ledger, master):
    custom_filing = Filing(purpose=2, namespaces={**NAMESPACES, "tns": "urn:a&b"})
    fragments_df = render_documents(example_ledger, master, custom_filing)
    root = ElementTree.fromstring(
        "".join(row.xml for row in fragments_df.orderBy("piece_no").collect())
    )
    assert (root.tag, root[0][2].text) == ("{urn:a&b}JPK", "2")


def test_owner_section_concatenates_identity_and_address(example_ledger, master):
    builders = (
        documents.identity_sections,
        documents.address_sections,
        documents.owner_sections,
    )
    identity, address, owner = (
        build(example_ledger.statements, master).first().xml for build in builders
    )
    assert owner == f"<tns:Podmiot1>{identity}{address}</tns:Podmiot1>"


def test_multipart_documents_are_concatenated_and_overwritten_on_reexport(
    spark, warehouse, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(document_files, "PIECES_PER_PART", 19)
    monkeypatch.setattr(records, "RANGE_BYTES", 10_000)
    dataset = Dataset(spark, awkward_dir)
    output_dir = tmp_path / "with space"
    for purpose in (1, 2):
        filing = Filing(FILING.generated_at, purpose)
        fragments_df = publish.store_documents(
            warehouse, dataset.ledger(), dataset.master(), filing
        )
        manifest = publish.export_documents(fragments_df, str(output_dir))

    expected = {}
    for fragment in fragments_df.orderBy("piece_no").collect():
        expected[fragment.statement_no] = (
            expected.get(fragment.statement_no, "") + fragment.xml
        )
    paths = {
        row.statement_no: Path(row.path.removeprefix("file:"))
        for row in manifest.collect()
    }
    assert {
        statement_no: path.read_bytes().decode() for statement_no, path in paths.items()
    } == expected
    assert sorted(output_dir.iterdir()) == sorted(paths.values())
    scratch_dir = Path(new_scratch_folder(spark, "any").removeprefix("file:")).parent
    assert list(scratch_dir.glob("joined-parts-*")) and not list(
        scratch_dir.glob("document-parts-*")
    )
    assert all(
        ElementTree.parse(path).getroot()[0][2].text == "2" for path in paths.values()
    )
    assert_same_rows(
        manifest.drop("path"), collect_rows(parse_and_reconcile_documents(fragments_df))
    )


def test_reconciliation_detects_missing_line(example_ledger, master):
    fragments_df = render_documents(example_ledger, master, FILING).filter(
        "line_no IS DISTINCT FROM 2"
    )
    row = parse_and_reconcile_documents(fragments_df).first()
    assert (row.declared_lines, row.line_elements, row.consistent) == (5, 4, False)


def test_null_owner_field_raises_error_with_column_name(spark, example_ledger):
    null_unit_master = examples.master(spark, unit_no=None)
    with pytest.raises(
        Exception,
        match=f"statement {STATEMENT_NUMBER} cannot be filed: unit_no is null",
    ):
        render_documents(example_ledger, null_unit_master, FILING).collect()
    with pytest.raises(Exception, match="unit_no is null"):
        documents.owner_sections(example_ledger.statements, null_unit_master).collect()
    unmatched_master = examples.master(spark, accounts=["PL2"], unit_no=None)
    assert render_documents(example_ledger, unmatched_master, FILING).collect() == []


@pytest.mark.parametrize("column", ["description", "amount"])
def test_null_line_value_raises_error_with_column_name(example_ledger, master, column):
    lines = example_ledger.lines.withColumn(
        column, F.when(F.col("line_no") != 2, F.col(column))
    )
    with pytest.raises(
        Exception,
        match=f"statement {STATEMENT_NUMBER} cannot be filed: {column} is null",
    ):
        render_documents(
            Ledger(example_ledger.statements, lines), master, FILING
        ).collect()


def test_leaf_text_matches_xml_for_edge_case_lines(spark, example_ledger, master):
    # Synthetic edge cases: a control character, a duplicate line, and null or unmatched keys.
    op_date = FILING.generated_at.date()
    amount = Decimal("1.005")
    keys = [
        (STATEMENT_NUMBER, 7),
        (STATEMENT_NUMBER, 7),
        (STATEMENT_NUMBER, None),
        (None, 1),
        ("UNKNOWN", 1),
    ]
    rows = [(*key, op_date, amount, -amount, None, "a\x01<b") for key in keys]
    ledger = Ledger(
        example_ledger.statements, make_df(spark, schemas.LEDGER_LINES, rows)
    )
    fragments = (
        render_documents(ledger, master, FILING).filter("section = 'line'").collect()
    )
    values = ["7", "2024-04-12", "a<b", "1.01", "-1.01"]
    assert [(fragment.piece_no, fragment.leaf_text) for fragment in fragments] == [
        (6, "|".join(values))
    ] * 2
    for fragment in fragments:
        element = ElementTree.fromstring(fragment.xml.replace("tns:", ""))
        assert [leaf.text for leaf in element] == values


def test_export_reads_back_only_files_it_wrote(example_ledger, master, tmp_path):
    # A dangling symlink fails any job that opens it.
    (tmp_path / "statement_OLD.xml").symlink_to(tmp_path / "gone")
    manifest = publish.export_documents(
        render_documents(example_ledger, master, FILING), str(tmp_path)
    )
    assert collect_rows(manifest.select("statement_no", "line_elements")) == [
        (STATEMENT_NUMBER, 5)
    ]


def test_report_results_are_stored_once_per_mode(
    spark, warehouse, example_ledger, master
):
    modes = ["headers", "HEADERS ", "details", None, "xml"]
    request_rows = [
        (n, STATEMENT_NUMBER.lower(), mode, FILING.generated_at)
        for n, mode in enumerate(modes)
    ]
    requests = make_df(
        spark,
        schemas.REPORT_REQUESTS,
        [*request_rows, (9, "?", "xml", FILING.generated_at)],
    )
    publish.serve_report_requests(warehouse, requests, example_ledger, master, FILING)

    values = "1000.00", "1500.00", "PLN", "2023-05-01", "2023-04-01", "2023-04-30"
    headers = warehouse.read(schemas.HEADER_ANSWERS)
    assert collect_rows(headers) == [
        (STATEMENT_NUMBER, ACCOUNT, *values, "-1700.00", "2500.00", 5)
    ]
    lines = [
        (STATEMENT_NUMBER, n, f"2024-04-{day}", *rest)
        for n, (day, *rest) in enumerate(OPERATIONS, 1)
    ]
    assert_same_rows(warehouse.read(schemas.LINE_ANSWERS), lines)
    fragments = warehouse.read(schemas.DOCUMENT_ANSWERS).orderBy("piece_no").collect()
    root = ElementTree.fromstring("".join(fragment.xml for fragment in fragments))
    assert len(root) == 10 and [leaf.text for leaf in root[-1]] == [
        "5",
        "-1700.00",
        "2500.00",
    ]
