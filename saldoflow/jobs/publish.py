"""Jobs that publish reports and documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldoflow.functions.keys import normalize_key_columns
from saldoflow.functions.totals import nulls_to_zero
from saldoflow.jobs.ingest import ingest_lines
from saldoflow.jobs.ledger import filter_delivered_rows, read_ledger, exclude_versions
from saldoflow.model import Ledger, MasterData
from saldoflow.operators.conversion import format_amounts
from saldoflow.operators.document_layout import CORRECTION
from saldoflow.operators.documents import Filing, build_documents, render_documents
from saldoflow.operators.readback import parse_and_reconcile_documents
from saldoflow.operators.reports import attach_owner, filter_owned_statements
from saldoflow.operators.requests import (
    MODE_DETAILS,
    MODE_HEADERS,
    MODE_XML,
    filter_requests_by_mode,
    normalize_return_mode,
    build_statement_report,
)
from saldoflow.operators.rules import DateRules
from saldoflow.scaling.combine import skew_safe_join, union_all
from saldoflow.scaling.scratch import materialize
from saldoflow.schemas import (
    ACCOUNT_KEY,
    CORRECTIONS,
    DOCUMENT_ANSWERS,
    DOCUMENTS,
    FILED_VERSIONS,
    HEADER_ANSWERS,
    LINE_ANSWERS,
)
from saldoflow.sources.document_files import read_documents, write_documents
from saldoflow.sources.drop_folder import DropFolder
from saldoflow.sources.warehouse import Warehouse

_RESPONSE_TABLES = {
    MODE_HEADERS: HEADER_ANSWERS,
    MODE_DETAILS: LINE_ANSWERS,
    MODE_XML: DOCUMENT_ANSWERS,
}
_BALANCES = ("opening_balance", "closing_balance")
_TOTALS = ("debit_total", "credit_total")


def store_documents(
    warehouse: Warehouse, ledger: Ledger, master: MasterData, filing: Filing
) -> DataFrame:
    """Render every statement into the `documents` table and return the stored document chunks."""
    with warehouse.begin("render-documents") as batch:
        return batch.replace(DOCUMENTS, render_documents(ledger, master, filing))


def serve_report_requests(
    warehouse: Warehouse,
    requests: DataFrame,
    ledger: Ledger,
    master: MasterData,
    filing: Filing,
) -> DataFrame:
    """Store the responses to all requests and return a summary of how each was served.

    Responses are keyed by statement number in one table per mode, so a statement is rendered only
    once regardless of how often it is requested.
    """
    with warehouse.begin("serve-report-requests") as batch:
        batch.clear(*_RESPONSE_TABLES.values())
        responses = batch.append_all(
            {
                table: build_statement_report(
                    ledger,
                    master,
                    filter_requests_by_mode(requests, mode),
                    mode,
                    filing,
                )
                for mode, table in _RESPONSE_TABLES.items()
            }
        )

    responses[DOCUMENT_ANSWERS] = responses[DOCUMENT_ANSWERS].filter("piece_no = 1")
    response_key = ["statement_no", "served_mode"]
    response_counts = (
        union_all(
            responses[table].select("statement_no", F.lit(mode).alias("served_mode"))
            for mode, table in _RESPONSE_TABLES.items()
        )
        .groupBy(response_key)
        .agg(F.count("*").alias("result_rows"))
    )
    distinct_requests = requests.select(
        "request_id",
        *normalize_key_columns("statement_no"),
        normalize_return_mode("return_mode").alias("served_mode"),
    ).distinct()
    owners = attach_owner(ledger.statements, master).select("statement_no", "entity_id")
    requests_with_owner = skew_safe_join(
        distinct_requests, owners, ["statement_no"], "left"
    )
    return skew_safe_join(
        requests_with_owner, response_counts, response_key, "left"
    ).select(
        "request_id",
        *response_key,
        F.isnotnull("entity_id").alias("found"),
        "entity_id",
        *nulls_to_zero("result_rows"),
    )


def export_documents(chunks: DataFrame, output_dir: str) -> DataFrame:
    """Write one XML file per document and return a manifest built by reading the files back."""
    written_files = write_documents(chunks, output_dir)
    contents = parse_and_reconcile_documents(read_documents(written_files))
    return written_files.drop("file_size").join(contents, "statement_no")


def export_new_statements(
    warehouse: Warehouse, master: MasterData, output_dir: str, filing: Filing
) -> DataFrame:
    """Export every delivered or corrected ledger statement that has not been exported yet.

    Each run writes to its own numbered subdirectory. Returns a manifest with each file's `path`
    and the delivery, owner, account, balances and totals it was rendered from, formatted as filed.
    """
    run_no = warehouse.latest().last_steps.get("file-new-statements", 0) + 1
    with warehouse.begin("file-new-statements", step=run_no) as batch:
        delivered = filter_delivered_rows(read_ledger(warehouse))
        unfiled = exclude_versions(delivered.statements, warehouse.read(FILED_VERSIONS))
        filed = batch.append(FILED_VERSIONS, filter_owned_statements(unfiled, master))
        documents = build_documents(
            _filter_ledger_by_versions(delivered, filed), master, filing
        )
        written_files = write_documents(
            documents.pieces, f"{output_dir}/run-{run_no:06d}"
        )
    manifest = documents.values.join(written_files, "statement_no").select(
        *FILED_VERSIONS.columns,
        "path",
        "tax_id",
        *ACCOUNT_KEY,
        *_BALANCES,
        "line_count",
        *_TOTALS,
    )
    return format_amounts(manifest, [*_BALANCES, *_TOTALS])


def store_corrections(
    warehouse: Warehouse, master: MasterData, filing: Filing
) -> DataFrame:
    """Store a correction document for each replacement version that does not have one yet.

    Returns the document chunks that this run appended to the `corrections` table.
    """
    with warehouse.begin("file-corrections") as batch:
        delivered = filter_delivered_rows(read_ledger(warehouse))
        replacements = delivered.statements.filter(
            F.col("filing_purpose") == CORRECTION
        )
        unfiled = exclude_versions(
            replacements, warehouse.read(CORRECTIONS).filter("piece_no = 1")
        )
        versions = materialize(unfiled.select(FILED_VERSIONS.columns), "corrections")
        ledger = _filter_ledger_by_versions(delivered, versions)
        chunks = build_documents(ledger, master, filing, with_filing_text=True).pieces
        return batch.append(
            CORRECTIONS, skew_safe_join(chunks, versions, ["statement_no"])
        )


def _filter_ledger_by_versions(ledger: Ledger, versions: DataFrame) -> Ledger:
    """Return the listed statements and their lines. The `delivery_id` bound prunes older loads."""
    is_recent = F.col("delivery_id") >= versions.agg(F.min("delivery_id")).first()[0]
    recent_dfs = ledger.statements.filter(is_recent), ledger.lines.filter(is_recent)
    return Ledger(
        *(
            skew_safe_join(df, versions, ["statement_no"], "left_semi")
            for df in recent_dfs
        )
    )


def files_to_documents(
    drop_folder: DropFolder,
    warehouse: Warehouse,
    master: MasterData,
    output_dir: str,
    filing: Filing,
    date_config: DateRules = DateRules(),
) -> DataFrame:
    """Ingest and validate deliveries, log errors, load the ledger, and export each statement as XML."""
    ingest_lines(drop_folder, warehouse, master, date_config)
    return export_new_statements(warehouse, master, output_dir, filing)
