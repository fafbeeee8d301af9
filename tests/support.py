"""Helpers for building test tables and comparing results."""

import math
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from saldoflow import schemas
from saldoflow.plans import equivalent_sql

INPUT_TABLES = (
    schemas.ENTITIES,
    schemas.ACCOUNTS,
    schemas.CURRENCIES,
    schemas.INBOX_FILES,
    schemas.DELIVERIES,
    schemas.RAW_HEADERS,
    schemas.RAW_LINES,
    schemas.RAW_DESCRIPTIONS,
    schemas.LEDGER_STATEMENTS,
    schemas.LEDGER_LINES,
    schemas.ERROR_EVENTS,
    schemas.ERROR_DETAILS,
    schemas.REPORT_REQUESTS,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    schemas.MONEY: pa.decimal128(19, 4),
}


def uses_plan(plan):
    """Parametrize a test so that its `result` fixture is the output of `plan`."""
    return pytest.mark.parametrize("result", [plan.__name__], indirect=True)


def make_arrow_table(table, rows):
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in table.types.items()}
    )
    records = [dict(zip(table.columns, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, schema)


def make_df(spark, table, rows):
    """Create a DataFrame from tuples using the schema of `table`."""
    return spark.createDataFrame(make_arrow_table(table, rows), table.ddl)


def write_dataset(data_dir, rows_by_table):
    for table in INPUT_TABLES:
        arrow_table = make_arrow_table(table, rows_by_table.get(table, []))
        pq.write_table(arrow_table, Path(data_dir) / f"{table.name}.parquet")
    return str(data_dir)


def connect_duckdb(data_dir, overrides=None):
    """Open a DuckDB connection over a dataset. `overrides` maps tables to replacement rows."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        if table in (overrides or {}):
            connection.register(table.name, make_arrow_table(table, overrides[table]))
        else:
            connection.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
                table.name
            )
    return connection


def run_equivalent_sql(connection, query_name, columns="*"):
    return connection.sql(
        f"SELECT {columns} FROM ({equivalent_sql.load(query_name)})"
    ).fetchall()


def collect_rows(df):
    return [tuple(row) for row in df.collect()]


def assert_same_rows(df, expected):
    """Assert that rows match in any order, counting duplicates and allowing float tolerance."""
    actual, expected = collect_rows(df), [tuple(row) for row in expected]
    if "double" not in dict(df.dtypes).values():
        assert Counter(actual) == Counter(expected)
        return

    def non_float_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    row_pairs = zip(
        sorted(actual, key=non_float_key),
        sorted(expected, key=non_float_key),
        strict=True,
    )
    for actual_row, expected_row in row_pairs:
        assert non_float_key(actual_row) == non_float_key(expected_row)
        float_pairs = [
            pair for pair in zip(actual_row, expected_row) if isinstance(pair[0], float)
        ]
        assert all(
            math.isclose(*pair, rel_tol=1e-7, abs_tol=1e-5) for pair in float_pairs
        ), float_pairs


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_file_content(
    layout, rows, titles=None, start="", end="\r\n", encoding="utf-16-le"
):
    """Return the bytes of a tab-separated delivery file with a header row."""
    text = "\r\n".join([titles or layout.title_row, *("\t".join(row) for row in rows)])
    return (start + text + end).encode(encoding, errors="surrogatepass")
