import duckdb
import pytest


@pytest.fixture
def sample_sql(sample_dir):
    """Return a function that runs a DuckDB query on the sample corpus and fetches all rows."""
    connection = duckdb.connect()
    for table_name in ("documents", "labels", "pages", "embeddings"):
        connection.read_parquet(f"{sample_dir}/{table_name}.parquet").create_view(
            table_name
        )
    return lambda sql: connection.sql(sql).fetchall()
