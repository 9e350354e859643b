import duckdb
import pytest

from tests.llm.corpora import DOCUMENTS_SCHEMA, edge_case_rows, with_clashing_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_clashing_columns(
        spark.createDataFrame(edge_case_rows(), DOCUMENTS_SCHEMA).coalesce(2)
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENTS_SCHEMA).coalesce(1)


@pytest.fixture
def duck(medium_data):
    """Yield a function that runs DuckDB SQL against the sample corpus."""
    with duckdb.connect() as connection:
        for table in ("documents", "labels", "pages"):
            connection.read_parquet(f"{medium_data}/{table}.parquet").create_view(table)
        yield lambda sql: connection.sql(sql).fetchall()
