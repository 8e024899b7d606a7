"""Compare corpus queries with their SQL equivalents, where available."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from flaresight.llm import equivalent_sql, queries
from flaresight.sources.tables import table_path
from tests.compare import assert_same_rows
from tests.llm.corpus import ODD_TEXTS

SQL_BY_QUERY = {
    queries.url_verdicts: equivalent_sql.URL_VERDICTS_SQL,
    queries.repeated_passages: equivalent_sql.REPEATED_PASSAGES_SQL,
    queries.archived_pages: equivalent_sql.ARCHIVED_PAGES_SQL,
    queries.near_duplicates: equivalent_sql.NEAR_DUPLICATES_SQL,
}


@pytest.fixture(scope="module")
def extended_dir(data_dir, tmp_path_factory):
    """Return a directory of the sample documents and pages, with each edge-case text appended twice."""
    output_dir = str(tmp_path_factory.mktemp("extended"))
    edge_cases = ODD_TEXTS * 2
    ids = range(-len(edge_cases), 0)
    extra_data = {
        "documents": {"doc_id": ids, "text": edge_cases},
        "pages": {"page_id": ids, "html": edge_cases},
    }
    for name, columns in extra_data.items():
        tables = [pq.read_table(table_path(data_dir, name)), pa.table(columns)]
        pq.write_table(
            pa.concat_tables(tables, promote_options="default"),
            table_path(output_dir, name),
        )
    return output_dir


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_equivalent_sql(spark, extended_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(table_path(extended_dir, name)).create_view(name)
        assert_same_rows(
            query(spark, extended_dir), pa.table(connection.sql(SQL_BY_QUERY[query]))
        )
