"""Check that every corpus query returns one row per input row, including on edge-case tables."""

from concurrent.futures import ThreadPoolExecutor
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from flaresight.llm import queries
from flaresight.sources.tables import as_arrow_schema, table_path
from tests.llm.corpus import CLASHING_NAMES, ODD_TEXTS, random_text

PAGE_QUERIES = (queries.archived_pages, queries.url_verdicts)
DOCUMENT_QUERIES = (
    queries.near_duplicates,
    queries.benchmark_leaks,
    queries.toxicity_scores,
    queries.repeated_passages,
    queries.token_offsets,
    queries.quality_verdicts,
    queries.document_languages,
    queries.source_mix,
)
TEXTS = [*ODD_TEXTS, random_text(Random(0), 40)]
TABLES = {
    "documents": (
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
        [
            *((i // 2, text, "xx", "web", 1) for i, text in enumerate(TEXTS)),
            (None,) * 5,
        ],
    ),
    "pages": (
        "page_id bigint, url string, html string",
        [*((i // 2, text, text) for i, text in enumerate(TEXTS)), (None,) * 3],
    ),
    "labels": (
        "doc_id bigint, quality int, toxic int",
        [(0, 0, 1), (3, 1, None), (None, None, 0)],
    ),
    "benchmark": ("item_id bigint, text string", [(None, text) for text in TEXTS]),
}


@pytest.mark.parametrize("copies", [0, 2])
def test_handles_nulls_duplicates_column_collisions_and_empty_input(
    spark, tmp_path, copies
):
    for name, (schema, rows) in TABLES.items():
        arrow_schema = as_arrow_schema(schema)
        records = [dict(zip(arrow_schema.names, row)) for row in rows] * copies
        table = pa.Table.from_pylist(records, arrow_schema)
        for extra_column in [
            *CLASHING_NAMES,
            "held_out",
            "name",
            "n_words",
            "verdict",
            "kept",
            "target",
        ]:
            table = table.append_column(
                extra_column, pa.array([[1]] * len(table), pa.list_(pa.int32()))
            )
        pq.write_table(table, table_path(str(tmp_path), name))

    def collect_sorted_ids(query) -> list:
        return query(spark, str(tmp_path)).toArrow().column(0).sort().to_pylist()

    expected = [row_id for row_id in (0, 1, 2, 3) for _ in range(2 * copies)] + [
        None
    ] * copies
    with ThreadPoolExecutor(4) as pool:
        assert (
            list(pool.map(collect_sorted_ids, [*DOCUMENT_QUERIES, *PAGE_QUERIES]))
            == [expected] * 10
        )
