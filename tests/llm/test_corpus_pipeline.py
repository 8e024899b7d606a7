"""End-to-end tests for the corpus pipeline, running each stage on the previous stage's output."""

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from flaresight.sources.scratch import materialize
from flaresight.sources.tables import local_table, table_path
from tests.llm.corpus import replace_random_words, random_text, table

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
BENCHMARK_TEXT = random_text(Random(9), 25)


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = local_table(
        spark, [(0, BENCHMARK_TEXT)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(table_path(str(tmp_path), "benchmark"))
    return str(tmp_path)


def test_each_stage_outputs_expected_documents(spark, folder):
    rng = Random(0)
    clean = {doc_id: random_text(rng, 100) for doc_id in [*range(39), None]}
    non_alphabetic = {50: None, 51: "", 52: "123 456"}
    duplicates = {60: clean[0], 61: replace_random_words(rng, clean[1], 1)}
    contaminated = {70: f"{random_text(rng, 20_000)} {BENCHMARK_TEXT}"}
    texts = [
        *(clean | non_alphabetic | duplicates | contaminated).items(),
        (2, clean[2]),
    ]
    rows = [
        (
            doc_id,
            text,
            "xx" if doc_id else None,
            None if doc_id in range(8) else "big",
            None,
        )
        for doc_id, text in texts
    ]
    rows.append((80, random_text(rng, 100, "да ни ко"), None, "big", None))

    docs_df = table(spark, rows, DOCS_SCHEMA)
    columns, id_counts_by_stage = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, folder))
        id_counts_by_stage.append(
            Counter(row.doc_id for row in docs_df.select("doc_id").collect())
        )

    language_filtered, deduplicated, decontaminated, mixed, written = id_counts_by_stage
    assert language_filtered == Counter([*clean, *duplicates, *contaminated, 2])
    assert deduplicated == Counter([*clean, *contaminated])
    assert decontaminated == Counter([*clean])
    assert [mixed[doc_id] for doc_id in range(8)] == [3] * 8 and mixed.total() == len(
        clean
    )
    assert written == mixed


def test_empty_input_produces_empty_output(spark, folder):
    local_table(spark, [], DOCS_SCHEMA).write.parquet(table_path(folder, "documents"))
    assert corpus_pipeline.run_pipeline(spark, folder).count() == 0
