"""Tests for detecting benchmark contamination in documents, using synthetic items and answers."""

from difflib import SequenceMatcher
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from flaresight.llm.decontamination import (
    WordPattern,
    decontaminate,
    find_leaks,
    flag_leaks,
)
from flaresight.llm.latent_index import (
    TermSpace,
    extract_normalized_words,
    compute_right_singular_vectors,
)
from flaresight.llm.queries import benchmark_leaks
from flaresight.sources.tables import local_table
from tests.brute_force import read_table_rows
from tests.llm.corpus import ODD_TEXTS, replace_random_words, random_text, table

ITEMS_SCHEMA = "item_id bigint, text string, answer string"


@given(st.lists(st.integers(0, 3)), st.lists(st.integers(0, 4)))
def test_bit_parallel_comparisons_match_reference_implementations(left, right):
    lcs_lengths = np.zeros((len(left) + 1, len(right) + 1), dtype=int)
    for row, left_word in enumerate(left):
        for column, right_word in enumerate(right):
            matched = lcs_lengths[row, column] + (left_word == right_word)
            skipped = max(lcs_lengths[row + 1, column], lcs_lengths[row, column + 1])
            lcs_lengths[row + 1, column + 1] = max(matched, skipped)
    assert WordPattern(left).common_subsequence(right) == lcs_lengths[-1, -1]
    longest_match = SequenceMatcher(
        None, left, right, autojunk=False
    ).find_longest_match()
    assert WordPattern(left).longest_run(right) == longest_match.size


def test_randomized_svd_approximates_exact_singular_values(spark):
    rng = Random(0)
    topics = [random_text(rng, 12) for _ in range(6)]
    words = extract_normalized_words(
        pa.array([replace_random_words(rng, rng.choice(topics), 2) for _ in range(200)])
    )
    space = TermSpace.of(words, np.ones(2**20, dtype=np.float32))
    terms = space.passages(words, 12, 0).terms
    terms_df = local_table(
        spark, [(row, 1.0) for row in terms], "terms array<int>, weight float"
    )
    basis = compute_right_singular_vectors(
        terms_df.repartition(3), space, rank=6, seed=0
    )
    matrix = space.times(terms, np.eye(space.columns, dtype=np.float32))
    expected = np.linalg.svd(matrix, compute_uv=False)[:6]
    assert np.linalg.norm(matrix @ basis, axis=0) == pytest.approx(expected, rel=0.01)


def test_detects_copies_paraphrases_and_fragments_with_answers(spark):
    def pad(passage: str, max_prefix_words: int = 80) -> str:
        return f"{random_text(rng, rng.randrange(max_prefix_words))} {passage} {random_text(rng, 40)}"

    rng = Random(1)
    items = [
        (i, random_text(rng, 30), random_text(rng, 3, "qa qe qi qo")) for i in range(60)
    ]
    fragment = " ".join(items[3][1].split()[-12:])
    leaked = {
        0: pad(items[0][1], 30_000),
        1: pad(items[1][1].upper().replace(" ", ", ")),
        2: pad(" ".join(items[2][1].split()[5:20])),
        3: pad(f"{fragment}? {items[3][2]}"),
    }
    paraphrased = {
        item_id: pad(replace_random_words(rng, text, 6))
        for item_id, text, _ in items[10:]
    }
    shuffled = " ".join(rng.sample(items[4][1].split(), 30))
    clean = [pad(fragment), pad(shuffled), *ODD_TEXTS, *(pad("") for _ in range(100))]
    rows = [
        *leaked.items(),
        *paraphrased.items(),
        *enumerate(clean, 100),
        *[(None, leaked[1])] * 2,
    ]
    docs = table(spark, rows)
    edge_case_items = [items[0], (None, None, None), (70, "", None), (71, "one", None)]
    benchmark = local_table(spark, items + edge_case_items, ITEMS_SCHEMA)

    flagged = flag_leaks(docs, find_leaks(docs, benchmark, block_bytes=8_000)).collect()
    assert len(flagged) == len(rows)
    matches = {row.doc_id: row.item_id for row in flagged if row.contaminated}
    assert matches.pop(None) == 1 and all(
        doc_id == item_id for doc_id, item_id in matches.items()
    )
    assert matches.keys() >= leaked.keys()
    assert len(matches.keys() & paraphrased.keys()) >= 0.95 * len(paraphrased)


def test_empty_tables(spark):
    docs = table(spark, [(1, "a b"), (1, "a b")])
    item = (1, random_text(Random(2), 20), None)
    assert (
        decontaminate(docs, local_table(spark, [], ITEMS_SCHEMA)).collect()
        == docs.collect()
    )
    assert (
        decontaminate(
            table(spark, []), local_table(spark, [item], ITEMS_SCHEMA)
        ).count()
        == 0
    )


def test_sample_data_leaks_match_substring_search(spark, large_dir):
    items = [
        item["text"].lower().rstrip(".")
        for item in read_table_rows(large_dir, "benchmark")
    ]
    texts = {
        doc["doc_id"]: doc["text"].lower()
        for doc in read_table_rows(large_dir, "documents")
    }
    expected = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    actual = {
        row.doc_id
        for row in benchmark_leaks(spark, large_dir).collect()
        if row.contaminated
    }
    assert len(expected) > 100 and actual == expected
