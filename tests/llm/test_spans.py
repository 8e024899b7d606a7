"""Test the shared span and DataFrame helpers against pure-Python references."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from flaresight.llm import frames
from flaresight.llm.spans import Spans
from tests.llm.corpus import split_words

PIECES = ["a", "b", "ab" * 4, "é" * 30, "\x00", " ", "\n", "\x0b", "\u00a0"]
TEXTS_STRATEGY = st.lists(st.none() | st.lists(st.sampled_from(PIECES)).map("".join))


@given(TEXTS_STRATEGY, st.integers(1, 4))
def test_window_hashes_are_equal_iff_words_are_equal(texts, width):
    words = Spans.of_texts(pa.array(texts, pa.string())).words()
    tokenized = [split_words(text) for text in texts]
    assert words.strings().to_pylist() == sum(tokenized, [])
    windows = [
        tuple(tokens[i : i + width])
        for tokens in tokenized
        for i in range(len(tokens) - width + 1)
    ]
    hashes = words.window_hashes(words.window_starts(width), width).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )

    shifted_words = Spans.of_texts(pa.array(["more words before", *texts])).words()
    shifted_hashes = shifted_words.window_hashes(words.window_starts(width) + 3, width)
    assert shifted_hashes.tolist() == hashes


@given(st.lists(st.integers(0, 5), min_size=1), st.integers(1, 7))
def test_groups_are_not_split_across_slices(keys, batch_size):
    table = pa.table({"key": sorted(keys), "text": ["x" * 2**20] * len(keys)})
    chunks = frames.group_slices(table.to_batches(batch_size), "key", "text")
    keys_per_chunk = [chunk["key"].to_pylist() for chunk in chunks]
    assert sum(keys_per_chunk, []) == sorted(keys)
    assert sum(len(set(chunk_keys)) for chunk_keys in keys_per_chunk) == len(set(keys))


@pytest.mark.parametrize("tasks_per_lane", [2, 256])
def test_aggregate_array_sums_across_all_tasks(spark, monkeypatch, tasks_per_lane):
    def accumulate_counts(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        np.add.at(acc.ravel(), batch["id"].to_numpy() % acc.size, 1)

    monkeypatch.setattr(frames, "TASKS_PER_LANE", tasks_per_lane)
    counts = frames.aggregate_array(
        spark.range(0, 90_000, 1, 5), accumulate_counts, (2, 20_000), np.uint32, iter
    )
    assert counts.ravel().tolist() == [3] * 10_000 + [2] * 30_000
