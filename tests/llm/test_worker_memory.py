"""Check that Python workers use bounded memory and release it after each task."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa

from flaresight.llm import frames, token_files


def test_task_releases_memory_after_last_batch(monkeypatch):
    events = []
    monkeypatch.setattr(frames, "release_memory", lambda: events.append("released"))
    for batch in frames.releasing(iter)([1, 2]):
        events.append(batch)
    assert events == [1, 2, "released"]


def test_batch_is_split_into_one_megabyte_slices():
    batch = pa.record_batch({"text": ["x" * 1024] * 4096})
    assert [len(chunk) for chunk in frames.slices([batch])] == [1024] * 4


def test_word_cache_handles_hash_collisions():
    cache = token_files._WordTokenCache()
    hashes = np.array([7, 7], dtype=np.uint64)
    cache.add(pa.array([" one"]), hashes[:1], pa.array([b"ab"], pa.large_binary()))
    assert cache.find(pa.array([" two", " one"]), hashes).tolist() == [-1, 1]


def test_token_ids_are_correct_before_and_after_word_cache_fills(monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED_WORDS", 150)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(
        encoding="utf-8"
    )
    encoder = token_files.TextEncoder(tokenizer_json, "<u2", by_word=True)
    for start in (0, 50, 100, 150, 0):
        text = " ".join(f"wörd{i}" for i in range(start, start + 100)) + " \n"
        expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(pa.array([text]))[0].tolist() == expected
    assert len(encoder.known.words) < 200
