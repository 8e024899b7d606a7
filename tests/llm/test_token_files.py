"""Compare token files with the result of tokenizing each text individually."""

import os
import zlib
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flaresight.llm.queries import token_offsets
from flaresight.llm.token_files import TextEncoder, read_token_files, write_token_files
from tests.brute_force import read_table_rows
from tests.llm.corpus import ODD_TEXTS, sort_in_corpus_order, random_text, table

PIECES = [
    *"a1é.' \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000語🌌",
    "'s",
    "the",
    "<|endoftext|>",
]


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_text(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(
        Path(tokenizer_file()).read_text(encoding="utf-8"), "<u2", by_word=True
    )


@settings(max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(PIECES), max_size=30).map("".join), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    token_ids, offsets = encoder.encode(pa.array(texts))
    actual = [sequence.tolist() for sequence in np.split(token_ids, offsets[1:-1])]
    assert actual == [encode_text(encoder.tokenizer, text) for text in texts]


@pytest.mark.parametrize(
    "name, end_id", [("byte_bpe_50k.json", 0), ("word_bpe_49k.json", 70_000)]
)
def test_shards_contain_all_token_ids_in_order(spark, output, name, end_id):
    rng = Random(0)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    texts = [
        *ODD_TEXTS[:-1],
        random_text(rng, 30_000),
        *(random_text(rng, 9) for _ in range(40)),
    ]
    rows = [*enumerate(texts, -3), *[(2**62, "again")] * 20, (None, "without an id")]
    manifest = write_token_files(
        table(spark, rows), output, tokenizer_file(name), end_id
    )

    expected = [
        (doc_id, [*encode_text(tokenizer, text), end_id])
        for doc_id, text in sort_in_corpus_order(rows)
    ]
    stored_rows = sorted(
        read_token_files(spark, output).collect(), key=lambda row: row.start
    )
    assert [(row.doc_id, row.ids) for row in stored_rows] == expected
    shards = sorted(manifest.collect())
    token_ids = np.concatenate(
        [np.memmap(f"{output}/{s.shard}.tokens", s.dtype, "r") for s in shards]
    )
    assert len(shards) > 1 and token_ids.itemsize == (4 if end_id else 2)
    assert all(
        token_ids[row.start : row.start + row.n_tokens].tolist() == row.ids
        for row in stored_rows
    )
    with pytest.raises(FileExistsError):
        write_token_files(table(spark, rows), output, tokenizer_file(name), end_id)


def test_empty_input(spark, output):
    assert write_token_files(table(spark, []), output, tokenizer_file(), 0).count() == 0
    assert read_token_files(spark, output).count() == 0


def test_token_offsets_match_reference_on_sample_data(spark, data_dir, encoder):
    expected, start = [], 0
    for doc in sorted(
        read_table_rows(data_dir, "documents"), key=lambda doc: doc["doc_id"]
    ):
        token_ids = np.array([*encode_text(encoder.tokenizer, doc["text"]), 0], "<u4")
        expected.append((doc["doc_id"], start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
    assert sorted(token_offsets(spark, data_dir).collect()) == expected
