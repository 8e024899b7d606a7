"""Tests for language identification, using synthetic languages and brute-force segmentation."""

import math
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from flaresight.llm.language_id import (
    Lattice,
    Vocabulary,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from flaresight.llm.queries import (
    document_languages,
    load_multilingual_vocabulary,
    read_corpus_table,
)
from flaresight.llm.spans import Spans
from tests.llm.corpus import ODD_TEXTS, random_text, table

DOCS_SCHEMA = "doc_id bigint, text string, lang string"
SYLLABLES = {
    "aa": "ba de ki",
    "bb": "bi da ke",
    "cc": "schö grü",
    "dd": "да ни ко",
    "ee": "日本 語の 文字",
}


def segmentations(text: bytes, pieces: list[bytes]) -> list[list[int]]:
    if not text:
        return [[]]
    prefix_matches = [
        (i, text[len(piece) :])
        for i, piece in enumerate(pieces)
        if text.startswith(piece)
    ]
    return [
        [i, *suffix_ids]
        for i, suffix in prefix_matches
        for suffix_ids in segmentations(suffix, pieces)
    ]


def test_likelihoods_and_expected_counts_match_brute_force():
    pieces = [b" ", b"a", b"b", b" a", b"ab", b"bab", b"aaaa", b" abba"]
    words = [b"a", b"ababab", b"abba", b"aaaaab"]
    languages = [0, 1, 0, 1]
    counts = [3, 1, 2, 5]
    vocabulary = Vocabulary.of(pieces)
    weights = np.random.default_rng(0).random((len(vocabulary.piece_lengths), 2))
    lattice = Lattice(Spans.of_texts(pa.array(words)), vocabulary)
    actual, expected = np.zeros((2, *weights.shape))
    lattice.add_expected_uses(actual, weights, np.array(languages), np.array(counts))

    log_likelihoods = lattice.log_likelihoods(weights)
    for word, log_likelihood, language, count in zip(
        words, log_likelihoods, languages, counts
    ):
        paths = segmentations(b" " + word, pieces)
        path_probs = np.array([weights[path].prod(axis=0) for path in paths])
        assert log_likelihood == pytest.approx(np.log(path_probs.sum(axis=0)))
        for path, posterior in zip(
            paths, (path_probs / path_probs.sum(axis=0))[:, language]
        ):
            np.add.at(expected[:, language], path, count * posterior)
    assert actual == pytest.approx(expected)


def test_identifies_any_script_and_marks_texts_without_letters_undetermined(spark):
    rng = Random(0)
    examples = [
        (1, random_text(rng, 200, syllables), lang)
        for lang, syllables in SYLLABLES.items()
    ] * 2
    invalid_examples = [(None, None, "ff"), (2, "123", "gg"), (3, "unmarked", None)]
    model = fit_language_model(
        table(spark, examples + invalid_examples, DOCS_SCHEMA),
        load_multilingual_vocabulary(),
    )
    assert model.languages == list(SYLLABLES)

    cases = {
        random_text(rng, 8, syllables).upper(): lang
        for lang, syllables in SYLLABLES.items()
    }
    cases[random_text(rng, 20_000, SYLLABLES["ee"]).replace(" ", "")] = "ee"
    cases |= dict.fromkeys([*ODD_TEXTS[:3], "12 + 3 → \u00a0🌌"], "und")
    docs = table(spark, [(None, text, "zz") for text in cases], DOCS_SCHEMA)
    predictions = identify_languages(docs, model).collect()
    assert {row.text: row.lang_pred for row in predictions} == cases
    assert all(
        math.isclose(row.score, row.lang_pred != "und", abs_tol=0.01)
        for row in predictions
    )
    (retained_row,) = filter_by_language(docs, model, ["dd"]).collect()
    assert cases[retained_row.text] == "dd" and retained_row in docs.collect()


def test_rejects_languages_unseen_in_training(spark):
    rng = Random(1)
    examples = [
        (1, random_text(rng, 500, SYLLABLES[lang]), lang) for lang in ("aa", "cc")
    ]
    model = fit_language_model(
        table(spark, examples, DOCS_SCHEMA), load_multilingual_vocabulary()
    )
    known_lang_texts = [
        random_text(rng, length, SYLLABLES["aa"]) for length in (1, 5_000)
    ]
    known_lang_texts.append(
        f"{random_text(rng, 40, SYLLABLES['aa'])} {random_text(rng, 4, SYLLABLES['dd'])}"
    )
    quote = random_text(rng, 30, SYLLABLES["cc"])
    unknown_lang_texts = [
        f"{quote} {random_text(rng, 500, SYLLABLES[lang])}" for lang in ("dd", "ee")
    ]

    docs = table(spark, enumerate(known_lang_texts + unknown_lang_texts))
    assert {row.text for row in filter_by_language(docs, model).collect()} == set(
        known_lang_texts
    )
    rejected = [
        row
        for row in identify_languages(docs, model).collect()
        if row.text in unknown_lang_texts
    ]
    assert [(row.lang_pred, round(row.score, 6)) for row in rejected] == [("cc", 0)] * 2


def test_empty_training_set(spark):
    model = fit_language_model(table(spark, [], DOCS_SCHEMA), Vocabulary.of([]))
    (row,) = identify_languages(table(spark, [(1, "words")]), model).collect()
    assert (row.lang_pred, row.score) == ("und", 0.0)
    assert filter_by_language(table(spark, []), model).count() == 0
    docs = table(spark, enumerate(["wörter", None, "12 !!"]))
    assert [row.text for row in filter_by_language(docs, model).collect()] == ["wörter"]
    assert filter_by_language(docs, model, ["aa"]).count() == 0


def test_accuracy_on_held_out_documents(spark, data_dir):
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = (
        document_languages(spark, data_dir)
        .where("held_out")
        .join(docs, "doc_id")
        .toPandas()
    )
    assert (
        len(predictions) > 200
        and (predictions.lang == predictions.lang_pred).mean() > 0.98
    )
