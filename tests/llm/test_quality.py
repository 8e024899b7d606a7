"""Test line labelling against brute force and the base quality rules against a Python reference."""

from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from flaresight.llm.arrays import counts_to_offsets
from flaresight.llm.line_crf import LinearChainCRF
from flaresight.llm.quality import fit_line_labeller, evaluate_quality
from flaresight.llm.queries import quality_verdicts, read_corpus_table
from tests.brute_force import read_table_rows
from tests.llm.corpus import ODD_TEXTS, random_text, table, split_words

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def base_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(5)
    }
    n_symbols, n_dup_lines = sum(map((text or "").count, "#*$%&|<>")), len(lines) - len(
        set(lines)
    )
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
    )


@pytest.fixture(scope="module")
def labeller(spark, large_dir):
    docs, labels = (
        read_corpus_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    return fit_line_labeller(docs, labels.filter("doc_id % 2 = 0"))


def test_crf_decoding_loss_and_gradient_match_brute_force():
    def score_labels(start: int, labels: tuple) -> float:
        emission_score = features[start : start + len(labels)] @ model.weights @ labels
        return emission_score + sum(
            model.transitions[pair] for pair in zip(labels, labels[1:])
        )

    rng = np.random.default_rng(0)
    offsets = counts_to_offsets([5, 1, 7, 2])
    features = rng.normal(size=(offsets[-1], 3))
    params = rng.normal(size=7)
    model = LinearChainCRF(params[:3], params[3:].reshape(2, 2))
    decoded = model.decode(features, offsets)
    expected_loss = 0
    for start, end in zip(offsets, offsets[1:]):
        scores = {
            labels: score_labels(start, labels)
            for labels in product((0, 1), repeat=end - start)
        }
        assert tuple(decoded[start:end]) == max(scores, key=scores.get)
        expected_loss += np.logaddexp.reduce(list(scores.values())) - max(
            scores.values()
        )

    loss, gradient = model.loss(features, offsets, decoded)
    perturbed_models = [
        LinearChainCRF(p[:3], p[3:].reshape(2, 2)) for p in params + 1e-6 * np.eye(7)
    ]
    numerical_gradient = [
        (crf.loss(features, offsets, decoded)[0] - loss) / 1e-6
        for crf in perturbed_models
    ]
    assert loss == pytest.approx(expected_loss) and gradient == pytest.approx(
        numerical_gradient, abs=1e-4
    )


def test_base_counts_match_reference_on_edge_cases(spark, labeller):
    rng = Random(0)
    noise = ["".join(rng.choices("ab#é \n\r", k=200)) for _ in range(100)]
    texts = [
        *ODD_TEXTS,
        "a\n \n \na\na \na",
        "a b c d e " * 2,
        random_text(rng, 30_000),
        *noise,
    ]
    quality_df = evaluate_quality(
        table(spark, [(None, text) for text in texts * 2]), labeller
    )
    assert sorted(quality_df.select(*BASE_COLUMNS).collect()) == sorted(
        map(base_counts, texts * 2)
    )


def test_detects_and_removes_boilerplate_lines(spark, labeller):
    rng = Random(1)
    first, second = (f"{random_text(rng, 40).capitalize()}." for _ in range(2))
    menu = [" | ".join(random_text(rng, 8).split()) for _ in range(3)]
    rows = [(1, "\n".join([*menu[:2], "", first, second])), (2, "\n".join(menu))]
    page, menu_only = sorted(evaluate_quality(table(spark, rows), labeller).collect())
    assert page.kept and (page.boilerplate_lines, page.content) == (
        [0, 1],
        f"\n{first}\n{second}",
    )
    assert (menu_only.content, menu_only.base_failed, menu_only.kept) == (
        "",
        False,
        False,
    )


def test_held_out_predictions_match_labels(spark, large_dir, labeller):
    docs, labels = (
        read_corpus_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    quality_df = evaluate_quality(docs.filter("doc_id % 2 = 1"), labeller).join(
        labels, "doc_id"
    )
    retention_df = (
        quality_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(F.expr("avg(int(kept))"))
    )
    retention_by_label = dict(retention_df.collect())
    assert retention_by_label[0] < 0.02 and retention_by_label[1] > 0.99


def test_empty_training_set_falls_back_to_base_rules(spark):
    untrained = fit_line_labeller(
        table(spark, []), table(spark, [], "doc_id long, quality int")
    )
    assert evaluate_quality(table(spark, []), untrained).count() == 0
    assert (
        evaluate_quality(table(spark, [(1, "a | b | c | d | e | f")]), untrained)
        .first()
        .kept
    )


def test_base_counts_match_reference_on_sample_data(spark, data_dir):
    docs = read_table_rows(data_dir, "documents")
    actual = quality_verdicts(spark, data_dir).select("doc_id", *BASE_COLUMNS).collect()
    assert sorted(actual) == sorted(
        (doc["doc_id"], *base_counts(doc["text"])) for doc in docs
    )
