"""Tests for text deobfuscation and toxicity scoring. The toxic examples are synthetic."""

import math
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from flaresight.llm.arrays import counts_to_offsets
from flaresight.llm.queries import toxicity_scores
from flaresight.llm.toxicity import fit_toxicity, score_toxicity
from flaresight.sources.tables import local_table, table_path
from tests.llm.corpus import ODD_TEXTS, random_text, table

INSULTS = ["idiot", "stupid", "loser", "worthless"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng, rows = Random(0), []
    for doc_id in range(400):
        insults = rng.choices(INSULTS, k=3) if doc_id % 5 == 0 else []
        rows.append((doc_id, " ".join([random_text(rng, 60), "a good book", *insults])))
    rows += [
        (doc_id, f"{rows[0][1]} harmless {doc_id}") for doc_id in range(400, 600, 5)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows] + [
        (None, 1),
        (1, None),
        (0, 0),
    ]
    docs = table(spark, [*rows, rows[1], *((None, text) for text in ODD_TEXTS)])
    return fit_toxicity(docs, local_table(spark, labels, LABELS_SCHEMA))


def test_restores_obfuscated_words_and_preserves_plain_text(model):
    cases = {
        "You 1D10T, $tup!d l0$3r!!": "you idiot, stupid loser!!",
        "such i d i o t. s.t.u.p.i.d l-o-s-e-r": "such idiot. stupid loser",
        "stuuuuupid wooorthlesssss id*ot": "stupid worthless idiot",
        "a good book, 2017: +1 555-0100 é": "a good book, 2017: +1 555-0100 é",
        "": "",
    }
    assert model.characters.restore(pa.array(cases)).strings().to_pylist() == list(
        cases.values()
    )


def test_viterbi_matches_brute_force(model):
    def score_path(arcs) -> float:
        history, total = 0, -costs[list(arcs)].sum()
        for symbol in [*symbols[list(arcs)].tolist(), 0]:
            transition = np.array([history], np.uint64), np.array([symbol])
            total += model.characters.log_probabilities(*transition)[0]
            history = (
                history
                if symbol < 0
                else (history << 16 | symbol) % 2**64 * (symbol > 0)
            )
        return total

    rng = np.random.default_rng(0)
    offsets = counts_to_offsets([6, 1, 4])
    symbols = rng.choice([-1, 0, *b"idotl"], size=3 * offsets[-1])
    costs = rng.random(len(symbols)) * 6
    arc_offsets = np.arange(0, len(symbols) + 1, 3)
    best_path = model.characters.best_path(offsets, arc_offsets, symbols, costs)
    for start, end in zip(offsets, offsets[1:]):
        all_paths = product(
            *(range(3 * position, 3 * position + 3) for position in range(start, end))
        )
        assert score_path(best_path[start:end]) == pytest.approx(
            max(map(score_path, all_paths))
        )


def test_detects_obfuscated_insults_in_short_and_long_texts(spark, model):
    rng = Random(1)
    obfuscated = ["1d10t and $tup1d", "l o s e r, w0rthl3ss", "iiidiooot stuuupid"]
    toxic = [
        f"{random_text(rng, length)} {words}"
        for words in obfuscated
        for length in (20, 20_000)
    ]
    clean = [random_text(rng, 20_000), "harmless " * 5, *ODD_TEXTS]
    rows = [(None, text) for text in [*toxic, *clean]] * 2
    scored = score_toxicity(table(spark, rows), model).collect()
    assert len(scored) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.text in toxic) for row in scored
    )


def test_empty_training_set(spark):
    untrained = fit_toxicity(table(spark, []), local_table(spark, [], LABELS_SCHEMA))
    assert score_toxicity(table(spark, []), untrained).count() == 0
    (row,) = score_toxicity(table(spark, [(1, "idiot")]), untrained).collect()
    assert math.isclose(row.score, 0.5) and row.predicted == 0


def test_recall_and_precision_on_held_out_documents(spark, large_dir):
    labels = spark.read.parquet(table_path(large_dir, "labels"))
    scored = (
        toxicity_scores(spark, large_dir)
        .where("held_out")
        .join(labels, "doc_id")
        .toPandas()
    )
    true_positives = (scored.toxic & scored.predicted).sum()
    assert (
        true_positives / scored.toxic.sum() > 0.9
        and true_positives / scored.predicted.sum() > 0.95
    )
