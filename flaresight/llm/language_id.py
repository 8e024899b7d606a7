"""Language identification with unigram models that marginalise over all segmentations of a text.

All languages share a fixed, public vocabulary of byte-level tokens (pieces), each language with its
own token probabilities. A text's likelihood under a language is summed over all tokenisations using
the forward algorithm. The probabilities are fitted by expectation-maximisation (Kudo, 2018).

Texts are lower-cased and split into runs of letters, each prefixed with a space. Tokens never cross
run boundaries, so each distinct run is scored once per batch, and training only needs run counts
per language.

A uniform background model competes with the trained languages and represents all unseen ones. A
text that matches no trained language therefore gets a low score, even for its closest match.
"""

import base64
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flaresight.llm.frames import map_slices, slices, aggregate_array, map_text_column
from flaresight.llm.spans import LETTERS, Spans
from flaresight.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"
# Longer runs are split into chunks of this many bytes so that their likelihoods fit in a double.
MAX_RUN_LENGTH = 63
# Probability mass spread uniformly over the vocabulary to cover tokens unseen in a language.
SMOOTHING = 1e-3
# Prior odds that a text is in none of the trained languages.
UNKNOWN_ODDS = 1e-3

# Per-byte likelihood scale factor that prevents underflow. It is the same for all languages.
_BYTE_SCALE = 5e3
_LANGUAGE_BATCH_SIZE = 8
_LETTER = r"\pL"


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level token trie. Edge ``i`` is ``256 * parent + byte`` and leads to node ``i + 1``."""

    edges: np.ndarray
    piece_at_node: np.ndarray
    piece_lengths: np.ndarray

    @classmethod
    def of(cls, tokens: list[bytes]) -> "Vocabulary":
        """Build from ``tokens`` in order, appending missing single bytes to cover any text."""
        tokens = list(
            dict.fromkeys(filter(None, tokens + [bytes([byte]) for byte in range(256)]))
        )
        nodes, terminal_nodes = {}, []
        for token in tokens:
            node = 0
            for byte in token:
                node = nodes.setdefault(256 * node + byte, len(nodes) + 1)
            terminal_nodes.append(node)
        token_at_node = np.full(len(nodes) + 1, -1, dtype=np.int32)
        token_at_node[terminal_nodes] = np.arange(len(tokens))
        return cls(
            np.array(list(nodes)),
            token_at_node,
            np.array([len(token) for token in tokens]),
        )

    @classmethod
    def from_rank_file(cls, path: str) -> "Vocabulary":
        """Load a tiktoken file, which has one base64-encoded token and its rank per line."""
        lines = Path(path).read_bytes().splitlines()
        return cls.of([base64.b64decode(line.partition(b" ")[0]) for line in lines])

    @cached_property
    def edge_index(self) -> pd.Index:
        """Hash index for looking up trie edges."""
        return pd.Index(self.edges)


class Lattice:
    """A segmentation lattice with arcs ``(start, end, run_ids, token_ids)`` sorted by start.

    Runs are sorted by descending length, so those that reach a byte position always form a prefix.
    """

    def __init__(self, runs: Spans, vocabulary: Vocabulary):
        self.order = np.argsort(-runs.lengths.astype(np.int8), kind="stable")
        starts = runs.starts[self.order] - 1
        lengths = runs.lengths[self.order] + 1
        self.reaching = np.bincount(lengths, minlength=1)[::-1].cumsum()[::-1]
        columns = [
            runs.data[starts[:count] + pos]
            for pos, count in enumerate(self.reaching[1:])
        ]
        columns[:1] = [np.full(len(runs), ord(" "))]
        self.arcs = []
        for start, count in enumerate(self.reaching[1:]):
            active_runs = np.arange(count)
            nodes = np.zeros(count, dtype=np.int64)
            for end, column in enumerate(columns[start:], start + 1):
                if not (n_active := np.searchsorted(active_runs, len(column))):
                    break
                edges = 256 * nodes[:n_active] + column[active_runs[:n_active]]
                nodes = vocabulary.edge_index.get_indexer(edges) + 1
                in_trie = np.flatnonzero(nodes)
                active_runs = active_runs[in_trie]
                nodes = nodes[in_trie]
                token_ids = vocabulary.piece_at_node[nodes]
                matches = np.flatnonzero(token_ids >= 0)
                self.arcs.append((start, end, active_runs[matches], token_ids[matches]))

    def _forward(self, weight_fn, models: int) -> tuple[list[np.ndarray], np.ndarray]:
        """Run the forward pass, returning total path weights at each position and each run's end."""
        forward = [np.zeros((count, models)) for count in self.reaching]
        forward[0] += 1
        for start, end, run_ids, token_ids in self.arcs:
            incoming = forward[start].take(run_ids, axis=0) * weight_fn(
                run_ids, token_ids
            )
            forward[end][run_ids] = incoming + forward[end].take(run_ids, axis=0)
        totals = forward[0].copy()
        for position_sums in forward:
            totals[: len(position_sums)] = position_sums
        return forward, totals

    def log_likelihoods(self, weights: np.ndarray) -> np.ndarray:
        """Return each run's marginal log-likelihood under each column of token weights."""
        _, totals = self._forward(
            lambda _, token_ids: weights.take(token_ids, axis=0), weights.shape[1]
        )
        in_input_order = np.empty_like(totals)
        in_input_order[self.order] = np.log(totals)
        return in_input_order

    def add_expected_uses(
        self,
        token_counts: np.ndarray,
        weights: np.ndarray,
        lang_ids: np.ndarray,
        run_counts: np.ndarray,
    ) -> None:
        """Accumulate expected token counts under each run's language, weighted by ``run_counts``."""
        lang_ids = lang_ids[self.order]
        forward, totals = self._forward(
            lambda run_ids, token_ids: weights[token_ids, lang_ids[run_ids], None],
            models=1,
        )
        scale = run_counts[self.order] / totals[:, 0]
        backward = [scale[:count].copy() for count in self.reaching]
        for position_sums, n_longer in zip(backward, self.reaching[1:]):
            position_sums[:n_longer] = 0
        for start, end, run_ids, token_ids in reversed(self.arcs):
            flat_idx = token_ids * weights.shape[1] + lang_ids[run_ids]
            outgoing = weights.ravel()[flat_idx] * backward[end][run_ids]
            backward[start][run_ids] += outgoing
            np.add.at(
                token_counts.ravel(), flat_idx, forward[start][run_ids, 0] * outgoing
            )


def _extract_letter_runs(texts: pa.Array) -> Spans:
    return Spans.of_texts(pc.utf8_lower(texts)).words(LETTERS).cut(MAX_RUN_LENGTH)


@dataclass(frozen=True)
class LanguageModel:
    """Language priors and unigram ``probabilities``, with a row per token and column per language."""

    vocabulary: Vocabulary
    languages: list[str]
    log_priors: np.ndarray
    probabilities: np.ndarray

    @property
    def _scales(self) -> np.ndarray:
        return _BYTE_SCALE ** np.minimum(
            self.vocabulary.piece_lengths[:, None], MAX_RUN_LENGTH + 1
        )

    @property
    def weights(self) -> np.ndarray:
        """Token probabilities, rescaled according to token length to prevent underflow."""
        return self.probabilities * self._scales

    def log_posteriors(self, texts: pa.Array) -> np.ndarray:
        """Return log posteriors per text and language. The background model has the remaining mass."""
        weights = np.hstack([self.weights, self._scales / len(self.probabilities)])
        runs = _extract_letter_runs(texts)
        distinct_runs, codes = runs.distinct()
        lattice = Lattice(distinct_runs, self.vocabulary)
        scores = []
        for start in range(0, weights.shape[1], _LANGUAGE_BATCH_SIZE):
            batch_weights = np.ascontiguousarray(
                weights[:, start : start + _LANGUAGE_BATCH_SIZE]
            )
            for run_scores in lattice.log_likelihoods(batch_weights).T:
                scores.append(
                    np.bincount(runs.owners, run_scores.take(codes), len(texts))
                )
        unknown_log_prior = np.logaddexp.reduce(self.log_priors) + np.log(UNKNOWN_ODDS)
        scores = np.column_stack(scores) + np.append(self.log_priors, unknown_log_prior)
        return scores[:, :-1] - np.logaddexp.reduce(scores, axis=1, keepdims=True)

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the most likely language and its probability for each text."""
        labels = np.full(len(texts), UNDETERMINED, dtype=object)
        scores = np.zeros(len(texts))
        valid_idx = pc.indices_nonzero(
            pc.match_substring_regex(texts, _LETTER)
        ).to_numpy()
        if self.languages and valid_idx.size:
            log_probs = self.log_posteriors(texts.take(valid_idx))
            labels[valid_idx] = np.array(self.languages, dtype=object)[
                log_probs.argmax(axis=1)
            ]
            scores[valid_idx] = np.exp(log_probs.max(axis=1))
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])

    def prediction(self, text_col: str = "text") -> Column:
        """Return a struct column of ``lang_pred`` and ``score`` for ``text_col``."""
        return map_text_column(
            self.predict, "struct<lang_pred: string, score: double>", text_col
        )


def _count_runs(examples: pa.RecordBatch) -> list:
    """Count occurrences of each (language, letter run) pair in a batch."""
    runs = _extract_letter_runs(examples["text"])
    languages = examples["lang"].dictionary_encode()
    distinct_runs, codes = runs.distinct()
    n_langs = len(languages.dictionary)
    pair_ids, pair_keys = pd.factorize(
        codes * n_langs + languages.indices.to_numpy()[runs.owners]
    )
    run_bytes = distinct_runs.take(pair_keys // n_langs).strings(pa.binary())
    return [
        languages.dictionary.take(pair_keys % n_langs),
        run_bytes,
        np.bincount(pair_ids),
    ]


def _run_em_step(model: LanguageModel, run_counts: DataFrame) -> LanguageModel:
    """Run one expectation-maximisation step for all languages."""

    def accumulate_counts(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        lang_ids = pc.index_in(batch["lang"], pa.array(model.languages)).to_numpy()
        lattice = Lattice(Spans.of_texts(batch["run"]), model.vocabulary)
        lattice.add_expected_uses(counts, weights, lang_ids, batch["uses"].to_numpy())

    weights = model.weights
    counts = aggregate_array(
        run_counts, accumulate_counts, weights.shape, cut=partial(slices, column="run")
    )
    probabilities = (1 - SMOOTHING) * counts / counts.sum(axis=0) + SMOOTHING / len(
        counts
    )
    return LanguageModel(
        model.vocabulary, model.languages, model.log_priors, probabilities
    )


def fit_language_model(
    examples: DataFrame,
    vocabulary: Vocabulary,
    iterations: int = 3,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit a model on the full ``text`` of every row with a ``lang``, including duplicate rows.

    Rows with no language or no letters are ignored. Model size grows with the number of languages,
    so exceeding ``max_languages`` raises ``ValueError``.
    """
    labelled_df = examples.select(
        F.col("text").cast("string"), F.col("lang").cast("string")
    ).dropna()
    batch_counts = map_slices(
        labelled_df, _count_runs, "lang string, run binary, uses bigint"
    )
    with scratch_scope(examples.sparkSession):
        run_counts = materialize(
            batch_counts.groupBy("lang", "run").agg(F.sum("uses").alias("uses"))
        )
        lang_totals = dict(
            sorted(run_counts.groupBy("lang").sum("uses").take(max_languages + 1))
        )
        if len(lang_totals) > max_languages:
            raise ValueError(f"The examples have more than {max_languages} languages")
        vocab_size = len(vocabulary.piece_lengths)
        uniform = np.full((vocab_size, len(lang_totals)), 1 / vocab_size)
        model = LanguageModel(
            vocabulary, list(lang_totals), np.log(list(lang_totals.values())), uniform
        )
        for _ in range(iterations if lang_totals else 0):
            model = _run_em_step(model, run_counts)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score`` to every row, based only on ``text``.

    Null texts and texts without letters get ``und`` and 0, as do all texts if the model has no
    languages. A text that matches no trained language gets the closest one with a score near 0.
    Ties go to the first language in model order. Existing columns with either name are overwritten.
    """
    fields = {name: F.col("lang_pred")[name] for name in ("lang_pred", "score")}
    return docs.withColumn("lang_pred", model.prediction()).withColumns(fields)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: any) with at least ``min_score``.

    Rows are returned unchanged. Null texts and texts without letters are dropped. If ``languages``
    is None and the model has no trained languages to score against, all other rows are kept.
    """
    if languages is None and not model.languages:
        return docs.where(F.col("text").rlike(_LETTER))
    scored_df = docs.select(
        F.struct("*").alias("row"), model.prediction().alias("found")
    )
    is_allowed = F.col("found.lang_pred").isin(
        model.languages if languages is None else languages
    )
    return scored_df.where(is_allowed & (F.col("found.score") >= min_score)).select(
        "row.*"
    )
