"""Score texts for toxicity after normalizing obfuscated spellings used to evade filters.

Texts are first normalized by ``deobfuscation``. A few words can make a text of any length toxic, so
the model is sparse: it learns *cues*, the words and prefixes significantly overrepresented in toxic
examples, and a small logistic regression maps the cues found in a text to a probability.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flaresight.llm.arrays import to_list_array, counts_to_offsets, run_offsets, mix64
from flaresight.llm.deobfuscation import CharacterModel, fit_character_model
from flaresight.llm.frames import sample_labelled_documents, map_slices, map_text_column
from flaresight.llm.spans import LETTERS, Spans
from flaresight.models.optimize import newton
from flaresight.sources.scratch import materialize, scratch_scope

# Lengths, in bytes, of the word prefixes considered as cues.
STEM_LENGTHS = range(4, 9)
# Per-text caps on the occurrences counted for a single word and for all words sharing a prefix.
MAX_WORD_USES, MAX_USES = 2, 8
# Minimum number of toxic examples containing a cue, and minimum share of its occurrences in them.
MIN_EXAMPLES, MIN_PRECISION = 3, 0.6
# Margin by which a cue's log-likelihood ratio must exceed the log of the example count. The log
# term corrects for multiple comparisons: more examples mean more words that could pass by chance.
MIN_EVIDENCE = 7.5
# Size, in words, of the sliding window that groups cues into a passage, regardless of text length.
PASSAGE_WORDS = 200
MAX_CUES = 20_000
# MinHash count and shingle size in words. Examples sharing any MinHash value are near-duplicates.
SIGNATURES, SIGNATURE_WORDS = 4, 8
PENALTY = 0.1


def _extract_candidate_cues(words: Spans) -> np.ndarray:
    """Return one row per word with its hash and prefixes, using 0 where the word is too short."""
    prefixes = [
        words.leading(words.starts, size) * (words.lengths >= size)
        for size in STEM_LENGTHS
    ]
    return np.column_stack([words.hashes, *prefixes]).view(np.int64)


def _compute_minhash_signatures(texts: Spans) -> pa.Array:
    """Return each text's MinHash signature, which is empty for texts shorter than one shingle."""
    words = texts.words(LETTERS)
    starts = words.window_starts(SIGNATURE_WORDS)
    hashes = words.window_hashes(starts, SIGNATURE_WORDS)
    text_starts = run_offsets(words.owners[starts])[:-1]
    minhashes = [
        np.minimum.reduceat(mix64(hashes + seed), text_starts)
        for seed in range(SIGNATURES)
    ]
    offsets = SIGNATURES * counts_to_offsets(words.counts >= SIGNATURE_WORDS)
    return to_list_array(np.column_stack(minhashes).ravel().view(np.int64), offsets)


def _drop_near_duplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop near-duplicates so rare words in a frequently copied toxic text do not become cues."""
    signatures = examples.select(
        "doc_id", "label", F.explode("signatures").alias("signature")
    )
    min_ids = signatures.groupBy("label", "signature").agg(
        F.min("doc_id").alias("first")
    )
    duplicates = (
        signatures.join(min_ids, ["label", "signature"])
        .where("doc_id > first")
        .select("doc_id")
    )
    return examples.join(F.broadcast(materialize(duplicates)), "doc_id", "anti")


def _count_cues(examples: pa.RecordBatch) -> list:
    """Count toxic texts, toxic occurrences and total occurrences per candidate cue in a batch."""
    words = Spans.of_texts(examples["text"]).words(LETTERS)
    vocab, word_ids = words.distinct()
    pair_keys, word_counts = np.unique(
        word_ids * len(examples) + words.owners, return_counts=True
    )
    (word_ids, text_ids), word_counts = np.divmod(
        pair_keys, len(examples)
    ), word_counts.clip(max=MAX_WORD_USES)
    is_toxic = examples["label"].to_numpy(zero_copy_only=False)
    results = []
    for candidates in _extract_candidate_cues(vocab).T:
        cue_ids, cues = pd.factorize(candidates)
        pair_ids, pair_keys = pd.factorize(cue_ids[word_ids] * len(examples) + text_ids)
        pair_cue_ids, toxic_mask = (
            pair_keys // len(examples),
            is_toxic[pair_keys % len(examples)],
        )
        freqs = np.bincount(pair_ids, word_counts).clip(max=MAX_USES)
        counts = [
            np.bincount(pair_cue_ids, weights, len(cues))
            for weights in (toxic_mask, freqs * toxic_mask, freqs)
        ]
        results.append(
            np.vstack([cues, np.array(counts, dtype=np.int64)])[:, cues != 0]
        )
    return list(np.hstack(results))


@dataclass(frozen=True)
class Lexicon:
    """Toxicity cues and their weights. Cues that are rarer in non-toxic examples weigh more."""

    cues: np.ndarray
    weights: np.ndarray

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.cues)

    def evidence(self, texts: Spans) -> np.ndarray:
        """Return features per text: an intercept and log1p of max cue, max passage and total weight."""
        words = texts.words(LETTERS)
        vocab, word_ids = words.distinct()
        candidates = _extract_candidate_cues(vocab)
        cue_ids = self._index.get_indexer(candidates.ravel()).reshape(candidates.shape)
        weights = np.append(self.weights, 0)[cue_ids].max(axis=1)[word_ids]
        hits = np.flatnonzero(weights)
        weights = weights[hits]
        text_ids = np.searchsorted(words.offsets, hits, "right") - 1
        window_ends = np.searchsorted(
            hits, np.minimum(hits + PASSAGE_WORDS, words.offsets[text_ids + 1])
        )
        prefix_sums = np.cumulative_sum(weights, include_initial=True)
        max_cue_weight, max_passage_weight, total_weight = features = np.zeros(
            (3, len(texts))
        )
        np.maximum.at(max_cue_weight, text_ids, weights)
        np.maximum.at(
            max_passage_weight, text_ids, prefix_sums[window_ends] - prefix_sums[:-1]
        )
        np.add.at(total_weight, text_ids, weights)
        return np.column_stack([np.ones(len(texts)), *np.log1p(features)])


def _fit_lexicon(examples: DataFrame) -> Lexicon:
    num_toxic, num_examples = examples.agg(F.count_if("label"), F.count("*")).first()
    base_rate = (num_toxic + 0.5) / (num_examples + 1)
    count_columns = ("toxic_texts", "toxic_uses", "uses")
    schema = ", ".join(f"{name} bigint" for name in ("cue", *count_columns))
    partial_counts = map_slices(examples.select("label", "text"), _count_cues, schema)
    counts = partial_counts.groupBy("cue").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )

    toxic_freq = F.col("toxic_uses")
    non_toxic_freq = F.col("uses") - F.col("toxic_uses")
    log_likelihood_ratio = sum(
        freq
        * (F.log(F.greatest(freq, F.lit(1)) / F.col("uses")) - math.log(expected_rate))
        for freq, expected_rate in (
            (toxic_freq, base_rate),
            (non_toxic_freq, 1 - base_rate),
        )
    )
    precision = toxic_freq / (F.col("uses") + 1)
    cues = (
        counts.where(F.col("toxic_texts") >= MIN_EXAMPLES)
        .where(precision >= max(MIN_PRECISION, base_rate))
        .where(log_likelihood_ratio >= MIN_EVIDENCE + math.log1p(num_examples))
        .orderBy(log_likelihood_ratio.desc(), "cue")
        .limit(MAX_CUES)
        .select("cue", (-F.log1p(-precision)).alias("weight"))
        .toArrow()
    )
    # Quantize weights to 1/1024 so sums are exact and a score is independent of the rest of its batch.
    return Lexicon(
        cues["cue"].to_numpy(), np.round(cues["weight"].to_numpy() * 1024) / 1024
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_coefficients(examples: DataFrame, lexicon: Lexicon) -> np.ndarray:
    """Fit an L2-regularized logistic regression of the label on the lexicon features."""

    def extract_features(batch: pa.RecordBatch) -> list:
        return [
            batch["doc_id"],
            batch["label"],
            *lexicon.evidence(Spans.of_texts(batch["text"])).T,
        ]

    schema = "doc_id bigint, label boolean, one double, most double, worst double, total double"
    train_pdf = (
        map_slices(examples, extract_features, schema)
        .toArrow()
        .sort_by("doc_id")
        .to_pandas()
    )
    labels = train_pdf["label"].to_numpy(float)
    features = train_pdf.iloc[:, 2:].to_numpy(float)

    def evaluate_objective(points: np.ndarray, _) -> tuple[np.ndarray, ...]:
        (coefs,) = points
        logits = features @ coefs
        probs = _sigmoid(logits)
        loss = (
            np.logaddexp(0, logits) - labels * logits
        ).sum() + PENALTY * coefs @ coefs / 2
        gradient = features.T @ (probs - labels) + PENALTY * coefs
        hessian = (features.T * probs * (1 - probs)) @ features + PENALTY * np.eye(
            len(coefs)
        )
        return np.array([loss]), gradient[None], hessian[None]

    return newton(
        evaluate_objective,
        np.zeros((1, features.shape[1])),
        max_iter=50,
        tolerance=1e-9,
    )[0][0]


@dataclass(frozen=True)
class ToxicityModel:
    """Classifier that deobfuscates text, matches lexicon cues and applies logistic regression."""

    characters: CharacterModel
    lexicon: Lexicon
    coefficients: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        features = self.lexicon.evidence(self.characters.restore(texts))
        return pa.array(_sigmoid(features @ self.coefficients))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> ToxicityModel:
    """Fit a character model on all ``docs`` and a classifier on ``labels`` (``doc_id``, ``toxic``).

    At most ``max_examples`` labelled documents are sampled by a hash of their id. Null labels are
    ignored, and an id with conflicting labels counts as toxic. With no examples, every score is 0.5.
    """
    character_model = fit_character_model(docs)

    def preprocess(batch: pa.RecordBatch) -> list:
        deobfuscated = character_model.restore(batch["text"])
        return [
            batch["doc_id"],
            batch["label"],
            deobfuscated.strings(),
            _compute_minhash_signatures(deobfuscated),
        ]

    sample = sample_labelled_documents(docs, labels, "toxic", max_examples)
    schema = "doc_id bigint, label boolean, text string, signatures array<bigint>"
    with scratch_scope(docs.sparkSession):
        examples = _drop_near_duplicate_examples(
            materialize(map_slices(sample, preprocess, schema))
        )
        lexicon = _fit_lexicon(examples)
        return ToxicityModel(
            character_model, lexicon, _fit_coefficients(examples, lexicon)
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add ``score``, based only on the full ``text``, and ``predicted`` (1 if ``score >= threshold``).

    All rows are kept, including duplicates. Null or empty text gets the same score as any text
    without cues. Existing ``score`` and ``predicted`` columns are overwritten.
    """
    scored = docs.withColumn("score", map_text_column(model.scores, "double"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
