"""Quality filtering: keep a document if enough of it is content rather than boilerplate.

A conditional random field labels the lines of a text as a sequence, so the same short line can be
content within prose and boilerplate within a menu. Features are structural, and the only lexical
one matches legal notices, so one model covers all languages with space-delimited words.
"""

from functools import cached_property
from string import ascii_uppercase, digits, whitespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flaresight.llm.arrays import (
    to_list_array,
    coverage_mask,
    counts_to_offsets,
    concat_ranges,
    run_offsets,
    mix64,
    segment_sums,
)
from flaresight.llm.frames import (
    select_id_and_text,
    sample_labelled_documents,
    map_slices,
)
from flaresight.llm.line_crf import LinearChainCRF, fit_linear_chain_crf
from flaresight.llm.spans import Spans, byte_class

RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,"
    " n_repeat_words bigint, content_share double, boilerplate_lines array<bigint>, content string"
)
REPEAT_WINDOW = 5
# Common phrases in licence notices and website boilerplate.
BOILERPLATE_PATTERN = (
    "all rights reserved|copyright|©|licen[sc]ed under|released under|privacy policy"
    "|terms of (use|service)|uses? cookies|enable javascript"
)
# Maximum lines per training chunk, and number of chunks per training sequence.
RUN_LINES, RUNS_PER_CHAIN = 4, 4
FEATURE_COUNT = 13

_SYMBOLS = byte_class(b"#*$%&|<>")
_CHARACTER_STARTS = byte_class(
    {*range(0x80), *range(0xC0, 0x100)} - set(whitespace.encode())
)
_CHARACTER_CLASSES = [
    byte_class(chars.encode()) for chars in (ascii_uppercase, digits, "!?", ".,;:")
]


class Lines:
    """The non-blank lines in a batch of texts, with their quality metrics."""

    def __init__(self, column: pa.Array):
        self.texts = Spans.of_texts(column)
        self.words = self.texts.words()
        newlines = np.flatnonzero(self.texts.data == ord("\n"))
        words_before = np.searchsorted(self.words.starts, newlines)
        nonblank = np.flatnonzero(np.diff(words_before))
        self.spans = self.texts.within(newlines[nonblank] + 1, newlines[nonblank + 1])
        self.numbers = (
            nonblank
            - np.searchsorted(newlines, self.texts.starts - 1)[self.spans.owners]
        )
        self.word_offsets = np.append(words_before[nonblank], len(self.words))
        self.word_counts = np.diff(self.word_offsets)
        self.strings = self.spans.strings()
        self.characters, self.symbols = self._count(_CHARACTER_STARTS), self._count(
            _SYMBOLS
        )

    def _count(self, char_class: bytes) -> np.ndarray:
        """Count the bytes in each line that match ``char_class``, which must exclude whitespace."""
        mask = self.texts.marks(char_class).view(np.uint8)
        return np.add.reduceat(mask, self.spans.starts, dtype=np.uint32).astype(
            np.int64
        )

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-line values for each text."""
        return segment_sums(values, self.spans.offsets)

    @cached_property
    def is_duplicate(self) -> np.ndarray:
        """Whether each line duplicates an earlier line in the same text."""
        codes = self.strings.dictionary_encode().indices.to_numpy()
        return pd.Series(self.spans.owners << 32 | codes).duplicated().to_numpy()

    @cached_property
    def is_notice(self) -> np.ndarray:
        """Whether each line is short and matches :data:`BOILERPLATE_PATTERN`."""
        notice_mask = np.zeros(len(self.spans), dtype=bool)
        is_short = self.word_counts <= 30
        matches = pc.match_substring_regex(
            self.strings.filter(is_short), BOILERPLATE_PATTERN, ignore_case=True
        )
        notice_mask[is_short] = matches.to_numpy(zero_copy_only=False)
        return notice_mask

    @cached_property
    def repeated_words(self) -> np.ndarray:
        """Number of words per line covered by an n-gram that repeats within the same text."""
        starts = self.words.window_starts(REPEAT_WINDOW)
        text_salts = mix64(np.arange(len(self.texts)))[self.words.owners[starts]]
        ngram_hashes = pd.Series(
            self.words.window_hashes(starts, REPEAT_WINDOW) + text_salts
        )
        repeated = starts[ngram_hashes.duplicated(keep=False).to_numpy()]
        return segment_sums(
            coverage_mask(len(self.words), repeated, REPEAT_WINDOW), self.word_offsets
        )

    def features(self) -> np.ndarray:
        """Return :data:`FEATURE_COUNT` features per line, each scaled to roughly [0, 1]."""
        hashes = self.words.hashes
        n_words = self.word_counts
        repeats_previous = hashes == np.roll(hashes, 1)
        repeats_previous[self.word_offsets[:-1]] = False
        last_bytes = self.texts.data[self.words.ends[self.word_offsets[1:] - 1] - 1]
        return np.column_stack(
            [
                np.ones(len(n_words)),
                np.log1p(np.minimum(n_words, 100)) / 4,
                np.minimum(self.characters / n_words, 30) / 10,
                self.symbols / (self.characters + 10),
                *(
                    self._count(char_class) / (self.characters + 10)
                    for char_class in _CHARACTER_CLASSES
                ),
                segment_sums(repeats_previous, self.word_offsets) / (n_words + 2),
                self.repeated_words / n_words,
                np.isin(last_bytes, list(b'.!?"')),
                self.is_duplicate,
                self.is_notice,
            ]
        )


def _build_training_sequences(examples: pa.RecordBatch) -> list:
    lines = Lines(examples["text"])
    text_idx = lines.spans.owners
    is_high_quality = examples["label"].to_numpy(zero_copy_only=False)[text_idx]
    offsets = run_offsets(text_idx, concat_ranges(0, lines.spans.counts) // RUN_LINES)
    return [
        examples["doc_id"].take(text_idx[offsets[:-1]]),
        lines.numbers[offsets[:-1]],
        to_list_array(lines.features().ravel(), offsets * FEATURE_COUNT),
        to_list_array(~is_high_quality | lines.is_duplicate | lines.is_notice, offsets),
    ]


def fit_line_labeller(
    docs: DataFrame, labels: DataFrame, max_examples: int = 3_000
) -> LinearChainCRF:
    """Fit a boilerplate (1) vs. content (0) line CRF from ``labels`` (``doc_id``, ``quality``).

    Training is weakly supervised: all lines of a quality-0 document are boilerplate, as are notices
    and duplicate lines in other documents. Real pages mix both classes, so training sequences
    concatenate short chunks of lines from different documents. At most ``max_examples`` documents
    and as many sequences are sampled by hash. With no examples, all lines are labelled as content.
    """
    chunks_df = map_slices(
        sample_labelled_documents(docs, labels, "quality", max_examples),
        _build_training_sequences,
        "doc_id bigint, line bigint, features array<double>, labels array<boolean>",
    )
    shuffled_df = chunks_df.orderBy(F.xxhash64("doc_id", "line"))
    sample = shuffled_df.limit(RUNS_PER_CHAIN * max_examples).toArrow()
    offsets = counts_to_offsets(pc.list_value_length(sample["labels"]).to_numpy())
    return fit_linear_chain_crf(
        pc.list_flatten(sample["features"]).to_numpy().reshape(-1, FEATURE_COUNT),
        np.append(offsets[:-1:RUNS_PER_CHAIN], offsets[-1]),
        pc.list_flatten(sample["labels"]).to_numpy().astype(np.int64),
    )


def evaluate_quality(
    docs: DataFrame,
    labeller: LinearChainCRF,
    min_content_share: float = 0.5,
    min_words: int = 10,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """Compute the :data:`RESULT_SCHEMA` metrics and ``base_failed`` and ``kept`` flags per row.

    ``word_chars`` counts code points in words, ``n_symbols`` the characters ``#*$%&|<>``,
    ``n_dup_lines`` non-blank lines that duplicate an earlier line, and ``n_repeat_words`` words in
    5-grams that repeat within the text. ``boilerplate_lines`` holds zero-based line numbers,
    ``content`` is the text without those lines, and ``content_share`` is the fraction of words left.

    A text fails the base rules if it has fewer than ``min_words`` words (including null or empty
    text) or more than ``max_repeat_percent`` percent repeated words. Otherwise it is kept if
    ``content_share`` is at least ``min_content_share``. Rows are evaluated independently without
    deduplication, and other columns are dropped.
    """

    def compute_metrics(batch: pa.RecordBatch) -> list:
        lines = Lines(batch["text"])
        spans, n_words = lines.spans, lines.words.counts
        labels = labeller.decode(lines.features(), spans.offsets)
        drop_idx = np.flatnonzero(labels)
        ends = np.minimum(
            spans.ends[drop_idx] + 1, lines.texts.ends[spans.owners[drop_idx]]
        )
        counts = (
            lines.characters,
            lines.symbols,
            lines.is_duplicate,
            lines.repeated_words,
        )
        return [
            batch["doc_id"],
            n_words,
            *map(lines.per_text, counts),
            lines.per_text(lines.word_counts * (1 - labels)) / np.maximum(n_words, 1),
            to_list_array(
                lines.numbers[drop_idx], np.searchsorted(drop_idx, spans.offsets)
            ),
            lines.texts.spliced(
                spans.starts[drop_idx], ends, [b""] * len(ends)
            ).strings(),
        ]

    too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    return (
        map_slices(select_id_and_text(docs), compute_metrics, RESULT_SCHEMA)
        .withColumn("base_failed", (F.col("n_words") < min_words) | too_repetitive)
        .withColumn(
            "kept",
            ~F.col("base_failed") & (F.col("content_share") >= min_content_share),
        )
    )
