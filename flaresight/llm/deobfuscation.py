"""Normalize leetspeak, spaced-out words and elongated letters with a noisy channel model.

Each input character has several candidate decodings: itself, a letter it resembles, or a deletion.
The candidates and their costs form one lattice per word. The Viterbi algorithm finds the path that
maximizes the log probability under a character language model of the corpus, minus the path cost.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flaresight.llm.arrays import (
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    run_offsets,
    run_start_mask,
    mix64,
    segment_sums,
    hash_to_bucket,
)
from flaresight.llm.frames import aggregate_array, map_text_column
from flaresight.llm.spans import LETTERS, Spans

# Digits and symbols, mapped to the letters they commonly replace.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "(": "c",
    "+": "t",
    "@": "a",
    "|": "il",
}
# Separators inserted to obfuscate a word, and the vowels an asterisk between letters may mask.
SPACERS, STARRED = " *-./_~", "aeiou"
# Lookalikes that are ordinary punctuation at a word boundary.
EDGE_SYMBOLS = "!("

# Channel model: the cost of each candidate, as a negative natural log probability.
LOOKALIKE_COST = 1.5
STARRED_COST = 2.5
SEPARATOR_DELETION_COST = 1.0
DOUBLE_LETTER_DELETION_COST = 7.0
ELONGATION_DELETION_COST = 0.7
SYMBOL_COST = 0.5
SYMBOL_IN_WORD_COST = 4.0

# Maximum number of preceding letters used to predict the next one, each packed into 16 bits.
CONTEXT_LENGTH = 4
TABLE_BITS = 22
# Pseudo-count given to the estimate from the next shorter context.
BACKOFF_WEIGHT = 4.0
# Longer words are decoded in chunks of this many characters.
MAX_LATTICE_LENGTH = 64

_NOTHING, _WORD_END = -1, 0
_SPACE = ord(" ")
# Byte length of a UTF-8 character, indexed by its leading byte.
_CHARACTER_BYTES = np.searchsorted([0, 0xC0, 0xE0, 0xF0], np.arange(256), "right")


def _ngram_buckets(
    contexts: np.ndarray, symbols: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return the hash buckets of the last ``length`` letters, alone and with the next symbol."""
    context_hash = mix64(
        (contexts & np.uint64(2 ** (16 * length) - 1)) * 11 + (length + 1)
    )
    ngram_hash = (context_hash ^ symbols.astype(np.uint64)) * 0xD6E8FEB86659FD93
    return hash_to_bucket(context_hash, TABLE_BITS), hash_to_bucket(
        ngram_hash, TABLE_BITS
    )


def _advance_contexts(contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    appended = contexts << 16 | symbols.astype(np.uint16)
    return np.where(symbols > 0, appended, np.where(symbols == _NOTHING, contexts, 0))


def _to_code_points(words: Spans) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all words, and the word offsets into them."""
    content = words.data[concat_ranges(words.starts, words.lengths)]
    characters = np.frombuffer(content.tobytes().decode().encode("utf-32-le"), "<i4")
    return characters, counts_to_offsets(
        segment_sums(content & 0xC0 != 0x80, counts_to_offsets(words.lengths))
    )


def _is_any(characters: np.ndarray, charset) -> np.ndarray:
    return np.isin(characters, [ord(char) for char in charset])


def _is_letter(characters: np.ndarray) -> np.ndarray:
    return (characters >= 128) | (characters >= ord("a")) & (characters <= ord("z"))


def _in_long_run(positions: np.ndarray) -> np.ndarray:
    """Return a mask of the ascending ``positions`` that are in a consecutive run of two or more."""
    run_lengths = np.diff(run_offsets(positions - np.arange(len(positions))))
    return np.repeat(run_lengths > 1, run_lengths)


def _add_ngram_counts(table: np.ndarray, docs: pa.RecordBatch) -> None:
    words, codes = Spans.of_texts(pc.utf8_lower(docs["text"])).words(LETTERS).distinct()
    characters, offsets = _to_code_points(words)
    symbols = np.insert(characters, offsets[1:], _WORD_END)
    lengths = np.diff(offsets) + 1
    positions = concat_ranges(0, lengths)
    counts = np.repeat(np.bincount(codes), lengths).astype(table.dtype)
    contexts = np.zeros(len(symbols), dtype=np.uint64)
    for lag in range(CONTEXT_LENGTH, 0, -1):
        contexts = contexts << 16 | (np.roll(symbols, lag) * (positions >= lag)).astype(
            np.uint16
        )
    for length in range(CONTEXT_LENGTH + 1):
        for buckets in _ngram_buckets(contexts, symbols, length):
            np.add.at(table, buckets, counts)


def _merge_spaced_letters(texts: Spans) -> Spans:
    """Split into words, merging runs of three or more single characters separated by one space."""
    words, data = texts.words(), texts.data
    extra_bytes = words.lengths - _CHARACTER_BYTES[data[words.starts]]
    single_chars = np.flatnonzero(extra_bytes[:-1] == 0)
    gaps = words.ends[single_chars]
    is_single_space = (words.starts[single_chars + 1] == gaps + 1) & (
        data[gaps] == _SPACE
    )
    ends_clause = (extra_bytes[single_chars + 1] == 1) & _is_any(
        data[words.ends[single_chars + 1] - 1], ".,!?"
    )
    to_merge = single_chars[
        is_single_space & ((extra_bytes[single_chars + 1] == 0) | ends_clause)
    ]
    to_merge = to_merge[_in_long_run(to_merge)]
    return texts.within(
        np.delete(words.starts, to_merge + 1), np.delete(words.ends, to_merge)
    )


def _generate_candidates(
    characters: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, list[tuple]]:
    """Return the cost of keeping each character, and edits as (positions, replacement, cost)."""
    is_letter = _is_letter(characters)
    letters_before = np.cumulative_sum(is_letter, include_initial=True)
    non_letters = np.flatnonzero(~is_letter)
    word_ids = np.searchsorted(offsets, non_letters, "right") - 1
    follows_letter = letters_before[non_letters] > letters_before[offsets[word_ids]]
    precedes_letter = (
        letters_before[non_letters] < letters_before[offsets[word_ids + 1]]
    )
    is_inner = (non_letters > offsets[word_ids]) & (
        non_letters < offsets[word_ids + 1] - 1
    )
    is_separator = _is_any(characters[non_letters], SPACERS)
    in_word = follows_letter | precedes_letter

    is_suspicious = follows_letter & precedes_letter & ~is_separator
    is_suspicious |= in_word & _is_any(
        characters[non_letters], LOOKALIKES.keys() - EDGE_SYMBOLS
    )
    costs = np.zeros(len(characters))
    costs[non_letters] = np.where(is_suspicious, SYMBOL_IN_WORD_COST, SYMBOL_COST)
    edits = [
        (
            non_letters[in_word & (characters[non_letters] == ord(symbol))],
            ord(letter),
            LOOKALIKE_COST,
        )
        for symbol, letters in LOOKALIKES.items()
        for letter in letters
    ]
    separators = non_letters[in_word & is_separator & is_inner]
    asterisks = separators[characters[separators] == ord("*")]
    asterisks = asterisks[is_letter[asterisks - 1] & is_letter[asterisks + 1]]
    edits.append((separators, _NOTHING, SEPARATOR_DELETION_COST))
    edits += [(asterisks, ord(vowel), STARRED_COST) for vowel in STARRED]

    can_be_letter = is_letter.copy()
    can_be_letter[non_letters] = in_word & _is_any(characters[non_letters], LOOKALIKES)
    repeats = np.flatnonzero(
        ~run_start_mask(characters, counts_to_segment_ids(np.diff(offsets)))
        & can_be_letter
    )
    is_elongation = _in_long_run(repeats)
    edits.append((repeats[is_elongation], _NOTHING, ELONGATION_DELETION_COST))
    edits.append((repeats[~is_elongation], _NOTHING, DOUBLE_LETTER_DELETION_COST))
    return costs, edits


@dataclass(frozen=True)
class CharacterModel:
    """Interpolated character 5-gram model backed by hashed ``counts`` of within-word n-grams."""

    counts: np.ndarray

    def log_probabilities(
        self, contexts: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return the log probability of each letter or word end given its context.

        Deletions and empty words have probability 1.
        """
        probs = np.full(len(symbols), 1 / 64, dtype=np.float32)
        for length in range(CONTEXT_LENGTH + 1):
            context_counts, ngram_counts = (
                self.counts[buckets]
                for buckets in _ngram_buckets(contexts, symbols, length)
            )
            ngram_counts = np.minimum(ngram_counts, context_counts)
            probs = (ngram_counts + BACKOFF_WEIGHT * probs) / (
                context_counts + BACKOFF_WEIGHT
            )
        is_certain = (symbols == _NOTHING) | (symbols == _WORD_END) & (contexts == 0)
        return np.where(is_certain, 0, np.log(np.maximum(probs, 1e-30)))

    def best_path(
        self,
        offsets: np.ndarray,
        arc_offsets: np.ndarray,
        symbols: np.ndarray,
        costs: np.ndarray,
    ) -> np.ndarray:
        """Run Viterbi decoding on a batch of lattices and return the arc chosen at each position.

        ``offsets`` groups positions by lattice, and ``arc_offsets`` groups arcs by position. A
        state holds the most recently decoded letters. Only the best path into each state is kept.
        """
        positions, ends = offsets[:-1], offsets[1:]
        states = np.zeros(len(positions), dtype=np.uint64)
        scores = np.zeros(len(positions))
        active, steps = np.arange(len(positions)), []
        while active.size:
            arc_starts = arc_offsets[positions[active]]
            arc_counts = arc_offsets[positions[active] + 1] - arc_starts
            parents = np.repeat(active, arc_counts)
            arcs = concat_ranges(arc_starts, arc_counts)
            positions = positions[parents] + 1
            ends = ends[parents]
            states = states[parents]
            scores = (
                scores[parents]
                + self.log_probabilities(states, symbols[arcs])
                - costs[arcs]
            )
            states = _advance_contexts(states, symbols[arcs])
            done = np.flatnonzero(positions == ends)
            scores[done] += self.log_probabilities(
                states[done], np.full(len(done), _WORD_END)
            )
            states[done] = 0

            order = np.lexsort((-scores, states, positions))
            best = order[run_start_mask(positions[order], states[order])]
            positions = positions[best]
            ends = ends[best]
            states = states[best]
            scores = scores[best]
            active = np.flatnonzero(positions < ends)
            steps.append(
                (
                    positions - 1,
                    arcs[best],
                    parents[best],
                    np.flatnonzero(positions == ends),
                )
            )

        path = np.empty(offsets[-1], dtype=np.int64)
        backpointers = active
        for positions, arcs, parents, finished in reversed(steps):
            backpointers = np.concatenate([backpointers, finished])
            path[positions[backpointers]] = arcs[backpointers]
            backpointers = parents[backpointers]
        return path

    def _decode(self, characters: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the best decoding of each character, searching only words with candidate edits."""
        costs, edits = _generate_candidates(characters, offsets)
        edit_positions, replacements, edit_costs = zip(*edits)
        sizes = list(map(len, edit_positions))
        edit_positions = np.concatenate(edit_positions)
        is_ambiguous = np.zeros(len(offsets) - 1, dtype=bool)
        is_ambiguous[np.searchsorted(offsets, edit_positions, "right") - 1] = True
        lengths = np.diff(offsets)[is_ambiguous]
        search_positions = concat_ranges(offsets[:-1][is_ambiguous], lengths)

        positions = np.concatenate([search_positions, edit_positions])
        order = np.argsort(positions, kind="stable")
        candidates = np.concatenate(
            [characters[search_positions], np.repeat(replacements, sizes)]
        )[order]
        costs = np.concatenate([costs[search_positions], np.repeat(edit_costs, sizes)])[
            order
        ]
        symbols = np.where(
            _is_letter(candidates) | (candidates == _NOTHING), candidates, _WORD_END
        )
        lattice_offsets = run_offsets(
            counts_to_segment_ids(lengths),
            concat_ranges(0, lengths) // MAX_LATTICE_LENGTH,
        )
        path = self.best_path(
            lattice_offsets, run_offsets(positions[order]), symbols, costs
        )

        decoded = characters.copy()
        decoded[search_positions] = candidates[path]
        return decoded

    def restore(self, texts: pa.Array) -> Spans:
        """Lowercase the texts and replace each word with its most likely decoding."""
        lowercased = Spans.of_texts(pc.utf8_lower(texts))
        words = _merge_spaced_letters(lowercased)
        distinct_words, codes = words.distinct()
        characters, offsets = _to_code_points(distinct_words)
        decoded = self._decode(characters, offsets)
        is_changed = segment_sums(decoded != characters, offsets) > 0
        corrections = {}
        for word_id in np.flatnonzero(is_changed).tolist():
            letters = decoded[offsets[word_id] : offsets[word_id + 1]]
            corrections[word_id] = (
                letters[letters != _NOTHING].tobytes().decode("utf-32-le").encode()
            )
        changed = np.flatnonzero(is_changed[codes])
        replacements = [corrections[word_id] for word_id in codes[changed].tolist()]
        return lowercased.spliced(
            words.starts[changed], words.ends[changed], replacements
        )

    def restored(self, text_col: str = "text") -> Column:
        """Apply :meth:`restore` to a column.

        Nulls become empty strings, and words without letters are left unchanged.
        """
        return map_text_column(
            lambda texts: self.restore(texts).strings(), "string", text_col
        )


def fit_character_model(docs: DataFrame) -> CharacterModel:
    """Fit the model by counting character n-grams in the full ``text`` of every row."""
    texts = docs.select(F.col("text").cast("string"))
    counts = aggregate_array(texts, _add_ngram_counts, (2**TABLE_BITS,), np.uint32)
    return CharacterModel(counts.astype(np.float32))
