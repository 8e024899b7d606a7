"""Words, lines and word windows of a batch of texts, stored as offsets into one UTF-8 buffer.

Avoiding a Python object per word lets a task process tens of megabytes per second.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from string import ascii_letters, digits, whitespace

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash

from flaresight.llm.arrays import (
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    mix64,
)


def byte_class(byte_values: Iterable[int]) -> bytes:
    """Build a ``bytes.translate`` table that maps ``byte_values`` to 1 and all other bytes to 0."""
    byte_values = set(byte_values)
    return bytes(value in byte_values for value in range(256))


NON_ASCII = bytes(range(128, 256))
NOT_SPACE = byte_class(set(range(256)) - set(whitespace.encode()))
LETTERS = byte_class(ascii_letters.encode() + NON_ASCII)
LETTERS_AND_DIGITS = byte_class((ascii_letters + digits).encode() + NON_ASCII)

_LOW_BYTES = np.array([256**count - 1 for count in range(9)], dtype=np.uint64)
_GOLDEN_RATIO = 0x9E3779B97F4A7C15
# Hashing is vectorized for spans up to this many bytes. The few longer ones are hashed in a loop.
_SHORT_SPAN = 48


@dataclass(frozen=True)
class Spans:
    """Ordered byte ranges ``raw[start:end]``. The spans of text ``i`` begin at ``offsets[i]``."""

    raw: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array) -> "Spans":
        """Create one span per text, empty for nulls. Newlines surround each text in the buffer."""
        parts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        bounds = counts_to_offsets([len(part) + 1 for part in parts])
        raw = b"\n".join([b"", *parts, b"\n" * 8])
        return cls(raw, bounds[:-1] + 1, bounds[1:], np.arange(len(parts) + 1))

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def data(self) -> np.ndarray:
        """The buffer as a ``uint8`` array."""
        return np.frombuffer(self.raw, np.uint8)

    @cached_property
    def lengths(self) -> np.ndarray:
        """The length of each span in bytes."""
        return self.ends - self.starts

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each span belongs to."""
        return counts_to_segment_ids(self.counts)

    def marks(self, class_table: bytes) -> np.ndarray:
        """Return a boolean mask of the buffer's bytes that belong to a :func:`byte_class`."""
        return np.frombuffer(self.raw.translate(class_table), bool)

    def within(self, starts: np.ndarray, ends: np.ndarray) -> "Spans":
        """Create sub-spans, grouped by the parent span in which each one starts."""
        offsets = np.append(np.searchsorted(starts, self.starts), len(starts))
        return Spans(self.raw, starts, ends, offsets)

    def words(self, class_table: bytes = NOT_SPACE) -> "Spans":
        """Tokenize whole-text spans into maximal runs of bytes from a :func:`byte_class`."""
        mask = self.marks(class_table)
        boundaries = np.flatnonzero(mask[1:] != mask[:-1])
        return self.within(boundaries[0::2] + 1, boundaries[1::2] + 1)

    def take(self, indexer: np.ndarray) -> "Spans":
        """Select spans by index or mask and group them as a single text."""
        starts = self.starts[indexer]
        return Spans(self.raw, starts, self.ends[indexer], np.array([0, len(starts)]))

    def cut(self, max_bytes: int) -> "Spans":
        """Split long spans into chunks of at most ``max_bytes`` bytes."""
        if self.lengths.max(initial=0) <= max_bytes:
            return self
        n_chunks = -(-self.lengths // max_bytes)
        starts = np.repeat(self.starts, n_chunks) + max_bytes * concat_ranges(
            0, n_chunks
        )
        ends = np.minimum(starts + max_bytes, np.repeat(self.ends, n_chunks))
        return Spans(self.raw, starts, ends, counts_to_offsets(n_chunks)[self.offsets])

    def leading(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Read up to eight bytes at each of ``starts`` as a little-endian ``uint64``."""
        unaligned = np.ndarray(len(self.raw) - 7, "<u8", self.raw, strides=1)
        return unaligned[starts] & _LOW_BYTES[np.minimum(lengths, 8)]

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each span's bytes."""
        starts, lengths = self.starts, self.lengths
        hashes = self.leading(starts, lengths) + lengths.view(np.uint64) * _GOLDEN_RATIO
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_SPAN, 8):
            chunks = self.leading(starts[pending] + offset, lengths[pending] - offset)
            hashes[pending] = mix64(hashes[pending]) + chunks
            pending = pending[lengths[pending] > offset + 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(self.raw[starts[i] : self.ends[i]])
        return mix64(hashes)

    def distinct(self) -> tuple["Spans", np.ndarray]:
        """Deduplicate spans by content. Return the unique spans and each span's index into them."""
        codes, unique_hashes = pd.factorize(self.hashes)
        unique_indices = np.empty(len(unique_hashes), dtype=np.int64)
        unique_indices[codes] = np.arange(len(codes))
        return self.take(unique_indices), codes

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` consecutive spans within a text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def window_hashes(
        self, starts: np.ndarray, widths: np.ndarray | int, seed: int = 0
    ):
        """Compute a 64-bit rolling hash of ``widths`` spans from each span index in ``starts``."""
        base = pow(_GOLDEN_RATIO, 2 * seed + 1, 2**64)
        powers = np.cumprod(np.full(len(self) + 1, base, dtype=np.uint64))
        prefix_sums = np.cumulative_sum(
            self.hashes * powers[:0:-1], include_initial=True
        )
        shifted = (prefix_sums[starts + widths] - prefix_sums[starts]) * powers[starts]
        return mix64(shifted * np.uint64(pow(base, -len(self), 2**64)))

    def strings(self, dtype: pa.DataType | None = None) -> pa.Array:
        """Convert the spans to an Arrow array of strings, or another ``dtype`` such as binary."""
        offsets = counts_to_offsets(self.lengths)
        if len(self) * 64 < offsets[-1]:
            bounds = zip(self.starts.tolist(), self.ends.tolist())
            content = b"".join([self.raw[start:end] for start, end in bounds])
        else:
            content = self.data[concat_ranges(self.starts, self.lengths)]
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
        column = pa.Array.from_buffers(pa.large_binary(), len(self), buffers)
        return column.cast(dtype or pa.string())

    def spliced(
        self, starts: np.ndarray, ends: np.ndarray, replacements: Sequence[bytes]
    ) -> "Spans":
        """Return whole-text spans with the sorted ranges from ``starts`` to ``ends`` replaced."""
        gaps = zip([0, *ends.tolist()], [*starts.tolist(), len(self.raw)])
        unchanged = (self.raw[start:end] for start, end in gaps)
        raw = b"".join(chain.from_iterable(zip(unchanged, [*replacements, b""])))
        shifts = counts_to_offsets(
            np.fromiter(map(len, replacements), np.int64) - (ends - starts)
        )
        bounds = (
            pos + shifts[np.searchsorted(starts, pos)]
            for pos in (self.starts, self.ends)
        )
        return Spans(raw, *bounds, self.offsets)
