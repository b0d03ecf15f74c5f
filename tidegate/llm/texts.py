"""Store a batch of texts in one contiguous buffer for vectorized word tokenization and hashing."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidegate.llm.arrays import (
    GOLDEN_GAMMA,
    as_numpy,
    lengths_to_offsets,
    mix64,
    offsets_to_parent_indices,
    concat_ranges,
    reduce_lists,
    to_list_array,
    to_struct_array,
)


def build_byte_mask(pattern: bytes) -> bytes:
    """Build a 256-entry lookup table with 1 for bytes that match ``pattern`` and 0 otherwise."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NOT_SPACE = build_byte_mask(rb"[^\x20\x09-\x0D]")
NOT_LINE_END = build_byte_mask(rb"[^\r\n]")
# ASCII letters and digits, plus all non-ASCII characters.
ALPHANUMERIC = build_byte_mask(rb"[0-9A-Za-z\x80-\xFF]")

# Text spans as code point offsets and word offsets. Both are zero-based with an exclusive stop.
PASSAGES_TYPE = (
    "ARRAY<STRUCT<start: BIGINT, stop: BIGINT, start_word: BIGINT, stop_word: BIGINT>>"
)

_UTF8_CONTINUATION = build_byte_mask(rb"[\x80-\xBF]")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))


@dataclass(frozen=True)
class TextBuffer:
    """Concatenated UTF-8 texts. Text ``i``, including padding, is ``content[bounds[i]:bounds[i + 1]]``."""

    content: bytes
    bounds: np.ndarray

    @classmethod
    def of(
        cls, column: pa.Array, before: bytes = b"", after: bytes = b"\n"
    ) -> TextBuffer:
        """Build a buffer from an Arrow column, padding each text as given. Nulls are treated as empty."""
        padded = pc.binary_join_element_wise(
            before, column.cast(pa.binary()).fill_null(b""), after, b""
        )
        offsets = lengths_to_offsets(as_numpy(pc.binary_length(padded)))
        return cls(
            padded.buffers()[2][: offsets[-1]].to_pybytes() if offsets[-1] else b"",
            offsets,
        )

    @property
    def data(self) -> np.ndarray:
        """The content as a ``uint8`` array."""
        return np.frombuffer(self.content, np.uint8)

    def lower(self) -> TextBuffer:
        """Return a copy with ASCII letters lowercased."""
        return TextBuffer(self.content.lower(), self.bounds)

    def matches(self, byte_mask: bytes) -> np.ndarray:
        """Return a boolean array marking the bytes that match a mask from ``build_byte_mask``."""
        return np.frombuffer(self.content.translate(byte_mask), bool)

    def words(self, byte_mask: bytes = NOT_SPACE) -> WordSpans:
        """Tokenize into maximal runs of bytes matching ``byte_mask``, which must exclude the padding."""
        edges = np.flatnonzero(np.diff(self.matches(byte_mask), prepend=False))
        starts = edges[0::2].copy()
        stops = edges[1::2].copy()
        return WordSpans(self, starts, stops, np.searchsorted(starts, self.bounds))


@dataclass(frozen=True)
class WordSpans:
    """Byte ranges of all words in a batch of texts. Text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    texts: TextBuffer
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed in 8-byte chunks."""
        content = self.texts.content
        lengths = self.stops - self.starts
        uint64_view = np.ndarray(
            len(content) + 1, "<u8", content + bytes(8), strides=(1,)
        )
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)

        long_word_idx = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, extra_chunk_counts)
        offset = 8 * concat_ranges(1, extra_chunk_counts)
        chunks = (
            uint64_view[self.starts[word_idx] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offset, 8)]
        )
        hashes[long_word_idx] += reduce_lists(
            mix64(mix64(chunks) + offset.view(np.uint64)),
            lengths_to_offsets(extra_chunk_counts),
        )
        return mix64(hashes)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each ``width``-word sliding window within a text, and per-text offsets."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), lengths_to_offsets(counts)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start indices, widths and per-text offsets of word shingles.

        Like ``windows``, but a shorter text with at least one word yields a single shingle.
        """
        widths = np.minimum(self.counts, width)
        counts = np.where(widths > 0, self.counts - widths + 1, 0)
        return (
            concat_ranges(self.bounds[:-1], counts),
            np.repeat(widths, counts),
            lengths_to_offsets(counts),
        )

    def sequence_hashes(
        self, start_indices: np.ndarray, widths: np.ndarray | int
    ) -> np.ndarray:
        """Compute a 64-bit rolling hash of each word sequence, in constant time per sequence."""
        prefix_sums, inverse_powers = self._rolling_sums
        return mix64(
            (prefix_sums[start_indices + widths] - prefix_sums[start_indices])
            * inverse_powers[start_indices]
        )

    def covered(
        self, start_indices: np.ndarray, widths: np.ndarray | int
    ) -> np.ndarray:
        """Return a boolean mask of the words covered by at least one of the given sequences."""
        size = len(self.starts) + 1
        coverage = np.cumsum(
            np.bincount(start_indices, minlength=size)
            - np.bincount(start_indices + widths, minlength=size)
        )
        return coverage[:-1] > 0

    def stretches(self, word_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last word index of each contiguous span of selected words within a text."""
        continues_span = np.zeros(len(word_mask) + 1, bool)
        continues_span[1:-1] = word_mask[1:] & word_mask[:-1]
        continues_span[self.bounds] = False
        return np.flatnonzero(word_mask & ~continues_span[:-1]), np.flatnonzero(
            word_mask & ~continues_span[1:]
        )

    def passages(self, word_mask: np.ndarray) -> pa.ListArray:
        """Return the spans of selected words as ``PASSAGES_TYPE``, with offsets into the original texts."""
        first_word_idx, last_word_idx = self.stretches(word_mask)
        span_offsets = np.searchsorted(first_word_idx, self.bounds)
        text_idx = offsets_to_parent_indices(span_offsets)
        continuations = np.flatnonzero(self.texts.matches(_UTF8_CONTINUATION))
        byte_offsets = (
            self.texts.bounds[text_idx],
            self.starts[first_word_idx],
            self.stops[last_word_idx],
        )
        text_start, start, stop = (
            offsets - np.searchsorted(continuations, offsets)
            for offsets in byte_offsets
        )
        spans = to_struct_array(
            start=start - text_start,
            stop=stop - text_start,
            start_word=first_word_idx - self.bounds[text_idx],
            stop_word=last_word_idx + 1 - self.bounds[text_idx],
        )
        return to_list_array(spans, span_offsets)

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Return a buffer of all words, each followed by one space, and the word offsets into it."""
        lengths = self.stops + 1 - self.starts
        gaps = self.starts - np.concatenate([[0], self.stops + 1])[:-1]
        keep_mask = np.repeat(
            np.tile([False, True], len(lengths)),
            np.column_stack([gaps, lengths]).ravel(),
        )
        buffer = self.texts.data[: len(keep_mask)][keep_mask]
        offsets = lengths_to_offsets(lengths)
        buffer[offsets[1:] - 1] = ord(" ")
        return buffer.tobytes(), offsets

    @cached_property
    def _rolling_sums(self) -> tuple[np.ndarray, np.ndarray]:
        num_words = len(self.starts)
        prefix_sums = np.zeros(num_words + 1, np.uint64)
        np.cumsum(
            self.hashes * np.cumprod(np.full(num_words, GOLDEN_GAMMA)),
            out=prefix_sums[1:],
        )
        return prefix_sums, np.cumprod(np.full(num_words, _GOLDEN_GAMMA_INVERSE))
