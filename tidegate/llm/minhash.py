"""Shingle sets, MinHash signatures and parity bitmaps for text similarity search."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from tidegate.llm.arrays import (
    lengths_to_offsets,
    deduplicate_lists,
    mix64,
    offsets_to_parent_indices,
    run_start_mask,
    hash_to_range,
    to_list_array,
    to_struct_array,
)
from tidegate.llm.texts import TextBuffer

SKETCH_SCHEMA = "size BIGINT, digest BINARY, buckets ARRAY<BIGINT>"
PROFILE_SCHEMA = "size BIGINT, parity ARRAY<BIGINT>"

PARITY_BITS_PER_SHINGLE = 4


@dataclass(frozen=True)
class MinHash:
    """Similarity and locality-sensitive hashing (LSH) settings for near-duplicate detection.

    A text's shingle set holds its distinct n-grams of ``shingle_words`` words, as 64-bit hashes. Words are split
    on ASCII whitespace, with A-Z lowercased; a text with fewer words is one shingle. Two texts are
    near-duplicates if the Jaccard similarity of their sets is at least ``threshold``.

    A pair with similarity s shares no bucket with probability about (1 - s ** band_rows) ** bands. For the
    defaults that is 1e-7 at 0.8 and 1e-10 at 0.85. A lower threshold needs more bands or fewer rows per band.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_rows: int = 5

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_rows) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "sizes must be positive, and the threshold above 0 and at most 1"
            )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted distinct shingles as a flat array, with per-text offsets."""
        words = TextBuffer.of(texts).lower().words()
        starts, widths, offsets = words.shingles(self.shingle_words)
        return deduplicate_lists(words.sequence_hashes(starts, widths), offsets)[:2]

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one signature per set by one-permutation hashing with optimal densification (Shrivastava, 2017).

        The hash range is split into bins, and each bin keeps its minimum shingle hash. An empty bin copies the
        first non-empty bin in its own random probe sequence, which is the same for all sets.
        """
        n_bins = self.bands * self.band_rows
        flat_indices = offsets_to_parent_indices(offsets) * n_bins + hash_to_range(
            shingles, n_bins
        )
        min_indices = np.flatnonzero(run_start_mask(flat_indices))
        values = np.zeros((len(offsets) - 1, n_bins), np.uint64)
        filled = np.zeros(values.shape, bool)
        values.put(flat_indices[min_indices], shingles[min_indices])
        filled.put(flat_indices[min_indices], True)

        rows, empty_bins = np.nonzero(~filled & filled.any(axis=1, keepdims=True))
        for probe in self._donor_orders:
            if not len(rows):
                break
            source_bins = probe[empty_bins]
            found = filled[rows, source_bins]
            values[rows[found], empty_bins[found]] = values[
                rows[found], source_bins[found]
            ]
            rows = rows[~found]
            empty_bins = empty_bins[~found]
        return values

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return each shingle set's size, 128-bit content digest and one LSH bucket per band (``SKETCH_SCHEMA``)."""
        shingles, offsets = self.shingle_sets(texts)
        banded = self.signatures(shingles, offsets).reshape(
            len(texts), self.band_rows, self.bands
        )
        buckets = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.band_rows):
            buckets = mix64(buckets + banded[:, row])
        digests = [
            xxhash.xxh3_128_digest(shingles[start:stop])
            for start, stop in pairwise(offsets.tolist())
        ]
        return to_struct_array(
            size=np.diff(offsets),
            digest=pa.array(digests, pa.binary()),
            buckets=to_list_array(
                buckets.view(np.int64).ravel(), self.bands * np.arange(len(offsets))
            ),
        )

    def profile(self, texts: pa.Array) -> pa.StructArray:
        """Return each set's size and a parity bitmap in which every shingle flips one bit (``PROFILE_SCHEMA``).

        The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference, so
        pairs can be pruned with no false negatives. Widths are powers of two, so a wide bitmap can be XOR-folded
        to match a narrower one.
        """
        shingles, offsets = self.shingle_sets(texts)
        sizes = np.diff(offsets)
        text_indices = offsets_to_parent_indices(offsets)
        widths = 1 << np.ceil(
            np.log2(np.maximum(sizes * PARITY_BITS_PER_SHINGLE / 64, 1))
        ).astype(np.int64)
        bitmap_offsets = lengths_to_offsets(widths)
        parity = np.zeros(bitmap_offsets[-1], np.uint64)
        flat_indices = bitmap_offsets[text_indices] + (
            (shingles >> 6).view(np.int64) & (widths[text_indices] - 1)
        )
        np.bitwise_xor.at(parity, flat_indices, np.uint64(1) << (shingles & 63))
        return to_struct_array(
            size=sizes, parity=to_list_array(parity.view(np.int64), bitmap_offsets)
        )

    def are_similar(self, left: pa.Array, right: pa.Array) -> pa.BooleanArray:
        """Return whether the exact Jaccard similarity of each pair of texts meets the threshold."""
        sets = [
            np.split(shingles, offsets[1:])[:-1]
            for shingles, offsets in map(self.shingle_sets, (left, right))
        ]
        intersection_size = np.array(
            [len(np.intersect1d(*pair, assume_unique=True)) for pair in zip(*sets)],
            np.int64,
        )
        total_size = np.array(
            [len(left_set) + len(right_set) for left_set, right_set in zip(*sets)],
            np.int64,
        )
        return pa.array(
            (intersection_size > 0)
            & self.allows(total_size - 2 * intersection_size, total_size)
        )

    def allows(self, difference_size: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        """Return whether two sets meet the threshold, given their symmetric difference size and summed sizes."""
        numerator, denominator = self._ratio
        return difference_size * (denominator + numerator) <= total_size * (
            denominator - numerator
        )

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    @cached_property
    def _donor_orders(self) -> np.ndarray:
        n_bins = self.bands * self.band_rows
        return np.argsort(
            mix64(np.arange(n_bins * n_bins, dtype=np.uint64)).reshape(n_bins, n_bins),
            axis=0,
        )
