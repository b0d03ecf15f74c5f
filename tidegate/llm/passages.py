"""Remove word sequences that occur earlier in the corpus, using a count-min sketch as a prefilter.

Most windows are unique, and grouping all of them would shuffle many times the corpus size. Instead:

1. Each block of documents builds a partial sketch of its windows. The sketch grows with the corpus, so it is
   sharded by hash and never held in full on one node. Each shard merges the partial sketches and reports which
   windows have an estimated count above 1. A count-min sketch never underestimates, so no duplicate is missed.
2. Only those candidate windows are grouped, by a 128-bit digest of their words, to find each first occurrence.

Each block deduplicates its windows locally before either step. This limits skew: even a passage that appears in
a third of all documents is sent to a shard only once per block.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64

from tidegate.llm.arrays import (
    as_numpy,
    lengths_to_offsets,
    flatten_list_array,
    mix64,
    reduce_lists,
    run_start_mask,
    hash_to_range,
    to_binary_array,
    to_list_array,
)
from tidegate.llm.columns import select_id_and_text, prepare_workers
from tidegate.llm.texts import PASSAGES_TYPE, TextBuffer, WordSpans

# These settings give a false positive rate of about 1% for unique windows.
SKETCH_DEPTH = 3
COUNTERS_PER_KEY = 4

_ROW_BYTES = 32
_SKETCH_SCHEMA = "shard BIGINT, block BIGINT, keys ARRAY<INT>, counts ARRAY<TINYINT>"
_ESTIMATE_SCHEMA = "shard BIGINT, block BIGINT, repeated ARRAY<BOOLEAN>"
_CANDIDATE_SCHEMA = "shard BIGINT, block BIGINT, digests ARRAY<BIGINT>, ids ARRAY<BIGINT>, windows ARRAY<INT>, suspects BINARY"
_RESOLUTION_SCHEMA = "block BIGINT, earliest ARRAY<INT>, suspects BINARY"
_RESULT_SCHEMA = (
    f"id BIGINT, text STRING, n_words BIGINT, n_removed BIGINT, removed {PASSAGES_TYPE}"
)


def remove_repeated_passages(
    documents: DataFrame,
    *,
    window: int = 20,
    block_bytes: int = 8 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's integer id, deduplicated text, ``n_words``, ``n_removed`` and ``removed`` passages.

    Words are split on ASCII whitespace and compared without normalization. A word and its trailing whitespace
    are removed if it is part of ``window`` consecutive words that also start at an earlier position: in a document
    with a smaller id, or earlier in the same document. Windows are matched on the input, before any removal.

    Null texts stay null, and texts shorter than a window are unchanged. Among rows with the same id, one is
    ordered first and the others count as later occurrences; null ids sort last. Other columns are ignored.

    A task processes about ``block_bytes`` of text, or a shard with an equivalent number of windows, and needs
    roughly 30 times that in memory. Larger blocks shuffle fewer, larger rows, so set it as high as executors allow.
    """
    if window < 1 or block_bytes < 1:
        raise ValueError("the window and the block size must be positive")
    spark = documents.sparkSession
    prepare_workers(spark)
    texts = select_id_and_text(documents, id_column, text_column)
    total_bytes = texts.selectExpr(
        f"zeroifnull(sum(octet_length(text))) + {_ROW_BYTES} * count(*)"
    ).first()[0]
    num_blocks = max(
        math.ceil(total_bytes / block_bytes), spark.sparkContext.defaultParallelism
    )
    deduplicator = _PassageDeduplicator(window, shards=num_blocks)
    blocks = texts.withColumn(
        "block", pmod(xxhash64("id", "text"), num_blocks)
    ).groupBy("block")

    def cogroup_with_blocks(
        df: DataFrame, func: Callable[[pa.Table, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        return blocks.cogroup(df.groupBy("block")).applyInArrow(
            lambda left, right: func(left, right), schema
        )

    sketches = blocks.applyInArrow(
        lambda rows: deduplicator.sketch(rows), _SKETCH_SCHEMA
    )
    estimates = sketches.groupBy("shard").applyInArrow(
        _merge_sketches, _ESTIMATE_SCHEMA
    )
    candidates = cogroup_with_blocks(estimates, deduplicator.claim, _CANDIDATE_SCHEMA)
    resolutions = candidates.groupBy("shard").applyInArrow(
        _resolve_earliest_occurrences, _RESOLUTION_SCHEMA
    )
    result = cogroup_with_blocks(resolutions, deduplicator.cut, _RESULT_SCHEMA)
    return result.toDF(id_column, text_column, *result.columns[2:])


def count_min_estimate(
    keys: np.ndarray, counts: np.ndarray, width: int, depth: int = SKETCH_DEPTH
) -> np.ndarray:
    """Add ``counts`` to a ``depth`` x ``width`` count-min sketch and return each key's estimated count."""
    estimates = np.full(len(keys), np.iinfo(np.uint32).max, np.uint32)
    counts = counts.astype(np.uint32)
    hashes = keys.astype(np.uint64)
    for _ in range(depth):
        hashes = mix64(hashes)
        indices = hash_to_range(hashes, width)
        counters = np.zeros(width, np.uint32)
        np.add.at(counters, indices, counts)
        np.minimum(estimates, counters[indices], out=estimates)
    return estimates


@dataclass(frozen=True)
class _DocumentBlock:
    """A block's documents sorted in corpus order, so window indices are stable across steps and task retries."""

    rows: pa.Table
    words: WordSpans
    firsts: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, window: int) -> _DocumentBlock:
        rows = rows.sort_by([("id", "ascending"), ("text", "ascending")])
        words = TextBuffer.of(rows["text"].combine_chunks()).words()
        return cls(rows, words, words.windows(window)[0])

    def addressed(self, shards: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Return the shuffle keys and list offsets that group values, already sorted by shard, into one row per shard."""
        starts = np.flatnonzero(run_start_mask(shards))
        shuffle_keys = {
            "shard": shards[starts],
            "block": np.full(len(starts), self.rows["block"][0].as_py()),
        }
        return shuffle_keys, np.append(starts, len(shards))


@dataclass(frozen=True)
class _PassageDeduplicator:
    window: int
    shards: int

    def sketch(self, rows: pa.Table) -> pa.Table:
        """Build the block's partial sketch in sparse form: its distinct keys, with counts capped at 2."""
        block = _DocumentBlock.of(rows, self.window)
        hashes, counts = np.unique(
            block.words.sequence_hashes(block.firsts, self.window), return_counts=True
        )
        shuffle_keys, offsets = block.addressed(hash_to_range(hashes, self.shards))
        keys = hashes.astype(np.uint32).view(np.int32)
        counts = np.minimum(counts, 2).astype(np.int8)
        return pa.table(
            {
                **shuffle_keys,
                "keys": to_list_array(keys, offsets),
                "counts": to_list_array(counts, offsets),
            }
        )

    def claim(self, rows: pa.Table, estimates: pa.Table) -> pa.Table:
        """Return the block's first occurrence of each candidate window, with the candidate bitmap in the first row."""
        block = _DocumentBlock.of(rows, self.window)
        _, key_indices = np.unique(
            block.words.sequence_hashes(block.firsts, self.window), return_inverse=True
        )
        is_candidate = flatten_list_array(estimates.sort_by("shard")["repeated"])[0][
            key_indices
        ]
        candidate_indices = np.flatnonzero(is_candidate)

        digests = self._digests(block.words, block.firsts[candidate_indices])
        first_indices = _first_occurrence_indices(digests)
        digests = digests[first_indices]
        window_indices = candidate_indices[first_indices]
        ids = as_numpy(block.rows["id"].fill_null(np.iinfo(np.int64).max))
        doc_indices = (
            np.searchsorted(block.words.bounds, block.firsts[window_indices], "right")
            - 1
        )

        shuffle_keys, offsets = block.addressed(
            hash_to_range(digests[:, 0], self.shards)
        )
        bitmaps = [
            np.packbits(is_candidate).tobytes() if row == 0 else None
            for row in range(len(offsets) - 1)
        ]
        candidate_columns = {
            "digests": to_list_array(digests.view(np.int64).ravel(), 2 * offsets),
            "ids": to_list_array(ids[doc_indices], offsets),
            "windows": to_list_array(window_indices.astype(np.int32), offsets),
            "suspects": pa.array(bitmaps, pa.binary()),
        }
        return pa.table(shuffle_keys | candidate_columns)

    def cut(self, rows: pa.Table, resolutions: pa.Table) -> pa.Table:
        """Remove every candidate window that is not the first occurrence in the corpus."""
        block = _DocumentBlock.of(rows, self.window)
        words, texts = block.words, block.words.texts
        is_duplicate = np.zeros(len(block.firsts), bool)
        for bitmap in resolutions["suspects"].drop_null().to_pylist():
            is_duplicate[:] = np.unpackbits(
                np.frombuffer(bitmap, np.uint8), count=len(is_duplicate)
            )
        is_duplicate[flatten_list_array(resolutions["earliest"])[0]] = False
        is_removed = words.covered(block.firsts[is_duplicate], self.window)

        first_words, last_words = words.stretches(is_removed)
        text_ends = texts.bounds[np.searchsorted(words.bounds, last_words, "right")]
        stops = np.minimum(
            np.append(words.starts, len(texts.content))[last_words + 1], text_ends
        )
        keep_mask = np.ones(len(texts.content), bool)
        keep_mask[texts.bounds[1:] - 1] = False
        for start, stop in zip(words.starts[first_words].tolist(), stops.tolist()):
            keep_mask[start:stop] = False
        lengths = [
            np.count_nonzero(doc_mask)
            for doc_mask in np.split(keep_mask, texts.bounds[1:-1])
        ]
        cleaned_texts = to_binary_array(
            texts.data[keep_mask], lengths_to_offsets(np.array(lengths))
        ).view(pa.string())
        return pa.table(
            {
                "id": block.rows["id"],
                "text": pc.if_else(block.rows["text"].is_valid(), cleaned_texts, None),
                "n_words": words.counts,
                "n_removed": reduce_lists(is_removed, words.bounds),
                "removed": words.passages(is_removed),
            }
        )

    def _digests(self, words: WordSpans, window_starts: np.ndarray) -> np.ndarray:
        joined_words, offsets = words.spaced()
        digests = bytearray()
        for start, stop in zip(
            memoryview(offsets[window_starts]),
            memoryview(offsets[window_starts + self.window]),
        ):
            digests += xxhash.xxh3_128_digest(joined_words[start:stop])
        return np.frombuffer(digests, np.uint64).reshape(-1, 2)


def _merge_sketches(sketches: pa.Table) -> pa.Table:
    (keys, offsets), (counts, _) = flatten_list_array(
        sketches["keys"]
    ), flatten_list_array(sketches["counts"])
    is_repeated = (
        count_min_estimate(keys, counts, width=COUNTERS_PER_KEY * len(keys)) > 1
    )
    return sketches.select(["shard", "block"]).append_column(
        "repeated", to_list_array(is_repeated, offsets)
    )


def _resolve_earliest_occurrences(candidates: pa.Table) -> pa.Table:
    candidates = candidates.sort_by("block")
    (ids, offsets), (windows, _) = flatten_list_array(
        candidates["ids"]
    ), flatten_list_array(candidates["windows"])
    digests = flatten_list_array(candidates["digests"])[0].reshape(-1, 2)
    id_order = np.argsort(ids, kind="stable")
    first_indices = np.sort(id_order[_first_occurrence_indices(digests[id_order])])
    earliest = to_list_array(
        windows[first_indices], np.searchsorted(first_indices, offsets)
    )
    return pa.table(
        {
            "block": candidates["block"],
            "earliest": earliest,
            "suspects": candidates["suspects"],
        }
    )


def _first_occurrence_indices(digests: np.ndarray) -> np.ndarray:
    """Return the index of each distinct digest's first occurrence, ordered by digest."""
    order = np.lexsort((digests[:, 1], digests[:, 0]))
    return order[run_start_mask(*digests[order].T)]
