"""Detect benchmark contamination in a corpus with an Aho-Corasick automaton.

Benchmark items and documents share the same normalisation: A-Z is lowercased, and each run of non-alphanumeric
ASCII characters is collapsed to one space. Every item n-gram is added to the automaton with a space on each side,
so a single scan of a document finds all matches, on word boundaries only.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property
from itertools import chain
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, explode, expr, inline, lit, sha2

from tidegate.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    reduce_lists,
    to_list_array,
    to_struct_array,
)
from tidegate.llm.columns import (
    make_batch_udf,
    pack_columns,
    text_of,
    unpack_columns,
    with_struct_fields,
)
from tidegate.llm.texts import ALPHANUMERIC, PASSAGES_TYPE, TextBuffer, WordSpans
from tidegate.operators.frames import union_by_name
from tidegate.storage import materialize

_CONTAMINATION_SCHEMA = (
    f"n_words BIGINT, n_hit BIGINT, item_ids ARRAY<STRING>, passages {PASSAGES_TYPE}"
)

_MERGE_PASSAGES_SQL = f"""
aggregate(array_sort(flatten(collect_list(passages))), CAST(array() AS {PASSAGES_TYPE}), (joined, next) ->
    IF(next.start_word <= try_element_at(joined, -1).stop_word,
       array_append(slice(joined, 1, size(joined) - 1), named_struct(
           'start', element_at(joined, -1).start,
           'stop', greatest(element_at(joined, -1).stop, next.stop),
           'start_word', element_at(joined, -1).start_word,
           'stop_word', greatest(element_at(joined, -1).stop_word, next.stop_word))),
       array_append(joined, next)))
"""


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    item_column: str = "item_id",
    item_texts: Sequence[str] = ("text",),
    text_column: str = "text",
    automaton_bytes: int = 500_000,
) -> DataFrame:
    """Add benchmark overlap columns to every row, replacing existing columns with the same names.

    An n-gram is ``window`` consecutive words from one of an item's ``item_texts`` columns, such as its question
    or answer; a shorter text with at least one word is a single n-gram. A document word is matched if any n-gram
    match covers it. The added columns are ``n_words``, ``n_hit`` (the matched word count), ``item_ids`` (sorted
    distinct strings) and ``passages`` (the spans of matched words in the original text).

    Null document and item texts have no words. A null item id is reported as the empty string. Duplicate items
    count once, and duplicate documents each get a result.

    An automaton needs about 500 times as much memory as its items' text. A benchmark of up to ``automaton_bytes``
    is broadcast as one automaton, with no shuffle. A larger one is split into shards of that size, which are
    matched separately and merged to give the same result.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    spark = documents.sparkSession
    text = text_of(text_column)
    item_id = coalesce(text_of(item_column), lit(""))
    item_text = explode(array(*map(text_of, item_texts)))
    items = materialize(
        benchmark.select(item_id.alias("id"), item_text.alias("text"))
        .dropna()
        .distinct()
    )
    total_bytes = items.selectExpr(
        "zeroifnull(sum(octet_length(id) + octet_length(text)))"
    ).first()[0]
    n_shards = max(1, math.ceil(total_bytes / automaton_bytes))
    shards = [
        items.filter(f"pmod(xxhash64(*), {n_shards}) = {shard_id}")
        for shard_id in range(n_shards)
    ]
    scans = [
        make_batch_udf(
            spark,
            _BenchmarkMatcher(shard.toArrow(), window).scan,
            _CONTAMINATION_SCHEMA,
        )(text)
        for shard in shards
    ]
    if n_shards == 1:
        return with_struct_fields(documents, scans[0])

    digest = sha2(coalesce(text, lit("")), 256).alias("digest")
    merged_matches = (
        union_by_name([documents.select(digest, inline(array(scan))) for scan in scans])
        .distinct()
        .groupBy("digest", "n_words")
        .agg(
            expr(
                "array_sort(array_distinct(flatten(collect_list(item_ids)))) AS item_ids"
            ),
            expr(_MERGE_PASSAGES_SQL).alias("passages"),
        )
        .withColumn(
            "n_hit",
            expr(
                "aggregate(passages, 0L, (hit, each) -> hit + each.stop_word - each.start_word)"
            ),
        )
    )
    joined = pack_columns(documents, digest).join(materialize(merged_matches), "digest")
    return unpack_columns(joined, "n_words", "n_hit", "item_ids", "passages")


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, *, text_column: str = "text", **options
) -> DataFrame:
    """Return the rows with no benchmark matches, unchanged. ``options`` are passed to ``find_contamination``."""
    annotated = find_contamination(
        pack_columns(documents, text_of(text_column).alias("text")),
        benchmark,
        **options,
    )
    return unpack_columns(annotated.filter("n_hit = 0"))


class _PatternIndex(NamedTuple):
    """An automaton that yields pattern ids, with arrays that map each id to its word count and benchmark items."""

    automaton: ahocorasick.Automaton
    widths: np.ndarray
    items: np.ndarray
    item_bounds: np.ndarray


class _BenchmarkMatcher:
    """An n-gram matcher serialised as the item texts. Each worker builds the much larger automaton locally, once."""

    def __init__(self, items: pa.Table, window: int) -> None:
        ids, self._item_of_text = np.unique(
            np.array(items["id"].to_pylist(), object), return_inverse=True
        )
        self._ids = pa.array(ids, pa.string())
        self._texts = items["text"].combine_chunks()
        self._window = window

    def scan(self, texts: pa.Array) -> pa.StructArray:
        index = self._patterns
        words, normalised, space_offsets = _normalise(texts)
        matches = index.automaton.iter(normalised) if len(index.widths) else ()
        end_offsets, pattern_ids = (
            np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        )

        # The texts are concatenated for scanning, so discard matches that cross a text boundary.
        stops = np.searchsorted(space_offsets, end_offsets)
        starts = stops - index.widths[pattern_ids]
        text_indices = np.searchsorted(words.bounds, starts, "right") - 1
        within_text = stops <= words.bounds[text_indices + 1]
        starts = starts[within_text]
        text_indices = text_indices[within_text]
        pattern_ids = pattern_ids[within_text]
        match_mask = words.covered(starts, index.widths[pattern_ids])

        text_indices, pattern_ids = _distinct_pairs(text_indices, pattern_ids)
        counts = np.diff(index.item_bounds)[pattern_ids]
        text_indices, item_indices = _distinct_pairs(
            text_indices.repeat(counts),
            index.items[concat_ranges(index.item_bounds[pattern_ids], counts)],
        )
        return to_struct_array(
            n_words=words.counts,
            n_hit=reduce_lists(match_mask, words.bounds),
            item_ids=to_list_array(
                self._ids.take(item_indices),
                np.searchsorted(text_indices, np.arange(len(texts) + 1)),
            ),
            passages=words.passages(match_mask),
        )

    @cached_property
    def _patterns(self) -> _PatternIndex:
        words, normalised, space_offsets = _normalise(self._texts)
        starts, widths, offsets = words.shingles(self._window)
        items_by_pattern = defaultdict(set)
        for start, stop, item in zip(
            space_offsets[starts],
            space_offsets[starts + widths],
            self._item_of_text[offsets_to_parent_indices(offsets)],
        ):
            items_by_pattern[normalised[start : stop + 1]].add(item)
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for pattern_id, pattern in enumerate(items_by_pattern):
            automaton.add_word(pattern, pattern_id)
        automaton.make_automaton()
        return _PatternIndex(
            automaton,
            widths=np.array(
                [pattern.count(" ") - 1 for pattern in items_by_pattern], np.int64
            ),
            items=np.fromiter(chain.from_iterable(items_by_pattern.values()), np.int64),
            item_bounds=lengths_to_offsets(
                np.array([len(items) for items in items_by_pattern.values()], np.int64)
            ),
        )


def _normalise(texts: pa.Array) -> tuple[WordSpans, str, np.ndarray]:
    """Return the word spans, a space-delimited and padded string (one character per byte), and the space offsets."""
    words = TextBuffer.of(texts).lower().words(ALPHANUMERIC)
    joined_words, space_offsets = words.spaced()
    return words, " " + joined_words.decode("latin-1"), space_offsets


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left << 32 | right), 1 << 32)
