"""Tests for vectorized splitting and hashing of text batches."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import split_on_whitespace
from tidegate.llm import columns
from tidegate.llm.arrays import deduplicate_lists, rebatch_by_key
from tidegate.llm.texts import TextBuffer

TEXTS = st.lists(st.none() | st.text("ab é😀\n\t\x00", max_size=40), max_size=8)


@settings(max_examples=200)
@given(TEXTS)
def test_words_match_whitespace_split_and_hash_consistently_without_collisions(texts):
    words = TextBuffer.of(pa.array(["skipped", *texts], pa.string())[1:]).words()
    expected = [word for text in texts for word in split_on_whitespace(text)]
    assert words.counts.tolist() == [len(split_on_whitespace(text)) for text in texts]
    assert words.spaced()[0].decode() == "".join(f"{word} " for word in expected)
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )

    window_starts, _ = words.windows(2)
    bigrams = [tuple(expected[start : start + 2]) for start in window_starts]
    hashes = words.sequence_hashes(window_starts, 2)
    assert len(set(zip(bigrams, hashes))) == len(set(bigrams)) == len(set(hashes))


@settings(max_examples=100)
@given(TEXTS)
def test_passages_use_code_point_offsets_and_respect_text_boundaries(texts):
    words = TextBuffer.of(pa.array(texts, pa.string())).words()
    for text, passages in zip(
        texts, words.passages(np.ones(len(words.starts), bool)).to_pylist()
    ):
        stripped = (text or "").strip(" \n\t")
        assert [text[passage["start"] : passage["stop"]] for passage in passages] == [
            stripped
        ] * bool(stripped)


def test_long_words_differing_only_in_character_position_have_distinct_hashes():
    variants = ["a" * position + "b" + "a" * (99 - position) for position in range(100)]
    assert len(set(TextBuffer.of(pa.array(variants)).words().hashes)) == 100


def test_deduplicate_lists_keeps_equal_values_in_adjacent_lists():
    values, offsets, counts = deduplicate_lists(
        np.array([2, 1, 2, 2, 2]), np.array([0, 3, 3, 5, 5])
    )
    assert (values.tolist(), offsets.tolist(), counts.tolist()) == (
        [1, 2, 2],
        [0, 2, 2, 3, 3],
        [1, 2, 2],
    )


def test_rebatch_by_key_never_splits_a_key_across_batches():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 2], [], [2, 2], [2, 3, 4])
    ]
    assert [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")] == [
        [1],
        [2, 2, 2, 2, 3],
        [4],
    ]


def test_slice_by_bytes_yields_each_row_exactly_once(monkeypatch):
    monkeypatch.setattr(columns, "PIECE_BYTES", 4)
    texts = ["ab", None, "cde", "much longer", "", "f"]
    assert [
        chunk.to_pylist() for (chunk,) in columns.slice_by_bytes(pa.array(texts))
    ] == [texts[:3], texts[3:4], texts[4:]]
