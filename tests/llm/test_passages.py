"""Tests for repeated-passage removal against a pure Python reference that tracks every sliding window."""

import random

import numpy as np
import pytest

from tests.llm.corpora import (
    documents,
    edge_case_texts,
    generate_sentence,
    split_on_whitespace,
)
from tests.support import assert_rows_equal, collect_dicts
from tidegate.llm.passages import (
    COUNTERS_PER_KEY,
    count_min_estimate,
    remove_repeated_passages,
)


def reference_passage_removals(rows, window):
    seen = set()
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        tokens, removed_indices = split_on_whitespace(text), set()
        for start in range(len(tokens) - window + 1):
            ngram = tuple(tokens[start : start + window])
            if ngram in seen:
                removed_indices.update(range(start, start + window))
            seen.add(ngram)
        yield doc_id, len(tokens), len(removed_indices), [
            word for i, word in enumerate(tokens) if i not in removed_indices
        ]


@pytest.mark.parametrize(("window", "block_bytes"), [(20, 50_000), (3, 1 << 20)])
def test_removes_all_but_first_occurrence(spark, window, block_bytes):
    rng = random.Random(1)
    shared_passages = [generate_sentence(rng, size) for size in (19, 20, 21, 60)]
    texts = [
        f"{generate_sentence(rng, rng.randint(0, 9))} {rng.choice(shared_passages)}\n{generate_sentence(rng, 5)}"
        for _ in range(90)
    ]
    texts += [f"{shared_passages[1]} {shared_passages[1]}", *edge_case_texts()]
    rows = list(zip(rng.sample(range(-200, 200), len(texts)), texts))
    rows += [rows[-3], (None, shared_passages[3])]
    result = collect_dicts(
        remove_repeated_passages(
            documents(spark, rows), window=window, block_bytes=block_bytes
        )
    )
    actual = [
        (
            row["doc_id"],
            row["n_words"],
            row["n_removed"],
            split_on_whitespace(row["text"]),
        )
        for row in result
    ]
    assert_rows_equal(actual, reference_passage_removals(rows, window))


def test_preserves_remaining_whitespace_and_reports_offsets_in_original_text(spark):
    rows = [
        (1, " a  b c\n"),
        (2, "é\tü a b\nc  d\n\ne"),
        (3, "a b c"),
        (4, None),
        (5, ""),
    ]
    assert_rows_equal(
        remove_repeated_passages(documents(spark, rows), window=3),
        [
            (1, " a  b c\n", 3, 0, []),
            (2, "é\tü d\n\ne", 7, 3, [(4, 9, 2, 5)]),
            (3, "", 3, 3, [(0, 5, 0, 3)]),
            (4, None, 0, 0, []),
            (5, "", 0, 0, []),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_dicts(remove_repeated_passages(documents(spark, []))) == []


def test_count_min_sketch_never_underestimates_and_rarely_overestimates():
    keys = np.random.default_rng(0).integers(-20_000, 20_000, 30_000).astype(np.int32)
    _, inverse, unique_counts = np.unique(keys, return_inverse=True, return_counts=True)
    weights = np.ones(len(keys), np.int8)
    exact_counts = unique_counts[inverse]
    assert (count_min_estimate(keys, weights, width=100) >= exact_counts).all()
    estimates = count_min_estimate(keys, weights, width=COUNTERS_PER_KEY * len(keys))
    assert (estimates >= exact_counts).all() and np.mean(
        estimates > exact_counts
    ) < 0.02
