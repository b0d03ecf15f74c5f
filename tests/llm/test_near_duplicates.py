"""Tests for near-duplicate grouping against a brute-force pairwise comparison in pure Python."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    ascii_lower,
    documents,
    edge_case_texts,
    split_on_whitespace,
    words,
)
from tests.support import LARGE_SCALE_CONF, assert_rows_equal, collect_dicts, settings
from tidegate.llm import columns, near_duplicates, stars
from tidegate.llm.components import connected_components
from tidegate.llm.minhash import MinHash
from tidegate.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)


def shingle_set(text, shingle_size):
    tokens = split_on_whitespace(ascii_lower(text))
    return {
        tuple(tokens[start : start + shingle_size])
        for start in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    }


def reference_duplicate_groups(rows, shingle_size):
    shingles = {doc_id: shingle_set(text, shingle_size) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for left_id, right_id in combinations(shingles, 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        if overlap and 100 * overlap >= 80 * (
            len(shingles[left_id]) + len(shingles[right_id]) - overlap
        ):
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            min(groups[doc_id]),
            min(groups[doc_id]) == doc_id,
        )
        for doc_id, _ in rows
    ]


def apply_random_edits(rng, tokens, num_edits):
    tokens = list(tokens)
    for _ in range(num_edits):
        index = rng.randrange(len(tokens))
        tokens[index : index + 1] = words(rng, rng.randint(0, 2))
    return tokens


def build_near_duplicate_corpus():
    """Build a corpus of near-duplicates with shuffled IDs.

    It contains a large cluster near the similarity threshold, a long chain of overlapping
    documents, pairs exactly at the threshold, and edge-case texts.
    """
    rng = random.Random(1)
    cluster = [words(rng, 120)]
    for _ in range(150):
        cluster.append(
            apply_random_edits(rng, rng.choice(cluster[:12]), rng.randint(0, 5))
        )
    chain_tokens = words(rng, 400)
    chain = [chain_tokens[start : start + 100] for start in range(0, 300, 8)]
    at_threshold = [
        tokens[:size]
        for tokens in (words(rng, 13) for _ in range(20))
        for size in (13, 11, 9)
    ]
    texts = [
        " ".join(tokens) for tokens in cluster + chain + at_threshold
    ] + edge_case_texts()
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


def test_groups_match_brute_force_with_small_slice_and_star_sizes(spark, monkeypatch):
    monkeypatch.setattr(stars, "SLICE_WEIGHT", 8 * stars.DOCUMENT_WEIGHT)
    monkeypatch.setattr(near_duplicates, "FIRST_RAYS", 1)
    monkeypatch.setattr(columns, "MAX_BROADCAST_IDS", 0)
    rows = build_near_duplicate_corpus()
    rows += rows[:3]
    null_id_row = (None, rows[0][1])
    groups_df = find_near_duplicate_groups(
        documents(spark, [*rows, null_id_row]), MinHash(shingle_words=4)
    )
    assert_rows_equal(
        groups_df, [*reference_duplicate_groups(rows, 4), (None, 117, None, True)]
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rng = random.Random(2)
    tokens = words(rng, 200)
    unrelated_text = " ".join(words(rng, 50))
    duplicates = [
        (doc_id, " ".join(apply_random_edits(rng, tokens, doc_id % 2)))
        for doc_id in range(10, 400)
    ]
    rows = [
        *duplicates,
        duplicates[0],
        (1, unrelated_text),
        (1, unrelated_text),
        (2, None),
        (3, ""),
        (4, ""),
        (None, unrelated_text),
    ]
    input_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "id"),
        [(doc_id, "extra") for doc_id in (10, 1, 2, 3, 4, None)],
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_dicts(drop_near_duplicates(documents(spark, []))) == []


@pytest.mark.parametrize("size", [3, 30, 600])
def test_signatures_estimate_jaccard_similarity_even_with_sparse_bins(size):
    minhash = MinHash(shingle_words=1)
    match_rates = []
    for trial in range(40):
        tokens = [f"w{trial}_{i}" for i in range(size)]
        pair = pa.array([" ".join(tokens), " ".join(tokens[: 2 * size // 3])])
        left, right = minhash.signatures(*minhash.shingle_sets(pair))
        assert left.all() and right.all()
        match_rates.append(np.mean(left == right))
    assert np.mean(match_rates) == pytest.approx(2 / 3, abs=0.02)


def test_parity_bitmaps_never_overestimate_symmetric_difference():
    rng, minhash = random.Random(3), MinHash()
    tokens = words(rng, 134)
    texts = [
        " ".join(apply_random_edits(rng, tokens, num_edits)) for num_edits in range(30)
    ]
    parities = [
        np.array(row["parity"], np.int64).view(np.uint64)
        for row in minhash.profile(pa.array(texts)).to_pylist()
    ]
    assert len({len(parity) for parity in parities}) == 2
    for (left, left_text), (right, right_text) in combinations(zip(parities, texts), 2):
        folded_xor = np.bitwise_xor.reduce(
            np.concatenate([left, right]).reshape(-1, min(len(left), len(right)))
        )
        assert np.bitwise_count(folded_xor).sum() <= len(
            shingle_set(left_text, 5) ^ shingle_set(right_text, 5)
        )


def test_connected_components_merge_long_chains_and_hubs_across_partitions(
    spark, frame
):
    path = random.Random(4).sample(range(1000, 1300), 300)
    edges = [
        *zip(path, path[1:]),
        *((999, neighbor) for neighbor in range(500)),
        (7, 7),
        (-1, -1),
        (999, 3),
    ]
    with settings(spark, LARGE_SCALE_CONF):
        components_df = connected_components(
            frame("one BIGINT, other BIGINT", *edges).repartition(7)
        )
    assert_rows_equal(
        components_df,
        [(node, 0) for node in (*range(1, 500), 999)]
        + [(node, 1000) for node in range(1001, 1300)],
    )
