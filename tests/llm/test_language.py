"""Test language identification against a byte-level PPM reference implementation in pure Python."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import SYLLABLES, documents, edge_case_texts, generate_sentence
from tests.support import assert_rows_equal, collect_dicts
from tidegate.llm.language import (
    fit_language_model,
    identify_language,
    filter_by_language_score,
)

SCHEMA = "doc_id BIGINT, text STRING, lang STRING"
ORDER = 3


def generate_labelled_rows(seed, docs_per_language, n_words):
    rng = random.Random(seed)
    return [
        (doc_id, generate_sentence(rng, n_words, language), language)
        for doc_id in range(docs_per_language)
        for language in SYLLABLES
    ]


TRAINING_ROWS = [
    *generate_labelled_rows(1, 20, 30),
    (98, None, "aa"),
    (99, "qqq", None),
    (None, "", "bb"),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(documents(spark, TRAINING_ROWS, SCHEMA), order=ORDER)


def iter_byte_contexts(text):
    padded = b" " * ORDER + (text or "").encode()
    for pos in range(ORDER, len(padded)):
        yield padded[pos], [
            padded[pos - length : pos] for length in range(ORDER, -1, -1)
        ]


def reference_code_length(text, training_texts):
    context_counts, bits = defaultdict(Counter), 0.0
    for byte, contexts in (
        pair for example in training_texts for pair in iter_byte_contexts(example)
    ):
        for context in contexts:
            context_counts[context][byte] += 1
    for byte, contexts in iter_byte_contexts(text):
        excluded = set()
        for context in contexts:
            candidates = {
                symbol: count
                for symbol, count in context_counts[context].items()
                if symbol not in excluded
            }
            if candidates:
                bits -= math.log2(
                    candidates.get(byte, len(candidates))
                    / (sum(candidates.values()) + len(candidates))
                )
            if byte in candidates:
                break
            excluded |= candidates.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference(model):
    texts = [text for _, text, _ in generate_labelled_rows(2, 2, 8)] + [
        "",
        "k",
        "never seen 😀 \x00",
        None,
    ]
    for column, language in enumerate(model.trees):
        training_texts = [text for _, text, label in TRAINING_ROWS if label == language]
        expected = [reference_code_length(text, training_texts) for text in texts]
        assert model.code_lengths(pa.array(texts))[:, column] == pytest.approx(expected)


def test_identifies_language_of_held_out_texts(spark, model):
    predictions = collect_dicts(
        identify_language(
            documents(spark, generate_labelled_rows(3, 30, 4), SCHEMA), model
        )
    )
    assert all(
        row["lang_pred"] == row["lang"] and row["lang_score"] > 0.99
        for row in predictions
    )


def test_pruned_model_respects_max_nodes_and_probabilities_sum_to_one(spark, model):
    pruned = fit_language_model(
        documents(spark, TRAINING_ROWS, SCHEMA), order=ORDER, max_nodes=900
    )
    assert sum(len(tree.nodes) for tree in pruned.trees.values()) <= 900
    assert sum(len(tree.nodes) for tree in model.trees.values()) > 900
    for tree in [*pruned.trees.values(), *model.trees.values()]:
        for context in (b"   ", b"kar", b"sch", b"?ka", b"???"):
            ngram_keys = (int.from_bytes(b"\x01" + context) << 8) + np.arange(256)
            assert np.exp2(-tree.code_lengths(ngram_keys)).sum() == pytest.approx(1)


def test_texts_without_letters_are_undetermined_and_rejected(spark, model):
    input_df = documents(spark, [*enumerate(edge_case_texts()), (0, None)])
    predictions = collect_dicts(identify_language(input_df, model))
    assert len(predictions) == len(edge_case_texts()) + 1
    for row in predictions:
        assert (
            (row["lang_pred"] != "und")
            == any(map(str.isalpha, row["text"] or ""))
            == (0 < row["lang_score"] <= 1)
        )
    assert_rows_equal(
        filter_by_language_score(input_df, model, min_score=0),
        input_df.filter(r"text RLIKE '\\p{L}'"),
    )


def test_ties_break_alphabetically_and_untrained_model_predicts_undetermined(spark):
    tied_df = documents(spark, [(1, "same", "zz"), (2, "same", "yy")], SCHEMA)
    for training_df, expected in (
        (tied_df, ("yy", 0.5)),
        (tied_df.limit(0), ("und", 0.0)),
    ):
        model = fit_language_model(training_df)
        assert_rows_equal(
            identify_language(tied_df, model).select("lang_pred", "lang_score"),
            [expected] * 2,
        )
    assert collect_dicts(identify_language(tied_df.limit(0), model)) == []
