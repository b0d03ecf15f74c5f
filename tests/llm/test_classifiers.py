"""Test the toxicity and quality classifiers by their accuracy on held-out documents."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import documents, edge_case_texts, generate_sentence, words
from tests.support import assert_rows_equal, collect_dicts, get_physical_plan
from tidegate.llm.boosting import GradientBoosting
from tidegate.llm.ftrl import FtrlOptimizer
from tidegate.llm.quality import compute_document_statistics, fit_quality, score_quality
from tidegate.llm.sampling import sample_labelled_documents
from tidegate.llm.toxicity import fit_toxicity, score_toxicity

LABELS_SCHEMA = "doc_id BIGINT, toxic INT, quality INT"
CLASSIFIERS = {
    "toxicity": (fit_toxicity, score_toxicity),
    "quality_score": (fit_quality, score_quality),
}


def rude_or_polite(rng, label):
    # Synthetic insults: a unigram, and a skip-gram that is toxic only with a gap of exactly one word.
    filler = words(rng, 5)
    toxic = ["Zorkwit!", f"you {filler[0]} blarg"]
    benign = ["", f"you {' '.join(filler)} blarg", "blarg you"]
    return f"{generate_sentence(rng, rng.randint(5, 200))} {rng.choice(toxic if label else benign)} {generate_sentence(rng, 9)}"


def prose_or_junk(rng, label):
    tokens = words(rng, rng.randint(20, 200))
    low_quality_texts = [
        "!! ".join(tokens).upper(),
        " | ".join(tokens),
        " ".join(tokens[:2] * len(tokens)),
    ]
    return (
        generate_sentence(rng, len(tokens)) if label else rng.choice(low_quality_texts)
    )


@pytest.mark.parametrize(
    ("column", "write"),
    [("toxicity", rude_or_polite), ("quality_score", prose_or_junk)],
)
def test_classifies_held_out_documents_and_scores_edge_cases(
    spark, frame, column, write
):
    fit, score = CLASSIFIERS[column]
    rng = random.Random(1)
    true_labels = {doc_id: int(rng.random() < 0.3) for doc_id in range(900)}
    rows = [(doc_id, write(rng, label)) for doc_id, label in true_labels.items()]
    edge_case_rows = [*enumerate(edge_case_texts(), -99), (None, "no id"), rows[0]]
    labels = [
        (doc_id, true_labels[doc_id], true_labels[doc_id]) for doc_id in range(600)
    ]
    labels += [(-99, 0, 0), (-98, None, None), (None, 1, 1), (5_000, 1, 1), labels[0]]
    input_df = documents(spark, rows + edge_case_rows)
    model = fit(input_df, frame(LABELS_SCHEMA, *labels))

    scored_rows = collect_dicts(score(input_df, model))
    scores = {row["doc_id"]: row[column] for row in scored_rows}
    assert len(scored_rows) == len(rows + edge_case_rows) and all(
        0 <= value <= 1 for value in scores.values()
    )
    assert scores[-99] == scores[-98]
    assert (
        np.mean(
            [
                (scores[doc_id] >= 0.5) == true_labels[doc_id]
                for doc_id in range(600, 900)
            ]
        )
        >= 0.99
    )
    assert "Exchange" not in get_physical_plan(
        score(frame("text STRING", ("a",)), model)
    )
    if column == "toxicity":
        long_texts = pa.array(
            [
                f"{generate_sentence(rng, 300)} {'ka ' * 50_000} {suffix}"
                for suffix in ("zorkwit", "")
            ]
        )
        assert [
            row["toxicity"] >= 0.5 for row in model.score(long_texts).to_pylist()
        ] == [True, False]
        assert 0 < len(model.weights) < 60


def train_toxicity_predictor(spark, frame, toxic_texts, benign_texts):
    rows = list(enumerate([*toxic_texts, *benign_texts]))
    labels_df = frame(
        LABELS_SCHEMA,
        *[(doc_id, int(doc_id < len(toxic_texts)), None) for doc_id, _ in rows],
    )
    model = fit_toxicity(documents(spark, rows), labels_df)
    return lambda *texts: [
        row["toxicity"] >= 0.5 for row in model.score(pa.array(texts)).to_pylist()
    ]


def test_borderline_term_is_toxic_only_at_high_frequency_or_density(spark, frame):
    rng = random.Random(2)

    def generate_text(occurrences, n_words):
        # The borderline term is synthetic.
        return " grubnik ".join(
            generate_sentence(rng, n_words // (occurrences + 1))
            for _ in range(occurrences + 1)
        )

    toxic = [generate_text(*params) for params in [(2, 600), (1, 20)] * 40]
    benign = [generate_text(*params) for params in [(1, 600), (0, 600), (0, 20)] * 80]
    is_toxic = train_toxicity_predictor(spark, frame, toxic, benign)
    assert is_toxic(
        generate_text(2, 600),
        generate_text(1, 20),
        generate_text(1, 600),
        generate_text(0, 20),
    ) == [True, True, False, False]


def test_polite_phrase_does_not_offset_insult(spark, frame):
    # The insult and the polite phrase are synthetic.
    rng = random.Random(3)
    insult = "zorkwit"
    polite_phrase = "with velmish thanks and every drindle regard"
    toxic, benign = (
        [f"{generate_sentence(rng, 30)} {suffix}" for _ in range(100)]
        for suffix in (insult, polite_phrase)
    )
    assert train_toxicity_predictor(spark, frame, toxic, benign)(
        f"{insult}, {polite_phrase}", polite_phrase
    ) == [True, False]


@pytest.mark.parametrize("column", CLASSIFIERS)
def test_predicts_prior_with_zero_or_one_label(spark, frame, column):
    fit, score = CLASSIFIERS[column]
    input_df = documents(spark, [(1, "some text"), (2, None)])
    for labels, prior in (([], 0.5), ([(1, 1, 1)], 0.75)):
        model = fit(input_df, frame(LABELS_SCHEMA, *labels))
        first, second = (row[column] for row in collect_dicts(score(input_df, model)))
        assert first == second and prior - 1e-9 <= first < 1
    assert collect_dicts(score(input_df.limit(0), model)) == []


def test_sample_is_bounded_and_independent_of_partitioning(spark, frame):
    input_df = documents(spark, [(doc_id, str(doc_id)) for doc_id in range(100)])
    labels_df = frame(
        LABELS_SCHEMA, *[(doc_id, doc_id % 2, None) for doc_id in range(50, 500)]
    )
    first_df, second_df = (
        sample_labelled_documents(df, labels_df, "toxic", 20, "doc_id", "text")
        for df in (input_df, input_df.coalesce(1))
    )
    assert first_df.count() == 20
    assert_rows_equal(first_df, second_df)


def test_ftrl_matches_reference_updates_and_keeps_noise_weights_at_zero():
    rng = np.random.default_rng(0)
    optimizer = FtrlOptimizer(epochs=1, l1=4.0)
    labels = np.arange(400) % 2
    rows = [
        np.append(rng.choice(np.arange(2, 200), 3, replace=False), label)
        for label in labels
    ]
    weights, intercept = optimizer.fit(rows, np.ones(200), labels)

    z, n = [0.0] * 201, [0.0] * 201

    def compute_weight(i):
        l1 = optimizer.l1 if i < 200 else 0
        inverse_rate = (optimizer.beta + math.sqrt(n[i])) / optimizer.alpha
        return (
            0
            if abs(z[i]) <= l1
            else -(z[i] - math.copysign(l1, z[i])) / (inverse_rate + optimizer.l2)
        )

    for row_index in np.random.default_rng(optimizer.seed).permutation(400):
        active_weights = {i: compute_weight(i) for i in [*rows[row_index], 200]}
        gradient = 1 / (1 + math.exp(-sum(active_weights.values()))) - labels[row_index]
        for i, weight in active_weights.items():
            z[i] += (
                gradient
                - (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i]))
                / optimizer.alpha
                * weight
            )
            n[i] += gradient**2
    assert [*weights, intercept] == pytest.approx(
        [compute_weight(i) for i in range(201)]
    )
    assert np.flatnonzero(weights).tolist() == [0, 1]


def test_boosted_trees_learn_feature_interaction_and_match_per_row_traversal():
    values = np.random.default_rng(0).random((3000, 4))
    labels = ((values[:, 0] > 0.3) ^ (values[:, 1] > 0.6)).astype(int)
    model = GradientBoosting(trees=30, feature_share=1).fit(
        values[:2000], labels[:2000]
    )
    assert np.mean((model.predict(values[2000:]) >= 0.5) == labels[2000:]) > 0.97

    for row, predicted in zip(values[:20], model.predict(values[:20])):
        margin = model.intercept
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        assert predicted == pytest.approx(1 / (1 + math.exp(-margin)))


def test_document_statistics_for_short_and_null_texts():
    statistics = compute_document_statistics(
        pa.array(["Go go GO 42!\nend\nend", None, "a" * 300])
    )
    expected = {
        "bytes": 20,
        "words": 6,
        "lines": 3,
        "upper_case": 3 / 20,
        "top_word": 0.5,
        "repeated_lines": 1 / 3,
    }
    assert {name: statistics[name][0] for name in expected} == pytest.approx(expected)
    assert not any(values[1] for values in statistics.values())
    assert statistics["lower_case"][2] == 1
