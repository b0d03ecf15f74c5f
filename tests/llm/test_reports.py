"""Tests for the corpus reports, run on the sample tables."""

import numpy as np
import pytest

from tests.llm.corpora import run_corpus_sql
from tests.support import (
    assert_rows_equal,
    collect_dicts,
    read_rows,
    running_ahead,
    sample_tables,
    sha256,
)
from tidegate.llm import reports, reports_sql
from tidegate.sources.tables import INPUT_PARTITIONS_CONF

SQL_BY_REPORT = {
    reports.near_duplicate_components: reports_sql.NEAR_DUPLICATE_COMPONENTS,
    reports.passage_removals: reports_sql.PASSAGE_REMOVALS,
    reports.nearest_embeddings: reports_sql.NEAREST_EMBEDDINGS,
    reports.benchmark_contamination: reports_sql.BENCHMARK_CONTAMINATION,
}


@pytest.fixture(scope="module")
def compare(spark, sample_dir):
    def check_report(report):
        assert_rows_equal(
            report(spark, sample_dir), run_corpus_sql(SQL_BY_REPORT[report], sample_dir)
        )

    with running_ahead(list(SQL_BY_REPORT), check_report) as get_result:
        yield get_result


@pytest.mark.parametrize("report", SQL_BY_REPORT, ids=lambda report: report.__name__)
def test_report_matches_reference_sql(compare, report):
    compare(report)


@pytest.mark.parametrize(
    ("report", "label"),
    [(reports.toxicity_scores, "toxic"), (reports.quality_scores, "quality")],
)
def test_classifier_meets_holdout_recall_and_accuracy_thresholds(spark, report, label):
    data_dir = sample_tables("sf0.1")
    true_labels = {row["doc_id"]: row[label] for row in read_rows(data_dir, "labels")}
    held_out = [
        row
        for row in collect_dicts(report(spark, data_dir))
        if row["held_out"] and row["doc_id"] in true_labels
    ]
    for class_label in (0, 1):
        assert (
            np.mean(
                [
                    row["predicted"] == class_label
                    for row in held_out
                    if true_labels[row["doc_id"]] == class_label
                ]
            )
            > 0.85
        )
    assert (
        np.mean([row["predicted"] == true_labels[row["doc_id"]] for row in held_out])
        > 0.97
    )


def test_language_detection_meets_holdout_accuracy_threshold(spark, sample_dir):
    true_languages = {
        row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")
    }
    held_out = [
        row
        for row in collect_dicts(reports.predict_languages(spark, sample_dir))
        if row["held_out"]
    ]
    assert (
        np.mean([row["lang_pred"] == true_languages[row["doc_id"]] for row in held_out])
        > 0.98
    )


def test_tokenization_round_trips_every_document(spark, sample_dir):
    expected = [
        (row["doc_id"], sha256(row["text"] or ""))
        for row in read_rows(sample_dir, "documents")
    ]
    assert_rows_equal(
        reports.token_digests(spark, sample_dir).select("doc_id", "decoded_sha256"),
        expected,
    )


@pytest.mark.parametrize(
    "report", [reports.template_line_removals, reports.token_digests]
)
def test_repartitioning_input_does_not_change_results(spark, report):
    data_dir = sample_tables("sf0.001")
    expected = collect_dicts(report(spark, data_dir))
    spark.conf.set(INPUT_PARTITIONS_CONF, "3")
    try:
        assert (
            reports.read_documents(spark, data_dir)
            .selectExpr("spark_partition_id()")
            .distinct()
            .count()
            == 3
        )
        assert_rows_equal(report(spark, data_dir), expected)
    finally:
        spark.conf.unset(INPUT_PARTITIONS_CONF)
