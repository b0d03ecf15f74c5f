"""Tests for the corpus pipeline, using synthetic documents that exercise every filtering stage."""

import random

import pytest

import corpus_pipeline
from tests.llm.corpora import documents, edge_case_texts, generate_sentence
from tests.support import assert_rows_equal, collect_dicts

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


@pytest.fixture
def write_folder(spark, frame, tmp_path):
    def write_inputs(document_rows, benchmark_rows):
        documents(spark, document_rows, SCHEMA).write.parquet(
            str(tmp_path / "documents.parquet")
        )
        frame("item_id BIGINT, text STRING", *benchmark_rows).write.parquet(
            str(tmp_path / "benchmark.parquet")
        )
        return str(tmp_path)

    return write_inputs


def test_each_stage_drops_expected_document_and_keeps_clean_ones(spark, write_folder):
    rng = random.Random(1)
    clean_texts = [generate_sentence(rng, 150) for _ in range(20)]
    question = generate_sentence(rng, 25)
    footer = "Kari tomu sena."
    texts = dict(enumerate(f"{text}\n{footer}" for text in clean_texts))
    texts |= {
        30: "12 34 !?",
        31: footer,
        32: f"{clean_texts[3]} kaka",
        33: f"{generate_sentence(rng, 99)} {question}",
    }
    rows = [(doc_id, text, "aa", None, None) for doc_id, text in texts.items()]
    edge_case_rows = [
        (doc_id, text, None, "odd", -1)
        for doc_id, text in enumerate(edge_case_texts(), 100)
    ]
    data_dir = write_folder(
        [
            *rows,
            rows[5],
            *edge_case_rows,
            (None, generate_sentence(rng, 9), None, None, None),
        ],
        [(1, question), (2, None)],
    )

    result = collect_dicts(
        corpus_pipeline.run(spark, data_dir, output=f"{data_dir}/out")
    )
    remaining_ids = set(texts)
    for (stage_name, _), removed_id in zip(
        corpus_pipeline.PIPELINE_STAGES, (30, 31, 32, 33)
    ):
        stage_df = spark.read.parquet(f"{data_dir}/out/{stage_name}")
        remaining_ids.remove(removed_id)
        assert stage_df.dtypes == documents(spark, [], SCHEMA).dtypes
        assert {row["doc_id"] for row in collect_dicts(stage_df)} & set(
            texts
        ) == remaining_ids
    expected = [texts[0], *clean_texts[1:]]
    assert_rows_equal(
        stage_df.filter("doc_id < 100").select("text", "n_chars"),
        [(text, len(text)) for text in expected],
    )
    assert len(result) == stage_df.count()
    assert all(
        row["decodes_to_text"] and row["n_tokens"] == len(row["token_ids"]) > 0
        for row in result
    )


def test_empty_tables_return_no_rows(spark, write_folder):
    assert collect_dicts(corpus_pipeline.run(spark, write_folder([], []))) == []


def test_drops_only_texts_without_letters_when_language_labels_are_missing(spark):
    input_df = documents(
        spark,
        [(1, "text", None, None, None), (2, "1", None, None, None), (3, *[None] * 4)],
        SCHEMA,
    )
    assert_rows_equal(
        corpus_pipeline.keep_known_languages(spark, input_df, ""),
        input_df.filter("doc_id = 1"),
    )
    assert_rows_equal(
        corpus_pipeline.strip_boilerplate(spark, input_df, "").select("n_chars"),
        [(4,), (1,), (None,)],
    )
    assert_rows_equal(
        corpus_pipeline.tokenize(spark, input_df, "").select("n_tokens"),
        [(1,), (1,), (0,)],
    )
