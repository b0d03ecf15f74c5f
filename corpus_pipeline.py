"""Pipeline that converts raw documents to token ids for language model training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full output
of the previous stage. Every stage except the last preserves its input columns, regardless of their names. Nulls
in columns that a stage does not read pass through, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from tidegate.llm.byte_pairs import encode_and_verify
from tidegate.llm.columns import pack_columns, text_of, unpack_columns
from tidegate.llm.contamination import drop_contaminated
from tidegate.llm.language import fit_language_model, filter_by_language_score
from tidegate.llm.line_templates import drop_template_lines
from tidegate.llm.near_duplicates import drop_near_duplicates
from tidegate.llm.reports import read_corpus_table
from tidegate.llm.vocabulary import Vocabulary
from tidegate.storage import escape_glob_path, generate_scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop documents with a low language score.

    Texts that are null or contain no letters are always dropped. If no document is labelled, only those are dropped.
    """
    model = fit_language_model(docs)
    return (
        filter_by_language_score(docs, model)
        if model.trees
        else docs.filter(text_of("text").rlike(r"\p{L}"))
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and recompute ``n_chars``. Drop a document only if the removal leaves it blank."""
    cleaned_df = drop_template_lines(
        pack_columns(docs, col("doc_id"), col("text"), blank="text")
    )
    filtered_df = cleaned_df.filter(
        (size("dropped_lines") == 0) | col("text").rlike(r"\S")
    )
    return unpack_columns(
        filtered_df.withColumn("n_chars", length("text").cast("long")),
        "text",
        "n_chars",
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (5-word shingles, similarity threshold 0.8).

    Duplicate rows are reduced to one. Texts without words are never treated as duplicates and are all kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a 10-word n-gram with the benchmark or contain a shorter benchmark item in full."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids``, token count and round-trip check result. Null text yields no tokens."""
    encoded_df = encode_and_verify(docs, Vocabulary.from_rank_file())
    n_tokens = size("token_ids").cast("long").alias("n_tokens")
    return encoded_df.select(
        "doc_id", "lang", "source", n_tokens, "token_ids", "decodes_to_text"
    )


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_of_each),
    ("decontamination", remove_benchmark_leaks),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each stage's output is written as Parquet to a new directory under ``output`` and read back by the next
    stage. ``output`` defaults to a scratch path in the cluster's shared storage.
    """
    output = output or generate_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(escape_glob_path(f"{output}/{name}"))
    return docs
