"""Reports that run each operator on the full tables in a data directory, with rows per document, query or chat.

Texts and token lists are reported as SHA-256 digests, so that two runs can be compared without storing them.
The classifiers hold out one fold of the documents, marked ``held_out``, on which their accuracy can be measured.
"""

from __future__ import annotations

import hashlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    crc32,
    expr,
    isnull,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    trim,
    when,
    xxhash64,
)

from tidegate.llm.arrays import flatten_list_array
from tidegate.llm.byte_pairs import decode_tokens, encode_texts
from tidegate.llm.chat import TURNS_PER_ROW, ChatTemplate, format_conversations
from tidegate.llm.columns import make_batch_udf, broadcast_if_small
from tidegate.llm.contamination import find_contamination
from tidegate.llm.language import fit_language_model, identify_language
from tidegate.llm.line_templates import drop_template_lines
from tidegate.llm.minhash import MinHash
from tidegate.llm.near_duplicates import find_near_duplicate_groups
from tidegate.llm.passages import remove_repeated_passages
from tidegate.llm.quality import fit_quality, score_quality
from tidegate.llm.search import quantize, top_inner_products
from tidegate.llm.toxicity import fit_toxicity, score_toxicity
from tidegate.llm.vocabulary import Vocabulary
from tidegate.sources.tables import repartition_if_configured, get_table_path
from tidegate.storage import escape_glob_path, materialize


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``conversations`` table."""
    return spark.read.parquet(escape_glob_path(get_table_path(data_dir, name)))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning for expensive per-text processing if the session is configured to."""
    return repartition_if_configured(read_corpus_table(spark, data_dir, "documents"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return a predicate matching the documents in ``fold``. Fold assignment depends only on the document id."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using 4-word shingles and a similarity threshold of 0.8."""
    return find_near_duplicate_groups(
        read_documents(spark, data_dir), MinHash(shingle_words=4)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. ``predicted`` is 1 (toxic) for scores of at least 0.5."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    model = fit_toxicity(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = score_toxicity(repartition_if_configured(documents), model)
    return _select_predictions(scored, held_out, col("toxicity"), threshold=0.5)


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on documents that have a language label."""
    documents = read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    return identify_language(
        documents, fit_language_model(documents.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
        "bits_per_byte",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. ``predicted`` is 1 (high quality) for scores of at least 0.7."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    model = fit_quality(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = score_quality(repartition_if_configured(documents), model)
    return _select_predictions(scored, held_out, col("quality_score"), threshold=0.7)


def token_digests(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids (32-bit little-endian) and decoded text."""
    vocabulary = Vocabulary.from_rank_file(rank_file)
    encoded = encode_texts(read_documents(spark, data_dir), vocabulary)
    return decode_tokens(encoded, vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        make_batch_udf(spark, _id_digests, "STRING")("token_ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed per document as repeated 20-grams, and hash the whitespace-normalized remainder."""
    cleaned = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), window=20
    ).fillna({"text": ""})
    normalized_text = trim(
        regexp_replace("text", r"[\x09-\x0D ](?:[\x09-\x0D ]+|(?<! ))", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def template_line_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with recurring template lines removed, and which lines were dropped."""
    cleaned = drop_template_lines(read_documents(spark, data_dir))
    return cleaned.select(
        "doc_id",
        "text",
        size("dropped_lines").cast("long").alias("n_dropped"),
        "dropped_lines",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each id divisible by 50, find the top 5 other embeddings by inner product, quantized to steps of 1/256."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 256).alias("embedding")
    )
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def compute_chat_digests(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format conversations, then parse the turns and loss text from the output alone and return their digests.

    Digests that match the input's show that the template is lossless. Single-segment conversations are hashed
    in the task that formats them. SHA-256 digests cannot be merged, so other conversations are reassembled first.
    """
    join_key = xxhash64("conv_id").alias("key")
    overflow_turns = turns.filter(
        ~col("turn").cast("long").between(0, TURNS_PER_ROW - 1).eqNullSafe(True)
    )
    split_keys = materialize(
        overflow_turns.select(join_key, lit(True).alias("is_split")).distinct()
    )
    parsed = (
        format_conversations(turns, template)
        .select("*", join_key, template.read_turns(col("text")).alias("turns"))
        .select(
            "conv_id",
            "key",
            "segment",
            size("turns").alias("n_turns"),
            length("text").alias("formatted_chars"),
            expr(
                r"array_join(transform(turns, each -> concat(each.role, '\n', each.content, '\n')), '') AS turns"
            ),
            array_join(template.read_loss(col("text"), col("loss_spans")), "").alias(
                "loss"
            ),
        )
        .join(broadcast_if_small(split_keys), "key", "left")
    )

    def aggregate_digest(name: str) -> Column:
        unsplit_digest = F.max(when(isnull("is_split"), sha2(name, 256)))
        segments = collect_list(
            when(col("is_split"), struct(isnull("segment"), "segment", name))
        )
        return coalesce(
            unsplit_digest, sha2(array_join(sort_array(segments)[name], ""), 256)
        ).alias(f"{name}_sha256")

    return parsed.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        aggregate_digest("turns"),
        F.sum(length("loss")).alias("loss_chars"),
        aggregate_digest("loss"),
        F.sum("formatted_chars").alias("formatted_chars"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 10-grams from benchmark items, and hash the matching item ids."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark, window=10).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS BIGINT) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def _select_predictions(
    scored: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    predicted = (score >= threshold).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        predicted.alias("predicted"),
    )


def _id_digests(id_lists: pa.ListArray) -> pa.StringArray:
    ids, offsets = flatten_list_array(id_lists)
    ids = ids.astype("<u4")
    return pa.array(
        [
            hashlib.sha256(ids[start:stop]).hexdigest()
            for start, stop in pairwise(offsets)
        ],
        pa.string(),
    )
