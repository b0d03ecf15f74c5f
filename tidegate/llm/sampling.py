"""Sample labelled documents for classifier training."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from tidegate.envelope import field
from tidegate.llm.columns import broadcast_if_small, select_id_and_text
from tidegate.storage import materialize


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_rows: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return ``id``, ``label`` and ``text`` for a deterministic sample of at most ``max_rows`` documents.

    Labels other than 0 and 1 are ignored, and 1 takes precedence if a document has both. Rows are deduplicated by id.
    Sampling uses ids alone, so only the sampled texts are shuffled.
    """
    texts = select_id_and_text(documents, id_column, text_column)
    sampled_labels = materialize(
        labels.select(
            field(id_column).cast("long").alias("id"),
            field(label_column).try_cast("int").alias("label"),
        )
        .filter("label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .join(texts.select("id"), "id", "semi")
        .orderBy(xxhash64("id"), "id")
        .limit(max_rows)
    )
    return (
        texts.join(broadcast_if_small(sampled_labels), "id")
        .groupBy("id", "label")
        .agg(F.max("text").alias("text"))
    )


def sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the prior log-odds of label 1, smoothed to stay finite even if a class is absent."""
    num_positives = int(labels.sum())
    return float(np.log((num_positives + 0.5) / (len(labels) - num_positives + 0.5)))
