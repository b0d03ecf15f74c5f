"""Helpers for selecting which landed files to process from a file listing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tidegate.operators.deduplication import latest_per_key
from tidegate.operators.incremental import CHECKPOINT, compute_next_checkpoints
from tidegate.operators.skew import with_group_aggregates
from tidegate.storage import materialize


def get_latest_listings(pending_df: DataFrame) -> DataFrame:
    """Return the latest listing per source and path among the files found by ``incremental_extract``.

    ``file_bytes`` is replaced by ``byte_count``, which is null for unreachable files.
    """
    listing_cols = ("file_id", "source_name", "file_path", "modified_at", CHECKPOINT)
    listings_df = pending_df.selectExpr(
        *listing_cols, "bigint(octet_length(file_bytes)) AS byte_count"
    )
    return latest_per_key(
        listings_df, ["source_name", "file_path"], ["modified_at", "file_id"]
    )


def compute_file_checkpoints(listings_df: DataFrame) -> DataFrame:
    """Compute each source's next checkpoint from the output of ``get_latest_listings``.

    The checkpoint stays before the source's first unreachable file, so the next run retries that file.
    """
    first_unreachable_agg = {
        "_first_gap": expr("min(IF(byte_count IS NULL, modified_at, NULL))")
    }
    with_cutoff_df = with_group_aggregates(
        listings_df, ["source_name"], first_unreachable_agg, spread_by="file_id"
    )
    before_cutoff_df = with_cutoff_df.filter(
        "_first_gap IS NULL OR modified_at < _first_gap"
    )
    return compute_next_checkpoints(before_cutoff_df, "modified_at")


def find_redeliveries(files_df: DataFrame) -> DataFrame:
    """Classify each reachable file by comparing it with earlier files from the same source.

    ``first_file_id`` is the earliest file with identical content. The ``verdict`` is ``copy`` if that
    is a different file, otherwise ``rewritten`` if the path was used before, and otherwise ``first``.
    File contents are read and hashed once, and only the digests are shuffled.
    """
    digests_df = files_df.filter("file_bytes IS NOT NULL").selectExpr(
        "file_id",
        "source_name",
        "file_path",
        "modified_at",
        "sha2(file_bytes, 256) AS content_sha256",
    )
    earliest_file_id = expr("min_by(file_id, struct(modified_at, file_id))")
    digests_df = materialize(digests_df)
    with_first_file_df = with_group_aggregates(
        digests_df,
        ["source_name", "content_sha256"],
        {"first_file_id": earliest_file_id},
        spread_by="file_id",
    )
    first_per_path_df = (
        digests_df.groupBy("source_name", "file_path")
        .agg(earliest_file_id.alias("file_id"))
        .selectExpr("file_id", "true AS _opens_path")
    )
    return with_first_file_df.join(first_per_path_df, "file_id", "left").selectExpr(
        "file_id",
        "source_name",
        "content_sha256",
        "first_file_id",
        "CASE WHEN first_file_id <> file_id THEN 'copy' WHEN _opens_path THEN 'first'"
        " ELSE 'rewritten' END AS verdict",
    )
