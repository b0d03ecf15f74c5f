"""Jobs that resume sources from their checkpoints and report source backlog."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, substring_index

from tidegate.envelope import (
    POSITION,
    SOURCE,
    SOURCE_REF,
    failure,
    field,
    flag_errors,
    healthy,
)
from tidegate.errors import ExtractionError
from tidegate.functions.text import IDENTIFIER, TIMESTAMP
from tidegate.operators.frames import broadcast_if_small
from tidegate.operators.incremental import (
    CHECKPOINT,
    incremental_extract,
    compute_next_checkpoints,
    filter_checkpoints_by_format,
)
from tidegate.plans.outputs import Outputs
from tidegate.session import run_concurrently
from tidegate.sinks.keyed import KeyedTable
from tidegate.sources.extractors import as_raw_records
from tidegate.sources.pickup import compute_file_checkpoints, get_latest_listings
from tidegate.sources.tables import read_table
from tidegate.storage import materialize


def pending_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the feed records the next run will read and its resulting checkpoints, without saving anything."""
    checkpoints = filter_checkpoints_by_format(
        read_table(spark, data_dir, "saved_checkpoints"), IDENTIFIER
    )
    pending = incremental_extract(
        read_table(spark, data_dir, "order_feed"), "record_id", checkpoints
    )
    next_checkpoints = broadcast_if_small(
        compute_next_checkpoints(pending, "record_id")
    )
    return _with_next_checkpoint(
        pending,
        next_checkpoints,
        "record_id",
        "source_name",
        "extracted_at",
        "order_id",
    )


def incremental_extract_lookback(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    lookback: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Copy semi-structured records that changed since their source's checkpoint into a raw table.

    Rereads a ``lookback`` window before the checkpoint to catch tied timestamps and late commits.
    Records without a change timestamp are dead-lettered. Returns each record read, with its ``verdict`` and
    its source's ``next_checkpoint``. Checkpoints are saved in whole seconds; the lookback covers the lost precision.
    """
    outputs = Outputs(spark, output)
    checkpoints = outputs.resume_from(read_table(spark, data_dir, "saved_checkpoints"))
    records = read_table(spark, data_dir, "loose_records")
    extracted = materialize(
        incremental_extract(
            records,
            "changed_at",
            filter_checkpoints_by_format(checkpoints, TIMESTAMP),
            lookback,
        )
    )

    raw_table = KeyedTable(
        spark, outputs.path("raw"), ["loose_id"], schema=records.schema
    )
    next_checkpoints, _, _ = run_concurrently(
        spark,
        lambda: broadcast_if_small(compute_next_checkpoints(extracted, "changed_at")),
        lambda: raw_table.insert_new(healthy(extracted)),
        lambda: outputs.queue_failures(
            as_raw_records(extracted, "loose_id", ["changed_at", "entries"])
        ),
    )
    outputs.checkpoints.save(
        next_checkpoints.withColumn(
            "saved_value", substring_index("saved_value", ".", 1)
        )
    )

    verdict_expr = f"""CASE WHEN changed_at IS NULL THEN 'no_cursor'
                       WHEN changed_at <= {CHECKPOINT} THEN 'overlap'
                       ELSE 'new' END AS verdict"""
    return _with_next_checkpoint(
        extracted,
        next_checkpoints,
        "loose_id",
        "source_name",
        "changed_at",
        verdict_expr,
    )


def incremental_new_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List files modified since each source's checkpoint, with an action of ``read`` or ``retry``.

    Unreachable files are dead-lettered, and the checkpoint stays before them so that none is skipped.
    """
    outputs = Outputs(spark, output)
    checkpoints = outputs.resume_from(read_table(spark, data_dir, "saved_checkpoints"))
    pending = incremental_extract(
        read_table(spark, data_dir, "landed_files"), "modified_at", checkpoints
    )
    listings = materialize(get_latest_listings(pending))

    unreachable = listings.filter("byte_count IS NULL").selectExpr(
        f"source_name AS {SOURCE}",
        f"file_path AS {SOURCE_REF}",
        f"file_id AS {POSITION}",
    )
    error = failure("extract", ExtractionError, "the file could not be reached")
    next_checkpoints, _ = run_concurrently(
        spark,
        lambda: broadcast_if_small(compute_file_checkpoints(listings)),
        lambda: outputs.queue_failures(flag_errors(unreachable, error)),
    )
    outputs.checkpoints.save(next_checkpoints)

    file_columns = ("file_id", "source_name", "file_path", "modified_at")
    action_expr = "IF(byte_count IS NULL, 'retry', 'read') AS action"
    return _with_next_checkpoint(
        listings, next_checkpoints, *file_columns, action_expr, "byte_count"
    )


def source_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of pending feed records and the checkpoint state for each source."""
    checkpoints = read_table(spark, data_dir, "saved_checkpoints").select(
        "source_name",
        expr("saved_value IS NOT NULL AS has_value"),
        IDENTIFIER.parse(field("saved_value")).alias("saved_position"),
    )
    feed = read_table(spark, data_dir, "order_feed")
    is_pending = "saved_position IS NULL OR record_id > saved_position"
    backlog = (
        feed.join(broadcast_if_small(checkpoints), "source_name", "left")
        .groupBy("source_name", "saved_position", "has_value")
        .agg(
            expr("max(record_id) AS head_position"),
            expr(f"count(DISTINCT IF({is_pending}, record_id, NULL)) AS pending"),
            expr(f"min(IF({is_pending}, extracted_at, NULL)) AS oldest_pending_at"),
        )
    )
    state_expr = """CASE WHEN saved_position < head_position THEN 'behind'
                    WHEN saved_position = head_position THEN 'current'
                    WHEN saved_position > head_position THEN 'ahead'
                    WHEN has_value THEN 'unusable'
                    ELSE 'no_checkpoint' END"""
    return backlog.withColumn("state", expr(state_expr)).drop("has_value")


def _with_next_checkpoint(
    records: DataFrame, next_checkpoints: DataFrame, *columns: str
) -> DataFrame:
    joined = records.join(next_checkpoints, "source_name", "left")
    return joined.selectExpr(
        *columns, f"coalesce(reached, {CHECKPOINT}) AS next_checkpoint"
    )
