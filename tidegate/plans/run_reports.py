"""Reports on past runs, built from shipped JSON logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructField, StructType, VariantType

from tidegate.envelope import POSITION, field, healthy
from tidegate.functions.json_text import integer_or_null, if_string
from tidegate.functions.text import IDENTIFIER, UTC_INSTANT
from tidegate.operators.decoding import parse_json_objects
from tidegate.operators.failures import drop_valid_payloads
from tidegate.operators.skew import with_preceding_max
from tidegate.operators.validation import validate
from tidegate.plans.outputs import Outputs
from tidegate.sources.tables import read_table
from tidegate.storage import materialize

MAX_COUNT_DIGITS = 9

_REQUIRED_EVENT_SCHEMA = (
    "run_id STRING NOT NULL, event STRING NOT NULL, timestamp TIMESTAMP_NTZ NOT NULL"
)
_EVENT_PARSERS = {
    "run_id": if_string,
    "event": if_string,
    "timestamp": lambda value: UTC_INSTANT.parse(if_string(value)),
}


def parse_log_lines(logs: DataFrame, extra_fields: Sequence[str]) -> DataFrame:
    """Parse log lines, flagging those without a valid ``run_id``, ``event`` and ``timestamp``.

    The ``extra_fields`` are parsed as variants to preserve their JSON types.
    """
    field_names = [*_EVENT_PARSERS, *extra_fields]
    schema = StructType([StructField(name, VariantType()) for name in field_names])
    logs_with_position = logs.withColumn(POSITION, field("log_id"))
    parsed = parse_json_objects(
        logs_with_position, "log_text", schema, numbers_as_text=False
    )
    return validate(parsed, _REQUIRED_EVENT_SCHEMA, _EVENT_PARSERS)


def run_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return one row per run with its written and rejected counts and outcome (finished, crashed or unfinished).

    Invalid log lines are written to the dead-letter queue.
    """
    detail_columns = {
        "source": field("source").try_cast("string"),
        "extractor": field("extractor").try_cast("string"),
        "written": integer_or_null(field("written"), MAX_COUNT_DIGITS),
        "rejected": integer_or_null(field("rejected"), MAX_COUNT_DIGITS),
    }
    lines = parse_log_lines(
        read_table(spark, data_dir, "run_logs", spread=True), list(detail_columns)
    )
    lines = materialize(drop_valid_payloads(lines.withColumns(detail_columns)))
    Outputs(spark, output).queue_failures(lines)

    valid_lines = (
        healthy(lines).select("log_id", *_EVENT_PARSERS, *detail_columns).distinct()
    )
    outcome_expr = """CASE WHEN bool_or(event = 'run_crashed') THEN 'crashed'
                      WHEN bool_or(event = 'run_finished') THEN 'finished'
                      ELSE 'unfinished' END AS outcome"""
    return valid_lines.groupBy("run_id").agg(
        expr("min_by(source, struct(timestamp, log_id)) AS source_name"),
        expr("min_by(extractor, struct(timestamp, log_id)) AS extractor"),
        expr("min(timestamp) AS first_at"),
        expr("max(timestamp) AS last_at"),
        expr("count(*) AS log_lines"),
        expr("zeroifnull(sum(IF(event = 'batch_loaded', written, 0))) AS written"),
        expr(
            "zeroifnull(sum(IF(event = 'records_rejected', rejected, 0))) AS rejected"
        ),
        expr(outcome_expr),
    )


def checkpoint_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find save events that moved a source's checkpoint backward, causing later runs to reprocess records."""
    lines = parse_log_lines(
        read_table(spark, data_dir, "run_logs", spread=True), ["source", "checkpoint"]
    )
    save_events = (
        healthy(lines)
        .filter("event = 'checkpoint_saved'")
        .select(
            "log_id",
            if_string(field("source")).alias("source_name"),
            "run_id",
            field("timestamp").alias("saved_at"),
            IDENTIFIER.parse(if_string(field("checkpoint"))).alias("saved_position"),
        )
        .dropna()
        .distinct()
    )
    with_prior_max = with_preceding_max(
        save_events,
        ["source_name"],
        ["saved_at", "log_id"],
        "saved_position",
        "highest_before",
    )
    return with_prior_max.filter("saved_position < highest_before")


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that started while an earlier run of the same source was still logging.

    Such runs read the same records and race to save the checkpoint. ``busy_until`` is the latest log
    timestamp across all runs of the source that started earlier.
    """
    lines = healthy(
        parse_log_lines(
            read_table(spark, data_dir, "run_logs", spread=True), ["source"]
        )
    )
    runs = (
        lines.groupBy(if_string(field("source")).alias("source_name"), "run_id")
        .agg(expr("min(timestamp) AS first_at"), expr("max(timestamp) AS last_at"))
        .filter("source_name IS NOT NULL")
    )
    with_prior_max = with_preceding_max(
        runs, ["source_name"], ["first_at", "run_id"], "last_at", "busy_until"
    )
    return with_prior_max.filter("first_at < busy_until")
