"""Jobs that extract text and raw records from files without loading them into a destination."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidegate.envelope import (
    ERROR,
    LINE,
    POSITION,
    RAW_BYTES,
    RAW_TEXT,
    SOURCE,
    SOURCE_REF,
    field,
    healthy,
)
from tidegate.functions.charsets import has_utf16_bom
from tidegate.operators.failures import drop_valid_payloads
from tidegate.operators.frames import broadcast_if_small
from tidegate.plans.orders import CSV_FIELDS, FIXED_WIDTH_FILES, FIXED_WIDTHS
from tidegate.plans.outputs import Outputs
from tidegate.session import cached, run_concurrently
from tidegate.sinks.keyed import KeyedTable
from tidegate.sources import landed
from tidegate.sources.extractors import ExtractorRegistry
from tidegate.sources.files import extract
from tidegate.sources.pickup import find_redeliveries
from tidegate.sources.tables import SCHEMAS, read_table, get_table_path
from tidegate.storage import materialize

_FILE_ID = f"{POSITION} AS file_id"
_LINE_NO = f"{LINE} AS line_no"
_FILE_PATH = f"{SOURCE_REF} AS file_path"
_ERROR_TYPE = f"{ERROR}.type AS error_type"


def trace_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source file name and row number of each feed record, for tracing bad records."""
    records = extract(
        spark,
        "parquet",
        get_table_path(data_dir, "order_feed"),
        "order_feed",
        SCHEMAS["order_feed"],
    )
    file_name = f"substring_index({SOURCE_REF}, '/', -1) AS file_name"
    return records.selectExpr(
        file_name, f"{LINE} AS row_no", "record_id", "source_name", "order_id"
    )


def decode_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode each landed file to text and report the detected encoding.

    Unreachable or undecodable files are dead-lettered with their path and original bytes.
    """
    decoded = materialize(landed.read_text(read_table(spark, data_dir, "landed_files")))
    Outputs(spark, output).queue_failures(decoded)
    return decoded.selectExpr(
        _FILE_ID,
        "encoding",
        "text AS decoded_text",
        "bigint(length(text)) AS char_count",
        _ERROR_TYPE,
    )


def extract_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read files as numbered lines, decoding each separately so that an invalid byte fails only its line.

    Skips unreachable files, which have no lines, and UTF-16 files, which cannot be split on LF bytes.
    """
    files = read_table(spark, data_dir, "landed_files", spread=True).filter(
        ~has_utf16_bom(field("file_bytes"))
    )
    return landed.read_mixed_encoding_lines(files).selectExpr(
        _FILE_ID,
        _LINE_NO,
        _FILE_PATH,
        "encoding",
        "text AS line_text",
        _ERROR_TYPE,
        f"{RAW_BYTES} AS raw_bytes",
    )


def extract_csv_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read CSV files into raw text records. Malformed records and files are flagged and dead-lettered."""
    files = read_table(spark, data_dir, "landed_files", spread=True).filter(
        "file_format = 'csv'"
    )
    records = materialize(drop_valid_payloads(landed.read_csv(files, CSV_FIELDS)))
    Outputs(spark, output).queue_failures(records)
    return records.selectExpr(
        _FILE_ID, f"{LINE} AS record_no", *CSV_FIELDS, _ERROR_TYPE
    )


def validate_json_lines(files: DataFrame) -> DataFrame:
    """Return the non-empty lines of ``files``, flagging any that are not exactly one JSON object."""
    return landed.read_json_lines(files, fields=())


def to_raw_lines(lines: DataFrame) -> DataFrame:
    """Keep the lines that passed validation and project them to the raw table's schema."""
    return healthy(lines).selectExpr(
        _FILE_ID,
        _LINE_NO,
        f"{SOURCE} AS source_name",
        _FILE_PATH,
        f"{RAW_TEXT} AS raw_line",
    )


def quarantine_corrupt_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid JSON lines to the raw table, quarantine the rest, and return the quarantined lines.

    The result includes the exact location and text of each corrupt line so that the producer can re-export it.
    """
    outputs = Outputs(spark, output)
    raw = KeyedTable(spark, outputs.path("raw"), ["file_id", "line_no"])
    files = read_table(spark, data_dir, "landed_files", spread=True).filter(
        "file_format = 'jsonl'"
    )
    with cached(validate_json_lines(files)) as lines:
        lines.count()
        run_concurrently(
            spark,
            lambda: raw.insert_new(to_raw_lines(lines)),
            lambda: outputs.queue_failures(lines),
        )
    return outputs.dead_letters.read().selectExpr(
        "position AS file_id",
        "line_no",
        "source_ref AS file_path",
        "payload AS raw_line",
        "error_type",
    )


def extract_by_name(
    spark: SparkSession, data_dir: str, extractor_name: str, registry: ExtractorRegistry
) -> DataFrame:
    """Extract all raw records from the sources configured to use ``extractor_name``."""
    extractor = registry.resolve(extractor_name)
    source_configs = read_table(spark, data_dir, "feed_sources").filter(
        field("extractor") == extractor_name
    )
    sources = broadcast_if_small(source_configs.select("source_name"))
    source_rows = read_table(spark, data_dir, extractor.table).join(
        sources, "source_name", "left_semi"
    )
    return extractor.extract(source_rows, None).records


def extract_plugin_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the fixed-width extractor as a user plugin and run it by name."""
    registry = ExtractorRegistry()
    registry.register("fixed", FIXED_WIDTH_FILES)
    records = extract_by_name(spark, data_dir, "fixed", registry)
    return records.selectExpr(_FILE_ID, _LINE_NO, *FIXED_WIDTHS, _ERROR_TYPE)


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify landed files as first deliveries, exact duplicates or rewrites of an existing path."""
    return find_redeliveries(read_table(spark, data_dir, "landed_files"))
