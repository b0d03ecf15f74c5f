"""Schemas and readers for the order service's input tables.

Each table is a Parquet file or directory named ``<name>.parquet`` in a single data directory. An
explicit schema avoids a footer scan for schema inference and makes type changes fail loudly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidegate.storage import escape_glob_path

# Set this to a partition count when inputs are not splittable, such as files with a single row group.
INPUT_PARTITIONS_CONF = "spark.tidegate.spreadInputsOver"

# An order as delivered by producers: every value is an unvalidated string.
RAW_ORDER_SCHEMA = (
    "order_id STRING, customer_ref STRING, status STRING, total STRING, last_seen STRING, "
    "line_items ARRAY<STRUCT<sku: STRING, quantity: STRING, amount: STRING>>, note STRING"
)
STORED_ORDER_SCHEMA = (
    "order_id BIGINT, customer_ref STRING, status STRING, total DECIMAL(18,2), "
    "last_seen TIMESTAMP_NTZ"
)

SCHEMAS = {
    "order_feed": f"record_id BIGINT, source_name STRING, extracted_at TIMESTAMP_NTZ, {RAW_ORDER_SCHEMA}",
    "order_store": STORED_ORDER_SCHEMA,
    "load_batches": (
        f"stage_id BIGINT, batch_id BIGINT, {STORED_ORDER_SCHEMA}, "
        "ship_date DATE, gift BOOLEAN, weight_kg DOUBLE"
    ),
    "order_lines": (
        "line_id BIGINT, order_id BIGINT, line_no INT, sku STRING, quantity INT, "
        "amount DECIMAL(18,2), extracted_at TIMESTAMP_NTZ"
    ),
    "landed_files": (
        "file_id BIGINT, source_name STRING, file_path STRING, file_format STRING, "
        "modified_at TIMESTAMP_NTZ, file_bytes BINARY"
    ),
    "loose_records": (
        "loose_id BIGINT, source_name STRING, changed_at TIMESTAMP_NTZ, "
        "entries ARRAY<STRUCT<field_name: STRING, field_value: STRING>>"
    ),
    "dead_letters": (
        "dlq_id BIGINT, source_name STRING, run_id STRING, stage STRING, error_type STRING, "
        "error_message STRING, payload STRING, corrected_payload STRING, attempts INT, "
        "failed_at TIMESTAMP_NTZ, resolved_at TIMESTAMP_NTZ"
    ),
    "run_logs": "log_id BIGINT, log_text STRING",
    "feed_sources": "source_name STRING, extractor STRING, key_fields ARRAY<STRING>",
    "field_specs": "source_name STRING, field_name STRING, field_type STRING, is_required BOOLEAN",
    "saved_checkpoints": "source_name STRING, saved_value STRING, updated_at TIMESTAMP_NTZ",
    "error_types": "error_type STRING, parent_type STRING",
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read an input table. Set ``spread`` before expensive per-row work; see ``repartition_if_configured``."""
    df = spark.read.schema(SCHEMAS[name]).parquet(
        escape_glob_path(get_table_path(data_dir, name))
    )
    return repartition_if_configured(df) if spread else df


def repartition_if_configured(df: DataFrame) -> DataFrame:
    """Repartition ``df`` to the partition count in ``INPUT_PARTITIONS_CONF``, if set, regardless of data size."""
    num_partitions = df.sparkSession.conf.get(INPUT_PARTITIONS_CONF, None)
    return df.repartition(int(num_partitions)) if num_partitions else df


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream that processes each file once, regardless of file age."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        maxFileAge="36500d", recursiveFileLookup=True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Use a glob pattern so the table can be either a single file or a directory.
    return reader.parquet(f"{escape_glob_path(str(data_dir))}/{{{name}.parquet}}")
