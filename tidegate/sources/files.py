"""Readers that extract raw records directly from files or any Spark data source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_position,
    array_size,
    coalesce,
    contains,
    expr,
    lit,
    min_by,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tidegate.envelope import (
    ERROR,
    ORIGIN,
    RAW_BYTES,
    RAW_FIELDS,
    RAW_TEXT,
    SOURCE,
    SOURCE_REF,
    failure,
    field,
    flag_errors,
    quoted,
)
from tidegate.errors import DecodingError, ExtractionError, UnknownExtractorError
from tidegate.functions import charsets, csv_text
from tidegate.functions.times import to_utc_ntz
from tidegate.operators.decoding import (
    DEFAULT_ENCODINGS,
    decode_fallback,
    quarantine_corrupt,
    with_raw_fields,
)
from tidegate.operators.frames import (
    RawFields,
    broadcast_if_small,
    computed_once,
    create_literal_df,
    to_raw_schema,
)
from tidegate.session import jvm_errors_as, read_with_defaults
from tidegate.sources import landed
from tidegate.sources.deliveries import read_parquet_files

_TEXT_FORMATS = ("text", "jsonl", "csv")
_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)
_UNREACHABLE_CONDITIONS = ("PATH_NOT_FOUND", "FAILED_JDBC")


def extract(
    spark: SparkSession,
    fmt: str,
    path: str | None,
    source: str,
    fields: RawFields | None = None,
    encodings: Sequence[str] = DEFAULT_ENCODINGS,
    **options: str,
) -> DataFrame:
    """Read ``path`` as raw records for ``source``, with lineage columns.

    ``text``, ``jsonl`` and ``csv`` are read line by line, so large files are split across tasks and an
    undecodable or corrupt line does not affect the others. ``jsonl`` and ``csv`` require ``fields``. CSV
    columns are mapped by header if the file's first line contains most of the field names, and by position
    otherwise. UTF-16 lines and quoted line breaks are flagged with a ``DecodingError``; read such files
    whole, using ``list_files`` and a reader from ``landed``.

    A corrupt ``parquet`` file produces one ``DecodingError`` record. Any other ``fmt``, such as ``jdbc`` or a
    registered Python data source, is delegated to Spark, with ``fields`` as the schema if given. A format
    Spark does not recognize raises ``UnknownExtractorError``. An unreachable path or database produces one
    ``ExtractionError`` record, whose dead-letter entry is resolved by the first job that reads it successfully.
    """
    schema = _get_declared_schema(fmt, fields)
    origin = path or options.get("dbtable") or options.get("query") or fmt
    try:
        with jvm_errors_as(
            ExtractionError, "java.sql.SQLException", "java.net.SocketException"
        ):
            records_df = _read_files(spark, fmt, path, schema, encodings, options)
    except (AnalysisException, ExtractionError) as error:
        if isinstance(error, AnalysisException) and not str(
            error.getCondition()
        ).startswith(_UNREACHABLE_CONDITIONS):
            raise
        # Redact the connection URL, which may contain a password.
        message = (
            str(error).replace(options["url"], "<url>")
            if "url" in options
            else str(error)
        )
        records_df = _build_extraction_error_df(
            spark, origin, message, schema or to_raw_schema(["text"])
        )
    return records_df.withColumns({SOURCE: lit(source), ORIGIN: lit(origin)})


def extract_stream(
    spark: SparkSession,
    fmt: str,
    path: str,
    source: str,
    fields: RawFields | None = None,
    encodings: Sequence[str] = DEFAULT_ENCODINGS,
    **options: str,
) -> DataFrame:
    """Streaming version of ``extract`` for ``text``, ``jsonl`` or ``csv`` files that land under ``path``.

    Each file is read whole, so every record has a file path and record number, and UTF-16 is supported.
    """
    schema = _get_declared_schema(fmt, fields)
    if fmt not in _TEXT_FORMATS:
        raise UnknownExtractorError(
            f"unknown stream format {fmt!r}; known are {sorted(_TEXT_FORMATS)}"
        )
    files_df = watch_files(spark, path, source, **options)
    if fmt == "csv":
        return landed.read_csv(files_df, schema.names, encodings)
    return (
        landed.read_json_lines(files_df, schema, encodings)
        if fmt == "jsonl"
        else landed.read_lines(files_df, encodings)
    )


def list_files(
    spark: SparkSession, path: str, source: str, **options: str
) -> DataFrame:
    """Recursively list the non-empty files at ``path``, in the schema that the ``landed`` readers expect.

    Each file is loaded fully into memory, so this is best suited to many moderately sized files.
    """
    return _to_file_listing(
        spark.read.load(path, "binaryFile", recursiveFileLookup="true", **options),
        source,
    )


def watch_files(
    spark: SparkSession, path: str, source: str | Column, **options: str
) -> DataFrame:
    """Streaming version of ``list_files`` that emits each file once. ``source`` may be derived from ``path``."""
    read_options = {"recursiveFileLookup": "true", "maxFileAge": "36500d", **options}

    def load_stream(session: SparkSession) -> DataFrame:
        return session.readStream.load(
            path, "binaryFile", _BINARY_FILE_SCHEMA, **read_options
        )

    return _to_file_listing(
        read_with_defaults(spark, _small_file_read_defaults(spark), load_stream), source
    )


def _small_file_read_defaults(spark: SparkSession) -> dict[str, str]:
    """Return Spark settings tuned for reading many small files.

    By default, Spark lists each new file in its own task, caches the result and reads only a few files per task.
    """
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            4 * spark.sparkContext.defaultParallelism
        ),
        "spark.sql.sources.ignoreDataLocality": "true",
        "spark.sql.hive.filesourcePartitionFileCacheSize": "0",
        "spark.sql.files.openCostInBytes": "32k",
    }


def _to_file_listing(files_df: DataFrame, source: str | Column) -> DataFrame:
    return files_df.select(
        xxhash64("path", "modificationTime").alias("file_id"),
        lit(source).alias("source_name"),
        field("path").alias("file_path"),
        to_utc_ntz(field("modificationTime")).alias("modified_at"),
        field("content").alias("file_bytes"),
    )


def _get_declared_schema(fmt: str, fields: RawFields | None) -> StructType | None:
    if fields is None and fmt in ("jsonl", "csv"):
        raise ValueError(f"the format {fmt!r} needs its fields")
    return None if fields is None else to_raw_schema(fields)


def _read_files(
    spark: SparkSession,
    fmt: str,
    path: str | None,
    schema: StructType | None,
    encodings: Sequence[str],
    options: dict[str, str],
) -> DataFrame:
    if fmt == "parquet":
        options = {"recursiveFileLookup": "false", **options}
        return read_parquet_files(
            spark,
            [path],
            schema or _infer_parquet_schema(spark, path, options),
            **options,
        )
    if fmt not in _TEXT_FORMATS:
        return _read_with_spark_reader(spark, fmt, path, schema, options)
    # The text source preserves the raw bytes, whereas the CSV and JSON readers replace invalid ones.
    text_df = spark.read.options(**options).text(path).filter("value <> ''")
    line_exprs = (f"_metadata.file_path AS {SOURCE_REF}", "binary(value) AS _bytes")
    lines_df = _decode_lines(text_df.selectExpr(*line_exprs), encodings)
    if fmt != "csv":
        return (
            quarantine_corrupt(lines_df, "text", "json", schema)
            if fmt == "jsonl"
            else lines_df
        )
    first_blocks_df = text_df.filter("_metadata.file_block_start = 0").selectExpr(
        *line_exprs, "monotonically_increasing_id() AS nth"
    )
    first_lines_df = first_blocks_df.groupBy(SOURCE_REF).agg(
        min_by("_bytes", "nth").alias("_bytes")
    )
    return _parse_csv(lines_df, _decode_lines(first_lines_df, encodings), schema.names)


def _decode_lines(lines_df: DataFrame, encodings: Sequence[str]) -> DataFrame:
    """Decode each line's ``_bytes``. Lines are split on LF, so UTF-16 is flagged by its BOM or NUL bytes."""
    content = field("_bytes")
    is_utf16_or_binary = charsets.has_utf16_bom(content) | contains(content, lit(b"\0"))
    flagged_df = flag_errors(
        lines_df,
        when(
            is_utf16_or_binary,
            failure("decode", DecodingError, "the line is UTF-16, or not text at all"),
        ),
    )
    prepared_df = flagged_df.withColumns(
        {
            "_wide": when(is_utf16_or_binary, content),
            "_bytes": when(~is_utf16_or_binary, charsets.strip_utf8_bom(content)),
        }
    )
    decoded_df = decode_fallback(
        prepared_df, "_bytes", encodings, byte_order_marks=False
    )
    return decoded_df.withColumn(RAW_BYTES, coalesce(RAW_BYTES, "_wide")).drop("_wide")


def _parse_csv(
    lines_df: DataFrame, first_lines_df: DataFrame, field_names: Sequence[str]
) -> DataFrame:
    expected_header = lit(list(field_names))
    text = field(RAW_TEXT)
    header = field("_header")
    custom_headers_df = first_lines_df.select(
        SOURCE_REF, csv_text.split_fields(field("text")).alias("_header")
    ).filter(
        (2 * array_size(array_intersect(header, expected_header)) > len(field_names))
        & (header != expected_header)
    )
    with_headers_df = lines_df.withColumnRenamed("text", RAW_TEXT).join(
        broadcast_if_small(custom_headers_df), SOURCE_REF, "left"
    )
    values = when(csv_text.has_valid_quoting(text), csv_text.split_fields(text))
    parsed_df = computed_once(
        with_headers_df,
        {"_values": values, "_header": coalesce(header, expected_header)},
    )
    parse_error = failure(
        "decode",
        DecodingError,
        expr("concat('the text is not ', size(_header), ' CSV values')"),
    )
    has_wrong_field_count = expr("NOT array_size(_values) <=> size(_header)")
    flagged_df = flag_errors(
        parsed_df.filter("NOT _values <=> _header"),
        when(has_wrong_field_count, parse_error),
    )
    with_positions_df = flagged_df.withColumn(
        "_places",
        array(*[array_position(header, name).cast("int") for name in field_names]),
    )
    field_exprs = {
        name: f"get(_values, _places[{index}] - 1)"
        for index, name in enumerate(field_names)
    }
    return with_raw_fields(with_positions_df.drop(*field_names), field_exprs).drop(
        "_values", "_header", "_places"
    )


def _infer_parquet_schema(
    spark: SparkSession, path: str, options: dict[str, str]
) -> StructType:
    """Infer the merged schema of all files that have a readable footer."""
    try:
        return (
            spark.read.options(**options)
            .options(mergeSchema=True, ignoreCorruptFiles=True)
            .parquet(path)
            .schema
        )
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return to_raw_schema(["text"])


def _read_with_spark_reader(
    spark: SparkSession,
    fmt: str,
    path: str | None,
    schema: StructType | None,
    options: dict[str, str],
) -> DataFrame:
    with jvm_errors_as(
        UnknownExtractorError, "org.apache.spark.SparkClassNotFoundException"
    ):
        df = spark.read.load(path, fmt, schema, **options)
    raw_fields_expr = f"struct({', '.join(map(quoted, df.columns))}) AS {RAW_FIELDS}"
    if not df.inputFiles():
        return df.selectExpr("*", raw_fields_expr).withColumn(
            SOURCE_REF, lit(path).cast("string")
        )
    return df.selectExpr("*", raw_fields_expr, f"_metadata.file_path AS {SOURCE_REF}")


def _build_extraction_error_df(
    spark: SparkSession, origin: str, message: str, schema: StructType
) -> DataFrame:
    null_row_df = create_literal_df(spark, [[None] * len(schema)], schema.toNullable())
    return null_row_df.withColumns(
        {SOURCE_REF: lit(origin), ERROR: failure("extract", ExtractionError, message)}
    )
