"""Readers for directories of Parquet files delivered by external producers."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    expr,
    inline,
    lit,
    replace,
    struct,
    substring_index,
    try_url_decode,
    when,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tidegate.envelope import (
    LINE,
    RAW_FIELDS,
    SOURCE,
    SOURCE_REF,
    failure,
    field,
    flag_errors,
)
from tidegate.errors import DecodingError, ExtractionError
from tidegate.operators.frames import to_struct_type, union_by_name, create_literal_df
from tidegate.session import ship_package
from tidegate.storage import Folder, escape_glob_path, materialize

DELIVERY = "_delivery"

_EXTRACTION_ERROR_TYPE = ExtractionError.__name__
_DECODING_ERROR_TYPE = DecodingError.__name__
_FOOTER_SCHEMA = "rows BIGINT, error_type STRING, message STRING"


class _Problem(NamedTuple):
    path: str
    error_type: str
    message: str


def read_parquet_deliveries(
    spark: SparkSession, folders: Sequence[str], schema: StructType | str, source: str
) -> DataFrame:
    """Read the records in ``folders`` using the declared ``schema``.

    Columns missing from a file are null. ``_delivery`` holds the name of each record's parent
    directory. A bad delivery never blocks the others: a missing directory produces one
    ``ExtractionError`` row, and a file that is not Parquet, has an incompatible column type, or is
    only partially readable produces one ``DecodingError`` row.
    """
    schema = to_struct_type(schema)
    missing = {folder for folder in folders if not Folder(spark, folder).exists()}
    records_df = read_parquet_files(
        spark,
        [escape_glob_path(folder) for folder in sorted(set(folders) - missing)],
        schema,
    )
    folder_errors = [
        _Problem(
            f"{folder.rstrip('/')}/",
            _EXTRACTION_ERROR_TYPE,
            "the folder does not exist",
        )
        for folder in missing
    ]
    lineage = {SOURCE: lit(source), DELIVERY: _parent_dir_name(field(SOURCE_REF))}
    return union_by_name(
        [records_df, _to_failed_records(spark, folder_errors)]
    ).withColumns(lineage)


def read_parquet_files(
    spark: SparkSession, paths: Sequence[str], schema: StructType, **options: str
) -> DataFrame:
    """Read the valid files at ``paths`` with lineage columns, adding one error row per invalid file.

    Corruption inside a file only surfaces when every column is read, so a full validation scan first compares
    readable row counts with the footer counts. Only the paths and errors of bad files are collected to the
    driver. The final scan excludes those files and fails on any error, so it never drops rows silently.
    """

    def scan_files(
        excluded_files: Sequence[_Problem], ignore_corrupt: bool
    ) -> DataFrame:
        read_options = {
            "recursiveFileLookup": True,
            **options,
            "ignoreCorruptFiles": ignore_corrupt,
        }
        df = spark.read.schema(schema).options(**read_options).parquet(*paths)
        path = col("_metadata.file_path")
        raw_fields = struct(*map(field, df.columns)).alias(RAW_FIELDS)
        filtered_df = df.where(
            ~path.isin([file_error.path for file_error in excluded_files])
        )
        return filtered_df.select(
            "*",
            raw_fields,
            path.alias(SOURCE_REF),
            expr(f"_metadata.row_index + 1 AS {LINE}"),
        )

    footers_df = _read_footers(
        spark, scan_files([], ignore_corrupt=True).inputFiles(), schema
    )
    file_errors = [
        _Problem(*row)
        for row in footers_df.where("error_type IS NOT NULL").drop("rows").collect()
    ]
    readable_count_expr = expr(
        f"count_if(octet_length(string({RAW_FIELDS})) > 0) AS readable"
    )
    counts_df = (
        scan_files(file_errors, ignore_corrupt=True)
        .groupBy(SOURCE_REF)
        .agg(readable_count_expr)
    )
    mismatched_df = (
        footers_df.join(counts_df, SOURCE_REF, "left")
        .fillna({"readable": 0})
        .where("readable <> rows")
    )
    for path, readable_count, expected_count in mismatched_df.select(
        SOURCE_REF, "readable", "rows"
    ).collect():
        file_errors.append(
            _Problem(
                path,
                _DECODING_ERROR_TYPE,
                f"only {readable_count} of {expected_count} rows are readable",
            )
        )
    return union_by_name(
        [
            scan_files(file_errors, ignore_corrupt=False),
            _to_failed_records(spark, file_errors),
        ]
    )


def _read_footers(
    spark: SparkSession, uris: Sequence[str], schema: StructType
) -> DataFrame:
    """Read each file's footer on the executors and return its row count or error."""
    expected_schema = to_arrow_schema(schema)
    footer_type = pa.struct(to_arrow_schema(to_struct_type(_FOOTER_SCHEMA)))

    def inspect_footers(uri_batch: pa.Array) -> pa.Array:
        return pa.array(
            [_inspect_footer(uri, expected_schema) for uri in uri_batch.to_pylist()],
            footer_type,
        )

    ship_package(spark)
    footer = inline(array(arrow_udf(inspect_footers, _FOOTER_SCHEMA)("uri")))
    normalized_uri = expr(f"replace(uri, ':///', ':/') AS {SOURCE_REF}")
    return materialize(
        create_literal_df(spark, zip(uris), "uri STRING").select(normalized_uri, footer)
    )


def _to_failed_records(
    spark: SparkSession, file_errors: Sequence[_Problem]
) -> DataFrame:
    errors_df = create_literal_df(
        spark, file_errors, f"{SOURCE_REF} STRING, error_type STRING, message STRING"
    )
    stage = expr(f"IF(error_type = '{_EXTRACTION_ERROR_TYPE}', 'extract', 'decode')")
    return flag_errors(
        errors_df, failure(stage, field("error_type"), field("message"))
    ).drop("error_type", "message")


def _parent_dir_name(uri: Column) -> Column:
    folder = substring_index(substring_index(uri, "/", -2), "/", 1)
    decoded = try_url_decode(replace(folder, lit("+"), lit("%2B")))
    return coalesce(when(folder.contains("%"), decoded), folder)


def _inspect_footer(uri: str, expected_schema: pa.Schema) -> dict[str, object]:
    try:
        filesystem, path = pyarrow.fs.FileSystem.from_uri(
            re.sub("^s3[an]:", "s3:", uri)
        )
        input_file = filesystem.open_input_file(path)
    except OSError as error:
        return {"error_type": _EXTRACTION_ERROR_TYPE, "message": str(error)}
    except pa.ArrowInvalid:
        # PyArrow does not support this file system. Validation is skipped, so a corrupt file fails the job.
        return {}
    try:
        with input_file:
            parquet_file = pyarrow.parquet.ParquetFile(input_file)
    except (OSError, pa.ArrowInvalid) as error:
        return {"error_type": _DECODING_ERROR_TYPE, "message": str(error)}
    type_mismatches = [
        f"{column.name} is {column.type}"
        for column in parquet_file.schema_arrow
        if column.name in expected_schema.names
        and not _is_compatible_type(
            column.type, expected_schema.field(column.name).type
        )
    ]
    if type_mismatches:
        return {
            "error_type": _DECODING_ERROR_TYPE,
            "message": f"wrong types: {', '.join(type_mismatches)}",
        }
    return {"rows": parquet_file.metadata.num_rows}


def _is_compatible_type(actual: pa.DataType, expected: pa.DataType) -> bool:
    """Return whether ``actual`` is in the same type family as ``expected`` and no wider."""
    arrow_types = pa.types
    if arrow_types.is_dictionary(actual):
        return _is_compatible_type(actual.value_type, expected)
    if arrow_types.is_decimal(actual) and arrow_types.is_decimal(expected):
        return (
            0 <= expected.scale - actual.scale <= expected.precision - actual.precision
        )
    for is_numeric in (arrow_types.is_signed_integer, arrow_types.is_floating):
        if is_numeric(actual) and is_numeric(expected):
            return actual.bit_width <= expected.bit_width
    is_same_family = any(
        is_type(actual) and is_type(expected)
        for is_type in (arrow_types.is_timestamp, arrow_types.is_nested)
    )
    return is_same_family or str(actual).removeprefix("large_") == str(expected)
