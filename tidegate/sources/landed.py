"""Readers that parse records from the binary content of landed files.

The input is a file listing with ``file_id``, ``source_name``, ``file_path`` and ``file_bytes``, where
null bytes indicate an unreachable file. Every reader returns one row per record, with lineage
columns. A file-level failure produces a single error row with line number 0.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    array_remove,
    expr,
    get,
    length,
    posexplode_outer,
    regexp_replace,
    size,
    split,
    when,
)

from tidegate.envelope import (
    ERROR,
    LINE,
    POSITION,
    RAW_BYTES,
    RAW_TEXT,
    SOURCE,
    SOURCE_REF,
    failure,
    field,
    flag_errors,
    is_valid_record,
)
from tidegate.errors import DecodingError
from tidegate.functions import charsets, csv_text
from tidegate.functions.text import split_lines
from tidegate.operators.decoding import (
    DEFAULT_ENCODINGS,
    decode_fallback,
    quarantine_corrupt,
    with_raw_fields,
)
from tidegate.operators.frames import RawFields, computed_once

_LINEAGE_COLUMNS = (
    f"source_name AS {SOURCE}",
    f"file_path AS {SOURCE_REF}",
    f"file_id AS {POSITION}",
)


def read_text(
    files_df: DataFrame,
    encodings: Sequence[str] = DEFAULT_ENCODINGS,
    stray_marks: bool = False,
) -> DataFrame:
    """Decode each file into one row with its full ``text`` and its ``encoding``."""
    return decode_fallback(
        files_df.selectExpr(*_LINEAGE_COLUMNS, "file_bytes"),
        "file_bytes",
        encodings,
        stray_marks=stray_marks,
    )


def read_lines(
    files_df: DataFrame,
    encodings: Sequence[str] = DEFAULT_ENCODINGS,
    count_empty: bool = True,
) -> DataFrame:
    """Return the ``text`` of every non-empty line, using one encoding per file.

    If ``count_empty`` is true, empty lines count toward line numbers.
    """
    line_array = split_lines(field("text"))
    if not count_empty:
        line_array = array_append(array_remove(line_array, ""), "")
    lines_df = _explode_with_position(
        read_text(files_df, encodings, stray_marks=True), line_array, "text"
    )
    return lines_df.filter("text IS NULL OR text <> ''").drop("encoding")


def read_mixed_encoding_lines(
    files_df: DataFrame, encodings: Sequence[str] = DEFAULT_ENCODINGS
) -> DataFrame:
    """Like ``read_lines``, but decode each line independently and report its ``encoding``.

    Mixed encodings or invalid bytes then affect only individual lines. Lines are split on LF bytes,
    so the files must be reachable and must not be UTF-16.
    """
    content = charsets.decode_latin1(field("file_bytes"))
    line_array = split(regexp_replace(content, r"\A\xEF\xBB\xBF", ""), r"\r?\n|\r\z")
    lines_df = _explode_with_position(
        files_df.selectExpr(*_LINEAGE_COLUMNS, "file_bytes"), line_array, "file_bytes"
    )
    non_empty_df = lines_df.filter("file_bytes <> ''")
    line_bytes_df = non_empty_df.withColumn(
        "file_bytes", charsets.encode_latin1(field("file_bytes"))
    )
    return decode_fallback(
        line_bytes_df, "file_bytes", encodings, byte_order_marks=False
    )


def read_json_lines(
    files_df: DataFrame,
    fields: RawFields,
    encodings: Sequence[str] = DEFAULT_ENCODINGS,
    count_empty: bool = True,
) -> DataFrame:
    """Parse every non-empty line as one JSON object and return its raw ``fields``."""
    return quarantine_corrupt(
        read_lines(files_df, encodings, count_empty), "text", "json", fields
    )


def read_fixed_width(
    files_df: DataFrame,
    widths: Mapping[str, int],
    encodings: Sequence[str] = DEFAULT_ENCODINGS,
) -> DataFrame:
    """Parse every non-empty line as space-padded fields of the given ``widths``, in characters.

    Blank fields are null. A line of the wrong length is flagged with a ``DecodingError``.
    """
    line_length = sum(widths.values())
    lines_df = read_lines(files_df, encodings).withColumnRenamed("text", RAW_TEXT)
    length_error = failure(
        "decode", DecodingError, f"the line is not {line_length} characters long"
    )
    flagged_df = flag_errors(
        lines_df, when(length(RAW_TEXT) != line_length, length_error)
    )
    start_positions = accumulate(widths.values(), initial=1)
    field_exprs = {
        name: f"trim(substring({RAW_TEXT}, {start}, {width}))"
        for (name, width), start in zip(widths.items(), start_positions)
    }
    return with_raw_fields(flagged_df, field_exprs)


def read_csv(
    files_df: DataFrame,
    fields: Sequence[str],
    encodings: Sequence[str] = DEFAULT_ENCODINGS,
) -> DataFrame:
    """Parse RFC 4180 files into raw ``fields``, mapping columns by each file's header.

    Columns may be in any order. Empty and missing fields are null. A record whose field count differs
    from its header's is flagged with a ``DecodingError``. Invalid quoting fails the whole file with
    the same error type, because its record boundaries cannot be trusted.
    """
    header = field("_header")
    field_positions = array(
        *[array_position(header, name).cast("int") for name in fields]
    )
    with_positions_df = (
        _split_csv_files(files_df, encodings)
        .filter(f"{ERROR} IS NOT NULL OR size(_records) > 1")
        .withColumn("_header", csv_text.split_fields(get("_records", 0)))
        .withColumns({"_width": size(header), "_places": field_positions})
        .drop("text", "encoding", "_original", "_header")
    )
    data_records = expr("slice(_records, 2, array_size(_records))")
    records_df = _explode_with_position(
        with_positions_df, data_records, "_records"
    ).withColumnRenamed("_records", RAW_TEXT)

    parsed_df = computed_once(
        records_df, {"_values": csv_text.split_fields(field(RAW_TEXT))}
    )
    error_message = expr(
        "concat('the record has ', size(_values), ' values for ', _width, ' columns')"
    )
    has_wrong_field_count = expr("array_size(_values) <> _width")
    flagged_df = flag_errors(
        parsed_df,
        when(has_wrong_field_count, failure("decode", DecodingError, error_message)),
    )
    field_exprs = {
        name: f"get(_values, _places[{index}] - 1)" for index, name in enumerate(fields)
    }
    return with_raw_fields(flagged_df, field_exprs).drop("_values", "_width", "_places")


def _split_csv_files(files_df: DataFrame, encodings: Sequence[str]) -> DataFrame:
    """Return one row per file with either its ``_records`` array or its error and original bytes."""
    raw_df = files_df.selectExpr(
        *_LINEAGE_COLUMNS, "file_bytes", "file_bytes AS _original"
    )
    decoded_df = decode_fallback(raw_df, "file_bytes", encodings, stray_marks=True)
    text, is_valid = field("text"), is_valid_record()
    quoting_error = failure("decode", DecodingError, "the file is not correctly quoted")
    flagged_df = flag_errors(
        decoded_df, when(~csv_text.has_valid_quoting(text), quoting_error)
    )
    return computed_once(
        flagged_df,
        {
            ERROR: field(ERROR),
            RAW_BYTES: when(~is_valid, field("_original")),
            "_records": when(is_valid, csv_text.split_records(text)),
        },
    )


def _explode_with_position(
    files_df: DataFrame, array_col: Column, output_col: str
) -> DataFrame:
    """Explode ``array_col`` into ``output_col``, numbering rows from 1. A null array yields one row numbered 0."""
    other_cols = [field(name) for name in files_df.columns if name != output_col]
    exploded_df = files_df.select(
        *other_cols, posexplode_outer(array_col).alias(LINE, "_piece")
    )
    numbered_df = exploded_df.withColumn(LINE, expr(f"coalesce({LINE} + 1L, 0L)"))
    return numbered_df.withColumnRenamed("_piece", output_col)
