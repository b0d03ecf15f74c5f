"""Decode bytes to text and parse text into raw fields, flagging malformed records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnotnull, isnull, when, xxhash64
from pyspark.sql.types import StringType, StructType

from tidegate.envelope import (
    ERROR,
    RAW_BYTES,
    RAW_FIELDS,
    RAW_TEXT,
    failure,
    field,
    coalesce_error,
    flag_errors,
    quoted,
)
from tidegate.errors import DecodingError, ExtractionError, ValidationError
from tidegate.functions import charsets, csv_text, json_text
from tidegate.operators.frames import RawFields, computed_once, to_raw_schema

DEFAULT_ENCODINGS = ("utf-8", "windows-1252")


def decode_fallback(
    records: DataFrame,
    column: str,
    encodings: Sequence[str] = DEFAULT_ENCODINGS,
    byte_order_marks: bool = True,
    stray_marks: bool = False,
) -> DataFrame:
    """Replace the binary ``column`` with its decoded ``text`` and the ``encoding`` used.

    Uses the first of ``encodings`` that decodes every byte. If all fail, the record is flagged with a
    ``DecodingError`` and keeps its bytes for the dead-letter queue. Null content means the fetch
    failed and is flagged with an ``ExtractionError``.

    With ``byte_order_marks``, content with a UTF-16 BOM is decoded only as UTF-16, and one leading
    BOM is stripped from the text. With ``stray_marks``, a UTF-8 BOM is also stripped from content
    decoded with a non-UTF encoding.
    """
    if isinstance(encodings, str) or not encodings:
        raise ValueError("encodings must be a list of at least one name")
    content = field(column)
    attempts = [(encoding, content) for encoding in encodings]
    if byte_order_marks:
        is_utf16 = charsets.has_utf16_bom(content)
        non_utf16_content = when(~is_utf16, content)
        attempts = [
            ("utf-16", when(is_utf16, content)),
            *[(name, non_utf16_content) for name in encodings],
        ]
    if stray_marks:
        attempts = [
            (
                name,
                (
                    candidate
                    if name.lower().startswith("utf")
                    else charsets.strip_utf8_bom(candidate)
                ),
            )
            for name, candidate in attempts
        ]

    decoded_df, text_cols = records, []
    for i, (name, candidate) in enumerate(attempts):
        undecoded = (
            when(isnull(coalesce(*text_cols)), candidate) if text_cols else candidate
        )
        decoded_df = decoded_df.withColumn(
            f"_attempt_{i}", charsets.try_decode(undecoded, name)
        )
        text_cols.append(field(f"_attempt_{i}"))
    text = coalesce(*text_cols)
    has_failed = isnull(text)

    extraction_error = failure(
        "extract", ExtractionError, "the content could not be reached"
    )
    tried_encodings = ", ".join(name for name, _ in attempts)
    decoding_error = failure(
        "decode", DecodingError, f"the bytes fit none of: {tried_encodings}"
    )
    output_cols = {
        "text": (
            charsets.remove_prefix(text, charsets.BYTE_ORDER_MARK)
            if byte_order_marks
            else text
        ),
        "encoding": coalesce(
            *[when(isnotnull(col), name) for col, (name, _) in zip(text_cols, attempts)]
        ),
        ERROR: coalesce_error(
            records,
            when(isnull(content), extraction_error).when(has_failed, decoding_error),
        ),
        RAW_BYTES: when(has_failed, content),
    }
    return computed_once(
        decoded_df,
        output_cols,
        keep=[name for name in records.columns if name != column],
    )


def quarantine_corrupt(
    records: DataFrame, column: str, fmt: str, fields: RawFields
) -> DataFrame:
    """Parse the text ``column`` (one ``json`` or ``csv`` record per row) and replace it with raw ``fields``.

    ``fields`` is a list of names or, for JSON, a schema with string leaves. Values remain strings,
    so type checks are deferred to validation. Malformed records are flagged with a ``DecodingError``
    and keep their text for the dead-letter queue:

    * ``json``: must be exactly one standard JSON object. Numbers keep their original text and missing
      fields are null. A nested field that does not match the schema is a ``ValidationError``.
    * ``csv``: must have valid quoting and exactly one value per field. Empty values are null.
    """
    parsers = {"json": parse_json_objects, "csv": _parse_csv_records}
    if fmt not in parsers:
        raise ValueError(
            f"unknown record format {fmt!r}; choose from {sorted(parsers)}"
        )
    return parsers[fmt](records, column, to_raw_schema(fields))


def parse_json_objects(
    records: DataFrame, column: str, schema: StructType, numbers_as_text: bool = True
) -> DataFrame:
    """Parse one JSON object per row. See ``quarantine_corrupt`` for error handling.

    To distinguish JSON numbers from strings, declare fields as variants and set ``numbers_as_text=False``.
    """
    text, sentinel = field(RAW_TEXT), field("_seal")
    json_input = (
        json_text.quote_numbers(text) if numbers_as_text and schema.fields else text
    )
    parsed_df = (
        records.withColumnRenamed(column, RAW_TEXT)
        .withColumn("_seal", xxhash64(text).cast("string"))
        .transform(
            computed_once,
            {"_parsed": json_text.parse_with_sentinel(json_input, sentinel, schema)},
        )
        .withColumn("_fits", json_text.is_valid_object(field("_parsed"), sentinel))
    )
    matches_schema = is_object = field("_fits")
    if any(
        not isinstance(struct_field.dataType, StringType) for struct_field in schema
    ):
        # Reparse only the few rows that failed, to distinguish schema mismatches from syntax errors.
        syntax_only_parse = json_text.parse_with_sentinel(
            when(~matches_schema, text), sentinel, StructType()
        )
        parsed_df = computed_once(parsed_df, {"_bare": syntax_only_parse})
        is_object = matches_schema | json_text.is_valid_object(field("_bare"), sentinel)

    decoding_error = failure(
        "decode", DecodingError, "the text is not exactly one JSON object"
    )
    schema_error = failure(
        "validate", ValidationError, "a nested member has the wrong shape"
    )
    flagged_df = flag_errors(
        parsed_df, when(~is_object, decoding_error).when(~matches_schema, schema_error)
    )
    unwrapped_df = flagged_df.withColumn(
        "_members", when(is_object, json_text.unwrap_parsed(field("_parsed")))
    )
    field_exprs = [f"_members.{quoted(name)}" for name in schema.names]
    return unwrapped_df.selectExpr(*_carried(records, column, schema), *field_exprs)


def with_raw_fields(records: DataFrame, field_exprs: Mapping[str, str]) -> DataFrame:
    """Add raw fields from SQL expressions. Empty strings and all fields of failed records become null."""
    columns = [
        f"IF({ERROR} IS NULL, nullif({expr}, ''), NULL) AS {quoted(name)}"
        for name, expr in field_exprs.items()
    ]
    raw_struct_expr = f"IF({ERROR} IS NULL, struct({', '.join(map(quoted, field_exprs))}), NULL) AS {RAW_FIELDS}"
    return records.selectExpr("*", *columns).selectExpr("*", raw_struct_expr)


def _parse_csv_records(
    records: DataFrame, column: str, schema: StructType
) -> DataFrame:
    text = field(RAW_TEXT)
    values = when(csv_text.has_valid_quoting(text), csv_text.split_fields(text))
    parsed_df = computed_once(
        records.withColumnRenamed(column, RAW_TEXT), {"_values": values}
    )
    field_count_matches = f"array_size(_values) <=> {len(schema)}"
    decoding_error = failure(
        "decode", DecodingError, f"the text is not {len(schema)} CSV values"
    )
    flagged_df = flag_errors(
        parsed_df, when(~F.expr(field_count_matches), decoding_error)
    )
    field_exprs = {name: f"get(_values, {i})" for i, name in enumerate(schema.names)}
    return with_raw_fields(flagged_df.drop(*schema.names), field_exprs).drop("_values")


def _carried(records: DataFrame, column: str, schema: StructType) -> list[str]:
    """Return the pass-through columns to select alongside the parsed fields."""
    replaced_cols = {column, ERROR, *schema.names}
    return [
        *(quoted(name) for name in records.columns if name not in replaced_cols),
        RAW_TEXT,
        ERROR,
    ]
