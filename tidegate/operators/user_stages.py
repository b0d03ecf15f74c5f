"""Pipeline stages that apply a user-defined Python function to each record."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, isnotnull, struct, when
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_type

from tidegate.envelope import (
    failure,
    field,
    flag_errors,
    is_valid_record,
    with_error_column,
)
from tidegate.errors import PipelineError
from tidegate.functions.arrow_values import python_values
from tidegate.operators.frames import to_struct_type, computed_once
from tidegate.session import ship_package

RecordFunction = Callable[[dict[str, Any]], Mapping[str, Any]]


def apply_user_stage(
    records: DataFrame,
    function: RecordFunction,
    output_schema: StructType | str,
    input_cols: Sequence[str] | None = None,
    stage: str = "transform",
) -> DataFrame:
    """Apply a plain Python validator or transformer to each valid record.

    ``function`` receives a dict of the record's ``input_cols`` (by default, all columns without a leading
    underscore) and returns a mapping with the fields of ``output_schema``, which become columns. If it
    raises a ``PipelineError``, the record is flagged with the exception's class name and processing
    continues. Any other exception is treated as a bug and fails the job.

    Records are sent to Python in Arrow batches. Prefer ``transform`` when column expressions are sufficient.
    """
    input_cols = input_cols or [
        name for name in records.columns if not name.startswith("_")
    ]
    schema = to_struct_type(output_schema)
    output_cols = schema.names
    result_type = (
        StructType()
        .add("values", schema)
        .add("type", "string")
        .add("message", "string")
    )
    arrow_result_type = to_arrow_type(result_type)

    def process_record(record: dict[str, Any]) -> dict[str, Any]:
        try:
            result = function(record)
        except PipelineError as error:
            return {"type": type(error).__name__, "message": str(error)}
        return {"values": {name: result[name] for name in output_cols}}

    def process_batch(valid_mask: pa.Array, batch: pa.Array) -> pa.Array:
        rows = zip(python_values(valid_mask), zip(*map(python_values, batch.flatten())))
        return pa.array(
            [
                process_record(dict(zip(input_cols, row))) if is_valid else {}
                for is_valid, row in rows
            ],
            arrow_result_type,
        )

    ship_package(records.sparkSession)
    udf_result = arrow_udf(process_batch, result_type)(
        is_valid_record(), struct(*map(field, input_cols))
    )
    result_df = computed_once(with_error_column(records), {"_outcome": udf_result})
    error_type = expr("_outcome.type")
    message = expr("_outcome.message")
    flagged_df = flag_errors(
        result_df, when(isnotnull(error_type), failure(stage, error_type, message))
    )
    values = expr("_outcome.values")
    return flagged_df.withColumns({name: values[name] for name in output_cols}).drop(
        "_outcome"
    )
