"""Giving records the key by which a destination recognises them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, isnull

from tidegate.envelope import KEY, field, flag_failed_checks
from tidegate.errors import ValidationError
from tidegate.functions.keys import SEPARATOR, record_key, format_key_value


def idempotency_key(
    records: DataFrame, key_fields: Sequence[str], strict: bool = False, name: str = KEY
) -> DataFrame:
    """Add the column ``name``: a hash of ``key_fields``, in that order, and of nothing else.

    The key is the same in every run and process, so a record that is extracted twice or replayed
    later lands on the same row. A key field that is not a column is a ``KeyError`` before any work
    starts.

    A null hashes like the text ``None`` and the separator is not escaped, so different records can
    share a key. ``strict`` fails records with such values as ``ValidationError``; it changes no key.
    """
    if isinstance(key_fields, str):
        raise TypeError(
            f"key_fields must be a list of names, not the string {key_fields!r}"
        )
    if not key_fields:
        raise ValueError("without key fields every record would get the same key")
    types = {column.name: column.dataType for column in records.schema}
    absent = [key for key in key_fields if key not in types]
    if absent:
        raise KeyError(f"key fields {absent} are not among the columns {list(types)}")

    texts = {key: format_key_value(field(key), types[key]) for key in key_fields}
    keyed = records.withColumn(
        name, record_key(array(*[texts[key] for key in key_fields]))
    )
    if not strict:
        return keyed
    ambiguous = {
        key: isnull(text) | text.contains(SEPARATOR) for key, text in texts.items()
    }
    return flag_failed_checks(
        keyed, "validate", ValidationError, "ambiguous key fields", ambiguous
    )
