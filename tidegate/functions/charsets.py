"""Strict decoding that returns null where Spark's ``decode`` would raise or insert replacement characters.

UTF-8, UTF-16 and the single-byte code pages are decoded inside the JVM. Any other codec that
Python supports falls back to an Arrow UDF.
"""

from __future__ import annotations

import codecs
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    concat,
    decode,
    encode,
    lit,
    substr,
    substring,
    translate,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import StringType

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

_SINGLE_BYTE_CODECS = re.compile(
    r"ascii|cp125\d|cp437|cp8[5-7]\d|iso8859-\d+|koi8-.|mac-roman"
)

# A BOM followed by complete 16-bit code units with no unpaired surrogates. Matched on Latin-1-decoded bytes.
_VALID_UTF16_PATTERN = (
    r"(?s)\A(?:\xFF\xFE(?:.[^\xD8-\xDF]|.[\xD8-\xDB].[\xDC-\xDF])*+"
    r"|\xFE\xFF(?:[^\xD8-\xDF].|[\xD8-\xDB].[\xDC-\xDF].)*+)\z"
)


def decode_latin1(content: Column) -> Column:
    """Decode as Latin-1 (one character per byte) so that string functions work on arbitrary bytes."""
    return decode(content, "ISO-8859-1")


def encode_latin1(text: Column) -> Column:
    """Encode text as Latin-1, the inverse of ``decode_latin1``."""
    return encode(text, "ISO-8859-1")


def has_utf16_bom(content: Column) -> Column:
    """Check whether the bytes start with a little- or big-endian UTF-16 byte order mark."""
    return substring(content, 1, 2).isin(codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)


def strip_utf8_bom(content: Column) -> Column:
    """Remove a leading UTF-8 byte order mark, if present."""
    stripped = substr(content, lit(len(codecs.BOM_UTF8) + 1))
    return when(
        substring(content, 1, len(codecs.BOM_UTF8)) == lit(codecs.BOM_UTF8), stripped
    ).otherwise(content)


def remove_prefix(text: Column, prefix: str) -> Column:
    """Remove one leading ``prefix``, if present."""
    stripped = substr(text, lit(len(prefix) + 1))
    return when(text.startswith(prefix), stripped).otherwise(text)


def try_decode(content: Column, encoding: str) -> Column:
    """Decode ``content`` with ``encoding``, returning null if any byte sequence is invalid.

    A byte order mark is preserved in the output. ``utf-16`` requires one to determine endianness.
    """
    codec = codecs.lookup(encoding).name
    if codec == "utf-8":
        return try_validate_utf8(content.cast("string"))
    if codec == "utf-16":
        text = concat(lit(BYTE_ORDER_MARK), decode(content, "UTF-16"))
        return when(decode_latin1(content).rlike(_VALID_UTF16_PATTERN), text)
    if _SINGLE_BYTE_CODECS.fullmatch(codec):
        return _decode_code_page(content, codec)
    return _decode_in_python(content, codec)


def _decode_code_page(content: Column, codec: str) -> Column:
    charmap = {chr(byte): bytes([byte]).decode(codec, "ignore") for byte in range(256)}
    translations = {
        byte: char for byte, char in charmap.items() if char not in ("", byte)
    }
    undefined_bytes = "".join(
        rf"\x{ord(byte):02X}" for byte, char in charmap.items() if not char
    )
    latin1_text = decode_latin1(content)
    text = (
        translate(latin1_text, "".join(translations), "".join(translations.values()))
        if translations
        else latin1_text
    )
    return (
        when(~latin1_text.rlike(f"[{undefined_bytes}]"), text)
        if undefined_bytes
        else text
    )


def _decode_in_python(content: Column, codec: str) -> Column:
    def decode_value(value: bytes | None) -> str | None:
        try:
            return None if value is None else value.decode(codec)
        except UnicodeDecodeError:
            return None

    def decode_batch(values: pa.Array) -> pa.Array:
        return pa.array(
            [decode_value(value) for value in values.to_pylist()], pa.string()
        )

    return arrow_udf(decode_batch, StringType())(content)
