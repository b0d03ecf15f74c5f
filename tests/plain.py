"""Row-by-row pure Python reference for file parsing and order validation, used to verify Spark results."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from datetime import datetime
from decimal import Decimal

CSV_FIELDS = ("order_id", "customer_ref", "status", "total", "last_seen", "note")


def decode(
    content: bytes, encodings: tuple[str, ...] = ("utf-8", "windows-1252")
) -> tuple:
    """Return ``(encoding, text)`` for the first encoding that succeeds, or ``(None, None)`` if all fail."""
    for encoding in encodings:
        try:
            return encoding, content.decode(encoding)
        except UnicodeDecodeError:
            continue
    return None, None


def decode_file(content: bytes | None) -> tuple:
    """Decode file content and return ``(encoding, text, error_type)``."""
    if content is None:
        return None, None, "ExtractionError"
    if content[:2] in (b"\xff\xfe", b"\xfe\xff"):
        encoding, text = decode(content, ("utf-16",))
    else:
        encoding, text = decode(content)
        text = text and text.removeprefix("\ufeff")
    return encoding, text, None if encoding else "DecodingError"


def read_file_text(content: bytes | None) -> tuple:
    """Return ``(text, error_type)`` for the record parsers, stripping any UTF-8 BOM from Windows-1252 content."""
    encoding, text, error_type = decode_file(content)
    return (
        text.removeprefix("\xef\xbb\xbf") if encoding == "windows-1252" else text
    ), error_type


def numbered_lines(text: str) -> list[tuple[int, str]]:
    return [
        (line_number, line)
        for line_number, line in enumerate(re.split(r"\r?\n", text), 1)
        if line
    ]


def parse_json_object(text: str) -> dict | None:
    """Parse ``text`` as a single JSON object, keeping numbers as strings. Return ``None`` for any other input."""

    def reject_constant(name: str) -> None:
        raise ValueError(name)

    try:
        value = json.loads(
            text, parse_int=str, parse_float=str, parse_constant=reject_constant
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def csv_rows(text: str) -> list[list[str]] | None:
    """Parse RFC 4180 CSV text and return its non-empty records, or ``None`` if the quoting is malformed."""
    rows, row, value, state = [], [], "", "start"
    for token in [*re.findall(r"\r\n|.", text, re.DOTALL), "\n"]:
        if state == "quoted":
            state, value = ("closed", value) if token == '"' else (state, value + token)
        elif token == '"' and state != "bare":
            state, value = "quoted", value + ('"' if state == "closed" else "")
        elif token == ",":
            row, value, state = [*row, value], "", "start"
        elif token in ("\n", "\r\n"):
            if row or state != "start":
                rows.append([*row, value])
            row, value, state = [], "", "start"
        elif token == '"' or state == "closed":
            return None
        else:
            state, value = "bare", value + token
    return None if state == "quoted" else rows


def parse_file_records(
    content: bytes | None, file_format: str
) -> Iterator[tuple[int, dict, str | None]]:
    """Yield ``(record_number, raw_fields, error_type)`` for each record in a file."""
    text, error_type = read_file_text(content)
    if error_type:
        yield 0, {}, error_type
    elif file_format == "csv":
        yield from _parse_csv_records(text)
    else:
        for line_number, line in numbered_lines(text):
            fields = (
                parse_json_object(line)
                if file_format == "jsonl"
                else _parse_fixed_width_fields(line)
            )
            yield line_number, fields or {}, "DecodingError" if fields is None else None


def judge(raw_order: dict, itemised: bool) -> tuple[dict, str | None]:
    """Cast and validate a raw order. Return the typed order and its error type, which is ``None`` if valid."""
    amounts = [
        _parse_money(item and item.get("amount"))
        for item in raw_order.get("line_items") or []
    ]
    status = raw_order.get("status")
    order = {
        **raw_order,
        "order_id": _convert_if_matches(r"\d{1,18}", raw_order.get("order_id"), int),
        "total": _parse_money(raw_order.get("total")),
        "last_seen": _convert_if_matches(
            r"\d{4}-\d\d-\d\d [0-2]\d:\d\d:\d\d",
            raw_order.get("last_seen"),
            _parse_timestamp,
        ),
        "status": status and status.strip(" ").upper(),
        "line_count": len(amounts),
    }
    if None in (order["order_id"], order["total"], order["last_seen"], *amounts):
        return order, "ValidationError"
    return order, (
        "TransformError"
        if itemised and (not amounts or sum(amounts) != order["total"])
        else None
    )


def _parse_csv_records(text: str) -> Iterator[tuple[int, dict, str | None]]:
    rows = csv_rows(text)
    if rows is None:
        yield 0, {}, "DecodingError"
        return
    for record_number, row in enumerate(rows[1:], 1):
        if len(row) != len(rows[0]):
            yield record_number, {}, "DecodingError"
        else:
            yield record_number, {
                name: row[rows[0].index(name)] or None for name in rows[0]
            }, None


def _parse_fixed_width_fields(line: str) -> dict | None:
    fields = {
        "order_id": line[:18],
        "status": line[18:30],
        "total": line[30:45],
        "last_seen": line[45:],
    }
    return (
        {name: value.strip(" ") or None for name, value in fields.items()}
        if len(line) == 64
        else None
    )


def _convert_if_matches(pattern: str, text: object, convert) -> object:
    return (
        convert(text)
        if isinstance(text, str) and re.fullmatch(pattern, text, re.ASCII)
        else None
    )


def _parse_money(text: object) -> Decimal | None:
    return _convert_if_matches(r"-?\d{1,12}(\.\d\d?)?", text, Decimal)


def _parse_timestamp(text: str) -> datetime | None:
    try:
        return datetime(*map(int, re.findall(r"\d+", text)))
    except ValueError:
        return None
