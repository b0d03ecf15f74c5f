"""Tests for strict parsers, decoders and record syntax. All malformed text and bytes are synthetic."""

import itertools
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import transform, when

from tests import plain
from tests.awkward import (
    INVALID_IDS,
    INVALID_AMOUNTS,
    INVALID_TIMESTAMPS,
    INVALID_JSON_OBJECTS,
)
from tests.support import assert_rows_equal, evaluate_expression
from tidegate import decode_fallback, quarantine_corrupt
from tidegate.envelope import error_type
from tidegate.functions import charsets, csv_text, text


@pytest.mark.parametrize(
    ("spelling", "good", "bad"),
    [
        (text.IDENTIFIER, {"007": 7, "9" * 18: 10**18 - 1}, INVALID_IDS),
        (text.MONEY, {"-1.5": Decimal("-1.50"), "0": Decimal(0)}, INVALID_AMOUNTS),
        (text.BOOLEAN, {"tRuE": True, "false": False}, ["yes", "1", "t", "falſe"]),
        (
            text.DATE,
            {"2024-02-29": date(2024, 2, 29), "0001-01-01": date.min},
            ["2025-02-29", "2025-1-1"],
        ),
        (
            text.TIMESTAMP,
            {"2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30)},
            INVALID_TIMESTAMPS,
        ),
    ],
)
def test_parser_accepts_only_its_exact_format(spark, spelling, good, bad):
    assert evaluate_expression(spark, [*good, *bad], "STRING", spelling.parse) == [
        *good.values(),
        *[None] * len(bad),
    ]


def test_parse_all_returns_null_if_any_element_is_invalid(spark):
    arrays = [[], ["1", "2.5"], None, [None], [""], ["1", None], ["1\n2"], ["1", "x"]]
    parsed = evaluate_expression(spark, arrays, "ARRAY<STRING>", text.MONEY.parse_all)
    assert parsed == [[], [Decimal(1), Decimal("2.5")], *[None] * 6]


def test_folder_names_are_safe_and_distinct(spark):
    names = [
        "shop",
        "Shop",
        "",
        "..",
        "_hidden",
        "a/b",
        "a=b",
        "é",
        "x" * 500,
        "x" * 501,
    ]
    folders = evaluate_expression(spark, names, "STRING", text.folder_name)
    assert folders[0] == "shop"
    assert len({folder.lower() for folder in folders}) == len(names)
    assert all(
        name.isascii() and name[0].isalnum() and len(name) <= 80 and "/" not in name
        for name in folders
    )


@pytest.mark.parametrize(
    "encoding", ["utf-8", "windows-1252", "latin-1", "ascii", "koi8-r", "shift_jis"]
)
@given(
    contents=st.lists(
        st.binary(max_size=5) | st.text(max_size=3).map(str.encode), min_size=100
    )
)
def test_decoding_matches_python(spark, encoding, contents):
    contents += [bytes([byte]) for byte in range(256)] + [
        b"\xed\xa0\x80",
        b"\xc0\x80",
        b"\xf4\x90\x80\x80",
    ]
    decoded = evaluate_expression(
        spark,
        contents,
        "BINARY",
        lambda content: charsets.try_decode(content, encoding),
    )
    assert decoded == [plain.decode(content, (encoding,))[1] for content in contents]


def test_utf16_requires_complete_code_units_and_paired_surrogates(frame):
    code_units = [
        b"a\x00",
        b"\n\n",
        b"\x3d\xd8",
        b"\x00\xde",
        b"\xd8\x3d",
        b"\xde\x00",
        b"\xfe\xff",
        b"\x00",
        b"",
    ]
    bodies = map(b"".join, itertools.product(code_units, repeat=3))
    contents = [bom + body for body in bodies for bom in (b"\xff\xfe", b"\xfe\xff")]
    decoded_df = decode_fallback(
        frame("nth INT, content BINARY", *enumerate(contents)), "content"
    )
    assert_rows_equal(
        decoded_df.select("nth", "encoding", "text", error_type()),
        [(i, *plain.decode_file(content)) for i, content in enumerate(contents)],
    )


def test_decode_fallback_uses_first_valid_encoding_and_preserves_undecodable_bytes(
    frame,
):
    contents = [b"caf\xc3\xa9", b"caf\xe9", b"\x80", b"\xef\xbb\xbfa", b"\x81", None]
    decoded_df = decode_fallback(frame("content BINARY", *zip(contents)), "content")
    assert_rows_equal(
        decoded_df.select("text", "encoding", error_type(), "_raw_bytes"),
        [
            ("café", "utf-8", None, None),
            ("café", "windows-1252", None, None),
            ("€", "windows-1252", None, None),
            ("a", "utf-8", None, None),
            (None, None, "DecodingError", b"\x81"),
            (None, None, "ExtractionError", None),
        ],
    )


def parse_csv(document):
    rows = transform(csv_text.split_records(document), csv_text.split_fields)
    return when(csv_text.has_valid_quoting(document), rows)


def test_csv_parser_matches_reference_state_machine_on_all_short_inputs(spark):
    documents = [
        "".join(chars)
        for length in range(7)
        for chars in itertools.product('a,"\r\n', repeat=length)
    ]
    assert evaluate_expression(spark, documents, "STRING", parse_csv) == list(
        map(plain.csv_rows, documents)
    )


def test_large_inputs_are_parsed_without_truncation(spark, frame):
    document = 'a,"b""\n"\r\n' * 100_000 + '"' + 'x""' * 200_000 + '"'
    assert evaluate_expression(spark, [document], "STRING", parse_csv) == [
        plain.csv_rows(document)
    ]
    line = '{"skipped":[' + "1.5," * 200_000 + '0],"note":"' + '\\"' * 200_000 + '"}'
    content_df = frame("content BINARY", (line.encode("utf-16"),))
    parsed_df = quarantine_corrupt(
        decode_fallback(content_df, "content"), "text", "json", ["note"]
    )
    assert_rows_equal(parsed_df.select("note", error_type()), [('"' * 200_000, None)])


def test_json_line_must_be_a_single_well_formed_object(frame):
    valid = '{"a":[1.0,{"b":"\\"-"}],"c":-0}'
    mutations = [
        valid[:i] + replacement + valid[i + 1 :]
        for i in range(len(valid))
        for replacement in ["", *'"\\,:]}{0e ']
    ]
    lines = [
        valid,
        *mutations,
        *INVALID_JSON_OBJECTS,
        "",
        '{"a":NaN}',
        '{"a":1,}',
        "{/**/}",
        "\ufeff{}",
        '{"a":1,"a":2}',
    ]
    for fields in (["a", "c"], "a ARRAY<STRUCT<b: STRING>>", []):
        parsed_df = quarantine_corrupt(
            frame("line STRING", *zip(lines)), "line", "json", fields
        )
        assert_rows_equal(
            parsed_df.selectExpr("_raw_text", "_error.type <=> 'DecodingError'"),
            [(line, plain.parse_json_object(line) is None) for line in lines],
        )


def test_json_parser_preserves_number_literals_and_flags_schema_mismatches(frame):
    numbers = ["1.500", "1e3", "-0", "12345678.90", "9" * 30]
    lines = [f'{{"total": {number} }}' for number in numbers] + [
        '{"items":[{"n":2.50}]}',
        '{"items":"none"}',
    ]
    schema = "total STRING, items ARRAY<STRUCT<n: STRING>>"
    parsed_df = quarantine_corrupt(
        frame("line STRING", *zip(lines)), "line", "json", schema
    )
    assert_rows_equal(
        parsed_df.select("total", "items.n", error_type()),
        [
            *[(number, None, None) for number in numbers],
            (None, ["2.50"], None),
            (None, None, "ValidationError"),
        ],
    )


def test_quarantines_malformed_csv_lines_but_not_type_mismatches(frame):
    lines_df = frame(
        "line STRING", *zip(["1,a", 'x,"b,c"', "2,", "3", "4,d,e", '5,"f'])
    )
    assert_rows_equal(
        quarantine_corrupt(lines_df, "line", "csv", ["id", "v"]).select(
            "id", "v", error_type()
        ),
        [
            ("1", "a", None),
            ("x", "b,c", None),
            ("2", None, None),
            *[(None, None, "DecodingError")] * 3,
        ],
    )
