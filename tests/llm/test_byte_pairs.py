"""Test byte-level BPE against tiktoken and with encode/decode round trips."""

import random
import unicodedata

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import documents, edge_case_texts
from tests.support import assert_rows_equal, collect_dicts
from tidegate.llm import byte_pairs
from tidegate.llm.byte_pairs import SPLIT_PATTERN, decode_tokens, encode_texts, encoder
from tidegate.llm.vocabulary import Vocabulary

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "　",
    "\x1c",
    "\x85",
    "'s",
    "'ll",
    "'",
    "a",
    "The",
    "é",
    "12",
    "٣",
    "!",
]
TEXTS = st.lists(
    st.text(max_size=20)
    | st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
    min_size=40,
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_rank_file()


@pytest.fixture(scope="module")
def published(vocabulary):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return encoding.encode_ordinary


@settings(max_examples=12)
@given(texts=TEXTS)
def test_token_ids_match_tiktoken(vocabulary, published, texts):
    with encoder(vocabulary) as encode:
        assert encode(pa.array(texts)).to_pylist() == list(map(published, texts))


def test_pretokenization_matches_tiktoken_across_unicode_scripts(vocabulary, published):
    # Use only assigned code points: classification of the newest ones depends on each library's Unicode version.
    code_points = [
        cp
        for cp in range(0, 0x33500, 7)
        if unicodedata.category(chr(cp)) not in ("Cn", "Cs")
    ]
    texts = [f"{chr(cp)}'s" for cp in code_points]
    with encoder(vocabulary) as encode:
        actual = encode(pa.array(texts)).to_pylist()
    assert [
        hex(cp)
        for cp, text, ids in zip(code_points, texts, actual)
        if ids != published(text)
    ] == []


def test_ties_merge_leftmost_regardless_of_word_length_or_cache_eviction(
    vocabulary, published, monkeypatch
):
    monkeypatch.setattr(byte_pairs, "REMEMBERED_BYTES", 0)
    rng = random.Random(1)
    texts = [
        unit * size
        for unit in ("a", "ab", "-", " ", "0")
        for size in (3, 5, 7, 63, 64, 65, 1001)
    ]
    texts += ["".join(rng.choices("eeation", k=size)) for size in (100, 128, 129, 3000)]
    with encoder(vocabulary) as encode:
        for batch in (texts, texts[:3], []):
            assert encode(pa.array(batch, pa.string())).to_pylist() == list(
                map(published, batch)
            )


def test_edge_case_rows_round_trip(spark, vocabulary, published):
    rows = [*enumerate([*edge_case_texts(), "<|endoftext|>"]), (None, "x"), (None, "x")]
    result_df = decode_tokens(
        encode_texts(documents(spark, rows), vocabulary), vocabulary
    )
    expected = [
        (doc_id, published(text or ""), (text or "").encode()) for doc_id, text in rows
    ]
    assert_rows_equal(result_df.select("doc_id", "token_ids", "decoded"), expected)
    assert (
        collect_dicts(
            decode_tokens(encode_texts(documents(spark, []), vocabulary), vocabulary)
        )
        == []
    )


def test_invalid_utf8_round_trips_and_unknown_ids_decode_to_null(frame, vocabulary):
    # Synthetic text containing invalid UTF-8 bytes.
    input_df = frame("raw BINARY", (b"ab\xff\xc3 c",)).selectExpr(
        "CAST(raw AS STRING) AS text"
    )
    assert_rows_equal(
        decode_tokens(encode_texts(input_df, vocabulary), vocabulary).select("decoded"),
        [(b"ab\xff\xc3 c",)],
    )
    cases = [
        (None, b""),
        ([], b""),
        ([64, 65], b"ab"),
        ([64, None], None),
        ([-1], None),
        ([1 << 40], None),
    ]
    assert_rows_equal(
        decode_tokens(
            frame("token_ids ARRAY<BIGINT>", *[case[:1] for case in cases]), vocabulary
        ),
        cases,
    )


def test_vocabulary_requires_all_single_byte_tokens():
    with pytest.raises(ValueError, match="every single byte"):
        Vocabulary({b"a": 0})
