"""Byte-level BPE implemented as queries on an in-memory DuckDB database, one per partition.

Encoding uses one row per token of each word. A recursive query joins those rows to the merge table and merges
each word's leftmost lowest-ranked pair until no mergeable pairs remain. Decoding is an ordered aggregation.
Words repeat often, so each task caches its results and recomputes them only after eviction.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce

from tidegate.envelope import field
from tidegate.llm.arrays import (
    as_numpy,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    to_binary_array,
    to_list_array,
    to_struct_array,
)
from tidegate.llm.columns import (
    BatchFunction,
    make_batch_udf,
    slice_by_bytes,
    make_stateful_udf,
    text_of,
    with_struct_fields,
)
from tidegate.llm.texts import TextBuffer, build_byte_mask
from tidegate.llm.vocabulary import Vocabulary

# The vocabularies' pre-tokenization pattern. It splits text into words that are merged independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The query runs one iteration per merge, so its cost is quadratic in word length. Longer words use an
# equivalent heap-based implementation.
LONG_WORD_BYTES = 128
ROW_STEPS_PER_QUERY = 1_500_000
TOKENS_PER_QUERY = 1 << 17
REMEMBERED_BYTES = 16 << 20

BPE_MERGE_SQL = """
WITH RECURSIVE state(word, place, token, following, is_final) AS (
    SELECT word, place, token, following, false FROM given
    UNION ALL
    SELECT word,
           CASE WHEN place > best.left_place THEN place - 1 ELSE place END,
           CASE WHEN place = best.left_place + 1 THEN best.merged ELSE token END,
           CASE WHEN place = best.left_place - 1 THEN best.merged ELSE following END,
           best.merged IS NULL
    FROM state LEFT JOIN (
        SELECT word, CAST(choice >> 32 AS INTEGER) AS merged, CAST(choice & 4294967295 AS INTEGER) AS left_place
        FROM (
            SELECT word, min(CAST(merged AS BIGINT) * 4294967296 + place) AS choice
            FROM state JOIN merges USING (token, following)
            WHERE NOT is_final
            GROUP BY word)
    ) AS best USING (word)
    WHERE NOT is_final AND place IS DISTINCT FROM best.left_place
)
SELECT word, token FROM state WHERE is_final ORDER BY word, place
"""

DECODE_TOKENS_SQL = """
SELECT owner, count(*) AS known, unhex(string_agg(hex, '' ORDER BY place)) AS decoded
FROM given JOIN spellings USING (token)
GROUP BY owner
"""

_WORD_REGEX = regex.compile(SPLIT_PATTERN)
_VISIBLE_ASCII = build_byte_mask(rb"[!-~]")
_ASCII_LETTER = build_byte_mask(rb"[A-Za-z]")


def encode_texts(
    documents: DataFrame, vocabulary: Vocabulary, *, text_column: str = "text"
) -> DataFrame:
    """Tokenize each text into ``token_ids``, replacing any column of that name. Does not shuffle.

    There is no truncation or special-token handling. A null text produces no tokens.
    Invalid UTF-8 bytes are preserved, so encoding is always lossless. Letters and digits are defined by
    the Unicode version that the ``regex`` package supports.
    """
    encode_udf = make_stateful_udf(
        documents.sparkSession, partial(encoder, vocabulary), "ARRAY<INT>"
    )
    return documents.withColumn("token_ids", encode_udf(text_of(text_column)))


def decode_tokens(
    rows: DataFrame, vocabulary: Vocabulary, *, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode each list of token ids into the binary column ``decoded``, replacing any column of that name.

    A null list decodes to empty bytes. A list containing a null or an out-of-vocabulary id decodes to null.
    """
    decode_udf = make_batch_udf(
        rows.sparkSession, _Decoder(vocabulary.spellings).decode, "BINARY"
    )
    return rows.withColumn(
        "decoded",
        decode_udf(coalesce(field(ids_column).try_cast("array<int>"), array())),
    )


def encode_and_verify(
    documents: DataFrame, vocabulary: Vocabulary, *, text_column: str = "text"
) -> DataFrame:
    """Tokenize like ``encode_texts`` and add ``decodes_to_text``, which is true if the ids decode to the input.

    Both steps run in one Python worker, so the check does not send ids or decoded bytes through the JVM.
    """
    result_type = "token_ids ARRAY<INT>, decodes_to_text BOOLEAN"
    round_trip_udf = make_stateful_udf(
        documents.sparkSession, partial(_round_trip_encoder, vocabulary), result_type
    )
    return with_struct_fields(documents, round_trip_udf(text_of(text_column)))


@contextmanager
def encoder(vocabulary: Vocabulary) -> Iterator[BatchFunction]:
    """Yield a function that encodes an Arrow text column into lists of token ids."""
    with _database() as database:
        database.register("given", vocabulary.merges)
        database.execute("CREATE TABLE merges AS SELECT * FROM given")
        yield _Encoder(vocabulary, database).encode


@contextmanager
def _round_trip_encoder(vocabulary: Vocabulary) -> Iterator[BatchFunction]:
    def encode_and_verify_batch(texts: pa.Array) -> pa.StructArray:
        ids = encode(texts)
        decoded = _Decoder(vocabulary.spellings).decode(ids)
        return to_struct_array(
            token_ids=ids,
            decodes_to_text=pc.equal(decoded, texts.cast(pa.binary()).fill_null(b"")),
        )

    with encoder(vocabulary) as encode:
        yield encode_and_verify_batch


class _Encoder:
    def __init__(
        self, vocabulary: Vocabulary, database: duckdb.DuckDBPyConnection
    ) -> None:
        self._vocabulary = vocabulary
        self._database = database
        # Cache of chunks and their token ids, packed as 32-bit integers.
        self._chunks = self._ids = pa.array([], pa.binary())

    def encode(self, column: pa.Array) -> pa.ListArray:
        texts = TextBuffer.of(column, after=b"")
        chunk_offsets = _find_chunk_offsets(texts)
        chunks = pc.dictionary_encode(to_binary_array(texts.content, chunk_offsets))
        ids = TextBuffer.of(
            self._encode_chunks(chunks.dictionary).take(chunks.indices), after=b""
        )
        return to_list_array(
            ids.data.view(np.int32),
            ids.bounds[np.searchsorted(chunk_offsets, texts.bounds)] // 4,
        )

    def _encode_chunks(self, distinct_chunks: pa.BinaryArray) -> pa.BinaryArray:
        if self._chunks.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            self._chunks = self._ids = pa.array([], pa.binary())
        input_indices = as_numpy(
            pc.index_in(self._chunks, value_set=distinct_chunks).fill_null(-1)
        )
        cache_indices = np.full(len(distinct_chunks), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_chunks = distinct_chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(
            len(new_chunks)
        )

        words_per_chunk = list(map(_pretokenize, as_numpy(new_chunks)))
        encoded = self._encode_words(set(chain.from_iterable(words_per_chunk)))
        new_ids = pa.array(
            [b"".join(map(encoded.get, words)) for words in words_per_chunk],
            pa.binary(),
        )
        self._chunks, self._ids = pa.concat_arrays(
            [self._chunks, new_chunks]
        ), pa.concat_arrays([self._ids, new_ids])
        return self._ids.take(cache_indices)

    def _encode_words(self, words: set[bytes]) -> dict[bytes, bytes]:
        ranks = self._vocabulary.ranks
        encoded = {}
        short_words = []
        for word in words:
            if word in ranks:
                encoded[word] = np.int32(ranks[word]).tobytes()
            elif len(word) > LONG_WORD_BYTES:
                encoded[word] = np.array(
                    self._vocabulary.merge_with_heap(word), np.int32
                ).tobytes()
            else:
                short_words.append(word)
        n_queries = -(
            -sum(len(word) ** 2 for word in short_words) // ROW_STEPS_PER_QUERY
        )
        for batch in (short_words[start::n_queries] for start in range(n_queries)):
            encoded.update(zip(batch, self._contract(batch)))
        return encoded

    def _contract(self, words: list[bytes]) -> list[bytes]:
        lengths = np.fromiter(map(len, words), np.int64)
        offsets = lengths_to_offsets(lengths)
        tokens = self._vocabulary.byte_tokens[np.frombuffer(b"".join(words), np.uint8)]
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets[1:] - 1] = -1
        rows = {
            "word": offsets_to_parent_indices(offsets),
            "place": concat_ranges(0, lengths),
            "token": tokens,
            "following": next_tokens,
        }
        merged = _run_query(self._database, BPE_MERGE_SQL, rows)
        ids = as_numpy(merged["token"]).tobytes()
        byte_offsets = 4 * np.searchsorted(
            as_numpy(merged["word"]), np.arange(len(words) + 1)
        )
        return [ids[start:stop] for start, stop in pairwise(byte_offsets.tolist())]


@dataclass(frozen=True)
class _Decoder:
    spellings: pa.Table

    def decode(self, token_ids: pa.ListArray) -> pa.BinaryArray:
        with _database() as database:
            database.register("spellings", self.spellings)
            batches = slice_by_bytes(token_ids, piece_bytes=4 * TOKENS_PER_QUERY)
            return pa.concat_arrays(
                [self._join_spellings(database, batch) for (batch,) in batches]
            )

    @staticmethod
    def _join_spellings(
        database: duckdb.DuckDBPyConnection, token_ids: pa.ListArray
    ) -> pa.BinaryArray:
        lengths = as_numpy(token_ids.value_lengths())
        rows = {
            "owner": offsets_to_parent_indices(lengths_to_offsets(lengths)),
            "place": concat_ranges(0, lengths),
            "token": token_ids.flatten(),
        }
        result = _run_query(database, DECODE_TOKENS_SQL, rows)
        decoded = [None if length else b"" for length in lengths]
        for row_idx, n_matched, content in zip(*result.to_pydict().values()):
            if n_matched == lengths[row_idx]:
                decoded[row_idx] = content
        return pa.array(decoded, pa.binary())


def _find_chunk_offsets(texts: TextBuffer) -> np.ndarray:
    """Find offsets where the split pattern always starts a word, so it only needs to run on distinct chunks.

    These fall before a space next to visible ASCII, and between an ASCII letter and a following ASCII non-letter.
    """
    is_visible = texts.matches(_VISIBLE_ASCII)
    is_letter = texts.matches(_ASCII_LETTER)
    data = texts.data
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (data[1:-1] == ord(" ")) & (is_visible[:-2] | is_visible[2:])
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[texts.bounds] = True
    return np.flatnonzero(is_boundary)


def _pretokenize(chunk: bytes) -> tuple[bytes, ...]:
    text = chunk.decode("utf-8", "surrogateescape")
    if text.removeprefix(" ").isalpha():
        return (chunk,)
    return tuple(
        word.encode("utf-8", "surrogateescape") for word in _WORD_REGEX.findall(text)
    )


def _database() -> duckdb.DuckDBPyConnection:
    """Open an empty in-memory database. It is single-threaded because Spark already runs a task on every core."""
    return duckdb.connect(config={"threads": 1})


def _run_query(
    database: duckdb.DuckDBPyConnection,
    sql: str,
    given: dict[str, np.ndarray | pa.Array],
) -> pa.Table:
    database.register(
        "given", pa.table(given, pa.schema([(name, pa.int32()) for name in given]))
    )
    return pa.table(database.sql(sql))
