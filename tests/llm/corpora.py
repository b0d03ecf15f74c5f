"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tidegate.operators.frames import create_literal_df

SYLLABLES = {
    "aa": ["ka", "ri", "to", "mu", "se", "na", "pi", "lo", "ha", "yu"],
    "bb": ["sch", "ün", "berg", "eit", "zw", "ach", "öl", "ung", "pf", "ie"],
    "cc": ["да", "ст", "ов", "ни", "пре", "ка", "ль", "жи", "ём", "ра"],
}

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "id row size digest bucket block line tokens value label count kept component order copy text_hash "
    "N_WORDS n_hit passages toxicity quality_score lang_pred token_ids decoded dropped_lines score rank segment a.b"
).split()


def words(rng: random.Random, n_words: int, language: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(n_words)
    ]


def generate_sentence(rng: random.Random, n_words: int, language: str = "aa") -> str:
    return " ".join(words(rng, n_words, language)).capitalize() + "."


def edge_case_texts() -> list[str | None]:
    """Return null, blank, duplicate, very long and other edge-case texts."""
    rng = random.Random(0)
    duplicate_text = generate_sentence(rng, 30)
    return [
        *(
            None,
            "",
            " \t\r\n\x0b\x0c",
            "\n\n",
            "x",
            "12 34 !?",
            "a\x00b \x00",
            "É é É 😀   İ",
        ),
        *(
            duplicate_text,
            duplicate_text,
            duplicate_text.upper(),
            duplicate_text.replace(" ", " \n\t"),
        ),
        *(generate_sentence(rng, 60_000), "z" * 100_000, "la " * 5_000),
    ]


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id BIGINT, text STRING",
) -> DataFrame:
    """Build a multi-partition DataFrame with an extra column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    df = create_literal_df(spark, rows, schema).repartition(3)
    return df.selectExpr(
        "*", *[f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES]
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def run_corpus_sql(sql: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "embeddings"):
            connection.register(
                table, pq.read_table(Path(data_dir, f"{table}.parquet"))
            )
        return pa.table(connection.sql(sql)).to_pylist()
