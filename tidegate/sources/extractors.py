"""Extractors that convert new input table rows into raw records, and the extractor registry."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

from tidegate.envelope import POSITION, RAW_FIELDS, SOURCE, quoted
from tidegate.errors import UnknownExtractorError
from tidegate.functions.text import TextFormat
from tidegate.operators.frames import RawFields, to_raw_schema
from tidegate.operators.incremental import (
    CHECKPOINT,
    incremental_extract,
    compute_next_checkpoints,
    filter_checkpoints_by_format,
)
from tidegate.sources.pickup import compute_file_checkpoints, get_latest_listings


@dataclass(frozen=True)
class Extraction:
    """Raw ``records`` and a callback for the checkpoints to save once all are loaded or dead-lettered."""

    records: DataFrame
    find_checkpoints: Callable[[], DataFrame] | None = None


class Extractor(Protocol):
    """Extracts records for the sources stored in the input table named ``table``.

    ``fields`` declares the raw record fields, which a replay parses from the stored payloads.
    """

    table: str
    fields: RawFields

    def extract(self, df: DataFrame, checkpoints_df: DataFrame | None) -> Extraction:
        """Extract the records in ``df`` that are past their source's checkpoint in ``checkpoints_df``."""


@dataclass(frozen=True)
class FeedExtractor:
    """Extractor for a table with one record per row and a unique, increasing ``cursor`` column.

    If ``spelling`` is set, checkpoints that do not match that text format are ignored.
    """

    table: str
    cursor: str
    fields: RawFields
    spelling: TextFormat | None = None

    def extract(self, df: DataFrame, checkpoints_df: DataFrame | None) -> Extraction:
        if self.spelling and checkpoints_df is not None:
            checkpoints_df = filter_checkpoints_by_format(checkpoints_df, self.spelling)
        pending_df = incremental_extract(df, self.cursor, checkpoints_df)
        records_df = as_raw_records(
            pending_df.drop(CHECKPOINT), self.cursor, to_raw_schema(self.fields).names
        )
        return Extraction(
            records_df, lambda: compute_next_checkpoints(pending_df, self.cursor)
        )


@dataclass(frozen=True)
class FileExtractor:
    """Extractor for landed files, checkpointed by modification time. ``read`` is a reader from ``landed``."""

    read: Callable[[DataFrame, RawFields], DataFrame]
    fields: RawFields
    table: str = "landed_files"

    def extract(self, df: DataFrame, checkpoints_df: DataFrame | None) -> Extraction:
        pending_df = incremental_extract(df, "modified_at", checkpoints_df)
        return Extraction(
            self.read(pending_df, self.fields),
            lambda: compute_file_checkpoints(get_latest_listings(pending_df)),
        )


class ExtractorRegistry:
    """Maps the names used in source configuration to extractors."""

    def __init__(self, extractors: Mapping[str, Extractor] | None = None) -> None:
        self._by_name = dict(extractors or {})

    @property
    def names(self) -> list[str]:
        """The registered names, sorted."""
        return sorted(self._by_name)

    def register(self, name: str, extractor: Extractor) -> None:
        """Register an extractor. A duplicate name raises ``ValueError`` instead of silently overwriting."""
        if name in self._by_name:
            raise ValueError(f"{name!r} already names {self._by_name[name]!r}")
        self._by_name[name] = extractor

    def resolve(self, name: str | None) -> Extractor:
        """Look up an extractor by exact name, or raise ``UnknownExtractorError`` listing the registered names."""
        if name not in self._by_name:
            raise UnknownExtractorError(
                f"unknown extractor {name!r}; known are {self.names}"
            )
        return self._by_name[name]


def as_raw_records(
    df: DataFrame, position_col: str, fields: Sequence[str]
) -> DataFrame:
    """Add lineage columns and preserve the original values of ``fields`` for the dead-letter queue."""
    source_expr = (
        "source_name" if "source_name" in df.columns else "CAST(NULL AS STRING)"
    )
    return df.selectExpr(
        "*",
        f"{source_expr} AS {SOURCE}",
        f"{quoted(position_col)} AS {POSITION}",
        f"struct({', '.join(map(quoted, fields))}) AS {RAW_FIELDS}",
    )
