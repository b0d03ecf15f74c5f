"""Protocols for job sinks. Any object that implements these methods can be used as a sink."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame

from tidegate.errors import LoadError


@dataclass(frozen=True)
class LoadReport:
    """The result of loading a batch into a destination.

    ``written`` counts inserts plus updates. ``inserted`` is ``None`` if the destination cannot
    distinguish them. If part of the batch was rejected, ``refused`` holds those keys, with the error
    message in ``refusal``. A multi-table destination provides per-table reports in ``parts``.
    """

    written: int
    inserted: int | None = None
    refused: DataFrame | None = None
    parts: Mapping[str, LoadReport] = field(default_factory=dict)

    def require_whole(self) -> LoadReport:
        """Return this report, or raise ``LoadError`` if any rows were rejected."""
        if self.refused is not None:
            raise LoadError(f"rows were refused: {self.refused.first()['refusal']}")
        return self


class Destination(Protocol):
    """A table that holds one row per value of ``keys``."""

    keys: Sequence[str]

    def load(self, batch: DataFrame, label: str | None = None) -> LoadReport:
        """Upsert a batch with unique keys; raise ``LoadError`` if none of it can be loaded.

        Loads must be idempotent. ``label`` identifies the batch, so that a destination
        may detect a replay and return the original report.
        """


class DeadLetterSink(Protocol):
    """A queue of entries that conform to ``operators.failures.ENTRY_SCHEMA``."""

    def send(self, entries: DataFrame) -> int:
        """Insert entries that are not already queued and return the number inserted."""

    def update(self, entries: DataFrame) -> None:
        """Overwrite queued entries with their new state."""


class CheckpointStore(Protocol):
    """A store for each source's resume position, as rows of ``source_name`` and ``saved_value``."""

    def read(self) -> DataFrame:
        """Return the checkpoints of all sources."""

    def save(self, checkpoints: DataFrame) -> None:
        """Save new checkpoints, leaving those of other sources unchanged."""
