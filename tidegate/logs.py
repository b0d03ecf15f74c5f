"""Structured run logging in the format parsed by ``plans.run_reports``.

Events go to the standard ``tidegate`` logger. Each includes its run ID, source and extractor.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import datetime, timezone
from typing import TextIO

LOGGER = logging.getLogger("tidegate")


def new_run_id() -> str:
    """Generate a unique run ID."""
    return f"run-{uuid.uuid4().hex[:16]}"


def log_event(
    name: str, level: int = logging.INFO, depth: int = 0, **members: object
) -> None:
    """Log an event attributed to the caller ``depth`` frames up.

    At ``ERROR`` level and above, the current exception is attached.
    """
    LOGGER.log(
        level,
        name,
        extra={"members": members},
        exc_info=level >= logging.ERROR,
        stacklevel=depth + 2,
    )


@dataclass(frozen=True)
class RunLog:
    """Logs events with the context of a single run."""

    source: str | None = None
    extractor: str | None = None
    run_id: str = field(default_factory=new_run_id)

    def event(self, name: str, level: int = logging.INFO, **details: object) -> None:
        """Log an event for this run."""
        log_event(name, level, depth=1, **asdict(self), **details)

    @contextmanager
    def running(self) -> Iterator[RunLog]:
        """Log the start of the wrapped block and whether it finished or crashed."""
        self.event("run_started")
        try:
            yield self
        except BaseException:
            self.event("run_crashed", logging.ERROR)
            raise
        self.event("run_finished")


class EventFormatter(logging.Formatter):
    """Formats an event as a JSON object, or as ``name=value`` pairs for console output."""

    def __init__(self, as_json: bool) -> None:
        super().__init__()
        self._as_json = as_json

    def format(self, record: logging.LogRecord) -> str:
        timestamp = datetime.fromtimestamp(record.created, timezone.utc)
        log_entry = {
            "timestamp": timestamp.strftime("%Y-%m-%dT%H:%M:%S.%fZ"),
            "level": record.levelname.lower(),
            "event": record.getMessage(),
            "module": record.module,
            **getattr(record, "members", {}),
        }
        if record.exc_info:
            log_entry["exception"] = self.formatException(record.exc_info)
        if self._as_json:
            return json.dumps(log_entry, default=str)
        return " ".join(
            f"{name}={value}" for name, value in log_entry.items() if value is not None
        )


def log_to(
    stream: TextIO, level: str = "INFO", as_json: bool = False
) -> logging.Handler:
    """Send the library's events to ``stream`` and return the handler that was added."""
    handler = logging.StreamHandler(stream)
    handler.setFormatter(EventFormatter(as_json))
    LOGGER.addHandler(handler)
    LOGGER.setLevel(level.upper())
    return handler
