"""Exception hierarchy for expected pipeline failures.

Failed records are routed by error type, never by message: transient failures are replayed
automatically and permanent ones need manual intervention. An exception outside this hierarchy is
a bug. It fails the job and never reaches the dead-letter queue.
"""

from __future__ import annotations


class PipelineError(Exception):
    """Base class for failures caused by data or by an external system."""


class TransientError(PipelineError):
    """The record may succeed on retry."""


class ExtractionError(TransientError):
    """A source or one of its files could not be accessed."""


class LoadError(TransientError):
    """The destination rejected a write, or a concurrent writer committed first."""


class CircuitOpenError(TransientError):
    """The circuit breaker blocked a call because the target system is known to be down."""


class PermanentError(PipelineError):
    """The record fails until its data or the job's rules change."""


class DecodingError(PermanentError):
    """Bytes are invalid in every known encoding, or text is malformed for its format."""


class ValidationError(PermanentError):
    """A field is missing or does not have its declared type."""


class TransformError(PermanentError):
    """A well-typed record violates a business rule."""


class UnknownExtractorError(PipelineError):
    """A source is configured with an unregistered extractor name."""


def declared_error_types() -> dict[str, str | None]:
    """Map each currently defined error class name to its parent's name, including user-defined subclasses."""
    parents: dict[str, str | None] = {PipelineError.__name__: None}
    pending: list[type[PipelineError]] = [PipelineError]
    while pending:
        parent = pending.pop()
        for child in parent.__subclasses__():
            parents.setdefault(child.__name__, parent.__name__)
            pending.append(child)
    return parents
