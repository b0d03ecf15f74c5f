"""Retry and outage detection policies."""

from __future__ import annotations

from dataclasses import asdict, dataclass


def require_positive(**limits: float) -> None:
    """Raise ``ValueError`` listing any limits that are not positive."""
    invalid_limits = [
        f"{name}={value}" for name, value in limits.items() if not value > 0
    ]
    if invalid_limits:
        raise ValueError(f"must be above zero: {', '.join(invalid_limits)}")


@dataclass(frozen=True)
class RetryPolicy:
    """Allow up to ``max_attempts`` attempts per record, with a backoff that starts at ``base_delay_s`` and doubles."""

    max_attempts: int = 3
    base_delay_s: float = 1.0

    def __post_init__(self) -> None:
        require_positive(**asdict(self))


@dataclass(frozen=True)
class OutagePolicy:
    """An outage is at least ``min_failures`` failures, each within ``max_gap_s`` of the previous one."""

    min_failures: int = 5
    max_gap_s: float = 30.0

    def __post_init__(self) -> None:
        require_positive(**asdict(self))
