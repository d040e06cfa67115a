"""Exceptions that abort a job when a control check fails."""

from __future__ import annotations

from collections.abc import Mapping


class ControlError(Exception):
    """Base class for control failures that abort a job."""


class GateFailed(ControlError):
    """At least one load failed a blocking balance check. ``failures`` maps each failed load to the reason."""

    def __init__(self, failures: Mapping[str, str]):
        self.failures = dict(failures)
        details = ", ".join(
            f"{load} ({reason})" for load, reason in sorted(self.failures.items())
        )
        super().__init__(
            f"{len(self.failures)} load(s) failed the balance gate: {details}"
        )


class MissingTablesError(ControlError):
    """Tables that an upstream job should have published do not exist."""


class BatchRejectedError(ControlError):
    """A late batch cannot be booked on the terms given."""


class IngestionModeConflictError(ControlError):
    """A batch job would modify a ledger maintained by a streaming job, or vice versa."""


class ClosedPeriodViolationError(ControlError):
    """Posting would change a booked balance in a closed period."""


class ConcurrentWriteError(ControlError):
    """Another job published the same table concurrently."""
