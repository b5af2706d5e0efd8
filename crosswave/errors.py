"""Exceptions that abort a job before it writes invalid data."""

from collections.abc import Iterable


class CrosswaveError(Exception):
    """Base class for all errors raised by this library."""


class InputError(CrosswaveError):
    """Raised when an input or setting is missing or malformed."""


class FitError(CrosswaveError):
    """Raised when a model fails to converge, making its estimates unreliable."""


class QualityGateError(CrosswaveError):
    """Raised when data fails a quality gate. ``problems`` lists every failure, not just the first."""

    def __init__(self, summary: str, problems: Iterable[str]):
        self.problems = list(problems)
        super().__init__("\n  ".join([f"{summary}:", *self.problems]))
