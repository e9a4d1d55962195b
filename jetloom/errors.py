"""Exceptions for missing or invalid data, as opposed to invalid arguments."""

from __future__ import annotations

from collections.abc import Container, Iterable


class JetDataError(Exception):
    """Base class for data errors that prevent a job from continuing."""


class MissingDataError(JetDataError):
    """A required archive, split, cache or table is missing or empty."""


class QualityError(JetDataError):
    """The data violates a quality rule that the job was asked to enforce."""


def require_present(
    required: Iterable[str], available: Container[str], description: str
) -> None:
    """Raise ``MissingDataError`` listing any ``required`` names that are not in ``available``."""
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingDataError(f"no {description} {', '.join(missing)}")
