"""Exceptions that callers can handle."""

from collections.abc import Collection


class MissingInputError(FileNotFoundError):
    """Raised when a job's input table or directory does not exist."""


class MissingTargetError(ValueError):
    """Raised when a training table has no target column or no labelled rows."""


class UnknownModelError(LookupError):
    """Raised when no model is stored under the requested version."""


class SizeLimitExceededError(ValueError):
    """Raised when data that must stay small, such as the list of classes, exceeds its size limit."""


def require_choice(name: str, value: str, choices: Collection[str]) -> None:
    """Validate that ``value`` is one of ``choices``, so a misspelt option fails before any data is read."""
    if value not in choices:
        raise ValueError(f"{name} must be one of {', '.join(choices)}; got {value!r}")
