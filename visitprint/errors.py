"""User-facing exceptions for actionable job failures."""


class JobError(ValueError):
    """Base class for all errors explicitly raised by this package."""


class InputError(JobError):
    """Raised when an input is missing or lacks a required column."""


class StorageError(JobError):
    """Raised when a directory cannot be used safely for output or intermediate results."""


class TrainingError(JobError):
    """Raised when a model cannot be fitted with the given labelled users or settings."""
