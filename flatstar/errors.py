"""Exceptions raised by flatstar jobs."""


class FlatstarError(Exception):
    """Base class for all errors raised by this library."""


class DataQualityError(FlatstarError):
    """Raised when data violates an enforced quality rule."""


class IncompleteTableError(FlatstarError):
    """Raised when reading a table whose last write did not complete."""


class StepFailedError(FlatstarError):
    """Raised when a step of a warehouse run fails. The original error is the cause."""

    def __init__(self, step: str, cause: Exception):
        super().__init__(f"step '{step}' failed: {cause}")
        self.step = step
