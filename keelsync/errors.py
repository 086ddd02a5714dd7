"""Exceptions raised when a job fails because of invalid data."""


class DataError(ValueError):
    """A non-retryable failure caused by the data rather than the code or the cluster."""


class CursorDecodeError(DataError):
    """A saved cursor cannot be decoded, so the job's resume position is unknown."""


class ConstraintViolation(DataError):
    """A load has nulls in required columns or duplicate keys. Nothing was written."""


class QualityCheckFailed(DataError):
    """A table failed its quality check (counts in `report`). Merged rows are not rolled back."""

    def __init__(self, message: str, report):
        super().__init__(message)
        self.report = report
