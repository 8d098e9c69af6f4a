"""Exceptions for data and warehouse failures, as opposed to Spark errors."""


class CheckFailed(RuntimeError):
    """Raised when a job's precondition or data quality check fails. Not retryable."""
