"""Exceptions for failures that require operator action."""


class JobError(RuntimeError):
    """Raised when a check fails or a job aborts. The message explains why without a traceback."""
