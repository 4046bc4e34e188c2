"""Exceptions that callers are expected to handle."""


class InvalidRequestError(ValueError):
    """A job rejected the request as invalid. No data was modified."""


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. No changes from this attempt are visible, so it is safe to retry."""


class CorruptArchiveError(RuntimeError):
    """An archive failed its integrity check. No data was restored."""
