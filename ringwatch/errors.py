"""Exception types that callers can handle separately."""


class RingwatchError(Exception):
    """Base class for all exceptions raised explicitly by this package."""


class MissingInputError(RingwatchError, FileNotFoundError):
    """A table, model or directory required by a job does not exist."""


class InvalidDataError(RingwatchError, ValueError):
    """Data violates a constraint that the job relies on, such as a schema, a unique key or a size limit."""


class ConcurrentWriteError(RingwatchError):
    """Another job modified a table while this job was writing to it."""


class TimeLimitError(RingwatchError, TimeoutError):
    """An operation was cancelled because it exceeded the caller's timeout."""


class RejectedStatementError(RingwatchError):
    """The SQL guard rejected a statement."""

    def __init__(self, reason: str, detail: str = ""):
        super().__init__(f"{reason}: {detail}" if detail else reason)
        self.reason = reason
        self.detail = detail
