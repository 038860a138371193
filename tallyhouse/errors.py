"""Exceptions that jobs raise to avoid corrupting data or returning misleading results."""


class TallyhouseError(Exception):
    """Base class for all errors raised by this package."""


class EmptyDataError(TallyhouseError):
    """A result or source that must contain rows is empty."""


class MissingTableError(TallyhouseError):
    """A table or export does not exist."""


class UnreadableTableError(TallyhouseError):
    """A table is corrupt, or access to it is denied."""


class ReadOnlyTableError(TallyhouseError):
    """A name refers to an object, such as a view, that does not support the requested write."""


class SchemaMismatchError(TallyhouseError):
    """A batch's columns or partitioning are incompatible with the target."""


class ConcurrentWriteError(TallyhouseError):
    """Another writer modified the table while this write was being prepared."""


class RejectedVersionError(TallyhouseError):
    """A candidate version failed validation and was not published."""


class CopyMismatchError(TallyhouseError):
    """A copy's rows do not exactly match its source."""


class UnsupportedFileTypeError(TallyhouseError):
    """The file type is not supported for reading or writing."""


class MissingParameterError(TallyhouseError):
    """No value was provided for a statement parameter."""


class DeliveryError(TallyhouseError):
    """Rows or messages could not be delivered to their destination."""


class DeleteRefusedError(TallyhouseError):
    """A delete was rejected because it would have left the table empty."""

    def __init__(self, table: str, matched_rows: int):
        super().__init__(
            f"refusing to delete {matched_rows} rows from {table}: it would be left empty"
        )
        self.table = table
        self.matched_rows = matched_rows


class ModelUnavailableError(TallyhouseError):
    """A model failed on too many consecutive texts, so the remaining requests were aborted."""
