"""Exceptions raised by jobs."""


class MigrationError(Exception):
    """Base class for failures caused by bad data rather than bugs."""


class DataQualityError(MigrationError):
    """Rows violate a constraint that the caller asked to enforce."""


class ExtractError(MigrationError):
    """An extract is incomplete or does not match its manifest."""


class ReconciliationError(MigrationError):
    """The output does not reconcile with the source data."""
