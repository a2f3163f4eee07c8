"""Exceptions that abort a job."""


class MashtunError(Exception):
    """Base class for all errors explicitly raised by this package."""


class IngestError(MashtunError):
    """The source returned no data, or less than required."""


class EmptySilverError(MashtunError):
    """A rebuild found no valid records and would have overwritten a non-empty silver table."""


class IncompleteTableError(MashtunError):
    """A table is missing, or its last write did not finish."""


class VerificationError(MashtunError):
    """The written output does not match its source data."""


class QualityGateError(MashtunError):
    """At least one layer has no rows."""
