"""Exceptions for job failures that users can act on."""


class ForecourtError(Exception):
    """Base class for errors raised explicitly by this library."""


class MissingInputError(ForecourtError, FileNotFoundError):
    """Raised when a source or the output of an upstream layer is missing or incomplete."""


class SettingsError(ForecourtError, ValueError):
    """Raised when an argument or setting is missing or unsupported."""


class LayoutError(ForecourtError):
    """Raised when an input file is missing a required column."""


class ConstraintError(ForecourtError):
    """Raised when a strict load finds rows that violate warehouse constraints."""


class QualityGateError(ForecourtError):
    """Raised when data quality is below the threshold required for a release."""


class DatabaseError(ForecourtError):
    """Raised when the relational database is unreachable or rejects a statement."""


class CommitConflictError(ForecourtError):
    """Raised when a concurrent writer commits to the same store first."""
