"""Exceptions that callers or schedulers are expected to handle."""


class PricelakeError(Exception):
    """Base class for all errors explicitly raised by the library."""


class NoInputError(PricelakeError):
    """A job has no input: an empty manifest, no working source or no CSV file."""


class MissingColumnsError(PricelakeError):
    """The bronze table is missing columns required for staging."""


class QualityError(PricelakeError):
    """At least one error-level data quality check failed."""
