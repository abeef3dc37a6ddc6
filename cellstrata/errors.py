"""Exceptions that abort a job. A job that raises one leaves its tables unchanged."""


class JobError(Exception):
    """Base class for job failures caused by data or configuration."""


class MissingInputError(JobError):
    """An input or stored table is missing, or is empty when rows are required."""


class StructureError(JobError):
    """An input is missing a required column, or a column has the wrong type."""


class CircuitBreakerError(JobError):
    """Cleaning would discard more of a column's values than the data quality threshold allows."""


class UnusableDataError(JobError):
    """The input has rows, but they cannot produce a meaningful result."""
