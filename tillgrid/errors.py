"""Exceptions raised when a job cannot proceed."""


class JobError(Exception):
    """Base class for job errors that the user must fix."""


class InvalidRunError(JobError, ValueError):
    """The run's arguments or configuration are invalid."""


class InputError(JobError):
    """The inputs are missing a required column or contain no usable data."""


class SnapshotError(JobError):
    """The job cannot resume from a snapshot."""
