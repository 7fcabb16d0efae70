"""Exceptions raised for expected job failures."""


class SkymartError(Exception):
    """Base class for errors that abort a job before it publishes anything."""


class MissingInputError(SkymartError):
    """A required table, folder or setting is missing."""


class VerificationError(SkymartError):
    """Tables failed a job's validation checks."""


class ConcurrentWriteError(SkymartError):
    """Another job published to the same store first."""
