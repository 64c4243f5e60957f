"""Exceptions that fail a job with an actionable error message."""


class VisitOddsError(Exception):
    """Base class for all errors explicitly raised by this package."""


class MissingColumnsError(VisitOddsError, ValueError):
    """An input is missing a required column."""


class MissingModelError(VisitOddsError, LookupError):
    """There is no saved feature state, set of weights or trained model to work with."""


class TooFewExamplesError(VisitOddsError, ValueError):
    """A class has too few rows to fit or evaluate a classifier."""


class StoredTableError(VisitOddsError, RuntimeError):
    """A stored table is missing or was modified in a way that is incompatible with this run."""
