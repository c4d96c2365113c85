"""Exceptions raised by jobs."""


class TripclockError(Exception):
    """Base class for this package's exceptions."""


class MissingInputError(TripclockError):
    """An input table does not exist."""


class SchemaError(TripclockError):
    """A column is missing or has an unsupported type."""


class ConcurrentWriteError(TripclockError):
    """Another writer committed first, so no part of this write became visible."""


class ModelNotLoadedError(TripclockError):
    """No saved model is available for scoring."""


class InvalidRequestError(TripclockError):
    """A prediction request is missing a required value."""


class TrainingError(TripclockError):
    """A model could not be fitted, or failed the save/load round trip."""
