"""Exceptions raised by lendframe jobs."""


class LendframeError(Exception):
    """Base class for all lendframe exceptions."""


class MissingInputError(LendframeError):
    """A required table or saved artifact does not exist."""


class RegistryError(LendframeError):
    """No version in the model registry matches the request."""


class SizeLimitError(LendframeError):
    """Data that must fit in a single process, such as a model, exceeds its size limit."""


class TrainingDataError(LendframeError):
    """A model cannot be fitted on the training data, for example because a class is missing."""
