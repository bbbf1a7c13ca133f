"""Custom exceptions raised by Quintal jobs."""


class QuintalError(Exception):
    """Base class for all Quintal exceptions."""


class InputError(QuintalError):
    """An input is missing, empty or malformed."""


class DataValidationError(QuintalError):
    """Data failed validation, so nothing was published."""


class StageError(QuintalError):
    """A pipeline stage failed, so downstream stages did not run."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"Stage '{stage}' failed: {cause}")
        self.stage = stage
