"""Exceptions for data problems, as opposed to cluster failures."""


class DataError(ValueError):
    """The data is unusable for the job; retrying will not help."""


class NoDataError(DataError):
    """The requested day has no directory or no rows."""


class ModelNotFoundError(DataError):
    """The specified model file does not exist."""


class ValidationError(DataError):
    """A stored day failed validation; `check` is the name of the first failed check."""

    def __init__(self, date: str, check: str, reason: str) -> None:
        super().__init__(f"{date} failed the {check} check: {reason}")
        self.check = check


class IncompleteDaysError(DataError):
    """A job completed all days except those in `dates`."""

    def __init__(self, dates: list[str]) -> None:
        super().__init__(f"These days stay open: {', '.join(dates)}")
        self.dates = dates
