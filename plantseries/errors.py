"""Exceptions raised by jobs for problems with their input."""

from pyspark.sql import DataFrame

_MAX_ERROR_EXAMPLES = 5


class DataError(ValueError):
    """The data violates a validation rule enabled by the caller."""


class MissingStageInput(RuntimeError):
    """A source or upstream result required by a selected stage is missing."""


class NotConverged(RuntimeError):
    """A model fit reached its iteration limit without converging."""


def raise_if_not_empty(violations_df: DataFrame, message: str) -> None:
    """Raise a :class:`DataError` with a few example rows if ``violations_df`` is not empty."""
    examples = violations_df.take(_MAX_ERROR_EXAMPLES)
    if examples:
        raise DataError(f"{message}, for example {[row.asDict() for row in examples]}")
