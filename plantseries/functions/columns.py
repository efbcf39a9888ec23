"""Helpers for referencing columns whose names come from a plant's catalog."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantseries.schemas import FRAME_KEY


def column(name: Column | str) -> Column:
    """Return a column by its quoted name, so that dots and brackets, common in tags, are treated literally."""
    return F.col("`" + name.replace("`", "``") + "`") if isinstance(name, str) else name


def all_not_null(cols: Iterable[Column | str]) -> Column:
    """Return whether all the given columns are non-null."""
    return reduce(operator.and_, (column(col).isNotNull() for col in cols))


def get_measurement_columns(df: DataFrame) -> list[str]:
    """Return the names of the non-key columns of a wide DataFrame."""
    return [name for name in df.columns if name not in FRAME_KEY]
