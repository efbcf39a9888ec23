"""Parse sensor tags from manually maintained lists and export file names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    lit,
    regexp_extract,
    replace,
    split,
    substring_index,
    translate,
    when,
)

from plantseries.functions.columns import column
from plantseries.functions.times import parse_compact_timestamp

# Export files are named <tag>_<yyyyMMddHHmmss>-<yyyyMMddHHmmss>.csv.
_TIME_RANGE_PREFIX = "_20"
_TIME_RANGE_PATTERN = r"_(\d{14})-(\d{14})\.csv\z"


def split_tags(text: Column | str, separator: str) -> Column:
    """Split a delimited list of tags, dropping empty entries and preserving order and duplicates."""
    return array_remove(split(column(text), separator), "")


def is_readings_file(file_name: Column | str) -> Column:
    """Return whether a file contains readings. Notes and scratch files have no underscore in their name."""
    return column(file_name).contains("_")


def parse_file_point(file_name: Column | str) -> Column:
    """Extract the tag from a file name, replacing ``/`` and ``-`` with ``_`` to match the readings store."""
    tag = substring_index(column(file_name), _TIME_RANGE_PREFIX, 1)
    return replace(translate(tag, "/-", "__"), lit(".csv"))


def parse_file_time_range(file_name: Column | str) -> tuple[Column, Column]:
    """Extract the start and end timestamps from a file name. Both are null if either is invalid."""
    start = parse_compact_timestamp(
        regexp_extract(column(file_name), _TIME_RANGE_PATTERN, 1)
    )
    end = parse_compact_timestamp(
        regexp_extract(column(file_name), _TIME_RANGE_PATTERN, 2)
    )
    return when(end.isNotNull(), start), when(start.isNotNull(), end)
