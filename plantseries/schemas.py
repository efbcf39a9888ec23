"""Table schemas and standard column names.

Timestamps are timezone-naive plant local times, so results do not depend on the session time zone.
"""

from collections.abc import Iterable

MILLS = ("a", "b", "c", "d", "e", "f")
FEEDS = tuple(f"feed_{mill}" for mill in MILLS)
CURRENTS = tuple(f"current_{mill}" for mill in MILLS)
LAB_COLUMNS = ("moisture", "ash", "volatiles", "heat_value", "fly_ash", "slag")

FRAME_KEY = ("unit_id", "date")
MEASUREMENTS = ("unit_load", *FEEDS, *CURRENTS, "flue_oxygen", "steam_temp", "nox")
ARCHIVED = ("unit_load", *FEEDS, *CURRENTS, "ash")
FEATURES = (
    "mill_temp",
    "unit_load",
    *FEEDS,
    *CURRENTS,
    "furnace_pressure",
    "fan_current",
    "flue_oxygen",
    "steam_temp",
    "air_flow",
    "wall_temp",
    "nox",
    *LAB_COLUMNS,
)


def double_columns_ddl(names: Iterable[str]) -> str:
    """Return a DDL string that declares each name as a DOUBLE column."""
    return ", ".join(f"`{name}` DOUBLE" for name in names)


SPLIT_LINE = "row_number BIGINT, date TIMESTAMP_NTZ, value DOUBLE, status STRING"
STORED_READINGS = f"{SPLIT_LINE}, point STRING"
SERIES = "point STRING, date TIMESTAMP_NTZ, value DOUBLE"
RESAMPLED_SERIES = f"{SERIES}, n_readings BIGINT"
FEATURE_SERIES = "feature_id BIGINT, unit_id BIGINT, feature STRING, date TIMESTAMP_NTZ, value DOUBLE"

TABLES = {
    "readings": f"{STORED_READINGS}, arrived_at TIMESTAMP_NTZ",
    "aux_readings": f"{STORED_READINGS}, arrived_at TIMESTAMP_NTZ",
    "split_lines": "file_name STRING, line_no BIGINT, line STRING, arrived_at TIMESTAMP_NTZ",
    "unit_frames": f"unit_id BIGINT, date TIMESTAMP_NTZ, {double_columns_ddl(MEASUREMENTS)}",
    "mill_archive": f"unit_id BIGINT, date TIMESTAMP_NTZ, {double_columns_ddl(ARCHIVED)}",
    "lab_results": f"lab_id BIGINT, unit_id BIGINT, date TIMESTAMP_NTZ, {double_columns_ddl(LAB_COLUMNS)}",
    "feature_catalog": (
        "feature_id BIGINT, unit_id BIGINT, plant STRING, feature STRING, caption STRING, "
        "scale_min DOUBLE, scale_max DOUBLE, scale_mean DOUBLE, scale_std DOUBLE, members STRING"
    ),
    "point_bounds": "point STRING, lo DOUBLE, hi DOUBLE",
    "range_rules": "rule_id BIGINT, points STRING, lo DOUBLE, hi DOUBLE, flag STRING",
    "sensor_groups": "group_id BIGINT, points STRING, caption STRING, flag INT",
    "export_lists": "entry_id BIGINT, unit_id BIGINT, point STRING",
    "outage_periods": (
        "period_id BIGINT, unit_id BIGINT, start_at TIMESTAMP_NTZ, end_at TIMESTAMP_NTZ, reason STRING"
    ),
}
