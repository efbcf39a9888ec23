"""Shared SQL fragments for the DuckDB reference queries. All assume the default settings."""

from plantseries.schemas import FEEDS, LAB_COLUMNS, MEASUREMENTS

IN_TIME_RANGE = "date BETWEEN TIMESTAMP '2017-05-01' AND TIMESTAMP '2019-12-20'"
BUCKET = "time_bucket(INTERVAL 20 SECOND, date)"
READING_ORDER = "date NULLS FIRST, row_number NULLS FIRST, value NULLS FIRST"
LAB_NAMES = ", ".join(f"'{name}'" for name in LAB_COLUMNS)
TOTAL_FEED = " + ".join(FEEDS)
PASSES_OPERATING_FILTERS = (
    f"unit_load >= 200 AND {TOTAL_FEED} >= 1 AND greatest({', '.join(FEEDS)}) >= 1"
)
FEEDS_OR_ZERO = ", ".join(f"coalesce({name}, 0) AS {name}" for name in FEEDS)
CLAMPED = "CASE WHEN (CASE WHEN value > hi THEN hi ELSE value END) < lo THEN lo WHEN value > hi THEN hi ELSE value END"
PASSES_RULE = (
    "coalesce((lo IS NULL OR value >= lo) AND (hi IS NULL OR value <= hi), false)"
)
CONSENSUS_VALUE = """CASE WHEN count(value) < 3 THEN avg(value)
    ELSE list_avg((list(value ORDER BY value) FILTER (value IS NOT NULL))[2:-2]) END"""


def select_finite(*columns: str) -> str:
    """Build a select list that replaces NaN and infinity with null."""
    return ", ".join(
        f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in columns
    )


def filled(expr: str, partition_key: str) -> str:
    """Build an expression that forward-fills, then backward-fills, ``expr`` within each partition."""
    return f"""coalesce(
        last_value({expr} IGNORE NULLS) OVER (PARTITION BY {partition_key} ORDER BY date),
        last_value({expr} IGNORE NULLS) OVER (PARTITION BY {partition_key} ORDER BY date DESC))"""


def explode_points(table: str, list_column: str, separator: str) -> str:
    """Build a query that explodes a delimited string column into one row per ``point``."""
    return f"""
SELECT *, unnest(tags) AS point, generate_subscripts(tags, 1)::INT AS list_pos
FROM (SELECT *, list_filter(string_split({list_column}, '{separator}'), lambda tag: tag <> '') AS tags FROM {table})"""


READINGS = f"SELECT * REPLACE ({select_finite('value')}) FROM readings"
VALID_READINGS = f"SELECT * FROM readings WHERE isfinite(value) AND {IN_TIME_RANGE}"
FRAMES = f"SELECT unit_id, date, {select_finite(*MEASUREMENTS)} FROM unit_frames"
LOAD_AND_COAL = f"""
SELECT unit_id, date, unit_load, {TOTAL_FEED} AS coal FROM ({FRAMES}) WHERE unit_load + {TOTAL_FEED} IS NOT NULL"""

MEMBERS = explode_points("feature_catalog", "members", " ")
DISTINCT_MEMBERS = (
    f"SELECT DISTINCT feature_id, unit_id, feature, point FROM ({MEMBERS})"
)
RULE_POINTS = explode_points(
    f"(SELECT * REPLACE ({select_finite('lo', 'hi')}) FROM range_rules)", "points", ","
)
GROUP_POINTS = explode_points("sensor_groups", "points", ",")
BOUNDS_ROWS = f"SELECT point, {select_finite('lo', 'hi')} FROM point_bounds"
BOUNDS = (
    f"SELECT point, max(lo) AS lo, min(hi) AS hi FROM ({BOUNDS_ROWS}) GROUP BY point"
)
RULES = f"""
SELECT point, rule_id, lo, hi FROM ({RULE_POINTS})
QUALIFY row_number() OVER (PARTITION BY point ORDER BY rule_id DESC) = 1"""
OUTAGES = """
SELECT unit_id, CASE WHEN end_at IS NULL THEN start_at::DATE ELSE start_at END AS start_at,
    coalesce(end_at, start_at::DATE + INTERVAL 1 DAY) AS end_at
FROM outage_periods"""

LAB_FEATURES = f"SELECT * FROM feature_catalog WHERE starts_with(members, 'Lab.') AND feature IN ({LAB_NAMES})"
UNPIVOTED_LAB_RESULTS = " UNION ALL ".join(
    f"SELECT lab_id, unit_id, date, '{name}' AS feature, CASE WHEN isfinite({name}) THEN {name} END AS value "
    "FROM lab_results"
    for name in LAB_COLUMNS
)
LAB_VALUES = f"SELECT *, members AS point FROM ({UNPIVOTED_LAB_RESULTS}) JOIN ({LAB_FEATURES}) USING (unit_id, feature)"
ALL_READINGS = f"SELECT point, date, value FROM ({READINGS}) UNION ALL SELECT point, date, value FROM ({LAB_VALUES})"


def resample_readings(readings_sql: str) -> str:
    """Build a query that clamps readings to their bounds and averages them into 20-second buckets."""
    return f"""
SELECT point, {BUCKET} AS date, avg({CLAMPED}) AS value, count(*) AS n_readings
FROM ({readings_sql}) LEFT JOIN ({BOUNDS}) USING (point)
WHERE {IN_TIME_RANGE} GROUP BY 1, 2"""


def reindex_to_grid(series_sql: str) -> str:
    """Build a query that reindexes each point to a 20-second grid from its first to its last timestamp."""
    return f"""
WITH sparse AS ({series_sql}),
steps AS (
    SELECT point, unnest(generate_series(min(date), max(date), INTERVAL 20 SECOND)) AS date FROM sparse GROUP BY point
)
SELECT * FROM steps LEFT JOIN sparse USING (point, date)"""
