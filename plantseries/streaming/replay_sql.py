"""DuckDB reference queries for the expected contents of each live table after a full archive replay."""

from plantseries.plans.cleaning_sql import CLEAN_SERIES
from plantseries.plans.common_sql import (
    CONSENSUS_VALUE,
    FEEDS_OR_ZERO,
    FRAMES,
    LOAD_AND_COAL,
    MEMBERS,
    PASSES_OPERATING_FILTERS,
    READINGS,
    RULES,
    VALID_READINGS,
    resample_readings,
)
from plantseries.schemas import MEASUREMENTS

ON_TIME_SERIES = resample_readings(
    f"SELECT * FROM ({READINGS}) WHERE arrived_at <= date + INTERVAL 6 HOUR"
)

POINT_PROFILE = f"""
SELECT point, count(*) AS n_rows, max(value) AS max, min(value) AS min, avg(value) AS avg, stddev_samp(value) AS stddev
FROM ({READINGS}) GROUP BY point"""

RANGE_ALERTS = f"""
SELECT point, date, value, rule_id, if(value < lo, 'below', 'above') AS side
FROM ({READINGS}) JOIN ({RULES}) USING (point) WHERE value < lo OR value > hi"""

FORWARD_FILLED_FEATURES = f"""
WITH means AS (SELECT * FROM ({CLEAN_SERIES}) WHERE value IS NOT NULL), members AS ({MEMBERS}),
wanted AS (
    SELECT * FROM (SELECT DISTINCT feature_id, date FROM means JOIN members USING (point))
    JOIN members USING (feature_id)
)
SELECT feature_id, unit_id, feature, date, count(*) AS n_members, {CONSENSUS_VALUE} AS value
FROM wanted ASOF JOIN means USING (point, date) GROUP BY feature_id, unit_id, feature, date"""

CORRECTED_READINGS = f"""
SELECT point, date, value, arrived_at FROM ({READINGS}) WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY point, date ORDER BY arrived_at DESC, value DESC NULLS LAST) = 1"""

LATEST_VALUES = """
WITH moments AS (
    SELECT point, date, max(value) AS value FROM readings WHERE date IS NOT NULL AND isfinite(value) GROUP BY 1, 2
), marked AS (
    SELECT *, min(value) OVER later = max(value) OVER later AS steady FROM moments
    WINDOW later AS (PARTITION BY point ORDER BY date DESC)
)
SELECT point, max(date) AS date, arg_max(value, date) AS value, min(date) AS unchanged_since
FROM marked WHERE steady GROUP BY point"""

REPORTING_SESSIONS = f"""
WITH marked AS (
    SELECT *, date > lag(date) OVER (PARTITION BY point ORDER BY date) + INTERVAL 1800 SECOND AS opens FROM ({VALID_READINGS})
)
SELECT point, min(date) AS start_at, max(date) AS end_at, count(*) AS n_readings
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY point ORDER BY date) AS run FROM marked)
GROUP BY point, run"""

FILLED_RUNNING_ROWS = f"""
WITH carried AS (
    SELECT unit_id, date, {', '.join(f'last_value({name} IGNORE NULLS) OVER w AS {name}' for name in MEASUREMENTS)}
    FROM ({FRAMES}) WINDOW w AS (PARTITION BY unit_id ORDER BY date)
)
SELECT * FROM (SELECT * REPLACE ({FEEDS_OR_ZERO}) FROM carried) WHERE {PASSES_OPERATING_FILTERS}"""

HOURLY_EXTRA_COAL = f"""
WITH pairs AS ({LOAD_AND_COAL}),
hours AS (
    SELECT unit_id, date_trunc('hour', date) AS hour_start, count(*) AS n_rows, avg(coal) AS avg_total,
        avg(unit_load) AS avg_load
    FROM pairs GROUP BY 1, 2
)
SELECT h.unit_id, hour_start, n_rows, avg_total, count(coal) AS n_history,
    CASE WHEN min(unit_load) < max(unit_load)
        THEN regr_slope(coal, unit_load) * avg_load + regr_intercept(coal, unit_load) END AS expected_total,
    avg_total - expected_total AS extra_coal
FROM hours h LEFT JOIN pairs p ON p.unit_id = h.unit_id AND p.date < hour_start
GROUP BY h.unit_id, hour_start, n_rows, avg_total, avg_load"""
