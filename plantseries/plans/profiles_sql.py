"""DuckDB reference queries for the profiling jobs with exact results."""

from plantseries.plans.cleaning_sql import READINGS_OUTSIDE_OUTAGES
from plantseries.plans.common_sql import (
    ALL_READINGS,
    MEMBERS,
    READING_ORDER,
    READINGS,
    VALID_READINGS,
)

VALUE_RANGES = f"""
SELECT point, max(value) AS max, min(value) AS min, avg(value) AS avg FROM ({ALL_READINGS}) GROUP BY point"""

PROFILE_OUTSIDE_OUTAGES = f"""
SELECT point, count(*) AS n_rows, max(value) AS max, min(value) AS min, avg(value) AS avg, stddev_samp(value) AS stddev
FROM ({READINGS_OUTSIDE_OUTAGES}) GROUP BY point"""

SPREAD_AND_REPEATS = f"""
SELECT point, count(*) AS n_rows, stddev_samp(value) AS stddev, count(*) FILTER (value = earlier) AS n_repeats
FROM (SELECT *, lag(value) OVER (PARTITION BY point ORDER BY {READING_ORDER}) AS earlier FROM ({READINGS}))
GROUP BY point"""

PROFILE_BY_UNIT_STATE = f"""
WITH usable AS ({VALID_READINGS}),
loads AS (
    SELECT unit_id, date, max(value) AS unit_load FROM usable JOIN ({MEMBERS}) USING (point)
    WHERE feature = 'unit_load' GROUP BY ALL
), owned AS (SELECT * FROM usable JOIN (SELECT DISTINCT unit_id, point FROM ({MEMBERS})) USING (point))
SELECT unit_id, point,
    CASE WHEN unit_load >= 200 THEN 'running' WHEN unit_load < 200 THEN 'stopped' ELSE 'unknown' END AS unit_state,
    count(*) AS n_values, min(value) AS min, max(value) AS max, avg(value) AS avg
FROM owned ASOF LEFT JOIN loads USING (unit_id, date) GROUP BY 1, 2, 3"""

_CLIPPING_PASSES = ", ".join(
    f"""pass{i} AS MATERIALIZED (
    SELECT point, value FROM pass{i - 1} WINDOW p AS (PARTITION BY point)
    QUALIFY min(value) OVER p = max(value) OVER p OR abs(value - avg(value) OVER p) <= 3 * stddev_samp(value) OVER p)"""
    for i in range(1, 11)
)

CLIPPED_PROFILE = f"""
WITH pass0 AS (SELECT point, value FROM readings WHERE isfinite(value)), {_CLIPPING_PASSES},
sizes AS ({' UNION '.join(f'SELECT point, count(*) AS n FROM pass{i} GROUP BY point' for i in range(11))})
SELECT *
FROM (SELECT point, max(n) AS n_values, min(n) AS n_kept, (count(*) - 1)::INT AS n_rounds FROM sizes GROUP BY point)
JOIN (SELECT point, min(value) AS min, max(value) AS max, avg(value) AS avg FROM pass10 GROUP BY point) USING (point)"""
