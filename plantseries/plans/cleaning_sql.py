"""DuckDB reference queries for the cleaning jobs."""

from plantseries.plans.common_sql import (
    BOUNDS,
    BUCKET,
    CLAMPED,
    IN_TIME_RANGE,
    MEMBERS,
    OUTAGES,
    PASSES_RULE,
    READINGS,
    RULES,
    VALID_READINGS,
    filled,
    reindex_to_grid,
    resample_readings,
)

CLEAN_SERIES = resample_readings(READINGS)

BOUNDED_READINGS = f"""
SELECT point, date,
    CASE WHEN value IS NULL THEN 'missing' WHEN value > hi THEN 'above' WHEN value < lo THEN 'below'
        ELSE 'inside' END AS verdict,
    {CLAMPED} AS clamped, CASE WHEN verdict = 'inside' THEN value END AS blanked
FROM ({READINGS}) LEFT JOIN ({BOUNDS}) USING (point)"""

BOUNDS_VIOLATIONS = f"""
SELECT point, lo, hi, count(*) AS n_values, count(*) FILTER (value < lo) AS n_below,
    count(*) FILTER (value > hi) AS n_above, avg(value) AS raw_avg, avg({CLAMPED}) AS bounded_avg
FROM ({VALID_READINGS}) LEFT JOIN ({BOUNDS}) USING (point) GROUP BY point, lo, hi"""

BOUNDS_MODE_IMPACT = f"""
WITH buckets AS (
    SELECT point, bool_or(outside) AS affected, avg({CLAMPED}) AS clamped, avg(value) FILTER (NOT outside) AS blanked
    FROM (
        SELECT *, coalesce(value < lo OR value > hi, false) AS outside
        FROM ({READINGS}) LEFT JOIN ({BOUNDS}) USING (point) WHERE {IN_TIME_RANGE})
    GROUP BY point, {BUCKET}
)
SELECT point, count(*) AS n_buckets, count(*) FILTER (affected) AS n_affected,
    count(*) FILTER (affected AND blanked IS NULL) AS n_emptied,
    avg(abs(clamped - blanked)) FILTER (affected) AS mean_shift,
    max(abs(clamped - blanked)) FILTER (affected) AS max_shift
FROM buckets GROUP BY point HAVING bool_or(affected)"""

RULED_SERIES = f"SELECT point, date, value FROM ({CLEAN_SERIES}) JOIN ({RULES}) USING (point) WHERE {PASSES_RULE}"

RULE_IMPACT = f"""
WITH marked AS (
    SELECT point, rule_id, date, {PASSES_RULE} AS kept FROM ({RULES}) LEFT JOIN ({CLEAN_SERIES}) USING (point)
), spans AS (
    SELECT *, min(date) FILTER (kept) OVER p AS first_kept, max(date) FILTER (kept) OVER p AS last_kept
    FROM marked WINDOW p AS (PARTITION BY point)
)
SELECT point, rule_id, count(date) AS n_buckets, count(date) FILTER (kept) AS n_kept, first_kept, last_kept,
    count(*) FILTER (NOT kept AND date > first_kept AND date < last_kept) AS n_interior
FROM spans GROUP BY point, rule_id, first_kept, last_kept"""

RAW_MEANS = f"""
SELECT point, {BUCKET} AS date, avg(value) AS value, count(*) AS n FROM ({READINGS}) WHERE {IN_TIME_RANGE} GROUP BY 1, 2"""

DENSE_GRID = f"SELECT point, date, value, coalesce(n, 0) AS n_readings FROM ({reindex_to_grid(RAW_MEANS)})"

FILLED_SERIES = f"""
SELECT point, date, value,
    CASE WHEN source_date = date THEN 'observed' WHEN source_date < date THEN 'forward'
        WHEN source_date > date THEN 'backward' ELSE 'none' END AS fill_kind,
    source_date
FROM (
    SELECT point, date, {filled('value', 'point')} AS value,
        {filled('CASE WHEN value IS NOT NULL THEN date END', 'point')} AS source_date
    FROM ({reindex_to_grid(CLEAN_SERIES)}))"""

ROLLUPS = f"""
SELECT point, step_seconds, time_bucket(to_seconds(step_seconds), date) AS date,
    count(*) AS n_buckets, avg(value) AS avg, min(value) AS min, max(value) AS max
FROM (SELECT *, unnest([60, 3600, 86400]) AS step_seconds FROM ({CLEAN_SERIES}) WHERE value IS NOT NULL)
GROUP BY 1, 2, 3"""

MERGED_SERIES = f"""
WITH arrivals AS (
    SELECT point, {BUCKET} AS date,
        CASE WHEN min(arrived_at) >= TIMESTAMP '2019-12-19 18:00:00' THEN 'inserted'
            WHEN max(arrived_at) >= TIMESTAMP '2019-12-19 18:00:00' THEN 'updated' ELSE 'unchanged' END AS outcome
    FROM readings WHERE {IN_TIME_RANGE} GROUP BY 1, 2
)
SELECT * FROM ({CLEAN_SERIES}) JOIN arrivals USING (point, date)"""

READINGS_OUTSIDE_OUTAGES = f"""
SELECT row_number, date, value, status, point FROM ({READINGS}) r
WHERE NOT EXISTS (
    SELECT 1 FROM ({MEMBERS}) m JOIN ({OUTAGES}) o USING (unit_id)
    WHERE m.point = r.point AND r.date >= o.start_at AND r.date < o.end_at)"""
