"""DuckDB reference queries for the sensor checks with exact results."""

from plantseries.plans.common_sql import (
    BUCKET,
    DISTINCT_MEMBERS,
    IN_TIME_RANGE,
    READING_ORDER,
    READINGS,
    VALID_READINGS,
)

PREVIOUS_VALUES = f"""
SELECT point, row_number() OVER w AS seq, date, value, lag(value) OVER w AS prev_value,
    (epoch_us(date) - epoch_us(lag(date) OVER w)) / 1e6 AS seconds_since
FROM ({READINGS}) WHERE date IS NOT NULL WINDOW w AS (PARTITION BY point ORDER BY {READING_ORDER})"""

DUPLICATE_TIMESTAMPS = f"""
SELECT point, date, count(*) AS n_rows, count(DISTINCT value) AS n_values, min(value) AS min, max(value) AS max,
    count(DISTINCT arrived_at) AS n_arrivals
FROM ({READINGS}) WHERE date IS NOT NULL GROUP BY point, date HAVING count(*) > 1"""

REPORTING_GAPS = f"""
SELECT *, (epoch_us(end_at) - epoch_us(start_at)) / 1e6 AS seconds
FROM (SELECT point, lag(date) OVER (PARTITION BY point ORDER BY date) AS start_at, date AS end_at FROM ({VALID_READINGS}))
WHERE seconds > 1800"""

STUCK_RUNS = f"""
WITH marked AS (
    SELECT *, row_number() OVER w AS seq, coalesce(value <> lag(value) OVER w, true) AS opens
    FROM ({READINGS}) WHERE {IN_TIME_RANGE} WINDOW w AS (PARTITION BY point ORDER BY {READING_ORDER})
), numbered AS (SELECT *, count_if(opens) OVER (PARTITION BY point ORDER BY seq) AS run FROM marked)
SELECT point, row_number() OVER (PARTITION BY point ORDER BY run) AS run_no,
    min(date) AS start_at, max(date) AS end_at, min(value) AS value, count(*) AS n_rows
FROM numbered GROUP BY point, run HAVING count(*) >= 10"""

DAILY_COVERAGE = f"""
WITH dated AS (SELECT *, date::DATE AS day FROM ({READINGS}) WHERE {IN_TIME_RANGE}),
days AS (SELECT point, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM dated GROUP BY 1)
SELECT point, day, count(date) AS n_readings, count(date) - count(value) AS n_missing,
    count(*) FILTER (arrived_at > date + INTERVAL 2 HOUR) AS n_late,
    count(DISTINCT {BUCKET}) FILTER (value IS NOT NULL) AS n_buckets, n_buckets / 4320 AS coverage
FROM days LEFT JOIN dated USING (point, day) GROUP BY point, day"""

FUSION_METHODS = f"""
WITH means AS (
    SELECT point, time_bucket(INTERVAL 10 MINUTE, date) AS date, avg(value) AS value FROM ({VALID_READINGS}) GROUP BY 1, 2
), members AS (SELECT * FROM ({DISTINCT_MEMBERS}) QUALIFY count(*) OVER (PARTITION BY feature_id) > 1)
SELECT feature_id, unit_id, feature, date, count(*) AS n_members, avg(value) AS mean, median(value) AS median,
    list_avg(list(value ORDER BY value)[2:-2]) AS trimmed_mean
FROM means JOIN members USING (point) GROUP BY feature_id, unit_id, feature, date"""

HOURLY_MEMBER_LEVELS = f"""
SELECT feature_id, point, hour, level
FROM (SELECT point, date_trunc('hour', date) AS hour, median(value) AS level FROM ({VALID_READINGS}) GROUP BY 1, 2)
JOIN ({DISTINCT_MEMBERS}) USING (point)"""

MEMBER_DEVIATIONS = f"""
SELECT feature_id, point, count(*) AS n_hours, avg(d) AS bias, avg(abs(d)) AS mean_abs, max(abs(d)) AS max_abs
FROM (
    SELECT *, level - median(level) OVER w AS d FROM ({HOURLY_MEMBER_LEVELS})
    WINDOW w AS (PARTITION BY feature_id, hour) QUALIFY count(*) OVER w >= 3)
GROUP BY feature_id, point"""
