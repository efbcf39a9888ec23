"""DuckDB reference queries for the ingest jobs."""

from plantseries.plans.common_sql import (
    UNPIVOTED_LAB_RESULTS,
    LAB_VALUES,
    READINGS,
    select_finite,
    resample_readings,
)

PARSED_LINES = """
SELECT *, replace(translate(split_part(file_name, '_20', 1), '/-', '__'), '.csv', '') AS point
FROM split_lines WHERE contains(file_name, '_')"""

VALIDATED_LINES = rf"""
SELECT *, coalesce(
    len(f) = 4
    AND regexp_full_match(f[1], '\d{{0,18}}')
    AND (f[2] = '' OR f[2] >= '0001' AND strftime(try_strptime(f[2], '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = f[2])
    AND (f[3] IN ('', 'NaN') OR regexp_full_match(f[3], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')), false) AS good
FROM (SELECT *, string_split(line, ',') AS f FROM ({PARSED_LINES}))"""

MERGED_LINES = f"""
SELECT point, row_number() OVER (PARTITION BY point ORDER BY file_name, line_no) AS seq, file_name, line
FROM ({PARSED_LINES}) WHERE line <> ''"""

CONVERTED_READINGS = f"""
SELECT * REPLACE ({select_finite('value')}) FROM (
    SELECT try_cast(f[1] AS BIGINT) AS row_number, try_cast(f[2] AS TIMESTAMP) AS date,
        try_cast(f[3] AS DOUBLE) AS value, nullif(f[4], '') AS status, point
    FROM ({VALIDATED_LINES}) WHERE good)"""

APPENDED_READINGS = f"SELECT row_number, date, value, status, point FROM ({READINGS}) UNION ALL {CONVERTED_READINGS}"

DELIVERED_SERIES = resample_readings(CONVERTED_READINGS)

STORE_AFTER_DELIVERY = f"""
WITH delivery AS ({CONVERTED_READINGS})
SELECT point, date, value, if(point IN (SELECT point FROM readings), 'replaced', 'added') AS outcome FROM delivery
UNION ALL
SELECT point, date, value, 'kept' FROM ({READINGS}) WHERE point NOT IN (SELECT point FROM delivery)"""

DELIVERY_OUTCOMES = f"""
SELECT point, outcome, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date, avg(value) AS avg
FROM ({STORE_AFTER_DELIVERY}) GROUP BY ALL"""

FILE_AUDIT = rf"""
WITH files AS (
    SELECT file_name, point, count(*) FILTER (good) AS n_good, count(*) FILTER (NOT good AND line <> '') AS n_bad,
        regexp_extract(file_name, '_(\d{{14}})-(\d{{14}})\.csv$', ['a', 'b']) AS digits
    FROM ({VALIDATED_LINES}) GROUP BY ALL
), parsed AS (
    SELECT *, try_strptime(digits.a, '%Y%m%d%H%M%S') AS a, try_strptime(digits.b, '%Y%m%d%H%M%S') AS b FROM files
), slices AS (
    SELECT file_name, point, n_good, n_bad,
        CASE WHEN b IS NOT NULL THEN a END AS slice_start, CASE WHEN a IS NOT NULL THEN b END AS slice_end
    FROM parsed
)
SELECT *, date_diff('second', max(slice_end) OVER (
    PARTITION BY point ORDER BY slice_start, file_name ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
), slice_start) AS gap_seconds
FROM slices"""

DELIVERY_DIFFERENCES = f"""
WITH delivery AS ({CONVERTED_READINGS}),
fresh AS (SELECT point, date, max(value) AS a, true AS in_a FROM delivery WHERE date IS NOT NULL GROUP BY 1, 2),
stored AS (SELECT point, date, max(value) AS b, true AS in_b FROM ({READINGS}) WHERE date IS NOT NULL GROUP BY 1, 2)
SELECT point, count(*) FILTER (in_a AND in_b IS NULL) AS n_gained, count(*) FILTER (in_b AND in_a IS NULL) AS n_lost,
    count(*) FILTER (in_a AND in_b AND a IS NOT DISTINCT FROM b) AS n_same,
    count(*) FILTER (in_a AND in_b AND a IS DISTINCT FROM b) AS n_changed
FROM (SELECT DISTINCT point FROM delivery)
LEFT JOIN (SELECT * FROM fresh FULL JOIN stored USING (point, date)) USING (point)
GROUP BY point"""

LAB_READINGS = (
    f"SELECT lab_id, feature_id, date, value, '0' AS status, point FROM ({LAB_VALUES})"
)

LAB_ISSUES = f"""
WITH cells AS (
    SELECT lab_id, unit_id, feature, date, value, median(value) OVER (PARTITION BY unit_id, feature) AS typical,
        date IS NOT NULL AND row_number() OVER entries > 1 AS outdated, first_value(value) OVER entries AS last_value
    FROM ({UNPIVOTED_LAB_RESULTS}) WHERE value IS NOT NULL
    WINDOW entries AS (PARTITION BY unit_id, feature, date ORDER BY lab_id DESC)
)
SELECT * EXCLUDE (outdated, last_value) FROM (
    SELECT *, 'undated' AS issue FROM cells WHERE date IS NULL
    UNION ALL SELECT *, if(value = last_value, 'repeated', 'superseded') FROM cells WHERE outdated
    UNION ALL SELECT *, 'slipped_decimal' FROM cells
    WHERE typical > 0 AND (value > 4 * typical OR 4 * value < typical))"""
