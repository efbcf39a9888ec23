"""DuckDB reference queries for the unit reports."""

from plantseries.plans.common_sql import (
    FEEDS_OR_ZERO,
    FRAMES,
    UNPIVOTED_LAB_RESULTS,
    LAB_NAMES,
    LOAD_AND_COAL,
    OUTAGES,
    PASSES_OPERATING_FILTERS,
    TOTAL_FEED,
)
from plantseries.schemas import FEEDS, LAB_COLUMNS, MEASUREMENTS, MILLS

MILL_ROWS = " UNION ALL ".join(
    f"SELECT unit_id, date, '{x}' AS mill, feed_{x} AS feed, current_{x} AS amps FROM ({FRAMES})"
    for x in MILLS
)
ZERO_FILLED = f"SELECT * REPLACE ({FEEDS_OR_ZERO}) FROM ({FRAMES})"
REGRESSION_COEFFICIENTS = f"""
SELECT unit_id, regr_slope(coal, unit_load) AS slope, regr_intercept(coal, unit_load) AS intercept
FROM ({LOAD_AND_COAL}) GROUP BY unit_id HAVING count(DISTINCT unit_load) > 1"""

IMPUTED_RATIOS = f"""
SELECT unit_id, date, mill,
    if(amps < 15, avg(feed / amps) FILTER (amps > 15) OVER (PARTITION BY unit_id, mill), feed / amps) AS ratio,
    coalesce(amps < 15, false) AS imputed
FROM ({MILL_ROWS})"""

SMOOTHED_LOAD = f"""
SELECT unit_id, date, count(unit_load) OVER w AS n_values, sum(unit_load) OVER w / 30240 AS padded,
    avg(unit_load) OVER w AS shrunk
FROM ({FRAMES}) WINDOW w AS (PARTITION BY unit_id ORDER BY date ROWS BETWEEN 15120 PRECEDING AND 15119 FOLLOWING)"""

COAL_LINES = f"""
SELECT unit_id, count(coal) AS n_rows, slope, intercept, sqrt(avg((coal - slope * unit_load - intercept) ** 2)) AS rmse
FROM (SELECT DISTINCT unit_id FROM unit_frames)
LEFT JOIN ({LOAD_AND_COAL}) USING (unit_id) LEFT JOIN ({REGRESSION_COEFFICIENTS}) USING (unit_id)
GROUP BY unit_id, slope, intercept"""

DAILY_COAL = f"""
SELECT unit_id, date::DATE AS day, count(*) AS n_rows, sum(unit_load) / 180 AS energy_mwh,
    sum(coal) / 180 AS coal_tonnes, sum(slope * unit_load + intercept) / 180 AS expected_tonnes
FROM ({LOAD_AND_COAL}) LEFT JOIN ({REGRESSION_COEFFICIENTS}) USING (unit_id) WHERE unit_load >= 200 GROUP BY 1, 2"""

LOAD_FILTER_COUNTS = f"""
SELECT unit_id, count(*) AS n_rows, count(*) FILTER (unit_load IS NULL) AS n_no_load,
    count(*) FILTER (unit_load < 200) AS n_low_load,
    count(*) FILTER (unit_load >= 200 AND {TOTAL_FEED} < 1) AS n_low_sum,
    count(*) FILTER (unit_load >= 200 AND {TOTAL_FEED} >= 1 AND greatest({', '.join(FEEDS)}) < 1) AS n_no_feeder,
    count(*) FILTER ({PASSES_OPERATING_FILTERS}) AS n_kept
FROM ({ZERO_FILLED}) GROUP BY unit_id"""

OPERATING_PERIODS = f"""
WITH kept AS (
    SELECT *, date > lag(date) OVER (PARTITION BY unit_id ORDER BY date) + INTERVAL 20 SECOND AS opens
    FROM ({ZERO_FILLED}) WHERE {PASSES_OPERATING_FILTERS}
)
SELECT unit_id, min(date) AS start_at, max(date) AS end_at, count(*) AS n_rows, avg(unit_load) AS avg_load,
    sum({TOTAL_FEED}) / 180 AS coal_tonnes
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY unit_id ORDER BY date) AS run FROM kept)
GROUP BY unit_id, run"""

SHUTDOWNS = f"""
WITH marked AS (
    SELECT *, count(*) FILTER (unit_load >= 200) OVER (PARTITION BY unit_id ORDER BY date) AS run,
        EXISTS (
            SELECT 1 FROM ({OUTAGES}) o WHERE o.unit_id = f.unit_id AND f.date >= o.start_at AND f.date < o.end_at
        ) AS listed
    FROM unit_frames f WHERE isfinite(unit_load)
)
SELECT unit_id, min(date) AS start_at, max(date) AS end_at, count(*) AS n_rows, min(unit_load) AS min_load,
    count(*) FILTER (listed) AS n_listed
FROM marked WHERE unit_load < 200 GROUP BY unit_id, run"""

MILL_DUTY = f"""
SELECT unit_id, mill, date::DATE AS day, count(*) FILTER (amps > 15) AS n_running,
    count(*) FILTER (amps > 15 AND earlier <= 15) AS n_starts, avg(feed / amps) FILTER (amps > 15) AS avg_ratio
FROM (SELECT *, lag(amps IGNORE NULLS) OVER (PARTITION BY unit_id, mill ORDER BY date) AS earlier FROM ({MILL_ROWS}))
GROUP BY 1, 2, 3"""

FRAMES_WITH_SAMPLES = f"""
WITH samples AS (
    SELECT unit_id, feature, date, date AS taken_at, arg_max(value, lab_id) AS value FROM ({UNPIVOTED_LAB_RESULTS})
    WHERE date IS NOT NULL AND value IS NOT NULL GROUP BY unit_id, feature, date
), wanted AS (SELECT unit_id, date, unnest([{LAB_NAMES}]) AS feature FROM unit_frames)
SELECT unit_id, date, {', '.join(f"max(value) FILTER (feature = '{name}') AS {name}" for name in LAB_COLUMNS)},
    max(taken_at) AS sampled_at
FROM wanted ASOF LEFT JOIN samples USING (unit_id, feature, date) GROUP BY unit_id, date"""

CORRELATIONS = f"""
WITH cells AS (
    SELECT unit_id, date, unnest({list(MEASUREMENTS)}) AS name, unnest([{', '.join(MEASUREMENTS)}]) AS value
    FROM ({FRAMES}) WHERE unit_load >= 200
), paired AS (
    SELECT unit_id, a.name AS feature_x, b.name AS feature_y,
        CASE WHEN b.value IS NOT NULL THEN a.value END AS x, CASE WHEN a.value IS NOT NULL THEN b.value END AS y
    FROM cells a JOIN cells b USING (unit_id, date) WHERE a.name < b.name
)
SELECT unit_id, feature_x, feature_y, count(x) AS n_rows,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM paired GROUP BY unit_id, feature_x, feature_y"""
