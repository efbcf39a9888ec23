"""DuckDB reference queries for the feature jobs and the staged pipeline."""

from collections.abc import Sequence

from plantseries.plans.cleaning_sql import CLEAN_SERIES
from plantseries.plans.common_sql import (
    ALL_READINGS,
    CONSENSUS_VALUE,
    DISTINCT_MEMBERS,
    FEEDS_OR_ZERO,
    FRAMES,
    LAB_FEATURES,
    LAB_VALUES,
    MEMBERS,
    OUTAGES,
    PASSES_OPERATING_FILTERS,
    PASSES_RULE,
    RULES,
    TOTAL_FEED,
    filled,
    reindex_to_grid,
    resample_readings,
)
from plantseries.plans.ingest_sql import STORE_AFTER_DELIVERY
from plantseries.schemas import FEATURES, MEASUREMENTS, MILLS


def _format_per_mill(template: str) -> str:
    return ", ".join(template.format(x=mill) for mill in MILLS)


def _fill_columns(columns: Sequence[str]) -> str:
    return ", ".join(f"{filled(name, 'unit_id')} AS {name}" for name in columns)


def _resample_and_apply_rules(readings_sql: str) -> str:
    return f"""
SELECT point, date, value FROM ({resample_readings(readings_sql)}) LEFT JOIN ({RULES}) USING (point) WHERE {PASSES_RULE}"""


def _fuse_readings(readings_sql: str) -> str:
    return f"""
SELECT feature_id, unit_id, feature, date, {CONSENSUS_VALUE} AS value
FROM (SELECT point, date, {filled('value', 'point')} AS value FROM ({reindex_to_grid(_resample_and_apply_rules(readings_sql))}))
JOIN ({MEMBERS}) USING (point)
GROUP BY feature_id, unit_id, feature, date"""


def _with_lab_samples(features_sql: str) -> str:
    return f"""
SELECT * FROM ({features_sql}) WHERE feature_id NOT IN (SELECT feature_id FROM ({LAB_FEATURES}))
UNION ALL
SELECT feature_id, unit_id, feature, date, value FROM ({LAB_VALUES}) WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY feature_id, date ORDER BY lab_id DESC) = 1"""


def _align_features(features_sql: str) -> str:
    pivot_columns = ", ".join(
        f"max(value) FILTER (feature = '{name}' AND is_last) AS {name}"
        for name in FEATURES
    )
    return f"""
SELECT unit_id, date, {pivot_columns}
FROM ({features_sql}) JOIN (
    SELECT feature_id, feature_id = min(feature_id) OVER (PARTITION BY unit_id) AS is_spine,
        feature_id = max(feature_id) OVER (PARTITION BY unit_id, feature) AS is_last
    FROM feature_catalog) USING (feature_id)
GROUP BY unit_id, date HAVING bool_or(is_spine)"""


def _derive_features(frames_sql: str, columns: Sequence[str]) -> str:
    imputed_ratio_template = """CASE WHEN current_{x} < 15 THEN avg(feed_{x} / current_{x}) FILTER (current_{x} > 15) OVER unit
        ELSE feed_{x} / current_{x} END AS q_{x}"""
    return f"""
WITH complete AS (SELECT unit_id, date, {_fill_columns(columns)} FROM ({frames_sql})),
quotients AS (SELECT *, {_format_per_mill(imputed_ratio_template)} FROM complete WINDOW unit AS (PARTITION BY unit_id)),
mended AS (SELECT * REPLACE ({_fill_columns([f'q_{mill}' for mill in MILLS])}) FROM quotients),
lines AS (
    SELECT unit_id, regr_slope({TOTAL_FEED}, unit_load) AS slope, regr_intercept({TOTAL_FEED}, unit_load) AS intercept
    FROM complete GROUP BY unit_id HAVING count(DISTINCT unit_load) > 1
)
SELECT unit_id, date, {', '.join(columns)}, {_format_per_mill('sum(q_{x}) OVER week / 30240 AS ratio_{x}')},
    {TOTAL_FEED} - (slope * unit_load + intercept) AS extra_coal
FROM mended LEFT JOIN lines USING (unit_id)
WINDOW week AS (PARTITION BY unit_id ORDER BY date ROWS BETWEEN 15120 PRECEDING AND 15119 FOLLOWING)"""


def _build_feature_table(features_sql: str) -> str:
    return f"""
SELECT unit_id, {', '.join(FEATURES)}, extra_coal, {_format_per_mill('ratio_{x}')}, floor(epoch(date))::BIGINT AS date
FROM (SELECT * REPLACE ({FEEDS_OR_ZERO}) FROM ({_derive_features(_align_features(features_sql), FEATURES)}))
WHERE {PASSES_OPERATING_FILTERS}"""


FUSED_FEATURES = _fuse_readings(ALL_READINGS)
FEATURES_WITH_LAB_SAMPLES = _with_lab_samples(FUSED_FEATURES)
ALIGNED_FRAMES = _align_features(FUSED_FEATURES)
DERIVED_FRAMES = _derive_features(FRAMES, MEASUREMENTS)
FEATURE_TABLE = _build_feature_table(FUSED_FEATURES)

READINGS_AFTER_DELIVERY = f"""
SELECT point, date, value FROM ({STORE_AFTER_DELIVERY}) UNION ALL SELECT point, date, value FROM ({LAB_VALUES})"""
STAGED_FEATURE_TABLE = _build_feature_table(
    _with_lab_samples(_fuse_readings(READINGS_AFTER_DELIVERY))
)

READINGS_AFTER_REFRESH = f"""
SELECT point, date, value FROM ({STORE_AFTER_DELIVERY}) r
WHERE NOT EXISTS (
    SELECT 1 FROM ({MEMBERS}) m JOIN ({OUTAGES}) o USING (unit_id)
    WHERE m.point = r.point AND r.date >= o.start_at AND r.date < o.end_at)
UNION ALL SELECT point, date, value FROM ({LAB_VALUES})"""

REFRESH_CHANGES = f"""
WITH old_table AS ({FEATURE_TABLE}),
new_table AS (
    SELECT * FROM ({_build_feature_table(_fuse_readings(READINGS_AFTER_REFRESH))}) t
    WHERE NOT EXISTS (
        SELECT 1 FROM ({OUTAGES}) o
        WHERE o.unit_id = t.unit_id AND t.date >= epoch(o.start_at) AND t.date < epoch(o.end_at))
),
old_cells AS (
    SELECT *, true AS in_old FROM old_table UNPIVOT INCLUDE NULLS (was FOR feature IN (* EXCLUDE (unit_id, date)))
),
new_cells AS (
    SELECT *, true AS in_new FROM new_table UNPIVOT INCLUDE NULLS (now FOR feature IN (* EXCLUDE (unit_id, date)))
)
SELECT unit_id, feature, count(*) FILTER (in_old IS NULL) AS n_gained, count(*) FILTER (in_new IS NULL) AS n_lost,
    count(*) FILTER (in_old AND in_new) AS n_common, avg(was) AS old_avg, avg(now) AS new_avg,
    max(abs(now - was)) AS max_change
FROM old_cells FULL JOIN new_cells USING (unit_id, date, feature) GROUP BY ALL"""

VALUE_AGES = f"""
WITH measured AS (
    SELECT DISTINCT feature_id, epoch(date)::BIGINT AS measured_at
    FROM ({_resample_and_apply_rules(ALL_READINGS)}) JOIN ({DISTINCT_MEMBERS}) USING (point) WHERE value IS NOT NULL
),
wanted AS (
    SELECT feature_id, unit_id, feature, date
    FROM ({FEATURE_TABLE}) JOIN (SELECT DISTINCT * EXCLUDE (point) FROM ({DISTINCT_MEMBERS})) USING (unit_id)
),
aged AS (
    SELECT w.*, date - measured_at AS age
    FROM wanted w ASOF LEFT JOIN measured m ON w.feature_id = m.feature_id AND date >= measured_at
)
SELECT feature_id, unit_id, feature, make_timestamp(date * 1000000)::DATE AS day, count(*) AS n_rows,
    count(*) FILTER (age = 0) AS n_measured, count(*) FILTER (age > 0) AS n_carried,
    count(*) FILTER (age IS NULL) AS n_unseen, avg(age) AS avg_age, max(age) AS max_age
FROM aged GROUP BY ALL"""

FILTERED_FEATURE_TABLE = f"""
WITH kept AS (
    SELECT unit_id, date, {', '.join(f'round_even({name} * 10000, 0) / 10000 AS {name}' for name in MEASUREMENTS)}
    FROM (SELECT * REPLACE ({FEEDS_OR_ZERO}) FROM ({FRAMES})) WHERE {PASSES_OPERATING_FILTERS}
)
SELECT unit_id, {_fill_columns(MEASUREMENTS)}, floor(epoch(date))::BIGINT AS date FROM kept"""

POINT_LISTS = f"""
WITH series AS ({CLEAN_SERIES}),
entries AS (SELECT *, (row_number() OVER (PARTITION BY unit_id ORDER BY entry_id))::INT AS list_pos FROM export_lists),
dates AS (SELECT unit_id, date FROM entries JOIN series USING (point) WHERE list_pos = 1)
SELECT unit_id, date, list_pos, point, value
FROM dates JOIN entries USING (unit_id) LEFT JOIN series USING (point, date)"""
