"""DuckDB reference queries for the metadata validation jobs."""

from plantseries.plans.common_sql import (
    ALL_READINGS,
    BOUNDS,
    BOUNDS_ROWS,
    DISTINCT_MEMBERS,
    GROUP_POINTS,
    IN_TIME_RANGE,
    MEMBERS,
    RULE_POINTS,
)

MEMBER_POINTS = f"SELECT feature_id, unit_id, feature, list_pos AS member_pos, point FROM ({MEMBERS})"

NAMED_POINTS = f"""
SELECT 'range_rules' AS origin, rule_id AS entry_id, list_pos, point, lo, hi FROM ({RULE_POINTS})
UNION ALL SELECT 'feature_catalog', feature_id, list_pos, point, NULL, NULL FROM ({MEMBERS})
UNION ALL SELECT 'sensor_groups', group_id, list_pos, point, NULL, NULL FROM ({GROUP_POINTS})
UNION ALL SELECT 'point_bounds', NULL, 1, point, lo, hi FROM ({BOUNDS_ROWS})"""

GROUP_BOUNDS = f"""
SELECT group_id, caption, count(*) AS n_points, count(*) FILTER (lo IS NULL AND hi IS NULL) AS n_unbounded,
    count(DISTINCT lo) > 1 AS lo_differs, count(DISTINCT hi) > 1 AS hi_differs
FROM ({GROUP_POINTS}) LEFT JOIN ({BOUNDS}) USING (point) GROUP BY group_id, caption HAVING count(*) > 1"""

METADATA_ISSUES = f"""
WITH members AS ({MEMBERS}), rules AS ({RULE_POINTS}), bounds AS ({BOUNDS_ROWS})
SELECT point, 'no_bounds' AS issue FROM members ANTI JOIN bounds USING (point)
UNION SELECT point, 'repeated_bounds' FROM bounds GROUP BY point HAVING count(*) > 1 AND count(DISTINCT (lo, hi)) = 1
UNION SELECT point, 'conflicting_bounds' FROM bounds GROUP BY point HAVING count(DISTINCT (lo, hi)) > 1
UNION SELECT point, 'inverted_range' FROM bounds WHERE lo > hi
UNION SELECT point, 'inverted_range' FROM rules WHERE lo > hi
UNION SELECT point, 'shared_member' FROM members GROUP BY point HAVING count(*) > 1
UNION SELECT point, 'several_rules' FROM rules GROUP BY point HAVING count(DISTINCT rule_id) > 1
UNION SELECT point, 'bounds_without_readings' FROM bounds ANTI JOIN readings USING (point)
UNION SELECT point, 'rule_without_readings' FROM rules ANTI JOIN readings USING (point)
UNION SELECT point, 'uncatalogued' FROM readings ANTI JOIN members USING (point)"""

# DuckDB's levenshtein operates on bytes, so check for a single-character edit explicitly.
MISTYPED_BOUNDS = f"""
WITH members AS ({MEMBERS})
SELECT a AS point, b AS bounds_point
FROM (SELECT point AS a FROM members EXCEPT SELECT point FROM point_bounds)
JOIN (SELECT point AS b FROM point_bounds EXCEPT SELECT point FROM members) ON abs(length(a) - length(b)) <= 1
WHERE list_bool_or([
    left(a, i) = left(b, i) AND (a[i + 2:] = b[i + 2:] OR a[i + 2:] = b[i + 1:] OR a[i + 1:] = b[i + 2:])
    FOR i IN range(length(a) + 1)])"""

UNUSABLE_MEMBERS = f"""
WITH points AS (
    SELECT point, count(value) FILTER ({IN_TIME_RANGE}) AS n_usable FROM ({ALL_READINGS}) GROUP BY point
)
SELECT feature_id, unit_id, feature, point, if(n_usable IS NULL, 'absent', 'empty') AS reason,
    coalesce(sum(n_usable) OVER (PARTITION BY feature_id), 0) = 0 AS feature_lost
FROM ({DISTINCT_MEMBERS}) LEFT JOIN points USING (point) QUALIFY coalesce(n_usable, 0) = 0"""

LINKED_SETS = f"""
WITH RECURSIVE listed AS (SELECT point, tags FROM ({MEMBERS}) UNION SELECT point, tags FROM ({GROUP_POINTS})),
links AS (SELECT point, tags[1] AS other FROM listed UNION SELECT tags[1], point FROM listed),
reach(point, root) AS (
    SELECT point, point FROM listed UNION SELECT other, root FROM reach JOIN links USING (point) WHERE root < other
), named AS (SELECT point, min(root) AS set_name FROM reach GROUP BY point)
SELECT point, set_name, count(*) OVER s AS n_points,
    count(DISTINCT lo) OVER s > 1 OR count(DISTINCT hi) OVER s > 1 AS bounds_differ
FROM named LEFT JOIN ({BOUNDS}) USING (point) WINDOW s AS (PARTITION BY set_name)"""
