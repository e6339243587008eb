"""DuckDB SQL equivalents of the impression profiling plans."""

from clickloom.plans.common_sql import unpivot_sql, hashed_term_ctes, feature_index_sql
from clickloom.schema import CATEGORY_COLUMNS, COUNT_COLUMNS

_FEATURE_CTES = f"""
{hashed_term_ctes()},
features AS (
    SELECT row_id, ({feature_index_sql(262144)})::INTEGER AS feature_index, sum(amount) AS value
    FROM terms GROUP BY row_id, feature_index HAVING value <> 0)"""

COUNT_SAMPLES = """
SELECT coalesce('day_' || log_day, 'all') AS scope, count(*) AS n_samples,
    count(*) FILTER (label = 1) AS n_clicks, count(*) FILTER (label = 0) AS n_non_clicks,
    n_samples - n_clicks - n_non_clicks AS n_unlabelled,
    n_clicks / nullif(n_clicks + n_non_clicks, 0) AS click_rate
FROM impressions GROUP BY ROLLUP (log_day)
"""

SPLIT_KEYED = """
SELECT row_id, if(md5('12345:' || row_id) >= 'e6666666', 'test', 'train') AS side FROM impressions
"""

HASH_FEATURES = f"WITH {_FEATURE_CTES} FROM features"

HASHED_FEATURE_STATS = f"""
WITH {_FEATURE_CTES},
centred AS (
    SELECT *, sum(value) OVER (PARTITION BY feature_index) / n AS mean
    FROM (SELECT *, (SELECT count(*) FROM impressions) AS n FROM features))
SELECT feature_index, count(*) AS n_nonzero, mean,
    sqrt((sum((value - mean) ** 2) + (n - count(*)) * mean ** 2) / nullif(n - 1, 0)) AS sd,
    max(abs(value)) AS max_abs
FROM centred GROUP BY feature_index, mean, n
"""

HASH_COLLISION_REPORT = f"""
WITH {hashed_term_ctes()},
indexes AS (
    SELECT num_features, count(DISTINCT term) AS n_here, count(*) AS uses
    FROM (SELECT *, unnest([1024, 16384, 262144, 4194304])::BIGINT AS num_features FROM terms)
    GROUP BY num_features, {feature_index_sql("num_features")})
SELECT num_features, sum(n_here)::BIGINT AS n_terms, count(*) AS used_indexes,
    count(*) FILTER (n_here > 1) AS shared_indexes, max(n_here) AS max_terms,
    sum(if(n_here > 1, uses, 0)) / sum(uses) AS collided_share
FROM indexes GROUP BY num_features
"""

NUMERIC_COLUMN_PROFILE = f"""
WITH cells AS (
    SELECT *, if(isfinite(value), value::DOUBLE, NULL) AS x FROM ({unpivot_sql(COUNT_COLUMNS)}))
SELECT column_name, count(row_id) - count(value) AS n_null, count(value) - count(x) AS n_non_finite,
    count(x) AS n_finite, count(*) FILTER (x = 0) AS n_zero, count(*) FILTER (x < 0) AS n_negative,
    min(x) AS min_value, max(x) AS max_value, avg(x) AS mean, stddev_samp(x) AS sd
FROM (SELECT unnest({list(COUNT_COLUMNS)}) AS column_name) LEFT JOIN cells USING (column_name)
GROUP BY column_name
"""

CATEGORY_COLUMN_PROFILE = f"""
WITH counted AS (
    SELECT column_name, value, count(*) AS n FROM ({unpivot_sql(CATEGORY_COLUMNS)}) GROUP BY ALL)
SELECT column_name, coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS n_null,
    coalesce(sum(n) FILTER (NOT regexp_full_match(value, '[0-9a-f]{{8}}')), 0)::BIGINT
        AS n_malformed,
    count(value) AS n_distinct, count(value) FILTER (n = 1) AS n_once,
    first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM (SELECT unnest({list(CATEGORY_COLUMNS)}) AS column_name) LEFT JOIN counted USING (column_name)
GROUP BY column_name
"""

CLICK_RATE_BY_VALUE = f"""
SELECT column_name, value, count(*) AS n_rows, count(*) FILTER (label = 1) AS n_clicks,
    avg(label) AS click_rate,
    avg(label) / (SELECT nullif(avg(label), 0) FROM impressions WHERE label IN (0, 1)) AS lift
FROM ({unpivot_sql(CATEGORY_COLUMNS)})
WHERE label IN (0, 1) AND value IS NOT NULL GROUP BY column_name, value
"""

CLICK_RATE_BY_MAGNITUDE = f"""
SELECT column_name,
    CASE WHEN value IS NULL OR NOT isfinite(value) THEN -3 WHEN value < 0 THEN -2
        WHEN value < 1 THEN -1 ELSE floor(log2(value::DOUBLE))::INTEGER END AS band,
    count(*) AS n_rows, count(*) FILTER (label = 1) AS n_clicks, avg(label) AS click_rate
FROM ({unpivot_sql(COUNT_COLUMNS)}) WHERE label IN (0, 1) GROUP BY column_name, band
"""

NEW_VALUES_BY_DAY = f"""
WITH dated AS (
    SELECT *, log_day = min(log_day) OVER (PARTITION BY column_name, value) AS is_new
    FROM ({unpivot_sql(CATEGORY_COLUMNS)}) WHERE value IS NOT NULL)
SELECT column_name, log_day, count(DISTINCT value) AS n_values,
    count(DISTINCT value) FILTER (is_new) AS n_new, avg(is_new::INTEGER) AS new_row_share
FROM dated GROUP BY column_name, log_day
"""
