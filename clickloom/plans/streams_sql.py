"""DuckDB SQL for the expected output of the streaming jobs after all input is processed."""

from clickloom.plans.common_sql import (
    CLASSIFIED_LINE_CTES,
    VALID_SCORE_CTES,
    hashed_term_ctes,
    feature_index_sql,
    typed_fields_sql,
)
from clickloom.plans.models_sql import build_scoring_ctes

STREAM_LOAD_LOG = f"""
WITH {CLASSIFIED_LINE_CTES}
SELECT line_id, file_id, {typed_fields_sql("BOOLEAN", "DOUBLE")} FROM classed WHERE class = 'good'
"""

STREAM_SCORE_LOG = f"""
WITH {CLASSIFIED_LINE_CTES},
arrived AS MATERIALIZED (
    SELECT line_id AS row_id, 0 AS log_day, {typed_fields_sql("FLOAT", "FLOAT")}
    FROM classed WHERE class = 'good'),
{build_scoring_ctes(source="arrived")}
SELECT row_id AS line_id, model_id, probability, prediction FROM scored
"""

STREAM_CLICK_COUNTS = """
SELECT log_day, col_14, count(*) AS n_samples, count(*) FILTER (label IN (0, 1)) AS n_labelled,
    count(*) FILTER (label = 1) AS n_clicks
FROM impressions GROUP BY log_day, col_14
"""

STREAM_HOURLY_ACCURACY = f"""
WITH {VALID_SCORE_CTES}
SELECT run_id, date_trunc('hour', make_timestamp(epoch_us(scored_at))) AS hour_start,
    count(*) AS n_rows, count(*) FILTER (arrived_at > scored_at + INTERVAL 1 HOUR) AS n_late,
    avg(((probability > 0.5) = (label = 1))::INTEGER) AS accuracy, avg(label) AS click_rate,
    avg(probability) AS mean_probability
FROM scores GROUP BY run_id, hour_start
"""

STREAM_HASH_OCCUPANCY = f"""
WITH {hashed_term_ctes()},
first_uses AS (SELECT min(log_day) AS first_day FROM terms GROUP BY {feature_index_sql(262144)})
SELECT log_day, count(first_day) AS new_indexes,
    sum(new_indexes) OVER (ORDER BY log_day)::BIGINT AS used_indexes
FROM (SELECT DISTINCT log_day FROM impressions) LEFT JOIN first_uses ON first_day = log_day
GROUP BY log_day
"""
