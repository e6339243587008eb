"""DuckDB SQL equivalents of the model scoring, evaluation and explanation plans."""

from clickloom.plans.common_sql import (
    hashed_term_ctes,
    feature_index_sql,
    rank_sum_auc_sql,
)
from clickloom.schema import FEATURE_COLUMNS


def build_scoring_ctes(newest: int | str = 1, source: str = "impressions") -> str:
    """Build CTEs for the latest ``models``, per-cell contributions (``parts``) and ``scored`` rows."""
    return f"""
{hashed_term_ctes(source)},
models AS (
    SELECT *, row_number() OVER (ORDER BY saved_at DESC, model_id DESC) AS age
    FROM saved_models ORDER BY age LIMIT {newest}),
parts AS MATERIALIZED (
    SELECT *, amount * coalesce(weight, 0) AS contribution
    FROM (SELECT terms.*, model_id, {feature_index_sql("num_features")} AS feature_index FROM terms, models)
    LEFT JOIN model_weights USING (model_id, feature_index)),
sums AS (
    SELECT row_id, model_id, sum(contribution ORDER BY column_no) AS total FROM parts GROUP BY ALL),
scored AS MATERIALIZED (
    SELECT row_id, log_day, label, col_14, model_id, age, intercept,
        intercept + coalesce(total, 0) AS margin, 1 / (1 + exp(least(-margin, 700))) AS probability,
        (margin > 0)::INTEGER AS prediction
    FROM (FROM {source}, models) LEFT JOIN sums USING (row_id, model_id)),
counted AS (SELECT *, round(margin, 9) AS score FROM scored WHERE label IN (0, 1))"""


SCORE_IMPRESSIONS = f"""
WITH {build_scoring_ctes()} SELECT row_id, model_id, margin, probability, prediction FROM scored
"""

SCORE_WITH_EXPORTED_MODEL = f"""
WITH {build_scoring_ctes()} SELECT row_id, probability, prediction FROM scored
"""

TOP_SCORED_BY_DAY = f"""
WITH {build_scoring_ctes()}
SELECT log_day,
    row_number() OVER (PARTITION BY log_day ORDER BY round(margin, 9) DESC, row_id)::INTEGER
        AS place,
    row_id, probability
FROM scored QUALIFY place <= 100
"""

EVALUATE_SAVED_MODELS = f"""
WITH {build_scoring_ctes("ALL")},
areas AS ({rank_sum_auc_sql("counted", "model_id", "score")})
SELECT model_id, count(row_id) AS n_rows, min(auc) AS auc,
    avg((prediction = label)::INTEGER) AS accuracy,
    avg(if(margin > 40, margin, ln(1 + exp(least(margin, 40)))) - label * margin) AS log_loss
FROM models LEFT JOIN counted USING (model_id) LEFT JOIN areas USING (model_id) GROUP BY model_id
"""

MODEL_QUALITY_BY_DAY = f"""
WITH {build_scoring_ctes()},
areas AS ({rank_sum_auc_sql("counted", "log_day", "score")}),
coverage AS (
    SELECT log_day, avg((weight IS NULL)::INTEGER) AS share
    FROM parts WHERE label IN (0, 1) AND column_no >= 14 GROUP BY log_day)
SELECT log_day, count(*) AS n_rows, avg(label) AS click_rate, avg(probability) AS mean_probability,
    min(auc) AS auc, min(share) AS uncovered_share
FROM counted JOIN areas USING (log_day) LEFT JOIN coverage USING (log_day) GROUP BY log_day
"""

AUC_BY_KEY = f"""
WITH {build_scoring_ctes()}
FROM ({rank_sum_auc_sql("counted", "col_14", "score")}) WHERE col_14 IS NOT NULL AND auc IS NOT NULL
"""

COMPARE_NEWEST_MODELS = f"""
WITH {build_scoring_ctes(2)}
SELECT new.log_day, count(*) AS n_rows,
    avg(abs(new.probability - old.probability)) AS mean_abs_change,
    count(*) FILTER (old.prediction = 0 AND new.prediction = 1) AS to_click,
    count(*) FILTER (old.prediction = 1 AND new.prediction = 0) AS to_no_click,
    count(*) FILTER (new.prediction = new.label AND old.prediction <> new.label) AS n_mended,
    count(*) FILTER (old.prediction = new.label AND new.prediction <> new.label) AS n_broken
FROM scored new JOIN scored old USING (row_id)
WHERE new.age = 1 AND old.age = 2 GROUP BY new.log_day
"""

NAME_MODEL_WEIGHTS = f"""
WITH {build_scoring_ctes()},
uses AS (SELECT feature_index, term, count(*) AS n FROM parts GROUP BY ALL)
SELECT feature_index::INTEGER AS feature_index, weight, count(term) AS n_terms,
    coalesce(sum(n), 0)::BIGINT AS n_occurrences, first(term ORDER BY n DESC, term) AS top_term
FROM models JOIN model_weights USING (model_id) LEFT JOIN uses USING (feature_index) GROUP BY 1, 2
"""

COLUMN_KNOCKOUT_AUC = f"""
WITH {build_scoring_ctes()},
names AS (SELECT unnest({list(FEATURE_COLUMNS)}) AS column_name),
listed AS (
    SELECT row_id, list((column_name, contribution) ORDER BY column_no) AS cells
    FROM parts GROUP BY row_id),
knocked AS (
    SELECT column_name, label,
        round(intercept + coalesce(list_sum([c[2] FOR c IN cells IF c[1] <> column_name]), 0), 9)
            AS score,
        coalesce(abs([c[2] FOR c IN cells IF c[1] = column_name][1]), 0) AS moved
    FROM counted LEFT JOIN listed USING (row_id), names),
areas AS ({rank_sum_auc_sql("knocked", "column_name", "score")}),
moves AS (SELECT column_name, avg(moved) AS mean_abs_contribution FROM knocked GROUP BY ALL)
SELECT column_name, (SELECT auc FROM ({rank_sum_auc_sql("counted", "model_id", "score")})) AS auc_full,
    auc AS auc_without, mean_abs_contribution
FROM names LEFT JOIN areas USING (column_name) LEFT JOIN moves USING (column_name)
WHERE EXISTS (FROM models)
"""

EXPLAIN_SCORES = f"""
WITH {build_scoring_ctes()}
SELECT row_id,
    row_number() OVER (PARTITION BY row_id ORDER BY abs(contribution) DESC, column_no)::INTEGER
        AS place,
    column_name, contribution
FROM parts WHERE contribution <> 0 QUALIFY place <= 3
"""

FEATURE_RESIDUALS = f"""
WITH {build_scoring_ctes()},
features AS (
    SELECT row_id, feature_index, coalesce(weight, 0) AS weight, sum(amount) AS value
    FROM parts GROUP BY ALL)
SELECT feature_index::INTEGER AS feature_index, count(*) AS n_rows, weight,
    sum(label * value) AS observed, sum(probability * value) AS expected
FROM features JOIN counted USING (row_id) WHERE value <> 0 GROUP BY feature_index, weight
"""
