"""DuckDB SQL equivalents of the holdout evaluation plans."""

from clickloom.plans.common_sql import VALID_SCORE_CTES, rank_sum_auc_sql

ACCURACY_BY_RUN = f"""
WITH {VALID_SCORE_CTES}
SELECT run_id, count(*) AS n_rows,
    count(*) FILTER (probability > 0.5 AND label = 1) AS true_positives,
    count(*) FILTER (probability > 0.5 AND label = 0) AS false_positives,
    count(*) FILTER (probability <= 0.5 AND label = 0) AS true_negatives,
    count(*) FILTER (probability <= 0.5 AND label = 1) AS false_negatives,
    (true_positives + true_negatives) / n_rows AS accuracy
FROM scores GROUP BY run_id
"""

LOG_LOSS_BY_RUN = f"""
WITH {VALID_SCORE_CTES},
means AS (
    SELECT run_id, count(*) AS n_rows, nullif(nullif(avg(label), 0), 1) AS rate,
        avg(-ln(greatest(if(label = 1, probability, 1 - probability), 1e-15))) AS log_loss
    FROM scores GROUP BY run_id)
SELECT run_id, n_rows, log_loss, -rate * ln(rate) - (1 - rate) * ln(1 - rate) AS baseline_loss,
    log_loss / baseline_loss AS relative_loss
FROM means
"""

CALIBRATION_TABLE = f"""
WITH {VALID_SCORE_CTES}
SELECT run_id, least(floor(probability * 20), 19)::INTEGER AS bin_no, count(*) AS n_rows,
    count(*) FILTER (label = 1) AS n_clicks, avg(probability) AS mean_probability,
    avg(label) AS click_rate
FROM scores GROUP BY run_id, bin_no
"""

ROC_CURVE = f"""
WITH {VALID_SCORE_CTES}
SELECT DISTINCT run_id, dense_rank() OVER falling AS point_no, probability AS threshold,
    count(*) FILTER (label = 1) OVER falling AS true_positives,
    count(*) FILTER (label = 0) OVER falling AS false_positives,
    true_positives / nullif(count(*) FILTER (label = 1) OVER run, 0) AS tpr,
    false_positives / nullif(count(*) FILTER (label = 0) OVER run, 0) AS fpr
FROM scores
WINDOW run AS (PARTITION BY run_id), falling AS (PARTITION BY run_id ORDER BY probability DESC)
"""

AUC_EXACT = (
    f"WITH {VALID_SCORE_CTES} {rank_sum_auc_sql('scores', 'run_id', 'probability')}"
)

AUC_STANDARD_ERROR = f"""
WITH {VALID_SCORE_CTES},
placed AS (
    SELECT run_id, label,
        (rank() OVER among_all + count(*) OVER among_all
            - rank() OVER among_own - count(*) OVER among_own) / 2
        / (count(*) OVER (PARTITION BY run_id) - count(*) OVER (PARTITION BY run_id, label))
            AS others_below
    FROM scores
    WINDOW among_all AS (PARTITION BY run_id ORDER BY probability),
        among_own AS (PARTITION BY run_id, label ORDER BY probability)),
sides AS (
    SELECT run_id, label, avg(others_below) AS mean, var_samp(others_below) / count(*) AS variance
    FROM placed WHERE isfinite(others_below) GROUP BY run_id, label HAVING count(*) > 1)
SELECT run_id, max(mean) FILTER (label = 1) AS auc, sqrt(sum(variance)) AS std_error,
    greatest(auc - 1.96 * std_error, 0) AS auc_low, least(auc + 1.96 * std_error, 1) AS auc_high
FROM sides GROUP BY run_id HAVING count(*) = 2
"""

AVERAGE_PRECISION = f"""
WITH {VALID_SCORE_CTES}
SELECT run_id, avg(label) AS click_rate, avg(share) FILTER (label = 1) AS average_precision
FROM (
    SELECT *, avg(label) OVER (PARTITION BY run_id ORDER BY probability DESC) AS share FROM scores)
GROUP BY run_id
"""

BEST_ACCURACY_THRESHOLD = f"""
WITH {VALID_SCORE_CTES},
candidates AS (
    SELECT run_id, probability AS threshold, count(*) OVER above AS n_predicted,
        count(*) FILTER (label = 1) OVER above - count(*) FILTER (label = 0) OVER above
            + count(*) FILTER (label = 0) OVER run AS n_right,
        n_right / count(*) OVER run AS accuracy,
        avg(((probability > 0.5) = (label = 1))::INTEGER) OVER run AS default_accuracy
    FROM scores
    WINDOW run AS (PARTITION BY run_id), above AS (
        PARTITION BY run_id ORDER BY probability DESC
        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP))
SELECT * EXCLUDE (n_right) FROM candidates
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY n_right DESC, threshold DESC) = 1
"""

GAINS_BY_DECILE = f"""
WITH {VALID_SCORE_CTES},
placed AS (
    SELECT *, nullif(avg(label) OVER run, 0) AS run_rate,
        (1 + 10 * (rank() OVER (run ORDER BY probability DESC) - 1) // count(*) OVER run)::INTEGER
            AS decile
    FROM scores WINDOW run AS (PARTITION BY run_id))
SELECT run_id, decile, count(*) AS n_rows, count(*) FILTER (label = 1) AS n_clicks,
    min(probability) AS min_probability,
    sum(n_clicks) OVER (run ORDER BY decile) / nullif(sum(n_clicks) OVER run, 0) AS captured,
    avg(label) / min(run_rate) AS lift
FROM placed GROUP BY run_id, decile WINDOW run AS (PARTITION BY run_id)
"""
