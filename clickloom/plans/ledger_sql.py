"""DuckDB SQL equivalents of the run ledger plans."""

from clickloom.plans.common_sql import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    IS_BLANK,
    VALID_SCORE_CTES,
    rank_sum_auc_sql,
)
from clickloom.schema import LEDGER_HEADER, LEDGER_SCHEMA

_PATTERNS = {"bigint": INTEGER_PATTERN, "double": f"NaN|{DECIMAL_PATTERN}"}
_TYPES = {field.name: field.dataType.simpleString() for field in LEDGER_SCHEMA}
_COLUMNS = ", ".join(
    f"if(regexp_full_match(fields[{position}], '{_PATTERNS[data_type]}'),"
    f" try_cast(fields[{position}] AS {data_type}), NULL) AS {name}"
    for position, (name, data_type) in enumerate(_TYPES.items(), start=1)
)

_RECORD_CTES = f"""
trusted AS (
    SELECT *, string_split(line, ',') AS fields FROM ledger_lines
    QUALIFY first(line) OVER (PARTITION BY file_name ORDER BY line_no) = '{LEDGER_HEADER}'),
records AS (SELECT *, {_COLUMNS} FROM trusted WHERE NOT {IS_BLANK} AND line <> '{LEDGER_HEADER}'),
runs AS (
    FROM records
    WHERE len(fields) = 9 AND NOT contains(line, 'NaN') AND list_count([{LEDGER_HEADER}]) = 9)"""

READ_RUN_LEDGER = f"WITH {_RECORD_CTES} SELECT {LEDGER_HEADER} FROM records"

APPEND_RUN_RECORDS = f"""
WITH {VALID_SCORE_CTES},
areas AS ({rank_sum_auc_sql("scores", "run_id", "probability")}),
shares AS (
    SELECT run_id, avg(((probability > 0.5) = (label = 1))::INTEGER) AS accuracy
    FROM scores GROUP BY run_id)
SELECT num_features AS numFeatures, n_samples, auc AS AUC, accuracy, train_time AS trainTime,
    eval_time AS evalTime, reg_param AS regParam, elastic_net_param AS elasticNetParam,
    max_iter AS maxIter
FROM eval_runs LEFT JOIN areas USING (run_id) LEFT JOIN shares USING (run_id)
"""

LEDGER_SETTINGS_SUMMARY = f"""
WITH {_RECORD_CTES}
SELECT numFeatures, regParam, elasticNetParam, maxIter, n_samples, count(*) AS n_runs,
    avg(AUC) AS mean_auc, min(AUC) AS min_auc, max(AUC) AS max_auc, avg(accuracy) AS mean_accuracy,
    if(avg(trainTime) > 0, n_samples / avg(trainTime), NULL) AS rows_per_second
FROM runs GROUP BY numFeatures, regParam, elasticNetParam, maxIter, n_samples
"""

LEDGER_TIME_QUALITY_FRONT = f"""
WITH {_RECORD_CTES}
SELECT file_name, line_no, n_samples, AUC, trainTime, numFeatures, regParam, elasticNetParam,
    maxIter
FROM runs
QUALIFY AUC = max(AUC) OVER (PARTITION BY n_samples ORDER BY trainTime)
    AND trainTime = min(trainTime) OVER (PARTITION BY n_samples ORDER BY AUC DESC)
"""
