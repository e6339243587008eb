"""DuckDB SQL equivalents of the plans that read, validate, subset and load raw logs."""

from clickloom.plans.common_sql import (
    CLASSIFIED_LINE_CTES,
    DECIMAL_PATTERN,
    IS_BLANK,
    typed_fields_sql,
)

READ_CLICK_LOG = rf"""
WITH cut AS (
    SELECT [regexp_replace(f, '^"([^"]*)"?', '\1')
        FOR f IN regexp_extract_all(chr(9) || line, '\t(("[^"]*)?[^\t]*)', 1)] AS texts
    FROM log_lines WHERE NOT {IS_BLANK}),
readable AS (
    SELECT [if(place > 14 OR regexp_full_match(f, 'NaN|{DECIMAL_PATTERN}'), f, '') FOR f, place IN texts]
        AS fields
    FROM cut)
SELECT {typed_fields_sql("FLOAT", "FLOAT")} FROM readable
"""

VALIDATE_LOG_FILES = f"""
WITH {CLASSIFIED_LINE_CTES},
numbered AS (SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY line_id) AS n FROM classed)
SELECT file_id, file_name, count(*) FILTER (class = 'blank') AS n_blank,
    count(*) FILTER (class = 'field_count') AS n_field_count,
    count(*) FILTER (class = 'label') AS n_label, count(*) FILTER (class = 'number') AS n_number,
    count(*) FILTER (class = 'good') AS n_good,
    min(n) FILTER (class NOT IN ('blank', 'good')) AS first_bad_line,
    first_bad_line IS NULL AS loadable
FROM log_files LEFT JOIN numbered USING (file_id) GROUP BY file_id, file_name
"""

CUT_LOG_SUBSETS = """
WITH numbered AS (
    SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_id) AS line_no, line
    FROM log_lines)
SELECT 'small' AS subset, * FROM numbered WHERE line_no <= 10
UNION ALL
SELECT 'large', * FROM numbered WHERE line_no <= 100000000
"""

HEAD_OF_WHOLE_LOG = """
SELECT row_number() OVER (ORDER BY uploaded_at, file_id, line_id) AS line_no, file_id, line_id, line
FROM log_lines JOIN log_files USING (file_id)
QUALIFY line_no <= ceil(count(*) OVER () / 2)
"""

LOAD_WAREHOUSE_TABLES = f"""
WITH {CLASSIFIED_LINE_CTES},
held AS (
    FROM log_files
    WHERE file_id NOT IN (SELECT file_id FROM classed WHERE class NOT IN ('blank', 'good'))
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY uploaded_at DESC, file_id DESC) = 1)
SELECT file_name, file_id, {typed_fields_sql("BOOLEAN", "DOUBLE")}
FROM held JOIN classed USING (file_id) WHERE class = 'good'
"""

CUT_AND_LOAD = f"""
WITH {CLASSIFIED_LINE_CTES},
numbered AS (SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY line_id) AS n FROM classed),
held AS (
    SELECT file_id, min(n) FILTER (class NOT IN ('blank', 'good')) AS first_bad,
        CASE WHEN first_bad <= 10 THEN 0 WHEN first_bad <= 100000000 THEN 10
            ELSE 100000000 END AS cut
    FROM numbered GROUP BY file_id)
SELECT file_id, if(cut = 10, 'small', 'large') AS subset, {typed_fields_sql("BOOLEAN", "DOUBLE")}
FROM held JOIN numbered USING (file_id) WHERE class = 'good' AND n <= cut
"""

LOAD_WITH_QUARANTINE = f"""
WITH {CLASSIFIED_LINE_CTES}
SELECT line_id, file_id, class AS outcome,
    if(class = 'good', len([f FOR f IN fields IF f = '']), NULL)::INTEGER AS null_fields,
    if(class = 'good', NULL, line) AS bad_line
FROM classed WHERE class <> 'blank'
"""
