"""Shared DuckDB SQL fragments. Constants ending in ``_CTES`` belong in a ``WITH`` clause."""

from collections.abc import Sequence

from clickloom.schema import (
    CATEGORY_COLUMNS,
    COUNT_COLUMNS,
    LOG_COLUMNS,
    column_numbers,
)

INTEGER_PATTERN = "[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
IS_BLANK = r"regexp_full_match(line, '[ \t]*')"

VALID_SCORE_CTES = """
scores AS (
    FROM holdout_scores
    WHERE label IN (0, 1) AND probability BETWEEN 0 AND 1 AND NOT isnan(probability))"""

CLASSIFIED_LINE_CTES = f"""
classed AS (
    SELECT *, string_split(line, chr(9)) AS fields,
        CASE WHEN {IS_BLANK} THEN 'blank'
            WHEN len(fields) <> 40 THEN 'field_count'
            WHEN fields[1] NOT IN ('0', '1', '') THEN 'label'
            WHEN NOT list_bool_and([regexp_full_match(f, '|NaN|{DECIMAL_PATTERN}') FOR f IN fields[2:14]])
                THEN 'number'
            ELSE 'good' END AS class
    FROM log_lines)"""


def typed_fields_sql(label_type: str, count_type: str) -> str:
    """Build a select list that casts a valid line's ``fields`` to the 40 log columns."""
    types = (
        [label_type]
        + [count_type] * len(COUNT_COLUMNS)
        + ["VARCHAR"] * len(CATEGORY_COLUMNS)
    )
    return ", ".join(
        f"nullif(fields[{position}], '')::{sql_type} AS {name}"
        for position, (name, sql_type) in enumerate(zip(LOG_COLUMNS, types), start=1)
    )


def unpivot_sql(columns: Sequence[str], source: str = "impressions") -> str:
    """Build a query that unpivots ``columns`` into one row per ``source`` row and column."""
    return f"""
        SELECT row_id, log_day, label, unnest({column_numbers(columns)}) AS column_no,
            unnest({list(columns)}) AS column_name, unnest([{", ".join(columns)}]) AS value
        FROM {source}"""


def hashed_term_ctes(source: str = "impressions") -> str:
    """Build the feature hashing CTEs.

    ``terms`` holds each valid feature value with its ``term``, ``amount`` and MurmurHash3 ``hash``.
    """
    modulus = 2**32
    return f"""
occurrences AS MATERIALIZED (
    SELECT * EXCLUDE (value), column_name AS term, value::DOUBLE AS amount
    FROM ({unpivot_sql(COUNT_COLUMNS, source)}) WHERE isfinite(value)
    UNION ALL
    SELECT * EXCLUDE (value), column_name || '=' || value, 1
    FROM ({unpivot_sql(CATEGORY_COLUMNS, source)}) WHERE value IS NOT NULL),
encoded AS (
    SELECT DISTINCT term, hex(encode(term)) AS digits, octet_length(encode(term)) AS n
    FROM occurrences),
worded AS (
    SELECT term, n,
        [list_sum([('0x' || substr(digits, 2 * j + 1, 2))::BIGINT << (8 * (j - i))
            FOR j IN range(i, least(i + 4, n))])::HUGEINT FOR i IN range(0, n, 4)] AS words
    FROM encoded),
scrambled AS (
    SELECT term, n,
        [(v * 32768 % {modulus} + v // 131072) * 461845907 % {modulus}
            FOR v IN [u * 3432918353 % {modulus} FOR u IN words]] AS keys
    FROM worded),
absorbed AS (
    SELECT term, xor(n::HUGEINT, xor(coalesce(keys[n // 4 + 1], 0), list_reduce(
        list_prepend(42::HUGEINT, keys[1:n // 4]),
        lambda a, v: ((xor(a, v) * 8192 % {modulus} + xor(a, v) // 524288) * 5 + 3864292196) % {modulus}
    ))) AS h
    FROM scrambled),
mixed AS (SELECT term, xor(h, h // 65536) * 2246822507 % {modulus} AS h FROM absorbed),
remixed AS (SELECT term, xor(h, h // 8192) * 3266489909 % {modulus} AS h FROM mixed),
terms AS MATERIALIZED (
    SELECT occurrences.*, ((xor(h, h // 65536) + {2**31}) % {modulus} - {2**31})::BIGINT AS hash
    FROM occurrences JOIN remixed USING (term))"""


def feature_index_sql(num_features: int | str) -> str:
    """Build an expression that maps ``hash`` to its feature index."""
    return f"(hash % {num_features} + {num_features}) % {num_features}"


def rank_sum_auc_sql(source: str, group_by: str, score: str) -> str:
    """Build a query for per-group label counts and rank-sum AUC, averaging the ranks of ties."""
    return f"""
        SELECT {group_by}, count(*) FILTER (label = 1) AS n_clicks,
            count(*) FILTER (label = 0) AS n_non_clicks,
            (sum(mean_rank) FILTER (label = 1) - n_clicks * (n_clicks + 1) / 2)
                / nullif(n_clicks * n_non_clicks, 0) AS auc
        FROM (
            SELECT {group_by}, label, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank
            FROM {source} WINDOW rising AS (PARTITION BY {group_by} ORDER BY {score}))
        GROUP BY {group_by}"""
