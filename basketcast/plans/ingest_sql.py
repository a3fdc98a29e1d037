"""DuckDB SQL equivalents of the jobs in `basketcast.plans.ingest`."""

from basketcast.functions.csv_fields import NULL_TOKENS
from basketcast.plans.shared_sql import (
    SESSION_SELECT_LIST,
    LATEST_DELIVERIES,
    expand_template,
    finite_rows_sql,
)
from basketcast.schema import SESSION_SCHEMA

_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_IS_NUMBER = (
    r"regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"
)
_IS_BOOLEAN = "lower(text) IN ('true', 'false')"
_COLUMN_TYPES = {field.name: field.dataType.simpleString() for field in SESSION_SCHEMA}
_COLUMN_TYPE_ROWS = ", ".join(
    f"('{name}', '{dtype}')" for name, dtype in _COLUMN_TYPES.items()
)
_PIVOT_COLUMNS = ", ".join(
    f"any_value(as_{dtype}) FILTER (column_name = '{name}') AS {name}"
    for name, dtype in _COLUMN_TYPES.items()
)

PARSED_LINES = f"""
WITH split AS (
    SELECT *, CASE WHEN regexp_full_match(line_text, '(?:{_CSV_FIELD_PATTERN})(?:,(?:{_CSV_FIELD_PATTERN}))*') THEN
        [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
         FOR f IN regexp_extract_all(line_text || ',', '({_CSV_FIELD_PATTERN}),', 1)] END AS fields
    FROM session_csv_lines),
shaped AS (
    SELECT l.*, h.fields AS header,
           l.line_text = '' OR l.line_text IS NOT DISTINCT FROM h.line_text AS skipped,
           coalesce(len(l.fields) = len(h.fields), false) AS fits
    FROM split l LEFT JOIN (
        SELECT * FROM split WHERE line_no = 1
        QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_id) = 1
    ) h USING (file_name)),
cells AS (
    SELECT line_id, file_name, column_no::INT AS column_no, header[column_no] AS column_name,
           CASE WHEN fields[column_no] NOT IN ({expand_template("'@'", NULL_TOKENS)})
                THEN fields[column_no] END AS text
    FROM shaped, unnest(generate_series(1, len(header))) t(column_no) WHERE fits AND NOT skipped),
typed AS (
    SELECT *, text AS as_string,
           CASE WHEN {_IS_BOOLEAN} THEN lower(text) = 'true' END AS as_boolean,
           CASE WHEN {_IS_NUMBER} AND isfinite(try_cast(text AS DOUBLE))
                THEN try_cast(text AS DOUBLE) END AS as_double,
           CASE WHEN as_double % 1 = 0
                THEN try_cast(try_cast(text AS DECIMAL(38, 9)) AS BIGINT) END AS as_bigint
    FROM cells JOIN (VALUES {_COLUMN_TYPE_ROWS}) t(column_name, kind) USING (column_name)),
read AS (
    SELECT line_id, {_PIVOT_COLUMNS},
           arg_min(column_name, column_no) FILTER (text IS NOT NULL AND CASE kind
               WHEN 'bigint' THEN as_bigint IS NULL WHEN 'double' THEN as_double IS NULL
               WHEN 'boolean' THEN as_boolean IS NULL END) AS unreadable
    FROM typed GROUP BY line_id),
parsed AS (
    SELECT *, CASE WHEN skipped THEN NULL WHEN NOT fits THEN 'shape'
                   WHEN unreadable IS NOT NULL THEN 'bad_value'
                   WHEN id IS NULL THEN 'missing_id' END AS reason,
           NOT skipped AND reason IS NULL AS loaded
    FROM shaped LEFT JOIN read USING (line_id))
"""

LOADED_SESSIONS = (
    f"{PARSED_LINES} SELECT file_name, {SESSION_SELECT_LIST} FROM parsed WHERE loaded"
)

REJECTED_LINES = f"""{PARSED_LINES}
SELECT line_id, file_name, line_no, reason, unreadable AS column_name, line_text
FROM parsed WHERE reason IS NOT NULL
"""

INFERRED_TYPES = f"""{PARSED_LINES}
SELECT file_name, column_no, column_name,
       CASE count(text)
           WHEN 0 THEN 'double'
           WHEN count(try_cast(text AS BIGINT)) FILTER (regexp_full_match(text, ' *[+-]?[0-9]+ *'))
               THEN 'bigint'
           WHEN count(*) FILTER ({_IS_NUMBER}) THEN 'double'
           WHEN count(*) FILTER ({_IS_BOOLEAN}) THEN 'boolean'
           ELSE 'string' END AS inferred_type,
       count(text) AS n_values, count(line_id) - count(text) AS n_missing
FROM (SELECT DISTINCT file_name, column_no::INT AS column_no, header[column_no] AS column_name
      FROM shaped, unnest(generate_series(1, len(header))) t(column_no))
LEFT JOIN cells USING (file_name, column_no, column_name)
GROUP BY ALL
"""

MERGED_SESSIONS = f"""
SELECT {SESSION_SELECT_LIST}, feed_id,
       if(id IN (SELECT id FROM train_sessions), 'updated', 'inserted') AS merge_action
FROM {LATEST_DELIVERIES}
UNION ALL
SELECT DISTINCT {SESSION_SELECT_LIST}, NULL, 'kept' FROM {finite_rows_sql("train_sessions")}
WHERE id NOT IN (SELECT id FROM session_feed)
"""
