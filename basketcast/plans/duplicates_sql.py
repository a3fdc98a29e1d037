"""DuckDB reference queries for `basketcast.plans.duplicates`."""

from basketcast.plans.shared_sql import (
    SESSION_SELECT_LIST,
    expand_template,
    finite_rows_sql,
)
from basketcast.schema import SESSION_COLUMNS, SESSION_SCHEMA

_COMPARED_COLUMNS = {
    "train_sessions": "*",
    "test_sessions": "*",
    "session_feed": SESSION_SELECT_LIST,
}

DUPLICATE_COUNTS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS n_rows,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT {columns} FROM {finite_rows_sql(table)}))
               AS duplicate_rows,
           count(*) - count(DISTINCT id) AS duplicate_ids
    FROM {table}""" for table, columns in _COMPARED_COLUMNS.items())

_COLUMN_DIFF_TEMPLATE = "if(count(DISTINCT [@]) > 1, ['@'], [])"

ID_CONFLICTS = f"""
SELECT id, count(*) FILTER (in_train) AS train_rows, count(*) FILTER (NOT in_train) AS feed_rows,
       count(DISTINCT struct_pack({SESSION_SELECT_LIST})) AS n_versions,
       list_sort({expand_template(_COLUMN_DIFF_TEMPLATE, SESSION_COLUMNS, " || ")}) AS differing_columns
FROM (SELECT true AS in_train, {SESSION_SELECT_LIST} FROM {finite_rows_sql("train_sessions")}
      UNION ALL SELECT false, {SESSION_SELECT_LIST} FROM {finite_rows_sql("session_feed")})
GROUP BY id HAVING count(*) > 1
"""

_CELL_FORMATS = {
    "boolean": "CASE @ WHEN true THEN 'True' WHEN false THEN 'False' END",
    "double": r"regexp_replace(rtrim(printf('%.6f', @), '0'), '\.$', '.0')",
}
_CELL_EXPRS = [
    _CELL_FORMATS.get(field.dataType.simpleString(), "@::VARCHAR").replace(
        "@", field.name
    )
    for field in SESSION_SCHEMA
]

SERIALIZED_ROWS = f"""
SELECT DISTINCT id, {expand_template("coalesce(@, 'nan')", _CELL_EXPRS, " || ")} AS text
FROM {finite_rows_sql("train_sessions")}
"""
