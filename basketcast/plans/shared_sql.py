"""DuckDB SQL fragments shared by the `*_sql` modules."""

from collections.abc import Iterable

from basketcast.schema import FACTORS, MEASURES, SESSION_COLUMNS

_WHITESPACE_CHARS = r"\t\n\v\f\r\x{85}\p{Z}"
_LABEL_PATTERNS = {
    "time_of_day": {"m.*": "morning", "a.*": "afternoon", "e.*": "evening"},
    "payment_method": {
        "cred.*": "credit",
        f"pay[{_WHITESPACE_CHARS}_]?pal": "paypal",
        "bank.*": "bank",
    },
    "referral_source": {
        "s[0o].*cial.*media": "social_media",
        "search.*engine": "search_engine",
    },
}


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Render the template once per name, substituting it for every `@`, and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def finite_or_null_sql(expr: str) -> str:
    """Build an expression that replaces NaN and infinite values with null."""
    return f"(CASE WHEN isfinite({expr}) THEN {expr} END)"


def snap_to_zero_sql(expr: str) -> str:
    """Build an expression that replaces near-zero values with 0."""
    return f"(CASE WHEN abs({expr}) < 1e-9 THEN 0 ELSE {expr} END)"


def cleaned_label_sql(column: str, expr: str | None = None) -> str:
    """Build an expression that normalises a categorical column, or `expr` using the same rules."""
    lowercased = f"lower({expr or column}::VARCHAR)"
    label = f"nullif(regexp_replace({lowercased}, '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g'), 'nan')"
    when_clauses = [
        f"WHEN regexp_full_match({label}, '{pattern}') THEN '{level}'"
        for pattern, level in _LABEL_PATTERNS.get(column, {}).items()
    ]
    return (
        f"(CASE {' '.join(when_clauses)} ELSE {label} END)" if when_clauses else label
    )


def finite_rows_sql(table: str) -> str:
    """Build a subquery that replaces NaN and infinite values in a session table with null."""
    return f"(SELECT * REPLACE ({expand_template(finite_or_null_sql('@') + ' AS @', MEASURES)}) FROM {table})"


def cleaned_rows_sql(table: str) -> str:
    """Build a subquery that nulls non-finite values and normalises strings in a session table."""
    label_exprs = ", ".join(
        f"{cleaned_label_sql(name)} AS {name}" for name in ("session_id", *FACTORS)
    )
    return f"(SELECT * REPLACE ({label_exprs}) FROM {finite_rows_sql(table)})"


def seasonal_rows_sql(table: str) -> str:
    """Build a subquery that adds the six seasonal features to the output of `cleaned_rows_sql`."""
    time_index = "(list_position(['morning', 'afternoon', 'evening'], time_of_day) - 1)"
    return f"""(
    SELECT *, {snap_to_zero_sql("0.4 * day_sin + 0.3 * time_sin + 0.3 * campaign_effect")}
              AS seasonality_score
    FROM (SELECT *,
                 {snap_to_zero_sql("sin(2 * pi() * (day_index % 7) / 7)")} AS day_sin,
                 {snap_to_zero_sql("cos(2 * pi() * (day_index % 7) / 7)")} AS day_cos,
                 {snap_to_zero_sql(f"sin(2 * pi() * {time_index} / 3)")} AS time_sin,
                 {snap_to_zero_sql(f"cos(2 * pi() * {time_index} / 3)")} AS time_cos,
                 (campaign_period = 'true')::DOUBLE AS campaign_effect
          FROM {cleaned_rows_sql(table)}))"""


def unpivot_factors_sql(table: str, id_columns: str = "id") -> str:
    """Unpivot the categorical columns into `(factor, level_value)` rows, keeping `id_columns`."""
    template = f"SELECT {id_columns}, '@' AS factor, @ AS level_value FROM {table}"
    return f"({expand_template(template, FACTORS, ' UNION ALL ')})"


def mode_imputed_rows_sql(table: str) -> str:
    """Build a subquery that imputes null categories in a cleaned table with the training mode."""
    mode = f"""(SELECT @ FROM {cleaned_rows_sql("train_sessions")} WHERE @ IS NOT NULL
                GROUP BY @ ORDER BY count(*) DESC, @ LIMIT 1)"""
    return f"(SELECT * REPLACE ({expand_template(f'coalesce(@, {mode}) AS @', FACTORS)}) FROM {table})"


def scaled_rows_sql(
    table: str, fit_table: str, columns: Iterable[str] = MEASURES
) -> str:
    """Build a subquery that min-max scales `columns` using their ranges in `fit_table`."""
    range_exprs = expand_template(
        "min(@)::DOUBLE AS low_@, max(@)::DOUBLE - min(@) AS span_@", columns
    )
    scaled_exprs = expand_template(
        "(@ - low_@) / if(span_@ = 0, 1, span_@) AS @", columns
    )
    return f"(SELECT r.* REPLACE ({scaled_exprs}) FROM {table} r, (SELECT {range_exprs} FROM {fit_table}))"


def f1(tp: str = "tp", fp: str = "fp", fn: str = "fn") -> str:
    """Build an F1 score expression from confusion counts, defaulting to 0 when undefined."""
    return f"coalesce(2 * {tp} / nullif(2 * {tp} + {fp} + {fn}, 0), 0)"


def confusion_counts_sql(predicted_positive: str) -> str:
    """Build the confusion matrix aggregates `tp`, `fp`, `fn` and `tn`."""
    return f"""
    count(*) FILTER ({predicted_positive} AND purchase = 1) AS tp,
    count(*) FILTER ({predicted_positive} AND purchase = 0) AS fp,
    count(*) FILTER (NOT ({predicted_positive}) AND purchase = 1) AS fn,
    count(*) FILTER (NOT ({predicted_positive}) AND purchase = 0) AS tn"""


SESSION_SELECT_LIST = ", ".join(SESSION_COLUMNS)

BOTH_DATASETS = """(
    SELECT 'train' AS dataset, * FROM train_sessions
    UNION ALL BY NAME SELECT 'test' AS dataset, * FROM test_sessions)"""

LATEST_DELIVERIES = f"""(
    SELECT *, count(*) OVER (PARTITION BY id) AS n_deliveries FROM {finite_rows_sql("session_feed")}
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY updated_at DESC, received_at DESC, feed_id DESC) = 1)"""

NET_PRICE = "(price * (1 - discount * 0.01::DOUBLE))"

SCORED_TRAIN = f"""(
    SELECT * FROM {finite_rows_sql("train_sessions")}
    JOIN (SELECT DISTINCT * FROM train_scores WHERE isfinite(purchase_proba)) USING (id)
    WHERE purchase IN (0, 1))"""

THRESHOLDS = (
    "(SELECT k::INT AS step, k::DOUBLE / 100 AS threshold FROM range(30, 70) t(k))"
)
