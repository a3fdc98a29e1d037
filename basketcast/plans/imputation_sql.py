"""Brute-force DuckDB reference queries for `basketcast.plans.imputation`."""

from collections.abc import Sequence

from basketcast.plans.shared_sql import (
    expand_template,
    finite_rows_sql,
    snap_to_zero_sql,
)
from basketcast.schema import MEASURES

_TRAIN = finite_rows_sql("train_sessions")
_TEST = finite_rows_sql("test_sessions")


def missing_cells_sql(source: str, columns: Sequence[str] = MEASURES) -> str:
    """Build SQL returning each distinct row once per null column, identified by `column_name`."""
    template = f"SELECT DISTINCT '@' AS column_name, * FROM {source} WHERE @ IS NULL"
    return f"({expand_template(template, columns, ' UNION ALL ')})"


def nearest_donors_sql(
    missing_cells: str,
    donors: str,
    columns: Sequence[str] = MEASURES,
    k: int = 5,
    allowed: str = "true",
    more_squares: str = "0",
    more_columns: str = "0",
) -> str:
    """Build SQL for the k nearest donors of each missing cell.

    In SQL expression arguments, `g` aliases the row being imputed and `d` the donor row.
    """
    squared_distance = expand_template(
        "coalesce((g.@::DOUBLE - d.@) * (g.@::DOUBLE - d.@), 0)", columns, " + "
    )
    n_shared_columns = expand_template(
        "(g.@ IS NOT NULL AND d.@ IS NOT NULL)::INT", columns, " + "
    )
    return f"""(
    SELECT id, column_name, generate_subscripts(best, 1)::INT AS donor_rank,
           unnest(best, recursive := true)
    FROM (SELECT id, column_name,
                 min(struct_pack(rounded := round(distance, 9), donor_id, distance, donor_value),
                     {k}) AS best
          FROM (SELECT g.id, g.column_name, d.id AS donor_id,
                       CASE g.column_name {expand_template("WHEN '@' THEN d.@::DOUBLE", columns, " ")} END
                           AS donor_value,
                       sqrt(({len(columns)} + {more_columns}) / nullif({n_shared_columns} + {more_columns}, 0)
                            * ({squared_distance} + {more_squares})) AS distance
                FROM {missing_cells} g JOIN {donors} d ON {allowed})
          WHERE donor_value IS NOT NULL AND distance IS NOT NULL GROUP BY ALL))"""


def weighted_donors_sql(nearest_donors: str) -> str:
    """Build SQL that adds an inverse-distance `weight` to the result of `nearest_donors_sql`."""
    cell_window = "OVER (PARTITION BY id, column_name)"
    return f"""(
    SELECT *, pull / sum(pull) {cell_window} AS weight
    FROM (SELECT *, if(min(rounded) {cell_window} = 0, (rounded = 0)::DOUBLE, 1 / distance) AS pull
          FROM {nearest_donors}))"""


def fill_values_sql(nearest_donors: str) -> str:
    """Build SQL for the `fill` value and `n_donors` of each missing cell that has donors."""
    return f"""(
    SELECT id, column_name, sum(weight * donor_value) AS fill, count(*)::INT AS n_donors
    FROM {weighted_donors_sql(nearest_donors)} GROUP BY ALL)"""


def knn_imputed_rows_sql(
    source: str, donors: str, columns: Sequence[str] = MEASURES, **kwargs: str
) -> str:
    """Build SQL that imputes missing values from the nearest donors, falling back to the donor mean."""
    fill_values = fill_values_sql(
        nearest_donors_sql(
            missing_cells_sql(source, columns), donors, columns, **kwargs
        )
    )
    pivot_exprs = expand_template(
        "any_value(fill) FILTER (column_name = '@') AS fill_@", columns
    )
    imputed_exprs = expand_template(
        f"coalesce(@::DOUBLE, {snap_to_zero_sql('coalesce(fill_@, mean_@)')}) AS @",
        columns,
    )
    return f"""(
    SELECT r.* REPLACE ({imputed_exprs})
    FROM {source} r LEFT JOIN (SELECT id, {pivot_exprs} FROM {fill_values} GROUP BY id) USING (id),
         (SELECT {expand_template("avg(@) AS mean_@", columns)} FROM {donors}))"""


KNN_IMPUTED = f"SELECT id, {expand_template('@', MEASURES)} FROM {knn_imputed_rows_sql(_TRAIN, _TRAIN)}"

DONOR_LIST = f"""
SELECT id, column_name, donor_rank, donor_id, distance, donor_value, weight
FROM {weighted_donors_sql(nearest_donors_sql(missing_cells_sql(_TEST), _TRAIN))}
"""

_SAME_DAY = "g.day_index IS NOT DISTINCT FROM d.day_index"
_DAY_MEAN_TEMPLATE = (
    "SELECT day_index, '@' AS column_name, avg(@) AS mean FROM train GROUP BY day_index"
)

FILLS_BY_DAY = f"""
WITH train AS {_TRAIN}, gaps AS {missing_cells_sql("train")}
SELECT id, g.column_name, coalesce(n_donors, 0) AS n_donors,
       {snap_to_zero_sql("coalesce(fill, mean)")} AS filled_value
FROM gaps g
LEFT JOIN {fill_values_sql(nearest_donors_sql("gaps", "train", allowed=_SAME_DAY))} USING (id, column_name)
JOIN ({expand_template(_DAY_MEAN_TEMPLATE, MEASURES, " UNION ALL ")}) d ON g.column_name = d.column_name AND {_SAME_DAY}
"""

_ERROR_TEMPLATE = f"""
SELECT @ AS k, count(*) AS n_rows, avg(abs(fill - price)) AS mae,
       sqrt(avg((fill - price) ** 2)) AS rmse
FROM priced JOIN {fill_values_sql("(SELECT * FROM nearest WHERE donor_rank <= @)")} USING (id)"""

ERRORS_BY_K = f"""
WITH priced AS (SELECT * FROM {_TRAIN} WHERE price IS NOT NULL),
hidden AS (SELECT DISTINCT 'price' AS column_name, * REPLACE (NULL::DOUBLE AS price) FROM priced),
nearest AS MATERIALIZED {nearest_donors_sql("hidden", "priced", k=10, allowed="g.id <> d.id")}
{expand_template(_ERROR_TEMPLATE, ["1", "3", "5", "10"], " UNION ALL ")}
"""
