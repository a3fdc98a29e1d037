"""Per-column min-max scaling."""

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from basketcast.functions.numeric import (
    ZERO_TOLERANCE,
    to_sql_double,
    finite_sql,
    quoted,
)
from basketcast.operators.columns import require_columns
from basketcast.operators.stage import Stage, param
from basketcast.schema import MEASURES


class RangeScaler(Stage, Estimator):
    """Learns the min and max of each column's finite values, in one pass.

    MLlib's `MinMaxScaler` requires vectors without nulls and maps a constant column to 0.5. This
    scaler preserves nulls and maps a constant column to 0.
    """

    columns = param("columns", "columns to scale")
    snap = param("snap", "whether negligible results become exactly 0")
    defaults = {"columns": MEASURES, "snap": False}

    def _fit(self, dataset: DataFrame) -> "RangeScalerModel":
        finite_exprs = map(finite_sql, self["columns"])
        bounds = dataset.selectExpr(
            *[f"array(min({x}), max({x}))" for x in finite_exprs]
        ).first()
        return RangeScalerModel(
            ranges=dict(zip(self["columns"], bounds)), snap=self["snap"]
        )


class RangeScalerModel(Stage, Model):
    """Scales each fitted range to [0, 1]. Out-of-range values are not clipped."""

    ranges = param("ranges", "per column, its lowest and highest fitted value")
    snap = param("snap", "whether negligible results become exactly 0")
    defaults = {"snap": False}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self["ranges"])
        return dataset.withColumns(
            {name: self.scaled(name, self["snap"]) for name in self["ranges"]}
        )

    def scaled(self, name: str, snap: bool = False) -> Column:
        """Return the scaling expression for a fitted column."""
        low, high = self["ranges"][name]
        if low is None:
            return lit(None).cast("double")
        span = high - low or 1
        offset = f"(double({quoted(name)}) - {to_sql_double(low)})"
        snap_clause = (
            f"when abs({offset}) < {to_sql_double(ZERO_TOLERANCE * span)} then 0d"
            * snap
        )
        scale_clause = (
            f"when abs({offset}) < double('inf') then {offset} / {to_sql_double(span)}"
        )
        return expr(f"case {snap_clause} {scale_clause} end")
