"""Probability calibration: map model scores to observed purchase rates."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, lit, when

from basketcast.schema import LABEL
from basketcast.sources.tables import read_table, write_table
from basketcast.workspace import materialize, create_small_frame


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing curve through (score, rate) points, constant outside their range."""

    points: list[tuple[float, float]]

    @classmethod
    def fit(cls, scored_df: DataFrame) -> "Calibration":
        """Fit an isotonic regression of the label on `purchase_proba`, weighted by `copies`."""
        rates_df = scored_df.groupBy(
            (col("purchase_proba") + 0.0).alias("features")
        ).agg(
            expr(f"sum({LABEL} * copies) / sum(copies) as label"),
            F.sum("copies").alias("weight"),
        )
        rates_df = materialize(rates_df)
        if rates_df.isEmpty():
            return cls([])
        model = IsotonicRegression(weightCol="weight").fit(rates_df)
        return cls(list(zip(model.boundaries.tolist(), model.predictions.tolist())))

    def rate(self, score: Column) -> Column:
        """Return the calibrated purchase rate, or null for a null score or an empty curve."""
        if not self.points:
            return lit(None).cast("double")
        scores, rates = np.array(self.points).T

        @arrow_udf("double")
        def interpolate(values: pa.Array) -> pa.Array:
            return pa.array(
                np.interp(values.to_numpy(zero_copy_only=False), scores, rates)
            )

        return when(score.isNotNull(), interpolate(score))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the points to the `calibration` table in `folder`."""
        write_table(
            create_small_frame(spark, self.points, "score double, rate double"),
            folder,
            "calibration",
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Calibration":
        """Load a saved calibration curve from `folder`."""
        return cls(
            sorted(map(tuple, read_table(spark, folder, "calibration").collect()))
        )
