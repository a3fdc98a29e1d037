"""Cleaning pipeline that turns raw sessions into encoded, imputed and scaled features."""

import hashlib
import json
from collections.abc import Sequence
from dataclasses import dataclass, fields

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array

from basketcast.functions.numeric import as_column
from basketcast.operators.categories import (
    CategoryEncoder,
    CategoryEncoderModel,
    LabelCleaner,
)
from basketcast.operators.columns import (
    get_columns_by_kind,
    select_columns,
    require_columns,
)
from basketcast.operators.features import SeasonalFeatures
from basketcast.operators.imputation import N_NEIGHBOURS, KnnImputer, KnnImputerModel
from basketcast.operators.scaling import RangeScaler, RangeScalerModel
from basketcast.schema import KEYS, LABEL, SEASONAL_COLUMNS
from basketcast.sources.files import Folder
from basketcast.workspace import store_columnar


@dataclass(frozen=True)
class CleaningState:
    """Cleaning stages fitted on the training sessions, in execution order.

    Seasonal features are deliberately computed before mode imputation: a row with no time of day
    gets its indicator from the mode, but its daily cyclical features from KNN imputation.
    """

    labels: LabelCleaner
    seasons: SeasonalFeatures
    encoder: CategoryEncoderModel
    imputer: KnnImputerModel
    scaler: RangeScalerModel

    @property
    def numeric(self) -> list[str]:
        """Names of the measures and seasonal features."""
        return list(self.imputer["columns"])

    @property
    def features(self) -> list[str]:
        """Names of all features, in model input order."""
        return [*self.numeric, *self.encoder.indicators]

    @property
    def signature(self) -> str:
        """Feature space fingerprint: a hash of the feature names, modes, means and scaling ranges."""
        fitted_params = (
            self.features,
            self.encoder["modes"],
            self.imputer["means"],
            self.scaler["ranges"],
        )
        return hashlib.sha256(
            json.dumps(fitted_params, sort_keys=True).encode()
        ).hexdigest()[:16]

    def fill(self, sessions: DataFrame) -> DataFrame:
        """Encode raw sessions and impute missing values, keeping original units (euros, percent)."""
        measures = [name for name in self.numeric if name not in SEASONAL_COLUMNS]
        require_columns(
            sessions, [*self.imputer["keys"], *measures, *self.encoder["levels"]]
        )
        seasonal_df = store_columnar(
            self.seasons.transform(self.labels.transform(sessions))
        )
        return self.imputer.transform(self.encoder.transform(seasonal_df))

    def scale(self, imputed_df: DataFrame) -> DataFrame:
        """Scale imputed sessions. Column order is first key, other columns, features, other keys."""
        first_key, *other_keys = self.imputer["keys"]
        key_and_feature_cols = {first_key, *other_keys, *self.features}
        other_cols = [
            name for name in imputed_df.columns if name not in key_and_feature_cols
        ]
        return select_columns(
            self.scaler.transform(imputed_df),
            [first_key, *other_cols, *self.features, *other_keys],
        )

    def vector(self, feature_names: Sequence[str]) -> Column:
        """Assemble the given features of imputed sessions into a scaled array.

        Unlike `scale`, this keeps tiny values distinct, which matters when an extreme outlier
        compresses all other scaled values.
        """
        ranges = self.scaler["ranges"]
        scale_column = self.scaler.scaled
        values = [
            scale_column(name) if name in ranges else as_column(name)
            for name in feature_names
        ]
        return array(*values).cast("array<double>")

    def transform(self, sessions: DataFrame) -> DataFrame:
        """Clean raw sessions. Each output row depends only on its input row and the training data."""
        return self.scale(self.fill(sessions))

    def as_model(self) -> PipelineModel:
        """Return the stages as a `pyspark.ml.PipelineModel`."""
        return PipelineModel([getattr(self, field.name) for field in fields(self)])

    def save(self, model_dir: str) -> None:
        """Save the modes, levels, KNN donors and scaling ranges to `<model_dir>/cleaning_state`."""
        spark = self.imputer.donors.sparkSession
        path = (Folder(spark, model_dir) / "cleaning_state").own()
        self.as_model().write().session(spark).overwrite().save(path)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "CleaningState":
        """Load a cleaning state written to `model_dir` by `save`."""
        if not Folder(spark, model_dir).has("cleaning_state"):
            raise ValueError(f"{model_dir} holds no cleaning state")
        return cls(
            *PipelineModel.read()
            .session(spark)
            .load(f"{model_dir}/cleaning_state")
            .stages
        )


def fit_cleaning(
    sessions: DataFrame,
    k: int = N_NEIGHBOURS,
    keys: Sequence[str] = KEYS,
    carried: Sequence[str] = (LABEL,),
) -> tuple[CleaningState, DataFrame]:
    """Fit the cleaning state and return it with the imputed but unscaled training sessions.

    All numeric, string and boolean columns are features, except `keys` and the passthrough columns
    in `carried`, such as the label. Those are excluded from KNN distances and never imputed.
    """
    require_columns(sessions, keys)
    non_feature_cols = [*keys, *carried]
    factors = get_columns_by_kind(sessions, "non_numeric", non_feature_cols)
    string_keys = [
        name for name in keys[1:] if name in get_columns_by_kind(sessions, "string")
    ]
    label_cleaner = LabelCleaner(columns=[*string_keys, *factors])
    seasonal_stage = SeasonalFeatures()
    seasonal_df = store_columnar(
        seasonal_stage.transform(label_cleaner.transform(sessions))
    )
    numeric_cols = get_columns_by_kind(seasonal_df, "numeric", non_feature_cols)

    encoder = CategoryEncoder(factors=factors).fit(seasonal_df)
    encoded_df = encoder.transform(seasonal_df)
    imputer = KnnImputer(
        columns=numeric_cols, indicators=encoder.indicators, k=k, keys=list(keys)
    )
    imputer = imputer.fit(encoded_df)
    imputed_df = store_columnar(imputer.transform(encoded_df))
    # Indicators already span [0, 1], except for single-level factors, where they are constant.
    constant_cols = [
        f"{name}_{levels[0]}"
        for name, levels in encoder["levels"].items()
        if len(levels) == 1
    ]
    scaler = RangeScaler(columns=[*numeric_cols, *constant_cols], snap=True).fit(
        imputed_df
    )
    return (
        CleaningState(label_cleaner, seasonal_stage, encoder, imputer, scaler),
        imputed_df,
    )
