"""Training set preparation, cross-validation and final model training."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from basketcast.functions.numeric import as_column, sigmoid
from basketcast.models.boosting import FeatureTable, FitSpec, FitResult, fit_all
from basketcast.models.ensemble import RAW_FEATURE_SET, TreeEnsemble
from basketcast.models.parameters import BoostingParams
from basketcast.operators.cleaning import CleaningState, fit_cleaning
from basketcast.operators.columns import require_columns
from basketcast.operators.evaluation import tune_threshold, with_prediction
from basketcast.operators.folds import (
    N_FOLDS,
    TimeSeriesFolds,
    get_count_and_positive_weight,
    index_by_time,
)
from basketcast.schema import KEYS, LABEL
from basketcast.sources.tables import read_table, write_table
from basketcast.workspace import materialize, create_small_frame, store_columnar

# Cleaning may impute the time column, but chronological ordering needs the original values.
RAW_TIME_COL = "_recorded_time"

# Temporary column that holds the feature vector alongside the individual feature columns.
VECTOR_COL = "_vector"


@dataclass(frozen=True)
class ColumnRoles:
    """The label, key and time columns of a table. Defaults match the sessions schema.

    Attributes:
        label: Target column.
        positive: Label value of the positive class.
        keys: Columns that identify a row. The first also breaks ties when ordering by time.
        time: Column to order rows by, nulls first. Also used as a feature if numeric.
        negative: Label value of the negative class, or None for any other non-null value.
    """

    label: str = LABEL
    positive: object = 1
    keys: Sequence[str] = KEYS
    time: str = "day_index"
    negative: object = None

    def outcome(self) -> Column:
        """Encode the label as 1 or 0, or null for unlabelled rows."""
        label = as_column(self.label)
        is_negative = (
            label.isNotNull() if self.negative is None else label == self.negative
        )
        return when(label == self.positive, 1).when(is_negative, 0).cast("bigint")


SESSION_COLUMN_ROLES = ColumnRoles(negative=0)


def clean_for_training(
    df: DataFrame, roles: ColumnRoles = SESSION_COLUMN_ROLES
) -> tuple[CleaningState, DataFrame]:
    """Fit the cleaning state and return it with the imputed rows, including their original time."""
    require_columns(df, [roles.label, *roles.keys, roles.time])
    raw_time_df = df.withColumn(RAW_TIME_COL, as_column(roles.time))
    return fit_cleaning(
        raw_time_df, keys=roles.keys, carried=[roles.label, RAW_TIME_COL]
    )


@dataclass(frozen=True)
class TrainingSet:
    """Time-ordered labelled rows with their class weight, folds and cleaning state.

    In `rows`, the first key is always named `id` and the label `purchase`, regardless of the source.
    """

    table: FeatureTable
    pos_weight: float
    n_folds: int = N_FOLDS
    state: CleaningState | None = None

    @classmethod
    def of_table(
        cls,
        df: DataFrame,
        roles: ColumnRoles = SESSION_COLUMN_ROLES,
        n_folds: int = N_FOLDS,
    ) -> "TrainingSet":
        """Clean a raw table and build a training set from its labelled rows."""
        return cls.of_filled(*clean_for_training(df, roles), roles, n_folds)

    @classmethod
    def of_filled(
        cls,
        state: CleaningState,
        imputed_df: DataFrame,
        roles: ColumnRoles = SESSION_COLUMN_ROLES,
        n_folds: int = N_FOLDS,
    ) -> "TrainingSet":
        """Build a training set from the output of `clean_for_training`."""
        vector = state.vector(state.features)
        ordered_df = build_ordered_vectors(
            state, imputed_df, lambda df: df.withColumn(VECTOR_COL, vector), roles
        )
        return cls.of_ordered(ordered_df, state.features, n_folds, state)

    @classmethod
    def of_ordered(
        cls,
        ordered_df: DataFrame,
        features: Sequence[str],
        n_folds: int = N_FOLDS,
        state: CleaningState | None = None,
    ) -> "TrainingSet":
        """Build a training set from a DataFrame with `row_position` and a `features` array."""
        n_rows, pos_weight = get_count_and_positive_weight(ordered_df)
        table = FeatureTable(
            ordered_df,
            n_rows,
            list(features),
            state.signature if state else RAW_FEATURE_SET,
        )
        return cls(table, pos_weight, n_folds, state)

    @property
    def rows(self) -> DataFrame:
        """Training rows, indexed by `row_position`."""
        return self.table.rows

    @property
    def features(self) -> list[str]:
        """Names of all features."""
        return self.table.features

    @property
    def folds(self) -> TimeSeriesFolds:
        """Expanding-window cross-validation folds over the training rows."""
        return TimeSeriesFolds(self.table.n_rows, self.n_folds)

    def on_all_rows(
        self, params: BoostingParams, features: Sequence[str] | None = None
    ) -> FitSpec:
        """Build a class-weighted `FitSpec` that trains on all rows."""
        return FitSpec(
            params, self.pos_weight, self.table.n_rows, self.table.n_rows, features
        )

    def on_fold(self, fold: int, params: BoostingParams, **options) -> FitSpec:
        """Build a class-weighted `FitSpec` for one fold (-1 for the last), forwarding `options`."""
        return FitSpec(params, self.pos_weight, *self.folds.bounds[fold], **options)

    def on_each_fold(
        self, params: BoostingParams, features: Sequence[str] | None = None
    ) -> list[FitSpec]:
        """Build one `FitSpec` per cross-validation fold, retaining metrics but not models."""
        return [
            self.on_fold(fold, params, features=features, keep_model=False)
            for fold in range(self.n_folds)
        ]

    def run(self, *specs: FitSpec) -> list[FitResult]:
        """Run the given fits concurrently."""
        return fit_all(self.table, specs)

    def validate_and_fit(
        self, params: BoostingParams
    ) -> tuple[DataFrame, TreeEnsemble]:
        """Return cross-validation metrics (one row per fold) and a model fitted on all rows."""
        specs = self.on_each_fold(params)
        *fold_results, final_result = self.run(*specs, self.on_all_rows(params))
        rows = [
            (
                fold,
                spec.train_end,
                m.n_valid,
                m.valid_buyers,
                spec.pos_weight,
                m.tp,
                m.fp,
                m.fn,
                m.f1,
            )
            for fold, (spec, (_, m, _)) in enumerate(zip(specs, fold_results))
        ]
        schema = (
            "fold int, n_train bigint, n_valid bigint, valid_buyers bigint, pos_weight double, "
            "tp bigint, fp bigint, fn bigint, f1 double"
        )
        return (
            create_small_frame(self.rows.sparkSession, rows, schema),
            final_result.model,
        )

    def rank_features(self, params: BoostingParams) -> list[tuple[str, int, float]]:
        """Fit on all rows and rank every feature. See `TreeEnsemble.importance`."""
        return self.run(self.on_all_rows(params))[0].model.importance(self.features)

    def probability(self, model: TreeEnsemble) -> Column:
        """Return an expression for the model's predicted probability on `rows`."""
        return sigmoid(model.margin(col("features"), self.features))

    def deliver(
        self, ensemble: TreeEnsemble, features: Sequence[str] | None = None
    ) -> tuple["PurchaseModel", DataFrame]:
        """Tune the threshold of an ensemble fitted on this set. Return the model and scored rows."""
        probability = self.probability(ensemble).alias("purchase_proba")
        scored_df = materialize(
            self.rows.select("row_position", "id", LABEL, probability)
        )
        best = tune_threshold(scored_df).first()
        feature_names = list(self.features if features is None else features)
        return (
            PurchaseModel(self.state, ensemble, feature_names, best.threshold, best.f1),
            scored_df,
        )


def build_ordered_vectors(
    state: CleaningState,
    imputed_df: DataFrame,
    add_vector: Callable[[DataFrame], DataFrame],
    roles: ColumnRoles = SESSION_COLUMN_ROLES,
) -> DataFrame:
    """Index the labelled rows from `clean_for_training` by time and add their `features` array.

    Only the unscaled features are shuffled and stored in columnar format. `add_vector` then adds
    the much larger array to the stored rows as `VECTOR_COL`.
    """
    projected_df = imputed_df.select(
        as_column(roles.keys[0]).alias("id"),
        RAW_TIME_COL,
        roles.outcome().alias(LABEL),
        *[as_column(name).alias(f"x{i}") for i, name in enumerate(state.features)],
    )
    ordered_df = index_by_time(
        projected_df, [RAW_TIME_COL, "id"], stored=True, keep=store_columnar
    )
    renamed_df = ordered_df.select(
        struct("id", RAW_TIME_COL, LABEL, "row_position").alias("_row"),
        *[col(f"x{i}").alias(name) for i, name in enumerate(state.features)],
    )
    return add_vector(renamed_df).select("_row.*", col(VECTOR_COL).alias("features"))


def build_importance_table(
    spark: SparkSession, ranking: Sequence[Sequence]
) -> DataFrame:
    """Convert the result of `TreeEnsemble.importance` to a DataFrame with a `feature_rank` column."""
    rows = [(*entry, rank) for rank, entry in enumerate(ranking, start=1)]
    return create_small_frame(
        spark,
        rows,
        "feature string, n_splits bigint, importance double, feature_rank int",
    )


@dataclass(frozen=True)
class PurchaseModel:
    """The cleaning state, tree ensemble, features and decision threshold needed to score raw rows.

    The threshold is tuned on the training rows, so `train_f1` is optimistic.
    """

    state: CleaningState
    trees: TreeEnsemble
    features: list[str]
    threshold: float
    train_f1: float

    def __post_init__(self):
        features_match = (
            set(self.trees.features) <= set(self.features) <= set(self.state.features)
        )
        if not features_match or self.trees.space != self.state.signature:
            raise ValueError("the cleaning state does not match the model's features")

    def predict(self, sessions: DataFrame) -> DataFrame:
        """Impute raw sessions and add `purchase_proba`, `threshold` and `purchase_prediction`."""
        return self.predict_filled(self.state.fill(sessions))

    def predict_filled(self, imputed_df: DataFrame) -> DataFrame:
        """Like `predict`, for sessions already imputed by `state`. Input columns stay unscaled."""
        feature_names = self.trees.features
        margin = self.trees.margin(self.state.vector(feature_names), feature_names)
        return with_prediction(
            imputed_df.withColumn("purchase_proba", sigmoid(margin)), self.threshold
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model to `model_dir` as `cleaning_state`, `model_nodes` and `model_card`."""
        self.state.save(model_dir)
        self.trees.save(spark, model_dir)
        card_rows = [(self.features, self.threshold, self.train_f1)]
        schema = "features array<string>, threshold double, train_f1 double"
        write_table(
            create_small_frame(spark, card_rows, schema), model_dir, "model_card"
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "PurchaseModel":
        """Load a model written to `model_dir` by `save`."""
        components = CleaningState.load(spark, model_dir), TreeEnsemble.load(
            spark, model_dir
        )
        return cls(*components, *read_table(spark, model_dir, "model_card").first())


def fit_final_model(
    training: TrainingSet, params: BoostingParams, features: Sequence[str] | None = None
) -> tuple[PurchaseModel, DataFrame]:
    """Fit on all rows and tune the threshold. Return the model and the scored training rows."""
    return training.deliver(
        training.run(training.on_all_rows(params, features))[0].model, features
    )
