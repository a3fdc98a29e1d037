"""Retrain the purchase model as labels arrive, promoting a challenger only if it performs better."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide
from pyspark.sql.streaming import StreamingQuery

from basketcast.functions.metrics import is_labelled, log_loss, row_weight
from basketcast.models.boosting import FitSpec
from basketcast.models.ensemble import TreeEnsemble
from basketcast.models.parameters import QUICK_PARAMS, BoostingParams
from basketcast.models.stored import get_raw_feature_names, with_raw_features
from basketcast.models.training import TrainingSet
from basketcast.operators.ranking import add_row_numbers
from basketcast.operators.versions import bootstrap_session_table, merge_feed
from basketcast.schema import FACTORS, LABEL, MEASURES
from basketcast.sources.files import Folder
from basketcast.sources.keyed_table import KeyedTable
from basketcast.sources.tables import read_table
from basketcast.streaming import runner
from basketcast.streaming.runner import AVAILABLE_NOW_TRIGGER, Trigger
from basketcast.streaming.scoring import predict_deliveries
from basketcast.workspace import materialize, create_small_frame

# A challenger is fitted once this many labelled sessions have arrived since the last fit.
MIN_NEW_SESSIONS = 100

# Orders sessions by the arrival of their current version, independent of feature and label values.
ARRIVAL_ORDER = ("batch_no", "received_at", "id")

_DECISION_DDL = (
    "batch_no bigint, n_new bigint, n_train bigint, n_holdout bigint, current_loss double, "
    "challenger_loss double, promoted boolean, serving_model bigint"
)


def start_retraining(
    feed: DataFrame,
    history: DataFrame,
    folder: Folder,
    params: BoostingParams = QUICK_PARAMS,
    min_new_sessions: int = MIN_NEW_SESSIONS,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Score the feed, training a challenger model whenever enough new labels have arrived.

    Model 0 is fitted on `history`. Each batch is merged into the session table. Of the labelled
    sessions delivered since the last fit, the most recently received half is held out, regardless
    of session day. A challenger is trained on all other labelled sessions, using the factor levels
    seen so far, and is promoted if its class-weighted log loss on the holdout is lower than the
    current model's. The serving model then scores the batch and writes to `predictions`.
    """
    job = _RetrainingJob(folder, params, max(min_new_sessions, 2))
    bootstrap_session_table(job.sessions, history, feed)
    folder.json_once("first_model.json", job.fit_first)
    return runner.for_each_batch(feed, folder, job.handle, trigger)


def build_vectors_by_arrival(
    labelled_df: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Number sessions in arrival order and build their raw `features` once, after sorting."""
    input_cols = [*MEASURES, *FACTORS]

    def assemble_vectors(sorted_df: DataFrame) -> DataFrame:
        return materialize(
            with_raw_features(sorted_df, feature_names).drop(*input_cols)
        )

    projected_df = labelled_df.select(*ARRIVAL_ORDER, LABEL, *input_cols)
    return add_row_numbers(
        projected_df, ARRIVAL_ORDER, "row_position", unique=True, keep=assemble_vectors
    )


def read_decisions(folder: Folder) -> DataFrame:
    """Return one row per batch with the serving model and, if a challenger was fitted, the losses."""
    decisions_folder = folder / "decisions"
    columns = [field.split()[0] for field in _DECISION_DDL.split(",")]
    records = map(decisions_folder.read_json, decisions_folder.names())
    return create_small_frame(
        folder.spark, [[*map(record.get, columns)] for record in records], _DECISION_DDL
    )


def stream_retrain_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    params: BoostingParams = QUICK_PARAMS,
) -> DataFrame:
    """Fit on the training sessions, replay the feed and return each batch's promotion decision."""
    feed, folder = runner.replay_feed(spark, data_dir, output, "stream_retrain_model")
    history = read_table(spark, data_dir, "train_sessions")
    start_retraining(feed, history, folder, params).awaitTermination()
    return read_decisions(folder)


@dataclass(frozen=True)
class _RetrainingJob:
    """Micro-batch retraining handler. A decision's `fitted_in` is the last batch to fit a model."""

    folder: Folder
    params: BoostingParams
    min_new_sessions: int

    @property
    def sessions(self) -> KeyedTable:
        return KeyedTable(self.folder / "sessions", ["id"])

    def fit_first(self) -> dict:
        training_set = self._training_set()
        self._save(0, training_set.run(training_set.on_all_rows(self.params))[0].model)
        return {"serving_model": 0, "fitted_in": -1}

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        decisions_folder = self.folder / "decisions"
        if batch_id == 0:
            prev_decision = self.folder.read_json("first_model.json")
        else:
            prev_decision = decisions_folder.read_json(f"{batch_id - 1}.json")
        merge_feed(self.sessions, batch_df, batch_id)
        decision = decisions_folder.json_once(
            f"{batch_id}.json", lambda: self._decide(batch_id, prev_decision)
        )
        model_id = decision["serving_model"]
        predictions = predict_deliveries(batch_df, model_id, self._load(model_id))
        (self.folder / f"predictions/batch={batch_id}").store_once(predictions)

    def _decide(self, batch_id: int, prev_decision: dict) -> dict:
        labels = self.sessions.read(["batch_no", LABEL]).filter(is_labelled())
        n_new = labels.filter(col("batch_no") > prev_decision["fitted_in"]).count()
        decision = {"batch_no": batch_id, "n_new": n_new, "promoted": False}
        decision |= {key: prev_decision[key] for key in ("serving_model", "fitted_in")}
        if n_new < self.min_new_sessions:
            return decision

        current_model = self._load(prev_decision["serving_model"])
        training_set = self._training_set(current_model.features)
        n_rows = training_set.table.n_rows
        fit_spec = FitSpec(
            self.params, training_set.pos_weight, n_rows - n_new // 2, n_rows
        )
        challenger, metrics, _ = training_set.run(fit_spec)[0]
        weight = row_weight(training_set.pos_weight)
        weighted_loss = weight * log_loss(training_set.probability(current_model))
        holdout = training_set.rows.filter(col("row_position") >= fit_spec.train_end)
        current_loss = holdout.agg(
            try_divide(F.sum(weighted_loss), F.sum(weight))
        ).first()[0]
        decision |= {
            "fitted_in": batch_id,
            "n_train": fit_spec.train_end,
            "n_holdout": metrics.n_valid,
            "current_loss": current_loss,
            "challenger_loss": metrics.valid_loss,
        }
        if current_loss is not None and metrics.valid_loss < current_loss:
            self._save(batch_id + 1, challenger)
            decision |= {"promoted": True, "serving_model": batch_id + 1}
        return decision

    def _training_set(self, required_features: Sequence[str] = ()) -> TrainingSet:
        labelled_df = self.sessions.read().filter(is_labelled())
        feature_names = list(
            dict.fromkeys([*get_raw_feature_names(labelled_df), *required_features])
        )
        return TrainingSet.of_ordered(
            build_vectors_by_arrival(labelled_df, feature_names), feature_names
        )

    def _save(self, model_id: int, model: TreeEnsemble) -> None:
        model.save(
            self.folder.spark, (self.folder / f"models/{model_id}").path, model_id
        )

    def _load(self, model_id: int) -> TreeEnsemble:
        return TreeEnsemble.load(
            self.folder.spark, (self.folder / f"models/{model_id}").path
        )
