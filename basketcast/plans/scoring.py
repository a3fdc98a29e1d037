"""Batch scoring, comparison and warm-start training of stored tree ensembles."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, col, count_if

from basketcast.functions.metrics import is_labelled
from basketcast.functions.numeric import sigmoid
from basketcast.models import stored
from basketcast.models.explanation import explain_scores
from basketcast.models.parameters import BoostingParams
from basketcast.models.training import TrainingSet
from basketcast.operators import targeting
from basketcast.operators.folds import index_by_time
from basketcast.operators.ranking import top_n_rows_per_group
from basketcast.operators.trials import gain_ranking, top_features
from basketcast.schema import LABEL
from basketcast.sources.exports import write_partitioned_lists
from basketcast.sources.tables import (
    read_train_and_test,
    read_repartitioned,
    read_table,
    write_table,
)
from basketcast.workspace import materialize, new_result_folder, create_small_frame

WARM_START_PARAMS = BoostingParams(n_estimators=20, max_depth=6, learning_rate=0.1)


def score_stored_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score all test sessions with the latest stored model and write the `predictions` table."""
    model_id, model = stored.load_latest_model(
        read_table(spark, data_dir, "model_nodes")
    )
    scored = stored.score_sessions(
        read_repartitioned(spark, data_dir, "test_sessions"), model
    )
    output = output or new_result_folder(spark, "score_stored_model")
    predictions = write_table(
        scored.select("id", "purchase_proba"), output, "predictions"
    )
    return predictions.selectExpr(
        "id", f"bigint({model_id}) as model_id", "purchase_proba"
    )


def explain_session_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decompose the latest stored model's score for each test session into feature contributions.

    Contributions are ordered by feature importance. The feature names are attached as metadata on
    the `contributions` column and written to the `feature_names` table.
    """
    nodes = read_table(spark, data_dir, "model_nodes")
    model_id, model = stored.load_latest_model(nodes)
    ranking = gain_ranking(nodes.filter(col("model_id") == model_id))
    feature_names = top_features(ranking, len(model.features))
    names_df = create_small_frame(
        spark, enumerate(feature_names), "position int, feature string"
    )
    write_table(
        names_df,
        output or new_result_folder(spark, "explain_session_scores"),
        "feature_names",
    )
    test, train = (
        read_repartitioned(spark, data_dir, f"{dataset}_sessions")
        for dataset in ("test", "train")
    )
    return explain_scores(test, train, model, feature_names).selectExpr(
        "id",
        f"bigint({model_id}) as model_id",
        "base_margin",
        "margin",
        "contributions",
    )


def project_top_features(
    spark: SparkSession, data_dir: str, output: str | None = None, size: int = 20
) -> DataFrame:
    """Project train and test sessions onto the latest model's top features, ranked by gain.

    The ordered names are attached as metadata on `features` and written to `feature_names`.
    """
    nodes = read_table(spark, data_dir, "model_nodes")
    latest_nodes = nodes.filter(
        col("model_id") == nodes.agg(F.max("model_id")).scalar()
    )
    feature_names = top_features(gain_ranking(latest_nodes), size)
    names_df = create_small_frame(
        spark, enumerate(feature_names), "position int, feature string"
    )
    write_table(
        names_df,
        output or new_result_folder(spark, "project_top_features"),
        "feature_names",
    )
    return stored.with_raw_features(
        read_train_and_test(spark, data_dir), feature_names
    ).select(
        "dataset",
        "id",
        LABEL,
        col("features").alias("features", metadata={"names": feature_names}),
        (len(feature_names) - F.size(array_compact("features"))).alias("n_missing"),
    )


def stored_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored model's learning curve on labelled sessions, in steps of ten trees."""
    models = stored.load_models(read_table(spark, data_dir, "model_nodes"))
    return stored.compute_learning_curves(
        read_repartitioned(spark, data_dir, "train_sessions"), models
    )


def stored_model_campaigns(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    size: int = targeting.LIST_SIZE,
    budget: float = targeting.BUDGET,
) -> DataFrame:
    """Report each stored model's campaign metrics and its target overlap with the latest model.

    Target lists are exported to `model_targets`, partitioned by model and sorted by rank.
    """
    models = stored.load_models(read_table(spark, data_dir, "model_nodes"))
    scored = stored.score_with_models(
        read_repartitioned(spark, data_dir, "test_sessions"), models
    )
    candidates = targeting.with_expected_value(scored).select(
        "model_id", "id", "purchase_proba", "price_after_discount", "expected_value"
    )
    sort_order = targeting.most_valuable_first(decimals=targeting.VALUE_DECIMALS)
    targets = materialize(
        top_n_rows_per_group(candidates, ["model_id"], sort_order, size, "target_rank")
    )
    output = output or new_result_folder(spark, "stored_model_campaigns")
    write_partitioned_lists(targets, output, "model_targets", "model_id", "target_rank")

    in_latest_list = F.max("model_id").over(Window.partitionBy("id")) == max(models)
    targets_by_model = targets.withColumn("shared", in_latest_list).groupBy("model_id")
    reports = targeting.report(
        targets_by_model, budget, shared_with_newest=count_if("shared")
    )
    model_ids = create_small_frame(spark, zip(models), "model_id bigint")
    return model_ids.join(reports, "model_id", "left").fillna(0)


def continue_stored_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    params: BoostingParams = WARM_START_PARAMS,
) -> DataFrame:
    """Warm-start from the latest stored model, adding trees instead of training from scratch.

    The new trees are fitted on the last fold's training rows, starting from the stored model's
    margins. The extended model is written to `model_nodes` under the next id. Returns the fold's
    validation rows with their predicted probabilities before and after the update.
    """
    model_id, model = stored.load_latest_model(
        read_table(spark, data_dir, "model_nodes")
    )
    sessions = read_repartitioned(spark, data_dir, "train_sessions").filter(
        is_labelled()
    )
    feature_names = list(
        dict.fromkeys([*stored.get_raw_feature_names(sessions), *model.features])
    )
    features = col("features")
    base_margin = col("base_margin")
    vectors = stored.with_raw_features(sessions, feature_names).select(
        "id",
        "day_index",
        LABEL,
        features,
        model.margin(features, feature_names).alias("base_margin"),
    )
    training_set = TrainingSet.of_ordered(index_by_time(vectors), feature_names)
    fit_spec = training_set.on_fold(-1, params)
    new_trees = training_set.run(fit_spec)[0].model
    output = output or new_result_folder(spark, "continue_stored_model")
    model.followed_by(new_trees).save(spark, output, model_id + 1)
    return training_set.rows.filter(col("row_position") >= fit_spec.train_end).select(
        "row_position",
        "id",
        LABEL,
        sigmoid(base_margin).alias("stored_proba"),
        sigmoid(base_margin + new_trees.margin(features, feature_names)).alias(
            "updated_proba"
        ),
    )
