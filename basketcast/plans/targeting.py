"""Jobs that build target lists, prediction files and campaign reports from precomputed scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from basketcast.functions.numeric import any_missing
from basketcast.models.calibration import Calibration
from basketcast.operators import targeting
from basketcast.operators.columns import nullify_non_finite
from basketcast.operators.evaluation import with_prediction
from basketcast.operators.imputation import KnnImputer
from basketcast.operators.ranking import add_row_numbers, top_n_rows_per_group
from basketcast.operators.targeting import BUDGET, LIST_SIZE, most_valuable_first
from basketcast.operators.versions import get_current_sessions
from basketcast.plans.evaluation import best_threshold, read_scored_train
from basketcast.schema import LABEL, MEASURES
from basketcast.sources import exports
from basketcast.sources.tables import read_table
from basketcast.workspace import materialize, new_result_folder

LIST_SIZES = (100, 500, 1000, 2000, 5000, 10_000, 100_000, 1_000_000, 10_000_000)
STRATEGIES = ("expected_value", "purchase_proba", "price_after_discount")


def campaign_report(
    spark: SparkSession, data_dir: str, size: int = LIST_SIZE, budget: float = BUDGET
) -> DataFrame:
    """Report expected revenue, ROI and purchases for the top sessions by expected value."""
    return targeting.report(
        targeting.target_list(_read_expected_values(spark, data_dir), size), budget
    )


def target_list_export(
    spark: SparkSession, data_dir: str, output: str | None = None, size: int = LIST_SIZE
) -> DataFrame:
    """Export all columns of the top sessions by expected value to `target_list`, in rank order."""
    candidates = nullify_non_finite(_read_expected_values(spark, data_dir))
    targets = materialize(
        targeting.target_list(candidates, size).select(
            "target_rank", *candidates.columns
        )
    )
    exports.write_target_list(
        targets, output or new_result_folder(spark, "target_list_export")
    )
    return targets


def calibrated_targeting(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    size: int = LIST_SIZE,
    budget: float = BUDGET,
) -> DataFrame:
    """Calibrate test scores against historical purchase rates and recompute expected values.

    The top sessions get a `target_rank` and are exported to `target_list`. `roi` is their expected
    return, corrected for model overconfidence. The calibration curve is saved to `calibration` for
    reuse on future scores.
    """
    output = output or new_result_folder(spark, "calibrated_targeting")
    calibration = Calibration.fit(read_scored_train(spark, data_dir))
    calibration.save(spark, output)
    calibrated_proba = calibration.rate(col("purchase_proba"))
    calibrated = _read_expected_values(spark, data_dir).withColumn(
        "calibrated_proba", calibrated_proba
    )
    candidates = calibrated.withColumn(
        "expected_value", expr("calibrated_proba * price_after_discount")
    )
    targets = materialize(
        targeting.target_list(candidates, size, targeting.VALUE_DECIMALS)
    )
    exports.write_target_list(nullify_non_finite(targets), output)
    roi = lit(targeting.report(targets, budget).first().roi).alias("roi")
    ranked = candidates.join(targets.select("id", "target_rank"), "id", "left")
    return ranked.select(
        "id", "purchase_proba", "calibrated_proba", "expected_value", "target_rank", roi
    )


def submission_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the threshold tuned on train to the test scores and export both prediction files."""
    scored = _read_expected_values(spark, data_dir).select("id", "purchase_proba")
    threshold = best_threshold(spark, data_dir).first().threshold
    predictions = materialize(with_prediction(scored, threshold))
    exports.write_submission(
        predictions, output or new_result_folder(spark, "submission_export")
    )
    return predictions.selectExpr(
        "id",
        "purchase_proba as purchase_probability",
        "purchase_prediction",
        "threshold",
    )


def expected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each test session's discounted price, expected value and rank by expected value."""
    columns = ["id", "purchase_proba", "price_after_discount", "expected_value"]
    candidates = _read_expected_values(spark, data_dir).select(columns)
    return add_row_numbers(
        candidates, most_valuable_first(), "value_rank", start=1, unique=True
    )


def imputed_campaign_report(
    spark: SparkSession, data_dir: str, size: int = LIST_SIZE, budget: float = BUDGET
) -> DataFrame:
    """Report campaign metrics after imputing price and discount, so nulls exclude no sessions."""
    price_columns = ["price", "discount"]
    imputer = KnnImputer(targets=price_columns).fit(
        read_table(spark, data_dir, "train_sessions")
    )
    test = read_table(spark, data_dir, "test_sessions")
    imputed = imputer.transform(
        test.select("id", *MEASURES, any_missing(price_columns).alias("imputed"))
    )
    scored = targeting.join_predictions(
        imputed, read_table(spark, data_dir, "test_scores")
    )
    targets = targeting.target_list(targeting.with_expected_value(scored), size)
    imputed_metrics = targeting.report_figures(budget, among=col("imputed"))
    report = targeting.report(
        targets,
        budget,
        imputed_users=imputed_metrics["targeted_users"],
        imputed_revenue=imputed_metrics["expected_revenue"],
    )
    return report.select(
        "targeted_users",
        "imputed_users",
        "expected_revenue",
        "imputed_revenue",
        "roi",
        "expected_purchases",
    )


def daily_target_lists(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    days: Sequence[int] | None = None,
    size: int = 100,
) -> DataFrame:
    """Export each day's top sessions by expected value to `daily_targets`, partitioned by day.

    If `days` is given, only those partitions are computed and overwritten.
    """
    candidates = _read_expected_values(spark, data_dir).dropna(
        subset=["day_index", "expected_value"]
    )
    if days is not None:
        candidates = candidates.filter(col("day_index").isin(*days))
    ranked = top_n_rows_per_group(
        candidates, ["day_index"], most_valuable_first(), size, "day_rank"
    )
    targets = materialize(
        ranked.select("day_index", "day_rank", "id", "purchase_proba", "expected_value")
    )
    output = output or new_result_folder(spark, "daily_target_lists")
    exports.write_partitioned_lists(
        targets, output, "daily_targets", "day_index", "day_rank", days or ()
    )
    return targets


def roi_by_list_size(
    spark: SparkSession,
    data_dir: str,
    sizes: Sequence[int] = LIST_SIZES,
    budget: float = BUDGET,
) -> DataFrame:
    """Report expected revenue and ROI for each target list size."""
    return targeting.returns_by_size(
        _read_expected_values(spark, data_dir), sizes, budget
    )


def target_mix_by_segment(
    spark: SparkSession, data_dir: str, size: int = LIST_SIZE
) -> DataFrame:
    """Compare the target list with all test sessions by segment (device, payment method, etc.)."""
    targets = targeting.target_list(_read_expected_values(spark, data_dir), size)
    return targeting.segment_mix(read_table(spark, data_dir, "test_sessions"), targets)


def target_share_approx(
    spark: SparkSession, data_dir: str, output: str | None = None, share: float = 0.1
) -> DataFrame:
    """Export roughly the top `share` by expected value, for audiences too large to rank."""
    candidates = _read_expected_values(spark, data_dir).select(
        "id", "purchase_proba", "expected_value"
    )
    targets = targeting.top_share(candidates, share)
    exports.write_csv(
        targets,
        output or new_result_folder(spark, "target_share_approx"),
        "target_list",
    )
    return targets


def campaign_backtest(
    spark: SparkSession, data_dir: str, size: int = LIST_SIZE, budget: float = BUDGET
) -> DataFrame:
    """Backtest three ranking strategies on past sessions, comparing actual and expected results."""
    candidates = targeting.with_expected_value(
        read_scored_train(spark, data_dir, "price", "discount")
    )
    return targeting.backtest(candidates, STRATEGIES, size, budget).select(
        "strategy",
        "targeted_users",
        "expected_revenue",
        "expected_purchases",
        "actual_purchases",
        "actual_revenue",
        "expected_roi",
        "actual_roi",
    )


def campaign_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each campaign's conversion rate with non-campaign days, by referral source.

    Uses the historical sessions with corrections from `session_feed` applied.
    """
    history = read_table(spark, data_dir, "train_sessions").select(
        "id", LABEL, "day_index", "referral_source", "price", "discount"
    )
    current_sessions = get_current_sessions(
        history, read_table(spark, data_dir, "session_feed")
    )
    return targeting.conversion_by_campaign(current_sessions)


def _read_expected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    sessions = read_table(spark, data_dir, "test_sessions")
    scored = targeting.join_predictions(
        sessions, read_table(spark, data_dir, "test_scores")
    )
    return targeting.with_expected_value(scored)
