"""Evaluation of purchase scores against labels: threshold tuning, fold metrics and calibration.

The operators take scored rows with the label, `purchase_proba` and optionally `copies`, a row
weight giving the number of duplicates that the row represents.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_entries,
    max_by,
    rint,
    sequence,
    stddev_pop,
    struct,
    when,
)

from basketcast.functions.metrics import f1_score, is_buyer, is_labelled, predict_label
from basketcast.functions.numeric import finite_or_null, total
from basketcast.functions.revenue import discounted_price
from basketcast.operators.columns import stack_entries
from basketcast.schema import LABEL

DEFAULT_THRESHOLD = 0.5
N_CALIBRATION_BINS = 10


@dataclass(frozen=True)
class ThresholdGrid:
    """Candidate thresholds: integer `steps` divided by `scale`, so 0.57 is exactly 57 / 100."""

    steps: range = range(30, 70)
    scale: int = 100

    def highest_passed(self, probability: Column) -> Column:
        """Return the highest step a probability meets, or the first step minus 1 if none."""
        low, high = self.steps[0], self.steps[-1]
        # Floating-point error can push the product across a step, so round it and then compare.
        nearest_step = rint(
            least(greatest(probability * self.scale, lit(low)), lit(high))
        )
        return (
            nearest_step - (probability < nearest_step / self.scale).cast("int")
        ).cast("int")


def deduplicate_scores(scores: DataFrame) -> DataFrame:
    """Return the highest finite `purchase_proba` for each id."""
    valid_scores = scores.select(
        "id", finite_or_null("purchase_proba").alias("purchase_proba")
    ).dropna()
    return valid_scores.groupBy("id").agg(
        F.max("purchase_proba").alias("purchase_proba")
    )


def join_scores(
    sessions: DataFrame, scores: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Join labelled sessions to their finite scores, keeping the additional `columns`.

    Rows with the same id are duplicates. They are aggregated to one row and a count before the
    shuffle, so even a heavily duplicated id reaches the join as a single row.
    """
    first_values = [F.first(name).alias(name) for name in (LABEL, *columns)]
    deduplicated = (
        sessions.filter(is_labelled())
        .groupBy("id")
        .agg(*first_values, count("*").alias("copies"))
    )
    return deduplicated.join(deduplicate_scores(scores), "id")


def with_prediction(scored: DataFrame, threshold: float) -> DataFrame:
    """Add `threshold` and the `purchase_prediction` from applying it to `purchase_proba`."""
    label = predict_label(col("purchase_proba"), threshold)
    return scored.withColumns(
        {"threshold": lit(threshold), "purchase_prediction": label}
    )


def confusion_counts(scored: DataFrame, predicts_buyer: Column) -> list[Column]:
    """Return aggregate expressions for `tp`, `fp`, `fn` and `tn`, skipping null predictions."""
    conditions = {
        "tp": predicts_buyer & is_buyer(),
        "fp": predicts_buyer & ~is_buyer(),
        "fn": ~predicts_buyer & is_buyer(),
        "tn": ~predicts_buyer & ~is_buyer(),
    }
    return [
        total(when(condition, _row_weight(scored))).alias(name)
        for name, condition in conditions.items()
    ]


def sweep_thresholds(
    scored: DataFrame, keys: Sequence[str] = (), grid: ThresholdGrid = ThresholdGrid()
) -> DataFrame:
    """Compute confusion counts for each group at every `step` of the grid.

    Rows are pre-aggregated in one pass by the highest step they meet, so only those few counts,
    rather than the input rows, are exploded across all steps.
    """
    highest_step = grid.highest_passed(col("purchase_proba")).alias("reached")
    counts = scored.groupBy(*keys, LABEL, highest_step).agg(
        F.sum(_row_weight(scored)).alias("copies")
    )
    first, last, stride = map(lit, (grid.steps[0], grid.steps[-1], grid.steps.step))
    per_step = counts.withColumn("step", explode(sequence(first, last, stride)))
    confusion_aggs = confusion_counts(per_step, col("reached") >= col("step"))
    return per_step.groupBy(*keys, "step").agg(*confusion_aggs)


def best_threshold_and_f1(
    f1: Column, grid: ThresholdGrid = ThresholdGrid()
) -> tuple[Column, Column]:
    """Return aggregate expressions for the threshold with the highest F1 in a sweep, and that F1.

    Ties go to the lowest threshold. Falls back to the default threshold if no F1 is above 0.
    """
    best_step = max_by("step", when(f1 > 0, struct(f1, -col("step"))))
    threshold = coalesce(best_step / grid.scale, lit(DEFAULT_THRESHOLD))
    return threshold, coalesce(F.max(f1), lit(0.0))


def tune_threshold(
    scored: DataFrame, keys: Sequence[str] = (), grid: ThresholdGrid = ThresholdGrid()
) -> DataFrame:
    """Return each group's best `threshold` with its `f1`, the F1 at 0.5 and the row counts."""
    threshold, f1 = best_threshold_and_f1(f1_score(), grid)
    n_buyers = col("tp") + col("fn")
    n_non_buyers = col("fp") + col("tn")
    return (
        sweep_thresholds(scored, keys, grid)
        .groupBy(*keys)
        .agg(
            threshold.alias("threshold"),
            f1.alias("f1"),
            _f1_at_threshold(lit(DEFAULT_THRESHOLD), grid).alias("default_f1"),
            coalesce(F.max(n_buyers + n_non_buyers), lit(0)).alias("n_rows"),
            coalesce(F.max(n_buyers), lit(0)).alias("n_buyers"),
        )
    )


def evaluate_walk_forward(
    scored: DataFrame,
    period_col: str = "day_index",
    grid: ThresholdGrid = ThresholdGrid(),
) -> DataFrame:
    """Evaluate each period using a threshold tuned on all earlier periods."""
    sweep = sweep_thresholds(
        scored.filter(col(period_col).isNotNull()), [period_col], grid
    )
    history_window = (
        Window.partitionBy("step")
        .orderBy(period_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sweep = sweep.select(
        period_col,
        "step",
        (col("tp") + col("fp") + col("fn") + col("tn")).alias("n_rows"),
        f1_score().alias("own_f1"),
        *[F.sum(name).over(history_window).alias(name) for name in ("tp", "fp", "fn")],
    )
    threshold, past_f1 = best_threshold_and_f1(f1_score(), grid)
    # One entry per step of the grid.
    f1_by_threshold = map_from_entries(
        collect_list(struct(col("step") / grid.scale, "own_f1"))
    )
    return sweep.groupBy(period_col).agg(
        F.max("n_rows").alias("n_rows"),
        threshold.alias("threshold"),
        past_f1.alias("past_f1"),
        f1_by_threshold[threshold].alias("day_f1"),
        f1_by_threshold[lit(DEFAULT_THRESHOLD)].alias("default_f1"),
    )


def evaluate_folds(
    fold_assignments: DataFrame, scores: DataFrame, n_folds: int
) -> DataFrame:
    """Evaluate each `fold` at threshold 0.5, with the F1 mean and population standard deviation."""
    grouped = fold_assignments.filter(col("fold").isNotNull()).groupBy(
        "id", "fold", LABEL
    )
    scored = grouped.agg(count("*").alias("copies")).join(
        deduplicate_scores(scores), "id", "left"
    )
    probability = col("purchase_proba")
    fold_counts = scored.groupBy("fold").agg(
        total(when(probability.isNull(), col("copies"))).alias("n_unscored"),
        *confusion_counts(scored, probability >= DEFAULT_THRESHOLD),
    )
    all_folds = Window.orderBy("fold").rowsBetween(-n_folds, n_folds)
    return fold_counts.withColumn("f1", f1_score()).withColumns(
        {
            "f1_mean": avg("f1").over(all_folds),
            "f1_std": stddev_pop("f1").over(all_folds),
        }
    )


def compute_calibration(
    scored: DataFrame, n_bins: int = N_CALIBRATION_BINS
) -> DataFrame:
    """Compare predicted and actual purchases and revenue in equal-width score bins."""
    probability = col("purchase_proba")
    weight = _row_weight(scored)
    bin_index = floor(least(greatest(n_bins * probability, lit(0)), lit(n_bins - 1)))
    n_rows = F.sum(weight)
    n_buyers = total(when(is_buyer(), weight))
    revenue = weight * discounted_price()
    return scored.groupBy(bin_index.cast("int").alias("band")).agg(
        n_rows.alias("n_rows"),
        n_buyers.alias("n_buyers"),
        (F.sum(weight * probability) / n_rows).alias("mean_proba"),
        (n_buyers / n_rows).alias("purchase_rate"),
        total(probability * revenue).alias("expected_revenue"),
        total(when(is_buyer(), revenue)).alias("actual_revenue"),
    )


def aggregate_by_segment(
    sweep: DataFrame, segments: dict[str, Column], grid: ThresholdGrid = ThresholdGrid()
) -> DataFrame:
    """Sum a sweep's groups into named, possibly overlapping segments, keeping empty segments."""
    all_steps = sweep.sparkSession.range(
        grid.steps.start, grid.steps.stop, grid.steps.step, 1
    )
    padded = sweep.unionByName(
        all_steps.selectExpr("int(id) as step"), allowMissingColumns=True
    )
    counts = {
        segment: {
            name: total(when(in_segment, col(name)))
            for name in ("tp", "fp", "fn", "tn")
        }
        for segment, in_segment in segments.items()
    }
    return padded.groupBy("step").agg(stack_entries("segment", counts))


def _row_weight(scored: DataFrame) -> Column:
    return col("copies") if "copies" in scored.columns else lit(1)


def _f1_at_threshold(threshold: Column, grid: ThresholdGrid) -> Column:
    return F.max(when(col("step") / grid.scale == threshold, f1_score()))
