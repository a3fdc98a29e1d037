"""Classification metrics, with buyers as the positive class."""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    col,
    get,
    greatest,
    least,
    lit,
    log,
    size,
    sqrt,
    when,
)

from basketcast.functions.numeric import finite_or_null, ratio_or_zero, snap_to_zero
from basketcast.schema import LABEL

PROBABILITY_EPSILON = 1e-15


def is_labelled() -> Column:
    """Return whether a session has a valid label (0 or 1). Never null."""
    return col(LABEL).isNotNull() & col(LABEL).isin(0, 1)


def is_buyer() -> Column:
    """Return whether a session ended in a purchase."""
    return col(LABEL) == 1


def row_weight(pos_weight: float) -> Column:
    """Return the sample weight: `pos_weight` for buyers, 1 for non-buyers, null if unlabelled."""
    return when(is_buyer(), float(pos_weight)).when(is_labelled(), 1.0)


def predict_label(probability: Column, threshold: Column | float) -> Column:
    """Predict 1 at or above the threshold and 0 below it."""
    return (probability >= threshold).cast("int")


def f1_score() -> Column:
    """Compute the F1 of the buyer class from `tp`, `fp` and `fn`, or 0 if it is undefined."""
    return ratio_or_zero(2 * col("tp"), 2 * col("tp") + col("fp") + col("fn"))


def precision_score() -> Column:
    """Compute precision from `tp` and `fp`, or 0 if there are no predicted positives."""
    return ratio_or_zero(col("tp"), col("tp") + col("fp"))


def recall_score() -> Column:
    """Compute recall from `tp` and `fn`, or 0 if there are no actual positives."""
    return ratio_or_zero(col("tp"), col("tp") + col("fn"))


def log_loss(probability: Column) -> Column:
    """Compute the log loss of a labelled row, clipping the probability to avoid log(0)."""
    clipped = least(
        greatest(probability, lit(PROBABILITY_EPSILON)), lit(1 - PROBABILITY_EPSILON)
    )
    return -log(when(is_buyer(), clipped).otherwise(1 - clipped))


def summarize_fold_scores(fold_scores: Column, n_folds: int) -> tuple[Column, Column]:
    """Return the mean and population standard deviation of an array of fold scores.

    Both are null unless the array contains exactly `n_folds` finite scores.
    """
    scores = [finite_or_null(get(fold_scores, fold)) for fold in range(n_folds)]
    mean = when(size(fold_scores) == n_folds, reduce(add, scores) / n_folds)
    sum_squares = aggregate(
        fold_scores, lit(0.0), lambda acc, score: acc + (score - mean) ** 2
    )
    return mean, when(mean.isNotNull(), snap_to_zero(sqrt(sum_squares / n_folds)))
