"""Chronological indexing, expanding-window folds and class weights for labelled sessions."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, floor, try_divide, when

from basketcast.functions.metrics import is_buyer, is_labelled
from basketcast.operators.ranking import add_row_numbers
from basketcast.workspace import materialize

N_FOLDS = 5

# Sessions with a null day sort first.
TIME_ORDER = ("day_index", "id")


def index_by_time(
    sessions: DataFrame,
    order_by: Sequence[str] = TIME_ORDER,
    stored: bool = False,
    keep: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Filter to labelled sessions and add a zero-based `row_position`. Duplicates are kept."""
    labelled = sessions.filter(is_labelled())
    return add_row_numbers(labelled, order_by, "row_position", stored=stored, keep=keep)


@dataclass(frozen=True)
class TimeSeriesFolds:
    """Expanding-window folds with equal-sized validation blocks at the end of the timeline.

    Each fold trains on all earlier rows. `CrossValidator` would also train on later rows, and
    `ntile` would spread the remainder over the blocks instead of adding it to the first training
    set.
    """

    n_rows: int
    n_folds: int = N_FOLDS

    def __post_init__(self):
        if self.n_folds < 2:
            raise ValueError("cross-validation needs at least two folds")
        if self.n_rows <= self.n_folds:
            raise ValueError(
                f"{self.n_folds} folds need at least {self.n_folds + 1} labelled rows, "
                f"not {self.n_rows}"
            )

    @property
    def n_valid(self) -> int:
        """Number of validation rows per fold."""
        return self.n_rows // (self.n_folds + 1)

    @property
    def bounds(self) -> list[tuple[int, int]]:
        """Exclusive end positions of the training and validation rows for each fold."""
        ends = [
            self.n_rows - remaining * self.n_valid
            for remaining in range(self.n_folds, -1, -1)
        ]
        return list(zip(ends, ends[1:]))

    def valid_fold(self) -> Column:
        """Return a row's validation fold index, or null for training-only rows."""
        offset = col("row_position") - self.bounds[0][0]
        return when(offset >= 0, floor(offset / self.n_valid).cast("int"))


def compute_class_balance(sessions: DataFrame) -> DataFrame:
    """Return one row with label counts and the positive class weight that balances the classes."""
    n_buyers = count_if(is_buyer())
    n_non_buyers = count_if(is_labelled() & ~is_buyer())
    return sessions.agg(
        n_buyers.alias("n_buyers"),
        n_non_buyers.alias("n_non_buyers"),
        count_if(~is_labelled()).alias("n_unlabelled"),
        try_divide(n_non_buyers, n_buyers).alias("pos_weight"),
    )


def get_count_and_positive_weight(sessions: DataFrame) -> tuple[int, float]:
    """Return the labelled row count and the positive class weight (1 if there are no buyers)."""
    balance = compute_class_balance(sessions).first()
    weight = 1.0 if balance.pos_weight is None else balance.pos_weight
    return balance.n_buyers + balance.n_non_buyers, weight
