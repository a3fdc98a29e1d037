"""Regularised second-order boosting, with every split chosen from all of its node's rows.

MLlib's `GBTClassifier` lacks five of the ten tuned parameters, so trees are grown by the
aggregation in `histograms`, whatever the size of the table. The rows stay on the executors. Sums
are exact: the same rows and seed give the same trees, to the last bit, under any partitioning.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from basketcast.kernels.trees import LEAF_CUT, Tree
from basketcast.models.binning import compute_split_points
from basketcast.models.ensemble import NODE_SCHEMA, RAW_FEATURE_SET, TreeEnsemble
from basketcast.models.histograms import grow_by_aggregation
from basketcast.models.parameters import BoostingParams
from basketcast.schema import LABEL


@dataclass(frozen=True)
class FitSpec:
    """One model to fit on a `FeatureTable`.

    Attributes:
        params: Settings of the trees.
        pos_weight: Weight of a buyer. A non-buyer weighs 1.
        train_end: Rows at positions below this one train. They alone decide the split points.
        valid_end: Rows from `train_end` to just below this position validate.
        features: The features that splits may use, or None for all.
        patience: Stop once this many trees have not lowered the validation loss.
        keep_model: Whether to keep the trees. A search needs only the scores.
        resembles: A model fitted on the same rows, whose first trees are likely to come out again.
            It saves jobs and never changes the result.
    """

    params: BoostingParams
    pos_weight: float
    train_end: int
    valid_end: int
    features: Sequence[str] | None = None
    patience: int | None = None
    keep_model: bool = True
    resembles: TreeEnsemble | None = None


class Quality(NamedTuple):
    """Validation outcomes above probability 0.5, and class-weighted mean log losses."""

    n_trees: int
    tp: int
    fp: int
    fn: int
    tn: int
    train_loss: float
    valid_loss: float

    @classmethod
    def from_tally(cls, n_trees: int, tally: Sequence[float]) -> "Quality":
        """Read the sum of the batches' tallies."""
        *outcomes, train_loss, train_weight, valid_loss, valid_weight = tally
        losses = train_loss / (train_weight or math.nan), valid_loss / (
            valid_weight or math.nan
        )
        return cls(n_trees, *map(int, outcomes), *losses)

    @property
    def n_valid(self) -> int:
        """Number of validation rows."""
        return self.tp + self.fp + self.fn + self.tn

    @property
    def valid_buyers(self) -> int:
        """Number of buyers among them."""
        return self.tp + self.fn

    @property
    def f1(self) -> float:
        """F1 of the buyer class, or 0 if it is undefined."""
        return 2 * self.tp / (2 * self.tp + self.fp + self.fn) if self.tp else 0.0


class FitResult(NamedTuple):
    """A finished fit. With `patience`, `history` has every size, and the rest is of the best."""

    model: TreeEnsemble | None
    quality: Quality
    history: list[Quality]


@dataclass(frozen=True)
class FeatureTable:
    """Labelled rows in time order, ready for any number of fits.

    Attributes:
        rows: A stored frame of `row_position` from 0 without gaps, the label, the array `features`
            and optionally a `base_margin` that the trees add to.
        n_rows: Their number.
        features: Names of the array's entries.
        space: What the features have been through. See `TreeEnsemble`.
    """

    rows: DataFrame
    n_rows: int
    features: list[str]
    space: str = RAW_FEATURE_SET
    _cuts: dict = field(default_factory=dict, repr=False)

    def __post_init__(self):
        if self.n_rows < 1:
            raise ValueError("there are no labelled rows to fit on")

    def cuts(self, fits: Sequence[FitSpec]) -> list[list[np.ndarray]]:
        """Give each fit's split points per feature. They are found once per training range."""
        keys = [(fit.params.max_bins, fit.train_end) for fit in fits]
        unknown = set(keys) - set(self._cuts)
        for max_bins in {size for size, _ in unknown}:
            ends = sorted(end for size, end in unknown if size == max_bins)
            found = compute_split_points(self.rows, len(self.features), ends, max_bins)
            self._cuts.update({(max_bins, end): cuts for end, cuts in zip(ends, found)})
        return [self._cuts[key] for key in keys]


def fit_all(table: FeatureTable, fits: Sequence[FitSpec]) -> list[FitResult]:
    """Run fits side by side and return their results in the same order."""
    # A feature without split points takes no room in the binned rows and no time in a level.
    used = {name for fit in fits for name in _get_fit_features(fit, table)}
    settings = []
    for fit, cuts in zip(fits, table.cuts(fits)):
        cuts = [
            own if name in used else own[:0] for name, own in zip(table.features, cuts)
        ]
        settings.append(_settings(fit, table, cuts))
    margin = col("base_margin") if "base_margin" in table.rows.columns else lit(0.0)
    rows = table.rows.select(
        col("row_position").alias("position"),
        col(LABEL).cast("int").alias("label"),
        "features",
        margin.alias("margin"),
    )
    summaries = [growth.summary() for growth in grow_by_aggregation(rows, settings)]
    return [
        _build_fit_result(summary, fit, table)
        for summary, fit in zip(summaries, settings)
    ]


def _get_fit_features(fit: FitSpec, table: FeatureTable) -> Sequence[str]:
    return table.features if fit.features is None else fit.features


def _settings(
    fit: FitSpec, table: FeatureTable, cuts: list[np.ndarray]
) -> SimpleNamespace:
    usable = _get_fit_features(fit, table)
    translated = ("params", "features", "resembles")
    # Sums of so many multiples of the unit still fit the 53 bits of a double.
    spare_bits = 52 - math.ceil(math.log2(fit.valid_end * max(fit.pos_weight, 1)))
    return SimpleNamespace(
        **asdict(fit.params),
        **{name: value for name, value in vars(fit).items() if name not in translated},
        columns=np.array(sorted(map(table.features.index, usable)), dtype=np.intp),
        cuts=cuts,
        expected=_to_binned_trees(fit.resembles, table, cuts) if fit.resembles else [],
        unit=2.0 ** -min(spare_bits, 24),
    )


def _to_binned_trees(
    model: TreeEnsemble, table: FeatureTable, cuts: list[np.ndarray]
) -> list[Tree]:
    """Translate a freshly fitted model back into trees over bins."""
    trees = []
    for _, nodes in model.nodes.groupby("tree_no"):
        number = nodes["node_no"].to_numpy()
        splits = np.flatnonzero(~nodes["is_leaf"])
        feature = np.zeros_like(number)
        cut = np.full_like(number, LEAF_CUT)
        for at in splits:
            feature[at] = table.features.index(nodes["feature"].iat[at])
            cut[at] = cuts[feature[at]].searchsorted(nodes["node_value"].iat[at]) + 1
        left = number.searchsorted(np.where(cut == LEAF_CUT, number, 2 * number))
        sums = (nodes["grad_sum"] + 1j * nodes["hess_sum"]).to_numpy()
        trees.append(Tree(number, feature, cut, left, sums, 0))
    return trees


def _build_fit_result(
    summary: pa.RecordBatch, fit: SimpleNamespace, table: FeatureTable
) -> FitResult:
    best_size, sizes, tallies, nodes = (column[0] for column in summary.columns)
    history = list(map(Quality.from_tally, sizes.as_py(), tallies.as_py()))
    model = _build_ensemble(nodes.values, fit, table) if fit.keep_model else None
    return FitResult(model, history[sizes.as_py().index(best_size.as_py())], history)


def _build_ensemble(
    binned: pa.StructArray, fit: SimpleNamespace, table: FeatureTable
) -> TreeEnsemble:
    """Translate nodes over bins into nodes over feature names and values."""
    nodes = pa.RecordBatch.from_struct_array(binned).to_pandas().copy()
    column = nodes.pop("column")
    cut = nodes.pop("cut")
    nodes = nodes.assign(
        tree_no=(nodes["node_no"] == 1).cumsum() - 1,
        is_leaf=cut == LEAF_CUT,
        feature=None,
        missing_left=True,
    )
    for position, (name, points) in enumerate(zip(table.features, fit.cuts)):
        uses = (cut != LEAF_CUT) & (column == position)
        nodes.loc[uses, "node_value"], nodes.loc[uses, "feature"] = (
            points[cut[uses] - 1],
            name,
        )
    return TreeEnsemble(
        nodes[[*NODE_SCHEMA.names, "grad_sum", "hess_sum"]], table.space
    )
