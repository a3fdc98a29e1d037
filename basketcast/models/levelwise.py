"""Feature screening and small unsampled models on equal-width bins, wholly in built-in expressions.

Each tree level is one aggregation, as in `histograms`. Here splits are reported by bin and with
their row counts, and near ties go to the first feature by name, so a result can be checked by hand.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, row_number

from basketcast.functions.metrics import is_labelled, row_weight
from basketcast.functions.numeric import to_sql_double, finite_sql
from basketcast.models.parameters import BoostingParams
from basketcast.operators.columns import add_columns_without_pushdown
from basketcast.operators.folds import get_count_and_positive_weight
from basketcast.operators.scaling import RangeScaler
from basketcast.schema import LABEL
from basketcast.workspace import materialize, create_small_frame

N_BINS = 256
MISSING_BIN = -1

# Gains this close to the highest, relatively, tie with it. Sums in another order differ by less.
GAIN_TOLERANCE = 1e-9


def screen_features(
    sessions: DataFrame,
    features: Sequence[str],
    params: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Find each feature's best single cut between buyers and non-buyers, if one is allowed."""
    rows = _assign_leaves(_with_gradients(_bin_features(sessions, features)), {})
    best = _select_best_splits(_score_splits(rows, features, params), "feature").filter(
        "gain is not null"
    )
    return best.selectExpr(
        "feature", "split_bin", "gain", "n_left", "n - n_left as n_right"
    )


def grow_trees(
    sessions: DataFrame, features: Sequence[str], params: BoostingParams
) -> DataFrame:
    """Boost class-weighted trees on equal-width bins, and give one row per node.

    A split sends the bins up to `split_bin` left, and with them the missing values.
    """
    if params.subsample < 1 or params.colsample_bytree < 1:
        raise ValueError("level-wise trees use all rows and all features")
    rows = _bin_features(sessions, features)
    nodes = []
    for tree_no in range(params.n_estimators):
        rows = materialize(_with_gradients(rows))
        splits, sums = _grow_tree(rows, features, params)
        leaves = {}
        for node_no, (n_rows, grad, hess) in sums.items():
            if cut := splits.get(node_no):
                nodes.append(
                    (
                        tree_no,
                        node_no,
                        n_rows,
                        cut.feature,
                        cut.split_bin,
                        cut.gain,
                        None,
                    )
                )
            else:
                leaves[node_no] = _leaf_value(grad, hess, params)
                nodes.append(
                    (tree_no, node_no, n_rows, None, None, None, leaves[node_no])
                )
        values = ", ".join(
            f"{node_no}, {to_sql_double(value)}" for node_no, value in leaves.items()
        )
        moved = expr(f"margin + map({values})[node_no]")
        rows = _assign_leaves(rows, splits).withColumn("margin", moved)
    return create_small_frame(
        sessions.sparkSession,
        nodes,
        "tree_no int, node_no int, n_rows bigint, feature string, split_bin int, gain double, "
        "leaf_value double",
    )


def _bin_features(sessions: DataFrame, features: Sequence[str]) -> DataFrame:
    labelled = sessions.filter(is_labelled())
    bins = []
    for name, (low, high) in (
        RangeScaler(columns=features).fit(labelled)["ranges"].items()
    ):
        value = finite_sql(name)
        low = low or 0.0
        high = high or 0.0
        share = f"({value} - {to_sql_double(low)}) / {to_sql_double(high - low or 1)}"
        bin_no = f"least({N_BINS - 1}, int({N_BINS} * ({share})))"
        bins.append(f"if({value} is null, {MISSING_BIN}, {bin_no})")
    return labelled.select(
        LABEL,
        row_weight(get_count_and_positive_weight(labelled)[1]).alias("weight"),
        expr(f"array({', '.join(bins)}) as bins"),
        lit(0.0).alias("margin"),
    )


def _grow_tree(
    rows: DataFrame, features: Sequence[str], params: BoostingParams
) -> tuple[dict[int, Row], dict[int, tuple]]:
    """Give the chosen cut of each split, and the row count and gradient sums of each node."""
    splits, sums = {}, {1: (0, 0.0, 0.0)}
    for depth in range(max(params.max_depth, 1)):
        level = _assign_leaves(rows, splits).filter(f"node_no >= {2**depth}")
        # One row per open node.
        for cut in _select_best_splits(
            _score_splits(level, features, params), "node_no"
        ).collect():
            sums[cut.node_no] = (cut.n, cut.g, cut.h)
            if (
                depth < params.max_depth
                and cut.top is not None
                and cut.top > params.gamma
            ):
                splits[cut.node_no] = cut
                sums[2 * cut.node_no] = (cut.n_left, cut.g_left, cut.h_left)
                sums[2 * cut.node_no + 1] = (
                    cut.n - cut.n_left,
                    cut.g_right,
                    cut.h_right,
                )
        if max(sums) < 2 ** (depth + 1):
            break
    return splits, sums


def _with_gradients(rows: DataFrame) -> DataFrame:
    return rows.selectExpr("*", "1 / (1 + exp(-margin)) as p").selectExpr(
        LABEL,
        "weight",
        "bins",
        "margin",
        f"weight * (p - {LABEL}) as g",
        "weight * p * (1 - p) as h",
    )


def _assign_leaves(rows: DataFrame, splits: dict[int, Row]) -> DataFrame:
    """Add the `node_no` of the leaf that each row reaches.

    The tree goes in as array constants, not as branches. All trees of one depth then share their
    generated code, which is compiled only once.
    """
    nodes = sorted({1, *[2 * node_no + side for node_no in splits for side in (0, 1)]})
    index = {node_no: place for place, node_no in enumerate(nodes)}
    # No bin exceeds a leaf's cut, and its left child is the leaf itself.
    steps = {node_no: (0, N_BINS, place) for node_no, place in index.items()}
    steps |= {
        n: (cut.position, cut.split_bin, index[2 * n]) for n, cut in splits.items()
    }
    number, position, cut, left = (
        f"array({', '.join(map(str, part))})[at]"
        for part in (nodes, *zip(*steps.values()))
    )
    step = expr(f"{left} + int(bins[{position}] > {cut})")
    rows = rows.withColumn("at", lit(0))
    for _ in range(nodes[-1].bit_length() - 1):
        rows = rows.withColumn("at", step)
    return add_columns_without_pushdown(rows, {"node_no": expr(number)})


def _score_splits(
    rows: DataFrame, features: Sequence[str], params: BoostingParams
) -> DataFrame:
    """Give the sums on both sides of a cut at every occupied bin, and its gain if it is allowed."""
    histogram = (
        rows.selectExpr(
            "node_no", "g", "h", "posexplode(bins) as (position, split_bin)"
        )
        .groupBy("node_no", "position", "split_bin")
        .agg(*map(expr, ["count(*) as n", "sum(g) as g", "sum(h) as h"]))
    )
    # A node has at most one row per feature and bin from here on.
    up_to = "partition by node_no, position order by split_bin rows between unbounded preceding and"
    sides = histogram.repartition("node_no").selectExpr(
        "node_no",
        "position",
        "split_bin",
        *[
            f"sum({name}) over ({up_to} unbounded following) as {name}"
            for name in ("n", "g", "h")
        ],
        *[
            f"sum({name}) over ({up_to} current row) as {name}_left"
            for name in ("n", "g", "h")
        ],
    )

    def score(side: str) -> str:
        pull = f"greatest(abs(g{side}) - {to_sql_double(params.reg_alpha)}, 0)"
        return (
            f"try_divide({pull} * {pull}, h{side} + {to_sql_double(params.reg_lambda)})"
        )

    lightest = to_sql_double(params.min_child_weight * (1 - GAIN_TOLERANCE))
    allowed = f"n_left < n and least(h_left, h_right) >= {lightest}"
    gain = f"if({allowed}, {score('_left')} + {score('_right')} - {score('')}, null) as gain"
    name = lit(list(features))[col("position")].alias("feature")
    both = sides.selectExpr("*", "g - g_left as g_right", "h - h_left as h_right")
    return both.select("*", expr(gain), name)


def _select_best_splits(cuts: DataFrame, key: str) -> DataFrame:
    """Keep one cut per key: of those that tie for the highest gain, the first by name and bin."""
    group = Window.partitionBy(*dict.fromkeys(["node_no", key]))
    topped = cuts.withColumn("top", F.max("gain").over(group))
    tied = topped.filter(
        f"top is null or gain >= top - {to_sql_double(GAIN_TOLERANCE)} * abs(top)"
    )
    first = row_number().over(group.orderBy("feature", "split_bin"))
    return tied.withColumn("place", first).filter("place = 1")


def _leaf_value(grad: float, hess: float, params: BoostingParams) -> float:
    size = max(abs(grad) - params.reg_alpha, 0) / (hess + params.reg_lambda or 1)
    size = min(size, params.max_delta_step or size)
    return params.learning_rate * (-size if grad > 0 else size)
