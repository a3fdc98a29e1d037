"""A tree ensemble backed by a node table: persistence, feature importance and scoring."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit

from basketcast.functions.numeric import sigmoid
from basketcast.kernels.arrays import from_matrix
from basketcast.kernels.forest import Forest, staged_margins, to_padded_matrix
from basketcast.operators.columns import feature_array, require_columns
from basketcast.sources.tables import read_table, write_table

# The model is serialized to every task, where it uses about 200 MB at this limit.
MAX_NODES = 5_000_000

# The feature space of models that use sessions without imputation or scaling.
RAW_FEATURE_SET = "raw"

NODE_SCHEMA = pa.schema(
    [
        ("tree_no", pa.int64()),
        ("node_no", pa.int64()),
        ("is_leaf", pa.bool_()),
        ("feature", pa.string()),
        ("node_value", pa.float64()),
        ("missing_left", pa.bool_()),
        ("gain", pa.float64()),
    ]
)


def collect_nodes(nodes_df: DataFrame) -> pd.DataFrame:
    """Collect a node table to the driver, raising `ValueError` if it exceeds `MAX_NODES`."""
    table = nodes_df.limit(MAX_NODES + 1).toArrow()
    if table.num_rows > MAX_NODES:
        raise ValueError(
            f"models of more than {MAX_NODES} nodes cannot be sent to tasks"
        )
    return table.to_pandas()


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """An ensemble of trees whose leaf values sum to the log-odds of a purchase.

    `nodes` follows `NODE_SCHEMA`. The root of a tree is node 1. At split node n, a row goes to 2n
    if its feature is below `node_value`, otherwise to 2n + 1. A missing value goes to 2n if and
    only if `missing_left` is set. A leaf contributes its `node_value`, and a node missing from the
    table contributes 0.

    Split points are valid only in the model's feature `space`: `RAW_FEATURE_SET` or a
    `CleaningState.signature`.
    """

    nodes: pd.DataFrame
    space: str = RAW_FEATURE_SET

    @classmethod
    def of_table(cls, nodes: pd.DataFrame) -> "TreeEnsemble":
        """Build an ensemble from one model's stored rows. `feature_space` defaults to raw."""
        spaces = nodes["feature_space"].dropna() if "feature_space" in nodes else []
        return cls(nodes[NODE_SCHEMA.names], next(iter(spaces), RAW_FEATURE_SET))

    @property
    def n_trees(self) -> int:
        """Number of trees."""
        return self.nodes["tree_no"].nunique()

    @property
    def features(self) -> list[str]:
        """Names of the features used in at least one split."""
        return sorted(
            self.nodes.loc[~self.nodes["is_leaf"], "feature"].dropna().unique()
        )

    def first_trees(self, count: int) -> "TreeEnsemble":
        """Return the model truncated to its first `count` trees."""
        return replace(
            self, nodes=self.nodes[self.nodes["tree_no"].rank(method="dense") <= count]
        )

    def followed_by(self, other: "TreeEnsemble") -> "TreeEnsemble":
        """Return a model with the trees of `other` appended and the existing trees unchanged."""
        offset = max(self.nodes["tree_no"], default=-1) + 1
        new_nodes = other.nodes.assign(tree_no=other.nodes["tree_no"] + offset)
        return replace(
            self,
            nodes=pd.concat(
                [self.nodes[NODE_SCHEMA.names], new_nodes[NODE_SCHEMA.names]]
            ),
        )

    def importance(self, features: Sequence[str]) -> list[tuple[str, int, float]]:
        """Return (name, split count, importance) tuples, by descending importance and then name.

        Importance is a feature's mean gain per split, normalised to sum to 1 across the model.
        """
        gains = self.nodes[~self.nodes["is_leaf"]].groupby("feature")["gain"]
        counts = gains.size().to_dict()
        means = gains.mean().to_dict()
        total = sum(means.values()) or 1.0
        ranking = [
            (name, counts.get(name, 0), means.get(name, 0.0) / total)
            for name in features
        ]
        return sorted(ranking, key=lambda entry: (-entry[2], entry[0]))

    def staged_margins(
        self, vector: Column, features: Sequence[str], stages: Sequence[int]
    ) -> Column:
        """Return an array of the log-odds after the first n trees, for each n in `stages`.

        `vector` is an `array<double>` ordered by `features`. Nulls and unlisted features are
        treated as missing values.
        """
        forest, n_features, stages = self.compile(features), len(features), list(stages)

        @arrow_udf("array<double>")
        def predict_margins(vectors: pa.Array) -> pa.Array:
            return from_matrix(
                staged_margins(forest, to_padded_matrix(vectors, n_features), stages)
            )

        return predict_margins(vector)

    def margin(self, vector: Column, features: Sequence[str]) -> Column:
        """Return the log-odds of the full ensemble. See `staged_margins`."""
        return self.staged_margins(vector, features, [self.n_trees])[0]

    def score(self, df: DataFrame, output_col: str = "purchase_proba") -> DataFrame:
        """Add the purchase probability to a DataFrame with one column per feature."""
        features = self.features
        require_columns(df, features)
        return df.withColumn(
            output_col, sigmoid(self.margin(feature_array(features), features))
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the nodes as a Spark DataFrame, with gradient sums for a newly fitted model."""
        extra_fields = [
            (name, pa.float64())
            for name in self.nodes.columns
            if name not in NODE_SCHEMA.names
        ]
        table = pa.Table.from_pandas(
            self.nodes, pa.schema([*NODE_SCHEMA, *extra_fields]), preserve_index=False
        )
        return spark.createDataFrame(table)

    def save(self, spark: SparkSession, folder: str, model_id: int = 1) -> None:
        """Write the model to the `model_nodes` table in `folder`."""
        model_id_col = lit(model_id).cast("bigint").alias("model_id")
        nodes_df = self.to_frame(spark).select(model_id_col, *NODE_SCHEMA.names)
        if self.space != RAW_FEATURE_SET:
            nodes_df = nodes_df.withColumn("feature_space", lit(self.space))
        write_table(nodes_df, folder, "model_nodes")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TreeEnsemble":
        """Load a saved model from `folder`."""
        return cls.of_table(collect_nodes(read_table(spark, folder, "model_nodes")))

    def compile(self, features: Sequence[str]) -> Forest:
        """Flatten the trees to arrays for rows of `features` plus a trailing all-missing column."""
        nodes = self.nodes.drop_duplicates(["tree_no", "node_no"])
        tree_ids, node_ids, is_leaf = (
            nodes[name].to_numpy() for name in NODE_SCHEMA.names[:3]
        )
        node_index = pd.MultiIndex.from_arrays([tree_ids, node_ids])
        # Missing nodes resolve to a sentinel leaf with value 0, appended after the last node.
        sentinel = len(nodes)

        def find_indices(tree_keys: np.ndarray, node_keys: np.ndarray) -> np.ndarray:
            indices = node_index.get_indexer(
                pd.MultiIndex.from_arrays([tree_keys, node_keys])
            )
            return np.where(indices < 0, sentinel, indices)

        children = [
            np.where(
                is_leaf, np.arange(sentinel), find_indices(tree_ids, 2 * node_ids + k)
            )
            for k in (0, 1)
        ]
        column = pd.Index(features).get_indexer(nodes["feature"])
        deepest_split = nodes["node_no"].where(~is_leaf, 0).groupby(tree_ids).max()
        return Forest(
            column=np.append(np.where(column < 0, len(features), column), 0),
            threshold=np.append(np.fmax(nodes["node_value"], np.finfo(float).min), 0.0),
            missing_left=np.append(nodes["missing_left"], True),
            children=np.append(np.column_stack(children).ravel(), [sentinel, sentinel]),
            value=np.append(np.where(is_leaf, nodes["node_value"], 0.0), 0.0),
            roots=find_indices(
                deepest_split.index, np.ones(len(deepest_split), dtype=np.int64)
            ),
            depths=np.array(
                [int(split).bit_length() for split in deepest_split], dtype=np.int64
            ),
        )
