"""KNN imputation of missing numeric values using an inverse-distance-weighted mean."""

from collections.abc import Iterable, Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReader, MLWriter
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    greatest,
    least,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import IntegralType

from basketcast.functions.numeric import (
    any_missing,
    as_column,
    to_sql_double,
    finite_or_null,
    finite_sql,
    snap_to_zero_sql,
    snap_to_zero,
    total,
)
from basketcast.operators.columns import (
    add_columns_without_pushdown,
    select_columns,
    require_columns,
    stack_entries,
)
from basketcast.operators.lookup import join_lookup
from basketcast.operators.neighbours import (
    DonorIndex,
    SimilaritySpec,
    Tiling,
    distance_rank,
)
from basketcast.operators.stage import Stage, param
from basketcast.schema import MEASURES
from basketcast.workspace import materialize

N_NEIGHBOURS = 5


def donor_weights(neighbours: Column) -> Column:
    """Return each neighbour's inverse-distance weight, normalised to sum to 1.

    If any neighbours are at distance 0, they are weighted equally and the rest get weight 0.
    """
    weights = _inverse_distance_weights(neighbours)
    return transform(weights, lambda weight: try_divide(weight, _array_sum(weights)))


def weighted_fill_value(neighbours: Column) -> Column:
    """Return the mean of the neighbours' values weighted by `donor_weights`, or null if empty."""
    values = neighbours["donor_value"]
    weights = _inverse_distance_weights(neighbours)
    weighted = zip_with(values, weights, lambda value, weight: value * weight)
    mean = try_divide(_array_sum(weighted), _array_sum(weights))
    return _clamp(mean, array_min(values), array_max(values))


def prepare_donors(
    df: DataFrame, similarity: SimilaritySpec, key: str = "id"
) -> DataFrame:
    """Select the columns that a `DonorIndex` needs. Duplicate rows count as separate donors.

    Ties between donors go to the lower key or, for non-integer keys, to the lower hash.
    """
    is_integral = isinstance(df.schema[key].dataType, IntegralType)
    donor_id = coalesce(
        as_column(key) if is_integral else lit(None), xxhash64(as_column(key))
    )
    return df.select(donor_id.alias("donor_id"), *_group_and_point_columns(similarity))


def find_donors(
    df: DataFrame,
    donors: DataFrame,
    similarity: SimilaritySpec,
    k: int = N_NEIGHBOURS,
    slack: float = 1.0,
    tiling: Tiling = Tiling(),
) -> DataFrame:
    """Return `id`, `group`, `column_name` and the nearest `neighbours` for each missing value."""
    index = DonorIndex(
        prepare_donors(donors, similarity), similarity.space, k, tiling=tiling
    )
    incomplete = add_columns_without_pushdown(
        df, {"_gappy": any_missing(similarity.columns)}
    ).filter("_gappy")
    incomplete = materialize(
        incomplete.select("id", *_group_and_point_columns(similarity)).distinct()
    )
    matches = index.search(
        _build_knn_queries(incomplete, range(len(similarity.columns))), slack
    )
    column_name = lit(list(similarity.columns))[col("target")].alias("column_name")
    joined = join_lookup(incomplete, matches, ["group", "point"], spread_by="id")
    return joined.select("id", "group", column_name, "neighbours")


def compute_fill_values(
    df: DataFrame,
    similarity: SimilaritySpec,
    k: int = N_NEIGHBOURS,
    slack: float = 1.0,
    tiling: Tiling = Tiling(),
) -> DataFrame:
    """Run `find_donors` within one table and compute a `filled_value` for each missing value.

    Falls back to the column mean within the row's group if there is no usable donor.
    """
    means = {name: {"mean": _clamped_mean(name)} for name in similarity.columns}
    means = df.groupBy(similarity.group().alias("group")).agg(
        stack_entries("column_name", means)
    )
    missing = find_donors(df, df, similarity, k, slack, tiling)
    missing = join_lookup(missing, means, ["group", "column_name"], spread_by="id")
    missing = missing.withColumn(
        "fill", coalesce(weighted_fill_value(col("neighbours")), "mean")
    )
    value = snap_to_zero(col("fill")).alias("filled_value")
    return missing.select("id", "column_name", "neighbours", value)


def compute_holdout_errors(
    df: DataFrame,
    similarity: SimilaritySpec,
    column: str,
    neighbour_counts: Sequence[int],
    tiling: Tiling = Tiling(),
) -> DataFrame:
    """Mask each observed value of a column, impute it from other ids and compute errors per k.

    A single search for the largest k is reused for all smaller values.
    """
    target = list(similarity.columns).index(column)
    observed = df.filter(finite_or_null(column).isNotNull())
    donors = prepare_donors(observed, similarity)
    index = DonorIndex(donors, similarity.space, max(neighbour_counts), target, tiling)
    masked = observed.withColumns({"truth": finite_or_null(column), column: lit(None)})
    queries = masked.groupBy(
        col("id").alias("own_id"), "truth", *_group_and_point_columns(similarity)
    ).count()
    matches = index.search(
        queries.withColumn("targets", lit([target])), keep=["truth", "count"]
    )

    residuals = [
        (weighted_fill_value(F.slice("neighbours", 1, k)) - col("truth")).alias(
            f"miss_{k}"
        )
        for k in neighbour_counts
    ]
    weight = col("count")
    metrics = {
        k: {
            "n_rows": total(weight),
            "mae": F.sum(weight * F.abs(f"miss_{k}")) / F.sum(weight),
            "rmse": sqrt(F.sum(weight * col(f"miss_{k}") ** 2) / F.sum(weight)),
        }
        for k in neighbour_counts
    }
    return (
        matches.filter(size("neighbours") > 0)
        .select(weight, *residuals)
        .agg(stack_entries("k", metrics))
    )


class _KnnParams(Stage):
    columns = param("columns", "numeric columns that make up the distance")
    targets = param("targets", "those of them to fill, or None for all")
    indicators = param(
        "indicators", "gap-free 0/1 columns that count in the distance too"
    )
    k = param("k", "number of donors per gap")
    keys = param(
        "keys", "columns that identify a row; the first breaks ties between donors"
    )
    defaults = {
        "columns": MEASURES,
        "targets": None,
        "indicators": (),
        "k": N_NEIGHBOURS,
        "keys": ("id",),
    }

    @property
    def similarity(self) -> SimilaritySpec:
        """The columns over which rows are compared."""
        return SimilaritySpec(self["columns"], self["indicators"])


class KnnImputer(_KnnParams, Estimator):
    """Estimator that stores the training rows as donors and their column means as a fallback."""

    def _fit(self, dataset: DataFrame) -> "KnnImputerModel":
        require_columns(dataset, [*self["keys"], *self["columns"], *self["indicators"]])
        target_cols = self["targets"] or self["columns"]
        means = dict(
            zip(
                target_cols,
                dataset.agg(*[_clamped_mean(name) for name in target_cols]).first(),
            )
        )
        empty_cols = [name for name, mean in means.items() if mean is None]
        if empty_cols:
            raise ValueError(
                f"cannot fill columns that have no value at all: {', '.join(empty_cols)}"
            )
        donors = prepare_donors(dataset, self.similarity, self["keys"][0])
        return self._copyValues(KnnImputerModel(donors, means=means))


class KnnImputerModel(_KnnParams, Model):
    """Imputes missing values from donors, which are held in a DataFrame and saved as Parquet.

    Observed values are preserved, and imputed values are never used to impute others. `transform`
    reads its input twice, so pass it a scan or a materialised DataFrame.
    """

    means = param(
        "means", "per column to fill, the value for a gap without a usable donor"
    )

    def __init__(self, donors: DataFrame | None = None, **kwargs):
        super().__init__(**kwargs)
        self.donors = donors
        self._index = None

    def _transform(self, dataset: DataFrame) -> DataFrame:
        similarity = self.similarity
        require_columns(dataset, [*similarity.columns, *similarity.indicators])
        if self._index is None:
            self._index = DonorIndex(self.donors, similarity.space, self["k"])
        target_cols = list(self["means"])
        positions = {name: list(similarity.columns).index(name) for name in target_cols}

        flagged = add_columns_without_pushdown(
            dataset, {"_gappy": any_missing(target_cols)}
        )
        helper_cols = {
            "_point": similarity.point(),
            "_serial": monotonically_increasing_id(),
        }
        incomplete = materialize(flagged.filter("_gappy").withColumns(helper_cols))
        query_points = incomplete.select(
            similarity.group().alias("group"), col("_point").alias("point")
        )
        matches = self._index.search(
            _build_knn_queries(query_points, positions.values())
        )
        fill_entry = struct("target", weighted_fill_value(col("neighbours")))
        # At most one fill value per column and point.
        fill_values = matches.groupBy(col("point").alias("_point")).agg(
            map_from_entries(collect_list(fill_entry)).alias("_fills")
        )
        # Complete rows skip the join.
        joined = join_lookup(
            incomplete, fill_values, ["_point"], spread_by="_serial"
        ).unionByName(flagged.filter("not _gappy"), allowMissingColumns=True)
        imputed_cols = {}
        for name, position in positions.items():
            fill_sql = (
                f"coalesce(_fills[{position}], {to_sql_double(self['means'][name])})"
            )
            imputed_cols[name] = expr(
                f"coalesce({finite_sql(name)}, {snap_to_zero_sql(fill_sql)})"
            )
        return select_columns(joined.withColumns(imputed_cols), dataset.columns)

    def write(self) -> MLWriter:
        return _KnnModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _KnnModelReader(cls)


class _KnnModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.donors.write.parquet(f"{path}/donors")


class _KnnModelReader(DefaultParamsReader):
    def load(self, path: str) -> KnnImputerModel:
        model = super().load(path)
        model.donors = self.sparkSession.read.parquet(f"{path}/donors")
        return model


def _group_and_point_columns(similarity: SimilaritySpec) -> list[Column]:
    return [similarity.group().alias("group"), similarity.point().alias("point")]


def _build_knn_queries(incomplete: DataFrame, positions: Iterable[int]) -> DataFrame:
    """Build one query per distinct group and point, targeting its missing values at `positions`."""
    positions_sql = ", ".join(map(str, sorted(positions)))
    targets = expr(
        f"filter(array({positions_sql}), position -> isnan(point[1 + position]))"
    )
    return incomplete.select("group", "point").distinct().withColumn("targets", targets)


def _inverse_distance_weights(neighbours: Column) -> Column:
    exact_match_weights = transform(
        neighbours, lambda donor: (distance_rank(donor) == 0).cast("double")
    )
    inverse = transform(neighbours["distance"], lambda distance: 1 / distance)
    return when(distance_rank(get(neighbours, 0)) == 0, exact_match_weights).otherwise(
        inverse
    )


def _clamped_mean(name: str) -> Column:
    value = finite_or_null(name)
    return _clamp(avg(value), F.min(value), F.max(value))


def _clamp(mean: Column, low: Column, high: Column) -> Column:
    """Clamp a mean to the range of its input values.

    Floating-point error would otherwise give a constant column a non-zero range to scale by.
    """
    return least(greatest(mean, low), high)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)
