"""An exact nearest-neighbour join over rows with missing values.

Two rows are compared on the columns present in both: with `p` of `m` columns shared, their
distance is `sqrt(m / p * sum of squared differences)`. That is not a metric, so MLlib's LSH cannot
index it. The join uses spatial partitioning instead:

1. A k-d tree, fitted on a bounded sample, assigns every donor to a region. Oversized regions are
   split recursively by subtrees, which are fitted and stored on the executors.
2. Each query searches its home region and a bounded pilot sample: the donors with the most missing
   values, which can be near any query. The k-th donor found in either gives a distance upper bound.
3. The query then searches only the regions that the trees cannot prune under that bound.

Donors and queries are cogrouped into tiles. To bound tile size under any skew, a region that cannot
be split has its donors hashed into shards, and a region with many queries has them hashed into
buckets called lanes. Donors are shuffled to their tiles in compressed blocks.

A query is replicated and shuffled for every region it searches. Region size therefore grows with
the table, up to what a task can hold, and fine-grained pruning is left to the cells inside a tile.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    rint,
    row_number,
    sequence,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from basketcast.functions.numeric import finite_sql, quoted, total
from basketcast.kernels.arrays import to_matrix
from basketcast.kernels.distances import DISTANCE_SCALE, FLAGS_PER_WORD, PointLayout
from basketcast.kernels.neighbour_tiles import (
    route_to_subregions,
    fit_subtree,
    merge_candidates,
    pack_donors,
    pack_candidates,
    search_remote_tile,
    search_home_tile,
    unpack_donors,
)
from basketcast.kernels.regions import RegionTree, build_region_tree, locate
from basketcast.operators.columns import add_columns_without_pushdown
from basketcast.operators.lookup import BROADCAST_ROWS, join_lookup, bloom_might_contain
from basketcast.workspace import materialize, get_parallelism, store_columnar

NEIGHBOUR_DDL = "struct<donor_id: bigint, distance: double, donor_value: double>"

SUBTREE_DDL = (
    "region bigint, axis bigint, cut double, first_child bigint, low double, high double, "
    "recut boolean, pool bigint, node bigint"
)

# Number of points sampled per region when fitting a tree.
SAMPLES_PER_REGION = 48
ROWS_PER_TASK = 100_000

# Tiles shrink to reach this many regions per core, down to a minimum number of donors per region.
REGIONS_PER_CORE = 2
MIN_REGION_SIZE = 4_096

# Number of donors with the most missing values sent to every task to bound the search distance.
N_PILOT_SAMPLES = 2_048


@dataclass(frozen=True)
class SimilaritySpec:
    """Columns used to compare rows: numeric `columns`, 0/1 `indicators` and `within` group keys."""

    columns: Sequence[str]
    indicators: Sequence[str] = ()
    within: Sequence[str] = ()

    @property
    def space(self) -> PointLayout:
        """The layout of the points."""
        return PointLayout(len(self.columns), len(self.indicators))

    def group(self) -> Column:
        """Return a row's group key. Rows whose `within` values are null also form a group."""
        return to_json(struct(*self.within)) if self.within else lit("")

    def point(self) -> Column:
        """Pack a row into one compact array, with NaN for missing values."""
        values = [
            f"coalesce({finite_sql(name)}, double('nan'))" for name in self.columns
        ]
        for start in range(0, len(self.indicators), FLAGS_PER_WORD):
            names = self.indicators[start : start + FLAGS_PER_WORD]
            bits = [f"{quoted(name)} * {1 << bit}d" for bit, name in enumerate(names)]
            values.append(" + ".join(bits))
        return array(F.hash(self.group()).cast("double"), *map(expr, values))


@dataclass(frozen=True)
class Tiling:
    """Partition sizes that affect the join's cost but not its result."""

    region_donors: int = 200_000
    regions_per_tree: int = 4_096
    shard_donors: int = 400_000
    lane_probes: int = 400_000

    def fitted_to(self, n_donors: int, cores: int) -> "Tiling":
        """Scale down the tile sizes if there are too few donors to keep all cores busy."""
        target_size = max(n_donors / (REGIONS_PER_CORE * cores), MIN_REGION_SIZE)
        scale = min(target_size / self.region_donors, 1)
        fields = ("region_donors", "shard_donors", "lane_probes")
        return replace(
            self,
            **{name: max(round(getattr(self, name) * scale), 1) for name in fields},
        )


def distance_rank(neighbour: Column) -> Column:
    """Return the quantised distance for comparisons. Distances equal to nine decimals tie."""
    return rint(neighbour["distance"] * DISTANCE_SCALE)


class DonorIndex:
    """A reusable spatial index of donors partitioned into regions.

    Args:
        donors: Rows of `donor_id`, `group` and `point`. They are read more than once.
        space: Layout of the points.
        k: Number of neighbours to find.
        hidden: Position of a column that is masked in every query. Regions are not split on it,
            and queries may then specify an `own_id` to exclude from their donors.
        tiling: Maximum region and tile sizes.
    """

    def __init__(
        self,
        donors: DataFrame,
        space: PointLayout,
        k: int,
        hidden: int | None = None,
        tiling: Tiling = Tiling(),
    ):
        if k < 1:
            raise ValueError("at least one neighbour is needed")
        self.space, self.k = space, k
        donors = store_columnar(
            _prune_redundant_donors(donors, k, skips_own_id=hidden is not None)
        )
        n_donors, *bounds = donors.agg(*_bounding_box_aggs(space)).first()
        self.tiling = tiling.fitted_to(n_donors, get_parallelism(donors.sparkSession))
        self.tree = self._fit_tree(donors, n_donors, bounds, hidden)
        self.subtrees = []
        self.scouts = _collect_sparsest_donors(
            donors, space, N_PILOT_SAMPLES if len(self.tree.axis) > 1 else 0
        )
        self.donors = donors.withColumn("region", self._region(as_home=False))
        while True:
            self.regions = materialize(
                self.donors.groupBy("region").agg(*_bounding_box_aggs(space))
            )
            if (nodes := self._fit_subtrees(hidden)) is None:
                break
            self.subtrees.append(nodes)
            self.donors = self._descend(self.donors, nodes)

    def search(
        self, queries: DataFrame, slack: float = 1.0, keep: Sequence[str] | None = None
    ) -> DataFrame:
        """Return one row per query and `target`, with the k nearest donors as `neighbours`.

        A query has a `group`, a `point` and `targets`, the ascending positions of the columns it
        needs donors for. Neighbours are sorted by distance, then by id. A `slack` above 1 searches
        fewer regions, and the last neighbour is then at most `slack` times as far as the true k-th
        nearest. With infinite slack a query stays in its home tile if that has k donors, so the
        cost is linear at any size. `keep` lists the query columns to return and defaults to all.
        """
        if slack < 1:
            raise ValueError("slack must be at least 1")
        home_results = materialize(self._search_home(queries, slack))
        output_cols = queries.drop("targets").columns if keep is None else keep
        home_candidates = home_results.select(
            *output_cols, "probe_no", "targets", "finds", lit(True).alias("at_home")
        )
        remote_candidates = self._search_away(home_results).withColumn(
            "at_home", lit(False)
        )
        candidates = home_candidates.unionByName(
            remote_candidates, allowMissingColumns=True
        )
        candidates = candidates.repartition("probe_no").sortWithinPartitions(
            "probe_no", "at_home"
        )
        result_fields = StructType.fromDDL(
            f"target int, neighbours array<{NEIGHBOUR_DDL}>"
        )
        k = self.k
        schema = StructType(
            [*[candidates.schema[name] for name in output_cols], *result_fields]
        )
        return candidates.mapInArrow(
            lambda batches: merge_candidates(batches, k), schema
        )

    def _search_home(self, queries: DataFrame, slack: float) -> DataFrame:
        routing_cols = {
            "region": self._region(as_home=True),
            "probe_no": monotonically_increasing_id(),
        }
        routed = materialize(queries.withColumns(routing_cols))
        routed = reduce(self._descend, self.subtrees, routed)
        tiles = self._plan_tiles(routed, how="left")
        routed = tiles.assign(routed, shard=_hash_bucket("shards", "point"))
        result_ddl = (
            "finds binary, bounds array<double>, budget double, only_gap bigint, "
            "regions array<bigint>"
        )
        search_args = self.scouts, self.space, self.k, self.tree, slack
        return tiles.apply(
            routed,
            lambda tile_queries, donors: search_home_tile(
                tile_queries, donors, *search_args
            ),
            StructType([*routed.schema, *StructType.fromDDL(result_ddl)]),
        )

    def _search_away(self, home_results: DataFrame) -> DataFrame:
        query_cols = ("probe_no", "group", "point", "targets", "bounds", "own_id")
        queries = home_results.select(
            *[name for name in query_cols if name in home_results.columns],
            "budget",
            "only_gap",
            struct("region", "shard").alias("home"),
            explode("regions").alias("region"),
        )
        queries = reduce(self._descend, self.subtrees, queries).drop(
            "budget", "only_gap"
        )
        tiles = self._plan_tiles(queries, how="inner")
        queries = tiles.assign(queries, shard=_explode_range("shards"))
        search_args = self.space, self.k
        return tiles.apply(
            queries.filter(struct("region", "shard") != col("home")).drop("home"),
            lambda tile_queries, donors: pack_candidates(
                search_remote_tile(tile_queries, donors, *search_args)
            ),
            "probe_no bigint, finds binary",
        )

    def _fit_tree(
        self, donors: DataFrame, n_donors: int, bounds: list, hidden: int | None
    ) -> RegionTree:
        points = pa.array([], pa.list_(pa.float64()))
        if n_donors > self.tiling.region_donors:
            max_samples = 2 * self.tiling.regions_per_tree * self._leaf_size
            sampled = donors.filter(self._is_drawn(lit(n_donors))).select("point")
            points = sampled.limit(max_samples).toArrow()["point"]
        sample = self.space.axes(points, hidden)
        return build_region_tree(
            sample, *np.array(bounds, dtype=float), self._leaf_size
        )

    def _fit_subtrees(self, hidden: int | None) -> DataFrame | None:
        """Fit a subtree per oversized region and return the nodes, or None if none can be split."""
        large_regions = self.regions.filter(
            col("n_donors") > 2 * self.tiling.region_donors
        )
        if large_regions.isEmpty():
            return None
        donors = join_lookup(self.donors, large_regions, ["region"], spread_by="point")
        fit_args = self.space, hidden, self._leaf_size
        samples = donors.filter(self._is_drawn(col("n_donors"))).groupBy("region")
        nodes = materialize(
            samples.applyInArrow(
                lambda sample: fit_subtree(sample, *fit_args), SUBTREE_DDL
            )
        )
        return None if nodes.isEmpty() else nodes

    @property
    def _leaf_size(self) -> int:
        return min(SAMPLES_PER_REGION, self.tiling.region_donors)

    def _is_drawn(self, n_donors: Column) -> Column:
        n_regions = least(
            n_donors / self.tiling.region_donors, lit(self.tiling.regions_per_tree)
        )
        return (
            F.abs(xxhash64("point") / 2.0**63) < n_regions * self._leaf_size / n_donors
        )

    def _region(self, as_home: bool) -> Column:
        tree, width = self.tree, self.space.width

        @arrow_udf("bigint")
        def locate_region(points: pa.Array) -> pa.Array:
            return pa.array(tree.pool[locate(tree, to_matrix(points, width), as_home)])

        # Marked nondeterministic so joins on the region do not re-evaluate it for a null check.
        return locate_region.asNondeterministic()("point")

    def _descend(self, df: DataFrame, nodes: DataFrame) -> DataFrame:
        """Route the rows of each region that has a subtree in `nodes` to its subregions."""
        split_regions = df.groupBy("region").count().join(nodes, "region", "left_semi")
        lane_counts = materialize(
            split_regions.select(
                "region", _num_splits("count", ROWS_PER_TASK).alias("lanes")
            )
        )
        joined = join_lookup(df, lane_counts, ["region"], spread_by="point")
        space = self.space
        to_route = joined.filter("lanes is not null").withColumn(
            "lane", _hash_bucket("lanes", "point")
        )
        replicated_nodes = nodes.join(lane_counts, "region").withColumn(
            "lane", _explode_range("lanes")
        )
        routed = to_route.groupBy("region", "lane").cogroup(
            replicated_nodes.groupBy("region", "lane")
        )
        routed = routed.applyInArrow(
            lambda rows, tree: route_to_subregions(rows, tree, space), df.schema
        )
        return materialize(
            routed.unionByName(joined.filter("lanes is null").drop("lanes"))
        )

    def _plan_tiles(self, queries: DataFrame, how: str) -> "_Tiles":
        counts = (
            queries.groupBy("region")
            .count()
            .join(self.regions, "region", how)
            .fillna(0)
        )
        n_shards = _num_splits("n_donors", self.tiling.shard_donors)
        n_lanes = _num_splits("count", self.tiling.lane_probes)
        load = (col("count") * n_shards + col("n_donors") * n_lanes).alias("load")
        layout = materialize(
            counts.select(
                "region", n_shards.alias("shards"), n_lanes.alias("lanes"), load
            )
        )
        n_regions, n_rows = layout.agg(count("*"), total("load")).first()
        # Extra partitions make it less likely that several tiles hash to the same task.
        cores = get_parallelism(queries.sparkSession)
        n_tasks = max(cores, min(3 * n_regions, 8 * cores), n_rows // ROWS_PER_TASK)
        return _Tiles(
            layout.drop("load"), n_regions, self.donors, self.space.width, n_tasks
        )


@dataclass(frozen=True)
class _Tiles:
    """Holds the shard and lane counts of each queried region and runs the cogrouped join."""

    layout: DataFrame
    n_regions: int
    donors: DataFrame
    width: int
    n_tasks: int

    def laid_out(self, df: DataFrame) -> DataFrame:
        if self.n_regions <= BROADCAST_ROWS:
            return df.join(broadcast(self.layout), "region")
        return join_lookup(df, self.layout, ["region"], "point").filter(
            "shards is not null"
        )

    def assign(self, queries: DataFrame, shard: Column) -> DataFrame:
        tile_cols = _hash_bucket("lanes", "probe_no").alias("lane"), shard.alias(
            "shard"
        )
        return self.laid_out(queries).select(*queries.columns, *tile_cols)

    def apply(
        self, queries: DataFrame, search_fn: Callable, schema: StructType | str
    ) -> DataFrame:
        donors = self.laid_out(self.donors).select(
            "donor_id",
            "point",
            "region",
            "group",
            _hash_bucket("shards", "point", "donor_id").alias("shard"),
            "lanes",
        )
        width = self.width
        block_schema = donors.drop("donor_id", "point").schema.add("block", "binary")
        blocks = donors.mapInArrow(
            lambda batches: pack_donors(batches, width), block_schema
        )
        tile_keys = ["region", "shard", "lane", "group"]
        sides = queries, blocks.withColumn("lane", _explode_range("lanes"))
        left, right = (
            side.repartition(self.n_tasks, *tile_keys).groupBy(*tile_keys)
            for side in sides
        )
        return left.cogroup(right).applyInArrow(
            lambda tile_queries, tile_blocks: search_fn(
                tile_queries, unpack_donors(tile_blocks, width)
            ),
            schema,
        )


def _hash_bucket(count_col: str, *keys: str) -> Column:
    return pmod(xxhash64(*keys), col(count_col)).cast("int")


def _explode_range(count_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col) - 1))


def _num_splits(count_col: str, split_size: int) -> Column:
    return greatest(ceil(col(count_col) / split_size), lit(1)).cast("int")


def _bounding_box_aggs(space: PointLayout) -> list[Column]:
    """Return aggregate expressions for the donor count and the minimum and maximum on each axis."""
    values = [f"nanvl(point[{axis}], null)" for axis in range(1 + space.n_numeric)]
    low, high = (
        ", ".join(f"{agg}({value})" for value in values) for agg in ("min", "max")
    )
    return [
        *map(
            expr,
            ["count(*) as n_donors", f"array({low}) as low", f"array({high}) as high"],
        )
    ]


def _collect_sparsest_donors(
    donors: DataFrame, space: PointLayout, limit: int
) -> pa.Table:
    n_missing = expr(
        " + ".join(f"int(isnan(point[{k}]))" for k in range(1 + space.n_numeric))
    )
    return (
        donors.filter(n_missing > 0)
        .orderBy(n_missing.desc(), "donor_id")
        .limit(limit)
        .toArrow()
    )


def _prune_redundant_donors(donors: DataFrame, k: int, skips_own_id: bool) -> DataFrame:
    """Drop donors that can never be selected because enough lower ids share the same point.

    Points are counted by hash, so only those occurring more than k times are sorted and shuffled.
    """
    hashed = add_columns_without_pushdown(donors, {"hash": xxhash64("point")})
    hot_hashes = materialize(
        hashed.groupBy("hash").count().filter(col("count") > k).select("hash")
    )
    may_be_hot = bloom_might_contain(hot_hashes, ["hash"])
    duplicates = hashed.filter(may_be_hot)
    if skips_own_id:
        duplicates = _keep_lowest_ids(
            _keep_lowest_ids(duplicates, k, "donor_id"), 2 * k
        )
    else:
        duplicates = _keep_lowest_ids(duplicates, k)
    return hashed.filter(~may_be_hot).unionByName(duplicates).drop("hash")


def _keep_lowest_ids(donors: DataFrame, limit: int, *keys: str) -> DataFrame:
    # Spark also applies this limit before the shuffle, so a hot point cannot overload one task.
    window = Window.partitionBy(xxhash64("point"), "group", "point", *keys).orderBy(
        "donor_id"
    )
    ranked = donors.withColumn("copy", row_number().over(window))
    return ranked.filter(col("copy") <= limit).drop("copy")
