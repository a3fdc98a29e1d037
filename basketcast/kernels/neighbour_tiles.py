"""Stages of the k-nearest-neighbour join, as functions from Arrow tiles to Arrow rows."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketcast.kernels.arrays import (
    from_matrix,
    coalesce_batches,
    rank_within_groups,
    to_list_array,
    to_matrix,
)
from basketcast.kernels.distances import (
    DISTANCE_SCALE,
    EMPTY_SEARCH_RESULT,
    QueryBatch,
    PointLayout,
    max_mean_squared_diff,
)
from basketcast.kernels.regions import (
    GROUP_AXIS,
    RegionTree,
    build_region_tree,
    locate,
    find_regions_in_radius,
)
from basketcast.kernels.texts import mix64

# Approximate maximum number of donors per cell, the unit of comparison within a tile.
CELL_DONORS = 1024

# Number of queries searched per batch, which bounds scratch memory.
PROBES_AT_ONCE = 32_768

# A query's candidates from one tile are serialised into a single binary value of these records.
CANDIDATE_DTYPE = np.dtype(
    [("target", "<i4"), ("donor_id", "<i8"), ("distance", "<d"), ("donor_value", "<d")]
)

# Bytes of donor rows that a task buffers before grouping them into blocks.
PACKED_AT_ONCE = 16 << 20


def pack_donors(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Pack `donor_id` and `point` into one `block` per group, grouping by all other columns.

    Blocks are compressed in a columnar layout, so they are much smaller than the original rows.
    """
    for donors in coalesce_batches(batches, PACKED_AT_ONCE):
        ids = donors["donor_id"].to_numpy()
        points = to_matrix(donors["point"], width)
        tile_keys = donors.drop_columns(["donor_id", "point"])
        indexed = tile_keys.append_column("row", pa.array(np.arange(len(donors))))
        tiles = indexed.group_by(tile_keys.column_names, False).aggregate(
            [("row", "list")]
        )
        blocks = []
        for rows in (row_list.values.to_numpy() for row_list in tiles["row_list"]):
            columns = np.vstack(
                [np.diff(ids[rows], prepend=0), points[rows].view(np.int64).T]
            )
            compressed = pa.compress(columns.tobytes(), "zstd", asbytes=True)
            blocks.append(len(rows).to_bytes(4) + compressed)
        tiles = tiles.select(tile_keys.column_names).append_column(
            "block", pa.array(blocks)
        )
        yield from tiles.to_batches()


def unpack_donors(blocks: pa.Table, width: int) -> pa.Table:
    """Decode blocks from `pack_donors` into a table of `donor_id` and `point`."""
    ids, points = [], []
    for block in blocks["block"].to_pylist():
        n_bytes = int.from_bytes(block[:4]) * (1 + width) * 8
        columns = np.frombuffer(pa.decompress(block[4:], n_bytes, "zstd"), np.int64)
        columns = columns.reshape(1 + width, -1)
        ids.append(columns[0].cumsum())
        points.append(from_matrix(columns[1:].view(float).T))
    columns = pa.chunked_array(ids, pa.int64()), pa.chunked_array(
        points, pa.list_(pa.float64())
    )
    return pa.table(columns, ["donor_id", "point"])


def search_home_tile(
    queries: pa.Table,
    donors: pa.Table,
    donor_sample: pa.Table,
    layout: PointLayout,
    k: int,
    tree: RegionTree,
    slack: float,
) -> pa.Table:
    """Append each query's home-tile candidates (`finds`), `bounds` and `regions` to search.

    `donor_sample` holds donors from any tile and is used only to tighten the bounds. Those donors
    become candidates when their own tiles are searched.
    """
    points = to_matrix(queries["point"], layout.width)
    targets = _flatten_targets(queries)
    bounds = np.full((len(points), layout.n_numeric), -1.0)
    bounds[targets] = np.inf
    sample_bounds = _estimate_bounds_from_sample(
        queries, bounds, donor_sample, layout, k
    )
    bounds = sample_bounds if slack == 1 else bounds
    query_idx, candidates = _search_tile(
        queries, bounds, donors, layout, k, at_home=True
    )
    sq_radius = _compute_squared_radius(points, bounds, layout, slack)
    sample_sq_radius = _compute_squared_radius(points, sample_bounds, layout, 1)
    # An approximate search can use the sample bounds only if its radius covers the sampled donors.
    np.minimum(
        bounds,
        sample_bounds,
        out=bounds,
        where=(sample_sq_radius <= sq_radius)[:, None],
    )
    sq_radius = np.minimum(sq_radius, sample_sq_radius)
    required_axis = _get_required_axis(bounds)
    routed_idx, region = find_regions_in_radius(tree, points, required_axis, sq_radius)
    return (
        queries.append_column(
            "finds", _serialize_candidates(query_idx, candidates, len(points))
        )
        .append_column(
            "bounds", to_list_array(targets[0], pa.array(bounds[targets]), len(points))
        )
        .append_column("budget", pa.array(sq_radius))
        .append_column("only_gap", pa.array(required_axis))
        .append_column(
            "regions", to_list_array(routed_idx, pa.array(region), len(points))
        )
    )


def search_remote_tile(
    queries: pa.Table, donors: pa.Table, layout: PointLayout, k: int
) -> pa.Table:
    """Return this tile's candidates within each query's home-tile bounds, including ties."""
    bounds = np.full((len(queries), layout.n_numeric), -1.0)
    bounds[_flatten_targets(queries)] = pc.list_flatten(queries["bounds"]).to_numpy()
    query_idx, candidates = _search_tile(queries, bounds, donors, layout, k)
    return pa.table(
        {"probe_no": queries["probe_no"].take(query_idx), "candidate": candidates}
    )


def pack_candidates(candidates: pa.Table) -> pa.Table:
    """Serialise the output of `search_remote_tile` into one row of `finds` per query."""
    query_ids = candidates["probe_no"].to_numpy()
    is_first = np.diff(query_ids, prepend=-1) != 0
    serialized = _serialize_candidates(
        is_first.cumsum() - 1,
        candidates["candidate"].combine_chunks(),
        int(is_first.sum()),
    )
    return pa.table({"probe_no": query_ids[is_first], "finds": serialized})


def merge_candidates(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Explode each `at_home` row into one row per `target`, with its k nearest `neighbours`.

    The home row must directly follow the same query's rows from remote tiles. Regardless of how
    many there are, at most k candidates per target are carried over between batches.
    """
    pending = np.empty(0, CANDIDATE_DTYPE)
    fields = CANDIDATE_DTYPE.names[1:]
    for batch in batches:
        at_home = batch["at_home"].to_numpy(zero_copy_only=False)
        home_rows, (row_idx, candidates) = pa.table(
            batch.filter(at_home)
        ), _deserialize_candidates(batch["finds"])
        query_idx = np.pad((at_home.cumsum() - at_home)[row_idx], (len(pending), 0))
        candidates = np.concatenate([pending, candidates])
        target_key = query_idx << 32 | candidates["target"]
        scaled_distance = np.rint(candidates["distance"] * DISTANCE_SCALE)
        order = np.lexsort(
            (
                candidates["donor_value"],
                candidates["donor_id"],
                scaled_distance,
                target_key,
            )
        )
        top_k = order[rank_within_groups(target_key[order]) < k]
        top_k, pending_idx = np.split(
            top_k, [query_idx[top_k].searchsorted(len(home_rows))]
        )
        pending = candidates.take(pending_idx)

        parent_idx, target = _flatten_targets(home_rows)
        donors = pa.StructArray.from_arrays(
            [candidates[name][top_k] for name in fields], fields
        )
        neighbours = to_list_array(
            (parent_idx << 32 | target).searchsorted(target_key[top_k]),
            donors,
            len(parent_idx),
        )
        exploded = home_rows.drop_columns(["finds", "targets"]).take(parent_idx)
        exploded = exploded.append_column("target", pa.array(target, pa.int32()))
        exploded = exploded.append_column("neighbours", neighbours)
        yield from exploded.drop_columns(["probe_no", "at_home"]).to_batches()


def fit_subtree(
    sample: pa.Table, layout: PointLayout, hidden: int | None, leaf_size: int
) -> pa.Table:
    """Fit a tree to one region's sample and return its nodes, or no rows if it cannot be split."""
    low, high = (
        np.array(sample[name][0].as_py(), dtype=float) for name in ("low", "high")
    )
    tree = build_region_tree(layout.axes(sample["point"], hidden), low, high, leaf_size)
    nodes = pa.table(
        {"region": pa.repeat(sample["region"][0], len(tree.axis)), **tree._asdict()}
    )
    nodes = nodes.append_column("node", pa.array(np.arange(len(nodes))))
    return nodes if len(nodes) > 1 else nodes.slice(0, 0)


def route_to_subregions(
    rows: pa.Table, nodes: pa.Table, layout: PointLayout
) -> pa.Table:
    """Route each row to every subregion within its `budget` (squared radius), or one if absent."""
    tree = RegionTree(
        *[nodes.sort_by("node")[name].to_numpy() for name in RegionTree._fields]
    )
    points = to_matrix(rows["point"], layout.width)
    if "budget" in rows.column_names:
        constraints = rows["only_gap"].to_numpy(), rows["budget"].to_numpy()
        routed_idx, subregion = find_regions_in_radius(tree, points, *constraints)
        rows = rows.take(routed_idx)
    else:
        subregion = tree.pool[
            locate(tree, points, as_home="probe_no" in rows.column_names)
        ]
    base_id = mix64(rows["region"].to_numpy().view(np.uint64) + np.uint64(1))
    region = base_id.view(np.int64) + subregion
    return rows.drop_columns(["lanes", "lane", "region"]).append_column(
        "region", pa.array(region)
    )


def _serialize_candidates(
    query_idx: np.ndarray, candidates: pa.StructArray, n_queries: int
) -> pa.Array:
    records = np.empty(len(candidates), CANDIDATE_DTYPE)
    for name in CANDIDATE_DTYPE.names:
        records[name] = candidates.field(name).to_numpy()
    offsets = pa.array(
        query_idx.searchsorted(np.arange(n_queries + 1)) * CANDIDATE_DTYPE.itemsize,
        pa.int32(),
    )
    buffers = [None, offsets.buffers()[1], pa.py_buffer(records.view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), n_queries, buffers)


def _deserialize_candidates(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    counts = pc.binary_length(values).to_numpy() // CANDIDATE_DTYPE.itemsize
    return np.arange(len(values)).repeat(counts), np.frombuffer(
        b"".join(values.to_pylist()), CANDIDATE_DTYPE
    )


def _get_required_axis(bounds: np.ndarray) -> np.ndarray:
    """Return the axis on which all of a query's donors must have a value, or -1 if none."""
    return np.where((bounds >= 0).sum(axis=1) == 1, 1 + bounds.argmax(axis=1), -1)


def _compute_squared_radius(
    points: np.ndarray, bounds: np.ndarray, layout: PointLayout, slack: float
) -> np.ndarray:
    """Return the search radius as a sum of squared differences, or -1 if the search is done."""
    max_bound = bounds.max(axis=1)
    n_columns = layout.n_numeric + layout.n_flags
    n_present = n_columns - np.isnan(points).sum(axis=1)
    radius = np.divide(
        max_bound, slack, out=max_bound.copy(), where=np.isfinite(max_bound)
    )
    # At distance 0 only a tie with a lower id can rank higher, which an approximate search ignores.
    done = (max_bound < 0) | (n_present == 0) | ((radius == 0) & (slack > 1))
    return np.where(
        done, -1, max_mean_squared_diff(radius, n_columns) * np.maximum(n_present, 1)
    )


def _flatten_targets(queries: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    targets = queries["targets"].combine_chunks()
    return pc.list_parent_indices(targets).to_numpy(), targets.flatten().to_numpy()


def _estimate_bounds_from_sample(
    queries: pa.Table,
    bounds: np.ndarray,
    donor_sample: pa.Table,
    layout: PointLayout,
    k: int,
) -> np.ndarray:
    """Return bounds just beyond each target's k-th nearest sampled donor in the tile's group."""
    tightened = bounds.copy()
    if len(queries):
        group_sample = donor_sample.filter(
            pc.equal(donor_sample["group"], queries["group"][0])
        )
        _search_tile(queries, tightened, group_sample, layout, k)
    return np.where(tightened < 0, -1, tightened * (1 + 1e-12) + 1 / DISTANCE_SCALE)


def _sort_donors_by_id(donors: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return donor points and ids in ascending id order, copying the points only once."""
    ids = donors["donor_id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    points = np.empty((len(ids), width))
    positions = np.argsort(order)
    for chunk in donors["point"].chunks:
        chunk_positions, positions = np.split(positions, [len(chunk)])
        points[chunk_positions] = to_matrix(chunk, width)
    return points, ids[order]


def _search_tile(
    queries: pa.Table,
    bounds: np.ndarray,
    donors: pa.Table,
    layout: PointLayout,
    k: int,
    at_home: bool = False,
) -> tuple[np.ndarray, pa.StructArray]:
    """Find each target's nearest donors in a tile, tightening `bounds` to the k-th distance."""
    donor_points, donor_ids = _sort_donors_by_id(donors, layout.width)
    results = [EMPTY_SEARCH_RESULT]
    if len(queries) and len(donors):
        query_points = to_matrix(queries["point"], layout.width)
        cell_index = _CellIndex(
            donor_points, donor_ids, layout, unused=np.isnan(query_points).all(axis=0)
        )
        # A target that no donor here can impute keeps its bound and must not widen the search.
        imputable = ~np.isnan(donor_points[:, 1 : 1 + layout.n_numeric]).all(axis=0)
        for start in range(0, len(query_points), PROBES_AT_ONCE):
            rows = slice(start, start + PROBES_AT_ONCE)
            own_ids = (
                queries["own_id"][rows].to_numpy()
                if "own_id" in queries.column_names
                else None
            )
            batch_bounds = np.where(imputable, bounds[rows], -1)
            query_idx, *rest = cell_index.search(
                query_points[rows], own_ids, batch_bounds, k, at_home
            )
            bounds[rows, imputable] = batch_bounds[:, imputable]
            results.append((query_idx + start, *rest))
    query_idx, target, donor_idx, distance = map(np.concatenate, zip(*results))
    fields = {
        "target": target.astype(np.int32),
        "donor_id": donor_ids[donor_idx],
        "distance": distance,
        "donor_value": donor_points[donor_idx, 1 + target],
    }
    return query_idx, pa.StructArray.from_arrays(list(fields.values()), list(fields))


class _CellIndex:
    """Spatial index that splits a tile's donors into region-tree cells, ignoring `unused` axes."""

    def __init__(
        self, pool: np.ndarray, ids: np.ndarray, layout: PointLayout, unused: np.ndarray
    ):
        self.pool = pool
        self.ids = ids
        self.space = layout
        axes = pool[:, : 1 + layout.n_numeric]
        self.gappy = np.pad(np.isnan(axes[:, 1:]).any(axis=0), (0, layout.n_flags))
        # Split points only affect performance, so a strided sample is enough for a large tile.
        stride = min(len(axes) // (8 * CELL_DONORS) + 1, 8)
        extent = np.fmin.reduce(axes), np.fmax.reduce(axes)
        sample = np.where(unused[: axes.shape[1]], np.nan, axes[::stride])
        self.tree = build_region_tree(sample, *extent, CELL_DONORS // stride)
        self.members = _group_by_cell(self.tree.pool[locate(self.tree, axes)])
        split_axes = np.unique(self.tree.axis[self.tree.axis > GROUP_AXIS]).tolist()
        self.boxes = {
            cell: _compute_bounding_box(axes[rows], split_axes)
            for cell, rows in self.members.items()
        }

    def search(
        self,
        query_points: np.ndarray,
        own_ids: np.ndarray | None,
        bounds: np.ndarray,
        k: int,
        at_home: bool,
    ) -> tuple[np.ndarray, ...]:
        """Search the cells within each query's bound, home cell first if `at_home` or unbounded."""
        layout = self.space
        queries = QueryBatch(
            layout.unpack(query_points), own_ids, self.gappy, bounds, k
        )
        columns = np.ascontiguousarray(query_points.T)
        n_columns = layout.n_numeric + layout.n_flags
        n_present = n_columns - np.isnan(columns).sum(axis=0)

        def search_cell(cell: int, query_rows: np.ndarray) -> None:
            if cell in self.members and query_rows.size:
                donor_idx = self.members[cell]
                queries.meet(
                    query_rows,
                    layout.unpack(self.pool.take(donor_idx, axis=0)),
                    donor_idx,
                    self.ids[donor_idx],
                )

        def refresh_squared_radius() -> np.ndarray:
            queries.tighten()
            sq_radius = max_mean_squared_diff(queries.reach, n_columns) * np.maximum(
                n_present, 1
            )
            return np.where((queries.reach < 0) | (n_present == 0), -1, sq_radius)

        home_cell = np.full(len(query_points), -1)
        home_first_idx = np.flatnonzero((refresh_squared_radius() == np.inf) | at_home)
        home_cell[home_first_idx] = self.tree.pool[
            locate(self.tree, query_points[home_first_idx], as_home=True)
        ]
        for cell, rows in _group_by_cell(home_cell[home_first_idx]).items():
            search_cell(cell, home_first_idx[rows])
        sq_radius = refresh_squared_radius()
        for cell, box in self.boxes.items():
            rows = _find_points_near_box(columns, box, sq_radius)
            search_cell(cell, rows[home_cell[rows] != cell])
        return queries.nearest()


def _compute_bounding_box(
    donors: np.ndarray, axes: list[int]
) -> list[tuple[int, float, float]]:
    """Return (axis, min, max) for each of the given axes on which no donor has a missing value."""
    ranges = [(axis, donors[:, axis].min(), donors[:, axis].max()) for axis in axes]
    return [(axis, low, high) for axis, low, high in ranges if not np.isnan(low)]


def _find_points_near_box(
    columns: np.ndarray, box: list, budget: np.ndarray
) -> np.ndarray:
    """Return the indices of points whose squared distance to the box is at most their `budget`."""
    sq_distance = np.zeros(len(budget))
    for axis, low, high in box:
        delta = columns[axis].clip(low, high)
        delta -= columns[axis]
        delta *= delta
        sq_distance += np.fmax(delta, 0, out=delta)
    return np.flatnonzero(sq_distance <= budget)


def _group_by_cell(cells: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(cells, kind="stable")
    starts = np.flatnonzero(np.diff(cells[order], prepend=-1))
    return dict(zip(cells[order[starts]].tolist(), np.split(order, starts[1:])))
