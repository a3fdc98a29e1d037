"""Spatial partitioner for the nearest-neighbour join: a k-d tree that supports missing values.

Axis 0 holds a hash of the point's group, and searches never cross a split on it. Every split has
three children: below the threshold, at or above it, and missing on that axis. Separating missing
values is what allows pruning, since a donor with a missing value can be close to any query value.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from basketcast.kernels.texts import mix64

GROUP_AXIS = 0
LEAF = -1
MISSING_CHILD = 2


class RegionTree(NamedTuple):
    """Per-node arrays of a k-d tree. Leaves sharing a `pool` form a region, searched as a unit."""

    axis: np.ndarray
    cut: np.ndarray
    first_child: np.ndarray
    # Bounds of the node's values on its split axis, and whether an ancestor split on that axis.
    low: np.ndarray
    high: np.ndarray
    recut: np.ndarray
    pool: np.ndarray


def build_region_tree(
    sample: np.ndarray, low: np.ndarray, high: np.ndarray, leaf_size: int
) -> RegionTree:
    """Build a k-d tree by repeatedly splitting a sample at the median of its widest axis.

    `low` and `high` must bound the full dataset on each axis, not just the sample.
    """
    queue = [(sample, low, high, frozenset())]
    nodes, sizes = [], []
    for node, (points, low, high, split_axes) in enumerate(queue):
        queue[node] = None
        sizes.append(len(points))
        split = _choose_split(points) if len(points) > leaf_size else None
        if split is None:
            nodes.append((LEAF, 0.0, 0, 0.0, 0.0, False))
            continue
        axis, cut = split
        nodes.append((axis, cut, len(queue), low[axis], high[axis], axis in split_axes))
        values = points[:, axis]
        axis_mask = np.arange(len(low)) == axis
        queue += [
            (
                points[values < cut],
                low,
                np.where(axis_mask, cut, high),
                split_axes | {axis},
            ),
            (
                points[values >= cut],
                np.where(axis_mask, cut, low),
                high,
                split_axes | {axis},
            ),
            (points[np.isnan(values)], low, high, split_axes),
        ]
    tree = RegionTree(*map(np.array, zip(*nodes)), pool=np.arange(len(nodes)))
    _merge_small_leaves(tree, sizes, leaf_size)
    return tree


def _merge_small_leaves(tree: RegionTree, sizes: list[int], leaf_size: int) -> None:
    """Merge nearby small leaves, mostly missing-value leaves, into shared regions in place."""
    stack, region, capacity = [0], 0, 0
    while stack:
        node = stack.pop()
        if tree.axis[node] != LEAF:
            stack += range(
                tree.first_child[node], tree.first_child[node] + MISSING_CHILD + 1
            )
        elif sizes[node] <= leaf_size // 3:
            # A leaf that is empty in the sample may still contain points in the full dataset.
            size = max(sizes[node], 0.5)
            if size > capacity:
                region, capacity = node, leaf_size
            tree.pool[node], capacity = region, capacity - size


def _choose_split(points: np.ndarray) -> tuple[int, float] | None:
    present = ~np.isnan(points)
    non_constant = np.fmax.reduce(points) > np.fmin.reduce(points)
    if not non_constant.any():
        return None
    mean = np.nansum(points, axis=0) / np.maximum(present.sum(axis=0), 1)
    spread = np.where(non_constant, np.nansum(np.abs(points - mean), axis=0), -1)
    axis = GROUP_AXIS if non_constant[GROUP_AXIS] else int(spread.argmax())
    values = np.sort(points[present[:, axis], axis])
    return axis, max(values[len(values) // 2], values[values > values[0]][0])


def locate(tree: RegionTree, points: np.ndarray, as_home: bool = False) -> np.ndarray:
    """Return the leaf index of each point.

    With `as_home`, missing values are routed left or right by a hash of the point, so the search
    starts among donors that have the value rather than those that are also missing it.
    """
    node = np.zeros(len(points), dtype=np.int64)
    if as_home:
        hashes = mix64(
            np.nansum(points, axis=1).view(np.uint64) + np.uint64(len(tree.axis))
        )
    depth = 0
    while (active := np.flatnonzero(tree.axis[node] != LEAF)).size:
        current = node[active]
        values = points[active, tree.axis[current]]
        nan_branch = (
            (hashes[active] >> depth % 64 & 1).astype(np.int64)
            if as_home
            else MISSING_CHILD
        )
        branch = np.where(np.isnan(values), nan_branch, values >= tree.cut[current])
        node[active] = tree.first_child[current] + branch
        depth += 1
    return node


def find_leaves_in_radius(
    tree: RegionTree,
    points: np.ndarray,
    required_axis: np.ndarray,
    radius_sq: np.ndarray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each leaf with the indices of the points for which it may contain a donor.

    A donor must have a value on `required_axis`, unless that is -1, and its squared distance from
    the point must not exceed `radius_sq`. The caller may shrink the radii between yields. Traversal
    is depth-first, so memory use does not grow with the number of leaves that a point reaches.
    """
    columns = np.ascontiguousarray(points.T)
    stack = [(0, np.arange(len(points)), np.zeros(len(points)))]
    while stack:
        node, point_ids, dist_sq = stack.pop()
        in_radius = np.flatnonzero(~(dist_sq > radius_sq[point_ids]))
        if not in_radius.size:
            continue
        point_ids = point_ids[in_radius]
        dist_sq = dist_sq[in_radius]
        axis, cut, child, low, high, already_split, _ = (field[node] for field in tree)
        if axis == LEAF:
            yield node, point_ids
            continue
        values = columns[axis][point_ids]
        if axis == GROUP_AXIS:
            for branch, mask in enumerate((values < cut, values >= cut)):
                stack.append((child + branch, point_ids[mask], dist_sq[mask]))
            continue
        prev_axis_dist_sq = (
            _squared_distance_to_interval(values, low, high) if already_split else 0
        )
        for branch, bounds in enumerate(((low, cut), (cut, high))):
            stack.append(
                (
                    child + branch,
                    point_ids,
                    dist_sq
                    + (
                        _squared_distance_to_interval(values, *bounds)
                        - prev_axis_dist_sq
                    ),
                )
            )
        mask = required_axis[point_ids] != axis
        stack.append((child + MISSING_CHILD, point_ids[mask], dist_sq[mask]))


def find_regions_in_radius(
    tree: RegionTree,
    points: np.ndarray,
    required_axis: np.ndarray,
    radius_sq: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (point, region) pairs from `find_leaves_in_radius`, sorted by point."""
    leaves = find_leaves_in_radius(tree, points, required_axis, radius_sq)
    n_nodes = len(tree.axis)
    pairs = [point_ids * n_nodes + tree.pool[leaf] for leaf, point_ids in leaves]
    pairs = np.sort(np.concatenate([np.empty(0, dtype=np.int64), *pairs]))
    return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], n_nodes)


def _squared_distance_to_interval(
    value: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    return np.fmax(np.maximum(low - value, value - high), 0) ** 2
