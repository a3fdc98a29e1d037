"""Nearest-donor search within one tile of the k-nearest-neighbour join.

A query (or probe) is a row to impute. A target (or gap) is one of its values that needs donors.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from basketcast.kernels.arrays import sparse_flatnonzero, rank_within_groups, to_matrix

# Indicators are bit-packed into doubles, which can represent this many bits exactly.
FLAGS_PER_WORD = 48

# Distances are considered equal if they match when rounded to nine decimal places.
DISTANCE_SCALE = 1e9

EMPTY_SEARCH_RESULT = (np.empty(0, dtype=np.intp),) * 3 + (np.empty(0),)

_PAIRS_PER_CHUNK = 1 << 18
_QUERIES_PER_CHUNK = 2048

# Shortlisted pairs are buffered up to this many values, then evaluated exactly in one batch.
_VALUES_PER_CHUNK = 1 << 17

# float32 limits: the clipping threshold that keeps squares finite, and the relative error.
_MAX_VALUE = 1e16
_EPSILON = float(np.finfo(np.float32).eps)


class PointLayout(NamedTuple):
    """Layout of a point: its group's hash, the numeric values, then the packed indicators."""

    n_numeric: int
    n_flags: int

    @property
    def width(self) -> int:
        """Length of a packed point."""
        return 1 + self.n_numeric + -(-self.n_flags // FLAGS_PER_WORD)

    def axes(self, points: pa.ChunkedArray, hidden: int | None = None) -> np.ndarray:
        """Copy the coordinates used for spatial partitioning, with the `hidden` column as NaN."""
        axes = to_matrix(points, self.width)[:, : 1 + self.n_numeric].copy()
        if hidden is not None:
            axes[:, 1 + hidden] = np.nan
        return axes

    def unpack(self, points: np.ndarray) -> np.ndarray:
        """Unpack points into one column per numeric value and per indicator."""
        numeric, words = np.split(points[:, 1:], [self.n_numeric], axis=1)
        parts = [numeric]
        for word, flag_offset in zip(words.T, range(0, self.n_flags, FLAGS_PER_WORD)):
            word_bytes = word.astype("<u8").view(np.uint8).reshape(-1, 8)
            n_bits = min(self.n_flags - flag_offset, FLAGS_PER_WORD)
            parts.append(
                np.unpackbits(word_bytes, axis=1, count=n_bits, bitorder="little")
            )
        return np.hstack(parts)


def paired_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise Euclidean distances, ignoring NaNs and rescaling to the full width."""
    differences = left - right
    missing = np.isnan(differences)
    differences[missing] = 0
    n_shared = left.shape[1] - np.count_nonzero(missing, axis=1)
    return np.sqrt(
        left.shape[1] / n_shared * np.einsum("ij,ij->i", differences, differences)
    )


def max_mean_squared_diff(distance: np.ndarray, n_columns: int) -> np.ndarray:
    """Return the maximum mean squared difference for a donor within `distance`, including ties."""
    return (distance * (1 + 1e-12) + 2 / DISTANCE_SCALE) ** 2 / n_columns


def _column_bitmask(flags: np.ndarray) -> np.ndarray:
    """Reduce each row of flags to a 32-bit mask. Rows with the same column set share a bit."""
    bits = np.uint32(1) << np.arange(flags.shape[1], dtype=np.uint32) % 32
    return np.bitwise_or.reduce(flags * bits, axis=1)


class QueryBatch:
    """Unpacked query points that track the `k` nearest donors per target across donor cells.

    `bounds` holds an inclusive upper distance bound for each target of each query, and -1 in
    columns that need no donor. It is tightened in place as donors are found. `nullable` marks the
    columns in which donors may have missing values. A query never matches the donor whose id is
    its entry in `own_ids`.
    """

    def __init__(
        self,
        points: np.ndarray,
        own_ids: np.ndarray | None,
        nullable: np.ndarray,
        bounds: np.ndarray,
        k: int,
    ):
        self.points = points
        self.own_ids = own_ids
        self.bounds = bounds
        self.k = k
        self.gappy = nullable | np.isnan(points).any(axis=0)
        sample = np.sort(points[:: len(points) // 64 + 1], axis=0)
        median_idx = np.count_nonzero(~np.isnan(sample), axis=0) // 2
        self.centre = np.nan_to_num(sample[median_idx, np.arange(points.shape[1])])
        squares, mask, values = self._terms(points)
        self.left = np.hstack([squares, mask, -2 * values])
        self.counted = mask
        self.counted[:, -1] = np.count_nonzero(~self.gappy)

        self.gap_probe, self.gap_column = np.nonzero(bounds >= 0)
        self.needs = _column_bitmask(bounds >= 0)
        self.first_gap = self.gap_probe.searchsorted(np.arange(len(points) + 1))
        self.ticks = np.rint(bounds[self.gap_probe, self.gap_column] * DISTANCE_SCALE)
        self.shortlist, self.n_listed = [], 0
        self.found = [EMPTY_SEARCH_RESULT[1:]]
        self.n_new = 0
        self.tighten()

    def meet(
        self,
        query_rows: np.ndarray,
        donors: np.ndarray,
        ranks: np.ndarray,
        ids: np.ndarray,
    ) -> None:
        """Compare `query_rows` against a cell of donors. `ranks` identify donors and break ties.

        A matrix product finds all pairs that may be within the bound. It is imprecise near zero,
        so it is only used to shortlist pairs for the exact distance computation.
        """
        squares, mask, values = self._terms(donors)
        right = np.vstack([mask.T, squares.T, values.T])
        missing = np.isnan(donors[:, : self.bounds.shape[1]].T)
        imputable = ~missing.all(axis=1)
        donor_bitmasks = _column_bitmask(~missing.T)
        chunk_size = min(max(_PAIRS_PER_CHUNK // len(donors), 32), _QUERIES_PER_CHUNK)
        for start in range(0, len(query_rows), chunk_size):
            rows = query_rows[start : start + chunk_size]
            if imputable.all():
                left = self.limited.take(rows, axis=0)
            else:
                left = self._limited(
                    rows, np.where(imputable, self.bounds[rows], -1).max(axis=1)
                )
            in_radius = left @ right < 0
            if np.count_nonzero(in_radius) > 2 * self.k * len(rows):
                in_radius &= self.needs[rows, None] & donor_bitmasks != 0
                counts = in_radius.view(np.uint8).sum(axis=1, dtype=np.uint32)
                dense_idx = np.flatnonzero(counts > 2 * self.k)
                radius = self._reach_in_cell(
                    rows[dense_idx], right, donors, missing, ids
                )
                in_radius[dense_idx] &= (
                    self._limited(rows[dense_idx], radius) @ right < 0
                )
            row_idx, donor_idx = np.divmod(sparse_flatnonzero(in_radius), len(donors))
            query_idx = rows[row_idx]
            if self.own_ids is not None:
                not_self = self.own_ids[query_idx] != ids[donor_idx]
                query_idx = query_idx[not_self]
                donor_idx = donor_idx[not_self]
            self.shortlist.append(
                (query_idx, ranks[donor_idx], donors.take(donor_idx, axis=0))
            )
            self.n_listed += len(query_idx)
            if self.n_listed * donors.shape[1] > _VALUES_PER_CHUNK:
                self._measure()
            if self.n_new > self.k * len(self.ticks):
                self.tighten()

    def tighten(self) -> None:
        """Prune candidates outside the top k, and tighten the bounds and search radii (`reach`)."""
        self._measure()
        target_idx, rank, distance = map(np.concatenate, zip(*self.found))
        # Integer keys sort fastest: pack the target index, then the distance rounded up to float32.
        with np.errstate(over="ignore"):
            rounded_up = np.nextafter(distance.astype(np.float32), np.float32(np.inf))
        keys = np.sort(target_idx << 32 | rounded_up.view(np.int32))
        counts = np.bincount(target_idx, minlength=len(self.ticks))
        full_idx = np.flatnonzero(counts >= self.k)
        kth_distance = (
            keys[(counts.cumsum() - counts)[full_idx] + self.k - 1]
            .astype(np.int32)
            .view(np.float32)
        )
        bound_idx = self.gap_probe[full_idx], self.gap_column[full_idx]
        self.bounds[bound_idx] = np.minimum(self.bounds[bound_idx], kth_distance)
        self.ticks[full_idx] = np.rint(self.bounds[bound_idx] * DISTANCE_SCALE)
        valid_idx = np.flatnonzero(
            np.rint(distance * DISTANCE_SCALE) <= self.ticks[target_idx]
        )
        self.found, self.n_new = [
            (target_idx[valid_idx], rank[valid_idx], distance[valid_idx])
        ], 0
        if len(valid_idx) > 2 * self.k * len(self.ticks):
            self._break_ties()
        self.reach = self.bounds.max(axis=1)
        self.limited = self._limited(np.arange(len(self.points)), self.reach)

    def nearest(self) -> tuple[np.ndarray, ...]:
        """Return each target's nearest donors, sorted, as (query row, column, rank, distance)."""
        self.tighten()
        self._break_ties()
        ((target_idx, rank, distance),) = self.found
        return self.gap_probe[target_idx], self.gap_column[target_idx], rank, distance

    def _break_ties(self) -> None:
        ((target_idx, rank, distance),) = self.found
        order = np.lexsort((rank, np.rint(distance * DISTANCE_SCALE), target_idx))
        position = rank_within_groups(target_idx[order])
        kth = order[position == self.k - 1]
        top_k = order[position < self.k]
        self.bounds[
            self.gap_probe[target_idx[kth]], self.gap_column[target_idx[kth]]
        ] = distance[kth]
        self.found = [(target_idx[top_k], rank[top_k], distance[top_k])]

    def _measure(self) -> None:
        """Compute exact shortlist distances and record candidates within each target's bound."""
        if not self.shortlist:
            return
        query_idx, rank, donors = map(np.concatenate, zip(*self.shortlist))
        self.shortlist, self.n_listed = [], 0
        distance = paired_distances(self.points.take(query_idx, axis=0), donors)
        offsets = self.first_gap[query_idx]
        n_targets = self.first_gap[query_idx + 1] - offsets
        pair_idx = np.arange(len(query_idx)).repeat(n_targets)
        target_idx = (offsets + n_targets - n_targets.cumsum())[pair_idx] + np.arange(
            len(pair_idx)
        )
        within_bound = (
            np.rint(distance * DISTANCE_SCALE)[pair_idx] <= self.ticks[target_idx]
        )
        valid_idx = np.flatnonzero(
            within_bound & ~np.isnan(donors[pair_idx, self.gap_column[target_idx]])
        )
        self.found.append(
            (
                target_idx[valid_idx],
                rank[pair_idx[valid_idx]],
                distance[pair_idx[valid_idx]],
            )
        )
        self.n_new += len(valid_idx)

    def _reach_in_cell(
        self,
        rows: np.ndarray,
        right: np.ndarray,
        donors: np.ndarray,
        missing: np.ndarray,
        ids: np.ndarray,
    ) -> np.ndarray:
        """Bound each query's search radius using its approximate k nearest donors in the cell.

        A donor is eligible only if it has values for all of the query's targets that this cell can
        impute. The radius is infinite if fewer than k donors are eligible.
        """
        k = self.k
        present_counts = self.counted.take(rows, axis=0)
        with np.errstate(invalid="ignore"):
            estimate = self.left.take(rows, axis=0) @ right
            estimate /= present_counts @ right[: present_counts.shape[1]]
        targets = (self.bounds[rows] >= 0) & ~missing.all(axis=1)
        ineligible = (
            targets.astype(np.float32) @ missing.astype(np.float32) > 0
        ) | np.isnan(estimate)
        if self.own_ids is not None:
            ineligible |= self.own_ids[rows, None] == ids
        estimate[ineligible] = np.inf
        top_k = np.argpartition(estimate, k - 1, axis=1)[:, :k]
        has_k_donors = np.take_along_axis(estimate, top_k, axis=1).max(axis=1) < np.inf
        pairs = (
            self.points[rows[has_k_donors].repeat(k)],
            donors[top_k[has_k_donors].ravel()],
        )
        radius = np.full(len(rows), np.inf)
        radius[has_k_donors] = paired_distances(*pairs).reshape(-1, k).max(axis=1)
        return radius

    def _limited(self, rows: np.ndarray, reach: np.ndarray) -> np.ndarray:
        """Return query terms whose product with a donor's is negative if it may be within `reach`.

        The product is the sum of squared differences minus the limit times the number of shared
        columns. It is 0 for a pair with no shared columns.
        """
        width = self.points.shape[1]
        limit = max_mean_squared_diff(np.maximum(reach, 0), width) * (
            1 + 8 * _EPSILON * (width + 2)
        )
        limit = np.where(reach < 0, 0, np.minimum(limit, 10 * _MAX_VALUE**2)).astype(
            np.float32
        )
        left = self.left.take(rows, axis=0)
        present_counts = self.counted.take(rows, axis=0)
        left[:, : present_counts.shape[1]] -= limit[:, None] * present_counts
        left[reach < 0] = 0
        return left

    def _terms(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        present, nullable = ~np.isnan(points), self.gappy
        values = np.where(present, points - self.centre, 0).clip(
            -_MAX_VALUE, _MAX_VALUE
        )
        values = values.astype(np.float32)
        # Non-nullable columns share one entry for their summed squares and one for their presence.
        squares = values**2 * np.float32(1 - 8 * _EPSILON * (points.shape[1] + 2))
        squares = np.column_stack(
            [squares[:, nullable], squares[:, ~nullable].sum(axis=1)]
        )
        mask = np.column_stack(
            [present[:, nullable], np.ones(len(points), dtype=np.float32)]
        )
        return np.ascontiguousarray(squares), np.ascontiguousarray(mask), values
