"""Per-task exact k-NN search: compare the queries routed to a cell with that cell's candidates."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fitwright.operators.blocks import vectors_to_matrix
from fitwright.operators.neighbours.cells import KDTree

LEAF_POINTS = 160
_QUERY_BATCH_SIZE = 8192
_QUERIES_PER_MATMUL = 256

RESULT_SCHEMA = """
    point_id bigint, point array<double>, fold int, radius double,
    found array<struct<neighbour_id: bigint, label: int, weight: bigint, squared_distance: double>>
"""


def search_cell(
    queries: pa.Table, candidates: pa.Table, k: int, tolerance: float
) -> pa.Table:
    """Return each query with its tightened search radius and, in `found`, the candidates within it."""
    if not (queries.num_rows and candidates.num_rows):
        return _build_result_table(
            queries,
            candidates,
            np.empty(0, int),
            np.empty(0, int),
            np.empty(0),
            queries["radius"],
        )
    points = vectors_to_matrix(candidates["point"])
    tree = KDTree.fit(points, max(1, len(points) // LEAF_POINTS).bit_length() - 1)
    folds = candidates["fold"].to_numpy()
    rows_by_leaf = dict(_group_by_leaf(np.arange(len(points)), tree.home(points)))
    cell_index = _CellIndex(points, np.where(folds == 0, -1, folds), tree, rows_by_leaf)

    # Nearby queries visit the same leaves, so sort by leaf to put them in the same batch.
    queries = queries.take(np.argsort(tree.home(vectors_to_matrix(queries["point"]))))
    results = []
    for start in range(0, queries.num_rows, _QUERY_BATCH_SIZE):
        batch = queries.slice(start, _QUERY_BATCH_SIZE)
        results.append(
            _build_result_table(
                batch, candidates, *_BatchSearch(batch, cell_index, k, tolerance).run()
            )
        )
    return pa.concat_tables(results)


def _build_result_table(
    queries: pa.Table,
    candidates: pa.Table,
    query_idx: np.ndarray,
    candidate_idx: np.ndarray,
    squared_distances: np.ndarray,
    radius: np.ndarray,
) -> pa.Table:
    matches = candidates.select(["point_id", "label", "weight"]).take(candidate_idx)
    neighbours = pa.StructArray.from_arrays(
        [*(column.combine_chunks() for column in matches.columns), squared_distances],
        ["neighbour_id", "label", "weight", "squared_distance"],
    )
    offsets = np.searchsorted(query_idx, np.arange(queries.num_rows + 1)).astype(
        np.int32
    )
    query_columns = {name: queries[name] for name in ("point_id", "point", "fold")}
    return pa.table(
        {
            **query_columns,
            "radius": radius,
            "found": pa.ListArray.from_arrays(offsets, neighbours),
        }
    )


class _CellIndex(NamedTuple):
    """A k-d tree index over a cell's candidates. `closed_to` is the query fold excluded from matching each one."""

    candidates: np.ndarray
    closed_to: np.ndarray
    leaves: KDTree
    members: dict[int, np.ndarray]


class _BatchSearch:
    """k-NN search for one batch of queries. A query's radius is always an upper bound on its k-th distance.

    Pairs are shortlisted using fast matrix products, with lower and upper bounds on each squared
    distance to allow for rounding error. Exact distances are computed only for pairs that survive pruning.
    """

    def __init__(self, queries: pa.Table, cell: _CellIndex, k: int, tolerance: float):
        self.k, self.tolerance = k, tolerance
        self.queries = vectors_to_matrix(queries["point"])
        self.query_folds = queries["fold"].to_numpy()
        self.radius = queries["radius"].to_numpy().copy()
        self.candidates, self.closed_to, self.leaves, self.members = cell
        self.pairs = [(np.empty(0, int), np.empty(0, int), np.empty(0), np.empty(0))]

    def run(self) -> tuple[np.ndarray, ...]:
        """Return the matches' query indices, candidate indices and squared distances, sorted by query, and the radii."""
        self._visit(np.arange(len(self.queries)), self.leaves.home(self.queries))
        query_rows, leaf_ids, min_distances = self.leaves.others_within(
            self.queries, self.radius + self.tolerance
        )
        # Search the nearest leaves first: they shrink the radius enough to prune most of the others.
        is_near = min_distances < self.radius[query_rows] / 3
        self._visit(query_rows[is_near], leaf_ids[is_near])
        self._narrow()
        remaining = ~is_near & (
            min_distances <= self.radius[query_rows] + self.tolerance
        )
        self._visit(query_rows[remaining], leaf_ids[remaining])
        query_idx, candidate_idx, _ = self._narrow()

        query_idx, candidate_idx = np.divmod(
            np.sort(query_idx * len(self.candidates) + candidate_idx),
            len(self.candidates),
        )
        squared_distances = _squared_norms(
            self.queries[query_idx] - self.candidates[candidate_idx]
        )
        self.pairs = [(query_idx, candidate_idx, squared_distances, squared_distances)]
        return *self._narrow(), self.radius

    def _visit(self, rows: np.ndarray, leaf_ids: np.ndarray) -> None:
        for leaf_id, query_rows in _group_by_leaf(rows, leaf_ids):
            if (candidate_rows := self.members.get(leaf_id)) is not None:
                origin = self.candidates[candidate_rows[0]]
                centred = self.candidates[candidate_rows] - origin
                factors = np.vstack([-2 * centred.T, _squared_norms(centred)])
                for start in range(0, len(query_rows), _QUERIES_PER_MATMUL):
                    self._compare(
                        query_rows[start : start + _QUERIES_PER_MATMUL],
                        candidate_rows,
                        origin,
                        factors,
                    )

    def _compare(
        self,
        rows: np.ndarray,
        candidate_rows: np.ndarray,
        origin: np.ndarray,
        factors: np.ndarray,
    ) -> None:
        """Shortlist pairs using |q - c|^2 = |q|^2 + (|c|^2 - 2 q.c). The second term is one matmul with `factors`."""
        centred = self.queries[rows] - origin
        squared_norms = _squared_norms(centred)
        error_bound = 1e-14 * len(factors) * (squared_norms + factors[-1].max())
        products = np.column_stack([centred, np.ones(len(rows))]) @ factors

        def within_radius() -> np.ndarray:
            return (
                products
                <= (
                    (self.radius[rows] + self.tolerance) ** 2
                    - squared_norms
                    + error_bound
                )[:, np.newaxis]
            )

        is_close = within_radius()
        if np.count_nonzero(is_close) > self.k * len(rows):
            products[
                self.query_folds[rows, np.newaxis] == self.closed_to[candidate_rows]
            ] = np.inf
            kth_product = np.partition(products, self.k - 1, axis=1)[:, self.k - 1]
            self.radius[rows] = np.fmin(
                self.radius[rows], np.sqrt(kth_product + squared_norms + error_bound)
            )
            is_close = within_radius()

        row, col = np.divmod(np.flatnonzero(is_close), len(candidate_rows))
        is_allowed = self.query_folds[rows][row] != self.closed_to[candidate_rows][col]
        row, col = row[is_allowed], col[is_allowed]
        approx_squared = products[row, col] + squared_norms[row]
        self.pairs.append(
            (
                rows[row],
                candidate_rows[col],
                approx_squared - error_bound[row],
                approx_squared + error_bound[row],
            )
        )

    def _narrow(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tighten each radius to the k-th smallest upper bound so far, and prune pairs provably outside it."""
        query_idx, candidate_idx, lower, upper = map(np.concatenate, zip(*self.pairs))
        # Pack the query index and the bound's high 32 bits (plus one, to round up) so one integer sort orders by both.
        sort_keys = np.sort(query_idx << 32 | (np.abs(upper).view(np.int64) >> 32) + 1)
        counts = np.bincount(query_idx, minlength=len(self.queries))
        has_k = counts >= self.k
        kth_bound = (
            sort_keys[(counts.cumsum() - counts)[has_k] + self.k - 1] << 32
        ).view(np.float64)
        self.radius[has_k] = np.fmin(self.radius[has_k], np.sqrt(kth_bound))
        keep_idx = np.flatnonzero(
            lower <= ((self.radius + self.tolerance) ** 2 * (1 + 1e-15))[query_idx]
        )
        self.pairs = [
            (
                query_idx[keep_idx],
                candidate_idx[keep_idx],
                lower[keep_idx],
                upper[keep_idx],
            )
        ]
        return self.pairs[0][:3]


def _squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", matrix, matrix)


def _group_by_leaf(
    rows: np.ndarray, leaf_ids: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(leaf_ids)
    unique_ids, starts = np.unique(leaf_ids[order], return_index=True)
    return zip(unique_ids.tolist(), np.split(rows[order], starts[1:]))
