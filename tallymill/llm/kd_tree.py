"""A balanced kd-tree for incremental nearest-neighbour search and radius queries."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np


class SpacePartition:
    """An axis-aligned binary space partition. `cuts` holds the split axis and threshold of each node, by level."""

    def __init__(
        self, n_dims: int, cuts: Iterable[tuple[Sequence[int], Sequence[float]]] = ()
    ):
        self.cuts: list[tuple[np.ndarray, np.ndarray]] = []
        self._low = np.full((1, n_dims), -np.inf)
        self._high = np.full((1, n_dims), np.inf)
        for axes, thresholds in cuts:
            self._cut(np.array(axes), np.array(thresholds))

    def _cut(self, axes: np.ndarray, thresholds: np.ndarray) -> None:
        self.cuts.append((axes, thresholds))
        left_children = 2 * np.arange(len(axes))
        self._low, self._high = self._low.repeat(2, axis=0), self._high.repeat(
            2, axis=0
        )
        self._high[left_children, axes] = self._low[left_children + 1, axes] = (
            thresholds
        )

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf containing each point. The leaves cover the entire space."""
        leaves = np.zeros(len(points), np.int32)
        for axes, thresholds in self.cuts:
            leaves = 2 * leaves + (
                points[np.arange(len(points)), axes[leaves]] >= thresholds[leaves]
            )
        return leaves

    def gaps(self, point: np.ndarray) -> np.ndarray:
        """Return the squared distance from a point to each leaf's bounding box."""
        return np.square(np.clip(point, self._low, self._high) - point).sum(axis=1)


class KdTree(SpacePartition):
    """A kd-tree with up to `depth` levels of splits, each at the median of the node's highest-variance axis."""

    def __init__(self, points: np.ndarray, depth: int):
        super().__init__(points.shape[1])
        self._points = points
        self._leaves = [np.arange(len(points))]
        for _ in range(min(depth, len(points).bit_length() - 1)):
            self._halve_leaves()

    def _halve_leaves(self) -> None:
        axes = np.array(
            [self._points[rows].var(axis=0).argmax() for rows in self._leaves]
        )
        sorted_leaves = [
            rows[np.argsort(self._points[rows, axis])]
            for rows, axis in zip(self._leaves, axes)
        ]
        self._leaves = [
            child for rows in sorted_leaves for child in np.array_split(rows, 2)
        ]
        self._cut(axes, self._points[[rows[0] for rows in self._leaves[1::2]], axes])

    def boxes(self) -> SpacePartition:
        """Return the tree's space partition without its points."""
        return SpacePartition(self._points.shape[1], self.cuts)

    def distances(self, point: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the squared distance from a point to each of the given rows."""
        offsets = self._points.take(rows, axis=0)
        offsets -= point
        return np.einsum("ij,ij->i", offsets, offsets)

    def nearest_first(
        self, point: np.ndarray, batch_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of row indices and squared distances, nearest batch first, doubling `batch_size` each time.

        Leaves are scanned only while an unvisited leaf could contain a point in the next batch.
        """
        lower_bounds = self.gaps(point)
        unvisited, step = np.argsort(lower_bounds), 1
        rows = np.empty(0, np.intp)
        distances = np.empty(0)
        while len(unvisited) or len(rows):
            while (
                len(unvisited)
                and np.count_nonzero(distances <= lower_bounds[unvisited[0]])
                < batch_size
            ):
                new_rows = np.concatenate(
                    [self._leaves[leaf] for leaf in unvisited[:step].tolist()]
                )
                rows = np.append(rows, new_rows)
                distances = np.append(distances, self.distances(point, new_rows))
                unvisited, step = unvisited[step:], 2 * step
            order = np.argpartition(distances, min(batch_size, len(rows)) - 1)
            rows, distances = rows[order], distances[order]
            yield rows[:batch_size], distances[:batch_size]
            rows = rows[batch_size:]
            distances = distances[batch_size:]
            batch_size = 2 * batch_size

    def within(
        self, points: np.ndarray, sq_radii: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Run a radius search, yielding query indices, matched row indices and a query-by-row match mask per leaf.

        `sq_radii` holds each query's squared radius. Each leaf is scanned once, only for queries in range of its box.
        """
        overlaps = np.array(list(map(self.gaps, points))) <= sq_radii[:, np.newaxis]
        sq_norms = np.square(points).sum(axis=1, keepdims=True)
        for leaf in np.flatnonzero(overlaps.any(axis=0)).tolist():
            query_idx = np.flatnonzero(overlaps[:, leaf])
            rows = self._leaves[leaf]
            leaf_points = self._points.take(rows, axis=0)
            distances = (
                sq_norms[query_idx]
                - 2 * points[query_idx] @ leaf_points.T
                + np.square(leaf_points).sum(axis=1)
            )
            in_radius = distances <= sq_radii[query_idx, np.newaxis]
            has_match = in_radius.any(axis=0)
            yield query_idx, rows[has_match], in_radius.compress(has_match, axis=1)
