"""Maximum inner product search using a few Gaussian random projections and a chi-square stopping test.

Vectors are scaled into the unit ball and lifted onto the unit sphere one dimension higher, where a larger inner product
with a query means a smaller distance. The normal distribution is 2-stable, so the ratio of projected to original
squared distance follows a chi-square distribution. Once the next projected neighbour lies beyond a high quantile of
that distribution, relative to the current k-th best neighbour, a better one is unlikely to follow.
"""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tallymill.llm.kd_tree import KdTree

_ROUNDING_TOLERANCE = 1e-9
_ROWS_PER_LEAF = 256
# Each pass allocates one byte per (query, row) pair, which is less memory than projecting the shard's vectors needs.
_QUERIES_PER_PASS = 128

_SearchResult = tuple[np.ndarray, np.ndarray]


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute a chi-square quantile by bisection on the power series of the lower incomplete gamma function."""
    low, high = 0.0, 100.0 + 4 * dof
    shapes = dof / 2 + np.arange(2 * high)
    log_gammas = np.array([math.lgamma(shape + 1) for shape in shapes])
    while high - low > _ROUNDING_TOLERANCE:
        middle = (low + high) / 2
        cdf = np.exp(shapes * math.log(middle / 2) - middle / 2 - log_gammas).sum()
        low, high = (middle, high) if cdf < probability else (low, middle)
    return high


@dataclass(frozen=True)
class Projection:
    """A random projection matrix, the maximum norm of the indexed vectors, and the stopping test's quantile."""

    matrix: np.ndarray
    radius: float
    quantile: float

    @classmethod
    def draw(
        cls, dimension: int, radius: float, n_axes: int, confidence: float, seed: int
    ) -> "Projection":
        """Sample a projection where each true neighbour passes the stopping test with probability >= `confidence`."""
        matrix = np.random.default_rng(seed).standard_normal((dimension, n_axes))
        return cls(matrix, radius, chi_square_quantile(confidence, n_axes))

    @property
    def dimension(self) -> int:
        """The dimension of the input vectors."""
        return len(self.matrix)

    @property
    def n_coordinates(self) -> int:
        """The dimension of a projected point: the random axes plus the height on the sphere."""
        return self.matrix.shape[1] + 1

    def of_vectors(self, vectors: np.ndarray) -> np.ndarray:
        """Project indexed vectors. The height is kept as a separate axis rather than randomly projected."""
        scaled = vectors / self.radius
        heights = np.sqrt(np.maximum(1 - np.einsum("ij,ij->i", scaled, scaled), 0))
        return np.column_stack(
            [scaled @ self.matrix, heights * math.sqrt(self.quantile)]
        )

    def of_query(self, query: np.ndarray) -> np.ndarray:
        """Normalize and project a query. Its height is always zero."""
        return np.append(query / math.hypot(*query.tolist()) @ self.matrix, 0)

    def reach(self, query: np.ndarray, score: float) -> float:
        """Return the squared projected distance beyond which a vector is unlikely to score at least `score`."""
        cosine = score / self.radius / math.hypot(*query.tolist())
        return self.quantile * (max(2 - 2 * cosine, 0) + _ROUNDING_TOLERANCE)

    def just_below(self, query: np.ndarray, score: float) -> float:
        """Return a threshold slightly below `score` that allows for rounding error in the inner product."""
        return score - max(
            self.radius * math.hypot(*query.tolist()) * _ROUNDING_TOLERANCE,
            sys.float_info.min,
        )


class Shard:
    """A size-bounded subset of the indexed vectors, with a kd-tree over their projections."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, projection: Projection):
        self._ids = ids
        self._vectors = vectors
        self._projection = projection
        self._tree = KdTree(
            projection.of_vectors(vectors), (len(ids) // _ROWS_PER_LEAF).bit_length()
        )

    def search(
        self, query: np.ndarray, query_id: int, k: int, min_score: float
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the ids and scores of the approximate top `k`, and the number of vectors scored exactly.

        `min_score` is a score that `k` vectors in other shards are known to reach, which lets the search stop earlier.
        """
        top_k = np.empty(0, np.intp)
        scores = np.empty(0)
        n_verified = 0
        for rows, distances in self._tree.nearest_first(
            self._projection.of_query(query), 4 * k
        ):
            candidates = rows[distances <= self._projection.reach(query, min_score)]
            hits, hit_scores = self._verify(query, query_id, min_score, candidates)
            top_k, scores, min_score = self._leaders(
                np.append(top_k, hits), np.append(scores, hit_scores), k, min_score
            )
            n_verified += len(candidates)
            if distances.max() > self._projection.reach(query, min_score):
                break
        return self._ids[top_k], scores, n_verified

    def search_all(
        self, queries: np.ndarray, query_ids: list[int], k: int, min_scores: list[float]
    ) -> list[_SearchResult]:
        """Return the same ids and scores as `search` for each query.

        Queries with a finite minimum score have a known search radius, so their tree traversals are batched.
        """
        thresholds = np.array(
            list(map(self._projection.just_below, queries, min_scores))
        )
        unbounded = np.flatnonzero(~np.isfinite(thresholds))
        bounded = np.flatnonzero(np.isfinite(thresholds))
        results = {
            i: self.search(queries[i], query_ids[i], k, min_scores[i])[:2]
            for i in unbounded
        }
        for start in range(0, len(bounded), _QUERIES_PER_PASS):
            batch = bounded[start : start + _QUERIES_PER_PASS]
            for i, candidates in zip(
                batch, self._shortlists(queries[batch], thresholds[batch])
            ):
                results[i] = self._choose(
                    queries[i], query_ids[i], k, min_scores[i], candidates
                )
        return [results[i] for i in range(len(queries))]

    def _shortlists(
        self, queries: np.ndarray, thresholds: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Return each query's candidate rows, using one matrix product per leaf.

        A candidate must meet the query's score threshold and pass the stopping test for that threshold.
        """
        points = np.array(list(map(self._projection.of_query, queries)))
        max_distances = np.array(list(map(self._projection.reach, queries, thresholds)))
        is_candidate = np.zeros((len(queries), len(self._ids)), bool)
        for query_indices, rows, in_range in self._tree.within(points, max_distances):
            is_hit = in_range & (
                queries[query_indices] @ self._vectors[rows].T
                >= thresholds[query_indices, np.newaxis]
            )
            query_pos, row_pos = np.unravel_index(np.flatnonzero(is_hit), is_hit.shape)
            is_candidate[query_indices[query_pos], rows[row_pos]] = True
        return map(np.flatnonzero, is_candidate)

    def _choose(
        self,
        query: np.ndarray,
        query_id: int,
        k: int,
        min_score: float,
        candidates: np.ndarray,
    ) -> _SearchResult:
        """Select the top `k` candidates.

        If any of them fails the stopping test at the updated minimum score, the result depends on traversal order,
        so fall back to `search`.
        """
        top_k, scores, new_min_score = self._leaders(
            *self._verify(query, query_id, min_score, candidates), k, min_score
        )
        distances = self._tree.distances(self._projection.of_query(query), top_k)
        if distances.max(initial=0) > self._projection.reach(query, new_min_score):
            return self.search(query, query_id, k, min_score)[:2]
        return self._ids[top_k], scores

    def _verify(
        self, query: np.ndarray, query_id: int, min_score: float, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows scoring at least `min_score` and their exact scores, excluding the query's own id.

        Unlike a matrix product, `einsum` rounds identical vectors to identical scores.
        """
        scores = np.einsum("ij,j->i", self._vectors.take(rows, axis=0), query)
        is_hit = (scores >= min_score) & (self._ids[rows] != query_id)
        return rows[is_hit], scores[is_hit]

    def _leaders(
        self, rows: np.ndarray, scores: np.ndarray, k: int, min_score: float
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Return the top `k` rows in rank order, their scores, and the updated minimum score."""
        top_k = np.lexsort((self._ids[rows], -scores))[:k]
        return (
            rows[top_k],
            scores[top_k],
            scores[top_k[-1]] if len(top_k) == k else min_score,
        )
