"""Exact maximum inner-product search in a ball tree (Ram and Gray, 2012).

Scores within a ball are bounded above by ``dot(query, centre) + norm(query) * radius``. Each query
visits the child with the higher bound first, and prunes any ball whose bound cannot beat its
current k-th result. Queries that reach the same ball together are processed as one matrix.
"""

from dataclasses import dataclass

import numpy as np

NO_SCORE = -np.iinfo(np.int64).max
NO_ID = np.iinfo(np.int64).max

# Bounds are computed in floating point, so pad them by well over the rounding error.
_BOUND_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Ball:
    centre: np.ndarray
    radius: float
    smallest_id: int
    members: np.ndarray
    children: tuple["Ball", ...]


class BallTree:
    """A ball tree over integer points with distinct ids. Squared norms must fit in 63 bits."""

    def __init__(self, points: np.ndarray, ids: np.ndarray, leaf_size: int = 128):
        self.points = points
        self.ids = ids
        self._leaf_size = leaf_size
        self.floats = points.astype(np.float64)
        self.root = self._ball(np.argsort(ids))

    def _ball(self, members: np.ndarray) -> Ball:
        """Build a subtree, splitting at the median along the line through two distant members."""
        points = self.floats[members]
        centre = points.mean(axis=0)
        distances = np.linalg.norm(points - centre, axis=1)
        children = ()
        if len(members) > self._leaf_size:
            left_pivot = points[distances.argmax()]
            right_pivot = points[np.linalg.norm(points - left_pivot, axis=1).argmax()]
            sorted_members = members[
                np.argsort(points @ (right_pivot - left_pivot), kind="stable")
            ]
            children = tuple(map(self._ball, np.array_split(sorted_members, 2)))
        radius = distances.max() + _BOUND_TOLERANCE * (
            distances.max() + np.linalg.norm(centre)
        )
        return Ball(centre, radius, self.ids[members].min(), members, children)


class TopKSearch:
    """Find the top ``k`` points in a tree for each query, breaking score ties by smaller id.

    ``thresholds`` holds the score and id of each query's k-th result from earlier searches. Only
    points that beat the threshold are returned, excluding the point with the query's own id.
    """

    def __init__(
        self,
        tree: BallTree,
        queries: np.ndarray,
        query_ids: np.ndarray,
        thresholds: np.ndarray,
        k: int,
    ):
        self._tree = tree
        self._queries = queries
        self._own_ids = query_ids
        self._floors = thresholds
        self._floats = queries.astype(np.float64)
        self._lengths = np.linalg.norm(self._floats, axis=1)
        self._scores, self._ids = (
            np.repeat(column[:, None], k, axis=1) for column in thresholds.T
        )
        max_point_norm = np.linalg.norm(tree.floats, axis=1).max()
        self._floats_are_exact = self._lengths.max() * max_point_norm < 2.0**52
        self.scored_pairs = 0
        all_rows = np.arange(len(queries))
        self._visit(tree.root, all_rows, self._bounds(tree.root, all_rows))

    def results(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ids, point ids and scores of all matches."""
        is_new = (self._scores != self._floors[:, :1]) | (
            self._ids != self._floors[:, 1:]
        )
        return (
            self._own_ids[np.nonzero(is_new)[0]],
            self._ids[is_new],
            self._scores[is_new],
        )

    def _bounds(self, ball: Ball, rows: np.ndarray) -> np.ndarray:
        return self._floats[rows] @ ball.centre + self._lengths[rows] * ball.radius

    def _visit(self, ball: Ball, rows: np.ndarray, bounds: np.ndarray) -> None:
        max_scores = np.floor(bounds)
        kth_scores = self._scores[rows, -1]
        rows = rows[
            (max_scores > kth_scores)
            | ((max_scores == kth_scores) & (ball.smallest_id < self._ids[rows, -1]))
        ]
        if len(rows) and ball.children:
            left, right = ball.children
            left_bounds = self._bounds(left, rows)
            right_bounds = self._bounds(right, rows)
            left_first = left_bounds >= right_bounds
            self._visit(left, rows[left_first], left_bounds[left_first])
            self._visit(right, rows, right_bounds)
            self._visit(left, rows[~left_first], left_bounds[~left_first])
        elif len(rows):
            self._scan(ball.members, rows)

    def _scan(self, members: np.ndarray, rows: np.ndarray) -> None:
        if self._floats_are_exact:
            scores = (self._floats[rows] @ self._tree.floats[members].T).astype(
                np.int64
            )
        else:
            scores = self._queries[rows] @ self._tree.points[members].T
        self.scored_pairs += scores.size
        ids = self._tree.ids[members]
        kth_scores = self._scores[rows, -1:]
        beats_kth = (scores > kth_scores) | (
            (scores == kth_scores) & (ids < self._ids[rows, -1:])
        )
        row_idx, member_idx = np.nonzero(beats_kth & (ids != self._own_ids[rows, None]))
        self._offer(rows[row_idx], scores[row_idx, member_idx], ids[member_idx])

    def _offer(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        updated_rows = np.unique(rows)
        k = self._scores.shape[1]
        rows = np.concatenate([rows, np.repeat(updated_rows, k)])
        scores = np.concatenate([scores, self._scores[updated_rows].ravel()])
        ids = np.concatenate([ids, self._ids[updated_rows].ravel()])
        order = np.lexsort((ids, -scores, rows))
        top_k_idx = order[
            np.searchsorted(rows[order], updated_rows)[:, None] + np.arange(k)
        ]
        self._scores[updated_rows], self._ids[updated_rows] = (
            scores[top_k_idx],
            ids[top_k_idx],
        )
