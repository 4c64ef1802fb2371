"""A flat neighbour graph over the unit vectors of one shard (Vamana; Subramanya et al., 2019).

Nodes are inserted in batches of increasing size. Each node is searched for in the current graph,
and its neighbours are selected from the search path by robust pruning: a candidate is dropped if it
is much closer to an already selected neighbour than to the node. The remaining edges point in
diverse directions, so a greedy search reaches any region in few hops.

Rows of ``edges`` are padded with the node count, which is the sentinel for "no node".
"""

from functools import cached_property

import numpy as np

from orgpulse.llm.arrays import (
    counts_to_parent_indices,
    concat_ranges,
    find_run_offsets,
)

_ALPHAS = (1.0, 1.2)
_BATCH_SIZE = 256
_NUM_MEDOIDS = 32
# Single-precision squared distances below this are noise and must not trigger pruning.
_RESOLUTION = 1e-6


def fit_centroids(
    points: np.ndarray, num_clusters: int, num_iterations: int = 4
) -> np.ndarray:
    """Fit centroids with a few k-means iterations, initialized from the first points."""
    centroids = points[:num_clusters].copy()
    for _ in range(num_iterations):
        nearest = score_centroids(points, centroids).argmax(axis=1)
        membership = (nearest == np.arange(len(centroids))[:, None]).astype(
            points.dtype
        )
        sizes = membership.sum(axis=1, keepdims=True)
        np.divide(membership @ points, sizes, out=centroids, where=sizes > 0)
    return centroids


def score_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return ``-distance**2 / 2`` for each point and centroid, up to a per-point constant."""
    return points @ centroids.T - (centroids**2).sum(axis=1) / 2


class FlatGraph:
    """A Vamana graph. Shuffle ``vectors`` first, since their order is the insertion order."""

    def __init__(self, vectors: np.ndarray, edges: np.ndarray):
        self.none = len(vectors)
        self.vectors = np.vstack([vectors, np.zeros(vectors.shape[1])]).astype(
            np.float32
        )
        self.edges = edges
        centroids = fit_centroids(vectors, _NUM_MEDOIDS)
        self.medoids = np.unique((vectors @ centroids.T).argmax(axis=0))

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> "FlatGraph":
        """Build a graph with ``degree`` selected edges per node and up to as many reverse edges."""
        graph = cls(vectors, np.full((len(vectors), 2 * degree), len(vectors)))
        graph._connect(
            graph.medoids, np.tile(graph.medoids, (len(graph.medoids), 1)), degree
        )
        pending = np.setdiff1d(np.arange(len(vectors)), graph.medoids)
        batch_size = _NUM_MEDOIDS
        while len(pending):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = min(2 * batch_size, _BATCH_SIZE)
            entry_points = np.tile(graph.medoids, (len(batch), 1))
            graph._connect(
                batch,
                graph.greedy_paths(graph.vectors[batch], entry_points, beam),
                degree,
            )
        return graph

    def greedy_paths(
        self, queries: np.ndarray, entry_points: np.ndarray, beam: int
    ) -> np.ndarray:
        """Return the nodes expanded by each query's beam search, including the top ``beam`` seen.

        Each step expands the best unexpanded node in the beam.
        """
        seen = np.zeros((len(queries), self.none + 1), bool)
        seen[:, self.none] = True
        unexpanded = np.full((len(queries), beam), self.none)
        scores = np.full((len(queries), beam), -np.inf, np.float32)
        rows = np.arange(len(queries))
        candidates = entry_points
        paths = []
        while len(rows):
            is_new = ~seen[rows[:, None], candidates]
            seen[rows[:, None], candidates] = True
            new_scores = np.full(candidates.shape, -np.inf, np.float32)
            query_vectors = queries[rows[np.nonzero(is_new)[0]]]
            new_scores[is_new] = np.einsum(
                "nd,nd->n", query_vectors, self.vectors[candidates[is_new]]
            )
            all_scores = np.hstack([scores[rows], new_scores])
            all_nodes = np.hstack(
                [unexpanded[rows], np.where(is_new, candidates, self.none)]
            )
            top_idx = np.argsort(-all_scores, axis=1, kind="stable")[:, :beam]
            scores[rows] = np.take_along_axis(all_scores, top_idx, axis=1)
            unexpanded[rows] = np.take_along_axis(all_nodes, top_idx, axis=1)

            slots = (unexpanded[rows] != self.none).argmax(axis=1)
            paths.append(np.full(len(queries), self.none))
            paths[-1][rows], unexpanded[rows, slots] = (
                unexpanded[rows, slots],
                self.none,
            )
            rows = rows[paths[-1][rows] != self.none]
            candidates = self.edges[paths[-1][rows]]
        return np.column_stack(paths)

    def range_search(
        self, queries: np.ndarray, query_nodes: np.ndarray, min_cosine: float, beam: int
    ) -> np.ndarray:
        """Return a query-by-node mask of the nodes found in range; it may include false positives.

        The greedy search starts at the medoids, and at the query's own node if it has one. Matches
        are then expanded along edges in both directions until no new node is in range.
        """
        queries = queries.astype(np.float32)
        min_cosine = min_cosine - 100 * _RESOLUTION
        entry_points = np.column_stack(
            [np.tile(self.medoids, (len(queries), 1)), query_nodes]
        )
        paths = self.greedy_paths(queries, entry_points, beam)
        matches = np.zeros((len(queries), self.none + 1), bool)
        np.put_along_axis(
            matches, paths, self.cosines(queries, paths) >= min_cosine, axis=1
        )
        matches = matches[:, : self.none]
        frontier = matches.copy()
        while len(rows := np.flatnonzero(frontier.any(axis=1))):
            sources = np.flatnonzero(frontier[rows].any(axis=0))
            targets = np.flatnonzero(self._adjacent[sources].any(axis=0))
            adjacency = self._adjacent[np.ix_(sources, targets)].astype(np.float32)
            reached = frontier[np.ix_(rows, sources)].astype(np.float32) @ adjacency > 0
            in_range = queries[rows] @ self.vectors[targets].T >= min_cosine
            frontier[rows] = False
            frontier[np.ix_(rows, targets)] = (
                reached & in_range & ~matches[np.ix_(rows, targets)]
            )
            matches[rows] |= frontier[rows]
        return matches

    def cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the cosine similarity of each query to each node in its row of ``nodes``."""
        return (self.vectors[nodes] @ queries[:, :, None])[:, :, 0]

    @cached_property
    def _adjacent(self) -> np.ndarray:
        has_edge = np.zeros((self.none, self.none + 1), bool)
        np.put_along_axis(has_edge, self.edges, True, axis=1)
        return has_edge[:, :-1] | has_edge[:, :-1].T

    def _connect(self, nodes: np.ndarray, candidates: np.ndarray, degree: int) -> None:
        """Set the outgoing edges of ``nodes`` and add reverse edges from their new neighbours."""
        self._set_edges(nodes, self._prune(nodes, candidates, degree))
        row_idx, slot_idx = np.nonzero(self.edges[nodes] != self.none)
        targets = self.edges[nodes[row_idx], slot_idx]
        sources = nodes[row_idx]
        similarities = np.einsum(
            "nd,nd->n", self.vectors[targets], self.vectors[sources]
        )
        order = np.lexsort((-similarities, targets))
        offsets = find_run_offsets(targets[order])
        targets = targets[order][offsets[:-1]]
        counts = np.diff(offsets)
        incoming = np.full((len(targets), counts.max(initial=0)), self.none)
        incoming[counts_to_parent_indices(counts), concat_ranges(0, counts)] = sources[
            order
        ]

        merged = np.sort(
            np.hstack([self.edges[targets], incoming[:, : 2 * degree]]), axis=1
        )
        merged[:, 1:][merged[:, 1:] == merged[:, :-1]] = self.none
        over_capacity = (merged != self.none).sum(axis=1) > self.edges.shape[1]
        merged[over_capacity] = self._prune(
            targets[over_capacity], merged[over_capacity], degree
        )
        self._set_edges(targets, merged)

    def _set_edges(self, nodes: np.ndarray, neighbours: np.ndarray) -> None:
        packed = np.sort(neighbours, axis=1)[:, : self.edges.shape[1]]
        self.edges[nodes] = self.none
        self.edges[nodes, : packed.shape[1]] = packed

    def _prune(
        self, nodes: np.ndarray, candidates: np.ndarray, degree: int
    ) -> np.ndarray:
        """Apply robust pruning: strict first to keep long edges, then relaxed to fill free slots."""
        points = self.vectors[candidates]
        pairwise_distances = np.maximum(
            2 - 2 * (points @ points.transpose(0, 2, 1)), _RESOLUTION
        )
        distances = np.maximum(
            2 - 2 * self.cosines(self.vectors[nodes], candidates), _RESOLUTION
        )
        is_available = (candidates != self.none) & (candidates != nodes[:, None])
        selected = np.full_like(candidates, self.none)
        free_slots = np.full(len(nodes), degree)
        occlusion = np.zeros_like(distances)
        for alpha in _ALPHAS:
            while (
                eligible := is_available
                & (occlusion < alpha**2)
                & (free_slots > 0)[:, None]
            ).any():
                rows = np.flatnonzero(eligible.any(axis=1))
                nearest = np.where(eligible, distances, np.inf)[rows].argmin(axis=1)
                selected[rows, nearest], is_available[rows, nearest] = (
                    candidates[rows, nearest],
                    False,
                )
                free_slots[rows] -= 1
                occlusion[rows] = np.maximum(
                    occlusion[rows], distances[rows] / pairwise_distances[rows, nearest]
                )
        return selected
