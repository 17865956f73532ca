"""Balanced spherical k-means centroids and a small neighbour graph for searching them.

Maximum inner product search is reduced to nearest neighbour search by appending a component that
gives all vectors the same norm (Bachrach et al., 2014). That component is 0 for queries, so the
nearest point has the largest inner product. All distances in this module are squared.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

KMEANS_ITERATIONS = 4
# Distance penalty for a cluster of twice the mean size, as a fraction of the mean distance.
IMBALANCE_PENALTY = 0.05
GRAPH_DEGREE = 24
BLOCK_ROWS = 1024
# Number of parent clusters whose centroids are probed for each point.
NEAREST_PARENT_CLUSTERS = 8


def _l2_normalise(points: np.ndarray) -> np.ndarray:
    return points / np.maximum(np.linalg.norm(points, axis=-1, keepdims=True), 1e-300)


def project_to_sphere(vectors: np.ndarray, dim: int, radius: float = 0.0) -> np.ndarray:
    """Take ``dim`` components, append one that pads the norm to ``radius``, and L2-normalise."""
    truncated = vectors[:, :dim].astype(np.float64)
    extra_component = np.sqrt(
        np.maximum(radius**2 - np.square(truncated).sum(axis=1), 0)
    )
    return _l2_normalise(np.column_stack([truncated, extra_component]))


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.maximum(2 - 2 * (points @ centroids.T), 1e-12)


def nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int, penalty: np.ndarray | float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each point's ``k`` nearest centroids, nearest first."""
    indices = []
    distances = []
    k = min(k, len(centroids))
    for start in range(0, max(len(points), 1), BLOCK_ROWS):
        block = _distances(points[start : start + BLOCK_ROWS], centroids) + penalty
        top_k = np.argpartition(block, k - 1, axis=1)[:, :k]
        top_k = np.take_along_axis(
            top_k, np.take_along_axis(block, top_k, 1).argsort(axis=1), 1
        )
        indices.append(top_k)
        distances.append(np.take_along_axis(block, top_k, 1))
    return np.concatenate(indices), np.concatenate(distances)


def _bisect_clusters(points: np.ndarray, num_clusters: int) -> list[np.ndarray]:
    """Return centroids of equal-sized clusters by recursive bisection along the principal axis."""
    if num_clusters == 1:
        return [points.mean(axis=0)]
    centred = points - points.mean(axis=0)
    direction = centred[np.square(centred).sum(axis=1).argmax()]
    for _ in range(KMEANS_ITERATIONS):
        direction = _l2_normalise((centred @ direction) @ centred)
    order = np.argsort(centred @ direction, kind="stable")
    half = num_clusters // 2
    lower, upper = np.split(order, [len(points) * half // num_clusters])
    return _bisect_clusters(points[lower], half) + _bisect_clusters(
        points[upper], num_clusters - half
    )


def fit_balanced_centroids(points: np.ndarray, num_clusters: int) -> np.ndarray:
    """Initialise centroids by even bisection, then run k-means with a cluster size penalty."""
    centroids = _l2_normalise(np.array(_bisect_clusters(points, num_clusters)))
    penalty = 0.0
    for _ in range(KMEANS_ITERATIONS):
        labels, distances = nearest_centroids(points, centroids, 1, penalty)
        sums = centroids.copy()
        np.add.at(sums, labels[:, 0], points)
        size_ratios = (
            np.bincount(labels[:, 0], minlength=num_clusters)
            * num_clusters
            / len(points)
        )
        centroids = _l2_normalise(sums)
        penalty = IMBALANCE_PENALTY * distances.mean() * np.minimum(size_ratios, 4)
    return centroids


def fit_nonempty_centroids(
    points: np.ndarray, num_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit balanced clusters and return the centroids and sizes of the non-empty ones."""
    centroids = fit_balanced_centroids(points, num_clusters)
    nonempty, sizes = np.unique(
        nearest_centroids(points, centroids, 1)[0], return_counts=True
    )
    return centroids[nonempty], sizes


@dataclass(frozen=True)
class CentroidGraph:
    """Centroids with their ``neighbours`` and assigned sample point counts (``residents``).

    Centroids are stored contiguously by the parent cluster they were split from. ``parents`` holds
    the parent centroids, and ``starts`` holds the offsets that delimit each parent's children.
    """

    centres: np.ndarray
    neighbours: np.ndarray
    residents: np.ndarray
    parents: np.ndarray
    starts: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, num_clusters: int) -> "CentroidGraph":
        """Fit about ``num_clusters`` balanced centroids under a single parent cluster."""
        return cls.of_families(
            points[:1], [fit_nonempty_centroids(points, num_clusters)]
        )

    @classmethod
    def of_families(
        cls, parents: np.ndarray, subclusters: Sequence[tuple[np.ndarray, np.ndarray]]
    ) -> "CentroidGraph":
        """Build the graph from nearest neighbour edges and skip links at power-of-two offsets.

        Skip links make every centroid reachable in a few hops, even across separate clusters.
        """
        centroids, sizes = map(np.concatenate, zip(*subclusters))
        starts = np.cumsum([0, *(len(children) for children, _ in subclusters)])
        skips = np.arange(len(centroids))[:, None] + 2 ** np.arange(
            len(centroids).bit_length()
        )
        graph = cls(centroids, skips % len(centroids), sizes, parents, starts)
        blocks = np.array_split(centroids, len(centroids) // (16 * BLOCK_ROWS) + 1)
        nearest = np.concatenate(
            [graph.nearest(block, GRAPH_DEGREE + 1)[0] for block in blocks]
        )
        return replace(graph, neighbours=np.hstack([nearest, graph.neighbours]))

    def nearest(self, points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Run ``nearest_centroids`` in the nearest parent clusters, padding distances with inf."""
        parent_ids, _ = nearest_centroids(points, self.parents, NEAREST_PARENT_CLUSTERS)
        indices = np.zeros((parent_ids.size, k), int)
        distances = np.full(indices.shape, np.inf)
        order = np.argsort(parent_ids, axis=None)
        probed_parents, bounds = np.unique(parent_ids.flat[order], return_index=True)
        for parent_id, probes in zip(probed_parents, np.split(order, bounds[1:])):
            start, end = self.starts[parent_id : parent_id + 2]
            queries = points[probes // parent_ids.shape[1]]
            local_indices, local_distances = nearest_centroids(
                queries, self.centres[start:end], k
            )
            indices[probes, : end - start] = local_indices + start
            distances[probes, : end - start] = local_distances
        shape = (len(points), parent_ids.shape[1] * k)
        indices = indices.reshape(shape)
        distances = distances.reshape(shape)
        top_k = distances.argsort(axis=1, kind="stable")[:, :k]
        return np.take_along_axis(indices, top_k, 1), np.take_along_axis(
            distances, top_k, 1
        )

    def search(
        self, point: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Beam search for the ``beam_width`` nearest centroids; return indices and distances."""
        visited, expanded = np.zeros((2, len(self.centres)), bool)
        beam = np.empty(0, int)
        distances = np.empty(0)
        frontier = np.zeros(1, int)
        while len(frontier):
            visited[frontier] = True
            distances = np.concatenate(
                [distances, _distances(point, self.centres[frontier])]
            )
            best = np.argsort(distances, kind="stable")[:beam_width]
            beam = np.concatenate([beam, frontier])[best]
            distances = distances[best]
            candidates = np.unique(self.neighbours[beam[~expanded[beam]]])
            expanded[beam], frontier = True, candidates[~visited[candidates]]
        return beam, distances
