"""Construction and range search of a flat proximity graph over one shard's unit vectors."""

import numpy as np

NO_NODE = -1

# Prune an edge if a selected neighbour is closer to its target than the source is, by this factor.
_PRUNING_ALPHA = 1.2
_LONG_EDGES = 4
_ENTRY_POINTS = 8
_KMEANS_STEPS = 6
_MAX_GATHER_VALUES = 2**20


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows without overflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def paired_dots(
    a: np.ndarray, b: np.ndarray, a_idx: np.ndarray, b_idx: np.ndarray
) -> np.ndarray:
    """Return the dot product of ``a[i]`` and ``b[j]`` for each index pair."""
    dots = np.empty(len(a_idx), a.dtype)
    batch_size = max(1, _MAX_GATHER_VALUES // a.shape[1])
    for start in range(0, len(dots), batch_size):
        batch = slice(start, start + batch_size)
        dots[batch] = np.einsum("ij,ij->i", a[a_idx[batch]], b[b_idx[batch]])
    return dots


def fit_spherical_kmeans(
    vectors: np.ndarray, max_clusters: int, merge_cosine: float
) -> np.ndarray:
    """Fit spherical k-means, merging centroids at ``merge_cosine`` to keep dense clusters whole."""
    centroids = vectors[
        np.random.default_rng(0).permutation(len(vectors))[: 4 * max_clusters]
    ]
    for _ in range(_KMEANS_STEPS):
        centroids = centroids[
            ~np.tril(centroids @ centroids.T >= merge_cosine, -1).any(axis=1)
        ][:max_clusters]
        sums = centroids * 1e-3
        np.add.at(sums, np.argmax(vectors @ centroids.T, axis=1), vectors)
        centroids = normalize_vectors(sums)
    return centroids


def build_graph(vectors: np.ndarray, degree: int) -> np.ndarray:
    """Build NO_NODE-padded adjacency lists by robustly pruning nearby and long-range candidates."""
    num_nodes = len(vectors)
    distances = np.sqrt(np.maximum(2 - 2 * vectors @ vectors.T, 0))
    np.fill_diagonal(distances, np.inf)
    neighbours = _robust_prune(
        distances, _nearest_neighbours(distances, 2 * degree), degree
    )

    # Add reverse edges as candidates so that no node is left without an incoming edge.
    source, slot = np.nonzero(neighbours != NO_NODE)
    target = neighbours[source, slot]
    edge_distances = np.full_like(distances, np.inf)
    edge_distances[source, target] = edge_distances[target, source] = distances[
        source, target
    ]
    neighbours = _robust_prune(
        distances, _nearest_neighbours(edge_distances, 2 * degree), degree + degree // 2
    )

    long_range = np.random.default_rng(0).integers(
        num_nodes, size=(num_nodes, 4 * _LONG_EDGES)
    )
    long_range[long_range == np.arange(num_nodes)[:, None]] = NO_NODE
    return np.hstack([neighbours, _robust_prune(distances, long_range, _LONG_EDGES)])


def range_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    min_cosine: float,
    beam_width: int,
) -> np.ndarray:
    """Return a per-query mask of the nodes found with cosine similarity of at least ``min_cosine``.

    A greedy beam search runs from the medoids towards each query. The search then expands beyond
    the beam, breadth-first through every node in range, until it finds no new ones.
    """
    cosine = np.full((len(queries), len(vectors) + 1), -np.inf, np.float32)
    # The extra column is for the NO_NODE sentinel, which is never scored or expanded.
    seen, expanded = np.zeros((2, *cosine.shape), bool)
    seen[:, NO_NODE] = expanded[:, NO_NODE] = True

    def score_nodes(query: np.ndarray, node: np.ndarray) -> None:
        seen[query, node], cosine[query, node] = True, paired_dots(
            queries, vectors, query, node
        )

    active = np.arange(len(queries))[:, None]
    beam = np.full((len(queries), beam_width), NO_NODE)
    candidates = np.tile(_find_medoids(vectors, min_cosine), (len(queries), 1))
    while len(active):
        candidates = np.where(seen[active, candidates], NO_NODE, candidates)
        row, slot = np.nonzero(candidates != NO_NODE)
        score_nodes(active[row, 0], candidates[row, slot])
        pool = np.hstack([beam, candidates])
        beam = np.take_along_axis(
            pool, np.argsort(-cosine[active, pool], axis=1)[:, :beam_width], axis=1
        )
        is_open = ~expanded[active, beam]
        still_active = is_open.any(axis=1)
        active = active[still_active]
        beam = beam[still_active]
        next_node = beam[np.arange(len(beam)), is_open[still_active].argmax(axis=1)]
        expanded[active[:, 0], next_node] = True
        candidates = graph[next_node]

    adjacency = np.zeros((len(vectors) + 1,) * 2, np.float32)
    adjacency[np.arange(len(vectors))[:, None], graph] = 1
    while (frontier := (cosine >= min_cosine) & ~expanded).any():
        expanded |= frontier
        frontier_queries = np.flatnonzero(frontier.any(axis=1))
        row, node = np.nonzero(
            (frontier[frontier_queries] @ adjacency > 0) & ~seen[frontier_queries]
        )
        score_nodes(frontier_queries[row], node)
    return cosine[:, :NO_NODE] >= min_cosine


def _find_medoids(vectors: np.ndarray, merge_cosine: float) -> np.ndarray:
    """Return the node nearest each cluster centroid, plus the node farthest from all centroids."""
    cosines = fit_spherical_kmeans(vectors, _ENTRY_POINTS, merge_cosine) @ vectors.T
    return np.unique([*cosines.argmax(axis=1), cosines.max(axis=0).argmin()])


def _nearest_neighbours(distances: np.ndarray, k: int) -> np.ndarray:
    nearest = np.argpartition(distances, min(k, len(distances) - 1), axis=1)[:, :k]
    return np.where(
        np.isinf(np.take_along_axis(distances, nearest, axis=1)), NO_NODE, nearest
    )


def _robust_prune(
    distances: np.ndarray, candidates: np.ndarray, degree: int
) -> np.ndarray:
    """For each node, repeatedly select the nearest candidate and prune those it occludes."""
    nodes = np.arange(len(distances))
    candidate_distances = np.where(
        candidates == NO_NODE, np.inf, distances[nodes[:, None], candidates]
    )
    neighbours = np.full((len(nodes), degree), NO_NODE)
    for slot in range(degree):
        nearest_idx = candidate_distances.argmin(axis=1)
        nearest = candidates[nodes, nearest_idx]
        neighbours[:, slot] = np.where(
            np.isinf(candidate_distances[nodes, nearest_idx]), NO_NODE, nearest
        )
        occluded = (
            _PRUNING_ALPHA * distances[nearest[:, None], candidates]
            <= candidate_distances
        )
        candidate_distances[occluded | (candidates == nearest[:, None])] = np.inf
    return neighbours
