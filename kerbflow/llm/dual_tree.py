"""The assignment step of Lloyd's algorithm using dual-tree search (Gray and Moore, 2001; Curtin, 2017).

Points and centroids (codebook entries) are indexed in separate k-d trees that are traversed together. A node
pair is pruned when its minimum distance exceeds the maximum distance of another pair with the same point node.
A node with one remaining candidate centroid is assigned to it in bulk, using the node's cached sum. Per-point
distances are computed only for leaves with several candidates. All arithmetic uses integers, so the result is
identical to a brute-force search.

Independent problems are batched as the roots of one forest, and each level of the traversal is
vectorized over all remaining pairs.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_POINTS_PER_LEAF = 8
_PAIR_BATCH_SIZE = 1 << 16


class TreeLevel(NamedTuple):
    """All nodes at one depth. Node ``i`` has children ``2i`` and ``2i + 1``; 2-D arrays are indexed ``[dimension, node]``."""

    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray
    counts: np.ndarray


class KdForest:
    """One k-d tree per problem in ``values[problem, point, dimension]``, split at the median of the widest dimension.

    The input is padded with duplicate points so all leaves are the same size. Padding affects neither
    the enclosing bounding box nor the sums.
    """

    def __init__(self, values: np.ndarray, leaf_size: int):
        num_problems, num_points, num_dims = values.shape
        depth = max(0, (-(-num_points // leaf_size) - 1).bit_length())
        node_size = -(-num_points // 2**depth) * 2**depth
        indices = np.tile(np.arange(node_size), (num_problems, 1))
        points = np.ascontiguousarray(
            values.transpose(2, 0, 1)[:, :, np.arange(node_size) % num_points]
        )
        for _ in range(depth):
            nodes = np.arange(len(indices))
            split_dims = (points.max(axis=2) - points.min(axis=2)).argmax(axis=0)
            order = (
                np.argpartition(points[split_dims, nodes], node_size // 2, axis=1)
                + nodes[:, None] * node_size
            ).ravel()
            node_size //= 2
            indices = indices.ravel()[order].reshape(-1, node_size)
            points = (
                points.reshape(num_dims, -1)
                .take(order, axis=1)
                .reshape(num_dims, -1, node_size)
            )

        self.points = points
        self.numbers = indices % num_points
        self.is_real = indices < num_points
        transposed = points.transpose(2, 0, 1).copy()
        valid_mask = self.is_real.T[:, None]
        leaf_stats = (
            transposed.min(axis=0),
            transposed.max(axis=0),
            (transposed * valid_mask).sum(axis=0),
        )
        self.levels = [TreeLevel(*leaf_stats, self.is_real.sum(axis=1))]
        for _ in range(depth):
            reductions = zip((np.minimum, np.maximum, np.add, np.add), self.levels[0])
            self.levels.insert(
                0,
                TreeLevel(
                    *[
                        op(children[..., ::2], children[..., 1::2])
                        for op, children in reductions
                    ]
                ),
            )


class ClusterAssignment(NamedTuple):
    """Nearest centroid per point, sum and count of points per centroid, and the number of point distances computed."""

    codes: np.ndarray
    sums: np.ndarray
    counts: np.ndarray
    distances: int


def assign(points: np.ndarray, centroids: np.ndarray) -> ClusterAssignment:
    """Assign each of ``points[problem, point, dimension]`` to the nearest of ``centroids[problem, centroid, dimension]``.

    Uses squared Euclidean distance and breaks ties by the lowest centroid index.
    """
    num_problems, k, num_dims = centroids.shape
    point_tree = KdForest(points, _POINTS_PER_LEAF)
    centroid_tree = KdForest(centroids, 1)
    leaf_to_centroid = centroid_tree.numbers.ravel()
    num_leaves = len(point_tree.numbers)
    leaf_to_label = leaf_to_centroid + np.repeat(
        np.arange(num_problems) * k, len(leaf_to_centroid) // num_problems
    )
    labels = np.empty(point_tree.numbers.shape, np.int64)
    sums = np.zeros((num_dims, num_problems * k), np.int64)
    counts = np.zeros(num_problems * k, np.int64)

    def accumulate(
        label: np.ndarray, partial_sums: np.ndarray, count: np.ndarray | int
    ) -> None:
        for total, values in zip([*sums, counts], [*partial_sums, count]):
            np.add.at(total, label, values)

    # Candidate (query, reference) pairs of point and centroid nodes, sorted by point node.
    # The point tree is deeper, so it is descended alone for the first levels.
    query = ref = np.arange(num_problems)
    query_depth = ref_depth = 0
    depth_offset = max(0, len(point_tree.levels) - len(centroid_tree.levels) - 2)
    while True:
        level = point_tree.levels[query_depth]
        query, ref = _prune_node_pairs(
            level, centroid_tree.levels[ref_depth], query, ref
        )
        if ref_depth == len(centroid_tree.levels) - 1:
            query, ref = _prune_dominated_centroids(
                level, centroid_tree.points[:, :, 0], leaf_to_centroid, query, ref
            )
            is_resolved = np.bincount(query)[query] == 1
            label = leaf_to_label[ref[is_resolved]]
            labels.reshape(len(level.counts), -1)[query[is_resolved]] = label[:, None]
            accumulate(
                label,
                level.sums[:, query[is_resolved]],
                level.counts[query[is_resolved]],
            )
            query = query[~is_resolved]
            ref = ref[~is_resolved]
            if query_depth == len(point_tree.levels) - 1 or not len(query):
                break
        elif query_depth >= depth_offset:
            query = np.repeat(query, 2)
            ref = (2 * ref[:, None] + [0, 1]).ravel()
            ref_depth = ref_depth + 1
        if query_depth < len(point_tree.levels) - 1:
            children = np.concatenate([2 * query, 2 * query + 1])
            order = np.argsort(children, kind="stable")
            query = children[order]
            ref = np.tile(ref, 2)[order]
            query_depth = query_depth + 1

    # Pack the distance and centroid index into one integer, so taking the minimum also breaks ties.
    batch_starts = np.unique(np.searchsorted(query, query[::_PAIR_BATCH_SIZE]))
    for leaf, candidate in zip(
        np.split(query, batch_starts)[1:], np.split(ref, batch_starts)[1:]
    ):
        distance = sum(
            (p[leaf] - c[candidate]) ** 2
            for p, c in zip(point_tree.points, centroid_tree.points)
        )
        starts = _group_starts(leaf)
        nearest = (
            np.minimum.reduceat(
                distance * k + leaf_to_centroid[candidate, None], starts
            )
            % k
        )
        leaf = leaf[starts]
        labels[leaf] = nearest + (leaf // (num_leaves // num_problems) * k)[:, None]
        accumulate(
            labels[leaf][point_tree.is_real[leaf]],
            point_tree.points[:, leaf][:, point_tree.is_real[leaf]],
            1,
        )

    codes = np.empty(points.shape[:2], np.int64)
    np.put_along_axis(
        codes,
        point_tree.numbers.reshape(num_problems, -1),
        labels.reshape(num_problems, -1) % k,
        axis=1,
    )
    return ClusterAssignment(
        codes,
        sums.T.reshape(centroids.shape),
        counts.reshape(num_problems, k),
        len(query) * labels.shape[1],
    )


def _prune_node_pairs(
    query_level: TreeLevel, ref_level: TreeLevel, query: np.ndarray, ref: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the pairs whose minimum bounding box distance is within the tightest upper bound for their query node."""
    has_centroids = ref_level.counts[ref] > 0
    query = query[has_centroids]
    ref = ref[has_centroids]
    min_dist = 0
    max_dist = 0
    for low, high, ref_low, ref_high in zip(
        query_level.low, query_level.high, ref_level.low, ref_level.high
    ):
        gap_below = ref_low[ref] - high[query]
        gap_above = low[query] - ref_high[ref]
        min_dist += np.maximum(np.maximum(gap_below, gap_above), 0) ** 2
        max_dist += np.minimum(gap_below, gap_above) ** 2
    within_bound = min_dist <= _min_per_node(query, max_dist)
    return query[within_bound], ref[within_bound]


def _prune_dominated_centroids(
    query_level: TreeLevel,
    centroids: np.ndarray,
    centroid_ids: np.ndarray,
    query: np.ndarray,
    ref: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Prune individual centroids using the tighter bound of the filtering algorithm (Kanungo et al., 2002).

    A candidate is pruned if the centroid nearest the node's midpoint is closer even at the bounding box
    corner most favorable to the candidate.
    """
    dims = [
        (low[query], high[query], coord[ref])
        for low, high, coord in zip(query_level.low, query_level.high, centroids)
    ]
    midpoint_dist = sum(((low + high) // 2 - coord) ** 2 for low, high, coord in dims)
    best = _min_per_node(
        query,
        np.where(
            midpoint_dist == _min_per_node(query, midpoint_dist), ref, len(centroid_ids)
        ),
    )
    dist_diff = 0
    for (low, high, coord), best_coord in zip(dims, centroids[:, best]):
        corner = np.where(coord > best_coord, high, low)
        dist_diff += (corner - coord) ** 2 - (corner - best_coord) ** 2
    is_candidate = (dist_diff < 0) | (
        (dist_diff == 0) & (centroid_ids[ref] <= centroid_ids[best])
    )
    return query[is_candidate], ref[is_candidate]


def _group_starts(nodes: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(nodes, prepend=-1))


def _min_per_node(nodes: np.ndarray, values: np.ndarray) -> np.ndarray:
    minima = np.full(nodes[-1] + 1, np.iinfo(np.int64).max)
    np.minimum.at(minima, nodes, values)
    return minima[nodes]
