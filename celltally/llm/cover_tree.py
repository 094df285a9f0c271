"""Cover tree construction and dual-tree traversal for blocks of unit vectors.

Each node is a ball centred on one of the points. Its children form an epsilon-net at half its
scale: they cover its points, their centres are more than that scale apart, and the first child
shares the parent's centre (Beygelzimer, Kakade and Langford, 2006). Points are stored in tree
order, so every node maps to a contiguous range.
"""

import math
from collections import deque
from collections.abc import Iterator

import numpy as np

from celltally.llm.support import arrays, vectors

# Nodes at or below this size or radius are split directly into single-point leaves.
_LEAF_SIZE = 16
_MIN_SCALE = 2**-6
_NET_BATCH_SIZE = 256
_DOT_PRODUCTS_PER_BATCH = 1 << 20


def cosine_to_distance(cosine: float) -> float:
    """Convert a cosine similarity to the Euclidean distance between unit vectors."""
    return math.sqrt(2 - 2 * cosine)


class CoverTree:
    """An array-backed cover tree rooted at node 0.

    Each node covers `size` points starting at `begin`, the first of which is its centre. `radius`
    is the exact distance to its farthest point, and its `fanout` children are numbered from
    `first_child`. Scales far above `search_radius` are skipped when they would only group points
    into pairs, as happens in high dimensions, because such nodes do not help with pruning.
    """

    def __init__(self, ids: np.ndarray, raw_vectors: np.ndarray, search_radius: float):
        points = vectors.l2_normalise(raw_vectors)
        order = np.arange(len(ids))
        begin, size, first_child, fanout = np.zeros((4, 2 * len(ids)), np.int32)
        radius = np.zeros(2 * len(ids))
        size[0], radius[0] = len(ids), np.linalg.norm(points - points[0], axis=1).max()
        n_nodes = 1
        queue = deque([0] if len(ids) > 1 else [])
        while queue:
            node = queue.popleft()
            members = order[begin[node] : begin[node] + size[node]]
            centres = _assign_child_centres(
                points[members].astype(np.float32), radius[node], search_radius
            )
            distances = np.linalg.norm(
                points[members] - points[members[centres]], axis=1
            )
            child_order = arrays.stable_argsort(centres)
            members[:] = members[child_order]
            starts = arrays.run_starts(centres[child_order])
            children = np.arange(n_nodes, n_nodes + len(starts))
            first_child[node], fanout[node], n_nodes = (
                n_nodes,
                len(starts),
                n_nodes + len(starts),
            )
            begin[children], size[children] = begin[node] + starts, np.diff(
                starts, append=size[node]
            )
            radius[children] = np.maximum.reduceat(distances[child_order], starts)
            queue.extend(children[size[children] > 1])
        self.ids = ids[order]
        self.originals = raw_vectors[order]
        self.begin = begin[:n_nodes]
        self.size = size[:n_nodes]
        self.radius = radius[:n_nodes]
        self.first_child = first_child[:n_nodes]
        self.fanout = fanout[:n_nodes]

    def opened(self, nodes: np.ndarray) -> np.ndarray:
        """Expand `nodes` into their children. Leaves are returned unchanged."""
        starts = np.where(self.fanout[nodes] > 0, self.first_child[nodes], nodes)
        return arrays.concat_ranges(starts, self.fanout[nodes].clip(min=1))


def _assign_child_centres(
    points: np.ndarray, radius: float, search_radius: float
) -> np.ndarray:
    """Return the index of the child centre assigned to each point in a node."""
    if len(points) <= _LEAF_SIZE or radius <= _MIN_SCALE:
        return np.arange(len(points))
    scale = 2.0 ** math.ceil(math.log2(radius))
    while True:
        scale /= 2
        centres = _build_epsilon_net(points, scale)
        n_centres = np.count_nonzero(centres == np.arange(len(points)))
        if n_centres > 1 and (
            2 * n_centres <= len(points) or scale <= max(2 * search_radius, _MIN_SCALE)
        ):
            return centres


def _build_epsilon_net(points: np.ndarray, scale: float) -> np.ndarray:
    """Greedily assign each point to an earlier centre within `scale`, or make it a new centre."""
    min_cosine = 1 - scale**2 / 2
    assignments = np.arange(len(points))
    centres = np.zeros(1, np.int64)
    for start in range(1, len(points), _NET_BATCH_SIZE):
        batch_idx = np.arange(start, min(start + _NET_BATCH_SIZE, len(points)))
        cosines = points[batch_idx] @ points[centres].T
        is_covered = cosines.max(axis=1) >= min_cosine
        assignments[batch_idx[is_covered]] = centres[cosines[is_covered].argmax(axis=1)]
        uncovered_idx = batch_idx[~is_covered]
        is_neighbour = np.triu(
            points[uncovered_idx] @ points[uncovered_idx].T >= min_cosine, 1
        )
        is_unassigned = np.ones(len(uncovered_idx), bool)
        for i in np.flatnonzero(is_neighbour.any(axis=1)):
            if is_unassigned[i]:
                assignments[uncovered_idx[is_neighbour[i] & is_unassigned]] = (
                    uncovered_idx[i]
                )
                is_unassigned &= ~is_neighbour[i]
        centres = np.append(centres, uncovered_idx[is_unassigned])
    return assignments


def find_similar_node_pairs(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield node pairs covering all point pairs with cosine similarity of at least `threshold`.

    Each matching point pair appears in exactly one node pair, and non-matching pairs never appear.
    Node pairs that are too far apart are pruned. Those entirely within the search radius are
    yielded without being expanded, so large clusters of near-duplicates are cheap. Similarities too
    close to the threshold to resolve in single precision are recomputed in double precision.
    """
    search_radius = cosine_to_distance(threshold)
    left_points, right_points = (
        vectors.l2_normalise(tree.originals).astype(np.float32)
        for tree in (left, right)
    )
    tolerance = (left_points.shape[1] + 4) * 2.0**-23
    stack = [(np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        left_frontier, right_frontier = stack.pop()
        right_centres = right_points[right.begin[right_frontier]]
        max_right_radius = right.radius[right_frontier].max()
        batch_size = max(1, _DOT_PRODUCTS_PER_BATCH // len(right_frontier))
        for start in range(0, len(left_frontier), batch_size):
            batch = left_frontier[start : start + batch_size]
            cosines = left_points[left.begin[batch]] @ right_centres.T
            min_cosines = (
                1
                - (search_radius + left.radius[batch] + max_right_radius) ** 2 / 2
                - 2 * tolerance
            )
            candidates = np.flatnonzero(
                cosines >= min_cosines.astype(np.float32)[:, None]
            )
            left_nodes = batch[candidates // len(right_frontier)]
            right_nodes = right_frontier[candidates % len(right_frontier)]
            sq_distances = 2 - 2 * cosines.ravel()[candidates].astype(np.float64)
            radius_sums = left.radius[left_nodes] + right.radius[right_nodes]
            is_linked = (
                np.sqrt(sq_distances + 2 * tolerance) + radius_sums < search_radius
            )
            is_unresolved = ~is_linked & (
                np.sqrt((sq_distances - 2 * tolerance).clip(min=0)) - radius_sums
                <= search_radius
            )

            needs_recheck = (
                is_unresolved
                & (left.size[left_nodes] == 1)
                & (right.size[right_nodes] == 1)
            )
            left_idx = left.begin[left_nodes[needs_recheck]]
            right_idx = right.begin[right_nodes[needs_recheck]]
            exact_cosines = vectors.cosine_similarities(
                left.originals, left_idx, right.originals, right_idx
            )
            is_linked[needs_recheck] = (exact_cosines >= threshold) | (
                left.ids[left_idx] == right.ids[right_idx]
            )
            yield left_nodes[is_linked], right_nodes[is_linked]

            left_nodes = left_nodes[is_unresolved & ~needs_recheck]
            right_nodes = right_nodes[is_unresolved & ~needs_recheck]
            starts = arrays.run_starts(left_nodes)
            for left_node, right_idx in zip(
                left_nodes[starts, None], np.split(right_nodes, starts[1:])
            ):
                stack.append((left.opened(left_node), right.opened(right_idx)))
