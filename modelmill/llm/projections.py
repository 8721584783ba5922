"""A forest of random-projection trees for cosine similarity (after Dasgupta and Freund 2008).

The trees are complete and stored in heap layout: node 1 is the root, and node n has children 2n
and 2n + 1. Leaf ids are unique across the whole forest.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """Per-node splits. A vector goes right if its dot product with the normal exceeds the offset."""

    normals: np.ndarray
    offsets: np.ndarray

    @classmethod
    def grow(
        cls, unit_vectors: np.ndarray, trees: int, depth: int, seed: int
    ) -> "Forest":
        """Build trees by splitting each node at the median along a line through two random points."""
        rng = np.random.default_rng(seed)
        dim = unit_vectors.shape[1]
        normals = rng.standard_normal((trees, 1 << depth, dim), np.float32)
        offsets = np.zeros((trees, 1 << depth))
        for tree in range(trees):
            stack = [(1, unit_vectors)] if depth else []
            while stack:
                node, points = stack.pop()
                normal = normals[tree, node]
                if len(points) > 1:
                    first, second = points[rng.integers(len(points), size=2)]
                    # Random jitter keeps the normal nonzero when the two points are equal.
                    normal[:] = first - second + 1e-6 * normal
                normal /= np.linalg.norm(normal)
                projections = points @ normal
                if len(points):
                    sorted_projections = np.sort(projections)
                    mid = len(projections) // 2
                    offsets[tree, node] = (
                        sorted_projections[mid - 1] + sorted_projections[mid]
                    ) / 2
                if 2 * node < 1 << depth:
                    is_right = projections > offsets[tree, node]
                    stack += [
                        (2 * node, points[~is_right]),
                        (2 * node + 1, points[is_right]),
                    ]
        return cls(normals, offsets)

    @property
    def leaf_count(self) -> int:
        return self.offsets.size

    def leaves(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the leaf id of each unit vector in each tree, with one row per vector."""
        num_trees, leaves_per_tree = self.offsets.shape
        nodes = np.ones((num_trees, len(unit_vectors)), np.int64)
        for tree in range(num_trees):
            for _ in range(leaves_per_tree.bit_length() - 1):
                projections = np.einsum(
                    "ij,ij->i", unit_vectors, self.normals[tree, nodes[tree]]
                )
                nodes[tree] = 2 * nodes[tree] + (
                    projections > self.offsets[tree, nodes[tree]]
                )
        return nodes.T + (np.arange(num_trees) - 1) * leaves_per_tree

    def search(self, unit_query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-first order, using one priority queue shared by all trees.

        A branch's cost is the sum of the squared margins of the splits crossed to reach it.
        """
        num_trees, leaves_per_tree = self.offsets.shape
        queue = [(0.0, tree, 1) for tree in range(num_trees)]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            normals = self.normals[tree]
            offsets = self.offsets[tree]
            while node < leaves_per_tree:
                margin = float(normals[node].dot(unit_query)) - offsets.item(node)
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield (tree - 1) * leaves_per_tree + node


def compute_tree_depth(num_rows: int, leaf_size: int, sample_size: int) -> int:
    """Return the depth for leaves of up to `leaf_size` rows, capped to keep four samples per leaf."""
    return math.floor(math.log2(max(min(2 * num_rows / leaf_size, sample_size / 4), 1)))
