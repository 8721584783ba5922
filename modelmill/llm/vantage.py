"""Vantage-point trees over 64-bit fingerprints (Yianilos 1993).

Hamming distances between unrelated fingerprints concentrate around 32, so a tree on all 64 bits
prunes poorly. The bits are therefore partitioned into bands, each with its own tree. Two
fingerprints within the radius differ by at most one bit in some band, and at that distance the
triangle inequality prunes well. When a band no longer separates the fingerprints, the node falls
back to all 64 bits and the full radius.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np

ALL_BITS = (1 << 64) - 1
VANTAGE_TRIALS = 3
LEAF_SIZE = 192
PAIRS_PER_BLOCK = 1 << 18
# A node holds the `VantageSplit` fields and the index of its outside child. The inside child is the
# next node in the array. A leaf is all zeros.
NODE_DTYPE = np.dtype(
    [
        ("vantage", "<u8"),
        ("mask", "<u8"),
        ("reach", "<i2"),
        ("cut", "<i2"),
        ("outside", "<i4"),
    ]
)


@dataclass(frozen=True)
class VantageSplit:
    """Partitions fingerprints by Hamming distance to the vantage point, measured under `mask`.

    Fingerprints within `cut` bits are inside. Pairs that the tree must find differ by at most
    `reach` of the masked bits.
    """

    vantage: int
    mask: int
    reach: int
    cut: int

    def distances(self, points: np.ndarray) -> np.ndarray:
        return np.bitwise_count((points ^ self.vantage) & self.mask).view(np.int8)

    def overlapping_sides(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return inside and outside masks, overlapping so that every close pair shares a side."""
        distances = self.distances(points)
        return distances <= self.cut + self.reach, distances > self.cut


@dataclass(frozen=True)
class Band:
    """Finds the pairs within `radius` bits that differ by at most `reach` bits under `mask`."""

    mask: int
    reach: int
    radius: int

    @classmethod
    def covering(cls, radius: int) -> list["Band"]:
        """Return a set of bands that together find every pair within `radius`."""
        n_bands = radius // 2 + 1
        masks = [
            sum(1 << bit for bit in range(band, 64, n_bands)) for band in range(n_bands)
        ]
        return [cls(mask, radius // n_bands, radius) for mask in masks]

    def split(self, points: np.ndarray) -> VantageSplit | None:
        """Try a few splits and return the one leaving the fewest pairs, or None if none helps."""
        best_split, min_pairs = None, len(points) ** 2
        for mask, reach in ((self.mask, self.reach), (ALL_BITS, self.radius)):
            for vantage in points[:: len(points) // VANTAGE_TRIALS + 1].tolist():
                distances = np.bitwise_count((points ^ vantage) & mask)
                cumulative_counts = np.bincount(
                    distances, minlength=65 + reach
                ).cumsum()
                pair_counts = (
                    cumulative_counts[reach:] ** 2
                    + (len(points) - cumulative_counts[:65]) ** 2
                )
                if pair_counts.min() < min_pairs:
                    best_split = VantageSplit(
                        vantage, mask, reach, int(pair_counts.argmin())
                    )
                    min_pairs = pair_counts.min()
            if best_split:
                break
        return best_split

    def shard_tree(self, sample: np.ndarray, leaf_size: int) -> np.ndarray:
        """Build the top levels of a tree as a `NODE_DTYPE` array.

        Each leaf holds at most `leaf_size` sample points, unless it cannot be split further.
        """
        nodes = []

        def build_subtree(points):
            node_idx = len(nodes)
            nodes.append((0,) * len(NODE_DTYPE))
            if len(points) > leaf_size and (split := self.split(points)):
                _, outside_idx = (
                    build_subtree(points[side])
                    for side in split.overlapping_sides(points)
                )
                nodes[node_idx] = (*astuple(split), outside_idx)
            return node_idx

        build_subtree(sample)
        return np.array(nodes, NODE_DTYPE)

    def close_pairs(
        self, points: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Self-join `points` using a tree, yielding the indices of close pairs in bounded blocks."""
        all_idx = np.arange(len(points))
        stack = [(all_idx, all_idx)]
        while stack:
            stored_idx, query_idx = stack.pop()
            stored = points[stored_idx]
            queries = points[query_idx]
            split = self.split(stored) if len(stored_idx) > LEAF_SIZE else None
            if split:
                inside = split.distances(stored) <= split.cut
                distances = split.distances(queries)
                stack.append(
                    (
                        stored_idx[inside],
                        query_idx[distances <= split.cut + split.reach],
                    )
                )
                stack.append(
                    (
                        stored_idx[~inside],
                        query_idx[distances > split.cut - split.reach],
                    )
                )
                continue
            block_size = PAIRS_PER_BLOCK // (len(stored_idx) + 1) + 1
            for start in range(0, len(query_idx), block_size):
                distances = np.bitwise_count(
                    queries[start : start + block_size, None] ^ stored
                )
                rows, columns = np.divmod(
                    np.flatnonzero(distances <= self.radius), len(stored_idx)
                )
                left = query_idx[start + rows]
                right = stored_idx[columns]
                yield left[left < right], right[left < right]


def assign_to_leaves(
    tree: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (point index, leaf) pairs. Points in a split's overlap are assigned to both sides."""
    point_idx = np.arange(len(points))
    node_idx = np.zeros(len(points), np.int32)
    positions = []
    leaves = []
    while len(point_idx) or not positions:
        is_leaf = tree["outside"][node_idx] == 0
        positions.append(point_idx[is_leaf])
        leaves.append(node_idx[is_leaf])
        point_idx = point_idx[~is_leaf]
        node_idx = node_idx[~is_leaf]
        nodes = tree.take(node_idx)
        distances = np.bitwise_count(
            (points[point_idx] ^ nodes["vantage"]) & nodes["mask"]
        )
        inside = distances <= nodes["cut"] + nodes["reach"]
        outside = distances > nodes["cut"]
        point_idx = np.concatenate([point_idx[inside], point_idx[outside]])
        node_idx = np.concatenate([node_idx[inside] + 1, nodes["outside"][outside]])
    return np.concatenate(positions), np.concatenate(leaves)
