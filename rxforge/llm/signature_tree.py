"""Similarity self-join over a bounded number of sets, using dual traversal of a signature tree.

Each node stores the bitwise OR of its sets' bitmaps and their size range. A pair of nodes is
expanded only if the resulting upper bound on overlap meets the threshold and their sets are not
already known to be transitively connected.

Link counting cannot prune connected pairs. Its nodes also store the bitwise AND of the bitmaps,
which gives a lower bound on overlap. When that bound meets the threshold, all pairs across the
two nodes are counted at once.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import median_high

import numpy as np
import pandas as pd

from rxforge.llm.arrays import sizes_to_bounds

_BITS_PER_TOKEN = 32


@dataclass(slots=True)
class Node:
    """Signature tree node. `hidden` is the maximum number of bit collisions in any one set."""

    bitmap: int
    smallest: int
    largest: int
    hidden: int
    first_set: int
    children: tuple["Node", ...] = ()
    is_one_class: bool = True

    @classmethod
    def leaf(cls, tokens: np.ndarray, index: int, width: int) -> "Node":
        bits = np.zeros(width, bool)
        bits[tokens % np.uint64(width)] = True
        bitmap = int.from_bytes(np.packbits(bits).tobytes(), "big")
        return cls(
            bitmap, len(tokens), len(tokens), len(tokens) - bitmap.bit_count(), index
        )

    @classmethod
    def over(cls, leaves: Sequence["Node"]) -> "Node":
        if len(leaves) == 1:
            return leaves[0]
        left = cls.over(leaves[: len(leaves) // 2])
        right = cls.over(leaves[len(leaves) // 2 :])
        return cls(
            bitmap=left.bitmap | right.bitmap,
            smallest=min(left.smallest, right.smallest),
            largest=max(left.largest, right.largest),
            hidden=max(left.hidden, right.hidden),
            first_set=left.first_set,
            children=(left, right),
            is_one_class=False,
        )

    def max_overlap(self, other: "Node") -> int:
        """Return an upper bound on the overlap of any set in this node with any set in `other`."""
        bitmap_bound = (self.bitmap & other.bitmap).bit_count() + min(
            self.hidden, other.hidden
        )
        return min(bitmap_bound, self.largest, other.largest)


class SignatureJoin:
    """Merge the equivalence `classes` of sets whose Jaccard similarity is at least `percent`%.

    `sets` must be non-empty, sorted arrays of distinct hashes.
    """

    def __init__(
        self, sets: Sequence[np.ndarray], classes: Sequence[int], percent: int
    ):
        self._sets = sets
        self._classes = classes
        self._percent = percent
        self._parents = {class_id: class_id for class_id in classes}

    def merges(self) -> list[tuple[int, int]]:
        """Return each merged class ID, paired with the lowest ID in its connected component."""
        if len(self._parents) > 1:
            self._within(Node.over(self._leaves()))
        return [
            (class_id, self._root(class_id))
            for class_id in self._parents
            if self._root(class_id) != class_id
        ]

    def _leaves(self) -> list[Node]:
        """Build the leaf nodes, sorted by approximate set size and then by minimum hash."""
        width = _BITS_PER_TOKEN * median_high(map(len, self._sets))
        leaves = [
            Node.leaf(tokens, index, width) for index, tokens in enumerate(self._sets)
        ]
        return sorted(
            leaves,
            key=lambda leaf: (
                round(2 * math.log2(leaf.largest)),
                self._sets[leaf.first_set][0],
                self._classes[leaf.first_set],
            ),
        )

    def _within(self, node: Node) -> None:
        if node.children:
            for child in node.children:
                self._within(child)
            self._across(*node.children)

    def _across(self, left: Node, right: Node) -> None:
        left_class = self._only_class(left)
        right_class = self._only_class(right)
        if left_class is not None and left_class == right_class:
            return
        if not self._is_enough(left.max_overlap(right), left.smallest + right.smallest):
            return
        if left.children or right.children:
            for left_child in left.children or (left,):
                for right_child in right.children or (right,):
                    self._across(left_child, right_child)
        elif self._is_enough(
            self._overlap(left, right), left.smallest + right.smallest
        ):
            self._parents[max(left_class, right_class)] = min(left_class, right_class)

    def _is_enough(self, overlap: int, total_size: int) -> bool:
        return 100 * overlap >= self._percent * (total_size - overlap)

    def _overlap(self, left: Node, right: Node) -> int:
        return len(
            np.intersect1d(
                self._sets[left.first_set], self._sets[right.first_set], True
            )
        )

    def _only_class(self, node: Node) -> int | None:
        """Return the class that all sets under `node` are known to share, or None."""
        if not node.is_one_class:
            left, right = node.children
            if not (left.is_one_class and right.is_one_class):
                return None
            node.is_one_class = self._only_class(left) == self._only_class(right)
        return self._root(self._classes[node.first_set]) if node.is_one_class else None

    def _root(self, class_id: int) -> int:
        while (parent := self._parents[class_id]) != class_id:
            self._parents[class_id] = class_id = self._parents[parent]
        return class_id


@dataclass(slots=True)
class CountingNode:
    """Tree node with collision-free bitmaps. `links` counts links gained by each set under it."""

    in_any: int
    in_all: int
    smallest: int
    largest: int
    copies: int
    children: tuple["CountingNode", ...] = ()
    links: int = 0

    @classmethod
    def leaf(cls, bit_indices: np.ndarray, copies: int, width: int) -> "CountingNode":
        bits = np.zeros(width, bool)
        bits[bit_indices] = True
        bitmap = int.from_bytes(np.packbits(bits).tobytes(), "big")
        return cls(bitmap, bitmap, len(bit_indices), len(bit_indices), copies)

    @classmethod
    def over(cls, leaves: Sequence["CountingNode"]) -> "CountingNode":
        if len(leaves) == 1:
            return leaves[0]
        left = cls.over(leaves[: len(leaves) // 2])
        right = cls.over(leaves[len(leaves) // 2 :])
        return cls(
            in_any=left.in_any | right.in_any,
            in_all=left.in_all & right.in_all,
            smallest=min(left.smallest, right.smallest),
            largest=max(left.largest, right.largest),
            copies=left.copies + right.copies,
            children=(left, right),
        )

    def count_within(self, percent: int) -> None:
        if self.children:
            left, right = self.children
            left.count_within(percent)
            right.count_within(percent)
            left.count_across(right, percent)

    def count_across(self, other: "CountingNode", percent: int) -> None:
        max_overlap = min(
            (self.in_any & other.in_any).bit_count(), self.largest, other.largest
        )
        if 100 * max_overlap < percent * (self.smallest + other.smallest - max_overlap):
            return
        min_overlap = (self.in_all & other.in_all).bit_count()
        if 100 * min_overlap >= percent * (self.largest + other.largest - min_overlap):
            self.links += other.copies
            other.links += self.copies
            return
        # Both bounds are exact for a pair of leaves, so at least one of these nodes has children.
        for left in self.children or (self,):
            for right in other.children or (other,):
                left.count_across(right, percent)

    def hand_down(self) -> None:
        for child in self.children:
            child.links += self.links
            child.hand_down()


def count_similar_sets(
    sets: Sequence[np.ndarray],
    copies: Sequence[int],
    sides: Sequence[int],
    percent: int,
) -> list[int]:
    """For each set, sum the `copies` of all other sets with Jaccard similarity >= `percent`%.

    `sets` has the same requirements as in `SignatureJoin`. If `sides` has two distinct values,
    only pairs from opposite sides of the join are counted.
    """
    bit_indices, tokens = pd.factorize(np.concatenate(sets))
    bit_indices = np.split(bit_indices, sizes_to_bounds(list(map(len, sets)))[1:-1])
    leaves = [
        CountingNode.leaf(*leaf_args, len(tokens))
        for leaf_args in zip(bit_indices, copies)
    ]
    leaves_by_side = {}
    for leaf, side in sorted(zip(leaves, sides), key=lambda pair: pair[0].in_any):
        leaves_by_side.setdefault(side, []).append(leaf)
    roots = list(map(CountingNode.over, leaves_by_side.values()))
    if len(roots) == 1:
        roots[0].count_within(percent)
    else:
        left, right = roots
        left.count_across(right, percent)
    for root in roots:
        root.hand_down()
    return [leaf.links for leaf in leaves]
