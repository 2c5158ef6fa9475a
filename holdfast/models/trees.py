"""Array-backed decision trees and tree ensemble scoring."""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Sentinel for missing values that are not imputed. It sorts below every split threshold.
MISSING_SENTINEL = -sys.float_info.max

# A tree is an array of nodes sorted by ``number``, with the root at 1. Node n routes values <= ``cut`` to child 2n and
# larger values to child 2n + 1, which also receives missing values if ``missing_high`` is set. ``feature`` is an index
# into the model's feature list, or LEAF.
NODE_DTYPE = np.dtype(
    [
        ("number", "i8"),
        ("feature", "i4"),
        ("cut", "f8"),
        ("gain", "f8"),
        ("value", "f8"),
        ("missing_high", "?"),
    ]
)
LEAF = -1


class Node(NamedTuple):
    """A tree node in tabular form, with its feature referenced by name."""

    tree_no: int
    node_no: int
    is_leaf: bool
    feature: str
    cut: float
    gain: float
    value: float
    missing_high: bool = False


def make_tree(nodes: Iterable[tuple]) -> np.ndarray:
    """Build a tree array from nodes given in any order."""
    return np.array(sorted(nodes), NODE_DTYPE)


def get_leaves(tree: np.ndarray) -> np.ndarray:
    """Return the leaf nodes of a tree."""
    return tree[tree["feature"] == LEAF]


def predict_leaf_indices(tree: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return each row's leaf as an index into :func:`get_leaves`. ``columns`` has shape (features, rows).

    The tree is evaluated bottom-up with byte masks, so each split costs one vectorized column comparison
    and no per-row branching.
    """
    leaf_index = (len(tree) + 1) // 2
    index_type = np.min_scalar_type(leaf_index).type
    threshold_type = columns.dtype.type
    indices_by_node = {}
    for node_no, feature_index, threshold, _, _, missing_high in reversed(
        tree.tolist()
    ):
        if feature_index == LEAF:
            leaf_index -= 1
            indices_by_node[node_no] = index_type(leaf_index)
        else:
            left = indices_by_node.pop(2 * node_no)
            right = indices_by_node.pop(2 * node_no + 1)
            right_mask = columns[feature_index] > threshold_type(threshold)
            if missing_high:
                right_mask |= columns[feature_index] == MISSING_SENTINEL
            indices_by_node[node_no] = left ^ (left ^ right) * right_mask.view(np.uint8)
    return np.broadcast_to(indices_by_node[1], columns.shape[1]).astype(np.intp)


def sum_leaf_values(
    trees: Iterable[np.ndarray],
    columns: np.ndarray,
    base_margin: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Return ``base_margin`` plus each row's leaf values, accumulated in tree order."""
    total = base_margin + np.zeros(columns.shape[1])
    for tree in trees:
        total += tree["value"][tree["feature"] == LEAF].take(
            predict_leaf_indices(tree, columns)
        )
    return total


@dataclass(frozen=True, eq=False)
class Forest:
    """A boosted tree ensemble. The positive-class probability is the sigmoid of the summed leaf values."""

    features: tuple[str, ...]
    trees: tuple[np.ndarray, ...]

    @classmethod
    def from_nodes(cls, nodes: Iterable[Sequence]) -> Forest:
        """Build a forest from rows in the :meth:`nodes` format, validating that every path ends in a leaf."""
        feature_indices: dict[str, int] = {}
        trees = defaultdict(list)
        for node in sorted(Node(*row) for row in nodes):
            feature_index = (
                LEAF
                if node.is_leaf
                else feature_indices.setdefault(node.feature, len(feature_indices))
            )
            trees[node.tree_no].append(
                (
                    node.node_no,
                    feature_index,
                    node.cut,
                    node.gain,
                    node.value,
                    node.missing_high,
                )
            )
        for tree_no, tree in trees.items():
            children = [
                2 * node_no + side
                for node_no, feature_index, *_ in tree
                if feature_index != LEAF
                for side in (0, 1)
            ]
            if [node[0] for node in tree] != [1, *children]:
                raise ValueError(f"tree {tree_no} is incomplete")
        return cls(tuple(feature_indices), tuple(map(make_tree, trees.values())))

    def nodes(self) -> Iterator[Node]:
        """Yield all nodes, numbering the trees from 1."""
        for tree_no, tree in enumerate(self.trees, 1):
            for node_no, feature_index, *rest in tree.tolist():
                yield Node(
                    tree_no,
                    node_no,
                    feature_index == LEAF,
                    "" if feature_index == LEAF else self.features[feature_index],
                    *rest,
                )

    def log_odds(self, columns: Mapping[str, np.ndarray]) -> np.ndarray:
        """Return the summed leaf values for a batch, given its imputed columns keyed by feature name."""
        return sum_leaf_values(
            self.trees, np.stack([columns[name] for name in self.features or columns])
        )
