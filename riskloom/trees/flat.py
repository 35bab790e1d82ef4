"""Array-based trees that are cheap to serialize and are traversed one depth at a time for all rows."""

import math
from collections.abc import Iterator, Sequence

import numpy as np

from riskloom.runtime import register_pickle_by_value
from riskloom.trees.batch import FeatureBatch, Node

register_pickle_by_value(__name__)

# Encodings of a split's input feature.
_MISSING_LEFT, _MISSING_RIGHT, _AS_LEVEL = range(3)
# Reserved categorical codes. Levels referenced by any split are numbered after them.
_MISSING_LEVEL, _UNNAMED_LEVEL, _FIRST_NAMED_LEVEL = range(3)


class FlatTrees:
    """A sequence of flattened trees. ``values`` holds each tree's leaf values from left to right."""

    def __init__(self, trees: Sequence[Node]):
        self._inputs: dict[tuple[str, int], int] = {}
        self._codes: dict[str, dict[str, int]] = {}
        for split in (node for tree in trees for node in tree.walk() if node.children):
            self._inputs.setdefault(_split_input_key(split), len(self._inputs))
            if split.left_levels is not None:
                level_to_code = self._codes.setdefault(split.feature, {})
                for level in split.left_levels:
                    level_to_code.setdefault(
                        level, _FIRST_NAMED_LEVEL + len(level_to_code)
                    )
        self._trees = [_FlatTree(tree, self._inputs, self._codes) for tree in trees]
        self.values = [tree.values for tree in self._trees]

    def leaves(self, batch: FeatureBatch) -> Iterator[np.ndarray]:
        """For each tree, yield the index of the leaf that each row reaches."""
        inputs = np.empty((len(self._inputs), batch.size))
        for (feature, encoding), idx in self._inputs.items():
            inputs[idx] = self._read(batch, feature, encoding)
        return (tree.leaves(inputs) for tree in self._trees)

    def margins(self, batch: FeatureBatch) -> np.ndarray:
        """Return the sum of each row's leaf values across all trees."""
        return sum(map(np.take, self.values, self.leaves(batch)), np.zeros(batch.size))

    def _read(self, batch: FeatureBatch, feature: str, encoding: int) -> np.ndarray:
        if encoding == _AS_LEVEL:
            batch_codes, batch_level_to_code = batch.levels(feature)
            model_codes = [
                self._codes[feature].get(level, _UNNAMED_LEVEL)
                for level in batch_level_to_code
            ]
            return np.take([*model_codes, _MISSING_LEVEL], batch_codes)
        values = batch.numbers(feature)
        return (
            values
            if encoding == _MISSING_LEFT
            else np.where(np.isnan(values), math.inf, values)
        )


class _FlatTree:
    """A tree in breadth-first order, so a right child directly follows its sibling. Leaves point to themselves.

    Each categorical split owns a contiguous range of lookup slots, one per code. Other nodes use slot 0.
    """

    def __init__(
        self,
        root: Node,
        input_indices: dict[tuple[str, int], int],
        codes: dict[str, dict[str, int]],
    ):
        nodes = [root]
        depths = [0]
        node_records = []
        left_slots = []
        self._n_slots = 1
        leaves = root.leaves()
        leaf_indices = {id(leaf): idx for idx, leaf in enumerate(leaves)}
        for idx, node in enumerate(nodes):
            if not node.children:
                node_records.append((math.nan, 0, idx, 0, leaf_indices[id(node)]))
                continue
            slot = 0
            if node.left_levels is not None:
                slot, level_to_code = self._n_slots, codes[node.feature]
                left_slots += [
                    slot + level_to_code[level] for level in node.left_levels
                ]
                if node.missing_left:
                    left_slots.append(slot + _MISSING_LEVEL)
                self._n_slots += _FIRST_NAMED_LEVEL + len(level_to_code)
            node_records.append(
                (
                    _right_branch_threshold(node),
                    input_indices[_split_input_key(node)],
                    len(nodes),
                    slot,
                    0,
                )
            )
            nodes += node.children
            depths += [depths[idx] + 1] * 2
        thresholds, *index_columns = zip(*node_records)
        self._thresholds = np.array(thresholds, float)
        self._numbers = np.array(index_columns, np.intp)
        self._left_slots = np.array(left_slots, np.intp)
        self._depth = depths[-1]
        self.values = np.array([leaf.value for leaf in leaves], float)

    def leaves(self, inputs: np.ndarray) -> np.ndarray:
        input_indices, left_children, slots, leaf_indices = self._numbers
        n_rows = inputs.shape[1]
        rows = np.arange(n_rows)
        current_nodes = np.zeros(n_rows, np.intp)
        input_offsets = input_indices * n_rows
        is_left = np.zeros(self._n_slots, bool)
        is_left[self._left_slots] = True
        for _ in range(self._depth):
            values = inputs.take(input_offsets.take(current_nodes) + rows)
            goes_right = values >= self._thresholds.take(current_nodes)
            if self._n_slots > 1:
                row_slots = slots.take(current_nodes)
                categorical_rows = np.flatnonzero(row_slots > 0)
                codes = values.take(categorical_rows).astype(np.intp)
                goes_right[categorical_rows] = ~is_left.take(
                    row_slots.take(categorical_rows) + codes
                )
            current_nodes = left_children.take(current_nodes) + goes_right
        return leaf_indices.take(current_nodes)


def _split_input_key(split: Node) -> tuple[str, int]:
    if split.left_levels is not None:
        return split.feature, _AS_LEVEL
    return split.feature, _MISSING_LEFT if split.missing_left else _MISSING_RIGHT


def _right_branch_threshold(split: Node) -> float:
    """Return the threshold for going right. A NaN threshold sends all rows in the missing-value direction."""
    sends_all_right = (
        split.left_levels is None
        and not split.missing_left
        and math.isnan(split.threshold)
    )
    return -math.inf if sends_all_right else split.threshold
